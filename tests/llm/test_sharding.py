"""Shards: near-equal bytes, whole groups of copies, slots without gaps."""

import random
import zlib
from collections import Counter, defaultdict

from panora.llm.sharding import LARGE_GROUP, assign_shards


def test_sizes_groups_and_slots(spark):
    rng = random.Random(1)
    texts = ["x" * int(rng.lognormvariate(5, 1)) + str(i) for i in range(4000)]
    rows = [(i, rng.choice(texts) if i % 3 else texts[0] * 2) for i in range(6000)] + [(7000, None), (7001, ""), (7001, "")]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=7).collect()
    assert len(got) == len(rows)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == sorted((i, len(t or "") + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    sizes, slots, homes, groups = Counter(), defaultdict(list), defaultdict(set), Counter()
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
        groups[r.text_crc32] += r.size
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(groups[text] > LARGE_GROUP * sum(sizes.values()) / 7 for text, shards in homes.items() if len(shards) > 1)


def test_few_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (1, None)], "doc_id long, text string").selectExpr("*", "1 as size")
    assert {r.shard in range(40) for r in assign_shards(docs).collect()} == {True}
    assert assign_shards(docs.limit(0)).collect() == []
