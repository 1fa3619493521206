"""Fingerprints and their groups against plain Python versions."""

import random

import numpy as np
import xxhash

from panora.llm import simhash
from panora.llm.simhash import fingerprint, linked_fingerprints, near_duplicate_groups


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, max_bits=3):
    """Smallest value that links reach, by comparing all pairs."""
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if a < b and (a ^ b).bit_count() <= max_bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


def test_fingerprint_of_odd_texts():
    for text in (None, "", " \n", "One", "One TWO", "a b c", "É é  X\ty z " * 9, "w " * 70_000):
        assert fingerprint(text) == plain_fingerprint(text)


def test_links_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(200)} | {0, 2**64 - 1, 1, 2**63}
    for v in list(values)[:60]:
        for _ in range(12):
            for _ in range(rng.randint(1, 5)):
                v ^= 1 << rng.randrange(64)
            values.add(v)
    expected = groups(values)
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for rows in (20_000, 7):  # 7: subtrees are joined in pieces
        monkeypatch.setattr(simhash, "PIECE_ROWS", rows)
        links = [(r.a % 2**64, r.b % 2**64) for r in linked_fingerprints(df).collect()]
        root = {v: v for v in values}

        def find(v):
            while root[v] != v:
                v = root[v]
            return v

        for a, b in links:
            assert expected[a] == expected[b]
            x, y = sorted((find(a), find(b)))
            root[y] = x
        assert {v: find(v) for v in values} == expected


def test_tasks_stay_small_when_many_share_a_front(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE_ROWS", 20)
    monkeypatch.setattr(simhash, "TASK_ROWS", 200)
    rng = random.Random(5)
    prints = spark.createDataFrame([(rng.getrandbits(48),) for _ in range(600)], "fingerprint long")
    sizes = [r["count"] for r in simhash.dealt_fingerprints(prints).groupBy("task").count().collect()]
    assert sum(sizes) == 600 * (30 + 3) and max(sizes) < 3 * 200


def test_groups_of_documents(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choices("alpha beta gamma delta epsilon zeta".split(), k=60)) for _ in range(20)]
    rows = [(i, rng.choice(base) + rng.choice(["", " end", " Alpha"])) for i in range(5, 120)] + [(200, None), (201, ""), (3, " "), (5, base[0]), (None, base[1])]
    result = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {fingerprint(t) for _, t in rows}
    reach = groups(prints)
    low = {}
    for i, t in rows:
        if i is not None:
            low[reach[fingerprint(t)]] = min(i, low.get(reach[fingerprint(t)], i))
    key = lambda r: (r[0] is None, r)
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in result), key=key) == sorted(
        ((i, f"{fingerprint(t):016x}", low[reach[fingerprint(t)]]) for i, t in rows), key=key
    )


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
