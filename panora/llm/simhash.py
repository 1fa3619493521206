"""SimHash fingerprints of documents and the groups that near-equal fingerprints link.

Fingerprints link if they differ in few bits.  The search is a self-join of binary tries:
starting from a pair of nodes, pairs of their children are visited together, the bits in which
they differ add up, and a pair that exceeds the allowed number is dropped with all below it.

With an error budget of ``e`` bits, two linked fingerprints agree in at least one of ``e + 1``
equal slices.  So there is one trie for each slice, with that slice's bits moved to the front and
the join begins below them, at equal nodes.  That makes the subtrees independent: Spark deals
them out, and a subtree with too many fingerprints is joined in pieces.  Only links that
connect groups leave a task, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panora.llm.components import connected_components
from panora.sources.storage import run_folder, write_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints that one piece of a subtree holds, and rows that one task joins at a time.
PIECE_ROWS = 20_000
TASK_ROWS = 50_000
_PAIRS = 1 << 20
_STEP = 4


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits: each is 1 if it is set in more than half of the shingles' XXH64 hashes.

    A-Z are lower-cased, words are runs of anything but ASCII white space.  A text with fewer
    words than a shingle is one shingle; a text without words, or null, gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    shingles = zip(starts, ends[shingle_words - 1 :] or ends[-1:])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], HASH_SEED) for a, b in shingles], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The id and the ``fingerprint`` (as a signed long) of every row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "fingerprint"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(scan, f"id {kind}, fingerprint long")


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that the links ``a``-``b`` reach."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != (up := root[root])).any():
            root = up
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root


def _pairs_of(first: np.ndarray, count: np.ndarray, other: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, ...]:
    """All pairs of two child ranges, for many pairs of nodes at once: pair number, child, child."""
    total = count * others
    pair = np.repeat(np.arange(len(total)), total)
    at = np.arange(total.sum()) - np.repeat(np.cumsum(total) - total, total)
    return pair, first[pair] + at // others[pair], other[pair] + at % others[pair]


def trie_links(tree: np.ndarray, prints: np.ndarray, depth: int, max_bits: int) -> np.ndarray:
    """Joins tries with themselves; returns each row's root, equal for rows that links connect.

    ``tree`` numbers the trie of each row, rows come sorted by tree and fingerprint, and all
    fingerprints of a tree share their first ``depth`` bits.
    """
    size, root = len(prints), np.arange(len(prints))
    levels = [*range(depth, 64, _STEP), 64]
    begins = []  # first row of each node, by level
    for bits in levels:
        prefix = prints >> np.uint64(64 - bits) if bits else np.zeros_like(prints)
        new = np.r_[True, (tree[1:] != tree[:-1]) | (prefix[1:] != prefix[:-1])] if size else np.empty(0, bool)
        begins.append(np.r_[np.flatnonzero(new), size])
    top = np.arange(len(begins[0]) - 1)
    work = [(0, top, top, np.zeros(len(top), np.int64))]
    while work:
        level, a, b, bits = work.pop()
        if len(a) > _PAIRS // 16:  # one half now, one later: memory stays bounded
            half = len(a) // 2
            work.append((level, a[half:], b[half:], bits[half:]))
            if half > _PAIRS // 32:
                work.append((level, a[:half], b[:half], bits[:half]))
                continue
            a, b, bits = a[:half], b[:half], bits[:half]
        here = begins[level]
        if levels[level] == 64:
            root = root[_roots(size, root[here[a]], root[here[b]])[root]] if len(a) else root
            continue
        below = np.searchsorted(begins[level + 1], here)
        pair, c, d = _pairs_of(below[a], below[a + 1] - below[a], below[b], below[b + 1] - below[b])
        rows = begins[level + 1]
        step = levels[level + 1] - levels[level]
        own = np.uint64((1 << step) - 1) << np.uint64(64 - levels[level + 1])
        bits = bits[pair] + np.bitwise_count((prints[rows[c]] ^ prints[rows[d]]) & own)
        keep = (bits <= max_bits) & ((a[pair] != b[pair]) | (c <= d))
        keep &= (c != d) | (rows[c + 1] - rows[c] > 1)  # a single row has no partner
        if keep.any():
            work.append((level + 1, c[keep], d[keep], bits[keep]))
    return root


def dealt_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Turned fingerprints by the ``tree`` that joins them and its ``task``, of about ``TASK_ROWS`` rows each."""
    slices = max_bits + 1
    width = 64 // slices
    turned = F.explode(F.array(*(F.struct(F.lit(i).alias("slice"), _turned("fingerprint", i * width).alias("turned")) for i in range(slices))))
    rows = prints.select(turned.alias("x")).select("x.*").withColumn("front", F.shiftrightunsigned("turned", 64 - width))
    sizes = rows.groupBy("slice", "front").agg(F.count("*").alias("n"))
    sizes = sizes.withColumn("pieces", F.ceil(F.col("n") / PIECE_ROWS).cast("int")).where("pieces > 1")
    piece = F.pmod(F.xxhash64("turned"), F.col("pieces")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda j: F.struct(F.least("piece", j).alias("i"), F.greatest("piece", j).alias("j")))
    # every row of a large front stands in as many trees as the front has pieces
    repeated = sizes.agg(F.sum(F.col("n") * (F.col("pieces") - 1))).first()[0] or 0
    rows = rows.join(sizes.drop("n"), ["slice", "front"], "left").fillna(1, ["pieces"]).withColumn("piece", piece).withColumn("meet", F.explode(meets))
    tasks = max(1, -(-(prints.count() * slices + repeated) // TASK_ROWS))
    return rows.select(
        "slice", "turned", F.xxhash64("slice", "front", "meet").alias("tree")
    ).withColumn("task", F.pmod("tree", F.lit(tasks)).cast("int"))


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``-``b`` that connect all distinct ``fingerprint`` values within ``max_bits`` bits.

    Of the links inside a group only a spanning set is returned.
    """
    width = 64 // (max_bits + 1)

    def join(table: pa.Table) -> pa.Table:
        tree, turned, part = (table[c].to_numpy() for c in ("tree", "turned", "slice"))
        turned = turned.view(np.uint64)
        order = np.lexsort((turned, tree))
        tree, turned, part = tree[order], turned[order], part[order]
        root = trie_links(tree, turned, width, max_bits)
        back = (part * width).astype(np.uint64)
        plain = np.where(back == 0, turned, (turned >> back) | (turned << ((np.uint64(64) - back) % np.uint64(64)))).view(np.int64)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": plain[linked], "b": plain[root[linked]]})

    return dealt_fingerprints(prints, max_bits).groupBy("task").applyInArrow(join, "a long, b long")


def _turned(column: str, bits: int):
    """The 64 bits of a column, turned left."""
    return F.shiftleft(column, bits).bitwiseOR(F.shiftrightunsigned(column, 64 - bits)) if bits else F.col(column)


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``id_column``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Fingerprints that differ in ``max_bits`` bits or fewer link, and ``component_id`` is the
    smallest id that links reach, the row's own included.  Texts without words have the
    fingerprint 0 and link like any other.  Rows with a null id keep a component, named by
    the others' ids, or null if there are none.  Repeated rows stay.
    """
    folder = run_folder(docs.sparkSession, "simhash")
    prints = write_table(with_fingerprints(docs, id_column, text_column, shingle_words), f"{folder}/prints")
    nodes = write_table(prints.groupBy("fingerprint").agg(F.min("id").alias("low")), f"{folder}/nodes")
    groups = connected_components(linked_fingerprints(nodes, max_bits)).withColumnRenamed("node", "fingerprint")
    named = nodes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    named = named.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
