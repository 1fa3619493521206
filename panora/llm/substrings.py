"""Removes passages that an earlier document already holds.

A *window* is ``window`` consecutive words of one document.  A word goes if a window that
covers it also starts in a document with a smaller id.  The search uses fixed-block anchors:

1. every document is cut into non-overlapping blocks of half a window, the reference blocks,
   and probed with every rolling block of that length; any window holds one whole reference
   block, so documents that share a window share an anchor;
2. windows around anchors are compared whole, which extends the hits: consecutive shared
   windows make up the maximal repeats of at least ``window`` words;
3. the covered words are cut from the documents.

Documents travel in packed parts, and each part sends every distinct hash once, however many
copies it holds, so a passage that millions of documents share costs one value a part.
Windows are compared by a 64-bit hash of their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panora.llm.packing import expanded, pack_rows, part_count, release_memory, squeezed, unpacked, with_columns
from panora.llm.words import Words, find_words, window_hashes, word_hashes

WINDOW = 13
_SENT = "to int, sender int, n int, hashes binary, extra binary"
_LAST_ID = np.iinfo(np.int64).max


def _windows(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all runs of ``length`` words inside one text, and their hashes."""
    runs = window_hashes(hashes, length)
    inside = np.ones(len(runs), bool)
    ends = words.first[1:-1]
    for back in range(1, length):  # a run that starts so near to a text's end crosses it
        at = ends - back
        inside[at[(at >= 0) & (at < len(runs))]] = False
    at = np.flatnonzero(inside)
    return at, runs[at]


def _lowest(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, with the smallest and the largest id of each."""
    if not len(hashes):
        return hashes, ids, ids
    order = np.argsort(hashes, kind="stable")
    hashes, ids = hashes[order], ids[order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    return hashes[first], np.minimum.reduceat(ids, first), np.maximum.reduceat(ids, first)


def _send(hashes: np.ndarray, extra: np.ndarray, parts: int, sender: int) -> pa.Table:
    """Sorted hashes, dealt out to the part that each belongs to, with a value for each."""
    to = (hashes % np.uint64(parts)).astype(np.int32)
    order = np.argsort(to, kind="stable")
    found, first = np.unique(to[order], return_index=True)
    rows = []
    for part, a, b in zip(found.tolist(), first, [*first[1:], len(order)]):
        at = order[a:b]
        rows.append((part, sender, len(at), squeezed(np.diff(hashes[at], prepend=np.zeros(1, hashes.dtype))), squeezed(extra[at])))
    return _sent_rows(rows)


def _sent_rows(rows: list[tuple]) -> pa.Table:
    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
    columns = list(zip(*rows)) if rows else [()] * 5
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["to", "sender", "n", "hashes", "extra"])


def _received(table: pa.Table, kind: str, extra: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All hashes of the rows, their values and their senders."""
    got = table.select(["sender", "n", "hashes", "extra"]).to_pylist()
    if not got:
        return np.empty(0, kind), np.empty(0, extra), np.empty(0, np.int32)
    return (
        np.concatenate([np.cumsum(expanded(r["hashes"], r["n"], kind), dtype=kind) for r in got]),
        np.concatenate([expanded(r["extra"], r["n"], extra) for r in got]),
        np.repeat(np.array([r["sender"] for r in got], np.int32), [r["n"] for r in got]),
    )


def _answer(hashes: np.ndarray, extra: np.ndarray, senders: np.ndarray) -> pa.Table:
    """Hashes and values back to the parts that sent them."""
    rows = []
    order = np.lexsort((hashes, senders))
    hashes, extra, senders = hashes[order], extra[order], senders[order]
    found, first = np.unique(senders, return_index=True)
    for part, a, b in zip(found.tolist(), first, [*first[1:], len(senders)]):
        rows.append((part, -1, int(b - a), squeezed(np.diff(hashes[a:b], prepend=np.zeros(1, hashes.dtype))), squeezed(extra[a:b])))
    return _sent_rows(rows)


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW, keep_whole: bool = False) -> DataFrame:
    """``docs`` with the text's kept words joined by one space, plus ``n_words`` and ``n_removed``.

    With ``keep_whole`` a text that loses nothing keeps its white space too.

    Words are runs of anything but ASCII white space.  A null text has no words and becomes
    empty.  Rows that share an id count as one document: they take nothing from each other.  A null
    id comes after all others.  Added columns replace columns of the same name.
    """
    parts = part_count(docs, text_column)
    block = (window + 1) // 2
    texts = pack_rows(docs, parts, id_column, text_column)
    schema = with_columns(docs, n_words="long", n_removed="long")
    names = [f.name for f in schema.fields]

    def read(rows: pa.Table) -> tuple[pa.Table, Words, np.ndarray, np.ndarray]:
        release_memory()
        table = unpacked(rows["rows"])
        words = find_words(table[text_column].combine_chunks())
        ids = table[id_column].cast(pa.int64()).fill_null(_LAST_ID).to_numpy()
        return table, words, word_hashes(words), np.repeat(ids, np.diff(words.first))

    def anchors(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, runs = _windows(words, hashes, block)
        return at, runs >> np.uint64(16)  # shorter when sent; a chance hit is found out later

    def probe(key: tuple, rows: pa.Table) -> pa.Table:
        _, words, hashes, ids = read(rows)
        at, runs = anchors(words, hashes)
        begins = np.repeat(words.first[:-1], np.diff(words.first))
        reference = (at - begins[at]) % block == 0
        found, low, high = _lowest(runs, ids[at])
        flags = (low != high).astype(np.uint8)  # 1: in several documents here; 2: a reference block here
        flags[np.searchsorted(found, np.unique(runs[reference]))] |= 2
        return _send(found, flags, parts, key[0].as_py())

    def meet(rows: pa.Table) -> pa.Table:
        hashes, flags, senders = _received(rows, "u8", "u1")
        found, group, count = np.unique(hashes, return_inverse=True, return_counts=True)
        several, reference = count > 1, np.zeros(len(found), bool)
        several[group[flags & 1 > 0]] = True
        reference[group[flags & 2 > 0]] = True
        hit = (several & reference)[group]
        return _answer(hashes[hit], np.zeros(hit.sum(), np.uint8), senders[hit])

    def extend(key: tuple, rows: pa.Table, hits: pa.Table) -> pa.Table:
        if not hits.num_rows:
            return _sent_rows([])
        _, words, hashes, ids = read(rows)
        at, runs = anchors(words, hashes)
        near = np.zeros(len(hashes) + 1, np.int64)
        near[at[np.isin(runs, _received(hits, "u8", "u1")[0])] + 1] = 1
        near = np.cumsum(near)
        starts, whole = _windows(words, hashes, window)
        whole, starts = (x[near[starts + window - block + 1] > near[starts]] for x in (whole, starts))
        found, low, _ = _lowest(whole, ids[starts])
        return _send(found, low, parts, key[0].as_py())

    def first_holder(rows: pa.Table) -> pa.Table:
        hashes, ids, senders = _received(rows, "u8", "i8")
        found, low, _ = _lowest(hashes, ids)
        first = low[np.searchsorted(found, hashes)] if len(found) else ids
        news = first < ids  # a part knows its own documents
        return _answer(hashes[news], first[news], senders[news])

    def cut(rows: pa.Table, earlier: pa.Table) -> pa.Table:
        table, words, hashes, ids = read(rows)
        starts, whole = _windows(words, hashes, window)
        found, low, _ = _lowest(whole, ids[starts])
        known, first, _ = _received(earlier, "u8", "i8")
        if len(known):
            at = np.searchsorted(found, known)
            low = low.copy()
            low[at] = np.minimum(low[at], first)
        repeated = starts[low[np.searchsorted(found, whole)] < ids[starts]] if len(found) else starts
        size = len(hashes) + 1
        opened, closed = np.bincount(repeated, minlength=size), np.bincount(repeated + window, minlength=size)
        gone = np.cumsum(opened - closed)[:-1] > 0
        removed = np.r_[0, np.cumsum(gone)][words.first]
        n_words, n_removed = np.diff(words.first), np.diff(removed)
        kept = []
        for i, text in enumerate(table[text_column].to_pylist()):
            if keep_whole and not n_removed[i]:
                kept.append(text)
                continue
            own = (text or "").encode().split()
            if n_removed[i]:
                own = [w for w, out in zip(own, gone[words.first[i] : words.first[i + 1]].tolist()) if not out]
            kept.append(b" ".join(own).decode())
        new = {text_column: pa.array(kept, pa.string()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
        return pa.table([new[n] if n in new else table[n] for n in names], names=names)

    hits = texts.groupBy("part").applyInArrow(probe, _SENT).groupBy("to").applyInArrow(meet, _SENT)
    windows = texts.groupBy("part").cogroup(hits.groupBy("to")).applyInArrow(extend, _SENT)
    earlier = windows.groupBy("to").applyInArrow(first_holder, _SENT)
    return texts.groupBy("part").cogroup(earlier.groupBy("to")).applyInArrow(cut, schema)
