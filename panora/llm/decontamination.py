"""Finds benchmark items in documents, also when they were changed in places.

Pigeonhole edit matching: an item that may differ in ``k`` characters is cut into ``k + 1`` pieces.
Wherever the item occurs within that budget, one piece at least is unchanged.  So documents are
searched for exact pieces, all at once by a rolling hash, and each hit is verified with Myers'
bit-parallel edit distance around the place that the piece suggests.  The same argument holds for
halves: ``n`` neighbouring pieces hold at most ``n - 1`` changes on one side of every cut.  So a hit is
verified over two or three pieces first and the whole item last, and chance hits end early.
Short items are found only as they are, as whole words.

Items and documents are compared in lower case, with one space for anything between words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panora.llm.packing import release_memory

#: Share of an item's characters that may differ, and characters an item needs to be told from chance when changed.
ERROR_RATE = 0.08
SHORTEST_ITEM = 40
#: Words that a shorter item needs to be told from chance.
FEWEST_WORDS = 4
#: The most characters of a piece that are looked up; shorter pieces are looked up whole.
ANCHOR = 11
#: Bytes of items that one pass over the documents looks for.
BLOCK_BYTES = 8 << 20
_SLICE = 1 << 20
_BASE = 0x9E3779B1
_INVERSE = pow(_BASE, -1, 2**64)


@cache
def _signs() -> np.ndarray:
    """For every code point itself if it is a letter or digit, else a space."""
    return np.array([c if chr(c).isalnum() else 32 for c in range(0x110000)], np.uint32)


def normalized(text: str | None) -> np.ndarray:
    """Code points in lower case, one space between words and none around them."""
    codes = _signs()[np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)]
    word = codes != 32
    word[1:] |= word[:-1]  # the first space after a word stays
    codes = codes[word]
    codes = codes[1:] if len(codes) and codes[0] == 32 else codes
    return codes[:-1] if len(codes) and codes[-1] == 32 else codes


def _rolling(codes: np.ndarray, length: int = ANCHOR) -> np.ndarray:
    """A 32-bit hash of each run of ``length`` code points, built from runs of doubling length."""
    n, run, size, out, done = len(codes) - length + 1, codes, 1, None, 0
    if n <= 0:
        return np.empty(0, np.uint32)
    while True:
        power = np.uint32(pow(_BASE, size, 2**32))
        if length & size:
            part = run[done : done + n]
            out = part if out is None else out * power + part
            done += size
        if size * 2 > length:
            return out * np.uint32(_BASE)  # high bits depend on all code points
        run = run[:-size] * power + run[size:]
        size *= 2


class _WordRuns:
    """Hashes of a normalised text's runs of whole words, from sums over its beginning."""

    def __init__(self, codes: np.ndarray) -> None:
        spaces = np.flatnonzero(codes == 32)
        self.starts, self.ends = np.r_[0, spaces + 1], np.r_[spaces, len(codes)]
        powers = np.cumprod(np.full(len(codes), _BASE, np.uint64))
        self.sums = np.r_[np.zeros(1, np.uint64), np.cumsum(codes * powers)]
        self.back = np.cumprod(np.r_[np.ones(1, np.uint64), np.full(len(codes), _INVERSE, np.uint64)])

    def hashes(self, n_words: int) -> np.ndarray:
        """One for each run of ``n_words``, wherever in the text it stands."""
        starts, ends = self.starts[: max(0, len(self.starts) - n_words + 1)], self.ends[n_words - 1 :]
        return (self.sums[ends] - self.sums[starts]) * self.back[starts]


def edit_distance_within(pattern: dict[int, int], begin: int, end: int, text: list[int]) -> int:
    """Smallest edit distance of a pattern's part to any part of ``text`` (Myers 1999).

    ``pattern`` has, for each code point, the bits of the places where it stands; its places
    from ``begin`` up to ``end`` are compared.
    """
    length = end - begin
    full, last = (1 << length) - 1, 1 << (length - 1)
    up, down, score, best = full, 0, length, length
    for code in text:
        equal = pattern.get(code, 0) >> begin & full
        flat = equal | down
        equal |= ((equal & up) + up) ^ up
        rise = down | ~(equal | up) & full
        fall = up & equal
        if rise & last:
            score += 1
        elif fall & last:
            score -= 1
            if score < best:
                best = score
        rise, fall = rise << 1 & full, fall << 1 & full
        up = fall | ~(flat | rise) & full
        down = rise & flat
    return best


class _Anchors(NamedTuple):
    """Beginnings of one length of all pieces that need it, by their hashes."""

    length: int
    hashes: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    parts: list[list[tuple[int, int, int]]]
    maybe: np.ndarray

    @staticmethod
    def of(length: int, pieces: list[tuple]) -> _Anchors:
        hashes, owners, offsets, parts = zip(*pieces)
        order = np.argsort(hashes, kind="stable")
        hashes, owners, offsets = np.array(hashes, np.uint32)[order], np.array(owners)[order], np.array(offsets)[order]
        maybe = np.zeros(1 << 16, bool)
        maybe[hashes >> np.uint32(16)] = True
        return _Anchors(length, hashes, owners, offsets, [parts[i] for i in order], maybe)


class _Items:
    """Benchmark items ready for the search: their pieces' anchors and their bit patterns."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, fewest_words: int) -> None:
        self.ids, self.patterns = [], []
        pieces: dict[int, list[tuple]] = defaultdict(list)
        self.short: dict[bytes, list[int]] = defaultdict(list)
        short: dict[int, list[np.ndarray]] = defaultdict(list)
        for item, text in items:
            codes = normalized(text)
            if len(codes) < SHORTEST_ITEM:
                n_words = int((codes == 32).sum()) + 1
                if len(codes) and n_words >= fewest_words:
                    self.short[codes.tobytes()].append(item)
                    short[n_words].append(_WordRuns(codes).hashes(n_words))
                continue
            budget = int(error_rate * len(codes))
            length = min(ANCHOR, len(codes) // (budget + 1))
            begins = np.arange(budget + 1) * len(codes) // (budget + 1)
            pattern: dict[int, int] = defaultdict(int)
            for at, code in enumerate(codes.tolist()):
                pattern[code] |= 1 << at
            begins = begins.tolist()
            hashes = _rolling(codes, length)[begins].tolist()
            pieces[length] += zip(hashes, [len(self.ids)] * len(begins), begins, _parts([*begins, len(codes)]))
            self.ids.append(item)
            self.patterns.append(dict(pattern))
        self.short_hashes = {n: np.unique(np.concatenate(hashes)) for n, hashes in short.items()}
        self.anchors = [_Anchors.of(length, own) for length, own in pieces.items()]

    def search(self, text: str | None) -> dict[int, int]:
        """Item ids found in the text, with their smallest distance."""
        codes, found = normalized(text), {}
        slices = [(anchors, at) for anchors in self.anchors for at in range(0, max(1, len(codes) - anchors.length + 1), _SLICE)]
        for anchors, at in slices:
            runs = _rolling(codes[at : at + _SLICE + anchors.length - 1], anchors.length)
            near = np.flatnonzero(anchors.maybe[runs >> np.uint32(16)])
            low, high = (np.searchsorted(anchors.hashes, runs[near], side) for side in ("left", "right"))
            hits = high > low
            for place, a, b in zip((near[hits] + at).tolist(), low[hits].tolist(), high[hits].tolist()):
                for hit in range(a, b):
                    item, start = anchors.owners[hit], place - int(anchors.offsets[hit])
                    known = found.get(self.ids[item])
                    if known != 0:
                        distance = self._verified(anchors.parts[hit], item, codes, start)
                        if distance is not None and (known is None or distance < known):
                            found[self.ids[item]] = distance
        if self.short:
            runs = _WordRuns(codes)
            for n_words, known in self.short_hashes.items():
                own = runs.hashes(n_words)
                for run in np.flatnonzero(known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own).tolist():
                    words = codes[runs.starts[run] : runs.ends[run + n_words - 1]].tobytes()
                    found.update(dict.fromkeys(self.short.get(words, ()), 0))
        return found

    def _verified(self, parts: list[tuple[int, int, int]], item: int, codes: np.ndarray, start: int) -> int | None:
        """The item's distance around ``start``, or None if it is beyond its budget."""
        distance = None
        for begin, end, budget in parts:
            part = codes[max(0, start + begin - budget) : max(0, start + end + budget)].tolist()
            distance = edit_distance_within(self.patterns[item], begin, end, part)
            if distance > budget:
                return None
        return distance


def _parts(bounds: list[int]) -> list[list[tuple[int, int, int]]]:
    """For each piece the parts that hold it, from small to whole: first and last place, budget."""
    out = [[] for _ in bounds[1:]]

    def halve(low: int, high: int) -> None:
        if high - low > 3:
            halve(low, (low + high) // 2)
            halve((low + high) // 2, high)
        for piece in range(low, high):
            out[piece].append((bounds[low], bounds[high], high - low - 1))

    halve(0, len(out))
    return out


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
    error_rate: float = ERROR_RATE,
    fewest_words: int = FEWEST_WORDS,
) -> DataFrame:
    """``id_column``, ``item_id`` and ``distance`` for each item that a document holds.

    An item may differ in ``error_rate`` of its characters, below 1; the higher it is, the shorter the
    pieces are that must be unchanged, and the more places have to be verified.  Items of fewer than ``SHORTEST_ITEM`` characters are found only unchanged and as whole words.  Those of
    them with fewer than ``fewest_words`` words are left out, since they also occur by chance; items
    without words are never found.  Repeated documents are reported each, an item that repeats in a document
    once, with its smallest distance.  Items go to the tasks in blocks of bounded size, with
    one pass over the documents for each block.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = benchmark.select(F.col(item_column).cast("long"), F.col(item_text).cast("string")).distinct().toDF("item", "words")
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    texts = docs.select(id_column, text_column)
    schema = f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, item_id long, distance int"
    out = None
    for block in range(blocks):
        own = _Items([tuple(r) for r in items.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()], error_rate, fewest_words)
        part = texts.mapInArrow(_finder(own, id_column), schema)
        out = part if out is None else out.union(part)
    return out


def _finder(items: _Items, id_column: str):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            hits = [(row, item, distance) for row, text in enumerate(batch.column(1)) for item, distance in items.search(text.as_py()).items()]
            rows, found, distances = zip(*hits) if hits else ((), (), ())
            yield pa.record_batch(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(found, pa.int64()), pa.array(distances, pa.int32())],
                names=[id_column, "item_id", "distance"],
            )

    return find
