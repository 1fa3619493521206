"""SentencePiece BPE with seeded merge-dropout: varied segmentations that decode losslessly.

Encoding keeps an agenda of possible merges, best first.  With dropout each merge that comes up is
skipped if a hash of the text, a seed and the merge's place in the text falls below the dropout
rate.  So every occurrence of a word is cut anew, and the same seed always gives a text the same
cuts, on any machine and in any order.  Nothing is trained: the pieces come from a SentencePiece
BPE model file.

No piece holds certain neighbouring characters, such as a letter and the space after it.  A text
falls apart there into short runs, and numpy works on thousands of them at once: each step takes the
best merge of every run.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame

from panora.llm.packing import release_memory, with_columns

DROPOUT = 0.1
#: Characters that are cut at a time, runs that one step covers, and the longest run among them.
BLOCK_CHARS = 1 << 19
_RUNS, _PLACE_BITS = 1 << 13, 6
LONGEST = (1 << _PLACE_BITS) - 1
_NONE = np.iinfo(np.int32).max
_MASK = (1 << 64) - 1
#: Odd numbers that spread a merge's start, middle and end over 64 bits, then SplitMix64's last steps.
_SPREAD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
_MIX = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


class _Pairs:
    """Values of number pairs, in a table with one place for most pairs and a sorted list for the rest."""

    def __init__(self, pairs: dict[tuple[int, int], int]) -> None:
        keys = np.array([a << 32 | b for a, b in pairs], np.uint64)
        values = np.array(list(pairs.values()), np.int32)
        self.shift = np.uint64(61 - max(len(keys), 1).bit_length())
        places = self._places(keys)
        size = 1 << 64 - int(self.shift)
        self.keys, self.values = np.full(size, _MASK, np.uint64), np.full(size, _NONE, np.int32)
        self.keys[places], self.values[places] = keys, values
        rest = np.flatnonzero(self.keys[places] != keys)
        rest = rest[np.argsort(keys[rest])]
        self.shared = np.zeros(size, bool)
        self.shared[places[rest]] = True
        self.rest_keys, self.rest_values = np.r_[keys[rest], np.uint64(_MASK)], np.r_[values[rest], np.int32(_NONE)]

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return ((keys ^ keys >> np.uint64(29)) * np.uint64(_SPREAD[0]) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The value of each pair, or the largest int for a pair that has none."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        places = self._places(keys)
        same = self.keys[places] == keys
        found = np.where(same, self.values[places], np.int32(_NONE))
        if len(again := np.flatnonzero(self.shared[places] & ~same)):
            at = np.searchsorted(self.rest_keys, keys[again])
            found[again] = np.where(self.rest_keys[at] == keys[again], self.rest_values[at], _NONE)
        return found


class _Part(NamedTuple):
    """Characters of a text that can be cut without the rest of it."""

    chars: str
    text: int
    key: int
    start: int


class Pieces:
    """The pieces of a BPE model with byte fallback, from the bytes of its model file."""

    def __init__(self, model_bytes: bytes) -> None:
        model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        size = model.get_piece_size()
        self.number: dict[str, int] = {}
        self.byte = np.zeros(256, np.int32)
        raw = [b""] * size
        scores = np.zeros(size)
        for i in range(size):
            piece = model.id_to_piece(i).replace("▁", " ")
            if model.is_byte(i):
                raw[i] = bytes([int(piece[3:-1], 16)])
                self.byte[raw[i][0]] = i
            elif not model.is_control(i) and not model.is_unknown(i):
                self.number[piece], raw[i], scores[i] = i, piece.encode(), model.get_score(i)
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_size = np.array([len(r) for r in raw], np.int64)
        self.raw_start = np.cumsum(self.raw_size) - self.raw_size
        #: The order in which pieces are made; those with equal scores are made from left to right.
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        # characters that are only found inside of pieces have numbers above those of all pieces
        symbols = dict(self.number)
        for char in sorted({c for p in self.number for c in p} - set(symbols)):
            symbols[char] = size + len(symbols) - len(self.number)
        self.pieces, self.other = size, size + len(symbols) - len(self.number)
        self.char = np.full(0x110000, self.other, np.int32)
        for symbol, i in symbols.items():
            if len(symbol) == 1:
                self.char[ord(symbol)] = i
        splits = ((p[:k], p[k:], i) for p, i in self.number.items() for k in range(1, len(p)))
        self.merges = _Pairs({(symbols[a], symbols[b]): i for a, b, i in splits if a in symbols and b in symbols})
        #: Neighbouring characters that some piece holds.
        self.joined = {p[k : k + 2] for p in self.number for k in range(len(p) - 1)}
        self.neighbours = _Pairs({(symbols[a], symbols[b]): 1 for a, b in self.joined})

    def decoded(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the piece numbers stand for."""
        size = self.raw_size[ids]
        return self.raw[np.repeat(self.raw_start[ids] - np.cumsum(size) + size, size) + np.arange(size.sum())]

    def decode(self, ids: list[int]) -> str:
        """The text that the piece numbers stand for."""
        return self.decoded(np.asarray(ids, np.int64)).tobytes().decode("utf-8", "replace")[1:]


class Encoder:
    """Encodes texts with dropout."""

    def __init__(self, pieces: Pieces, seed: int, dropout: float) -> None:
        self.pieces, self.seed, self.limit = pieces, seed & _MASK, int(dropout * 2**31)

    def _skips(self, key: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether the merge of what lies between these places of a text is skipped."""
        mixed = key.copy()
        for place, spread in zip((start, middle, end), _SPREAD):
            mixed += place.astype(np.uint64) * np.uint64(spread)
        for shift, factor in _MIX:
            mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
        return (mixed ^ mixed >> np.uint64(31)) >> np.uint64(33) < self.limit

    def _cut_short(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray, shifts: np.ndarray) -> None:
        """Merges the characters of several short runs: ``codes`` get a piece's number where it starts, and -1 inside it.

        A run's ``shift`` is what its places in the text are ahead of those in ``codes``.
        """
        pieces, width, n = self.pieces, int(sizes.max()), len(starts)
        places = np.arange(width + 1, dtype=np.int32)[:, None]
        inside = places < sizes
        # one column a run; the last row stands for what lies before and after it
        part = np.where(inside, codes[np.minimum(starts + places, len(codes) - 1)], np.int32(pieces.other))
        end, begin = np.repeat(places + 1, n, 1), np.repeat(places - 1, n, 1)
        begin[0] = width
        made = np.full((width + 1, n), _NONE, np.int32)
        made[:-1] = pieces.merges.find(part[:-1].ravel(), part[1:].ravel()).reshape(width, n)
        # a merge is one number, its rank above its place
        merges = np.where(made < _NONE, pieces.rank[np.where(made < _NONE, made, 0)] << _PLACE_BITS | places, np.int32(_NONE))
        while len(run := np.flatnonzero((best := merges.min(0)) < _NONE)):
            left = best[run] & LONGEST
            merges[left, run] = _NONE
            right = end[left, run]
            after = end[right, run]
            if self.limit:
                ahead = starts[run] + shifts[run]
                goes = ~self._skips(keys[run], ahead + left, ahead + right, ahead + after)
                run, left, right, after = run[goes], left[goes], right[goes], after[goes]
            piece = made[left, run]
            part[left, run], part[right, run] = piece, -1
            merges[right, run] = _NONE
            end[left, run], begin[after, run] = after, left
            before = begin[left, run]
            new = pieces.merges.find(np.r_[piece, part[before, run]], np.r_[part[after, run], piece])
            at, runs = np.r_[left, before], np.r_[run, run]
            made[at, runs] = new
            merges[at, runs] = np.where(new < _NONE, pieces.rank[np.where(new < _NONE, new, 0)] << _PLACE_BITS | at, np.int32(_NONE))
        codes[(starts + places)[inside]] = part[inside]

    def _cut_long(self, codes: np.ndarray, run: str, start: int, key: np.uint64, shift: int) -> None:
        """The same for a single run of any length, with a heap as its agenda."""
        number, rank, size = self.pieces.number, self.pieces.rank, len(run)
        parts: list[str | None] = list(run)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))

        def merge_at(left: int) -> tuple[int, int, int] | None:
            right = after[left]
            piece = number.get(parts[left] + parts[right]) if right < size else None
            return None if piece is None else (int(rank[piece]), left, after[right])

        merges = [merge_at(i) for i in range(size)]
        agenda = [m for m in merges if m]
        heapq.heapify(agenda)
        while agenda:
            merge = heapq.heappop(agenda)
            _, left, end = merge
            if merges[left] != merge:
                continue  # one of the two was merged meanwhile
            merges[left], right = None, after[left]
            mixed = int(key) + sum((start + shift + place) * spread for place, spread in zip((left, right, end), _SPREAD)) & _MASK
            for bits, factor in _MIX:
                mixed = (mixed ^ mixed >> bits) * factor & _MASK
            if (mixed ^ mixed >> 31) >> 33 < self.limit:
                continue
            parts[left], parts[right], merges[right] = parts[left] + parts[right], None, None
            after[left] = end
            if end < size:
                before[end] = left
            for at in (left, before[left]):
                if at >= 0:
                    merges[at] = merge_at(at)
                    if merges[at]:
                        heapq.heappush(agenda, merges[at])
        codes[start : start + size] = [-1 if p is None else number.get(p, self.pieces.other) for p in parts]

    def _parts(self, texts: list[str | None]) -> Iterator[list[_Part]]:
        """All texts, long ones in parts, in blocks that are worked on at once."""
        block, size = [], 0
        for i, text in enumerate(texts):
            if text is None:
                continue
            key, text, start = xxhash.xxh64_intdigest(text.encode("utf-8", "replace"), self.seed), f" {text}", 0
            while start < len(text):
                end = start + BLOCK_CHARS
                while end < len(text) and text[end - 1 : end + 1] in self.pieces.joined:
                    end += 1
                block.append(_Part(text[start:end], i, key, start))
                size += len(block[-1].chars)
                start = end
                if size >= BLOCK_CHARS:
                    yield block
                    block, size = [], 0
        if block:
            yield block

    def _encode_parts(self, parts: list[_Part]) -> tuple[np.ndarray, np.ndarray]:
        """The piece numbers of all parts, and how many each part has."""
        pieces = self.pieces
        joined = "".join(p.chars for p in parts)
        chars = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        first = np.cumsum([0, *(len(p.chars) for p in parts)])
        codes = pieces.char[chars]
        apart = np.r_[True, pieces.neighbours.find(codes[:-1], codes[1:]) == _NONE]
        apart[first[:-1]] = True
        starts = np.flatnonzero(apart)
        sizes = np.diff(starts, append=len(codes))
        starts, sizes = starts[sizes > 1], sizes[sizes > 1]
        order = np.argsort(sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        part = np.searchsorted(first, starts, "right") - 1
        keys = np.array([p.key for p in parts], np.uint64)[part]
        shifts = (np.array([p.start for p in parts]) - first[:-1])[part]
        short = int(np.searchsorted(sizes, LONGEST, "right"))
        for i in range(0, short, _RUNS):
            at = slice(i, min(i + _RUNS, short))
            self._cut_short(codes, starts[at], sizes[at], keys[at], shifts[at])
        for i in range(short, len(starts)):
            start = int(starts[i])
            self._cut_long(codes, joined[start : start + int(sizes[i])], start, keys[i], int(shifts[i]))
        # characters without a piece become their bytes
        bare = codes >= pieces.pieces
        counts = (codes >= 0).astype(np.int64)
        unknown = chars[bare]
        counts[bare] += (unknown > 0x7F).astype(np.int64) + (unknown > 0x7FF) + (unknown > 0xFFFF)
        ids = np.repeat(codes, counts)
        ids[ids >= pieces.pieces] = pieces.byte[np.frombuffer(unknown.tobytes().decode("utf-32-le").encode(), np.uint8)]
        return ids, np.add.reduceat(counts, first[:-1])

    def encode_all(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The piece numbers of all texts in a row, how many each text has, and whether they decode to it."""
        found, counts, lossless = [np.empty(0, np.int32)], np.zeros(len(texts), np.int64), np.ones(len(texts), bool)
        for parts in self._parts(texts):
            ids, sizes = self._encode_parts(parts)
            found.append(ids)
            decoded = self.pieces.decoded(ids).tobytes()
            ends = np.cumsum(np.add.reduceat(self.pieces.raw_size[ids], np.cumsum(sizes) - sizes)).tolist()
            for part, size, start, end in zip(parts, sizes.tolist(), [0, *ends], ends):
                counts[part.text] += size
                lossless[part.text] &= decoded[start:end] == part.chars.encode("utf-8", "replace")
        return np.concatenate(found), counts, lossless

    def encode(self, text: str) -> np.ndarray:
        """The text's piece numbers."""
        return self.encode_all([text])[0]


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    """One for all tasks of a Python worker."""
    return Pieces(model)


def encode_pieces(docs: DataFrame, model_file: str, text_column: str = "text", seed: int = 0, dropout: float = DROPOUT) -> DataFrame:
    """``docs`` with ``pieces`` (array of int), ``n_pieces`` and ``lossless``.

    ``lossless`` says that the pieces decode to the very text.  A null text has null pieces and
    counts 0, an empty one has a single space.  Rows with equal texts get equal pieces.  Added columns
    replace columns of the same name.  The model file lies where the session's own process can read
    it; a few hundred kilobytes, it travels to the tasks.
    """
    model = Path(model_file).read_bytes()
    schema = with_columns(docs, pieces="array<int>", n_pieces="int", lossless="boolean")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        encoder = Encoder(_pieces(model), seed, dropout)
        for batch in batches:
            texts = batch.column(text_column)
            ids, counts, lossless = encoder.encode_all(texts.to_pylist())
            ends = pa.array(np.r_[0, np.cumsum(counts)], pa.int32())
            new = {
                "pieces": pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32()), mask=texts.is_null()),
                "n_pieces": pa.array(counts, pa.int32()),
                "lossless": pa.array(lossless),
            }
            yield pa.record_batch([new[n] if n in new else batch.column(n) for n in schema.names], names=schema.names)

    return docs.mapInArrow(encode, schema)
