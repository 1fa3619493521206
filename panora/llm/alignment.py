"""Two tokenizers' tokens of the same texts, aligned, and how often tokens of both meet.

Both cut a text's bytes, at different places.  Between two places where both cut lies a group:
the smallest run of tokens of each that holds the same bytes.  Groups are found by pointer jumping.
Every token points to the overlapping token that reaches farthest right; replacing each pointer by
the pointer's own pointer doubles the distance, until all tokens of a group point to its last one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panora.llm.packing import blocks, packed, rows_per_batch, text_sizes, unpacked, with_columns
from panora.sources.storage import run_folder, write_table

#: Text bytes aligned at a time, and links whose id pairs are counted before they are sent.
ALIGNED_BYTES, COUNTED_LINKS = 1 << 20, 500_000
#: How a byte-level vocabulary splits text before it merges bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space so long that matching _SPLIT would run out of stack.
_LONG_SPACE = re.compile(r"\s{2000}")


class Coder(NamedTuple):
    """Encodes texts; ``raw`` holds the bytes that each token number stands for."""

    encode: Callable[[str], list[int]]
    raw: list[bytes]


@lru_cache(maxsize=1)
def byte_coder(vocabulary: bytes) -> Coder:
    """Byte-level BPE from a tokenizer's JSON file; special tokens in a text are plain text."""
    model = json.loads(vocabulary)
    own = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    others = [b for b in range(256) if b not in own]
    byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in model["added_tokens"]}
    numbers = {bytes(map(byte.get, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
    raw = [b""] * (1 + max(numbers.values()))
    for token, number in numbers.items():
        raw[number] = token
    merges = [m if isinstance(m, str) else " ".join(m) for m in model["model"]["merges"]]
    places = [model["model"]["vocab"][m.replace(" ", "")] for m in merges]

    @lru_cache(maxsize=1)
    def slow() -> tokenizers.Tokenizer:
        coder = tokenizers.Tokenizer.from_str(vocabulary.decode())
        coder.encode_special_tokens = True
        return coder

    def plainly(text: str) -> list[int]:
        return slow().encode(text, add_special_tokens=False).ids

    kind = model["pre_tokenizer"] or {}
    plain = kind == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    if model["normalizer"] or not plain or places != sorted(places):
        return Coder(plainly, raw)
    # numbers in the order of merges rank them too, and a faster library gives the same tokens
    fast = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=numbers, special_tokens={})
    return Coder(lambda text: plainly(text) if _LONG_SPACE.search(text) else fast.encode_ordinary(text), raw)


@lru_cache(maxsize=1)
def piece_coder(model: bytes) -> Coder:
    """A SentencePiece model; it puts a space before the text."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def stands_for(i: int) -> bytes:
        if pieces.is_control(i) or pieces.is_unknown(i):
            return b""
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    return Coder(lambda text: pieces.encode(text, num_threads=1), [stands_for(i) for i in range(pieces.get_piece_size())])


class Tokens(NamedTuple):
    """Tokens of several texts, one after the other; text ``i`` has those from ``first[i]`` on."""

    ids: np.ndarray
    first: np.ndarray

    @staticmethod
    def of(column: pa.ListArray) -> Tokens:
        first = column.offsets.to_numpy()
        return Tokens(column.values.to_numpy()[first[0] : first[-1]], first - first[0])

    def ends(self, widths: np.ndarray) -> np.ndarray:
        """Where each token ends, in bytes from the first text's start."""
        return np.cumsum(widths[self.ids], dtype=np.int64)


def _give_back(tokens: list[np.ndarray], raw: pa.Array, wholes: list[bytes]) -> np.ndarray:
    """Whether the bytes of each text's tokens are those in ``wholes``."""
    joined = raw.take(pa.array(np.concatenate(tokens)))
    first = np.cumsum([0, *map(len, tokens)])
    at = np.frombuffer(joined.buffers()[1], np.int64)[first].tolist() if len(joined) else [0] * len(first)
    data = memoryview(joined.buffers()[2] or b"")
    return np.array([bytes(data[a:b]) == whole for a, b, whole in zip(at, at[1:], wholes)])


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For every token of A, then of B, the token of B that ends its group."""
    n = len(ends_a)
    over_b = np.searchsorted(ends_a, ends_b)  # the token of A that holds this token's last byte
    pointer = np.concatenate(
        [
            n + np.searchsorted(ends_b, ends_a),
            np.where(ends_a[over_b] > ends_b, over_b, n + np.arange(len(ends_b))) if n else np.arange(0),
        ]
    )
    while True:
        further = pointer[pointer]
        if np.array_equal(further, pointer):
            return pointer - n
        pointer = further


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each ``start`` on, ``count`` of them, one run after the other."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def _group_texts(a: Tokens, b: Tokens, last: np.ndarray, labels: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``, and their number."""
    n = len(a.ids)
    terminal = np.flatnonzero(last[n:] == np.arange(len(b.ids)))
    number = np.zeros(len(b.ids), np.int64)
    number[terminal] = np.arange(len(terminal))
    group_a, group_b = number[last[:n]], number[last[n:]]
    ends_a, ends_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
    before = np.concatenate([[0], terminal + 1])[group_a]  # tokens of B in earlier groups
    upto = np.cumsum(np.bincount(group_a, minlength=len(terminal)))[group_b]  # tokens of A up to this group
    written = np.empty(n + len(b.ids), np.int64)
    written[np.arange(n) + before] = a.ids + size * ends_a
    closing = 2 * ends_b.astype(np.int64)
    closing[b.first[1:][np.diff(b.first) > 0] - 1] = 3
    written[np.arange(len(b.ids)) + upto] = b.ids + size * closing
    parts = labels.take(pa.array(written))
    borders = np.frombuffer(parts.buffers()[1], np.int64)[: len(written) + 1][a.first + b.first]
    texts = pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders.copy()), parts.buffers()[2])
    return texts.cast(pa.string()), np.diff(np.searchsorted(terminal, b.first))


def align_tokens(docs: DataFrame, vocabulary_file: str, model_file: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``a_tokens`` and ``b_tokens`` (arrays of int), ``groups`` and ``n_groups``.

    A is the byte-level vocabulary of ``vocabulary_file``, given a space and the text; B the
    SentencePiece model of ``model_file``, which adds that space itself.  ``groups`` lists the token
    numbers of each group, as in ``a1,a2|b1;a3|b2,b3``.  A null or empty text has no tokens, nor has
    one that the tokens of A or B don't give back byte by byte.  Each row is aligned by itself, so
    repeated rows get the same tokens.  Added columns replace columns of the same name.
    """
    vocabulary, model = Path(vocabulary_file).read_bytes(), Path(model_file).read_bytes()
    schema = with_columns(docs, a_tokens="array<int>", b_tokens="array<int>", groups="string", n_groups="long")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = byte_coder(vocabulary), piece_coder(model)
        widths = [np.array(list(map(len, c.raw))) for c in coders]
        raw = [pa.array(c.raw, pa.large_binary()) for c in coders]
        size = max(map(len, widths))
        labels = pa.array([f"{i}{end}" for end in (",", "|", ";", "") for i in range(size)], pa.large_string())
        for table in blocks(batches, text_sizes(text_column), ALIGNED_BYTES):
            found: tuple[list[np.ndarray], list[np.ndarray]] = [], []
            wholes: list[bytes] = []
            for value in table[text_column]:
                text = value.as_py()
                ids = (coders[0].encode(f" {text}"), coders[1].encode(text)) if text else ([], [])
                wholes.append(f" {text}".encode() if text else b"")
                for column, i in zip(found, ids):
                    column.append(np.array(i, np.int32))
            same = [_give_back(column, every, wholes) for column, every in zip(found, raw)]
            for i in np.flatnonzero(~np.logical_and(*same)):
                found[0][i] = found[1][i] = np.empty(0, np.int32)
            lists = [pa.array(column, pa.list_(pa.int32())) for column in found]
            a, b = map(Tokens.of, lists)
            last = last_of_group(a.ends(widths[0]), b.ends(widths[1]))
            texts, count = _group_texts(a, b, last, labels, size)
            new = {"a_tokens": lists[0], "b_tokens": lists[1], "groups": texts, "n_groups": pa.array(count, pa.int64())}
            yield from pa.table([new[n] if n in new else table[n] for n in schema.names], names=schema.names).combine_chunks().to_batches()

    return docs.mapInArrow(align, schema)


_CHUNKS = "part long, rows binary, pairs array<long>, counts array<long>"


def count_links(aligned: DataFrame, vocabulary_file: str, model_file: str) -> DataFrame:
    """How strongly each text's aligned tokens are linked in the whole corpus.

    A link is a token of A and a token of B that share a byte; its count is how many links of all
    texts join the same two token numbers.  Takes what :func:`align_tokens` returns and gives its
    other columns with ``n_links``, ``n_best`` (links whose count is the highest of their B number,
    ties included) and ``count_sum`` (the sum of the links' counts).

    Texts are packed into parts, and each part asks for the counts of its own id pairs only: what
    is sent grows with the corpus, and no machine ever holds the counts of all pairs.
    """
    vocabulary, model = Path(vocabulary_file).read_bytes(), Path(model_file).read_bytes()
    others = aligned.drop("a_tokens", "b_tokens", "n_links", "n_best", "count_sum")
    schema = with_columns(others, n_links="long", n_best="long", count_sum="long")
    kept = others.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widths = [np.array(list(map(len, c.raw))) for c in (byte_coder(vocabulary), piece_coder(model))]
        part = TaskContext.get().partitionId() << 32
        lengths = lambda batch: np.diff(batch.column("a_tokens").offsets.to_numpy())
        for part, table in enumerate(blocks(batches, lengths, COUNTED_LINKS), part):
            a, b = (Tokens.of(table[name].combine_chunks()) for name in ("a_tokens", "b_tokens"))
            ends_a, ends_b = a.ends(widths[0]), b.ends(widths[1])
            start = np.searchsorted(ends_b, ends_a - widths[0][a.ids], "right")
            count = np.searchsorted(ends_b, ends_a) + 1 - start
            pair = np.repeat(a.ids.astype(np.int64) << 32, count) | b.ids[_ranges(start, count)]
            pairs, place, counts = np.unique(pair, return_inverse=True, return_counts=True)
            first = np.concatenate([[0], np.cumsum(count)])[a.first]
            links = pa.LargeListArray.from_arrays(pa.array(first), pa.array(place.astype(np.int32)))
            rows = pa.table([*(table[n] for n in kept), links], names=[*kept, "_links"]).combine_chunks()
            columns = [[part], [packed(rows)], [pairs], [counts]]
            kinds = pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["part", "rows", "pairs", "counts"])

    def unpack(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        rows = unpacked(chunk["rows"])
        totals, best = np.zeros((2, answers.num_rows), np.int64)
        place = answers["place"].to_numpy()
        totals[place], best[place] = answers["total"].to_numpy(), answers["best"].to_numpy()
        links = rows["_links"].combine_chunks()
        first, at = links.offsets.to_numpy(), links.values.to_numpy()
        sums = [np.diff(np.concatenate([[0], np.cumsum(x[at])])[first]) for x in (best, totals)]
        new = dict(zip(("n_links", "n_best", "count_sum"), map(pa.array, [np.diff(first), *sums])))
        return pa.table([new[n] if n in new else rows[n] for n in schema.names], names=schema.names)

    spark = aligned.sparkSession
    with rows_per_batch(spark, 1000):
        chunks = write_table(aligned.mapInArrow(pack, _CHUNKS), f"{run_folder(spark, 'token_links')}/chunks")
    asked = chunks.select("part", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "_of"))
    asked = asked.select("part", "place", F.col("_of.pairs").alias("pair"), F.col("_of.counts").alias("n"))
    totals = asked.groupBy("pair").agg(F.sum("n").alias("total"))
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b_id")
    highest = totals.groupBy(b_id).agg(F.max("total").alias("highest"))
    totals = totals.withColumn("b_id", b_id).join(highest, "b_id")
    answers = asked.join(totals, "pair").select(
        F.col("part").alias("to"), "place", "total", (F.col("total") == F.col("highest")).cast("long").alias("best")
    )
    return chunks.select("part", "rows").groupBy("part").cogroup(answers.groupBy("to")).applyInArrow(unpack, schema)
