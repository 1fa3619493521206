"""Phrases that recur in a corpus, counted exactly, and those whose words attract each other.

The corpus is cut into shards, and each shard gets an FM-index over its words: the words that stand
before the places of the text, in the order of what follows there.  All places of a phrase are
neighbours in that order, so a phrase is an interval; a second index over the reversed text holds
its mirror image.  The first index lengthens phrases to the left, the second to the right, and both
keep the two intervals in step.

A phrase can only be frequent if its shorter parts are.  So words and pairs of words are summed over
all shards first, then runs of three words whose pairs are frequent in the whole corpus, then longer
ones made from the frequent ones of these.  They are summed under 64-bit hashes, by which words
are told apart as well, and one shard alone spells each frequent phrase out, however many hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panora.llm.packing import blocks, expanded, packed, squeezed, text_sizes
from panora.llm.words import Words, find_words, mixed, word_hashes
from panora.operators.grouping import top_per_group
from panora.sources.storage import run_folder, write_table

#: The most words of a phrase, the fewest occurrences that count, and bytes of text in a shard.
LONGEST, LEAST, SHARD_BYTES = 5, 100, 12 << 20
UNKNOWN = "und"

_BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_IN_WORD = ~_BREAKS & ~np.isin(np.arange(256), [0x20, 0x09])
_LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)
#: Stands between a language and a word; no word holds it.
_OF = "\n"


class Phrases(NamedTuple):
    """Phrases of one length: their words' numbers and their intervals in both indexes."""

    words: np.ndarray
    low: np.ndarray
    mirror: np.ndarray
    count: np.ndarray

    def only(self, which: np.ndarray) -> Phrases:
        return Phrases(*(column[which] for column in self))

    def mirrored(self) -> Phrases:
        return Phrases(self.words[:, ::-1], self.mirror, self.low, self.count)


class Index:
    """An FM-index over a text of word numbers, of which 0 ends a piece; it finds up to ``longest`` words."""

    def __init__(self, text: np.ndarray, longest: int) -> None:
        rank, covered = text.astype(np.int64), 1
        while covered < longest:
            step = min(covered, longest - covered)
            rank = np.unique(rank * (rank.max(initial=0) + 1) + np.roll(rank, -step), return_inverse=True)[1]
            covered += step
        #: The places of the text, sorted by the words that follow, and the word before each.
        self.order = np.argsort(rank)
        self.before = np.roll(text, 1)[self.order]
        rows = np.arange(len(text))
        #: Where the order has each place's own preceding word.
        self.landing = np.empty(len(text), np.int64)
        self.landing[np.sort(self.before.astype(np.int64) << 32 | rows) & 0xFFFFFFFF] = rows

    def places(self, phrases: Phrases) -> np.ndarray:
        """Where in the text ``phrases`` start, one after the other."""
        return self.order[self._rows(phrases)]

    def _rows(self, phrases: Phrases) -> np.ndarray:
        first = np.cumsum(phrases.count) - phrases.count
        return np.repeat(phrases.low - first, phrases.count) + np.arange(phrases.count.sum())

    def single_words(self) -> Phrases:
        """Every word as a phrase."""
        count = np.bincount(self.before)
        low = np.cumsum(count) - count
        found = np.flatnonzero(count[1:]) + 1
        return Phrases(found[:, None], low[found], low[found], count[found])

    def lengthened(self, phrases: Phrases) -> Phrases:
        """All phrases that put one word before one of ``phrases``."""
        first = np.cumsum(phrases.count) - phrases.count
        at = self._rows(phrases)
        if not len(at):
            return Phrases(np.empty((0, phrases.words.shape[1] + 1), np.int64), *(phrases.count[:0],) * 3)
        size = int(self.before.max()) + 1
        key = np.repeat(np.arange(len(first)) * size, phrases.count) + self.before[at]
        order = np.argsort(key)
        key = key[order]
        start = np.flatnonzero(np.diff(key, prepend=-1))
        owner, word = np.divmod(key[start], size)
        low = self.landing[np.minimum.reduceat(at[order], start)]
        mirror = phrases.mirror[owner] + start - first[owner]
        longer = Phrases(np.column_stack([word, phrases.words[owner]]), low, mirror, np.diff(start, append=len(key)))
        return longer.only(word > 0)


def both_ways(text: Index, reversed_text: Index, phrases: Phrases) -> Phrases:
    """The phrases one word longer whose first and last words can both be taken off within ``phrases``."""
    left = text.lengthened(phrases)
    right = reversed_text.lengthened(phrases.mirrored()).mirrored()
    return left.only(np.isin(left.low, right.low))


def _piece_ends(words: Words) -> np.ndarray:
    """Whether each word is the last of its piece of text."""
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[words.data])])
    last = np.ones(len(words.start), bool)
    last[:-1] = breaks[words.start[1:]] != breaks[words.end[:-1]]
    last[words.first[1:][np.diff(words.first) > 0] - 1] = True
    return last


def _shard(table: pa.Table, text_column: str, language_column: str) -> tuple[pa.Array, np.ndarray, list[dict]]:
    """A shard's words, each with its language, its text as word numbers, and words per language."""
    words = find_words(table[text_column].combine_chunks(), _IN_WORD)
    words = words._replace(data=_LOWER[words.data])
    languages = pc.fill_null(table[language_column].cast(pa.string()), UNKNOWN).combine_chunks().dictionary_encode()
    language = np.repeat(languages.indices.to_numpy().astype(np.uint64), np.diff(words.first))
    _, first, number, count = np.unique(mixed(word_hashes(words) + language), return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-count)  # small numbers for common words, which take little room
    first, renumbered = first[order], np.empty(len(order), np.int64)
    renumbered[order] = np.arange(len(order))
    number = renumbered[number]
    data, names = words.data.tobytes(), languages.dictionary.to_pylist()
    spans = zip(language[first].tolist(), words.start[first].tolist(), words.end[first].tolist())
    vocabulary = pa.array([f"{names[i]}{_OF}{data[a:b].decode()}" for i, a, b in spans], pa.string())
    ends = _piece_ends(words)
    text = np.zeros(len(number) + ends.sum(), np.int32)
    text[np.arange(len(number)) + np.cumsum(ends) - ends] = number + 1
    totals = np.bincount(language.astype(np.int64), minlength=len(names)).tolist()
    return vocabulary, text, [{"language": name, "n": n} for name, n in zip(names, totals)]


_SHARD = "shard long, size int, vocabulary binary, text binary"
_COUNTED = "gram long, shard long, place int, n long"
_PHRASES = "language string, phrase string, words int, n long"


def _stored(shard: int, vocabulary: pa.Array, text: np.ndarray) -> dict:
    """A shard as a row; the text's bytes are put in order of weight, which compresses well."""
    words = packed(pa.record_batch([vocabulary], names=["word"]))
    return {"shard": shard, "size": len(text), "vocabulary": words, "text": squeezed(text.view(np.uint8).reshape(-1, 4).T)}


def _restored(row: dict) -> tuple[pa.Array, np.ndarray]:
    vocabulary = pa.ipc.open_stream(row["vocabulary"]).read_all()["word"].combine_chunks()
    return vocabulary, np.ascontiguousarray(expanded(row["text"], 4 * row["size"], "u1").reshape(4, -1).T).view("<i4")[:, 0]


def number_words(docs: DataFrame, text_column: str, language_column: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row for each shard of ``docs``: its vocabulary and its text as word numbers."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for number, table in enumerate(blocks(batches, text_sizes(text_column), shard_bytes), number):
            vocabulary, text, totals = _shard(table, text_column, language_column)
            yield pa.RecordBatch.from_pylist([_stored(number, vocabulary, text) | {"totals": totals}], schema)

    totals = pa.list_(pa.struct([("language", pa.string()), ("n", pa.int64())]))
    schema = pa.schema([("shard", pa.int64()), ("size", pa.int32()), ("vocabulary", pa.binary()), ("text", pa.binary()), ("totals", totals)])
    return docs.select(text_column, language_column).mapInArrow(build, f"{_SHARD}, totals array<struct<language:string,n:long>>")


def _runs(text: np.ndarray, shortest: int, longest: int) -> tuple[Index, list[Phrases]]:
    """A text's phrases of ``shortest`` to ``longest`` words, by length, and the index that they refer to."""
    index = Index(text, longest)
    found = [index.single_words()]
    found.append(index.lengthened(found[0]))
    if longest > 2:
        reversed_index = Index(text[::-1], longest)
        while len(found) < longest:
            found.append(both_ways(index, reversed_index, found[-1]))
    return index, found[shortest - 1 :]


def _counts(shards: DataFrame, least: int, enumerated: Callable[[np.ndarray], tuple]) -> DataFrame:
    """The phrases, ``place`` by place, that all shards together hold often enough: ``of`` (the shard), ``place``, ``n``.

    In the first shard that holds a phrase, ``n`` is how often all of them do; in the others it is 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vocabulary, text = _restored(row)
                every = word_hashes(find_words(vocabulary, np.ones(256, bool))) if len(vocabulary) else np.empty(0, np.uint64)
                grams, counts = [], []
                for phrases in enumerated(text)[-1]:
                    gram = np.zeros(len(phrases.count), np.uint64)
                    for column in phrases.words.T:
                        gram = mixed(gram * np.uint64(3) + every[column - 1])
                    grams.append(gram.view(np.int64))
                    counts.append(phrases.count)
                gram = np.concatenate(grams)
                columns = gram, np.full(len(gram), row["shard"]), np.arange(len(gram), dtype=np.int32), np.concatenate(counts)
                yield pa.record_batch([pa.array(c) for c in columns], names=["gram", "shard", "place", "n"])

    counted = shards.select("shard", "size", "vocabulary", "text").mapInArrow(count, _COUNTED)
    same = Window.partitionBy("gram")
    summed = counted.withColumns({"everywhere": F.sum("n").over(same), "first": F.min("shard").over(same)}).where(F.col("everywhere") >= least)
    return summed.select(F.col("shard").alias("of"), "place", F.when(F.col("shard") == F.col("first"), F.col("everywhere")).otherwise(0).alias("n"))


def _chosen(phrases: list[Phrases], frequent: pa.Table) -> tuple[list[Phrases], list[Phrases]]:
    """What is left of ``phrases`` by the places in ``frequent``, and those to spell out, with their counts in all shards."""
    total = np.full(sum(len(p.count) for p in phrases), -1)
    total[frequent["place"].to_numpy()] = frequent["n"].to_numpy()
    totals = np.split(total, np.cumsum([len(p.count) for p in phrases])[:-1])
    return [p.only(n >= 0) for p, n in zip(phrases, totals)], [p._replace(count=n).only(n > 0) for p, n in zip(phrases, totals)]


def joined_runs(text: np.ndarray, starts: np.ndarray, words: int = 2) -> np.ndarray:
    """What longer phrases can be made of, if those of ``words`` words start at ``starts``: runs of more words, each ended by 0.

    Every word of a run lies in ``words`` + 1 words in which two of the phrases start, one after the other.
    """
    joined = np.zeros(len(text) + 1, bool)
    joined[starts] = True
    longer = joined[:-1] & joined[1:]
    goes_on = longer.copy()
    for back in range(1, words):
        goes_on[back:] |= longer[:-back]
    kept = goes_on.copy()
    kept[words:] |= longer[:-words]
    ends = ~goes_on[kept]
    out = np.zeros(len(ends) + ends.sum(), text.dtype)
    out[np.arange(len(ends)) + np.cumsum(ends) - ends] = text[kept]
    return out


def _named(vocabulary: pa.Array, phrases: Phrases) -> pa.Table:
    """The phrases in words."""
    parts = pc.split_pattern(vocabulary, _OF, max_splits=1, reverse=True)
    languages, words = pc.list_element(parts, 0), pc.list_element(parts, 1)
    columns = [words.take(pa.array(column - 1)) for column in phrases.words.T]
    length = np.full(len(phrases.count), len(columns), np.int32)
    arrays = [languages.take(pa.array(phrases.words[:, 0] - 1)), pc.binary_join_element_wise(*columns, " "), pa.array(length), pa.array(phrases.count)]
    return pa.table(arrays, names=["language", "phrase", "words", "n"])


def _spelled(runs: Callable[[np.ndarray], tuple], words: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Of a shard and its frequent phrases, up to ``words`` words long, makes those to spell out, and the shard that is left for longer ones."""
    schema = pa.schema([("shard", pa.int64()), ("size", pa.int32()), ("vocabulary", pa.binary()), ("text", pa.binary())])

    def spell(shard: pa.Table, frequent: pa.Table) -> pa.Table:
        (row,) = shard.to_pylist()
        vocabulary, text = _restored(row)
        index, phrases = runs(text)
        left, first_here = _chosen(phrases, frequent)
        rest = joined_runs(text, index.places(left[-1]), words)
        used, renumbered = np.unique(np.concatenate([[0], rest]), return_inverse=True)
        kept = _stored(row["shard"], vocabulary.take(pa.array(used[1:] - 1)), renumbered[1:].astype(np.int32))
        return pa.concat_tables([*(_named(vocabulary, p) for p in first_here), pa.Table.from_pylist([kept], schema)], promote_options="default")

    return spell


def frequent_phrases(
    docs: DataFrame, text_column: str = "text", language_column: str = "lang", longest: int = LONGEST, least: int = LEAST, shard_bytes: int = SHARD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language, and its words in all.

    The first table has ``language``, ``phrase``, ``words`` (how many), ``n`` (occurrences, overlaps
    included), and ``left`` and ``right``: the occurrences of its most frequent extension by one word
    on that side, 0 if none is frequent.  The second has ``language`` and ``n``.

    Texts are lower-cased in A to Z and cut at ``.,;:!?`` and line ends; no phrase crosses a cut.  Null
    and empty texts have no words, a null language is ``und``, and repeated rows count as often as they
    occur.
    """
    folder = run_folder(docs.sparkSession, "phrases")
    numbered = shards = write_table(number_words(docs, text_column, language_column, shard_bytes), f"{folder}/shards")
    named = None
    for shortest, most in ((1, 2), (3, 3), (4, longest)):
        if shortest > longest:
            break
        runs = partial(_runs, shortest=shortest, longest=most)
        step = shards.select("shard", "size", "vocabulary", "text").groupBy("shard").cogroup(_counts(shards, least, runs).groupBy("of"))
        found = write_table(step.applyInArrow(_spelled(runs, most), f"{_PHRASES}, {_SHARD}"), f"{folder}/of_{shortest}_words")
        spelled = found.where("phrase is not null").select("language", "phrase", "words", "n")
        named = spelled if named is None else named.union(spelled)
        shards = found.where("size > 0")
    phrases = write_table(named.where(F.col("words") <= longest), f"{folder}/phrases")

    space = F.length("phrase") - F.length(F.substring_index("phrase", " ", -1)) - 1
    shorter = phrases.where("words > 1").select(
        "language",
        F.inline(
            F.array(
                F.struct(F.substring("phrase", F.lit(1), space).alias("phrase"), F.lit(0).cast("long").alias("left"), F.col("n").alias("right")),
                F.struct(F.expr("substring(phrase, instr(phrase, ' ') + 1)").alias("phrase"), F.col("n").alias("left"), F.lit(0).cast("long").alias("right")),
            )
        ),
    )
    longer = shorter.groupBy("language", "phrase").agg(F.max("left").alias("left"), F.max("right").alias("right"))
    totals = numbered.select(F.inline("totals")).groupBy("language").agg(F.sum("n").alias("n"))
    return phrases.join(longer, ["language", "phrase"], "left").fillna(0, ["left", "right"]), totals


def collocations(phrases: DataFrame, totals: DataFrame, most: int = 2000) -> DataFrame:
    """The phrases of each language whose parts stand together more often than chance would have it.

    Takes both tables of :func:`frequent_phrases`.  A cut of a phrase into two parts that occur ``l``
    and ``r`` times scores floor(1000 * a * n / (l * r)), where ``a`` counts the phrase and ``n`` all
    words; the lowest cut decides, and of equal ones the first.  Phrases that never occur without a
    certain longer one are left out.  Returns the first ``most`` of each language.
    """
    own = phrases.where("words > 1 and left < n and right < n").select("language", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("_words"))
    cuts = own.withColumn("_cut", F.explode(F.sequence(F.lit(1), F.size("_words") - 1)))
    cuts = cuts.select(
        "language", "phrase", "a", "_cut",
        F.array_join(F.slice("_words", F.lit(1), F.col("_cut")), " ").alias("_left"),
        F.array_join(F.slice("_words", F.col("_cut") + 1, F.size("_words")), " ").alias("_right"),
    )
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(phrases.select("language", F.col("phrase").alias(side), F.col("n").alias(name)), ["language", side])
    exact = "cast(cast(1000 * a as decimal(19,0)) * cast(n as decimal(18,0)) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0))) as long)"
    scored = cuts.join(totals, "language").withColumn("score", F.expr(exact))
    lowest = scored.groupBy("language", "phrase", "a", "n").agg(F.min(F.struct("score", "_cut", "l", "r")).alias("_low"))
    rows = lowest.select("language", "phrase", "a", "_low.l", "_low.r", "n", "_low.score")
    return top_per_group(rows, ["language"], [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
