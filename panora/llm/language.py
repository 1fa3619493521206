"""Language of documents by rank-order profiles.

Each language's profile is its most frequent letter n-grams, in order.  A document's most
frequent n-grams are compared with each profile: an n-gram costs the number of places it is out
of place, one that the profile lacks costs the profile's length, and the language with the
smallest sum is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panora.llm.packing import with_columns

#: N-grams in a profile.
PROFILE_SIZE = 300
UNKNOWN = "und"
_SLICE = 1 << 20
_TOGETHER = 200


@cache
def _letters() -> np.ndarray:
    """For every code point itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], np.int64)


def _summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(grams, return_inverse=True)
    return found, np.bincount(at, counts, len(found)).astype(np.int64)


def count_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams of 1 to 3 letters, as numbers, and how often each occurs.

    Letters are lower-cased.  Anything between two words is one space; n-grams may begin or end
    with it.  A text without letters has none.
    """
    parts, at, text = [], 0, (text or "").lower()
    while at < len(text) or not parts:
        end = text.find(" ", at + _SLICE) % (len(text) + 1)  # no n-gram crosses a space
        codes = _letters()[np.frombuffer(f" {text[at:end]} ".encode("utf-32-le", "replace"), np.uint32)]
        codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
        two = codes[:-1] << 21 | codes[1:]
        three = two[:-1] << 21 | codes[2:]
        parts.append(np.unique(np.concatenate([codes[codes != 32], two, three[codes[1:-1] != 32]]), return_counts=True))
        at = max(end, at + 1)
    return parts[0] if len(parts) == 1 else _summed(*(np.concatenate(x) for x in zip(*parts)))


def _top(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams in order; of equally frequent ones the smaller number first."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Each language's most frequent n-grams, over all rows whose language isn't null.

    What comes to the driver is ``size`` numbers a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = own.setdefault(lang, [])
                found.append(count_grams(text.as_py()))
                if len(found) == _TOGETHER:  # summed now and then, so that memory stays small
                    found[:] = [_summed(*(np.concatenate(x) for x in zip(*found)))]
            for lang, found in own.items():
                grams, counts = _summed(*(np.concatenate(x) for x in zip(*found)))
                yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])

    labelled = docs.where(F.col(lang_column).isNotNull()).select(F.col(lang_column).cast("string"), text_column)
    counts = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in sorted(counts.withColumn("place", place).where(F.col("place") <= size).collect(), key=lambda r: (r.lang, r.place)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], text_column: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``: 1 for a profile met exactly, 0 for nothing in common.

    A null text, or one without letters, is ``und`` with score 0, as is every text if there
    are no profiles.  Equal distances go to the language that sorts first.  Added columns
    replace columns of the same name.
    """
    names = sorted(profiles)
    known = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
    places = np.full((len(names), len(known) + 1), -1, np.int64)
    for row, name in enumerate(names):
        places[row, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))
    schema = with_columns(docs, lang_pred="string", score="double")

    def judge(text: str | None) -> tuple[str, float]:
        grams = _top(*count_grams(text), size)
        if not names or not len(grams):
            return UNKNOWN, 0.0
        at = np.searchsorted(known, grams)
        at[known[np.minimum(at, len(known) - 1)] != grams] = len(known)
        place = places[:, at]
        away = np.where(place < 0, size, np.abs(place - np.arange(len(grams)))).sum(1)
        best = int(np.argmin(away))
        return names[best], 1 - float(away[best]) / (size * len(grams))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(t.as_py()) for t in batch.column(text_column)]
            new = {"lang_pred": pa.array([x for x, _ in found], pa.string()), "score": pa.array([x for _, x in found], pa.float64())}
            yield pa.record_batch([new[n] if n in new else batch.column(n) for n in schema.names], names=schema.names)

    return docs.mapInArrow(predict, schema)


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that nothing is learned from, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))
