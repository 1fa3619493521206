"""Document fingerprints: bottom-k sketches of word shingles, in Spark's own functions.

A sketch is the ``size`` smallest hashes of a text's distinct shingles, in order.  The sketch of two
texts together is the bottom of their sketches' union, so sketches of parts merge.  From two
sketches follow the share of shingles that the texts have in common, the share of one text
that the other contains, and how many distinct shingles each has.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
#: Neighbouring rows that are sorted together, and the most such ranges that are formed.
RANGE_ROWS = 1000
MOST_RANGES = 10_000
_SPACE = "[ \\t-\\r]+"


def word_hashes(text: Column) -> Column:
    """A hash of each word in lower case; null and blank texts have none."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _SPACE), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def with_sketch(df: DataFrame, text: str, name: str, shingle_words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> DataFrame:
    """``df`` with the sketch of a text column.  A text shorter than a shingle is one shingle."""
    words = F.col("__words")
    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - shingle_words),
        lambda at: F.xxhash64(*(F.get(words, at + i) for i in range(shingle_words))),
    )
    hashes = F.when(F.size(words) >= shingle_words, runs).when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
    df = df.withColumn("__words", word_hashes(F.col(text)))
    return df.withColumn(name, F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)).drop("__words")


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of all shingles that both texts have; 1 for two texts without any."""
    both = merged(a, b, size)
    return F.when(F.size(both) == 0, 1.0).otherwise(F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both))


def distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    reach = (F.element_at(sketch, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / reach)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` also has; 1 if ``a`` has none."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(sketch: Column) -> Column:
    """A sketch as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def _range_of(column: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` a value exceeds, found in two short steps."""
    step = max(1, int(len(bounds) ** 0.5))
    fixed = lambda values: F.from_json(F.lit(json.dumps(values)), "array<bigint>")
    below = lambda values: F.size(F.filter(values, lambda b: b < column))
    if not bounds:
        return F.lit(0)
    start = below(fixed(bounds[step - 1 :: step])) * step
    return start + below(F.slice(fixed(bounds), start + 1, step))


def with_next_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``text``, ``next_text`` and the ``sketch`` of both, for each row.

    The next document is the one with the next smaller id; after the smallest comes the largest.
    Rows are sorted in ranges of neighbouring ids.  Each range also gets, as a guest, the row
    that follows its last one.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    count = docs.count()
    ranges = min(MOST_RANGES, -(-count // RANGE_ROWS))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(docs.agg(F.percentile_approx("id", shares, 100 * ranges)).first()[0] or [])) if shares else []
    ranged = docs.withColumn("range", F.when(F.col("id").isNull(), -1).otherwise(_range_of(F.col("id"), bounds)))
    tops = ranged.groupBy("range").agg(F.max("id").alias("id")).orderBy(F.desc("range")).collect()  # a row for each range
    follows = [(top.range, after.id) for top, after in zip(tops, tops[1:] + tops[:1])]
    followers = docs.sparkSession.createDataFrame(follows, "range int, id " + docs.schema["id"].dataType.simpleString())
    first = docs.alias("d").join(F.broadcast(followers.alias("f")), F.expr("d.id <=> f.id"))
    guests = first.select("d.id", "d.text", "f.range", F.lit(True).alias("guest"))
    rows = ranged.select("id", "text", "range", F.lit(False).alias("guest")).union(guests)
    order = Window.partitionBy("range").orderBy("guest", F.desc("id"), F.xxhash64("text"))
    rows = with_sketch(rows.withColumn("next_text", F.lead("text").over(order)), "text", "sketch")
    return rows.withColumn("next_sketch", F.lead("sketch").over(order)).where("not guest").drop("guest", "range")


def edited_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every text and of a copy whose last third comes from the next document.

    Returns the id, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, the estimated
    resemblances ``near_edited`` and ``near_next``, ``kept`` (the share of the text's shingles that the
    edited text contains) and ``n_shingles``.  A null text is empty.  Null ids come last.
    """
    rows = with_next_text(docs, id_column, text_column)
    chars = F.length("text")
    third = F.floor(chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), chars - third), F.substring("next_text", F.lit(1), third))
    rows = with_sketch(rows.withColumn("edited", edited), "edited", "edited_sketch")
    own, other = F.col("sketch"), F.col("edited_sketch")
    return rows.select(
        F.col("id").alias(id_column),
        chars.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(own).alias("fingerprint"),
        as_text(other).alias("edited_fingerprint"),
        resemblance(own, other).alias("near_edited"),
        resemblance(own, F.col("next_sketch")).alias("near_next"),
        containment(own, other).alias("kept"),
        distinct_shingles(own).alias("n_shingles"),
    )
