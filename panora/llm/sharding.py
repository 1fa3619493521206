"""Shards of near-equal size by a k-d tree over documents' metadata.

All documents are one box at first.  A box that is to give several shards is cut along its widest
dimension at the weighted median (or the share of bytes that its two sides need), until each box
holds a shard's bytes.  The medians are found by counting: Spark sums bytes in a few thousand bins
a box, then looks into the bin that the cut falls in, until the rest is too small to matter.  Only
those sums reach the session.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panora.sources.storage import run_folder, write_table

SHARDS = 40
ROW_BYTES = 16
#: A cut may miss its share by this part of a shard's bytes, or by half a group of equal texts.
TOLERANCE = 0.002
#: Groups of equal texts above this part of a shard's bytes may be cut.
LARGE_GROUP = 0.03
#: Rows numbered together when places in a shard are given out.
NUMBERED_ROWS = 2000
#: Bins in which a pass sums a box's bytes, and the keys that rows with equal texts may have.
BINS, GROUP = 4096, 2**10


def _key(value: Column, low: float, width: float) -> Column:
    """A value as a number that sorts like it; equal texts stay next to each other, then ids decide."""
    place = F.floor((value - low) / width * (2**20 - 1)) if width else F.lit(0)
    text, row = (F.pmod(F.xxhash64(*x), F.lit(2**bits)) for x, bits in ((("text_crc32", "size"), 30), (("id",), 10)))
    return (place * 2**40 + text * GROUP + row).cast("long")


def _with_boxes(points: DataFrame, values: dict[int, tuple[int, ...]], names: str, how: str = "inner") -> DataFrame:
    """``points`` with columns of whole numbers that each box, one of at most as many as shards, has."""
    rows = ", ".join(f"({', '.join(f'{v}L' for v in (box, *row))})" for box, row in values.items())
    return points.join(F.broadcast(points.sparkSession.sql(f"SELECT * FROM VALUES {rows} AS boxes(box, {names})")), "box", how)


def _cut_boxes(points: DataFrame, boxes: dict[int, int], axes: range, shard: float) -> DataFrame:
    """Cuts all ``boxes`` in two, each at the share of bytes that its sides' shards need.

    ``boxes`` holds the number of shards by the first of them; the sides take a box's place there and in ``points``.
    Each pass sums bytes in equal bins between two keys of a box, then goes on in the bin that the cut falls in.
    """
    keys = F.col("keys")
    spans = points.groupBy("box").agg(
        F.sum("size").alias("bytes"), *(F.max(keys[a]).alias(f"high{a}") for a in axes), *(F.min(keys[a]).alias(f"low{a}") for a in axes)
    )
    wanted, open_, cuts = {}, {}, {}
    for row in spans.collect():
        if (shards := boxes[row.box]) > 1:
            axis = max(axes, key=lambda a: row[f"high{a}"] - row[f"low{a}"])
            low = row[f"low{axis}"] // GROUP * GROUP
            open_[row.box] = axis, low, ((row[f"high{axis}"] - low) // GROUP // BINS + 1) * GROUP
            wanted[row.box] = row.bytes * (shards // 2) / shards
    while open_:
        rows = _with_boxes(points, open_, "axis, low, width").select("box", "size", "width", (keys[F.col("axis")] - F.col("low")).alias("place"))
        sums: dict[int, list] = {box: [] for box in open_}
        inside = rows.where("place >= 0").selectExpr("box", "place div width AS bin", "size").where(F.col("bin") < BINS)
        for row in inside.groupBy("box", "bin").agg(F.sum("size").alias("bytes")).collect():
            sums[row.box].append((row.bin, row.bytes))
        for box, (axis, low, width) in list(open_.items()):
            for place, size in sorted(sums[box]):
                if size > wanted[box]:
                    break
                wanted[box] -= size
            low += place * width
            if size <= TOLERANCE * shard or width == 1 or width == GROUP and size <= LARGE_GROUP * shard:
                cuts[box] = axis, low + (wanted[box] > size / 2) * width, boxes[box] // 2
                del open_[box]
            else:
                open_[box] = axis, low, 1 if width == GROUP else ((width // GROUP - 1) // BINS + 1) * GROUP
    if not cuts:
        return points
    for box, (_, _, half) in cuts.items():
        boxes[box], boxes[box + half] = half, boxes[box] - half
    side = F.when(keys[F.col("axis")] >= F.col("cut"), F.col("half")).otherwise(0)
    return _with_boxes(points, cuts, "axis, cut, half", "left").withColumn("box", F.col("box") + side).drop("axis", "cut", "half")


def assign_shards(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shards: int = SHARDS) -> DataFrame:
    """The id, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard`` of every row.

    The law is ``bytes``: sizes are near equal.  A row's size is its text's UTF-8 bytes and 16 more, a null
    text has none.  Dimensions are the size's logarithm, bytes a character (scripts differ in it), and
    the text's checksum.  Rows with equal texts share a shard unless a cut has to go through a
    group that holds more than 3 % of a shard's bytes.  ``slot`` numbers a shard's rows from 0; ``grown_shard``
    is null, since one more shard moves the cuts.
    """
    text = F.coalesce(text_column, F.lit(""))
    size = F.octet_length(text).cast("long")
    rows = docs.select(
        F.col(id_column).alias("id"), (size + ROW_BYTES).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        (size / F.greatest(F.length(text), F.lit(1))).alias("density"),
    )
    folder = run_folder(docs.sparkSession, "shards")
    rows = write_table(rows, f"{folder}/rows")
    values = [F.log2("size"), F.col("density"), F.col("text_crc32").cast("double")]
    ends = rows.agg(F.count("*"), F.sum("size"), *(f(v) for v in values for f in (F.min, F.max))).first()
    boxes = {0: shards}
    rows = rows.withColumn("box", F.lit(0).cast("long"))
    if ends[0]:
        keys = F.array(*(_key(v, ends[2 + 2 * i], ends[3 + 2 * i] - ends[2 + 2 * i]) for i, v in enumerate(values)))
        rows = rows.withColumn("keys", keys)
        for level in range((shards - 1).bit_length()):
            rows = write_table(_cut_boxes(rows, boxes, range(len(values)), ends[1] / shards), f"{folder}/level{level}")
    rows = rows.withColumnRenamed("box", "shard")
    part = F.pmod(F.xxhash64("id", "text_crc32"), F.lit(max(1, ends[0] // (shards * NUMBERED_ROWS)))).cast("int")
    rows = rows.withColumn("part", part)
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32")) - 1
    return rows.withColumn("place", place).join(counts.withColumn("before", before).drop("n"), ["shard", "part"]).select(
        F.col("id").alias(id_column), "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
        (F.col("before") + F.col("place")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
