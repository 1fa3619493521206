"""Rows packed into a few compressed binary rows, to shuffle much text or many hashes cheaply.

A shuffle of single rows costs some 20 bytes of overhead each.  Packed rows hold what one
task sends to one part as one compressed value; at any size of the input a part stays small,
because the number of parts follows the number of bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART_BYTES = 3 << 20
PACKED_ROWS = "part int, rows binary"


def part_count(docs: DataFrame, text: str = "text", part_bytes: int = PART_BYTES) -> int:
    """How many parts of about ``part_bytes`` of text the rows of ``docs`` make (1 at least)."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, -(-total // part_bytes))


def release_memory() -> None:
    """Gives back what Arrow kept of earlier batches, since a worker goes on to the next task or stage."""
    pa.default_memory_pool().release_unused()


def packed(batch: pa.RecordBatch | pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write(batch)
    return sink.getvalue().to_pybytes()


def unpacked(rows: pa.ChunkedArray) -> pa.Table:
    """All rows of the packed values, in one table."""
    return pa.concat_tables([pa.ipc.open_stream(x.as_buffer()).read_all() for x in rows])


def pack_rows(df: DataFrame, parts: int, *keys: str) -> DataFrame:
    """``df`` as packed rows, each row in the part that the hash of its ``keys`` names."""
    numbered = df.select(F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int").alias("__part"), *df.columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column(0).to_numpy(zero_copy_only=False)
            order = np.argsort(part, kind="stable")
            rows = batch.select(range(1, batch.num_columns)).take(pa.array(order))
            found, first = np.unique(part[order], return_index=True)
            ends = [*first[1:], len(order)]
            yield pa.record_batch(
                [pa.array(found, pa.int32()), pa.array([packed(rows.slice(a, b - a)) for a, b in zip(first, ends)], pa.binary())],
                names=["part", "rows"],
            )

    return numbered.mapInArrow(pack, PACKED_ROWS)


def blocks(batches: Iterator[pa.RecordBatch], size_of: Callable[[pa.RecordBatch], np.ndarray], limit: int) -> Iterator[pa.Table]:
    """All rows, in order, in tables of about ``limit`` each, by what ``size_of`` says of each row.

    A table ends with the row that reaches the limit, so one large row never waits for others.
    """
    held, full = [], 0
    for batch in batches:
        ends = full + np.cumsum(size_of(batch), dtype=np.int64)
        start = 0
        for row in np.flatnonzero(np.diff(ends // limit, prepend=full // limit)).tolist():
            yield pa.Table.from_batches([*held, batch.slice(start, row + 1 - start)])
            held, start = [], row + 1
        if start < batch.num_rows:
            held.append(batch.slice(start))
        full = int(ends[-1]) if len(ends) else full
    if held:
        yield pa.Table.from_batches(held)


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hands at most ``rows`` rows at a time to Python in what runs meanwhile; for rows of long arrays."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def text_sizes(column: str) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Bytes of each row's text, for :func:`blocks`."""
    return lambda batch: pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)


def squeezed(values: np.ndarray) -> bytes:
    """An array's bytes, compressed; sorted integers are best passed as differences."""
    return pa.compress(np.ascontiguousarray(values).tobytes(), codec="zstd", asbytes=True)


def expanded(value: bytes, count: int, dtype: str) -> np.ndarray:
    size = count * np.dtype(dtype).itemsize
    return np.frombuffer(pa.decompress(value, size, codec="zstd", asbytes=True), dtype) if count else np.empty(0, dtype)


def with_columns(df: DataFrame, **kinds: str) -> T.StructType:
    """The schema of ``df`` with columns added; an added column replaces one of its name."""
    kept = [f for f in df.schema.fields if f.name.lower() not in {k.lower() for k in kinds}]
    return T.StructType([*kept, *(T.StructField(k, T._parse_datatype_string(v)) for k, v in kinds.items())])
