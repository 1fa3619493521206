"""Where written tables go, and how they are written.

Jobs that publish tables write them under a shared folder named by the
session: ``spark.checkpoint.dir`` when it is set, else, on a single machine, the SQL
warehouse folder.  Every run writes into a folder of its own
(``<root>/panora/<job>/<run id>``), so a run never deletes or overwrites what
an earlier run wrote; reading a written table back also cuts the lineage of
what follows.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def output_root(spark: SparkSession) -> str:
    """The shared folder the session names for written data.

    On one machine the warehouse folder stands in for it.  A cluster must name one: there the
    default warehouse is local to each machine, and executors would not see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not re.match(r"local(\[|$)", spark.conf.get("spark.master", "local")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_run_id() -> str:
    """A fresh run identifier that sorts by start time."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:10]}"


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job``; fresh unless ``run_id`` names an earlier run."""
    return f"{output_root(spark)}/panora/{job}/{run_id or new_run_id()}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as Parquet to a new folder and returns the written table.

    The folder must not exist yet: nothing already stored is replaced.  Zstandard takes about half
    the bytes of Spark's default compression for the wide daily rows.
    """
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _announcements(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema("number long, folder string").parquet(f"{root}/finished")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def announce(spark: SparkSession, root: str, folder: str) -> None:
    """Notes in ``root`` that ``folder`` is finished, after all that were announced before it."""
    before = _announcements(spark, root)
    last = before.agg(F.max("number")).first()[0] if before is not None else None
    note = spark.range(1).select(F.lit((last or 0) + 1).cast("long").alias("number"), F.lit(folder).alias("folder"))
    note.write.mode("append").parquet(f"{root}/finished")


def announced(spark: SparkSession, root: str) -> str | None:
    """The folder announced last in ``root``, if any; clocks play no part in that."""
    notes = _announcements(spark, root)
    last = notes.orderBy(F.desc("number"), F.desc("folder")).first() if notes is not None else None
    return last and last["folder"]
