"""Reducing a log of published versions to the current rows.

The daily panel is a publication log: the same ``(location, date)`` can be
published many times.  The current rows of a key are the rows with its
greatest publication time; exact repeats count once, and distinct rows that
share the greatest time are all kept.

Whole rows, with all 68 columns, are shuffled once, by key: there the exact
repeats of a key's versions are dropped and the latest ones picked.  All
versions of one key meet in one task, which holds each of them once.  The
number of tasks follows the number of rows: in memory a row takes some 1.7 KB,
ten times as much as in a shuffle, and tasks sized by the shuffle would spill.
All columns but the key and the version travel as one struct, which each step
copies as it is; one by one, every step would rebuild 62 wide decimals.
Rows can be dealt out by location and month instead of by key: then a location's
neighbouring days stay together, and as they are much alike, a shuffle takes
the same bytes for a row however many tasks there are.

Plan shape for some of the columns (two shuffles, both safe against hot keys):

1. drop exact repeats -- an aggregate with a map-side partial step, so a
   large group of exact copies collapses to one row per task before it
   shuffles.
2. ``rank() == 1`` over the key ordered by publication time -- Spark plans
   this as a partial ``WindowGroupLimit`` before the exchange and a final one
   after it, so each task only ships its locally latest versions of a key and
   a heavily republished key cannot pile up in one task.

Most analyses need a few of the 68 columns.  Given ``columns``, the reduction
carries only those, plus a 128-bit fingerprint of the whole row that decides
what an exact repeat is, so both shuffles move a handful of columns instead of
all of them.  The fingerprint is two independently seeded 64-bit hashes over
every value and a NULL mask (the mask keeps rows that differ only in which
column is NULL apart).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VERSION_KEY: tuple[str, ...] = ("location", "date")
VERSION_TIME = "last_updated"
#: Whole rows that a task sorts at once: about 80 MB with all 68 columns.
TASK_ROWS = 50_000


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of every column value and of the row's NULL mask."""
    cols = [F.col(c) for c in df.columns]
    mask = F.array(*[c.isNull() for c in cols])
    return [
        F.xxhash64(mask, *cols).alias("_fp1"),
        F.xxhash64(F.lit("row fingerprint"), mask, *reversed(cols)).alias("_fp2"),
    ]


def latest_versions(
    log: DataFrame,
    key: Sequence[str] = VERSION_KEY,
    version: str = VERSION_TIME,
    columns: Sequence[str] | None = None,
    as_set: bool = False,
    by_range: bool = False,
    together: Column | None = None,
) -> DataFrame:
    """Rows of ``log`` holding the greatest ``version`` of their ``key``, exact repeats once.

    NULL key values form one group (window partitions compare NULLs as equal).
    With ``columns``, only the key, the version and those columns are kept.
    With ``as_set`` as well, the result is the *set* of distinct kept rows:
    two current rows that differ only outside ``columns`` become one.  That
    is exact for analyses that only take maxima, minima or distinct values,
    and it lets the scan read just the kept columns.  Whole rows come out with
    neighbouring keys together, the last key column first, if ``by_range``.
    Given ``together``, a function of the key, whole rows that share its value
    come out of one task.
    """
    group = list(key)
    if columns is not None and as_set:
        keep = list(dict.fromkeys([*key, version, *columns]))
        distinct = log.select(*keep).dropDuplicates()
    elif columns is None:
        tasks = max(log.sparkSession.sparkContext.defaultParallelism, -(-log.count() // TASK_ROWS))
        others = [c for c in log.columns if c not in (*key, version)]
        packed = log.select(*key, version, *([F.struct(*others).alias("_others")] if others else []))
        if together is not None:
            packed, group = packed.withColumn("_together", together), ["_together", *key]
            dealt = packed.repartition(tasks, "_together")
        else:
            dealt = packed.repartitionByRange(tasks, *reversed(key)) if by_range else packed.repartition(tasks, *key)
        distinct = dealt.dropDuplicates()
    else:
        keep = list(dict.fromkeys([*key, version, *columns]))
        fingerprinted = log.select(*keep, *row_fingerprint(log))
        # Grouping on every kept column (not a subset plus first()) keeps the
        # aggregate hash-based: wide decimals in an aggregation buffer would
        # force a sort-based one.
        distinct = fingerprinted.dropDuplicates().drop("_fp1", "_fp2")
    ranked = distinct.withColumn(
        "_version_rank",
        F.rank().over(Window.partitionBy(*group).orderBy(F.col(version).desc())),
    )
    latest = ranked.where(F.col("_version_rank") == 1).drop("_version_rank")
    if columns is not None:
        return latest
    return latest.select(*[F.col("_others").getField(c).alias(c) if c in others else c for c in log.columns])


def current_rows(
    daily: DataFrame,
    columns: Sequence[str] | None = None,
    as_set: bool = False,
    by_range: bool = False,
    by_month: bool = False,
) -> DataFrame:
    """Current version of every ``(location, date)`` of the daily publication log.

    With ``columns``, only ``location``, ``date``, ``last_updated`` and those
    are kept; ``as_set`` and ``by_range`` are explained in :func:`latest_versions`.
    ``by_month`` keeps the whole rows of a location's month together, which takes
    the fewest bytes; a join by key that follows would have to deal them out again.
    """
    month = F.xxhash64("location", F.trunc("date", "month")) if by_month else None
    return latest_versions(daily, VERSION_KEY, VERSION_TIME, columns, as_set, by_range, month)


def country_rows(rows: DataFrame) -> DataFrame:
    """Rows that belong to a country: roll-ups (World, continents, income groups) have no continent."""
    return rows.where(F.col("continent").isNotNull())


def current_country_rows(
    daily: DataFrame, columns: Sequence[str] | None = None, as_set: bool = False
) -> DataFrame:
    """Current daily rows of countries: the input of the epidemic analyses."""
    if columns is not None and "continent" not in columns:
        columns = ["continent", *columns]
    return country_rows(current_rows(daily, columns, as_set))
