"""Per-entity time-series operators.

Every operator here first reduces its input to one row per ``(entity, day)``
with an aggregate (partial per task, so a heavily reported entity collapses
before the shuffle), and only then runs a window per entity.  The window
input of an entity is therefore bounded by the number of days it covers, not
by the number of rows published for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_index(date: Column) -> Column:
    """Days since 1970-01-01, for range frames measured in days."""
    return F.unix_date(date)


def per_day(df: DataFrame, entity: str, date: str, *aggs: Column) -> DataFrame:
    """One row per ``(entity, date)`` with the given aggregates."""
    return df.groupBy(entity, date).agg(*aggs)


def running_sum(daily: DataFrame, entity: str, date: str, value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the entity's days up to and including this one."""
    w = Window.partitionBy(entity).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn(name, F.sum(value).over(w))


def trailing_sum(daily: DataFrame, entity: str, date: str, value: str, days: int, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the ``days`` calendar days ending on this day."""
    w = Window.partitionBy(entity).orderBy(day_index(F.col(date))).rangeBetween(-(days - 1), 0)
    return daily.withColumn(name, F.sum(value).over(w))


def until_next(df: DataFrame, entity: str, date: str, day_name: str, step_days: int = 1) -> DataFrame:
    """Each row once for every ``step_days`` from its ``date`` to the entity's next date; ``day_name`` tells them apart.

    Takes one row per entity and date, and fills the gaps between them without a join.
    """
    following = F.lead(date).over(Window.partitionBy(entity).orderBy(date))
    last = F.coalesce(F.date_sub(following, step_days), F.col(date))
    return df.withColumn("_last", last).withColumn(
        day_name, F.explode(F.sequence(F.col(date), F.col("_last"), F.expr(f"INTERVAL {step_days} DAYS")))
    ).drop("_last")


def forward_fill(df: DataFrame, entity: str, order: str, value: str, name: str) -> DataFrame:
    """Adds ``name``: the last non-NULL ``value`` at or before each row of the entity."""
    w = Window.partitionBy(entity).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.last(value, ignorenulls=True).over(w))


def value_runs(daily: DataFrame, entity: str, date: str, value: str, length: str | None = None) -> DataFrame:
    """Maximal runs of consecutive rows (by date) with an equal ``value``.

    Returns ``entity, value, valid_from, valid_to, is_latest``; a later return
    to an earlier value starts a new run.  ``length`` names a column for the
    number of rows in each run.
    """
    w = Window.partitionBy(entity).orderBy(date)
    changed = F.coalesce(F.lag(value).over(w) != F.col(value), F.lit(True))
    marked = daily.withColumn("_run", F.sum(changed.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = marked.groupBy(entity, "_run").agg(
        F.first(value).alias(value), F.min(date).alias("valid_from"), F.max(date).alias("valid_to"),
        *([F.count("*").alias(length)] if length else []),
    )
    last_run = F.max("_run").over(Window.partitionBy(entity))
    return runs.withColumn("is_latest", F.col("_run") == last_run).select(
        entity, value, "valid_from", "valid_to", "is_latest", *([length] if length else [])
    )


def date_gaps(dates: DataFrame, entity: str, date: str, longer_than: int) -> DataFrame:
    """Stretches between consecutive distinct dates more than ``longer_than`` days apart.

    Returns ``entity, gap_start, gap_end, days``: the days strictly between the two dates.
    """
    distinct = dates.where(F.col(date).isNotNull()).select(entity, date).distinct()
    w = Window.partitionBy(entity).orderBy(date)
    paired = distinct.withColumn("_next", F.lead(date).over(w))
    gaps = paired.where(F.datediff("_next", date) > longer_than)
    return gaps.select(
        entity,
        F.date_add(date, 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", date) - 1).alias("days"),
    )
