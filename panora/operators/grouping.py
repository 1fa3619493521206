"""General grouping operators: member counts and top-k reports.

All of them are plain aggregates, so Spark computes partial results in every
task before the shuffle; a hot group costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_members(df: DataFrame, group: str, member: str, name: str) -> DataFrame:
    """Number of distinct ``member`` values per ``group`` (a NULL member counts as one)."""
    return df.select(group, member).distinct().groupBy(group).count().withColumnRenamed("count", name)


def top_groups(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; ties at the cut follow the order, nothing else.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps
    its own k best rows, so no full sort or single-task gather of the input.
    """
    return df.orderBy(*order).limit(k)


def top_per_group(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every partition in ``order``, numbered 1..k without gaps.

    The ``row_number() <= k`` filter plans as a partial ``WindowGroupLimit``
    before the exchange, so each task ships at most k rows per group.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def best_row_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per group: the first in ``order``."""
    return top_per_group(df, partition, order, 1, "_best").drop("_best")


def split_dense_rank(
    df: DataFrame, group: str, value: str, name: str = "rank", buckets: int = 64, accuracy: int = 10_000
) -> DataFrame:
    """Adds ``name``: the dense rank of ``value`` (descending) within ``group``, without sorting a group in one task.

    The group's distinct values are cut into range buckets at approximate
    quantiles (a fixed-size sketch per group), ranked inside each (group,
    bucket), and shifted by the number of distinct values in the higher
    buckets.  Equal values always share a bucket, so the ranks are exact;
    only the bucket sizes are approximate.  Rows with a NULL value get NULL.
    """
    values = df.select(group, value).where(F.col(value).isNotNull()).distinct()
    cuts = [i / buckets for i in range(1, buckets)]
    splits = values.groupBy(group).agg(
        F.array_distinct(F.percentile_approx(value, cuts, accuracy)).alias("_splits")
    )
    tagged = values.join(splits, group).select(
        group, value, F.size(F.filter("_splits", lambda s: s > F.col(value))).alias("_bucket")
    )
    local = tagged.withColumn(
        "_local", F.dense_rank().over(Window.partitionBy(group, "_bucket").orderBy(F.col(value).desc()))
    )
    sizes = tagged.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranks = local.join(offsets, [group, "_bucket"]).select(
        group, value, (F.col("_local") + F.col("_offset")).cast("int").alias(name)
    )
    return df.join(ranks, [group, value], "left")
