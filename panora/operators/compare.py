"""Comparing two series of one panel: who leads, and by how much."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_series(
    df: DataFrame,
    entity: str,
    on: str,
    measure: str,
    left: str,
    right: str,
    labels: Sequence[str],
    leader_name: str,
    gap_name: str,
) -> DataFrame:
    """Pairs each ``left`` row with each ``right`` row sharing ``on`` (an inner equi-join).

    The leader is ``labels[0]`` when the left measure is strictly greater, else
    ``labels[1]`` (ties and NULLs go right); the gap is the leader's measure
    minus the other's, NULL when either is NULL.  Repeated rows multiply and
    keys missing on either side are absent, as in any inner join.  Both sides
    are slices of one entity, so Spark's adaptive planner sees their real size
    and broadcasts only when it is small.
    """
    lhs = df.where(F.col(entity) == left).select(F.col(on), F.col(measure).alias("_left"))
    rhs = df.where(F.col(entity) == right).select(F.col(on), F.col(measure).alias("_right"))
    left_wins = F.col("_left") > F.col("_right")
    return lhs.join(rhs, on, "inner").select(
        F.col(on),
        F.when(left_wins, F.lit(labels[0])).otherwise(F.lit(labels[1])).alias(leader_name),
        F.when(left_wins, F.col("_left") - F.col("_right"))
        .otherwise(F.col("_right") - F.col("_left"))
        .alias(gap_name),
    )
