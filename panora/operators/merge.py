"""Key-based merges of a delivery into a table (upsert without a table format).

``upsert`` replaces every target row whose key occurs in the source and adds
the source rows: a join marks the target rows whose key the source holds, and
the others are kept.  The source is reduced to one row per key first, so
applying the same source twice gives the same table.  The two steps can be
taken one by one, to see what a merge replaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panora.operators.grouping import best_row_per_group


def latest_per_key(source: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One source row per key: the first in ``order`` (a per-key limit, partial before the shuffle)."""
    return best_row_per_group(source, list(key), list(order))


def mark_replaced(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """``target`` with ``replaced``: whether ``source``, which holds one row per key, has the row's key.

    The keys are dealt out before the join, so that Spark knows how many there are when it picks
    one; a target that is dealt out by key already stays where it is.
    """
    keys = source.select(*key, F.lit(True).alias("_found")).repartition(*key)
    return target.join(keys, list(key), "left").select(*target.columns, F.col("_found").isNotNull().alias("replaced"))


def replace_marked(marked: DataFrame, source: DataFrame) -> DataFrame:
    """The rows that :func:`mark_replaced` leaves unmarked, plus every ``source`` row."""
    return marked.where(~F.col("replaced")).drop("replaced").unionByName(source, allowMissingColumns=True)


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in ``source``, plus every ``source`` row.

    ``source`` must hold one row per key.  Target rows with a NULL key part
    never match and stay.  Columns missing on one side are NULL.
    """
    return replace_marked(mark_replaced(target, source, key), source)
