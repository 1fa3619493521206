"""Approximate and sampled views of the daily panel, for very large panels.

Sketch-based aggregates (HyperLogLog++ for distinct counts, Greenwald-Khanna
for quantiles) keep a fixed-size state per group, merge partial states across
tasks and never hold a group's values in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panora.operators.versions import country_rows, current_rows
from panora.sources.schemas import DAILY_PREVIEW_COLUMNS
from panora.sources.tables import daily_table


def approx_distinct_locations_per_continent(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct locations per continent (HyperLogLog++)."""
    return rows.groupBy("continent").agg(
        F.approx_count_distinct("location", rsd).alias("countries")
    )


def approx_new_cases_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily new cases per continent.

    Each result is one of the values; its rank error is at most 1/accuracy.
    """
    q = F.percentile_approx("new_cases", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.where(F.col("new_cases").isNotNull())
        .groupBy("continent")
        .agg(q.alias("_q"))
        .select(
            "continent",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def heavy_locations(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Locations holding at least ``share`` of all rows, with their row counts.

    Per-location counts are an aggregate with a partial step (one row per
    location per task), and the table's row count is a scalar subquery, so
    neither a sketch nor a cross join is needed and the counts are exact.
    """
    total = log.select(F.count(F.lit(1))).scalar()
    counts = log.groupBy("location").agg(F.count(F.lit(1)).alias("rows_est"))
    return counts.where(F.col("rows_est") >= F.lit(share) * total)


def location_draw(location, seed: int):
    """A pseudo-random number in [0, 1) per location name, fixed by ``seed``."""
    return F.pmod(F.xxhash64(F.lit(seed), location), F.lit(1 << 31)) / F.lit(float(1 << 31))


def location_sample_by_continent(rows: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Every country row of a sample of whole locations, each drawn with probability ``fraction``.

    The draw hashes the location name with the seed, so it is independent per
    location, repeatable for a seed, and needs no shuffle or lookup table.
    """
    chosen = rows.where(location_draw(F.col("location"), seed) < fraction)
    rest = [c for c in chosen.columns if c not in DAILY_PREVIEW_COLUMNS]
    return chosen.select(*DAILY_PREVIEW_COLUMNS, *rest)


# --- jobs over a tables folder ------------------------------------------------


def _country(spark: SparkSession, tables_dir: str, columns=None, as_set: bool = False) -> DataFrame:
    return country_rows(current_rows(daily_table(spark, tables_dir), columns, as_set))


def approx_distinct_locations_per_continent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_locations_per_continent(_country(spark, tables_dir, ["continent"], as_set=True))


def approx_new_cases_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_new_cases_quantiles(_country(spark, tables_dir, ["continent", "new_cases"]))


def approx_heavy_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_locations(daily_table(spark, tables_dir))


def location_sample_by_continent_job(
    spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Samples whole locations; drawing on the raw log first gives the same rows and
    sends only the sampled locations through the version reduction."""
    daily = daily_table(spark, tables_dir)
    drawn = daily.where(location_draw(F.col("location"), seed) < fraction)
    return location_sample_by_continent(country_rows(current_rows(drawn)), fraction, seed)
