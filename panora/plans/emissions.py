"""The five annual emissions analyses and their base filters.

Each analysis takes *country-year rows* -- the annual table without world,
international-transport and uncoded rows (:func:`emissions_country_rows`) --
and returns a small report.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panora.operators.compare import compare_series
from panora.operators.grouping import best_row_per_group, top_groups
from panora.plans.duckdb_sql import COUNTRY_YEARS_CTE, exact_mean
from panora.sources.schemas import EMISSIONS_COLUMNS, EMISSIONS_ROLLUP_CODES
from panora.sources.tables import emissions_table


def emissions_country_rows(
    annual: DataFrame, exclude: Sequence[str] = EMISSIONS_ROLLUP_CODES
) -> DataFrame:
    """Drops world and international-transport rows, and rows without a code."""
    code = F.col("iso_code")
    return annual.where(code.isNotNull() & ~code.isin(*exclude))


def emissions_in_period(rows: DataFrame, start: int = 1950, end: int = 1980) -> DataFrame:
    """Rows of years ``start`` to ``end``, both included."""
    return rows.where(F.col("year").between(start, end))


def period_emissions(rows: DataFrame, start: int = 1950, end: int = 1980) -> DataFrame:
    """Sum and per-row mean of ``total`` over the period: always exactly one row."""
    return emissions_in_period(rows, start, end).agg(
        F.sum("total").alias("total_co2"), F.avg("total").alias("avg_co2")
    )


def top_emitters(rows: DataFrame, start: int = 1950, end: int = 1980, k: int = 3) -> DataFrame:
    """The k countries with the largest summed ``total`` in the period."""
    sums = emissions_in_period(rows, start, end).groupBy("country").agg(F.sum("total").alias("total_co2"))
    return top_groups(sums, [F.col("total_co2").desc_nulls_last(), F.col("country").asc()], k)


def peak_emission_year(
    rows: DataFrame,
    countries: Sequence[str] = ("USA", "Russia", "Germany"),
    start: int = 1950,
    end: int = 1980,
) -> DataFrame:
    """For each listed country, its whole row with the greatest ``total`` in the period.

    Ties go to the earliest year, then to the smallest remaining values in
    column order, so the answer is repeatable; a country whose totals are all
    NULL still gets a row.
    """
    picked = emissions_in_period(rows, start, end).where(F.col("country").isin(*countries))
    rest = [c for c in EMISSIONS_COLUMNS if c not in ("country", "year", "total")]
    order = [F.col("total").desc_nulls_last(), F.col("year").asc()] + [
        F.col(c).asc_nulls_last() for c in rest
    ]
    return (
        best_row_per_group(picked, ["country"], order)
        .select(*EMISSIONS_COLUMNS)
        .orderBy(F.col("total").desc_nulls_last(), F.col("country").asc())
    )


def lowest_emitters(rows: DataFrame, since: int = 1990, k: int = 5, skip_missing: bool = False) -> DataFrame:
    """The k countries with the smallest summed ``total`` from ``since`` on, with their mean.

    NULL sums come first: a country without data ranks as the lowest emitter,
    unless ``skip_missing`` leaves such countries out.
    """
    sums = (
        rows.where(F.col("year") >= since)
        .groupBy("country")
        .agg(F.sum("total").alias("total_co2"), F.avg("total").alias("avg_co2"))
    )
    if skip_missing:
        sums = sums.where(F.col("total_co2").isNotNull())
    return top_groups(sums, [F.col("total_co2").asc_nulls_first(), F.col("country").asc()], k)


def emission_gap(
    rows: DataFrame,
    left: str = "Russia",
    right: str = "USA",
    labels: Sequence[str] = ("RUS", "USA"),
    since: int = 1990,
) -> DataFrame:
    """Per year both countries have, the larger emitter's label and the absolute gap.

    The test is strict: a tie or a NULL total gives the right-hand label.
    """
    return compare_series(
        rows.where(F.col("year") >= since),
        entity="country",
        on="year",
        measure="total",
        left=left,
        right=right,
        labels=labels,
        leader_name="higher_emitter",
        gap_name="gap",
    ).orderBy("year")


# --- jobs over a tables folder ------------------------------------------------


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emissions_country_rows(emissions_table(spark, tables_dir))


def emissions_country_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rows(spark, tables_dir)


def emissions_in_period_job(
    spark: SparkSession, tables_dir: str, start: int = 1950, end: int = 1980
) -> DataFrame:
    return emissions_in_period(_rows(spark, tables_dir), start, end)


def period_emissions_job(spark: SparkSession, tables_dir: str, start: int = 1950, end: int = 1980) -> DataFrame:
    return period_emissions(_rows(spark, tables_dir), start, end)


def top_emitters_job(
    spark: SparkSession, tables_dir: str, start: int = 1950, end: int = 1980, k: int = 3
) -> DataFrame:
    return top_emitters(_rows(spark, tables_dir), start, end, k)


def peak_emission_year_job(
    spark: SparkSession,
    tables_dir: str,
    countries: Sequence[str] = ("USA", "Russia", "Germany"),
    start: int = 1950,
    end: int = 1980,
) -> DataFrame:
    return peak_emission_year(_rows(spark, tables_dir), countries, start, end)


def lowest_emitters_job(
    spark: SparkSession, tables_dir: str, since: int = 1990, k: int = 5, skip_missing: bool = False
) -> DataFrame:
    return lowest_emitters(_rows(spark, tables_dir), since, k, skip_missing)


def emission_gap_job(
    spark: SparkSession,
    tables_dir: str,
    left: str = "Russia",
    right: str = "USA",
    labels: Sequence[str] = ("RUS", "USA"),
    since: int = 1990,
) -> DataFrame:
    return emission_gap(_rows(spark, tables_dir), left, right, labels, since)


# --- DuckDB statements of the same results ----------------------------------

EMISSIONS_COUNTRY_ROWS_SQL = f"""
WITH {COUNTRY_YEARS_CTE}
SELECT * FROM country_years
"""

EMISSIONS_IN_PERIOD_SQL = f"""
WITH {COUNTRY_YEARS_CTE}
SELECT * FROM country_years WHERE year BETWEEN 1950 AND 1980
"""

PERIOD_EMISSIONS_SQL = f"""
WITH {COUNTRY_YEARS_CTE}
SELECT CAST(sum(total) AS DECIMAL(25,2)) AS total_co2, {exact_mean("total", 19)} AS avg_co2
FROM country_years WHERE year BETWEEN 1950 AND 1980
"""

TOP_EMITTERS_SQL = f"""
WITH {COUNTRY_YEARS_CTE}
SELECT country, CAST(sum(total) AS DECIMAL(25,2)) AS total_co2
FROM country_years WHERE year BETWEEN 1950 AND 1980
GROUP BY country ORDER BY total_co2 DESC NULLS LAST, country LIMIT 3
"""

PEAK_EMISSION_YEAR_SQL = f"""
WITH {COUNTRY_YEARS_CTE},
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY country
    ORDER BY total DESC NULLS LAST, year, iso_code NULLS LAST, coal NULLS LAST, oil NULLS LAST,
             gas NULLS LAST, cement NULLS LAST, flaring NULLS LAST, other NULLS LAST,
             per_capita NULLS LAST) AS rn
  FROM country_years
  WHERE year BETWEEN 1950 AND 1980 AND country IN ('USA', 'Russia', 'Germany'))
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1 ORDER BY total DESC NULLS LAST, country
"""

LOWEST_EMITTERS_SQL = f"""
WITH {COUNTRY_YEARS_CTE}
SELECT country, CAST(sum(total) AS DECIMAL(25,2)) AS total_co2, {exact_mean("total", 19)} AS avg_co2
FROM country_years WHERE year >= 1990
GROUP BY country ORDER BY total_co2 ASC NULLS FIRST, country LIMIT 5
"""

EMISSION_GAP_SQL = f"""
WITH {COUNTRY_YEARS_CTE},
l AS (SELECT year, total FROM country_years WHERE country = 'Russia' AND year >= 1990),
r AS (SELECT year, total FROM country_years WHERE country = 'USA' AND year >= 1990)
SELECT l.year AS year,
       CASE WHEN l.total > r.total THEN 'RUS' ELSE 'USA' END AS higher_emitter,
       CASE WHEN l.total > r.total THEN l.total - r.total ELSE r.total - l.total END AS gap
FROM l JOIN r ON l.year = r.year ORDER BY year
"""
