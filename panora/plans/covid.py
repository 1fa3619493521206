"""The eight daily epidemic analyses and their base filter.

Each analysis takes *current country rows* -- the output of
:func:`panora.operators.versions.current_country_rows` -- and returns a small
report.  The ``*_job`` functions load the daily table from a tables folder,
reduce it and run the analysis with the given parameters.

Filters on ``location`` or ``date`` are partition keys of the version window,
so Catalyst pushes them below it and into the Parquet scan; calendar years are
therefore written as date ranges, which Parquet can prune on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panora.functions.calendar import year_month, year_range
from panora.operators.grouping import count_members, top_groups
from panora.operators.versions import country_rows, current_country_rows
from panora.plans.duckdb_sql import CURRENT_ROWS_CTE, exact_mean
from panora.sources.schemas import DAILY_PREVIEW_COLUMNS
from panora.sources.tables import daily_table


def covid_country_rows(daily: DataFrame) -> DataFrame:
    """Every daily row with a continent; roll-ups (World, continents, income groups) go.

    Revised and repeated rows are kept as they are; only the NULL continent marks a roll-up.
    """
    return country_rows(daily)


def countries_per_continent(rows: DataFrame) -> DataFrame:
    """Distinct locations per continent, largest first."""
    return count_members(rows, "continent", "location", "countries").orderBy(
        F.col("countries").desc(), F.col("continent").asc()
    )


def deaths_per_year(rows: DataFrame) -> DataFrame:
    """Sum of new deaths per calendar year; a NULL date forms its own year."""
    return (
        rows.groupBy(F.year("date").alias("year"))
        .agg(F.sum("new_deaths").alias("deaths"))
        .orderBy(F.col("deaths").desc_nulls_last(), F.col("year").asc())
    )


def top_continents(rows: DataFrame, year: int = 2022, k: int = 2) -> DataFrame:
    """The k continents with most new cases in a year; deaths break ties."""
    in_year = rows.where(year_range(F.col("date"), year, year))
    sums = in_year.groupBy("continent").agg(
        F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths")
    )
    return top_groups(
        sums,
        [F.col("cases").desc_nulls_last(), F.col("deaths").desc_nulls_last(), F.col("continent").asc()],
        k,
    )


def top_countries_by_cases(rows: DataFrame, year: int = 2021, k: int = 5) -> DataFrame:
    """The k locations with most new cases in a calendar year."""
    sums = (
        rows.where(year_range(F.col("date"), year, year))
        .groupBy("location")
        .agg(F.sum("new_cases").alias("cases"))
    )
    return top_groups(sums, [F.col("cases").desc_nulls_last(), F.col("location").asc()], k)


def top_countries_by_deaths(rows: DataFrame, year: int = 2021, k: int = 3) -> DataFrame:
    """The k locations with most new deaths in a calendar year."""
    sums = (
        rows.where(year_range(F.col("date"), year, year))
        .groupBy("location")
        .agg(F.sum("new_deaths").alias("deaths"))
    )
    return top_groups(sums, [F.col("deaths").desc_nulls_last(), F.col("location").asc()], k)


def first_half_window(years: Sequence[int]):
    """Condition: the date lies between 1 January and 30 June of one of ``years``."""
    cond = F.lit(False)
    for y in years:
        cond = cond | F.col("date").between(F.lit(dt.date(y, 1, 1)), F.lit(dt.date(y, 6, 30)))
    return cond


def first_half_deaths(
    rows: DataFrame, location: str = "Brazil", years: Sequence[int] = (2020, 2021)
) -> DataFrame:
    """Sum and daily mean of one location's deaths from 1 January to 30 June, per year.

    The mean is over days with a value, not over calendar days.
    """
    half = rows.where((F.col("location") == location) & first_half_window(years))
    return (
        half.groupBy(F.concat(F.lit("1/"), F.year("date").cast("string")).alias("semester"))
        .agg(F.sum("new_deaths").alias("sum_deaths"), F.avg("new_deaths").alias("avg_deaths"))
        .orderBy(F.col("semester").desc())
    )


def monthly_cases_and_vaccinations(rows: DataFrame, location: str = "Brazil") -> DataFrame:
    """Monthly new cases and new vaccinations of one location; months without rows are absent."""
    return (
        rows.where(F.col("location") == location)
        .groupBy(year_month(F.col("date")).alias("year_month"))
        .agg(
            F.sum("new_cases").alias("cases"),
            F.sum("new_vaccinations").alias("vaccinations"),
        )
        .orderBy(F.col("year_month").asc_nulls_first())
    )


def mean_median_age(rows: DataFrame) -> DataFrame:
    """Mean of ``median_age`` over each continent's daily rows (row-weighted)."""
    return (
        rows.groupBy("continent")
        .agg(F.avg("median_age").alias("avg_age"))
        .orderBy(F.col("continent").asc())
    )


# --- jobs over a tables folder ------------------------------------------------


# Columns the eight analyses read; the version reduction carries only these.
COVID_COLUMNS = ("continent", "location", "date", "new_cases", "new_deaths", "new_vaccinations", "median_age")


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_country_rows(daily_table(spark, tables_dir), COVID_COLUMNS)


def covid_country_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country rows of the stored daily table, all 68 columns (preview columns first)."""
    kept = covid_country_rows(daily_table(spark, tables_dir))
    rest = [c for c in kept.columns if c not in DAILY_PREVIEW_COLUMNS]
    return kept.select(*DAILY_PREVIEW_COLUMNS, *rest)


def countries_per_continent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    # distinct locations only: the reduction may treat current rows as a set
    rows = current_country_rows(daily_table(spark, tables_dir), ["continent"], as_set=True)
    return countries_per_continent(rows)


def deaths_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deaths_per_year(_rows(spark, tables_dir))


def top_continents_job(spark: SparkSession, tables_dir: str, year: int = 2022, k: int = 2) -> DataFrame:
    return top_continents(_rows(spark, tables_dir), year, k)


def top_countries_by_cases_job(
    spark: SparkSession, tables_dir: str, year: int = 2021, k: int = 5
) -> DataFrame:
    return top_countries_by_cases(_rows(spark, tables_dir), year, k)


def top_countries_by_deaths_job(
    spark: SparkSession, tables_dir: str, year: int = 2021, k: int = 3
) -> DataFrame:
    return top_countries_by_deaths(_rows(spark, tables_dir), year, k)


def first_half_deaths_job(
    spark: SparkSession, tables_dir: str, location: str = "Brazil", years: Sequence[int] = (2020, 2021)
) -> DataFrame:
    return first_half_deaths(_rows(spark, tables_dir), location, years)


def monthly_cases_and_vaccinations_job(
    spark: SparkSession, tables_dir: str, location: str = "Brazil"
) -> DataFrame:
    return monthly_cases_and_vaccinations(_rows(spark, tables_dir), location)


def mean_median_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_median_age(_rows(spark, tables_dir))


# --- DuckDB statements of the same results ----------------------------------

COUNTRIES_PER_CONTINENT_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT continent, count(*)::BIGINT AS countries
FROM (SELECT DISTINCT continent, location FROM country_rows)
GROUP BY continent ORDER BY countries DESC, continent
"""

DEATHS_PER_YEAR_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT CAST(year(date) AS INTEGER) AS year, sum(new_deaths) AS deaths
FROM country_rows GROUP BY 1 ORDER BY deaths DESC NULLS LAST, year
"""

TOP_CONTINENTS_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT continent, sum(new_cases) AS cases, sum(new_deaths) AS deaths
FROM country_rows WHERE year(date) = 2022
GROUP BY continent
ORDER BY cases DESC NULLS LAST, deaths DESC NULLS LAST, continent LIMIT 2
"""

TOP_COUNTRIES_BY_CASES_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT location, sum(new_cases) AS cases
FROM country_rows WHERE year(date) = 2021
GROUP BY location ORDER BY cases DESC NULLS LAST, location LIMIT 5
"""

TOP_COUNTRIES_BY_DEATHS_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT location, sum(new_deaths) AS deaths
FROM country_rows WHERE year(date) = 2021
GROUP BY location ORDER BY deaths DESC NULLS LAST, location LIMIT 3
"""

FIRST_HALF_DEATHS_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT '1/' || CAST(year(date) AS VARCHAR) AS semester, sum(new_deaths) AS sum_deaths,
       {exact_mean("new_deaths", 34)} AS avg_deaths
FROM country_rows
WHERE location = 'Brazil'
  AND (date BETWEEN DATE '2020-01-01' AND DATE '2020-06-30'
       OR date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30')
GROUP BY 1 ORDER BY semester DESC
"""

MONTHLY_CASES_AND_VACCINATIONS_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT strftime(date, '%Y-%m') AS year_month, sum(new_cases) AS cases,
       sum(new_vaccinations) AS vaccinations
FROM country_rows WHERE location = 'Brazil'
GROUP BY 1 ORDER BY year_month NULLS FIRST
"""

MEAN_MEDIAN_AGE_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT continent, {exact_mean("median_age", 34)} AS avg_age
FROM country_rows GROUP BY continent ORDER BY continent
"""

COVID_COUNTRY_ROWS_SQL = """
SELECT iso_code, continent, location, date, total_cases, new_cases, total_deaths,
       new_deaths, tests_units, population, last_updated
FROM daily_panel WHERE continent IS NOT NULL
"""
