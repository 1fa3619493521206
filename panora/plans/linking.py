"""Linking the two panels through their shared area codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panora.functions.calendar import year_month, year_range
from panora.operators.versions import country_rows, current_rows
from panora.plans.emissions import emissions_country_rows
from panora.plans.duckdb_sql import COUNTRY_YEARS_CTE, CURRENT_ROWS_CTE
from panora.sources.schemas import EMISSIONS_ROLLUP_CODES
from panora.sources.storage import run_folder, write_table
from panora.sources.tables import daily_table, emissions_table


def location_country_matching(daily_countries: DataFrame, annual: DataFrame) -> DataFrame:
    """Pairs each code with its daily location name and its emissions country name.

    Both sides are reduced to one row per code by an aggregate before a full
    outer join, so the join is between two code lists.
    """
    locations = (
        daily_countries.where(F.col("iso_code").isNotNull())
        .groupBy("iso_code")
        .agg(F.min("location").alias("location"))
    )
    countries = (
        annual.where(F.col("iso_code").isNotNull() & ~F.col("iso_code").isin(*EMISSIONS_ROLLUP_CODES))
        .groupBy("iso_code")
        .agg(F.min("country").alias("country"))
    )
    same = F.when(
        F.col("location").isNotNull() & F.col("country").isNotNull(),
        F.col("location") == F.col("country"),
    )
    return locations.join(countries, "iso_code", "full").select(
        "iso_code", "location", "country", same.alias("same_name")
    )


def covid_vs_emissions_2020(daily_countries: DataFrame, country_years: DataFrame) -> DataFrame:
    """2020 epidemic totals per code next to the change in its emissions from 2019 to 2020."""
    epidemic = (
        daily_countries.where(year_range(F.col("date"), 2020, 2020) & F.col("iso_code").isNotNull())
        .groupBy("iso_code")
        .agg(F.sum("new_cases").alias("cases_2020"), F.sum("new_deaths").alias("deaths_2020"))
    )
    totals = (
        country_years.where(F.col("year").isin(2019, 2020))
        .select("iso_code", "country", "year", "total")
        .distinct()
        .groupBy("iso_code")
        .agg(
            F.sum(F.when(F.col("year") == 2019, F.col("total"))).alias("emissions_2019"),
            F.sum(F.when(F.col("year") == 2020, F.col("total"))).alias("emissions_2020"),
        )
        .where(F.col("emissions_2019").isNotNull() & F.col("emissions_2020").isNotNull())
    )
    change = F.when(
        F.col("emissions_2019") != 0,
        (F.col("emissions_2020") - F.col("emissions_2019")).cast("double")
        / F.col("emissions_2019").cast("double")
        * 100.0,
    )
    return epidemic.join(totals, "iso_code").select(
        "iso_code", "cases_2020", "deaths_2020", "emissions_2019", "emissions_2020",
        change.alias("change_pct"),
    )


def country_profiles(daily_countries: DataFrame, annual: DataFrame) -> DataFrame:
    """One nested record per code: its names, its monthly epidemic figures, and its annual emissions.

    Both lists are in order of time and bounded by the panels' periods; a code that one panel lacks
    has an empty list for it.
    """
    monthly = daily_countries.where(F.col("date").isNotNull()).groupBy("iso_code", year_month(F.col("date")).alias("year_month")).agg(
        F.sum("new_cases").cast("decimal(38,2)").alias("cases"), F.sum("new_deaths").cast("decimal(38,2)").alias("deaths")
    )
    yearly = emissions_country_rows(annual).groupBy("iso_code", "year").agg(
        F.max("total").alias("total"), F.max("per_capita").alias("per_capita")
    )

    def listed(table: DataFrame, name: str) -> DataFrame:
        entry = F.struct(*[c for c in table.columns if c != "iso_code"])
        return table.groupBy("iso_code").agg(F.sort_array(F.collect_list(entry)).alias(name))

    names = location_country_matching(daily_countries, annual).drop("same_name")
    records = names.join(listed(monthly, "months"), "iso_code", "left").join(listed(yearly, "emissions"), "iso_code", "left")
    return records.withColumns({name: F.coalesce(name, F.array()) for name in ("months", "emissions")})


def location_country_matching_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = country_rows(current_rows(daily_table(spark, tables_dir), ["continent", "iso_code"], as_set=True))
    return location_country_matching(daily, emissions_table(spark, tables_dir))


def covid_vs_emissions_2020_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["continent", "iso_code", "new_cases", "new_deaths"]
    daily = country_rows(current_rows(daily_table(spark, tables_dir), columns))
    return covid_vs_emissions_2020(daily, emissions_country_rows(emissions_table(spark, tables_dir)))


def country_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes each country's record as one line of JSON, NULL fields and empty lists included, and returns them."""
    columns = ["continent", "iso_code", "new_cases", "new_deaths"]
    daily = country_rows(current_rows(daily_table(spark, tables_dir), columns))
    folder = run_folder(spark, "country_profiles")
    records = write_table(country_profiles(daily, emissions_table(spark, tables_dir)), f"{folder}/records")
    records.write.json(f"{folder}/json", ignoreNullFields=False)
    return records


LOCATION_COUNTRY_MATCHING_SQL = f"""
WITH {CURRENT_ROWS_CTE},
l AS (SELECT iso_code, min(location) AS location FROM country_rows WHERE iso_code IS NOT NULL GROUP BY 1),
c AS (SELECT iso_code, min(country) AS country FROM annual_emissions
      WHERE iso_code IS NOT NULL AND iso_code NOT IN ('XIT', 'WLD') GROUP BY 1)
SELECT coalesce(l.iso_code, c.iso_code) AS iso_code, l.location, c.country,
       CASE WHEN l.location IS NOT NULL AND c.country IS NOT NULL THEN l.location = c.country END
         AS same_name
FROM l FULL OUTER JOIN c ON l.iso_code = c.iso_code
"""

COVID_VS_EMISSIONS_2020_SQL = f"""
WITH {CURRENT_ROWS_CTE}, {COUNTRY_YEARS_CTE},
e AS (SELECT iso_code, sum(new_cases) AS cases_2020, sum(new_deaths) AS deaths_2020
      FROM country_rows WHERE year(date) = 2020 AND iso_code IS NOT NULL GROUP BY 1),
t AS (SELECT iso_code,
             CAST(sum(CASE WHEN year = 2019 THEN total END) AS DECIMAL(25,2)) AS emissions_2019,
             CAST(sum(CASE WHEN year = 2020 THEN total END) AS DECIMAL(25,2)) AS emissions_2020
      FROM (SELECT DISTINCT iso_code, country, year, total FROM country_years WHERE year IN (2019, 2020))
      GROUP BY 1)
SELECT e.iso_code, cases_2020, deaths_2020, emissions_2019, emissions_2020,
       CASE WHEN emissions_2019 <> 0
            THEN CAST(emissions_2020 - emissions_2019 AS DOUBLE) / CAST(emissions_2019 AS DOUBLE) * 100.0
       END AS change_pct
FROM e JOIN t ON e.iso_code = t.iso_code
WHERE emissions_2019 IS NOT NULL AND emissions_2020 IS NOT NULL
"""

COUNTRY_PROFILES_SQL = f"""
WITH {CURRENT_ROWS_CTE}, {COUNTRY_YEARS_CTE},
n AS ({LOCATION_COUNTRY_MATCHING_SQL}),
m AS (SELECT iso_code, strftime(date, '%Y-%m') AS year_month, sum(new_cases) AS cases, sum(new_deaths) AS deaths
      FROM country_rows WHERE date IS NOT NULL GROUP BY 1, 2),
e AS (SELECT iso_code, year, max(total) AS total, max(per_capita) AS per_capita FROM country_years GROUP BY 1, 2),
ml AS (SELECT iso_code, list([year_month, CAST(cases AS VARCHAR), CAST(deaths AS VARCHAR)] ORDER BY year_month) AS months FROM m GROUP BY 1),
el AS (SELECT iso_code, list([CAST(year AS VARCHAR), CAST(total AS VARCHAR), CAST(per_capita AS VARCHAR)] ORDER BY year) AS emissions FROM e GROUP BY 1)
SELECT iso_code, location, country, coalesce(months, []) AS months, coalesce(emissions, []) AS emissions
FROM n LEFT JOIN ml USING (iso_code) LEFT JOIN el USING (iso_code)
"""
