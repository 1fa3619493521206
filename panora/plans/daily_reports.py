"""Further reports on the daily panel: calendar roll-ups, rankings and comparisons.

Inputs are current rows (:func:`panora.operators.versions.current_rows`); the
reports that speak of countries take current *country* rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panora.functions.calendar import week_start, year_month, year_range
from panora.operators.compare import compare_series
from panora.operators.grouping import best_row_per_group, top_per_group
from panora.operators.versions import country_rows, current_rows
from panora.plans.covid import first_half_window
from panora.plans.duckdb_sql import CURRENT_ROWS_CTE, exact_mean
from panora.sources.schemas import CONTINENT_COLUMNS
from panora.sources.tables import daily_table


def deaths_per_year_by_continent(rows: DataFrame) -> DataFrame:
    """New deaths per continent and calendar year of country rows; NULL dates give year NULL."""
    return (
        rows.groupBy("continent", F.year("date").alias("year"))
        .agg(F.sum("new_deaths").alias("deaths"))
        .orderBy("continent", "year")
    )


def top_countries_per_continent(rows: DataFrame, year: int = 2021, k: int = 3) -> DataFrame:
    """The k locations with most new cases in each continent for one year, ranked 1..k."""
    sums = (
        rows.where(year_range(F.col("date"), year, year))
        .groupBy("continent", "location")
        .agg(F.sum("new_cases").alias("cases"))
    )
    ranked = top_per_group(
        sums, ["continent"], [F.col("cases").desc_nulls_last(), F.col("location").asc()], k
    )
    return ranked.select("continent", "location", "cases", "rank").orderBy("continent", "rank")


def half_year_comparison_all(rows: DataFrame, years: Sequence[int] = (2020, 2021)) -> DataFrame:
    """Deaths from 1 January to 30 June of each chosen year, for every location."""
    return (
        rows.where(first_half_window(years))
        .groupBy("location", F.concat(F.lit("1/"), F.year("date").cast("string")).alias("semester"))
        .agg(F.sum("new_deaths").alias("sum_deaths"), F.avg("new_deaths").alias("avg_deaths"))
        .orderBy("location", "semester")
    )


def monthly_location_totals(rows: DataFrame) -> DataFrame:
    """Monthly new cases, deaths and vaccinations for every location (roll-ups included)."""
    return (
        rows.where(F.col("date").isNotNull())
        .groupBy("location", year_month(F.col("date")).alias("year_month"))
        .agg(
            F.sum("new_cases").alias("cases"),
            F.sum("new_deaths").alias("deaths"),
            F.sum("new_vaccinations").alias("vaccinations"),
        )
        .orderBy("location", "year_month")
    )


def weekly_location_totals(rows: DataFrame) -> DataFrame:
    """Weekly (Monday-based) new cases, deaths and vaccinations for every location."""
    return (
        rows.where(F.col("date").isNotNull())
        .groupBy("location", week_start(F.col("date")).alias("week_start"))
        .agg(
            F.sum("new_cases").alias("cases"),
            F.sum("new_deaths").alias("deaths"),
            F.sum("new_vaccinations").alias("vaccinations"),
        )
    )


def growth_rate_weekly(rows: DataFrame) -> DataFrame:
    """Week-over-week growth of new cases per location.

    The previous week is matched by its start date, so a missing week gives
    NULL rather than the last week that happens to exist.
    """
    weekly = weekly_location_totals(rows).select("location", "week_start", "cases")
    by_week = Window.partitionBy("location").orderBy("week_start")
    adjacent = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    joined = weekly.withColumn("prev_cases", F.when(adjacent, F.lag("cases").over(by_week)))
    growth = F.when(
        F.col("prev_cases") > 0,
        F.col("cases").cast("double") / F.col("prev_cases").cast("double") - 1,
    )
    return joined.select("location", "week_start", "cases", "prev_cases", growth.alias("growth"))


def peak_day_per_location(rows: DataFrame) -> DataFrame:
    """Each location's day with the most new cases, ties to the earliest date."""
    valid = rows.where(F.col("date").isNotNull() & F.col("new_cases").isNotNull())
    best = best_row_per_group(
        valid.select("location", "date", "new_cases"),
        ["location"],
        [F.col("new_cases").desc(), F.col("date").asc()],
    )
    return best.orderBy("location")


def case_fatality_ratio(rows: DataFrame) -> DataFrame:
    """Reported deaths per reported case of each country location over the whole period."""
    sums = rows.groupBy("location").agg(
        F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths")
    )
    cfr = F.when(F.col("cases") > 0, F.col("deaths").cast("double") / F.col("cases").cast("double"))
    return sums.withColumn("cfr", cfr).orderBy("location")


def continent_month_pivot(rows: DataFrame) -> DataFrame:
    """Monthly new cases of country rows, one column per continent.

    Conditional sums over one ``groupBy`` are a pivot with fixed columns: a
    single partial-then-final aggregate, with no pass to discover the values.
    """
    sums = [
        F.sum(F.when(F.col("continent") == name, F.col("new_cases"))).alias(column)
        for name, column in CONTINENT_COLUMNS
    ]
    return (
        rows.where(F.col("date").isNotNull())
        .groupBy(year_month(F.col("date")).alias("year_month"))
        .agg(*sums)
        .orderBy("year_month")
    )


def continent_year_cube(rows: DataFrame) -> DataFrame:
    """New cases and deaths for every grouping of continent and year, with subtotals."""
    dated = rows.where(F.col("date").isNotNull()).withColumn("year", F.year("date"))
    return (
        dated.cube("continent", "year")
        .agg(
            (F.grouping("continent") == 0).alias("by_continent"),
            (F.grouping("year") == 0).alias("by_year"),
            F.sum("new_cases").alias("cases"),
            F.sum("new_deaths").alias("deaths"),
        )
        .select("continent", "year", "by_continent", "by_year", "cases", "deaths")
    )


def location_case_gap(rows: DataFrame, left: str, right: str) -> DataFrame:
    """Per date both locations have, which reported more new cases and by how much."""
    return compare_series(
        rows.where(F.col("date").isNotNull()),
        entity="location",
        on="date",
        measure="new_cases",
        left=left,
        right=right,
        labels=(left, right),
        leader_name="higher_location",
        gap_name="gap",
    ).orderBy("date")


def hospital_load_peaks(rows: DataFrame) -> DataFrame:
    """Each location's highest ICU and hospital occupancy, with the earliest day it was reached.

    ``max(struct(value, -day))`` picks the peak and, among equal peaks, the
    earliest day in one aggregate.
    """
    dated = rows.where(F.col("date").isNotNull())

    def peak(column: str) -> Column:
        v = F.col(column)
        return F.max(F.when(v.isNotNull(), F.struct(v.alias("v"), (-F.unix_date("date")).alias("d"))))

    peaks = dated.groupBy("location").agg(peak("icu_patients").alias("_icu"), peak("hosp_patients").alias("_hosp"))
    return peaks.select(
        "location",
        F.col("_icu.v").alias("icu_peak"),
        F.date_from_unix_date(-F.col("_icu.d")).alias("icu_peak_date"),
        F.col("_hosp.v").alias("hosp_peak"),
        F.date_from_unix_date(-F.col("_hosp.d")).alias("hosp_peak_date"),
    )


def weekly_testing_positivity(rows: DataFrame) -> DataFrame:
    """Weekly tests, cases, tests per case and mean positive rate per location, for weeks with testing data."""
    dated = rows.where(F.col("date").isNotNull())
    weekly = dated.groupBy("location", week_start(F.col("date")).alias("week_start")).agg(
        F.sum("new_tests").alias("tests"),
        F.sum("new_cases").alias("cases"),
        F.avg("positive_rate").alias("mean_positive_rate"),
    )
    tests_per_case = F.when(
        F.col("cases") > 0, F.col("tests").cast("double") / F.col("cases").cast("double")
    )
    return weekly.where(F.col("tests").isNotNull() | F.col("mean_positive_rate").isNotNull()).select(
        "location", "week_start", "tests", "cases", tests_per_case.alias("tests_per_case"), "mean_positive_rate"
    )


def vaccination_milestones(rows: DataFrame, levels: Sequence[int] = (50, 70)) -> DataFrame:
    """First day each location's fully-vaccinated share reached each level (per hundred people)."""
    share = F.col("people_fully_vaccinated_per_hundred")
    dated = rows.where(F.col("date").isNotNull())
    firsts = [F.min(F.when(share >= level, F.col("date"))).alias(f"reached_{level}") for level in levels]
    return dated.groupBy("location").agg(F.max(share).alias("max_fully_vaccinated"), *firsts)


def busiest_locations(rows: DataFrame, n: int = 2) -> list[str]:
    """Names of the ``n`` country locations with most current rows (ties by name)."""
    counts = rows.groupBy("location").count()
    return [r["location"] for r in counts.orderBy(F.col("count").desc(), "location").limit(n).collect()]


def excess_mortality_by_continent(rows: DataFrame) -> DataFrame:
    """Cumulative excess mortality per million by continent and month, weighted by population.

    Each location counts with its latest value of the month, however often it reports; locations
    without a value or a population that month don't count.
    """
    value = "excess_mortality_cumulative_per_million"
    known = rows.where(F.col("date").isNotNull() & F.col(value).isNotNull() & (F.col("population") > 0))
    latest = known.groupBy("continent", year_month(F.col("date")).alias("year_month"), "location").agg(
        F.max(F.struct("date", value, "population")).alias("_last")
    )
    people = F.col("_last.population")
    excess = F.sum(F.col(f"_last.{value}").cast("double") * people.cast("double"))
    return latest.groupBy("continent", "year_month").agg(
        F.count("*").alias("locations"),
        F.sum(people).cast("decimal(38,2)").alias("population"),
        (excess / F.sum(people.cast("double"))).alias("excess_per_million"),
    )


# --- jobs over a tables folder ------------------------------------------------


# Columns these reports read; the version reduction carries only these.
REPORT_COLUMNS = ("continent", "new_cases", "new_deaths", "new_vaccinations")


def _country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_rows(current_rows(daily_table(spark, tables_dir), REPORT_COLUMNS))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_rows(daily_table(spark, tables_dir), REPORT_COLUMNS)


def deaths_per_year_by_continent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deaths_per_year_by_continent(_country(spark, tables_dir))


def top_countries_per_continent_job(
    spark: SparkSession, tables_dir: str, year: int = 2021, k: int = 3
) -> DataFrame:
    return top_countries_per_continent(_country(spark, tables_dir), year, k)


def half_year_comparison_all_job(
    spark: SparkSession, tables_dir: str, years: Sequence[int] = (2020, 2021)
) -> DataFrame:
    return half_year_comparison_all(_country(spark, tables_dir), years)


def monthly_location_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_location_totals(_current(spark, tables_dir))


def weekly_location_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_location_totals(_current(spark, tables_dir))


def growth_rate_weekly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return growth_rate_weekly(_current(spark, tables_dir))


def peak_day_per_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    # a maximum per location: the reduction may treat current rows as a set
    return peak_day_per_location(current_rows(daily_table(spark, tables_dir), ["new_cases"], as_set=True))


def case_fatality_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_fatality_ratio(_country(spark, tables_dir))


def continent_month_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return continent_month_pivot(_country(spark, tables_dir))


def continent_year_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return continent_year_cube(_country(spark, tables_dir))


def hospital_load_peaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["continent", "icu_patients", "hosp_patients"]
    rows = current_rows(daily_table(spark, tables_dir), columns, as_set=True)
    return hospital_load_peaks(country_rows(rows))


def weekly_testing_positivity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["continent", "new_tests", "new_cases", "positive_rate"]
    return weekly_testing_positivity(country_rows(current_rows(daily_table(spark, tables_dir), columns)))


def vaccination_milestones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["continent", "people_fully_vaccinated_per_hundred"]
    rows = current_rows(daily_table(spark, tables_dir), columns, as_set=True)
    return vaccination_milestones(country_rows(rows))


def location_case_gap_job(
    spark: SparkSession, tables_dir: str, left: str | None = None, right: str | None = None
) -> DataFrame:
    """Compares two locations; a name that is missing is the country location with most rows."""
    rows = _current(spark, tables_dir)
    if left is None or right is None:
        others = [name for name in busiest_locations(country_rows(rows), 3) if name not in (left, right)]
        left = left if left is not None else others.pop(0)
        right = right if right is not None else others.pop(0)
    return location_case_gap(rows, left, right)


def excess_mortality_by_continent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["continent", "excess_mortality_cumulative_per_million", "population"]
    return excess_mortality_by_continent(country_rows(current_rows(daily_table(spark, tables_dir), columns, as_set=True)))


# --- DuckDB statements of the same results ----------------------------------

DEATHS_PER_YEAR_BY_CONTINENT_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT continent, CAST(year(date) AS INTEGER) AS year, sum(new_deaths) AS deaths
FROM country_rows GROUP BY 1, 2
"""

TOP_COUNTRIES_PER_CONTINENT_SQL = f"""
WITH {CURRENT_ROWS_CTE},
sums AS (SELECT continent, location, sum(new_cases) AS cases FROM country_rows
         WHERE year(date) = 2021 GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY continent
                          ORDER BY cases DESC NULLS LAST, location) AS INTEGER) AS rank FROM sums)
SELECT continent, location, cases, rank FROM ranked WHERE rank <= 3
"""

HALF_YEAR_COMPARISON_ALL_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT location, '1/' || CAST(year(date) AS VARCHAR) AS semester, sum(new_deaths) AS sum_deaths,
       {exact_mean("new_deaths", 34)} AS avg_deaths
FROM country_rows
WHERE date BETWEEN DATE '2020-01-01' AND DATE '2020-06-30'
   OR date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'
GROUP BY 1, 2
"""

MONTHLY_LOCATION_TOTALS_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT location, strftime(date, '%Y-%m') AS year_month, sum(new_cases) AS cases,
       sum(new_deaths) AS deaths, sum(new_vaccinations) AS vaccinations
FROM current_rows WHERE date IS NOT NULL GROUP BY 1, 2
"""

WEEKLY_LOCATION_TOTALS_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start, sum(new_cases) AS cases,
       sum(new_deaths) AS deaths, sum(new_vaccinations) AS vaccinations
FROM current_rows WHERE date IS NOT NULL GROUP BY 1, 2
"""

GROWTH_RATE_WEEKLY_SQL = f"""
WITH {CURRENT_ROWS_CTE},
weekly AS (SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start,
                  sum(new_cases) AS cases
           FROM current_rows WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT w.location, w.week_start, w.cases, p.cases AS prev_cases,
       CASE WHEN p.cases > 0 THEN CAST(w.cases AS DOUBLE) / CAST(p.cases AS DOUBLE) - 1 END AS growth
FROM weekly w LEFT JOIN weekly p
  ON p.location = w.location AND p.week_start = w.week_start - INTERVAL 7 DAY
"""

PEAK_DAY_PER_LOCATION_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT location, date, new_cases FROM (
  SELECT location, date, new_cases,
         row_number() OVER (PARTITION BY location ORDER BY new_cases DESC, date) AS rn
  FROM current_rows WHERE date IS NOT NULL AND new_cases IS NOT NULL)
WHERE rn = 1
"""

CASE_FATALITY_RATIO_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT location, sum(new_cases) AS cases, sum(new_deaths) AS deaths,
       CASE WHEN sum(new_cases) > 0
            THEN CAST(sum(new_deaths) AS DOUBLE) / CAST(sum(new_cases) AS DOUBLE) END AS cfr
FROM country_rows GROUP BY location
"""

CONTINENT_MONTH_PIVOT_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT strftime(date, '%Y-%m') AS year_month,
       sum(CASE WHEN continent = 'Africa' THEN new_cases END) AS africa,
       sum(CASE WHEN continent = 'Asia' THEN new_cases END) AS asia,
       sum(CASE WHEN continent = 'Europe' THEN new_cases END) AS europe,
       sum(CASE WHEN continent = 'North America' THEN new_cases END) AS north_america,
       sum(CASE WHEN continent = 'Oceania' THEN new_cases END) AS oceania,
       sum(CASE WHEN continent = 'South America' THEN new_cases END) AS south_america
FROM country_rows WHERE date IS NOT NULL GROUP BY 1
"""

CONTINENT_YEAR_CUBE_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT continent, CAST(year(date) AS INTEGER) AS year,
       grouping(continent) = 0 AS by_continent, grouping(year(date)) = 0 AS by_year,
       sum(new_cases) AS cases, sum(new_deaths) AS deaths
FROM country_rows WHERE date IS NOT NULL
GROUP BY CUBE (continent, year(date))
"""

HOSPITAL_LOAD_PEAKS_SQL = f"""
WITH {CURRENT_ROWS_CTE},
dated AS (SELECT * FROM country_rows WHERE date IS NOT NULL),
icu AS (SELECT location, max(icu_patients) AS icu_peak FROM dated GROUP BY 1),
icu_day AS (SELECT d.location, min(d.date) AS icu_peak_date FROM dated d JOIN icu i
            ON d.location = i.location AND d.icu_patients = i.icu_peak GROUP BY 1),
hosp AS (SELECT location, max(hosp_patients) AS hosp_peak FROM dated GROUP BY 1),
hosp_day AS (SELECT d.location, min(d.date) AS hosp_peak_date FROM dated d JOIN hosp h
             ON d.location = h.location AND d.hosp_patients = h.hosp_peak GROUP BY 1)
SELECT icu.location, icu_peak, icu_peak_date, hosp_peak, hosp_peak_date
FROM icu LEFT JOIN icu_day USING (location) JOIN hosp USING (location) LEFT JOIN hosp_day USING (location)
"""

WEEKLY_TESTING_POSITIVITY_SQL = f"""
WITH {CURRENT_ROWS_CTE},
w AS (SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start, sum(new_tests) AS tests,
             sum(new_cases) AS cases, {exact_mean("positive_rate", 34)} AS mean_positive_rate
      FROM country_rows WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT location, week_start, tests, cases,
       CASE WHEN cases > 0 THEN CAST(tests AS DOUBLE) / CAST(cases AS DOUBLE) END AS tests_per_case,
       mean_positive_rate
FROM w WHERE tests IS NOT NULL OR mean_positive_rate IS NOT NULL
"""

VACCINATION_MILESTONES_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT location, max(people_fully_vaccinated_per_hundred) AS max_fully_vaccinated,
       min(CASE WHEN people_fully_vaccinated_per_hundred >= 50 THEN date END) AS reached_50,
       min(CASE WHEN people_fully_vaccinated_per_hundred >= 70 THEN date END) AS reached_70
FROM country_rows WHERE date IS NOT NULL GROUP BY location
"""

EXCESS_MORTALITY_BY_CONTINENT_SQL = f"""
WITH {CURRENT_ROWS_CTE},
k AS (SELECT continent, strftime(date, '%Y-%m') AS year_month, population, excess_mortality_cumulative_per_million AS excess,
             row_number() OVER (PARTITION BY continent, strftime(date, '%Y-%m'), location
               ORDER BY date DESC, excess_mortality_cumulative_per_million DESC, population DESC) AS place
      FROM country_rows
      WHERE date IS NOT NULL AND excess_mortality_cumulative_per_million IS NOT NULL AND population > 0)
SELECT continent, year_month, count(*) AS locations, sum(population) AS population,
       sum(CAST(excess AS DOUBLE) * CAST(population AS DOUBLE)) / sum(CAST(population AS DOUBLE)) AS excess_per_million
FROM k WHERE place = 1 GROUP BY 1, 2
"""
