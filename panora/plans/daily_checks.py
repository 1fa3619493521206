"""Consistency checks and histories of the daily panel.

These recompute published derived columns (running totals, 7-day means,
per-million rates), reconcile roll-up rows with their countries, and measure
how the publication log behaves (revisions, late reports, gaps).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panora.functions.calendar import day_start_micros, whole_days_between
from panora.operators.series import (
    until_next,
    date_gaps,
    day_index,
    forward_fill,
    running_sum,
    value_runs,
)
from panora.operators.versions import VERSION_KEY, VERSION_TIME, country_rows, current_rows, row_fingerprint
from panora.plans.duckdb_sql import CURRENT_ROWS_CTE
from panora.sources.schemas import DAILY_MEASURE_COLUMNS, STATIC_TRAITS
from panora.sources.tables import daily_table


def cases_running_total_check(rows: DataFrame) -> DataFrame:
    """Running sum of new cases per location next to the published ``total_cases``.

    The running sum is computed on one row per (location, date) and joined
    back, so a location's window never holds more rows than it has days.
    """
    dated = rows.where(F.col("date").isNotNull())
    daily = dated.groupBy("location", "date").agg(F.sum("new_cases").alias("_day"))
    running = running_sum(daily, "location", "date", "_day", "_running").select(
        "location", "date", F.coalesce(F.col("_running"), F.lit(0)).cast("decimal(38,2)").alias("running_cases")
    )
    joined = dated.select("location", "date", "total_cases").join(running, ["location", "date"])
    matches = F.when(F.col("total_cases").isNotNull(), F.col("total_cases") == F.col("running_cases"))
    return joined.select("location", "date", "total_cases", "running_cases", matches.alias("matches"))


def smoothed_cases_7day(rows: DataFrame) -> DataFrame:
    """7-day mean of new cases per location next to the published smoothed value.

    NULL until the location has a row dated six days before or earlier; 0 where none of the seven days has a value.
    """
    dated = rows.where(F.col("date").isNotNull())
    daily = dated.groupBy("location", "date").agg(F.sum("new_cases").alias("_day"))
    w7 = Window.partitionBy("location").orderBy(day_index(F.col("date"))).rangeBetween(-6, 0)
    first = F.min("date").over(Window.partitionBy("location"))
    smoothed = daily.select(
        "location",
        "date",
        F.when(
            first <= F.date_sub("date", 6), F.coalesce(F.sum("_day").over(w7).cast("double"), F.lit(0.0)) / 7.0
        ).alias("smoothed"),
    )
    return dated.select("location", "date", F.col("new_cases_smoothed").alias("published")).join(
        smoothed, ["location", "date"]
    ).select("location", "date", "smoothed", "published")


def per_million_check(rows: DataFrame) -> DataFrame:
    """New cases per million recomputed from population; flags disagreement above 0.01."""
    valid = rows.where(F.col("new_cases").isNotNull() & (F.col("population") > 0))
    rate = F.col("new_cases").cast("double") * 1e6 / F.col("population").cast("double")
    published = F.col("new_cases_per_million")
    out = valid.select("location", "date", rate.alias("rate"), published.alias("published"))
    differs = F.col("published").isNull() | (F.abs(F.col("published").cast("double") - F.col("rate")) > 0.01)
    return out.withColumn("differs", differs)


def vaccination_forward_fill(rows: DataFrame) -> DataFrame:
    """Daily fully-vaccinated share per location, gaps filled with the last known value.

    The calendar spans the days on which a location has country rows; the values come from all its
    current rows.
    """
    daily = rows.where(F.col("date").isNotNull()).groupBy("location", "date").agg(
        F.max("people_fully_vaccinated_per_hundred").alias("_seen"), F.count("continent").alias("_country")
    )
    location = Window.partitionBy("location")
    country_day = F.when(F.col("_country") > 0, F.col("date"))
    spanned = daily.select("*", F.min(country_day).over(location).alias("_a"), F.max(country_day).over(location).alias("_b"))
    # a value counts from the first country day on
    counted = spanned.withColumn("_seen", F.when(F.col("date") >= F.col("_a"), F.col("_seen")))
    filled = until_next(forward_fill(counted, "location", "date", "_seen", "value"), "location", "date", "day")
    observed = F.col("_seen").isNotNull() & (F.col("day") == F.col("date"))
    return filled.where("day between _a and _b").select("location", "day", "value", observed.alias("observed"))


SNAPSHOT_COLUMNS = (
    ("total_cases", "total_cases"),
    ("total_deaths", "total_deaths"),
    ("people_fully_vaccinated_per_hundred", "fully_vaccinated"),
    ("population", "population"),
)


def latest_location_snapshot(rows: DataFrame) -> DataFrame:
    """Latest reported value, and its date, of four cumulative figures per location.

    ``max(struct(date, value))`` over rows where the value is present picks the
    latest date and, among that date's rows, the greatest value -- one
    aggregate with a partial step, no window.
    """
    dated = rows.where(F.col("date").isNotNull())
    aggs = [
        F.max(F.when(F.col(src).isNotNull(), F.struct(F.col("date"), F.col(src)))).alias(f"_{name}")
        for src, name in SNAPSHOT_COLUMNS
    ]
    latest = dated.groupBy("location").agg(*aggs)
    cols = ["location"]
    for src, name in SNAPSHOT_COLUMNS:
        value_name = "fully_vaccinated_per_hundred" if name == "fully_vaccinated" else name
        cols += [
            F.col(f"_{name}.{src}").alias(value_name),
            F.col(f"_{name}.date").alias(f"{name}_date"),
        ]
    return latest.select(*cols)


def reporting_gaps(rows: DataFrame, longer_than: int = 8) -> DataFrame:
    """Stretches where a location published no report: consecutive dates more than 8 days apart."""
    return date_gaps(rows, "location", "date", longer_than)


def negative_corrections(rows: DataFrame) -> DataFrame:
    """Current reports with negative new cases or deaths (downward corrections)."""
    neg = (F.col("new_cases") < 0) | (F.col("new_deaths") < 0)
    return rows.where(neg).select("location", "date", "new_cases", "new_deaths", "last_updated")


def report_versions(log: DataFrame) -> DataFrame:
    """How often each (location, date) was published, for keys published more than once.

    Three stacked aggregates, each with a partial step: exact copies (rows
    with the same whole-row fingerprint), then publication times, then keys --
    so no level collects a key's rows in one place, no distinct-count rewrite
    is needed, and the first shuffle carries five columns instead of 68.
    """
    fingerprinted = log.select("location", "date", "last_updated", *row_fingerprint(log))
    copies = fingerprinted.groupBy(*fingerprinted.columns).agg(F.count(F.lit(1)).alias("_copies"))
    versions = copies.groupBy("location", "date", "last_updated").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    keys = versions.groupBy("location", "date").agg(
        F.sum("_rows").alias("row_count"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("_distinct").alias("distinct_rows"),
        F.min("last_updated").alias("first_published"),
        F.max("last_updated").alias("last_published"),
    )
    return keys.where(F.col("row_count") > 1).select(
        "location", "date", F.col("row_count").cast("bigint"), "versions",
        F.col("distinct_rows").cast("bigint"), "first_published", "last_published",
    )


def late_publications(log: DataFrame, days: int = 30) -> DataFrame:
    """Per location, reports published more than ``days`` after the start of their date (UTC)."""
    dated = log.where(F.col("date").isNotNull())
    late = dated.where(
        F.unix_micros("last_updated") > day_start_micros(F.col("date")) + F.lit(days * 86_400_000_000)
    )
    return late.groupBy("location").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(whole_days_between(F.col("date"), F.col("last_updated"))).alias("max_delay_days"),
    )


def world_rollup_reconciliation(rows: DataFrame, world: str = "World") -> DataFrame:
    """Published World new cases per day next to the sum over country rows.

    One aggregate over both kinds of rows, no join.
    """
    is_world = (F.col("location") == world) & F.col("continent").isNull()
    is_country = F.col("continent").isNotNull()
    scoped = rows.where(F.col("date").isNotNull() & (is_world | is_country))
    sums = scoped.groupBy("date").agg(
        F.sum(F.when(is_world, F.col("new_cases"))).alias("world_cases"),
        F.sum(F.when(is_country, F.col("new_cases"))).alias("country_cases"),
    )
    return sums.withColumn("diff", F.col("world_cases") - F.col("country_cases"))


def continent_rollup_reconciliation(rows: DataFrame) -> DataFrame:
    """Published continent roll-up rows per day next to the sum of their countries.

    A roll-up row is a row without continent whose location is a continent
    name; the set of names is a tiny aggregate that Spark's adaptive planner
    broadcasts when it is small.
    """
    dated = rows.where(F.col("date").isNotNull())
    names = country_rows(rows).select(F.col("continent").alias("_name")).distinct()
    rollups = dated.where(F.col("continent").isNull()).join(
        names, F.col("location") == F.col("_name"), "left_semi"
    )
    tagged = country_rows(dated).select("continent", "date", "new_cases", F.lit(False).alias("_rollup")).unionByName(
        rollups.select(F.col("location").alias("continent"), "date", "new_cases", F.lit(True).alias("_rollup"))
    )
    sums = tagged.groupBy("continent", "date").agg(
        F.sum(F.when(F.col("_rollup"), F.col("new_cases"))).alias("rollup_cases"),
        F.sum(F.when(~F.col("_rollup"), F.col("new_cases"))).alias("country_cases"),
    )
    return sums.withColumn("diff", F.col("rollup_cases") - F.col("country_cases"))


def population_history(rows: DataFrame) -> DataFrame:
    """Each location's population as validity intervals (runs of equal values by date)."""
    daily = (
        rows.where(F.col("date").isNotNull() & F.col("population").isNotNull())
        .groupBy("location", "date")
        .agg(F.max("population").alias("population"))
    )
    return value_runs(daily, "location", "date", "population")


def static_attribute_conflicts(rows: DataFrame, traits=STATIC_TRAITS) -> DataFrame:
    """Locations whose supposedly fixed traits take two or more values."""
    long = rows.select("location", *traits).unpivot(
        ["location"], list(traits), "trait", "value"
    ).where(F.col("value").isNotNull())
    values = long.select("location", "trait", "value").distinct()
    stats = values.groupBy("location", "trait").agg(
        F.count(F.lit(1)).alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return stats.where(F.col("value_count") >= 2)


def excess_vs_reported_deaths(rows: DataFrame) -> DataFrame:
    """Latest cumulative excess mortality next to cumulative reported deaths per location."""
    both = rows.where(
        F.col("date").isNotNull()
        & F.col("excess_mortality_cumulative_absolute").isNotNull()
        & F.col("total_deaths").isNotNull()
    )
    daily = both.groupBy("location", "date").agg(
        F.max("excess_mortality_cumulative_absolute").alias("excess"),
        F.max("total_deaths").alias("reported"),
    )
    latest = daily.groupBy("location").agg(F.max(F.struct("date", "excess", "reported")).alias("_l"))
    out = latest.select("location", "_l.date", "_l.excess", "_l.reported")
    ratio = F.when(F.col("reported") > 0, F.col("excess").cast("double") / F.col("reported").cast("double"))
    return out.withColumn("ratio", ratio)


def measure_coverage(rows: DataFrame, measures=DAILY_MEASURE_COLUMNS) -> DataFrame:
    """Which measures each continent reports: by how many locations, in how many rows, and when.

    All measures are summed up in one pass, first by location and then by continent, and only the
    finished figures are turned into rows.  A measure that nobody reports has its row too.
    """
    has = {m: F.col(m).isNotNull() for m in measures}
    by_location = rows.groupBy("continent", "location").agg(
        F.count("*").alias("_rows"),
        *[F.count(m).alias(f"{m}_n") for m in measures],
        *[F.min(F.when(has[m], F.col("date"))).alias(f"{m}_from") for m in measures],
        *[F.max(F.when(has[m], F.col("date"))).alias(f"{m}_to") for m in measures],
    )
    by_continent = by_location.groupBy("continent").agg(
        F.sum("_rows").alias("_rows"),
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.count_if(F.col(f"{m}_n") > 0).alias("locations"),
                F.sum(f"{m}_n").alias("reported"),
                F.min(f"{m}_from").alias("first_date"),
                F.max(f"{m}_to").alias("last_date"),
            ).alias(m)
            for m in measures
        ],
    )
    return by_continent.select("continent", "_rows", F.inline(F.array(*measures))).select(
        "continent",
        "measure",
        "locations",
        "reported",
        (F.col("reported") / F.col("_rows")).alias("share"),
        "first_date",
        "last_date",
    )


# --- jobs over a tables folder ------------------------------------------------


def _current(spark: SparkSession, tables_dir: str, *columns: str, as_set: bool = False) -> DataFrame:
    """Current rows carrying only ``columns`` besides the key and publication time.

    ``as_set`` suits checks that only take maxima, minima or distinct values.
    """
    return current_rows(daily_table(spark, tables_dir), columns, as_set)


def cases_running_total_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases_running_total_check(_current(spark, tables_dir, "total_cases", "new_cases"))


def smoothed_cases_7day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smoothed_cases_7day(_current(spark, tables_dir, "new_cases", "new_cases_smoothed"))


def per_million_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_million_check(_current(spark, tables_dir, "new_cases", "population", "new_cases_per_million"))


def vaccination_forward_fill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _current(spark, tables_dir, "continent", "people_fully_vaccinated_per_hundred", as_set=True)
    return vaccination_forward_fill(rows)


def latest_location_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = [src for src, _ in SNAPSHOT_COLUMNS]
    return latest_location_snapshot(_current(spark, tables_dir, *columns, as_set=True))


def reporting_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting_gaps(_current(spark, tables_dir, as_set=True))


def negative_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return negative_corrections(_current(spark, tables_dir, "new_cases", "new_deaths"))


def report_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_versions(daily_table(spark, tables_dir))


def late_publications_job(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    return late_publications(daily_table(spark, tables_dir), days)


def world_rollup_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return world_rollup_reconciliation(_current(spark, tables_dir, "continent", "new_cases"))


def continent_rollup_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return continent_rollup_reconciliation(_current(spark, tables_dir, "continent", "new_cases"))


def current_traits(daily: DataFrame, traits=STATIC_TRAITS) -> DataFrame:
    """Every distinct combination of ``traits`` that a location's current rows hold.

    A location has few combinations but many rows.  So the rows carry two hashes of their traits
    while the current ones are found, and only the combinations carry the traits themselves.
    """
    hashes = ["_fp1", "_fp2"]
    hashed = daily.select(*VERSION_KEY, VERSION_TIME, *traits, *row_fingerprint(daily.select("location", *traits)))
    used = current_rows(hashed, hashes, as_set=True).select(*hashes).distinct()
    return hashed.select("location", *traits, *hashes).distinct().join(used, hashes).drop(*hashes)


def static_attribute_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return static_attribute_conflicts(current_traits(daily_table(spark, tables_dir)))


def excess_vs_reported_deaths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _current(spark, tables_dir, "excess_mortality_cumulative_absolute", "total_deaths", as_set=True)
    return excess_vs_reported_deaths(rows)


def measure_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure_coverage(country_rows(current_rows(daily_table(spark, tables_dir))))


# --- DuckDB statements of the same results ----------------------------------

CASES_RUNNING_TOTAL_CHECK_SQL = f"""
WITH {CURRENT_ROWS_CTE},
dated AS (SELECT location, date, total_cases, new_cases FROM current_rows WHERE date IS NOT NULL)
SELECT location, date, total_cases,
       CAST(coalesce(sum(new_cases) OVER (PARTITION BY location ORDER BY date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(38,2)) AS running_cases,
       CASE WHEN total_cases IS NOT NULL THEN total_cases = CAST(coalesce(sum(new_cases) OVER (
            PARTITION BY location ORDER BY date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(38,2)) END AS matches
FROM dated
"""

SMOOTHED_CASES_7DAY_SQL = f"""
WITH {CURRENT_ROWS_CTE},
dated AS (SELECT location, date, new_cases, new_cases_smoothed FROM current_rows WHERE date IS NOT NULL)
SELECT location, date,
       CASE WHEN min(date) OVER (PARTITION BY location) <= date - INTERVAL 6 DAY
            THEN coalesce(CAST(sum(new_cases) OVER (PARTITION BY location ORDER BY date
                 RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DOUBLE), 0) / 7.0 END AS smoothed,
       new_cases_smoothed AS published
FROM dated
"""

PER_MILLION_CHECK_SQL = f"""
WITH {CURRENT_ROWS_CTE},
valid AS (SELECT location, date, CAST(new_cases AS DOUBLE) * 1e6 / CAST(population AS DOUBLE) AS rate,
                 new_cases_per_million AS published
          FROM current_rows WHERE new_cases IS NOT NULL AND population > 0)
SELECT location, date, rate, published,
       published IS NULL OR abs(CAST(published AS DOUBLE) - rate) > 0.01 AS differs
FROM valid
"""

VACCINATION_FORWARD_FILL_SQL = f"""
WITH {CURRENT_ROWS_CTE},
dated AS (SELECT * FROM country_rows WHERE date IS NOT NULL),
daily AS (SELECT location, date, max(people_fully_vaccinated_per_hundred) AS seen
          FROM current_rows GROUP BY 1, 2),
grid AS (SELECT location, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS day
         FROM dated GROUP BY location)
SELECT g.location, g.day,
       last_value(d.seen IGNORE NULLS) OVER (PARTITION BY g.location ORDER BY g.day
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
       d.seen IS NOT NULL AS observed
FROM grid g LEFT JOIN daily d ON d.location = g.location AND d.date = g.day
"""

LATEST_LOCATION_SNAPSHOT_SQL = f"""
WITH {CURRENT_ROWS_CTE},
dated AS (SELECT * FROM current_rows WHERE date IS NOT NULL),
tc AS (SELECT location, arg_max(total_cases, (date, total_cases)) AS v, max(date) AS d
       FROM dated WHERE total_cases IS NOT NULL GROUP BY 1),
td AS (SELECT location, arg_max(total_deaths, (date, total_deaths)) AS v, max(date) AS d
       FROM dated WHERE total_deaths IS NOT NULL GROUP BY 1),
fv AS (SELECT location, arg_max(people_fully_vaccinated_per_hundred,
                  (date, people_fully_vaccinated_per_hundred)) AS v, max(date) AS d
       FROM dated WHERE people_fully_vaccinated_per_hundred IS NOT NULL GROUP BY 1),
po AS (SELECT location, arg_max(population, (date, population)) AS v, max(date) AS d
       FROM dated WHERE population IS NOT NULL GROUP BY 1),
locs AS (SELECT DISTINCT location FROM dated)
SELECT l.location, tc.v AS total_cases, tc.d AS total_cases_date, td.v AS total_deaths,
       td.d AS total_deaths_date, fv.v AS fully_vaccinated_per_hundred, fv.d AS fully_vaccinated_date,
       po.v AS population, po.d AS population_date
FROM locs l LEFT JOIN tc USING (location) LEFT JOIN td USING (location)
     LEFT JOIN fv USING (location) LEFT JOIN po USING (location)
"""

REPORTING_GAPS_SQL = f"""
WITH {CURRENT_ROWS_CTE},
d AS (SELECT DISTINCT location, date FROM current_rows WHERE date IS NOT NULL),
p AS (SELECT location, date, lead(date) OVER (PARTITION BY location ORDER BY date) AS nxt FROM d)
SELECT location, CAST(date + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(nxt - INTERVAL 1 DAY AS DATE) AS gap_end, CAST(datediff('day', date, nxt) - 1 AS INTEGER) AS days
FROM p WHERE datediff('day', date, nxt) > 8
"""

NEGATIVE_CORRECTIONS_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT location, date, new_cases, new_deaths, last_updated FROM current_rows
WHERE new_cases < 0 OR new_deaths < 0
"""

REPORT_VERSIONS_SQL = """
WITH c AS (SELECT location, date, count(*) AS row_count, count(DISTINCT last_updated) AS versions,
                  min(last_updated) AS first_published, max(last_updated) AS last_published
           FROM daily_panel GROUP BY location, date),
d AS (SELECT location, date, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM daily_panel) GROUP BY location, date)
SELECT c.location, c.date, c.row_count, c.versions, d.distinct_rows, c.first_published, c.last_published
FROM c JOIN d ON c.location = d.location AND c.date IS NOT DISTINCT FROM d.date
WHERE c.row_count > 1
"""

LATE_PUBLICATIONS_SQL = """
SELECT location, count(*) AS late_rows,
       CAST(max(floor((epoch_us(last_updated) - epoch_us(CAST(date AS TIMESTAMP))) / 86400000000.0))
            AS INTEGER) AS max_delay_days
FROM daily_panel
WHERE date IS NOT NULL
  AND epoch_us(last_updated) > epoch_us(CAST(date AS TIMESTAMP)) + 30 * 86400000000
GROUP BY location
"""

WORLD_ROLLUP_RECONCILIATION_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT date,
       sum(CASE WHEN location = 'World' AND continent IS NULL THEN new_cases END) AS world_cases,
       sum(CASE WHEN continent IS NOT NULL THEN new_cases END) AS country_cases,
       sum(CASE WHEN location = 'World' AND continent IS NULL THEN new_cases END)
         - sum(CASE WHEN continent IS NOT NULL THEN new_cases END) AS diff
FROM current_rows
WHERE date IS NOT NULL AND ((location = 'World' AND continent IS NULL) OR continent IS NOT NULL)
GROUP BY date
"""

CONTINENT_ROLLUP_RECONCILIATION_SQL = f"""
WITH {CURRENT_ROWS_CTE},
names AS (SELECT DISTINCT continent AS name FROM country_rows),
tagged AS (
  SELECT continent, date, new_cases, false AS rollup FROM country_rows WHERE date IS NOT NULL
  UNION ALL
  SELECT location, date, new_cases, true FROM current_rows
  WHERE continent IS NULL AND date IS NOT NULL AND location IN (SELECT name FROM names))
SELECT continent, date,
       sum(CASE WHEN rollup THEN new_cases END) AS rollup_cases,
       sum(CASE WHEN NOT rollup THEN new_cases END) AS country_cases,
       sum(CASE WHEN rollup THEN new_cases END) - sum(CASE WHEN NOT rollup THEN new_cases END) AS diff
FROM tagged GROUP BY continent, date
"""

POPULATION_HISTORY_SQL = f"""
WITH {CURRENT_ROWS_CTE},
daily AS (SELECT location, date, max(population) AS population FROM current_rows
          WHERE date IS NOT NULL AND population IS NOT NULL GROUP BY 1, 2),
marked AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> population THEN 1 ELSE 0 END)
                  OVER (PARTITION BY location ORDER BY date) AS run
           FROM (SELECT *, lag(population) OVER (PARTITION BY location ORDER BY date) AS prev FROM daily)),
runs AS (SELECT location, run, any_value(population) AS population, min(date) AS valid_from,
                max(date) AS valid_to FROM marked GROUP BY location, run)
SELECT location, population, valid_from, valid_to,
       run = max(run) OVER (PARTITION BY location) AS is_latest
FROM runs
"""

STATIC_ATTRIBUTE_CONFLICTS_SQL = f"""
WITH {CURRENT_ROWS_CTE},
long AS (UNPIVOT (SELECT location, {", ".join(STATIC_TRAITS)} FROM current_rows)
         ON {", ".join(STATIC_TRAITS)} INTO NAME trait VALUE value)
SELECT location, trait, count(DISTINCT value) AS value_count, min(value) AS min_value,
       max(value) AS max_value
FROM long WHERE value IS NOT NULL GROUP BY location, trait HAVING count(DISTINCT value) >= 2
"""

EXCESS_VS_REPORTED_DEATHS_SQL = f"""
WITH {CURRENT_ROWS_CTE},
daily AS (SELECT location, date, max(excess_mortality_cumulative_absolute) AS excess,
                 max(total_deaths) AS reported
          FROM current_rows
          WHERE date IS NOT NULL AND excess_mortality_cumulative_absolute IS NOT NULL
            AND total_deaths IS NOT NULL
          GROUP BY 1, 2)
SELECT location, date, excess, reported,
       CASE WHEN reported > 0 THEN CAST(excess AS DOUBLE) / CAST(reported AS DOUBLE) END AS ratio
FROM daily QUALIFY row_number() OVER (PARTITION BY location ORDER BY date DESC) = 1
"""

MEASURE_COVERAGE_SQL = f"""
WITH {CURRENT_ROWS_CTE},
n AS (SELECT continent, count(*) AS n FROM country_rows GROUP BY 1),
c AS (SELECT * EXCLUDE (iso_code, tests_units, last_updated) FROM country_rows),
v AS (FROM c UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (continent, location, date)))))
SELECT continent, measure, count(DISTINCT CASE WHEN amount IS NOT NULL THEN location END) AS locations,
       count(amount) AS reported, count(amount) / any_value(n) AS share,
       min(CASE WHEN amount IS NOT NULL THEN date END) AS first_date, max(CASE WHEN amount IS NOT NULL THEN date END) AS last_date
FROM v JOIN n USING (continent) GROUP BY continent, measure
"""
