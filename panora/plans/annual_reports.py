"""Further reports and checks on the annual emissions panel.

Inputs are country-year rows (:func:`panora.plans.emissions.emissions_country_rows`).
Reports that say "exact repeats count once" drop exact copies first with
``dropDuplicates()``, whose partial step collapses copies inside each task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panora.functions.calendar import decade
from panora.operators.grouping import best_row_per_group, split_dense_rank, top_groups
from panora.operators.series import value_runs
from panora.plans.emissions import emissions_country_rows
from panora.plans.duckdb_sql import COUNTRY_YEARS_CTE
from panora.sources.schemas import FUEL_COLUMNS, WORLD_CODE
from panora.sources.tables import emissions_table


def peak_emission_year_all(rows: DataFrame) -> DataFrame:
    """Every country's highest-emitting year over the whole record (earliest year on ties)."""
    best = best_row_per_group(
        rows.select("country", "year", "total"),
        ["country"],
        [F.col("total").desc_nulls_last(), F.col("year").asc()],
    )
    return best.select("country", F.col("year").alias("peak_year"), F.col("total").alias("peak_total"))


def per_capita_peak(rows: DataFrame) -> DataFrame:
    """Every country's year of highest per-capita emissions (earliest on ties; NULL when never reported)."""
    best = best_row_per_group(
        rows.select("country", "year", "per_capita"),
        ["country"],
        [F.col("per_capita").desc_nulls_last(), F.col("year").asc()],
    )
    return best.select("country", F.col("year").alias("peak_year"), F.col("per_capita").alias("peak_per_capita"))


def emissions_leader_per_year(rows: DataFrame) -> DataFrame:
    """The country with the largest total in each year (smallest name on ties)."""
    best = best_row_per_group(
        rows.where(F.col("total").isNotNull()).select("year", "country", "total"),
        ["year"],
        [F.col("total").desc(), F.col("country").asc()],
    )
    return best.orderBy("year")


def emission_yoy_change(rows: DataFrame) -> DataFrame:
    """Change of each country's total against the year before, for every pair of distinct rows."""
    distinct = rows.dropDuplicates().select("country", "year", "total")
    prev = distinct.select(
        "country", (F.col("year") + 1).alias("year"), F.col("total").alias("_prev")
    )
    pairs = distinct.join(prev, ["country", "year"])
    change = F.col("total") - F.col("_prev")
    pct = F.when(F.col("_prev") != 0, change.cast("double") / F.col("_prev").cast("double"))
    return pairs.select("country", "year", change.alias("change"), pct.alias("pct_change"))


def emission_fuel_shares(rows: DataFrame) -> DataFrame:
    """Share of each fuel in the total of every distinct country-year row with a positive total."""
    distinct = rows.dropDuplicates().where(F.col("total") > 0)
    shares = [
        (F.col(c).cast("double") / F.col("total").cast("double")).alias(f"{c}_share") for c in FUEL_COLUMNS
    ]
    return distinct.select("country", "year", *shares)


def emissions_cumulative(rows: DataFrame) -> DataFrame:
    """Cumulative total of each country up to each year, over its distinct rows.

    Summed to one row per (country, year) first, so a country's window holds
    at most one row per year.
    """
    yearly = rows.dropDuplicates().groupBy("country", "year").agg(F.sum("total").alias("_year"))
    w = Window.partitionBy("country").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.select(
        "country", "year", F.sum("_year").over(w).cast("decimal(25,2)").alias("cumulative")
    )


def emissions_coverage(rows: DataFrame) -> DataFrame:
    """Years covered by each country's record."""
    positive = F.when(F.col("total") > 0, F.col("year"))
    per_year = rows.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("total").isNotNull()).alias("_has_total"),
        F.max(positive).alias("_positive_year"),
    )
    return per_year.groupBy("country").agg(
        F.min("_positive_year").alias("first_year"),
        F.max("_positive_year").alias("last_year"),
        F.count(F.when(F.col("_has_total"), F.lit(1))).alias("years_with_data"),
        F.sum("_rows").cast("bigint").alias("row_count"),
    )


def fuel_sum(columns=FUEL_COLUMNS):
    """Sum of the non-NULL fuel parts; NULL when all of them are NULL."""
    total = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in columns])
    any_present = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns])
    return F.when(any_present, total).cast("decimal(21,2)")


def emissions_total_mismatch(rows: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Distinct country-years whose total differs from the sum of its fuel parts by more than 0.05."""
    distinct = rows.dropDuplicates().withColumn("fuel_sum", fuel_sum())
    diff = F.col("total") - F.col("fuel_sum")
    return distinct.where(F.abs(diff) > F.lit(tolerance).cast("decimal(3,2)")).select(
        "country", "year", "total", "fuel_sum", diff.alias("diff")
    )


def emissions_duplicate_rows(annual: DataFrame) -> DataFrame:
    """(country, year) keys with two or more rows in the annual table, roll-ups included."""
    copies = annual.groupBy(*annual.columns).agg(F.count(F.lit(1)).alias("_copies"))
    keys = copies.groupBy("country", "year").agg(
        F.sum("_copies").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return keys.where(F.col("row_count") >= 2)


def emissions_share_of_world(annual: DataFrame) -> DataFrame:
    """Each distinct country-year row's share of the world (``WLD``) total of its year."""
    world = (
        annual.where(F.col("iso_code") == WORLD_CODE)
        .dropDuplicates()
        .groupBy("year")
        .agg(F.sum("total").alias("_world"))
    )
    rows = emissions_country_rows(annual).dropDuplicates().select("country", "year", "total")
    share = F.when(F.col("_world") != 0, F.col("total").cast("double") / F.col("_world").cast("double"))
    return rows.join(world, "year", "left").select("country", "year", "total", share.alias("share"))


def emissions_decade_rollup(rows: DataFrame) -> DataFrame:
    """Emission sums by (country, decade), by decade and overall, as one ``rollup``."""
    with_decade = rows.withColumn("decade", decade(F.col("year")))
    level = (
        F.when(F.grouping_id("decade", "country") == 0, F.lit("country"))
        .when(F.grouping_id("decade", "country") == 1, F.lit("decade"))
        .otherwise(F.lit("all"))
    )
    return with_decade.rollup("decade", "country").agg(
        level.alias("level"), F.sum("total").alias("total")
    ).select("level", "country", "decade", "total")


def emissions_rank_per_year(rows: DataFrame) -> DataFrame:
    """Dense rank of every distinct row with a total, by total descending within its year.

    Ranked with :func:`split_dense_rank`, so a year holding most of the rows
    is still ranked by many tasks.
    """
    distinct = rows.dropDuplicates().where(F.col("total").isNotNull()).select("year", "country", "total")
    return split_dense_rank(distinct, "year", "total").select("year", "country", "total", "rank")


def top_per_capita_emitters(rows: DataFrame, year: int = 2021, k: int = 10) -> DataFrame:
    """The k highest per-capita emitters of a year, exact repeats once."""
    candidates = (
        rows.where((F.col("year") == year) & F.col("per_capita").isNotNull())
        .dropDuplicates()
        .select("country", "per_capita", "total")
    )
    order = [F.col("per_capita").desc(), F.col("country").asc(), F.col("total").desc_nulls_last()]
    return top_groups(candidates, order, k)


def main_emission_source_periods(rows: DataFrame, sources=FUEL_COLUMNS) -> DataFrame:
    """Periods in which one source, such as coal, was a country's largest.

    A year's main source has the greatest value above 0, the first of ``sources`` on ties.  Years
    without one are skipped and don't end a period; ``years`` counts those that have one.
    """
    values = rows.groupBy("country", "year").agg(*[F.max(c).alias(c) for c in sources])
    greatest = F.greatest(*sources)
    main = F.coalesce(*[F.when(F.col(c) == greatest, F.lit(c)) for c in sources])
    yearly = values.where(greatest > 0).select("country", "year", main.alias("source"))
    return value_runs(yearly, "country", "year", "source", "years").select(
        "country",
        "source",
        F.col("valid_from").alias("from_year"),
        F.col("valid_to").alias("to_year"),
        "years",
        "is_latest",
    )


def _people(rows: DataFrame, *key: str) -> DataFrame:
    """``total``, ``per_capita`` and ``population`` (millions) of each ``key``, where both measures are above 0."""
    values = rows.groupBy(*key).agg(F.max("total").alias("total"), F.max("per_capita").alias("per_capita"))
    population = F.col("total").cast("double") / F.col("per_capita").cast("double")
    return values.where("total > 0 and per_capita > 0").withColumn("population", population)


def emissions_change_drivers(rows: DataFrame, since: int = 1990) -> DataFrame:
    """The change in each country's emissions since a year, split into two causes.

    The parts due to population and to emissions per person are weighted by the logarithmic mean of
    the first and last total, so that they add up to the change and leave nothing unexplained.
    """
    years = _people(rows.where(F.col("year") >= since), "country", "year")
    state = F.struct("year", "total", "per_capita", "population")
    ends = years.groupBy("country").agg(F.min(state).alias("_a"), F.max(state).alias("_b")).where("_a.year < _b.year")
    first, last = F.col("_a.total").cast("double"), F.col("_b.total").cast("double")
    mean = F.when(first == last, last).otherwise((last - first) / F.ln(last / first))

    def effect(name: str):
        return mean * F.ln(F.col(f"_b.{name}").cast("double") / F.col(f"_a.{name}").cast("double"))

    return ends.select(
        "country",
        F.col("_a.year").alias("from_year"),
        F.col("_b.year").alias("to_year"),
        (F.col("_b.total") - F.col("_a.total")).alias("change"),
        effect("population").alias("population_effect"),
        effect("per_capita").alias("per_capita_effect"),
    )


def emissions_inequality(rows: DataFrame, top_share: float = 0.1) -> DataFrame:
    """How unequally each year's emissions are spread over people, each taken to emit their country's mean.

    Countries with the same emissions per person are put together first: a year is then sorted by
    values of two decimals, of which there are few however many countries there are.
    """
    levels = _people(rows, "country", "year").groupBy("year", "per_capita").agg(
        F.count("*").alias("countries"), F.sum("population").alias("people"), F.sum(F.col("total").cast("double")).alias("emitted")
    )
    year = Window.partitionBy("year")
    below = F.coalesce(F.sum("people").over(year.orderBy("per_capita").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    placed = levels.select("*", below.alias("below"), F.sum("people").over(year).alias("everyone"))
    people, everyone = F.col("people"), F.col("everyone")
    above = everyone - F.col("below") - people
    at_top = F.greatest(F.lit(0.0), F.least(people, everyone * top_share - above)) / people
    sums = placed.groupBy("year").agg(
        F.sum("countries").alias("countries"),
        F.max("everyone").alias("population"),
        F.sum("emitted").alias("_all"),
        F.sum(F.col("emitted") * (F.col("below") - above) / everyone).alias("_apart"),
        F.sum(F.col("emitted") * at_top).alias("_top"),
    )
    return sums.select(
        "year",
        "countries",
        "population",
        (F.col("_all") / F.col("population")).alias("mean_per_capita"),
        (F.col("_apart") / F.col("_all")).alias("gini"),
        (F.col("_top") / F.col("_all")).alias("top_tenth_share"),
    )


# --- jobs over a tables folder ------------------------------------------------


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emissions_country_rows(emissions_table(spark, tables_dir))


def peak_emission_year_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_emission_year_all(_rows(spark, tables_dir))


def per_capita_peak_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_capita_peak(_rows(spark, tables_dir))


def emissions_leader_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emissions_leader_per_year(_rows(spark, tables_dir))


def emission_yoy_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emission_yoy_change(_rows(spark, tables_dir))


def emission_fuel_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emission_fuel_shares(_rows(spark, tables_dir))


def emissions_cumulative_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emissions_cumulative(_rows(spark, tables_dir))


def emissions_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emissions_coverage(_rows(spark, tables_dir))


def emissions_total_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emissions_total_mismatch(_rows(spark, tables_dir))


def emissions_duplicate_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emissions_duplicate_rows(emissions_table(spark, tables_dir))


def emissions_share_of_world_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emissions_share_of_world(emissions_table(spark, tables_dir))


def emissions_decade_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emissions_decade_rollup(_rows(spark, tables_dir))


def emissions_rank_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emissions_rank_per_year(_rows(spark, tables_dir))


def top_per_capita_emitters_job(
    spark: SparkSession, tables_dir: str, year: int = 2021, k: int = 10
) -> DataFrame:
    return top_per_capita_emitters(_rows(spark, tables_dir), year, k)


def main_emission_source_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return main_emission_source_periods(_rows(spark, tables_dir))


def emissions_change_drivers_job(spark: SparkSession, tables_dir: str, since: int = 1990) -> DataFrame:
    return emissions_change_drivers(_rows(spark, tables_dir), since)


def emissions_inequality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emissions_inequality(_rows(spark, tables_dir))


# --- DuckDB statements of the same results ----------------------------------

PEAK_EMISSION_YEAR_ALL_SQL = f"""
WITH {COUNTRY_YEARS_CTE}
SELECT country, year AS peak_year, total AS peak_total FROM country_years
QUALIFY row_number() OVER (PARTITION BY country ORDER BY total DESC NULLS LAST, year) = 1
"""

EMISSIONS_LEADER_PER_YEAR_SQL = f"""
WITH {COUNTRY_YEARS_CTE}
SELECT year, country, total FROM country_years WHERE total IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY year ORDER BY total DESC, country) = 1
"""

EMISSION_YOY_CHANGE_SQL = f"""
WITH {COUNTRY_YEARS_CTE},
d AS (SELECT DISTINCT * FROM country_years)
SELECT c.country, c.year, c.total - p.total AS change,
       CASE WHEN p.total <> 0 THEN CAST(c.total - p.total AS DOUBLE) / CAST(p.total AS DOUBLE) END
         AS pct_change
FROM d c JOIN d p ON p.country = c.country AND p.year = c.year - 1
"""

EMISSION_FUEL_SHARES_SQL = f"""
WITH {COUNTRY_YEARS_CTE}
SELECT country, year,
       CAST(coal AS DOUBLE) / CAST(total AS DOUBLE) AS coal_share,
       CAST(oil AS DOUBLE) / CAST(total AS DOUBLE) AS oil_share,
       CAST(gas AS DOUBLE) / CAST(total AS DOUBLE) AS gas_share,
       CAST(cement AS DOUBLE) / CAST(total AS DOUBLE) AS cement_share,
       CAST(flaring AS DOUBLE) / CAST(total AS DOUBLE) AS flaring_share,
       CAST(other AS DOUBLE) / CAST(total AS DOUBLE) AS other_share
FROM (SELECT DISTINCT * FROM country_years) WHERE total > 0
"""

EMISSIONS_CUMULATIVE_SQL = f"""
WITH {COUNTRY_YEARS_CTE},
y AS (SELECT country, year, sum(total) AS t FROM (SELECT DISTINCT * FROM country_years) GROUP BY 1, 2)
SELECT country, year, CAST(sum(t) OVER (PARTITION BY country ORDER BY year) AS DECIMAL(25,2)) AS cumulative
FROM y
"""

EMISSIONS_COVERAGE_SQL = f"""
WITH {COUNTRY_YEARS_CTE}
SELECT country, min(CASE WHEN total > 0 THEN year END) AS first_year,
       max(CASE WHEN total > 0 THEN year END) AS last_year,
       count(DISTINCT CASE WHEN total IS NOT NULL THEN year END) AS years_with_data,
       count(*) AS row_count
FROM country_years GROUP BY country
"""

EMISSIONS_TOTAL_MISMATCH_SQL = f"""
WITH {COUNTRY_YEARS_CTE},
d AS (SELECT DISTINCT * FROM country_years),
s AS (SELECT country, year, total,
             CASE WHEN coal IS NULL AND oil IS NULL AND gas IS NULL AND cement IS NULL
                       AND flaring IS NULL AND other IS NULL THEN NULL
                  ELSE CAST(coalesce(coal, 0) + coalesce(oil, 0) + coalesce(gas, 0) + coalesce(cement, 0)
                            + coalesce(flaring, 0) + coalesce(other, 0) AS DECIMAL(21,2)) END AS fuel_sum
      FROM d)
SELECT country, year, total, fuel_sum, total - fuel_sum AS diff FROM s
WHERE abs(total - fuel_sum) > 0.05
"""

EMISSIONS_DUPLICATE_ROWS_SQL = """
SELECT a.country, a.year, a.row_count, b.distinct_rows
FROM (SELECT country, year, count(*) AS row_count FROM annual_emissions GROUP BY 1, 2) a
JOIN (SELECT country, year, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM annual_emissions) GROUP BY 1, 2) b
  ON a.country = b.country AND a.year = b.year
WHERE a.row_count >= 2
"""

EMISSIONS_SHARE_OF_WORLD_SQL = f"""
WITH {COUNTRY_YEARS_CTE},
w AS (SELECT year, sum(total) AS world
      FROM (SELECT DISTINCT * FROM annual_emissions WHERE iso_code = 'WLD') GROUP BY year),
d AS (SELECT DISTINCT * FROM country_years)
SELECT d.country, d.year, d.total,
       CASE WHEN w.world <> 0 THEN CAST(d.total AS DOUBLE) / CAST(w.world AS DOUBLE) END AS share
FROM d LEFT JOIN w ON w.year = d.year
"""

EMISSIONS_DECADE_ROLLUP_SQL = f"""
WITH {COUNTRY_YEARS_CTE},
r AS (SELECT country, CAST(floor(year / 10) * 10 AS BIGINT) AS decade, total FROM country_years)
SELECT 'country' AS level, country, decade, CAST(sum(total) AS DECIMAL(25,2)) AS total
FROM r GROUP BY country, decade
UNION ALL
SELECT 'decade', NULL, decade, CAST(sum(total) AS DECIMAL(25,2)) FROM r GROUP BY decade
UNION ALL
SELECT 'all', NULL, NULL, CAST(sum(total) AS DECIMAL(25,2)) FROM r
"""

EMISSIONS_RANK_PER_YEAR_SQL = f"""
WITH {COUNTRY_YEARS_CTE}
SELECT year, country, total,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY total DESC) AS INTEGER) AS rank
FROM (SELECT DISTINCT * FROM country_years) WHERE total IS NOT NULL
"""

TOP_PER_CAPITA_EMITTERS_SQL = f"""
WITH {COUNTRY_YEARS_CTE}
SELECT country, per_capita, total
FROM (SELECT DISTINCT * FROM country_years) WHERE year = 2021 AND per_capita IS NOT NULL
ORDER BY per_capita DESC, country, total DESC NULLS LAST LIMIT 10
"""

PER_CAPITA_PEAK_SQL = f"""
WITH {COUNTRY_YEARS_CTE}
SELECT country, year AS peak_year, per_capita AS peak_per_capita FROM country_years
QUALIFY row_number() OVER (PARTITION BY country ORDER BY per_capita DESC NULLS LAST, year) = 1
"""

MAIN_EMISSION_SOURCE_PERIODS_SQL = f"""
WITH {COUNTRY_YEARS_CTE},
v AS (UNPIVOT country_years ON coal, oil, gas, cement, flaring, other INTO NAME source VALUE amount),
m AS (SELECT country, year, source, amount,
             row_number() OVER (PARTITION BY country, year ORDER BY amount DESC,
               list_position(['coal', 'oil', 'gas', 'cement', 'flaring', 'other'], source)) AS place
      FROM v WHERE amount > 0),
r AS (SELECT country, year, source,
             row_number() OVER (PARTITION BY country ORDER BY year)
             - row_number() OVER (PARTITION BY country, source ORDER BY year) AS run
      FROM m WHERE place = 1),
p AS (SELECT country, source, min(year) AS from_year, max(year) AS to_year, count(*) AS years FROM r GROUP BY country, source, run)
SELECT *, to_year = max(to_year) OVER (PARTITION BY country) AS is_latest FROM p
"""

_PEOPLE_CTE = f"""{COUNTRY_YEARS_CTE},
v AS (SELECT country, year, max(total) AS total, max(per_capita) AS per_capita FROM country_years GROUP BY 1, 2),
p AS (SELECT *, CAST(total AS DOUBLE) / CAST(per_capita AS DOUBLE) AS population FROM v WHERE total > 0 AND per_capita > 0)
"""

EMISSIONS_CHANGE_DRIVERS_SQL = f"""
WITH {_PEOPLE_CTE},
e AS (SELECT country, min(year) AS from_year, max(year) AS to_year FROM p WHERE year >= 1990 GROUP BY 1 HAVING count(*) > 1),
b AS (SELECT e.*, a.total AS t0, b.total AS t1, a.population AS p0, b.population AS p1, a.per_capita AS c0, b.per_capita AS c1
      FROM e JOIN p a ON a.country = e.country AND a.year = from_year JOIN p b ON b.country = e.country AND b.year = to_year),
m AS (SELECT *, CASE WHEN t0 = t1 THEN CAST(t1 AS DOUBLE) ELSE CAST(t1 - t0 AS DOUBLE) / ln(CAST(t1 AS DOUBLE) / CAST(t0 AS DOUBLE)) END AS l FROM b)
SELECT country, from_year, to_year, t1 - t0 AS change, l * ln(p1 / p0) AS population_effect,
       l * ln(CAST(c1 AS DOUBLE) / CAST(c0 AS DOUBLE)) AS per_capita_effect
FROM m
"""

EMISSIONS_INEQUALITY_SQL = f"""
WITH {_PEOPLE_CTE},
s AS (SELECT year, count(*) AS countries, sum(population) AS population, CAST(sum(total) AS DOUBLE) AS emitted FROM p GROUP BY 1),
g AS (SELECT a.year, sum(a.population * b.population * abs(CAST(a.per_capita AS DOUBLE) - CAST(b.per_capita AS DOUBLE))) AS apart
      FROM p a JOIN p b USING (year) GROUP BY 1),
o AS (SELECT p.year, p.total, p.population, s.population / 10 AS tenth,
             sum(p.population) OVER (PARTITION BY p.year ORDER BY per_capita DESC, country) - p.population AS above FROM p JOIN s USING (year)),
t AS (SELECT year, sum(CAST(total AS DOUBLE) * greatest(0, least(population, tenth - above)) / population) AS top FROM o GROUP BY 1)
SELECT year, countries, population, emitted / population AS mean_per_capita,
       apart / population / population / (2 * emitted / population) AS gini, top / emitted AS top_tenth_share
FROM s JOIN g USING (year) JOIN t USING (year)
"""
