"""What later publications and releases changed, and how complete the figures of a given day were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panora.functions.calendar import utc_day, year_month
from panora.operators.versions import row_fingerprint
from panora.plans.ingest import RELEASE_KEY, best_release_rows
from panora.sources.tables import daily_table, emissions_lines, emissions_table


def cases_revision_triangle(daily: DataFrame) -> DataFrame:
    """Cases and deaths of every month as known at the start of each later month.

    A published version of a (location, date) is what is known from its publication until the next
    one, so each version covers a run of month starts.  Versions are summed by month and run first:
    however large the log, only these few sums are spread over the months they cover.
    ``completeness`` compares a month's cases with those known in the end.
    """
    published = daily.select(F.max("last_updated")).scalar()
    dated = daily.where(F.col("date").isNotNull())
    columns = ["location", "date", "last_updated", "continent", "new_cases", "new_deaths"]
    distinct = dated.select(*columns, *row_fingerprint(daily)).dropDuplicates()
    country = F.col("continent").isNotNull()
    versions = distinct.groupBy("location", "date", "last_updated").agg(
        F.count("continent").alias("reports"),
        F.sum(F.when(country, F.col("new_cases"))).alias("cases"),
        F.sum(F.when(country, F.col("new_deaths"))).alias("deaths"),
    )
    replaced = F.lead("last_updated").over(Window.partitionBy("location", "date").orderBy("last_updated"))
    month_after = lambda day: F.add_months(F.trunc(day, "month"), 1)
    known = versions.withColumn("_replaced", replaced).where("reports > 0").select(
        year_month(F.col("date")).alias("month"),
        F.greatest(month_after(utc_day(F.col("last_updated"))), month_after(F.col("date"))).alias("_from"),
        # at the very start of a month, what is published then isn't known yet
        F.coalesce(F.trunc(utc_day(F.col("_replaced")), "month"), month_after(utc_day(published))).alias("_to"),
        "reports", "cases", "deaths",
    )
    runs = known.where("_from <= _to").groupBy("month", "_from", "_to").agg(
        *[F.sum(c).alias(c) for c in ("reports", "cases", "deaths")]
    )
    months = runs.withColumn("known_at", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 MONTH"))))
    table = months.groupBy("month", "known_at").agg(
        F.sum("reports").alias("reports"),
        *[F.sum(c).cast("decimal(38,2)").alias(c) for c in ("cases", "deaths")],
    )
    end = F.max(F.when(F.col("known_at") == month_after(utc_day(published)), F.col("cases")))
    final = end.over(Window.partitionBy("month")).cast("double")
    return table.withColumn("completeness", F.try_divide(F.col("cases").cast("double"), final))


def emissions_release_revisions(annual: DataFrame, lines: DataFrame) -> DataFrame:
    """Country-years that emissions releases add to the annual table, or whose total they change."""
    source, _ = best_release_rows(lines)
    new = source.select(*RELEASE_KEY, F.col("total").alias("new_total"), "file_name")
    old = annual.groupBy(*RELEASE_KEY).agg(F.max("total").alias("old_total"), F.lit(True).alias("_known"))
    both = new.join(old, list(RELEASE_KEY), "left")
    changed = both.where(F.col("_known").isNull() | ~F.col("old_total").eqNullSafe(F.col("new_total")))
    return changed.select(
        *RELEASE_KEY,
        F.when(F.col("_known").isNull(), "added").otherwise("revised").alias("status"),
        "old_total",
        "new_total",
        (F.col("new_total") - F.col("old_total")).alias("change"),
        "file_name",
    )


# --- jobs over a tables folder ------------------------------------------------


def cases_revision_triangle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases_revision_triangle(daily_table(spark, tables_dir))


def emissions_release_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emissions_release_revisions(emissions_table(spark, tables_dir), emissions_lines(spark, tables_dir))


# --- DuckDB statement of the revision triangle ----------------------------------

CASES_REVISION_TRIANGLE_SQL = """
WITH d AS (SELECT DISTINCT * FROM daily_panel),
m AS (SELECT unnest(generate_series(TIMESTAMP '2020-02-01',
        (SELECT date_trunc('month', max(last_updated::TIMESTAMP)) + INTERVAL 1 MONTH FROM daily_panel), INTERVAL 1 MONTH)) AS known_at),
k AS (SELECT m.known_at, d.*, rank() OVER (PARTITION BY m.known_at, location, date ORDER BY last_updated DESC) AS place
      FROM m JOIN d ON d.last_updated::TIMESTAMP < m.known_at AND d.date IS NOT NULL
                   AND m.known_at > last_day(d.date)),
t AS (SELECT strftime(date, '%Y-%m') AS month, CAST(known_at AS DATE) AS known_at, count(*) AS reports,
             sum(new_cases) AS cases, sum(new_deaths) AS deaths
      FROM k WHERE place = 1 AND continent IS NOT NULL GROUP BY 1, 2),
e AS (SELECT month, cases AS final FROM t WHERE known_at = (SELECT max(known_at) FROM m))
SELECT month, known_at, reports, cases, deaths, CAST(cases AS DOUBLE) / nullif(CAST(final AS DOUBLE), 0) AS completeness
FROM t LEFT JOIN e USING (month)
"""
