"""Taking in new deliveries and releases: both stored tables, all reports, and what changed in them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panora.operators.merge import replace_marked
from panora.operators.versions import country_rows, current_rows, row_fingerprint
from panora.plans import ingest
from panora.plans.emissions import emissions_country_rows
from panora.plans.jobs import COVID_REPORTS, EMISSIONS_REPORTS
from panora.sources.schemas import DAILY_COLUMNS, EMISSIONS_COLUMNS
from panora.sources.storage import announce, announced, new_run_id, run_folder, write_table
from panora.sources.tables import daily_lines, daily_table, emissions_lines, emissions_table

DAILY, ANNUAL = "daily_panel", "annual_emissions"


def content_sums(df: DataFrame) -> DataFrame:
    """One row that tells the contents of tables apart: how many rows, and two sums of row hashes.

    Tables with the same rows, each as often, have the same sums in any order; NULL is a value like
    any other.  Each task adds up its own rows, so nothing is sorted or shuffled.
    """
    first, second = (c.cast("decimal(38,0)") for c in (F.col("_fp1"), F.col("_fp2")))
    return df.select(*row_fingerprint(df)).agg(F.count("*").alias("n"), F.struct(F.sum(first), F.sum(second)).alias("sums"))


def compare_tables(
    before: dict[str, DataFrame], after: dict[str, DataFrame], kept: dict[str, DataFrame] | None = None
) -> DataFrame:
    """``name``, ``rows_before``, ``rows_after`` and ``changed`` for tables of the same names.

    Rows that a table is known to hold on both sides can be left out there and given once, in
    ``kept``: they can't make a difference, so they are only counted.
    """
    sides = [
        content_sums(df).select(F.lit(name).alias("name"), F.lit(side).alias("side"), "n", "sums")
        for side, tables in enumerate((before, after))
        for name, df in tables.items()
    ]
    nothing = F.lit(None).cast(sides[0].schema["sums"].dataType)
    sides += [
        df.agg(F.count("*").alias("n")).select(F.lit(name).alias("name"), F.lit(2).alias("side"), "n", nothing.alias("sums"))
        for name, df in (kept or {}).items()
    ]
    old, new = F.col("side") == 0, F.col("side") == 1
    state = F.struct("n", "sums")
    both = F.coalesce(F.max(F.when(F.col("side") == 2, F.col("n"))), F.lit(0))
    return reduce(DataFrame.unionByName, sides).groupBy("name").agg(
        (F.max(F.when(old, F.col("n"))) + both).alias("rows_before"),
        (F.max(F.when(new, F.col("n"))) + both).alias("rows_after"),
        (~F.max(F.when(old, state)).eqNullSafe(F.max(F.when(new, state)))).alias("changed"),
    )


def write_reports(daily: DataFrame, annual: DataFrame, folder: str) -> dict[str, DataFrame]:
    """All thirteen reports of both tables, each written below ``folder``; ``daily`` holds current rows."""
    bases = (country_rows(daily), COVID_REPORTS), (emissions_country_rows(annual), EMISSIONS_REPORTS)
    return {
        name: write_table(analysis(base), f"{folder}/{name}") for base, reports in bases for name, analysis in reports.items()
    }


def refresh(
    spark: SparkSession, daily: DataFrame, annual: DataFrame, deliveries: DataFrame, releases: DataFrame, root: str
) -> DataFrame:
    """Merges new delivery and release lines into both tables and reruns all reports on them.

    The tables are those of the last finished refresh in ``root``, or else the current rows of
    ``daily``, and ``annual``.  Everything is written to a folder of its own: the tables, the reports,
    the lines that don't parse cleanly, and the release files skipped for their header.  Only when all
    is there does it count as finished, so a run that breaks off is simply repeated.  Returns what
    changed, one row for each table and report.  Daily rows are marked once with whether a delivery
    replaces them; the others are carried over as they are and need no comparison.
    """
    last = announced(spark, root)
    folder = f"{root}/run={new_run_id()}"
    delivered = write_table(ingest.delivery_rows(deliveries), f"{folder}/deliveries")
    if last is None:
        old_daily = write_table(ingest.mark_delivered(current_rows(daily), delivered), f"{folder}/before/{DAILY}")
        old_annual = annual
        old_reports = write_reports(old_daily, old_annual, f"{folder}/before")
    else:
        old_daily = ingest.mark_delivered(spark.read.parquet(f"{last}/{DAILY}"), delivered)
        old_annual = spark.read.parquet(f"{last}/{ANNUAL}")
        old_reports = {name: spark.read.parquet(f"{last}/{name}") for name in (*COVID_REPORTS, *EMISSIONS_REPORTS)}
    write_table(ingest.daily_csv_quarantine(deliveries), f"{folder}/quarantined_deliveries")
    write_table(ingest.emissions_csv_quarantine(releases), f"{folder}/quarantined_releases")
    release, skipped = ingest.release_rows(releases)
    write_table(skipped, f"{folder}/skipped_releases")
    new_daily = write_table(replace_marked(old_daily, delivered), f"{folder}/{DAILY}")
    new_annual = write_table(ingest.merge_release(old_annual, release), f"{folder}/{ANNUAL}")
    new_reports = write_reports(new_daily, new_annual, folder)
    replaced, kept = old_daily.where("replaced"), old_daily.where("not replaced")
    before = {DAILY: replaced.select(*DAILY_COLUMNS), ANNUAL: old_annual.select(*EMISSIONS_COLUMNS), **old_reports}
    after = {DAILY: delivered.select(*DAILY_COLUMNS), ANNUAL: new_annual, **new_reports}
    changes = write_table(compare_tables(before, after, {DAILY: kept}), f"{folder}/changes")
    announce(spark, root, folder)
    return changes


def data_refresh_run_job(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Refreshes from a tables folder; the same ``run_id`` again starts from what that run stored."""
    return refresh(
        spark,
        daily_table(spark, tables_dir),
        emissions_table(spark, tables_dir),
        daily_lines(spark, tables_dir),
        emissions_lines(spark, tables_dir),
        run_folder(spark, "data_refresh", run_id),
    )
