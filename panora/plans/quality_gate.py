"""Checks that published daily reports pass before anything uses them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panora.functions.calendar import day_start_micros
from panora.operators.versions import row_fingerprint
from panora.sources.storage import run_folder, write_table
from panora.sources.tables import daily_table

FAILED, CLASHES = "failed_rules", "_clashes"
VERSION = ("location", "date", "last_updated")
#: How many hashes there are of a version: those of clashing ones must fit in every task's memory.
HASHES = 1 << 22


def daily_rules() -> dict[str, Column]:
    """What a daily report must not be; a comparison with NULL never fails."""
    return {
        "date_missing": F.col("date").isNull(),
        "location_padded": F.col("location").rlike(r"^\p{IsWhite_Space}|\p{IsWhite_Space}\z"),
        "published_early": F.unix_micros("last_updated") < day_start_micros(F.col("date")),
        "versions_clash": F.col(CLASHES),
        "deaths_above_cases": F.col("total_deaths") > F.col("total_cases"),
        "icu_above_hospital": F.col("icu_patients") > F.col("hosp_patients"),
    }


def clashing_versions(daily: DataFrame) -> DataFrame:
    """The (location, date, last_updated) that several different rows share; exact repeats don't clash."""
    hashes = row_fingerprint(daily)
    seen = daily.select(*VERSION, *hashes).groupBy(*VERSION).agg(
        *[f(c).alias(f"{f.__name__}{c}") for f in (F.min, F.max) for c in ("_fp1", "_fp2")]
    )
    return seen.where("min_fp1 <> max_fp1 or min_fp2 <> max_fp2").select(*VERSION)


def judged_rows(daily: DataFrame, clashing: DataFrame) -> DataFrame:
    """``daily`` with ``failed_rules``, the names of all rules that a row fails.

    ``clashing`` holds the versions that clash.  Only rows whose hash is near one of theirs are looked
    up there, so that the whole table, with all its columns, is not shuffled for a few of its rows.
    """
    hashed = F.pmod(F.xxhash64(*VERSION), F.lit(HASHES)).alias("_hash")
    near = F.broadcast(clashing.select(hashed).distinct())
    rows = daily.select("*", hashed)
    known = clashing.select(*[F.col(c).alias(f"_{c}") for c in VERSION], F.lit(True).alias(CLASHES))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in VERSION]
    looked_up = rows.join(near, "_hash", "left_semi").join(known, same, "left").select(*daily.columns, CLASHES)
    others = rows.join(near, "_hash", "left_anti").select(*daily.columns, F.lit(None).cast("boolean").alias(CLASHES))
    failed = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in daily_rules().items()]))
    return looked_up.unionByName(others).select(*daily.columns, failed.alias(FAILED))


def daily_quality_gate(spark: SparkSession, daily: DataFrame, folder: str) -> DataFrame:
    """Writes good rows to ``accepted`` and the others, with their reasons, to ``set_aside``.

    Both keep every row as often as it occurs.  Returns, for every rule, how many rows fail it, how
    many fail nothing else, and how many locations they come from.
    """
    judged = judged_rows(daily, write_table(clashing_versions(daily), f"{folder}/clashing"))
    write_table(judged.where(F.size(FAILED) == 0).drop(FAILED), f"{folder}/accepted")
    aside = write_table(judged.where(F.size(FAILED) > 0), f"{folder}/set_aside")
    reasons = aside.select("location", (F.size(FAILED) == 1).alias("_only"), F.explode(FAILED).alias("rule"))
    found = reasons.groupBy("rule", "location").agg(F.count("*").alias("_n"), F.count_if("_only").alias("_alone"))
    counts = found.groupBy("rule").agg(
        F.sum("_n").alias("failed"), F.sum("_alone").alias("failed_only"), F.count("*").alias("locations")
    )
    rules = spark.range(1).select(F.explode(F.array(*map(F.lit, daily_rules()))).alias("rule"))
    return rules.join(counts, "rule", "left").fillna(0, ["failed", "failed_only", "locations"])


# --- job over a tables folder -------------------------------------------------


def daily_quality_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_quality_gate(spark, daily_table(spark, tables_dir), run_folder(spark, "daily_quality_gate"))


# --- DuckDB statement of the counts ---------------------------------------------

DAILY_QUALITY_GATE_SQL = r"""
WITH k AS (SELECT location, date, last_updated FROM (SELECT DISTINCT * FROM daily_panel) GROUP BY ALL HAVING count(*) > 1),
j AS (SELECT d.location,
        list_filter([
          CASE WHEN d.date IS NULL THEN 'date_missing' END,
          CASE WHEN regexp_matches(d.location, '^[\s\x{85}\p{Z}]|[\s\x{85}\p{Z}]$') THEN 'location_padded' END,
          CASE WHEN d.last_updated::TIMESTAMP < d.date::TIMESTAMP THEN 'published_early' END,
          CASE WHEN EXISTS (SELECT 1 FROM k WHERE k.location IS NOT DISTINCT FROM d.location AND k.date IS NOT DISTINCT FROM d.date
                            AND k.last_updated IS NOT DISTINCT FROM d.last_updated) THEN 'versions_clash' END,
          CASE WHEN total_deaths > total_cases THEN 'deaths_above_cases' END,
          CASE WHEN icu_patients > hosp_patients THEN 'icu_above_hospital' END], lambda x: x IS NOT NULL) AS failed
      FROM daily_panel d),
r AS (SELECT unnest(['date_missing', 'location_padded', 'published_early', 'versions_clash', 'deaths_above_cases', 'icu_above_hospital']) AS rule)
SELECT rule, count(location) AS failed, count(CASE WHEN len(failed) = 1 THEN 1 END) AS failed_only, count(DISTINCT location) AS locations
FROM r LEFT JOIN j ON list_contains(j.failed, r.rule) GROUP BY rule
"""
