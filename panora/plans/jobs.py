"""End-to-end jobs: the two lab runs, the partitioned export and the population history.

A lab run reduces its table once, writes that reduction to its run folder
(which also cuts the lineage), runs its analyses over the written copy, and
writes each report as its own table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panora.operators.versions import current_country_rows, current_rows
from panora.plans import covid, emissions
from panora.plans.daily_checks import population_history
from panora.sources.csv_text import ddl
from panora.sources.schemas import DAILY_PREVIEW_COLUMNS, DAILY_TABLE_SCHEMA
from panora.sources.storage import announce, announced, new_run_id, run_folder, write_table
from panora.sources.tables import daily_table, emissions_table

#: 2022-01-01 00:00 UTC in microseconds.
START_OF_2022 = 1_640_995_200_000_000

Analysis = Callable[..., DataFrame]

COVID_REPORTS: Mapping[str, Analysis] = {
    "countries_per_continent": covid.countries_per_continent,
    "deaths_per_year": covid.deaths_per_year,
    "top_continents": covid.top_continents,
    "top_countries_by_cases": covid.top_countries_by_cases,
    "top_countries_by_deaths": covid.top_countries_by_deaths,
    "first_half_deaths": covid.first_half_deaths,
    "monthly_cases_and_vaccinations": covid.monthly_cases_and_vaccinations,
    "mean_median_age": covid.mean_median_age,
}

EMISSIONS_REPORTS: Mapping[str, Analysis] = {
    "period_emissions": emissions.period_emissions,
    "top_emitters": emissions.top_emitters,
    "peak_emission_year": emissions.peak_emission_year,
    "lowest_emitters": emissions.lowest_emitters,
    "emission_gap": emissions.emission_gap,
}


def run_reports(
    base: DataFrame,
    reports: Mapping[str, Analysis],
    folder: str,
    params: Mapping[str, Mapping[str, object]] | None = None,
) -> DataFrame:
    """Writes each report over ``base`` to ``folder/<name>``; returns (report, row_count) rows."""
    params = params or {}
    counts = []
    for name, analysis in reports.items():
        written = write_table(analysis(base, **params.get(name, {})), f"{folder}/{name}")
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def covid_lab_run(
    spark: SparkSession, daily: DataFrame, params: Mapping[str, Mapping[str, object]] | None = None
) -> DataFrame:
    """The daily epidemic job: current country rows, then the eight reports, each written."""
    folder = run_folder(spark, "covid_lab_run")
    base = write_table(current_country_rows(daily, covid.COVID_COLUMNS), f"{folder}/country_rows")
    return run_reports(base, COVID_REPORTS, folder, params)


def emissions_lab_run(
    spark: SparkSession, annual: DataFrame, params: Mapping[str, Mapping[str, object]] | None = None
) -> DataFrame:
    """The annual emissions job: country-year rows, then the five reports, each written."""
    folder = run_folder(spark, "emissions_lab_run")
    return run_reports(emissions.emissions_country_rows(annual), EMISSIONS_REPORTS, folder, params)


def export_daily_panel(spark: SparkSession, daily: DataFrame, export_root: str) -> DataFrame:
    """Writes the current panel to a new folder below ``export_root``, partitioned by continent and year of date.

    The files hold all columns; the folders are named by two more, ``in_continent`` (the continent
    after an underscore, so that an empty one and none stay apart) and ``in_year``.  Nothing earlier
    is replaced: once all files are written, the export is announced, and readers take the one
    announced last.  Each writer gets the current rows of neighbouring days, so it has few folders to
    write to, and a heavy continent-year is split over several writers, without another shuffle.
    Returns one row per partition with its number of rows.
    """
    folder = f"{export_root}/run={new_run_id()}"
    rows = current_rows(daily, by_range=True).withColumns(
        {"in_continent": F.concat(F.lit("_"), "continent"), "in_year": F.year("date")}
    )
    written = write_table(rows, folder, ["in_continent", "in_year"])
    announce(spark, export_root, folder)
    return written.groupBy("continent", F.col("in_year").cast("int").alias("year")).agg(F.count("*").alias("row_count"))


def read_daily_export(
    spark: SparkSession, export_root: str, continent: str | None = None, year: int | None = None
) -> DataFrame:
    """The latest finished export with the panel's own columns; a continent or year reads only its folders."""
    folder = announced(spark, export_root)
    if folder is None:
        raise FileNotFoundError(f"no export has been finished in {export_root}")
    rows = spark.read.schema(f"{ddl(DAILY_TABLE_SCHEMA)}, in_continent string, in_year int").parquet(folder)
    if continent is not None:
        rows = rows.where(F.col("in_continent") == f"_{continent}")
    if year is not None:
        rows = rows.where(F.col("in_year") == year)
    return rows.select(*DAILY_TABLE_SCHEMA.names)


# --- jobs over a tables folder ------------------------------------------------


def covid_lab_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return covid_lab_run(spark, daily_table(spark, tables_dir))


def emissions_lab_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emissions_lab_run(spark, emissions_table(spark, tables_dir))


def daily_panel_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the current panel and returns the partitions written."""
    return export_daily_panel(spark, daily_table(spark, tables_dir), run_folder(spark, "daily_panel_export"))


def daily_panel_export_read_job(
    spark: SparkSession, tables_dir: str, continent: str | None = None, year: int | None = None
) -> DataFrame:
    """Exports the panel as it was before 2022 and as it is now, and reads back what users then see."""
    daily, root = daily_table(spark, tables_dir), run_folder(spark, "daily_panel_export")
    export_daily_panel(spark, daily.where(F.unix_micros("last_updated") < START_OF_2022), root)
    export_daily_panel(spark, daily, root)
    return read_daily_export(spark, root, continent, year).select(*DAILY_PREVIEW_COLUMNS)


def population_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes each location's population history as a table and returns it."""
    history = population_history(current_rows(daily_table(spark, tables_dir), ["population"], as_set=True))
    return write_table(history, run_folder(spark, "population_history") + "/population_history")
