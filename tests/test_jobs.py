"""Jobs that write tables: lab runs, the partitioned export, written histories and panels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panora.operators.versions import current_rows
from panora.plans import covid, emissions, jobs, refresh
from panora.sources.storage import write_table
from panora.sources.tables import daily_table


def test_covid_lab_run_writes_eight_reports(spark, sf001):
    got = {r["report"]: r["row_count"] for r in jobs.covid_lab_run_job(spark, sf001).collect()}
    assert set(got) == set(jobs.COVID_REPORTS)
    assert got["countries_per_continent"] == covid.countries_per_continent_job(spark, sf001).count()
    assert got["deaths_per_year"] == covid.deaths_per_year_job(spark, sf001).count()
    assert got["top_countries_by_cases"] == 5


def test_emissions_lab_run_writes_five_reports(spark, sf001):
    got = {r["report"]: r["row_count"] for r in jobs.emissions_lab_run_job(spark, sf001).collect()}
    assert got == {
        "period_emissions": 1,
        "top_emitters": emissions.top_emitters_job(spark, sf001).count(),
        "peak_emission_year": emissions.peak_emission_year_job(spark, sf001).count(),
        "lowest_emitters": emissions.lowest_emitters_job(spark, sf001).count(),
        "emission_gap": emissions.emission_gap_job(spark, sf001).count(),
    }


def test_export_keeps_rows_and_values(spark, odd_dir, tmp_path):
    # made up for the test: an empty continent beside those without one
    daily = daily_table(spark, odd_dir).withColumn("continent", F.when(F.col("continent") != "Asia", F.col("continent")).otherwise(
        F.when(F.col("continent") == "Asia", "")))
    earlier = jobs.export_daily_panel(spark, daily.where("date < '2021-01-01'"), str(tmp_path))
    assert earlier.count() > 0
    counts = jobs.export_daily_panel(spark, daily, str(tmp_path))
    current = current_rows(daily)
    expected = current.groupBy("continent", F.year("date").alias("year")).agg(F.count("*").alias("row_count"))
    assert counts.exceptAll(expected).count() == expected.exceptAll(counts).count() == 0
    assert counts.where("continent is null").count() > 0 and counts.where("continent = ''").count() > 0
    # an export that broke off leaves files but no announcement
    current.limit(5).write.parquet(f"{tmp_path}/run=99999999T000000-broken/in_continent=_Asia/in_year=2021")
    back = jobs.read_daily_export(spark, str(tmp_path))
    assert back.schema.names == daily.schema.names and back.dtypes == daily.dtypes
    assert back.exceptAll(current).count() == current.exceptAll(back).count() == 0
    part = jobs.read_daily_export(spark, str(tmp_path), continent="", year=2021)
    assert part.count() == current.where("continent = '' and year(date) = 2021").count() > 0


def test_reading_without_an_export_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.read_daily_export(spark, str(tmp_path))


def test_tables_are_compared_by_value_and_number(spark):
    def frame(*rows):
        return spark.createDataFrame(rows, "a int, b string")

    base = frame((1, None), (1, None), (2, "x"))
    others = {
        "same": frame((2, "x"), (1, None), (1, None)),
        "once less": frame((1, None), (2, "x"), (2, "x")),
        "null moved": frame((1, None), (1, None), (None, "x")),
        "empty": frame(),
    }
    got = refresh.compare_tables(dict.fromkeys(others, base), others)
    assert {r["name"]: r.changed for r in got.collect()} == {"same": False, "once less": True, "null moved": True, "empty": True}


def test_export_shuffles_rows_once(spark, sf0001, tmp_path, monkeypatch):
    plans = []

    def noted(rows, *args):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write_table(rows, *args)

    monkeypatch.setattr(jobs, "write_table", noted)
    counts = jobs.export_daily_panel(spark, daily_table(spark, sf0001), f"{tmp_path}/export").collect()
    assert plans[0].count("Exchange ") == 1
    assert sum(r.row_count for r in counts) == current_rows(daily_table(spark, sf0001)).count()


def test_rows_kept_on_both_sides_are_only_counted(spark):
    one, two = spark.range(1), spark.range(2)
    got = refresh.compare_tables({"same": one, "more": one}, {"same": one, "more": two}, {"same": two, "more": two})
    assert sorted(map(tuple, got.collect())) == [("more", 3, 4, True), ("same", 3, 3, False)]
