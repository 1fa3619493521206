"""Streaming jobs: final results equal their batch definitions, across restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from panora.sources.tables import daily_table
from panora.streaming import daily as sd


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def split_source(spark, table, name, parts):
    """A tables folder whose ``name`` table is a folder that receives ``parts`` files one by one."""
    folder = tempfile.mkdtemp(prefix="panora-stream-src-")
    target = os.path.join(folder, f"{name}.parquet")
    pieces = table.randomSplit([1.0] * parts, seed=11)

    def deliver(i):
        pieces[i].coalesce(1).write.mode("append").parquet(target)

    return folder, deliver


def test_threshold_alert_prefers_dated_rows(spark):
    import datetime as dt
    from decimal import Decimal

    # made-up log: a qualifying undated row and two qualifying dated rows on the same first day
    schema = ("location string, date date, continent string, last_updated timestamp, "
              "new_cases_smoothed_per_million decimal(30,2)")
    t = dt.datetime(2021, 5, 1)
    rows = [("X", None, "Asia", t, Decimal("500")), ("X", dt.date(2021, 3, 2), "Asia", t, Decimal("120")),
            ("X", dt.date(2021, 3, 2), "Asia", t, Decimal("150")), ("X", dt.date(2021, 3, 9), "Asia", t, Decimal("900")),
            ("Y", dt.date(2021, 3, 1), None, t, Decimal("999"))]
    got = [tuple(r) for r in sd.threshold_alerts(spark.createDataFrame(rows, schema)).collect()]
    assert got == [("X", dt.date(2021, 3, 2), Decimal("150.00"))]


def test_current_panel_of_the_log_takes_one_shuffle(spark, sf0001, tmp_path):
    daily_table(spark, sf0001).write.parquet(f"{tmp_path}/log")
    plan = sd.read_current_panel(spark, f"{tmp_path}/log")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_tasks_over_the_log_follow_its_rows(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr("panora.operators.versions.TASK_ROWS", 10)
    daily_table(spark, sf0001).write.parquet(f"{tmp_path}/log")
    rows = spark.read.parquet(f"{tmp_path}/log").count()
    assert rows > 80
    assert sd.read_current_panel(spark, f"{tmp_path}/log").rdd.getNumPartitions() == -(-rows // 10)
