"""Calendar helpers give the same answers whatever the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panora.functions.calendar import decade, utc_day, week_start, whole_days_between, year_month


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_calendar_helpers_ignore_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(dt.date(2021, 3, 7), 1615075200_000_000 + 23 * 3600 * 1_000_000, 1999)],
            "d date, micros long, y long",
        ).select(
            "d",
            F.timestamp_micros("micros").alias("ts"),
            "y",
        )
        row = df.select(
            week_start(F.col("d")).alias("w"),
            year_month(F.col("d")).alias("m"),
            utc_day(F.col("ts")).alias("u"),
            whole_days_between(F.col("d"), F.col("ts")).alias("k"),
            decade(F.col("y")).alias("dec"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    # 2021-03-07 is a Sunday; the instant is 2021-03-07 23:00 UTC
    assert row["w"] == dt.date(2021, 3, 1)
    assert row["m"] == "2021-03"
    assert row["u"] == dt.date(2021, 3, 7)
    assert row["k"] == 0
    assert row["dec"] == 1990
