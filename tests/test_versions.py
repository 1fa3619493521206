"""Current-version reduction on small hand-made publication logs with odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from panora.operators.versions import current_rows

SCHEMA = "location string, date date, new_cases decimal(30,2), new_deaths decimal(30,2), last_updated timestamp"
T1 = dt.datetime(2021, 3, 1, 10)
T2 = dt.datetime(2021, 3, 2, 10)
D = dt.date(2021, 2, 28)


def log(spark):
    # made-up publication log with revisions, ties, repeats and odd keys
    d = Decimal
    rows = [
        ("A", D, d("1"), d("1"), T1),          # superseded by the two T2 versions below
        ("A", D, d("5"), None, T2),            # two distinct rows share the latest time ...
        ("A", D, None, d("5"), T2),            # ... differing only in which column is NULL
        ("A", D, d("5"), None, T2),            # exact repeat: counts once
        ("A ", D, d("7"), d("0"), T1),         # trailing space: another location
        ("B", None, d("2"), d("2"), T1),       # NULL date is a key of its own
        ("B", None, d("3"), d("3"), T2),
        ("B", D, d("4"), d("4"), T1),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("columns", [None, ["new_cases", "new_deaths"], ["new_cases"]])
def test_current_rows(spark, columns):
    got = current_rows(log(spark), columns).collect()
    keys = sorted((r["location"], str(r["date"]), str(r["new_cases"])) for r in got)
    assert keys == sorted([
        ("A", "2021-02-28", "5.00"), ("A", "2021-02-28", "None"),
        ("A ", "2021-02-28", "7.00"), ("B", "None", "3.00"), ("B", "2021-02-28", "4.00"),
    ])


def test_current_rows_as_a_set_of_projected_rows(spark):
    got = current_rows(log(spark), ["new_deaths"], as_set=True).collect()
    keys = sorted((r["location"], str(r["date"]), str(r["new_deaths"])) for r in got)
    # the two latest "A" rows project to new_deaths NULL and 5; nothing else collapses
    assert keys == sorted([
        ("A", "2021-02-28", "None"), ("A", "2021-02-28", "5.00"),
        ("A ", "2021-02-28", "0.00"), ("B", "None", "3.00"), ("B", "2021-02-28", "4.00"),
    ])
    slim = current_rows(log(spark), [], as_set=True)
    assert slim.columns == ["location", "date", "last_updated"] and slim.count() == 4


def test_whole_rows_are_shuffled_once(spark):
    for by_range in (False, True):
        rows = current_rows(log(spark), by_range=by_range)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 1
        assert rows.exceptAll(current_rows(log(spark), ["new_cases", "new_deaths"]).select(rows.columns)).count() == 0
        assert rows.count() == 5


def test_tasks_follow_the_number_of_whole_rows(spark, monkeypatch):
    monkeypatch.setattr("panora.operators.versions.TASK_ROWS", 2)
    rows = spark.range(80).selectExpr("string(id) as location", "date_add(date'2021-01-01', int(id)) as date", "timestamp'2021-06-01' as last_updated")
    assert current_rows(rows).rdd.getNumPartitions() == 40
    assert 30 < current_rows(rows, by_range=True).rdd.getNumPartitions() <= 40
