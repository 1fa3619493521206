"""Release revisions and the death-rate regression against plain versions of them."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from panora.plans import statistics
from panora.plans.revisions import emissions_release_revisions, emissions_release_revisions_job
from panora.sources.schemas import EMISSIONS_HEADER, EMISSIONS_SCHEMA


def test_revisions_of_made_up_releases(spark):
    old = [("A", 1990, "1.00"), ("A", 1990, "3.00"), ("A", 1991, None), ("B", 1990, "2.00"), ("B", 1991, None), ("C", 1990, "9.00")]
    rows = [(c, c, y, t and Decimal(t), *[None] * 7) for c, y, t in old]
    header = ",".join(EMISSIONS_HEADER)
    body = ["A,A,1990,3.00", "A,A,1991,4", "B,B,1990,", "B,B,1991,", "D,WLD,1990,5", "D,WLD,1990,6", ",,1990,1"]
    lines = [("r1.csv", i, line) for i, line in enumerate([header, *body], 1)]
    lines += [("r2.csv", 1, header.replace("Oil,Gas", "Gas,Oil")), ("r2.csv", 2, "C,C,1990,1")]
    got = emissions_release_revisions(
        spark.createDataFrame(rows, EMISSIONS_SCHEMA), spark.createDataFrame(lines, "file_name string, line_no long, line string")
    )
    assert sorted(map(tuple, got.collect())) == [
        ("A", 1991, "revised", None, Decimal("4.00"), None, "r1.csv"),
        ("B", 1990, "revised", Decimal("2.00"), None, None, "r1.csv"),
        ("D", 1990, "added", None, Decimal("6.00"), None, "r1.csv"),
    ]


def country_rows(spark, values):
    """Made-up countries: an outcome and two traits, each known on another day, with an older value before."""
    rows = []
    for i, own in enumerate(values):
        for column, value in enumerate(own):
            for day, v in ((1, "77"), (2 + column, value)):
                rows.append((f"C{i}", dt.date(2021, 1, day), *[None if k != column or v is None else Decimal(v) for k in range(3)]))
    return spark.createDataFrame(rows, "iso_code string, date date, deaths decimal(30,2), age decimal(30,2), beds decimal(30,2)")


def test_factors_equal_least_squares(spark):
    draw = random.Random(3)
    values = [[f"{draw.uniform(0, 900):.2f}" for _ in range(3)] for _ in range(40)]
    got = {r.trait: r for r in statistics.death_rate_factors(country_rows(spark, values), ["age", "beds"], "deaths").collect()}
    y, *x = np.array(values, float).T
    full = np.column_stack([np.ones(len(y)), *x])
    beta = np.linalg.lstsq(full, y)[0]
    r2 = 1 - ((y - full @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    for name, b, column in zip(("age", "beds"), beta[1:], x):
        want = (b, b * column.std() / y.std(), 40, r2)
        assert tuple(got[name])[1:] == pytest.approx(want, rel=1e-9)


@pytest.mark.parametrize(
    "values",
    [
        [("1", "2", "4"), ("2", "3", "6"), ("5", "4", "8"), ("3", "5", "10"), ("4", "6", "12")],  # beds follow from age
        [("1", "2", "4"), ("2", "3", "7"), ("5", "4", "8")],
        [("1", "2", "4"), ("1", "3", "7"), ("1", "4", "8"), ("1", "7", "3"), ("1", "8", "2")],
        [],
    ],
)
def test_factors_without_an_answer(spark, values):
    got = statistics.death_rate_factors(country_rows(spark, values), ["age", "beds"], "deaths").collect()
    assert [(r.trait, r.coefficient, r.standardised, r.countries, r.r2) for r in got] == [(t, None, None, len(values), None) for t in ("age", "beds")]
