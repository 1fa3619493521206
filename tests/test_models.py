"""Estimates checked against brute-force numpy versions and hand-made logs."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from panora.operators.versions import country_rows, current_rows
from panora.plans import models
from panora.plans.emissions import emissions_country_rows
from panora.sources.tables import daily_table, emissions_table


def test_serial_interval_weights_sum_to_one():
    w = models.serial_interval_weights()
    assert abs(sum(w) - 1) < 1e-12 and len(w) == 14 and max(w) == w[2]  # mode near 2.9 days


def test_reproduction_number_matches_numpy(spark, sf001):
    rows = country_rows(current_rows(daily_table(spark, sf001)))
    loc = rows.groupBy("location").count().orderBy(F.desc("count"), "location").first()["location"]
    got = {r["date"]: r["r_mean"] for r in models.reproduction_number(rows.where(F.col("location") == loc)).collect()}
    series = {r["date"]: r["cases"] for r in models.daily_incidence(rows.where(F.col("location") == loc)).collect()}
    days = sorted(series)
    cases = np.array([series[d] for d in days])
    w = np.array(models.serial_interval_weights())
    pressure = np.array([sum(w[s - 1] * cases[i - s] for s in range(1, 15) if i - s >= 0) for i in range(len(days))])
    checked = 0
    for i, d in enumerate(days):
        if i < 14:
            assert d not in got
            continue
        lo = max(0, i - 6)
        lam = pressure[lo:i + 1].sum()
        if lam <= 0:
            continue
        want = (1.0 + cases[lo:i + 1].sum()) / (1 / 5.0 + lam)
        assert math.isclose(got[d], want, rel_tol=1e-9)
        checked += 1
    assert checked > 50


def test_forecast_matches_numpy_fit(spark, sf001):
    rows = country_rows(current_rows(daily_table(spark, sf001)))
    out = models.cases_forecast_next_week(rows)
    assert out.count() == rows.select("location").distinct().count()
    weekly = models.weekly_cases(rows)
    for r in out.limit(5).collect():
        series = [x["cases"] for x in weekly.where(F.col("location") == r["location"]).orderBy("week_start").collect()]
        y = np.log1p(series[-4:])
        x = np.arange(len(series) - len(y) + 1, len(series) + 1, dtype=float)
        if len(y) > 1 and np.var(x) > 0:
            slope = np.cov(x, y, bias=True)[0, 1] / np.var(x)
        else:
            slope = 0.0
        want = max(math.expm1(y.mean() + slope * (x[-1] + 1 - x.mean())), 0.0)
        assert math.isclose(r["forecast"], want, rel_tol=1e-9, abs_tol=1e-9)
        assert r["forecast_week"] == r["base_week"] + dt.timedelta(days=7)


def test_nowcast_on_a_made_up_log(spark):
    # made-up publication log: two days first reported at half, one complete at once,
    # one published late, and one recent day
    def t(d):
        return dt.datetime(2021, 1, 1, 12) + dt.timedelta(days=d)

    rows = [
        ("X", dt.date(2021, 1, 1), Decimal("50"), t(0)), ("X", dt.date(2021, 1, 1), Decimal("100"), t(5)),
        ("X", dt.date(2021, 1, 2), Decimal("30"), t(1)), ("X", dt.date(2021, 1, 2), Decimal("60"), t(6)),
        ("X", dt.date(2021, 1, 20), Decimal("40"), t(19)),
        ("X", dt.date(2021, 1, 21), Decimal("1"), t(30)),
        ("X", dt.date(2021, 1, 28), Decimal("20"), t(27)),
    ]
    log = spark.createDataFrame(rows, "location string, date date, new_cases decimal(30,2), last_updated timestamp")
    got = {r["date"]: r for r in models.reporting_delay_nowcast(log, horizon_days=10, as_of=dt.date(2021, 1, 31)).collect()}
    # mature keys are dated by 21 Jan and keep their value
    assert got[dt.date(2021, 1, 1)]["nowcast"] == 100.0
    recent = got[dt.date(2021, 1, 28)]
    assert recent["age"] == 3
    # known by delay 3: 50 + 30 + 40 of a final 100 + 60 + 40; the key of 21 Jan came later
    assert math.isclose(recent["completeness"], 120 / 200)
    assert math.isclose(recent["nowcast"], 20 / (120 / 200))


def test_nowcast_sees_only_what_was_published_and_beats_doing_nothing(spark):
    # made-up log: every day is reported at half on the same day and in full ten days later
    first = dt.datetime(2021, 1, 1, 12)
    rows = []
    for day in range(100):
        cases = 50 + day % 7
        at = first + dt.timedelta(days=day)
        rows += [("X", at.date(), Decimal(cases), at), ("X", at.date(), Decimal(2 * cases), at + dt.timedelta(days=10))]
    log = spark.createDataFrame(rows, "location string, date date, new_cases decimal(30,2), last_updated timestamp")
    got = models.reporting_delay_nowcast(log, horizon_days=30).collect()
    assert len(got) == 100
    recent = [r for r in got if r["age"] < 10]
    assert len(recent) == 10 and all(2 * r["reported"] == r["revised"] for r in recent)
    nowcast_error = sum(abs(r["nowcast"] - float(r["revised"])) for r in recent)
    assert nowcast_error < 0.01 * sum(float(r["revised"] - r["reported"]) for r in recent)
    assert all(r["nowcast"] == float(r["revised"]) for r in got if r["age"] >= 30)


def test_clusters_assign_nearest_center(spark, sf001):
    rows = country_rows(current_rows(daily_table(spark, sf001)))
    out = models.trajectory_clusters(rows, k=3).collect()
    assert len(out) == rows.where(F.col("new_cases_per_million").isNotNull()).select("location").distinct().count()
    profiles = np.array([r["profile"] for r in out])
    labels = np.array([r["cluster"] for r in out])
    for c in set(labels):
        center = profiles[labels == c].mean(axis=0)
        for r in [r for r in out if r["cluster"] == c]:
            assert math.isclose(r["distance"], float(np.linalg.norm(np.array(r["profile"]) - center)), rel_tol=1e-6, abs_tol=1e-9)


def line_error(xs, ys):
    return float(((ys - np.polyval(np.polyfit(xs, ys, 1), xs)) ** 2).sum())


def test_changepoints_beat_every_single_split(spark, sf001):
    rows = emissions_country_rows(emissions_table(spark, sf001))
    found = models.emissions_changepoints(rows).collect()
    countries = sorted({r["country"] for r in found})[:3]
    assert countries
    for country in countries:
        pts = (rows.dropDuplicates().where((F.col("country") == country) & F.col("total").isNotNull())
               .groupBy("year").agg(F.avg(F.col("total").cast("double")).alias("y")).orderBy("year").collect())
        x = np.array([p["year"] for p in pts], dtype=float)
        y = np.array([p["y"] for p in pts])
        x, years, n = x - x.mean(), x, len(x)

        def bic(bounds):
            error = sum(line_error(x[a:b], y[a:b]) for a, b in zip(bounds, bounds[1:]))
            return n * math.log(max(error / n, 1e-9)) + (3 * (len(bounds) - 1) - 1) * math.log(n)

        own = [r for r in found if r["country"] == country]
        bounds = [0, *(int(np.searchsorted(years, c)) + 1 for c in sorted(r["change_year"] for r in own)), n]
        assert bic(bounds) <= min(bic([0, cut, n]) for cut in range(5, n - 4)) + 1e-6
        assert math.isclose(own[0]["bic_gain"], bic([0, n]) - bic(bounds), rel_tol=1e-5, abs_tol=1e-5)


def test_every_change_of_a_trend_is_found():
    noise = np.random.default_rng(5).normal(0, 0.5, 60)
    years = np.arange(1900, 1960, dtype=float)
    totals = np.interp(years, [1900, 1919, 1939, 1959], [0, 19, 119, 19]) + noise
    changes, gain = models.trend_changes(years, totals)
    assert [round((year - 1899) / 20) for year, *_ in changes] == [1, 2] and gain > 0
    assert all(abs(year - near) <= 1 for (year, *_), near in zip(changes, (1919, 1939)))
    # the cuts have the smallest error of all pairs of cuts
    cuts = [int(year - 1899) for year, *_ in changes]
    error = lambda a, b: line_error(years[:a], totals[:a]) + line_error(years[a:b], totals[a:b]) + line_error(years[b:], totals[b:])
    assert error(*cuts) <= min(error(a, b) for a in range(15, 26) for b in range(35, 46)) + 1e-6
    assert models.trend_changes(years, 3 * years + noise)[0] == []
    assert models.trend_changes(years[:9], totals[:9]) == ([], 0.0)
