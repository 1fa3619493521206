"""Approximate and sampled queries, checked against exact answers within their stated bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from panora.operators.versions import country_rows, current_rows
from panora.plans import approximate as ap
from panora.plans.covid import countries_per_continent
from panora.sources.tables import daily_table


def test_distinct_locations_within_bound(spark, sf001):
    rows = country_rows(current_rows(daily_table(spark, sf001)))
    exact = {r["continent"]: r["countries"] for r in countries_per_continent(rows).collect()}
    approx = {r["continent"]: r["countries"] for r in ap.approx_distinct_locations_per_continent(rows).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        bound = 1 if n < 20 else 0.05 * n
        assert abs(approx[k] - n) <= bound


def test_quantiles_are_values_at_the_right_rank(spark, sf001):
    rows = country_rows(current_rows(daily_table(spark, sf001)))
    got = {r["continent"]: r for r in ap.approx_new_cases_quantiles(rows).collect()}
    values = rows.where(F.col("new_cases").isNotNull()).groupBy("continent").agg(
        F.collect_list("new_cases").alias("v")
    ).collect()
    assert len(got) == len(values)
    for r in values:
        vs = sorted(r["v"])
        n = len(vs)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            q = got[r["continent"]][name]
            assert q in vs
            below = sum(1 for v in vs if v < q)
            at_most = sum(1 for v in vs if v <= q)
            # some position of q in sorted order has a share within 0.01 of p
            assert below / n - 0.01 <= p <= at_most / n + 0.01


def test_heavy_locations_bounds(spark, sf001):
    log = daily_table(spark, sf001)
    n = log.count()
    counts = {r["location"]: r["count"] for r in log.groupBy("location").count().collect()}
    got = {r["location"]: r["rows_est"] for r in ap.approx_heavy_locations_job(spark, sf001).collect()}
    for loc, c in counts.items():
        if c >= 0.01 * n:
            assert loc in got
        if c < 0.005 * n:
            assert loc not in got
    for loc, est in got.items():
        assert abs(est - counts[loc]) <= 0.001 * n


def test_sample_keeps_whole_locations_and_is_repeatable(spark, sf001):
    rows = country_rows(current_rows(daily_table(spark, sf001)))
    a = ap.location_sample_by_continent(rows, 0.3, seed=7)
    b = ap.location_sample_by_continent(rows, 0.3, seed=7)
    def keys(df):
        return sorted((r["location"], str(r["date"])) for r in df.select("location", "date").collect())

    assert keys(a) == keys(b)
    chosen = {r["location"] for r in a.select("location").distinct().collect()}
    full = rows.where(F.col("location").isin(*chosen)).count() if chosen else 0
    assert a.count() == full
    per_continent = rows.select("continent", "location").distinct().groupBy("continent").count().collect()
    picked = {r["continent"]: r["count"] for r in a.select("continent", "location").distinct().groupBy("continent").count().collect()}
    for r in per_continent:
        m, f = r["count"], 0.3
        k = picked.get(r["continent"], 0)
        assert abs(k - f * m) <= 4 * math.sqrt(m * f * (1 - f)) + 1
