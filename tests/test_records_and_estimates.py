"""Country records, the rows a quality gate passes on, and excess mortality learned from other countries."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from panora.plans import excess_mortality as em
from panora.plans import linking, quality_gate
from panora.sources.tables import daily_table
from tests.helpers import duck


def test_country_records(spark, odd_dir):
    got = linking.country_profiles_job(spark, odd_dir)
    text = lambda v: None if v is None else str(v)
    rows = {r.iso_code: (r.location, r.country, *([[text(v) for v in x] for x in col] for col in (r.months, r.emissions))) for r in got.collect()}
    want = {r[0]: r[1:] for r in duck(odd_dir).execute(linking.COUNTRY_PROFILES_SQL).fetchall()}
    assert rows == want
    assert any(not r[2] for r in rows.values()) or any(not r[3] for r in rows.values())
    folder = got.inputFiles()[0].rpartition("/records/")[0]
    lines = [json.loads(r.value) for r in spark.read.text(f"{folder}/json").collect()]
    assert len(lines) == len(rows)
    assert all(set(line) == {"iso_code", "location", "country", "months", "emissions"} for line in lines)


def test_gate_keeps_every_row(spark, odd_dir, tmp_path):
    daily = daily_table(spark, odd_dir).limit(400)
    # made up for the test: padding of several kinds, repeats, and versions that differ in one column
    daily = daily.unionByName(daily.limit(30).withColumn("location", F.concat(F.lit("　"), "location")))
    daily = daily.unionByName(daily.limit(20)).unionByName(daily.limit(10).withColumn("tests_units", F.lit("other")))
    daily.write.parquet(f"{tmp_path}/daily_panel.parquet")
    daily = daily_table(spark, str(tmp_path))
    counts = {r.rule: r for r in quality_gate.daily_quality_gate(spark, daily, f"{tmp_path}/gate").collect()}
    good, bad = (spark.read.parquet(f"{tmp_path}/gate/{name}") for name in ("accepted", "set_aside"))
    everything = good.unionByName(bad.drop("failed_rules"))
    assert everything.exceptAll(daily).count() == daily.exceptAll(everything).count() == 0
    assert set(counts) == set(quality_gate.daily_rules())
    assert counts["location_padded"].failed >= 30 and counts["versions_clash"].failed >= 20
    assert bad.where("size(failed_rules) = 0").count() == 0


def test_gate_looks_up_only_rows_near_a_clash(spark, odd_dir, tmp_path):
    daily = daily_table(spark, odd_dir).limit(400)
    # made up for the test: ten versions that differ in one column
    daily.unionByName(daily.limit(10).withColumn("tests_units", F.lit("other"))).write.parquet(f"{tmp_path}/daily_panel.parquet")
    daily = daily_table(spark, str(tmp_path))
    limits = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for limit in limits:
        spark.conf.set(limit, "-1")
    try:
        judged = quality_gate.judged_rows(daily, quality_gate.clashing_versions(daily))
        plan = judged._jdf.queryExecution().executedPlan().toString()
        assert plan.count("BroadcastHashJoin") == 2 and "LeftAnti" in plan
        assert judged.count() == 410 and judged.where("array_contains(failed_rules, 'versions_clash')").count() >= 20
    finally:
        for limit in limits:
            spark.conf.unset(limit)


def made_up_countries(spark, countries, reporting):
    """Invented countries whose excess deaths follow reported deaths and time; only the first ones report any."""
    draw = np.random.default_rng(4)
    rows = []
    for i in range(countries):
        deaths = np.cumsum(draw.uniform(10, 90, 30))
        for month, value in enumerate(deaths):
            excess = 1.4 * value + 9 * month + draw.normal(0, 20)
            rows.append((f"C{i:03}", f"{2020 + month // 12}-{month % 12 + 1:02}-15", float(value), float(excess) if i < reporting else None))
    frame = spark.createDataFrame(rows, "iso_code string, day string, deaths double, excess double")
    return frame.select("iso_code", F.to_date("day").alias("date"), F.col("deaths").cast("decimal(30,2)").alias(em.DEATHS), F.col("excess").cast("decimal(30,2)").alias(em.EXCESS))


def test_estimates_learn_from_other_countries(spark):
    rows = made_up_countries(spark, 30, 22)
    got = em.excess_mortality_estimate(rows).toPandas()
    assert len(got) == 900 and got.estimate.notna().all()
    known = got.dropna(subset=["reported"])
    reported = known.reported.astype(float)
    assert (known.estimate - reported).abs().mean() < 0.2 * (reported - reported.mean()).abs().mean()
    changed = rows.withColumn(em.EXCESS, F.when(F.col("iso_code") == "C003", -F.col(em.EXCESS)).otherwise(F.col(em.EXCESS)))
    again = em.excess_mortality_estimate(changed).toPandas()
    own = lambda table: table[table.iso_code == "C003"].sort_values("year_month").estimate.to_numpy()
    assert own(again) == pytest.approx(own(got))


def test_estimates_without_other_countries(spark):
    got = em.excess_mortality_estimate(made_up_countries(spark, 2, 1)).toPandas()
    assert got[got.iso_code == "C000"].estimate.isna().all() and got[got.iso_code == "C001"].estimate.notna().all()
    assert em.excess_mortality_estimate(made_up_countries(spark, 1, 1).limit(0)).count() == 0
