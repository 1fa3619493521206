"""Properties that must hold whatever the data: order, partitioning, roll-ups, sums, prefixes."""

from __future__ import annotations

from pyspark.sql import functions as F

from panora.operators.versions import current_country_rows, current_rows
from panora.plans import covid, daily_reports, emissions
from panora.sources.tables import daily_table, emissions_table


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_ignore_order_and_partitioning(spark, odd_dir):
    daily = daily_table(spark, odd_dir)
    shuffled = daily.repartition(7, "new_cases").sortWithinPartitions(F.rand(3))
    for analysis in (covid.countries_per_continent, covid.deaths_per_year, covid.mean_median_age):
        same(analysis(current_country_rows(daily)), analysis(current_country_rows(shuffled)))


def test_extra_rollup_rows_change_nothing(spark, odd_dir):
    daily = daily_table(spark, odd_dir)
    rollups = daily.limit(200).withColumn("continent", F.lit(None).cast("string")).withColumn(
        "location", F.concat(F.lit("Region of "), F.col("location")))
    more = daily.unionByName(rollups)
    same(covid.top_countries_by_cases(current_country_rows(daily)),
         covid.top_countries_by_cases(current_country_rows(more)))
    same(covid.deaths_per_year(current_country_rows(daily)), covid.deaths_per_year(current_country_rows(more)))


def test_monthly_sums_add_up_to_location_totals(spark, sf001):
    rows = current_rows(daily_table(spark, sf001)).where(F.col("date").isNotNull())
    monthly = daily_reports.monthly_location_totals(rows).groupBy("location").agg(F.sum("cases").alias("m"))
    total = rows.groupBy("location").agg(F.sum("new_cases").alias("t"))
    bad = monthly.join(total, "location").where(~F.col("m").eqNullSafe(F.col("t")))
    assert bad.count() == 0


def test_top_k_is_a_prefix_of_top_k_plus_one(spark, sf001):
    rows = current_country_rows(daily_table(spark, sf001))
    for k in (1, 3, 5):
        small = [tuple(r) for r in covid.top_countries_by_cases(rows, 2021, k).collect()]
        large = [tuple(r) for r in covid.top_countries_by_cases(rows, 2021, k + 1).collect()]
        assert small == large[:k]


def test_swapping_sides_keeps_the_gap(spark, sf001):
    rows = emissions.emissions_country_rows(emissions_table(spark, sf001))
    names = [r["country"] for r in rows.groupBy("country").count().orderBy(F.desc("count"), "country").limit(2).collect()]
    ab = emissions.emission_gap(rows, names[0], names[1], ("A", "B"))
    ba = emissions.emission_gap(rows, names[1], names[0], ("B", "A"))
    got = {r["year"]: (r["higher_emitter"], r["gap"]) for r in ab.collect()}
    back = {r["year"]: (r["higher_emitter"], r["gap"]) for r in ba.collect()}
    assert got.keys() == back.keys() and got
    for year, (who, gap) in got.items():
        assert back[year][1] == gap
        if gap not in (None, 0):
            assert back[year][0] == who


def test_split_dense_rank_equals_window_dense_rank(spark):
    from pyspark.sql import Window

    from panora.operators.grouping import split_dense_rank

    # made-up values: one heavy group with many ties, one small group, NULLs
    rows = [("heavy", float(v % 97)) for v in range(3000)] + [("small", 5.0), ("small", 5.0), ("small", 1.0)]
    rows += [("heavy", None), ("small", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = split_dense_rank(df, "g", "v", buckets=8)
    want = df.where(F.col("v").isNotNull()).withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())))
    same(got.where(F.col("v").isNotNull()), want)
    assert got.where(F.col("v").isNull() & F.col("rank").isNull()).count() == 2
