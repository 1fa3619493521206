"""Hand-made cases: values on a border, missing names, roll-ups that share a country's name."""

import datetime as dt
from decimal import Decimal

from panora.plans.daily_checks import continent_rollup_reconciliation, vaccination_forward_fill
from panora.plans.models import monthly_profiles
from panora.plans.statistics import wave_peaks

DAY = dt.date(2021, 3, 1)


def test_peak_of_exactly_the_share_counts(spark):
    rows = [("A", DAY, Decimal("3.00")), ("A", DAY + dt.timedelta(60), Decimal("0.30")), ("A", DAY + dt.timedelta(120), Decimal("0.29"))]
    df = spark.createDataFrame(rows, "location string, date date, new_cases_smoothed decimal(30,2)")
    assert [r.wave for r in wave_peaks(df).orderBy("wave").collect()] == [1, 2]


def test_fill_takes_values_from_all_current_rows(spark):
    rows = [("A", DAY, "Asia", Decimal(1)), ("A", DAY + dt.timedelta(2), "Asia", None), ("A", DAY + dt.timedelta(1), None, Decimal(2)), ("World", DAY, None, Decimal(9))]
    df = spark.createDataFrame(rows, "location string, date date, continent string, people_fully_vaccinated_per_hundred decimal(30,2)")
    assert [(r.value, r.observed) for r in vaccination_forward_fill(df).orderBy("day").collect()] == [(1, True), (2, True), (2, False)]


def test_continent_names_come_from_undated_rows_too(spark):
    rows = [("A", None, "Asia", Decimal(1)), ("Asia", DAY, None, Decimal(5))]
    df = spark.createDataFrame(rows, "location string, date date, continent string, new_cases decimal(30,2)")
    assert [(r.continent, r.rollup_cases) for r in continent_rollup_reconciliation(df).collect()] == [("Asia", 5)]


def test_profiles_span_all_months(spark):
    rows = [("A", dt.date(2019, 12, 5), Decimal(1)), ("A", dt.date(2024, 2, 1), Decimal(2))]
    df = spark.createDataFrame(rows, "location string, date date, new_cases_per_million decimal(30,2)")
    profile = monthly_profiles(df).first().profile
    assert len(profile) == 51 and profile[0] == 0.5 and profile[-1] == 1.0
    assert monthly_profiles(df.limit(0)).collect() == []
