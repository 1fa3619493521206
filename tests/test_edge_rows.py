"""Hand-made edge rows, loaded through the CSV readers, against hand-derived results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panora.plans import covid, emissions
from panora.sources.readers import read_covid_csv, read_emissions_csv
from panora.sources.schemas import DAILY_COLUMNS, EMISSIONS_HEADER
from panora.operators.versions import current_country_rows

# Made-up daily rows: continent, location, date, new_cases, new_deaths, new_vaccinations, median_age.
DAILY_EDGE = """\
South America,Brazil,2020-01-01,10,1,,33.5
South America,Brazil,2020-06-29,5,,,33.5
South America,Brazil,2020-06-30,20,2,,33.5
South America,Brazil,2020-07-01,40,100,,33.5
South America,Brazil,2021-01-01,50,7,5,33.5
South America,Brazil,2021-06-30,-10,4,15,33.5
South America,Brazil,2022-01-01,100,3,20,33.5
South America,Chile,2021-12-31,30,12,,35.4
Europe,France,2021-03-01,70,9,,42
Europe,France,2022-12-31,100,8,,42
Europe,Italy,2021-03-01,20,20,,47.9
Europe,Spain,2021-03-01,20,,,
Asia,Japan,2021-03-01,60.005,1,,48.2
Asia,Japan,2022-05-05,99,50,,48.2
Oceania,Nauru,not-a-date,1,,,
,World,2021-03-01,9999,9999,9999,30.9
"""

# Made-up annual rows: Country, code, Year, Total.
ANNUAL_EDGE = """\
USA,USA,1949,999
USA,USA,1950,100
USA,USA,1980,300
USA,USA,1981,999
Russia,RUS,1960,150
Russia,RUS,1970,150
Germany,DEU,1960,
Germany,DEU,1979,80.005
France,FRA,1960,50
USA,USA,1990,500
USA,USA,1991,400
USA,USA,1992,300
USA,USA,1993,
USA,USA,1994,100
Russia,RUS,1990,200
Russia,RUS,1991,450
Russia,RUS,1992,300
Russia,RUS,1993,10
Antarctica,ATA,1990,
Niue,NIU,1990,0.004
Niue,NIU,1991,0.004
Tuvalu,TUV,1990,0.005
France,FRA,1990,40
Global,WLD,1960,5000
International Transport,XIT,1960,700
Uncoded,,1960,800
"""

USED = ("continent", "location", "date", "new_cases", "new_deaths", "new_vaccinations", "median_age")


def _padded_daily_csv() -> str:
    lines = [",".join(DAILY_COLUMNS)]
    for row in DAILY_EDGE.strip().splitlines():
        values = dict(zip(USED, row.split(",")))
        lines.append(",".join(values.get(c, "") for c in DAILY_COLUMNS))
    folder = tempfile.mkdtemp(prefix="panora-edge-")
    path = os.path.join(folder, "daily.csv")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def _padded_annual_csv() -> str:
    lines = [",".join(EMISSIONS_HEADER)]
    for row in ANNUAL_EDGE.strip().splitlines():
        lines.append(row + "," * 7)
    folder = tempfile.mkdtemp(prefix="panora-edge-")
    path = os.path.join(folder, "annual.csv")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


@pytest.fixture(scope="module")
def daily(spark):
    raw = read_covid_csv(spark, _padded_daily_csv())
    return raw.withColumn("last_updated", F.lit(dt.datetime(2023, 1, 1)).cast("timestamp"))


@pytest.fixture(scope="module")
def annual(spark):
    return read_emissions_csv(spark, _padded_annual_csv())


def rows(df):
    return [tuple(r) for r in df.collect()]


def d(x):
    return None if x is None else Decimal(x)


def test_country_rows(daily):
    assert covid.covid_country_rows(daily).count() == 15


def test_daily_analyses(daily):
    r = current_country_rows(daily)
    assert rows(covid.countries_per_continent(r)) == [
        ("Europe", 3), ("South America", 2), ("Asia", 1), ("Oceania", 1)]
    assert rows(covid.deaths_per_year(r)) == [(2020, d("103")), (2022, d("61")), (2021, d("53")), (None, None)]
    assert rows(covid.top_continents(r)) == [("Europe", d("100"), d("8")), ("South America", d("100"), d("3"))]
    assert rows(covid.top_countries_by_cases(r)) == [
        ("France", d("70")), ("Japan", d("60.01")), ("Brazil", d("40")), ("Chile", d("30")), ("Italy", d("20"))]
    assert rows(covid.top_countries_by_deaths(r)) == [("Italy", d("20")), ("Chile", d("12")), ("Brazil", d("11"))]
    assert rows(covid.first_half_deaths(r)) == [("1/2021", d("11"), d("5.5")), ("1/2020", d("3"), d("1.5"))]
    assert rows(covid.monthly_cases_and_vaccinations(r)) == [
        ("2020-01", d("10"), None), ("2020-06", d("25"), None), ("2020-07", d("40"), None),
        ("2021-01", d("50"), d("5")), ("2021-06", d("-10"), d("15")), ("2022-01", d("100"), d("20"))]
    assert rows(covid.mean_median_age(r)) == [
        ("Asia", d("48.2")), ("Europe", d("43.966667")), ("Oceania", None), ("South America", d("33.7375"))]


def test_annual_analyses(annual):
    r = emissions.emissions_country_rows(annual)
    assert r.count() == 23
    assert emissions.emissions_in_period(r).count() == 7
    assert rows(emissions.period_emissions(r)) == [(d("830.01"), d("138.335"))]
    assert rows(emissions.top_emitters(r)) == [("USA", d("400")), ("Russia", d("300")), ("Germany", d("80.01"))]
    peaks = [(x["country"], x["year"], x["total"]) for x in emissions.peak_emission_year(r).collect()]
    assert peaks == [("USA", 1980, d("300")), ("Russia", 1960, d("150")), ("Germany", 1979, d("80.01"))]
    assert rows(emissions.lowest_emitters(r)) == [
        ("Antarctica", None, None), ("Niue", d("0"), d("0")), ("Tuvalu", d("0.01"), d("0.01")),
        ("France", d("40"), d("40")), ("Russia", d("960"), d("240"))]
    assert rows(emissions.lowest_emitters(r, skip_missing=True))[0] == ("Niue", d("0"), d("0"))
    assert rows(emissions.emission_gap(r)) == [
        (1990, "USA", d("300")), (1991, "RUS", d("50")), (1992, "USA", d("0")), (1993, "USA", None)]


def test_empty_input(annual):
    none = emissions.emissions_country_rows(annual).where(F.lit(False))
    assert rows(emissions.period_emissions(none)) == [(None, None)]
    assert emissions.top_emitters(none).count() == 0
