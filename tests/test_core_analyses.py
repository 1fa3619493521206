"""The eight epidemic and five emissions analyses against DuckDB statements of them."""

from __future__ import annotations

import pytest

from panora.plans import covid, emissions
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (covid.covid_country_rows_job, covid.COVID_COUNTRY_ROWS_SQL, 11),
    (covid.countries_per_continent_job, covid.COUNTRIES_PER_CONTINENT_SQL, None),
    (covid.deaths_per_year_job, covid.DEATHS_PER_YEAR_SQL, None),
    (covid.top_continents_job, covid.TOP_CONTINENTS_SQL, None),
    (covid.top_countries_by_cases_job, covid.TOP_COUNTRIES_BY_CASES_SQL, None),
    (covid.top_countries_by_deaths_job, covid.TOP_COUNTRIES_BY_DEATHS_SQL, None),
    (covid.first_half_deaths_job, covid.FIRST_HALF_DEATHS_SQL, None),
    (covid.monthly_cases_and_vaccinations_job, covid.MONTHLY_CASES_AND_VACCINATIONS_SQL, None),
    (covid.mean_median_age_job, covid.MEAN_MEDIAN_AGE_SQL, None),
    (emissions.emissions_country_rows_job, emissions.EMISSIONS_COUNTRY_ROWS_SQL, None),
    (emissions.emissions_in_period_job, emissions.EMISSIONS_IN_PERIOD_SQL, None),
    (emissions.period_emissions_job, emissions.PERIOD_EMISSIONS_SQL, None),
    (emissions.top_emitters_job, emissions.TOP_EMITTERS_SQL, None),
    (emissions.peak_emission_year_job, emissions.PEAK_EMISSION_YEAR_SQL, None),
    (emissions.lowest_emitters_job, emissions.LOWEST_EMITTERS_SQL, None),
    (emissions.emission_gap_job, emissions.EMISSION_GAP_SQL, None),
]


@pytest.mark.parametrize("job,sql,width", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_at_defaults(spark, job, sql, width, folder, request):
    import os

    from tests.conftest import data_root

    tables = os.path.join(data_root(), folder)
    df = job(spark, tables)
    if width:
        df = df.select(df.columns[:width])
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(tables), sql))


# Parameters that select real rows of the test tables: the defaults name
# countries that the invented tables do not contain.
def _location(con):
    return con.execute(
        "SELECT location FROM daily_panel WHERE continent IS NOT NULL "
        "GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    ).fetchone()[0]


def test_location_analyses_on_real_location(spark, sf001):
    con = duck(sf001)
    loc = _location(con)
    quoted = loc.replace("'", "''")
    got = covid.first_half_deaths_job(spark, sf001, location=loc)
    want = rows_of_duck(con, covid.FIRST_HALF_DEATHS_SQL.replace("'Brazil'", f"'{quoted}'"))
    assert len(want) == 2
    assert_same_rows(rows_of_spark(got), want, ordered=True)
    got = covid.monthly_cases_and_vaccinations_job(spark, sf001, location=loc)
    want = rows_of_duck(con, covid.MONTHLY_CASES_AND_VACCINATIONS_SQL.replace("'Brazil'", f"'{quoted}'"))
    assert len(want) > 10
    assert_same_rows(rows_of_spark(got), want, ordered=True)


def test_emission_analyses_on_real_countries(spark, sf001):
    con = duck(sf001)
    names = [r[0] for r in con.execute(
        "SELECT country FROM annual_emissions WHERE iso_code NOT IN ('XIT','WLD') "
        "GROUP BY 1 ORDER BY sum(total) DESC NULLS LAST, 1 LIMIT 3").fetchall()]
    got = emissions.peak_emission_year_job(spark, sf001, countries=names)
    sql = emissions.PEAK_EMISSION_YEAR_SQL.replace(
        "('USA', 'Russia', 'Germany')", "(" + ", ".join(f"'{n}'" for n in names) + ")")
    want = rows_of_duck(con, sql)
    assert len(want) == 3
    assert_same_rows(rows_of_spark(got), want, ordered=True)
    got = emissions.emission_gap_job(spark, sf001, left=names[0], right=names[1], labels=("L", "R"))
    sql = (emissions.EMISSION_GAP_SQL.replace("'Russia'", f"'{names[0]}'")
           .replace("country = 'USA'", f"country = '{names[1]}'")
           .replace("'RUS'", "'L'").replace("ELSE 'USA'", "ELSE 'R'"))
    want = rows_of_duck(con, sql)
    assert len(want) >= 20
    assert_same_rows(rows_of_spark(got), want)
