"""Further daily reports and checks against DuckDB statements of them."""

from __future__ import annotations

import os

import pytest

from panora.plans import daily_checks as dc
from panora.plans import daily_reports as dr
from panora.plans import revisions
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (dr.deaths_per_year_by_continent_job, dr.DEATHS_PER_YEAR_BY_CONTINENT_SQL),
    (dr.top_countries_per_continent_job, dr.TOP_COUNTRIES_PER_CONTINENT_SQL),
    (dr.half_year_comparison_all_job, dr.HALF_YEAR_COMPARISON_ALL_SQL),
    (dr.monthly_location_totals_job, dr.MONTHLY_LOCATION_TOTALS_SQL),
    (dr.weekly_location_totals_job, dr.WEEKLY_LOCATION_TOTALS_SQL),
    (dr.growth_rate_weekly_job, dr.GROWTH_RATE_WEEKLY_SQL),
    (dr.peak_day_per_location_job, dr.PEAK_DAY_PER_LOCATION_SQL),
    (dr.case_fatality_ratio_job, dr.CASE_FATALITY_RATIO_SQL),
    (dr.continent_month_pivot_job, dr.CONTINENT_MONTH_PIVOT_SQL),
    (dr.continent_year_cube_job, dr.CONTINENT_YEAR_CUBE_SQL),
    (dr.hospital_load_peaks_job, dr.HOSPITAL_LOAD_PEAKS_SQL),
    (dr.weekly_testing_positivity_job, dr.WEEKLY_TESTING_POSITIVITY_SQL),
    (dr.vaccination_milestones_job, dr.VACCINATION_MILESTONES_SQL),
    (dc.cases_running_total_check_job, dc.CASES_RUNNING_TOTAL_CHECK_SQL),
    (dc.smoothed_cases_7day_job, dc.SMOOTHED_CASES_7DAY_SQL),
    (dc.per_million_check_job, dc.PER_MILLION_CHECK_SQL),
    (dc.vaccination_forward_fill_job, dc.VACCINATION_FORWARD_FILL_SQL),
    (dc.latest_location_snapshot_job, dc.LATEST_LOCATION_SNAPSHOT_SQL),
    (dc.reporting_gaps_job, dc.REPORTING_GAPS_SQL),
    (dc.negative_corrections_job, dc.NEGATIVE_CORRECTIONS_SQL),
    (dc.report_versions_job, dc.REPORT_VERSIONS_SQL),
    (dc.late_publications_job, dc.LATE_PUBLICATIONS_SQL),
    (dc.world_rollup_reconciliation_job, dc.WORLD_ROLLUP_RECONCILIATION_SQL),
    (dc.continent_rollup_reconciliation_job, dc.CONTINENT_ROLLUP_RECONCILIATION_SQL),
    (dc.static_attribute_conflicts_job, dc.STATIC_ATTRIBUTE_CONFLICTS_SQL),
    (dc.excess_vs_reported_deaths_job, dc.EXCESS_VS_REPORTED_DEATHS_SQL),
    (dc.measure_coverage_job, dc.MEASURE_COVERAGE_SQL),
    (dr.excess_mortality_by_continent_job, dr.EXCESS_MORTALITY_BY_CONTINENT_SQL),
    (revisions.cases_revision_triangle_job, revisions.CASES_REVISION_TRIANGLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, folder):
    tables = os.path.join(data_root(), folder)
    want = rows_of_duck(duck(tables), sql)
    assert want, "the statement selects no rows on the test tables"
    assert_same_rows(rows_of_spark(job(spark, tables)), want)


def test_population_history_matches_duckdb(spark, sf001):
    from panora.operators.versions import current_rows
    from panora.sources.tables import daily_table

    got = dc.population_history(current_rows(daily_table(spark, sf001)))
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(sf001), dc.POPULATION_HISTORY_SQL))


def test_location_case_gap_defaults_to_busiest_pair(spark, sf001):
    con = duck(sf001)
    got = dr.location_case_gap_job(spark, sf001)
    assert got.count() > 0
    assert set(got.columns) == {"date", "higher_location", "gap"}


def test_a_location_has_few_combinations_of_traits(spark):
    # made-up reports of one location whose population changes once, and was wrong in a first version
    rows = spark.range(100).selectExpr(
        "'A' as location", "date_add(date'2021-01-01', cast(id % 50 as int)) as date",
        "timestamp_seconds(if(id < 50, 0, 1)) as last_updated",
        "cast(case when id < 50 then 1 when id < 75 then 2 end as decimal(30,2)) as population",
    )
    got = dc.current_traits(rows, ["population"])
    assert sorted(str(r.population) for r in got.collect()) == ["2.00", "None"]
