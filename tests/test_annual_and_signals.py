"""Annual reports, statistics and cross-panel links against DuckDB statements of them."""

from __future__ import annotations

import os

import pytest

from panora.plans import annual_reports as ar
from panora.plans import country_series, linking, quality_gate, statistics
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (ar.peak_emission_year_all_job, ar.PEAK_EMISSION_YEAR_ALL_SQL),
    (ar.per_capita_peak_job, ar.PER_CAPITA_PEAK_SQL),
    (ar.emissions_leader_per_year_job, ar.EMISSIONS_LEADER_PER_YEAR_SQL),
    (ar.emission_yoy_change_job, ar.EMISSION_YOY_CHANGE_SQL),
    (ar.emission_fuel_shares_job, ar.EMISSION_FUEL_SHARES_SQL),
    (ar.emissions_cumulative_job, ar.EMISSIONS_CUMULATIVE_SQL),
    (ar.emissions_coverage_job, ar.EMISSIONS_COVERAGE_SQL),
    (ar.emissions_total_mismatch_job, ar.EMISSIONS_TOTAL_MISMATCH_SQL),
    (ar.emissions_duplicate_rows_job, ar.EMISSIONS_DUPLICATE_ROWS_SQL),
    (ar.emissions_share_of_world_job, ar.EMISSIONS_SHARE_OF_WORLD_SQL),
    (ar.emissions_decade_rollup_job, ar.EMISSIONS_DECADE_ROLLUP_SQL),
    (ar.emissions_rank_per_year_job, ar.EMISSIONS_RANK_PER_YEAR_SQL),
    (ar.top_per_capita_emitters_job, ar.TOP_PER_CAPITA_EMITTERS_SQL),
    (statistics.emissions_trend_fit_job, statistics.EMISSIONS_TREND_FIT_SQL),
    (statistics.stringency_cases_correlation_job, statistics.STRINGENCY_CASES_CORRELATION_SQL),
    (statistics.reporting_anomaly_flags_job, statistics.REPORTING_ANOMALY_FLAGS_SQL),
    (statistics.wave_peaks_job, statistics.WAVE_PEAKS_SQL),
    (statistics.hospital_load_per_wave_job, statistics.HOSPITAL_LOAD_PER_WAVE_SQL),
    (statistics.emissions_per_capita_trend_job, statistics.EMISSIONS_PER_CAPITA_TREND_SQL),
    (ar.main_emission_source_periods_job, ar.MAIN_EMISSION_SOURCE_PERIODS_SQL),
    (ar.emissions_change_drivers_job, ar.EMISSIONS_CHANGE_DRIVERS_SQL),
    (ar.emissions_inequality_job, ar.EMISSIONS_INEQUALITY_SQL),
    (country_series.even_daily_series_job, country_series.EVEN_DAILY_SERIES_SQL),
    (country_series.case_death_lag_job, country_series.CASE_DEATH_LAG_SQL),
    (quality_gate.daily_quality_gate_job, quality_gate.DAILY_QUALITY_GATE_SQL),
    (linking.location_country_matching_job, linking.LOCATION_COUNTRY_MATCHING_SQL),
    (linking.covid_vs_emissions_2020_job, linking.COVID_VS_EMISSIONS_2020_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, folder):
    tables = os.path.join(data_root(), folder)
    want = rows_of_duck(duck(tables), sql)
    assert_same_rows(rows_of_spark(job(spark, tables)), want, rel=1e-6)
