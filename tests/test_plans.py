"""Physical plans have the shapes the design relies on."""

from __future__ import annotations

import contextlib
import io

from panora.operators.versions import current_country_rows
from panora.plans import covid, daily_checks, daily_reports, emissions
from panora.sources.tables import daily_table, emissions_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_version_reduction_limits_before_the_shuffle(spark, sf001):
    text = plan_text(covid.mean_median_age(current_country_rows(daily_table(spark, sf001), covid.COVID_COLUMNS)))
    assert "WindowGroupLimit" in text and "Partial" in text and "Final" in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_year_filter_reaches_the_scan(spark, sf001):
    text = plan_text(covid.top_countries_by_cases_job(spark, sf001))
    assert "GreaterThanOrEqual(date,2021-01-01)" in text and "LessThanOrEqual(date,2021-12-31)" in text
    assert "TakeOrderedAndProject" in text


def test_emissions_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(emissions.top_emitters_job(spark, sf001))
    assert "ReadSchema: struct<country:string,iso_code:string,year:bigint,total:decimal(15,2)>" in text
    assert "Not(In(iso_code, [WLD,XIT]))" in text


def test_best_row_per_group_uses_a_group_limit(spark, sf001):
    text = plan_text(emissions.peak_emission_year(emissions.emissions_country_rows(emissions_table(spark, sf001))))
    assert "WindowGroupLimit" in text


def test_no_cross_joins_or_python_in_batch_reports(spark, sf001):
    for df in (
        daily_reports.growth_rate_weekly_job(spark, sf001),
        daily_checks.continent_rollup_reconciliation_job(spark, sf001),
        daily_checks.cases_running_total_check_job(spark, sf001),
    ):
        text = plan_text(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython", "BatchEvalPython"):
            assert bad not in text
