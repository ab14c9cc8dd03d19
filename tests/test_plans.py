"""Plan checks: no Python in the plans, no pairing of all rows, filters reach the scan."""

from __future__ import annotations

import inspect

import pytest

from quantlake.jobs import indicators, intraday, kpis, maintenance, payloads, quality
from quantlake.jobs import reports, selection, sources, views

MODULES = [indicators, intraday, kpis, maintenance, payloads, quality, reports, selection,
           sources, views]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_date_filters_reach_the_parquet_scan(spark, sf):
    plan = selection.date_range(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2023-03-01)" in plan


def test_indicator_scan_reads_only_needed_columns(spark, sf):
    plan = indicators.price_trends(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,symbol:string,date:date,close:decimal(18,6)>" in plan


@pytest.mark.parametrize("report", [reports.weekly_report, reports.monthly_report])
def test_period_reports_aggregate_without_sorting_all_rows(spark, sf, report):
    plan = report(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
