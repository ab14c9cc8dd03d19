"""Corrections of stored KPIs, and sector summaries of any period against the whole history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quantlake.jobs._common import stored_tables
from quantlake.plans.sectors import sector_days, sector_period_summary
from quantlake.plans.upkeep import revise_kpis
from quantlake.sources.tables import read_table
from tests.helpers import duck


def test_a_second_revision_writes_nothing(spark, odd, monkeypatch):
    metrics, companies = read_table(spark, odd, "stock_metrics"), read_table(spark, odd, "sector_map")
    tables = stored_tables(spark, odd, "financial_kpis")
    first = revise_kpis(tables, metrics, companies).collect()
    monkeypatch.setattr(tables, "replace", lambda *a: pytest.fail("nothing is outdated"))
    assert sorted(map(str, revise_kpis(tables, metrics, companies).collect())) == sorted(map(str, first))


@pytest.mark.parametrize("first, last", [("2024-01-01", "2024-12-31"), ("2021-03-05", "2023-01-02"), ("2024-06-03", "2024-06-03")])
def test_period_from_daily_summaries(spark, odd, first, last):
    kpis = read_table(spark, odd, "financial_kpis")
    got = {r.sector: r for r in sector_period_summary(sector_days(kpis), first, last).collect()}
    want = duck(odd).sql(f"""SELECT sector, count(*), count(DISTINCT symbol), list(risk_score) FILTER (risk_score IS NOT NULL)
                             FROM financial_kpis WHERE date BETWEEN '{first}' AND '{last}' GROUP BY sector""").fetchall()
    assert got.keys() == {w[0] for w in want}
    for sector, rows, companies, risks in want:
        r = got[sector]
        assert r.kpi_rows == rows and abs(r.approx_companies - companies) <= max(1, 0.05 * companies)
        if not risks:
            assert r.median_risk is None
            continue
        assert r.median_risk in risks
        assert sum(x < r.median_risk for x in risks) <= 0.52 * len(risks) + 1
        assert sum(x <= r.median_risk for x in risks) >= 0.48 * len(risks) - 1


def test_no_risk_at_all(spark):
    kpis = spark.createDataFrame([("A", None, None)], "symbol string, sector string, risk_score double").withColumn("date", F.lit("2024-01-01").cast("date"))
    assert [tuple(r) for r in sector_period_summary(sector_days(kpis), "2024-01-01", "2024-01-01").collect()] == [(None, 1, 1, None)]
