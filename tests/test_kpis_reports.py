"""KPI, dashboard and report cases worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quantlake import schemas
from quantlake.jobs import reports as jobs
from quantlake.jobs.kpis import sector_comparison
from quantlake.plans import kpis, reports
from quantlake.sources.tables import read_table

D = dt.date(2024, 1, 5)
TS = dt.datetime(2024, 1, 6)


def _kpis(spark, rows):
    full = [(i + 1, s, sec, "US", d, None, None if m is None else Decimal(str(m)), r, TS)
            for i, (s, sec, d, m, r) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.FINANCIAL_KPIS)


def _prices(spark, symbols, closes_by_symbol, end=D):
    rows, i = [], 0
    for s in symbols:
        closes = closes_by_symbol[s]
        for k, c in enumerate(closes):
            i += 1
            day = end - dt.timedelta(days=len(closes) - 1 - k)
            rows.append((i, s, day, None, None, None, Decimal(str(c)), 1, "primary_feed", TS))
    return spark.createDataFrame(rows, schemas.STOCK_PRICES)


def test_dashboard_ranks_null_margin_first_and_null_volatility_last(spark):
    k = _kpis(spark, [("A", "Tech", D, None, 1.0), ("B", "Tech", D, 0.3, 1.0), ("C", "Tech", D, 0.3, 1.0),
                      ("D", "Tech", D, 0.1, 1.0), ("A", "Tech", D - dt.timedelta(days=1), 0.9, 1.0)])
    closes = {"A": [10, 11, 10], "B": [10, 12, 10], "C": [10, 12, 10], "D": [10, 10]}
    out = {r.symbol: (r.sector_rank, r.volatility_percentile, r.volatility_20d) for r in
           kpis.financial_dashboard(k, _prices(spark, list(closes), closes)).collect()}
    assert {s: v[0] for s, v in out.items()} == {"A": 1, "B": 2, "C": 2, "D": 4}
    # D has two closes, so one return and no deviation: NULL volatility sorts last.
    assert out["D"][2] is None and out["D"][1] == 1.0
    assert out["A"][1] == 0.0 and abs(out["B"][1] - 1 / 3) < 1e-12 and abs(out["C"][1] - 1 / 3) < 1e-12


def test_kpi_refresh_inserts_unknown_once(spark):
    metrics = spark.createDataFrame(
        [(1, "ZZZ", D, Decimal("1"), None, None, None, None, 2.5, TS)], schemas.STOCK_METRICS)
    sector_map = spark.createDataFrame([("AAA", "Tech", "US")], schemas.SECTOR_MAP)
    empty = spark.createDataFrame([], schemas.FINANCIAL_KPIS)
    rows = kpis.kpi_refresh(metrics, empty, sector_map).collect()
    assert [(r.sector, r.region, r.risk_score) for r in rows] == [("Unknown", "Global", 2.5)]
    stored = spark.createDataFrame([(1, "ZZZ", "Unknown", "Global", D, None, None, 2.5, TS)],
                                   schemas.FINANCIAL_KPIS)
    assert kpis.kpi_refresh(metrics, stored, sector_map).count() == 0


def test_fundamentals_take_the_latest_period_in_force(spark):
    k = _kpis(spark, [("A", "Tech", dt.date(2024, 3, 1), None, 1.0),
                      ("A", "Tech", dt.date(2024, 2, 28), None, 1.0),
                      ("B", "Tech", dt.date(2024, 3, 1), None, 1.0)])
    f = dt.datetime(2024, 1, 1)
    lines = [("A", "income_statement", "Total Revenue", dt.date(2022, 12, 31), 100.0, f),
             ("A", "income_statement", "Net Income", dt.date(2022, 12, 31), 10.0, f),
             ("A", "income_statement", "Total Revenue", dt.date(2023, 12, 31), 200.0, f),
             ("A", "income_statement", "Net Income", dt.date(2023, 12, 31), 30.0, f)]
    st = spark.createDataFrame(lines, schemas.STATEMENT_LINES)
    out = {(r.symbol, r.date): (r.revenue, r.profit_margin) for r in
           kpis.fundamental_kpis(k, st, lag_days=60).collect()}
    # 2023-12-31 + 60 days = 2024-02-29: in force on 03-01, not yet on 02-28.
    assert out[("A", dt.date(2024, 3, 1))] == (Decimal("200.000000"), Decimal("0.150000"))
    assert out[("A", dt.date(2024, 2, 28))] == (Decimal("100.000000"), Decimal("0.100000"))
    assert out[("B", dt.date(2024, 3, 1))] == (None, None)


def _metrics(spark, rows):
    full = [(i + 1, s, d, None if c is None else Decimal(str(c)), None, None, None, None, v, TS)
            for i, (s, d, c, v) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.STOCK_METRICS)


def test_weekly_report_both_forms(spark):
    m = _metrics(spark, [("S", dt.date(2024, 1, 4), 10, 1.0), ("S", dt.date(2024, 1, 7), 12, 3.0),
                         ("S", dt.date(2024, 1, 8), 8, None)])
    weekly = [(r.week_start, r.week_open, r.week_close, r.week_high, r.week_low)
              for r in reports.weekly_report(m).collect()]
    assert weekly == [(dt.date(2024, 1, 1), 10, 12, 12, 10), (dt.date(2024, 1, 8), 8, 8, 8, 8)]
    written = [(r.week_open, r.week_close, r.week_high, r.week_low, r.avg_volatility)
               for r in reports.weekly_report_as_written(m).collect()]
    assert written == [(10, 8, 12, 8, 2.0)] * 3


def test_monthly_report_window_and_return(spark):
    m = _metrics(spark, [("S", dt.date(2024, 1, 31), 5, None), ("S", dt.date(2024, 2, 1), 10, None),
                         ("S", dt.date(2024, 2, 29), 15, None)])
    rows = reports.monthly_report(m, "2024-05-31").collect()
    assert [(r.month, r.avg_price, r.max_price, r.min_price, r.month_open, r.month_close,
             r.monthly_return_pct) for r in rows] == [
        (dt.date(2024, 2, 1), 12.5, 15, 10, 10, 15, 50.0)]
    grain = reports.monthly_report_daily_grain(m, "2024-05-31").collect()
    assert [(r.date, r.month_open, r.month_close) for r in grain] == [
        (dt.date(2024, 2, 1), 10, 15), (dt.date(2024, 2, 29), 10, 15)]


def test_daily_report_drops_stale_symbols(spark):
    m = _metrics(spark, [("A", dt.date(2024, 1, 5), 1, None), ("B", dt.date(2024, 1, 4), 1, None)])
    assert [r.symbol for r in reports.daily_report(m).collect()] == ["A"]


def test_approx_company_count_is_close(spark, sf):
    k = read_table(spark, sf, "financial_kpis")
    exact = k.groupBy("sector", "date").agg(F.count_distinct("symbol").alias("n"))
    approx = kpis.approx_sector_symbol_count(k)
    cond = exact["sector"].eqNullSafe(approx["sector"]) & (exact["date"] == approx["date"])
    joined = exact.join(approx, cond, "full").select("n", "approx_companies").collect()
    assert len(joined) == exact.count() == approx.count()
    for r in joined:
        assert r.n <= 100 and r.approx_companies == r.n


def test_approx_company_count_on_large_groups(spark):
    sizes = [1, 50, 100, 101, 1000, 20000, 100000]
    rows = spark.range(sum(sizes)).select(
        F.when(F.col("id") < sizes[0], F.lit(0))
         .otherwise(F.lit(None)).alias("_g"), "id")
    bounds, start = [], 0
    for i, n in enumerate(sizes):
        bounds.append((i, start, start + n))
        start += n
    group = F.lit(None)
    for i, lo, hi in bounds:
        group = F.when((F.col("id") >= lo) & (F.col("id") < hi), F.lit(f"S{i}")).otherwise(group)
    k = rows.select(group.alias("sector"), F.lit(D).alias("date"),
                    F.concat(F.lit("T"), F.col("id").cast("string")).alias("symbol"))
    got = {r.sector: r.approx_companies for r in kpis.approx_sector_symbol_count(k).collect()}
    for i, n in enumerate(sizes):
        est = got[f"S{i}"]
        if n <= 100:
            assert est == n
        assert abs(est - n) <= 0.05 * n


@pytest.mark.parametrize("report,keys", [
    (jobs.daily_report, ["symbol"]), (jobs.weekly_report, ["symbol", "week_start"]),
    (jobs.weekly_report_as_written, ["symbol", "week_start"]), (jobs.monthly_report, ["symbol", "month"]),
    (jobs.monthly_report_daily_grain, ["symbol", "month"])])
def test_reports_come_in_order(spark, sf, report, keys):
    rows = [tuple(r) for r in report(spark, sf).select(*keys).collect()]
    assert len(rows) > 1 and rows == sorted(rows)


def test_sectors_come_latest_first_then_by_margin_with_unknown_ahead(spark, sf):
    rows = [(-r.date.toordinal(), r.avg_profit_margin is not None, -(r.avg_profit_margin or 0))
            for r in sector_comparison(spark, sf).collect()]
    assert len(rows) > 1 and rows == sorted(rows)


def test_week_opens_and_closes_by_date_then_id(spark):
    """Made-up rows of one week: extreme and missing ids, and a missing close that ends the week."""
    rows = [("A", "2024-01-02", 2**63 - 1, 5), ("A", "2024-01-02", -2**63, 6), ("A", "2024-01-02", None, 7),
            ("A", "2024-01-03", -2**63, 8), ("A", "2024-01-03", 1, None), (None, None, 1, 9)]
    m = (spark.createDataFrame(rows, "symbol string, date string, id long, close int")
         .selectExpr("symbol", "cast(date as date) as date", "id", "cast(close as decimal(18,6)) as close", "0D as volatility"))
    out = [(r.symbol, r.week_open, r.week_close) for r in reports.weekly_report(m).collect()]
    assert out == [(None, 9, 9), ("A", 7, None)]
