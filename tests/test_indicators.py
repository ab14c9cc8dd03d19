"""Per-symbol indicators: reference SQL comparisons and small worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quantlake import schemas
from quantlake.plans import indicators
from quantlake.sources.tables import read_table
from tests.helpers import assert_same_rows

CASES = [
    (indicators.price_trends, indicators.PRICE_TRENDS_SQL),
    (indicators.trading_signals, indicators.TRADING_SIGNALS_SQL),
    (indicators.volatility_analysis, indicators.VOLATILITY_ANALYSIS_SQL),
    (lambda p: indicators.rsi(p, 14), indicators.RSI_14_SQL),
    (indicators.return_statistics, indicators.RETURN_STATISTICS_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES)
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_reference_sql(spark, request, folder, plan, sql):
    data_dir = request.getfixturevalue(folder)
    prices = read_table(spark, data_dir, "stock_prices")
    assert assert_same_rows(plan(prices), data_dir, sql) > 0


def _bars(spark, closes, start=dt.date(2024, 1, 1), symbol="T"):
    rows = []
    for i, c in enumerate(closes):
        value = None if c is None else Decimal(str(c))
        rows.append((i + 1, symbol, start + dt.timedelta(days=i), value, value, value, value, 1,
                     "primary_feed", dt.datetime(2024, 1, 1)))
    return spark.createDataFrame(rows, schemas.STOCK_PRICES)


def _col(df, name):
    return [r[name] for r in df.orderBy("date").collect()]


def test_basics(spark):
    out = indicators.price_trends(_bars(spark, [100, 110, 99]))
    assert _col(out, "daily_return_pct") == [None, 10.0, -10.0]
    assert _col(out, "ma_20") == [100.0, 105.0, 103.0]
    vol = indicators.volatility_analysis(_bars(spark, [100, 110, 99]))
    v = _col(vol, "volatility_20d")
    assert v[0] is None and v[1] is None and abs(v[2] - 14.142136) < 1e-6
    assert _col(vol, "avg_daily_movement") == [None, 10.0, 10.0]
    sig = indicators.trading_signals(_bars(spark, [100, 110, 99]))
    assert _col(sig, "long_term_trend") == ["BELOW_200MA", "ABOVE_200MA", "BELOW_200MA"]


def test_zero_and_null_close(spark):
    assert _col(indicators.price_trends(_bars(spark, [10, 0, 5])), "daily_return_pct") == [None, -100.0, None]
    out = indicators.price_trends(_bars(spark, [10, None, 20]))
    assert _col(out, "daily_return_pct") == [None, None, None]
    assert _col(out, "ma_20") == [10.0, 10.0, 15.0]
    sig = indicators.trading_signals(_bars(spark, [10, None, 20]))
    assert _col(sig, "long_term_trend") == ["BELOW_200MA", "BELOW_200MA", "ABOVE_200MA"]


def test_first_cross_rising_and_falling(spark):
    up = _col(indicators.trading_signals(_bars(spark, list(range(1, 23)))), "trend_signal")
    assert up == ["NEUTRAL"] * 20 + ["GOLDEN_CROSS", "BULLISH"]
    down = _col(indicators.trading_signals(_bars(spark, list(range(22, 0, -1)))), "trend_signal")
    assert down == ["NEUTRAL"] * 20 + ["DEATH_CROSS", "BEARISH"]


def test_flat_series_never_crosses(spark):
    out = indicators.trading_signals(_bars(spark, [0.1] * 300))
    labels = out.groupBy("trend_signal", "long_term_trend").count().collect()
    assert [(r[0], r[1], r[2]) for r in labels] == [("NEUTRAL", "BELOW_200MA", 300)]


def test_rsi_first_value_on_row_15(spark):
    closes = [10, 11, 10, 12, 13, 12, 14, 15, 14, 16, 17, 16, 18, 19, 18, 20]
    out = _col(indicators.rsi(_bars(spark, closes)), "rsi")
    assert out[:14] == [None] * 14
    gains, losses = 13, 5  # changes of rows 2-15: +1 -1 +2 +1 -1 +2 +1 -1 +2 +1 -1 +2 +1 -1
    assert abs(out[14] - 100 * gains / (gains + losses)) < 1e-12
    flat = _col(indicators.rsi(_bars(spark, [5] * 16)), "rsi")
    assert flat[14:] == [50.0, 50.0]


def test_lowest_id_wins_and_windows_share_one_exchange(spark):
    rows = [(7, "A", dt.date(2024, 1, 2), Decimal("2"), None, None, Decimal("2"), 1, "manual",
             dt.datetime(2024, 1, 3)),
            (3, "A", dt.date(2024, 1, 2), Decimal("1"), None, None, Decimal("1"), 1, "primary_feed", dt.datetime(2024, 1, 3))]
    df = spark.createDataFrame(rows, schemas.STOCK_PRICES)
    assert [r.close for r in indicators.price_trends(df).collect()] == [Decimal("1.000000")]
    plan = indicators.signal_and_risk(df)._jdf.queryExecution().executedPlan().toString()
    # One exchange deduplicates by (symbol, date), one serves every window.
    assert plan.count("Exchange") == 2
    assert "WindowGroupLimit" in plan


def test_approx_quantiles_within_rank_bounds(spark, sf):
    prices = read_table(spark, sf, "stock_prices")
    exact = indicators.price_trends(prices).where(F.col("daily_return_pct").isNotNull())
    values = {}
    for r in exact.select("symbol", "daily_return_pct").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in indicators.approx_return_quantiles(prices).collect():
        vals = sorted(values[r.symbol])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            # A value repeated k times occupies ranks below+1 .. below+k.
            below = sum(1 for x in vals if x < v)
            upto = sum(1 for x in vals if x <= v)
            assert upto > below
            assert below + 1 <= q * n + 0.01 * n + 1 and upto >= q * n - 0.01 * n - 1


def test_rows_without_a_symbol_keep_their_indicators(spark, sf):
    prices = read_table(spark, sf, "stock_prices")
    name = prices.agg(F.min("symbol")).first()[0]
    unnamed = prices.withColumn("symbol", F.when(F.col("symbol") != name, F.col("symbol")))
    for plan in (indicators.price_trends, indicators.trading_signals, indicators.return_statistics):
        whole, found = plan(prices), plan(unnamed)
        assert found.where("symbol is null").count() == whole.where(F.col("symbol") == name).count() > 0
