"""Laws: idempotence, and independence from input order and partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from quantlake.plans import indicators, kpis, quality, reports
from quantlake.sources.tables import read_table


def _rows(df):
    """Rows normalised to 9 significant digits (double sums depend on order)."""
    from tests.helpers import spark_rows
    return sorted(map(str, spark_rows(df)))


def test_deduplicate_twice_equals_once(spark, odd):
    prices = read_table(spark, odd, "stock_prices")
    once = quality.deduplicate_prices(prices)
    assert _rows(quality.deduplicate_prices(once)) == _rows(once)


def test_clean_twice_equals_once(spark, odd):
    prices = read_table(spark, odd, "stock_prices")
    once = quality.clean_prices(prices)
    assert _rows(quality.clean_prices(once)) == _rows(once)


def test_integrate_twice_equals_once(spark, odd):
    prices = read_table(spark, odd, "stock_prices")
    once = quality.integrate_sources(prices)
    assert _rows(quality.integrate_sources(once)) == _rows(once)


def test_results_ignore_input_order_and_partitioning(spark, odd):
    prices = read_table(spark, odd, "stock_prices")
    shuffled = prices.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    for plan in (indicators.trading_signals, indicators.volatility_analysis,
                 lambda p: indicators.rsi(p, 14), quality.duplicate_rows):
        assert _rows(plan(shuffled)) == _rows(plan(prices))
    metrics = read_table(spark, odd, "stock_metrics")
    mixed = metrics.repartition(5, F.rand(11))
    for plan in (reports.weekly_bars, lambda m: reports.monthly_report(m, "2024-12-31")):
        assert _rows(plan(mixed)) == _rows(plan(metrics))
    k = read_table(spark, odd, "financial_kpis")
    assert _rows(kpis.sector_comparison(k.repartition(4, F.rand(1)))) == _rows(kpis.sector_comparison(k))


def test_a_future_bar_never_changes_a_past_indicator(spark, sf):
    prices = read_table(spark, sf, "stock_prices")
    cut = "2023-06-30"
    past = indicators.metrics_columns(prices.where(F.col("date") <= cut))
    full = indicators.metrics_columns(prices).where(F.col("date") <= cut)
    assert _rows(past) == _rows(full)
