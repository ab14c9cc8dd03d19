"""Indicator jobs over the raw price table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quantlake.jobs._common import stored
from quantlake.plans import indicators, momentum, regimes
from quantlake.sources.tables import read_table


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_prices")


def price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily return and 20/50/200-row trailing mean close of every deduplicated raw bar."""
    return indicators.price_trends(_prices(spark, data_dir))


def trading_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossover and 200-row position labels of every deduplicated raw bar."""
    return indicators.trading_signals(_prices(spark, data_dir))


def volatility_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 20/60-row return deviation and 20-row mean absolute return per bar."""
    return indicators.volatility_analysis(_prices(spark, data_dir))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calm and turbulent periods of each symbol's history."""
    return regimes.volatility_regimes(_prices(spark, data_dir))


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-change relative strength index (simple averages) per bar."""
    return indicators.rsi(_prices(spark, data_dir), 14)


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential averages and the MACD indicator of every deduplicated raw bar."""
    return momentum.macd(_prices(spark, data_dir))


def return_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact median and max of daily returns per symbol."""
    return indicators.return_statistics(_prices(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th/50th/95th return percentiles per symbol (bounded sketches)."""
    return indicators.approx_return_quantiles(_prices(spark, data_dir))


def stock_metrics_build(spark: SparkSession, data_dir: str,
                        processed_at: dt.datetime | None = None) -> DataFrame:
    """The processed metrics table built from raw prices, stamped with one run time and stored."""
    stamp = processed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return stored(indicators.stock_metrics_build(_prices(spark, data_dir), stamp), "stock_metrics")
