"""Selection and reshaping jobs over the raw price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.jobs._common import AS_OF, table
from quantlake.plans import selection


def lookback_period(spark: SparkSession, data_dir: str, period: str = "3mo", as_of=AS_OF) -> DataFrame:
    """Raw bars of a named lookback period ending on the as-of date."""
    return selection.lookback_period(table(spark, data_dir, "stock_prices"), period, as_of)


def date_range(spark: SparkSession, data_dir: str, start="2023-03-01", end="2023-07-01",
               as_of=AS_OF) -> DataFrame:
    """Raw bars in [start, end), or the year to the as-of date when a bound is missing."""
    return selection.date_range(table(spark, data_dir, "stock_prices"), start, end, as_of)


def select_symbols(spark: SparkSession, data_dir: str, sector: str = "Technology") -> DataFrame:
    """Bars of every symbol the classification files under ``sector``."""
    requested = table(spark, data_dir, "sector_map").where(F.col("sector") == sector)
    prices = table(spark, data_dir, "stock_prices")
    return selection.select_symbols(prices, requested).select("id", "symbol", "date", "close", "volume")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five deduplicated bars by symbol and date."""
    return selection.preview(table(spark, data_dir, "stock_prices"))


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest 100 deduplicated bars of each symbol."""
    return selection.compact_history(table(spark, data_dir, "stock_prices"))


def resample_daily_bars(spark: SparkSession, data_dir: str, period: str = "week") -> DataFrame:
    """Weekly, monthly or quarterly OHLCV bars from deduplicated daily bars."""
    return selection.resample_daily_bars(table(spark, data_dir, "stock_prices"), period)


def history_request(spark: SparkSession, data_dir: str, period: str = "1y",
                    interval: str = "1wk", as_of=AS_OF) -> DataFrame:
    """Weekly bars of the year to the as-of date, as a history request names them."""
    return selection.history_request(table(spark, data_dir, "stock_prices"), period, interval, as_of)
