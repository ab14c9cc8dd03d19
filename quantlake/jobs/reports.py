"""Report jobs over the stored metrics table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantlake.jobs._common import AS_OF, table
from quantlake.plans import reports


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored metrics on the latest date with a three-way trend and daily risk."""
    return reports.daily_report(table(spark, data_dir, "stock_metrics"))


def weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly open, close, high, low of closes and mean volatility per symbol."""
    return reports.weekly_report(table(spark, data_dir, "stock_metrics"))


def weekly_report_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history figures of each symbol on every stored metric row."""
    return reports.weekly_report_as_written(table(spark, data_dir, "stock_metrics"))


def monthly_report(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Monthly close statistics and return for the current and three previous months."""
    return reports.monthly_report(table(spark, data_dir, "stock_metrics"), as_of)


def monthly_report_daily_grain(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The monthly report at one row per distinct (symbol, date, close)."""
    return reports.monthly_report_daily_grain(table(spark, data_dir, "stock_metrics"), as_of)
