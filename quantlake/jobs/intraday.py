"""Intraday history jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantlake.jobs._common import stored, table
from quantlake.sources import intraday


def _minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return intraday.ingest_intraday_history(table(spark, data_dir, "intraday_bars"))


def ingest_intraday_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised minute table: one stored bar per symbol and minute, newest snapshot winning."""
    return stored(_minutes(spark, data_dir), "minute_bars")


def intraday_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars (UTC days) from the normalised minutes."""
    return intraday.intraday_to_daily(_minutes(spark, data_dir))


def resample_intraday_bars(spark: SparkSession, data_dir: str, width: int = 5) -> DataFrame:
    """Fixed-width bars aligned to the Unix epoch from the normalised minutes."""
    return intraday.resample_intraday_bars(_minutes(spark, data_dir), width)
