"""OHLCV aggregation of finer bars into coarser ones.

Open and close are ``min_by`` / ``max_by`` of the bar time, high and low the
extremes of non-NULL values, volume the sum: all mergeable aggregates, so
Spark combines them map-side and a heavily traded symbol is pre-aggregated
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ohlcv(bars: DataFrame, keys: list, order: Column, count_name: str) -> DataFrame:
    """Open (first by ``order``), high, low, close (last), summed volume and a row count per ``keys``."""
    return bars.groupBy(*keys).agg(
        F.min_by("open", order).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias(count_name),
    )


def epoch_bucket(ts: Column, minutes: int) -> Column:
    """``ts`` rounded down to a multiple of ``minutes`` counted from the Unix epoch."""
    width = minutes * 60
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / width) * width)
