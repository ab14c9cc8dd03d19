"""Intraday history snapshots: normalisation and OHLCV resampling.

Snapshots overlap: each holds the last one or five sessions up to its fetch
time, and its last minute may still be forming.  Normalisation keeps, per
(symbol, minute), the bar of the newest snapshot.  All steps are grouped
aggregates with map-side combining, so a heavily traded symbol is reduced
before each shuffle rather than gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.functions.dates import utc_date
from quantlake.functions.numbers import nan_to_null
from quantlake.operators.resample import epoch_bucket, ohlcv

PRICES = ("open", "high", "low", "close")
RESAMPLE_WIDTHS = (2, 5, 15, 30, 60, 90)
MINUTE_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume", "dividends",
                  "stock_splits", "fetched_at"]


def ingest_intraday_history(snapshots: DataFrame) -> DataFrame:
    """One bar per (symbol, minute): newest snapshot wins, empty bars dropped.

    A bar with no price at all (NaN or NULL everywhere) is dropped first.
    Equal fetch times are broken by the greater volume, then the greater close.
    NaN in a kept price becomes NULL.
    """
    clean = snapshots.select(
        "symbol", "ts", *[nan_to_null(F.col(c)).alias(c) for c in PRICES],
        "volume", "dividends", "stock_splits", "fetched_at")
    traded = clean.where(F.coalesce(*[F.col(c) for c in PRICES]).isNotNull())
    newest = F.max(F.struct(
        F.col("fetched_at").alias("_f"), F.col("volume").alias("_v"), F.col("close").alias("_c"),
        *[F.col(c) for c in MINUTE_COLUMNS if c not in ("symbol", "ts")]))
    return (traded.groupBy("symbol", "ts").agg(newest.alias("_b"))
            .select("symbol", "ts", *[F.col(f"_b.{c}").alias(c)
                                      for c in MINUTE_COLUMNS if c not in ("symbol", "ts")]))


def intraday_to_daily(minutes: DataFrame) -> DataFrame:
    """One daily bar per symbol and UTC calendar day from normalised minutes."""
    days = minutes.withColumn("date", utc_date(F.col("ts")))
    return ohlcv(days, ["symbol", "date"], F.col("ts"), "minutes").select(
        "symbol", "date", "open", "high", "low", "close", "volume", "minutes")


def resample_intraday_bars(minutes: DataFrame, width: int = 5) -> DataFrame:
    """Fixed-width bars aligned to multiples of ``width`` minutes from the Unix epoch."""
    if width not in RESAMPLE_WIDTHS:
        raise ValueError(f"width must be one of {RESAMPLE_WIDTHS}")
    bars = minutes.withColumn("bar_start", epoch_bucket(F.col("ts"), width))
    return ohlcv(bars, ["symbol", "bar_start"], F.col("ts"), "minutes").select(
        "symbol", "bar_start", "open", "high", "low", "close", "volume", "minutes")


# Reference SQL (DuckDB dialect, tables as views).

# NaN is detected through its text form: DuckDB folds ``isnan`` over Parquet
# columns to false when the column statistics (which omit NaN) allow it.
def _nan_to_null_sql(col: str) -> str:
    return f"CASE WHEN lower(CAST({col} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {col} END"


INGEST_INTRADAY_HISTORY_SQL = f"""
WITH c AS (
  SELECT symbol, ts, {_nan_to_null_sql('open')} AS open, {_nan_to_null_sql('high')} AS high,
    {_nan_to_null_sql('low')} AS low, {_nan_to_null_sql('close')} AS close,
    volume, dividends, stock_splits, fetched_at
  FROM intraday_bars)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts
            ORDER BY fetched_at DESC, volume DESC NULLS LAST, close DESC NULLS LAST) AS rn
  FROM c WHERE coalesce(open, high, low, close) IS NOT NULL)
WHERE rn = 1
"""

INTRADAY_TO_DAILY_SQL = f"""
SELECT symbol, CAST(ts AS DATE) AS date, arg_min_null(open, ts) AS open, max(high) AS high,
  min(low) AS low, arg_max_null(close, ts) AS close, sum(volume) AS volume, count(*) AS minutes
FROM ({INGEST_INTRADAY_HISTORY_SQL}) GROUP BY symbol, CAST(ts AS DATE)
"""

RESAMPLE_INTRADAY_BARS_SQL = f"""
SELECT symbol, to_timestamp(floor(epoch(ts) / 300) * 300) AS bar_start,
  arg_min_null(open, ts) AS open, max(high) AS high, min(low) AS low,
  arg_max_null(close, ts) AS close, sum(volume) AS volume, count(*) AS minutes
FROM ({INGEST_INTRADAY_HISTORY_SQL}) GROUP BY ALL
"""
