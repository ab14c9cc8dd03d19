"""Selecting and reshaping raw bars: periods, symbols, previews, resampling."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions import dates
from quantlake.operators.dedup import first_per_key, first_per_key_in_series
from quantlake.operators.joins import small_side
from quantlake.operators.resample import ohlcv
from quantlake.plans.indicators import latest_dates

BAR_COLUMNS = ["id", "symbol", "date", "open", "high", "low", "close", "volume"]


def lookback_period(prices: DataFrame, period: str = "3mo", as_of="2024-12-31") -> DataFrame:
    """Raw bars of a named lookback period ending on ``as_of`` (repeats kept).

    The bounds are literals, so the predicate reaches the Parquet scan.
    """
    return prices.where(dates.lookback_filter(F.col("date"), period, as_of))


def date_range(prices: DataFrame, start=None, end=None, as_of="2024-12-31") -> DataFrame:
    """Bars with start <= date < end; with either bound missing, the year to ``as_of``."""
    if start is None or end is None:
        return prices.where(dates.lookback_filter(F.col("date"), "1y", as_of))
    return prices.where((F.col("date") >= F.lit(dates.as_date(start)))
                        & (F.col("date") < F.lit(dates.as_date(end))))


def select_symbols(prices: DataFrame, symbols: DataFrame | Iterable[str]) -> DataFrame:
    """Bars of the requested symbols (exact text); requests without data add nothing.

    A requested list is applied as an ``isin`` filter (pushed to the scan); a
    DataFrame of requests as a left-semi join.
    """
    if isinstance(symbols, DataFrame):
        return prices.join(small_side(symbols.select("symbol").distinct()), "symbol", "left_semi")
    return prices.where(F.col("symbol").isin(list(symbols)))


def preview(prices: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` deduplicated bars by symbol then date.

    Rows beyond the first n keys are cut in each input partition, before any
    shuffle (``dense_rank() <= n`` is planned as a group limit).
    """
    first = F.dense_rank().over(Window.orderBy("symbol", "date"))
    rows = prices.select(*BAR_COLUMNS, first.alias("_rank")).where(F.col("_rank") <= n)
    return (first_per_key(rows, ["symbol", "date"], [F.col("id").asc()])
            .select(*BAR_COLUMNS).orderBy("symbol", "date"))


def compact_history(prices: DataFrame, n: int = 100) -> DataFrame:
    """The latest ``n`` deduplicated bars of each symbol (all of a shorter history).

    The latest n dates per symbol are cut with a group limit applied before
    the shuffle, so at most n dates per symbol and input partition move.
    """
    recent = latest_dates(prices.select(*BAR_COLUMNS), n)
    return first_per_key_in_series(recent).select(*BAR_COLUMNS)


def resample_daily_bars(prices: DataFrame, period: str = "week") -> DataFrame:
    """Weekly, monthly or quarterly OHLCV bars per symbol from deduplicated daily bars.

    Deduplication by (symbol, date) and the grouped aggregate both combine
    map-side, so neither repeated copies nor a long history gather in one task.
    """
    bars = (first_per_key(prices.select(*BAR_COLUMNS), ["symbol", "date"], [F.col("id").asc()])
            .withColumn("period_start", dates.period_start(F.col("date"), period)))
    return ohlcv(bars, ["symbol", "period_start"], F.col("date"), "days").select(
        "symbol", "period_start", "open", "high", "low", "close", "volume", "days")


def history_request(daily: DataFrame, period: str = "1y", interval: str = "1wk",
                    as_of="2024-12-31", minutes: DataFrame | None = None) -> DataFrame:
    """Bars of a history request: a named lookback period ending on ``as_of``, then an interval.

    Daily intervals (1d, 5d, 1wk, 1mo, 3mo) come from deduplicated daily bars
    (1d is the bars themselves); minute intervals from normalised minutes,
    whose lookback is taken on the UTC calendar date of each minute.  The
    period predicate is applied before any shuffle and reaches the scan.
    """
    if interval in MINUTE_INTERVALS:
        from quantlake.functions.dates import utc_date
        if minutes is None:
            raise ValueError("minute intervals need normalised minutes")
        recent = minutes.where(dates.lookback_filter(utc_date(F.col("ts")), period, as_of))
        return resample_bars(recent, None, interval)
    recent = lookback_period(daily, period, as_of)
    if interval == "1d":
        return first_per_key(recent.select(*BAR_COLUMNS), ["symbol", "date"],
                             [F.col("id").asc()]).select(*BAR_COLUMNS)
    return resample_bars(None, recent, interval)


# Reference SQL (DuckDB dialect, tables as views) for the default parameters.

DEDUPLICATED_PRICES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY id) AS rn FROM stock_prices)
WHERE rn = 1
"""

LOOKBACK_PERIOD_SQL = """
SELECT * FROM stock_prices
WHERE date > DATE '2024-12-31' - INTERVAL 3 MONTH AND date <= DATE '2024-12-31'
"""

DATE_RANGE_SQL = """
SELECT * FROM stock_prices WHERE date >= DATE '2023-03-01' AND date < DATE '2023-07-01'
"""

SELECT_SYMBOLS_SQL = """
SELECT id, symbol, date, close, volume FROM stock_prices
WHERE symbol IN (SELECT symbol FROM sector_map WHERE sector = 'Technology')
"""

PREVIEW_SQL = f"""
SELECT id, symbol, date, open, high, low, close, volume FROM ({DEDUPLICATED_PRICES_SQL})
ORDER BY symbol, date LIMIT 5
"""

COMPACT_HISTORY_SQL = f"""
SELECT id, symbol, date, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS pos
  FROM ({DEDUPLICATED_PRICES_SQL})) WHERE pos <= 100
"""

HISTORY_REQUEST_SQL = f"""
SELECT symbol, CAST(date_trunc('week', date) AS DATE) AS period_start,
  arg_min_null(open, date) AS open, max(high) AS high, min(low) AS low,
  arg_max_null(close, date) AS close, sum(volume) AS volume, count(*) AS days
FROM ({DEDUPLICATED_PRICES_SQL})
WHERE date > DATE '2024-12-31' - INTERVAL 12 MONTH AND date <= DATE '2024-12-31'
GROUP BY symbol, period_start
"""

RESAMPLE_DAILY_BARS_SQL = f"""
SELECT symbol, CAST(date_trunc('week', date) AS DATE) AS period_start,
  arg_min_null(open, date) AS open, max(high) AS high, min(low) AS low,
  arg_max_null(close, date) AS close, sum(volume) AS volume, count(*) AS days
FROM ({DEDUPLICATED_PRICES_SQL}) GROUP BY symbol, period_start
"""


# Bar intervals of history requests and how each is built: minute widths from
# normalised minutes, calendar periods from daily bars.
MINUTE_INTERVALS = {"1m": 1, "2m": 2, "5m": 5, "15m": 15, "30m": 30, "60m": 60, "90m": 90, "1h": 60}
DAILY_INTERVALS = {"1wk": "week", "1mo": "month", "3mo": "quarter"}


def resample_bars(minutes: DataFrame | None, daily: DataFrame | None, interval: str) -> DataFrame:
    """Bars at a named interval.

    1m-90m and 1h come from normalised minutes, 1d from minutes as UTC days,
    and 5d, 1wk, 1mo and 3mo from daily bars.

    ``5d`` buckets are five calendar days counted from 1970-01-01, like the
    minute widths; weeks start on Monday.
    """
    from quantlake.sources import intraday
    if interval in MINUTE_INTERVALS:
        width = MINUTE_INTERVALS[interval]
        if width == 1:
            return minutes
        return intraday.resample_intraday_bars(minutes, width)
    if interval == "1d":
        return intraday.intraday_to_daily(minutes)
    if interval in DAILY_INTERVALS:
        return resample_daily_bars(daily, DAILY_INTERVALS[interval])
    if interval == "5d":
        bars = (first_per_key(daily.select(*BAR_COLUMNS), ["symbol", "date"], [F.col("id").asc()])
                .withColumn("period_start",
                            F.date_add(F.lit("1970-01-01").cast("date"),
                                       F.floor(F.datediff("date", F.lit("1970-01-01").cast("date")) / 5)
                                       .cast("int") * 5)))
        return ohlcv(bars, ["symbol", "period_start"], F.col("date"), "days")
    raise ValueError(f"unknown interval {interval!r}")
