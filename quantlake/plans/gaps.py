"""Trading days that the raw price table lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions.text import clean_symbol
from quantlake.operators.joins import small_side


def trading_calendar(bars: DataFrame, spans: DataFrame) -> DataFrame:
    """Every date with a bar: whether it is a session, and the sessions around it.

    A date is a session if at least half of the symbols listed on it have a bar.  Symbols count as
    listed from their first to their last bar, so the number listed is a running total of first
    days less last days.  The windows run over one row a date.
    """
    def per_day(rows: DataFrame, day: str, name: str) -> DataFrame:
        return rows.groupBy(F.col(day).alias("date")).agg(F.count(F.lit(1)).alias(name))

    days = (per_day(bars, "date", "_bars").join(per_day(spans, "first", "_first"), "date", "left")
            .join(per_day(spans, "last", "_last"), "date", "left").fillna(0))
    forward, backward = Window.orderBy("date"), Window.orderBy(F.col("date").desc())
    listed = (F.sum("_first").over(forward.rowsBetween(Window.unboundedPreceding, Window.currentRow))
              - F.coalesce(F.sum("_last").over(forward.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    days = days.withColumn("session", 2 * F.col("_bars") >= listed)
    session_date = F.when(F.col("session"), F.col("date"))
    return days.select(
        "date", "session",
        F.count(session_date).over(forward.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("number"),
        F.last(session_date, True).over(forward.rowsBetween(Window.unboundedPreceding, -1)).alias("session_before"),
        F.last(session_date, True).over(backward.rowsBetween(Window.unboundedPreceding, -1)).alias("session_after"))


def history_gaps(prices: DataFrame) -> DataFrame:
    """Unbroken runs of sessions on which a listed symbol has no bar.

    Bars on other days than sessions only mark where a listing begins or ends.
    """
    bars = (prices.select(clean_symbol(F.col("symbol")).alias("symbol"), "date")
            .where((F.col("symbol") != "") & F.col("date").isNotNull()).distinct())
    spans = bars.groupBy("symbol").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = bars.join(small_side(trading_calendar(bars, spans)), "date")
    history = Window.partitionBy("symbol")
    marks = days.withColumns({"_first": F.min("date").over(history), "_last": F.max("date").over(history)}).where(
        F.col("session") | (F.col("date") == F.col("_first")) | (F.col("date") == F.col("_last")))
    by_date = history.orderBy("date")
    last_missing = F.col("number") - F.col("session").cast("int")
    return marks.select(
        "symbol", F.lag("session_after").over(by_date).alias("gap_start"), F.col("session_before").alias("gap_end"),
        (last_missing - F.lag("number").over(by_date)).alias("sessions")).where("sessions > 0")


# Reference SQL (DuckDB dialect, tables as views): missing sessions listed one by one, then joined to runs.
HISTORY_GAPS_SQL = r"""
WITH bars AS (
  SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, date FROM stock_prices
  WHERE regexp_replace(symbol, '^\s+|\s+$', '', 'g') <> '' AND date IS NOT NULL),
spans AS (SELECT symbol, min(date) AS first, max(date) AS last FROM bars GROUP BY symbol),
sessions AS (
  SELECT d.date, row_number() OVER (ORDER BY d.date) AS n
  FROM (SELECT date, count(*) AS c FROM bars GROUP BY date) d
  WHERE 2 * d.c >= (SELECT count(*) FROM spans s WHERE d.date BETWEEN s.first AND s.last)),
missing AS (
  SELECT s.symbol, t.date, t.n - row_number() OVER (PARTITION BY s.symbol ORDER BY t.n) AS run
  FROM spans s JOIN sessions t ON t.date BETWEEN s.first AND s.last
  ANTI JOIN bars b ON b.symbol = s.symbol AND b.date = t.date)
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*) AS sessions
FROM missing GROUP BY symbol, run
"""
