"""Daily, weekly and monthly reports over the stored metrics table.

Weekly and monthly figures are grouped aggregates: open and close are
``min_by`` / ``max_by`` over a row's place in time, which combine map-side, so
a symbol with a very long history never lands in one task as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions import numbers, signals
from quantlake.operators.joins import small_side
from quantlake.plans.kpis import latest_date


def _as_date(as_of) -> F.Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def daily_report(metrics: DataFrame) -> DataFrame:
    """Stored metrics on the table-wide latest date with a three-way trend.

    Symbols whose data ends earlier do not appear; repeats are kept.
    """
    d = latest_date(metrics)
    return (metrics.where(F.col("date") == d)
            .select("symbol", "date", "close", "ma_20", "ma_50",
                    signals.stored_trend_label(F.col("ma_20"), F.col("ma_50")).alias("trend_signal"),
                    F.col("volatility").alias("daily_risk"))
            .orderBy("symbol"))


def _place() -> F.Column:
    """Date, then id, as one number, NULL first in either.

    Spark aggregates by hash while every buffer has a fixed width; a struct would make it sort all rows.
    """
    return F.expr("""cast(coalesce(unix_date(date), -99999999) as decimal(8,0)) * 100000000000000000000BD
        + coalesce(cast(id as decimal(20,0)), -10000000000000000000BD)""")


def _period_bars(metrics: DataFrame, period_col: str) -> DataFrame:
    """Open/close/high/low of closes and mean volatility per (symbol, period)."""
    return metrics.groupBy("symbol", period_col).agg(
        F.min_by("close", _place()).alias("open"),
        F.max_by("close", _place()).alias("close_last"),
        F.max("close").alias("high"),
        F.min("close").alias("low"),
        F.sum("close").alias("_sum"),
        F.count("close").alias("_n"),
        F.avg("volatility").alias("avg_volatility"),
    )


def weekly_bars(metrics: DataFrame) -> DataFrame:
    """Per symbol and Monday-started week: first, last, high, low close, mean volatility."""
    weeks = metrics.withColumn("week_start", F.trunc("date", "week"))
    return (_period_bars(weeks, "week_start")
            .select("symbol", "week_start", F.col("open").alias("week_open"),
                    F.col("close_last").alias("week_close"), F.col("high").alias("week_high"),
                    F.col("low").alias("week_low"), "avg_volatility"))


def weekly_report(metrics: DataFrame) -> DataFrame:
    """``weekly_bars`` ordered by symbol and week."""
    return weekly_bars(metrics).orderBy("symbol", "week_start")


def weekly_report_as_written(metrics: DataFrame) -> DataFrame:
    """One row per stored metric row carrying whole-history figures of its symbol.

    Reproduces a weekly report whose windows partition by symbol only; the
    per-symbol figures are aggregated once and joined back on symbol rather
    than evaluated as whole-partition windows.
    """
    whole = _period_bars(metrics.withColumn("_all", F.lit(0)), "_all").drop("_all")
    figures = whole.select("symbol", F.col("open").alias("week_open"),
                           F.col("close_last").alias("week_close"),
                           F.col("high").alias("week_high"), F.col("low").alias("week_low"),
                           "avg_volatility")
    return (metrics.select("symbol", F.trunc("date", "week").alias("week_start"))
            .join(small_side(figures), "symbol", "left")
            .select("symbol", "week_start", "week_open", "week_close", "week_high", "week_low",
                    "avg_volatility")
            .orderBy("symbol", "week_start"))


def _trailing_months(metrics: DataFrame, as_of, months: int = 3) -> DataFrame:
    start = F.trunc(F.add_months(_as_date(as_of), -months), "month")
    return metrics.where(F.col("date") >= start)


def monthly_report(metrics: DataFrame, as_of="2024-12-31") -> DataFrame:
    """Per symbol and month since three months before ``as_of``: close statistics and return."""
    months = _trailing_months(metrics, as_of).withColumn("month", F.trunc("date", "month"))
    bars = _period_bars(months, "month")
    return (bars.select(
        "symbol", "month",
        numbers.exact_mean(F.col("_sum"), F.col("_n")).alias("avg_price"),
        F.col("high").alias("max_price"), F.col("low").alias("min_price"),
        F.col("open").alias("month_open"), F.col("close_last").alias("month_close"),
        numbers.pct_change(F.col("close_last"), F.col("open")).alias("monthly_return_pct"))
        .orderBy("symbol", "month"))


def monthly_report_daily_grain(metrics: DataFrame, as_of="2024-12-31") -> DataFrame:
    """The monthly report grouped by symbol, month, date and close: one row per distinct day and close."""
    rows = (_trailing_months(metrics, as_of)
            .select("symbol", "date", "close").distinct()
            .withColumn("month", F.trunc("date", "month")))
    w = (Window.partitionBy("symbol", "month")
         .orderBy(F.col("date").asc(), F.col("close").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    first, last = F.first("close").over(w), F.last("close").over(w)
    return (rows.select(
        "symbol", "month", "date",
        F.col("close").cast("double").alias("avg_price"),
        F.col("close").alias("max_price"), F.col("close").alias("min_price"),
        first.alias("month_open"), last.alias("month_close"),
        numbers.pct_change(last, first).alias("monthly_return_pct"))
        .orderBy("symbol", "month"))


# Reference SQL (DuckDB dialect, tables as views) for the reports above.

DAILY_REPORT_SQL = """
SELECT symbol, date, close, ma_20, ma_50,
  CASE WHEN ma_20 > ma_50 THEN 'BULLISH' WHEN ma_20 < ma_50 THEN 'BEARISH' ELSE 'NEUTRAL' END
    AS trend_signal,
  volatility AS daily_risk
FROM stock_metrics WHERE date = (SELECT max(date) FROM stock_metrics) ORDER BY symbol
"""


def _period_sql(period_expr: str, period_name: str, where: str = "") -> str:
    return f"""
WITH w AS (SELECT *, CAST({period_expr} AS DATE) AS {period_name} FROM stock_metrics {where})
SELECT symbol, {period_name},
  arg_min_null(close, (date, id)) AS first_close,
  arg_max_null(close, (date, id)) AS last_close,
  max(close) AS high, min(close) AS low,
  CASE WHEN count(close) > 0 THEN CAST(sum(close) AS DOUBLE) / count(close) END AS mean_close,
  avg(volatility) AS avg_volatility
FROM w GROUP BY symbol, {period_name}
"""


WEEKLY_REPORT_SQL = f"""
SELECT symbol, week_start, first_close AS week_open, last_close AS week_close, high AS week_high,
       low AS week_low, avg_volatility
FROM ({_period_sql("date_trunc('week', date)", "week_start")}) ORDER BY symbol, week_start
"""

WEEKLY_REPORT_AS_WRITTEN_SQL = f"""
WITH f AS ({_period_sql("DATE '1970-01-01'", "all_rows")})
SELECT m.symbol, CAST(date_trunc('week', m.date) AS DATE) AS week_start,
       f.first_close AS week_open, f.last_close AS week_close, f.high AS week_high,
       f.low AS week_low, f.avg_volatility
FROM stock_metrics m JOIN f ON f.symbol = m.symbol ORDER BY m.symbol, week_start
"""

MONTHS_FILTER_SQL = "WHERE date >= date_trunc('month', DATE '2024-12-31' - INTERVAL 3 MONTH)"

MONTHLY_REPORT_SQL = f"""
SELECT symbol, month, mean_close AS avg_price, high AS max_price, low AS min_price,
  first_close AS month_open, last_close AS month_close,
  CASE WHEN first_close <> 0
       THEN CAST(last_close - first_close AS DOUBLE) / CAST(first_close AS DOUBLE) * 100 END
    AS monthly_return_pct
FROM ({_period_sql("date_trunc('month', date)", "month", MONTHS_FILTER_SQL)}) ORDER BY symbol, month
"""

MONTHLY_REPORT_DAILY_GRAIN_SQL = f"""
WITH f AS (SELECT DISTINCT symbol, date, close FROM stock_metrics {MONTHS_FILTER_SQL}),
g AS (
  SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month, date, close,
    first_value(close) OVER (PARTITION BY symbol, date_trunc('month', date)
      ORDER BY date, close NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS mo,
    last_value(close) OVER (PARTITION BY symbol, date_trunc('month', date)
      ORDER BY date, close NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS mc
  FROM f)
SELECT symbol, month, date, CAST(close AS DOUBLE) AS avg_price, close AS max_price,
  close AS min_price, mo AS month_open, mc AS month_close,
  CASE WHEN mo <> 0 THEN CAST(mc - mo AS DOUBLE) / CAST(mo AS DOUBLE) * 100 END AS monthly_return_pct
FROM g ORDER BY symbol, month
"""
