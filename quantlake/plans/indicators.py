"""Per-symbol indicators over deduplicated daily bars.

Every function here starts from the raw price table and keeps the lowest id
of each exact (symbol, date) with a group limit that also runs before the
shuffle, so repeated copies of a key are dropped map-side and never gather in
one task.  All indicator windows then share one
``partitionBy(symbol).orderBy(date)`` specification: one exchange and one
sort serve every indicator of a query.  One symbol's history is
bounded by the calendar, so it fits one task.

Moving averages are exact: decimal running sums minus the running sum n rows
earlier, divided by the count of non-NULL closes.  Crossovers compare those
exact means by cross-multiplication, so equal averages are never told apart by
rounding noise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions import numbers, signals
from quantlake.functions.dates import ntz_literal
from quantlake.operators.dedup import first_per_key
from quantlake.operators.rolling import trailing, trailing_from_running, with_running_totals

MA_WINDOWS = (20, 50, 200)
VOLATILITY_WINDOWS = (20, 60)
MOVEMENT_WINDOW = 20
RSI_WINDOW = 14
# Rows of history that can influence a row's indicators: the longest frame.  Returns, price changes and
# crossovers of the two shorter averages also look at the row before theirs.
LOOKBACK_ROWS = max(*MA_WINDOWS, *(n + 1 for n in (*MA_WINDOWS[:2], *VOLATILITY_WINDOWS, MOVEMENT_WINDOW, RSI_WINDOW)))


def deduplicated_bars(prices: DataFrame) -> DataFrame:
    """Lowest id per exact (symbol, date)."""
    return first_per_key(prices, ["symbol", "date"], [F.col("id").asc()])


def latest_dates(prices: DataFrame, n: int, series: str = "symbol", step: str = "date") -> DataFrame:
    """All rows of the ``n`` latest distinct dates of each symbol (copies kept).

    ``dense_rank() <= n`` is planned as a group limit that runs before the
    shuffle as well as after it, so each input partition forwards at most n
    dates per symbol.
    """
    w = Window.partitionBy(series).orderBy(F.col(step).desc())
    return prices.withColumn("_recent", F.dense_rank().over(w)).where(
        F.col("_recent") <= n).drop("_recent")


def _series(prices: DataFrame, *, extra_cols: tuple[str, ...] = (), rsi: bool = False,
            volatility: bool = False, crossover: bool = False,
            rsi_window: int = RSI_WINDOW) -> DataFrame:
    """All per-row indicator columns of the deduplicated bars.

    One task orders a symbol's whole history.  That is bounded by the calendar: a deduplicated
    symbol has one row a day at most, about 250 a year.
    """
    cols = ["id", "symbol", "date", "close", *extra_cols]
    bars = deduplicated_bars(prices.select(*dict.fromkeys(cols)))

    return _indicator_columns(bars, Window.partitionBy("symbol").orderBy("date"), rsi=rsi,
                              volatility=volatility, crossover=crossover, rsi_window=rsi_window)


def _indicator_columns(bars: DataFrame, w, *, rsi: bool, volatility: bool, crossover: bool,
                       rsi_window: int) -> DataFrame:
    """Indicator columns over the ordered window ``w`` (frames reach back < 200 rows)."""
    prev_close = F.lag("close").over(w)
    step = bars.withColumns({
        "prev_day_close": prev_close,
        "daily_return_pct": numbers.pct_change(F.col("close"), prev_close),
        "_row": F.row_number().over(w),
    })
    step = with_running_totals(step, w, "close", "_c")
    if rsi:
        change = F.col("close") - F.col("prev_day_close")
        step = step.withColumns({
            "_gain": F.when(change > 0, change).when(change.isNotNull(), F.lit(0)),
            "_loss": F.when(change < 0, -change).when(change.isNotNull(), F.lit(0)),
        })
        step = with_running_totals(step, w, "_gain", "_g")
        step = with_running_totals(step, w, "_loss", "_l")

    sums = {}
    for n in MA_WINDOWS:
        sums[f"_s{n}"] = trailing_from_running("_c_sum", w, n)
        sums[f"_n{n}"] = trailing_from_running("_c_cnt", w, n)
    if rsi:
        sums["_gains"] = trailing_from_running("_g_sum", w, rsi_window)
        sums["_losses"] = trailing_from_running("_l_sum", w, rsi_window)
        sums["_changes"] = trailing_from_running("_g_cnt", w, rsi_window)
    if volatility:
        ret = F.col("daily_return_pct")
        for n in VOLATILITY_WINDOWS:
            sums[f"volatility_{n}d"] = F.stddev_samp(ret).over(trailing(w, n))
        sums["avg_daily_movement"] = F.avg(F.abs(ret)).over(trailing(w, MOVEMENT_WINDOW))
    step = step.withColumns(sums)

    out = {f"ma_{n}": numbers.exact_mean(F.col(f"_s{n}"), F.col(f"_n{n}")) for n in MA_WINDOWS}
    if rsi:
        gains, losses = F.col("_gains"), F.col("_losses")
        total = gains + losses
        out["rsi"] = (F.when((F.col("_row") >= rsi_window) & (F.col("_changes") == rsi_window),
                             F.when(total == 0, F.lit(50.0))
                              .otherwise(F.lit(100.0) * gains.cast("double") / total.cast("double"))))
    if crossover:
        out["_cmp"] = numbers.compare_means(F.col("_s20"), F.col("_n20"), F.col("_s50"), F.col("_n50"))
        out["_above"] = (F.col("_n200") > 0) & (
            F.col("close") * F.col("_n200").cast("decimal(10,0)") > F.col("_s200"))
    step = step.withColumns(out)
    if crossover:
        step = step.withColumns({
            "trend_signal": signals.crossover_label(F.col("_cmp"), F.lag("_cmp").over(w)),
            "long_term_trend": signals.long_term_label(F.col("_above")),
        })
    return step


def price_trends(prices: DataFrame) -> DataFrame:
    """Daily return and 20/50/200-row trailing mean close per deduplicated bar.

    prev_day_close is the previous row's close whatever the calendar gap; the
    return is NULL on the first row, after a zero close and around NULL closes.
    Short frames average what is there, so the first ma_200 is the first close.
    """
    return _series(prices).select(
        "symbol", "date", "close", "prev_day_close", "daily_return_pct", "ma_20", "ma_50", "ma_200")


def trading_signals(prices: DataFrame) -> DataFrame:
    """20/50-row crossover label and position against the 200-row mean per bar."""
    return _series(prices, crossover=True).select(
        "symbol", "date", "close", "ma_20", "ma_50", "ma_200", "trend_signal", "long_term_trend")


def volatility_analysis(prices: DataFrame) -> DataFrame:
    """Sample deviation of returns over 20 and 60 rows and mean absolute return over 20.

    Units are percentage points per day, not annualised.
    """
    return _series(prices, volatility=True).select(
        "symbol", "date", "close", "daily_return_pct", "volatility_20d", "volatility_60d",
        "avg_daily_movement")


def rsi(prices: DataFrame, window: int = RSI_WINDOW) -> DataFrame:
    """Relative strength index, simple-average form, over the last ``window`` changes.

    NULL until ``window`` non-NULL changes fill the frame; 50 when flat.
    """
    return _series(prices, rsi=True, rsi_window=window).select("symbol", "date", "rsi")


def signal_and_risk(prices: DataFrame) -> DataFrame:
    """Signals and volatility per bar in one pass (what the dashboard joins)."""
    return _series(prices, volatility=True, crossover=True).select(
        "symbol", "date", "close", "ma_20", "ma_50", "ma_200", "trend_signal", "long_term_trend",
        "daily_return_pct", "volatility_20d", "volatility_60d", "avg_daily_movement")


def metrics_columns(prices: DataFrame) -> DataFrame:
    """close, three averages, RSI and 20-row volatility per deduplicated bar."""
    return (_series(prices, rsi=True, volatility=True)
            .select("symbol", "date", "close", "ma_20", "ma_50", "ma_200", "rsi",
                    F.col("volatility_20d").alias("volatility")))


def metrics_since(prices: DataFrame, start: str) -> DataFrame:
    """``metrics_columns`` of the bars from the date in column ``start`` on.

    Of the bars before it, only those that a trailing frame can reach are used.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    reached = F.coalesce(F.lead("date", LOOKBACK_ROWS - 1).over(w) >= F.col(start), F.lit(True))
    bars = deduplicated_bars(prices.select("id", "symbol", "date", "close", start)).withColumn("_reached", reached)
    series = _indicator_columns(bars.where("_reached"), w, rsi=True, volatility=True, crossover=False, rsi_window=RSI_WINDOW)
    return (series.where(F.coalesce(F.col("date") >= F.col(start), F.lit(True)))
            .select("symbol", "date", "close", "ma_20", "ma_50", "ma_200", "rsi", F.col("volatility_20d").alias("volatility")))


def stock_metrics_build(prices: DataFrame, processed_at) -> DataFrame:
    """The processed metrics table built from raw prices.

    ``id`` is derived from the kept raw row's id, which is unique, so ids are
    distinct without a global numbering pass; ``processed_at`` is one run-wide
    timestamp.
    """
    series = _series(prices, rsi=True, volatility=True)
    return series.select(
        F.col("id"), "symbol", "date", "close", "ma_20", "ma_50", "ma_200", "rsi",
        F.col("volatility_20d").alias("volatility"),
        ntz_literal(processed_at).alias("processed_at"))


def return_statistics(prices: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact median and max of daily returns per symbol.

    The median interpolates the two middle values for an even count.
    """
    ret = F.col("daily_return_pct")
    return _series(prices).groupBy("symbol").agg(
        F.count(ret).alias("n"), F.avg(ret).alias("mean_return"), F.stddev_samp(ret).alias("std_return"),
        F.min(ret).alias("min_return"), F.percentile(ret, 0.5).alias("median_return"),
        F.max(ret).alias("max_return"))


def approx_return_quantiles(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of daily returns per symbol.

    ``percentile_approx`` keeps a bounded-size sketch per group (relative rank
    error 1/accuracy), so memory per symbol does not grow with its history.
    """
    ret = F.col("daily_return_pct")
    q = F.percentile_approx(ret, [0.05, 0.5, 0.95], accuracy)
    return (_series(prices).where(ret.isNotNull()).groupBy("symbol")
            .agg(F.count(ret).alias("n"), q.alias("_q"))
            .select("symbol", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))


# Reference SQL (DuckDB dialect, tables as views) stating the results above
# row by row with plain sliding frames; the tests compare the plans with it.

DEDUPLICATED_BARS_SQL_CTE = """
bars AS (
  SELECT id, symbol, date, close FROM (
    SELECT id, symbol, date, close,
           row_number() OVER (PARTITION BY symbol, date ORDER BY id) AS rn
    FROM stock_prices) WHERE rn = 1
)"""

PRICE_TRENDS_SQL = """
WITH""" + DEDUPLICATED_BARS_SQL_CTE + """,
s AS (
  SELECT symbol, date, close,
    lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_day_close,
    sum(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
    count(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n20,
    sum(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50,
    count(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS n50,
    sum(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS s200,
    count(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS n200
  FROM bars)
SELECT symbol, date, close, prev_day_close,
  CASE WHEN prev_day_close <> 0
       THEN CAST(close - prev_day_close AS DOUBLE) / CAST(prev_day_close AS DOUBLE) * 100 END AS daily_return_pct,
  CASE WHEN n20 > 0 THEN CAST(s20 AS DOUBLE) / CAST(n20 AS DOUBLE) END AS ma_20,
  CASE WHEN n50 > 0 THEN CAST(s50 AS DOUBLE) / CAST(n50 AS DOUBLE) END AS ma_50,
  CASE WHEN n200 > 0 THEN CAST(s200 AS DOUBLE) / CAST(n200 AS DOUBLE) END AS ma_200
FROM s
"""

TRADING_SIGNALS_SQL = """
WITH""" + DEDUPLICATED_BARS_SQL_CTE + """,
s AS (
  SELECT symbol, date, close,
    sum(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS s20,
    count(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n20,
    sum(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS s50,
    count(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS n50,
    sum(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS s200,
    count(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS n200
  FROM bars),
c AS (
  SELECT *,
    CASE WHEN n20 > 0 AND n50 > 0 THEN
      CASE WHEN s20 * CAST(n50 AS DECIMAL(10,0)) > s50 * CAST(n20 AS DECIMAL(10,0)) THEN 1
           WHEN s20 * CAST(n50 AS DECIMAL(10,0)) < s50 * CAST(n20 AS DECIMAL(10,0)) THEN -1
           ELSE 0 END END AS cmp
  FROM s),
l AS (SELECT *, lag(cmp) OVER (PARTITION BY symbol ORDER BY date) AS prev_cmp FROM c)
SELECT symbol, date, close,
  CASE WHEN n20 > 0 THEN CAST(s20 AS DOUBLE) / CAST(n20 AS DOUBLE) END AS ma_20,
  CASE WHEN n50 > 0 THEN CAST(s50 AS DOUBLE) / CAST(n50 AS DOUBLE) END AS ma_50,
  CASE WHEN n200 > 0 THEN CAST(s200 AS DOUBLE) / CAST(n200 AS DOUBLE) END AS ma_200,
  CASE WHEN cmp = 1 AND prev_cmp <= 0 THEN 'GOLDEN_CROSS'
       WHEN cmp = -1 AND prev_cmp >= 0 THEN 'DEATH_CROSS'
       WHEN cmp = 1 THEN 'BULLISH'
       WHEN cmp = -1 THEN 'BEARISH'
       ELSE 'NEUTRAL' END AS trend_signal,
  CASE WHEN n200 > 0 AND close * CAST(n200 AS DECIMAL(10,0)) > s200 THEN 'ABOVE_200MA'
       ELSE 'BELOW_200MA' END AS long_term_trend
FROM l
"""

RETURNS_SQL_CTE = """
rets AS (
  SELECT symbol, date, close,
    CASE WHEN lag(close) OVER (PARTITION BY symbol ORDER BY date) <> 0
         THEN CAST(close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE)
              / CAST(lag(close) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE) * 100
    END AS daily_return_pct
  FROM bars)"""

VOLATILITY_ANALYSIS_SQL = """
WITH""" + DEDUPLICATED_BARS_SQL_CTE + "," + RETURNS_SQL_CTE + """
SELECT symbol, date, close, daily_return_pct,
  stddev_samp(daily_return_pct) OVER (PARTITION BY symbol ORDER BY date
      ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS volatility_20d,
  stddev_samp(daily_return_pct) OVER (PARTITION BY symbol ORDER BY date
      ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS volatility_60d,
  avg(abs(daily_return_pct)) OVER (PARTITION BY symbol ORDER BY date
      ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS avg_daily_movement
FROM rets
"""

RSI_14_SQL = """
WITH""" + DEDUPLICATED_BARS_SQL_CTE + """,
ch AS (
  SELECT symbol, date, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS change
  FROM bars),
g AS (
  SELECT symbol, date,
    sum(CASE WHEN change > 0 THEN change WHEN change IS NOT NULL THEN 0 END)
      OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS gains,
    sum(CASE WHEN change < 0 THEN -change WHEN change IS NOT NULL THEN 0 END)
      OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS losses,
    count(change)
      OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS changes
  FROM ch)
SELECT symbol, date,
  CASE WHEN changes = 14 THEN
    CASE WHEN gains + losses = 0 THEN 50.0
         ELSE 100.0 * CAST(gains AS DOUBLE) / CAST(gains + losses AS DOUBLE) END END AS rsi
FROM g
"""

RETURN_STATISTICS_SQL = """
WITH""" + DEDUPLICATED_BARS_SQL_CTE + "," + RETURNS_SQL_CTE + """
SELECT symbol, count(daily_return_pct) AS n, avg(daily_return_pct) AS mean_return,
  stddev_samp(daily_return_pct) AS std_return, min(daily_return_pct) AS min_return,
  median(daily_return_pct) AS median_return, max(daily_return_pct) AS max_return
FROM rets GROUP BY symbol
"""


def metrics_sql(source: str) -> str:
    """Reference SQL: close, averages, RSI and 20-row volatility per deduplicated bar of ``source``.

    ``source`` is a relation with id, symbol, date and close.
    """
    def frame(n: int) -> str:
        return f"OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"""
WITH bars AS (
  SELECT symbol, date, close FROM (
    SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol, date ORDER BY id) AS rn
    FROM {source}) WHERE rn = 1),
s AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM bars),
r AS (
  SELECT *,
    CASE WHEN prev <> 0 THEN CAST(close - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100 END AS ret,
    CASE WHEN close - prev > 0 THEN close - prev WHEN close - prev IS NOT NULL THEN 0 END AS gain,
    CASE WHEN close - prev < 0 THEN prev - close WHEN close - prev IS NOT NULL THEN 0 END AS loss
  FROM s),
g AS (
  SELECT symbol, date, close,
    sum(close) {frame(20)} AS s20, count(close) {frame(20)} AS n20,
    sum(close) {frame(50)} AS s50, count(close) {frame(50)} AS n50,
    sum(close) {frame(200)} AS s200, count(close) {frame(200)} AS n200,
    sum(gain) {frame(14)} AS gains, sum(loss) {frame(14)} AS losses, count(gain) {frame(14)} AS changes,
    stddev_samp(ret) {frame(20)} AS volatility
  FROM r)
SELECT symbol, date, close,
  CASE WHEN n20 > 0 THEN CAST(s20 AS DOUBLE) / CAST(n20 AS DOUBLE) END AS ma_20,
  CASE WHEN n50 > 0 THEN CAST(s50 AS DOUBLE) / CAST(n50 AS DOUBLE) END AS ma_50,
  CASE WHEN n200 > 0 THEN CAST(s200 AS DOUBLE) / CAST(n200 AS DOUBLE) END AS ma_200,
  CASE WHEN changes = 14 THEN
    CASE WHEN gains + losses = 0 THEN 50.0
         ELSE 100.0 * CAST(gains AS DOUBLE) / CAST(gains + losses AS DOUBLE) END END AS rsi,
  volatility
FROM g
"""
