"""Price histories restated for later splits and dividends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.operators.dedup import first_per_key

PRICES = ("open", "high", "low", "close")


def adjusted_history(bars: DataFrame) -> DataFrame:
    """Unadjusted daily bars on the basis of each symbol's last day.

    Of repeated (symbol, date) the lowest bar_id counts.  A day's split s and dividend d lower all
    earlier prices by the step 1/s - d/p, where p is the last positive close before that day in
    that day's shares.  Without such a close, or where the dividend would leave nothing, only the
    split counts.  Missing, zero or negative splits read as 1, missing or negative dividends as 0.
    """
    kept = first_per_key(bars, ["symbol", "date"], [F.col("bar_id").asc()])
    by_date = Window.partitionBy("symbol").orderBy("date")
    until_now = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)
    # In descending order the later days come first, so a running product covers them.
    later = Window.partitionBy("symbol").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)

    split = F.col("split_coefficient").cast("double")
    close = F.col("close").cast("double")
    days = kept.withColumns({
        "_split": F.when(split > 0, split).otherwise(1.0),
        "_dividend": F.greatest(F.coalesce(F.col("dividend").cast("double"), F.lit(0.0)), F.lit(0.0)),
    }).withColumn("_shares", F.product("_split").over(until_now))
    previous = (F.last(F.when(close > 0, close * F.col("_shares")), ignorenulls=True).over(before)
                / F.lag("_shares").over(by_date))
    step = 1 / F.col("_split") - F.col("_dividend") / F.col("_previous")
    days = days.withColumn("_previous", previous).withColumn(
        "_step", F.when(step > 0, step).otherwise(1 / F.col("_split")))
    factors = days.withColumns({
        "factor": F.coalesce(F.product("_step").over(later), F.lit(1.0)),
        "_new_shares": F.coalesce(F.product("_split").over(later), F.lit(1.0)),
    })
    return factors.select(
        "symbol", "date", *[(F.col(c).cast("double") * F.col("factor")).alias(c) for c in PRICES],
        (F.col("volume") * F.col("_new_shares")).alias("volume"), "factor")


# Reference SQL (DuckDB dialect, tables as views): every day's factor from the days after it.
ADJUSTED_HISTORY_SQL = """
WITH kept AS (
  SELECT *, CASE WHEN split_coefficient > 0 THEN split_coefficient::DOUBLE ELSE 1.0 END AS s,
         greatest(coalesce(dividend, 0), 0)::DOUBLE AS d
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY bar_id) AS rn FROM series_bars)
  WHERE rn = 1),
earlier AS (
  SELECT k.symbol, k.date, k.s, k.d, max(e.date) AS priced
  FROM kept k LEFT JOIN kept e ON e.symbol = k.symbol AND e.date < k.date AND e.close > 0
  WHERE k.s <> 1 OR k.d <> 0 GROUP BY ALL),
steps AS (
  SELECT e.symbol, e.date, e.s,
    1 / e.s - e.d / (p.close::DOUBLE / coalesce(
      (SELECT product(b.s) FROM kept b WHERE b.symbol = e.symbol AND b.date > e.priced AND b.date < e.date), 1))
      AS step
  FROM earlier e LEFT JOIN kept p ON p.symbol = e.symbol AND p.date = e.priced),
factors AS (
  SELECT k.symbol, k.date,
    coalesce(product(CASE WHEN t.step > 0 THEN t.step ELSE 1 / t.s END), 1) AS factor,
    coalesce(product(t.s), 1) AS shares
  FROM kept k LEFT JOIN steps t ON t.symbol = k.symbol AND t.date > k.date GROUP BY ALL)
SELECT k.symbol, k.date, k.open * factor AS open, k.high * factor AS high, k.low * factor AS low,
  k.close * factor AS close, k.volume * shares AS volume, factor
FROM kept k JOIN factors f ON f.symbol = k.symbol AND f.date = k.date
"""
