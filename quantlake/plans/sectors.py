"""Sectors over time: a performance index, and summaries of any period from stored daily sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.plans.indicators import PRICE_TRENDS_SQL, price_trends
from quantlake.plans.kpis import classify

#: Level of an index before its sector's first date.
BASE_LEVEL = 100.0
#: Sizes of the sketches: symbol counts come within about 1 % (one standard error), risk ranks within 0.3 %.
SYMBOL_SKETCH, RISK_SKETCH = 14, 1000


def sector_index(prices: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Index of each sector whose companies all weigh the same, chained from their daily returns.

    Returns count only between two closes above zero.  The chain runs over one row per sector and date.
    """
    returns = price_trends(prices).where("close > 0 AND prev_day_close > 0").select("symbol", "date", "daily_return_pct")
    days = classify(returns, sector_map).groupBy("sector", "date").agg(
        F.count(F.lit(1)).alias("companies"), F.avg("daily_return_pct").alias("mean_return_pct"))
    so_far = Window.partitionBy("sector").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("index_level", BASE_LEVEL * F.product(1 + F.col("mean_return_pct") / 100).over(so_far))


def sector_days(kpis: DataFrame) -> DataFrame:
    """One small summary per sector and day: number of rows, and sketches of symbols and risk.

    Summaries of new days can be added to stored ones; no summary ever has to be computed again.
    """
    return kpis.groupBy("sector", "date").agg(
        F.count(F.lit(1)).alias("kpi_rows"), F.hll_sketch_agg("symbol", SYMBOL_SKETCH).alias("symbols"),
        F.count("risk_score").alias("risk_rows"), F.kll_sketch_agg_double("risk_score", RISK_SKETCH).alias("risks"))


def sector_period_summary(days: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Rows, distinct companies and median risk per sector from ``first_day`` to ``last_day``, both included.

    Reads nothing but daily summaries as ``sector_days`` makes them.
    """
    period = days.where(F.col("date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    merged = period.groupBy("sector").agg(
        F.sum("kpi_rows").alias("kpi_rows"), F.hll_union_agg("symbols").alias("_symbols"),
        F.sum("risk_rows").alias("_risk_rows"), F.kll_merge_agg_double("risks", RISK_SKETCH).alias("_risks"))
    return merged.select(
        "sector", "kpi_rows", F.hll_sketch_estimate("_symbols").alias("approx_companies"),
        F.when(F.col("_risk_rows") > 0, F.kll_sketch_get_quantile_double("_risks", F.lit(0.5))).alias("median_risk"))


# Reference SQL (DuckDB dialect, tables as views).
SECTOR_INDEX_SQL = f"""
WITH t AS ({PRICE_TRENDS_SQL}),
d AS (
  SELECT coalesce(m.sector, 'Unknown') AS sector, t.date, count(*) AS companies, avg(t.daily_return_pct) AS mean_return_pct
  FROM t LEFT JOIN sector_map m ON m.symbol = t.symbol WHERE t.close > 0 AND t.prev_day_close > 0 GROUP BY ALL)
SELECT *, 100 * product(1 + mean_return_pct / 100) OVER (PARTITION BY sector ORDER BY date) AS index_level FROM d
"""
