"""Bars valued by the company figures that were known on their day.

A figure has two dates: the fiscal period it describes and the day it was fetched.  Restatements and
new periods count from the day they were fetched, never before, so a study of the past sees what an
investor saw then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions.dates import utc_date
from quantlake.functions.numbers import nan_to_null
from quantlake.plans.indicators import DEDUPLICATED_BARS_SQL_CTE, deduplicated_bars

INCOME_LINES = {"revenue": "Total Revenue", "net_income": "Net Income", "eps": "Diluted EPS"}


def known_figures(statements: DataFrame) -> DataFrame:
    """Per company and fetch day the figures of the latest period with revenue, as known from then on.

    ``figures`` is NULL where no period has any.  A company has few periods, so each of its fetch days
    is paired with all of them and takes the last value fetched by then.
    """
    lines = (statements.where((F.col("statement") == "income_statement") & F.col("line_item").isin(*INCOME_LINES.values()))
             .select("symbol", "line_item", "period_end", "fetched_at", utc_date(F.col("fetched_at")).alias("day"),
                     F.struct(nan_to_null(F.col("value")).alias("value")).alias("fetched")))
    newest = lines.groupBy("symbol", "period_end", "day").agg(*[
        F.max_by(F.when(F.col("line_item") == item, F.col("fetched")), F.when(F.col("line_item") == item, F.col("fetched_at"))).alias(name)
        for name, item in INCOME_LINES.items()])
    pairs = newest.select("symbol", "period_end").distinct().join(newest.select("symbol", "day").distinct(), "symbol")
    so_far = Window.partitionBy("symbol", "period_end").orderBy("day")
    known = pairs.join(newest, ["symbol", "period_end", "day"], "left").select(
        "symbol", "period_end", "day", *[F.last(name, ignorenulls=True).over(so_far)["value"].alias(name) for name in INCOME_LINES])
    return known.groupBy("symbol", "day").agg(
        F.max(F.when(F.col("revenue").isNotNull(), F.struct("period_end", *INCOME_LINES))).alias("figures"))


def valuation_history(prices: DataFrame, statements: DataFrame) -> DataFrame:
    """Every deduplicated bar with revenue, profit margin and price-earnings ratio as known on its day."""
    bars = deduplicated_bars(prices.select("id", "symbol", "date", "close"))
    news = known_figures(statements).select("symbol", F.col("day").alias("date"), F.struct("figures").alias("news"))
    by_date = Window.partitionBy("symbol").orderBy("date", F.col("news").isNull())
    latest = F.last("news", ignorenulls=True).over(by_date)["figures"]
    series = bars.unionByName(news, allowMissingColumns=True).withColumn("known", latest).where("news IS NULL")
    revenue, eps = F.col("known.revenue"), F.col("known.eps")
    return series.select(
        "symbol", "date", "close", "known.period_end", "known.revenue",
        F.when(revenue != 0, F.col("known.net_income") / revenue).alias("profit_margin"),
        F.when(eps > 0, F.col("close").cast("double") / eps).alias("price_earnings"))


# Reference SQL (DuckDB dialect, tables as views).
VALUATION_HISTORY_SQL = f"""
WITH {DEDUPLICATED_BARS_SQL_CTE},
l AS (
  SELECT symbol, line_item, period_end, CAST(fetched_at AS DATE) AS day, fetched_at,
    CASE WHEN lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan') THEN value END AS v
  FROM statement_lines
  WHERE statement = 'income_statement' AND line_item IN ('Total Revenue', 'Net Income', 'Diluted EPS')),
d AS (SELECT DISTINCT symbol, day FROM l),
k AS (
  SELECT d.symbol, d.day, l.line_item, l.period_end, arg_max(struct_pack(v := l.v), l.fetched_at).v AS v
  FROM d JOIN l ON l.symbol = d.symbol AND l.day <= d.day GROUP BY ALL),
p AS (
  SELECT symbol, day, period_end, max(v) FILTER (line_item = 'Total Revenue') AS revenue,
    max(v) FILTER (line_item = 'Net Income') AS income, max(v) FILTER (line_item = 'Diluted EPS') AS eps
  FROM k GROUP BY ALL),
s AS (
  SELECT d.symbol, d.day, p.period_end, p.revenue, p.income, p.eps FROM d LEFT JOIN p
    ON p.symbol = d.symbol AND p.day = d.day AND p.revenue IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d.symbol, d.day ORDER BY p.period_end DESC NULLS LAST) = 1)
SELECT b.symbol, b.date, b.close, s.period_end, s.revenue, s.income / nullif(s.revenue, 0) AS profit_margin,
  CASE WHEN s.eps > 0 THEN b.close::DOUBLE / s.eps END AS price_earnings
FROM bars b ASOF LEFT JOIN s ON b.symbol = s.symbol AND b.date >= s.day
"""
