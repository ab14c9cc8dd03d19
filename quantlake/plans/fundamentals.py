"""Ratios of companies from their financial statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.sources.statements import NORMALIZE_STATEMENTS_SQL

# Figure, statement and line item.
FIGURES = [
    ("revenue", "income_statement", "Total Revenue"),
    ("net_income", "income_statement", "Net Income"),
    ("_equity", "balance_sheet", "Stockholders Equity"),
    ("_debt", "balance_sheet", "Total Debt"),
    ("_cash", "cash_flow", "Free Cash Flow"),
]


def _ratio(part: str, whole: str):
    return F.when(F.col(whole) != 0, F.col(part) / F.col(whole))


def company_fundamentals(statements: DataFrame) -> DataFrame:
    """Growth, profitability and debt of each company and fiscal period, as fractions.

    Takes normalised statement lines.  Growth compares with the latest period that ended in the
    same month a year before.  A ratio is NULL if a part is missing or the divisor is 0.
    """
    periods = statements.groupBy("symbol", "period_end").agg(*[
        F.max(F.when((F.col("statement") == statement) & (F.col("line_item") == item), F.col("value"))).alias(name)
        for name, statement, item in FIGURES])
    month = F.year("period_end") * 12 + F.month("period_end")
    year_before = Window.partitionBy("symbol").orderBy("_month").rangeBetween(-12, -12)
    compared = periods.withColumn("_month", month).withColumn(
        "_earlier", F.max(F.struct("period_end", "revenue")).over(year_before)["revenue"])
    return compared.withColumn("_growth", F.col("revenue") - F.col("_earlier")).select(
        "symbol", "period_end", "revenue", "net_income",
        _ratio("_growth", "_earlier").alias("revenue_growth"),
        _ratio("net_income", "revenue").alias("net_margin"),
        _ratio("net_income", "_equity").alias("return_on_equity"),
        _ratio("_debt", "_equity").alias("debt_to_equity"),
        _ratio("_cash", "revenue").alias("cash_flow_margin"))


# Reference SQL (DuckDB dialect, tables as views).
COMPANY_FUNDAMENTALS_SQL = f"""
WITH p AS (
  SELECT symbol, period_end,
    max(value) FILTER (statement = 'income_statement' AND line_item = 'Total Revenue') AS revenue,
    max(value) FILTER (statement = 'income_statement' AND line_item = 'Net Income') AS net_income,
    max(value) FILTER (statement = 'balance_sheet' AND line_item = 'Stockholders Equity') AS equity,
    max(value) FILTER (statement = 'balance_sheet' AND line_item = 'Total Debt') AS debt,
    max(value) FILTER (statement = 'cash_flow' AND line_item = 'Free Cash Flow') AS cash
  FROM ({NORMALIZE_STATEMENTS_SQL}) GROUP BY symbol, period_end),
q AS (
  SELECT p.*, (SELECT arg_max(struct_pack(r := e.revenue), e.period_end).r FROM p e WHERE e.symbol = p.symbol
     AND year(e.period_end) = year(p.period_end) - 1 AND month(e.period_end) = month(p.period_end)) AS earlier
  FROM p)
SELECT symbol, period_end, revenue, net_income, (revenue - earlier) / nullif(earlier, 0) AS revenue_growth,
  net_income / nullif(revenue, 0) AS net_margin, net_income / nullif(equity, 0) AS return_on_equity,
  debt / nullif(equity, 0) AS debt_to_equity, cash / nullif(revenue, 0) AS cash_flow_margin
FROM q
"""
