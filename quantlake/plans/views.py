"""Named views and parameterised SQL over the stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quantlake.plans import indicators, kpis

VIEW_NAMES = ("price_trends", "trading_signals", "volatility_analysis", "financial_dashboard",
              "sector_comparison")


def register_views(spark: SparkSession, prices: DataFrame, kpi_table: DataFrame) -> dict[str, DataFrame]:
    """Create or replace the five analytic views as session views.

    Each view is the lazily planned DataFrame of its plan, so querying a view
    by name plans the same scans, exchanges and windows as calling the plan.
    """
    views = {
        "price_trends": indicators.price_trends(prices),
        "trading_signals": indicators.trading_signals(prices),
        "volatility_analysis": indicators.volatility_analysis(prices),
        "financial_dashboard": kpis.financial_dashboard(kpi_table, prices),
        "sector_comparison": kpis.sector_comparison(kpi_table),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def view_row_counts(spark: SparkSession, names=VIEW_NAMES) -> DataFrame:
    """One row per registered view with the number of rows it returns."""
    rows = [(name, spark.table(name).count()) for name in names]
    return spark.createDataFrame(rows, "view_name string, row_count bigint")


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Expose stored tables to SQL under their own names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_query(spark: SparkSession, query: str, params: Mapping | None = None,
              fetch: bool = True) -> DataFrame | None:
    """Run SQL with bound named parameters (``:name``).

    With ``fetch`` the result DataFrame is returned (lazily); otherwise the
    statement is executed for its effect (for example an INSERT into a catalog
    table) and nothing is returned.  Parameters are bound as literals, never
    spliced into the text.
    """
    df = spark.sql(query, args=dict(params or {}))
    if fetch:
        return df
    df.write.format("noop").mode("overwrite").save()
    return None


# A parameterised lookup of the kind analysts run: bars, last date and mean
# stored risk per symbol since a start date.
SYMBOL_ACTIVITY_SQL = """
SELECT p.symbol, count(*) AS bars, max(p.date) AS last_date, avg(k.risk_score) AS avg_risk
FROM stock_prices p
LEFT JOIN financial_kpis k ON k.symbol = p.symbol AND k.date = p.date
WHERE p.date >= :start
GROUP BY p.symbol
"""


def _view_counts_sql() -> str:
    from quantlake.plans.indicators import (PRICE_TRENDS_SQL, TRADING_SIGNALS_SQL,
                                            VOLATILITY_ANALYSIS_SQL)
    from quantlake.plans.kpis import FINANCIAL_DASHBOARD_SQL, SECTOR_COMPARISON_SQL
    parts = {"price_trends": PRICE_TRENDS_SQL, "trading_signals": TRADING_SIGNALS_SQL,
             "volatility_analysis": VOLATILITY_ANALYSIS_SQL,
             "financial_dashboard": FINANCIAL_DASHBOARD_SQL,
             "sector_comparison": SECTOR_COMPARISON_SQL}
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({sql})" for name, sql in parts.items())


# Reference SQL (DuckDB dialect): row counts of the five views, and the
# activity lookup with its default start date bound.
VIEW_ROW_COUNTS_SQL = _view_counts_sql()
SYMBOL_ACTIVITY_SINCE_2024_SQL = SYMBOL_ACTIVITY_SQL.replace(":start", "DATE '2024-01-01'")
