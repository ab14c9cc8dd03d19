"""Checks and corrections after an update: what lags behind, and KPIs that no longer fit their metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake.plans.kpis import classify
from quantlake.sources.stored_tables import PARTITIONS, StoredTables

#: KPI columns that follow from metrics and the company classification.
DERIVED = ["sector", "region", "risk_score"]


def refresh_backlog(prices: DataFrame, metrics: DataFrame, kpis: DataFrame) -> DataFrame:
    """Per symbol the latest date in each table, and the dates that still lack metrics or KPIs.

    The three tables meet in one aggregation by (symbol, date) instead of two anti joins.
    """
    tables = {"price": prices, "metric": metrics, "kpi": kpis}
    rows = [df.select("symbol", "date", *(F.lit(name == here).alias(name) for name in tables)) for here, df in tables.items()]
    days = rows[0].union(rows[1]).union(rows[2]).groupBy("symbol", "date").agg(*(F.max(name).alias(name) for name in tables))
    return days.groupBy("symbol").agg(
        *(F.max(F.when(F.col(name), F.col("date"))).alias(f"last_{name}") for name in tables),
        F.count_if(F.col("price") & ~F.col("metric")).alias("metrics_missing"),
        F.count_if(F.col("metric") & ~F.col("kpi")).alias("kpis_missing"))


def revised(kpis: DataFrame, metrics: DataFrame, sector_map: DataFrame) -> DataFrame:
    """KPI rows with the sector, region and risk that their metric row gives now, and whether that is ``new``.

    Of several metric rows with the same symbol and date the one with the highest id counts.  Rows
    without a metric row stay as they are, and so do all other columns.
    """
    newest = metrics.groupBy("symbol", "date").agg(F.max_by(F.struct("volatility"), "id").alias("_metric"))
    now = classify(newest, sector_map).select(
        "symbol", "date", F.struct("sector", "region", F.col("_metric.volatility").alias("risk_score")).alias("_now"))
    joined = kpis.join(now, ["symbol", "date"], "left")
    new = F.col("_now").isNotNull() & ~F.struct(*DERIVED).eqNullSafe(F.col("_now"))
    values = {c: F.when(F.col("new"), F.col(f"_now.{c}")).otherwise(F.col(c)) for c in DERIVED}
    return joined.withColumn("new", new).withColumns(values).select(*kpis.columns, "new")


def revise_kpis(tables: StoredTables, metrics: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Bring the stored KPI table up to date with corrected metrics or classifications; the table afterwards.

    Only loads that hold an outdated row are written again, so a second run writes nothing.
    """
    name = "financial_kpis"
    rows, parts = revised(tables.partitioned(name), metrics, sector_map), PARTITIONS[name]
    touched = rows.where("new").select(*parts).distinct()
    loads = touched.collect()
    if loads:
        within = F.broadcast(tables.spark.createDataFrame(loads, touched.schema))
        tables.replace(rows.drop("new").join(within, list(parts), "left_semi"), name, loads)
    return tables.read(name)


# Reference SQL (DuckDB dialect, tables as views).
REFRESH_BACKLOG_SQL = """
WITH p AS (SELECT DISTINCT symbol, date FROM stock_prices),
m AS (SELECT DISTINCT symbol, date FROM stock_metrics),
k AS (SELECT DISTINCT symbol, date FROM financial_kpis),
s AS (SELECT symbol FROM p UNION SELECT symbol FROM m UNION SELECT symbol FROM k)
SELECT symbol,
  (SELECT max(date) FROM p WHERE p.symbol = s.symbol) AS last_price,
  (SELECT max(date) FROM m WHERE m.symbol = s.symbol) AS last_metric,
  (SELECT max(date) FROM k WHERE k.symbol = s.symbol) AS last_kpi,
  (SELECT count(*) FROM p ANTI JOIN m USING (symbol, date) WHERE p.symbol = s.symbol) AS metrics_missing,
  (SELECT count(*) FROM m ANTI JOIN k USING (symbol, date) WHERE m.symbol = s.symbol) AS kpis_missing
FROM s
"""

REVISE_KPIS_SQL = """
WITH m AS (SELECT * FROM stock_metrics QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY id DESC) = 1)
SELECT k.id, k.symbol,
  CASE WHEN m.id IS NULL THEN k.sector ELSE coalesce(s.sector, 'Unknown') END AS sector,
  CASE WHEN m.id IS NULL THEN k.region ELSE coalesce(s.region, 'Global') END AS region,
  k.date, k.revenue, k.profit_margin,
  CASE WHEN m.id IS NULL THEN k.risk_score ELSE m.volatility END AS risk_score, k.updated_at
FROM financial_kpis k LEFT JOIN m ON m.symbol = k.symbol AND m.date = k.date
LEFT JOIN sector_map s ON s.symbol = k.symbol
"""
