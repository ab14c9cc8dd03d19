"""Maintenance plans: retention, deduplication, compaction, layout, backfill.

Parquet folders do not support in-place UPDATE or DELETE, so every change is a
pure function returning the table's new rows, followed by a write of a new
version (``sources.store``).  The ``run_*`` functions perform those writes
and report what changed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.functions.dates import as_date
from quantlake.operators.joins import small_side
from quantlake.plans import indicators, quality, reports
from quantlake.sources import store

RETENTION_MONTHS = 24
MA_COLUMNS = ["ma_20", "ma_50", "ma_200"]


def retention_cutoff(as_of, months: int = RETENTION_MONTHS) -> F.Column:
    """First kept date: ``as_of`` minus ``months`` calendar months, clamped to month end."""
    return F.add_months(F.lit(as_date(as_of)), -months)


def apply_retention(prices: DataFrame, as_of="2024-12-31", months: int = RETENTION_MONTHS) -> DataFrame:
    """Raw bars dated on or after the cutoff (the cutoff day is kept)."""
    return prices.where(F.col("date") >= retention_cutoff(as_of, months))


def cleanup(prices: DataFrame, as_of="2024-12-31", months: int = RETENTION_MONTHS) -> DataFrame:
    """Retention, then the lowest id per exact (symbol, date)."""
    return quality.deduplicate_prices(apply_retention(prices, as_of, months))


def incomplete_metrics(metrics: DataFrame) -> DataFrame:
    """Stored metric rows lacking any moving average, with how many are missing."""
    missing = sum(F.col(c).isNull().cast("int") for c in MA_COLUMNS)
    return (metrics.where(missing > 0)
            .select("id", "symbol", "date", missing.cast("int").alias("missing")))


def backfill_moving_averages(metrics: DataFrame, prices: DataFrame) -> DataFrame:
    """Recompute all three averages from raw prices where any stored one is missing.

    Only incomplete rows are joined to the recomputed averages, and averages
    are recomputed only for symbols with a backlog; complete rows pass
    through untouched, so the join's shuffle carries the backlog, not the
    table.  A matched incomplete row takes all three recomputed values (even
    NULL ones); unmatched rows and every other column stay as stored.
    """
    cols = metrics.columns
    incomplete = F.lit(False)
    for c in MA_COLUMNS:
        incomplete = incomplete | F.col(c).isNull()
    done = metrics.where(~incomplete)
    todo = metrics.where(incomplete)
    needed = prices.join(small_side(todo.select("symbol").distinct()), "symbol", "left_semi")
    fresh = indicators.price_trends(needed).select(
        "symbol", "date", *[F.col(c).alias(f"_new_{c}") for c in MA_COLUMNS],
        F.lit(True).alias("_matched"))
    fixed = todo.join(fresh, ["symbol", "date"], "left").select(*[
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in MA_COLUMNS else F.col(c) for c in cols])
    return done.unionByName(fixed)


@dataclass
class TableChange:
    """Outcome of a table rewrite."""
    path: str
    rows_before: int
    rows_after: int
    details: dict

    @property
    def removed(self) -> int:
        return self.rows_before - self.rows_after


def _stored_change(spark: SparkSession, change: TableChange) -> TableChange:
    """Store the row counts of a rewrite beside the new version."""
    folder, version = change.path.rsplit("/", 1)
    counts = {k: v for k, v in change.details.items() if isinstance(v, int)}
    row = {"rows_before": change.rows_before, "rows_after": change.rows_after, **counts}
    spark.createDataFrame([tuple(row.values())], ", ".join(f"{name} bigint" for name in row)) \
        .write.parquet(f"{folder}/changes-{version}")
    return change


def run_apply_retention(spark: SparkSession, prices: DataFrame, target: str, as_of="2024-12-31",
                        months: int = RETENTION_MONTHS) -> TableChange:
    """Rewrite the raw table without expired rows, partitioned by year.

    Expired years simply have no folder in the new version; a year that
    straddles the cutoff keeps only its rows from the cutoff on.
    """
    before = prices.count()
    kept = apply_retention(prices, as_of, months).withColumn("year", F.year("date"))
    store.write_table(kept, target, partition_by=["year"], sort_within=["symbol", "date"])
    after = spark.read.parquet(target).count()
    return _stored_change(spark, TableChange(target, before, after, {"removed_by_retention": before - after}))


def run_cleanup(spark: SparkSession, prices: DataFrame, target: str, as_of="2024-12-31",
                months: int = RETENTION_MONTHS) -> TableChange:
    """Retention, deduplication, compaction and statistics, as one new table version."""
    before = prices.count()
    retained = apply_retention(prices, as_of, months)
    after_retention = retained.count()
    kept = quality.deduplicate_prices(retained)
    store.write_table(kept, target, sort_within=["symbol", "date"],
                      files=store.file_count_for(kept))
    table = store.register_path(spark, store.unique_name("raw_prices"), target)
    store.analyze(spark, table)
    after = spark.table(table).count()
    return _stored_change(spark, TableChange(target, before, after, {
        "removed_by_retention": before - after_retention,
        "removed_as_duplicates": after_retention - after,
        "table": table,
    }))


def run_deduplicate(spark: SparkSession, prices: DataFrame, target: str) -> TableChange:
    """Rewrite the raw table without repeated keys and report how many rows went."""
    before = prices.count()
    store.write_table(quality.deduplicate_prices(prices), target, sort_within=["symbol", "date"])
    after = spark.read.parquet(target).count()
    return _stored_change(spark, TableChange(target, before, after, {"removed_as_duplicates": before - after}))


def run_cluster_table(spark: SparkSession, prices: DataFrame, target: str) -> str:
    """Lay out the raw table partitioned by year and sorted by symbol and date in files.

    A filter on year prunes partitions; symbol and date ranges in each file's
    footer statistics let Parquet skip row groups for symbol lookups.
    """
    laid = prices.withColumn("year", F.year("date"))
    return store.write_table(laid, target, partition_by=["year"], sort_within=["symbol", "date"])


def run_bucketed_layout(spark: SparkSession, df: DataFrame, table: str, path: str,
                        buckets: int, keys=("symbol", "date")) -> str:
    """Store ``df`` as a catalog table bucketed and sorted by ``keys``.

    Tables bucketed on the same keys with the same bucket count join on those
    keys without a shuffle of either side (for example the stored metrics and
    KPI tables on (symbol, date)), which a daily KPI refresh or backfill
    repeats over the whole history.
    """
    (df.write.mode("errorifexists").bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", path).saveAsTable(table))
    return table


def run_compact_and_analyze(spark: SparkSession, tables: dict, target_root: str) -> DataFrame:
    """Rewrite each table into fewer, larger files and compute column statistics."""
    rows = []
    for name, df in tables.items():
        before = df.count()
        path = f"{target_root.rstrip('/')}/{name}"
        store.write_table(df, path, sort_within=["symbol", "date"], files=store.file_count_for(df))
        table = store.register_path(spark, store.unique_name(name), path)
        store.analyze(spark, table)
        rows.append((name, before, spark.table(table).count()))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def run_lookup_layouts(spark: SparkSession, metrics: DataFrame, kpi_table: DataFrame, root: str) -> dict[str, str]:
    """Store metrics and KPIs once for each way in which they are looked up.

    Every file holds one range of the order, so its statistics tell a lookup to skip it.  Text
    stays in the files, not in folder names, and so comes back as it was.
    """
    layouts = {
        "stock_metrics_by_symbol": (metrics, ["symbol", "date"]),
        "financial_kpis_by_symbol": (kpi_table, ["symbol", "date"]),
        "financial_kpis_by_sector": (kpi_table, ["sector", "region", "date", "symbol"]),
    }
    return {name: store.write_table(rows, f"{root}/{name}", sort_within=order, files=store.file_count_for(rows))
            for name, (rows, order) in layouts.items()}


def run_backfill(spark: SparkSession, metrics: DataFrame, prices: DataFrame, target: str) -> str:
    """Write the backfilled metrics table as a new version (never over its input)."""
    return store.write_table(backfill_moving_averages(metrics, prices), target)


def run_publish_weekly_report(spark: SparkSession, metrics: DataFrame, target: str) -> str:
    """Store the weekly report partitioned by week, replacing only recomputed weeks.

    Dynamic partition overwrite replaces the week folders present in this run
    and leaves every other week's stored rows in place; a rerun over the same
    input writes the same rows again.
    """
    report = reports.weekly_bars(metrics).hint("rebalance", "week_start")
    (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("week_start").parquet(target))
    return target


def now_utc() -> dt.datetime:
    """The current UTC wall-clock time to the second."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


# Reference SQL (DuckDB dialect, tables as views) for the default parameters.

RETENTION_FILTER_SQL = "date >= DATE '2024-12-31' - INTERVAL 24 MONTH"

APPLY_RETENTION_SQL = f"SELECT * FROM stock_prices WHERE {RETENTION_FILTER_SQL}"

CLEANUP_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY id) AS rn
  FROM stock_prices WHERE {RETENTION_FILTER_SQL})
WHERE rn = 1
"""

CLUSTER_TABLE_SQL = "SELECT *, CAST(year(date) AS INTEGER) AS year FROM stock_prices"

COMPACT_AND_ANALYZE_SQL = """
SELECT 'stock_prices' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM stock_prices
UNION ALL SELECT 'stock_metrics', count(*), count(*) FROM stock_metrics
UNION ALL SELECT 'financial_kpis', count(*), count(*) FROM financial_kpis
"""

LOOKUP_LAYOUTS_SQL = """
SELECT 'stock_metrics' AS table_name, id, symbol, date, NULL AS sector, NULL AS region FROM stock_metrics
UNION ALL SELECT 'financial_kpis', id, symbol, date, sector, region FROM financial_kpis
"""

INCOMPLETE_METRICS_SQL = """
SELECT id, symbol, date,
  CAST((ma_20 IS NULL)::INTEGER + (ma_50 IS NULL)::INTEGER + (ma_200 IS NULL)::INTEGER AS INTEGER)
    AS missing
FROM stock_metrics WHERE ma_20 IS NULL OR ma_50 IS NULL OR ma_200 IS NULL
"""


def _backfill_sql() -> str:
    from quantlake.plans.indicators import PRICE_TRENDS_SQL
    fill = "m.ma_20 IS NULL OR m.ma_50 IS NULL OR m.ma_200 IS NULL) AND pt.symbol IS NOT NULL"
    return f"""
WITH pt AS ({PRICE_TRENDS_SQL})
SELECT m.id, m.symbol, m.date, m.close,
  CASE WHEN ({fill} THEN pt.ma_20 ELSE m.ma_20 END AS ma_20,
  CASE WHEN ({fill} THEN pt.ma_50 ELSE m.ma_50 END AS ma_50,
  CASE WHEN ({fill} THEN pt.ma_200 ELSE m.ma_200 END AS ma_200,
  m.rsi, m.volatility, m.processed_at
FROM stock_metrics m LEFT JOIN pt ON pt.symbol = m.symbol AND pt.date = m.date
"""


BACKFILL_MOVING_AVERAGES_SQL = _backfill_sql()


def _publish_weekly_sql() -> str:
    from quantlake.plans.reports import WEEKLY_REPORT_SQL
    return WEEKLY_REPORT_SQL


PUBLISH_WEEKLY_REPORT_SQL = _publish_weekly_sql()
