"""Maintenance jobs: each writes a new table version and returns it read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake import schemas
from quantlake.jobs._common import AS_OF, run_dir, table
from quantlake.plans import maintenance

PRICE_COLUMNS = [f.split(" ")[0] for f in schemas.STOCK_PRICES.split(", ")]


def apply_retention(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The raw table rewritten without bars older than two years (year partitions)."""
    change = maintenance.run_apply_retention(spark, table(spark, data_dir, "stock_prices"),
                                             run_dir(spark, "stock_prices-retained"), as_of)
    return spark.read.parquet(change.path).select(*PRICE_COLUMNS)


def cleanup(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Retention, deduplication, compaction and statistics of the raw table, as a new version."""
    change = maintenance.run_cleanup(spark, table(spark, data_dir, "stock_prices"),
                                     run_dir(spark, "stock_prices-cleaned"), as_of)
    return spark.table(change.details["table"])


def cluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table laid out by year and sorted by symbol and date in each file."""
    path = maintenance.run_cluster_table(spark, table(spark, data_dir, "stock_prices"),
                                         run_dir(spark, "stock_prices-clustered"))
    return spark.read.parquet(path).select(*PRICE_COLUMNS, "year")


def compact_and_analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts before and after compacting and analysing the three stored tables."""
    tables = {name: table(spark, data_dir, name)
              for name in ("stock_prices", "stock_metrics", "financial_kpis")}
    return maintenance.run_compact_and_analyze(spark, tables, run_dir(spark, "compacted"))


def lookup_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the metrics and KPI tables, stored in an order for each kind of lookup and read back."""
    paths = maintenance.run_lookup_layouts(spark, table(spark, data_dir, "stock_metrics"),
                                           table(spark, data_dir, "financial_kpis"), run_dir(spark, "lookups"))
    metrics = spark.read.schema(schemas.STOCK_METRICS).parquet(paths["stock_metrics_by_symbol"])
    kpis = spark.read.schema(schemas.FINANCIAL_KPIS).parquet(paths["financial_kpis_by_sector"])
    missing = F.lit(None).cast("string")
    return metrics.select(F.lit("stock_metrics").alias("table_name"), "id", "symbol", "date",
                          missing.alias("sector"), missing.alias("region")).unionByName(
        kpis.select(F.lit("financial_kpis").alias("table_name"), "id", "symbol", "date", "sector", "region"))


def backfill_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics table with missing averages recomputed from raw prices."""
    path = maintenance.run_backfill(spark, table(spark, data_dir, "stock_metrics"),
                                    table(spark, data_dir, "stock_prices"),
                                    run_dir(spark, "stock_metrics-backfilled"))
    return spark.read.schema(schemas.STOCK_METRICS).parquet(path)


def incomplete_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored metric rows lacking any moving average, with how many are missing."""
    return maintenance.incomplete_metrics(table(spark, data_dir, "stock_metrics"))


def publish_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly report stored partitioned by week and read back."""
    path = maintenance.run_publish_weekly_report(spark, table(spark, data_dir, "stock_metrics"),
                                                 run_dir(spark, "weekly_report"))
    return spark.read.parquet(path).select(
        "symbol", "week_start", "week_open", "week_close", "week_high", "week_low", "avg_volatility")
