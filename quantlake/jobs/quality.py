"""Data-quality jobs over the raw price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantlake.jobs._common import run_dir, table
from quantlake.plans import maintenance, quality, spikes


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bars with clean symbols, without rows lacking a key or any price."""
    return quality.clean_prices(table(spark, data_dir, "stock_prices"))


def validate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation count of each data-quality rule over the raw table."""
    return quality.validate_prices(table(spark, data_dir, "stock_prices"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes that stand far outside the prices around them."""
    return spikes.price_spikes(table(spark, data_dir, "stock_prices"))


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw row and declared constraint it breaks."""
    return quality.enforce_constraints(table(spark, data_dir, "stock_prices"))


def integrate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per symbol and date chosen by source priority, then lowest id."""
    return quality.integrate_sources(table(spark, data_dir, "stock_prices"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that deduplication removes, with their position among the copies."""
    return quality.duplicate_rows(table(spark, data_dir, "stock_prices"))


def deduplicate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw table without repeated keys and return the new version."""
    change = maintenance.run_deduplicate(spark, table(spark, data_dir, "stock_prices"),
                                         run_dir(spark, "stock_prices-deduplicated"))
    return spark.read.parquet(change.path)
