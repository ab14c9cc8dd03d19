"""Shared pieces of the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantlake.session import new_run_dir
from quantlake.sources.store import stored
from quantlake.sources.stored_tables import FIRST_LOAD, StoredTables
from quantlake.sources.tables import read_table

__all__ = ["AS_OF", "run_dir", "stored", "stored_tables", "table"]

AS_OF = "2024-12-31"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A delivered table of ``data_dir`` read with its declared schema."""
    return read_table(spark, data_dir, name)


def stored_tables(spark: SparkSession, data_dir: str, *names: str) -> StoredTables:
    """Stored tables of this run that start with the delivered rows of ``names``."""
    tables = StoredTables(spark, run_dir(spark, "tables"))
    for name in names:
        tables.add(table(spark, data_dir, name), name, FIRST_LOAD)
    return tables


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for this run's written tables, under the shared folder."""
    return new_run_dir(spark, name)
