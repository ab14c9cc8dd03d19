"""Snapshot landing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.functions.dates import ntz_literal
from quantlake.jobs._common import run_dir, table
from quantlake.plans.maintenance import now_utc
from quantlake.sources import csv_snapshots

SNAPSHOT_COLUMNS = ["date", "open", "high", "low", "close", "volume", "symbol"]
SNAPSHOT_SCHEMA = ("date date, open decimal(18,6), high decimal(18,6), low decimal(18,6), "
                   "close decimal(18,6), volume bigint, symbol string")


def csv_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every (source, symbol) history of the raw table as a CSV snapshot stamped now.

    Returns the landed rows read back, with the symbol, dataset and time
    recovered from each snapshot's name.
    """
    prices = table(spark, data_dir, "stock_prices")
    root = run_dir(spark, "landing")
    path = csv_snapshots.write_csv_snapshots(
        prices, root, "historical_max_1d", ntz_literal(now_utc()),
        F.coalesce(F.col("source"), F.lit("unknown")), SNAPSHOT_COLUMNS)
    return csv_snapshots.read_csv_snapshots(spark, path, SNAPSHOT_SCHEMA)
