"""Writing tables: fresh versions, partitioned layouts, appends and statistics.

Tables written here never replace the folder a plan reads from: a rewrite goes
to a new folder (the new version of the table), so a failed job leaves the
previous version as it was, and the Spark commit protocol makes the new one
visible only when every task has finished.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from quantlake.session import new_run_dir

# Target size of a compacted file.
TARGET_FILE_BYTES = 128 * 1024 * 1024


def write_table(df: DataFrame, path: str, partition_by=None, sort_within=None,
                mode: str = "errorifexists", files: int | None = None) -> str:
    """Write ``df`` as Parquet at ``path`` (a new folder unless ``mode`` says otherwise).

    ``sort_within`` is the order inside each file.  ``files`` sets the number of
    files; with an order, each gets a range of it, so that lookups skip most files.
    """
    out = df
    if files is not None:
        out = out.repartitionByRange(files, *sort_within) if sort_within else out.repartition(files)
    elif partition_by:
        # Rebalance rather than hash-repartition: AQE splits a partition
        # value holding a large share of the rows into several files and
        # merges small ones, so no single task writes a hot partition.
        out = out.hint("rebalance", *partition_by)
    if sort_within:
        # A partitioned write sorts by its folders unless the rows come in that order.
        out = out.sortWithinPartitions(*(partition_by or []), *sort_within)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored(df: DataFrame, name: str, partition_by=None) -> DataFrame:
    """``df`` written as a table of this run and read back, so that no later step computes it again."""
    path = write_table(df, new_run_dir(df.sparkSession, name), partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Estimates above this are Catalyst's "unknown" (plans without statistics).
UNKNOWN_SIZE = 1 << 50
MAX_FILES = 100_000


def file_count_for(df: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Number of files of about ``target_bytes`` for ``df`` (Catalyst's size estimate).

    Without a usable estimate the session's shuffle partition count is used.
    """
    from quantlake.operators.joins import estimated_size
    size = estimated_size(df)
    if size >= UNKNOWN_SIZE:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return int(min(MAX_FILES, max(1, -(-size // target_bytes))))


def register_path(spark: SparkSession, name: str, path: str) -> str:
    """Register a Parquet folder as a catalog table (for statistics and SQL)."""
    safe = re.sub(r"[^A-Za-z0-9_]", "_", name)
    spark.catalog.createTable(safe, path=path, source="parquet")
    return safe


def analyze(spark: SparkSession, table: str) -> None:
    """Refresh table and column statistics used by the cost-based optimizer."""
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")


def unique_name(prefix: str) -> str:
    """A catalog-safe name with a random suffix, for tables made in this run."""
    return f"{prefix}_{uuid.uuid4().hex[:8]}"
