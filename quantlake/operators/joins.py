"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size (bytes) of a side that is hinted for broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_size(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (from file sizes and statistics)."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def small_side(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its estimated size is within ``limit``.

    Beyond the limit no hint is given and Spark falls back to a shuffled join
    (AQE may still convert it at runtime from measured sizes).
    """
    return F.broadcast(df) if estimated_size(df) <= limit else df
