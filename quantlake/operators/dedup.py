"""Keeping one row per key.

Two forms are offered.  ``first_per_key_in_series`` keeps the lowest ``id`` of
each (symbol, date) inside a window partitioned by symbol only and ordered by
date then id: the exchange and sort it needs are exactly those of the per-symbol
indicator windows that usually follow, so deduplication plus every indicator
costs one shuffle and one sort.  ``first_per_key`` partitions by the whole key
and suits callers that do not continue with per-symbol windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys`` (NULLs equal): the first by ``order``.

    Written as ``row_number() = 1``, which Spark runs as a per-partition
    group limit before the shuffle (``WindowGroupLimit``), so repeated keys
    are thinned map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def first_per_key_in_series(df: DataFrame, series: str = "symbol", step: str = "date",
                            tiebreak: str = "id") -> DataFrame:
    """Lowest ``tiebreak`` per exact (series, step), partitioned by ``series`` only."""
    w = Window.partitionBy(series).orderBy(F.col(step).asc(), F.col(tiebreak).asc())
    prev_step = F.lag(step).over(w)
    first = (F.row_number().over(w) == 1) | ~prev_step.eqNullSafe(F.col(step))
    return df.withColumn("_first", first).where("_first").drop("_first")


def copies_ordinal(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   name: str = "row_num") -> DataFrame:
    """Number the rows of each key by ``order`` (1 for the surviving copy)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))
