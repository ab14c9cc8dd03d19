"""Companies whose daily returns move almost alike, found without comparing all pairs.

The returns of each calendar quarter are projected onto random directions.  Series that move alike
mostly fall on the same side of a direction, so they share the sides of several directions in a row far
more often than unrelated ones.  Listings that share such a bucket in any quarter and whose longer
signatures of that quarter are close become candidates; their correlation is then computed exactly.
Quarters are hashed on their own because listings may overlap in only a part of their histories.

Each listing's returns are kept in one row, so a candidate pair costs two short arrays and not a row for
every day.  Listings with exactly the same returns are compared once and share the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.operators.joins import small_side
from quantlake.sources.store import stored

#: Buckets of a listing in one quarter, and directions whose sides name a bucket.
TABLES, TABLE_BITS = 24, 14
#: Unrelated signatures differ in 128 of their 256 sides on average (standard deviation 8), those of returns
#: with a correlation of 0.8 in 52 (6).  The limit also leaves out what correlates by chance in one quarter.
SIGNATURE_BITS, MOST_DIFFERENT = 256, 80
#: A quarter with fewer returns gets no buckets.
LEAST_RETURNS = 20
QUARTER_DAYS = 92

_SIGNATURE = [f"side{i}" for i in range(SIGNATURE_BITS // 64)]
_BUCKETS = pa.schema([("symbol", pa.string()), ("bucket", pa.int64()), *[(s, pa.int64()) for s in _SIGNATURE]])


@lru_cache(maxsize=64)
def _directions(quarter: int) -> np.ndarray:
    """Random directions of a quarter, the same in every task: one row per day of the quarter."""
    return np.random.default_rng(quarter).standard_normal((QUARTER_DAYS, TABLES * TABLE_BITS + SIGNATURE_BITS))


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets and signatures of listings in each quarter; a bucket's number names quarter and table too."""
    for batch in batches:
        for row in range(batch.num_rows):
            symbol = batch["symbol"][row]
            days, returns = (batch[c][row].values.to_numpy() for c in ("days", "returns"))
            months = days.astype("datetime64[D]").astype("datetime64[M]").astype(np.int64)
            quarters = months // 3
            first_days = (quarters * 3).astype("datetime64[M]").astype("datetime64[D]").astype(np.int64)
            found = []
            for quarter, start, n in zip(*np.unique(quarters, return_index=True, return_counts=True)):
                values = returns[start:start + n]
                values = values - values.mean()
                if n < LEAST_RETURNS or not values.any():
                    continue
                sides = values @ _directions(int(quarter) + 4 * 1970)[(days - first_days)[start:start + n]] > 0
                bits = sides[:TABLES * TABLE_BITS].reshape(TABLES, TABLE_BITS) @ (1 << np.arange(TABLE_BITS))
                numbers = (((quarter + 4 * 1970) * TABLES + np.arange(TABLES)) << TABLE_BITS) + bits
                signature = np.packbits(sides[TABLES * TABLE_BITS:]).view(np.int64)
                found.append(np.column_stack([numbers, np.tile(signature, (TABLES, 1))]))
            if found:
                rows = np.concatenate(found)
                yield pa.record_batch([pa.repeat(symbol, len(rows)), *map(pa.array, rows.T.copy())], schema=_BUCKETS)


def _correlations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of common days and correlation over them for each pair of series."""
    for batch in batches:
        days, correlations = [], []
        for row in range(batch.num_rows):
            days_a, a, days_b, b = (batch[c][row].values.to_numpy() for c in ("days_a", "returns_a", "days_b", "returns_b"))
            common, in_a, in_b = np.intersect1d(days_a, days_b, assume_unique=True, return_indices=True)
            a, b = a[in_a], b[in_b]
            if len(common):
                a, b = a - a.mean(), b - b.mean()
            size = np.sqrt((a @ a) * (b @ b))
            days.append(len(common))
            correlations.append(float(a @ b / size) if size > 0 else None)
        yield pa.record_batch([batch["symbol_a"], batch["symbol_b"], pa.array(days, pa.int64()), pa.array(correlations, pa.float64())],
                              ["symbol_a", "symbol_b", "days", "correlation"])


def close_returns(closes: DataFrame) -> DataFrame:
    """Return of each listing's row on the row before, where both closes are above zero."""
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("date"))
    return (closes.withColumn("_before", before).where("close > 0 AND _before > 0")
            .select("symbol", "date", ((F.col("close") - F.col("_before")) / F.col("_before")).cast("double").alias("ret")))


def return_series(returns: DataFrame) -> DataFrame:
    """One row per listing: its days in order, as numbers, and the returns on them."""
    rows = F.sort_array(F.collect_list(F.struct(F.unix_date("date").alias("day"), "ret")))
    return returns.groupBy("symbol").agg(rows.alias("_rows")).select(
        "symbol", F.col("_rows.day").alias("days"), F.col("_rows.ret").alias("returns"))


def candidates(series: DataFrame) -> DataFrame:
    """Pairs of listings that share a bucket in some quarter and have close signatures there."""
    kinds = ", ".join(f"{s} long" for s in _SIGNATURE)
    buckets = stored(series.mapInArrow(_buckets, f"symbol string, bucket long, {kinds}"), "return-buckets")
    a, b = (buckets.withColumnsRenamed({"symbol": f"symbol_{x}"} | {s: f"{s}_{x}" for s in _SIGNATURE}) for x in "ab")
    different = sum((F.bit_count(F.col(f"{s}_a").bitwiseXOR(F.col(f"{s}_b"))) for s in _SIGNATURE), F.lit(0))
    return (a.join(b, "bucket").where((F.col("symbol_a") < F.col("symbol_b")) & (different <= MOST_DIFFERENT))
            .select("symbol_a", "symbol_b").distinct())


def similar_companies(closes: DataFrame, least_days: int = 250, least_correlation: float = 0.8) -> DataFrame:
    """Pairs of listings whose returns correlate, with the exact figure over the dates that both have.

    ``closes`` holds one row per symbol and date.  Candidates may miss a few pairs close to
    ``least_correlation``; no pair below it is returned.
    """
    same = ["_same", "_also"]
    listed = stored(return_series(close_returns(closes)).where(F.size("days") >= least_days).withColumns(
        {"_same": F.xxhash64("days", "returns"), "_also": F.xxhash64("returns", "days")}), "return-series")
    groups = listed.groupBy(*same).agg(F.min("symbol").alias("first"), F.count(F.lit(1)).alias("_n"))
    members = stored(listed.select("symbol", *same).join(small_side(groups), same).select("symbol", "first", "_n"), "same-returns")
    series = listed.drop(*same).join(small_side(members.where("symbol = first").select("symbol")), "symbol", "left_semi")

    repeated = members.where("symbol = first AND _n > 1").select(F.col("first").alias("symbol_a"), F.col("first").alias("symbol_b"))
    pairs = stored(candidates(series).unionByName(repeated), "return-candidates")
    a, b = (series.withColumnsRenamed({c: f"{c}_{x}" for c in ("symbol", "days", "returns")}) for x in "ab")
    compared = pairs.join(a, "symbol_a").join(b, "symbol_b").mapInArrow(
        _correlations, "symbol_a string, symbol_b string, days long, correlation double")
    similar = compared.where((F.col("days") >= least_days) & (F.col("correlation") >= least_correlation))

    x, y = (members.select(F.col("symbol").alias(f"_{s}"), F.col("first").alias(f"symbol_{s}")) for s in "ab")
    return (similar.join(small_side(x), "symbol_a").join(small_side(y), "symbol_b")
            .where("symbol_a <> symbol_b OR _a < _b")
            .select(F.least("_a", "_b").alias("symbol_a"), F.greatest("_a", "_b").alias("symbol_b"), "days", "correlation"))
