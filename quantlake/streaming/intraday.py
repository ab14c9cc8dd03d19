"""Continuously maintained intraday bars from landing snapshots.

Each micro-batch merges its minutes into a minute store partitioned by UTC
day and symbol bucket (newest snapshot wins, as in batch normalisation) and
recomputes the bars of the partitions it touched, replacing those partitions
of the bar table: an upsert by partition rewrite.  Merged minutes are staged first, because a plan
must not overwrite the partitions it reads.  Replaying a batch gives the same
minutes and bars, so restarts neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake import schemas
from quantlake.functions.dates import utc_date
from quantlake.session import shuffles_for
from quantlake.sources import intraday


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _delete_own(spark: SparkSession, path: str) -> None:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


# Symbols are spread over this many buckets inside each day, so a batch
# rewrites only the (day, bucket) partitions of the symbols it carries.
SYMBOL_BUCKETS = 64
PARTS = ["date", "bucket"]


def _placed(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumns({"date": utc_date(F.col(ts)),
                           "bucket": F.pmod(F.xxhash64("symbol"), F.lit(SYMBOL_BUCKETS)).cast("int")})


def merge_snapshot_batch(batch: DataFrame, batch_id: int, store: str, width: int = 5) -> None:
    """Merge one micro-batch of snapshots into the minute store.

    Minutes and bars are partitioned by UTC day and symbol bucket; the batch
    reads and rewrites only the (day, bucket) partitions of the symbols and
    days it carries.  A larger batch is merged by more tasks.
    """
    spark = batch.sparkSession
    minutes_path, bars_path = f"{store}/minutes", f"{store}/bars"
    fresh = _placed(intraday.ingest_intraday_history(batch), "ts")
    rows = batch.count()
    with shuffles_for(spark, rows):
        touched = fresh.select(*PARTS).distinct().collect()  # at most SYMBOL_BUCKETS for each day
    if not touched:
        return
    merged = fresh
    if _exists(spark, minutes_path):
        stored = (spark.read.schema(schemas.MINUTE_BARS + ", date date, bucket int").parquet(minutes_path)
                  .where(F.col("date").isin([*{r.date for r in touched}]))
                  .join(F.broadcast(spark.createDataFrame(touched, "date date, bucket int")), PARTS, "left_semi"))
        rows += stored.count()
        merged = _placed(intraday.ingest_intraday_history(
            stored.drop(*PARTS).unionByName(fresh.drop(*PARTS))), "ts")
    staging = f"{store}/_staging/batch_id={batch_id}"
    with shuffles_for(spark, rows):
        merged.write.mode("overwrite").parquet(staging)
        staged = spark.read.schema(schemas.MINUTE_BARS + ", date date, bucket int").parquet(staging)
        (staged.hint("rebalance", *PARTS).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTS).parquet(minutes_path))
        bars = _placed(intraday.resample_intraday_bars(staged.drop(*PARTS), width), "bar_start")
        (bars.hint("rebalance", *PARTS).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTS).parquet(bars_path))
    _delete_own(spark, staging)


def run_intraday_stream(spark: SparkSession, landing: str, store: str, checkpoint: str,
                        width: int = 5, files_per_batch: int = 1, available_now: bool = True):
    """Start (and with ``available_now`` run to completion) the snapshot stream."""
    stream = (spark.readStream.schema(schemas.INTRADAY_BARS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: merge_snapshot_batch(df, bid, store, width))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_bars(spark: SparkSession, store: str) -> DataFrame:
    """The maintained bar table."""
    schema = ("symbol string, bar_start timestamp, open double, high double, low double, "
              "close double, volume bigint, minutes bigint, date date, bucket int")
    return spark.read.schema(schema).parquet(f"{store}/bars").drop(*PARTS)
