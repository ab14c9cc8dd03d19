"""Continuous ingestion of daily-series payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake import schemas
from quantlake.sources import payloads


def ingest_payload_batch(batch: DataFrame, batch_id: int, bars_path: str, rejects_path: str) -> None:
    """Write one micro-batch's bars and rejects under folders named by the batch id."""
    triaged = payloads.with_triage(batch).persist()
    try:
        payloads.decode_bars(triaged).write.mode("overwrite").parquet(
            f"{bars_path}/batch_id={batch_id}")
        (triaged.where(F.col("status") != payloads.OK)
         .select("fetch_id", "symbol", F.col("status").alias("reason"))
         .write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}"))
    finally:
        triaged.unpersist()


def run_payload_stream(spark: SparkSession, landing: str, bars_path: str, rejects_path: str,
                       checkpoint: str, files_per_batch: int = 1, available_now: bool = True):
    """Start (and with ``available_now`` run to completion) the payload stream."""
    stream = (spark.readStream.schema(schemas.DAILY_PAYLOADS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: ingest_payload_batch(df, bid, bars_path, rejects_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_bars(spark: SparkSession, bars_path: str) -> DataFrame:
    """Bars written by the payload stream."""
    return spark.read.schema(schemas.PAYLOAD_BARS + ", batch_id bigint").parquet(bars_path).drop("batch_id")


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """Payloads the stream quarantined, with the reason."""
    return (spark.read.schema("fetch_id bigint, symbol string, reason string, batch_id bigint")
            .parquet(rejects_path).drop("batch_id"))
