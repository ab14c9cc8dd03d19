"""Trading sessions kept up to date while minute bars land.

A session is a run of bars of one symbol without a pause longer than a gap, whatever the date, so it
fits exchanges that trade past midnight.  Each micro-batch of snapshots

1. finds the minutes that are new or have changed,
2. reports those that land in or next to a session published by an earlier batch,
3. merges them into the minute store, and
4. computes anew the sessions that they touch or join.

A session is published once a snapshot of its symbol shows that nothing followed within the gap.  Every
row remembers the batch that brought it, and a batch leaves its own earlier rows out of account.  So a
batch that is repeated after a stop gives the same minutes, sessions and report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake import schemas
from quantlake.functions.dates import utc_date
from quantlake.operators.joins import small_side
from quantlake.session import shuffles_for
from quantlake.sources import intraday
from quantlake.sources.store import stored

GAP_MINUTES = 30
SYMBOL_BUCKETS = 64

_SESSION = ("symbol string, session_start timestamp, session_end timestamp, open double, high double, low double, "
            "close double, volume bigint, minutes bigint")
_SCHEMAS = {"minutes": schemas.MINUTE_BARS + ", batch bigint, date date, bucket int",
            "sessions": _SESSION + ", published_by bigint, bucket int",
            "late_bars": schemas.MINUTE_BARS + ", session_start timestamp, batch bigint"}
_PARTITIONS = {"minutes": ["date", "bucket"], "sessions": ["bucket"], "late_bars": ["batch"]}


def trading_sessions(minutes: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per session of normalised minute bars: its bounds, prices, volume and number of bars."""
    return (minutes.groupBy("symbol", F.session_window("ts", f"{gap_minutes} minutes").alias("_window")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.max_by("close", "ts").alias("close"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("minutes")).drop("_window"))


def _read(spark: SparkSession, store: str, name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{store}/{name}")


def _replace(rows: DataFrame, store: str, name: str) -> None:
    """Replace the partitions that occur in ``rows``, which must be stored elsewhere."""
    (rows.hint("rebalance", *_PARTITIONS[name]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*_PARTITIONS[name]).parquet(f"{store}/{name}"))


def create_store(spark: SparkSession, store: str) -> None:
    """Create the three tables where they don't exist."""
    for name, schema in _SCHEMAS.items():
        columns = [f"CAST(NULL AS {kind}) AS {column}" for column, kind in (c.split(" ", 1) for c in schema.split(", "))]
        spark.range(0).selectExpr(*columns).write.mode("ignore").partitionBy(*_PARTITIONS[name]).parquet(f"{store}/{name}")


def merge_session_batch(snapshots: DataFrame, batch: int, store: str, gap_minutes: int = GAP_MINUTES) -> None:
    """Merge one micro-batch of snapshots into minutes, sessions and the report of late bars; a larger one by more tasks."""
    spark, gap = snapshots.sparkSession, F.expr(f"INTERVAL {gap_minutes} MINUTES")
    rows = snapshots.count()
    with shuffles_for(spark, rows):
        fresh = stored(intraday.ingest_intraday_history(snapshots).withColumns({
            "date": utc_date(F.col("ts")), "bucket": F.pmod(F.xxhash64("symbol"), F.lit(SYMBOL_BUCKETS)).cast("int")}), "fresh-minutes")
    touched = fresh.select("date", "bucket").distinct().collect()  # at most SYMBOL_BUCKETS for each day
    if not touched:
        return
    minute, values = ["symbol", "ts", "date", "bucket"], [*intraday.PRICES, "volume", "dividends", "stock_splits"]
    days = F.broadcast(spark.createDataFrame(touched, "date date, bucket int"))
    held = _read(spark, store, "minutes").where(F.col("date").isin([*{r.date for r in touched}])).join(days, ["date", "bucket"], "left_semi")
    newest = intraday.ingest_intraday_history(held.select(fresh.drop("date", "bucket").columns).unionByName(fresh.drop("date", "bucket")))
    before = held.where(F.col("batch") < batch).select("symbol", "ts", F.struct(*values).alias("_old"), F.col("batch").alias("_batch"))
    with shuffles_for(spark, rows + held.count()):
        merged = stored(
            newest.join(before, ["symbol", "ts"], "left")
            .withColumn("batch", F.when(F.struct(*values).eqNullSafe(F.col("_old")), F.col("_batch")).otherwise(F.lit(batch)).cast("bigint"))
            .withColumns({"date": utc_date(F.col("ts")), "bucket": F.pmod(F.xxhash64("symbol"), F.lit(SYMBOL_BUCKETS)).cast("int")})
            .drop("_old", "_batch"), "merged-minutes")

        sessions = _read(spark, store, "sessions").join(F.broadcast(days.select("bucket").distinct()), "bucket", "left_semi")
        changes = merged.where(F.col("batch") == batch)
        published = sessions.where(F.col("published_by") < batch).select("symbol", "session_start", "session_end")
        near = (F.col("ts") >= F.col("session_start") - gap) & (F.col("ts") <= F.col("session_end") + gap)
        late = changes.join(published, "symbol").where(near).groupBy(*minute, *values, "fetched_at", "batch").agg(F.min("session_start").alias("session_start"))
        _replace(stored(late.select(*_columns("late_bars")), "late-bars"), store, "late_bars")
        _replace(merged.select(*_columns("minutes")), store, "minutes")
        _replace(_revised_sessions(spark, store, sessions, fresh, changes, batch, gap_minutes), store, "sessions")


def _columns(name: str) -> list[str]:
    return [c.split(" ", 1)[0] for c in _SCHEMAS[name].split(", ")]


def _revised_sessions(spark: SparkSession, store: str, sessions: DataFrame, fresh: DataFrame, changes: DataFrame,
                      batch: int, gap_minutes: int) -> DataFrame:
    """All sessions of the touched buckets, those next to changed minutes computed anew."""
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    spans = changes.groupBy("symbol", "bucket").agg(F.min("ts").alias("_from"), F.max("ts").alias("_to"))
    marked = sessions.join(small_side(spans.drop("bucket")), "symbol", "left").withColumn("touched", F.coalesce(
        (F.col("session_end") >= F.col("_from") - gap) & (F.col("session_start") <= F.col("_to") + gap), F.lit(False)))
    # From the first touched session to the last; other sessions are further away than the gap.
    old = marked.where("touched").groupBy("symbol").agg(F.min("session_start").alias("first"), F.max("session_end").alias("last"))
    reach = stored(spans.join(old, "symbol", "left").select(
        "symbol", "bucket", F.least("_from", "first").alias("_from"), F.greatest("_to", "last").alias("_to")), "session-reach")
    first, last = reach.agg(F.min("_from"), F.max("_to")).first()
    minutes = _read(spark, store, "minutes")
    if first:
        minutes = minutes.where(F.col("date").between(utc_date(F.lit(first)), utc_date(F.lit(last))))
    within = minutes.join(small_side(reach), ["symbol", "bucket"]).where(F.col("ts").between(F.col("_from"), F.col("_to")))
    new = trading_sessions(within, gap_minutes)
    earlier = marked.where("touched").select("symbol", F.col("session_start").alias("_start"), F.col("session_end").alias("_end"), "published_by")
    overlap = (new["symbol"] == earlier["symbol"]) & (earlier["_start"] <= new["session_end"]) & (earlier["_end"] >= new["session_start"])
    revised = (new.join(earlier, overlap, "left").groupBy(*[new[c.split(" ", 1)[0]] for c in _SESSION.split(", ")])
               .agg(F.min("published_by").alias("published_by")).join(reach.select("symbol", "bucket"), "symbol"))
    seen = fresh.groupBy("symbol").agg(F.max("fetched_at").alias("seen"))
    done = F.when(F.col("seen") > F.col("session_end") + gap, F.lit(batch).cast("bigint"))
    rows = marked.where("NOT touched").select(revised.columns).unionByName(revised)
    return stored(rows.join(small_side(seen), "symbol", "left").withColumn("published_by", F.coalesce("published_by", done))
                  .select(*_columns("sessions")), "revised-sessions")


def run_session_stream(spark: SparkSession, landing: str, store: str, checkpoint: str, gap_minutes: int = GAP_MINUTES,
                       files_per_batch: int = 1, available_now: bool = True):
    """Start (and with ``available_now`` run to completion) the stream of snapshots into ``store``."""
    create_store(spark, store)
    stream = spark.readStream.schema(schemas.INTRADAY_BARS).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    writer = (stream.writeStream.foreachBatch(lambda rows, batch: merge_session_batch(rows, batch, store, gap_minutes))
              .option("checkpointLocation", checkpoint))
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()
    return query


def read_sessions(spark: SparkSession, store: str) -> DataFrame:
    """The sessions so far."""
    return _read(spark, store, "sessions").drop("published_by", "bucket")


def read_late_bars(spark: SparkSession, store: str) -> DataFrame:
    """Minutes that landed or changed after their session was published, with the batch that brought them."""
    return _read(spark, store, "late_bars")


# Reference SQL (DuckDB dialect, tables as views).
TRADING_SESSIONS_SQL = f"""
WITH m AS ({intraday.INGEST_INTRADAY_HISTORY_SQL}),
b AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true)::INT AS begins FROM m WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
s AS (SELECT *, sum(begins) OVER (PARTITION BY symbol ORDER BY ts) AS session FROM b)
SELECT symbol, min(ts) AS session_start, max(ts) AS session_end, arg_min_null(open, ts) AS open, max(high) AS high,
  min(low) AS low, arg_max_null(close, ts) AS close, sum(volume)::BIGINT AS volume, count(*) AS minutes
FROM s GROUP BY symbol, session
"""
