"""Daily update, streaming ingestion, views and parameterised SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quantlake import session
from quantlake.jobs import kpis as job_kpis
from quantlake.jobs import indicators as job_indicators
from quantlake.plans import views
from quantlake.session import new_run_dir
from quantlake.sources.tables import read_table
from quantlake.streaming import intraday as intraday_stream
from quantlake.sources import intraday
from tests.helpers import spark_rows

RUN_TS = dt.datetime(2025, 1, 2, 3, 4, 5)


def _sorted(df):
    return sorted(spark_rows(df), key=str)


def _land(df, order, target, files):
    df.repartitionByRange(files, order).write.mode("overwrite").parquet(target)


def test_intraday_stream_upserts_revised_bars(spark, sf):
    root = new_run_dir(spark, "stream-test")
    snaps = read_table(spark, sf, "intraday_bars")
    _land(snaps, "fetched_at", f"{root}/landing", 5)
    intraday_stream.run_intraday_stream(spark, f"{root}/landing", f"{root}/store", f"{root}/ckpt")
    want = intraday.resample_intraday_bars(intraday.ingest_intraday_history(snaps), 5)
    assert _sorted(intraday_stream.read_bars(spark, f"{root}/store")) == _sorted(want)


def test_larger_snapshot_batches_are_merged_by_more_tasks(spark, sf, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2000)
    partitions, resample = [], intraday.resample_intraday_bars
    monkeypatch.setattr(intraday, "resample_intraday_bars", lambda minutes, width: partitions.append(
        int(spark.conf.get("spark.sql.shuffle.partitions"))) or resample(minutes, width))
    before, store = spark.conf.get("spark.sql.shuffle.partitions"), new_run_dir(spark, "stream-test")
    snaps = read_table(spark, sf, "intraday_bars")
    for i, batch in enumerate([snaps.limit(20), snaps, snaps]):
        intraday_stream.merge_snapshot_batch(batch, i, store)
    rows = snaps.count()
    # The last batch also merges the minutes that the one before has stored.
    assert partitions[0] == int(before) and partitions[1] >= rows / 2000 and partitions[2] > rows / 2000 + 1
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    want = resample(intraday.ingest_intraday_history(snaps), 5)
    assert _sorted(intraday_stream.read_bars(spark, store)) == _sorted(want)


def test_registered_views_match_their_plans(spark, sf):
    prices, k = read_table(spark, sf, "stock_prices"), read_table(spark, sf, "financial_kpis")
    views.register_views(spark, prices, k)
    counts = {r.view_name: r.row_count for r in views.view_row_counts(spark).collect()}
    assert counts["price_trends"] == job_indicators.price_trends(spark, sf).count()
    assert counts["financial_dashboard"] == job_kpis.financial_dashboard(spark, sf).count()
    assert counts["sector_comparison"] == job_kpis.sector_comparison(spark, sf).count()


def test_parameterised_query_binds_values(spark, sf):
    views.register_tables({"stock_prices": read_table(spark, sf, "stock_prices"),
                           "financial_kpis": read_table(spark, sf, "financial_kpis")})
    out = views.run_query(spark, views.SYMBOL_ACTIVITY_SQL, {"start": dt.date(2024, 12, 1)})
    assert all(r.last_date >= dt.date(2024, 12, 1) for r in out.collect())
    tricky = views.run_query(spark, "SELECT :s AS s", {"s": "x' OR '1'='1"}).collect()
    assert tricky[0].s == "x' OR '1'='1"


def test_intraday_stream_restart_adds_later_snapshots(spark, sf):
    root = new_run_dir(spark, "stream-test")
    snaps = read_table(spark, sf, "intraday_bars")
    first = snaps.where(F.col("fetched_at") <= F.lit(snaps.agg(F.percentile_approx(
        F.unix_timestamp("fetched_at"), 0.5)).first()[0]).cast("timestamp"))
    rest = snaps.exceptAll(first)
    _land(first, "fetched_at", f"{root}/landing/a", 2)
    args = (f"{root}/landing/*", f"{root}/store", f"{root}/ckpt")
    intraday_stream.run_intraday_stream(spark, *args)
    _land(rest, "fetched_at", f"{root}/landing/b", 2)
    intraday_stream.run_intraday_stream(spark, *args)
    intraday_stream.run_intraday_stream(spark, *args)
    want = intraday.resample_intraday_bars(intraday.ingest_intraday_history(snaps), 5)
    assert _sorted(intraday_stream.read_bars(spark, f"{root}/store")) == _sorted(want)
