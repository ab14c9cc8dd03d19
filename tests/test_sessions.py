"""Trading sessions from a stream against one batch and plain loops, on bars made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from quantlake import schemas, session
from quantlake.session import new_run_dir
from quantlake.sources import intraday
from quantlake.sources.tables import read_table
from quantlake.streaming import sessions as s
from tests.helpers import assert_same_rows, spark_rows

START = dt.datetime(2024, 12, 2, 23, 0)


def snapshot(spark, minutes, fetched, symbol="A", close=1.0):
    at = START + dt.timedelta(minutes=fetched)
    rows = [(symbol, START + dt.timedelta(minutes=m), 1.0, 2.0 + m, 0.5, close, 10, 0.0, 0.0, at, "1d", "1m") for m in minutes]
    return spark.createDataFrame(rows, schemas.INTRADAY_BARS)


def bounds(spark, store):
    minute = dt.timedelta(minutes=1)
    return sorted((r.symbol, (r.session_start - START) // minute, (r.session_end - START) // minute, r.minutes)
                  for r in s.read_sessions(spark, store).collect())


def late(spark, store):
    return sorted((r.batch, (r.ts - START) // dt.timedelta(minutes=1)) for r in s.read_late_bars(spark, store).collect())


def test_sessions_are_revised_and_late_bars_reported(spark):
    store = new_run_dir(spark, "sessions-test")
    s.create_store(spark, store)
    batches = [
        snapshot(spark, [0, 30, 90, 100], 101),       # a pause of just the gap, one past midnight, a second session
        snapshot(spark, [0, 30, 90, 100, 110], 200),  # repeats nothing new but the last bar
        snapshot(spark, [50, 70], 300),               # late: joins the two sessions
        snapshot(spark, [400], 401).union(snapshot(spark, [5], 401, "B")),
        snapshot(spark, [400], 500, close=3.0),       # a forming minute is revised
    ]
    want = [
        ([("A", 0, 30, 2), ("A", 90, 100, 2)], []),
        ([("A", 0, 30, 2), ("A", 90, 110, 3)], []),
        ([("A", 0, 110, 7)], [(2, 50), (2, 70)]),
        ([("A", 0, 110, 7), ("A", 400, 400, 1), ("B", 5, 5, 1)], [(2, 50), (2, 70)]),
        ([("A", 0, 110, 7), ("A", 400, 400, 1), ("B", 5, 5, 1)], [(2, 50), (2, 70)]),
    ]
    for i, (rows, (sessions, reported)) in enumerate(zip(batches, want)):
        for _ in range(2):  # a batch repeated after a stop changes nothing
            s.merge_session_batch(rows, i, store)
            assert (bounds(spark, store), late(spark, store)) == (sessions, reported), i
    assert s.read_sessions(spark, store).where("minutes = 1 AND symbol = 'A'").first().close == 3.0


@pytest.mark.parametrize("files", [1, 3])
def test_stream_equals_one_batch(spark, sf, files):
    root, snapshots = new_run_dir(spark, "sessions-test"), read_table(spark, sf, "intraday_bars")
    snapshots.repartitionByRange(files, "fetched_at").write.parquet(f"{root}/landing")
    for _ in range(2):
        s.run_session_stream(spark, f"{root}/landing", f"{root}/store", f"{root}/checkpoint")
    assert assert_same_rows(s.read_sessions(spark, f"{root}/store"), sf, s.TRADING_SESSIONS_SQL) > 0
    whole = s.trading_sessions(intraday.ingest_intraday_history(snapshots))
    assert sorted(spark_rows(whole), key=str) == sorted(spark_rows(s.read_sessions(spark, f"{root}/store")), key=str)


def test_larger_batches_are_merged_by_more_tasks(spark, sf, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2000)
    partitions, sessions = [], s.trading_sessions
    monkeypatch.setattr(s, "trading_sessions", lambda minutes, gap: partitions.append(
        int(spark.conf.get("spark.sql.shuffle.partitions"))) or sessions(minutes, gap))
    before, store, snapshots = spark.conf.get("spark.sql.shuffle.partitions"), new_run_dir(spark, "sessions-test"), read_table(spark, sf, "intraday_bars")
    s.create_store(spark, store)
    for i, batch in enumerate([snapshots.limit(20), snapshots]):
        s.merge_session_batch(batch, i, store)
    assert partitions[0] == int(before) and partitions[1] >= snapshots.count() / 2000
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert assert_same_rows(s.read_sessions(spark, store), sf, s.TRADING_SESSIONS_SQL) > 0
