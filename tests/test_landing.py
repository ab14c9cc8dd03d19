"""CSV snapshots, wide frames, profiles and statements."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from quantlake import schemas
from quantlake.functions.dates import ntz_literal
from quantlake.session import new_run_dir
from quantlake.sources import csv_snapshots, profiles, wide

BAR_SCHEMA = ("date date, open decimal(18,6), high decimal(18,6), low decimal(18,6), "
              "close decimal(18,6), volume bigint, symbol string")


def test_csv_snapshot_round_trip_keeps_text_and_decimals(spark):
    rows = [(dt.date(2024, 1, 2), Decimal("1.123456"), None, Decimal("1"), Decimal("2"), 5, "AB.PA"),
            (dt.date(2024, 1, 3), Decimal("3"), Decimal("4"), None, Decimal("5"), None, " ab_c "),
            (dt.date(2024, 1, 4), Decimal("6"), Decimal("7"), Decimal("8"), None, 9, "X_Y")]
    df = spark.createDataFrame(rows, BAR_SCHEMA).withColumn("source", F.lit("primary_feed"))
    at = dt.datetime(2024, 1, 5, 13, 45, 7)
    path = csv_snapshots.write_csv_snapshots(df, new_run_dir(spark, "csv-test"), "historical_max_1d",
                                             ntz_literal(at), F.col("source"),
                                             ["date", "open", "high", "low", "close", "volume", "symbol"])
    back = csv_snapshots.read_csv_snapshots(spark, path, BAR_SCHEMA)
    got = sorted((r.symbol, r.dataset, r.snapshot_at, r.date, r.open, r.high, r.low, r.close, r.volume)
                 for r in back.collect())
    want = sorted((r[6], "historical_max_1d", at, *r[:6]) for r in rows)
    assert got == want


def test_dataset_names_decide_the_split():
    import re
    pattern = re.compile(csv_snapshots.dataset_pattern())
    m = pattern.match("AAPL_MSFT_historical_multiple_20240105_134507")
    assert m.groups() == ("AAPL_MSFT", "historical_multiple", "20240105_134507")
    m = pattern.match("BRK_B_historical_1y_1wk_20240105_134507")
    assert m.groups() == ("BRK_B", "historical_1y_1wk", "20240105_134507")


def test_wide_to_long_keeps_empty_dates_and_exact_tickers(spark):
    cols = ["date"] + [f"{t}_{f}" for t in ("ABC", "abc") for f in wide.FIELDS]
    rows = [(dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 10, None, None, None, None, None),
            (dt.date(2024, 1, 3), None, None, None, None, None, 3.0, 3.0, 3.0, 3.0, 7)]
    frame = spark.createDataFrame(rows, cols)
    out = sorted(wide.wide_to_long(frame).collect(), key=lambda r: (r.date, r.symbol))
    assert len(out) == 4
    assert [(r.symbol, r.close) for r in out] == [("ABC", 1.5), ("abc", None), ("ABC", None), ("abc", 3.0)]
    single = wide.wide_to_long(frame, ["abc"]).collect()
    assert len(single) == 2


def test_profiles_are_parsed_and_checked_by_source(spark):
    # Made-up company snapshots for the test.
    rows = [("AAA", "overview", dt.datetime(2024, 1, 1), json.dumps({"Name": " Acme ", "Sector": "None"})),
            ("AAA", "profile", dt.datetime(2024, 1, 1), json.dumps({"longName": "Acme Inc", "sector": "tech",
                                                                    "marketCap": 12, "companyOfficers": [],
                                                                    "trailingPE": None})),
            ("BBB", "overview", dt.datetime(2024, 1, 2), "{}"),
            ("BBB", "profile", dt.datetime(2024, 1, 2), "{}"),
            ("CCC", "overview", dt.datetime(2024, 1, 3), json.dumps({"Error Message": "x"})),
            ("DDD", "profile", dt.datetime(2024, 1, 3), "not json")]
    df = spark.createDataFrame(rows, schemas.COMPANY_PROFILES)
    parsed = profiles.parse_company_profiles(df).collect()
    assert sorted((r.symbol, r.source) for r in parsed) == [("AAA", "overview"), ("AAA", "profile"),
                                                           ("BBB", "profile")]
    prof = [r.attributes for r in parsed if r.source == "profile" and r.symbol == "AAA"][0]
    assert prof == {"longName": "Acme Inc", "sector": "tech", "marketCap": "12",
                    "companyOfficers": "[]", "trailingPE": None}
    reasons = sorted((r.symbol, r.reason) for r in profiles.rejected_profiles(df).collect())
    assert reasons == [("BBB", "empty"), ("CCC", "error_message"), ("DDD", "invalid_json")]
    fields = {(r.symbol, r.source): (r.name, r.sector) for r in
              profiles.profile_fields(profiles.parse_company_profiles(df)).collect()}
    assert fields[("AAA", "overview")] == ("Acme", None)


def test_named_files_and_partitioned_folders_both_read(spark):
    rows = [(dt.date(2024, 1, 2), Decimal("1"), Decimal("2"), Decimal("1"), Decimal("2"), 5, "A.PA")]
    df = spark.createDataFrame(rows, BAR_SCHEMA)
    root = new_run_dir(spark, "csv-test")
    csv_snapshots.write_csv_snapshots(df, root, "daily_adjusted", ntz_literal(dt.datetime(2024, 1, 3)),
                                      F.lit("feed"))
    import os
    names = [n for n in os.listdir(f"{root}/feed/daily_adjusted") if not n.startswith(".")]
    assert names == ["A.PA_daily_adjusted_20240103_000000.csv"]
    plain = csv_snapshots.read_csv_snapshots(spark, root, BAR_SCHEMA).collect()
    assert [(r.symbol, r.dataset, r.source) for r in plain] == [("A.PA", "daily_adjusted", "feed")]
    folders = f"{new_run_dir(spark, 'csv-test')}/daily_adjusted"
    (df.withColumn("source", F.lit("feed"))
       .withColumn("snapshot", F.lit("A.PA_daily_adjusted_20240103_000000"))
       .write.partitionBy("source", "snapshot").option("header", True).csv(folders))
    parted = csv_snapshots.read_csv_snapshots(spark, folders, BAR_SCHEMA).collect()
    assert [(r.symbol, r.dataset, r.close) for r in parted] == [("A.PA", "daily_adjusted", Decimal("2.000000"))]


def test_frame_of_thousands_of_tickers_needs_few_columns(spark):
    bars = spark.range(6000).selectExpr(
        "date_add(DATE '2024-01-01', CAST(id % 2 AS int)) AS date", "concat('T', id div 2 * (1 + id % 2)) AS symbol",
        *[f"CAST(id AS double) AS {f}" for f in wide.FIELDS])
    frame = wide.long_to_packed(bars)
    assert len(frame.columns) == 2 + len(wide.FIELDS)
    tickers = {r.symbol for r in bars.collect()}
    long = wide.wide_to_long(frame)
    assert long.columns == ["date", "symbol", *wide.FIELDS]
    rows = {(r.date, r.symbol): tuple(r)[2:] for r in long.collect()}
    held = {(r.date, r.symbol): (r.open,) * 5 for r in bars.collect()}
    assert rows == {(d, t): held.get((d, t), (None,) * 5) for d in {k[0] for k in held} for t in tickers}
    assert wide.wide_to_long(frame, ["T2", "none"]).count() == 2


def test_many_snapshots_get_their_names_at_once(spark, monkeypatch):
    import threading
    together = threading.Barrier(4, timeout=60)  # breaks unless four files are named at the same time
    named = csv_snapshots._name_file
    monkeypatch.setattr(csv_snapshots, "_name_file", lambda *a: (together.wait(), named(*a)))
    symbols = ["A/B", "50%", "C_D", "é"]
    df = spark.createDataFrame([(dt.date(2024, 1, 2), *[Decimal(1)] * 4, 5, s) for s in symbols], BAR_SCHEMA)
    root = csv_snapshots.write_csv_snapshots(df, new_run_dir(spark, "csv-test"), "daily_adjusted",
                                             ntz_literal(dt.datetime(2024, 1, 3)), F.lit("feed"))
    assert sorted(r.symbol for r in csv_snapshots.read_csv_snapshots(spark, root, BAR_SCHEMA).collect()) == sorted(symbols)
