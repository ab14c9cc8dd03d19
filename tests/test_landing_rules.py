"""Rules for landed text and written files. All payloads and symbols are made up for the tests."""

import glob

import pytest
from pyspark.sql import functions as F

from quantlake import schemas
from quantlake.sources.profiles import parse_company_profiles
from quantlake.functions.numbers import PLAIN_DECIMAL_PATTERN
from quantlake.functions.text import json_object
from quantlake.plans import maintenance
from quantlake.session import new_run_dir
from quantlake.sources import csv_snapshots, profiles
from quantlake.sources.tables import read_table


def test_only_whole_json_objects_count(spark):
    texts = {'{"a": 1}': {"a": "1"}, "{}": {}, ' {"a": null} ': {"a": None}, '{"a": 1} trailing': None, "{'a': 1}": None,
             '{"a": 1}, {"b": 2}': None, '{"a": 1': None, "[1]": None, "1": None, "": None, "null": None}
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(json_object(F.col("t"))).collect()] == list(texts.values())
    snapshots = df.select(F.lit("A").alias("symbol"), F.lit("profile").alias("source"), F.lit(1).alias("fetched_at"),
                          F.col("t").alias("profile"))
    assert profiles.parse_company_profiles(snapshots).count() == 3


def test_a_number_ends_with_its_text(spark):
    df = spark.createDataFrame([("10.5",), ("10\n",), ("1,0",)], "t string")
    assert [r[0] for r in df.select(F.col("t").rlike(PLAIN_DECIMAL_PATTERN)).collect()] == [True, False, False]


def test_snapshots_are_never_replaced_and_keep_slashes(spark):
    df = spark.sql("select 'BRK/B' symbol, date'2024-01-02' date, 1.5D close union all select '5%25', date'2024-01-02', 2D")
    root, at = new_run_dir(spark, "snapshots"), F.lit("2024-01-03 10:00:00").cast("timestamp_ntz")
    csv_snapshots.write_csv_snapshots(df, root, "historical_max_1d", at)
    back = csv_snapshots.read_csv_snapshots(spark, root, "symbol string, date date, close double")
    assert {(r.symbol, r.close) for r in back.collect()} == {("BRK/B", 1.5), ("5%25", 2.0)}
    with pytest.raises(FileExistsError):
        csv_snapshots.write_csv_snapshots(df, root, "historical_max_1d", at)


def test_files_are_in_lookup_order(spark, sf):
    path = maintenance.run_cluster_table(spark, read_table(spark, sf, "stock_prices"), new_run_dir(spark, "clustered"))
    files = glob.glob(f"{path}/year=*/*.parquet")
    assert files
    for file in files:
        rows = [(r.symbol, r.date) for r in spark.read.parquet(file).select("symbol", "date").toLocalIterator()]
        assert rows == sorted(rows)


def test_profile_numbers_keep_their_text(spark):
    # Made up for the test.
    text = '{"a": 12345678901.50, "b": 1.0, "c": "1.0", "d": [1, {"e": 2}], "f": -3e5, "g": "say \\"h\\": 5", "i": null, "j": 7}'
    row = spark.createDataFrame([("X", "profile", None, text)], schemas.COMPANY_PROFILES)
    assert parse_company_profiles(row).first().attributes == {
        "a": "12345678901.50", "b": "1.0", "c": "1.0", "d": '[1,{"e":2}]', "f": "-3e5", "g": 'say "h": 5',
        "i": None, "j": "7"}


def test_nested_profile_numbers_keep_their_text(spark):
    # Made up for the test.
    text = '{"a\\u0062": {"x": 1.50, "y": [1e3, -0.10, "2.0"], "z": "say \\"5.0\\", 6"}, "n": 1.50, "t": [true, null, 100000000000000000000.0]}'
    rows = [("X", "profile", None, t) for t in (text, '{"a": 01}', '{"a": 1.2.3}', '{"a": "' + "long \\u00e9 5 " * 5000 + '"}')]
    got = [r.attributes for r in parse_company_profiles(spark.createDataFrame(rows, schemas.COMPANY_PROFILES)).collect()]
    assert got[0] == {"ab": '{"x":1.50,"y":[1e3,-0.10,"2.0"],"z":"say \\"5.0\\", 6"}', "n": "1.50", "t": "[true,null,100000000000000000000.0]"}
    assert len(got) == 2 and got[1]["a"] == "long é 5 " * 5000
