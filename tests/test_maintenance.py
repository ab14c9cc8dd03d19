"""Table-changing jobs: retention, cleanup, backfill, layout, compaction, publishing."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from quantlake import schemas
from quantlake.plans import maintenance, reports
from quantlake.session import new_run_dir
from quantlake.sources.tables import read_table

TS = dt.datetime(2024, 1, 1)


def _prices(spark, rows):
    return spark.createDataFrame(
        [(i, s, d, None, None, None, Decimal(str(c)), 1, src, TS) for i, s, d, c, src in rows],
        schemas.STOCK_PRICES)


def test_retention_keeps_the_clamped_cutoff_day(spark):
    p = _prices(spark, [(1, "A", dt.date(2022, 2, 27), 1, "manual"), (2, "A", dt.date(2022, 2, 28), 1, "manual")])
    assert [r.date for r in maintenance.apply_retention(p, "2024-02-29").collect()] == [dt.date(2022, 2, 28)]


def test_cleanup_keeps_lowest_id_and_is_idempotent(spark):
    p = _prices(spark, [(7, "A", dt.date(2024, 1, 2), 2, "secondary_feed"),
                        (3, "A", dt.date(2024, 1, 2), 1, "primary_feed"),
                        (4, "A", dt.date(2020, 1, 2), 1, "primary_feed")])
    first = maintenance.run_cleanup(spark, p, new_run_dir(spark, "cleanup-test"), "2024-12-31")
    assert first.details["removed_by_retention"] == 1 and first.details["removed_as_duplicates"] == 1
    kept = spark.read.parquet(first.path)
    assert [r.id for r in kept.collect()] == [3]
    second = maintenance.run_cleanup(spark, kept, new_run_dir(spark, "cleanup-test"), "2024-12-31")
    assert second.removed == 0


def test_backfill_overwrites_all_three_averages_only_when_incomplete(spark):
    metrics = spark.createDataFrame([
        (1, "A", dt.date(2024, 1, 2), Decimal("9"), 1.0, None, 3.0, 50.0, 1.0, TS),
        (2, "B", dt.date(2024, 1, 2), Decimal("9"), 1.0, 2.0, 3.0, 50.0, 1.0, TS),
        (3, "C", dt.date(2024, 1, 2), Decimal("9"), None, None, None, 50.0, 1.0, TS)],
        schemas.STOCK_METRICS)
    prices = _prices(spark, [(1, "A", dt.date(2024, 1, 2), 10, "manual"),
                             (2, "B", dt.date(2024, 1, 2), 10, "manual")])
    out = {r.id: (r.ma_20, r.ma_50, r.ma_200, r.close, r.rsi)
           for r in maintenance.backfill_moving_averages(metrics, prices).collect()}
    assert out == {1: (10.0, 10.0, 10.0, Decimal("9.000000"), 50.0),
                   2: (1.0, 2.0, 3.0, Decimal("9.000000"), 50.0),
                   3: (None, None, None, Decimal("9.000000"), 50.0)}


def test_cluster_table_partitions_by_year(spark, sf):
    prices = read_table(spark, sf, "stock_prices")
    path = maintenance.run_cluster_table(spark, prices, new_run_dir(spark, "cluster-test"))
    years = sorted(d for d in os.listdir(path) if d.startswith("year="))
    assert years and years[0] == "year=2019"
    back = spark.read.parquet(path).drop("year")
    assert back.exceptAll(prices).count() == 0 and prices.exceptAll(back).count() == 0
    plan = spark.read.parquet(path).where("year = 2024")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_compaction_keeps_every_row(spark, sf):
    tables = {n: read_table(spark, sf, n) for n in ("stock_prices", "stock_metrics", "financial_kpis")}
    root = new_run_dir(spark, "compact-test")
    report = {r.table_name: (r.rows_before, r.rows_after)
              for r in maintenance.run_compact_and_analyze(spark, tables, root).collect()}
    for name, df in tables.items():
        assert report[name][0] == report[name][1] == df.count()
        back = spark.read.parquet(f"{root}/{name}")
        assert back.exceptAll(df).count() == 0


def test_publish_weekly_report_replaces_only_present_weeks(spark, sf):
    metrics = read_table(spark, sf, "stock_metrics")
    target = f"{new_run_dir(spark, 'weekly-test')}/weekly"
    maintenance.run_publish_weekly_report(spark, metrics, target)
    first = sorted(map(str, spark.read.parquet(target).collect()))
    assert len(first) == reports.weekly_bars(metrics).count()
    recent = metrics.where(F.col("date") >= "2024-06-01")
    maintenance.run_publish_weekly_report(spark, recent, target)
    assert sorted(map(str, spark.read.parquet(target).collect())) == first


def test_bucketed_tables_join_without_a_shuffle(spark, sf):
    from quantlake.plans import kpis
    from quantlake.sources.store import unique_name
    root = new_run_dir(spark, "bucket-test")
    m = maintenance.run_bucketed_layout(spark, read_table(spark, sf, "stock_metrics"),
                                        unique_name("metrics"), f"{root}/m", 4)
    k = maintenance.run_bucketed_layout(spark, read_table(spark, sf, "financial_kpis"),
                                        unique_name("kpis"), f"{root}/k", 4)
    joined = spark.table(m).join(spark.table(k).select("symbol", "date"), ["symbol", "date"], "left_anti")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
    assert joined.count() == kpis.kpi_refresh(read_table(spark, sf, "stock_metrics"),
                                              read_table(spark, sf, "financial_kpis"),
                                              read_table(spark, sf, "sector_map")).count()
