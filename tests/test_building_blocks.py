"""Small building blocks: layers, column mapping, concatenation, intervals, dimension."""

from __future__ import annotations

import datetime as dt

import pytest

from quantlake.plans import kpis, selection
from quantlake.session import new_run_dir
from quantlake.sources import catalog, columns, intraday
from quantlake.sources.tables import read_table


def test_create_layers_is_idempotent(spark):
    root = new_run_dir(spark, "layers-test")
    first = catalog.create_layers(spark, root)
    assert first == ["raw.stock_prices", "processed.stock_metrics", "analytics.financial_kpis"]
    spark.sql("INSERT INTO raw.stock_prices SELECT 1, 'A', DATE'2024-01-02', 1, 1, 1, 1, 5, 'manual', "
              "TIMESTAMP_NTZ'2024-01-02 00:00:00'")
    catalog.create_layers(spark, root)
    assert spark.table("raw.stock_prices").count() == 1
    assert [f.dataType.simpleString() for f in spark.table("raw.stock_prices").schema][3] == "decimal(18,6)"


def test_normalize_columns_ignores_absent_names(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2), 1.0, 2.0, 0.0)],
                               ["Date", "Open", "Close", "Stock Splits"])
    out = columns.tag_symbol(columns.normalize_columns(df, columns.HISTORY_COLUMNS), "AAA")
    assert out.columns == ["date", "open", "close", "stock_splits", "symbol"]


def test_concat_keeps_duplicates_and_fills_missing(spark):
    a = spark.createDataFrame([("A", 1.0)], ["symbol", "close"])
    b = spark.createDataFrame([(2, "A")], ["volume", "symbol"])
    out = columns.concat_bars([a, a, b]).collect()
    assert len(out) == 3 and out[2].close is None and out[0].volume is None


def test_company_dimension_defaults(spark):
    rows = {r.symbol: (r.sector, r.region) for r in kpis.company_dimension(spark).collect()}
    assert rows["AMZN"] == ("Retail", "US") and rows["AAPL"] == ("Technology", "US")


@pytest.mark.parametrize("interval", ["1m", "2m", "5m", "15m", "30m", "60m", "90m", "1h", "1d",
                                      "5d", "1wk", "1mo", "3mo"])
def test_every_named_interval_resamples(spark, sf, interval):
    minutes = intraday.ingest_intraday_history(read_table(spark, sf, "intraday_bars"))
    daily = read_table(spark, sf, "stock_prices")
    out = selection.resample_bars(minutes, daily, interval)
    assert out.count() > 0


def test_hourly_equals_sixty_minutes(spark, sf):
    minutes = intraday.ingest_intraday_history(read_table(spark, sf, "intraday_bars"))
    a = selection.resample_bars(minutes, None, "1h").collect()
    b = selection.resample_bars(minutes, None, "60m").collect()
    assert sorted(map(str, a)) == sorted(map(str, b))


@pytest.mark.parametrize("period,interval", [("1mo", "1d"), ("6mo", "5d"), ("ytd", "1mo"),
                                             ("max", "3mo"), ("5d", "15m"), ("1d", "1h")])
def test_history_requests(spark, sf, period, interval):
    minutes = intraday.ingest_intraday_history(read_table(spark, sf, "intraday_bars"))
    daily = read_table(spark, sf, "stock_prices")
    out = selection.history_request(daily, period, interval, "2024-12-31", minutes)
    assert out.count() > 0
