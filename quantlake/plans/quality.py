"""Data-quality plans for the raw price table: cleaning, rules, constraints, merging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlake import schemas
from quantlake.functions.text import clean_symbol
from quantlake.operators.dedup import copies_ordinal, first_per_key
from quantlake.operators.joins import small_side

PRICE_COLUMNS = ["open", "high", "low", "close"]
KEY = ["symbol", "date"]
SOURCE_PRIORITY = ("primary_feed", "secondary_feed")


def _all_prices_null():
    return F.coalesce(*[F.col(c) for c in PRICE_COLUMNS]).isNull()


def clean_prices(prices: DataFrame) -> DataFrame:
    """Trim and upper-case symbols; drop rows without a key or without any price.

    Repeated keys are kept; cleaning twice equals cleaning once.
    """
    cleaned = prices.withColumn("symbol", clean_symbol(F.col("symbol")))
    keep = (F.col("symbol").isNotNull() & (F.col("symbol") != "") & F.col("date").isNotNull()
            & ~_all_prices_null())
    return cleaned.where(keep)


# Row-level rules of the validation report, each a predicate on one row.
def _row_rules() -> dict:
    o, h, low, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    return {
        "symbol_null": F.col("symbol").isNull(),
        "date_null": F.col("date").isNull(),
        "symbol_length": F.length("symbol") > schemas.SYMBOL_MAX_LENGTH,
        "negative_value": (o < 0) | (h < 0) | (low < 0) | (c < 0) | (v < 0),
        "zero_close": c == 0,
        "missing_price": _all_prices_null(),
        "high_below_low": h < low,
        "open_outside_range": (o < low) | (o > h),
        "close_outside_range": (c < low) | (c > h),
    }


RULE_ORDER = ("symbol_null", "date_null", "symbol_length", "duplicate_key", "duplicate_id",
              "negative_value", "zero_close", "missing_price", "high_below_low",
              "open_outside_range", "close_outside_range")


def _as_rule_rows(one_row: DataFrame) -> DataFrame:
    cols = one_row.columns
    return one_row.unpivot([], cols, "rule", "violations").select(
        "rule", F.col("violations").cast("bigint").alias("violations"))


def validate_prices(prices: DataFrame) -> DataFrame:
    """One row per rule with its violation count (zero counts included).

    Row rules are counted in one scan with ``count_if``.  Repeated keys and
    ids are counted as rows minus groups, from two grouped aggregates that
    read only their key columns; no multi-distinct expansion of the table.
    """
    rules = _row_rules()
    row_counts = prices.agg(*[F.count_if(pred).alias(name) for name, pred in rules.items()])
    dup_key = (prices.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
               .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_key")))
    dup_id = (prices.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
              .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_id")))
    return (_as_rule_rows(row_counts).unionByName(_as_rule_rows(dup_key))
            .unionByName(_as_rule_rows(dup_id)))


def enforce_constraints(prices: DataFrame) -> DataFrame:
    """One row per (row, broken declared constraint) of the raw price table.

    Repeated ids are found by a grouped count (combined map-side), and only
    that set is joined back, broadcast when its estimated size allows; the
    table itself is not shuffled by id.
    """
    repeated = (prices.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("id", F.lit(2).alias("_ids")))
    checks = [
        ("symbol_null", F.col("symbol").isNull()),
        ("date_null", F.col("date").isNull()),
        ("symbol_length", F.length("symbol") > schemas.SYMBOL_MAX_LENGTH),
        ("source_length", F.length("source") > schemas.SOURCE_MAX_LENGTH),
        ("id_repeated", F.col("_ids") > 1),
    ]
    broken = F.filter(F.array(*[F.when(pred, F.lit(name)) for name, pred in checks]),
                      lambda x: x.isNotNull())
    return (prices.select("id", "symbol", "date", "source")
            .join(small_side(repeated), "id", "left")
            .select("id", F.explode(broken).alias("rule")))


def integrate_sources(prices: DataFrame, priority: Sequence[str] = SOURCE_PRIORITY) -> DataFrame:
    """One bar per exact (symbol, date): best-ranked source, then lowest id.

    Sources outside ``priority`` (NULL included) rank after all listed ones.
    """
    rank = F.array_position(F.array(*[F.lit(s) for s in priority]), F.col("source"))
    rank = F.when(F.coalesce(rank, F.lit(0)) > 0, rank).otherwise(F.lit(len(priority) + 1))
    return first_per_key(prices.withColumn("_rank", rank), KEY,
                         [F.col("_rank").asc(), F.col("id").asc()]).drop("_rank")


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Lowest id of each exact (symbol, date), whatever its source."""
    return first_per_key(prices, KEY, [F.col("id").asc()])


# A key with more copies than this is numbered in id blocks of BLOCK_IDS.
HOT_KEY_ROWS = 5_000_000
BLOCK_IDS = 1_000_000


def duplicate_rows(prices: DataFrame) -> DataFrame:
    """Rows deduplication removes, with their position among their key's copies.

    Keys with a huge number of copies are found by a grouped count and
    numbered per block of ids plus the running count of earlier blocks, so no
    task holds all copies of one key; other keys use one window per key.
    """
    from quantlake.operators import series

    rows = prices.select("id", "symbol", "date", "source", "close", "created_at")
    hot = series.hot_keys(rows, KEY, HOT_KEY_ROWS)
    if not hot:
        numbered = copies_ordinal(rows, KEY, [F.col("id").asc()])
        return numbered.where(F.col("row_num") > 1)
    hot_df = F.broadcast(rows.sparkSession.createDataFrame(hot, "symbol string, date date"))
    plain = copies_ordinal(rows.join(hot_df, KEY, "left_anti"), KEY, [F.col("id").asc()])
    split = (series.positions(rows.join(hot_df, KEY, "left_semi"), KEY, "id",
                              F.floor(F.col("id") / BLOCK_IDS))
             .withColumn("row_num", (F.col("_idx") + 1).cast("int")).drop("_idx"))
    return (plain.unionByName(split).where(F.col("row_num") > 1)
            .select("id", "symbol", "date", "source", "close", "created_at", "row_num"))


# Reference SQL (DuckDB dialect, tables as views) for the plans above.

CLEAN_PRICES_SQL = r"""
SELECT * FROM (
  SELECT id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, date, open, high, low,
         close, volume, source, created_at
  FROM stock_prices)
WHERE symbol IS NOT NULL AND symbol <> '' AND date IS NOT NULL
  AND coalesce(open, high, low, close) IS NOT NULL
"""

VALIDATE_PRICES_SQL = """
SELECT 'symbol_null' AS rule, count(*) FILTER (WHERE symbol IS NULL) AS violations FROM stock_prices
UNION ALL SELECT 'date_null', count(*) FILTER (WHERE date IS NULL) FROM stock_prices
UNION ALL SELECT 'symbol_length', count(*) FILTER (WHERE length(symbol) > 10) FROM stock_prices
UNION ALL SELECT 'duplicate_key', count(*) - (SELECT count(*) FROM (SELECT DISTINCT symbol, date FROM stock_prices)) FROM stock_prices
UNION ALL SELECT 'duplicate_id', count(*) - (SELECT count(*) FROM (SELECT DISTINCT id FROM stock_prices)) FROM stock_prices
UNION ALL SELECT 'negative_value', count(*) FILTER (WHERE open < 0 OR high < 0 OR low < 0 OR close < 0 OR volume < 0) FROM stock_prices
UNION ALL SELECT 'zero_close', count(*) FILTER (WHERE close = 0) FROM stock_prices
UNION ALL SELECT 'missing_price', count(*) FILTER (WHERE coalesce(open, high, low, close) IS NULL) FROM stock_prices
UNION ALL SELECT 'high_below_low', count(*) FILTER (WHERE high < low) FROM stock_prices
UNION ALL SELECT 'open_outside_range', count(*) FILTER (WHERE open < low OR open > high) FROM stock_prices
UNION ALL SELECT 'close_outside_range', count(*) FILTER (WHERE close < low OR close > high) FROM stock_prices
"""

ENFORCE_CONSTRAINTS_SQL = """
SELECT id, 'symbol_null' AS rule FROM stock_prices WHERE symbol IS NULL
UNION ALL SELECT id, 'date_null' FROM stock_prices WHERE date IS NULL
UNION ALL SELECT id, 'symbol_length' FROM stock_prices WHERE length(symbol) > 10
UNION ALL SELECT id, 'source_length' FROM stock_prices WHERE length(source) > 50
UNION ALL SELECT id, 'id_repeated' FROM stock_prices
  WHERE id IN (SELECT id FROM stock_prices GROUP BY id HAVING count(*) > 1)
"""

INTEGRATE_SOURCES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY
    CASE source WHEN 'primary_feed' THEN 1 WHEN 'secondary_feed' THEN 2 ELSE 3 END, id) AS rn
  FROM stock_prices) WHERE rn = 1
"""

DEDUPLICATE_PRICES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY id) AS rn FROM stock_prices)
WHERE rn = 1
"""

DUPLICATE_ROWS_SQL = """
SELECT id, symbol, date, source, close, created_at, CAST(rn AS INTEGER) AS row_num FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY id) AS rn FROM stock_prices)
WHERE rn > 1
"""
