"""KPI plans: classification, refresh, dashboard, sector statistics, fundamentals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions import numbers
from quantlake.operators.joins import small_side
from quantlake.plans import indicators

UNKNOWN_SECTOR = "Unknown"
GLOBAL_REGION = "Global"

# The built-in company classification: symbol, sector, region.
DEFAULT_COMPANIES = [
    ("AAPL", "Technology", "US"),
    ("MSFT", "Technology", "US"),
    ("GOOGL", "Technology", "US"),
    ("AMZN", "Retail", "US"),
]


def company_dimension(spark, rows=None) -> DataFrame:
    """The company classification as a small DataFrame (callers may pass their own rows)."""
    return spark.createDataFrame(rows if rows is not None else DEFAULT_COMPANIES,
                                 "symbol string, sector string, region string")


def classify(rows: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Left-join the classification on exact symbol; NULL or missing -> Unknown/Global.

    The classification holds one row per company; it is broadcast when its
    estimated size allows, otherwise joined by shuffle.
    """
    dim = sector_map.select("symbol", F.col("sector").alias("_sector"),
                            F.col("region").alias("_region"))
    return (rows.join(small_side(dim), "symbol", "left")
                .withColumn("sector", F.coalesce("_sector", F.lit(UNKNOWN_SECTOR)))
                .withColumn("region", F.coalesce("_region", F.lit(GLOBAL_REGION)))
                .drop("_sector", "_region"))


def classify_companies(metrics: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Every stored metric row with its sector and region (repeats kept)."""
    return classify(metrics.select("id", "symbol", "date"), sector_map).select(
        "id", "symbol", "date", "sector", "region")


def kpi_refresh(metrics: DataFrame, kpis: DataFrame, sector_map: DataFrame) -> DataFrame:
    """KPI rows to insert: metric rows whose exact (symbol, date) has no KPI yet.

    Insert-only: existing KPI rows are never revised, and repeated metric keys
    all produce rows.  revenue and profit_margin are left NULL; risk_score is
    the stored volatility.
    """
    new_rows = metrics.join(kpis.select("symbol", "date"), ["symbol", "date"], "left_anti")
    return classify(new_rows, sector_map).select(
        "symbol", "sector", "region", "date",
        F.lit(None).cast("decimal(28,6)").alias("revenue"),
        F.lit(None).cast("decimal(18,6)").alias("profit_margin"),
        F.col("volatility").alias("risk_score"))


def latest_date(df: DataFrame, col: str = "date") -> Column:
    """Scalar subquery: the table-wide latest ``col``."""
    return df.select(F.max(col)).scalar()


def financial_dashboard(kpis: DataFrame, prices: DataFrame) -> DataFrame:
    """Latest-date KPIs joined to that day's signals and risk, with ranks.

    The price history is cut at the KPI table's latest date and to the last
    200 dates of each symbol before the windows: frames are trailing and at
    most 200 rows long, so nothing older or later can change that day's
    values.  The cut is a top-k per symbol that Spark applies map-side, so
    only about 200 rows per symbol reach the shuffle however long the
    history.  Ranks are taken after the joins and the date filter: NULL
    margins rank first within a sector and NULL volatility sorts last in the
    percentile, which runs over one row per company of that day.
    """
    d = latest_date(kpis)
    today = kpis.where(F.col("date") == d)
    history = indicators.latest_dates(prices.where(F.col("date") <= d), indicators.LOOKBACK_ROWS)
    series = indicators.signal_and_risk(history)
    day = series.where(F.col("date") == d).select(
        "symbol", "date", "trend_signal", "long_term_trend", "volatility_20d", "avg_daily_movement")
    joined = today.join(day, ["symbol", "date"], "inner")
    by_sector = Window.partitionBy("sector").orderBy(F.col("profit_margin").desc_nulls_first())
    overall = Window.orderBy(F.col("volatility_20d").asc_nulls_last())
    return joined.select(
        "symbol", "sector", "region", "date", "revenue", "profit_margin", "risk_score",
        "trend_signal", "long_term_trend", "volatility_20d", "avg_daily_movement",
        F.rank().over(by_sector).cast("bigint").alias("sector_rank"),
        F.percent_rank().over(overall).alias("volatility_percentile"))


def sector_comparison(kpis: DataFrame) -> DataFrame:
    """Per (sector, date): distinct companies, means, and margin dispersion.

    Means of decimal columns are exact sums over counts; NULL sector is its
    own group.  Ordered by date descending, then mean margin descending with
    NULL first.
    """
    out = kpis.groupBy("sector", "date").agg(
        F.count_distinct("symbol").alias("num_companies"),
        F.sum("revenue").alias("_rev_sum"), F.count("revenue").alias("_rev_n"),
        F.sum("profit_margin").alias("_pm_sum"), F.count("profit_margin").alias("_pm_n"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.stddev_samp(F.col("profit_margin").cast("double")).alias("profit_margin_dispersion"),
    )
    return out.select(
        "sector", "date", "num_companies",
        numbers.exact_mean(F.col("_rev_sum"), F.col("_rev_n")).alias("avg_revenue"),
        numbers.exact_mean(F.col("_pm_sum"), F.col("_pm_n")).alias("avg_profit_margin"),
        "avg_risk_score", "profit_margin_dispersion",
    ).orderBy(F.col("date").desc(), F.col("avg_profit_margin").desc_nulls_first())


def approx_sector_symbol_count(kpis: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct companies per (sector, date) with mergeable HLL sketches.

    Each group keeps a fixed-size sketch, combined map-side before the
    shuffle, so the state does not grow with the history; small groups are
    held as exact coupon lists and come out exact.
    """
    return kpis.groupBy("sector", "date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("symbol", lg_config_k)).alias("approx_companies"))


def fundamental_kpis(kpis: DataFrame, statements: DataFrame, lag_days: int = 60) -> DataFrame:
    """Fill revenue and profit margin from the latest income statement in force.

    A statement period is in force for a KPI date from ``period_end +
    lag_days`` until the next period of the same symbol comes into force.
    Those validity intervals (a few per company) are listed once per calendar
    year they touch, and each KPI row is matched on (symbol, year) plus the
    interval bounds: an equi-join against a small, size-checked broadcast
    side, so the KPI table is streamed without a shuffle and each row meets at
    most a handful of candidate intervals, of which exactly one can match.
    """
    from quantlake.sources.statements import normalize_statements

    lines = normalize_statements(statements).where(
        (F.col("statement") == "income_statement")
        & F.col("line_item").isin("Total Revenue", "Net Income"))
    periods = (lines.groupBy("symbol", "period_end").agg(
        F.max(F.when(F.col("line_item") == "Total Revenue", F.col("value"))).alias("_rev"),
        F.max(F.when(F.col("line_item") == "Net Income", F.col("value"))).alias("_ni"))
        .where(F.col("_rev").isNotNull()))
    by_period = Window.partitionBy("symbol").orderBy("period_end")
    start = F.date_add("period_end", lag_days)
    intervals = periods.select(
        "symbol", start.alias("_from"), F.lead(start).over(by_period).alias("_until"), "_rev", "_ni")
    last_day = F.coalesce(F.date_sub("_until", 1), latest_date(kpis))
    years = F.when(F.year(last_day) >= F.year("_from"),
                   F.sequence(F.year("_from"), F.year(last_day)))
    yearly = intervals.select("*", F.explode(years).alias("_year"))
    k = kpis.withColumn("_year", F.year("date"))
    cond = ((k["symbol"] == yearly["symbol"]) & (k["_year"] == yearly["_year"])
            & (k["date"] >= yearly["_from"])
            & (yearly["_until"].isNull() | (k["date"] < yearly["_until"])))
    joined = k.join(small_side(yearly), cond, "left")
    rev = F.col("_rev")
    margin = F.when(F.col("_ni").isNotNull() & (rev != 0), F.col("_ni") / rev)
    return joined.select(
        k["id"], k["symbol"], "sector", "region", "date",
        F.round(rev, 6).cast("decimal(28,6)").alias("revenue"),
        F.round(margin, 6).cast("decimal(18,6)").alias("profit_margin"),
        "risk_score", "updated_at")


def enrich_metadata(prices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Name, sector and country of each price-table symbol from its newest usable profile."""
    from quantlake.sources.profiles import parse_company_profiles, profile_fields

    parsed = parse_company_profiles(profiles).where(F.size("attributes") > 0)
    fields = profile_fields(parsed)
    newest = fields.groupBy("symbol").agg(F.max_by(
        F.struct("name", "sector", "country"),
        F.struct("fetched_at", (F.col("source") == "overview").alias("_overview"))).alias("_p"))
    symbols = prices.select("symbol").distinct()
    return symbols.join(small_side(newest), "symbol", "left").select(
        "symbol", F.col("_p.name").alias("name"),
        F.coalesce(F.col("_p.sector"), F.lit(UNKNOWN_SECTOR)).alias("sector"),
        F.col("_p.country").alias("country"))


# Reference SQL (DuckDB dialect, tables as views) for the plans above.

CLASSIFY_COMPANIES_SQL = """
SELECT m.id, m.symbol, m.date, coalesce(s.sector, 'Unknown') AS sector,
       coalesce(s.region, 'Global') AS region
FROM stock_metrics m LEFT JOIN sector_map s ON m.symbol = s.symbol
"""

KPI_REFRESH_SQL = """
SELECT m.symbol, coalesce(s.sector, 'Unknown') AS sector, coalesce(s.region, 'Global') AS region,
       m.date, CAST(NULL AS DECIMAL(28,6)) AS revenue, CAST(NULL AS DECIMAL(18,6)) AS profit_margin,
       m.volatility AS risk_score
FROM stock_metrics m LEFT JOIN sector_map s ON m.symbol = s.symbol
WHERE NOT EXISTS (SELECT 1 FROM financial_kpis k WHERE k.symbol = m.symbol AND k.date = m.date)
"""


def _dashboard_sql() -> str:
    from quantlake.plans.indicators import TRADING_SIGNALS_SQL, VOLATILITY_ANALYSIS_SQL
    return f"""
WITH t AS ({TRADING_SIGNALS_SQL}),
v AS ({VOLATILITY_ANALYSIS_SQL}),
k AS (SELECT * FROM financial_kpis WHERE date = (SELECT max(date) FROM financial_kpis)),
j AS (
  SELECT k.symbol, k.sector, k.region, k.date, k.revenue, k.profit_margin, k.risk_score,
         t.trend_signal, t.long_term_trend, v.volatility_20d, v.avg_daily_movement
  FROM k JOIN t ON k.symbol = t.symbol AND k.date = t.date
         JOIN v ON k.symbol = v.symbol AND k.date = v.date)
SELECT *,
  CAST(rank() OVER (PARTITION BY sector ORDER BY profit_margin DESC NULLS FIRST) AS BIGINT) AS sector_rank,
  percent_rank() OVER (ORDER BY volatility_20d ASC NULLS LAST) AS volatility_percentile
FROM j
"""


FINANCIAL_DASHBOARD_SQL = _dashboard_sql()

SECTOR_COMPARISON_SQL = """
SELECT sector, date, count(DISTINCT symbol) AS num_companies,
  CASE WHEN count(revenue) > 0 THEN CAST(sum(revenue) AS DOUBLE) / count(revenue) END AS avg_revenue,
  CASE WHEN count(profit_margin) > 0
       THEN CAST(sum(profit_margin) AS DOUBLE) / count(profit_margin) END AS avg_profit_margin,
  avg(risk_score) AS avg_risk_score,
  stddev_samp(CAST(profit_margin AS DOUBLE)) AS profit_margin_dispersion
FROM financial_kpis GROUP BY sector, date
ORDER BY date DESC, avg_profit_margin DESC NULLS FIRST
"""

NORMALIZED_STATEMENTS_SQL = """
SELECT symbol, statement, line_item, period_end, value, fetched_at FROM (
  SELECT symbol, statement, line_item, period_end, v AS value, fetched_at,
         row_number() OVER (PARTITION BY symbol, statement, line_item, period_end
                            ORDER BY fetched_at DESC, v DESC NULLS LAST) AS rn
  FROM (SELECT *, CASE WHEN lower(CAST(value AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE value END AS v
        FROM statement_lines))
WHERE rn = 1
"""

FUNDAMENTAL_KPIS_SQL = f"""
WITH norm AS ({NORMALIZED_STATEMENTS_SQL}),
p AS (
  SELECT symbol, period_end,
         max(CASE WHEN line_item = 'Total Revenue' THEN value END) AS rev,
         max(CASE WHEN line_item = 'Net Income' THEN value END) AS ni
  FROM norm WHERE statement = 'income_statement' GROUP BY symbol, period_end),
p2 AS (SELECT * FROM p WHERE rev IS NOT NULL),
best AS (
  SELECT k.id, max(p2.period_end) AS pe
  FROM financial_kpis k JOIN p2 ON p2.symbol = k.symbol AND p2.period_end + 60 <= k.date
  GROUP BY k.id)
SELECT k.id, k.symbol, k.sector, k.region, k.date,
  CAST(round(p2.rev, 6) AS DECIMAL(28,6)) AS revenue,
  CAST(round(CASE WHEN p2.ni IS NOT NULL AND p2.rev <> 0 THEN p2.ni / p2.rev END, 6) AS DECIMAL(18,6))
    AS profit_margin,
  k.risk_score, k.updated_at
FROM financial_kpis k LEFT JOIN best b ON b.id = k.id
LEFT JOIN p2 ON p2.symbol = k.symbol AND p2.period_end = b.pe
"""

ENRICH_METADATA_SQL = r"""
WITH ok AS (
  SELECT symbol, source, fetched_at, profile, json_keys(profile) AS ks FROM company_profiles
  WHERE json_valid(profile) AND json_type(profile) = 'OBJECT'),
parsed AS (
  SELECT * FROM ok
  WHERE len(ks) > 0 AND NOT (source = 'overview' AND list_contains(ks, 'Error Message'))),
f AS (
  SELECT symbol, source, fetched_at,
    CASE WHEN list_contains(ks, 'Name') THEN json_extract_string(profile, '$."Name"')
         ELSE json_extract_string(profile, '$."longName"') END AS name,
    CASE WHEN list_contains(ks, 'Sector') THEN json_extract_string(profile, '$."Sector"')
         ELSE json_extract_string(profile, '$."sector"') END AS sector,
    CASE WHEN list_contains(ks, 'Country') THEN json_extract_string(profile, '$."Country"')
         ELSE json_extract_string(profile, '$."country"') END AS country
  FROM parsed),
c AS (
  SELECT symbol, source, fetched_at,
    nullif(nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), ''), 'None') AS name,
    nullif(nullif(regexp_replace(sector, '^\s+|\s+$', '', 'g'), ''), 'None') AS sector,
    nullif(nullif(regexp_replace(country, '^\s+|\s+$', '', 'g'), ''), 'None') AS country
  FROM f),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol
                                 ORDER BY fetched_at DESC, (source = 'overview') DESC) AS rn
    FROM c) WHERE rn = 1)
SELECT s.symbol, n.name, coalesce(n.sector, 'Unknown') AS sector, n.country
FROM (SELECT DISTINCT symbol FROM stock_prices) s LEFT JOIN newest n ON n.symbol = s.symbol
"""
