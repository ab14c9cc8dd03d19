"""Declared schemas of the stored and landed tables.

Tables are always read with these schemas, never inferred, so a file written
by another tool with a drifted type fails loudly instead of changing answers.
Prices and margins are ``decimal(18,6)`` and revenue ``decimal(28,6)``: exact
decimal arithmetic keeps moving-average comparisons free of rounding noise.
"""

from __future__ import annotations

# Raw daily bars, the raw price table.
STOCK_PRICES = (
    "id bigint, symbol string, date date, open decimal(18,6), high decimal(18,6), "
    "low decimal(18,6), close decimal(18,6), volume bigint, source string, "
    "created_at timestamp_ntz"
)

# Stored processed metrics.
STOCK_METRICS = (
    "id bigint, symbol string, date date, close decimal(18,6), ma_20 double, "
    "ma_50 double, ma_200 double, rsi double, volatility double, processed_at timestamp_ntz"
)

# Stored KPI table.
FINANCIAL_KPIS = (
    "id bigint, symbol string, sector string, region string, date date, "
    "revenue decimal(28,6), profit_margin decimal(18,6), risk_score double, "
    "updated_at timestamp_ntz"
)

# Company classification.
SECTOR_MAP = "symbol string, sector string, region string"

# Landed one-minute history snapshots.
INTRADAY_BARS = (
    "symbol string, ts timestamp, open double, high double, low double, close double, "
    "volume bigint, dividends double, stock_splits double, fetched_at timestamp, "
    "lookback string, bar_interval string"
)

# Landed daily-series responses, one per request.
DAILY_PAYLOADS = (
    "fetch_id bigint, symbol string, requested_at timestamp, outputsize string, payload string"
)

# Landed company overview / profile snapshots.
COMPANY_PROFILES = "symbol string, source string, fetched_at timestamp, profile string"

# Annual statements in long form.
STATEMENT_LINES = (
    "symbol string, statement string, line_item string, period_end date, value double, "
    "fetched_at timestamp"
)

# Unadjusted daily bars with each day's dividend and split.
SERIES_BARS = (
    "bar_id bigint, symbol string, date date, open decimal(18,6), high decimal(18,6), "
    "low decimal(18,6), close decimal(18,6), volume bigint, dividend decimal(18,6), "
    "split_coefficient decimal(18,6)"
)

# Typed bars decoded from daily-series payloads.
PAYLOAD_BARS = (
    "fetch_id bigint, symbol string, date date, open decimal(18,6), high decimal(18,6), "
    "low decimal(18,6), close decimal(18,6), adjusted_close decimal(18,6), volume bigint, "
    "dividend decimal(18,6), split_coefficient decimal(18,6)"
)

# Normalised one-minute bars.
MINUTE_BARS = (
    "symbol string, ts timestamp, open double, high double, low double, close double, "
    "volume bigint, dividends double, stock_splits double, fetched_at timestamp"
)

TABLES = {
    "stock_prices": STOCK_PRICES,
    "stock_metrics": STOCK_METRICS,
    "financial_kpis": FINANCIAL_KPIS,
    "sector_map": SECTOR_MAP,
    "intraday_bars": INTRADAY_BARS,
    "daily_payloads": DAILY_PAYLOADS,
    "company_profiles": COMPANY_PROFILES,
    "statement_lines": STATEMENT_LINES,
    "series_bars": SERIES_BARS,
}

# Column length limits of the raw price table.
SYMBOL_MAX_LENGTH = 10
SOURCE_MAX_LENGTH = 50
SECTOR_MAX_LENGTH = 100
REGION_MAX_LENGTH = 50
