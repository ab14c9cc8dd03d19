"""Provider column names to the library's canonical names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of a landed price history (the index column is the date).
HISTORY_COLUMNS = {
    "Date": "date",
    "Datetime": "date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
    "Dividends": "dividends",
    "Stock Splits": "stock_splits",
}

# Fields of one day of a daily series.
DAILY_SERIES_COLUMNS = {
    "1. open": "open",
    "2. high": "high",
    "3. low": "low",
    "4. close": "close",
    "5. adjusted close": "adjusted_close",
    "6. volume": "volume",
    "7. dividend amount": "dividend",
    "8. split coefficient": "split_coefficient",
}


def normalize_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename provider columns to canonical names; names not present are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present)


def tag_symbol(df: DataFrame, symbol: str) -> DataFrame:
    """Add the symbol an extract was requested for as a column."""
    return df.withColumn("symbol", F.lit(symbol))


def concat_bars(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates; missing columns become NULL."""
    if not frames:
        raise ValueError("nothing to concatenate")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
