"""Wide multi-ticker frames: one row per date with the values of all tickers, to long bars and back.

A frame of a few tickers has one column per ticker and field.  No table can have that many columns
for thousands of tickers, so such a frame packs the columns of each field into one array, with the
tickers in the same order in every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

FIELDS = ("open", "high", "low", "close", "volume")
#: Array column of a packed frame that names the ticker of each entry.
TICKERS = "tickers"


def column_name(ticker: str, field: str) -> str:
    """Column of ``field`` for ``ticker`` in a wide frame."""
    return f"{ticker}_{field}"


def tickers_of(wide: DataFrame, fields: Sequence[str] = FIELDS) -> list[str]:
    """Tickers that have a full set of field columns in ``wide``."""
    cols = set(wide.columns)
    suffix = f"_{fields[0]}"
    candidates = [c[: -len(suffix)] for c in wide.columns if c.endswith(suffix)]
    return sorted(t for t in candidates if all(column_name(t, f) in cols for f in fields))


def wide_to_long(wide: DataFrame, tickers: Sequence[str] | None = None,
                 fields: Sequence[str] = FIELDS, date_col: str = "date") -> DataFrame:
    """One row per (date, requested ticker present in the frame), empty dates kept.

    A single ``inline`` over an array of per-ticker structs: one scan of the
    wide frame, no shuffle, and one code path for one or many tickers.
    Requested tickers without columns are skipped.  ``wide`` may be a packed frame.
    """
    if TICKERS in wide.columns and isinstance(wide.schema[TICKERS].dataType, ArrayType):
        cells = F.arrays_zip(F.col(TICKERS).alias("symbol"), *fields)
        long = wide.select(date_col, F.inline(cells))
        return long if tickers is None else long.where(F.col("symbol").isin(list(tickers)))
    present = set(tickers_of(wide, fields))
    chosen = [t for t in (tickers if tickers is not None else sorted(present)) if t in present]
    if not chosen:
        raise ValueError("none of the requested tickers has columns in the frame")
    # Columns are renamed by position first: ticker text is compared exactly,
    # while column references would match names case-insensitively.
    position = {name: i for i, name in enumerate(wide.columns)}
    positional = wide.toDF(*[f"_c{i}" for i in range(len(wide.columns))])
    structs = [F.struct(F.lit(t).alias("symbol"),
                        *[F.col(f"_c{position[column_name(t, f)]}").alias(f) for f in fields])
               for t in chosen]
    return positional.select(F.col(f"_c{position[date_col]}").alias(date_col),
                             F.inline(F.array(*structs)))


def long_to_wide(bars: DataFrame, tickers: Sequence[str], fields: Sequence[str] = FIELDS,
                 date_col: str = "date") -> DataFrame:
    """Pivot long bars (one per symbol and date) to one row per date with ticker columns."""
    return (bars.where(F.col("symbol").isin(list(tickers)))
            .groupBy(date_col).pivot("symbol", list(tickers))
            .agg(*[F.first(f).alias(f) for f in fields]))


def long_to_packed(bars: DataFrame, fields: Sequence[str] = FIELDS, date_col: str = "date") -> DataFrame:
    """Pack long bars (one per symbol and date) to one row per date with an array per field.

    Every row has an entry for every ticker of ``bars``, NULL where it has no bar on that date.
    """
    tickers = bars.agg(F.collect_set("symbol").alias("_all"))
    rows = bars.groupBy(date_col).agg(F.collect_list(F.struct("symbol", *fields)).alias("_cells"))
    nothing = [F.lit(None).cast(bars.schema[f].dataType).alias(f) for f in fields]
    absent = F.transform(F.array_except("_all", "_cells.symbol"), lambda t: F.struct(t.alias("symbol"), *nothing))
    return (rows.crossJoin(F.broadcast(tickers)).withColumn("_cells", F.sort_array(F.concat("_cells", absent)))
            .select(date_col, F.col("_cells.symbol").alias(TICKERS), *[F.col(f"_cells.{f}").alias(f) for f in fields]))
