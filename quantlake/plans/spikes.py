"""Closes that stand far outside the prices around them.

Misplaced decimal points and stray zeros are judged by the median of a bar's neighbourhood and the
median distance from it, which a few wrong prices can't move.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlake.plans.indicators import DEDUPLICATED_BARS_SQL_CTE, deduplicated_bars

NEIGHBOURS, SPREADS = 10, 10
#: Closes are compared as whole numbers of this part of a currency unit, in which decimals are exact.
UNITS = 1_000_000
_NOTHING = np.iinfo(np.int64).max


def _middle_two(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the two middle values of each row, that is twice the median; ``counts`` values of a row are real."""
    ordered, row = np.sort(values, axis=1), np.arange(len(values))
    return ordered[row, (counts - 1) // 2] + ordered[row, counts // 2]


def _far_closes(bars: pa.Table, neighbours: int, spreads: int) -> pa.Table:
    """Rows of one symbol whose close is too far from the median around it, with both medians.

    The medians are kept doubled, and the distances with them, until the comparison is done.
    """
    bars = bars.take(pc.sort_indices(bars, [("date", "ascending")], null_placement="at_start"))
    closes = bars["units"].to_numpy()
    ends = np.full(neighbours, _NOTHING)
    near = np.lib.stride_tricks.sliding_window_view(np.concatenate([ends, closes, ends]), 2 * neighbours + 1)
    real = near != _NOTHING
    counts = real.sum(axis=1)
    median2 = _middle_two(near, counts)
    spread4 = _middle_two(np.where(real, np.abs(np.where(real, near, 0) * 2 - median2[:, None]), _NOTHING), counts)
    # Rounding the quotient up compares exactly without a product that could overflow.
    far = -(-np.abs(closes * 2 - median2) * 2 // spreads) > spread4
    return (bars.drop_columns("units").append_column("median2", pa.array(median2))
            .append_column("spread4", pa.array(spread4)).filter(pa.array(far)))


def _price(units: str) -> Column:
    return (F.col(units).cast("decimal(20,0)") / F.lit(UNITS)).cast("double")


def price_spikes(prices: DataFrame, neighbours: int = NEIGHBOURS, spreads: int = SPREADS) -> DataFrame:
    """Deduplicated bars whose close is more than ``spreads`` typical distances from the median around it.

    The neighbourhood is the bar itself with the ``neighbours`` closes before and after it.
    """
    bars = deduplicated_bars(prices.select("id", "symbol", "date", "close")).where("close IS NOT NULL")

    def far_closes(series: pa.Table) -> pa.Table:
        return _far_closes(series, neighbours, spreads)

    judged = (bars.withColumn("units", (F.col("close") * UNITS).cast("bigint")).groupBy("symbol")
              .applyInArrow(far_closes, "id bigint, symbol string, date date, close decimal(18,6), median2 bigint, spread4 bigint"))
    return judged.select("id", "symbol", "date", "close", (_price("median2") / 2).alias("median_close"),
                         (_price("spread4") / 4).alias("spread"))


# Reference SQL (DuckDB dialect, tables as views).
PRICE_SPIKES_SQL = f"""
WITH {DEDUPLICATED_BARS_SQL_CTE},
n AS (
  SELECT *, list_sort(list(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)) AS near
  FROM bars WHERE close IS NOT NULL),
m AS (SELECT *, near[(len(near) + 1) // 2] + near[len(near) // 2 + 1] AS m2 FROM n),
d AS (SELECT *, list_sort([abs(2 * x - m2) FOR x IN near]) AS away FROM m),
s AS (SELECT *, away[(len(away) + 1) // 2] + away[len(away) // 2 + 1] AS s4 FROM d)
SELECT id, symbol, date, close, m2::DOUBLE / 2 AS median_close, s4::DOUBLE / 4 AS spread
FROM s WHERE abs(2 * close - m2) * 2 > 10 * s4
"""
