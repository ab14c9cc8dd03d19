"""Exponential moving averages and the MACD indicator.

An exponential average builds on the one before it, which Spark's window frames can't express.  A
symbol's closes are bounded by the calendar, so each symbol is one small Arrow table whose averages
pandas computes in one pass.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from quantlake.plans.indicators import deduplicated_bars

FAST, SLOW, SIGNAL = 12, 26, 9
_OUTPUT = ["ema_12", "ema_26", "macd", "signal", "histogram"]


def exponential_average(values: pd.Series, n: int) -> pd.Series:
    """Starts at the first value and moves by 2 / (n + 1) of the distance to each new one."""
    return values.ewm(span=n, adjust=False).mean()


def _with_macd(bars: pa.Table) -> pa.Table:
    bars = bars.sort_by("date")
    closes = bars["close"].cast(pa.float64()).to_pandas()
    known = closes.dropna()
    fast, slow = exponential_average(known, FAST), exponential_average(known, SLOW)
    signal = exponential_average(fast - slow, SIGNAL)
    values = pd.DataFrame(dict(zip(_OUTPUT, (fast, slow, fast - slow, signal, fast - slow - signal))))
    values = values.reindex(closes.index).ffill()  # a missing close leaves all values as they were
    for name in _OUTPUT:
        bars = bars.append_column(name, pa.array(values[name], pa.float64(), from_pandas=True))
    return bars


def macd(prices: DataFrame) -> DataFrame:
    """12- and 26-row exponential averages of every deduplicated bar's close, and their convergence.

    ``macd`` is the fast average less the slow one, ``signal`` its 9-row exponential average and
    ``histogram`` what lies between the two.  All are NULL before a symbol's first close.
    """
    bars = deduplicated_bars(prices.select("id", "symbol", "date", "close")).drop("id")
    return bars.groupBy("symbol").applyInArrow(
        _with_macd, "symbol string, date date, close decimal(18,6), " + ", ".join(f"{c} double" for c in _OUTPUT))
