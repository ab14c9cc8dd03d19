"""Calm and turbulent periods of each company's history.

A history is split where its volatility changes level.  Dynamic programming finds the split with the
least squared distance from the mean of each period, where a further period must explain a given share of
the variation.  That needs a symbol's whole series at once, which the calendar keeps small, so each symbol
is one Arrow table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quantlake.plans.indicators import volatility_analysis

#: Least rows of a regime, and the share of the variation that a further one must explain.
LEAST_DAYS, SHARE = 20, 0.05
#: Costs that differ by less than this share of the variation are equal.
EQUAL = 1e-9


def regime_starts(values: np.ndarray, least: int = LEAST_DAYS, share: float = SHARE) -> list[int]:
    """First rows of the regimes with the least cost; of equal splits the shortest, then that with the earliest starts.

    Works backwards: ``cost[i]`` is that of the best split of the rows from i on.
    """
    n = len(values)
    if n < 2 * least or values.min() == values.max():
        return [0]
    values = values - values.mean()
    sums, squares = (np.append(0.0, np.cumsum(v)) for v in (values, values**2))
    total = squares[-1]
    cost, regimes, following = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n, np.int64)
    cost[n] = 0.0
    for i in range(n - least, -1, -1):
        ends = np.arange(i + least, n + 1)
        own = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        costs = own + share * total + cost[ends]
        best = ends[costs <= costs.min() + EQUAL * total]
        following[i] = best[np.argmin(regimes[best])]
        cost[i], regimes[i] = costs[following[i] - i - least], regimes[following[i]] + 1
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def _regimes(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("date")
    values = rows["volatility_20d"].to_numpy()
    starts = np.array(regime_starts(values))
    days = np.diff(np.append(starts, len(values)))
    return pa.table({"symbol": rows["symbol"].take(starts), "start_date": rows["date"].take(starts),
                     "end_date": rows["date"].take(starts + days - 1), "days": days,
                     "mean_volatility": np.add.reduceat(values, starts) / days})


def volatility_regimes(prices: DataFrame) -> DataFrame:
    """One row per regime of each symbol: its first and last date, rows and mean 20-row volatility."""
    rows = volatility_analysis(prices).where("volatility_20d IS NOT NULL").select("symbol", "date", "volatility_20d")
    return rows.groupBy("symbol").applyInArrow(
        _regimes, "symbol string, start_date date, end_date date, days bigint, mean_volatility double")
