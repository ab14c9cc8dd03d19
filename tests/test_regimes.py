"""Regimes of short series, made up for the test, against every possible split."""

from __future__ import annotations

import random

import numpy as np

from quantlake.plans.regimes import regime_starts, volatility_regimes
from quantlake.sources.tables import read_table


def splits(n, least, first=0):
    yield [first]
    for start in range(first + least, n - least + 1):
        for rest in splits(n, least, start):
            yield [first, *rest]


def cost(values, starts, share):
    total = ((values - values.mean()) ** 2).sum()
    return sum(((p - p.mean()) ** 2).sum() for p in np.split(values, starts[1:])) + share * total * len(starts)


def test_no_split_is_cheaper():
    r = random.Random(3)
    for _ in range(200):
        n, share = r.randint(1, 14), r.choice([0.01, 0.05, 0.3])
        values = np.array([r.choice([1.0, 2.0, 5.0]) + r.random() * r.choice([0, 0.5]) for _ in range(n)])
        found, tried = regime_starts(values, 3, share), [s for s in splits(n, 3) if n >= 6 or s == [0]]
        best = min(cost(values, s, share) for s in tried)
        assert cost(values, found, share) <= best + 1e-9
        equal = [s for s in tried if cost(values, s, share) <= best + 1e-9]
        assert values.min() == values.max() or found == min(equal, key=lambda s: (len(s), s))


def test_regimes_cover_each_history(spark, sf):
    rows = volatility_regimes(read_table(spark, sf, "stock_prices")).orderBy("symbol", "start_date").collect()
    assert len(rows) > len({r.symbol for r in rows})
    for a, b in zip(rows, rows[1:]):
        assert a.start_date <= a.end_date and (a.symbol != b.symbol or a.end_date < b.start_date and min(a.days, b.days) >= 20)
