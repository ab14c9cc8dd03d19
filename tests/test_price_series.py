"""Valuations, rebased histories, momentum and spikes against plain loops, on bars made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal
from statistics import median

import pytest

from quantlake import schemas
from quantlake.plans.momentum import macd
from quantlake.plans.rebasing import rebased_history
from quantlake.plans.spikes import price_spikes
from quantlake.plans.valuation import valuation_history

START = dt.date(2020, 1, 1)


def frame(spark, bars):
    """``bars``: id, symbol, day number, close, source."""
    return spark.createDataFrame(
        [(i, s, START + dt.timedelta(d), c, c, c, c, 10, source, dt.datetime(2024, 1, 1)) for i, s, d, c, source in bars], schemas.STOCK_PRICES)


def random_bars(seed, n=150, symbols="AB", missing=0.1):
    r = random.Random(seed)
    return [(i, r.choice(symbols), r.randrange(n), None if r.random() < missing else Decimal(r.randrange(1, 400)) / 4, "primary_feed")
            for i in range(2 * n)]


def series(bars):
    """Per symbol the (date, close) of the lowest id of each day."""
    first = {}
    for i, s, d, c, _ in sorted(bars):
        first.setdefault((s, d), c)
    return {s: sorted((START + dt.timedelta(d), c) for (t, d), c in first.items() if t == s) for s in {b[1] for b in bars}}


def test_figures_count_from_the_day_they_were_fetched(spark):
    r = random.Random(2)
    items = ["Total Revenue", "Net Income", "Diluted EPS", "Gross Profit"]
    lines = {(s, item, dt.date(2018 + r.randrange(4), 12, 31), dt.datetime(2020, 1, 1) + dt.timedelta(days=r.randrange(100), hours=r.randrange(24)))
             for s in "AB" for item in items for _ in range(30)}
    lines = [(s, "income_statement", item, end, r.choice([None, math.nan, 0.0, -2.0, 5.0, 8.0]), at) for s, item, end, at in sorted(lines)]
    bars = random_bars(3, 120, "ABC")

    def known(symbol, date):
        newest = {}
        for s, _, item, end, value, at in sorted(lines, key=lambda x: x[5]):
            if s == symbol and at.date() <= date:
                newest[end, item] = None if value is None or math.isnan(value) else value
        return max(((end, value, newest.get((end, items[1])), newest.get((end, items[2])))
                    for (end, item), value in newest.items() if item == items[0] and value is not None), default=(None,) * 4)

    want = {}
    for s, days in series(bars).items():
        for date, close in days:
            end, revenue, income, eps = known(s, date)
            want[s, date] = (close, end, revenue, income / revenue if revenue and income is not None else None,
                             float(close) / eps if close is not None and eps and eps > 0 else None)
    statements = spark.createDataFrame(lines, schemas.STATEMENT_LINES)
    got = {(r[0], r[1]): tuple(r)[2:] for r in valuation_history(frame(spark, bars), statements).collect()}
    assert got == want


def test_planted_breaks_between_sources_disappear(spark):
    bars, price = [], {d: 100 + d % 7 for d in range(200)}
    for d in range(200):
        if d % 10 < 7:
            bars.append((d, "A", d, Decimal(price[d]), "primary_feed"))
        scale = 2 if d < 104 else 4  # the second feed changes its basis once
        bars.append((1000 + d, "A", d, Decimal(price[d]) / scale, "secondary_feed"))
    bars.append((5000, "B", 3, Decimal(9), None))
    rows = rebased_history(frame(spark, bars)).collect()
    got = {(r.symbol, r.date): r for r in rows}
    assert len(rows) == 201 and got["B", START + dt.timedelta(3)].factor == 1
    for d in range(200):
        assert got["A", START + dt.timedelta(d)].close == pytest.approx(price[d]), d


def test_exponential_averages(spark):
    bars = random_bars(4)
    want = {}
    for s, days in series(bars).items():
        state = None
        for date, close in days:
            if close is not None:
                x = float(close)
                fast, slow, signal = state or (x, x, 0.0)
                fast, slow = fast + 2 / 13 * (x - fast), slow + 2 / 27 * (x - slow)
                state = fast, slow, signal + 0.2 * (fast - slow - signal)
            fast, slow, signal = state or (None,) * 3
            want[s, date] = (close, fast, slow, fast - slow, signal, fast - slow - signal) if state else (close, *[None] * 5)
    got = {(r[0], r[1]): tuple(r)[2:] for r in macd(frame(spark, bars)).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][0] == row[0] and all(a == b or a == pytest.approx(b, abs=1e-9) for a, b in zip(got[key], row)), key


def test_spikes(spark):
    r = random.Random(8)
    bars = [(i, "AB"[i % 2], i // 2, Decimal(r.choice([100, 101, 102, 103, 130, 1000, 1])), "primary_feed") for i in range(400)]
    bars += [(1000 + i, "C", i, Decimal(5 if i != 7 else 6), None) for i in range(15)]
    want = set()
    for s, days in series(bars).items():
        for i, (date, close) in enumerate(days):
            near = [c for _, c in days[max(0, i - 10):i + 11]]
            spread = median(abs(c - median(near)) for c in near)
            if abs(close - median(near)) > 10 * spread:
                want.add((s, date, close, float(median(near)), float(spread)))
    assert {tuple(r)[1:] for r in price_spikes(frame(spark, bars)).collect()} == want and len(want) > 20


def test_spikes_take_one_pass_over_a_series_and_keep_large_closes_exact(spark):
    bars = [(i, "A", i, Decimal(999999999999) + (i == 9) * Decimal("0.000001"), None) for i in range(30)]
    found = price_spikes(frame(spark, bars))
    assert [(r.id, r.spread) for r in found.collect()] == [(9, 0.0)]
    # A frame that slides over the rows gathers and sorts the neighbourhood of each row anew.
    assert "specifiedwindowframe(RowFrame, -10, 10)" not in found._jdf.queryExecution().toString()
