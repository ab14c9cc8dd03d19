"""Companies that move or are named alike, against every possible pair.  All names and prices are made up."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pandas as pd

from quantlake.plans.company_names import match_companies, short_form
from quantlake.plans.lookalikes import candidates, close_returns, return_series, similar_companies


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_short_forms():
    assert short_form("  Société Générale S.A. ") == "societe generale s a"
    assert short_form("Ørsted-Wind, INC") == "ørsted wind"
    assert short_form("AG & Ltd.") == ""


def test_every_pair_of_similar_names_is_found(spark):
    r = np.random.default_rng(5)
    names = ["Acme", "ACME Inc", "Acne", "Ltd", "Zoë Trading Corp", "Zoe Trading", "Northern Lights Shipping Holding of Bergen"]
    for _ in range(60):
        base = list(names[r.integers(4, len(names))])
        for _ in range(r.integers(0, 7)):
            at = r.integers(0, len(base))
            base[at:at + r.integers(0, 2)] = r.choice(list("abc xyz"), r.integers(0, 2))
        names.append("".join(base))
    rows = [(f"T{i:02}", "profile", dt.datetime(2024, 1, 1), f'{{"longName": "{n}"}}') for i, n in enumerate(names)]
    rows += [("NONE", "profile", dt.datetime(2024, 1, 1), "{}"), ("T00", "profile", dt.datetime(2023, 1, 1), '{"longName": "Old name"}')]
    got = match_companies(spark.createDataFrame(rows, "symbol string, source string, fetched_at timestamp_ntz, profile string"))
    want = []
    for (i, a), (j, b) in itertools.combinations(enumerate(names), 2):
        x, y = short_form(a), short_form(b)
        if x and y and edits(x, y) <= max(len(x), len(y)) // 8:
            want.append((f"T{i:02}", f"T{j:02}", a.strip(), b.strip(), edits(x, y)))
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 50


def test_similar_returns_are_found_and_exact(spark):
    r = np.random.default_rng(2)
    days = pd.bdate_range("2021-02-01", periods=700)
    market, frames = r.normal(0, 0.01, (30, len(days))), []
    for i in range(120):  # four listings a company, in parts of its history, with a correlation of 0.7 to 0.95
        moves = market[i // 4] + r.normal(0, r.choice([0.003, 0.004, 0.006]), len(days))
        start, end = r.integers(0, 200), r.integers(500, len(days))
        frames.append(pd.DataFrame({"symbol": f"L{i:03}", "date": days[start:end].date, "close": 100 * np.cumprod(1 + moves)[start:end]}))
    flat = pd.DataFrame({"symbol": "FLAT", "date": days.date, "close": 5.0})
    closes = pd.concat([*frames, flat])
    got = {(x.symbol_a, x.symbol_b): (x.days, x.correlation) for x in similar_companies(spark.createDataFrame(closes)).collect()}
    returns = closes.pivot(index="date", columns="symbol", values="close").pct_change(fill_method=None)
    common, correlation = returns.notna().astype(int), returns.corr()
    common = common.T @ common
    want = {(a, b): (common.loc[a, b], correlation.loc[a, b]) for a, b in itertools.combinations(returns.columns, 2)
            if common.loc[a, b] >= 250 and correlation.loc[a, b] >= 0.8}
    assert got.keys() <= want.keys() and len(got) >= 0.9 * len(want) > 50
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9 for k in got)


def test_unrelated_listings_are_not_compared_and_equal_ones_share_a_result(spark):
    r = np.random.default_rng(4)
    days = pd.bdate_range("2021-01-01", periods=520)
    moves = np.cumprod(1 + r.normal(0, 0.01, (500, len(days))), axis=1)
    unrelated = pd.concat([pd.DataFrame({"symbol": f"U{i:03}", "date": days.date, "close": 100 * m}) for i, m in enumerate(moves)])
    series = return_series(close_returns(spark.createDataFrame(unrelated)))
    assert series.count() == 500 and candidates(series).count() < 5  # of 124,750 pairs
    equal = pd.concat([unrelated[unrelated.symbol == "U000"].assign(symbol=s) for s in "DABC"] + [unrelated[unrelated.symbol == "U001"]])
    got = similar_companies(spark.createDataFrame(equal)).collect()
    assert sorted((x.symbol_a, x.symbol_b, x.days) for x in got) == [(a, b, 519) for a, b in itertools.combinations("ABCD", 2)]
    assert all(abs(x.correlation - 1) < 1e-9 for x in got)
