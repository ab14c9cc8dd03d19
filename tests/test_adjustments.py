"""Restated histories, worked by hand on bars made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quantlake import schemas
from quantlake.plans.adjustments import adjusted_history


@pytest.mark.parametrize("days, closes", [
    ([(100, 0, 1), (50, 0, 2)], [50, 50]),                # a split
    ([(100, 0, 1), (99, 4, 1)], [96, 99]),                # a dividend
    ([(100, 0, 1), (50, 1, 2)], [49, 50]),                # both on one day
    ([(100, 0, 1), (None, 0, 2), (50, 1, 1)], [49, None, 50]),  # the last close in the new shares
    ([(0, 0, 1), (50, 1, 0)], [0, 50]),                   # no price before the dividend
    ([(10, 0, 1), (5, 10, 2)], [5, 5]),                   # a dividend that would leave nothing
    ([(100, None, None), (100, -1, -1)], [100, 100]),
])
def test_closes(spark, days, closes):
    def number(value):
        return None if value is None else Decimal(value)
    rows = [(i, "A", dt.date(2024, 1, 1 + i), None, None, None, number(close), 10, number(dividend), number(split))
            for i, (close, dividend, split) in enumerate(days)]
    got = adjusted_history(spark.createDataFrame(rows, schemas.SERIES_BARS)).orderBy("date").collect()
    assert [r.close for r in got] == [None if c is None else pytest.approx(c) for c in closes]
    assert got[-1].factor == 1 and got[-1].volume == 10
