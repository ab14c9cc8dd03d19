"""Trailing row-frame statistics over ordered series.

Spark evaluates a sliding ``ROWS BETWEEN n-1 PRECEDING`` frame by re-aggregating
the whole frame for every row, which costs n times the rows for a 200-row
average.  Sums over decimals are exact, so a trailing sum is instead the
running sum minus the running sum n rows earlier: one incremental running
frame plus a ``lag``, linear in the rows whatever n is, and still exact.
Standard deviations are taken over true sliding frames, because subtracting
running sums of squares in floating point loses precision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import Window
from pyspark.sql import functions as F


def running(w: WindowSpec) -> WindowSpec:
    """Frame from the first row of the partition to the current row."""
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """Frame of the current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(1 - n, Window.currentRow)


def with_running_totals(df: DataFrame, w: WindowSpec, value: str, prefix: str) -> DataFrame:
    """Add ``{prefix}_sum`` and ``{prefix}_cnt``: running sum and count of non-NULL ``value``."""
    frame = running(w)
    return df.withColumns({
        f"{prefix}_sum": F.sum(value).over(frame),
        f"{prefix}_cnt": F.count(value).over(frame),
    })


def trailing_from_running(running_col: str, w: WindowSpec, n: int) -> Column:
    """Trailing n-row total from a running total: running - running n rows back."""
    return F.col(running_col) - F.coalesce(F.lag(running_col, n).over(w), F.lit(0))
