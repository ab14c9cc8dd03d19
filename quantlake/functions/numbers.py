"""Numeric helpers that keep decimal inputs exact until the final division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as a plain decimal number in landed payloads: optional
# sign, digits with an optional fraction (or a bare fraction).  Empty text,
# 'None', '-', letters and thousands separators do not match.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Calendar-date keys of daily series.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def exact_mean(total: Column, count: Column) -> Column:
    """Mean of ``count`` decimal values summing to ``total``, as a double.

    The decimal sum is exact, so the result is the correctly rounded double of
    the exact sum divided by the count; NULL when the count is 0 or NULL.
    """
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def pct_change(new: Column, old: Column) -> Column:
    """Percentage change from ``old`` to ``new``; NULL on NULL input or a zero base.

    The difference of two decimals is taken exactly before converting to double.
    """
    return F.when(old != 0, (new - old).cast("double") / old.cast("double") * F.lit(100.0))


def compare_means(sum_a: Column, count_a: Column, sum_b: Column, count_b: Column) -> Column:
    """Sign of mean_a - mean_b for exact decimal sums: 1, -1 or 0; NULL if a mean is NULL.

    Cross-multiplying (``sum_a * count_b`` against ``sum_b * count_a``) compares
    the exact means, so equal means never differ by floating-point noise.
    """
    left = sum_a * count_b.cast("decimal(10,0)")
    right = sum_b * count_a.cast("decimal(10,0)")
    valid = (count_a > 0) & (count_b > 0)
    return (F.when(valid & (left > right), F.lit(1))
            .when(valid & (left < right), F.lit(-1))
            .when(valid, F.lit(0)))


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL (NaN sorts above every number and poisons sums)."""
    return F.when(~F.isnan(col), col)
