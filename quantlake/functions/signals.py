"""Trend labels used by the signal views and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GOLDEN_CROSS = "GOLDEN_CROSS"
DEATH_CROSS = "DEATH_CROSS"
BULLISH = "BULLISH"
BEARISH = "BEARISH"
NEUTRAL = "NEUTRAL"
ABOVE_200MA = "ABOVE_200MA"
BELOW_200MA = "BELOW_200MA"


def trend_label(cmp: Column) -> Column:
    """Three-way label from the sign of ma_20 - ma_50 (NULL is NEUTRAL)."""
    return (F.when(cmp == 1, F.lit(BULLISH))
            .when(cmp == -1, F.lit(BEARISH))
            .otherwise(F.lit(NEUTRAL)))


def crossover_label(cmp: Column, prev_cmp: Column) -> Column:
    """Crossover label from the sign of ma_20 - ma_50 now and on the previous row.

    A golden cross is a fast average above the slow one after being at or
    below it; a death cross the reverse.  A NULL previous sign falls through to
    the three-way label.
    """
    return (F.when((cmp == 1) & (prev_cmp <= 0), F.lit(GOLDEN_CROSS))
            .when((cmp == -1) & (prev_cmp >= 0), F.lit(DEATH_CROSS))
            .otherwise(trend_label(cmp)))


def stored_trend_label(ma_fast: Column, ma_slow: Column) -> Column:
    """Three-way label over stored double averages, compared exactly as stored."""
    return (F.when(ma_fast > ma_slow, F.lit(BULLISH))
            .when(ma_fast < ma_slow, F.lit(BEARISH))
            .otherwise(F.lit(NEUTRAL)))


def long_term_label(above: Column) -> Column:
    """ABOVE_200MA when ``above`` is true, otherwise (false or NULL) BELOW_200MA."""
    return F.when(above, F.lit(ABOVE_200MA)).otherwise(F.lit(BELOW_200MA))
