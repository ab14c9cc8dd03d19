"""Calendar helpers for lookback periods and bar periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named lookback periods of history requests: days back for the day-based
# ones, calendar months back (clamped to month end) for the others.
LOOKBACK_DAYS = {"1d": 1, "5d": 5}
LOOKBACK_MONTHS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "2y": 24, "5y": 60, "10y": 120}
LOOKBACK_PERIODS = ("1d", "5d", "1mo", "3mo", "6mo", "1y", "2y", "5y", "10y", "ytd", "max")

# Bar periods for daily-bar resampling and their ``trunc`` units.
PERIOD_UNITS = {"week": "week", "month": "month", "quarter": "quarter"}


def as_date(value) -> dt.date:
    """A ``datetime.date`` from a date, datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def lookback_filter(date_col: Column, period: str, as_of) -> Column:
    """Predicate keeping dates of ``period`` ending on ``as_of``: (start, as_of]."""
    end = F.lit(as_date(as_of))
    if period in LOOKBACK_DAYS:
        return (date_col > F.date_sub(end, LOOKBACK_DAYS[period])) & (date_col <= end)
    if period in LOOKBACK_MONTHS:
        return (date_col > F.add_months(end, -LOOKBACK_MONTHS[period])) & (date_col <= end)
    if period == "ytd":
        return (date_col >= F.trunc(end, "year")) & (date_col <= end)
    if period == "max":
        return date_col <= end
    raise ValueError(f"unknown lookback period {period!r}; expected one of {LOOKBACK_PERIODS}")


def period_start(date_col: Column, period: str) -> Column:
    """First day of the week (Monday), month or quarter holding the date."""
    if period not in PERIOD_UNITS:
        raise ValueError(f"unknown period {period!r}; expected one of {tuple(PERIOD_UNITS)}")
    return F.trunc(date_col, PERIOD_UNITS[period])


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal without time zone (no session-zone shift)."""
    return F.to_timestamp_ntz(F.lit(value.replace(tzinfo=None).isoformat(sep=" ")))


def utc_instant(wall: Column) -> Column:
    """The instant at which a UTC wall-clock ``timestamp_ntz`` occurs, as a timestamp."""
    seconds = (F.unix_date(F.to_date(wall)).cast("bigint") * 86400
               + F.hour(wall) * 3600 + F.minute(wall) * 60 + F.second(wall))
    return F.timestamp_seconds(seconds)
