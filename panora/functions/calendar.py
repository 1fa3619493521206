"""Calendar buckets that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def year_month(date: Column) -> Column:
    """``yyyy-MM`` label of a date; NULL for a NULL date."""
    return F.substring(date.cast("string"), 1, 7)


def week_start(date: Column) -> Column:
    """The Monday on or before a date (``dayofweek`` counts Sunday as 1)."""
    return F.date_sub(date, (F.dayofweek(date) + 5) % 7)


def decade(year: Column) -> Column:
    """The year rounded down to a multiple of ten."""
    return (F.floor(year / 10) * 10).cast("bigint")


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def day_start_micros(date: Column) -> Column:
    """Microseconds since the epoch at midnight UTC of a date."""
    return F.unix_date(date).cast("bigint") * F.lit(_MICROS_PER_DAY)


def whole_days_between(date: Column, ts: Column) -> Column:
    """Whole days from midnight UTC of ``date`` to the instant ``ts``, rounded down."""
    return F.floor((F.unix_micros(ts) - day_start_micros(date)) / F.lit(_MICROS_PER_DAY)).cast("int")


def year_range(column: Column, start: int, end: int) -> Column:
    """Dates of calendar years ``start`` to ``end``, as a range Parquet can push down."""
    return column.between(F.lit(dt.date(start, 1, 1)), F.lit(dt.date(end, 12, 31)))
