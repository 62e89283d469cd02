"""Event-time helpers: epoch-aligned buckets and calendar parts, all in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {
    "5min": 5 * 60 * 1_000_000,
    "15min": 15 * 60 * 1_000_000,
    "1min": 60 * 1_000_000,
    "1h": 3600 * 1_000_000,
    "6h": 6 * 3600 * 1_000_000,
    "24h": 24 * 3600 * 1_000_000,
    "7d": 7 * 24 * 3600 * 1_000_000,
}

# Holidays flagged by the calendar features, as (month, day).
HOLIDAYS = [(1, 1), (7, 4), (11, 26), (12, 25)]


def size_micros(size: str | int) -> int:
    return MICROS[size] if isinstance(size, str) else int(size)


def bucket_start(ts: Column, size: str | int) -> Column:
    """Start of the tumbling bucket holding ``ts``, aligned to 1970-01-01 00:00 UTC.

    Seven-day buckets therefore start on Thursdays.
    """
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_micros(size))))


def bucket_end(start: Column, size: str | int) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(size_micros(size)))


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of ``ts`` in UTC."""
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")


def utc_iso(ts: Column) -> Column:
    """``ts`` as ISO-8601 UTC text with microseconds and a ``Z`` suffix."""
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(86_400_000_000))

    def part(unit: int, count: int, width: int) -> Column:
        value = F.floor(of_day / F.lit(unit)) % count if unit > 1 else of_day % count
        return F.lpad(value.cast("long").cast("string"), width, "0")

    return F.concat(
        utc_date(ts).cast("string"), F.lit("T"), part(3_600_000_000, 24, 2), F.lit(":"),
        part(60_000_000, 60, 2), F.lit(":"), part(1_000_000, 60, 2), F.lit("."),
        part(1, 1_000_000, 6), F.lit("Z"),
    )


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds (floor), like ``unix_timestamp``."""
    return F.unix_seconds(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference in seconds with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def day_of_week_monday0(ts: Column) -> Column:
    """Monday = 0 ... Sunday = 6, in UTC."""
    return F.weekday(utc_date(ts))


def is_night_hour(hour: Column) -> Column:
    """Night for claims: 22:00 through 06:59, wrapping past midnight."""
    return (hour >= 22) | (hour <= 6)


def is_holiday(ts: Column) -> Column:
    date = utc_date(ts)
    month, day = F.month(date), F.dayofmonth(date)
    cond = None
    for m, d in HOLIDAYS:
        c = (month == m) & (day == d)
        cond = c if cond is None else cond | c
    return cond
