"""Date arithmetic and formatting."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_until(expiry: Column, as_of: date) -> Column:
    """Return the calendar days from `as_of` to `expiry`, negative if already expired."""
    return F.datediff(expiry, F.lit(as_of))


def due_within(expiry: Column, as_of: date, days: int) -> Column:
    """Check whether `expiry` is at most `days` days after `as_of`, including overdue dates.

    Comparing the raw column with a literal allows predicate pushdown to Parquet and JDBC scans.
    """
    return expiry <= as_of + timedelta(days)


def due_between(expiry: Column, as_of: date, min_days: int, max_days: int) -> Column:
    """Check whether `expiry` is `min_days` to `max_days` days after `as_of`, inclusive."""
    return expiry.between(as_of + timedelta(min_days), as_of + timedelta(max_days))


def iso_date(day: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return day.cast("date").cast("string")


def log_timestamp(time: Column) -> Column:
    """Format a `timestamp_ntz` as yyyy-MM-dd HH:mm:ss.

    `date_format` uses the session time zone and would shift timestamps that fall in a DST gap.
    """
    return F.substring_index(time.cast("string"), ".", 1)


def hour_start(time: Column) -> Column:
    """Truncate a `timestamp_ntz` to the hour, independent of the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(time), time.cast("date").cast("timestamp_ntz")
    )


def time_slot(time: Column, minutes: int) -> Column:
    """Return the index of the `minutes`-long time bucket that contains a `timestamp_ntz`."""
    epoch_days = F.unix_date(time.cast("date")).cast("bigint")
    return F.floor(((epoch_days * 24 + F.hour(time)) * 60 + F.minute(time)) / minutes)


def run_timestamp(time: datetime) -> Column:
    """Return `time` as a literal so that every row in a run gets the same timestamp."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def date_range(start: date, end: date) -> list[date]:
    """Return every date from `start` to `end`, inclusive."""
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]
