"""Helpers for parsing individual log lines.

A line consists of an event type, a timestamp for most events, and fields formatted as
`, label: value`. Values may contain commas, and any line may be truncated.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapseguard.functions.text import regexp_extract_or_null
from lapseguard.operators.neighbours import with_neighbours

LINE_KEY = ("log_file", "line_no")

TIMED_EVENTS = ("STARTED", "SENT", "FAILED", "ABORTED", "IDLE")
UNTIMED_EVENTS = ("DUE", "QUEUED", "FLAGGED")

_LABELS = "rule|horizon|to|project|regbody|expiry|name|cert|count|id|flag|error"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = rf"{_DATE} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"


def with_nearest_values(
    lines: DataFrame,
    before: Mapping[str, Column],
    after: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate lines and add the nearest preceding and following non-null values per file."""
    return with_neighbours(lines, ["log_file"], "line_no", before, after)


def parse_event_type(line: Column, *event_types: str) -> Column:
    """Return the event type matching the line's prefix, or null. The rest is not validated."""
    prefixes = {
        name: f"{name} at " if name in TIMED_EVENTS else f"{name}, "
        for name in event_types
    }
    return F.coalesce(
        *[F.when(line.startswith(prefix), name) for name, prefix in prefixes.items()]
    )


def parse_event_time(line: Column) -> Column:
    """Parse a timed event's timestamp, returning null if it is truncated or invalid."""
    text = F.regexp_extract(line, rf"\A(?:{'|'.join(TIMED_EVENTS)}) at ({_TIME})", 1)
    return text.try_cast("timestamp_ntz")


def field(line: Column, label: str) -> Column:
    """Extract the first value for `label`, untrimmed, up to the next field; null if absent."""
    value = F.regexp_extract(line, rf"(?s), {label}: (.*?)(?:, (?:{_LABELS}): |\z)", 1)
    return F.when(line.contains(f", {label}: "), value)


def parse_date_field(line: Column, label: str) -> Column:
    """Parse the first value for `label` as a strict yyyy-MM-dd date, returning null if invalid."""
    return F.regexp_extract(field(line, label), rf"\A{_DATE}\z", 0).try_cast("date")


def error_signature(line: Column) -> Column:
    """Extract the error and mask addresses and numbers, so errors with the same cause match."""
    error = regexp_extract_or_null(line, r"(?s), error: (.*)")
    return F.regexp_replace(F.regexp_replace(error, "<[^>]*+>", "<>"), "[0-9]+", "#")
