"""Date interval operations and as-of joins.

Rows are first reduced to one per key and day, so window partition size is bounded by the date
range rather than by the number of rows per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapseguard.operators.columns import filter_not_null, union_all
from lapseguard.operators.joins import lookup_join


def _with_covered_until(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the longest period per key and start date, adding the latest end of earlier periods."""
    window = Window.partitionBy(*keys).orderBy("first_day")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    longest_periods = periods.groupBy(*keys, "first_day").agg(
        F.max("last_day").alias("last_day")
    )
    return longest_periods.withColumn(
        "covered_until", F.max("last_day").over(preceding_window)
    )


def find_gaps(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the coverage gaps between each key's periods, with their length in `days`.

    Periods and gaps run from `first_day` to `last_day`, inclusive.
    """
    gaps = _with_covered_until(periods, keys).select(
        *keys,
        F.date_add("covered_until", 1).alias("first_day"),
        F.date_sub("first_day", 1).alias("last_day"),
        (F.datediff("first_day", "covered_until") - 1).alias("days"),
    )
    return gaps.filter(F.col("days") > 0)


def remove_overlaps(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-overlapping periods (`first_day` to `last_day`) that cover the same dates."""
    first_uncovered_day = F.greatest("first_day", F.date_add("covered_until", 1))
    trimmed = _with_covered_until(periods, keys).select(
        *keys, first_uncovered_day.alias("first_day"), "last_day"
    )
    return trimmed.filter(F.col("first_day") <= F.col("last_day"))


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    date_col: str,
    forward: bool = False,
) -> DataFrame:
    """Join each row to the latest event for its key on or before its `date_col`.

    If `forward` is set, use the earliest event on or after that date. `events` must have one row
    per key and date. Rows with no match, or with a null key or date, get null event columns.
    """
    join_keys = [*keys, date_col]
    value_cols = [name for name in events.columns if name not in join_keys]
    timeline = union_all(
        [
            events.select(*join_keys, F.struct(*value_cols).alias("_event")),
            df.select(*join_keys).distinct().withColumn("_asked", F.lit(True)),
        ]
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(
            F.desc(date_col) if forward else F.asc(date_col),
            F.asc_nulls_first("_asked"),
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched_events = (
        filter_not_null(timeline, join_keys)
        .withColumn("_event", F.last("_event", True).over(window))
        .filter("_asked")
        .select(*join_keys, "_event.*")
    )
    return lookup_join(df, matched_events, join_keys)
