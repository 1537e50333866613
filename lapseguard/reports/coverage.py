"""Reports on approval coverage over time and by board."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapseguard.functions.dates import days_until
from lapseguard.operators.columns import (
    alias_columns,
    filter_not_null,
    union_all,
    unpivot_groups,
)
from lapseguard.operators.timelines import find_gaps, remove_overlaps
from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.plans.rules import CRITICAL, NEEDS_ATTENTION, TIERS
from lapseguard.schemas import PROJECT_BOARD_KEY
from lapseguard.sources.readers import Location, scan_table

_PERCENTILES = (50, 90, 99)


def approval_lapses(spark: SparkSession, source: Location) -> DataFrame:
    """Find the periods in which a project's approval at a board had lapsed before its renewal."""
    periods = get_approval_periods(scan_table(spark, source, "irb_submissions"))
    return find_gaps(periods, PROJECT_BOARD_KEY)


def daily_active_approvals(
    spark: SparkSession,
    source: Location,
    run: RunContext = EXAMPLE_RUN,
    year: int | None = None,
) -> DataFrame:
    """Count approved projects per board for each day of `year` (default: the last full year).

    Each period contributes +1 on its first day and -1 the day after it ends. A running sum of
    these deltas avoids exploding periods into daily rows.
    """
    year = year or run.as_of.year - 1
    year_start = F.lit(date(year, 1, 1))
    year_end = F.lit(date(year, 12, 31))
    periods = get_approval_periods(scan_table(spark, source, "irb_submissions"))
    in_year = periods.filter(
        (F.col("first_day") <= year_end) & (F.col("last_day") >= year_start)
    )
    in_year = in_year.withColumn("first_day", F.greatest("first_day", year_start))
    deltas = unpivot_groups(
        remove_overlaps(in_year, PROJECT_BOARD_KEY),
        ["regbody"],
        [
            {"on_date": F.col("first_day"), "change": F.lit(1)},
            {"on_date": F.date_add("last_day", 1), "change": F.lit(-1)},
        ],
    )
    calendar_date = F.explode(F.sequence(year_start, year_end)).alias("on_date")
    boards = periods.select("regbody").distinct()
    date_spine = boards.select("regbody", calendar_date, F.lit(0).alias("change"))
    cumulative_window = Window.partitionBy("regbody").orderBy("on_date")
    return (
        union_all([deltas.filter(F.col("on_date") <= year_end), date_spine])
        .groupBy("regbody", "on_date")
        .agg(F.sum("change").alias("change"))
        .select(
            "regbody",
            "on_date",
            F.sum("change").over(cumulative_window).alias("active_projects"),
        )
    )


def expiry_status_rollup(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Summarise submissions by board and time to expiry, with subtotals and a grand total."""
    days_left = days_until(F.col("expiry_date"), run.as_of)
    band = (
        F.when(days_left.isNull(), "undated")
        .when(days_left < 0, "overdue")
        .when(days_left <= CRITICAL.horizon, "critical")
        .when(days_left <= NEEDS_ATTENTION.horizon, "attention")
        .otherwise("later")
    )
    is_escalated = F.col("expirystatus").isin([tier.to_status for tier in TIERS])
    per_project = (
        scan_table(spark, source, "irb_submissions")
        .groupBy("regbody", band.alias("band"), "project")
        .agg(
            F.count("*").alias("submissions"),
            F.count_if(is_escalated).alias("escalated"),
        )
    )
    # A cube over empty input has no grand total, so add a zero-count row to guarantee one.
    zero_row = spark.range(1).select(
        *alias_columns({"submissions": F.lit(0), "escalated": F.lit(0)})
    )
    level = F.get(
        F.lit(["board_band", "board", "band", "total"]), F.grouping_id().cast("int")
    )
    return (
        union_all([per_project, zero_row])
        .cube("regbody", "band")
        .agg(
            level.alias("level"),
            F.sum("submissions").alias("submissions"),
            F.count_distinct("project").alias("projects"),
            F.sum("escalated").alias("escalated"),
        )
        .filter((F.col("submissions") > 0) | (F.col("level") == "total"))
        .select("level", "regbody", "band", "submissions", "projects", "escalated")
    )


def approx_review_time_quantiles(spark: SparkSession, source: Location) -> DataFrame:
    """Compute the median, 90th and 99th percentile of days to approval for each board.

    Whole-day durations have low cardinality, so a histogram is as compact as a sketch and is exact.
    """
    review_days = F.datediff("approval_date", "submission_date")
    board_window = Window.partitionBy("regbody")
    histogram = (
        scan_table(spark, source, "irb_submissions")
        .filter(F.col("regbody").isNotNull() & (review_days >= 0))
        .groupBy("regbody", review_days.alias("days"))
        .count()
        .withColumn("so_far", F.sum("count").over(board_window.orderBy("days")))
        .withColumn("reviews", F.sum("count").over(board_window))
    )
    percentiles = {
        f"p{pct}": F.min(
            F.when(F.col("so_far") * 100 >= F.col("reviews") * pct, F.col("days"))
        )
        for pct in _PERCENTILES
    }
    return histogram.groupBy("regbody", "reviews").agg(*alias_columns(percentiles))


def get_approval_periods(submissions: DataFrame) -> DataFrame:
    """Return each valid submission's project, board and period (`first_day` to `last_day`)."""
    with_keys = filter_not_null(submissions, PROJECT_BOARD_KEY)
    return with_keys.filter(F.col("approval_date") <= F.col("expiry_date")).select(
        *PROJECT_BOARD_KEY,
        F.col("approval_date").alias("first_day"),
        F.col("expiry_date").alias("last_day"),
    )
