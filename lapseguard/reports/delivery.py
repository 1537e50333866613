"""Reports on reminder runs and delivery outcomes, based on the mail history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapseguard.functions.text import canonical
from lapseguard.operators.columns import (
    filter_not_null,
    union_all,
    unpivot_groups,
    unpivot_where,
)
from lapseguard.operators.joins import lookup_join
from lapseguard.operators.timelines import find_gaps
from lapseguard.plans.rules import CERTIFICATE_RULES, DAILY_RULES, TIERS, get_rule_names
from lapseguard.reminders.approvals import APPROVAL_KEY
from lapseguard.reminders.messages import REMINDER_KEY, filter_notices
from lapseguard.reminders.receipts import filter_delivered_notices, with_delivery_status
from lapseguard.sources.readers import Location, scan_table, scan_tables


def repeated_notices(spark: SparkSession, source: Location) -> DataFrame:
    """Find reminders that were delivered more than once."""
    return (
        filter_delivered_notices(*scan_tables(spark, source, "outbox", "receipts"))
        .groupBy(*REMINDER_KEY)
        .agg(
            F.count("*").alias("messages"),
            F.min("as_of").alias("first_as_of"),
            F.max("as_of").alias("last_as_of"),
        )
        .filter(F.col("messages") > 1)
    )


def notice_coverage_audit(spark: SparkSession, source: Location) -> DataFrame:
    """Report the delivery outcome and delay of each tier's notice for every approval that fell due.

    A set flag does not prove delivery. Only due dates within the mail history's range are audited.
    """
    submissions = scan_table(spark, source, "irb_submissions")
    outbox, receipts = scan_tables(spark, source, "outbox", "receipts")
    date_bounds = outbox.agg(F.min("as_of"), F.max("as_of")).first()
    first_day, last_day = (F.lit(day).cast("date") for day in date_bounds)
    expiry = F.col("expiry_date")
    join_key = [*APPROVAL_KEY, "rule"]
    tier_cases = [
        {
            "rule": F.lit(tier.name),
            "due_on": F.date_sub(expiry, tier.horizon),
            "flagged": F.col(tier.flag).eqNullSafe(1),
            "applies": expiry.between(
                first_day + tier.horizon, last_day + tier.horizon
            ),
        }
        for tier in TIERS
    ]
    due = unpivot_where(
        filter_not_null(submissions, ["project"]), APPROVAL_KEY, tier_cases
    )
    due = due.groupBy(*join_key, "due_on").agg(F.bool_or("flagged").alias("flagged"))
    notices = with_delivery_status(
        filter_notices(outbox, get_rule_names(TIERS)), receipts
    ).groupBy(join_key)
    notices = notices.agg(
        F.min(F.when(F.col("delivered"), F.col("as_of"))).alias("delivered_on"),
        F.when(F.bool_or("delivered"), "delivered")
        .otherwise("undelivered")
        .alias("outcome"),
    )
    return lookup_join(due, notices, join_key, nulls_match=["regbody"]).select(
        *join_key,
        "due_on",
        F.coalesce("outcome", F.lit("never_queued")).alias("outcome"),
        F.datediff("delivered_on", "due_on").alias("days_late"),
        "flagged",
    )


def delivery_daily_rates(spark: SparkSession, source: Location) -> DataFrame:
    """Count delivered, failed and unconfirmed notices per run, with a seven-day delivery rate."""
    outbox, receipts = scan_tables(spark, source, "outbox", "receipts")
    delivered = F.col("delivered")
    window_7d = (
        Window.partitionBy("rule").orderBy(F.unix_date("as_of")).rangeBetween(-6, 0)
    )
    return (
        with_delivery_status(filter_notices(outbox), receipts)
        .groupBy("rule", "as_of")
        .agg(
            F.count("*").alias("notices"),
            F.count_if(delivered).alias("delivered"),
            F.count_if(~delivered).alias("failed"),
            F.count_if(delivered.isNull()).alias("unconfirmed"),
        )
        .withColumn(
            "rate_7d",
            F.sum("delivered").over(window_7d) / F.sum("notices").over(window_7d),
        )
    )


def failing_addresses(
    spark: SparkSession, source: Location, min_streak: int = 2
) -> DataFrame:
    """Find investigators' addresses whose latest reminders all failed.

    The streak counts failures since the last successful delivery. It uses two aggregations because
    a window function would sort a shared mailbox's entire history in a single task.
    """
    outbox, receipts = scan_tables(spark, source, "outbox", "receipts")
    reminders = filter_notices(outbox, get_rule_names(CERTIFICATE_RULES)).select(
        "message_id",
        canonical(F.get("recipients", 0)).alias("address"),
        F.struct("queued_at", "message_id").alias("place"),
    )
    with_status = with_delivery_status(
        reminders.filter(F.col("address") != ""), receipts
    )
    last_successes = (
        with_status.filter("delivered")
        .groupBy("address")
        .agg(F.max("place").alias("success"))
    )
    return (
        lookup_join(
            with_status.filter(~F.col("delivered")), last_successes, ["address"]
        )
        .filter(F.col("success").isNull() | (F.col("place") > F.col("success")))
        .groupBy("address")
        .agg(
            F.count("*").alias("streak"),
            F.min("place.queued_at").alias("failing_since"),
            F.max("success.queued_at").alias("last_delivered_at"),
        )
        .filter(F.col("streak") >= min_streak)
    )


def missed_runs(spark: SparkSession, source: Location) -> DataFrame:
    """Find date ranges in which a rule queued neither a notice nor a heartbeat."""
    outbox = scan_table(spark, source, "outbox")
    rule_names = get_rule_names(DAILY_RULES)
    # Add sentinel runs one day before and after the history to detect leading and trailing gaps.
    bounds = outbox.agg(
        F.date_sub(F.min("as_of"), 1).alias("eve"),
        F.date_add(F.max("as_of"), 1).alias("morrow"),
    )
    sentinels = [
        {"rule": F.lit(name), "as_of": bounds[column]}
        for name in rule_names
        for column in bounds.columns
    ]
    runs = outbox.filter(F.col("rule").isin(rule_names)).select("rule", "as_of")
    periods = union_all([runs, unpivot_groups(bounds, [], sentinels)]).select(
        "rule", F.col("as_of").alias("first_day"), F.col("as_of").alias("last_day")
    )
    return find_gaps(periods, ["rule"])
