"""Reports on escalation gaps, forecast reminder volume and renewals following a notice."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.functions.dates import date_range, days_until, due_within
from lapseguard.functions.predicates import any_of, non_blank, unsent_or_null
from lapseguard.functions.text import canonical
from lapseguard.operators.columns import union_all, unpivot_where
from lapseguard.operators.joins import lookup_join
from lapseguard.operators.timelines import as_of_join
from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.plans.rules import (
    CERTIFICATE_RULES,
    CRITICAL,
    DAILY_RULES,
    NEEDS_ATTENTION,
    TIERS,
    Rule,
    get_rule_names,
)
from lapseguard.reminders.approvals import awaits, is_due
from lapseguard.reminders.certificates import has_email_address
from lapseguard.reminders.messages import filter_notices
from lapseguard.schemas import DATE, PROJECT_BOARD_KEY, TEXT, build_schema
from lapseguard.session import create_literal_df
from lapseguard.sources.readers import Location, scan_table, scan_tables


def unreachable_approvals(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """List due submissions that would be marked as notified despite having no contact address."""
    submissions, contacts = scan_tables(
        spark, source, "irb_submissions", "projectemails"
    )
    rule = F.coalesce(*[F.when(is_due(tier, run.as_of), tier.name) for tier in TIERS])
    due = _filter_due_in_any_tier(submissions, run).select(
        "submission_id", rule.alias("rule"), "project", "expiry_date"
    )
    has_address = F.bool_or(non_blank(F.col("emailaddress"))).alias("has_address")
    reason = (
        F.when(F.col("project").isNull(), "no_project")
        .when(F.col("has_address").isNull(), "no_contact")
        .when(~F.col("has_address"), "blank_contacts")
    )
    joined = lookup_join(due, contacts.groupBy("project").agg(has_address), ["project"])
    return joined.select(*due.columns, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def stuck_submissions(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Find submissions near or past expiry that no tier will ever select, with the reason."""
    status = F.col("expirystatus")
    expiry = F.col("expiry_date")
    reason = F.when(~non_blank(status), "missing_status")
    for tier in TIERS:
        is_exact = status == tier.from_status
        flag = F.col(tier.flag)
        reason = (
            reason.when(is_exact & flag.isNull(), "null_flag")
            .when(is_exact & (flag != 0), "flag_already_set")
            .when(
                ~is_exact & (canonical(status) == tier.from_status.lower()),
                "status_spelling",
            )
        )
    return (
        scan_table(spark, source, "irb_submissions")
        .filter(due_within(expiry, run.as_of, max(tier.horizon for tier in TIERS)))
        .withColumns({"days_left": days_until(expiry, run.as_of), "reason": reason})
        .filter(F.col("reason").isNotNull())
        .select("submission_id", "expirystatus", "days_left", "reason")
    )


def superseded_approvals(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Find due submissions that were already renewed, whose notices would be false positives."""
    submissions = scan_table(spark, source, "irb_submissions")
    latest = (
        submissions.filter(F.col("expiry_date").isNotNull())
        .groupBy(PROJECT_BOARD_KEY)
        .agg(F.max(F.struct("expiry_date", "submission_id")).alias("latest"))
    )
    return (
        lookup_join(
            _filter_due_in_any_tier(submissions, run),
            latest,
            PROJECT_BOARD_KEY,
            "inner",
        )
        .filter(F.col("latest.expiry_date") > F.col("expiry_date"))
        .select(
            "submission_id",
            "expiry_date",
            F.col("latest.submission_id").alias("latest_submission_id"),
            F.col("latest.expiry_date").alias("latest_expiry"),
        )
    )


def reminder_forecast(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN, days: int = 90
) -> DataFrame:
    """Forecast the number of items due per rule and day for `days` days, assuming no renewals."""
    submissions, investigators = scan_tables(
        spark, source, "irb_submissions", "investigators"
    )
    first_day = run.as_of
    last_day = run.as_of + timedelta(days - 1)

    def build_due_case(
        rule: Rule, expiry_column: str, is_pending: Column
    ) -> dict[str, Column]:
        return {
            "rule": F.lit(rule.name),
            "run_date": F.greatest(
                F.date_sub(expiry_column, rule.horizon), F.lit(first_day)
            ),
            "applies": is_pending
            & due_within(F.col(expiry_column), last_day, rule.horizon),
        }

    will_await_critical = awaits(NEEDS_ATTENTION) & (F.col(CRITICAL.flag) == 0)
    approval_cases = [
        build_due_case(NEEDS_ATTENTION, "expiry_date", awaits(NEEDS_ATTENTION)),
        build_due_case(CRITICAL, "expiry_date", awaits(CRITICAL) | will_await_critical),
    ]
    cert_cases = [
        build_due_case(
            rule,
            cert.expiry,
            (F.col(cert.expiry) >= first_day) & unsent_or_null(F.col(rule.flag(cert))),
        )
        for rule in CERTIFICATE_RULES
        for cert in rule.certificates
    ]
    reachable = investigators.filter(has_email_address())
    due_items = [
        unpivot_where(submissions, [], approval_cases),
        unpivot_where(reachable, [], cert_cases),
    ]
    # Add one row per rule and day so days with nothing due appear; the count subtracts it below.
    date_spine = create_literal_df(
        spark,
        [
            {"rule": rule.name, "run_date": day}
            for rule in DAILY_RULES
            for day in date_range(first_day, last_day)
        ],
        build_schema(rule=TEXT, run_date=DATE),
    )
    per_day = union_all([*due_items, date_spine]).groupBy("rule", "run_date")
    return per_day.agg((F.count("*") - 1).alias("due"))


def renewal_after_notice(spark: SparkSession, source: Location) -> DataFrame:
    """Join each approval notice to the first renewal filed on or after the notice date."""
    outbox, submissions = scan_tables(spark, source, "outbox", "irb_submissions")
    renewals = (
        submissions.filter(F.col("submission_type") == "Renewal")
        .groupBy(*PROJECT_BOARD_KEY, "submission_date")
        .agg(F.min("submission_id").alias("submission_id"))
        .withColumn("as_of", F.col("submission_date"))
    )
    notices = filter_notices(outbox, get_rule_names(TIERS))
    notices = notices.select(
        "message_id", "rule", "as_of", "expiry_date", *PROJECT_BOARD_KEY
    )
    in_time = F.col("submission_date") <= F.col("expiry_date")
    return as_of_join(
        notices, renewals, PROJECT_BOARD_KEY, "as_of", forward=True
    ).select(
        "message_id",
        "rule",
        "submission_id",
        F.datediff("submission_date", "as_of").alias("days_to_renewal"),
        F.coalesce(in_time, F.lit(False)).alias("in_time"),
    )


def _filter_due_in_any_tier(submissions: DataFrame, run: RunContext) -> DataFrame:
    return submissions.filter(any_of(is_due(tier, run.as_of) for tier in TIERS))
