"""Individual steps that derive escalation notices and status updates from submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.functions.dates import days_until, due_within
from lapseguard.operators.changes import update_where
from lapseguard.operators.columns import union_all
from lapseguard.operators.joins import semi_join
from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.plans.rules import CRITICAL, NEEDS_ATTENTION, TIERS
from lapseguard.reminders import approvals
from lapseguard.reminders.approvals import APPROVAL_KEY
from lapseguard.reminders.messages import with_recipient_header
from lapseguard.reminders.monitoring import count_eligible_per_run
from lapseguard.reminders.previews import due_contact_scan
from lapseguard.sources.readers import Location, scan_table

_CRITICAL_CONTACTS_QUERY = """
    SELECT s.project, s.regbody, s.expiry_date, s.needsattentionsent, c.emailaddress
    FROM {irb_submissions} s JOIN {projectemails} c ON c.project = s.project
    WHERE s.expirystatus = 'Needs Attention' AND s.criticalsent = 0
      AND s.expiry_date <= CAST('$cutoff' AS DATE)
"""


def submission_days_left(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Compute the days until expiry for each submission."""
    days_left = days_until(F.col("expiry_date"), run.as_of).alias("days_left")
    return _read_submissions(spark, source).select("submission_id", days_left)


def submissions_within_horizon(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Return submissions that match the first tier's date filter, ignoring status."""
    is_within_horizon = due_within(
        F.col("expiry_date"), run.as_of, NEEDS_ATTENTION.horizon
    )
    return (
        _read_submissions(spark, source)
        .filter(is_within_horizon)
        .select("submission_id", "expiry_date")
    )


def submissions_awaiting_notice(spark: SparkSession, source: Location) -> DataFrame:
    """Return submissions that match the first tier's status filter, ignoring the expiry date."""
    pending_df = _read_submissions(spark, source).filter(
        approvals.awaits(NEEDS_ATTENTION)
    )
    return pending_df.select("submission_id", "expiry_date")


def critical_contacts_by_sql(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Join critical-tier submissions to their contacts with a SQL query run by the source."""
    return due_contact_scan(
        spark, source, run, _CRITICAL_CONTACTS_QUERY, CRITICAL.horizon
    )


def critical_contacts(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Return the contacts to notify for each submission due in the critical tier."""
    due_df = _read_critical_submissions(spark, source, run).select(
        "project", "submission_id"
    )
    return due_df.join(
        _read_contacts(spark, source).select("project", "emailaddress"), "project"
    )


def critical_notice_keys(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Aggregate critical-tier submissions into notices, before the recipient lookup."""
    return approvals.aggregate_notices(
        _read_critical_submissions(spark, source, run), CRITICAL
    ).drop("as_of")


def critical_contact_lists(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Collect the recipients for each project with a critical-tier notice due."""
    contacts_df = semi_join(
        _read_contacts(spark, source),
        _read_critical_submissions(spark, source, run),
        ["project"],
    )
    return with_recipient_header(approvals.collect_recipients(contacts_df))


def critical_notice_recipients(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Add recipients to each critical-tier notice, listing them once per submission."""
    notices_df = critical_notice_keys(spark, source, run)
    return with_recipient_header(
        approvals.lookup_recipients(notices_df, _read_contacts(spark, source), CRITICAL)
    )


def critical_send_order(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Number the approvals due in the critical tier in send order, most urgent first."""
    return approvals.order_approvals(
        _read_critical_submissions(spark, source, run).select(*APPROVAL_KEY).distinct()
    )


def quiet_tiers(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Flag the tiers that have no recipients to notify, based on the current table state."""
    tables = _read_submissions(spark, source), _read_contacts(spark, source)
    counts_df = count_eligible_per_run(*tables, TIERS, [run.as_of])
    return counts_df.select("rule", (F.col("with_contacts") == 0).alias("is_empty"))


def statuses_after_first_tier(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Return the status each submission would have after the first-tier notices are sent."""
    tier = NEEDS_ATTENTION
    is_due = approvals.is_due(tier, run.as_of)
    updates = approvals.get_tier_updates(tier)
    updated_df = update_where(_read_submissions(spark, source), is_due, updates)
    return updated_df.select("submission_id", *updates)


def escalation_moves(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Return the submissions each tier escalates; one may pass both tiers on the same day."""
    tables = _read_submissions(spark, source), _read_contacts(spark, source)
    return union_all(
        df.select("submission_id", F.lit(tier.name).alias("rule"))
        for tier, df in approvals.escalate(*tables, TIERS, run.as_of).taken.items()
    )


def _read_submissions(spark: SparkSession, source: Location) -> DataFrame:
    return scan_table(spark, source, "irb_submissions")


def _read_contacts(spark: SparkSession, source: Location) -> DataFrame:
    return scan_table(spark, source, "projectemails")


def _read_critical_submissions(
    spark: SparkSession, source: Location, run: RunContext
) -> DataFrame:
    return approvals.filter_due_submissions(
        _read_submissions(spark, source), CRITICAL, run.as_of
    )
