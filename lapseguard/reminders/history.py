"""Jobs that process the mail history: the `outbox` and `receipts` input tables.

Each job writes to its `output` location and is idempotent when rerun against the same location.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.functions.dates import log_timestamp
from lapseguard.operators.changes import update_by_key
from lapseguard.operators.columns import union_all
from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.plans.rules import (
    CERT_FIRST,
    CERTIFICATE_RULES,
    TIERS,
    CertificateRule,
    Rule,
    get_rule_names,
)
from lapseguard.reminders import certificates, events, receipts
from lapseguard.reminders.jobs import read_run_messages
from lapseguard.reminders.live_data import load_live_table
from lapseguard.reminders.messages import (
    REMINDER_KEY,
    build_heartbeat_header,
    heartbeats,
    filter_notices,
    with_recipient_header,
)
from lapseguard.sources.readers import Location, scan_tables
from lapseguard.sources.scratch import materialize
from lapseguard.sources.workspace import Workspace

_EXAMPLE_RETRY = EXAMPLE_RUN.on(EXAMPLE_RUN.as_of - timedelta(1))


def apply_certificate_receipts(
    spark: SparkSession, source: Location, output: str | None = None
) -> DataFrame:
    """Flag the certificate reminders that the mail history shows as delivered."""
    workspace = Workspace(spark, source, output)
    delivered_df = _get_historical_deliveries(workspace, CERTIFICATE_RULES)
    investigators = load_live_table(workspace, "investigators")
    flagged_df = receipts.flag_delivered(investigators, delivered_df, CERTIFICATE_RULES)
    stored_df = workspace.state.store_table("investigators", flagged_df)
    return stored_df.select(
        "investigator_id", *receipts.get_flag_columns(CERTIFICATE_RULES)
    )


def apply_approval_receipts(
    spark: SparkSession, source: Location, output: str | None = None
) -> DataFrame:
    """Advance the approvals whose own notice was delivered, and return the rows that changed."""
    workspace = Workspace(spark, source, output)
    submissions = load_live_table(workspace, "irb_submissions")
    delivered_df = _get_historical_deliveries(workspace, TIERS)
    changes = materialize(
        receipts.compute_status_updates(submissions, delivered_df, TIERS)
    )
    updated_df = update_by_key(submissions, changes, ["submission_id"])
    workspace.state.store_table("irb_submissions", updated_df)
    return changes


def outbox_append(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = _EXAMPLE_RETRY,
    rule: CertificateRule = CERT_FIRST,
) -> DataFrame:
    """Import the mail history, retry one of its runs, and return the messages that were missing.

    Historical message IDs were generated externally, so notices are deduplicated by business key.
    """
    workspace = Workspace(spark, source, output)
    history = workspace.table("outbox")
    run_dates = [run.as_of]
    workspace.outbox.append_new(history)
    notices = certificates.build_certificate_notices(
        load_live_table(workspace, "investigators"), rule, run
    )
    workspace.outbox.append_new(notices, run_dates, match_on=["kind", *REMINDER_KEY])
    new_notices = with_recipient_header(
        filter_notices(read_run_messages(workspace, run, [rule]))
    )
    return new_notices.select(
        "investigator_id", "cert", "expiry_date", "as_of", "recipients", "message_id"
    )


def run_log_append(
    spark: SparkSession, source: Location, output: str | None = None
) -> DataFrame:
    """Append queued, sent and failed events from the mail history to the run log."""
    workspace = Workspace(spark, source, output)
    outbox, attempts = scan_tables(spark, workspace, "outbox", "receipts")
    event_dfs = [
        events.build_queued_events(outbox),
        events.build_attempt_events(outbox, attempts),
    ]
    workspace.run_log.append_new(union_all(event_dfs))
    logged_text = log_timestamp(F.col("logged_at")).alias("logged_text")
    return workspace.run_log.read().select(
        "message_id", "rule", "event", "logged_at", logged_text, "recipients", "error"
    )


def heartbeat_if_none_delivered(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
) -> DataFrame:
    """Queue a heartbeat for each past certificate run with no deliveries and no heartbeat yet."""
    workspace = Workspace(spark, source, output)
    outbox, attempts = scan_tables(spark, workspace, "outbox", "receipts")
    messages = outbox.filter(F.col("rule").isin(get_rule_names(CERTIFICATE_RULES)))
    runs = materialize(receipts.count_deliveries_per_run(messages, attempts))
    has_no_deliveries = F.col("delivered") == 0
    workspace.outbox.append_new(
        heartbeats(runs.filter(has_no_deliveries & (F.col("heartbeats") == 0)), run)
    )
    summary_df = runs.withColumn(
        "heartbeat_to", F.when(has_no_deliveries, build_heartbeat_header(run))
    )
    return summary_df.drop("heartbeats")


def retry_queue(
    spark: SparkSession, source: Location, output: str | None = None
) -> DataFrame:
    """Write undelivered notices to the retry queue."""
    workspace = Workspace(spark, source, output)
    undelivered_df = receipts.get_undelivered_notices(
        *scan_tables(spark, workspace, "outbox", "receipts")
    )
    return workspace.findings.store_table("retry_queue", undelivered_df).select(
        "message_id",
        "rule",
        "as_of",
        "state",
        "attempts",
        "last_attempt_at",
        "last_error",
    )


def _get_historical_deliveries(
    workspace: Workspace, rules: Sequence[Rule]
) -> DataFrame:
    outbox, attempts = workspace.tables(["outbox", "receipts"]).values()
    return receipts.filter_delivered_notices(outbox, attempts, get_rule_names(rules))
