"""Named entry points for the reminder jobs.

Each takes the location of the input tables and an `output` location. A later call with the same
output rereads the input and reuses the stored reminder state.
"""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.plans.rules import (
    CERT_FINAL,
    CERT_FIRST,
    CERTIFICATE_RULES,
    CRITICAL,
    DAILY_RULES,
    NEEDS_ATTENTION,
    TIERS,
    CertificateRule,
    EscalationTier,
    Rule,
)
from lapseguard.reminders import approvals, certificates, digests, receipts
from lapseguard.reminders.approvals import APPROVAL_KEY
from lapseguard.reminders.catch_up import catch_up
from lapseguard.reminders.jobs import (
    RuleOutcome,
    TableRun,
    read_run_messages,
    run_rules,
)
from lapseguard.reminders.live_data import load_live_table
from lapseguard.reminders.messages import (
    build_heartbeat_header,
    heartbeats,
    filter_notices,
    with_recipient_header,
)
from lapseguard.reminders.monitoring import count_eligible_per_run
from lapseguard.schemas import BIGINT, DATE, TEXT, build_schema
from lapseguard.session import create_literal_df
from lapseguard.sources.readers import Location
from lapseguard.sources.scratch import materialize
from lapseguard.sources.workspace import Workspace

_OUTCOMES_SCHEMA = build_schema(
    rule=TEXT, as_of=DATE, notices=BIGINT, rows_updated=BIGINT
)


def needs_attention_notices(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
    rule: EscalationTier = NEEDS_ATTENTION,
) -> DataFrame:
    """Notify project contacts of approvals expiring within 61 days and escalate the approvals."""
    return _run_single_rule(
        Workspace(spark, source, output), rule, run, [*APPROVAL_KEY, *rule.split_by]
    )


def critical_notices(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
    rule: EscalationTier = CRITICAL,
) -> DataFrame:
    """Queue notices for escalated approvals expiring within 31 days and mark them critical."""
    return _run_single_rule(
        Workspace(spark, source, output), rule, run, [*APPROVAL_KEY, *rule.split_by]
    )


def certificate_reminders(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
    rule: CertificateRule = CERT_FIRST,
) -> DataFrame:
    """Send investigators one reminder for each certificate expiring within 30 days."""
    key_cols = ["investigator_id", "cert", "expiry_date"]
    return _run_single_rule(Workspace(spark, source, output), rule, run, key_cols)


def certificate_final_reminders(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
    rule: CertificateRule = CERT_FINAL,
) -> DataFrame:
    """Send a final reminder for certificates expiring within 7 days, even without a first one."""
    return certificate_reminders(spark, source, output, run, rule)


def daily_reminder_run(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
    rules: Sequence[Rule] = DAILY_RULES,
    await_receipts: bool = False,
) -> DataFrame:
    """Run all reminder rules for one day with a shared outbox and log, and summarize each rule."""
    outcomes = run_rules(Workspace(spark, source, output), rules, run, await_receipts)
    return _outcomes_to_df(spark, outcomes).select(
        "rule", "notices", "rows_updated", (F.col("notices") == 0).alias("heartbeat")
    )


def missed_days_catch_up(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
    last_day: date | None = None,
    days_per_step: int = 1,
) -> DataFrame:
    """Backfill escalation runs from the run date through `last_day` (one week by default)."""
    last_day = last_day or run.as_of + timedelta(6)
    outcomes = catch_up(
        Workspace(spark, source, output), TIERS, run, last_day, days_per_step
    )
    return _outcomes_to_df(spark, outcomes).select(
        "as_of", "rule", "notices", F.col("rows_updated").alias("advanced")
    )


def escalation_restart(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
) -> DataFrame:
    """Simulate crash recovery: interrupt an escalation run, restart it and count the notices.

    The first attempt completes the first tier and stops at the worst-case point, with the second
    tier's notices queued but its statuses not persisted. The retry recovers from the output alone.
    """
    interrupted_workspace = Workspace(spark, source, output)
    first_attempt = TableRun(interrupted_workspace, "irb_submissions", TIERS, run)
    first_attempt.queue(NEEDS_ATTENTION)
    first_attempt.store()
    first_attempt.queue(CRITICAL)

    workspace = Workspace(spark, source, interrupted_workspace.root)
    run_rules(workspace, TIERS, run)
    notices = filter_notices(read_run_messages(workspace, run, TIERS))
    return notices.groupBy("rule", *APPROVAL_KEY).agg(F.count("*").alias("messages"))


def notify_once(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
) -> DataFrame:
    """Run the first certificate reminder twice in a day and again the next, and list its notices.

    Flags persist in the stored table, so each certificate appears in at most one run.
    """
    workspace = Workspace(spark, source, output)
    today = run.as_of
    tomorrow = run.as_of + timedelta(1)
    for run_no, day in enumerate([today, today, tomorrow], 1):
        run_rules(workspace, [CERT_FIRST], run.on(day, run_no))
    notices = filter_notices(
        workspace.outbox.read([today, tomorrow]), [CERT_FIRST.name]
    )
    return notices.select("investigator_id", "cert", "run_no", "expiry_date")


def escalate_approvals(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
) -> DataFrame:
    """Persist the status updates of both escalation tiers without queueing messages."""
    workspace = Workspace(spark, source, output)
    submissions, contacts = _load_submissions_and_contacts(workspace)
    escalated = approvals.escalate(submissions, contacts, TIERS, run.as_of).submissions
    stored = workspace.state.store_table("irb_submissions", escalated)
    return stored.select(
        "submission_id", "expirystatus", *[tier.flag for tier in TIERS]
    )


def certificate_flag_update(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
) -> DataFrame:
    """Persist the flag updates of both certificate rules without queueing messages."""
    workspace = Workspace(spark, source, output)
    investigators = load_live_table(workspace, "investigators")
    for rule in CERTIFICATE_RULES:
        investigators = certificates.flag_due(investigators, rule, run.as_of)
    stored = workspace.state.store_table("investigators", investigators)
    return stored.select(
        "investigator_id", *receipts.get_flag_columns(CERTIFICATE_RULES)
    )


def heartbeat_if_none_due(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Queue a heartbeat for each tier and run date with no contacts to notify.

    `run_dates` defaults to January 1 of the run's year and of the seven preceding years.
    """
    run_dates = run_dates or [
        date(run.as_of.year - offset, 1, 1) for offset in range(8)
    ]
    run_dates = sorted(set(run_dates))
    workspace = Workspace(spark, source, output)
    submissions, contacts = _load_submissions_and_contacts(workspace)
    run_counts = materialize(
        count_eligible_per_run(submissions, contacts, TIERS, run_dates)
    )
    is_empty_run = F.col("with_contacts") == 0
    workspace.outbox.append_new(
        heartbeats(run_counts.filter(is_empty_run), run), run_dates
    )
    return run_counts.withColumn(
        "heartbeat_to", F.when(is_empty_run, build_heartbeat_header(run))
    )


def recipient_digest(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
) -> DataFrame:
    """Queue one digest per email address, covering all of its due approvals and certificates.

    `digests.read_digest_items` lists those approvals and certificates by the digest's `message_id`.
    """
    workspace = Workspace(spark, source, output)
    tables = *_load_submissions_and_contacts(workspace), load_live_table(
        workspace, "investigators"
    )
    return digests.queue_digests(workspace, *tables, run)


def _load_submissions_and_contacts(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    return load_live_table(workspace, "irb_submissions"), workspace.source.table(
        "projectemails"
    )


def _run_single_rule(
    workspace: Workspace, rule: Rule, run: RunContext, key_cols: Sequence[str]
) -> DataFrame:
    run_rules(workspace, [rule], run)
    messages = with_recipient_header(read_run_messages(workspace, run, [rule]))
    return messages.select("kind", *key_cols, "recipients", "subject", "body")


def _outcomes_to_df(spark: SparkSession, outcomes: Sequence[RuleOutcome]) -> DataFrame:
    return create_literal_df(
        spark, [asdict(outcome) for outcome in outcomes], _OUTCOMES_SCHEMA
    )
