"""Streaming jobs that queue reminders and set flags as records arrive.

The daily job still handles rows that become due only because time passes, and a long-running
stream must be restarted with each day's run date. Streams and daily jobs with the same output
deduplicate against the same outbox, so neither resends the other's notices.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.functions.predicates import unsent_or_null
from lapseguard.operators.columns import union_all
from lapseguard.operators.joins import lookup_join, anti_join
from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.plans.rules import (
    CERTIFICATE_RULES,
    NEEDS_ATTENTION,
    Rule,
    get_rule_names,
)
from lapseguard.reminders.approvals import (
    APPROVAL_KEY,
    approval_notices,
    filter_due_submissions,
)
from lapseguard.reminders.certificates import build_certificate_notices
from lapseguard.reminders.live_data import CONFIRMED, CONFIRMING_STREAM, load_live_table
from lapseguard.reminders.messages import (
    REMINDER_KEY,
    STREAM_RUN_NO,
    filter_notices,
    with_recipient_header,
)
from lapseguard.reminders.receipts import (
    resolve_flag_column,
    flag_delivered,
    with_flag_column,
)
from lapseguard.schemas import BIGINT, DATE, INT, TEXT, TIME, build_schema
from lapseguard.sources.scratch import materialize
from lapseguard.sources.workspace import Workspace
from lapseguard.streaming.keyed_table import KeyedTable
from lapseguard.streaming.running import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    deduplicate_stream,
)

_MERGED_BATCHES_KEY = "receipt batches in the table"
_CONFIRMATIONS_SCHEMA = build_schema(
    rule=TEXT,
    investigator_id=BIGINT,
    cert=TEXT,
    expiry_date=DATE,
    flag_value=INT,
    confirmed_at=TIME,
)


def stream_approval_notices(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Queue a first-tier notice as soon as a due submission arrives, once per approval."""
    workspace, run = Workspace(spark, source, output), replace(
        run, run_no=STREAM_RUN_NO
    )
    job = StreamJob(workspace, "approval_notices", pace)
    tier = replace(NEEDS_ATTENTION, distinct_recipients=True)
    contacts = workspace.source.table("projectemails")

    def process_batch(approvals: DataFrame, batch_id: int) -> None:
        # Switch to the main session: the joins rely on AQE, which stateful streams disable.
        new_approvals = materialize(approvals, spark).withColumn(
            "as_of", F.lit(run.as_of)
        )
        _queue_new_notices(
            workspace, approval_notices(new_approvals, contacts, tier, run), run, [tier]
        )

    due_submissions = filter_due_submissions(
        job.read("irb_submissions"), tier, run.as_of
    )
    job.run(deduplicate_stream(due_submissions.select(*APPROVAL_KEY)), process_batch)
    queued = filter_notices(workspace.outbox.read(), [tier.name])
    return with_recipient_header(queued).select(*APPROVAL_KEY, "recipients")


def stream_certificate_reminders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Queue first and final certificate reminders as investigator records arrive."""
    workspace, run = Workspace(spark, source, output), replace(
        run, run_no=STREAM_RUN_NO
    )
    job = StreamJob(workspace, "certificate_reminders", pace)

    def process_batch(investigators: DataFrame, batch_id: int) -> None:
        notices = [
            build_certificate_notices(investigators, rule, run)
            for rule in CERTIFICATE_RULES
        ]
        deduplicated = union_all(notices).dropDuplicates(["message_id"])
        _queue_new_notices(workspace, deduplicated, run, CERTIFICATE_RULES)

    job.run(job.read("investigators"), process_batch)
    queued = filter_notices(workspace.outbox.read(), get_rule_names(CERTIFICATE_RULES))
    key_cols = ["rule", "investigator_id", "cert", "expiry_date"]
    return with_recipient_header(queued).select(*key_cols, "recipients")


def stream_receipt_flags(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Set certificate flags as receipts arrive, and return when each was first confirmed.

    A batch writes only the flags that it confirms. `read_flagged_investigators` and the reminder
    jobs see them immediately; the full table is rewritten only when the stream has caught up.
    """
    workspace = Workspace(spark, source, output)
    job = StreamJob(workspace, CONFIRMING_STREAM, pace)
    confirmations = _open_confirmations_table(workspace)
    initial_state = confirmations.tables.adopt("investigators", workspace.source)
    confirmations.tables.publish({"investigators": initial_state})
    notices = filter_notices(workspace.source.table("outbox"))
    pending_flags = materialize(
        with_flag_column(notices, initial_state.rows, CERTIFICATE_RULES)
        .filter(~F.col("flag_value").eqNullSafe(1))
        .select(
            "message_id", "rule", "investigator_id", "cert", "expiry_date", "flag_value"
        )
    )

    def process_batch(receipts: DataFrame, batch_id: int) -> None:
        first_success = F.min("attempted_at").alias("confirmed_at")
        delivered = receipts.filter("ok").groupBy("message_id").agg(first_success)
        confirmed = materialize(
            materialize(delivered, spark).join(pending_flags, "message_id")
        )
        if not confirmed.isEmpty():
            confirmations.upsert(confirmed, batch_id)

    job.run(job.read("receipts"), process_batch)
    _merge_into_state(
        Workspace(spark, source, workspace.root), confirmations.tables.progress
    )
    return (
        confirmations.read()
        .filter(unsent_or_null(F.col("flag_value")))
        .groupBy(
            "investigator_id",
            resolve_flag_column(CERTIFICATE_RULES).alias("flag_column"),
        )
        .agg(F.min("confirmed_at").alias("confirmed_at"))
    )


def read_flagged_investigators(spark: SparkSession, output: str) -> DataFrame:
    """Read investigators with flags as of the last completed `stream_receipt_flags` batch."""
    confirmations = _open_confirmations_table(Workspace(spark, {}, output))
    initial_state = confirmations.tables.table("investigators")
    return flag_delivered(initial_state, confirmations.read(), CERTIFICATE_RULES)


def _open_confirmations_table(workspace: Workspace) -> KeyedTable:
    store = workspace.stream_tables(CONFIRMING_STREAM)
    return KeyedTable(
        store, _CONFIRMATIONS_SCHEMA, {"confirmed_at": F.min}, name=CONFIRMED
    )


def _merge_into_state(workspace: Workspace, progress: dict) -> None:
    """Write investigators with their confirmed flags, unless these batches are already merged."""
    if workspace.state.progress.get(_MERGED_BATCHES_KEY) != progress:
        flagged = load_live_table(workspace, "investigators")
        workspace.state.store(
            {"investigators": flagged}, {_MERGED_BATCHES_KEY: progress}
        )


def _queue_new_notices(
    workspace: Workspace, notices: DataFrame, run: RunContext, rules: Sequence[Rule]
) -> None:
    """Append notices to the outbox, skipping any already queued by a stream or a daily run.

    Deduplicating by ID is not enough: a restart may replay a batch with a later run date.
    """
    keys = [name for name in REMINDER_KEY if name in notices.columns]
    notices = materialize(notices, workspace.spark)
    existing = filter_notices(workspace.outbox.read(), get_rule_names(rules))
    duplicates = lookup_join(
        existing, notices.select(keys), keys, "left_semi", nulls_match=keys
    )
    workspace.outbox.append(
        anti_join(notices, duplicates, keys, nulls_match=keys), [run.as_of]
    )
