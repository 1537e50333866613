"""Incrementally maintained mail delivery tables, built from the receipts stream."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.functions.dates import hour_start, time_slot
from lapseguard.operators.columns import alias_columns, filter_not_null, union_all
from lapseguard.operators.joins import lookup_join
from lapseguard.schemas import BIGINT, BOOLEAN, TEXT, TIME, build_schema
from lapseguard.sources.scratch import materialize
from lapseguard.sources.workspace import Workspace
from lapseguard.streaming.keyed_table import KeyedTable
from lapseguard.streaming.running import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    deduplicate_stream,
    filter_by_batch_keys,
)

_STATUS = "message_status"
_WINDOWS = "delivery_windows"
_ALERTS = "unconfirmed_messages"


def stream_message_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each message's delivery status. Any success takes precedence over failures."""
    workspace = Workspace(spark, source, output)
    job = StreamJob(workspace, _STATUS, pace)
    ok = F.col("ok")
    attempted_at = F.col("attempted_at")
    attempts = _deduplicate_receipts(job.read("receipts")).select(
        "message_id",
        ok,
        F.lit(1).cast("bigint").alias("attempts"),
        attempted_at.alias("last_attempt_at"),
        F.when(ok, attempted_at).alias("delivered_at"),
    )
    job.run(attempts, _open_status_table(workspace).upsert)
    return read_message_status(spark, workspace.root)


def read_message_status(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of `stream_message_status` as of its last completed batch."""
    ok = F.col("ok")
    status = (
        F.when(ok, "delivered").when(~ok, "failed").otherwise("unknown").alias("status")
    )
    statuses = _open_status_table(Workspace(spark, {}, output)).read()
    return statuses.select(
        "message_id", status, "attempts", "last_attempt_at", "delivered_at"
    )


def stream_delivery_windows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain counts of attempts, successes and failures per rule and clock hour."""
    workspace = Workspace(spark, source, output)
    job = StreamJob(workspace, _WINDOWS, pace)
    hourly_table = _open_hourly_counts_table(workspace)
    message_rules = workspace.table("outbox").select("message_id", "rule")
    ok = F.col("ok")
    counts = {
        "attempts": F.count("*"),
        "succeeded": F.count_if(ok),
        "failed": F.count_if(~ok),
    }

    def process_batch(receipts: DataFrame, batch_id: int) -> None:
        hour = hour_start(F.col("attempted_at")).alias("hour_start")
        # Switch to the main session: the joins rely on AQE, which stateful streams disable.
        batch = materialize(
            receipts.groupBy("message_id", hour).agg(*alias_columns(counts)), spark
        )
        keys = ["message_id"]
        hourly_table.upsert(
            lookup_join(batch, filter_by_batch_keys(batch, message_rules, keys), keys),
            batch_id,
        )

    job.run(
        _deduplicate_receipts(filter_not_null(job.read("receipts"), ["attempted_at"])),
        process_batch,
    )
    return hourly_table.read()


def read_delivery_windows(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of `stream_delivery_windows` as of its last completed batch."""
    return _open_hourly_counts_table(Workspace(spark, {}, output)).read()


def stream_unconfirmed_messages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    patience_minutes: int = 60,
) -> DataFrame:
    """Maintain alerts for messages not delivered within `patience_minutes` of being queued.

    A new message starts as `silent`. A receipt for an attempt within the deadline changes that to
    `failed` or clears the alert, even if the receipt arrives days late or before the message.
    """
    workspace = Workspace(spark, source, output)
    job = StreamJob(workspace, _ALERTS, pace)
    results = _get_results_within_deadline(
        job.read("outbox"), job.read("receipts"), patience_minutes
    )
    job.run(results, _open_alert_results_table(workspace).upsert)
    return read_unconfirmed_messages(spark, workspace.root)


def read_unconfirmed_messages(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts from `stream_unconfirmed_messages` as of its last completed batch."""
    reason = F.when(F.col("ok").isNull(), "silent").otherwise("failed")
    alerts = (
        _open_alert_results_table(Workspace(spark, {}, output))
        .read()
        .filter(~F.col("ok").eqNullSafe(True))
    )
    return alerts.withColumn("reason", reason).drop("ok")


def _open_status_table(workspace: Workspace) -> KeyedTable:
    schema = build_schema(
        message_id=TEXT,
        ok=BOOLEAN,
        attempts=BIGINT,
        last_attempt_at=TIME,
        delivered_at=TIME,
    )
    aggregations = {
        "ok": F.max,
        "attempts": F.sum,
        "last_attempt_at": F.max,
        "delivered_at": F.min,
    }
    return KeyedTable(workspace.stream_tables(_STATUS), schema, aggregations)


def _open_hourly_counts_table(workspace: Workspace) -> KeyedTable:
    count_cols = ["attempts", "succeeded", "failed"]
    schema = build_schema(
        rule=TEXT, hour_start=TIME, **dict.fromkeys(count_cols, BIGINT)
    )
    return KeyedTable(
        workspace.stream_tables(_WINDOWS), schema, dict.fromkeys(count_cols, F.sum)
    )


def _open_alert_results_table(workspace: Workspace) -> KeyedTable:
    schema = build_schema(message_id=TEXT, rule=TEXT, queued_at=TIME, ok=BOOLEAN)
    return KeyedTable(workspace.stream_tables(_ALERTS), schema, {"ok": F.max})


def _deduplicate_receipts(receipts: DataFrame) -> DataFrame:
    """Deduplicate receipts, hashing the error text to 16 bytes to keep streaming state small."""
    error_digest = F.unhex(F.md5("error")).alias("error_digest")
    return deduplicate_stream(
        receipts.select("message_id", "ok", "attempted_at", error_digest)
    )


def _get_results_within_deadline(
    outbox: DataFrame, receipts: DataFrame, timeout_minutes: int
) -> DataFrame:
    """Return messages with the maximum `ok` seen so far within their deadline, or null if none.

    A stream-stream join would keep every receipt for a message under one state key. Instead, time
    is bucketed into slots as long as the timeout. A timeout window covers the end of one slot and
    the start of the next, so state only needs each slot's first and last success and failure.
    """
    ok = F.col("ok")
    attempted_at = F.col("attempted_at")
    queued_at = F.col("queued_at")
    first_slot = time_slot(queued_at, timeout_minutes)
    message_slots = outbox.withColumn(
        "slot", F.explode(F.array(first_slot, first_slot + 1))
    )
    attempts = filter_not_null(receipts, ["ok", "attempted_at"])
    streams = [
        message_slots.select("message_id", "slot", "rule", queued_at),
        attempts.select(
            "message_id",
            time_slot(attempted_at, timeout_minutes).alias("slot"),
            ok,
            attempted_at,
        ),
    ]

    def any_within_deadline(condition: Column) -> Column:
        attempt_times = F.when(condition, attempted_at)
        start = F.max(queued_at)
        end = start + F.lit(timedelta(minutes=timeout_minutes))
        return F.min(attempt_times).between(start, end) | F.max(attempt_times).between(
            start, end
        )

    return (
        union_all(streams)
        .groupBy("message_id", "slot")
        .agg(
            F.max("rule").alias("rule"),
            F.max(queued_at).alias("queued_at"),
            F.when(any_within_deadline(ok), True)
            .when(any_within_deadline(~ok), False)
            .alias("ok"),
        )
        .filter(queued_at.isNotNull())
        .drop("slot")
    )
