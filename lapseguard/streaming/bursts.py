"""Detect mail outages by sessionizing failed attempts into bursts per error code.

Spark's session windows would skew a dominant error code into one task, cannot count distinct
messages in a stream, and need a watermark that drops late rows. Instead, time is bucketed into
slots as long as the session gap. Failures in one slot always belong to the same burst, so only
slots need sorting, and their number is bounded by the time range. Each micro-batch recomputes
counts only for the bursts it affects.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapseguard.functions.dates import time_slot
from lapseguard.functions.text import regexp_extract_or_null, stable_id
from lapseguard.operators.columns import union_all
from lapseguard.operators.joins import lookup_join
from lapseguard.schemas import BIGINT, DATE, TEXT, TIME, build_schema
from lapseguard.session import create_literal_df
from lapseguard.sources.ledger import Ledger
from lapseguard.sources.scratch import materialize
from lapseguard.sources.snapshots import Snapshots
from lapseguard.sources.workspace import Workspace
from lapseguard.streaming.running import AVAILABLE_NOW, Pace, StreamJob

_STREAM_NAME = "failure_bursts"
_BURST_KEY = ["error_code", "started_at", "ended_at"]
_BURSTS_SCHEMA = build_schema(
    error_code=TEXT, started_at=TIME, ended_at=TIME, failures=BIGINT, messages=BIGINT
)
_FAILURES_SCHEMA = build_schema(
    failure_id=TEXT, message_id=TEXT, error_code=TEXT, attempted_at=TIME, week=DATE
)


def stream_failure_bursts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    gap_minutes: int = 10,
    min_failures: int = 3,
) -> DataFrame:
    """Incrementally maintain the failure bursts table. A late failure may merge two bursts."""
    job = StreamJob(Workspace(spark, source, output), _STREAM_NAME, pace)
    history = Ledger(
        spark, f"{job.root}/failures", _FAILURES_SCHEMA, "failure_id", "week"
    )

    def process_batch(failures: DataFrame, batch_id: int) -> None:
        bursts = materialize(
            _extend_bursts(_load_bursts(job.tables), failures, gap_minutes)
        )
        affected = bursts.filter("touched").select(_BURST_KEY)
        if weeks := _collect_spanned_weeks(affected):
            history.append_new(failures.distinct(), weeks)
            recomputed = _recompute_burst_counts(
                affected, history.read(weeks), gap_minutes
            )
            unchanged = bursts.filter(~F.col("touched")).select(_BURSTS_SCHEMA.names)
            job.tables.store_table("bursts", unchanged.unionByName(recomputed))

    job.run(_failures(job.read("receipts")), process_batch)
    return read_failure_bursts(spark, job.workspace.root, min_failures)


def read_failure_bursts(
    spark: SparkSession, output: str, min_failures: int = 3
) -> DataFrame:
    """Read the output of `stream_failure_bursts` as of its last completed batch."""
    bursts = _load_bursts(Workspace(spark, {}, output).stream_tables(_STREAM_NAME))
    return bursts.filter(F.col("failures") >= min_failures)


def _load_bursts(store: Snapshots) -> DataFrame:
    return (
        store.load("bursts")
        if "bursts" in store
        else create_literal_df(store.spark, [], _BURSTS_SCHEMA)
    )


def _failures(receipts: DataFrame) -> DataFrame:
    error = F.col("error")
    attempted_at = F.col("attempted_at")
    return receipts.filter(~F.col("ok") & attempted_at.isNotNull()).select(
        stable_id(F.col("message_id"), error, attempted_at).alias("failure_id"),
        "message_id",
        F.coalesce(
            regexp_extract_or_null(error, r"\A([0-9]{3})"), F.lit("other")
        ).alias("error_code"),
        attempted_at,
        _week_start("attempted_at").alias("week"),
    )


def _extend_bursts(
    bursts: DataFrame, failures: DataFrame, gap_minutes: int
) -> DataFrame:
    """Merge new failures into the burst intervals. Counts are valid only where not `touched`."""
    slot = time_slot(F.col("attempted_at"), gap_minutes).alias("slot")
    slots = failures.groupBy("error_code", slot).agg(
        F.min("attempted_at").alias("started_at"),
        F.max("attempted_at").alias("ended_at"),
    )
    window = Window.partitionBy("error_code").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_burst_start = F.col("started_at") > prev_max_end + F.lit(
        timedelta(minutes=gap_minutes)
    )
    return (
        union_all([bursts, slots])
        .withColumn("opens", is_burst_start)
        .withColumn("burst", F.count_if("opens").over(window))
        .groupBy("error_code", "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.max("failures").alias("failures"),
            F.max("messages").alias("messages"),
            (F.count("slot") > 0).alias("touched"),
        )
    )


def _week_start(timestamp_col: str) -> Column:
    return F.trunc(F.col(timestamp_col).cast("date"), "week")


def _collect_spanned_weeks(bursts: DataFrame) -> list[date]:
    weeks = F.sequence(
        _week_start("started_at"), _week_start("ended_at"), F.expr("INTERVAL 7 DAYS")
    )
    return sorted(
        week for (week,) in bursts.select(F.explode(weeks)).distinct().collect()
    )


def _recompute_burst_counts(
    bursts: DataFrame, failures: DataFrame, gap_minutes: int
) -> DataFrame:
    first_slot, last_slot = (
        time_slot(F.col(name), gap_minutes) for name in ("started_at", "ended_at")
    )
    burst_slots = bursts.withColumn(
        "slot", F.explode(F.sequence(first_slot, last_slot))
    )
    failures_with_slot = failures.withColumn(
        "slot", time_slot(F.col("attempted_at"), gap_minutes)
    )
    return (
        lookup_join(failures_with_slot, burst_slots, ["error_code", "slot"], "inner")
        .groupBy(_BURST_KEY)
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("message_id").alias("messages"),
        )
    )
