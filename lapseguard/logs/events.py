"""Reconstruct events, runs and failures from the text logs.

Interpreting a line often requires its neighbouring lines. A single log file can be very large, so
files are processed in blocks to avoid sorting a whole file in one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.functions.text import regexp_extract_or_null
from lapseguard.logs.lines import (
    LINE_KEY,
    TIMED_EVENTS,
    UNTIMED_EVENTS,
    parse_date_field,
    error_signature,
    parse_event_type,
    field,
    with_nearest_values,
    parse_event_time,
)
from lapseguard.operators.columns import alias_columns
from lapseguard.plans.rules import CERTIFICATES
from lapseguard.sources.readers import Location, scan_table
from lapseguard.sources.workspace import Workspace


def log_import(
    spark: SparkSession, source: Location, output: str | None = None
) -> DataFrame:
    """Write parsed events to the typed table `log_events` and unparsed lines to `log_leftovers`.

    Missing timestamps are forward-filled from the nearest preceding timestamped event.
    """
    workspace = Workspace(spark, source, output)
    line = F.col("line")
    parsed_time = F.col("own_time")
    lines = workspace.table("log_lines").select(*LINE_KEY, line)
    lines = lines.withColumn("own_time", parse_event_time(line))
    is_event = (
        parsed_time.isNotNull() | parse_event_type(line, *UNTIMED_EVENTS).isNotNull()
    )
    events = with_nearest_values(
        lines.filter(is_event), before={"earlier_time": parsed_time}
    ).select(
        *LINE_KEY,
        parse_event_type(line, *TIMED_EVENTS, *UNTIMED_EVENTS).alias("event"),
        F.coalesce(parsed_time, "earlier_time").alias("logged_at"),
        field(line, "to").alias("recipients"),
        *[
            field(line, key).alias(key)
            for key in ("project", "regbody", "name", "cert", "error")
        ],
        parse_date_field(line, "expiry").alias("expiry_date"),
    )
    unparsed_lines = lines.filter(~is_event).drop("own_time").distinct()
    return workspace.state.store(
        {"log_events": events, "log_leftovers": unparsed_lines}
    )["log_events"]


def log_run_summary(spark: SparkSession, source: Location) -> DataFrame:
    """Return the event counts and outcome of each run, from one STARTED line to the next."""
    event = F.col("event")
    event_types = (*TIMED_EVENTS, "FLAGGED")
    rule = regexp_extract_or_null(F.col("line"), r"(?s), rule: (.*?), horizon: ").alias(
        "rule"
    )
    run_start = F.when(
        event == "STARTED", F.struct(F.col("line_no").alias("start_line"), rule)
    )
    lines = _event_lines(spark, source, *event_types).select(
        *LINE_KEY, event, run_start.alias("start")
    )
    counts = {name.lower(): F.count_if(event == name) for name in event_types}
    outcome = (
        F.when(counts["aborted"] > 0, "aborted")
        .when((counts["failed"] > 0) & (counts["sent"] == 0), "all_failed")
        .when(counts["failed"] > 0, "partial")
        .when(counts["sent"] > 0, "sent")
        .when(counts["idle"] > 0, "idle")
        .otherwise("incomplete")
    )
    return (
        with_nearest_values(lines, before={"run": F.col("start")})
        .withColumn("run", F.coalesce("start", "run"))
        .filter(F.col("run").isNotNull())
        .groupBy("log_file", "run.start_line", "run.rule")
        .agg(*alias_columns(counts), outcome.alias("outcome"))
        .drop("started", "aborted", "idle")
    )


def log_unflagged_sends(spark: SparkSession, source: Location) -> DataFrame:
    """Find certificate reminders logged as sent but not flagged, which a later run would resend."""
    line, event = F.col("line"), F.col("event")
    cert_pattern = "|".join(certificate.name for certificate in CERTIFICATES)
    queued_pattern = rf"\AQUEUED, cert: ({cert_pattern}), id: ([0-9]{{1,18}}), to: "
    lines = _event_lines(spark, source, "STARTED", "QUEUED", "SENT", "FLAGGED").select(
        *LINE_KEY,
        event,
        regexp_extract_or_null(line, queued_pattern, 1).alias("cert"),
        regexp_extract_or_null(line, queued_pattern, 2)
        .cast("bigint")
        .alias("investigator_id"),
    )
    event_details = F.struct(event, "cert", "investigator_id")
    return (
        with_nearest_values(
            lines, before={"previous": event_details}, after={"next": event}
        )
        .filter((event == "SENT") & (F.col("previous.event") == "QUEUED"))
        .filter(~F.col("next").eqNullSafe("FLAGGED"))
        .select(*LINE_KEY, "previous.cert", "previous.investigator_id")
    )


def log_error_signatures(spark: SparkSession, source: Location) -> DataFrame:
    """Group failures by error signature, with the length of the longest indented stack trace."""
    line = F.col("line")
    line_header = F.col("own_head")
    is_failure = parse_event_type(line, "FAILED", "ABORTED").isNotNull()
    signature = F.when(is_failure, error_signature(line)).alias("signature")
    header_expr = F.when(
        ~line.startswith("  "),
        F.struct("line_no", is_failure.alias("fails"), signature),
    )
    lines = scan_table(spark, source, "log_lines").select(
        *LINE_KEY, header_expr.alias("own_head")
    )
    return (
        with_nearest_values(lines, before={"head": line_header})
        .withColumn("head", F.coalesce(line_header, "head"))
        .filter("head.fails")
        .groupBy("log_file", "head.line_no", "head.signature")
        .agg(F.count_if(line_header.isNull()).alias("trace"))
        .groupBy("signature")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("log_file").alias("files"),
            F.max("trace").alias("longest_trace"),
        )
    )


def _event_lines(spark: SparkSession, source: Location, *event_types: str) -> DataFrame:
    lines = scan_table(spark, source, "log_lines")
    parsed_lines = lines.withColumn(
        "event", parse_event_type(F.col("line"), *event_types)
    )
    return parsed_lines.filter(F.col("event").isNotNull())
