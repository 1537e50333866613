"""Build and filter outbox messages: notices, digests and heartbeats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapseguard.functions.addresses import address_list, join_addresses
from lapseguard.functions.dates import run_timestamp
from lapseguard.functions.text import render_template, stable_id
from lapseguard.plans.context import RunContext

NOTICE = "notice"
HEARTBEAT = "heartbeat"
DIGEST = "digest"

# Run number reserved for notices queued by streams; scheduled runs start at 1.
STREAM_RUN_NO = 0

# Business key of a reminder. Notices that match on these columns are the same reminder.
REMINDER_KEY = ("rule", "project", "regbody", "investigator_id", "cert", "expiry_date")


def message_id(run: RunContext, kind: str, identity: Sequence[str]) -> Column:
    """Build a deterministic message id for rows with `rule` and `as_of` columns.

    The id depends on the run and the `identity` columns, never on wall-clock time. A retry produces
    the same ids, while the next day's attempt at an undelivered notice gets a new one.
    """
    return stable_id(
        F.lit(kind), F.lit(run.run_no), *map(F.col, ["rule", "as_of", *identity])
    )


def build_messages(
    df: DataFrame,
    run: RunContext,
    kind: str,
    identity: Sequence[str],
    subject: Column,
    body: Column,
) -> DataFrame:
    """Add the message columns to rows that already have `rule`, `as_of` and `recipients`."""
    return df.withColumns(
        {
            "message_id": message_id(run, kind, identity),
            "kind": F.lit(kind),
            "run_no": F.lit(run.run_no),
            "queued_at": run_timestamp(run.started_at),
            "sender": F.lit(run.sender),
            "subject": subject,
            "body": body,
        }
    )


def heartbeats(empty_runs: DataFrame, run: RunContext) -> DataFrame:
    """Build a heartbeat per (`rule`, `as_of`) so monitors can tell an empty run from an outage."""
    fields = {"rule": F.col("rule"), "day": F.col("as_of")}
    return build_messages(
        empty_runs.select(
            "rule", "as_of", address_list(run.monitors).alias("recipients")
        ),
        run,
        HEARTBEAT,
        identity=[],
        subject=render_template("Quiet day for {rule}", fields),
        body=render_template(
            "Rule {rule} ran for {day}, and no notice went out.\n", fields
        ),
    )


def build_heartbeat_header(run: RunContext) -> Column:
    """Format the run's heartbeat recipients as an email header string."""
    return join_addresses(address_list(run.monitors))


def filter_notices(
    outbox: DataFrame, rule_names: Sequence[str] | None = None
) -> DataFrame:
    """Filter the outbox to notices, optionally restricted to the named rules."""
    notices = outbox.filter(F.col("kind") == NOTICE)
    return (
        notices
        if rule_names is None
        else notices.filter(F.col("rule").isin(list(rule_names)))
    )


def with_recipient_header(messages: DataFrame) -> DataFrame:
    """Convert `recipients` from an array to an email header string."""
    return messages.withColumn("recipients", join_addresses(F.col("recipients")))
