"""Build run log events for the reminder jobs.

Message events have deterministic IDs derived from their content, which prevents duplicate entries.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapseguard.functions.addresses import LOG_SEPARATOR, join_addresses
from lapseguard.functions.dates import run_timestamp
from lapseguard.functions.text import stable_id
from lapseguard.plans.context import RunContext
from lapseguard.plans.rules import CertificateRule, Rule, get_rule_names
from lapseguard.reminders.messages import HEARTBEAT, filter_notices
from lapseguard.reminders.receipts import resolve_flag_column

_DETAIL_COLUMNS = ("project", "regbody", "investigator_id", "expiry_date")


def build_start_entry(rule: Rule) -> dict:
    """Build the rule's `started` entry, with its horizon as `n`."""
    return {"rule": rule.name, "event": "started", "n": rule.horizon}


def build_due_entries(rule: Rule, notice_counts: Counter) -> list[dict]:
    """Build `due_count` entries, one per certificate for certificate rules, including zeros."""
    is_per_certificate = isinstance(rule, CertificateRule)
    cert_names = (
        [cert.name for cert in rule.certificates] if is_per_certificate else [None]
    )
    base_entry = {"rule": rule.name, "event": "due_count"}
    return [
        base_entry | {"cert": name, "n": notice_counts[name]} for name in cert_names
    ]


def build_update_entry(rule: Rule, row_count: int) -> dict:
    """Build a `rows_updated` entry recording that the rule's changes to `n` rows were stored."""
    return {"rule": rule.name, "event": "rows_updated", "n": row_count}


def build_queued_events(messages: DataFrame) -> DataFrame:
    """Build one `queued` event per message."""
    return messages.select(
        *_build_event_columns(F.lit("queued"), F.col("queued_at")),
        _build_detail_json(*_DETAIL_COLUMNS),
    )


def build_attempt_events(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    """Build one event per distinct receipt with a non-null result.

    The event type is `sent` or `failed`, or `heartbeat_sent` or `heartbeat_failed` for heartbeats.
    """
    ok = F.col("ok")
    attempted_at = F.col("attempted_at")
    error = F.col("error")
    attempts = (
        receipts.filter(ok.isNotNull())
        .select("message_id", ok, error, attempted_at)
        .distinct()
    )
    event = F.concat(
        F.when(F.col("kind") == HEARTBEAT, "heartbeat_").otherwise(""),
        F.when(ok, "sent").otherwise("failed"),
    )
    return attempts.join(messages, "message_id").select(
        *_build_event_columns(
            event, logged_at=attempted_at, identity=[stable_id(attempted_at, error)]
        ),
        _build_detail_json(*_DETAIL_COLUMNS),
        F.when(~ok, error).alias("error"),
    )


def build_flag_events(
    messages: DataFrame, rules: Sequence[CertificateRule], run: RunContext
) -> DataFrame:
    """Build one `flag_set` event per notice of the given rules, including the flag column name."""
    return filter_notices(messages, get_rule_names(rules)).select(
        *_build_event_columns(F.lit("flag_set"), run_timestamp(run.started_at)),
        _build_detail_json(
            "investigator_id", resolve_flag_column(rules).alias("flag_column")
        ),
    )


def _build_event_columns(
    event: Column, logged_at: Column, identity: Sequence[Column] = ()
) -> list[Column | str]:
    return [
        F.concat_ws(" ", event, "message_id", *identity).alias("event_id"),
        "as_of",
        logged_at.alias("logged_at"),
        "rule",
        event.alias("event"),
        "message_id",
        join_addresses(F.col("recipients"), LOG_SEPARATOR).alias("recipients"),
        "cert",
    ]


def _build_detail_json(*columns: Column | str) -> Column:
    return F.to_json(F.struct(*columns)).alias("detail")
