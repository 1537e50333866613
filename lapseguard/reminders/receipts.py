"""Derive delivery status from mail relay receipts, and the resulting status and flag updates.

Duplicate, late and out-of-order receipts are tolerated, as are receipts for unknown messages.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapseguard.functions.predicates import any_of
from lapseguard.operators.changes import update_by_key, update_where
from lapseguard.operators.columns import alias_columns
from lapseguard.operators.joins import lookup_join
from lapseguard.plans.rules import Certificate, CertificateRule, EscalationTier
from lapseguard.reminders.approvals import get_tier_updates, awaits, normalize_for_tier
from lapseguard.reminders.messages import (
    HEARTBEAT,
    NOTICE,
    REMINDER_KEY,
    filter_notices,
)
from lapseguard.sources.scratch import materialize


def with_message_ids(receipts: DataFrame, messages: DataFrame) -> DataFrame:
    """Add `message_id` if absent, with one row per notice matching the date and reminder key."""
    if "message_id" in receipts.columns:
        return receipts
    join_keys = ["as_of", *REMINDER_KEY]
    ids = (
        filter_notices(messages)
        .groupBy(join_keys)
        .agg(F.collect_list("message_id").alias("ids"))
    )
    matched = lookup_join(receipts, ids, join_keys, "inner", nulls_match=join_keys)
    return matched.select(
        F.explode("ids").alias("message_id"), "ok", "error", "attempted_at"
    )


def with_delivery_status(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add `delivered`: true if any attempt succeeded, else false if any failed, else null."""
    delivery_status = receipts.groupBy("message_id").agg(F.max("ok").alias("delivered"))
    return messages.join(delivery_status, "message_id", "left")


def filter_delivered_notices(
    outbox: DataFrame, receipts: DataFrame, rule_names: Sequence[str] | None = None
) -> DataFrame:
    """Return the notices with at least one successful receipt."""
    delivered_ids = receipts.filter("ok").select("message_id").distinct()
    return filter_notices(outbox, rule_names).join(
        delivered_ids, "message_id", "left_semi"
    )


def count_deliveries_per_run(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    """Count `notices`, `delivered` notices and `heartbeats` per rule and run date."""
    is_notice = F.col("kind") == NOTICE
    return (
        with_delivery_status(messages, receipts)
        .groupBy("rule", "as_of")
        .agg(
            F.count_if(is_notice).alias("notices"),
            F.count_if(is_notice & F.col("delivered")).alias("delivered"),
            F.count_if(F.col("kind") == HEARTBEAT).alias("heartbeats"),
        )
    )


def get_undelivered_notices(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the full rows of undelivered notices, with their `state` and latest attempt."""
    delivered_ids = receipts.filter("ok").select("message_id").distinct()
    attempt_stats = (
        receipts.filter(~F.col("ok").eqNullSafe(True))
        .select("message_id", "ok", "error", "attempted_at")
        .distinct()
        .groupBy("message_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count("ok").alias("refusals"),
            F.max(F.struct("attempted_at", "error")).alias("last"),
        )
    )
    return (
        filter_notices(outbox)
        .join(delivered_ids, "message_id", "left_anti")
        .join(attempt_stats, "message_id", "left")
        .select(
            *outbox.columns,
            F.when(F.col("refusals") > 0, "failed")
            .otherwise("unconfirmed")
            .alias("state"),
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            F.col("last.attempted_at").alias("last_attempt_at"),
            F.col("last.error").alias("last_error"),
        )
    )


def get_flag_columns(rules: Sequence[CertificateRule]) -> list[str]:
    """Return the names of the investigator flag columns set by the rules."""
    return [rule.flag(cert) for rule in rules for cert in rule.certificates]


def resolve_flag_column(rules: Sequence[CertificateRule]) -> Column:
    """Map a message's `rule` and `cert` to its flag column name, or null if there is no match."""
    return _map_by_rule_and_cert(rules, lambda rule, cert: F.lit(rule.flag(cert)))


def with_flag_column(
    notices: DataFrame, investigators: DataFrame, rules: Sequence[CertificateRule]
) -> DataFrame:
    """Return the notices for current certificates, adding `flag_column` and `flag_value`.

    Notices with an outdated expiry date are dropped, so renewed certificates are not flagged.
    """
    expiry_cols = sorted({cert.expiry for rule in rules for cert in rule.certificates})
    cert_state = investigators.select(
        "investigator_id", *expiry_cols, *get_flag_columns(rules)
    )
    reminders = notices.withColumn("flag_column", resolve_flag_column(rules))
    return (
        reminders.filter(F.col("flag_column").isNotNull())
        .join(cert_state, "investigator_id")
        .filter(
            F.col("expiry_date")
            == _map_by_rule_and_cert(rules, lambda rule, cert: F.col(cert.expiry))
        )
        .withColumn(
            "flag_value",
            _map_by_rule_and_cert(rules, lambda rule, cert: F.col(rule.flag(cert))),
        )
        .select(*reminders.columns, "flag_value")
    )


def _map_by_rule_and_cert(
    rules: Sequence[CertificateRule],
    value_fn: Callable[[CertificateRule, Certificate], Column],
) -> Column:
    cases = [
        F.when(
            (F.col("rule") == rule.name) & (F.col("cert") == cert.name),
            value_fn(rule, cert),
        )
        for rule in rules
        for cert in rule.certificates
    ]
    return F.coalesce(*cases)


def pivot_flag_updates(
    confirmed: DataFrame, rules: Sequence[CertificateRule]
) -> DataFrame:
    """Pivot on `flag_column` to one row per `investigator_id`, with 1 or null for each flag.

    Joining the long-format rows directly to the table would duplicate investigators.
    """
    flag_aggs = {
        flag: F.max(F.when(F.col("flag_column") == flag, 1))
        for flag in get_flag_columns(rules)
    }
    return confirmed.groupBy("investigator_id").agg(*alias_columns(flag_aggs))


def flag_delivered(
    investigators: DataFrame, delivered: DataFrame, rules: Sequence[CertificateRule]
) -> DataFrame:
    """Set the investigator flag for each delivered notice. Failed reminders remain due."""
    updates = materialize(
        pivot_flag_updates(with_flag_column(delivered, investigators, rules), rules)
    )
    return update_by_key(investigators, updates, ["investigator_id"])


def compute_status_updates(
    submissions: DataFrame, delivered: DataFrame, tiers: Sequence[EscalationTier]
) -> DataFrame:
    """Return the final status and flags of submissions escalated by their own delivered notices.

    Only submissions pending a tier are shuffled, and only once across all tiers.
    """
    if len({tier.case_blind for tier in tiers}) > 1:
        raise ValueError(
            "tiers that are settled together must compare text in the same way"
        )
    join_keys = {
        "_project": normalize_for_tier(F.col("project"), tiers[0]),
        "_regbody": normalize_for_tier(F.col("regbody"), tiers[0]),
        "_expiry": F.col("expiry_date"),
    }
    notified_aggs = {
        f"_told_{tier.name}": F.bool_or(F.col("rule") == tier.name) for tier in tiers
    }
    notified = delivered.groupBy(alias_columns(join_keys)).agg(
        *alias_columns(notified_aggs)
    )
    pending = submissions.filter(any_of(map(awaits, tiers)))
    df = pending.withColumns(join_keys | {"_changed": F.lit(False)})
    df = lookup_join(df, notified, list(join_keys), "inner", nulls_match=["_regbody"])
    for tier, notified_col in zip(tiers, notified_aggs):
        assignments = get_tier_updates(tier) | {"_changed": True}
        df = update_where(df, awaits(tier) & F.col(notified_col), assignments)
    flag_cols = [tier.flag for tier in tiers]
    return df.filter("_changed").select("submission_id", "expirystatus", *flag_cols)
