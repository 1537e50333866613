"""Second phase of a run that defers table updates until the mail relay returns receipts."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.operators.changes import update_by_key, update_where
from lapseguard.operators.columns import union_all
from lapseguard.operators.joins import lookup_join, with_match_flag
from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.plans.rules import (
    DAILY_RULES,
    CertificateRule,
    EscalationTier,
    Rule,
    get_rule_names,
    group_rules_by_table,
)
from lapseguard.reminders import approvals, events
from lapseguard.reminders.jobs import (
    belongs_to_run,
    read_run_messages,
    queue_heartbeats,
    run_rules,
)
from lapseguard.reminders.live_data import load_live_table, publish_live_tables
from lapseguard.reminders.messages import filter_notices
from lapseguard.reminders.receipts import (
    filter_delivered_notices,
    flag_delivered,
    compute_status_updates,
    with_delivery_status,
    with_flag_column,
    with_message_ids,
)
from lapseguard.sources.readers import Location
from lapseguard.sources.run_log import failure_logged
from lapseguard.sources.scratch import materialize
from lapseguard.sources.workspace import Workspace


def settle_reminder_run(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
    rules: Sequence[Rule] = DAILY_RULES,
    advance: str | None = None,
    receipts_table: str = "run_receipts",
) -> DataFrame:
    """Apply the source's receipts to a pending daily run and return the items the run selected.

    Each submission and certificate row shows whether its own notice was `delivered` and its
    resulting `flag`. `advance` overrides the setting of that name in all escalation tiers.
    Receipts identify a notice by message ID or by content. If `output` is None, the pending run is
    first executed in scratch space.
    """
    rules = [
        (
            replace(rule, advance=advance)
            if advance and isinstance(rule, EscalationTier)
            else rule
        )
        for rule in rules
    ]
    workspace = Workspace(spark, source, output)
    if output is None:
        run_rules(workspace, rules, run, await_receipts=True)
        workspace = Workspace(spark, source, workspace.root)
    messages = read_run_messages(workspace, run, rules)
    receipts = materialize(
        with_message_ids(workspace.source.table(receipts_table), messages)
    )
    reconcile_receipts(workspace, rules, run, receipts)
    with_status = with_delivery_status(messages, receipts)
    return union_all(
        _get_selected_items(
            workspace, group, run, filter_notices(with_status, get_rule_names(group))
        )
        for group in _group_compatible_rules(rules)
    )


def reconcile_receipts(
    workspace: Workspace, rules: Sequence[Rule], run: RunContext, receipts: DataFrame
) -> dict[str, int]:
    """Update tables and the run log from a run's receipts; return the delivered count per rule.

    Only delivered certificate reminders are flagged, and a certificate rule with no deliveries
    sends a heartbeat. Approvals are updated according to their tier's `advance` setting. Safe to
    rerun as more receipts arrive.
    """
    rule_names = get_rule_names(rules)
    certificate_rules = [rule for rule in rules if isinstance(rule, CertificateRule)]
    with failure_logged(workspace.run_log, run, *rule_names):
        queued = read_run_messages(workspace, run, rules).drop("subject", "body")
        delivered = materialize(filter_delivered_notices(queued, receipts))
        counts = dict.fromkeys(rule_names, 0) | dict(
            delivered.groupBy("rule").count().collect()
        )
        heartbeats = [
            (rule.name, run.as_of)
            for rule in certificate_rules
            if not counts[rule.name]
        ]
        queue_heartbeats(workspace, run, heartbeats)

        tables = {
            name: load_live_table(workspace, name, rules)
            for name in group_rules_by_table(rules)
        }
        delivered_rules = [rule for rule in rules if counts[rule.name]]
        for name, group in group_rules_by_table(delivered_rules).items():
            tables[name] = _apply_delivered_rules(
                tables[name], group, delivered, workspace, run
            )
        publish_live_tables(workspace, tables, rules)

        messages = read_run_messages(workspace, run, rules)
        log_events = [
            events.build_queued_events(messages),
            events.build_attempt_events(messages, receipts),
        ]
        if certificate_rules:
            log_events.append(
                events.build_flag_events(delivered, certificate_rules, run)
            )
        workspace.run_log.append_new(union_all(log_events), [run.as_of])
    return counts


def _apply_delivered_rules(
    table: DataFrame,
    rules: Sequence[Rule],
    delivered: DataFrame,
    workspace: Workspace,
    run: RunContext,
) -> DataFrame:
    """Apply the table updates for `rules`, each of which has at least one delivered notice."""
    if isinstance(rules[0], CertificateRule):
        return flag_delivered(table, delivered, rules)
    for tier in rules:
        if tier.advance == "delivered":
            updates = materialize(compute_status_updates(table, delivered, [tier]))
            table = update_by_key(table, updates, ["submission_id"])
        else:
            pending = _read_pending_submissions(workspace, [tier], run)
            marked = with_match_flag(table, pending, ["submission_id"], "_taken")
            should_advance = F.col("_taken") & approvals.is_due(tier, run.as_of)
            table = update_where(
                marked, should_advance, approvals.get_tier_updates(tier)
            ).drop("_taken")
    return table


def _read_pending_submissions(
    workspace: Workspace, tiers: Sequence[EscalationTier], run: RunContext
) -> DataFrame:
    return workspace.awaiting.read([run.as_of]).filter(belongs_to_run(run, tiers))


def _group_compatible_rules(rules: Sequence[Rule]) -> list[list[Rule]]:
    """Group rules by table and case sensitivity."""
    groups = defaultdict(list)
    for rule in rules:
        groups[rule.table, isinstance(rule, EscalationTier) and rule.case_blind].append(
            rule
        )
    return list(groups.values())


def _get_selected_items(
    workspace: Workspace, rules: Sequence[Rule], run: RunContext, notices: DataFrame
) -> DataFrame:
    """Return the items selected by a group of compatible rules that still exist in their table.

    `notices` must include the `delivered` column.
    """
    table = workspace.state.table(rules[0].table)
    if isinstance(rules[0], CertificateRule):
        items = with_flag_column(notices, table, rules)
        row_id, cert, flag = map(F.col, ["investigator_id", "cert", "flag_value"])
    else:
        key = approvals.APPROVAL_KEY
        pending_ids = (
            _read_pending_submissions(workspace, rules, run)
            .select("rule", "submission_id")
            .distinct()
        )
        flag_columns = sorted({tier.flag for tier in rules})
        selected = table.select("submission_id", *key, *flag_columns).join(
            pending_ids, "submission_id"
        )
        selected = approvals.with_normalized_columns(
            selected, rules[0], "project", "regbody"
        )
        delivery_status = notices.groupBy("rule", *key).agg(
            F.max("delivered").alias("delivered")
        )
        items = lookup_join(
            selected, delivery_status, ["rule", *key], nulls_match=["regbody"]
        )
        row_id = F.col("submission_id")
        cert = F.lit(None).cast("string")
        flag = F.coalesce(
            *(F.when(F.col("rule") == tier.name, F.col(tier.flag)) for tier in rules)
        )
    return items.select(
        "rule",
        row_id.alias("row_id"),
        cert.alias("cert"),
        F.col("delivered").eqNullSafe(True).alias("delivered"),
        flag.alias("flag"),
    )
