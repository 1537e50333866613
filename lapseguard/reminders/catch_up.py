"""Backfill missed daily escalation runs."""

from collections import Counter
from collections.abc import Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapseguard.functions.dates import date_range
from lapseguard.operators.columns import union_all
from lapseguard.plans.context import RunContext
from lapseguard.plans.rules import EscalationTier, get_rule_names
from lapseguard.reminders import events
from lapseguard.reminders.approvals import approval_notices, escalate
from lapseguard.reminders.jobs import RuleOutcome, belongs_to_run, queue_heartbeats
from lapseguard.reminders.live_data import load_live_table, publish_live_tables
from lapseguard.reminders.messages import filter_notices
from lapseguard.sources.run_log import failure_logged, append_log_entries
from lapseguard.sources.workspace import Workspace


def catch_up(
    workspace: Workspace,
    tiers: Sequence[EscalationTier],
    run: RunContext,
    end_date: date,
    days_per_step: int = 1,
) -> list[RuleOutcome]:
    """Backfill the outbox and submissions as if the job ran daily from `run.as_of` to `end_date`.

    Each day's outcome is published together with the table, so an interrupted job resumes after the
    last published day. `days_per_step` sets how many days are batched into one table rewrite.
    An incomplete day is run even if later days are complete, without duplicating their notices.
    """
    days = date_range(run.as_of, end_date)
    day_groups = groupby(
        days, key=lambda day: _progress_key(day) in workspace.state.progress
    )
    batches = [
        pending_days[start : start + days_per_step]
        for pending_days in [
            list(group) for is_complete, group in day_groups if not is_complete
        ]
        for start in range(0, len(pending_days), days_per_step)
    ]
    append_log_entries(
        workspace.run_log, run, [events.build_start_entry(tier) for tier in tiers]
    )
    with failure_logged(workspace.run_log, run, *get_rule_names(tiers)):
        submissions = load_live_table(workspace, "irb_submissions", tiers)
        for batch in batches:
            submissions = _escalate_days(workspace, submissions, tiers, run, batch)
    return [
        RuleOutcome(as_of=day, **outcome)
        for day in days
        for outcome in workspace.state.progress.get(_progress_key(day), [])
    ]


def _escalate_days(
    workspace: Workspace,
    submissions: DataFrame,
    tiers: Sequence[EscalationTier],
    run: RunContext,
    days: Sequence[date],
) -> DataFrame:
    """Queue and log messages for consecutive days, then publish and return the updated table."""
    contacts = workspace.source.table("projectemails")
    escalation = escalate(submissions, contacts, tiers, days[0], days[-1])
    due_by_tier = escalation.taken.items()
    run_filter = belongs_to_run(run, tiers)

    workspace.outbox.append_new(
        union_all(
            approval_notices(due_df, contacts, tier, run)
            for tier, due_df in due_by_tier
        ),
        days,
    )
    notice_counts = _count_by_rule_and_day(
        filter_notices(workspace.outbox.read(days).filter(run_filter))
    )
    run_keys = [(tier.name, day) for day in days for tier in tiers]
    queue_heartbeats(
        workspace, run, [key for key in run_keys if not notice_counts[key]]
    )
    queued_events = events.build_queued_events(
        workspace.outbox.read(days).filter(run_filter)
    )
    workspace.run_log.append_new(queued_events, days)

    update_counts = _count_by_rule_and_day(
        union_all(
            due_df.select(F.lit(tier.name).alias("rule"), "as_of")
            for tier, due_df in due_by_tier
        )
    )
    progress = {_progress_key(day): [] for day in days}
    for rule, day in run_keys:
        outcome = {
            "rule": rule,
            "notices": notice_counts[rule, day],
            "rows_updated": update_counts[rule, day],
        }
        progress[_progress_key(day)].append(outcome)
    stored_tables = publish_live_tables(
        workspace, {"irb_submissions": escalation.submissions}, tiers, progress
    )
    return stored_tables["irb_submissions"]


def _count_by_rule_and_day(df: DataFrame) -> Counter:
    counts = df.groupBy("rule", "as_of").count().collect()
    return Counter({(rule, day): count for rule, day, count in counts})


def _progress_key(day: date) -> str:
    return f"escalated {day}"
