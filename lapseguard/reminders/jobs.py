"""Reminder jobs: read the live input, queue messages, persist the tables, then write the run log.

This order makes every job safe to retry. If a job fails before the tables are persisted, the same
rows are still due and produce the same message ids, which the outbox deduplicates.
Notice counts are always read back from the outbox, so a rule that completed in an earlier attempt
is not mistaken for one with nothing to send.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lapseguard.operators.changes import update_by_key, update_where
from lapseguard.operators.columns import union_all
from lapseguard.plans.context import RunContext
from lapseguard.plans.rules import (
    CertificateRule,
    EscalationTier,
    Rule,
    get_rule_names,
    group_rules_by_table,
)
from lapseguard.reminders import approvals, certificates, events
from lapseguard.reminders.live_data import load_live_table, publish_live_tables
from lapseguard.reminders.messages import heartbeats, filter_notices
from lapseguard.reminders.receipts import compute_status_updates
from lapseguard.schemas import DATE, TEXT, build_schema
from lapseguard.session import run_concurrently, create_literal_df
from lapseguard.sources.run_log import (
    failure_logged,
    append_log_entries,
    build_log_events,
)
from lapseguard.sources.scratch import materialize
from lapseguard.sources.workspace import Workspace


@dataclass(frozen=True)
class RuleOutcome:
    """Counts of notices and updated rows for one rule and run date."""

    rule: str
    as_of: date
    notices: int
    rows_updated: int


class TableRun:
    """The queue, store and log phases for one table's rules, orchestrated by `run_rules`."""

    def __init__(
        self, workspace: Workspace, name: str, rules: Sequence[Rule], run: RunContext
    ):
        self.workspace = workspace
        self.name = name
        self.rules = rules
        self.run = run
        self._table: DataFrame | None = None
        self._shortlist: DataFrame | None = None
        self._notices: dict[Rule, Counter] = {}
        self._marks: dict[Rule, str] = {}
        self._rows_updated: Counter = Counter()
        self._is_stored = False

    def queue(self, rule: Rule, await_receipts: bool = False) -> None:
        """Queue the rule's notices, or a heartbeat if it has none. Later rules see its updates."""
        if self._table is None:
            self._table = load_live_table(self.workspace, self.name, self.rules)
        as_of = self.run.as_of
        self.workspace.outbox.append_new(self._compose(rule), [as_of])
        queued = filter_notices(read_run_messages(self.workspace, self.run, [rule]))
        notice_counts = Counter(dict(queued.groupBy("cert").count().collect()))
        if not notice_counts:
            queue_heartbeats(self.workspace, self.run, [(rule.name, as_of)])
        elif not await_receipts:
            changed_col = self._marks[rule] = f"_changed_by_rule_{len(self._marks)}"
            self._table = _apply_rule_updates(
                self._table, rule, queued, as_of, changed_col
            )
            if isinstance(rule, EscalationTier) and rule.advance != "delivered":
                self._shortlist = _apply_rule_updates(
                    self._shortlist, rule, queued, as_of, changed_col
                )
            else:
                # Invalidate the cached candidates: an update by id may also affect other rows.
                self._shortlist = None
        if await_receipts and isinstance(rule, EscalationTier):
            self._note_taken(rule)
        self._notices[rule] = notice_counts

    def store(self) -> None:
        """Publish the table with the queued rules' updates, counting changes in the same write."""
        if not self._notices:
            return
        df, observation = self._table, Observation()
        if changed_cols := self._marks.values():
            df = df.observe(
                observation, *(F.count_if(name).alias(name) for name in changed_cols)
            )
        publish_live_tables(
            self.workspace, {self.name: df.drop(*changed_cols)}, self.rules
        )
        for rule, changed_col in self._marks.items():
            self._rows_updated[rule] = observation.get[changed_col]
        self._is_stored = True

    def log(self) -> None:
        """Log the notice counts, messages and persisted updates of the queued rules."""
        stored_rules = list(self._notices) if self._is_stored else []
        entries = [
            entry
            for item in self._notices.items()
            for entry in events.build_due_entries(*item)
        ]
        entries += [
            events.build_update_entry(rule, self._rows_updated[rule])
            for rule in stored_rules
        ]
        messages = read_run_messages(self.workspace, self.run, self._notices)
        event_dfs = [
            build_log_events(self.workspace.spark, self.run, entries),
            events.build_queued_events(messages),
        ]
        if cert_rules := [
            rule for rule in stored_rules if isinstance(rule, CertificateRule)
        ]:
            event_dfs.append(events.build_flag_events(messages, cert_rules, self.run))
        self.workspace.run_log.append_new(union_all(event_dfs), [self.run.as_of])

    def outcomes(self) -> list[RuleOutcome]:
        """Return one outcome per queued rule."""
        return [
            RuleOutcome(
                rule.name,
                self.run.as_of,
                notice_counts.total(),
                self._rows_updated[rule],
            )
            for rule, notice_counts in self._notices.items()
        ]

    def _compose(self, rule: Rule) -> DataFrame:
        if isinstance(rule, CertificateRule):
            return certificates.build_certificate_notices(self._table, rule, self.run)
        due = self._due(rule)
        contacts = self.workspace.source.table("projectemails")
        return approvals.approval_notices(due, contacts, rule, self.run)

    def _due(self, tier: EscalationTier) -> DataFrame:
        """Return the submissions due for the tier. All tiers share one scan for candidates."""
        as_of = self.run.as_of
        if self._shortlist is None:
            self._shortlist = materialize(
                approvals.select_candidate_submissions(self._table, self.rules, as_of)
            )
        return approvals.filter_due_submissions(self._shortlist, tier, as_of)

    def _note_taken(self, tier: EscalationTier) -> None:
        """Record the submissions this run selected, as more may be due when receipts arrive."""
        selected = self._due(tier).withColumns(
            {"run_no": F.lit(self.run.run_no), "rule": F.lit(tier.name)}
        )
        awaiting = self.workspace.awaiting
        awaiting.append_new(selected, [self.run.as_of], match_on=awaiting.schema.names)


def run_rules(
    workspace: Workspace,
    rules: Sequence[Rule],
    run: RunContext,
    await_receipts: bool = False,
) -> list[RuleOutcome]:
    """Run each table's rules in order, so each sees earlier updates. Tables run concurrently.

    By default a queued message counts as delivered. With `await_receipts`, table updates are
    deferred until `reconcile_receipts` processes the relay's receipts.

    A failing rule is logged and does not block the others. Its error is raised at the end.
    """
    errors = []
    rules_by_table = group_rules_by_table(rules)

    @contextmanager
    def capture_errors(affected_rules: Iterable[Rule]) -> Iterator[None]:
        try:
            with failure_logged(
                workspace.run_log, run, *get_rule_names(affected_rules)
            ):
                yield
        except Exception as error:
            errors.append(error)

    def run_table(name: str) -> list[RuleOutcome]:
        table_run = TableRun(workspace, name, rules_by_table[name], run)
        for rule in rules_by_table[name]:
            with capture_errors([rule]):
                table_run.queue(rule, await_receipts)
        if not await_receipts:
            with capture_errors(rules_by_table[name]):
                table_run.store()
        with capture_errors(rules_by_table[name]):
            table_run.log()
        return table_run.outcomes()

    append_log_entries(
        workspace.run_log, run, [events.build_start_entry(rule) for rule in rules]
    )
    outcomes = run_concurrently(workspace.spark, run_table, rules_by_table)
    if errors:
        raise (
            errors[0]
            if len(errors) == 1
            else ExceptionGroup("several steps failed", errors)
        )
    return list(chain.from_iterable(outcomes))


def belongs_to_run(run: RunContext, rules: Iterable[Rule]) -> Column:
    """Return a predicate matching the run number and rules. The caller must filter by run date."""
    return (F.col("run_no") == run.run_no) & F.col("rule").isin(get_rule_names(rules))


def read_run_messages(
    workspace: Workspace, run: RunContext, rules: Iterable[Rule]
) -> DataFrame:
    """Read the messages the rules queued for this run, including those from earlier attempts."""
    return workspace.outbox.read([run.as_of]).filter(belongs_to_run(run, rules))


def queue_heartbeats(
    workspace: Workspace, run: RunContext, empty_runs: Sequence[tuple[str, date]]
) -> None:
    """Queue a heartbeat for each (rule name, run date) pair that does not already have one."""
    if not empty_runs:
        return
    rows = [{"rule": rule, "as_of": day} for rule, day in empty_runs]
    runs = create_literal_df(workspace.spark, rows, build_schema(rule=TEXT, as_of=DATE))
    workspace.outbox.append_new(
        heartbeats(runs, run), sorted({day for _, day in empty_runs})
    )


def _apply_rule_updates(
    df: DataFrame, rule: Rule, notices: DataFrame, as_of: date, changed_col: str
) -> DataFrame:
    """Apply the rule's updates, assuming delivery, and flag the updated rows in `changed_col`."""
    if isinstance(rule, CertificateRule):
        marked = df.withColumn(changed_col, certificates.is_any_due(rule, as_of))
        return certificates.flag_due(marked, rule, as_of)
    df = df.withColumn(changed_col, F.lit(False))
    if rule.advance == "delivered":
        updates = materialize(compute_status_updates(df, notices, [rule]))
        return update_by_key(
            df, updates.withColumn(changed_col, F.lit(True)), ["submission_id"]
        )
    assignments = approvals.get_tier_updates(rule) | {changed_col: True}
    return update_where(df, approvals.is_due(rule, as_of), assignments)
