"""Merge the current source tables with the stored reminder state.

Users keep editing the source, and the statuses and flags set by runs may never be written back to
it. Each run therefore starts from the source rows and carries over only the reminder state: while
a submission or certificate keeps its id and expiry date, a flag set to 1 stays 1 and a status never
regresses. New, renewed, closed and deleted rows follow the source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapseguard.functions.predicates import any_of, unsent_or_null
from lapseguard.functions.text import collation_key
from lapseguard.operators.changes import update_by_key
from lapseguard.operators.columns import alias_columns, union_all
from lapseguard.plans.rules import (
    CERTIFICATE_RULES,
    DAILY_RULES,
    TIERS,
    EscalationTier,
    Rule,
)
from lapseguard.reminders.messages import STREAM_RUN_NO, filter_notices
from lapseguard.reminders.receipts import flag_delivered, compute_status_updates
from lapseguard.sources.scratch import materialize
from lapseguard.sources.workspace import Workspace

ID_COLUMNS = {"irb_submissions": "submission_id", "investigators": "investigator_id"}

# The stream that confirms certificate reminders from receipts, and its output table.
CONFIRMING_STREAM = "receipt_flags"
CONFIRMED = "confirmed"


class ReminderStateSpec:
    """Defines which columns of a table persist across runs and how they are merged.

    Attributes:
        id_column: Key column that identifies a row across exports.
        expiry_of: Maps each tracked flag or status column to its expiry date column.
    """

    def __init__(self, workspace: Workspace, name: str, rules: Sequence[Rule] = ()):
        self.id_column = ID_COLUMNS[name]
        self._key = f"columns remembered in {name}"
        # Start from the columns already tracked to preserve state set by runs with other rules.
        self.expiry_of: dict[str, str] = dict(
            workspace.state.progress.get(self._key, {})
        )
        self._tiers = []
        for rule in _get_rules_for_table(name, rules):
            if isinstance(rule, EscalationTier):
                self.expiry_of |= dict.fromkeys(
                    ["expirystatus", rule.flag], "expiry_date"
                )
                self._tiers.append(rule)
            else:
                self.expiry_of |= {
                    rule.flag(cert): cert.expiry for cert in rule.certificates
                }

    @property
    def progress(self) -> dict:
        """Metadata to publish with the table so that later runs track the same columns."""
        return {self._key: self.expiry_of}

    def beside(self, live: DataFrame, stored: DataFrame) -> DataFrame:
        """Left-join the stored state to the live rows as a `stored` struct, null if unmatched."""
        state_struct = F.struct(*self.expiry_of, *sorted(set(self.expiry_of.values())))
        stored_state = stored.select(self.id_column, state_struct.alias("stored"))
        return live.join(stored_state, self.id_column, "left").select(
            *live.columns, "stored"
        )

    def is_kept(self, expiry_col: str) -> Column:
        """Return a predicate for rows that have stored state with the same `expiry_col` value."""
        return F.col("stored").isNotNull() & F.col("stored")[expiry_col].eqNullSafe(
            F.col(expiry_col)
        )

    def merged_values(self) -> dict[str, Column]:
        """Return the merge expression for each tracked column, for use on `beside` output."""
        merged = {}
        for name, expiry_col in self.expiry_of.items():
            live, stored = F.col(name), F.col("stored")[name]
            if name == "expirystatus":
                is_stale = self._rung(live).between(1, self._rung(stored) - 1)
            else:
                is_stale = (stored == 1) & unsent_or_null(live)
            merged[name] = F.when(
                self.is_kept(expiry_col) & is_stale, stored
            ).otherwise(live)
        return merged

    def merge(self, live: DataFrame, stored: DataFrame) -> DataFrame:
        """Merge the stored reminder state into the live rows.

        The tables are compared once, on a narrow projection. Usually few rows are stale, so full
        rows need no shuffle, however often the result is read.
        """
        merged = self.merged_values()
        is_stale = any_of(
            ~value.eqNullSafe(F.col(name)) for name, value in merged.items()
        )
        updates = (
            self.beside(live, stored)
            .filter(is_stale)
            .select(self.id_column, *alias_columns(merged))
        )
        return update_by_key(live, materialize(updates), [self.id_column])

    def _rung(self, status: Column) -> Column:
        """Return the status's 1-based position in the escalation order, or 0 if it is absent."""
        transitions = [(tier.from_status, tier.to_status) for tier in self._tiers]
        status_order = [
            F.lit(name) for transition in transitions for name in transition
        ]
        if any(tier.case_blind for tier in self._tiers):
            status, *status_order = map(collation_key, [status, *status_order])
        return F.array_position(F.array(*status_order), status)


def load_live_table(
    workspace: Workspace, name: str, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Load the current source rows and apply the reminder state from earlier runs and streams.

    `rules` lists any rules to track in addition to the daily rules.
    """
    df = workspace.source.table(name)
    if name in workspace.state:
        df = ReminderStateSpec(workspace, name, rules).merge(
            df, workspace.state.table(name)
        )
    if not workspace.has_streams():
        return df
    stream_notices = _read_stream_notices(workspace)
    if name == EscalationTier.table:
        updates = materialize(compute_status_updates(df, stream_notices, TIERS))
        return update_by_key(df, updates, [ID_COLUMNS[name]])
    return flag_delivered(df, stream_notices, CERTIFICATE_RULES)


def publish_live_tables(
    workspace: Workspace,
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    progress: Mapping | None = None,
) -> dict[str, DataFrame]:
    """Publish the tables updated by the rules and return them as written."""
    progress = dict(progress or {})
    for name in tables:
        progress |= ReminderStateSpec(workspace, name, rules).progress
    return workspace.state.store(tables, progress)


def _get_rules_for_table(table_name: str, rules: Sequence[Rule]) -> list[Rule]:
    return [
        rule
        for rule in dict.fromkeys([*DAILY_RULES, *rules])
        if rule.table == table_name
    ]


def _read_stream_notices(workspace: Workspace) -> DataFrame:
    """Read the notices that streams have queued or confirmed as delivered."""
    queued = filter_notices(workspace.outbox.read()).filter(
        F.col("run_no") == STREAM_RUN_NO
    )
    stream_tables = workspace.stream_tables(CONFIRMING_STREAM)
    return (
        union_all([queued, stream_tables.load(CONFIRMED)])
        if CONFIRMED in stream_tables
        else queued
    )
