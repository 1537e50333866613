"""Migration jobs that stage a complete snapshot and publish it atomically.

An interrupted job leaves only directories that no snapshot references, so it is safe to rerun.
"""

import logging
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapseguard.migration.checks import audit_summary, find_violations
from lapseguard.migration.loading import (
    find_missing_rows,
    convert_legacy_rows,
    next_identity,
)
from lapseguard.migration.quarantine import LOADED, with_outcome
from lapseguard.operators.changes import truncate_tables
from lapseguard.operators.columns import conform_to_schema, union_all, with_constants
from lapseguard.plans.context import RunContext
from lapseguard.plans.migration import MigrationPlan, TableLoad
from lapseguard.schemas import BIGINT, TEXT, build_schema
from lapseguard.session import run_concurrently, create_literal_df
from lapseguard.sources.readers import TableSource
from lapseguard.sources.run_log import failure_logged, append_log_entries
from lapseguard.sources.scratch import materialize
from lapseguard.sources.snapshots import StagedTable
from lapseguard.sources.workspace import Workspace

logger = logging.getLogger(__name__)

LOG_NAME = "migration"

_MERGE_REPORT_SCHEMA = build_schema(
    step=TEXT, from_table=TEXT, to_table=TEXT, row_count=BIGINT, unmatched_rows=BIGINT
)


class KeyViolationError(RuntimeError):
    """Raised when unexpected key violations prevent a snapshot from being published."""


class _DraftSnapshot:
    """A snapshot that is being staged and has not been published yet."""

    def __init__(self, target: Workspace, plan: MigrationPlan, run: RunContext):
        self.target = target
        self.plan = plan
        self.run = run
        self.tables: dict[str, StagedTable] = {}
        self._step_numbers = count(1)
        self._began = time.monotonic()

    @property
    def rows(self) -> dict[str, DataFrame]:
        return {name: table.rows for name, table in self.tables.items()}

    def note(self, step: str) -> None:
        """Log a completed step immediately, so it is recorded even if the job is killed."""
        logger.info("migration step done: %s", step)
        now = self.run.started_at + timedelta(seconds=time.monotonic() - self._began)
        entry = {
            "rule": LOG_NAME,
            "event": "migration_step",
            "logged_at": now,
            "detail": step,
        }
        append_log_entries(
            self.target.run_log, self.run, [entry | {"n": next(self._step_numbers)}]
        )

    def carry_over(self, name: str) -> None:
        """Keep or truncate an existing target table, according to the plan."""
        if name in self.plan.keep:
            self.tables[name] = self.target.state.adopt(name, self.target)
        else:
            truncated_df = truncate_tables({name: self.target.table(name)}, [name])[
                name
            ]
            self.tables[name] = self.target.state.stage(name, truncated_df)
        self.note(f"{self.plan.actions[name]} {name}")

    def reload(
        self, load: TableLoad, legacy_df: DataFrame, as_stored: bool = False
    ) -> None:
        converted_df = convert_legacy_rows(
            legacy_df, load, self.run, as_stored=as_stored
        )
        self.tables[load.target] = self.target.state.stage(load.target, converted_df)
        self.note(f"reload {load.target}")

    def merge(
        self, load: TableLoad, legacy_df: DataFrame, case_blind: bool
    ) -> DataFrame:
        """Insert and return the legacy rows missing from the target.

        Existing data files are reused unless the schema has to change.
        """
        state = self.target.state
        existing = state.adopt(load.target, self.target)
        missing_columns = {
            name: None
            for name in load.schema.names
            if name not in existing.rows.columns
        }
        evolved_df = with_constants(existing.rows, missing_columns, load.schema)
        if evolved_df.dtypes != self.target.load(load.target).dtypes:
            existing = state.stage(load.target, evolved_df)
        first_id = next_identity(existing.rows, load.identity) if load.identity else 1
        missing_df = find_missing_rows(existing.rows, legacy_df, load, case_blind)
        converted_df = conform_to_schema(
            convert_legacy_rows(missing_df, load, self.run, first_id),
            existing.rows.schema,
        )
        inserted = state.stage(load.target, converted_df)
        merged_df = existing.rows.unionByName(inserted.rows)
        self.tables[load.target] = StagedTable(
            existing.paths + inserted.paths, merged_df
        )
        self.note(f"merge {load.target}")
        return inserted.rows

    def check_keys(self, case_blind: bool) -> DataFrame:
        """Write all key violations in the staged tables to the findings store and return them."""
        plan, target = self.plan, self.target
        constraints = plan.foreign_keys, plan.unique_keys
        violations_df = find_violations(
            target.spark, self.rows, *constraints, case_blind
        )
        stored_violations_df = target.findings.store_table("violations", violations_df)
        self.note("check keys")
        return stored_violations_df

    def publish(self, extra_tables: Mapping[str, StagedTable] | None = None) -> None:
        self.target.state.publish(self.tables | dict(extra_tables or {}))
        self.note("publish")


@contextmanager
def _open_draft(
    target: Workspace, plan: MigrationPlan, run: RunContext
) -> Iterator[_DraftSnapshot]:
    """Yield a draft snapshot and record the cause of any failure in the run log."""
    with failure_logged(target.run_log, run, LOG_NAME):
        yield _DraftSnapshot(target, plan, run)


@dataclass(frozen=True)
class MigrationResult:
    """A migration's output tables, key violations and publication status."""

    plan: MigrationPlan
    tables: dict[str, DataFrame]
    violations: DataFrame
    published: bool

    def report(self) -> DataFrame:
        """Return one row per table with its `action`, `row_count` and number of `violations`."""
        spark = self.violations.sparkSession
        row_counts = run_concurrently(
            spark, lambda df: df.count(), self.tables.values()
        )
        rows = [
            {
                "table_name": name,
                "action": self.plan.actions[name],
                "row_count": row_count,
            }
            for name, row_count in zip(self.tables, row_counts)
        ]
        violation_counts_df = self.violations.groupBy("table_name").agg(
            F.count("*").alias("violations")
        )
        return (
            create_literal_df(
                spark,
                rows,
                build_schema(table_name=TEXT, action=TEXT, row_count=BIGINT),
            )
            .join(violation_counts_df, "table_name", "left")
            .fillna(0)
            .withColumn("published", F.lit(self.published))
        )


def migrate(
    legacy: TableSource,
    target: Workspace,
    plan: MigrationPlan,
    run: RunContext,
    enforce_keys: bool = True,
    case_blind: bool = False,
) -> MigrationResult:
    """Keep, truncate or reload each table, then publish them unless a key constraint is violated.

    If `enforce_keys` is false, violations are still recorded but do not block publishing. With
    `case_blind`, key checks ignore case and trailing spaces.
    """
    with _open_draft(target, plan, run) as draft:

        def stage_table(name: str) -> None:
            if load := plan.loads.get(name):
                as_stored = bool(legacy.parquet_paths(load.source))
                draft.reload(load, legacy.table(load.source), as_stored)
            else:
                draft.carry_over(name)

        run_concurrently(target.spark, stage_table, plan.actions)
        violations_df = draft.check_keys(case_blind)
        can_publish = not enforce_keys or violations_df.isEmpty()
        if can_publish:
            draft.publish()
        else:
            draft.note("withhold because of key violations")
    return MigrationResult(plan, draft.rows, violations_df, can_publish)


def merge_into(
    legacy: TableSource,
    target: Workspace,
    plan: MigrationPlan,
    run: RunContext,
    case_blind: bool,
) -> DataFrame:
    """Insert missing legacy rows into a live target and publish regardless of key violations.

    No table is truncated. The report has a `load` row per table, with the legacy and inserted row
    counts, and a `check` row per foreign key, with the checked and orphan row counts.
    """
    with _open_draft(target, plan, run) as draft:

        def merge_table(load: TableLoad) -> dict:
            legacy_df = legacy.table(load.source)
            inserted_df = draft.merge(load, legacy_df, case_blind)
            stats = [load.source, load.target, legacy_df.count(), inserted_df.count()]
            return dict(zip(_MERGE_REPORT_SCHEMA.names, ["load", *stats]))

        load_stats = run_concurrently(target.spark, merge_table, plan.reload)
        tables_to_check = {
            name for fk in plan.foreign_keys for name in (fk.child, fk.parent)
        }
        for name in tables_to_check - draft.tables.keys():
            draft.tables[name] = target.state.adopt(name, target)
        orphans_df = draft.check_keys(case_blind).filter(F.col("problem") == "orphan")
        draft.publish()
    checks_df = audit_summary(draft.rows, plan.foreign_keys, orphans_df).select(
        F.lit("check"), "table_name", "parent_table", "checked_rows", "orphan_rows"
    )
    return create_literal_df(target.spark, load_stats, _MERGE_REPORT_SCHEMA).union(
        checks_df
    )


def migrate_with_quarantine(
    legacy: TableSource,
    target: Workspace,
    plan: MigrationPlan,
    run: RunContext,
    case_blind: bool,
) -> DataFrame:
    """Migrate rows that satisfy all key constraints and return row counts by table and outcome.

    Rejected rows are published with the snapshot, unchanged apart from an `outcome` column, in
    tables named `quarantined_<legacy table>`.
    """
    quarantine_tables: dict[str, StagedTable] = {}
    with _open_draft(target, plan, run) as draft:

        def stage_with_quarantine(load: TableLoad) -> None:
            parents = {
                name: draft.tables[name].rows for name in plan.parents_of(load.target)
            }
            legacy_df = legacy.table(load.source)
            classified_df = materialize(
                with_outcome(legacy_df, load, plan, parents, case_blind)
            )
            is_loaded = F.col("outcome") == LOADED
            name = _quarantine_name(load)
            draft.reload(load, classified_df.filter(is_loaded))
            quarantine_tables[name] = target.state.stage(
                name, classified_df.filter(~is_loaded)
            )

        run_concurrently(target.spark, draft.carry_over, plan.keep + plan.empty)
        for loads in plan.load_waves():
            run_concurrently(target.spark, stage_with_quarantine, loads)
        if not draft.check_keys(case_blind).isEmpty():
            raise KeyViolationError(
                "kept tables break a key; see the violations among the findings"
            )
        draft.publish(quarantine_tables)

    outcome_dfs = [
        df.select(F.lit(load.source).alias("source_table"), "outcome")
        for load in plan.reload
        for df in (
            draft.rows[load.target].withColumn("outcome", F.lit(LOADED)),
            quarantine_tables[_quarantine_name(load)].rows,
        )
    ]
    grouped = union_all(outcome_dfs).groupBy("source_table", "outcome")
    return grouped.agg(F.count("*").alias("row_count"))


def _quarantine_name(load: TableLoad) -> str:
    return f"quarantined_{load.source}"
