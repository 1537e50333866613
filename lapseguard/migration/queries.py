"""Named entry points for migration jobs and checks.

Each takes the location of the input tables and returns a DataFrame. Jobs that write also accept an
`output` location; later calls with the same location resume from the stored state.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.migration import profiling
from lapseguard.migration.checks import audit_summary, find_violations
from lapseguard.migration.jobs import merge_into, migrate, migrate_with_quarantine
from lapseguard.migration.loading import (
    find_missing_rows,
    convert_legacy_rows,
    find_missing_parents,
    next_identity,
)
from lapseguard.migration.repair import suggest_repairs
from lapseguard.operators.changes import insert_select
from lapseguard.operators.columns import union_all, with_constants
from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.plans.migration import (
    RELOAD_PLAN,
    SUBMISSIONS_LOAD,
    TRACKING_PLAN,
    ForeignKey,
    MigrationPlan,
)
from lapseguard.session import run_concurrently, create_literal_df
from lapseguard.sources.readers import Location, TableSource, open_source, scan_tables
from lapseguard.sources.scratch import materialize
from lapseguard.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def legacy_migration(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
    plan: MigrationPlan = TRACKING_PLAN,
    legacy: Location | None = None,
    enforce_keys: bool = True,
    case_blind: bool = False,
) -> DataFrame:
    """Keep, truncate or reload each table and return a per-table report.

    By default, the snapshot is published only if all key constraints hold. `source` contains the
    current tables, and also the legacy tables unless `legacy` is given.
    """
    target = Workspace(spark, source, output)
    legacy = open_source(spark, legacy or source)
    return migrate(legacy, target, plan, run, enforce_keys, case_blind).report()


def legacy_merge(
    spark: SparkSession,
    source: Location,
    legacy: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
    plan: MigrationPlan = TRACKING_PLAN,
    case_blind: bool = True,
) -> DataFrame:
    """Merge the legacy tables, including contacts, into the live database at `source`.

    Existing rows are unchanged. Key matching and validation ignore case and trailing spaces unless
    `case_blind` is false. Orphans are written to the findings store and do not block publishing.
    """
    target = Workspace(spark, source, output)
    return merge_into(open_source(spark, legacy), target, plan, run, case_blind)


def migration_with_quarantine(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
    plan: MigrationPlan = RELOAD_PLAN,
    legacy: Location | None = None,
    case_blind: bool = False,
) -> DataFrame:
    """Publish a valid snapshot by quarantining legacy rows that violate a key constraint."""
    target = Workspace(spark, source, output)
    legacy = open_source(spark, legacy or source)
    return migrate_with_quarantine(legacy, target, plan, run, case_blind)


def migration_restart(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Simulate a failed load, a restart and a rerun in scratch space, counting rows after each.

    The first load fails because only three legacy tables are available. The target is reopened
    after each phase, so the counts reflect what a new reader would see.
    """
    plan = replace(RELOAD_PLAN, foreign_keys=())
    legacy = open_source(spark, source)
    failing_source = _PartiallyAvailableSource(
        legacy, [load.source for load in plan.reload[:3]]
    )
    target = Workspace(spark, legacy)
    target.state.store(
        {load.target: create_literal_df(spark, [], load.schema) for load in plan.reload}
    )
    row_count_dfs = []
    for phase, phase_source in [
        ("stopped", failing_source),
        ("restarted", legacy),
        ("repeated", legacy),
    ]:
        try:
            migrate(phase_source, target, plan, run)
        except _SourceUnavailableError as exc:
            logger.warning("the load stopped as rehearsed: %s", exc)
        target = Workspace(spark, legacy, target.root)
        row_count_dfs += [
            df.agg(
                F.lit(phase).alias("phase"),
                F.lit(name).alias("table_name"),
                F.count("*").alias("visible_rows"),
            )
            for name, df in target.state.tables(plan.loads).items()
        ]
    return union_all(row_count_dfs)


def migrate_submissions(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
) -> DataFrame:
    """Write legacy approvals as the new submissions table, with IDs, defaults and audit columns."""
    load = SUBMISSIONS_LOAD
    workspace = Workspace(spark, source, output)
    as_stored = bool(workspace.parquet_paths(load.source))
    submissions_df = convert_legacy_rows(
        workspace.table(load.source), load, run, as_stored=as_stored
    )
    return workspace.state.store_table(load.target, submissions_df)


def insert_missing_submissions(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
    legacy: Location | None = None,
    case_blind: bool = False,
) -> DataFrame:
    """Insert and return legacy approvals whose (project, board) key is not in the live table."""
    load = SUBMISSIONS_LOAD
    workspace = Workspace(spark, source, output)
    target_df = workspace.table(load.target)
    legacy_df = open_source(spark, legacy or source).table(load.source)
    missing_df = find_missing_rows(target_df, legacy_df, load, case_blind)
    inserted_df = convert_legacy_rows(
        missing_df, load, run, next_identity(target_df, load.identity)
    )
    workspace.state.store_table(load.target, insert_select(target_df, inserted_df))
    populated_columns = {load.identity, *load.columns, *load.defaults}
    return inserted_df.select(
        [name for name in load.schema.names if name in populated_columns]
    )


def insert_missing_parents(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    case_blind: bool = False,
) -> DataFrame:
    """Insert the missing parent projects, boards and addresses referenced by legacy rows."""
    plan = RELOAD_PLAN
    workspace = Workspace(spark, source, output)
    tables = workspace.tables([load.source for load in plan.reload])
    parent_keys = dict(plan.unique_keys)

    def build_missing_rows(parent: str) -> DataFrame:
        child_dfs = [
            tables[plan.loads[child].source] for child in plan.children_of(parent)
        ]
        missing_df = find_missing_parents(
            tables[parent], child_dfs, parent_keys[parent], case_blind
        )
        load = plan.loads[parent]
        return materialize(with_constants(missing_df, load.defaults, load.schema))

    inserts_by_table = dict(
        zip(parent_keys, run_concurrently(spark, build_missing_rows, parent_keys))
    )
    workspace.state.store(
        {
            name: union_all([tables[name], df.drop("child_rows")])
            for name, df in inserts_by_table.items()
        }
    )
    report_df = union_all(
        df.withColumns(
            {"parent_table": F.lit(name), "key_value": F.col(parent_keys[name][0])}
        )
        for name, df in inserts_by_table.items()
    )
    binder_status = F.col("regulatory_binder_status").alias("binder_status")
    return report_df.select("parent_table", "key_value", "child_rows", binder_status)


def foreign_key_audit(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    keys: Sequence[ForeignKey] = TRACKING_PLAN.foreign_keys,
    case_blind: bool = False,
) -> DataFrame:
    """Write every row that violates a foreign key and return violation counts per foreign key."""
    workspace = Workspace(spark, source, output)
    tables = workspace.tables({name for fk in keys for name in (fk.child, fk.parent)})
    violations_df = find_violations(spark, tables, keys, case_blind=case_blind)
    orphans_df = workspace.findings.store_table("orphans", violations_df)
    summary_df = audit_summary(tables, keys, orphans_df)
    return summary_df.withColumnRenamed("table_name", "child_table").drop("key_columns")


def duplicate_parent_keys(spark: SparkSession, source: Location) -> DataFrame:
    """Find duplicate values in the columns referenced by foreign keys."""
    unique_keys = TRACKING_PLAN.unique_keys
    tables = open_source(spark, source).tables([name for name, _ in unique_keys])
    return find_violations(spark, tables, unique_keys=unique_keys).select(
        "table_name",
        F.get("key_values", 0).alias("key_1"),
        F.get("key_values", 1).alias("key_2"),
        "copies",
    )


def collation_key_collisions(spark: SparkSession, source: Location) -> DataFrame:
    """Find parent keys that would collide in a target that ignores case and trailing spaces."""
    legacy = open_source(spark, source)
    keys_df = union_all(
        legacy.table(name).select(
            F.lit(name).alias("table_name"), F.col(column).alias("key")
        )
        for name, (column,) in RELOAD_PLAN.unique_keys
    )
    return profiling.find_collation_collisions(keys_df)


def migration_reconciliation(
    spark: SparkSession, source: Location, legacy: Location | None = None
) -> DataFrame:
    """Compare legacy and current approvals to show what a reload would add, remove or revert."""
    return profiling.reconcile_approvals(
        open_source(spark, legacy or source).table("projectbodies"),
        open_source(spark, source).table("irb_submissions"),
    )


def orphan_repair_suggestions(spark: SparkSession, source: Location) -> DataFrame:
    """Suggest the intended project for each unknown project referenced by legacy rows."""
    projects_df, *child_dfs = scan_tables(
        spark, source, "projects", "projectbodies", "projectemails"
    )
    return suggest_repairs(
        find_missing_parents(projects_df, child_dfs, ["project"]),
        projects_df,
        "project",
    )


def legacy_column_profile(spark: SparkSession, source: Location) -> DataFrame:
    """Profile each migrated column to determine the target's nullability, widths and ranges."""
    loads = RELOAD_PLAN.reload
    tables = open_source(spark, source).tables([load.source for load in loads])
    return profiling.profile_columns(
        {
            load.source: tables[load.source].select(*load.columns.values())
            for load in loads
        }
    )


class _SourceUnavailableError(OSError):
    """Injected by the recovery simulation to mimic a source outage."""


class _PartiallyAvailableSource(TableSource):
    """A source that loads the `available` tables and raises an error for all others."""

    def __init__(self, source: TableSource, available: Collection[str]):
        super().__init__(source.spark)
        self.source = source
        self.available = available

    def load(self, name: str) -> DataFrame:
        if name not in self.available:
            raise _SourceUnavailableError(
                f"the legacy database went away before {name} was read"
            )
        return self.source.load(name)
