"""Individual steps that migrate legacy records into published tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.functions.dates import run_timestamp
from lapseguard.functions.text import run_user
from lapseguard.migration.queries import legacy_migration
from lapseguard.operators.changes import insert_select, truncate_tables
from lapseguard.operators.columns import (
    map_columns,
    union_all,
    with_audit_columns,
    with_constants,
)
from lapseguard.operators.integrity import find_duplicate_keys, find_orphan_rows
from lapseguard.operators.joins import anti_join
from lapseguard.operators.numbering import assign_identity, number_in_order
from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.plans.migration import (
    PROJECTS_LOAD,
    RELOAD_PLAN,
    SUBMISSIONS_LOAD,
    TRACKING_PLAN,
)
from lapseguard.sources.readers import Location, scan_table, scan_tables
from lapseguard.sources.workspace import Workspace


def legacy_approvals(spark: SparkSession, source: Location) -> DataFrame:
    """Read the legacy approvals and validate their schema, as the migration does."""
    return scan_table(spark, source, SUBMISSIONS_LOAD.source)


def legacy_approvals_renamed(spark: SparkSession, source: Location) -> DataFrame:
    """Map the legacy approval columns to their target names."""
    return map_columns(legacy_approvals(spark, source), SUBMISSIONS_LOAD.columns)


def legacy_approvals_stamped(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Add audit columns with the run's user and start time to the renamed legacy approvals."""
    return with_audit_columns(
        legacy_approvals_renamed(spark, source), run.user, run.started_at
    )


def legacy_approvals_numbered(spark: SparkSession, source: Location) -> DataFrame:
    """Assign ids to the renamed legacy approvals; unlike the load's ids, they are deterministic."""
    df = legacy_approvals_renamed(spark, source)
    # Without a tie-breaker, all duplicates of a row would be sorted by a single task.
    with_tiebreaker_df = assign_identity(df, "_tie")
    sort_columns = [*df.columns, "_tie"]
    return number_in_order(
        with_tiebreaker_df, SUBMISSIONS_LOAD.identity, sort_columns
    ).drop("_tie")


def legacy_projects_with_defaults(spark: SparkSession, source: Location) -> DataFrame:
    """Return the legacy projects with the default binder status."""
    projects_df = scan_table(spark, source, PROJECTS_LOAD.source)
    return with_constants(projects_df, PROJECTS_LOAD.defaults, PROJECTS_LOAD.schema)


def submission_ages(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Compute the full days between each live submission's last change and the start of the run."""
    run_at = run_timestamp(run.started_at)
    age_days = F.timestamp_diff("DAY", F.coalesce("modified_at", "created_at"), run_at)
    submissions_df = scan_table(spark, source, "irb_submissions")
    return submissions_df.select(
        "submission_id", run_at.alias("run_at"), age_days.alias("days_unchanged")
    )


def submission_authors(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Count the live submissions by author; a reload discards other users' manual entries."""
    by_author = scan_table(spark, source, "irb_submissions").groupBy("created_by")
    is_run_user = (
        F.col("created_by").eqNullSafe(run_user(run.user)).alias("is_run_user")
    )
    return by_author.agg(is_run_user, F.count("*").alias("submissions"))


def contacts_of_unlisted_projects(spark: SparkSession, source: Location) -> DataFrame:
    """Return contacts whose project is null or missing from the projects table."""
    return anti_join(
        *scan_tables(spark, source, "projectemails", "projects"), ["project"]
    )


def legacy_approvals_not_live(spark: SparkSession, source: Location) -> DataFrame:
    """Return legacy approvals with no matching project and board in the live table."""
    legacy_df, live_df = scan_tables(spark, source, "projectbodies", "irb_submissions")
    return anti_join(legacy_df, live_df, ["project", "regbody"])


def projects_with_unlisted_added(spark: SparkSession, source: Location) -> DataFrame:
    """Append the projects referenced only by contacts, leaving their binder status null."""
    missing_df = (
        contacts_of_unlisted_projects(spark, source)
        .select("project")
        .dropna()
        .distinct()
    )
    return insert_select(legacy_projects_with_defaults(spark, source), missing_df)


def submissions_at_unknown_boards(spark: SparkSession, source: Location) -> DataFrame:
    """Return submissions that violate the foreign key to the boards table."""
    orphans_df = find_orphan_rows(
        *scan_tables(spark, source, "irb_submissions", "regbodies"), ["regbody"]
    )
    return orphans_df.select("submission_id", "regbody")


def orphaned_samples(spark: SparkSession, source: Location) -> DataFrame:
    """Return samples that violate the composite foreign key to the transfer agreements."""
    samples_df, agreements_df = scan_tables(
        spark, source, "sample_tracking", "mta_tracking"
    )
    return find_orphan_rows(samples_df, agreements_df, ["project", "mta_institution"])


def repeated_legacy_approvals(spark: SparkSession, source: Location) -> DataFrame:
    """Return the duplicate (project, board) keys in the legacy table."""
    return find_duplicate_keys(legacy_approvals(spark, source), ["project", "regbody"])


def emptied_table_sizes(spark: SparkSession, source: Location) -> DataFrame:
    """Run the migration's truncate step in scratch storage and count rows before and after."""
    workspace = Workspace(spark, source)
    before = workspace.tables(TRACKING_PLAN.empty)
    after = workspace.state.store(truncate_tables(before, TRACKING_PLAN.empty))
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.lit(phase).alias("phase"),
            F.count("*").alias("row_count"),
        )
        for phase, tables in {"before": before, "after": after}.items()
        for name, df in tables.items()
    )


def trial_reload(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Load the five legacy tables into scratch storage to check whether they would be published."""
    return legacy_migration(spark, source, run=run, plan=RELOAD_PLAN)


def trial_migration_despite_violations(
    spark: SparkSession, source: Location, run: RunContext = EXAMPLE_RUN
) -> DataFrame:
    """Run the migration in scratch storage and publish even if key constraints are violated."""
    return legacy_migration(spark, source, run=run, enforce_keys=False)
