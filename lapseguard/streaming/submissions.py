"""Streaming jobs for submissions from the live and legacy systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.migration.loading import convert_legacy_rows, next_identity
from lapseguard.migration.quarantine import LOADED, with_outcome
from lapseguard.operators.columns import conform_to_schema, filter_not_null
from lapseguard.operators.joins import with_match_flag
from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.plans.migration import RELOAD_PLAN, SUBMISSIONS_LOAD
from lapseguard.schemas import (
    BIGINT,
    DATE,
    PROJECT_BOARD_KEY,
    TABLES,
    TEXT,
    build_schema,
)
from lapseguard.session import create_literal_df
from lapseguard.sources.scratch import materialize
from lapseguard.sources.workspace import Workspace
from lapseguard.streaming.keyed_table import KeyedTable
from lapseguard.streaming.running import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    filter_by_batch_keys,
)

_CURRENT_APPROVALS_STREAM = "current_approvals"
_LATEST_APPROVAL_SCHEMA = build_schema(
    expiry_date=DATE, submission_id=BIGINT, expirystatus=TEXT
)

_LAST_BATCH_KEY = "last legacy batch"
_OUTCOME_TABLE = "legacy_sync_outcomes"
_OUTCOMES_SCHEMA = build_schema(
    project=TEXT, regbody=TEXT, outcome=TEXT, row_count=BIGINT
)


def stream_current_approvals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest-expiring approval per project and board, regardless of arrival order."""
    workspace = Workspace(spark, source, output)
    job = StreamJob(workspace, _CURRENT_APPROVALS_STREAM, pace)
    submissions = filter_not_null(
        job.read("irb_submissions"), [*PROJECT_BOARD_KEY, "expiry_date"]
    )
    approvals = submissions.select(
        *PROJECT_BOARD_KEY, F.struct(_LATEST_APPROVAL_SCHEMA.names).alias("latest")
    )
    job.run(approvals, _open_current_approvals_table(workspace).upsert)
    return read_current_approvals(spark, workspace.root)


def read_current_approvals(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of `stream_current_approvals` as of its last completed batch."""
    approvals = _open_current_approvals_table(Workspace(spark, {}, output)).read()
    return approvals.select(
        *PROJECT_BOARD_KEY,
        "latest.submission_id",
        "latest.expiry_date",
        "latest.expirystatus",
    )


def stream_legacy_sync(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally load legacy approvals during cutover, and count rows per key and outcome.

    Rows with an unknown project or board are quarantined, rows whose key was in the initial live
    table are skipped, and the rest are inserted. Each batch is committed together with its batch
    ID, so a batch replayed after a restart is skipped and its row IDs are never assigned twice.
    """
    load, workspace = SUBMISSIONS_LOAD, Workspace(spark, source, output)
    job, state = StreamJob(workspace, "legacy_sync", pace), workspace.state
    static_tables = workspace.source.tables(
        [load.target, *RELOAD_PLAN.parents_of(load.target)]
    )
    if load.target not in state:
        state.store_table(load.target, static_tables[load.target])
    target_df = state.load(load.target)
    next_id = next_identity(target_df, load.identity)

    def process_batch(legacy_df: DataFrame, batch_id: int) -> None:
        nonlocal next_id
        if batch_id <= state.progress.get(_LAST_BATCH_KEY, -1):
            return
        classified = materialize(
            _with_sync_outcome(materialize(legacy_df, spark), static_tables)
        )
        outcome = F.col("outcome")
        inserted = convert_legacy_rows(
            classified.filter(outcome == "inserted"), load, run, next_id
        )
        counts = classified.groupBy(*PROJECT_BOARD_KEY, outcome).agg(
            F.count("*").alias("row_count")
        )
        appends = {
            load.target: conform_to_schema(inserted, target_df.schema),
            f"quarantined_{load.source}": classified.filter(
                ~outcome.isin("inserted", "present")
            ),
            _OUTCOME_TABLE: counts,
        }
        staged = state.stage_all(appends)
        state.publish(extended=staged, progress={_LAST_BATCH_KEY: batch_id})
        next_id += staged[load.target].rows.count()

    job.run(job.read(load.source), process_batch)
    if _OUTCOME_TABLE not in state:
        return create_literal_df(spark, [], _OUTCOMES_SCHEMA)
    grouped = state.load(_OUTCOME_TABLE).groupBy(*PROJECT_BOARD_KEY, "outcome")
    return grouped.agg(F.sum("row_count").alias("row_count"))


def _open_current_approvals_table(workspace: Workspace) -> KeyedTable:
    schema = build_schema(project=TEXT, regbody=TEXT, latest=_LATEST_APPROVAL_SCHEMA)
    return KeyedTable(
        workspace.stream_tables(_CURRENT_APPROVALS_STREAM), schema, {"latest": F.max}
    )


def _with_sync_outcome(
    legacy_df: DataFrame, static_tables: dict[str, DataFrame]
) -> DataFrame:
    static_tables = {
        name: filter_by_batch_keys(
            legacy_df,
            df,
            [key for key in PROJECT_BOARD_KEY if key in TABLES[name].names],
        )
        for name, df in static_tables.items()
    }
    validated = with_outcome(legacy_df, SUBMISSIONS_LOAD, RELOAD_PLAN, static_tables)
    flagged = with_match_flag(
        validated, static_tables[SUBMISSIONS_LOAD.target], PROJECT_BOARD_KEY, "_present"
    )
    outcome = (
        F.when(F.col("outcome") != LOADED, F.col("outcome"))
        .when(F.col("_present"), "present")
        .otherwise("inserted")
    )
    return flagged.withColumn("outcome", outcome).drop("_present")
