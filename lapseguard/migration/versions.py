"""Submission history (SCD Type 2), built from full exports of a table that is updated in place.

Each load writes only the open versions and those it closes, so its cost scales with the size of
the table rather than the length of the history.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.operators.columns import union_all
from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.sources.readers import Location, open_later_export
from lapseguard.sources.scratch import materialize
from lapseguard.sources.snapshots import Snapshots
from lapseguard.sources.workspace import Workspace

_ID_COLUMN = "submission_id"
_OPEN = "open_versions"
_ENDED = "ended_versions"
_LAST_EXPORT = "last export"


def submission_history(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
    export: Location | None = None,
    exported_on: date | None = None,
) -> DataFrame:
    """Initialize the history from the source as of the run date, then apply one later export.

    The later export defaults to the source's `irb_submissions_later`, dated a week after the run.
    """
    root = Workspace(spark, source, output).root
    export_date = exported_on or run.as_of + timedelta(7)
    if _LAST_EXPORT not in _open_history(spark, root).progress:
        load_submission_export(spark, source, root, run.as_of)
    versions_df = load_submission_export(
        spark, open_later_export(spark, source, export), root, export_date
    )
    return versions_df.select(
        _ID_COLUMN,
        "valid_from",
        "valid_to",
        "ended_by",
        "changed_columns",
        "expiry_date",
        "expirystatus",
    )


def load_submission_export(
    spark: SparkSession, source: Location, output: str, exported_on: date
) -> DataFrame:
    """Apply a full submissions export to the history and return all versions.

    A new or changed submission opens a version that records its `changed_columns`. The previous
    version is closed with `valid_to`, and `ended_by` is set to `changed`, or to `removed` if the
    submission is missing from the export. Reloading the latest export date is a no-op; an earlier
    date raises `ValueError`.
    """
    history = _open_history(spark, output)
    export_date = exported_on.isoformat()
    last_export_date = history.progress.get(_LAST_EXPORT, "")
    if export_date < last_export_date:
        raise ValueError(f"the history already holds the export of {last_export_date}")
    if export_date > last_export_date:
        export_df = Workspace(spark, source, output).source.table("irb_submissions")
        open_df, ended_df = _diff_versions(history, export_df, exported_on)
        staged = history.stage_all({_OPEN: open_df, _ENDED: ended_df})
        history.publish(
            {_OPEN: staged[_OPEN]},
            {_ENDED: staged[_ENDED]},
            {_LAST_EXPORT: export_date},
        )
    ended_df = spark.read.parquet(*history.paths[_ENDED], mergeSchema=True)
    return union_all([history.load(_OPEN), ended_df])


def _open_history(spark: SparkSession, output: str) -> Snapshots:
    return Snapshots(spark, f"{output}/submission_history")


def _diff_versions(
    history: Snapshots, export_df: DataFrame, export_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return the versions that are open after the export and the versions it closes."""
    initial_metadata = {
        "valid_from": F.lit(export_date),
        "changed_columns": F.lit(None).cast("string"),
    }
    new_df = export_df.withColumns(initial_metadata)
    old_df = history.load(_OPEN) if _OPEN in history else new_df.limit(0)
    # Align the schemas: a column missing from either side is treated as null.
    old_df = union_all([new_df.limit(0), old_df])
    new_df = union_all([old_df.limit(0), new_df])
    before, after = F.col("old"), F.col("new")
    changed_columns = [
        F.when(~before[name].eqNullSafe(after[name]), name)
        for name in sorted(set(new_df.columns) - set(initial_metadata))
    ]
    row_struct = F.struct("*")
    joined_df = old_df.select(_ID_COLUMN, row_struct.alias("old")).join(
        new_df.select(_ID_COLUMN, row_struct.alias("new")), _ID_COLUMN, "full"
    )
    joined_df = joined_df.withColumn("changes", F.concat_ws(",", *changed_columns))

    is_unchanged = F.col("changes") == ""
    next_version = after.withField(
        "changed_columns", F.when(before.isNotNull(), F.col("changes"))
    )
    versions_df = joined_df.select(
        after.isNotNull().alias("is_exported"),
        F.when(is_unchanged, before).otherwise(next_version).alias("current"),
        F.when(~is_unchanged, before).alias("ended"),
    )
    # Compute the join once for both outputs. The initial load needs no join and closes no versions.
    if _OPEN in history:
        versions_df = materialize(versions_df)
        ended_df = versions_df.filter(F.col("ended").isNotNull())
    else:
        ended_df = versions_df.limit(0)
    ended_by = (
        F.when(F.col("is_exported"), "changed").otherwise("removed").alias("ended_by")
    )
    return (
        versions_df.filter("is_exported").select("current.*"),
        ended_df.select("ended.*", F.lit(export_date).alias("valid_to"), ended_by),
    )
