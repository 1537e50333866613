"""Classify legacy rows as loadable or quarantined based on key constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapseguard.migration.checks import COMPARISON_KEY, with_comparison_key
from lapseguard.operators.changes import update_where
from lapseguard.operators.joins import lookup_join, with_match_flag
from lapseguard.plans.migration import MigrationPlan, TableLoad
from lapseguard.sources.scratch import materialize

LOADED = "loaded"


def with_outcome(
    legacy_df: DataFrame,
    load: TableLoad,
    plan: MigrationPlan,
    parents: Mapping[str, DataFrame],
    case_blind: bool = False,
) -> DataFrame:
    """Add an `outcome` column with each row's first violation, or `loaded` if it has none.

    Rows whose foreign key has no match in `parents` are marked `unknown_<entity>`. In referenced
    tables, keys containing a null are marked `null_key`, and all but one row per key is marked
    `duplicate_key`. With `case_blind`, keys that differ only in case or trailing spaces count as
    duplicates, and the first in code point order is loaded.
    """
    df = legacy_df.withColumn("outcome", F.lit(LOADED))
    for fk in plan.foreign_keys:
        if fk.child == load.target:
            df = with_comparison_key(
                df, [load.columns[name] for name in fk.columns], case_blind
            )
            parent_df = with_comparison_key(parents[fk.parent], fk.columns, case_blind)
            df = _reject_orphans(df, parent_df, f"unknown_{plan.entity(fk.parent)}")
    for table, columns in plan.unique_keys:
        if table == load.target:
            df = _reject_bad_keys(
                df, [load.columns[name] for name in columns], case_blind
            )
    return df.drop(COMPARISON_KEY)


def _reject_orphans(df: DataFrame, parent_df: DataFrame, outcome: str) -> DataFrame:
    is_orphan = (
        (F.col("outcome") == LOADED) & F.isnotnull(COMPARISON_KEY) & ~F.col("_known")
    )
    flagged_df = with_match_flag(df, parent_df, [COMPARISON_KEY], "_known")
    return update_where(flagged_df, is_orphan, {"outcome": outcome}).drop("_known")


def _reject_bad_keys(df: DataFrame, keys: Sequence[str], case_blind: bool) -> DataFrame:
    """Mark rows with null or duplicate keys as rejected.

    The row to keep is chosen by aggregation, because a ranking window would send all rows for a
    skewed key to one task.
    """
    is_valid = F.col("outcome") == LOADED
    df = with_comparison_key(df, keys, case_blind)
    df = update_where(df, is_valid & F.isnull(COMPARISON_KEY), {"outcome": "null_key"})
    sort_key = F.struct(*keys, F.monotonically_increasing_id().alias("_number"))
    tagged_df = materialize(df.withColumn("_tag", sort_key))
    retained_tags_df = (
        tagged_df.filter(is_valid)
        .groupBy(COMPARISON_KEY)
        .agg(F.min("_tag").alias("_keeper"), F.count("*").alias("_copies"))
        .filter(F.col("_copies") > 1)
        .drop("_copies")
    )
    is_duplicate = is_valid & (F.col("_tag") != F.col("_keeper"))
    joined_df = lookup_join(tagged_df, retained_tags_df, [COMPARISON_KEY])
    return update_where(joined_df, is_duplicate, {"outcome": "duplicate_key"}).drop(
        "_tag", "_keeper"
    )
