"""Helpers for loading legacy rows into the target schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapseguard.migration.checks import COMPARISON_KEY, with_comparison_key
from lapseguard.operators.columns import (
    conform_to_schema,
    map_columns,
    filter_not_null,
    union_all,
    with_audit_columns,
    with_constants,
)
from lapseguard.operators.joins import anti_join
from lapseguard.operators.numbering import assign_identity, number_as_stored
from lapseguard.plans.context import RunContext
from lapseguard.plans.migration import TableLoad


def convert_legacy_rows(
    legacy_df: DataFrame,
    load: TableLoad,
    run: RunContext,
    first_id: int = 1,
    as_stored: bool = False,
) -> DataFrame:
    """Convert each legacy row to the target schema, preserving duplicates and nulls.

    Set `as_stored` only if `legacy_df` is a complete Parquet table; it avoids copying the data.
    """
    df = map_columns(legacy_df, load.columns)
    if load.identity:
        assign_ids = number_as_stored if as_stored else assign_identity
        df = assign_ids(df, load.identity, first_id)
    df = with_constants(df, load.defaults, load.schema)
    if load.audited:
        df = with_audit_columns(df, run.user, run.started_at)
    return conform_to_schema(df, load.schema)


def find_missing_rows(
    target_df: DataFrame, legacy_df: DataFrame, load: TableLoad, case_blind: bool
) -> DataFrame:
    """Return the legacy rows whose key is missing from the target or contains a null.

    Original key values and duplicate rows are preserved.
    """
    keyed_legacy_df = with_comparison_key(
        legacy_df, [load.columns[name] for name in load.key], case_blind
    )
    keyed_target_df = with_comparison_key(target_df, load.key, case_blind)
    return anti_join(keyed_legacy_df, keyed_target_df, [COMPARISON_KEY]).drop(
        COMPARISON_KEY
    )


def next_identity(df: DataFrame, column: str) -> int:
    """Return the smallest positive ID greater than every existing ID."""
    max_id = df.agg(F.max(column)).first()[0]
    return max(max_id or 0, 0) + 1


def find_missing_parents(
    parent_df: DataFrame,
    child_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    case_blind: bool = False,
) -> DataFrame:
    """Return the child keys missing from the parent table, each with its `child_rows` count.

    With `case_blind`, variants that differ only in case or trailing spaces are grouped and
    represented by the first in code point order.
    """
    child_keys_df = union_all(
        filter_not_null(child_df, keys).select(*keys) for child_df in child_dfs
    )
    key_counts_df = child_keys_df.groupBy(*keys).agg(F.count("*").alias("child_rows"))
    if not case_blind:
        return anti_join(key_counts_df, parent_df, keys)
    key_counts_df, keyed_parent_df = (
        with_comparison_key(df, keys, case_blind) for df in (key_counts_df, parent_df)
    )
    return (
        anti_join(key_counts_df, keyed_parent_df, [COMPARISON_KEY])
        .groupBy(COMPARISON_KEY)
        .agg(
            F.min(F.struct(*keys)).alias("spelling"),
            F.sum("child_rows").alias("child_rows"),
        )
        .select("spelling.*", "child_rows")
    )
