"""Foreign key and unique key validation, with all violations reported in one table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lapseguard.functions.predicates import all_not_null
from lapseguard.functions.text import collation_key
from lapseguard.operators.columns import (
    conform_to_schema,
    alias_columns,
    union_all,
    unpivot_groups,
)
from lapseguard.operators.integrity import find_duplicate_keys
from lapseguard.operators.joins import lookup_join
from lapseguard.plans.migration import ForeignKey
from lapseguard.schemas import BIGINT, TEXT, build_schema
from lapseguard.session import run_concurrently, create_literal_df
from lapseguard.sources.scratch import materialize

KEY_COLUMNS = ("table_name", "key_columns", "parent_table")

COMPARISON_KEY = "_compared_key"

VIOLATIONS_SCHEMA = build_schema(
    problem=TEXT,
    table_name=TEXT,
    key_columns=TEXT,
    parent_table=TEXT,
    key_values=ArrayType(TEXT),
    copies=BIGINT,
    row_json=TEXT,
)


def with_comparison_key(
    df: DataFrame, columns: Sequence[str], case_blind: bool
) -> DataFrame:
    """Combine the key columns into a `COMPARISON_KEY` column, null if any of them is null.

    With `case_blind`, keys are normalized to match a collation that ignores case and trailing
    spaces.
    """
    parts = [F.col(name).cast("string") for name in columns]
    key = F.array(*(map(collation_key, parts) if case_blind else parts))
    return df.withColumn(COMPARISON_KEY, F.when(all_not_null(columns), key))


def find_violations(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey] = (),
    unique_keys: Sequence[tuple[str, Sequence[str]]] = (),
    case_blind: bool = False,
) -> DataFrame:
    """Return all foreign key and unique key violations.

    The result has one `orphan` row per child row and violated foreign key, and one `duplicate` row
    per duplicated key value.
    """
    orphan_dfs = run_concurrently(
        spark, lambda fk: _find_orphans(tables, fk, case_blind), foreign_keys
    )
    duplicate_dfs = [
        find_duplicate_keys(
            with_comparison_key(tables[name], columns, case_blind), [COMPARISON_KEY]
        ).select(
            F.lit("duplicate").alias("problem"),
            F.lit(name).alias("table_name"),
            F.lit(", ".join(columns)).alias("key_columns"),
            F.col(COMPARISON_KEY).alias("key_values"),
            "copies",
        )
        for name, columns in unique_keys
    ]
    violation_dfs = [*orphan_dfs, *duplicate_dfs] or [
        create_literal_df(spark, [], VIOLATIONS_SCHEMA)
    ]
    return conform_to_schema(union_all(violation_dfs), VIOLATIONS_SCHEMA)


def audit_summary(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    orphans_df: DataFrame,
) -> DataFrame:
    """Return the `checked_rows`, `orphan_rows` and `orphan_keys` counts for each foreign key."""
    orphan_counts_df = (
        orphans_df.groupBy(*KEY_COLUMNS, "key_values")
        .count()
        .groupBy(*KEY_COLUMNS)
        .agg(F.sum("count").alias("orphan_rows"), F.count("*").alias("orphan_keys"))
    )
    checked_counts_df = union_all(
        _count_checked_rows(
            tables[child], [fk for fk in foreign_keys if fk.child == child]
        )
        for child in dict.fromkeys(fk.child for fk in foreign_keys)
    )
    return checked_counts_df.join(orphan_counts_df, list(KEY_COLUMNS), "left").fillna(0)


def _find_orphans(
    tables: Mapping[str, DataFrame], fk: ForeignKey, case_blind: bool
) -> DataFrame:
    """Return a violation for each child row whose foreign key has no matching parent.

    Unmatched keys are computed first. There are usually few, which avoids shuffling full rows.
    """
    child_df, parent_df = (
        with_comparison_key(tables[name], fk.columns, case_blind)
        for name in (fk.child, fk.parent)
    )
    # Aggregating the union finds unmatched keys in a single shuffle, regardless of key skew.
    combined_df = union_all(
        [
            child_df.select(COMPARISON_KEY),
            parent_df.select(COMPARISON_KEY, F.lit(1).alias("parent")),
        ]
    )
    parent_counts_df = combined_df.groupBy(COMPARISON_KEY).agg(
        F.count("parent").alias("parents")
    )
    unmatched_keys_df = materialize(parent_counts_df.filter(F.col("parents") == 0))
    return lookup_join(
        child_df, unmatched_keys_df, [COMPARISON_KEY], "left_semi"
    ).select(
        F.lit("orphan").alias("problem"),
        *alias_columns(_key_metadata(fk)),
        _key_values(fk.columns),
        F.to_json(F.struct(tables[fk.child].columns)).alias("row_json"),
    )


def _count_checked_rows(
    child_df: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """For each foreign key, count the rows with no null key column, using a single scan."""
    counts = {
        f"key_{i}": F.count_if(all_not_null(fk.columns))
        for i, fk in enumerate(foreign_keys)
    }
    groups = [
        _key_metadata(fk) | {"checked_rows": F.col(name)}
        for name, fk in zip(counts, foreign_keys)
    ]
    return unpivot_groups(child_df.agg(*alias_columns(counts)), [], groups)


def _key_metadata(fk: ForeignKey) -> dict[str, Column]:
    return dict(
        zip(KEY_COLUMNS, map(F.lit, [fk.child, ", ".join(fk.columns), fk.parent]))
    )


def _key_values(columns: Sequence[str]) -> Column:
    return F.array(*[F.col(name).cast("string") for name in columns]).alias(
        "key_values"
    )
