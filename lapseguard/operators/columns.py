"""Narrow transformations for reshaping DataFrames without a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapseguard.functions.dates import run_timestamp
from lapseguard.functions.predicates import all_not_null, any_of
from lapseguard.functions.text import run_user


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its mapping key, for use in `select`, `agg` or `struct`."""
    return [column.alias(name) for name, column in columns.items()]


def map_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a mapping of target names to source names."""
    return df.select(
        [F.col(source).alias(target) for target, source in column_mapping.items()]
    )


def with_constants(
    df: DataFrame, values: Mapping[str, object], schema: StructType
) -> DataFrame:
    """Set columns to literal values, including null, cast to their types in the schema."""
    constants = {
        name: F.lit(value).cast(schema[name].dataType) for name, value in values.items()
    }
    return df.withColumns(constants) if constants else df


def with_audit_columns(
    df: DataFrame, user: str | None, run_time: datetime
) -> DataFrame:
    """Add the `created_by`, `created_at` and `modified_at` audit columns."""
    timestamp = run_timestamp(run_time)
    return df.withColumns(
        {
            "created_by": run_user(user),
            "created_at": timestamp,
            "modified_at": timestamp,
        }
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns in order, filling missing columns with nulls."""
    existing_columns = df.columns
    if existing_columns == schema.names:
        return df
    missing_columns = dict.fromkeys(
        name for name in schema.names if name not in existing_columns
    )
    return with_constants(df, missing_columns, schema).select(schema.names)


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows with no nulls in `columns`. Unlike `dropna`, this allows predicate pushdown."""
    return df.filter(all_not_null(columns))


def unpivot_groups(
    df: DataFrame,
    id_columns: Sequence[str | Column],
    groups: Iterable[Mapping[str, Column]],
) -> DataFrame:
    """Unpivot to one row per input row and column group in one scan, keeping all-null groups."""
    return df.select(
        *id_columns,
        F.inline(F.array(*[F.struct(*alias_columns(group)) for group in groups]))
    )


def unpivot_where(
    df: DataFrame,
    id_columns: Sequence[str | Column],
    groups: Sequence[Mapping[str, Column]],
) -> DataFrame:
    """Unpivot like `unpivot_groups`, keeping only groups whose `applies` predicate is true.

    Rows that match no group are filtered out first to allow predicate pushdown.
    """
    filtered_df = df.filter(any_of(group["applies"] for group in groups))
    return (
        unpivot_groups(filtered_df, id_columns, groups)
        .filter("applies")
        .drop("applies")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
