"""Insert, update and truncate operations that return new DataFrames without modifying the input."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapseguard.operators.columns import conform_to_schema
from lapseguard.operators.joins import lookup_join


def insert_select(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Append `source_df` to `target_df`, filling columns missing from the source with nulls."""
    if unknown_columns := set(source_df.columns) - set(target_df.columns):
        raise ValueError(f"the table has no columns {sorted(unknown_columns)}")
    return target_df.unionByName(conform_to_schema(source_df, target_df.schema))


def truncate_tables(
    tables: Mapping[str, DataFrame], names: Iterable[str]
) -> dict[str, DataFrame]:
    """Return all tables with the named ones truncated, preserving schemas without reading data."""
    return dict(tables) | {name: tables[name].filter(F.lit(False)) for name in names}


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Update columns in the rows that match the condition.

    All columns are updated in one projection, so the condition can safely reference them.
    """
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def update_by_key(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the non-null values from `updates_df`, which must have at most one row per key."""
    aliases = {name: f"_new_{name}" for name in updates_df.columns if name not in keys}
    return (
        lookup_join(target_df, updates_df.withColumnsRenamed(aliases), keys)
        .withColumns({name: F.coalesce(alias, name) for name, alias in aliases.items()})
        .drop(*aliases.values())
    )
