"""Consecutive row numbering without moving all data to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapseguard.operators.joins import lookup_join
from lapseguard.schemas import BIGINT, build_schema
from lapseguard.session import create_literal_df
from lapseguard.sources.scratch import materialize


def assign_identity(rows: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Assign consecutive IDs from `start` in the current row order, without a shuffle.

    Rows are numbered within each partition, then offset by the sizes of the preceding partitions.
    The counters are materialized first so that task retries cannot change the numbering.
    Only one summary row per partition is collected to the driver.
    """
    index_cols = {
        "_part": F.spark_partition_id(),
        "_counter": F.monotonically_increasing_id(),
    }
    return _apply_partition_offsets(
        materialize(rows.withColumns(index_cols)), name, start
    )


def number_as_stored(table: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Number an unfiltered Parquet table like `assign_identity`, without materializing it.

    A row's index within its file is stable across task retries. Only one summary row per file is
    collected to the driver.
    """
    index_cols = {
        "_part": F.xxhash64("_metadata.file_path"),
        "_counter": F.col("_metadata.row_index"),
    }
    return _apply_partition_offsets(table.withColumns(index_cols), name, start)


def number_in_order(
    rows: DataFrame, name: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Number the rows from 1 in the given order, nulls first, using a range-partitioned sort."""
    return assign_identity(
        rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by), name
    )


def number_within_groups(
    rows: DataFrame, name: str, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Number each group's rows from 1. Unlike a window, this splits large groups across tasks."""
    numbered = number_in_order(rows, name, [*keys, *order_by])
    group_offsets = numbered.groupBy(*keys).agg((F.min(name) - 1).alias("_before"))
    joined = lookup_join(numbered, group_offsets, keys, "inner", nulls_match=keys)
    return joined.withColumn(name, F.col(name) - F.col("_before")).drop("_before")


def _apply_partition_offsets(df: DataFrame, name: str, start: int) -> DataFrame:
    """Convert a `_counter` that is consecutive within each `_part` into a global row number."""
    partition_stats = df.groupBy("_part").agg(F.min("_counter"), F.count("*")).collect()
    offsets, next_number = [], start
    for partition_id, first_counter, row_count in sorted(partition_stats):
        offsets.append({"_part": partition_id, "_shift": next_number - first_counter})
        next_number += row_count
    offsets = create_literal_df(
        df.sparkSession, offsets, build_schema(_part=BIGINT, _shift=BIGINT)
    )
    row_number = (F.col("_counter") + F.col("_shift")).alias(name)
    return df.join(offsets, "_part").select(
        row_number, *df.drop("_part", "_counter").columns
    )
