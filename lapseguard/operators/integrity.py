"""Checks for foreign key and uniqueness constraints, which Parquet does not enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapseguard.operators.columns import filter_not_null
from lapseguard.operators.joins import anti_join


def find_orphan_rows(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child rows with no matching parent row, ignoring keys that contain a null."""
    return anti_join(filter_not_null(child, keys), parent, keys)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count (`copies`), ignoring keys that contain a null."""
    key_counts = (
        filter_not_null(df, keys).groupBy(*keys).agg(F.count("*").alias("copies"))
    )
    return key_counts.filter(F.col("copies") > 1)
