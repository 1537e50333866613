"""Skew-tolerant joins against lookup tables with one row per key.

Adaptive query execution splits a skewed join partition only if both inputs come directly from a
shuffle. An input just grouped by the join key does not, because Spark reuses its partitioning, so
a hot key ends up in a single task. Null-safe equality is partitioned differently from grouping,
so these joins always use it and handle null keys explicitly.

No broadcast hints are used: Spark broadcasts an input only if it finds it small enough.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapseguard.operators.columns import filter_not_null


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: Collection[str] = (),
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`, which must have one row per key.

    Null keys never match, except in the columns listed in `nulls_match`.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    lookup_df = filter_not_null(
        lookup_df, [key for key in keys if key not in nulls_match]
    )
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in `other`. Multiple matches do not duplicate a row."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    nulls_match: Collection[str] = (),
) -> DataFrame:
    """Return rows with no matching key in `other`, keeping duplicates and unmatched null keys."""
    return lookup_join(
        df, other.select(*keys).distinct(), keys, "left_anti", nulls_match
    )


def with_match_flag(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's key exists in `other`."""
    lookup_df = other.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(df, lookup_df, keys).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile: int = 256
) -> DataFrame:
    """Perform a salted inner join on a many-to-many key.

    Spark plans by input size, but the output can be far larger. To spread the load, each key's
    right rows are salted into buckets of about `tile` rows, its left rows are replicated to every
    bucket, and the buckets are distributed across all shuffle partitions.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_counts = right.groupBy(key).agg(F.ceil(F.count("*") / tile).alias("_tile"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_tile") - 1))
    row_salt = F.pmod(F.xxhash64(*right.columns), F.col("_tile"))
    left, right = (
        lookup_join(df, bucket_counts, [key], "inner")
        .withColumn("_tile", salt)
        .repartition(num_partitions, key, "_tile")
        for df, salt in ((left, all_salts), (right, row_salt))
    )
    return left.join(right, [key, "_tile"]).drop("_tile")
