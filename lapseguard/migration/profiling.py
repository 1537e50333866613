"""Pre-migration profiling and reconciliation of legacy data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructField

from lapseguard.functions.text import collation_key
from lapseguard.operators.columns import union_all, unpivot_groups
from lapseguard.schemas import BIGINT, TEXT, build_schema
from lapseguard.session import create_literal_df


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row, null and exact distinct counts, min, max and maximum length.

    Each table is scanned once, and values are partially aggregated before the shuffle.
    """
    unpivoted_df = union_all(
        unpivot_groups(
            df, [F.lit(name).alias("table_name")], map(_value_and_rank, df.schema)
        )
        for name, df in tables.items()
    )
    value_counts_df = unpivoted_df.groupBy(unpivoted_df.columns).agg(
        F.count("*").alias("rows")
    )
    all_columns_df = create_literal_df(
        unpivoted_df.sparkSession,
        [
            {"table_name": name, "column_name": column, "rows": 0}
            for name, df in tables.items()
            for column in df.columns
        ],
        build_schema(table_name=TEXT, column_name=TEXT, rows=BIGINT),
    )
    text = F.col("text")
    sort_key = F.when(text.isNotNull(), F.struct("rank", text))
    return (
        union_all([value_counts_df, all_columns_df])
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(text.isNull(), F.col("rows"))).alias("null_rows"),
            F.count(text).alias("distinct_values"),
            F.min(sort_key)["text"].alias("min_value"),
            F.max(sort_key)["text"].alias("max_value"),
            F.max(F.length(text)).alias("max_length"),
        )
    )


def _value_and_rank(field: StructField) -> dict[str, Column]:
    """Return the value as a string, with a `rank` for types that do not sort lexicographically."""
    value = F.col(field.name)
    if isinstance(field.dataType, DateType):
        rank = F.unix_date(value)
    else:
        rank = value if isinstance(field.dataType, IntegralType) else F.lit(0)
    return {
        "column_name": F.lit(field.name),
        "rank": rank.cast("bigint"),
        "text": value.cast("string"),
    }


def find_collation_collisions(keys_df: DataFrame) -> DataFrame:
    """Find `key` values within each `table_name` that differ only in case or trailing spaces."""
    return (
        keys_df.filter(F.col("key").isNotNull())
        .groupBy("table_name", "key")
        .count()
        .groupBy("table_name", collation_key(F.col("key")).alias("folded_key"))
        .agg(
            F.count("*").alias("spellings"),
            F.sum("count").alias("row_count"),
            F.min("key").alias("first_spelling"),
        )
        .filter(F.col("spellings") > 1)
    )


def reconcile_approvals(legacy_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compare legacy and current approvals by project and board, including null keys.

    Returns each side's row count and latest expiry date, plus a `verdict`. Aggregating the union
    takes one shuffle, whereas a full outer join of two aggregates takes more.
    """
    group_keys = ["project", "regbody"]
    is_legacy = F.col("is_legacy")
    legacy_df = legacy_df.select(
        *group_keys, F.col("expirydate").alias("day"), F.lit(True).alias("is_legacy")
    )
    current_df = current_df.select(*group_keys, F.col("expiry_date").alias("day"))
    combined_df = legacy_df.unionByName(
        current_df.withColumn("is_legacy", F.lit(False))
    )
    comparison_df = combined_df.groupBy(group_keys).agg(
        F.count_if(is_legacy).alias("legacy_rows"),
        F.count_if(~is_legacy).alias("current_rows"),
        F.max(F.when(is_legacy, F.col("day"))).alias("legacy_expiry"),
        F.max(F.when(~is_legacy, F.col("day"))).alias("current_expiry"),
    )
    legacy_expiry = F.col("legacy_expiry")
    current_expiry = F.col("current_expiry")
    verdict = (
        F.when(F.col("current_rows") == 0, "legacy_only")
        .when(F.col("legacy_rows") == 0, "current_only")
        .when(legacy_expiry.eqNullSafe(current_expiry), "same")
        .when(
            current_expiry.isNull() | (legacy_expiry > current_expiry), "legacy_later"
        )
        .otherwise("current_later")
    )
    return comparison_df.withColumn("verdict", verdict)
