"""Approximate frequent values (heavy hitters) in a single scan with bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The sketch overestimates a count by at most this factor * total rows / tracked items.
_ERROR_FACTOR = 3.5

# Merge sketches in two stages so that no single task merges the sketches of every partition.
_MERGE_GROUPS = 256


def approx_frequent_values(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return values whose relative frequency exceeds `support`, with a row count `estimate`.

    There are no false negatives. Frequencies are never underestimated and are overestimated by at
    most `support / 4`, so values with a frequency above `0.75 * support` may also be returned.
    """
    max_items_tracked = math.ceil(4 * _ERROR_FACTOR / support)
    max_results = math.ceil(2 / support)
    partial_sketches = df.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col(column), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.count(column).alias("total"),
    )
    # Without a grouping key, an empty partition would yield a sketch that Spark cannot serialise.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_results)
    )
    return (
        merged.select("total", F.inline(top_k))
        .filter(F.col("count") > F.col("total") * support)
        .select(F.col("item").alias(column), F.col("count").alias("estimate"))
    )
