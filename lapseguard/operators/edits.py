"""Exact join on edit distance <= 1, implemented as an equi-join on deletion variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_SIZE = 128


def match_within_one_edit(
    texts: DataFrame, dictionary: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Pair each `text` with every dictionary `match` at an edit distance (`edits`) of 0 or 1.

    Both inputs must have a `text` column of distinct values. Two strings are one edit apart if
    deleting a character from one, or from both at the same position, makes them equal. Strings
    share a variant only if they are within one insertion of it, so common prefixes do not create
    large buckets. Candidate generation shuffles only hashes, and each candidate pair is then
    verified against the full strings.
    """
    left = texts.select(F.xxhash64("text").alias("text_id"), "text")
    right = dictionary.select(
        F.xxhash64("text").alias("match_id"), F.col("text").alias("match")
    )
    text_del_pos = F.col("text_cut")
    match_del_pos = F.col("match_cut")
    # Force a sort-merge join: Spark estimates sizes before the explode and would broadcast far
    # more data than it expects.
    candidates = (
        _deletion_variants(left, "text", block_size)
        .hint("merge")
        .join(_deletion_variants(right, "match", block_size), "variant")
        .filter(
            (text_del_pos == match_del_pos) | (text_del_pos == 0) | (match_del_pos == 0)
        )
        .groupBy("text_id", "match_id")
        .agg(F.max(F.greatest(text_del_pos, match_del_pos)).alias("cut"))
    )
    text, match = F.col("text"), F.col("match")
    return (
        candidates.join(left, "text_id")
        .join(right, "match_id")
        .filter(_matches_except_at(text, match, F.col("cut")))
        .select(text, match, (text != match).cast("int").alias("edits"))
    )


def _deletion_variants(df: DataFrame, text_col: str, block_size: int) -> DataFrame:
    """Hash each single-character deletion variant, plus the original string as position 0.

    The prefix and suffix around a block are hashed once per block rather than once per character,
    which keeps the cost low for very long strings.
    """
    row_id = F.col(f"{text_col}_id")
    start = F.col("start")
    position = F.col("position")
    block_starts = F.explode(
        F.sequence(F.lit(1), F.length(text_col) + 1, F.lit(block_size))
    )
    blocks = df.withColumn("start", block_starts).select(
        row_id,
        start,
        F.xxhash64(F.left(text_col, start - 1)).alias("before"),
        # Include one extra character, which shifts into the block after a deletion.
        F.substr(text_col, start, F.lit(block_size + 1)).alias("block"),
        F.xxhash64(F.substr(text_col, start + block_size)).alias("after_intact"),
        F.xxhash64(F.substr(text_col, start + block_size + 1)).alias("after_cut"),
    )
    original_hash = F.xxhash64(
        "before", F.left("block", F.lit(block_size)), "after_intact"
    )
    deletion_hash = F.xxhash64(
        "before", F.overlay("block", F.lit(""), position, 1), "after_cut"
    )
    return blocks.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.length("block")))
    ).select(
        row_id,
        F.when(position == 0, original_hash).otherwise(deletion_hash).alias("variant"),
        F.when(position == 0, 0)
        .otherwise(start + position - 1)
        .alias(f"{text_col}_cut"),
    )


def _matches_except_at(left: Column, right: Column, position: Column) -> Column:
    """Check that the strings are equal before and after `position` in the longer string."""
    prefix_len = position - 1
    suffix_len = F.greatest(F.length(left), F.length(right)) - position
    return (
        (F.abs(F.length(left) - F.length(right)) <= 1)
        & (F.left(left, prefix_len) == F.left(right, prefix_len))
        & (F.right(left, suffix_len) == F.right(right, suffix_len))
    )
