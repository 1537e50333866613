"""Fuzzy matching of mistyped foreign keys to parent keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapseguard.functions.text import canonical
from lapseguard.operators.edits import match_within_one_edit
from lapseguard.operators.joins import lookup_join
from lapseguard.sources.scratch import materialize


def suggest_repairs(orphans_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the closest parent key, edit distance and candidate count per distinct orphan key.

    Candidates are within an edit distance of one, ignoring case and leading or trailing spaces.
    Keys are deduplicated after normalization, so variants do not multiply the matched pairs.
    """
    normalized_key = canonical(F.col(key)).alias("text")
    orphans_df = materialize(
        orphans_df.select(F.col(key).alias("orphan"), normalized_key)
    )
    parent_keys_df = materialize(
        parent_df.filter(F.col(key).isNotNull())
        .select(key)
        .distinct()
        .groupBy(normalized_key)
        .agg(F.count("*").alias("spellings"), F.min(key).alias("suggestion"))
    )
    matches_df = match_within_one_edit(
        orphans_df.select("text").distinct(), parent_keys_df.select("text")
    )
    best_matches_df = (
        lookup_join(
            matches_df,
            parent_keys_df.withColumnRenamed("text", "match"),
            ["match"],
            "inner",
        )
        .groupBy("text")
        .agg(
            F.min(F.struct("edits", "suggestion")).alias("best"),
            F.sum("spellings").alias("candidates"),
        )
    )
    return lookup_join(orphans_df, best_matches_df, ["text"]).select(
        "orphan",
        "best.suggestion",
        "best.edits",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
    )
