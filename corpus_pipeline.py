"""Corpus pipeline: language filtering, near deduplication, decontamination, mixing and sharding.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Every stage returns empty output for empty input, processes texts of any length without
truncation, and passes extra columns through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from lapseguard.llm.batches import use_small_batches
from lapseguard.llm.decontamination import drop_contaminated
from lapseguard.llm.jaccard_join import drop_near_duplicates
from lapseguard.llm.language_id import filter_by_language, train_language_model
from lapseguard.llm.mixing import apply_mix, plan_mix
from lapseguard.llm.queries import MIX_CONFIG, N_SHARDS
from lapseguard.llm.sharding import assign_shards, equal_shard_weights
from lapseguard.sources.readers import open_source
from lapseguard.sources.scratch import materialize

# Low enough to accept a text split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.4


def language_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the languages labelled in the corpus.

    Null texts and texts with no letters are dropped. Documents without a `lang` are excluded from
    training but still scored. If no document is labelled, all remaining texts are kept.
    """
    use_small_batches(spark)
    return filter_by_language(
        docs, train_language_model(docs), min_score=MIN_LANGUAGE_SCORE
    )


def near_duplicate_filter(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and exact or near-duplicate texts, keeping the lowest id per group.

    Texts with no words are never grouped and are always kept.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def benchmark_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the `benchmark` table. Null texts are kept."""
    use_small_batches(spark)
    return drop_contaminated(docs, open_source(spark, sf_dir).load("benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size, treating null as its own source.

    Upsampled copies keep their id, identical input rows share one sampling decision, and texts with
    no words are dropped.
    """
    return apply_mix(docs, plan_mix(docs, **MIX_CONFIG))


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the `shard` and `slot` columns. Duplicate and null ids get their own slots."""
    return assign_shards(docs, equal_shard_weights(N_SHARDS))


PIPELINE_STAGES = [
    ("language_id", language_filter),
    ("near_duplicates", near_duplicate_filter),
    ("decontamination", benchmark_filter),
    ("mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared folder."""
    docs = open_source(spark, sf_dir).load("documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
