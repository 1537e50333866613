"""Queries that run each corpus operator on a directory of tables with standard corpus settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.llm.decontamination import with_leaks
from lapseguard.llm.embedding_dedup import embedding_components
from lapseguard.llm.frames import repeated
from lapseguard.llm.jaccard_join import jaccard_components
from lapseguard.llm.language_id import identify_languages, train_language_model
from lapseguard.llm.licence_catalog import common_licences
from lapseguard.llm.licences import scan_licences
from lapseguard.llm.mixing import plan_mix
from lapseguard.llm.sharding import assign_shards, equal_shard_weights, rendezvous_shard
from lapseguard.llm.token_counts import count_tokens
from lapseguard.llm.token_files import read_tokens, write_tokens
from lapseguard.llm.tokenizing import tokenizer_path
from lapseguard.llm.toxicity import score_toxicity, train_from_labels
from lapseguard.sources.readers import Location, open_source
from lapseguard.sources.scratch import new_scratch_path

N_SHARDS = 16
MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_copies": 2}
TOKENIZER = "byte_bpe_50k.json"


def licence_findings(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's full-text licence match and line-level licence notices."""
    return scan_licences(_load_documents(spark, source), common_licences(spark))


def document_shards(
    spark: SparkSession, source: Location, n_shards: int = N_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling to `n_shards + 1`."""
    records_df = _load_documents(spark, source).select(
        "doc_id",
        (F.octet_length(_text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(_text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = assign_shards(
        records_df, equal_shard_weights(n_shards), content="text_crc32"
    )
    scaled_out_shard = rendezvous_shard(
        F.col("doc_id"), equal_shard_weights(n_shards + 1)
    )
    return sharded_df.withColumn("grown_shard", scaled_out_shard)


def benchmark_leaks(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and best containment."""
    leaks_df = with_leaks(
        _load_documents(spark, source), open_source(spark, source).load("benchmark")
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.get("leaks", 0)["containment"], F.lit(0.0)).alias("containment"),
    )


def near_duplicate_texts(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's shingle count and the lowest id in its near-duplicate component."""
    return jaccard_components(_load_documents(spark, source)).drop("row_key")


def near_duplicate_embeddings(spark: SparkSession, source: Location) -> DataFrame:
    """Return each vector's near-duplicate count, its component, and whether to keep it."""
    return embedding_components(open_source(spark, source).load("embeddings"))


def toxicity_scores(
    spark: SparkSession, source: Location, threshold: float = 0.3
) -> DataFrame:
    """Return each document's toxicity score and toxic spans, training with a quarter held out."""
    docs = _load_documents(spark, source)
    is_held_out = _fold_id(4) == 2
    model = train_from_labels(
        docs, open_source(spark, source).load("labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def document_languages(spark: SparkSession, source: Location) -> DataFrame:
    """Predict each document's language, training with a third of the documents held out."""
    docs = _load_documents(spark, source, "lang")
    is_held_out = _fold_id(3) == 1
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, source: Location) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    plan_df = repeated(
        plan_mix(_load_documents(spark, source, "source"), **MIX_CONFIG), "n_rows"
    )
    sampled_words = F.col("size") * F.col("copies")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


def document_token_counts(
    spark: SparkSession,
    source: Location,
    tokenizer_file: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    counts_df = count_tokens(
        _load_documents(spark, source), tokenizer_file or tokenizer_path(TOKENIZER)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def stored_token_checksums(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Write the documents as token ids, read them back, and return their offsets and checksums."""
    output_dir = output or new_scratch_path(spark, "tokens")
    docs = _load_documents(spark, source)
    write_tokens(docs, output_dir, tokenizer_file or tokenizer_path(TOKENIZER), end_id)
    tokens_df = read_tokens(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _fold_id(n_folds: int) -> Column:
    """Assign folds by CRC32 of `doc_id`, so any tool can reproduce them. Null ids get fold 0."""
    return (
        F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
        % n_folds
    )


def _load_documents(
    spark: SparkSession, source: Location, *extra_cols: str
) -> DataFrame:
    return (
        open_source(spark, source)
        .load("documents")
        .select("doc_id", "text", *extra_cols)
    )


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))
