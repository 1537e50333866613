"""Exact token counts for texts of any length, using overlap resynchronisation.

An oversized text is split into overlapping chunks that are encoded in separate tasks. Tokens near a
chunk edge may be wrong, so each chunk reports the character offsets of the stable boundaries (see
`tokenizing`) at which a token starts in its overlaps. Adjacent chunks are merged at their sync
point, the first offset that both report: the left chunk counts the tokens before it and the right
chunk counts the rest. If any overlap has no sync point, the text is split again with wider
overlaps, until all its chunks align or it fits in a single chunk.
"""

from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lapseguard.llm.arrays import iter_text_batch_slices
from lapseguard.llm.frames import repeated, row_key, select_documents
from lapseguard.llm.tokenizing import BYTES_PER_BATCH, Encoder, BroadcastTokenizer
from lapseguard.sources.scratch import materialize

_WIDENING_FACTOR = 16
_TEXT_KEY = ["doc_id", "row_key", "n_bytes"]
_CHUNK_SCHEMA = (
    "doc_id bigint, row_key bigint, n_bytes bigint, start bigint, is_last boolean"
)
_OVERLAP_COUNTS_TYPE = pa.map_(pa.int32(), pa.int32())
_CHUNK_REPORT_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "head": _OVERLAP_COUNTS_TYPE, "tail": _OVERLAP_COUNTS_TYPE}
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 1 << 15,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens`, exactly as if each text were encoded whole.

    Every input row produces one output row, including duplicates and rows with a null id. A null
    text is treated as empty, with zero bytes and tokens. The string of an added token counts as
    one token. Empty input returns an empty result. Texts are not chunked if the tokenizer has no
    provably stable boundaries.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        tokenizer_file: Path to a `tokenizers` JSON file.
        chunk_chars: Stride between the chunks of a long text, in characters.
        overlap_chars: Initial overlap between adjacent chunks, in characters.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file)
    load_encoder = tokenizer.encoder_factory()
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        text.alias("text"),
    )
    needs_chunking = F.lit(tokenizer.is_splittable) & (
        F.col("n_bytes") > chunk_chars + overlap_chars
    )
    counts = _count_unchunked(texts.where(~needs_chunking), load_encoder)
    pending = texts.where(needs_chunking)
    while True:
        chunks = _cut(pending, max(chunk_chars, overlap_chars), overlap_chars)
        merged = materialize(
            _merge_chunk_counts(_encode_chunks(chunks, load_encoder, overlap_chars))
        )
        aligned = repeated(merged.where("is_aligned"), "n_rows")
        counts = counts.unionByName(aligned.select(*counts.columns))
        unaligned = merged.where(~F.col("is_aligned"))
        if unaligned.isEmpty():
            return counts
        pending = materialize(select_documents(pending, unaligned, "left_semi"))
        overlap_chars *= _WIDENING_FACTOR


def _count_unchunked(
    texts: DataFrame, load_encoder: Callable[[], Encoder]
) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_encoder = cache(load_encoder)
        for batch in batches:
            for rows in iter_text_batch_slices(batch["text"], BYTES_PER_BATCH):
                n_tokens = pa.array(get_encoder().count(batch["text"][rows]))
                yield batch[rows].drop_columns("text").append_column(
                    "n_tokens", n_tokens
                )

    return texts.mapInArrow(
        count_batch_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def _cut(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into deduplicated chunks, shuffled across tasks; `n_rows` counts the copies."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, value in enumerate(batch["text"]):
                text = value.as_py()
                starts = range(0, max(len(text) - overlap, 1), stride)
                yield pa.record_batch(
                    {
                        name: pa.repeat(batch[name][row_index], len(starts))
                        for name in _TEXT_KEY
                    }
                    | {
                        "start": list(starts),
                        "is_last": [start == starts[-1] for start in starts],
                        "text": [
                            text[start : start + stride + overlap] for start in starts
                        ],
                    }
                )

    chunks = texts.withColumn("row_key", row_key()).mapInArrow(
        split_texts, f"{_CHUNK_SCHEMA}, text string"
    )
    return chunks.groupBy(*chunks.columns).agg(F.count("*").alias("n_rows"))


def _encode_chunks(
    chunks: DataFrame, load_encoder: Callable[[], Encoder], overlap: int
) -> DataFrame:
    """Replace `text` with a `report` of its token count and the counts to subtract when merging."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_encoder = cache(load_encoder)
        for batch in batches:
            reports = [
                _build_chunk_report(text.as_py(), get_encoder(), overlap)
                for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "report", pa.array(reports, _CHUNK_REPORT_TYPE)
            )

    report_schema = from_arrow_type(_CHUNK_REPORT_TYPE).simpleString()
    return chunks.mapInArrow(
        encode_batches, f"{_CHUNK_SCHEMA}, n_rows bigint, report {report_schema}"
    )


def _build_chunk_report(chunk: str, encoder: Encoder, overlap: int) -> dict:
    """Count a chunk's tokens in total, before each `head` offset and from each `tail` offset on."""
    starts = encoder.token_starts(chunk)
    index_by_start = {
        start: index for index, start in reversed(list(enumerate(starts)))
    }

    def count_preceding_tokens(overlap_start: int) -> dict[int, int]:
        boundaries = encoder.stable_boundaries(
            chunk[overlap_start : overlap_start + overlap]
        )
        return {
            offset: index_by_start[overlap_start + offset]
            for offset in boundaries
            if overlap_start + offset in index_by_start
        }

    tail = count_preceding_tokens(max(len(chunk) - overlap, 0))
    return {
        "n_tokens": len(starts),
        "head": count_preceding_tokens(0),
        "tail": {offset: len(starts) - count for offset, count in tail.items()},
    }


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Aggregate `n_tokens` per text; `is_aligned` is true if every overlap has a sync point."""
    next_head = F.lead("report.head").over(
        Window.partitionBy(*_TEXT_KEY).orderBy("start")
    )
    tail = F.col("report.tail")
    head = F.col("next_head")
    sync_point = F.array_min(F.array_intersect(F.map_keys(tail), F.map_keys(head)))
    overcount = F.when(F.col("is_last"), 0).otherwise(
        tail[sync_point] + head[sync_point]
    )
    return (
        chunks.withColumn("next_head", next_head)
        .groupBy(*_TEXT_KEY, "n_rows")
        .agg(
            F.sum(F.col("report.n_tokens") - overcount).alias("n_tokens"),
            F.every(overcount.isNotNull()).alias("is_aligned"),
        )
    )
