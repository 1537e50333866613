"""Random-access storage for a corpus as a single sequence of token ids.

A store is a directory of `data/*.dac` files plus a Parquet table, `manifest`, that records each
file's `start` in the sequence. File names are unique per task attempt, and a file only becomes part
of the store when Spark commits the manifest, so a lost executor leaves at most orphaned files. The
directory must be on a file system that both Spark and Arrow can open.

A file is a sequence of little-endian 64-bit words: the magic bytes `TOKENDAC`, the number of
documents, the number of non-null document ids, those ids, the documents' bounds in the file's
tokens, and the tokens encoded with `addressable_codes`.
"""

from collections.abc import Iterator
from functools import cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.llm.addressable_codes import WORD_DTYPE, CodeReader, encode
from lapseguard.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    list_array,
    iter_batch_slices,
    iter_text_batch_slices,
)
from lapseguard.llm.frames import row_key
from lapseguard.llm.tokenizing import BYTES_PER_BATCH, BroadcastTokenizer
from lapseguard.sources import files
from lapseguard.sources.scratch import materialize

_MAGIC = np.frombuffer(b"TOKENDAC", WORD_DTYPE)[0]
_TOKENS_PER_READ = 1 << 17
_POSITIONS_PER_BUCKET = 1 << 20


def write_tokens(
    docs: DataFrame, store_dir: str, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Tokenize `text`, append `end_id` to each document, and write in ascending `doc_id` order.

    Every input row is stored. Null ids sort last, and rows with the same id are ordered by a hash
    of their text. A null or empty text is stored as just `end_id`; a long text is never split
    across files. Empty input creates a store with no data files. Raises `FileExistsError` if the
    directory already contains a store.

    Returns:
        The manifest: `file`, `start`, `n_tokens` and `n_documents`.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{store_dir}/manifest"):
        raise FileExistsError(f"{store_dir} already holds tokens")
    data_dir = f"{files.qualify_path(spark, store_dir)}/data"
    load_encoder = BroadcastTokenizer(spark, tokenizer_file).encoder_factory()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_encoder = cache(load_encoder)
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in batches:
            for rows in iter_text_batch_slices(batch["text"], BYTES_PER_BATCH):
                token_ids, bounds = get_encoder().encode(batch["text"][rows])
                token_ids = np.insert(token_ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                file_name = f"{partition_id:06}-{offset:012}-{uuid4().hex}.dac"
                _write_file(
                    f"{data_dir}/{file_name}", batch["doc_id"][rows], token_ids, bounds
                )
                file_stats = {
                    "n_tokens": len(token_ids),
                    "n_documents": len(bounds) - 1,
                }
                yield pa.RecordBatch.from_pylist(
                    [
                        {"part": partition_id, "offset": offset, "file": file_name}
                        | file_stats
                    ]
                )
                offset += len(token_ids)

    sort_keys = [F.col("doc_id").asc_nulls_last(), row_key()]
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    entry_schema = (
        "part bigint, offset bigint, file string, n_tokens bigint, n_documents bigint"
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    entries = materialize(sorted_texts.mapInArrow(write_partition, entry_schema))
    _with_start_offsets(entries).write.parquet(f"{store_dir}/manifest")
    return _read_manifest(spark, store_dir)


def read_tokens(
    spark: SparkSession, store_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Return `doc_id`, `start`, `n_tokens` and `ids` for each document in a store.

    `ids` is an array or, with `as_bytes`, a binary of little-endian unsigned 32-bit integers.
    """
    data_dir = f"{files.qualify_path(spark, store_dir)}/data"
    build_array = binary_array if as_bytes else list_array

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            file = TokenFile(f"{data_dir}/{entry['file']}")
            for rows in iter_batch_slices(file.bounds, _TOKENS_PER_READ):
                bounds = file.bounds[rows.start : rows.stop + 1]
                token_ids = file.tokens.between(int(bounds[0]), int(bounds[-1]))
                yield pa.record_batch(
                    {
                        "doc_id": file.doc_ids[rows],
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": build_array(bounds - bounds[0], token_ids.view("<i4")),
                    }
                )

    manifest = _read_manifest(spark, store_dir)
    n_tasks = (
        min(manifest.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))) or 1
    )
    ids_type = "binary" if as_bytes else "array<int>"
    output_schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    return manifest.repartition(n_tasks).mapInArrow(read_partition, output_schema)


def tokens_at(positions: DataFrame, store_dir: str) -> DataFrame:
    """Return `position` and `token_id` for each row whose `position` is in the store's range."""
    spark = positions.sparkSession
    data_dir = f"{files.qualify_path(spark, store_dir)}/data"

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_file = cache(TokenFile)
        for batch in batches:
            token_ids = open_file(f"{data_dir}/{batch['file'][0]}").tokens.at(
                batch["offset"].to_numpy()
            )
            yield pa.record_batch(
                {"position": batch["position"], "token_id": token_ids.astype(np.int64)}
            )

    position = F.col("position")
    start = F.col("start")
    last_position = start + F.col("n_tokens") - 1
    first_bucket, last_bucket, bucket = (
        F.floor(value / _POSITIONS_PER_BUCKET)
        for value in (start, last_position, position)
    )
    file_buckets = _read_manifest(spark, store_dir).withColumn(
        "bucket", F.explode(F.sequence(first_bucket, last_bucket))
    )
    file_offsets = (
        positions.select(position.cast("long"), bucket.alias("bucket"))
        .join(file_buckets, "bucket")
        .filter(position.between(start, last_position))
        .select("file", "position", (position - start).alias("offset"))
    )
    return file_offsets.groupBy("file").applyInArrow(
        fetch_tokens, "position bigint, token_id bigint"
    )


class TokenFile:
    """A single data file of a store, memory-mapped if it is on a locally mounted file system.

    Attributes:
        doc_ids: The document ids, in order.
        bounds: Document i has the tokens from `bounds[i]` up to `bounds[i + 1]`.
        tokens: The token ids, read with `at` or `between`.
    """

    def __init__(self, uri: str):
        fs, path = _resolve_filesystem(uri)
        is_local = isinstance(fs, LocalFileSystem)
        with pa.memory_map(path) if is_local else fs.open_input_file(path) as source:
            words = np.frombuffer(source.read_buffer(), WORD_DTYPE)
        if words[0] != _MAGIC:
            raise ValueError(f"{uri} is not a token file")
        n_documents, n_ids = words[1:3].tolist()
        non_null_ids, bounds, codes = np.split(
            words[3:], [n_ids, n_ids + n_documents + 1]
        )
        null_ids = pa.nulls(n_documents - n_ids, pa.int64())
        self.doc_ids = pa.concat_arrays(
            [pa.array(non_null_ids.view(np.int64)), null_ids]
        )
        self.bounds = bounds.view(np.int64)
        self.tokens = CodeReader(codes)


def _write_file(
    uri: str, doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray
) -> None:
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(path.rpartition("/")[0])
    non_null_ids = doc_ids.drop_null().to_numpy()
    header = np.array([_MAGIC, len(doc_ids), len(non_null_ids)], WORD_DTYPE)
    with fs.open_output_stream(path) as sink:
        for words in (header, non_null_ids, bounds, encode(token_ids)):
            sink.write(words)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://"))


def _with_start_offsets(entries: DataFrame) -> DataFrame:
    """Convert partition-local offsets to a global `start`, collecting one row per partition."""
    totals = (
        entries.groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
        .toArrow()
        .sort_by("part")
    )
    partition_offsets = pa.table(
        {
            "part": totals["part"],
            "shift": lengths_to_bounds(totals["n"].to_numpy())[:-1],
        }
    )
    joined = entries.join(
        F.broadcast(entries.sparkSession.createDataFrame(partition_offsets)), "part"
    )
    start = F.col("shift") + F.col("offset")
    return joined.select("file", start.alias("start"), "n_tokens", "n_documents")


def _read_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.parquet(f"{store_dir}/manifest")
