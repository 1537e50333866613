"""Count how many of each document's shingles also occur in another document.

Shingles are range-partitioned by hash into equal-width fragments. Each fragment receives every
occurrence of its shingles and counts the duplicated ones per document; the partial counts are then
summed. This is the only step of the Jaccard join that shuffles all shingles, so they are packed as
a four-byte hash fingerprint plus a document id offset in the narrowest integer type that fits.

Counts are upper bounds, so they are safe for pruning. Fingerprint collisions may inflate them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapseguard.llm.arrays import (
    binary_array,
    run_bounds,
    iter_text_batch_slices,
    to_utf8_buffers,
)
from lapseguard.llm.frames import TEXT_BATCH_BYTES
from lapseguard.llm.words import shingle_sets

_SHINGLES_PER_FRAGMENT = 1_000_000
_MIN_FRAGMENTS = 512
_TEXT_BYTES_PER_BATCH = 8 << 20
_FRAGMENT_SCHEMA = "fragment bigint, first_id bigint, owners binary, marks binary"


def count_shared_shingles(
    docs: DataFrame, shingle_size: int, n_shingles: int
) -> DataFrame:
    """Return `owner` and `n_shared` for documents that share at least one shingle.

    `owner` is the document id, or 0 if it is null; documents with the same `owner` are counted
    together. `n_shingles`, the total across all documents, only sets the number of fragments.
    """
    n_fragments = max(_MIN_FRAGMENTS, n_shingles // _SHINGLES_PER_FRAGMENT)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_batch_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
                yield _partition_shingles(batch[rows], shingle_size, n_fragments)

    packed_shingles = (
        docs.select("doc_id", "text")
        .fillna({"doc_id": 0})
        .mapInArrow(partition_batches, _FRAGMENT_SCHEMA)
    )
    partial_counts = packed_shingles.groupBy("fragment").applyInArrow(
        _count_fragment, "owner bigint, n bigint"
    )
    return partial_counts.groupBy("owner").agg(F.sum("n").alias("n_shared"))


def _partition_shingles(
    docs: pa.RecordBatch, shingle_size: int, n_fragments: int
) -> pa.RecordBatch:
    """Pack the shingles of a batch of documents into one row per fragment.

    Two occurrences prove that a shingle is shared, so at most two are sent to its fragment, however
    frequent it is. The rest only need to be counted: they get the sentinel fingerprint 0 and go in
    an extra row, whose fragment is chosen by hash.
    """
    texts = docs["text"]
    doc_ids = docs["doc_id"].to_numpy().astype(np.int64)
    shingle_batches = [
        shingle_sets(texts[rows], shingle_size)
        for rows in iter_text_batch_slices(texts, TEXT_BATCH_BYTES)
    ]
    shingles = np.concatenate([values for values, _ in shingle_batches])
    sizes = np.concatenate([np.diff(bounds) for _, bounds in shingle_batches])
    id_offsets = (doc_ids - doc_ids.min()).view(np.uint64)
    order = np.argsort(shingles)
    shingles = shingles[order]
    owner_offsets = np.repeat(
        id_offsets.astype(np.min_scalar_type(id_offsets.max())), sizes
    )[order]

    keep_mask = np.ones(len(shingles), bool)
    keep_mask[2:] = shingles[2:] != shingles[:-2]
    shingles = shingles[keep_mask]
    fragments = ((shingles >> 32) * np.uint64(n_fragments) >> 32).view(np.int64)
    bounds = run_bounds(fragments)
    fragment_ids = np.append(fragments[bounds[:-1]], int(shingles.sum()) % n_fragments)
    bounds = np.append(bounds, len(owner_offsets))
    fingerprints = np.pad(
        shingles.astype(np.uint32), (0, len(owner_offsets) - len(shingles))
    )
    return pa.record_batch(
        {
            "fragment": fragment_ids,
            "first_id": np.full(len(fragment_ids), doc_ids.min()),
            "owners": binary_array(
                bounds,
                np.concatenate([owner_offsets[keep_mask], owner_offsets[~keep_mask]]),
            ),
            "marks": binary_array(bounds, fingerprints),
        }
    )


def _count_fragment(parcels: pa.Table) -> pa.Table:
    data, bounds = to_utf8_buffers(parcels["marks"].combine_chunks())
    fingerprints = data.view(np.uint32)
    sizes = np.diff(bounds) // 4
    owner_offsets = [
        np.frombuffer(raw, f"u{len(raw) // size if size else 1}")
        for raw, size in zip(parcels["owners"].to_pylist(), sizes.tolist())
    ]
    owner_ids = np.concatenate(owner_offsets, dtype=np.uint64).view(np.int64)
    owner_ids += np.repeat(parcels["first_id"].to_numpy(), sizes)

    order = np.argsort(fingerprints)
    fingerprints = fingerprints[order]
    is_shared = fingerprints == 0
    equals_next = fingerprints[1:] == fingerprints[:-1]
    is_shared[1:] |= equals_next
    is_shared[:-1] |= equals_next
    doc_ids, counts = np.unique(owner_ids[order[is_shared]], return_counts=True)
    return pa.table({"owner": doc_ids, "n": counts})
