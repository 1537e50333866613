"""Detect benchmark contamination using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is a poor signal for a short item in a long document.
Following LSH Ensemble (Zhu, Nargesian, Pu and Miller, VLDB 2016), items are partitioned by size,
and each partition converts the containment threshold into its own Jaccard threshold. A partition
of items with up to n shingles is probed with sliding windows of 2n shingles and stride n, so a
quoted item falls entirely within one window regardless of document length. Each candidate is then
verified by computing its exact containment in the full document.

The index is broadcast, so the corpus is scanned without a shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapseguard.llm.arrays import (
    lengths_to_bounds,
    list_array,
    concat_ranges,
    row_indices,
    run_bounds,
    splitmix64,
)
from lapseguard.llm.frames import pack_rows, batched_text_udf, unpack_rows
from lapseguard.llm.words import SHINGLE_WORDS, shingle_sequences, sorted_sets
from lapseguard.sources.scratch import materialize

LEAKS_SCHEMA = "array<struct<containment: double, item_id: bigint>>"

# Maximum item length in the first partition, in shingles. Doubles with each subsequent partition.
_FIRST_STRIDE = 16
_FILTER_MASK = (1 << 22) - 1


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match threshold and search settings for benchmark leak detection.

    Attributes:
        threshold: Minimum fraction of an item's distinct shingles that a document must contain.
        width: Words per shingle.
        miss_rate: Maximum false negative probability for an item quoted in a single passage.
        block_bytes: Bytes of benchmark text to index and broadcast at once. Larger benchmarks are
            split into blocks of this size, each requiring one pass over the documents.
    """

    threshold: float = 0.8
    width: int = SHINGLE_WORDS
    miss_rate: float = 1e-4
    block_bytes: int = 16 << 20

    def hashes_needed(self, item_size: int, window_size: int) -> int:
        """Return the MinHash count needed to meet `miss_rate` for an item at the threshold."""
        overlap = self.threshold * item_size
        jaccard = overlap / (window_size + item_size - overlap)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-jaccard))


def with_leaks(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add a `leaks` column with the `containment` and `item_id` of each matched benchmark item.

    The array is sorted by containment, then item id, both descending. It is empty for null or empty
    texts and when there are no items. Rows are evaluated independently of their ids, and texts are
    never truncated. An item with no words matches nothing, an item shorter than one shingle only
    matches a text with exactly the same words, and duplicate items count once.
    """
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_blocks = -(-total_bytes // config.block_bytes)
    rows = pack_rows(docs, leaks=F.array().cast(LEAKS_SCHEMA))
    for block in range(n_blocks):
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        block_items = items.filter(in_block & (F.col("text") != "")).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            _build_index(block_items, config)
        )
        leaks_udf = batched_text_udf(
            lambda texts, index=index: _find_leaks(texts, index.value, config),
            LEAKS_SCHEMA,
        )
        rows = rows.withColumn("leaks", F.concat("leaks", leaks_udf("row.text")))
        if block < n_blocks - 1:
            rows = materialize(rows)
            index.destroy()
    return unpack_rows(rows, leaks=F.sort_array("leaks", asc=False))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop documents in which `with_leaks` finds a match, leaving the rest unchanged."""
    annotated = with_leaks(pack_rows(docs, text=F.col("text")), items, config)
    return unpack_rows(annotated.filter(F.size("leaks") == 0))


def _build_index(items: pa.Table, config: LeakSearchConfig) -> dict:
    """Build the item shingle sets and a sorted MinHash lookup table for each size partition."""
    shingles, bounds = shingle_sequences(items["text"].combine_chunks(), config.width)
    sets, set_bounds = sorted_sets(shingles, bounds)
    lengths = np.diff(bounds)
    sizes = np.diff(set_bounds)
    levels = np.ceil(np.log2(np.maximum(lengths / _FIRST_STRIDE, 1))).astype(int)
    partitions = {}
    for level in np.unique(levels[sizes > 0]).tolist():
        members = np.flatnonzero((levels == level) & (sizes > 0))
        n_hashes = config.hashes_needed(
            sizes[members].min(), 2 * _FIRST_STRIDE << level
        )
        member_shingles = sets[concat_ranges(set_bounds[members], sizes[members])]
        keys = _min_hashes(
            member_shingles, lengths_to_bounds(sizes[members])[:-1], n_hashes
        ).ravel()
        order = np.argsort(keys)
        key_filter = np.zeros(_FILTER_MASK + 1, bool)
        key_filter[keys & _FILTER_MASK] = True
        partitions[level] = {
            "n_hashes": n_hashes,
            "present": key_filter,
            "keys": keys[order],
            "items": members[order % len(members)].astype(np.int32),
        }
    ids = items["item_id"].combine_chunks()
    return {
        "ids": ids,
        "sets": sets,
        "set_bounds": set_bounds,
        "partitions": partitions,
    }


def _hash_multipliers(n_hashes: int) -> np.ndarray:
    """Generate odd multipliers, each defining a permutation of the 32-bit integers."""
    return splitmix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1


def _min_hashes(shingles: np.ndarray, starts: np.ndarray, n_hashes: int) -> np.ndarray:
    """Compute a MinHash signature matrix with `n_hashes` rows and one column per shingle run."""
    hashes32 = shingles.astype(np.uint32)
    return np.stack(
        [
            np.minimum.reduceat(hashes32 * factor, starts)
            for factor in _hash_multipliers(n_hashes)
        ]
    )


def _group_positions(
    group_size: int, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split rows into groups. Return positions (one column per group) and row bounds in groups.

    Each row's last group is padded by repeating its last position, which preserves the minimum.
    """
    counts = -(-np.diff(bounds) // group_size)
    starts = np.repeat(bounds[:-1], counts) + group_size * concat_ranges(
        np.zeros_like(counts), counts
    )
    positions = np.minimum(
        starts + np.arange(group_size)[:, None], np.repeat(bounds[1:] - 1, counts)
    )
    return positions, lengths_to_bounds(counts)


def _find_candidates(
    shingles: np.ndarray, bounds: np.ndarray, index: dict
) -> np.ndarray:
    """Return window-item MinHash collisions as sorted, distinct `text * n_items + item` values."""
    partitions = index["partitions"]
    if not partitions:
        return np.zeros(0, np.int64)
    n_hashes = max(partition["n_hashes"] for partition in partitions.values())
    positions, bounds = _group_positions(_FIRST_STRIDE, bounds)
    strides = shingles.astype(np.uint32)[positions]
    stride_hashes = np.stack(
        [(strides * factor).min(axis=0) for factor in _hash_multipliers(n_hashes)], 1
    )
    candidates = []
    for level in range(max(partitions) + 1):
        text_indices = row_indices(bounds)
        next_stride = np.minimum(
            np.arange(len(text_indices)) + 1, bounds[text_indices + 1] - 1
        )
        window_hashes = np.minimum(stride_hashes, stride_hashes[next_stride])
        if partition := partitions.get(level):
            keys = window_hashes[:, : partition["n_hashes"]].ravel()
            hits = np.flatnonzero(partition["present"].take(keys & _FILTER_MASK))
            starts = np.searchsorted(partition["keys"], keys[hits])
            counts = np.searchsorted(partition["keys"], keys[hits], "right") - starts
            matched_texts = np.repeat(
                text_indices[hits // partition["n_hashes"]], counts
            )
            candidates.append(
                matched_texts * len(index["ids"])
                + partition["items"][concat_ranges(starts, counts)]
            )
        # Every second window is a stride of the next partition.
        positions, bounds = _group_positions(2, bounds)
        stride_hashes = window_hashes[positions[0]]
    return np.unique(np.concatenate(candidates))


def _find_leaks(texts: pa.Array, index: dict, config: LeakSearchConfig) -> pa.Array:
    """Return, for each text, the candidate items whose exact containment meets the threshold."""
    shingles, bounds = shingle_sequences(texts, config.width)
    text_indices, item_indices = np.divmod(
        _find_candidates(shingles, bounds, index), max(len(index["ids"]), 1)
    )
    starts = index["set_bounds"][item_indices]
    sizes = index["set_bounds"][item_indices + 1] - starts
    containment = np.zeros(len(item_indices))
    runs = run_bounds(text_indices).tolist()
    for run in map(slice, runs, runs[1:]):
        text_index = text_indices[run.start]
        text_shingles = np.sort(shingles[bounds[text_index] : bounds[text_index + 1]])
        item_shingles = index["sets"][concat_ranges(starts[run], sizes[run])]
        is_match = (
            text_shingles.take(
                np.searchsorted(text_shingles, item_shingles), mode="clip"
            )
            == item_shingles
        )
        containment[run] = (
            np.add.reduceat(is_match, lengths_to_bounds(sizes[run])[:-1]) / sizes[run]
        )
    is_leak = containment >= config.threshold
    fields = [pa.array(containment[is_leak]), index["ids"].take(item_indices[is_leak])]
    leaks = pa.StructArray.from_arrays(fields, ["containment", "item_id"])
    return list_array(
        np.searchsorted(text_indices[is_leak], np.arange(len(bounds))), leaks
    )
