"""Vectorized 64-bit hashing of words and word shingles for batches of texts.

A word is a run of characters other than ASCII whitespace, with A-Z lower-cased. Words and shingles
are compared by hash; any two distinct values collide with probability 2^-64.
"""

import numpy as np
import pyarrow as pa

from lapseguard.llm.arrays import (
    lengths_to_bounds,
    sliding_uint64_view,
    concat_ranges,
    splitmix64,
    to_utf8_buffers,
)

SHINGLE_WORDS = 5

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and append eight zero bytes so that `hash_spans` can read past the end."""
    lowered = np.zeros(len(data) + 8, np.uint8)
    np.add(data, ((data - ord("A")) < 26) * np.uint8(32), out=lowered[: len(data)])
    return lowered


def find_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of true values within each row and return their starts, ends and row bounds."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[bounds] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def hash_spans(padded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span in eight-byte chunks."""
    uint64_view = sliding_uint64_view(padded)
    lengths = ends - starts
    hashes = splitmix64(uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) // 8
        chunk_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        positions = np.repeat(starts[long_spans], counts) + chunk_offsets
        chunks = (
            uint64_view[positions]
            & LOW_BYTE_MASKS[
                np.minimum(np.repeat(ends[long_spans], counts) - positions, 8)
            ]
        )
        chunks = splitmix64(
            splitmix64(chunks) + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_spans] += np.add.reduceat(chunks, lengths_to_bounds(counts)[:-1])
    return splitmix64(hashes + lengths.view(np.uint64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes in order, as a ragged array."""
    data, bounds = to_utf8_buffers(texts)
    starts, ends, word_bounds = find_runs((data != 0x20) & ((data - 0x09) > 4), bounds)
    return hash_spans(lower_ascii(data), starts, ends), word_bounds


def shingle_sequences(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's `width`-word shingles in order, as a ragged array.

    A text with fewer than `width` words yields a single shingle, and one without words yields none.
    """
    words, bounds = word_hashes(texts)
    n_words = np.diff(bounds)
    # Zero-pad each text to complete short shingles and prevent shingles from spanning two texts.
    padded = np.insert(words, np.repeat(bounds[1:], width), 0)
    n_windows = len(padded) - width + 1
    rolling_hashes = padded[:n_windows].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + n_windows]
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    starts = bounds[:-1] + width * np.arange(len(n_words))
    return splitmix64(rolling_hashes[concat_ranges(starts, counts)]), lengths_to_bounds(
        counts
    )


def sorted_sets(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order."""
    values = values.copy()
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    is_duplicate = np.zeros(len(values) + 1, bool)
    np.equal(values[1:], values[:-1], out=is_duplicate[1:-1])
    is_duplicate[bounds] = False
    return values[~is_duplicate[:-1]], bounds - np.searchsorted(
        np.flatnonzero(is_duplicate), bounds
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as a ragged array."""
    return sorted_sets(*shingle_sequences(texts, width))
