"""Vectorized tokenization and feature hashing for a token tagger."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lapseguard.llm.arrays import sliding_uint64_view, to_utf8_buffers
from lapseguard.llm.words import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    find_runs,
    hash_spans,
    lower_ascii,
)

_PREFIX_BYTES = (7, 6, 5, 4)
_SUFFIX_BYTES = 4


class Tokens:
    """The alphanumeric tokens of a batch of texts, with A-Z lowercased.

    Non-ASCII characters count as letters, except for the Latin-1 symbols U+0080 to U+00BF and the
    general punctuation U+2000 to U+203F.

    Attributes:
        words: A hash of each token.
        bounds: Text i has the tokens from `bounds[i]` up to `bounds[i + 1]`.
    """

    def __init__(self, texts: pa.Array):
        data, self._text_bounds = to_utf8_buffers(texts)
        self._bytes = lowered = lower_ascii(data)
        in_token = (
            ((lowered - ord("a")) < 26)
            | ((lowered - ord("0")) < 10)
            | (lowered >= 0x80)
        )
        latin1_starts = np.flatnonzero(lowered == 0xC2)
        punct_starts = np.flatnonzero(lowered == 0xE2)
        in_token[latin1_starts[:, None] + np.arange(2)] = False
        in_token[
            punct_starts[lowered[punct_starts + 1] == 0x80, None] + np.arange(3)
        ] = False
        self._starts, self._ends, self.bounds = find_runs(
            in_token[: len(data)], self._text_bounds
        )
        self.words = hash_spans(lowered, self._starts, self._ends)

    def forms(self) -> Iterator[np.ndarray]:
        """Yield token codes from most to least specific: the word hash, then its prefixes."""
        yield self.words
        lengths = self._ends - self._starts
        prefixes = (
            sliding_uint64_view(self._bytes)[self._starts]
            & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        for n_bytes in _PREFIX_BYTES:
            yield prefixes & LOW_BYTE_MASKS[n_bytes]

    def features(self, n_bits: int) -> np.ndarray:
        """Hash the forms, suffix and bigram to indices below 2^n_bits, shaped (template, token)."""
        suffix_starts = np.maximum(self._starts, self._ends - _SUFFIX_BYTES)
        suffixes = (
            sliding_uint64_view(self._bytes)[suffix_starts]
            & LOW_BYTE_MASKS[self._ends - suffix_starts]
        )
        prev_words = np.append(np.uint64(0), self.words >> 1)
        prev_words[self.bounds] = 0
        features = np.empty((len(_PREFIX_BYTES) + 3, len(self.words)), np.int32)
        for template, codes in enumerate(
            (*self.forms(), suffixes, prev_words[:-1] ^ self.words)
        ):
            hashes = (codes ^ np.uint64(template << 56)) * GOLDEN_RATIO_64
            hashes ^= hashes >> 32
            hashes *= GOLDEN_RATIO_64
            features[template] = hashes >> (64 - n_bits)
        return features

    def offsets(self, token_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given tokens in their texts, in code points."""
        text_starts = self._text_bounds[
            np.searchsorted(self.bounds, token_indices, "right") - 1
        ]
        continuation_offsets = np.flatnonzero((self._bytes & 0xC0) == 0x80)
        base_offsets, starts, ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                text_starts,
                self._starts[token_indices],
                self._ends[token_indices],
            )
        )
        return starts - base_offsets, ends - base_offsets
