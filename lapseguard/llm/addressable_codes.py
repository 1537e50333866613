"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit values.

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of
every value, level 1 the second chunk of those that need one, and so on. Every level but the last
has a continuation bitmap. A value's index in the next level is the number of set bits before its
own, which a rank directory provides in constant time. This allows random access in a few operations
per level, without decoding adjacent values.

The encoded form is a sequence of little-endian 64-bit words: the number of levels, then each
level's bit width and chunk count, then each level's chunks, bitmap and rank directory.
"""

from dataclasses import dataclass

import numpy as np

from lapseguard.llm.arrays import lengths_to_bounds, sliding_uint64_view

WORD_DTYPE = np.dtype("<u8")

# The rank directory has one entry per eight bitmap words.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_CONTINUATION_BITS = 1 + 1 / _BLOCK_WORDS


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize encoded size, by dynamic programming over bit lengths."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts = [len(values)] + [
        np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)
    ]
    best = {}
    for start in reversed(range(max_bits)):
        candidates = [(counts[start] * (max_bits - start), [max_bits - start])]
        for end in range(start + 1, max_bits):
            suffix_cost, widths = best[end]
            level_cost = counts[start] * (end - start + _CONTINUATION_BITS)
            candidates.append((level_cost + suffix_cost, [end - start, *widths]))
        best[start] = min(candidates, key=lambda candidate: candidate[0])
    return best[0][1]


def encode(values: np.ndarray) -> np.ndarray:
    """Encode the values as an array of 64-bit words."""
    widths = optimal_chunk_widths(values)
    header, sections = [len(widths)], []
    for level_number, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack(values & ((1 << width) - 1), width))
        if level_number < len(widths):
            has_next = values >= 1 << width
            padded = np.pad(has_next, (0, -len(values) % _BLOCK_BITS))
            bitmap = np.packbits(padded, bitorder="little").view(WORD_DTYPE)
            popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _BLOCK_WORDS)
                .sum(1, dtype=np.int64)
            )
            sections += [bitmap, lengths_to_bounds(popcounts)[:-1].astype(WORD_DTYPE)]
            values = values.compress(has_next) >> width
    return np.concatenate([np.array(header, WORD_DTYPE), *sections])


class CodeReader:
    """Zero-copy reader for encoded words, which may be backed by a memory-mapped file."""

    def __init__(self, words: np.ndarray):
        n_levels = int(words[0])
        header, rest = np.split(words[1:], [2 * n_levels])
        self._levels = []
        for level_number, (width, count) in enumerate(
            header.reshape(-1, 2).tolist(), 1
        ):
            n_blocks = -(-count // _BLOCK_BITS) if level_number < n_levels else 0
            ends = np.cumsum(
                [_packed_word_count(count, width), n_blocks * _BLOCK_WORDS, n_blocks]
            )
            *sections, rest = np.split(rest, ends)
            self._levels.append(_Level(width, *sections))
        self._count = int(header[1])

    def __len__(self) -> int:
        return self._count

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at the given positions."""
        positions = np.asarray(positions, np.int64)
        if np.any((positions < 0) | (positions >= len(self))):
            raise IndexError(f"positions must be from 0 to {len(self) - 1}")
        values = np.zeros(len(positions), np.uint32)
        pending = np.arange(len(positions))
        shift = 0
        for level in self._levels:
            values[pending] |= level.chunks_at(positions) << shift
            if level is not self._levels[-1]:
                has_next = level.continues_at(positions)
                pending = pending[has_next]
                positions = level.rank(positions[has_next])
                shift += level.width
        return values

    def between(self, start: int, stop: int, level_index: int = 0) -> np.ndarray:
        """Decode `[start, stop)`. Ranges stay contiguous, so each level needs one rank query."""
        level = self._levels[level_index]
        values = level.chunks_at(np.arange(start, stop))
        if start < stop and level is not self._levels[-1]:
            bits = level.bitmap.view(np.uint8)[start // 8 : stop // 8 + 1]
            bits = np.unpackbits(bits, bitorder="little")[start % 8 :][: stop - start]
            rows = np.flatnonzero(bits.view(bool))
            offset = int(level.rank(np.array([start]))[0])
            values[rows] |= (
                self.between(offset, offset + len(rows), level_index + 1) << level.width
            )
        return values


@dataclass(frozen=True, eq=False)
class _Level:
    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.width
        shifted = sliding_uint64_view(self.chunks.view(np.uint8))[bit_offsets >> 3] >> (
            bit_offsets & 7
        ).view(WORD_DTYPE)
        return shifted.astype(np.uint32) & ((1 << self.width) - 1)

    def continues_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[positions >> 6] >> (positions & 63).view(WORD_DTYPE) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        n_bits = np.clip(bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        prefix = self.bitmap.reshape(-1, _BLOCK_WORDS)[blocks] << (64 - n_bits).view(
            WORD_DTYPE
        )
        return (self.directory[blocks] + np.bitwise_count(prefix).sum(axis=1)).view(
            np.int64
        )


def _packed_word_count(count: int, width: int) -> int:
    """Return the word count: `width` per 64 chunks, plus one to keep 8-byte reads in bounds."""
    return -(-count // 64) * width + 1


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    columns = np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 64).T
    words = np.zeros((width, columns.shape[1]), WORD_DTYPE)
    for i, column in enumerate(columns):
        column = column.astype(WORD_DTYPE)
        word_index, bit_offset = divmod(i * width, 64)
        words[word_index] |= column << bit_offset
        if bit_offset + width > 64:
            words[word_index + 1] |= column >> (64 - bit_offset)
    return np.append(words.T, WORD_DTYPE.type(0))
