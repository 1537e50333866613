"""Load tokenizers on executors and find the boundaries at which a text can safely be split.

A byte-level BPE pre-tokenizes text with a regex into runs of letters, digits, other symbols and
whitespace, and merges bytes only within a run. The regex has no lookbehind, and uses lookahead only
after whitespace. So wherever a run must end regardless of context, the tokens of the text are those
of the left part followed by those of the right part. This holds between non-whitespace and the
whitespace after it, and between a letter or digit and punctuation. Such a boundary is called stable
here, unless it lies inside the string of an added token.
"""

import json
import os
import string

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lapseguard.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    list_array,
    iter_batch_slices,
    to_utf8_buffers,
)
from lapseguard.sources import files

# Keep calls small: `tokenizers` needs about 100 times the input size in memory.
_BYTES_PER_CALL = 8 << 10
# Larger batches cost less per byte, because each distinct word is encoded once per batch.
BYTES_PER_BATCH = 20 << 20

# Bit flags for the two kinds of stable boundary: before whitespace and before punctuation.
_SPACE, _MARK = 1, 2


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the file's path in `directory`, by default the TOKENIZER_DIR environment variable."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{file_name}"


class BroadcastTokenizer:
    """A `tokenizers` JSON file, read once from any file system and broadcast."""

    def __init__(self, spark: SparkSession, path: str):
        definition = files.read_text(spark, path)
        self.is_splittable = _has_stable_boundaries(json.loads(definition))
        self._definition = spark.sparkContext.broadcast(definition)

    def encoder_factory(self):
        """Return a function that tasks call to load the tokenizer on the executor."""
        definition = self._definition
        is_splittable = self.is_splittable
        return lambda: Encoder(definition.value, is_splittable)


class Encoder:
    """Encodes whole texts to token ids without adding special tokens, truncating or padding."""

    def __init__(self, definition: str, is_splittable: bool):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.is_splittable = is_splittable
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._margin = max(map(len, added_tokens), default=1)
        skip_pattern = "".join(
            f"{regex.escape(content)}(*SKIP)(*FAIL)|" for content in added_tokens
        )
        self._run_ends = regex.compile(
            skip_pattern + r"\S(?=[ \t\r\n])|[\p{L}\p{N}](?=\p{P})"
        )
        safe_punctuation = "".join(set(string.punctuation).difference(*added_tokens))
        self._starts = _byte_table({_SPACE: " \t\r\n", _MARK: safe_punctuation})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' token ids as a ragged array. Null texts are treated as empty."""
        token_ids, bounds, word_indices, text_bounds = self._encode_distinct(texts)
        word_tokens = list_array(bounds, token_ids).take(word_indices)
        return word_tokens.values.to_numpy(), word_tokens.offsets.to_numpy()[
            text_bounds
        ].astype(np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        _, bounds, word_indices, text_bounds = self._encode_distinct(texts)
        return np.diff(lengths_to_bounds(np.diff(bounds)[word_indices])[text_bounds])

    def token_starts(self, text: str) -> list[int]:
        """Return the starting character offset of each token."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        return [start for start, _ in encoding.offsets]

    def stable_boundaries(self, text: str) -> list[int]:
        """Return the offsets that are stable in any string containing `text`.

        Offsets near either end are excluded, since an added token may be truncated there.
        """
        ends = (match.end() for match in self._run_ends.finditer(text))
        return [end for end in ends if self._margin <= end <= len(text) - self._margin]

    def _encode_distinct(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Split the texts into words at stable boundaries and encode each distinct word once.

        Returns two ragged arrays: the token ids per distinct word and the word indices per text.
        """
        data, bounds = to_utf8_buffers(texts)
        is_boundary = self._plainly_stable(data)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = binary_array(word_bounds, data).dictionary_encode()
        encoded = self._encode_words(words.dictionary)
        return *encoded, words.indices.to_numpy(), np.searchsorted(word_bounds, bounds)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words per call, then map the token ids back to words by byte offset."""
        data, bounds = to_utf8_buffers(words)
        is_segment_start = ~self._plainly_stable(data)[bounds]
        is_segment_start[
            [rows.start for rows in iter_batch_slices(bounds, _BYTES_PER_CALL)]
        ] = True
        encoded = [
            np.array(encoding.ids, np.uint32)
            for text in binary_array(bounds[is_segment_start], data)
            .cast(pa.string())
            .to_pylist()
            for encoding in self.tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
        ]
        token_ids = np.concatenate([np.zeros(0, np.uint32), *encoded])
        if not self.is_splittable:
            return token_ids, lengths_to_bounds([len(segment) for segment in encoded])
        return token_ids, np.searchsorted(
            lengths_to_bounds(self._byte_lengths(token_ids)), bounds
        )

    def _plainly_stable(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets that are provably stable from adjacent bytes alone."""
        is_stable = np.zeros(len(data) + 1, bool)
        if self.is_splittable:
            raw = data.tobytes()
            alphanumeric = string.ascii_letters + string.digits
            end_table = _byte_table(
                {_SPACE: alphanumeric + string.punctuation, _MARK: alphanumeric}
            )
            end_flags = np.frombuffer(raw.translate(end_table), np.uint8).copy()
            # No two-byte character from U+00C0 onward is whitespace.
            end_flags[1:] |= ((data[:-1] - 0xC3) < 0x1D) * np.uint8(_SPACE)
            is_stable[1:-1] = (
                end_flags[:-1]
                & np.frombuffer(raw.translate(self._starts), np.uint8)[1:]
            )
        return is_stable

    def _byte_lengths(self, token_ids: np.ndarray) -> np.ndarray:
        """Return each token's length in bytes. Byte-level tokens use one character per byte."""
        lengths = np.bincount(token_ids)
        distinct_ids = np.flatnonzero(lengths)
        lengths[distinct_ids] = [
            len(self.tokenizer.id_to_token(token_id))
            for token_id in distinct_ids.tolist()
        ]
        return lengths[token_ids]


def _byte_table(chars_by_flag: dict[int, str]) -> bytes:
    """Build a lookup table from each byte value to the combined bit flags of its character."""
    return bytes(
        sum(flag for flag in chars_by_flag if chr(byte) in chars_by_flag[flag])
        for byte in range(256)
    )


def _has_stable_boundaries(definition: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE (see the module docstring)."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            regex.fullmatch(r"[!-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )
