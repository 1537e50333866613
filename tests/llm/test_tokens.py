"""Check token counts and token files against the tokenizer library's output on unsplit texts."""

import zlib
from itertools import accumulate, chain
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapseguard.llm.addressable_codes import CodeReader, optimal_chunk_widths, encode
from lapseguard.llm.queries import (
    TOKENIZER,
    document_token_counts,
    stored_token_checksums,
)
from lapseguard.llm.token_counts import count_tokens
from lapseguard.llm.token_files import read_tokens, tokens_at, write_tokens
from lapseguard.llm.tokenizing import BroadcastTokenizer, tokenizer_path
from lapseguard.sources.readers import scan_table
from tests.comparing import to_row_multiset, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

# Synthetic fragments that exercise every rule of the pre-tokenization regex.
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\xa0",
    "　",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "ll",
    "the",
]
TEXT_FRAGMENTS += [
    "é",
    "ß",
    "漢",
    "。",
    "🙂",
    "7",
    "2024",
    ".",
    "!?",
    "_",
    "<|endoftext|>",
    "<|",
    "a",
    "é",
]


def encode_with_reference_tokenizer(texts, name=TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def build_edge_case_rows():
    rng = Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([3, 150, 900])))
        for _ in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        random_text(rng, 5000),
        "ab" * 2500,
        " " * 900,
        "漢字。" * 400,
    ]
    texts += [
        "<|endoftext|>" * 90,
        random_text(rng, 60) + "7" * 700 + random_text(rng, 60),
    ]
    return [
        *enumerate(texts),
        (3, texts[-1]),
        (3, texts[-1]),
        (None, texts[-2]),
        (None, "no id"),
    ]


@pytest.fixture(scope="module")
def encoder(spark):
    return BroadcastTokenizer(spark, tokenizer_path(TOKENIZER)).encoder_factory()()


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        max_size=5,
    )
)
def test_encoding_deduplicated_words_preserves_token_ids(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_splitting_at_stable_boundaries_preserves_token_ids(encoder):
    text = "".join(Random(2).choices(TEXT_FRAGMENTS, k=20_000))
    boundaries = [0, *encoder.stable_boundaries(text), len(text)]
    expected_ids, *chunk_ids = encode_with_reference_tokenizer(
        [text, *(text[a:b] for a, b in zip(boundaries, boundaries[1:]))]
    )
    assert (
        len(chunk_ids) > 2000 and list(chain.from_iterable(chunk_ids)) == expected_ids
    )


@pytest.mark.parametrize(
    ("name", "overlap"), [(TOKENIZER, 40), (TOKENIZER, 4), ("word_bpe_49k.json", 40)]
)
def test_chunked_token_counts_match_full_text_counts(spark, name, overlap):
    rows = build_edge_case_rows()
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    counts = count_tokens(
        docs, tokenizer_path(name), chunk_chars=101, overlap_chars=overlap
    )
    reference_ids = encode_with_reference_tokenizer([text for _, text in rows], name)
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, reference_ids)
    ]
    assert to_row_multiset(counts) == to_row_multiset(expected)


@pytest.mark.parametrize("count", [0, 1, 63, 64, 511, 512, 513, 5000])
@pytest.mark.parametrize("bits", [0, 1, 16, 32])
def test_codes_support_random_access_and_range_reads(count, bits):
    rng = np.random.default_rng(count)
    numbers = (2.0 ** (bits * rng.random(count) ** 2) - 0.5).astype(np.uint32)
    reader = CodeReader(encode(numbers))
    indices = rng.permutation(count)
    assert reader.at(indices).tolist() == numbers[indices].tolist()
    for start, stop in [
        (0, count),
        *np.sort(rng.integers(count + 1, size=(9, 2))).tolist(),
    ]:
        assert reader.between(start, stop).tolist() == numbers[start:stop].tolist()
    with pytest.raises(IndexError):
        reader.at([count])


def test_skewed_values_use_multiple_levels_and_compress_well():
    numbers = np.minimum(np.random.default_rng(0).zipf(1.5, 50_000), 50_000).astype(
        np.uint32
    )
    assert len(optimal_chunk_widths(numbers)) > 2
    assert encode(numbers).nbytes < 0.8 * len(numbers)


def test_token_store_round_trips_documents_and_tokens(spark, output):
    rows = build_edge_case_rows()
    tokenizer_file = tokenizer_path(TOKENIZER)
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    manifest = write_tokens(docs, output, tokenizer_file, end_id=50256)
    # Simulate an orphaned file from a task attempt on a lost executor.
    Path(output, "data", "000000-000000000000-abandoned.dac").write_bytes(b"TOKENDAC")

    stored = read_tokens(spark, output).orderBy("start").collect()
    expected = [
        (doc_id, *ids, 50256)
        for (doc_id, _), ids in zip(
            rows, encode_with_reference_tokenizer(t for _, t in rows)
        )
    ]
    assert to_row_multiset((row.doc_id, *row.ids) for row in stored) == to_row_multiset(
        expected
    )
    doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored] == [*doc_ids, None, None]
    all_tokens = [token for row in stored for token in row.ids]
    assert sum(values(manifest, "n_tokens")) == len(all_tokens)
    positions = spark.range(-7, len(all_tokens) + 9, 7).toDF("position")
    fetched = values(tokens_at(positions, output), "position", "token_id")
    assert fetched == [*enumerate(all_tokens)][::7]
    with pytest.raises(FileExistsError):
        write_tokens(docs, output, tokenizer_file, end_id=0)


@pytest.mark.parametrize("query", [document_token_counts, stored_token_checksums])
def test_empty_table_has_no_tokens(spark, query):
    assert query(spark, {"documents": documents(spark, [])}).isEmpty()


def test_sample_corpus_matches_reference_tokenizer(spark, office_data, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    reference_ids = encode_with_reference_tokenizer(
        collect_ordered_by_id(scan_table(spark, office_data, "documents"), "text")
    )
    assert collect_ordered_by_id(
        document_token_counts(spark, office_data), "n_tokens"
    ) == list(map(len, reference_ids))
    lengths = [len(ids) + 1 for ids in reference_ids]
    checksums = [zlib.crc32(np.array([*ids, 0], "<u4")) for ids in reference_ids]
    stored = values(
        stored_token_checksums(spark, office_data), "start", "n_tokens", "ids_crc32"
    )
    assert stored == list(zip(accumulate(lengths, initial=0), lengths, checksums))
