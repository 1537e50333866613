import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lapseguard.llm.words import shingle_sets
from tests.llm.corpus import shingle_set

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    " ",
    " ",
    "\n",
    "\x0b",
    "\x1f",
    "\x00",
    "É",
    "é",
    "\xa0",
    "abcdefgh",
]
TEXT_STRATEGY = st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map(
    "".join
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6), st.integers(1, 5))
def test_hashing_shingles_preserves_intersection_sizes(texts, width):
    hashes, offsets = shingle_sets(
        pa.array(["not part of the slice", *texts])[1:], width
    )
    hashed_sets = [
        set(hashes[start:end].tolist()) for start, end in zip(offsets, offsets[1:])
    ]
    reference_sets = [shingle_set(text, width) for text in texts]
    assert len(hashes) == sum(map(len, reference_sets))
    actual, expected = (
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    )
    assert actual == expected
