from random import Random

import pytest

from lapseguard.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    with_leaks,
)
from lapseguard.llm.queries import benchmark_leaks
from lapseguard.sources.readers import scan_table
from tests.building import make_df
from tests.comparing import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_ordered_by_id,
    documents,
    make_documents_df,
    random_text,
    shingle_set,
    with_conflicting_columns,
)


def benchmark(spark, rows):
    return make_df(spark, "item_id bigint, text string", list(rows))


def brute_force_matches(texts, items, threshold=0.8):
    item_sets = [
        (shingle_set(text), item_id) for item_id, text in items if shingle_set(text)
    ]
    containment_scores = (
        [
            (len(doc_set & item_set) / len(item_set), item_id)
            for item_set, item_id in item_sets
        ]
        for doc_set in map(shingle_set, texts)
    )
    return [
        sorted((pair for pair in scores if pair[0] >= threshold), reverse=True)
        for scores in containment_scores
    ]


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(threshold=0.5, block_bytes=9000)]
)
def test_detects_items_of_any_length_at_any_position(spark, search):
    rng = Random(1)
    items = [
        random_text(rng, size) for size in (5, 6, 14, 20, 21, 36, 37, 70, 150, 600) * 3
    ]
    texts = [random_text(rng, 20_000) + " " + items[0].upper(), *EDGE_CASE_TEXTS]
    for item in items * 4:
        excerpt = item.split()[
            : round(len(item.split()) * rng.choice([1, 0.9, 0.83, 0.6, 0.3]))
        ]
        padding = [random_text(rng, rng.choice([0, 7, 900])) for _ in range(2)]
        texts.append("\n".join([padding[0], *excerpt, padding[1]]))
    result = with_leaks(
        documents(spark, texts), benchmark(spark, enumerate(items)), search
    )
    expected = brute_force_matches(texts, list(enumerate(items)), search.threshold)
    assert collect_ordered_by_id(result, "leaks") == expected
    assert 40 < sum(map(bool, expected)) < len(texts) - 20


def test_handles_edge_case_items_and_documents(spark):
    item = random_text(Random(2), 12)
    duplicates = [(1, item), (1, item)]
    items = benchmark(
        spark, [*duplicates, (2, item), (3, None), (4, " "), (None, "So it")]
    )
    rows = [
        *duplicates,
        (None, item),
        (2, "so  IT"),
        (3, "so it goes"),
        (4, None),
        (5, " "),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    leaks = collect_ordered_by_id(with_leaks(docs, items), "leaks")
    assert leaks == [[(1.0, 2), (1.0, 1)]] * 3 + [[(1.0, None)], [], [], []]
    decontaminated = drop_contaminated(docs, items)
    assert values(decontaminated, "doc_id") == [3, 4, 5]
    assert_conflicting_columns_preserved(decontaminated)
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(rows)
    assert with_leaks(documents(spark, []), items).isEmpty()


def test_sample_corpus_matches_brute_force(spark, office_data):
    texts = collect_ordered_by_id(scan_table(spark, office_data, "documents"), "text")
    expected = brute_force_matches(
        texts, scan_table(spark, office_data, "benchmark").collect()
    )
    assert collect_ordered_by_id(
        benchmark_leaks(spark, office_data), "n_items"
    ) == list(map(len, expected))
    assert any(expected)
