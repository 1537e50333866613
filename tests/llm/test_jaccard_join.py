from itertools import combinations
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from lapseguard.llm import frames, jaccard_join
from lapseguard.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from lapseguard.llm.queries import near_duplicate_texts
from lapseguard.statements import sql_statements
from tests.comparing import to_row_multiset, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_ordered_by_id,
    documents,
    make_documents_df,
    compute_component_ids,
    random_text,
    shingle_set,
    with_conflicting_columns,
    words,
)


def generate_near_duplicate_texts():
    """Generate clusters by lightly editing earlier texts, with many pairs near the threshold."""
    rng, texts = Random(3), list(EDGE_CASE_TEXTS)
    boilerplate = words(rng, 25)
    for size in (8, 13, 30, 60, 60, 120, 200, 3000):
        cluster = [words(rng, size) + boilerplate * (size == 60)]
        for _ in range(22):
            edited = list(rng.choice(cluster))
            for _ in range(rng.choice([0, 1, 1, 2, 4]) * (1 + size // 100)):
                pos = rng.choice([0, len(edited), rng.randrange(len(edited) + 1)])
                edited[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
            cluster.append(edited)
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts))


def brute_force_jaccard_pairs(texts, threshold_percent):
    sets = list(map(shingle_set, texts))
    pair_sizes = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    return [
        pair
        for pair in pair_sizes
        if pair[2] and 100 * pair[2] >= threshold_percent * pair[3]
    ]


@pytest.mark.parametrize("percent", [80, 55])
def test_components_match_brute_force(spark, percent):
    texts = generate_near_duplicate_texts()
    result = jaccard_components(documents(spark, texts), SimilarityConfig(percent))
    component_ids = compute_component_ids(
        len(texts), [pair[:2] for pair in brute_force_jaccard_pairs(texts, percent)]
    )
    sizes = [len(shingle_set(text)) for text in texts]
    expected = list(zip(range(len(texts)), sizes, component_ids))
    assert values(result, "doc_id", "n_shingles", "component_id") == expected


def test_pairs_and_membership_are_complete_with_small_tiles_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_TILE", 2)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    texts = generate_near_duplicate_texts()
    pairs, members = jaccard_pairs(
        documents(spark, texts), SimilarityConfig(n_fragments=3)
    )
    sets = list(map(shingle_set, texts))
    representatives = {
        doc_id: sets.index(shingles) for doc_id, shingles in enumerate(sets) if shingles
    }
    assert dict(members.collect()) == representatives
    expected = [
        pair
        for pair in brute_force_jaccard_pairs(texts, 80)
        if {*pair[:2]} <= {*representatives.values()}
    ]
    assert to_row_multiset(pairs) == to_row_multiset(expected)


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    comparison_counts = []
    original_links = jaccard_join._JaccardJoin.links

    def spy_on_links(join, pairs):
        comparison_counts.append(pairs.count())
        return original_links(join, pairs)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "links", spy_on_links)
    rng, base_words = Random(4), words(Random(5), 150)
    texts = [" ".join(base_words)]
    for i in range(1500):
        pos = rng.randrange(150)
        texts.append(" ".join([*base_words[:pos], f"edit{i}", *base_words[pos + 1 :]]))
    texts += [" ".join(base_words[:110] + words(rng, 40)) for _ in range(500)]
    component_ids = collect_ordered_by_id(
        jaccard_components(documents(spark, texts)), "component_id"
    )
    assert component_ids == [0] * 1501 + list(range(1501, 2001))
    assert sum(comparison_counts) < 5 * len(texts)


def test_handles_edge_case_ids_and_threshold_boundary(spark):
    eight_words = "a b c d e f g h"
    other_text = random_text(Random(6), 50)
    min_id, max_id = -(2**63), 2**63 - 1
    rows = [
        (min_id, eight_words),
        (min_id, eight_words),
        (max_id, f"{eight_words} i"),
        (7, f"y z {eight_words}"),
        (7, other_text),
    ]
    rows += [(None, f"{other_text} more"), (None, "no id"), (0, "No  ID")]
    rows += [(8, None), (8, None), (9, " ")]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    result = jaccard_components(docs).select("doc_id", "n_shingles", "component_id")
    assert to_row_multiset(result) == to_row_multiset(
        [
            (min_id, 4, min_id),
            (min_id, 4, min_id),
            (max_id, 5, min_id),
            (7, 6, 7),
            (7, 46, 7),
            (None, 47, 7),
        ]
        + [(None, 1, 0), (8, 0, 8), (8, 0, 8), (9, 0, 9), (0, 1, 0)]
    )
    deduplicated = drop_near_duplicates(
        docs.withColumn("tags", F.create_map(F.lit("k"), F.lit("v")))
    )
    assert values(deduplicated, "doc_id") == [min_id, 0, 7, 7, 8, 8, 9]
    assert_conflicting_columns_preserved(deduplicated)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_table_without_words_has_no_near_duplicates(spark, texts):
    assert drop_near_duplicates(documents(spark, texts)).count() == len(texts)


def test_sample_corpus_matches_reference_sql(spark, office_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{office_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql_statements()["near_duplicate_texts"]).fetchall()
    assert to_row_multiset(near_duplicate_texts(spark, office_data)) == to_row_multiset(
        expected
    )
