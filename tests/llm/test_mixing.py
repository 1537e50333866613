from collections import Counter
from random import Random

import numpy as np
import pytest

from lapseguard.llm.mixing import apply_mix, pivot, plan_mix, with_source_targets
from lapseguard.llm.queries import source_mix
from tests.building import make_df
from tests.comparing import to_row_multiset, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    split_words,
    with_conflicting_columns,
)


def make_documents_with_source(spark, rows):
    return make_df(
        spark, "doc_id bigint, source string, text string", rows
    ).repartition(3)


def test_pivotal_sampling_preserves_total_and_expected_values():
    rng = Random(0)
    expected_copies = [0.3, 1.5, 1.0, 0.9, 0.25, 1.05]
    sizes = [50, 7, 9, 7, 120, 1]
    outcomes = np.array(
        [
            pivot(list(expected_copies), sizes, [rng.random() for _ in sizes])
            for _ in range(20_000)
        ]
    )
    assert outcomes @ sizes == pytest.approx(np.dot(expected_copies, sizes))
    assert ((outcomes % 1 > 0).sum(axis=1) <= 1).all()
    assert (
        (np.floor(expected_copies) <= outcomes) & (outcomes <= np.ceil(expected_copies))
    ).all()
    assert outcomes.mean(axis=0) == pytest.approx(expected_copies, abs=0.01)


@pytest.mark.parametrize(
    ("weights", "budget", "targets"),
    [
        ((3, 1, 2), 1.5, [1672.5, 20, 557.5, 600]),
        ({"a": 1, None: 1, "absent": 5}, 0.5, [475, 0, 475, 0]),
        ((1,), 3.0, [2000, 20, 1180, 600]),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(
    spark, weights, budget, targets
):
    sizes = [("é", 300), ("Z", 10), (None, 1000), ("a", 590)]
    sources = make_df(spark, "source string, source_size bigint", sizes)
    actual = values(
        with_source_targets(sources, weights, budget, max_copies=2), "source", "target"
    )
    assert [target for _, target in actual] == pytest.approx(targets)


def test_deep_tree_plan_is_deterministic_and_within_half_a_document_of_targets(spark):
    rng = Random(1)
    rows = [(n, rng.choice("aaaabc"), "w " * rng.randint(1, 20)) for n in range(1200)]
    docs = make_documents_with_source(spark, rows)
    settings = {"weights": {"a": 2, "b": 1, "c": 0.3}, "fan_in": 8}
    plan = plan_mix(docs, **settings)
    deviations = Counter({row.source: -row.target for row in plan.collect()})
    for row in plan.collect():
        deviations[row.source] += row.copies * row.size
        assert abs(row.copies - row.target / row.source_size) < 1
    assert plan.count() == len(rows) and max(map(abs, deviations.values())) <= 10
    assert to_row_multiset(
        plan_mix(docs.repartition(7), **settings)
    ) == to_row_multiset(plan)
    assert to_row_multiset(plan_mix(docs, **settings, seed=1)) != to_row_multiset(plan)


def test_edge_case_rows_are_repeated_as_planned(spark):
    rows = [(doc_id, None, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, "a", "b c"),
        (20, "a", "b c"),
        (20, "a", "d"),
        (None, "a", "e"),
        (21, "void", ""),
    ]
    docs = with_conflicting_columns(make_documents_with_source(spark, rows))
    mixed = apply_mix(docs, plan_mix(docs, weights=(1,), budget=2))
    non_blank_rows = [row for row in rows if split_words(row[2])]
    assert to_row_multiset(mixed.select("doc_id", "source", "text")) == to_row_multiset(
        non_blank_rows * 2
    )
    assert_conflicting_columns_preserved(mixed)
    result = source_mix(spark, {"documents": docs})
    assert values(result, "size") == sorted(len(split_words(row[2])) for row in rows)
    assert source_mix(
        spark, {"documents": make_documents_with_source(spark, [])}
    ).isEmpty()
