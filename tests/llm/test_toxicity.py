"""Toxicity tests. The toxic words are synthetic, so the model can only learn them from labels."""

from itertools import product
from random import Random

import numpy as np
import pytest

from lapseguard.llm.queries import toxicity_scores
from lapseguard.llm.random_field import compute_marginals
from lapseguard.llm.toxicity import (
    TrainingConfig,
    score_toxicity,
    train_from_labels,
    train_from_spans,
)
from lapseguard.sources.readers import scan_table
from tests.building import make_df
from tests.comparing import to_row_multiset, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_ordered_by_id,
    documents,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    words,
)

TOXIC_WORDS = ["zyxwit", "quorch", "vexjoy"]
FAST_TRAINING_CONFIG = TrainingConfig(steps=300)


def build_labelled_corpus(spark, num_docs=400):
    rng, texts = Random(1), []
    for doc_id in range(num_docs):
        tokens = words(rng, 80) + rng.choices(TOXIC_WORDS, k=2 * (doc_id % 5 == 0))
        texts.append(" ".join(rng.sample(tokens, len(tokens))))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(num_docs)]
    return documents(spark, texts), make_df(spark, "doc_id bigint, toxic int", labels)


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = build_labelled_corpus(spark)
    edge_case_labels = make_df(
        spark, "doc_id bigint, toxic int", [(None, 1), (1, None), (0, 0), (999, 1)]
    )
    return train_from_labels(
        docs.union(docs), labels.union(edge_case_labels), FAST_TRAINING_CONFIG
    )


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(coupling):
    offsets = np.array([0, 1, 1, 8, 10, 15])
    unary_scores = np.random.default_rng(0).normal(0, 3, 15)
    marginals, pair_marginals = compute_marginals(unary_scores, coupling, offsets)
    for start, end in zip(offsets, offsets[1:]):
        tags = np.array(list(product([0, 1], repeat=end - start)))
        pairs = tags * np.pad(tags, ((0, 0), (1, 0)))[:, :-1]
        weights = np.exp(tags @ unary_scores[start:end] + coupling * pairs.sum(axis=1))
        assert marginals[start:end] == pytest.approx(weights @ tags / weights.sum())
        assert pair_marginals[start:end] == pytest.approx(
            weights @ pairs / weights.sum()
        )


def test_spans_locate_toxic_words_by_code_point_offset(spark, model):
    texts = ["é🙂 ba “Zyxwit quorch”, dà ko vexjoy!", random_text(Random(2), 60)]
    scored = score_toxicity(documents(spark, texts), model)
    toxic_doc_spans, clean_doc_spans = collect_ordered_by_id(scored, "spans")
    assert [texts[0][span.start : span.end] for span in toxic_doc_spans] == [
        "Zyxwit quorch",
        "vexjoy",
    ]
    assert clean_doc_spans == []
    assert collect_ordered_by_id(scored, "score") == pytest.approx([1, 0], abs=0.1)


def test_long_texts_are_not_truncated_or_flagged_for_length(spark, model):
    long_text = random_text(Random(3), 150_000)
    scored = score_toxicity(
        documents(spark, [long_text, long_text + " ba zyxwit ko quorch" * 6]), model
    )
    assert [score >= 0.3 for score in collect_ordered_by_id(scored, "score")] == [
        False,
        True,
    ]


def test_edge_case_rows_are_scored_independently(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "quorch"),
        (20, "quorch"),
        (20, "quorch"),
    ]
    scored = score_toxicity(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    assert values(scored.filter("score = 0"), "doc_id") == [0, 1, 2, 4]
    assert values(scored.filter("score >= 0.3"), "doc_id") == [None, 20, 20]
    assert_conflicting_columns_preserved(scored)
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_span_training_learns_toxic_phrase_of_benign_words(spark):
    rng = Random(4)
    texts = []
    spans = [(None, 0, 1), (1, None, 5)]
    for doc_id in range(600):
        prefix = f"soggy {random_text(rng, 9)} turnip {random_text(rng, 9)} "
        texts.append(prefix + "soggy turnip " * (doc_id % 2 == 0) + random_text(rng, 9))
        spans += [(doc_id, len(prefix), len(prefix) + 12)] * (doc_id % 2 == 0)
    span_labels = make_df(spark, "doc_id bigint, start int, end int", spans)
    model = train_from_spans(documents(spark, texts), span_labels)
    eval_docs = documents(spark, ["ba soggy turnip ko", "ba soggy ko di turnip ko"])
    predicted_spans = collect_ordered_by_id(score_toxicity(eval_docs, model), "spans")
    assert [[span[:2] for span in doc_spans] for doc_spans in predicted_spans] == [
        [(3, 15)],
        [],
    ]


@pytest.mark.parametrize("kept", ["false", "toxic = 0", "toxic = 1"])
def test_scores_are_zero_unless_trained_on_both_classes(spark, kept):
    docs, labels = build_labelled_corpus(spark, 20)
    scored = score_toxicity(
        docs, train_from_labels(docs, labels.filter(kept), FAST_TRAINING_CONFIG)
    )
    assert set(values(scored, "score")) == {0}


def test_predicts_held_out_labels_without_label_leakage(spark, office_data):
    docs, labels = (
        scan_table(spark, office_data, name) for name in ("documents", "labels")
    )
    scored = toxicity_scores(spark, office_data)
    confusion_matrix = to_row_multiset(
        scored.filter("held_out").join(labels, "doc_id").select("toxic", "predicted")
    )
    assert (
        confusion_matrix[1, 1] >= 4 * (confusion_matrix[1, 0] + confusion_matrix[0, 1])
        and confusion_matrix[1, 1] > 5
    )
    train_labels = labels.join(scored.filter("held_out"), "doc_id", "left_anti")
    rescored = toxicity_scores(
        spark, {"documents": docs.repartition(5), "labels": train_labels}
    )
    assert collect_ordered_by_id(rescored, "score") == pytest.approx(
        collect_ordered_by_id(scored, "score")
    )
