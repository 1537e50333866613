from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapseguard.llm.language_id import (
    TrainingConfig,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from lapseguard.llm.queries import document_languages
from lapseguard.llm.recurrent import PADDING, loss_and_gradients, init_weights
from lapseguard.sources.readers import scan_table
from tests.building import make_df
from tests.comparing import to_row_multiset, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_ordered_by_id,
    documents,
    make_documents_df,
    with_conflicting_columns,
)


def made_up(language, num_words, seed=0):
    """Generate text in one of two synthetic languages that differ only in letter order."""
    rng = Random(seed)
    text = " ".join(
        "abcdéf"[rng.randrange(3) :][: rng.randint(3, 5)] for _ in range(num_words)
    )
    return text if language == "up" else text[::-1]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (made_up(language, 40, seed), language)
        for language in ("up", "down")
        for seed in range(30)
    ]
    rows += [rows[0]] * 50 + [(None, "up"), ("123", "digits"), ("abc", None)]
    return train_language_model(
        make_df(spark, "text string, lang string", rows), TrainingConfig(steps=120)
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float) for name, value in init_weights(3, 4, 2, rng).items()
    }
    symbols = rng.choice([0, 1, 2, PADDING], size=(7, 5))
    labels = rng.integers(3, size=5)
    loss, gradients = loss_and_gradients(weights, symbols, labels)
    for name, value in weights.items():
        mask = value != 0 if name == "cell" else 1
        perturbation = 1e-7 * rng.normal(size=value.shape) * mask
        loss_delta = (
            loss_and_gradients(weights | {name: value + perturbation}, symbols, labels)[
                0
            ]
            - loss
        )
        assert loss_delta == pytest.approx(
            np.sum(gradients[name] * perturbation), rel=1e-3
        )


def test_prediction_uses_byte_sequence_and_full_text(spark, model):
    long_text = made_up("up", 40_000) + " " + made_up("down", 120_000)
    docs = documents(spark, [made_up("up", 6, 99), made_up("down", 6, 99), long_text])
    predictions = identify_languages(docs, model)
    assert collect_ordered_by_id(predictions, "lang_pred") == ["up", "down", "down"]
    assert collect_ordered_by_id(predictions, "score") == pytest.approx(
        [1, 1, 0.75], abs=0.05
    )
    assert values(
        filter_by_language(docs, model, ["down"], min_score=0.9), "doc_id"
    ) == [1]


def test_edge_case_rows_are_classified_independently(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "abc"), (20, "abc"), (20, "abc")]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "score", F.lit("mine")
    )
    predictions = identify_languages(docs, model)
    assert model.languages == ("down", "up")
    undetermined = values(predictions.filter("lang_pred = 'und'"), "doc_id", "score")
    assert undetermined == [(doc_id, 0) for doc_id in (0, 1, 2, 4, 5)]
    filtered = filter_by_language(docs, model)
    assert values(filtered, "doc_id", "score") == [
        (n, "mine") for n in (None, 3, 6, 7, 8, 20, 20)
    ]
    assert_conflicting_columns_preserved(filtered)
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = documents(spark, ["abc", "123"]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    model = train_language_model(docs)
    assert (
        values(identify_languages(docs, model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert values(filter_by_language(docs, model), "text") == ["abc"]


def test_predicts_held_out_languages_without_label_leakage(spark, office_data):
    docs = scan_table(spark, office_data, "documents")
    predictions = document_languages(spark, office_data)
    labelled = predictions.join(docs, "doc_id")
    match_counts = to_row_multiset(
        labelled.filter("held_out").select(F.col("lang") == F.col("lang_pred"))
    )
    assert match_counts[True,] >= 0.98 * match_counts.total()
    mislabelled = labelled.withColumn(
        "lang", F.when(F.col("held_out"), "xx").otherwise(F.col("lang"))
    )
    rerun_predictions = document_languages(spark, {"documents": mislabelled})
    assert collect_ordered_by_id(rerun_predictions, "score") == pytest.approx(
        collect_ordered_by_id(predictions, "score"), abs=1e-5
    )
