import pytest
from pyspark.sql import functions as F

from lapseguard.llm import frames
from lapseguard.llm.frames import row_key, select_documents
from tests.comparing import to_row_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("max_broadcast", "filter_words"), [(1000, 64), (0, 64), (0, 1)]
)
def test_selection_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, max_broadcast, filter_words
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_broadcast)
    monkeypatch.setattr(frames, "_FILTER_WORDS", filter_words)
    matched_rows = [
        *enumerate(EDGE_CASE_TEXTS * 10),
        (None, "a"),
        (None, None),
        (500, "b"),
        (500, "b"),
    ]
    unmatched_rows = [
        *enumerate(EDGE_CASE_TEXTS * 10, 100),
        (None, "b"),
        (500, "a"),
        (500, "a"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, matched_rows + unmatched_rows)
    )
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("int"))
    keys = make_documents_df(spark, matched_rows).select(
        "doc_id", row_key().alias("row_key")
    )
    for how, expected in (("left_semi", matched_rows), ("left_anti", unmatched_rows)):
        selected = select_documents(docs, keys, how)
        assert to_row_multiset(selected.select("doc_id", "text")) == to_row_multiset(
            expected
        )
        assert_conflicting_columns_preserved(selected)


def test_bloom_filter_has_low_false_positive_rate_at_ten_keys_per_word(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "_FILTER_WORDS", 1000)
    df = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("row_key")
    )
    candidates = frames._with_bloom_filter_match(
        df, df.filter("doc_id < 10000")
    ).filter("may_match")
    assert candidates.filter("doc_id < 10000").count() == 10_000
    assert candidates.filter("doc_id >= 10000").count() < 0.07 * 50_000
