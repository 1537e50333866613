import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapseguard.llm.queries import document_shards
from lapseguard.llm.sharding import assign_shards, equal_shard_weights, rendezvous_shard
from tests.comparing import get_physical_plan, to_row_multiset, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PYTHON_PLAN_NODES,
    assert_conflicting_columns_preserved,
    documents,
    make_documents_df,
    with_conflicting_columns,
)

NUM_KEYS = 40_000


def count_shard_moves(spark, old_weights, new_weights):
    shards = [
        rendezvous_shard(F.col("id"), weights) for weights in (old_weights, new_weights)
    ]
    return to_row_multiset(spark.range(NUM_KEYS).select(*shards))


def test_shards_receive_keys_in_proportion_to_their_weights(spark):
    weights = {3: 1.0, 7: 2.0, 8: 5.0}
    shares = {
        shard: count / NUM_KEYS
        for (shard, _), count in count_shard_moves(spark, weights, weights).items()
    }
    assert shares == pytest.approx({3: 1 / 8, 7: 2 / 8, 8: 5 / 8}, abs=0.01)


@pytest.mark.parametrize(
    ("changed", "weight", "share"), [(16, 1.0, 1 / 17), (5, 2.0, 15 / 272)]
)
def test_rebalancing_moves_keys_only_to_new_or_upweighted_shard(
    spark, changed, weight, share
):
    counts = count_shard_moves(
        spark, equal_shard_weights(16), equal_shard_weights(16) | {changed: weight}
    )
    moved = {pair: count for pair, count in counts.items() if pair[0] != pair[1]}
    assert {new_shard for _, new_shard in moved} == {changed}
    assert sum(moved.values()) / NUM_KEYS == pytest.approx(share, abs=0.005)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, configure):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 40),
        *[(7, "again")] * 5,
        *((None, str(n)) for n in range(200)),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "slot", F.lit("old")
    )
    sharded = assign_shards(docs, equal_shard_weights(4))
    slots = values(sharded, "shard", "slot")
    sizes = sorted(Counter(shard for shard, _ in slots).items())
    assert slots == [(shard, slot) for shard, size in sizes for slot in range(size)]
    assert to_row_multiset(sharded.select("doc_id", "text")) == to_row_multiset(rows)
    assert_conflicting_columns_preserved(sharded)
    baseline = to_row_multiset(sharded)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        to_row_multiset(assign_shards(docs.repartition(7), equal_shard_weights(4)))
        == baseline
    )


def test_document_shards_computes_full_text_sizes_and_checksums_without_python_udfs(
    spark,
):
    result = document_shards(spark, {"documents": documents(spark, EDGE_CASE_TEXTS)})
    encoded_texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    expected = [
        (doc_id, len(raw) + 1, zlib.crc32(raw))
        for doc_id, raw in enumerate(encoded_texts)
    ]
    assert values(result, "doc_id", "size", "text_crc32") == expected
    assert not [node for node in PYTHON_PLAN_NODES if node in get_physical_plan(result)]
    assert document_shards(spark, {"documents": documents(spark, [])}).isEmpty()


@pytest.mark.parametrize("weights", [{}, {0: 1.0, 1: 0.0}, {0: float("nan")}])
def test_rejects_invalid_shard_weights(weights):
    with pytest.raises(ValueError, match="positive weight"):
        rendezvous_shard(None, weights)
