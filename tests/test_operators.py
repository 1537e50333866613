"""Tests for the generic operators against brute-force implementations and under data skew."""

from collections import Counter
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from lapseguard.operators import (
    changes,
    integrity,
    joins,
    numbering,
    set_similarity,
    timelines,
)
from lapseguard.operators.components import connected_components, star_edges
from lapseguard.operators.edits import match_within_one_edit
from lapseguard.operators.neighbours import with_neighbours
from lapseguard.operators.set_similarity import find_similar_sets
from lapseguard.operators.sketches import approx_frequent_values
from tests.building import day, make_df
from tests.comparing import get_physical_plan, to_row_multiset, values

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_anti_join_preserves_duplicates_and_nulls(spark):
    source_df = make_df(spark, "key string", [["a"], ["b"], ["b"], [""], [None]])
    target_df = make_df(spark, "key string", [["a"], [None]])
    assert values(joins.anti_join(source_df, target_df, ["key"]), "key") == [
        None,
        "",
        "b",
        "b",
    ]
    assert values(joins.anti_join(source_df, target_df, ["key"], ["key"]), "key") == [
        "",
        "b",
        "b",
    ]


def test_composite_key_must_match_within_one_parent_row(spark):
    parent_df = make_df(spark, "a string, b string", [("A", "1"), ("B", "2")])
    child_df = make_df(
        spark, "a string, b string", [("A", "1"), ("A", "2"), ("Z", None)]
    )
    assert values(
        integrity.find_orphan_rows(child_df, parent_df, ["a", "b"]), "a", "b"
    ) == [("A", "2")]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_supports_aqe_skew_optimization(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_key = F.when(F.col("id") < 15_000, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(0, 20_000, 1, 16).select("id", skewed_key)
    lookup_df = spark.range(40_000).groupBy(F.expr("id div 3").alias("key")).count()
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], how)
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_update_condition_can_reference_updated_columns(spark):
    df = make_df(spark, "a int, b int", [(0, 0), (0, 1), (None, 0)])
    updated_df = changes.update_where(df, F.expr("a = 0 AND b = 0"), {"a": 7, "b": 8})
    assert values(updated_df, "a", "b") == [(None, 0), (0, 1), (7, 8)]


def test_update_by_key_applies_only_non_null_values_to_matched_rows(spark):
    target_df = make_df(spark, "a int, id int, b int", [(0, 1, 0), (None, 2, 5)])
    updates_df = make_df(spark, "id int, a int, b int", [(1, 9, None), (3, 9, 9)])
    result_df = changes.update_by_key(target_df, updates_df, ["id"])
    assert to_row_multiset(result_df) == to_row_multiset([(9, 1, 0), (None, 2, 5)])


def test_insert_fills_missing_columns_with_null_and_rejects_unknown_columns(spark):
    target_df = make_df(spark, "a int, b string", [(1, "x")])
    result_df = changes.insert_select(target_df, make_df(spark, "b string", [["y"]]))
    assert values(result_df, "a", "b") == [(None, "y"), (1, "x")]
    with pytest.raises(ValueError, match="no columns"):
        changes.insert_select(target_df, make_df(spark, "c int", []))


def test_identity_values_are_contiguous_with_empty_partitions(spark):
    df = spark.range(0, 1000, 1, 20).filter("id < 130 OR id > 800")
    numbered_df = numbering.assign_identity(df, "n", start=5)
    assert values(numbered_df, "n") == list(range(5, 5 + df.count()))


def test_storage_order_row_numbers_are_contiguous_and_independent_of_file_splits(
    spark, configure, output
):
    df = spark.range(0, 9000, 1, 3).select((F.col("id") % 7000).alias("id"))
    df.write.option("parquet.block.size", 2048).parquet(output)
    unsplit_rows = to_row_multiset(
        numbering.number_as_stored(spark.read.parquet(output), "n", start=5)
    )
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    split_df = spark.read.parquet(output)
    assert split_df.select(F.spark_partition_id()).distinct().count() > 3
    numbered_df = numbering.number_as_stored(split_df, "n", start=5)
    assert to_row_multiset(numbered_df) == unsplit_rows
    assert values(numbered_df, "n") == list(range(5, 9005))
    assert to_row_multiset(numbered_df.drop("n")) == to_row_multiset(df)


def test_row_numbers_follow_sort_order_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    keys = [None, *range(500)]
    df = make_df(spark, "key int", [[key] for key in Random(0).sample(keys, len(keys))])
    numbered_df = numbering.number_in_order(df, "n", ["key"])
    assert values(numbered_df, "n", "key") == list(enumerate(keys, 1))


def test_row_numbers_restart_per_group_when_groups_span_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    group_sizes = {None: 3, "large": 400, "small": 2}
    expected = [
        (key, -n, n) for key, size in group_sizes.items() for n in range(1, size + 1)
    ]
    df = make_df(spark, "key string, value int", [row[:2] for row in expected])
    numbered_df = numbering.number_within_groups(df, "n", ["key"], [F.desc("value")])
    assert to_row_multiset(numbered_df.select("key", "value", "n")) == to_row_multiset(
        expected
    )


@pytest.mark.parametrize("block_size", [1, 7, 10_000])
def test_finds_previous_and_next_non_null_values_across_blocks(spark, block_size):
    rng = Random(block_size)
    rows = [
        (key, position, position if rng.random() < 0.1 else None)
        for key in "ab"
        for position in rng.sample(range(-20, 300), 120)
    ]

    def get_expected_neighbours(key, position):
        marks = [
            mark for row_key, _, mark in rows if row_key == key and mark is not None
        ]
        previous_mark = max((mark for mark in marks if mark < position), default=None)
        return previous_mark, min(
            (mark for mark in marks if mark > position), default=None
        )

    df = make_df(spark, "key string, position bigint, mark int", rows)
    mark_col = F.col("mark")
    result_df = with_neighbours(
        df, ["key"], "position", {"last": mark_col}, {"next": mark_col}, block_size
    )
    assert to_row_multiset(
        result_df.select("key", "position", "last", "next")
    ) == to_row_multiset(
        (key, position, *get_expected_neighbours(key, position))
        for key, position, _ in rows
    )


def test_periods_and_gaps_cover_each_day_exactly_once(spark):
    rng = Random(3)
    starts = [(key, rng.randrange(90)) for key in "abc" for _ in range(14)]
    periods = [(key, start, start + rng.randrange(9)) for key, start in starts]
    covered_days = {
        (key, day(n)) for key, start, end in periods for n in range(start, end + 1)
    }
    all_days = {
        (key, day(n))
        for (key, start, _), (other_key, _, end) in product(periods, periods)
        for n in range(start, end + 1)
        if key == other_key
    }
    rows = [(key, day(start), day(end)) for key, start, end in periods]
    periods_df = make_df(spark, "key string, first_day date, last_day date", rows)

    def collect_days(intervals_df):
        return to_row_multiset(
            intervals_df.select("key", F.explode(F.sequence("first_day", "last_day")))
        )

    assert collect_days(timelines.remove_overlaps(periods_df, ["key"])) == Counter(
        covered_days
    )
    assert collect_days(timelines.find_gaps(periods_df, ["key"])) == Counter(
        all_days - covered_days
    )


@pytest.mark.parametrize(
    ("forward", "expected"),
    [(False, [None, "x", "x", "y"]), (True, ["x", "x", "y", None])],
)
def test_as_of_join_includes_same_day_matches(spark, forward, expected):
    left_rows = [("a", day(n)) for n in (0, 1, 2, 9)] + [
        ("b", day(1)),
        (None, day(1)),
        ("a", None),
    ]
    left_df = make_df(
        spark,
        "n int, key string, day date",
        [(n, *row) for n, row in enumerate(left_rows)],
    )
    event_rows = [
        ("a", day(1), "x"),
        ("a", day(5), "y"),
        (None, day(1), "z"),
        ("a", None, "z"),
    ]
    events_df = make_df(spark, "key string, day date, what string", event_rows)
    joined_df = timelines.as_of_join(left_df, events_df, ["key"], "day", forward)
    assert values(joined_df, "n", "what") == list(enumerate(expected + [None] * 3))


def test_connected_components_handles_chain_cycle_star_and_isolated_nodes(spark):
    nodes = Random(4).sample(range(800), 800)
    chain = nodes[:400]
    cycle = nodes[400:450]
    star = nodes[450:790]
    isolated = nodes[790:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (isolated[0], isolated[0]),
    ]
    edges += [(node, star[0]) for node in star] * 2
    graph = make_df(spark, "id int", zip(nodes)), make_df(spark, "a int, b int", edges)
    components_df = connected_components(*graph)
    groups = [chain, cycle, star, *([node] for node in isolated)]
    assert to_row_multiset(components_df) == to_row_multiset(
        (n, min(group), len(group)) for group in groups for n in group
    )


def test_star_edges_emits_at_most_one_edge_per_row_for_hot_key(spark):
    df = spark.range(5000).withColumn("mailbox", F.lit("office"))
    assert star_edges(df, "id", ["mailbox"]).count() <= 5000
    assert star_edges(df, "id", ["mailbox"], max_rows=4999).count() == 0


@pytest.mark.parametrize("threshold", [0.5, 0.75, 1.0])
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold):
    rng = Random(5)
    sets = {
        owner: {"everywhere", *rng.sample("abcdefghijkl", rng.randint(1, 10))}
        for owner in range(90)
    }
    members = [
        (owner, element) for owner, elements in sets.items() for element in elements
    ]
    result_df = find_similar_sets(
        make_df(spark, "owner int, element string", members), threshold, min_size=3
    )
    pairs = combinations([owner for owner in sets if len(sets[owner]) >= 3], 2)
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs
    ]
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    assert expected
    assert to_row_multiset(result_df) == to_row_multiset(expected)


@pytest.mark.parametrize("threshold", [0.3, 0.75])
def test_forced_bucket_splitting_preserves_similar_pairs_of_small_sets(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(set_similarity, "_PAIRS_PER_ROW", 0)
    rng = Random(6)
    sets = [set(rng.sample("abcdefghi", rng.randint(1, 8))) for _ in range(120)]
    members = [
        (owner, element) for owner, elements in enumerate(sets) for element in elements
    ]
    result_df = find_similar_sets(
        make_df(spark, "owner int, element string", members), threshold
    )
    pairs = combinations(enumerate(sets), 2)
    scored_pairs = [
        (a, b, len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in pairs
    ]
    assert to_row_multiset(result_df) == to_row_multiset(
        pair for pair in scored_pairs if pair[2] >= threshold
    )


def test_candidate_pairs_are_pruned_when_all_elements_are_frequent(spark, monkeypatch):
    candidate_counts = []
    score_candidates = set_similarity._measured

    def spy_score_candidates(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return score_candidates(candidates_df, *args)

    monkeypatch.setattr(set_similarity, "_measured", spy_score_candidates)
    rng = Random(7)
    members = [
        (owner, element)
        for owner in range(4000)
        for element in rng.sample(range(60), 6)
    ]
    find_similar_sets(make_df(spark, "owner int, element int", members), 0.75)
    assert candidate_counts[0] < 3 * 4000


def test_tiled_join_distributes_many_to_many_hot_key_across_partitions(spark):
    df = spark.range(1000).withColumn("key", F.lit("same"))
    joined_df = joins.tiled_join(df, df.toDF("other", "key"), "key", tile=16)
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 1000**2 > 4 * max(partition_sizes)


@pytest.mark.parametrize("block_size", [1, 2, 128])
def test_matches_single_edit_at_any_position(spark, block_size):
    def get_bounded_edit_distance(a, b):
        while a and b and a[0] == b[0]:
            a, b = a[1:], b[1:]
        return 0 if a == b else 1 if a[1:] in (b, b[1:]) or a == b[1:] else None

    texts = [
        "".join(letters) for size in range(5) for letters in product("aé𝒜", repeat=size)
    ]
    long_text = "study " * 120
    texts += [
        long_text,
        long_text[:-1],
        "x" + long_text[1:],
        long_text[:400] + "x" + long_text[400:],
        long_text + "xx",
    ]
    texts_df = make_df(spark, "text string", zip(texts))
    pairs = [(a, b, get_bounded_edit_distance(a, b)) for a, b in product(texts, texts)]
    matches_df = match_within_one_edit(texts_df, texts_df, block_size)
    assert to_row_multiset(matches_df) == to_row_multiset(
        pair for pair in pairs if pair[2] is not None
    )


def test_matches_single_edit_in_very_long_text(spark):
    text = " ".join(map(str, range(12_000)))
    typos_df = make_df(
        spark, "text string", [[text[:40_000] + text[40_001:]], [f"x{text}x"]]
    )
    assert values(
        match_within_one_edit(typos_df, make_df(spark, "text string", [[text]])),
        "edits",
    ) == [1]


def test_frequency_estimates_stay_within_error_bounds_when_sketch_overflows(
    spark, configure
):
    configure(NO_COALESCE_CONF)
    total_rows, min_support = 400_000, 0.01
    frequent_value = F.when(F.col("id") < 200_000, -F.floor(F.sqrt("id") / 6))
    df = (
        spark.range(total_rows)
        .select(frequent_value.otherwise(F.col("id")).alias("value"))
        .repartition(8)
    )
    exact_counts = dict(df.filter("value <= 0").groupBy("value").count().collect())
    estimates = dict(approx_frequent_values(df, "value", min_support).collect())
    heavy_hitters = {
        value
        for value, count in exact_counts.items()
        if count > total_rows * min_support
    }
    assert estimates.keys() >= heavy_hitters != set()
    assert all(
        0 <= estimates[value] - exact_counts[value] <= total_rows * min_support / 4
        for value in estimates
    )
