"""Exact Jaccard similarity join of shingle sets by vertical partitioning (Rong et al., ICDE 2017).

Shingles are globally ordered by hash and range-partitioned into fragments. The overlap of two sets
is computed per fragment and summed per pair. Three exact filters prune the candidate pairs:

1. Identical sets are deduplicated before the join.
2. Sets that share too few shingles with all other sets combined cannot match and are dropped.
3. Matching sets must share a shingle that is among the rarest in both (the positional filter of
   Xiao, Wang, Lin and Yu, WWW 2008). Boilerplate is frequent, so it sorts after this prefix.

Connected components only need enough links to span them. Each set is first compared with one hub
per prefix shingle, which connects a group of n near duplicates in about n comparisons. All
remaining cross-component candidates are then verified, so no connection is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapseguard.llm.arrays import list_array, iter_text_batch_slices
from lapseguard.llm.batches import small_batches
from lapseguard.llm.frames import (
    TEXT_BATCH_BYTES,
    pack_rows,
    row_key,
    select_documents,
    batched_text_udf,
    unpack_rows,
)
from lapseguard.llm.shared_shingles import count_shared_shingles
from lapseguard.llm.words import SHINGLE_WORDS, shingle_sets
from lapseguard.operators.components import component_labels
from lapseguard.operators.joins import lookup_join
from lapseguard.sources.scratch import materialize

# Approximate sets per tile. Posting lists are tiled to spread their comparisons across tasks.
_TILE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Attributes:
        percent: Minimum Jaccard similarity, as a percentage. Integers keep the comparison exact.
        width: Words per shingle. A shorter text produces a single shingle of all its words.
        n_fragments: Number of shingle hash ranges used to compute pairwise overlap.
    """

    percent: int = 80
    width: int = SHINGLE_WORDS
    n_fragments: int = 8

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")


def jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Produces one row per input row. Matching uses only the text, so duplicate rows link to each
    other. A row with a null id links normally but never supplies the component id, so a component
    with only null ids has a null `component_id`. Null texts and texts without words have no
    shingles and are never linked. Texts are never truncated. Empty input produces an empty result.

    Returns:
        `doc_id`, `n_shingles`, `component_id` (the lowest id in the component), and `row_key`,
        which distinguishes different texts with the same id.
    """
    join = _JaccardJoin(docs, similarity)
    connected = join.components().join(join.sets.select("node", "digest"), "node")
    connected = connected.join(join.classes, "digest")
    min_ids = connected.groupBy("label").agg(F.min("doc_id").alias("linked_id"))
    linked_ids = lookup_join(connected, min_ids, ["label"], "inner").select(
        "digest", "linked_id"
    )
    component_ids = join.classes.join(linked_ids, "digest", "left").select(
        "digest", F.least("doc_id", "linked_id").alias("lowest_id")
    )
    return lookup_join(join.rows, component_ids, ["digest"]).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.least("doc_id", "lowest_id").alias("component_id"),
        "row_key",
    )


def jaccard_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all matching pairs of distinct shingle sets, for callers that need more than components.

    Edge cases are handled as in `jaccard_components`. Unlike that function, the cost scales with
    the number of links, which is quadratic in the size of a near-duplicate group.

    Returns:
        The representative pairs `id_a <= id_b`, with `intersection` and `union`; and a mapping
        from `doc_id` to its set's `representative_id` for each document that contains words.
    """
    join = _JaccardJoin(docs, similarity)
    links = join.links(
        _pairs_between_labels(join.postings.withColumn("label", F.col("node")))
    )
    doc_ids = join.sets.join(join.classes, "digest").select("node", "doc_id")
    for side in "ab":
        links = lookup_join(links, doc_ids.toDF(side, f"id_{side}"), [side], "inner")
    pairs = links.select(
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
        "intersection",
        "union",
    )
    representatives = join.classes.select(
        "digest", F.col("doc_id").alias("representative_id")
    )
    members = lookup_join(join.rows, representatives, ["digest"], "inner")
    return pairs, members.select("doc_id", "representative_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row with the lowest id per component, plus all rows without words."""
    components = jaccard_components(docs, similarity).filter(F.col("n_shingles") > 0)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    key_counts = components.groupBy("doc_id", "row_key", "component_id").count()
    duplicate_keys = materialize(
        key_counts.filter(~is_canonical | (F.col("count") > 1))
    )
    unique_docs = select_documents(docs, duplicate_keys, "left_anti")
    if duplicate_keys.filter(is_canonical).isEmpty():
        return unique_docs
    canonical_duplicates = select_documents(
        docs, duplicate_keys.filter(is_canonical), "left_semi"
    )
    keyed = pack_rows(canonical_duplicates, doc_id=F.col("doc_id"), row_key=row_key())
    return unique_docs.union(unpack_rows(keyed.dropDuplicates(["doc_id", "row_key"])))


class _JaccardJoin:
    """Materialized intermediate tables for a Jaccard similarity join.

    Attributes:
        rows: `doc_id`, `row_key`, and the shingle set's `size` and `digest` for each input row.
        classes: The same columns for the lowest-id row of each distinct non-empty set.
        sets: `node`, `digest`, `size` and `segments` for the sets that may match another set.
        postings: Inverted index of prefix shingles, with `shingle`, `node`, `size` and `reach`.
    """

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self.similarity = similarity
        docs = docs.select(F.col("doc_id").cast("long"), "text")
        summary_udf = batched_text_udf(
            lambda texts: _summarize_sets(
                *shingle_sets(texts, similarity.width)
            ).to_struct_array(),
            "digest binary, size bigint",
        )
        summaries = docs.select(
            "doc_id", row_key().alias("row_key"), summary_udf("text").alias("set")
        )
        representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key")).alias(
            "first"
        )
        with small_batches(docs.sparkSession):
            self.rows = materialize(summaries.select("doc_id", "row_key", "set.*"))
            classes = (
                self.rows.filter(F.col("size") > 0)
                .groupBy("digest", "size")
                .agg(representative)
            )
            classes = classes.select("first.doc_id", "first.row_key", "digest", "size")
            self.classes = materialize(classes)
            self.sets = materialize(
                _segment_shingle_sets(self._sharing_enough(docs), similarity)
            )
        self.postings = materialize(_prefix_postings(self.sets, similarity.percent))

    def components(self) -> DataFrame:
        """Return the `node` and component `label` of every set that matches another set."""
        hubs = self.postings.groupBy("shingle").agg(
            F.max(
                F.struct(F.col("reach") / F.col("size"), "node", "size", "reach")
            ).alias("other")
        )
        hub_pairs = _candidate_pairs(
            lookup_join(self.postings, hubs, ["shingle"], "inner")
        )
        labels = component_labels(self.links(hub_pairs))

        labelled_postings = _relabel(
            self.postings.withColumn("label", F.col("node")), "label", labels
        )
        remaining_pairs = materialize(_pairs_between_labels(labelled_postings))
        if remaining_pairs.isEmpty():
            return labels
        merged_labels = component_labels(
            _relabel(_relabel(self.links(remaining_pairs), "a", labels), "b", labels)
        )
        return (
            _relabel(labels, "label", merged_labels)
            .unionByName(merged_labels)
            .distinct()
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Filter distinct (`a`, `b`) pairs by similarity, adding `intersection` and `union`."""
        segments = self.sets.select("node", "size", F.posexplode("segments"))
        fragments = F.sequence(F.lit(0), F.lit(self.similarity.n_fragments - 1))
        pair_fragments = pairs.withColumn("fragment", F.explode(fragments))
        for side in "ab":
            side_segments = segments.toDF(
                side, f"size_{side}", "fragment", f"segment_{side}"
            )
            pair_fragments = lookup_join(
                pair_fragments, side_segments, [side, "fragment"], "inner"
            )
        overlap = F.sum(F.size(F.array_intersect("segment_a", "segment_b")))
        pair_totals = pair_fragments.groupBy("a", "b").agg(
            overlap.alias("intersection"),
            (F.max(F.col("size_a") + F.col("size_b")) - overlap).alias("union"),
        )
        return pair_totals.filter(
            100 * F.col("intersection") >= self.similarity.percent * F.col("union")
        )

    def _sharing_enough(self, docs: DataFrame) -> DataFrame:
        """Return one text per set whose fraction of shared shingles meets the threshold."""
        join_keys = ["doc_id", "row_key"]
        excluded = materialize(
            lookup_join(
                self.rows, self.classes, join_keys, "left_anti", join_keys
            ).select(*join_keys)
        )
        shared_counts = count_shared_shingles(
            select_documents(docs, excluded, "left_anti"),
            self.similarity.width,
            self.classes.agg(F.sum("size")).first()[0] or 0,
        )
        meets_threshold = 100 * F.col("n_shared") >= self.similarity.percent * F.col(
            "size"
        )
        owners = self.classes.withColumn("owner", F.coalesce("doc_id", F.lit(0)))
        candidates = (
            lookup_join(owners, shared_counts, ["owner"], "inner")
            .filter(meets_threshold)
            .select(*join_keys)
        )
        return (
            select_documents(docs, materialize(candidates), "left_semi")
            .select("text")
            .distinct()
        )


def _summarize_sets(shingles: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    digests = [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, bounds[1:-1])
    ]
    return pa.record_batch(
        {"digest": pa.array(digests, pa.binary()), "size": np.diff(bounds)}
    )


def _segment_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Split each text's shingle set into one segment per fragment and assign a `node` id.

    The ids are nondeterministic, so the result must be materialized immediately.
    """
    n_fragments = similarity.n_fragments
    pivots = np.array(
        [(fragment << 64) // n_fragments for fragment in range(n_fragments)], np.uint64
    )

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_batch_slices(batch["text"], TEXT_BATCH_BYTES):
                shingles, bounds = shingle_sets(batch["text"][rows], similarity.width)
                sets_with_starts = zip(bounds, np.split(shingles, bounds[1:-1]))
                offsets = [
                    start + np.searchsorted(shingle_set, pivots)
                    for start, shingle_set in sets_with_starts
                ]
                segments = list_array(
                    np.append(offsets, len(shingles)), shingles.view(np.int64)
                )
                segments_per_set = list_array(
                    np.arange(len(bounds)) * n_fragments, segments
                )
                yield _summarize_sets(shingles, bounds).append_column(
                    "segments", segments_per_set
                )

    sets = texts.mapInArrow(
        segment_batches, "digest binary, size bigint, segments array<array<bigint>>"
    )
    return sets.withColumn("node", F.monotonically_increasing_id())


def _prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build postings for prefix shingles: those that could be the rarest shared with a match.

    If p rarer shingles precede that shingle, the overlap is at most size - p. This gives an upper
    bound on the size of a matching set, stored as the posting's `reach`.
    """
    shingles = sets.select(
        "node", "size", F.explode(F.flatten("segments")).alias("shingle")
    )
    frequencies = shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    ranked = (
        lookup_join(shingles, frequencies, ["shingle"], "inner")
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "shared"
            )
        )
    )
    size, n_shared = F.col("size"), F.size("shared")
    prefix_length = F.greatest(n_shared - F.ceil(size * percent / 100) + 1, F.lit(0))
    prefixes = ranked.select(
        "node",
        "size",
        n_shared.cast("long").alias("n_shared"),
        F.posexplode(F.slice("shared", 1, prefix_length)).alias("position", "shingle"),
    )
    max_overlap = F.col("n_shared") - F.col("position")
    max_match_size = F.floor(max_overlap * (100 + percent) / percent) - size
    return prefixes.select("shingle", "node", "size", max_match_size.alias("reach"))


def _candidate_pairs(posting_pairs: DataFrame) -> DataFrame:
    """Return distinct pairs `a < b` where each posting's `size` is at most the other's `reach`."""
    node, other = F.col("node"), F.col("other")
    within_size_bounds = (other["size"] <= F.col("reach")) & (
        F.col("size") <= other["reach"]
    )
    pairs = posting_pairs.filter(within_size_bounds & (node != other["node"])).select(
        F.least(node, other["node"]).alias("a"),
        F.greatest(node, other["node"]).alias("b"),
    )
    return pairs.distinct()


def _pairs_between_labels(postings: DataFrame) -> DataFrame:
    """Generate all candidate pairs of postings with different `label` values.

    The probe side excludes each shingle's most frequent label, which avoids self-joining a large
    group. Postings that fail even the shingle's loosest size bounds are pruned before the join.
    """
    label_stats = postings.groupBy("shingle", "label").agg(
        F.count("*").alias("n"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    shingle_stats = label_stats.groupBy("shingle").agg(
        F.count("*").alias("n_labels"),
        F.max(F.struct("n", "label"))["label"].alias("main_label"),
        F.ceil(F.sum("n") / _TILE).alias("n_tiles"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    candidates = lookup_join(
        postings, shingle_stats.filter(F.col("n_labels") > 1), ["shingle"], "inner"
    ).filter(
        (F.col("least_size") <= F.col("reach")) & (F.col("size") <= F.col("most_reach"))
    )
    candidates = materialize(candidates)
    tiled_postings = candidates.select(
        "shingle",
        F.pmod(F.xxhash64("node"), F.col("n_tiles")).alias("tile"),
        F.struct("node", "size", "reach", "label").alias("other"),
    )
    probe_postings = candidates.filter(
        F.col("label") != F.col("main_label")
    ).withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
    posting_pairs = probe_postings.join(tiled_postings, ["shingle", "tile"])
    return _candidate_pairs(
        posting_pairs.filter(F.col("label") != F.col("other.label"))
    )


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace node ids in `column` with their labels, leaving unlabelled nodes unchanged."""
    joined = lookup_join(rows, labels.toDF(column, "new_label"), [column])
    return joined.withColumn(column, F.coalesce("new_label", column)).drop("new_label")
