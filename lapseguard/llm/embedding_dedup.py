"""Find near-duplicate embeddings with an inverted multi-index and exact cosine verification.

Identical vectors are indexed once. Each distinct vector is indexed in its nearest cell and, as a
query, probes as many cells as the target recall requires. Cells in a grid row are grouped into
task-sized strips, so a vector is shuffled once per strip rather than once per cell. Skewed strips
are split into tiles of indexed and query vectors that run as separate tasks. Each task verifies its
candidates in double precision and returns only per-vector link counts and a spanning forest, so
matching pairs are never materialized.

In column names, `resident` refers to an indexed vector and `visitor` to a query vector.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapseguard.llm.arrays import lengths_to_bounds, list_array, run_bounds
from lapseguard.llm.frames import broadcast_if_small
from lapseguard.llm.multi_index import MultiIndex, train_calibrated_index, normalise
from lapseguard.operators.components import component_labels
from lapseguard.operators.joins import lookup_join
from lapseguard.sources.scratch import materialize

_QUERIES_PER_INDEXED_VECTOR = 4
_PAIRS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class EmbeddingSearchConfig:
    """Similarity threshold and index settings for near-duplicate embedding search.

    Attributes:
        cosine: Minimum cosine similarity. Pairs below this threshold are never linked.
        recall: Target recall for pairs exactly at the threshold. Closer pairs have higher recall.
        cell_size: Target mean number of vectors per cell, used to size the grid.
        max_sample_values: Maximum total vector elements sampled to train and calibrate the index.
        task_values: Approximate total elements of the indexed vectors in a task. Each task handles
            four times as many query vectors as indexed vectors.
        tile: Approximate limit on indexed vectors per cell in a task. Bounds its quadratic cost.
        seed: Random seed for the codebooks and calibration pairs.
    """

    cosine: float = 0.9
    recall: float = 0.97
    cell_size: int = 32
    max_sample_values: int = 1 << 21
    task_values: int = 1 << 20
    tile: int = 2048
    seed: int = 0


def embedding_components(
    vectors: DataFrame, config: EmbeddingSearchConfig = EmbeddingSearchConfig()
) -> DataFrame:
    """Group (`vec_id`, `embedding`) rows into connected components of near duplicates.

    Produces one row per input row. Vectors that are null, empty or zero, or contain a null or
    non-finite element, are never linked, nor are vectors of different lengths. Duplicate rows link
    to each other and are all kept if their id is the lowest. A row with a null id links normally
    but never supplies the component id, and is kept only if the component has no non-null id.
    Empty input produces an empty result.

    Returns:
        `vec_id`; `n_links`, the number of other rows linked directly; `component_id`, the lowest id
        in the component; and `kept`, whether `vec_id` equals `component_id`.
    """
    vector = F.col("embedding")
    has_invalid_element = F.exists(
        vector, lambda x: x.isNull() | x.isNaN() | (F.abs(x) == math.inf)
    )
    is_valid = ~has_invalid_element & F.exists(vector, lambda x: x != 0)
    digest = F.struct(
        F.xxhash64(vector).alias("a"), F.xxhash64(F.size(vector), vector).alias("b")
    )
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.when(is_valid, digest).alias("digest"),
    )
    distinct = rows.filter(F.col("digest").isNotNull()).groupBy("digest")
    distinct = distinct.agg(
        F.first("embedding").alias("embedding"),
        F.min("vec_id").alias("lowest_id"),
        F.count("*").alias("copies"),
    )
    distinct = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))

    tile_results = materialize(
        _link_near_duplicates(distinct.select("node", "copies", "embedding"), config)
    )
    link_counts = tile_results.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labels = component_labels(
        tile_results.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    nodes = (
        distinct.drop("embedding")
        .join(link_counts, "node", "left")
        .join(labels, "node", "left")
    )
    components = labels.join(distinct, "node").groupBy("label")
    min_ids = components.agg(F.min("lowest_id").alias("group_id"))
    digest_results = lookup_join(nodes, min_ids, ["label"]).select(
        "digest",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.least("lowest_id", "group_id").alias("lowest_id"),
    )
    component_id = F.least("vec_id", "lowest_id")
    return lookup_join(rows.drop("embedding"), digest_results, ["digest"]).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _link_near_duplicates(
    vectors: DataFrame, config: EmbeddingSearchConfig
) -> DataFrame:
    """Link distinct vectors, returning `node`, partial `n_links` and a connected `root` per tile."""
    n_vectors, dimensions = vectors.agg(
        F.count("*"), F.mode(F.size("embedding"), True)
    ).first()
    if not n_vectors:
        return vectors.select("node", "copies", "node").toDF("node", "n_links", "root")
    eligible = vectors.select("embedding").filter(F.size("embedding") == dimensions)
    sample_size = max(config.max_sample_values // dimensions, 1)
    sample = eligible.orderBy(F.xxhash64("embedding")).limit(sample_size).toArrow()
    unit_vectors = normalise(
        _to_scaled_matrix(sample["embedding"].combine_chunks(), dimensions)
    )
    codebook_size = math.ceil(math.sqrt(n_vectors / config.cell_size))
    rng = np.random.default_rng(config.seed)
    index, n_probes = train_calibrated_index(
        unit_vectors, codebook_size, config.cosine, config.recall, rng
    )

    strips = _StripLayout(
        len(index.first), max(config.task_values // dimensions // config.cell_size, 1)
    )
    assigned = vectors.withColumn("route", _assign_probe_cells(index, n_probes, strips))
    tiles = _tiles(
        materialize(assigned.select(*vectors.columns, "route.*")), strips, config
    )
    return tiles.groupBy(
        "length", "strip", "resident_tile", "visitor_tile"
    ).applyInArrow(
        lambda tile: _verify_tile(tile, index, config.cosine),
        "node bigint, n_links bigint, root bigint",
    )


@dataclass(frozen=True)
class _StripLayout:
    """Partitioning of grid rows of `row_cells` cells into strips of `width` cells."""

    row_cells: int
    width: int

    def of(self, cell: Column | np.ndarray) -> Column | np.ndarray:
        """Return the cell's strip id, which is the id of the first cell in the strip."""
        return cell - cell % self.row_cells % self.width


def _assign_probe_cells(
    index: MultiIndex, n_probes: int, strips: _StripLayout
) -> Column:
    """Compute the nearest cell (`home`), last probe (`last`) and probes by strip (`visits`)."""

    @F.arrow_udf("home bigint, last bigint, visits array<array<bigint>>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        cells = index.nearest_cells(
            normalise(_to_scaled_matrix(vectors, index.dimensions)), n_probes
        )
        sorted_cells = np.sort(cells, axis=1)
        is_strip_start = np.diff(strips.of(sorted_cells), axis=1, prepend=-1) != 0
        strip_probes = list_array(
            np.append(np.flatnonzero(is_strip_start), sorted_cells.size),
            sorted_cells.ravel(),
        )
        fields = [
            cells[:, 0],
            cells[:, -1],
            list_array(lengths_to_bounds(is_strip_start.sum(axis=1)), strip_probes),
        ]
        return pa.StructArray.from_arrays(fields, ["home", "last", "visits"])

    return assign_cells("embedding")


def _tiles(
    assigned: DataFrame, strips: _StripLayout, config: EmbeddingSearchConfig
) -> DataFrame:
    """Replicate vectors so that each (query, indexed) pair in a strip occurs in exactly one tile.

    `cells` holds an indexed vector's nearest cell, or the cells a query probes within the strip.
    """
    cell_groups = F.posexplode(F.array_prepend("visits", F.array("home"))).alias(
        "stop", "cells"
    )
    strip_rows = assigned.select(
        "*", F.size("embedding").alias("length"), cell_groups
    ).drop("visits")
    strip_rows = strip_rows.withColumns(
        {"strip": strips.of(F.col("cells")[0]), "is_resident": F.col("stop") == 0}
    )
    tile_counts = broadcast_if_small(materialize(_tile_counts(strip_rows, config)))
    strip_rows = lookup_join(strip_rows, tile_counts, ["length", "strip"], "inner")
    is_indexed = F.col("is_resident")
    for role, has_role in (("resident", is_indexed), ("visitor", ~is_indexed)):
        n_tiles = F.col(f"n_{role}_tiles")
        hash_tile = F.array(F.pmod(F.xxhash64("node"), n_tiles))
        all_tiles = F.sequence(F.lit(0), n_tiles - 1)
        strip_rows = strip_rows.withColumn(
            f"{role}_tile", F.explode(F.when(has_role, hash_tile).otherwise(all_tiles))
        )
    return strip_rows.drop("stop", "n_resident_tiles", "n_visitor_tiles")


def _tile_counts(strip_rows: DataFrame, config: EmbeddingSearchConfig) -> DataFrame:
    """Compute `n_resident_tiles` and `n_visitor_tiles` for each strip that has indexed vectors."""
    is_indexed = F.col("is_resident")
    count = F.col("count")
    per_cell = strip_rows.groupBy(
        "length", "strip", is_indexed, F.when(is_indexed, F.col("home"))
    )
    n_indexed, n_queries = (
        F.sum(F.when(has_role, count)) for has_role in (is_indexed, ~is_indexed)
    )
    tiles_for_memory = F.round(n_indexed * F.col("length") / config.task_values).cast(
        "long"
    )
    n_tiles = F.greatest(
        tiles_for_memory, F.ceil(F.max(F.when(is_indexed, count)) / config.tile)
    )
    queries_per_tile = _QUERIES_PER_INDEXED_VECTOR * F.greatest(
        n_indexed / n_tiles, F.lit(config.tile)
    )
    per_strip = per_cell.count().groupBy("length", "strip")
    return per_strip.agg(
        n_tiles.alias("n_resident_tiles"),
        F.ceil(n_queries / queries_per_tile).alias("n_visitor_tiles"),
    ).filter(F.col("n_resident_tiles").isNotNull())


def _verify_tile(tile: pa.Table, index: MultiIndex, min_cosine: float) -> pa.Table:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for query_rows, indexed_rows in _find_links(tile, index, min_cosine):
        np.add.at(n_links, query_rows, copies[indexed_rows])
        np.add.at(n_links, indexed_rows, copies[query_rows])
        roots = _union_roots(roots, query_rows, indexed_rows)
    # Label each tree with its lowest node so trees from different tiles merge into one star graph.
    labels = nodes.copy()
    np.minimum.at(labels, roots, nodes)
    return pa.table({"node": nodes, "n_links": n_links, "root": labels[roots]}).filter(
        n_links > 0
    )


def _find_links(
    tile: pa.Table, index: MultiIndex, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of matching (query, indexed) vector pairs, cell by cell.

    If two vectors probe each other's cells, the pair is deduplicated by keeping the lower node's
    query. The reverse probe is inferred from the indexed vector's last probed cell, which avoids
    shuffling its full probe list.
    """
    embeddings = tile["embedding"].combine_chunks()
    cell_lists = tile["cells"].combine_chunks()
    vectors = _to_scaled_matrix(embeddings, tile["length"][0].as_py())
    norms = np.linalg.norm(vectors, axis=1)
    nodes, nearest_cells, last_cells, is_indexed = (
        tile[name].to_numpy() for name in ("node", "home", "last", "is_resident")
    )
    cells = pc.list_flatten(cell_lists).to_numpy()
    parent_rows = pc.list_parent_indices(cell_lists).to_numpy()
    order = np.argsort(cells)
    for cell_rows in np.split(parent_rows[order], run_bounds(cells[order])[1:-1]):
        indexed_rows = cell_rows[is_indexed[cell_rows]]
        query_rows = cell_rows[~is_indexed[cell_rows]]
        if not len(indexed_rows):
            continue
        unit_vectors = normalise(
            _to_scaled_matrix(embeddings.take(indexed_rows), index.dimensions)
        )
        n_batches = 1 + len(query_rows) * len(indexed_rows) // _PAIRS_PER_BATCH
        for query_batch in np.array_split(query_rows, n_batches):
            dot_products = vectors[query_batch] @ vectors[indexed_rows].T
            is_match = (
                dot_products / np.outer(norms[query_batch], norms[indexed_rows])
                >= min_cosine
            )
            has_match = is_match.any(axis=1)
            matched_queries = query_batch[has_match]
            has_reverse_probe = index.passes(
                unit_vectors, last_cells[indexed_rows], nearest_cells[matched_queries]
            ).T
            should_emit = (
                nodes[matched_queries, None] < nodes[indexed_rows]
            ) | ~has_reverse_probe
            rows, columns = np.nonzero(is_match[has_match] & should_emit)
            yield matched_queries[rows], indexed_rows[columns]


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges from `a` to `b` to a path-compressed union-find forest and return its roots."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a, b = a[is_disjoint], b[is_disjoint]
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _to_scaled_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each to `dimensions`.

    Each row is scaled by a power of two, which is exact and keeps its squared values in range.
    """
    fixed_size = pc.list_slice(vectors, 0, dimensions, return_fixed_size_list=True)
    matrix = (
        fixed_size.values.cast(pa.float64())
        .fill_null(0)
        .to_numpy()
        .reshape(-1, dimensions)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
