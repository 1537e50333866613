import math

import numpy as np
import pytest

from lapseguard.llm.embedding_dedup import EmbeddingSearchConfig, embedding_components
from lapseguard.llm.multi_index import train_calibrated_index, normalise, train_index
from tests.building import make_df
from tests.comparing import to_row_multiset, values
from tests.llm.corpus import compute_component_ids, with_conflicting_columns


def make_vectors_df(spark, rows):
    return make_df(
        spark, "vec_id bigint, embedding array<double>", list(rows)
    ).repartition(3)


def rotate_vectors(unit_vectors, cosines, rng):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalise(
        orthogonal
        - unit_vectors * np.sum(orthogonal * unit_vectors, axis=1, keepdims=True)
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_components(vectors):
    adjacency = normalise(vectors) @ normalise(vectors).T >= 0.9
    return adjacency.sum(axis=1) - 1, compute_component_ids(
        len(vectors), np.argwhere(np.triu(adjacency, 1))
    )


def run_similarity_search(spark, vectors, config):
    result = embedding_components(
        make_vectors_df(spark, enumerate(vectors.tolist())), config
    )
    return np.array(values(result, "vec_id", "n_links", "component_id", "kept")).T


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(0)
    unit_vectors = normalise(rng.normal(size=(2000, 64)))
    cosines = np.where(np.arange(2000)[:, None] < 1500, 0.9 + 1e-9, 0.9 - 1e-9)
    vectors = np.vstack([unit_vectors, 3 * rotate_vectors(unit_vectors, cosines, rng)])
    expected_links, _ = brute_force_components(vectors)
    ids, n_links, components, is_kept = run_similarity_search(
        spark, vectors, EmbeddingSearchConfig(cell_size=8)
    )
    assert (n_links <= expected_links).all()
    assert n_links.sum() >= 0.95 * expected_links.sum() == 0.95 * 3000
    assert (components == np.where(n_links > 0, ids % 2000, ids)).all()
    assert (is_kept == (components == ids)).all()


@pytest.mark.parametrize(
    "search",
    [
        EmbeddingSearchConfig(recall=1.0, tile=64),
        EmbeddingSearchConfig(recall=1.0, task_values=1024),
    ],
)
def test_tiled_search_is_exact_for_dense_clusters_duplicates_and_chains(spark, search):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=16) + 0.02 * rng.normal(size=(300, 16))
    arc = np.pad(
        [[math.cos(0.3 * n), math.sin(0.3 * n)] for n in range(9)], ((0, 0), (7, 7))
    )
    vectors = rng.permutation(
        np.vstack([cluster, cluster[:40], arc, rng.normal(size=(400, 16))])
    )
    _, n_links, components, _ = run_similarity_search(spark, vectors, search)
    expected_links, expected_components = brute_force_components(vectors)
    assert (n_links.tolist(), components.tolist()) == (
        expected_links.tolist(),
        expected_components,
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [2.0, 0.1]),
    ]
    rows += [
        (22, [0.0, 1.0]),
        (22, [0.0, 1.0]),
        (23, [1.0]),
        (24, [2.0]),
        (25, [1.0, 0.0, 0.0]),
    ]
    result = embedding_components(
        with_conflicting_columns(make_vectors_df(spark, rows))
    )
    assert to_row_multiset(result) == to_row_multiset(
        [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 25)]
        + [
            (20, 2, 20, True),
            (21, 2, 20, False),
            (None, 2, 20, False),
            *[(22, 1, 22, True)] * 2,
        ]
        + [(23, 1, 23, True), (24, 1, 23, False)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_handles_tables_too_small_to_index(spark, rows):
    result = embedding_components(make_vectors_df(spark, rows))
    assert to_row_multiset(result) == to_row_multiset([(1, 0, 1, True)] * len(rows))


def test_nearest_cells_returns_all_cells_in_distance_order():
    rng = np.random.default_rng(2)
    unit_vectors = normalise(rng.normal(size=(200, 9)))
    index = train_index(unit_vectors, 6, rng)
    centroids = np.array([np.append(a, b) for a in index.first for b in index.second])
    distances = np.linalg.norm(unit_vectors[:, None] - centroids, axis=2)
    assert (
        index.nearest_cells(unit_vectors, 36) == np.argsort(distances, axis=1)
    ).all()


@pytest.mark.parametrize("has_ties", [False, True])
@pytest.mark.parametrize("count", [1, 7, 64])
def test_last_probed_cell_determines_all_probed_cells(has_ties, count):
    rng = np.random.default_rng(3)
    unit_vectors = normalise(
        rng.choice([-1.0, 1.0], (300, 4)) if has_ties else rng.normal(size=(300, 9))
    )
    index = train_index(unit_vectors, 8, rng)
    probed = index.nearest_cells(unit_vectors, count)
    cells = np.arange(64)
    expected = (probed[:, :, None] == cells).any(axis=1)
    assert (index.passes(unit_vectors, probed[:, -1], cells) == expected).all()


def test_large_index_trained_on_small_sample_maintains_recall_on_unseen_pairs():
    rng = np.random.default_rng(4)
    index, num_probes = train_calibrated_index(
        normalise(rng.normal(size=(4000, 64))), 300, 0.9, 0.97, rng
    )
    unit_vectors = normalise(rng.normal(size=(2000, 64)))
    left, right = (
        index.nearest_cells(vectors, num_probes)
        for vectors in (unit_vectors, rotate_vectors(unit_vectors, 0.9, rng))
    )
    assert ((left == right[:, :1]) | (right == left[:, :1])).any(axis=1).mean() >= 0.95
