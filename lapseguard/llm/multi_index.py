"""Inverted multi-index (Babenko and Lempitsky, CVPR 2012) for unit vectors.

Each half of a unit vector is quantised with its own codebook. The two codes identify one of K x K
cells, so a fine grid costs only 2K distances per vector, and the squared distance to a cell is the
sum of those to its two centroids. Vectors and centroids are rounded to 20 fractional bits, making
these distances exact in doubles: all tasks rank cells identically, regardless of summation order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

_LLOYD_PASSES = 8
_DISTANCES_PER_BATCH = 1 << 21
_CALIBRATION_PAIRS = 2000
_HOLDOUT_FRACTION = 1 / 8
_BINARY_PLACES = 20


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size K. Codes i and j map to cell `i * K + j`."""

    first: np.ndarray
    second: np.ndarray

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return self.first.shape[1] + self.second.shape[1]

    def traverse(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells, nearest first, using a vectorised multi-sequence algorithm.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row.
        The next cell is the nearest on the frontier: the first unvisited cell of a started row, or
        of the next row. Ties are broken by distance to the first centroid, then by lowest cell id.
        """
        distances = list(
            map(_distances, self._halves(unit_vectors), (self.first, self.second))
        )
        row_codes, column_codes = (
            np.argsort(dists, axis=1, kind="stable") for dists in distances
        )
        row_dists, column_dists = (np.sort(dists, axis=1) for dists in distances)
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        n_codes = len(self.first)
        vector_idx = np.arange(len(unit_vectors))
        n_visited = np.zeros(row_dists.shape, np.int64)
        frontier = row_dists + column_dists[:, :1]
        for step in range(n_codes * n_codes):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = n_visited[vector_idx, row]
            yield row_codes[vector_idx, row] * n_codes + column_codes[
                vector_idx, column
            ]
            n_visited[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_dists[vector_idx, row] + column_dists[vector_idx, column + 1]
            )

    def nearest_cells(self, unit_vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the `n_probes` nearest cells for each vector, starting with its assigned cell."""
        batches = np.array_split(
            unit_vectors,
            1 + 8 * len(unit_vectors) * len(self.first) // _DISTANCES_PER_BATCH,
        )
        return np.vstack(
            [
                np.stack(list(islice(self.traverse(batch), n_probes)), 1)
                for batch in batches
            ]
        )

    def passes(
        self, unit_vectors: np.ndarray, last_cells: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Return a (vector, cell) mask of cells probed up to and including each vector's last."""
        halves = self._halves(unit_vectors)
        codebooks = (self.first, self.second)
        n_codes = len(self.first)
        first_dist, second_dist = (
            _distances(half, codebook[codes])
            for half, codebook, codes in zip(
                halves, codebooks, np.divmod(cells, n_codes)
            )
        )
        first_cutoff, second_cutoff = (
            np.sum(
                codebook[codes] * (codebook[codes] - 2 * half), axis=1, keepdims=True
            )
            for half, codebook, codes in zip(
                halves, codebooks, np.divmod(last_cells, n_codes)
            )
        )
        wins_tie = np.where(
            first_dist == first_cutoff,
            cells <= last_cells[:, None],
            first_dist < first_cutoff,
        )
        dist_diff = first_dist + second_dist - first_cutoff - second_cutoff
        return np.where(dist_diff == 0, wins_tie, dist_diff < 0)

    def cells_for_recall(
        self,
        unit_vectors: np.ndarray,
        cosine: float,
        recall: float,
        rng: np.random.Generator,
    ) -> int:
        """Estimate the number of cells to probe to reach the target recall.

        A pair is found when either vector probes the other's cell. Calibration pairs are sample
        vectors and copies rotated in a random direction to exactly the given cosine similarity.
        These are the hardest pairs to find, and the sample need not contain any duplicates.
        """
        anchors = unit_vectors[rng.integers(len(unit_vectors), size=_CALIBRATION_PAIRS)]
        noise = rng.normal(size=anchors.shape)
        noise = normalise(
            noise - anchors * np.sum(noise * anchors, axis=1, keepdims=True)
        )
        rotated = cosine * anchors + np.sqrt(1 - cosine**2) * noise
        assigned_cells = [
            next(self.traverse(vectors)) for vectors in (anchors, rotated)
        ]
        found = np.zeros(_CALIBRATION_PAIRS, bool)
        n_probes = 0
        for anchor_cells, rotated_cells in zip(
            self.traverse(anchors), self.traverse(rotated)
        ):
            found |= (anchor_cells == assigned_cells[1]) | (
                rotated_cells == assigned_cells[0]
            )
            n_probes += 1
            if found.mean() >= recall:
                break
        return n_probes

    def _halves(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(
            _round_to_fixed_point(unit_vectors), [self.first.shape[1]], axis=1
        )


def train_index(
    unit_vectors: np.ndarray, n_codes: int, rng: np.random.Generator
) -> MultiIndex:
    """Train a k-means codebook on each half, with `n_codes` capped at the number of vectors."""
    halves = np.split(unit_vectors, [unit_vectors.shape[1] // 2], axis=1)
    return MultiIndex(
        *(
            _round_to_fixed_point(_k_means(half, min(n_codes, len(unit_vectors)), rng))
            for half in halves
        )
    )


def train_calibrated_index(
    unit_vectors: np.ndarray,
    n_codes: int,
    cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> tuple[MultiIndex, int]:
    """Train an index on a sample and return it with the probe count for `recall` at `cosine`.

    The probe count is calibrated on held-out vectors. Training vectors lie unusually close to
    their centroids, so using them would underestimate the probe count on a fine grid.
    """
    held_out, train = np.split(
        rng.permutation(unit_vectors), [int(len(unit_vectors) * _HOLDOUT_FRACTION)]
    )
    index = train_index(train, n_codes, rng)
    return index, index.cells_for_recall(
        held_out if len(held_out) else train, cosine, recall, rng
    )


def normalise(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _round_to_fixed_point(values: np.ndarray) -> np.ndarray:
    return np.ldexp(np.rint(np.ldexp(values, _BINARY_PLACES)), -_BINARY_PLACES)


def _distances(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which is constant across codes."""
    return np.sum(codes**2, axis=1) - 2 * points @ codes.T


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    codes = points[rng.choice(len(points), n_clusters, replace=False)]
    batches = np.array_split(
        points, 1 + len(points) * n_clusters // _DISTANCES_PER_BATCH
    )
    for _ in range(_LLOYD_PASSES):
        assignments = np.concatenate(
            [_distances(batch, codes).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(codes)
        counts = np.bincount(assignments, minlength=n_clusters)[:, None]
        np.add.at(sums, assignments, points)
        codes = np.where(counts > 0, sums / np.maximum(counts, 1), codes)
    return codes
