"""An inverted-file product quantizer (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011).

Each vector is assigned to its nearest coarse centroid. The residual is split into subspaces, and each subvector is
encoded as the one-byte index of its nearest codeword. The squared distance to an unquantized query is then a sum
of entries from that query's lookup table of squared distances to all codewords.
"""

import math
from dataclasses import dataclass

import numpy as np

CODE_WORDS = 256
SUBSPACE_WIDTH = 8
KMEANS_PASSES = 8
POINTS_PER_CENTROID = 32
PROBE_TRIALS = 2048
ROW_BATCH_SIZE = 1024


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centroids.T)
    distances += np.square(centroids).sum(1)
    distances += np.square(points).sum(1)[:, None]
    return distances


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids, nearest first."""
    nearest = []
    for start in range(0, len(points), ROW_BATCH_SIZE):
        distances = _squared_distances(
            points[start : start + ROW_BATCH_SIZE], centroids
        )
        nearest.append(
            distances.argmin(1)[:, None]
            if k == 1
            else distances.argsort(1)[:, :k].copy()
        )
    return np.concatenate(nearest)


def _fit_kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit up to ``n_clusters`` centroids with k-means. The points must be in random order."""
    points = points[: n_clusters * POINTS_PER_CENTROID]
    centroids = points[:n_clusters].copy()
    for _ in range(KMEANS_PASSES):
        assignments = _find_nearest_centroids(points, centroids)[:, 0]
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, math.ceil(vectors.shape[1] / SUBSPACE_WIDTH), axis=1)


def _estimate_min_probes(
    points: np.ndarray, centroids: np.ndarray, cosine: float, recall: float
) -> int:
    """Estimate the minimum probe count to reach ``recall`` on worst-case pairs: those at exactly the given cosine.

    Each point is rotated by that angle towards another point, so the synthetic pairs follow the data distribution.
    """
    targets = np.roll(points, 1, axis=0) + np.random.default_rng(0).normal(
        0, 1e-4, points.shape
    )
    orthogonal = targets - points * (points * targets).sum(1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    rotated = (cosine * points + math.sqrt(1 - cosine**2) * orthogonal).astype(
        np.float32
    )
    distances = _squared_distances(points, centroids)
    rotated_distances = _squared_distances(rotated, centroids)

    def count_probes(
        query_distances: np.ndarray, target_distances: np.ndarray
    ) -> np.ndarray:
        return (
            query_distances
            <= np.take_along_axis(
                query_distances, target_distances.argmin(1)[:, None], 1
            )
        ).sum(1)

    required_probes = np.minimum(
        count_probes(distances, rotated_distances),
        count_probes(rotated_distances, distances),
    )
    return min(
        int(np.quantile(required_probes, recall, method="higher")) + 1, len(centroids)
    )


@dataclass(frozen=True)
class Quantizer:
    """Coarse ``centroids``, per-subspace ``codebooks``, and the number of inverted lists each query ``probes``."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]
    probes: int

    @property
    def width(self) -> int:
        """The vector dimension."""
        return self.centroids.shape[1]

    def encode(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's inverted lists to probe (its own first), PQ codes and reconstruction error."""
        list_ids = _find_nearest_centroids(unit_vectors, self.centroids, self.probes)
        residuals = unit_vectors - self.centroids[list_ids[:, 0]]
        codes = np.hstack(
            [
                _find_nearest_centroids(subvectors, codebook)
                for subvectors, codebook in zip(
                    _split_subspaces(residuals), self.codebooks
                )
            ]
        )
        reconstructed = np.hstack(
            [codebook[column] for codebook, column in zip(self.codebooks, codes.T)]
        )
        return (
            list_ids.astype(np.int32),
            codes.astype(np.uint8),
            np.linalg.norm(residuals - reconstructed, axis=1),
        )

    def squared_distances(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from each encoded vector in list ``list_id`` to each query by table lookup."""
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for subvectors, codebook, column in zip(
            _split_subspaces(queries - self.centroids[list_id]), self.codebooks, codes.T
        ):
            distances += _squared_distances(codebook, subvectors)[column]
        return distances


def fit_quantizer(
    sample: np.ndarray, n_lists: int, cosine: float, recall: float
) -> Quantizer:
    """Fit to a non-empty sample of unit vectors in random order. The probe count is tuned on a held-out subset."""
    holdout_size = min(len(sample) // 4, PROBE_TRIALS)
    holdout = sample[: holdout_size or None]
    sample = sample[holdout_size:]
    centroids = _fit_kmeans(sample, n_lists)
    codebook_sample = sample[-CODE_WORDS * POINTS_PER_CENTROID :]
    residuals = (
        codebook_sample
        - centroids[_find_nearest_centroids(codebook_sample, centroids)[:, 0]]
    )
    codebooks = [
        _fit_kmeans(np.ascontiguousarray(subvectors), CODE_WORDS)
        for subvectors in _split_subspaces(residuals)
    ]
    return Quantizer(
        centroids, codebooks, _estimate_min_probes(holdout, centroids, cosine, recall)
    )
