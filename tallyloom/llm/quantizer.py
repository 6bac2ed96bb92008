"""Inverted file index with product-quantised residuals (IVF-PQ; Jegou, Douze and Schmid, 2011)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SUBSPACE_WIDTH = 8
CODEBOOK_SIZE = 256
KMEANS_ITERATIONS = 8
POINTS_PER_BATCH = 2_048


class Quantizer(NamedTuple):
    """The ``centroids`` of the inverted lists, and one residual codebook per subspace.

    Vectors are truncated or zero-padded to the index dimension. Neither operation increases
    distances, so all bounds derived from the index remain valid.
    """

    centroids: np.ndarray
    codebooks: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Pad or truncate vectors to the index dimension."""
        return pad_or_truncate(vectors, self.centroids.shape[1])

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's PQ code in its assigned list, and its reconstruction error."""
        subvectors = _split_subspaces(points - self.centroids[list_ids])
        codes = np.stack(
            list(map(_find_nearest_centroids, subvectors, self.codebooks)), axis=1
        ).astype(np.uint8)
        return codes, np.linalg.norm(points - self.decode(codes, list_ids), axis=1)

    def decode(self, codes: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Reconstruct approximate points from their PQ codes."""
        residuals = self.codebooks[np.arange(len(self.codebooks)), codes]
        return self.centroids[list_ids] + residuals.reshape(len(codes), -1)

    def probe(self, points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest list and a mask of the lists to probe.

        A list is probed if its boundary with the nearest list is within ``radius`` of the point.
        """
        distances = _squared_distances(points, self.centroids)
        list_ids = distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(_squared_distances(self.centroids[list_ids], self.centroids), 0)
        )
        return (
            list_ids,
            distances - distances.min(axis=1, keepdims=True)
            <= 2 * radius * centroid_distances + 1e-9,
        )

    def lookup_tables(self, points: np.ndarray) -> np.ndarray:
        """Return point-codeword inner products, indexed by subspace, point and codeword."""
        return _split_subspaces(points) @ self.codebooks.transpose(0, 2, 1)

    def asymmetric_distances(
        self,
        points: np.ndarray,
        tables: np.ndarray,
        rows: np.ndarray,
        list_id: int,
        codes: np.ndarray,
    ) -> np.ndarray:
        """Return squared distances from the exact ``points[rows]`` to one list's encoded points."""
        inner_products = (points[rows] @ self.centroids[list_id])[:, None]
        for table, subspace_codes in zip(tables, codes.T, strict=True):
            inner_products = inner_products + table.take(
                rows[:, None] * table.shape[1] + subspace_codes
            )
        decoded = self.decode(codes, np.full(len(codes), list_id))
        return (
            _squared_norms(points[rows])[:, None]
            + _squared_norms(decoded)
            - 2 * inner_products
        )


def train_quantizer(sample: np.ndarray, lists: int) -> Quantizer:
    """Train centroids and codebooks with k-means. ``sample`` must be in random order."""
    points = pad_or_truncate(
        sample, -(-sample.shape[1] // SUBSPACE_WIDTH) * SUBSPACE_WIDTH
    )
    centroids = _fit_kmeans(points, lists)
    residuals = _split_subspaces(
        points - centroids[_find_nearest_centroids(points, centroids)]
    )
    return Quantizer(
        centroids,
        np.stack([_fit_kmeans(subvectors, CODEBOOK_SIZE) for subvectors in residuals]),
    )


def pad_or_truncate(vectors: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``width`` dimensions."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    return points.reshape(len(points), -1, SUBSPACE_WIDTH).transpose(1, 0, 2).copy()


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("nd,nd->n", points, points)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (
        _squared_norms(points)[:, None]
        + _squared_norms(centres)
        - 2 * points @ centres.T
    )


def _find_nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_sq_norms = _squared_norms(centres) / 2
    num_batches = -(-len(points) // POINTS_PER_BATCH)
    batch_scores = (
        batch @ centres.T - half_sq_norms
        for batch in np.array_split(points, num_batches)
    )
    return np.concatenate([scores.argmax(axis=1) for scores in batch_scores])


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    for _ in range(KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T], axis=1
        )
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids
