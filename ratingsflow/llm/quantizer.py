"""An inverted-file product quantiser (IVF-PQ) for unit vectors (Jegou, Douze and Schmid, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ratingsflow.llm.ragged import slices

_NUM_SUBSPACES = 8
_CODEBOOK_SIZE = 256
_KMEANS_ITERATIONS = 6
_NUM_RECALL_TRIALS = 4_096
_BLOCK_ROWS = 512


@dataclass(frozen=True)
class ProductQuantizer:
    """Assigns each vector to its nearest centroid's inverted list and encodes its residual as one byte per subspace."""

    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, min_cosine: float, recall: float
    ) -> ProductQuantizer:
        """Train on unit vectors and choose enough probes to reach ``recall`` for pairs at exactly ``min_cosine``."""
        rng = np.random.default_rng(0)
        sample = _pad_or_truncate(
            sample, -(-sample.shape[1] // _NUM_SUBSPACES) * _NUM_SUBSPACES
        )
        centroids = _kmeans(sample, num_lists, rng)
        residuals = sample - centroids[_assign_nearest_centroids(sample, centroids)]
        codebooks = np.array(
            [
                _kmeans(subvectors, _CODEBOOK_SIZE, rng)
                for subvectors in np.hsplit(residuals, _NUM_SUBSPACES)
            ]
        )
        return cls(
            centroids,
            codebooks,
            _estimate_num_probes(sample, centroids, min_cosine, recall, rng),
        )

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Zero-pad or truncate vectors to the trained dimension. Neither operation increases pairwise distances."""
        return _pad_or_truncate(vectors, self.centroids.shape[1])

    def nearest_lists(self, points: np.ndarray) -> np.ndarray:
        """Return the ids of the inverted lists to probe for each point, starting with its assigned list."""
        return np.argsort(_squared_distances(points, self.centroids), kind="stable")[
            :, : self.probes
        ].astype(np.int32)

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's PQ codes and L2 reconstruction error."""
        residuals = points - self.centroids[list_ids]
        codes = np.column_stack(
            [
                _assign_nearest_centroids(*pair)
                for pair in zip(np.hsplit(residuals, _NUM_SUBSPACES), self.codebooks)
            ]
        )
        decoded = self.codebooks[np.arange(_NUM_SUBSPACES), codes].reshape(
            residuals.shape
        )
        return codes.astype(np.uint8), np.linalg.norm(residuals - decoded, axis=1)

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances via lookup tables, with one row per encoded vector and one column per query."""
        query_subvectors = np.hsplit(queries - self.centroids[list_id], _NUM_SUBSPACES)
        lookup_tables = (
            _squared_distances(codebook, subvectors)
            for codebook, subvectors in zip(self.codebooks, query_subvectors)
        )
        return np.sqrt(
            sum(
                table.take(subspace_codes, axis=0)
                for table, subspace_codes in zip(lookup_tables, codes.T)
            ).clip(0)
        )


def _pad_or_truncate(vectors: np.ndarray, dimension: int) -> np.ndarray:
    return np.pad(
        vectors[:, :dimension], [(0, 0), (0, max(dimension - vectors.shape[1], 0))]
    ).astype(np.float32)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = (-2 * left) @ right.T
    distances += np.einsum("ij,ij->i", right, right)
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    return distances


def _assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = slices(len(points), _BLOCK_ROWS)
    return np.concatenate(
        [
            _squared_distances(points[block], centroids).argmin(axis=1)
            for block in blocks
        ]
    )


def _kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:num_clusters]]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _assign_nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))
        cluster_sums = np.column_stack(
            [np.bincount(assignments, values, len(centroids)) for values in points.T]
        )
        centroids[cluster_sizes > 0] = (
            cluster_sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
        )
    return centroids


def _estimate_num_probes(
    sample: np.ndarray,
    centroids: np.ndarray,
    min_cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Estimate the number of probes needed to reach ``recall``, using synthetic neighbours at ``min_cosine``."""
    ranks = []
    for _ in slices(_NUM_RECALL_TRIALS, _BLOCK_ROWS):
        points, sample_a, sample_b = sample[
            rng.integers(len(sample), size=(3, _BLOCK_ROWS))
        ]
        # Perturb along differences between samples, which cross cluster boundaries more often than random directions.
        perturbation = sample_a - sample_b + rng.normal(0, 1e-4, points.shape)
        perturbation -= points * np.einsum("ij,ij->i", perturbation, points)[:, None]
        perturbation *= np.sqrt(1 - min_cosine**2) / np.linalg.norm(
            perturbation, axis=1, keepdims=True
        )
        distances = _squared_distances(points, centroids)
        neighbour_list_ids = _assign_nearest_centroids(
            min_cosine * points + perturbation, centroids
        )
        ranks.append(
            (
                distances
                <= np.take_along_axis(distances, neighbour_list_ids[:, None], 1)
            ).sum(axis=1)
        )
    return int(np.quantile(np.concatenate(ranks), recall, method="higher"))
