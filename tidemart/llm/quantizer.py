"""IVF-PQ quantizer for unit vectors: coarse inverted lists plus one byte per residual subspace.

See Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search", 2011.
"""

import math
from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 8
NUM_CODEWORDS = 256
TRIAL_PAIRS = 2000

_KMEANS_ITERATIONS = 8
_POINTS_PER_CENTROID = 40
_DISTANCE_BATCH_SIZE = 2**21


@dataclass(frozen=True)
class Quantizer:
    """Product quantizer with one centroid per inverted list and one codebook per subspace."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> "Quantizer":
        """Fit coarse centroids on a pre-shuffled sample, then a codebook per residual subspace."""
        points = _pad_or_truncate(
            sample, math.ceil(sample.shape[1] / SUBSPACE_WIDTH) * SUBSPACE_WIDTH
        )
        centroids = _fit_kmeans(points, lists)
        residuals = (
            points - centroids[_find_nearest_centroids(points, centroids, 1)[:, 0]]
        )
        codebooks = [
            _fit_kmeans(subspace, NUM_CODEWORDS)
            for subspace in _split_subspaces(residuals[::-1])
        ]
        return cls(centroids, np.stack(codebooks))

    def nearest_lists(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the inverted lists to probe for each vector, nearest first."""
        return _find_nearest_centroids(
            self._points(unit_vectors), self.centroids, num_probes
        )

    def encode(
        self, unit_vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code within its assigned list and its L2 reconstruction error."""
        subspaces = _split_subspaces(self._points(unit_vectors) - self.centroids[lists])
        codes = np.hstack(
            [
                _find_nearest_centroids(subspace, codebook, 1)
                for subspace, codebook in zip(subspaces, self.codebooks)
            ]
        )
        decoded = np.stack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes.T)]
        )
        return codes.astype(np.uint8), np.sqrt(
            np.square(subspaces - decoded).sum(axis=(0, 2))
        )

    def distances(
        self, unit_vectors: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute each vector's distance to each code in a list, with one lookup per subspace."""
        subspaces = _split_subspaces(
            self._points(unit_vectors) - self.centroids[list_id]
        )
        sq_distances = np.zeros((len(codes), len(unit_vectors)), np.float32)
        for subspace, codebook, code in zip(subspaces, self.codebooks, codes.T):
            sq_distances += _squared_distances(codebook, subspace)[code]
        return np.sqrt(np.maximum(sq_distances, 0)).T

    def probes_needed(self, sample: np.ndarray, cosine: float, recall: float) -> int:
        """Estimate the probes needed to reach `recall` for pairs at exactly `cosine` similarity.

        Each trial pairs a sampled vector with a copy rotated towards another sampled vector. Use a
        held-out sample, as the training vectors would give an underestimate.
        """
        unit_vectors = self._points(sample[np.arange(TRIAL_PAIRS) % len(sample)])
        noise = np.random.default_rng(0).normal(scale=1e-3, size=unit_vectors.shape)
        orthogonal = np.roll(unit_vectors, 1, axis=0) + noise
        orthogonal -= (orthogonal * unit_vectors).sum(
            axis=1, keepdims=True
        ) * unit_vectors
        rotated = cosine * unit_vectors + math.sqrt(1 - cosine**2) * l2_normalize(
            orthogonal
        )
        original_lists, rotated_lists = (
            self.nearest_lists(vectors, len(self.centroids))
            for vectors in (unit_vectors, rotated)
        )
        ranks = np.minimum(
            (original_lists == rotated_lists[:, :1]).argmax(1),
            (rotated_lists == original_lists[:, :1]).argmax(1),
        )
        return int(np.quantile(ranks, recall, method="higher")) + 1

    def _points(self, unit_vectors: np.ndarray) -> np.ndarray:
        return _pad_or_truncate(unit_vectors, self.centroids.shape[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length in double precision, avoiding overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _pad_or_truncate(vectors: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to `width`. Neither operation increases pairwise distances."""
    points = np.zeros((len(vectors), width), np.float32)
    points[:, : vectors.shape[1]] = vectors[:, :width]
    return points


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        points.reshape(len(points), -1, SUBSPACE_WIDTH).swapaxes(0, 1)
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        np.square(left).sum(1)[:, None] - 2 * left @ right.T + np.square(right).sum(1)
    )


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    def search_chunk(chunk: np.ndarray) -> np.ndarray:
        sq_distances = _squared_distances(chunk, centroids)
        if k == 1:
            return sq_distances.argmin(axis=1)[:, None]
        return np.argsort(sq_distances, axis=1, kind="stable")[:, :k].astype(np.int32)

    num_chunks = math.ceil(len(points) * len(centroids) / _DISTANCE_BATCH_SIZE)
    return np.vstack(
        [search_chunk(chunk) for chunk in np.array_split(points, num_chunks)]
    )


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    points = points[: num_clusters * _POINTS_PER_CENTROID]
    centroids = points[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids, 1)[:, 0]
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, feature, len(centroids)) for feature in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
