"""Spherical k-means cells, with multi-probe assignment to find near-duplicates across cells."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chartlab.llm.ragged import Ragged

SAMPLES_PER_CELL = 32
_ITERATIONS = 10
_DOT_PRODUCTS_PER_BLOCK = 2**22


class Cells(NamedTuple):
    """Cells with unit `centroids`; a vector also probes cells whose boundary is within `reach`."""

    centroids: np.ndarray
    reach: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_cells: int, threshold: float, sigmas: float
    ) -> "Cells":
        """Fit cells on shuffled unit vectors, to find pairs at a cosine similarity `threshold`."""
        return cls(
            fit_spherical_kmeans(sample, n_cells),
            estimate_boundary_margin(sample, threshold, sigmas),
        )

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, Ragged]:
        """Return each unit vector's primary (nearest) cell and the other cells it probes."""
        primary_cells, probes, n_probes = [], [], []
        for block in _split_into_blocks(vectors, len(self.centroids)):
            similarities = block @ self.centroids.T
            nearest = np.argmax(similarities, axis=1)
            centroid_distances = np.sqrt(
                np.maximum(2 - 2 * self.centroids[nearest] @ self.centroids.T, 0)
            )
            within_margin = (
                similarities.max(axis=1, keepdims=True) - similarities
                <= self.reach * centroid_distances + 1e-9
            )
            within_margin[np.arange(len(block)), nearest] = False
            primary_cells.append(nearest)
            probes.append(np.nonzero(within_margin)[1])
            n_probes.append(within_margin.sum(axis=1))
        return np.concatenate(primary_cells), Ragged.of_sizes(
            *map(np.concatenate, (probes, n_probes))
        )

    def share_compared(self, vectors: np.ndarray) -> float:
        """Return the mean fraction of these unit vectors in a vector's primary and probed cells."""
        primary_cells, probes = self.assign(vectors)
        cell_sizes = np.bincount(primary_cells, minlength=len(self.centroids))
        return (
            float(cell_sizes[primary_cells].sum() + cell_sizes[probes.values].sum())
            / len(vectors) ** 2
        )


def fit_spherical_kmeans(sample: np.ndarray, n_cells: int) -> np.ndarray:
    """Run spherical k-means on shuffled unit vectors and return the unit centroids."""
    centroids = sample[:n_cells]
    for _ in range(_ITERATIONS):
        sums = np.zeros_like(centroids)
        for block in _split_into_blocks(sample, len(centroids)):
            np.add.at(sums, np.argmax(block @ centroids.T, axis=1), block)
        centroids = _l2_normalize(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
    return centroids


def estimate_boundary_margin(
    sample: np.ndarray, threshold: float, sigmas: float
) -> float:
    """Estimate the margin needed to find similar pairs that span a cell boundary.

    The closer vector is at most half the pair's distance from the boundary. If `sample` has a high
    effective dimensionality, only a small component of that distance is normal to the boundary, so
    the margin is capped at `sigmas` standard deviations of that component.
    """
    second_moments = sample.T @ sample
    squared_norm = np.sum(second_moments**2)
    effective_dims = np.trace(second_moments) ** 2 / squared_norm if squared_norm else 1
    half_distance = np.sqrt(2 - 2 * threshold) / 2
    return float(half_distance * min(sigmas / np.sqrt(effective_dims), 1))


def to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert finite, nonzero embeddings of equal dimension to L2-normalized float64 rows."""
    vectors = (
        Ragged.of_lists(embeddings)
        .values.astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    return _l2_normalize(vectors / np.abs(vectors).max(axis=1, keepdims=True))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _split_into_blocks(vectors: np.ndarray, n_cells: int) -> list[np.ndarray]:
    return np.array_split(
        vectors, len(vectors) * n_cells // _DOT_PRODUCTS_PER_BLOCK + 1
    )
