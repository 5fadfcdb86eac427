"""Distance computations between a task's sparse vectors and a small set of dense centres."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

# Distances within this relative tolerance differ only by rounding error and are treated as tied.
TIE_TOLERANCE = 1e-12

_CELLS_IN_CACHE = 65_536
_MAX_DENSE_CELLS = 4_000_000

# A dense matrix product processes roughly this many cells in the time of one sparse entry lookup.
_CELLS_PER_ENTRY = 32

# A sparse vector as (indices, values).
SparsePoint = tuple[np.ndarray, np.ndarray]


class SparseRows:
    """Vectors in compressed sparse row (CSR) format. Every row has at least one entry."""

    def __init__(
        self, lengths: np.ndarray, positions: np.ndarray, coordinates: np.ndarray
    ):
        self.lengths = lengths
        self.positions = positions
        self.coordinates = coordinates
        self.starts = np.cumsum(lengths) - lengths

    @cached_property
    def norms(self) -> np.ndarray:
        """The squared L2 norm of each row."""
        return np.add.reduceat(np.square(self.coordinates), self.starts)

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> SparseRows:
        """Build rows from the ``positions`` and ``coordinates`` list columns of an Arrow batch."""
        positions = batch["positions"]
        coordinates = batch["coordinates"]
        return cls(
            positions.value_lengths().to_numpy(),
            positions.flatten().to_numpy().astype(np.intp),
            coordinates.flatten().to_numpy(),
        )

    def distances_to(self, points: Sequence[SparsePoint]) -> np.ndarray:
        """Compute squared distances to sparse points, densifying only the dimensions they use."""
        active_dims = np.unique(np.concatenate([positions for positions, _ in points]))
        if len(points) > 1 and len(points) * len(active_dims) > _MAX_DENSE_CELLS:
            halves = points[: len(points) // 2], points[len(points) // 2 :]
            return np.concatenate([self.distances_to(half) for half in halves])
        centres = np.zeros((len(points), len(active_dims) + 1))
        for centre, (positions, coordinates) in zip(centres, points):
            centre[np.searchsorted(active_dims, positions)] = coordinates
        columns = np.full(active_dims[-1] + 2, len(active_dims))
        columns[active_dims] = np.arange(len(active_dims))
        columns = columns.take(self.positions, mode="clip")
        return SparseRows(self.lengths, columns, self.coordinates).distances(centres)

    def for_products(self, n_features: int) -> SparseRows:
        """Return dense-backed rows if that speeds up matrix products, otherwise ``self``."""
        max_cells = min(_CELLS_PER_ENTRY * len(self.positions), _MAX_DENSE_CELLS)
        return (
            _DenseBackedRows(self, n_features)
            if len(self.lengths) * n_features <= max_cells
            else self
        )

    def distances(self, centres: np.ndarray) -> np.ndarray:
        """Compute squared distances, one output row per centre. NaN centres get infinity."""
        distances = self.excesses(*distance_terms(centres))
        distances += self.norms
        return np.maximum(distances, 0.0, out=distances)

    def excesses(self, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute squared distances minus ``norms``, given the centres' :func:`distance_terms`."""
        partial_distances = np.ascontiguousarray(self._products(factors).T)
        partial_distances += offsets[:, None]
        return partial_distances

    def add_to(self, sums: np.ndarray, members: np.ndarray) -> None:
        """Add each vector to the ``sums`` of its assigned clusters, in place.

        ``members`` is a cluster-by-vector indicator matrix. Every vector must be assigned to the
        same number of clusters.
        """
        for cluster_ids in np.nonzero(members.T)[1].reshape(len(self.lengths), -1).T:
            flat_idx = (
                np.repeat(cluster_ids * sums.shape[1], self.lengths) + self.positions
            )
            np.add.at(sums.ravel(), flat_idx, self.coordinates)

    def _products(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of entries."""
        products = np.empty((len(self.lengths), matrix.shape[1]))
        for length in np.unique(self.lengths).tolist():
            group_idx = np.flatnonzero(self.lengths == length)
            batch_size = max(_CELLS_IN_CACHE // (length * matrix.shape[1]), 1)
            for row_idx in np.split(
                group_idx, range(batch_size, len(group_idx), batch_size)
            ):
                entry_idx = self.starts[row_idx, None] + np.arange(length)
                gathered = matrix.take(self.positions[entry_idx], axis=0)
                products[row_idx] = (self.coordinates[entry_idx][:, None] @ gathered)[
                    :, 0
                ]
        return products

    def nearest(self, distances: np.ndarray) -> np.ndarray:
        """Return the index of each row's nearest centre, breaking ties by lowest index."""
        min_dist = distances.min(axis=0)
        return (distances <= min_dist + (min_dist + self.norms) * TIE_TOLERANCE).argmax(
            axis=0
        )


class _DenseBackedRows(SparseRows):
    """Sparse rows that are also stored as a dense matrix."""

    def __init__(self, rows: SparseRows, n_features: int):
        super().__init__(rows.lengths, rows.positions, rows.coordinates)
        self.matrix = np.zeros((len(self.lengths), n_features))
        offsets = np.arange(len(self.lengths)) * n_features
        self.matrix.ravel()[
            np.repeat(offsets, self.lengths) + self.positions
        ] = self.coordinates

    def add_to(self, sums: np.ndarray, members: np.ndarray) -> None:
        sums += members @ self.matrix

    def _products(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix.T @ self.matrix.T).T


def distance_terms(centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Precompute factors and offsets for the squared distance ``norm + row @ factors + offsets``."""
    is_unused = np.isnan(centres[:, 0])
    factors = np.ascontiguousarray(np.where(is_unused, 0.0, -2 * centres.T))
    return factors, np.where(is_unused, np.inf, np.square(centres).sum(axis=1))
