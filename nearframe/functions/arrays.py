"""Conversions between Arrow and NumPy, and index arithmetic on sorted arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROW_BATCH_SIZE = 2048


class LazyMatrix:
    """A float64 matrix that loads rows on demand by calling ``read`` on indices from ``places``."""

    def __init__(self, read: Callable[[np.ndarray], np.ndarray], places: np.ndarray):
        self._read, self._places = read, places

    def __len__(self) -> int:
        return len(self._places)

    def __getitem__(self, rows: np.ndarray | slice) -> np.ndarray:
        return self._read(self._places[rows])


Matrix = np.ndarray | LazyMatrix


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def to_native_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Like ``to_matrix``, but preserve the column's dtype. Zero-copy for a single chunk."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def iter_row_slices(rows: int) -> Iterator[slice]:
    """Yield consecutive row slices that are small enough to copy cheaply."""
    return (
        slice(start, start + _ROW_BATCH_SIZE)
        for start in range(0, rows, _ROW_BATCH_SIZE)
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)


def to_vector_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    return to_list_array(matrix.ravel(), np.full(*matrix.shape))


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the dot product of each row of ``left`` with the corresponding row of ``right``."""
    return np.einsum("ij,ij->i", left, right)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def runs(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal labels."""
    is_boundary = np.ones(len(labels) + 1, dtype=bool)
    is_boundary[1:-1] = labels[1:] != labels[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def fast_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equivalent to ``np.nonzero`` for a 2-D mask, but several times faster."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def positions_within_runs(labels: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal labels."""
    return np.arange(len(labels)) - np.repeat(*runs(labels))


def batch_by_cost(costs: np.ndarray, budget: int) -> Iterator[np.ndarray]:
    """Split the indices of ``costs`` into consecutive batches that each cost about ``budget``."""
    starts, _ = runs(np.cumsum(costs) // budget)
    for start, end in pairwise([*starts, len(costs)]):
        yield np.arange(start, end)


def first_duplicate_indices(matrix: Matrix) -> np.ndarray:
    """Return the index of the first occurrence of each row of a float64 matrix.

    Rows are matched by hash. In the rare case of a hash collision, the row maps to its own index.
    """
    hashes = np.empty(len(matrix), dtype=np.uint64)
    for batch in iter_row_slices(len(matrix)):
        bits = matrix[batch].view(np.uint64)
        multipliers = (
            np.random.default_rng(0).integers(
                2**63, size=bits.shape[1], dtype=np.uint64
            )
            | 1
        )
        hashes[batch] = (bits ^ (bits >> 32)) @ multipliers
    _, unique_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    first_indices = unique_indices[inverse]
    duplicates = np.flatnonzero(first_indices != np.arange(len(first_indices)))
    for batch in iter_row_slices(len(duplicates)):
        rows = duplicates[batch]
        bits, first_bits = (
            matrix[indices].view(np.uint64) for indices in (rows, first_indices[rows])
        )
        collisions = rows[(bits != first_bits).any(axis=1)]
        first_indices[collisions] = collisions
    return first_indices


def count_prior_duplicates(matrix: Matrix) -> np.ndarray:
    """For each row of a float64 matrix, count the identical rows that precede it."""
    first_indices = first_duplicate_indices(matrix)
    order = np.argsort(first_indices, kind="stable")
    prior_counts = np.empty_like(order)
    prior_counts[order] = positions_within_runs(first_indices[order])
    return prior_counts
