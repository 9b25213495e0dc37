"""Vectorized distance computation for one tile of queries and records.

Matrix products are fast, but lose the low-order digits that decide ties. They are therefore used
only to select candidate pairs, with a margin for rounding error; the candidates are then re-ranked
by exact distance. Lower distances are always better: for ``ip`` and ``cosine`` the distance is the
negated similarity.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np

from nearframe.functions.arrays import (
    Matrix,
    positions_within_runs,
    rowwise_dot,
    iter_row_slices,
    fast_nonzero,
    normalize_rows,
)

_EXACT_PAIR_BATCH_SIZE = 512
_MAX_PENDING_CANDIDATE_SETS = 1024
_MIN_LANES = 256
# Range of squared norms within which float32 neither overflows nor underflows.
_FLOAT32_SAFE_RANGE = (1e-20, 1e20)

# The row (query) indices and ascending column (record) indices of a distance submatrix.
Block = tuple[np.ndarray, np.ndarray]
# Maps a block to a boolean mask of the pairs to exclude from the results.
Mask = Callable[[np.ndarray, np.ndarray], np.ndarray]
# The row indices, column indices and distance lower bounds of candidate pairs.
CandidatePairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def approx_distance_factors(
    queries: np.ndarray, records: np.ndarray, metric: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices whose product ``left @ right.T`` ranks records by distance."""
    offsets = np.arange(-len(records), 0)
    return (
        _query_factor(queries, metric)[0],
        _record_factor(records, offsets, metric)[0],
    )


class RecordFactor:
    """The right-hand matrix of ``approx_distance_factors``. Only the float32 version is cached."""

    def __init__(self, records: Matrix, metric: str):
        self._records, self._metric = records, metric
        self._places = np.arange(-len(records), 0)
        self.fits_single, self.largest_square = True, 0.0
        for batch in iter_row_slices(len(records)):
            vectors = records[batch]
            right, squared_norms = _record_factor(vectors, self._places[batch], metric)
            self.largest_square = max(self.largest_square, squared_norms.max())
            self.fits_single &= _fits_float32(vectors)
            if not batch.start:
                self._single = np.empty(
                    (len(records), right.shape[1]), dtype=np.float32
                )
            if self.fits_single:
                self._single[batch] = right

    def of(self, columns: np.ndarray, dtype: np.dtype) -> np.ndarray:
        """Return the factor rows for the given ascending ``columns`` of the distance matrix."""
        if dtype == np.float64:
            return _record_factor(
                self._records[columns], self._places[columns], self._metric
            )[0]
        is_contiguous = columns[-1] - columns[0] + 1 == len(columns)
        return (
            self._single[columns[0] : columns[-1] + 1]
            if is_contiguous
            else self._single[columns]
        )


class PairwiseDistances:
    """Pairwise distances between the rows of two matrices for a given metric.

    Instances with the same records and metric can share a precomputed ``factor``.
    """

    def __init__(
        self,
        queries: np.ndarray,
        records: Matrix,
        metric: str,
        factor: RecordFactor | None = None,
    ):
        self.queries = queries
        self.records = records
        self.metric = metric
        self._right = right = factor or RecordFactor(records, metric)
        left, squared_norms = _query_factor(queries, metric)
        # Per-query scale for the rounding error bound of the matrix product.
        self._magnitude = (
            squared_norms
            if metric == "l2"
            else np.sqrt(squared_norms * right.largest_square)
        )
        self._precisions = [left]
        self.fits_single = right.fits_single and _fits_float32(queries)
        if self.fits_single:
            self._precisions.insert(0, left.astype(np.float32))

    def exact(
        self, rows: np.ndarray, columns: np.ndarray, metric: str | None = None
    ) -> np.ndarray:
        """Compute the exact distance of each (row, column) pair.

        Equal vectors give bitwise-identical results in any tile.
        """
        distances = np.empty(len(rows))
        for start in range(0, len(rows), _EXACT_PAIR_BATCH_SIZE):
            batch = slice(start, start + _EXACT_PAIR_BATCH_SIZE)
            left = self.queries[rows[batch]]
            right = self.records[columns[batch]]
            distances[batch] = _paired_distances(left, right, metric or self.metric)
        return distances

    def nearest(
        self,
        blocks: Iterable[Block],
        k: np.ndarray,
        radius: np.ndarray,
        exclude: Mask | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's ``k`` nearest records within ``radius``, breaking ties by record order.

        Only pairs in ``blocks`` that are not masked by ``exclude`` are considered. Returns the
        rows, columns, distances and ranks of the hits.
        """
        threshold = radius**2 if self.metric == "l2" else radius.copy()
        candidate_sets = (
            pairs
            for block in blocks
            for pairs in self._shortlist(block, k, threshold, exclude)
        )
        merged = [
            _merge_and_prune_candidates(batch, threshold)
            for batch in batched(candidate_sets, _MAX_PENDING_CANDIDATE_SETS)
        ]
        rows, columns, _ = _merge_and_prune_candidates(merged, threshold)

        distances = self.exact(rows, columns)
        order = np.lexsort((columns, distances, rows))
        rows = rows[order]
        columns = columns[order]
        distances = distances[order]
        ranks = positions_within_runs(rows) + 1
        is_hit = (ranks <= k[rows]) & (distances <= radius[rows])
        return rows[is_hit], columns[is_hit], distances[is_hit], ranks[is_hit]

    def reaches(self, block: Block, radius: np.ndarray) -> np.ndarray:
        """Flag the rows of a block that may have a record within the Euclidean ``radius``."""
        rows, columns = block
        left = self._precisions[0]
        threshold = radius[rows] ** 2
        min_distances = (self._right.of(columns, left.dtype) @ left[rows].T).min(axis=0)
        return min_distances <= threshold + self._error(left, rows, threshold)

    def _shortlist(
        self, block: Block, k: np.ndarray, threshold: np.ndarray, exclude: Mask | None
    ) -> Iterator[CandidatePairs]:
        """Yield the block's candidate pairs with lower bounds, tightening ``threshold`` in place.

        Columns are assigned to lanes round-robin. The k-th smallest lane minimum is an upper bound
        on a query's k-th distance, so only the few lanes below it are rescanned. Queries whose
        records are indistinguishable in float32 are retried in float64.
        """
        rows, columns = block
        for left in self._precisions:
            num_lanes = min(len(columns), max(_MIN_LANES, 4 * int(k[rows].max())))
            approx = _padded_product(
                left[rows], self._right.of(columns, left.dtype), num_lanes
            )
            if exclude:
                np.copyto(
                    approx[:, : len(columns)], np.inf, where=exclude(rows, columns)
                )
            approx = approx.reshape(len(rows), -1, num_lanes)
            lane_minima = approx.min(axis=1)

            can_tighten = (
                np.count_nonzero(lane_minima < threshold[rows, None], axis=1) >= k[rows]
            )
            kth = _kth_smallest(lane_minima[can_tighten], k[rows[can_tighten]])
            upper_bounds = kth + self._error(left, rows[can_tighten], kth)
            threshold[rows[can_tighten]] = np.minimum(
                threshold[rows[can_tighten]], upper_bounds
            )

            cutoff = threshold[rows] + self._error(left, rows, threshold[rows])
            cutoff = np.minimum(cutoff, np.finfo(np.float64).max)[:, None]
            is_candidate_lane = lane_minima <= cutoff
            needs_float64 = (
                np.count_nonzero(is_candidate_lane, axis=1) > k[rows] + _MIN_LANES // 2
            )
            needs_float64 &= left.dtype == np.float32
            is_candidate_lane[needs_float64] = False

            row_idx, lane_idx = fast_nonzero(is_candidate_lane)
            values = approx[row_idx, :, lane_idx]
            pair_idx, lane_pos = fast_nonzero(values <= cutoff[row_idx])
            query_indices = rows[row_idx[pair_idx]]
            values = values[pair_idx, lane_pos].astype(np.float64)
            lower_bounds = values - self._error(left, query_indices, values)
            yield query_indices, columns[
                lane_pos * num_lanes + lane_idx[pair_idx]
            ], lower_bounds
            rows = rows[needs_float64]
            if not len(rows):
                return

    def _error(
        self, factor: np.ndarray, rows: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Bound the rounding error of products near ``values``, for any summation order."""
        relative_error = 5 * (factor.shape[1] + 4) * float(np.finfo(factor.dtype).eps)
        return relative_error * (self._magnitude[rows] + np.abs(values))


def _query_factor(queries: np.ndarray, metric: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the query factor matrix and the squared norms of the vectors it is built from."""
    queries = normalize_rows(queries) if metric == "cosine" else queries
    squared_norms = rowwise_dot(queries, queries)
    if metric == "l2":
        return (
            np.column_stack([-2 * queries, np.ones(len(queries)), squared_norms]),
            squared_norms,
        )
    return np.column_stack([-queries, squared_norms == 0]), squared_norms


def _record_factor(
    records: np.ndarray, offsets: np.ndarray, metric: str
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_query_factor``, for records. ``offsets`` are negative indices from the tile's end."""
    records = normalize_rows(records) if metric == "cosine" else records
    squared_norms = rowwise_dot(records, records)
    if metric == "l2":
        return (
            np.column_stack([records, squared_norms, np.ones(len(records))]),
            squared_norms,
        )
    # A zero query ties with every record at 0; the extra column ranks earlier records first.
    return np.column_stack([records, offsets]), squared_norms


def _merge_and_prune_candidates(
    candidate_sets: Iterable[CandidatePairs], threshold: np.ndarray
) -> CandidatePairs:
    """Concatenate candidate sets, dropping pairs whose lower bound now exceeds ``threshold``."""
    rows, columns, lower_bounds = map(np.concatenate, zip(*candidate_sets))
    within_threshold = lower_bounds <= threshold[rows]
    return (
        rows[within_threshold],
        columns[within_threshold],
        lower_bounds[within_threshold],
    )


def _fits_float32(vectors: np.ndarray) -> bool:
    squared_norms = rowwise_dot(vectors, vectors)
    return bool(
        np.all(
            (squared_norms == 0)
            | (squared_norms == np.clip(squared_norms, *_FLOAT32_SAFE_RANGE))
        )
    )


def _padded_product(left: np.ndarray, right: np.ndarray, num_lanes: int) -> np.ndarray:
    """Compute ``left @ right.T``, padding its width with infinity to a multiple of ``num_lanes``."""
    width = len(right)
    product = np.empty((len(left), width + -width % num_lanes), dtype=left.dtype)
    np.matmul(left, right.T, out=product[:, :width])
    product[:, width:] = np.inf
    return product


def _kth_smallest(values: np.ndarray, k: np.ndarray) -> np.ndarray:
    return np.sort(values, axis=1)[np.arange(len(values)), k - 1].astype(np.float64)


def _paired_distances(left: np.ndarray, right: np.ndarray, metric: str) -> np.ndarray:
    if metric == "l2":
        return np.sqrt(_sequential_row_sums(np.square(left - right)))
    dot_products = _sequential_row_sums(left * right)
    if metric == "ip":
        return 0.0 - dot_products
    norm_products = np.sqrt(_sequential_row_sums(left * left)) * np.sqrt(
        _sequential_row_sums(right * right)
    )
    return 0.0 - dot_products / np.where(norm_products > 0, norm_products, 1.0)


def _sequential_row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each row from left to right, matching the summation order of a SQL expression."""
    return np.cumsum(matrix, axis=1)[:, -1]
