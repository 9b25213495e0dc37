"""Exact cluster-based pruning of large tiles for Euclidean queries.

Records are clustered into *regions* around centroids. A query first searches its *home* region,
the one with the nearest centroid, where its k-th hit gives an upper bound on the true k-th nearest
neighbor distance. Projecting onto a line never increases the distance between two points. Another
region can therefore be pruned if, projected onto the line through both centroids, even its closest
record is farther from the query than that bound.
"""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np

from nearframe.functions.arrays import Matrix, rowwise_dot, to_list_array, fast_nonzero
from nearframe.functions.blocks import (
    BlockBatch,
    RecordSets,
    iter_all_pair_batches,
    iter_pair_blocks,
    groups,
)
from nearframe.functions.distances import PairwiseDistances

# Below these sizes, building regions costs about as much as pruning can save.
LEAST_QUERIES = 8192
LEAST_RECORDS = 16_384
NUM_TRIAL_QUERIES = 64

_SAMPLES_PER_CENTER = 16
_LLOYD_ITERATIONS = 2
_ROW_BATCH_SIZE = 128
# Batches are smaller than in an unpruned search to leave memory for the regions.
_PAIR_BATCH_SIZE = 1 << 20
_VISITED_PAIR_BATCH_SIZE = 1 << 17
_CANDIDATE_BATCH_SIZE = 1 << 16
# Small blocks cost more per pair, so a query that exceeds these limits falls back to a full scan.
_MAX_SCAN_FRACTION = 0.9
_MAX_REGIONS_WITH_HITS = 64
# Regions built from a sample are tighter than the real ones, so the trial threshold is stricter.
_MOST_TRIAL_SHARE = 1 / 3


class Regions:
    """A tile's ``records`` grouped by nearest centroid. Results are exact for any ``centroids``."""

    def __init__(self, records: Matrix, centroids: np.ndarray):
        non_empty, assignments = np.unique(
            _assign_regions(records, centroids), return_inverse=True
        )
        self._centers = centroids = centroids[non_empty].astype(np.float32)
        self._records = len(records)
        self._shares = np.bincount(assignments) / len(records)
        self._members = [members.astype(np.int32) for members in groups(assignments)]
        self._sets = RecordSets(None, assignments.astype(np.int32))

        # Bound on the rounding error of float32 dot products, relative to the squared norms.
        self._rounding = 5 * (centroids.shape[1] + 4) * float(np.finfo(np.float32).eps)
        squared_norms = rowwise_dot(centroids, centroids)
        tolerance = (
            self._rounding * (squared_norms[:, None] + squared_norms)
            + np.finfo(np.float32).tiny
        )
        self._spans = np.sqrt(
            squared_norms[:, None]
            - 2 * _center_scores(centroids, centroids)
            + tolerance
        )
        # Per (centroid, region), the minimum margin by which the region's records score higher
        # for their own centroid.
        self._leads = (
            np.column_stack(
                [self._lead(records, region) for region in range(len(centroids))]
            )
            - tolerance
        )

    def narrow(
        self, pairwise: PairwiseDistances, k: np.ndarray, radius: np.ndarray
    ) -> tuple[Iterator[BlockBatch], np.ndarray]:
        """Return batches covering all hits of ``iter_all_pair_batches`` and a tighter radius."""
        if not pairwise.fits_single:
            return (
                iter_all_pair_batches(k, self._records, at_once=_PAIR_BATCH_SIZE),
                radius,
            )
        home_regions = _assign_regions(pairwise.queries, self._centers)
        radius = _tighten_radius(
            pairwise, self._visiting(np.arange(len(k)), home_regions, k), k, radius
        )
        candidate_mask, scan_fractions = self.in_reach(pairwise.queries, radius)
        needs_full_scan = scan_fractions > _MAX_SCAN_FRACTION
        for region, members in enumerate(self._members):
            query_indices = np.flatnonzero(candidate_mask[:, region] & ~needs_full_scan)
            for block in iter_pair_blocks(
                query_indices, members, _VISITED_PAIR_BATCH_SIZE
            ):
                candidate_mask[block[0], region] = pairwise.reaches(block, radius)
        needs_full_scan |= candidate_mask.sum(axis=1) > _MAX_REGIONS_WITH_HITS
        candidate_mask[needs_full_scan] = False
        full_scan_batches = iter_all_pair_batches(
            k, self._records, np.flatnonzero(needs_full_scan), _PAIR_BATCH_SIZE
        )
        return (
            chain(self._visiting(*fast_nonzero(candidate_mask), k), full_scan_batches),
            radius,
        )

    def in_reach(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's mask of unpruned regions and the fraction of records they hold."""
        candidate_mask = np.empty((len(queries), len(self._centers)), bool)
        scan_fractions = np.empty(len(queries))
        tolerance = self._slack(queries)
        for batch in _iter_row_slices(len(queries)):
            scores = _center_scores(queries[batch], self._centers)
            home_regions = scores.argmax(axis=1)
            # Projected distances along the line from the home centroid to each other centroid,
            # scaled by the distance between the two.
            lower_bounds = (
                scores.max(axis=1, keepdims=True) - tolerance[batch, None] - scores
            )
            lower_bounds += self._leads[home_regions]
            candidate_mask[batch] = ~(
                lower_bounds > radius[batch, None] * self._spans[home_regions]
            )
            scan_fractions[batch] = candidate_mask[batch] @ self._shares
        return candidate_mask, scan_fractions

    def _lead(self, records: Matrix, region: int) -> np.ndarray:
        members = self._members[region]
        min_margins = np.inf
        for batch in _iter_row_slices(len(members)):
            vectors = records[members[batch]]
            scores = _center_scores(vectors, self._centers)
            home_scores = scores[:, region] - self._slack(vectors)
            min_margins = np.minimum(
                min_margins, (home_scores[:, None] - scores).min(axis=0)
            )
        return min_margins

    def _slack(self, vectors: np.ndarray) -> np.ndarray:
        return (self._rounding * rowwise_dot(vectors, vectors)).astype(np.float32)

    def _visiting(
        self, query_indices: np.ndarray, regions: np.ndarray, k: np.ndarray
    ) -> Iterator[BlockBatch]:
        regions_per_query = to_list_array(
            regions, np.bincount(query_indices, minlength=len(k))
        )
        return self._sets.portions(
            np.zeros(len(k), np.int32), regions_per_query, k, _CANDIDATE_BATCH_SIZE
        )


def helpful_regions(
    trial: PairwiseDistances, k: np.ndarray, radius: np.ndarray
) -> Regions | None:
    """Build regions for a tile, or return None if the ``trial`` queries show too little pruning."""
    if not trial.fits_single:
        return None
    records = trial.records
    num_centroids = math.isqrt(2 * len(trial.records))
    sample_indices = np.random.default_rng(0).integers(
        len(records), size=num_centroids * _SAMPLES_PER_CENTER
    )
    sample = records[sample_indices].astype(np.float32)
    centroids = sample[:num_centroids]
    for _ in range(_LLOYD_ITERATIONS):
        centroids = np.array(
            [
                sample[members].mean(axis=0)
                for members in groups(_assign_regions(sample, centroids))
            ]
        )
    radius = _tighten_radius(trial, iter_all_pair_batches(k, len(records)), k, radius)
    _, scan_fractions = Regions(sample, centroids).in_reach(trial.queries, radius)
    return (
        Regions(records, centroids)
        if scan_fractions.mean() < _MOST_TRIAL_SHARE
        else None
    )


def _tighten_radius(
    pairwise: PairwiseDistances,
    batches: Iterator[BlockBatch],
    k: np.ndarray,
    radius: np.ndarray,
) -> np.ndarray:
    """Reduce each query's ``radius`` to the distance of its k-th hit in the batches, if any."""
    tightened = radius.copy()
    for blocks, excluded in batches:
        query_indices, _, distances, ranks = pairwise.nearest(
            blocks, k, radius, excluded
        )
        is_kth = ranks == k[query_indices]
        tightened[query_indices[is_kth]] = distances[is_kth]
    return tightened


def _center_scores(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score each (vector, centroid) pair. Scores are linear in the vector; higher means nearer."""
    scores = vectors.astype(np.float32) @ centroids.T
    scores -= rowwise_dot(centroids, centroids) / 2
    return scores


def _assign_regions(vectors: Matrix, centroids: np.ndarray) -> np.ndarray:
    batches = _iter_row_slices(len(vectors))
    return np.concatenate(
        [_center_scores(vectors[batch], centroids).argmax(axis=1) for batch in batches]
    )


def _iter_row_slices(num_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROW_BATCH_SIZE)
        for start in range(0, num_rows, _ROW_BATCH_SIZE)
    )
