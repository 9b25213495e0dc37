"""NumPy kernels for one k-means seeding step or one Lloyd iteration over a tile of vectors.

Each cluster is summarized by its *totals*: the point count, the coordinate sums and an optional
histogram. Totals are partial aggregates that can be summed across tiles.

Points may be float32; they are upcast one slice at a time.
"""

from collections.abc import Iterator

import numpy as np

from nearframe.functions.arrays import batch_by_cost, rowwise_dot, iter_row_slices, runs

_PAIR_BATCH_SIZE = 1 << 21
_AXIS_BATCH_SIZE = 8
# Outliers are clipped to this magnitude so that their squares still fit in float32.
_MAX_MAGNITUDE = 1e12

# Offset of a synthetic neighbor, in residuals. This tends to overestimate in low dimensions.
_TRIAL_STEP = 1.5
_TRIAL_RECALL = 0.97
_NUM_NEIGHBORS = 10
_RANK_BINS = np.unique(np.ceil(1.15 ** np.arange(100)))


def sample_seeds(
    points: np.ndarray, seeds: np.ndarray, hashes: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample up to ``count`` new seeds; return their indices, buckets and keys, ordered by key.

    Uses k-means++ weighting: each point gets an exponentially distributed sampling key, derived
    from its hash, whose rate is its squared distance to the nearest of the existing ``seeds``. Only
    the smallest key in each hash bucket is kept, so duplicate points count once and the union of
    the per-tile samples contains the global sample.
    """
    weights = _squared_distances(points, seeds) if len(seeds) else np.ones(len(points))
    candidates = np.flatnonzero(weights > 0)
    uniform = ((hashes[candidates].view(np.uint64) >> 11) + 1) / 2.0**53
    keys = -np.log(uniform) / weights[candidates]
    buckets = hashes[candidates] % (8 * count + 256)
    order = np.argsort(keys)
    selected = order[np.sort(np.unique(buckets[order], return_index=True)[1])[:count]]
    return candidates[selected], buckets[selected], keys[selected]


def compute_partial_totals(
    points: np.ndarray, centers: np.ndarray, with_trials: bool
) -> np.ndarray:
    """Assign each point to its nearest center and return the totals per center.

    If ``with_trials`` is set, each point also gets a synthetic near neighbor, offset by the scaled
    residual of another point in its cluster. The histogram records the rank of that neighbor's
    center when the centers are ordered by distance from the original point.
    """
    scaled_points, scaled_centers = _standardize(points, centers)
    labels = _nearest_centers(scaled_points, scaled_centers)
    order = np.argsort(labels, kind="stable")
    starts, counts = runs(labels[order])
    column_chunks = np.split(
        points, range(_AXIS_BATCH_SIZE, points.shape[1], _AXIS_BATCH_SIZE), axis=1
    )
    sums = [
        np.add.reduceat(chunk[order], starts, dtype=np.float64)
        for chunk in column_chunks
    ]
    totals = np.zeros((len(centers), 1 + points.shape[1]))
    totals[labels[order[starts]]] = np.column_stack([counts, *sums])
    if not with_trials:
        return totals

    histogram = np.zeros((len(centers), len(_RANK_BINS)))
    peer_order = np.roll(order, 1)
    half_squared_norms = rowwise_dot(scaled_centers, scaled_centers) / 2
    for rows in _batch_points(points, centers):
        point_idx = order[rows]
        peer_idx = peer_order[rows]
        scores = scaled_points[point_idx] @ scaled_centers.T - half_squared_norms
        score_deltas = (
            _TRIAL_STEP
            * (scaled_points[peer_idx] - scaled_centers[labels[peer_idx]])
            @ scaled_centers.T
        )
        neighbor_center_scores = np.take_along_axis(
            scores, (scores + score_deltas).argmax(axis=1)[:, None], axis=1
        )
        bins = np.searchsorted(
            _RANK_BINS[:-1], np.count_nonzero(scores >= neighbor_center_scores, axis=1)
        )
        np.add.at(histogram, (labels[point_idx], bins), 1)
    return np.hstack([totals, histogram])


def compute_centroids(totals: np.ndarray, dimension: int) -> np.ndarray:
    """Compute the mean of each cluster from its totals. Clusters must be non-empty."""
    return totals[:, 1 : dimension + 1] / totals[:, :1]


def estimate_nprobe(totals: np.ndarray, dimension: int) -> float:
    """Estimate how many of the nearest clusters to probe to find almost every point's neighbors.

    This is the number of probes at which the trials reach the target recall, plus the number of
    median-sized clusters needed to hold ``_NUM_NEIGHBORS`` points.
    """
    cumulative_counts = np.cumsum(totals[:, dimension + 1 :].sum(axis=0))
    trial_nprobe = _RANK_BINS[
        np.searchsorted(cumulative_counts, _TRIAL_RECALL * cumulative_counts[-1])
    ]
    return float(trial_nprobe + _NUM_NEIGHBORS / np.median(totals[:, 0]))


def order_by_locality(centers: np.ndarray, group_size: int) -> np.ndarray:
    """Return a permutation in which each group of ``group_size`` centers is spatially close.

    The centers are recursively bisected along their first principal component. Splits fall on
    power-of-two multiples of ``group_size``, so runs of several groups are also close together.
    """
    if len(centers) <= group_size:
        return np.arange(len(centers))
    centered = centers - centers.mean(axis=0)
    order = np.argsort(centered @ np.linalg.svd(centered, full_matrices=False)[2][0])
    splits = np.split(
        order, [group_size << ((len(centers) - 1) // group_size).bit_length() - 1]
    )
    return np.concatenate(
        [split[order_by_locality(centers[split], group_size)] for split in splits]
    )


def _squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    labels = _nearest_centers(*_standardize(points, centers))
    squared_distances = np.empty(len(points))
    for batch in iter_row_slices(len(points)):
        residuals = np.subtract(points[batch], centers[labels[batch]], dtype=np.float64)
        squared_distances[batch] = rowwise_dot(residuals, residuals)
    return squared_distances


def _nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    half_squared_norms = rowwise_dot(centers, centers) / 2
    batches = _batch_points(points, centers)
    return np.concatenate(
        [(points[rows] @ centers.T - half_squared_norms).argmax(1) for rows in batches]
    )


def _batch_points(points: np.ndarray, centers: np.ndarray) -> Iterator[np.ndarray]:
    return batch_by_cost(np.full(len(points), len(centers)), _PAIR_BATCH_SIZE)


def _standardize(points: np.ndarray, centers: np.ndarray) -> list[np.ndarray]:
    """Cast points and centers to float32, shifted and scaled so typical centers stay distinct."""
    centers = np.asarray(centers, dtype=np.float64)
    origin = np.quantile(centers, 0.5, axis=0, method="lower")
    deviations = np.abs(centers - origin).max(axis=1)
    scale = (
        np.quantile(deviations[deviations > 0], 0.5, method="lower")
        if deviations.any()
        else 1.0
    )

    def rescale(vectors: np.ndarray) -> np.ndarray:
        scaled = np.empty(vectors.shape, dtype=np.float32)
        for batch in iter_row_slices(len(vectors)):
            scaled[batch] = np.clip(
                (vectors[batch] - origin) / scale, -_MAX_MAGNITUDE, _MAX_MAGNITUDE
            )
        return scaled

    return [rescale(points), rescale(centers)]
