"""Per-task nearest-neighbor search is exact even though candidates are selected in float32."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from nearframe.defaults import METRICS
from nearframe.functions.arrays import count_prior_duplicates
from nearframe.functions.distances import PairwiseDistances
from nearframe.operators.cells import describe_cells, train_centroids
from tests.support import create_session_with_sizes
from tests import brute_force

FINITE_FLOATS = st.floats(width=32, allow_nan=False, allow_infinity=False)
MATRICES = arrays(
    np.float32,
    st.tuples(st.integers(1, 20), st.just(3)),
    elements=st.sampled_from([0.0, 1.0, -1.0, 2.0])
    | st.floats(-2, 2, width=32)
    | FINITE_FLOATS,
)


def assert_exact(queries, records, metric, k, radius=np.inf):
    queries, records = (
        matrix.astype(np.float32).astype(np.float64) for matrix in (queries, records)
    )
    chunks = filter(len, np.array_split(np.arange(len(records)), 2))
    blocks = [(np.arange(len(queries)), columns) for columns in chunks]
    bounds = np.full(len(queries), k), np.full(len(queries), radius)
    actual = PairwiseDistances(queries, records, metric).nearest(blocks, *bounds)

    expected = []
    for row, query in enumerate(queries.tolist()):
        distances = [
            brute_force.distance(query, record, metric) for record in records.tolist()
        ]
        top_k = sorted(
            (d, column) for column, d in enumerate(distances) if d <= radius
        )[:k]
        expected += [
            (row, column, d, rank) for rank, (d, column) in enumerate(top_k, start=1)
        ]
    assert list(zip(*actual)) == expected


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(MATRICES, MATRICES, st.sampled_from(METRICS), st.integers(1, 25))
def test_matches_brute_force_for_any_finite_vectors(queries, records, metric, k):
    assert_exact(queries, records, metric, k)


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize(
    ("offset", "scale"), [(0, 1), (1000, 0.001), (0, 1e-25), (0, 1e25)]
)
def test_ranking_is_exact_despite_float32_precision_loss(metric, offset, scale):
    vectors = offset + scale * np.random.default_rng(1).normal(size=(1300, 8))
    assert_exact(vectors[:6], vectors, metric, k=7)


@pytest.mark.parametrize("metric", METRICS)
def test_zero_query_against_unit_vectors(metric):
    vectors = np.random.default_rng(2).normal(size=(1300, 8))
    assert_exact(
        np.zeros((1, 8)),
        vectors / np.linalg.norm(vectors, axis=1)[:, None],
        metric,
        k=5,
    )


def test_radius_is_inclusive():
    assert_exact(
        np.zeros((1, 2)), np.array([[3, 4], [3, 4.001], [0, 1]]), "l2", k=3, radius=5.0
    )


def test_counts_prior_duplicates_per_vector():
    rows = np.array([[1.0, 2], [2, 1], [1, 2], [1, 2], [2, 1], [-1, -2]])
    assert list(count_prior_duplicates(rows)) == [0, 0, 1, 2, 1, 0]


@pytest.fixture(
    params=[{}, {"tileRecords": 8, "tileQueries": 8}], ids=["one tile", "many tiles"]
)
def tiled(spark, request):
    return create_session_with_sizes(spark, **request.param)


def fit_cells(spark, points, count):
    """Fit up to ``count`` k-means cells and return their sorted centroids and their sizes."""
    rows = [("notes", n, point.tolist()) for n, point in enumerate(points)]
    points_df = spark.createDataFrame(
        rows, "collection_name string, seq long, embedding array<float>"
    )
    vectors_df = points_df.selectExpr(
        "*", f"{(count - 0.5) / len(points) ** 0.5}D AS cell_density"
    )
    cells_df = describe_cells(vectors_df, train_centroids(vectors_df, 2), 2).select(
        "centroid", "records"
    )
    return list(map(list, zip(*sorted(cells_df.collect()))))


@pytest.mark.parametrize("far", [1e6, 3e38])
def test_outlier_does_not_affect_other_clusters(tiled, far):
    cluster_points = np.repeat([[0.0, 0], [9, 0], [0, 9]], 10, axis=0)
    points = np.vstack(
        [
            cluster_points + np.random.default_rng(4).normal(0, 0.1, (30, 2)),
            [[far, far]],
        ]
    )
    assert sorted(fit_cells(tiled, points, count=4)[1]) == [1, 10, 10, 10]


def test_kmeans_finds_separated_clusters_without_empty_cells(tiled):
    centroids, sizes = fit_cells(
        tiled, np.repeat([[0.0, 0], [9, 0], [0, 9]], 5, axis=0), count=6
    )
    assert centroids == [[0, 0], [0, 9], [9, 0]]
    assert sizes == [5, 5, 5]
