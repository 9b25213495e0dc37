"""Tests that region pruning skips unreachable records in large tiles without changing the hits."""

import numpy as np
import pyarrow as pa
import pytest

from nearframe.functions.arrays import to_vector_array
from nearframe.functions.distances import PairwiseDistances
from nearframe.operators import scan
from tests.support import random_vectors, measure_peak_memory


def generate_clustered_vectors(num_rows, seed):
    cluster_ids = np.random.default_rng(seed).integers(40, size=num_rows)
    return random_vectors(40)[cluster_ids] + 0.4 * random_vectors(num_rows, seed)


def search(queries, records, **options):
    ids = np.arange(len(queries))
    query_cols = {
        "query_id": ids,
        "k": 1 + ids % 5,
        "metric": ["l2"] * len(ids),
        **options,
    }
    sides = (query_cols, queries), ({"seq": -np.arange(len(records))}, records)
    tile = (
        pa.record_batch(cols | {"embedding": to_vector_array(np.float32(m))})
        for cols, m in sides
    )
    hits = pa.Table.from_batches(scan._search_tile(["query_id"], ["seq"], False, *tile))
    return hits.sort_by([("query_id", "ascending"), ("rank", "ascending")])


@pytest.fixture
def compared(monkeypatch):
    """Record the number of vector pairs compared in each block."""
    pair_counts = []

    def count_pairs(method):
        def wrapper(distances, block, *args):
            pair_counts.append(len(block[0]) * len(block[1]))
            return method(distances, block, *args)

        return wrapper

    for name in ("_shortlist", "reaches"):
        monkeypatch.setattr(
            PairwiseDistances, name, count_pairs(getattr(PairwiseDistances, name))
        )
    return pair_counts


def test_pruning_skips_most_pairs_in_clustered_tile_without_extra_memory(
    compared, monkeypatch
):
    queries = generate_clustered_vectors(9000, 1)
    records = generate_clustered_vectors(17_000, 2)
    search(queries, records)
    assert sum(compared) < len(queries) * len(records) / 5
    actual, peak = measure_peak_memory(search, queries, records)
    monkeypatch.setattr(scan, "helpful_regions", lambda *_: None)
    expected, unpruned_peak = measure_peak_memory(search, queries, records)
    assert actual.equals(expected) and peak <= unpruned_peak


def test_unclustered_vectors_produce_no_regions():
    queries = np.float64(random_vectors(64, 1))
    records = np.float64(random_vectors(17_000))
    distances = PairwiseDistances(queries, records, "l2")
    assert scan.helpful_regions(distances, np.full(64, 4), np.full(64, np.inf)) is None


# Each transform turns clustered vectors into a numerical edge case.
VECTOR_TRANSFORMS = {
    "ties": lambda vectors: np.round(2 * vectors[:, :3]),
    "one axis": lambda vectors: np.round(50 * vectors[:, :1]),
    "copies": lambda vectors: np.resize(vectors[:90], vectors.shape)
    * (vectors[:, :1] < 1),
    "all zeros": lambda vectors: 0 * vectors,
    "outliers": lambda vectors: vectors * np.where(vectors[:, :1] > 2, 1e8, 1),
    "beyond single precision": lambda vectors: vectors
    * np.where(vectors[:, :1] > 2, 1e30, 1),
    "far from the origin": lambda vectors: 1000 + vectors / 1000,
    "tiny": lambda vectors: vectors / 1e10,
}


@pytest.mark.parametrize("distortion", VECTOR_TRANSFORMS)
def test_pruning_preserves_hits_for_edge_case_vectors(distortion, monkeypatch):
    queries, records = np.split(
        VECTOR_TRANSFORMS[distortion](generate_clustered_vectors(2300, 3)), [300]
    )
    options = {
        "k": np.resize([1, 4, 20, 150], 300),
        "radius": np.resize([np.inf, 0, 4.0], 300),
    }
    expected = search(queries, records, **options)
    monkeypatch.setattr(scan, "LEAST_QUERIES", 1)
    monkeypatch.setattr(scan, "LEAST_RECORDS", 1)
    monkeypatch.setattr("nearframe.functions.regions._MOST_TRIAL_SHARE", 2)
    assert search(queries, records, **options).equals(expected)
