"""Tests that single-tile search has low memory overhead and stays exact when run in slices."""

import numpy as np
import pyarrow as pa
import pytest

from nearframe.functions.arrays import to_matrix, to_vector_array
from nearframe.functions.codes import decode, encode
from nearframe.operators.scan import _search_tile
from tests.support import random_vectors, measure_peak_memory


def tile(queries, records, metric="l2"):
    query_cols = {
        "query_id": np.arange(queries),
        "embedding": to_vector_array(random_vectors(queries, seed=1)),
        "k": 1 + np.arange(queries) % 5,
        "metric": [metric] * queries,
    }
    record_cols = {
        "seq": -np.arange(records),
        "embedding": to_vector_array(random_vectors(records)),
    }
    return pa.record_batch(query_cols), pa.record_batch(record_cols)


def add_cell_columns(queries, records, cells, visits):
    probed_cells = (np.arange(len(queries))[:, None] + np.arange(visits)) % cells
    record_cells = np.random.default_rng(2).integers(
        cells, size=len(records), dtype=np.int32
    )
    return (
        queries.append_column("cells", to_vector_array(probed_cells.astype(np.int32))),
        records.append_column("cell", pa.array(record_cells)),
    )


def add_filter_signatures(queries, records, num_filters):
    query_signatures = [
        f"topic {n % num_filters}" if n % 3 else "all" for n in range(len(queries))
    ]
    record_signatures = [
        ["all", f"topic {n % num_filters}", "unasked"] for n in range(len(records))
    ]
    return (
        queries.append_column("signature", pa.array(query_signatures)),
        records.append_column("signatures", pa.array(record_signatures)),
    )


def search(queries, records):
    return list(_search_tile(["query_id"], ["seq"], False, queries, records))


def assert_exact(hit_batches, queries, records, every):
    hits = pa.Table.from_batches(hit_batches).sort_by("rank")
    vectors = to_matrix(records["embedding"])
    seq = np.asarray(records["seq"])
    record_cols = records.drop_columns("embedding").to_pydict()
    for query in queries.take(np.arange(0, len(queries), every)).to_pylist():
        mask = np.ones(len(records), dtype=bool)
        if "cells" in query:
            mask &= np.isin(records["cell"], query["cells"])
        if "signature" in query:
            mask &= np.array(
                [query["signature"] in sigs for sigs in record_cols["signatures"]]
            )
        if "as_of" in query:
            mask &= np.asarray(records["valid_from"]) <= query["as_of"]
        distances = np.linalg.norm(vectors[mask] - np.array(query["embedding"]), axis=1)
        expected = seq[mask][np.lexsort((seq[mask], distances))[: query["k"]]]
        actual = np.asarray(hits["seq"])[
            np.asarray(hits["query_id"]) == query["query_id"]
        ]
        assert actual.tolist() == expected.tolist()


def test_memory_does_not_scale_with_filters_times_cells():
    queries, records = add_filter_signatures(
        *add_cell_columns(*tile(3000, 30_000), 400, 300), 200
    )
    hit_batches, peak = measure_peak_memory(search, queries, records)
    assert peak < 40e6
    assert_exact(hit_batches, queries, records, every=41)


@pytest.mark.parametrize("filters", [2, 50])
def test_validity_intervals_cells_and_filters_apply_in_every_slice(filters):
    queries, records = add_filter_signatures(
        *add_cell_columns(*tile(9000, 2000), 20, 6), filters
    )
    queries = queries.append_column("as_of", pa.array(np.arange(9000) % 7))
    records = records.append_column("valid_from", pa.array(np.arange(2000) % 11))
    records = records.append_column("valid_until", pa.array(np.full(2000, 99)))
    assert_exact(search(queries, records), queries, records, every=37)


def test_tile_matching_no_query_filter_returns_no_hits():
    queries, records = add_filter_signatures(*add_cell_columns(*tile(5, 50), 4, 2), 3)
    unmatched = queries.drop_columns("signature").append_column(
        "signature", pa.array(["no"] * 5)
    )
    assert search(unmatched, records) == []


@pytest.mark.parametrize("by_codes", [False, True])
def test_cell_search_does_not_upcast_entire_tile(by_codes):
    queries, records = add_cell_columns(*tile(20_000, 120_000), 300, 6)
    codes = encode(records["embedding"])
    encoded = records.drop_columns("embedding").append_column("code", codes)
    hit_batches, peak = measure_peak_memory(
        search, queries, encoded if by_codes else records
    )
    assert peak < 80e6
    decoded = encoded.drop_columns("code").append_column(
        "embedding", to_vector_array(decode(codes))
    )
    assert_exact(hit_batches, queries, decoded if by_codes else records, every=997)


@pytest.mark.parametrize("sizes", [(600, 120_000), (60_000, 1000)])
def test_exact_search_does_not_upcast_all_queries_or_records_at_once(sizes):
    queries, records = tile(*sizes)
    hit_batches, peak = measure_peak_memory(search, queries, records)
    assert peak < 60e6
    assert_exact(hit_batches, queries, records, every=len(queries) // 7)


def test_wide_hits_are_emitted_in_size_bounded_batches():
    queries, records = add_cell_columns(*tile(4000, 20_000), cells=100, visits=2)
    queries = queries.drop_columns("k").append_column(
        "k", pa.array([100] * len(queries))
    )
    hit_batches = list(
        _search_tile(["query_id"], ["seq", "embedding"], True, queries, records)
    )
    assert max(batch.nbytes for batch in hit_batches) < 5 << 20
    assert sum(map(len, hit_batches)) == 100 * len(queries)
    assert_exact(hit_batches, queries, records, every=400)
    for batch in hit_batches:
        query_vecs = to_matrix(queries["embedding"].take(batch["query_id"]))
        hit_vecs = to_matrix(batch["embedding"])
        norms = np.linalg.norm(query_vecs, axis=1) * np.linalg.norm(hit_vecs, axis=1)
        np.testing.assert_allclose(
            batch["distance"], np.linalg.norm(query_vecs - hit_vecs, axis=1)
        )
        np.testing.assert_allclose(
            batch["cosine"], (query_vecs * hit_vecs).sum(axis=1) / norms
        )


def with_k(queries, k):
    return queries.drop_columns("k").append_column(
        "k", pa.array(np.full(len(queries), k))
    )


def test_candidate_ranking_memory_is_bounded_for_large_k():
    queries, records = add_cell_columns(*tile(2500, 25_000), 56, 8)
    queries = with_k(queries, 100)
    hit_batches, peak = measure_peak_memory(search, queries, records)
    assert peak < 60e6
    assert_exact(hit_batches, queries, records, every=83)


def test_candidate_ranking_memory_is_bounded_for_many_probed_cells():
    queries, records = add_cell_columns(*tile(8000, 25_000), 56, 25)
    queries = with_k(queries, 11)
    hit_batches, peak = measure_peak_memory(search, queries, records)
    assert peak < 60e6
    assert_exact(hit_batches, queries, records, every=211)
