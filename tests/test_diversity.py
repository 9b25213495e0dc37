"""Diversity search shuffles only the data needed for selection, even with skewed collections."""

import pytest

from nearframe.operators import diversity
from nearframe.operators import nearest as exact_search
from nearframe.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    random_vectors,
    create_session_with_sizes,
    values,
)

ROW_SCHEMA = "collection_name string, query_id bigint, seq bigint, id string, embedding array<float>"
COLLECTION_SIZES = {"large": 90, "small": 25, "other": 25, "single": 1, None: 5}


def run_self_search(session, wanted="true"):
    """Run a lambda sweep using the records that match the ``wanted`` predicate as queries.

    The data includes duplicate ids as well as duplicate, zero and invalid vectors.
    """
    vectors = [
        *random_vectors(40)[:, :4].tolist(),
        [0.0] * 4,
        None,
        [1.0],
        [float("nan")] * 4,
    ]
    collection_names = [
        name for name, size in COLLECTION_SIZES.items() for _ in range(size)
    ]
    rows = [
        {
            "collection_name": name,
            "query_id": n,
            "seq": n,
            "id": "a",
            "embedding": vectors[n % 44],
        }
        for n, name in enumerate(collection_names)
    ]
    df = create_local_df(session, rows, ROW_SCHEMA)
    return diversity.lambda_sweep(
        df.filter(wanted), df.drop("query_id"), 4, [0, 50, 100]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_merges_hits_only_for_oversized_collections(
    spark, monkeypatch, broadcast_bytes
):
    merge_tiles = exact_search.merge_tiles
    merged_collections = set()

    def spy_merge_tiles(hits_df, *args):
        merged_collections.update(values(hits_df, "collection_name"))
        return merge_tiles(hits_df, *args)

    monkeypatch.setattr(exact_search, "merge_tiles", spy_merge_tiles)
    session = create_session_with_sizes(
        spark, tileRecords=40, tileQueries=40, broadcastBytes=broadcast_bytes
    )
    actual = run_self_search(session).toArrow()
    assert merged_collections == {"large"} and len(actual) == 12
    assert_same_rows(actual, run_self_search(spark).toArrow())


def test_lambda_sweep_prunes_unused_columns(spark, monkeypatch):
    select_diverse = diversity.select_diverse
    columns = set()

    def spy_select_diverse(candidates_df, weights):
        columns.update(candidates_df.columns)
        return select_diverse(candidates_df, weights)

    monkeypatch.setattr(diversity, "select_diverse", spy_select_diverse)
    assert run_self_search(spark, wanted="collection_name IS NULL").count() == 0
    assert "embedding" in columns and not columns & {"id", "seq", "distance", "metric"}
