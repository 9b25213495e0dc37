"""Tests that metadata keys stored as columns enable predicate pushdown without changing results."""

import json
import re

import pytest

from nearframe import VectorStore
from nearframe.functions.metadata import get_term_column_keys
from nearframe.operators.filters import (
    matches,
    get_top_filter_keys,
    restrict_by_filter,
    with_signature,
)
from nearframe.operators.ingest import find_stale_chunks
from nearframe.sources.tables import create_local_df
from tests import brute_force
from tests.models import LengthModel
from tests.odd_tables import INVALID_JSON_OBJECTS, JSON_OBJECTS
from tests.support import RECORDS_SCHEMA, calls, get_physical_plan, unreadable, values

FILTER_KEYS = ["page", "topic", "Topic", "owner", "doc.type", "", "é `\n_2e"]
METADATA = [
    *JSON_OBJECTS,
    *INVALID_JSON_OBJECTS,
    json.dumps({"Topic": "sea", FILTER_KEYS[-1]: "a\nb"}),
]
FILLER_METADATA = [
    json.dumps({"page": n, "note": f"{hash((n,)):x}"}) for n in range(10, 1000)
]


def import_records(store):
    rows = [
        {
            "collection_name": "notes",
            "id": str(n),
            "seq": n,
            "embedding": [n],
            "metadata": metadata,
        }
        for n, metadata in enumerate(METADATA + FILLER_METADATA)
    ]
    store.import_records(create_local_df(store.spark, rows, RECORDS_SCHEMA))


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store = VectorStore(spark, str(tmp_path_factory.mktemp("columns")), dimension=1)
    store.choose_filter_keys(FILTER_KEYS)
    import_records(store)
    return store.reopen()


def create_filter_queries(spark, filters):
    rows = (
        {"metadata_filter": filter_json, "embedding": [0]} for filter_json in filters
    )
    return calls(spark, "vector_queries", *rows)


def get_scan_pushdowns(df):
    """Return the pushed filters and read schema of the file scan in the physical plan."""
    plan = get_physical_plan(df)
    return (
        re.search(r"PushedFilters: .*", plan)[0],
        re.search(r"ReadSchema: .*", plan)[0],
    )


@pytest.mark.parametrize(
    ("filters", "pushed", "is_parsed"),
    [
        (['{"page": 3.0}'], "EqualTo(metadata_term_page,3)", False),
        (
            ['{"page": "3"}', '{"topic": null}'],
            'EqualTo(metadata_term_page,"3")',
            False,
        ),
        (
            [METADATA[-1], JSON_OBJECTS[9]],
            'EqualTo(metadata_term__54opic,"sea")',
            False,
        ),
        (JSON_OBJECTS[1:], "EqualTo(metadata_term_topic,null)", True),
        (
            [f'{{"page": {n}}}' for n in range(300)],
            "IsNotNull(metadata_term_page)",
            False,
        ),
        (["{}", '{"page": 3}'], "collection_name", False),
        (['{"public": true}', '{"page": 3}'], "collection_name", True),
    ],
)
def test_column_filters_are_pushed_down_and_match_brute_force(
    store, filters, pushed, is_parsed
):
    matched_df = matches(
        store.records(),
        with_signature(create_filter_queries(store.spark, filters)),
        ["id"],
    )
    assert values(matched_df, "query_id", "int(id)") == [
        (query_id, record_id)
        for query_id, filter_json in enumerate(filters)
        for record_id, metadata in enumerate(METADATA + FILLER_METADATA)
        if brute_force.matches(metadata, filter_json)
    ]
    pushed_filters, read_schema = get_scan_pushdowns(matched_df)
    assert pushed in pushed_filters
    assert ("metadata:string" in read_schema) == is_parsed


def test_filtered_search_pushes_filter_down_to_vector_scan(store):
    _, eligible_df = restrict_by_filter(
        create_filter_queries(store.spark, ['{"page": 20}']), store.records()
    )
    pushed_filters, read_schema = get_scan_pushdowns(eligible_df)
    assert (
        "EqualTo(metadata_term_page,20)" in pushed_filters
        and "embedding" in read_schema
    )


def test_filter_keys_set_after_import_apply_to_later_writes_and_deletes(
    spark, tmp_path
):
    store = VectorStore(spark, str(tmp_path), dimension=1)
    import_records(store)
    store.choose_filter_keys(["page"])
    assert get_term_column_keys(store.records()) == ["page"]
    updated_record = {
        "id": "0",
        "page_content": "",
        "embedding": [0],
        "metadata": JSON_OBJECTS[1],
    }
    store.upsert_vectors(
        calls(spark, "record_changes", {"op": "upsert", **updated_record})
    )
    with unreadable(tmp_path / "collections", "metadata"):
        deletion = store.delete(
            calls(spark, "delete_requests", {"metadata_filter": JSON_OBJECTS[2]})
        )
    assert values(deletion.removed, "id") == ["0", "1", "2", "3"]


def test_index_inherits_filter_keys_and_filters_without_reading_metadata(
    spark, tmp_path
):
    store = VectorStore(spark, str(tmp_path), dimension=1)
    import_records(store)
    store.index()
    store.choose_filter_keys(["page"])
    assert get_term_column_keys(store.index().members()) == ["page"]
    updated_record = {
        "id": "0",
        "page_content": "",
        "embedding": [9],
        "metadata": JSON_OBJECTS[1],
    }
    store.upsert_vectors(
        calls(spark, "record_changes", {"op": "upsert", **updated_record})
    )
    with unreadable(tmp_path, "metadata"):
        hits_df = store.index().search(create_filter_queries(spark, [JSON_OBJECTS[2]]))
        assert values(hits_df, "rank", "id") == [(1, "1"), (2, "2"), (3, "3"), (4, "0")]


def test_stale_chunk_lookup_pushes_down_source_filter(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path), LengthModel())
    store.choose_filter_keys(["source"])
    sources = ["3", 3, "3.0", 'a "b"\n', None]
    chunks = [
        {"id": str(n), "page_content": "", "metadata": json.dumps({"source": source})}
        for n, source in enumerate(sources)
    ]
    store.add_documents(calls(spark, "incoming_documents", *chunks))
    files = [{"collection_name": "notes", "source": source} for source in sources[::3]]
    reingested_df = create_local_df(
        spark, files, "collection_name string, source string"
    )
    stale_df = find_stale_chunks(store.records(), reingested_df)
    assert values(stale_df, "id") == ["0", "3"]
    pushed_filters, read_schema = get_scan_pushdowns(stale_df)
    assert (
        'EqualTo(metadata_term_source,"3")' in pushed_filters
        and "metadata:" not in read_schema
    )


def test_top_filter_keys_are_derived_from_query_log(spark):
    assert get_top_filter_keys(create_filter_queries(spark, METADATA), 3) == [
        "topic",
        "page",
        "source",
    ]
