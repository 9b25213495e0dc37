"""Tests that replaying a named load preserves later writes and never restores deleted records."""

import pytest

from nearframe import VectorStore
from tests.models import LengthModel
from tests.support import calls, values

TAG_METADATA = '{"g": 1}'


@pytest.fixture
def store(spark, tmp_path):
    return VectorStore(spark, str(tmp_path), LengthModel())


def add(store, ids, collection_names=("notes",), **options):
    rows = [
        {
            "collection_name": name,
            "id": id_,
            "page_content": "text",
            "metadata": TAG_METADATA,
        }
        for name in collection_names
        for id_ in ids
    ]
    store.reopen().add_documents(
        calls(store.spark, "incoming_documents", *rows), **options
    )


@pytest.mark.parametrize("compact", [False, True])
@pytest.mark.parametrize("rewrite", [False, True])
def test_replayed_deletes_of_every_type_preserve_later_writes(store, rewrite, compact):
    delete_specs = {
        "all": {},
        "by filter": {"metadata_filter": TAG_METADATA},
        "by id": {"ids": ["a", "z"]},
        "in vain": {"ids": ["b"]},
    }
    rows = ({"collection_name": name, **spec} for name, spec in delete_specs.items())
    requests_df = calls(store.spark, "delete_requests", *rows)
    add(store, "az", delete_specs)
    assert store.delete(requests_df, load="mon", rewrite=rewrite).removed.count() == 6
    add(store, "ab", delete_specs)
    if compact:
        store.compact()
    assert (
        store.reopen()
        .delete(requests_df, load="mon", rewrite=rewrite)
        .removed.isEmpty()
    )
    expected = [
        *((name, id_) for name in delete_specs for id_ in "ab"),
        ("in vain", "z"),
    ]
    assert values(store.records(), "collection_name", "id") == expected


def test_resumed_delete_load_applies_only_new_requests_to_later_writes(store):
    first = {"ids": ["a", "b"]}
    second = {"ids": ["b"]}
    store.delete(calls(store.spark, "delete_requests", first), load="deletes")
    add(store, "ab")
    deletion = store.delete(
        calls(store.spark, "delete_requests", first, second), load="deletes"
    )
    assert values(deletion.removed, "id", "request_no") == [("b", 1)]
    assert values(store.records(), "id") == ["a"]


@pytest.mark.parametrize(("ids", "compact"), [("a", False), ("a", True), ("", False)])
def test_replayed_reload_does_not_drop_collection_again(store, ids, compact):
    add(store, "z")
    add(store, ids, drop_old=["notes"], load="mon")
    add(store, "b")
    if compact:
        store.compact()
    add(store, ids, drop_old=["notes"], load="mon")
    assert values(store.records(), "id") == [*ids, "b"]
    add(store, "c", drop_old=["notes"], load="tue")
    assert values(store.records(), "id") == ["c"]


@pytest.mark.parametrize(
    "empty",
    [
        lambda store: store.clear(["notes"]),
        lambda store: store.drop(["notes"]),
        lambda store: store.delete(calls(store.spark, "delete_requests", {})),
        lambda store: store.configure("notes", drop_old=True),
    ],
)
def test_replayed_add_inserts_only_new_rows_into_emptied_collection(store, empty):
    add(store, "a", load="mon")
    empty(store)
    add(store, "ab", load="mon")
    assert values(store.records(), "id") == ["b"]


def test_replayed_load_quarantines_invalid_row_once(store):
    documents_df = calls(
        store.spark, "incoming_documents", {"page_content": "fine"}, {}
    )
    for load in ("mon", "mon", "tue"):
        store.add_documents(documents_df, load=load)
    rejected_df = store.rejected("documents").read_all()
    assert values(rejected_df, "load_name", "doc_no") == [("mon", 1), ("tue", 1)]
