"""Tests for the persisted store: which files writes affect, and state after failure or restart."""

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from nearframe import Collection, VectorStore
from nearframe.models import LetterCounts
from nearframe.sources import buckets, upkeep
from nearframe.sources.files import CommitLog, Location
from nearframe.sources.tables import create_local_df
from tests.models import FlakyModel, LengthModel
from tests.support import (
    RECORDS_SCHEMA,
    calls,
    read_data_files,
    read_all_files,
    create_session_with_sizes,
    get_shuffled_files,
    values,
)


@pytest.fixture
def store(spark, tmp_path):
    """Create two collections whose names differ only in case, each with ids ``a`` and ``b``."""
    rows = [
        {
            "collection_name": name,
            "id": id_,
            "seq": n,
            "page_content": "old",
            "metadata": "{}",
        }
        for name in ("notes", "Notes")
        for n, id_ in enumerate("ab")
    ]
    store = VectorStore(spark, str(tmp_path), LengthModel(refused="poison"))
    store.import_records(create_local_df(spark, rows, RECORDS_SCHEMA))
    return store


def documents(spark, **texts):
    rows = [{"id": id_, "page_content": text} for id_, text in texts.items()]
    return calls(spark, "incoming_documents", *rows)


def upsert(change_no, id_, metadata=None):
    content = {
        "page_content": f"v{change_no}",
        "embedding": [0, 0],
        "metadata": metadata,
    }
    return {"change_no": change_no, "op": "upsert", "id": id_, **content}


def notes(store):
    """Reopen the store and return the ``notes`` collection's ids and texts in insertion order."""
    records = store.reopen().records(["notes"])
    return [row[1:] for row in values(records, "seq", "id", "page_content")]


def test_missing_store_opens_empty_and_writes_no_files(spark, tmp_path):
    records = VectorStore(spark, str(tmp_path), dimension=2).records(["unknown"])
    assert records.columns == list(buckets.RECORD_FIELDS)
    assert records.isEmpty()
    assert not read_all_files(tmp_path)


def test_dimension_is_persisted_and_enforced(spark, store, tmp_path):
    assert VectorStore(spark, str(tmp_path)).dimension == 2
    with pytest.raises(ValueError, match="dimension is 2"):
        VectorStore(spark, str(tmp_path), dimension=3)


def test_rejects_string_instead_of_list_of_collection_names(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path), dimension=2)
    for method in (store.records, store.clear, store.drop, store.compact):
        with pytest.raises(TypeError, match="list of collection names"):
            method("notes")


def test_writes_are_append_only_and_readers_keep_their_snapshot(spark, store, tmp_path):
    snapshot_df = store.records(["notes"])
    files = read_all_files(tmp_path)
    store.add_documents(documents(spark, c="first", a="second"))
    assert notes(store) == [("b", "old"), ("c", "first"), ("a", "second")]
    assert values(snapshot_df, "page_content") == ["old", "old"]
    assert files.items() <= read_all_files(tmp_path).items()


def test_load_is_atomic_and_idempotent(spark, store):
    rows = [{"page_content": text} for text in ("fine", "poison")]
    docs_without_ids = calls(spark, "incoming_documents", *rows)
    before = notes(store)
    with pytest.raises(PySparkException, match="the model is down"):
        store.add_documents(docs_without_ids, load="nightly")
    assert notes(store) == before

    store.model = LengthModel()
    store.add_documents(docs_without_ids, load="nightly")
    after_first_load = notes(store)
    store.reopen().add_documents(docs_without_ids, load="nightly")
    assert len(after_first_load) == 4
    assert notes(store) == after_first_load


def test_returned_ids_match_stored_ids_after_task_retries(spark, store):
    store.model = FlakyModel()
    result = store.add_texts(calls(spark, "text_batches", {"texts": ["x", "y", "x"]}))
    returned_ids = [id_ for _, id_ in values(result.receipts(), "seq.pos", "id")]
    assert notes(store)[2:] == list(zip(returned_ids, "xyx"))


def test_noop_requests_write_no_files(spark, store, tmp_path):
    files = read_all_files(tmp_path)
    result = store.add_texts(
        calls(spark, "text_batches", {"texts": []}, {"texts": None})
    )
    store.delete(
        calls(spark, "delete_requests", {"ids": []}, {"ids": ["z"]}), rewrite=True
    )
    assert result.receipts().isEmpty()
    assert read_all_files(tmp_path) == files


def test_add_documents_accepts_missing_optional_columns_and_struct_metadata(
    spark, store
):
    struct = "named_struct('page', 3, 'tags', array('x')) AS metadata"
    store.add_documents(
        spark.range(1).selectExpr("id AS doc_no", "'text' AS page_content", struct)
    )
    assert values(store.records(["DefaultCollection"]), "metadata") == [
        '{"page":3,"tags":["x"]}'
    ]


@pytest.mark.parametrize("rewrite", [False, True])
def test_deletes_are_persisted_and_idempotent(spark, store, rewrite):
    requests = calls(
        spark, "delete_requests", {"ids": ["a"]}, {"collection_name": "Notes"}
    )
    for removed in ([1, 2], [0, 0]):
        assert (
            values(store.delete(requests, rewrite=rewrite).report(), "removed")
            == removed
        )
        assert values(store.reopen().records(), "collection_name", "id") == [
            ("notes", "b")
        ]
    assert store.collections() == ["Notes", "notes"]


def test_compaction_preserves_records_and_order_and_marks_old_parts_unused(
    spark, store
):
    store.add_documents(documents(spark, a="new"))
    before = notes(store)
    parts = store.files.catalog.collections["notes"].parts
    store.compact()
    assert notes(store) == before
    assert (
        len({Path(path).parent for path in store.records(["notes"]).inputFiles()}) == 1
    )
    assert {Path(path).name for path in store.files.unused_parts()} == {
        f"part={p}" for p in parts
    }


def test_merging_small_writes_preserves_deletes(spark, store, monkeypatch):
    monkeypatch.setattr(upkeep, "PARTS_PER_MERGE", 2)
    for change in (
        {"change_no": 9, "op": "delete", "id": "a"},
        upsert(7, "c"),
        {"change_no": 5, "op": "clear"},
        upsert(8, "a"),
    ):
        store.apply_changes(calls(spark, "record_changes", change), load="feed")
    assert len(store.files.catalog.collections["notes"].buckets[0].changes) == 2
    assert notes(store) == [("c", "v7")]


def test_late_changes_apply_in_sequence_order_across_compactions(spark, store):
    def apply(*changes):
        store.reopen().apply_changes(
            calls(spark, "record_changes", *changes), load="feed"
        )

    tag = '{"g": 1}'
    filter_delete = {"op": "delete_where", "metadata_filter": tag}
    apply(upsert(9, "a", tag), {"change_no": 8, "op": "delete", "id": "b"})
    store.compact()
    apply(upsert(6, "c", tag), {"change_no": 7, **filter_delete})
    store.compact()
    apply(
        upsert(1, "e"),
        upsert(2, "a"),
        upsert(3, "b"),
        upsert(4, "c"),
        upsert(5, "d", tag),
    )
    assert notes(store) == [("e", "v1"), ("a", "v9")]


@pytest.mark.parametrize("compact", [False, True])
def test_replaying_earlier_load_does_not_undo_later_writes(spark, store, compact):
    store.add_documents(documents(spark, a="monday", b="monday"), load="mon")
    store.add_documents(documents(spark, a="tuesday"), load="tue")
    store.delete(calls(spark, "delete_requests", {"ids": ["b"]}), rewrite=compact)
    store.reopen().add_documents(documents(spark, a="monday", b="monday"), load="mon")
    assert notes(store) == [("a", "tuesday")]


def test_resumed_feed_orders_only_new_rows_after_intervening_write(spark, store):
    store.apply_changes(calls(spark, "record_changes", upsert(5, "c")), load="feed")
    store.add_documents(documents(spark, a="between", b="between"))
    store.apply_changes(
        calls(spark, "record_changes", upsert(4, "a"), upsert(6, "b")), load="feed"
    )
    assert notes(store) == [("c", "v5"), ("a", "between"), ("b", "v6")]


@pytest.mark.parametrize("sizes", [{}, {"broadcastBytes": 0}])
def test_merge_on_read_does_not_shuffle_snapshot(spark, store, tmp_path, sizes):
    session = create_session_with_sizes(spark, **sizes)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    snapshot = set(store.records().inputFiles())
    updated_store = VectorStore(session, str(tmp_path))
    updated_store.upsert_vectors(calls(session, "record_changes", upsert(1, "a")))
    assert notes(updated_store) == [("b", "old"), ("a", "v1")]
    shuffled_files = get_shuffled_files(updated_store.records())
    assert not shuffled_files & snapshot and len(shuffled_files) == (not sizes)


@pytest.mark.parametrize(
    ("key", "left", "is_folded"), [("n", 1999, False), ("odd", 1000, True)]
)
def test_filter_delete_triggers_compaction_if_deleted_ids_exceed_broadcast_limit(
    spark, tmp_path, key, left, is_folded
):
    session = create_session_with_sizes(spark, broadcastBytes=2000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [
        {"collection_name": "notes", "id": str(n), "seq": n, "page_content": "old"}
        | {"metadata": f'{{"n": {n}, "odd": {n % 2}}}'}
        for n in range(2000)
    ]
    store = VectorStore(session, str(tmp_path), LengthModel())
    store.import_records(create_local_df(session, rows, RECORDS_SCHEMA))
    filter_delete = {"op": "delete_where", "metadata_filter": f'{{"{key}": 1}}'}
    store.apply_changes(calls(session, "record_changes", filter_delete))
    records = store.records()
    assert (records.count(), bool(store.files.unused_parts())) == (left, is_folded)
    assert not [path for path in get_shuffled_files(records) if "part=records" in path]


@pytest.mark.parametrize(
    "remove",
    [
        lambda store: store.drop(["notes", "unknown"]),
        lambda store: Collection(store, "notes", drop_old=True),
        lambda store: store.add_documents(documents(store.spark), drop_old=["notes"]),
    ],
)
def test_reopened_store_deletes_only_files_of_dropped_collection(
    store, tmp_path, remove
):
    store.configure("notes", metric="ip")
    before = read_data_files(tmp_path / "collections")
    remove(store.reopen())
    others = {
        path: data
        for path, data in before.items()
        if "collection=notes" not in str(path)
    }
    assert read_data_files(tmp_path / "collections") == others != before
    assert values(store.records(), "collection_name") == ["Notes"] * 2
    assert set(values(store.files.settings(), "metric")) == {"l2"}


def test_files_from_earlier_process_are_listed_as_unused_not_deleted(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr("nearframe.sources.files._own_parts", defaultdict(dict))
    before = read_data_files(tmp_path)
    store.drop(["notes"])
    assert read_data_files(tmp_path) == before
    assert store.collections() == ["Notes"]
    assert len(store.files.unused_parts()) == 1


def test_collections_with_different_models_share_store_path(spark, store, tmp_path):
    store.add_documents(documents(spark, a="abba"))
    before = read_data_files(tmp_path / "collections")
    expected_notes = notes(store)
    letters_store = VectorStore(
        spark, str(tmp_path), LetterCounts(), model_name="letters"
    )
    letters_store.rebuild(["notes"])
    assert notes(letters_store) == expected_notes
    assert (letters_store.collections(), store.collections()) == (["notes"], ["Notes"])
    assert (
        Collection(letters_store.reopen(), "notes").search_with_scores("baab", k=1)[0][
            1
        ]
        == 1
    )
    unchanged_files = before.items() & read_data_files(tmp_path / "collections").items()
    assert ["collection=Notes" in str(path) for path, _ in unchanged_files] == [True]
    with pytest.raises(ValueError, match="model 'letters'"):
        store.add_documents(documents(spark, c="text"))
    with pytest.raises(ValueError, match="model 'letters'"):
        Collection(store, "notes")


def test_linked_table_is_read_in_place_and_never_modified(spark, tmp_path):
    export_dir = tmp_path / "export"
    old = {"page_content": "old"}
    rows = [
        {"id": "a", **old},
        {"id": "b", **old},
        {"collection_name": "other", "id": "a", **old},
    ]
    calls(spark, "stored_records", *rows).write.parquet(str(export_dir))
    files = read_all_files(export_dir)
    store = VectorStore(spark, str(tmp_path / "store"), LengthModel())
    store.link_records(str(export_dir))
    assert not list((tmp_path / "store").rglob("*.parquet"))

    store.add_documents(documents(spark, a="new"))
    store.drop(["other"])
    store.compact()
    assert notes(store) == [("b", "old"), ("a", "new")]
    assert all("/store/" in path for path in store.records().inputFiles())
    assert read_all_files(export_dir) == files


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first, second = (CommitLog(Location(spark, str(tmp_path))) for _ in range(2))
    first.publish({"by": "first"})
    with pytest.raises(FileExistsError):
        second.publish({"by": "second"})
    assert second.read_newer() == {"by": "first"}
