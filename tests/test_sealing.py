"""Tests that sealed loads leave only live records on disk and remain safe to replay."""

import pyarrow.parquet as pq
import pytest

from nearframe import VectorStore
from tests.support import calls, read_data_files, values


def upsert(change_no, id_, metadata="{}"):
    content = {"page_content": "", "embedding": [change_no], "metadata": metadata}
    return {"change_no": change_no, "op": "upsert", "id": id_, **content}


CHANGE_FEED = [
    upsert(1, "kept"),
    upsert(2, "deleted"),
    upsert(3, "swept", '{"g": 1}'),
    {"change_no": 4, "op": "delete", "id": "deleted"},
    {"change_no": 5, "op": "delete_where", "metadata_filter": '{"g": 1}'},
]


def send(store, changes, **options):
    changes_df = calls(store.spark, "record_changes", *changes)
    store.reopen().apply_changes(changes_df, load="feed", **options)


def read_ids_on_disk(store_dir):
    tables = (
        pq.ParquetFile(path).read()
        for path in read_data_files(store_dir / "collections")
    )
    return sorted((id_ for table in tables for id_ in table["id"].to_pylist()), key=str)


@pytest.fixture
def store(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path), dimension=1)
    send(store, CHANGE_FEED)
    return store


def test_sealed_store_keeps_only_live_records_even_after_replay(store, tmp_path):
    store.compact()
    store.release()
    assert read_ids_on_disk(tmp_path) == [None, "deleted", "kept", "kept", "swept"]
    store.seal()
    assert store.release().freed_bytes > 0
    send(store, CHANGE_FEED[:3])
    assert read_ids_on_disk(tmp_path) == ["kept"]
    send(store, [*CHANGE_FEED[:3], upsert(6, "new", '{"g": 1}')], rewrite=True)
    assert values(store.records(), "id") == ["kept", "new"]


def test_uncompacted_changes_apply_after_seal_and_leave_no_id_tombstones(
    store, tmp_path
):
    files = read_data_files(tmp_path)
    store.seal()
    assert read_data_files(tmp_path) == files
    assert values(store.records(), "id") == ["kept"]
    store.compact()
    store.release()
    assert [id_ for id_ in read_ids_on_disk(tmp_path) if id_] == ["kept"]


def test_late_changes_after_seal_apply_in_sequence_order(store):
    store.seal()
    send(store, [{"change_no": 9, "op": "delete", "id": "new"}], rewrite=True)
    send(store, [upsert(7, "new"), upsert(8, "late")])
    assert values(store.records(), "id") == ["kept", "late"]


@pytest.mark.parametrize("rewrite", [False, True])
def test_delete_sequenced_before_seal_is_noop_and_reports_no_removals(store, rewrite):
    def delete(request_no, id_):
        requests = calls(
            store.spark, "delete_requests", {"request_no": request_no, "ids": [id_]}
        )
        return store.delete(requests, load="deletes", rewrite=rewrite)

    store.compact()
    delete(2, "unknown")
    store.seal(["notes", "unknown"])
    assert delete(1, "kept").removed.isEmpty()
    assert values(store.records(), "id") == ["kept"]
    assert values(delete(3, "kept").removed, "id") == ["kept"]
