"""Tests for file cleanup. Files written by another process are reported but not deleted."""

import os
import shutil
from datetime import timedelta
from pathlib import Path
from unittest.mock import create_autospec

import pyarrow.parquet as pq
import pytest

from nearframe import Collection, VectorStore
from nearframe.operators import deletes
from nearframe.plans import deleting
from nearframe.sources.files import Cleanup, Location
from nearframe.sources.tables import DIMENSION
from tests.models import LengthModel
from tests.support import (
    assert_same_rows,
    calls,
    read_data_files,
    read_all_files,
    parametrize_jobs,
    values,
)

# Dummy value, not a real secret. Its unique length gives it a distinctive embedding.
SECRET = "s" * 1000


@pytest.fixture
def store(spark, tmp_path):
    """Create two indexed collections, with one record deleted and one replaced in ``notes``."""
    store = VectorStore(spark, str(tmp_path / "store"), LengthModel())
    texts = {"gone": SECRET, "edited": SECRET, "kept": "xx"}
    rows = [
        {"id": record_id, "page_content": text} for record_id, text in texts.items()
    ]
    rows.append({"collection_name": "other", "id": "a", "page_content": "x"})
    store.add_documents(calls(spark, "incoming_documents", *rows))
    store.index()
    Collection(store, "notes").add_texts(["xxx"], ids=["edited"])
    Collection(store, "notes").delete(["gone"])
    return store


def find_leaking_columns(folder):
    """Return the columns in any data file holding ``SECRET``, its vector or a nearby centroid."""
    tables = [
        pq.ParquetFile(path).read().to_pydict() for path in read_data_files(folder)
    ]
    return {
        column
        for table in tables
        for column in ("page_content", "embedding", "centroid")
        for value in table.get(column, [])
        if value == SECRET or isinstance(value, list) and value[1] > 100
    }


def size_of(folder):
    return sum(map(len, read_all_files(folder).values()))


def test_grace_period_retains_files_for_active_readers(store, tmp_path):
    grace = timedelta(hours=1)
    readers = [store.records(), store.index().members()]
    store.compact()
    store.index(["notes"], rebuild=True)
    assert store.release(grace=grace) == Cleanup()
    assert [values(reader, "id") for reader in readers] == [["a", "edited", "kept"]] * 2

    for path in tmp_path.rglob("*.json"):
        os.utime(path, (0, 0))
    later_reader = store.records()
    store.clear(["other"])
    assert store.release(grace=grace).freed_bytes > 0
    assert not find_leaking_columns(tmp_path)
    assert values(later_reader, "id") == ["a", "edited", "kept"]


def test_compacted_parts_can_be_released(store, tmp_path):
    collection_dir = next(tmp_path.glob("store/collections/collection=notes-*"))
    store.compact()
    bytes_before = size_of(collection_dir)
    num_files_before = len(read_data_files(collection_dir))
    cleanup = store.release()
    assert (num_files_before, len(read_data_files(collection_dir)), cleanup.left) == (
        5,
        2,
        {},
    )
    assert cleanup.freed_bytes == pytest.approx(
        bytes_before - size_of(collection_dir), rel=0.05
    )
    assert not store.files.unused_parts()
    assert values(store.records(["notes"]), "page_content") == ["xx", "xxx"]


def test_interrupted_purge_can_be_retried_and_erases_deleted_data(
    store, tmp_path, monkeypatch
):
    def read_other_collection():
        return [
            read_all_files(path)
            for path in sorted(tmp_path.glob("**/collection=other-*"))
        ]

    def raise_interrupted(_):
        raise InterruptedError

    files_before = read_other_collection()
    notes = Collection(store, "notes", approximate=True)
    assert find_leaking_columns(tmp_path) == {"page_content", "embedding", "centroid"}
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Location, "remove", raise_interrupted)
        store.purge()
    assert [document.id for document in notes.filter_search({})] == ["kept", "edited"]

    cleanup = store.reopen().purge()
    assert (
        cleanup.freed_bytes > 0
        and not cleanup.left
        and not find_leaking_columns(tmp_path)
    )
    assert [document.id for document in notes.search("xxxx")] == ["edited", "kept"]
    assert read_other_collection() == files_before


def test_files_from_another_process_are_reported_with_size_but_not_deleted(
    spark, store, tmp_path
):
    copy_dir = Path(shutil.copytree(tmp_path / "store", tmp_path / "copy"))
    files_before = read_data_files(copy_dir)
    cleanup = VectorStore(spark, str(copy_dir)).drop(["notes"])
    part_dirs = set(copy_dir.glob("**/collection=notes-*/part=*"))
    assert set(map(Path, cleanup.left)) == part_dirs and len(part_dirs) == 5
    assert cleanup.left_bytes == pytest.approx(sum(map(size_of, part_dirs)), rel=0.05)
    assert (cleanup.freed_bytes, read_data_files(copy_dir)) == (0, files_before)


@parametrize_jobs(deleting.purge_deleted_records)
def test_purge_job_keeps_only_live_records_and_is_idempotent(spark, job, run):
    store = VectorStore(spark, str(run.out_dir / "store"))
    key_cols = "collection_name", "id", "seq"
    read_versions = store.files.saved_versions
    purged = {row["collection_name"] for row in run.rows}
    assert values(read_versions(purged), *key_cols) == values(
        store.records(purged), *key_cols
    )
    # Other collections are untouched, so a superseded part may duplicate their live records.
    assert set(values(read_versions(), *key_cols)) == set(
        values(store.records(), *key_cols)
    )
    sizes = run.written("bytes_on_disk")
    assert sum(row["bytes_before"] - row["bytes_after"] for row in sizes) > 0

    files_before = read_all_files(run.out_dir / "store")
    assert_same_rows(
        job(spark, str(run.data_dir), str(run.out_dir)).toArrow(), run.result
    )
    assert read_all_files(run.out_dir / "store") == files_before


def test_purge_job_computes_removals_and_dead_versions_once(
    spark, tmp_path, monkeypatch
):
    record = {"page_content": "x", "embedding": [1.0] * DIMENSION, "op": "upsert"}
    upsert = {**record, "change_no": 9, "id": "c"}
    delete_by_ids = {"request_no": 9, "ids": ["a", None]}
    tables = {
        "vector_collections": [],
        "stored_records": [
            *({**record, "id": record_id} for record_id in "abc"),
            {**record, "id": "d", "embedding": None, "metadata": '{"old": true}'},
            {**record, "id": "a", "collection_name": "other"},
        ],
        "record_changes": [
            upsert,
            upsert,
            record,
            {**record, "id": "b", "page_content": None},
        ],
        "delete_requests": [
            {"metadata_filter": '{"old": true}'},
            {"collection_name": "other"},
            {"ids": ["b"], "metadata_filter": "{}"},
            {"ids": []},
            delete_by_ids,
            delete_by_ids,
        ],
    }
    for name, rows in tables.items():
        calls(spark, name, *rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    for target, name in (deletes, "removals"), (VectorStore, "dead_versions"):
        original_fn = getattr(target, name)
        monkeypatch.setattr(
            target, name, create_autospec(original_fn, side_effect=original_fn)
        )

    report_df = deleting.purge_deleted_records(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    expected = [(0, 9, 2), (2, None, 2), (3, 0, 2), (4, 1, 2)]
    assert values(report_df, "seq_no", "request_no", "text_copies") == expected
    assert (deletes.removals.call_count, VectorStore.dead_versions.call_count) == (1, 1)


def test_retried_delete_with_preview_preserves_later_writes(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path), LengthModel())
    requests_df = calls(spark, "delete_requests", {"ids": ["a"]})
    store.delete(requests_df, load="monday")
    Collection(store, "notes").add_texts(["x"], ids=["a"])
    store.delete(requests_df, load="monday", preview=store.would_delete(requests_df))
    assert values(store.records(), "id") == ["a"]
