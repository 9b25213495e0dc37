"""Write amplification and bucket pruning in multi-bucket collections."""

import random
from importlib import import_module
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from nearframe import VectorStore
from nearframe.operators import lookups
from nearframe.operators.scan import scan_tiles
from nearframe.sources import files, upkeep
from tests import brute_force
from tests.models import JsonVectorModel
from tests.support import (
    calls,
    get_physical_plan,
    count_scanned_rows,
    create_session_with_sizes,
    get_shuffled_files,
    unreadable,
    values,
)


def create_populated_store(spark, store_dir, num_records, **sizes):
    """Create a store with a single collection containing the ids ``r0``, ``r1`` and so on."""
    session = create_session_with_sizes(spark, **sizes)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    store = VectorStore(session, str(store_dir), dimension=1)
    records_df = session.range(num_records).selectExpr(
        "'notes' AS collection_name",
        "concat('r', id) AS id",
        "id AS seq",
        "sha1(string(id)) AS page_content",
        "array(float(id)) AS embedding",
        "to_json(map('g', id % 5)) AS metadata",
    )
    store.import_records(records_df)
    return store


def upserts(store, ids):
    rows = [
        {"op": "upsert", "id": record_id, "page_content": "new", "embedding": [0]}
        for record_id in ids
    ]
    return calls(store.spark, "record_changes", *rows)


def get_snapshots(store):
    return [
        bucket.snapshot for bucket in store.files.refresh().collections["notes"].buckets
    ]


def get_bucket_ids(store, bucket):
    return values(store.files.select().only([("notes", bucket)]).records(), "id")


def rows_on_disk(store_dir):
    paths = Path(store_dir, "collections").rglob("*.parquet")
    return sum(pq.read_metadata(path).num_rows for path in paths)


def test_rows_written_by_small_loads_scale_with_changes_not_collection_size(
    spark, tmp_path
):
    rows_written = {}
    for num_records in (1000, 20_000):
        store_dir = tmp_path / str(num_records)
        store = create_populated_store(
            spark,
            store_dir,
            num_records,
            bucketRecords=num_records // 4,
            broadcastBytes=1000,
        )
        for load in range(6):
            store.upsert_vectors(
                upserts(store, [f"r{100 * load + n}" for n in range(100)])
            )
        counts = values(store.records(), "count(*)", "count_if(page_content = 'new')")
        assert counts == [(num_records, 600)]
        rows_written[num_records] = rows_on_disk(store_dir) - num_records
    assert rows_written[20_000] == 600 < rows_written[1000] <= 7 * 600


def test_compacts_only_heavily_changed_buckets_and_shuffles_only_those_with_deltas(
    spark, tmp_path
):
    store = create_populated_store(
        spark, tmp_path, 800, bucketRecords=200, broadcastBytes=0
    )
    old_snapshots = get_snapshots(store)
    store.upsert_vectors(
        upserts(store, get_bucket_ids(store, 1)[:100] + get_bucket_ids(store, 2)[:5])
    )
    assert [old != new for old, new in zip(old_snapshots, get_snapshots(store))] == [
        False,
        True,
        False,
        False,
    ]
    shuffled_paths = "".join(get_shuffled_files(store.records()))
    assert [snapshot in shuffled_paths for snapshot in get_snapshots(store)] == [
        False,
        False,
        True,
        False,
    ]
    assert values(store.records(), "count(*)", "count_if(page_content = 'new')") == [
        (800, 105)
    ]


def test_changes_too_large_to_broadcast_are_masked_without_shuffling_snapshots(
    spark, tmp_path
):
    store = create_populated_store(
        spark, tmp_path, 40_000, bucketRecords=20_000, broadcastBytes=12_000
    )
    store.spark.conf.set("spark.sql.files.maxPartitionBytes", 1 << 18)
    old_snapshots = get_snapshots(store)
    updated = range(0, 40_000, 13)
    deleted = range(5, 40_000, 64)
    store.upsert_vectors(upserts(store, [f"r{n}" for n in updated]))
    store.delete(
        calls(store.spark, "delete_requests", {"ids": [f"r{n}" for n in deleted]})
    )
    is_updated_by_id = {
        f"r{n}": n in updated for n in range(40_000) if n not in deleted
    }
    assert values(store.records(), "id", "page_content = 'new'") == sorted(
        is_updated_by_id.items()
    )
    assert get_snapshots(store) == old_snapshots
    assert not any(
        snapshot in "".join(get_shuffled_files(store.records()))
        for snapshot in old_snapshots
    )

    filter_delete = {"op": "delete_where", "metadata_filter": '{"g": 9}'}
    store.apply_changes(calls(store.spark, "record_changes", filter_delete))
    ids = [f"r{n}" for n in range(39_900, 40_000)]
    result_df = store.get_by_ids(calls(store.spark, "id_lookups", {"ids": ids}))
    expected = [
        (record_id, is_updated_by_id[record_id])
        for record_id in ids
        if record_id in is_updated_by_id
    ]
    assert values(result_df, "id", "page_content = 'new'") == expected


def test_linked_table_is_masked_without_shuffle_and_can_be_compacted(spark, tmp_path):
    store = create_populated_store(
        spark, tmp_path / "store", 2000, broadcastBytes=12_000
    )
    table_path = tmp_path / "old"
    spark.range(4000, numPartitions=1).selectExpr(
        "id AS record_no",
        "IF(id % 2 = 0, 'even', 'odd') AS collection_name",
        "concat('r', id DIV 2) AS id",
        "'old' AS page_content",
        "array(float(id)) AS embedding",
    ).write.parquet(str(table_path))
    store.link_records(str(table_path))
    upserts_df = upserts(store, [f"r{n}" for n in range(0, 2000, 7)])
    store.upsert_vectors(
        upserts_df.union(upserts_df.replace("notes", "even", "collection_name"))
    )
    expected = sorted(
        (name, f"r{n}", name != "odd" and n % 7 == 0)
        for name in ("even", "notes", "odd")
        for n in range(2000)
    )
    columns = "collection_name", "id", "page_content = 'new'"
    assert str(table_path) not in "".join(get_shuffled_files(store.records()))
    assert values(store.records(), *columns) == expected
    store.compact()
    assert values(store.records(), *columns) == expected


def test_add_reads_no_stored_records_even_after_filter_delete(spark, tmp_path):
    store = create_populated_store(spark, tmp_path, 5000)
    filter_delete = {"op": "delete_where", "metadata_filter": '{"g": 1}'}
    store.apply_changes(calls(store.spark, "record_changes", filter_delete))
    store = VectorStore(store.spark, str(tmp_path), JsonVectorModel(), dimension=1)
    documents = [{"id": record_id, "page_content": "[1]"} for record_id in ("r0", "r1")]
    with unreadable(tmp_path / "collections", "id"):
        add_result = store.add_documents(
            calls(store.spark, "incoming_documents", *documents)
        )
    assert values(add_result.receipts(), "id", "action") == [
        ("r0", "updated"),
        ("r1", "inserted"),
    ]


def test_sync_and_add_receipts_read_only_matching_buckets(spark, tmp_path):
    session = create_populated_store(spark, tmp_path, 8000, bucketRecords=4000).spark
    store = VectorStore(session, str(tmp_path), JsonVectorModel(), dimension=1)
    unchanged, edited = store.files.select().only([("notes", 0)]).records().take(2)
    documents = [{name: unchanged[name] for name in ("id", "page_content", "metadata")}]
    documents.append({"id": edited.id, "page_content": "[1]"})
    (other_bucket,) = tmp_path.glob(f"collections/*/part={get_snapshots(store)[1]}")
    with unreadable(other_bucket, "id"):
        synced_df = store.sync_documents(
            calls(session, "incoming_documents", *documents)
        )
    assert values(synced_df, "action", "id") == [
        ("text_changed", edited.id),
        ("unchanged", unchanged.id),
    ]

    add_result = store.add_documents(calls(session, "incoming_documents", documents[1]))
    assert values(add_result.receipts(), "id", "action") == [(edited.id, "updated")]
    assert {
        Path(path).parent.name.split("-")[1]
        for path in add_result.replaced.inputFiles()
    } == {"0"}
    assert get_snapshots(store)[0] not in "".join(
        get_shuffled_files(add_result.replaced)
    )


def test_delete_by_id_reads_only_matching_bucket_even_after_filter_delete(
    spark, tmp_path
):
    store = create_populated_store(spark, tmp_path, 8000, bucketRecords=4000)
    filter_delete = {"op": "delete_where", "metadata_filter": '{"g": 1}'}
    store.apply_changes(calls(store.spark, "record_changes", filter_delete))
    request_df = calls(
        store.spark, "delete_requests", {"ids": get_bucket_ids(store, 0)[:2]}
    )
    (other_bucket,) = tmp_path.glob(f"collections/*/part={get_snapshots(store)[1]}")
    with unreadable(other_bucket, "id"):
        delete_result = store.delete(request_df)
    assert values(delete_result.report(), "removed", "remaining") == [(2, 6398)]


def test_deletes_and_change_feeds_rewrite_only_affected_buckets(spark, tmp_path):
    store = create_populated_store(spark, tmp_path, 800, bucketRecords=200)
    old_snapshots = get_snapshots(store)
    store.delete(
        calls(store.spark, "delete_requests", {"ids": get_bucket_ids(store, 0)[:2]}),
        rewrite=True,
    )
    store.apply_changes(upserts(store, get_bucket_ids(store, 3)[:1]), rewrite=True)
    assert [old != new for old, new in zip(old_snapshots, get_snapshots(store))] == [
        True,
        False,
        False,
        True,
    ]
    assert values(store.records(), "count(*)", "count_if(page_content = 'new')") == [
        (798, 1)
    ]


def test_bucket_count_grows_with_collection_size(spark, tmp_path):
    store = create_populated_store(
        spark, tmp_path, 100, bucketRecords=100, broadcastBytes=0
    )
    assert len(get_snapshots(store)) == 1
    store.upsert_vectors(upserts(store, [f"r{n}" for n in range(50, 500)]))
    bucket_sizes = [
        len(get_bucket_ids(store, bucket))
        for bucket in range(len(get_snapshots(store)))
    ]
    assert (len(bucket_sizes), sum(bucket_sizes)) == (5, 500) and max(
        bucket_sizes
    ) < 140


@pytest.mark.parametrize("fetch", [VectorStore.get_by_ids, VectorStore.vectors_by_ids])
def test_lookup_prunes_buckets_pushes_down_ids_and_avoids_snapshot_shuffle(
    spark, tmp_path, fetch
):
    store = create_populated_store(spark, tmp_path, 800, bucketRecords=100)
    unchanged_id, updated_id, deleted_id = get_bucket_ids(store, 5)[:3]
    store.upsert_vectors(upserts(store, [updated_id, *get_bucket_ids(store, 6)[:1]]))
    store.delete(calls(store.spark, "delete_requests", {"ids": [deleted_id]}))
    result_df = fetch(
        store,
        calls(
            store.spark,
            "id_lookups",
            {"ids": [deleted_id, updated_id, None, unchanged_id]},
        ),
    )
    assert values(result_df, "pos", "id") == [(1, updated_id), (3, unchanged_id)]
    assert {
        Path(path).parent.name.split("-")[1] for path in result_df.inputFiles()
    } == {"5"}
    assert "In(id, [" in get_physical_plan(result_df)
    assert get_snapshots(store)[5] not in "".join(get_shuffled_files(result_df))


def test_lookup_of_hot_ids_skips_unrelated_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_SORTED_ROW_GROUP_BYTES", 1 << 14)
    store = create_populated_store(spark, tmp_path, 40_000)
    ids = [f"r{n}" for n in range(0, 40_000, 1999)]
    result_df = store.get_by_ids(
        calls(store.spark, "id_lookups", *[{"ids": ids}] * 100)
    )
    assert 0 < count_scanned_rows(result_df) < 40_000 / 5
    assert values(result_df, "id") == sorted(ids * 100)


def test_long_id_is_found_without_predicate_pushdown(spark, tmp_path):
    store = create_populated_store(spark, tmp_path, 10)
    long_id = "é" * 600
    store.upsert_vectors(upserts(store, [long_id]))
    result_df = store.get_by_ids(
        calls(store.spark, "id_lookups", {"ids": [long_id, "r3", None]})
    )
    assert values(result_df, "id") == ["r3", long_id]
    assert "In(id" not in get_physical_plan(result_df)


def test_exact_search_with_few_queries_does_not_shuffle_vectors(
    spark, tmp_path, monkeypatch
):
    shuffled_files = []

    def spy_scan_tiles(*args, **kwargs):
        hits_df = scan_tiles(*args, **kwargs)
        shuffled_files.append(get_shuffled_files(hits_df))
        return hits_df

    monkeypatch.setattr(
        import_module("nearframe.operators.nearest"), "scan_tiles", spy_scan_tiles
    )
    store = create_populated_store(
        spark, tmp_path, 40_000, tileRecords=1000, tileQueries=1000
    )
    queries_df = calls(store.spark, "vector_queries", {"embedding": [7.2], "k": 3})
    hits_df = store.view().similarity_search(
        queries_df.drop("metadata_filter"), columns=()
    )
    assert values(hits_df, "rank", "id") == [(1, "r7"), (2, "r8"), (3, "r6")]
    assert shuffled_files == [set()]


def test_search_fetches_text_only_from_buckets_with_hits(spark, tmp_path):
    store = create_populated_store(
        spark, tmp_path, 800, bucketRecords=100, broadcastBytes=5000
    )
    hits_df = store.view().filter_search(
        store.spark.sql(
            "SELECT 1 query_id, 'notes' collection_name, '{}' metadata_filter"
        ),
        k=1,
    )
    assert (values(hits_df, "id"), len(hits_df.inputFiles())) == (["r0"], 1)


def test_lookups_too_large_to_broadcast_shuffle_few_unmatched_records(
    spark, tmp_path, monkeypatch
):
    shuffled_counts = []
    salted_join = lookups.salted_join

    def spy_salted_join(lookups_df, records_df, *args):
        shuffled_counts.append(records_df.count())
        return salted_join(lookups_df, records_df, *args)

    monkeypatch.setattr(lookups, "salted_join", spy_salted_join)
    store = create_populated_store(
        spark, tmp_path, 20_000, broadcastBytes=40_000, tileRecords=100
    )
    requests = [{"ids": ["r7", f"r{10 * n}"]} for n in range(1500)]
    result_df = store.get_by_ids(calls(store.spark, "id_lookups", *requests))
    expected = [
        (n, *entry)
        for n, request in enumerate(requests)
        for entry in enumerate(request["ids"])
    ]
    assert values(result_df, "lookup_id", "pos", "id") == expected
    assert 1501 <= shuffled_counts[0] < 1600


def test_out_of_order_feed_matches_sequential_replay_across_rebucketing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upkeep, "PARTS_PER_MERGE", 2)
    store = create_populated_store(
        spark, tmp_path, 200, bucketRecords=40, broadcastBytes=0
    )
    rng = random.Random(4)
    stored_records = [
        row.asDict() | {"seq": row.seq.no} for row in store.records().collect()
    ]

    def make_change(change_no):
        (op,) = rng.choices(["upsert", "delete", "delete_where"], [80, 20, 2])
        group_json = f'{{"g": {rng.randrange(9)}}}'
        return {"change_no": change_no, "collection_name": "notes", "op": op} | {
            **{"id": f"r{rng.randrange(300)}", "page_content": "", "embedding": [0]},
            **{"metadata": group_json, "metadata_filter": group_json},
        }

    feed = [make_change(change_no) for change_no in range(200)]
    out_of_order_feed = sorted(
        feed + feed[::9], key=lambda row: row["change_no"] + rng.randrange(90)
    )
    for step in range(5):
        batch_df = calls(
            store.spark,
            "record_changes",
            *out_of_order_feed[45 * step : 45 * (step + 1)],
        )
        store.apply_changes(batch_df, load="feed", rewrite=step == 2)
    expected = sorted(
        (row["id"], row["seq"]) for row in brute_force.replay(stored_records, feed, 1)
    )
    assert values(store.records(), "id", "struct(seq.load, seq.no)") == expected
