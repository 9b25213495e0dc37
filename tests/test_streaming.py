"""Tests that streams recover from restarts and tolerate late, duplicate and replayed rows."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from nearframe import Collection, Retriever, VectorStore
from nearframe.sources import upkeep
from nearframe.sources.tables import SCHEMAS
from nearframe.streaming import ingest, monitoring, runner, serving
from nearframe.streaming.runner import StreamRun, read_parquet_stream
from tests.models import LengthModel
from tests.support import calls, values


class CrashingRun(StreamRun):
    """Fails after processing a micro-batch but before Spark commits it, forcing a replay."""

    def start(self, stream, handle):
        def handle_and_crash(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise RuntimeError("stopped")

        return super().start(stream, handle_and_crash)


@pytest.fixture
def store(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path / "store"), LengthModel())
    Collection.from_texts(store, ["x", "xxxx"], ids=["one", "four"], name="notes")
    return store


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that streams two batches, crashing after the first, and returns the run."""

    def run_with_restart(table, start_query, first_batch, second_batch):
        feed_dir = str(tmp_path / "feed")
        run_dir = str(tmp_path / "stream")
        calls(spark, table, *first_batch).coalesce(1).write.parquet(feed_dir)
        stream = read_parquet_stream(spark, feed_dir, SCHEMAS[table])
        with pytest.raises(StreamingQueryException, match="stopped"):
            start_query(stream, CrashingRun(spark, run_dir)).awaitTermination()
        calls(spark, table, *second_batch).coalesce(1).write.mode("append").parquet(
            feed_dir
        )
        run = StreamRun(spark, run_dir)
        start_query(stream, run).awaitTermination()
        return run

    return run_with_restart


@pytest.mark.parametrize("hours", [0, 1])
def test_stream_deletes_merged_parts_after_retention_period(
    store, tmp_path, monkeypatch, hours
):
    monkeypatch.setattr(upkeep, "PARTS_PER_MERGE", 2)
    run = StreamRun(
        store.spark, str(tmp_path / "stream"), release_after=timedelta(hours=hours)
    )
    for change_no, id_ in enumerate(["one", "unknown"]):
        change = {"change_no": change_no, "op": "delete", "id": id_}
        changes_df = calls(store.spark, "record_changes", change)
        changes_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
    stream = read_parquet_stream(
        store.spark, str(tmp_path / "feed"), SCHEMAS["record_changes"], 1
    )
    ingest.ingest_changes(stream, store, run).awaitTermination()
    assert len(store.files.unused_parts()) == 2 * hours
    assert values(store.records(), "id") == ["four"]


def test_documents_are_written_exactly_once_and_stale_versions_are_ignored(
    store, deliver
):
    doc_without_id = {"doc_no": 1, "page_content": "no id"}
    newer, older = ({"doc_no": n, "id": "a", "page_content": f"v{n}"} for n in (9, 2))
    run = deliver(
        "incoming_documents",
        lambda stream, run: ingest.ingest_documents(stream, store.reopen(), run),
        [doc_without_id, newer, {"doc_no": 3}],
        [doc_without_id, older],
    )
    assert values(store.records(), "page_content") == ["no id", "v9", "x", "xxxx"]
    rejected_df = run.output("rejected_writes").read_all()
    assert values(rejected_df, "doc_no", "reason") == [(3, "missing_text")]


def test_late_changes_apply_in_sequence_order(store, deliver):
    upsert = {
        "op": "upsert",
        "page_content": "new",
        "embedding": [0, 0],
        "metadata": '{"g": 1}',
    }
    filter_delete = {
        "change_no": 5,
        "op": "delete_where",
        "metadata_filter": '{"g": 1}',
    }
    deliver(
        "record_changes",
        lambda stream, run: ingest.ingest_changes(stream, store.reopen(), run),
        [filter_delete, {"change_no": 6, "id": "after", **upsert}],
        [filter_delete, {"change_no": 4, "id": "one", **upsert}],
    )
    assert values(store.records(), "id") == ["after", "four"]


def test_vector_queries_are_answered_exactly_once_with_on_disk_state(
    store, deliver, monkeypatch
):
    monkeypatch.setattr(runner, "is_single_machine", lambda spark: False)
    near_one, near_four = ({"query_id": n, "embedding": [1, n], "k": 1} for n in (1, 4))
    run = deliver(
        "vector_queries",
        lambda stream, run: serving.serve_vector_queries(stream, store, run),
        [near_one, near_one, {"query_id": 2, "embedding": []}],
        [near_one, near_four],
    )
    assert values(run.output("answers").read_all(), "query_id", "id") == [
        (1, "one"),
        (4, "four"),
    ]
    assert values(run.output("rejected_queries").read_all(), "reason") == [
        "vector_wrong_length"
    ]
    assert any(Path(run.folder.path).rglob("*.changelog"))


def test_approximate_stream_indexes_only_queried_collections_and_sees_new_writes(
    store, tmp_path
):
    def serve(*queries):
        calls(store.spark, "vector_queries", *queries).write.mode("append").parquet(
            feed_dir
        )
        stream = read_parquet_stream(store.spark, feed_dir, SCHEMAS["vector_queries"])
        serving.serve_vector_queries(
            stream, store, run, approximate=True
        ).awaitTermination()

    feed_dir = str(tmp_path / "feed")
    run = StreamRun(store.spark, str(tmp_path / "stream"))
    Collection.from_texts(store, ["x"], name="unasked")
    base_query = {"embedding": [1, 6], "k": 1}
    serve({"query_id": 0, "collection_name": "unknown", **base_query})
    serve({"query_id": 1, **base_query})
    Collection(store, "notes").add_texts(["xxxxxx"], ids=["six"])
    serve({"query_id": 1, **base_query}, {"query_id": 2, **base_query})
    assert values(run.output("answers").read_all(), "query_id", "id") == [
        (1, "four"),
        (2, "six"),
    ]
    assert list(tmp_path.glob("store/index/*/collection=notes-*/part=added-*"))
    assert not list(tmp_path.glob("store/index/*/collection=unasked-*"))


@pytest.mark.parametrize(
    ("window", "passed"), [("1 day", [1, 2, 3]), ("1 millisecond", [1, 1, 2, 3])]
)
def test_dedup_state_expires_and_late_queries_are_not_dropped(
    spark, tmp_path, window, passed
):
    feed_dir = str(tmp_path / "feed")
    for year, query_id in zip(range(2030, 2000, -1), [1, 2, 3, 1]):
        query = {"query_id": query_id, "asked_at": datetime(year, 1, 1, tzinfo=UTC)}
        calls(spark, "text_queries", query, query).coalesce(1).write.mode(
            "append"
        ).parquet(feed_dir)
    run = StreamRun(spark, str(tmp_path / "stream"), redelivery_window=window)
    stream = read_parquet_stream(
        spark, feed_dir, SCHEMAS["text_queries"], files_per_batch=1
    )
    run.start_logged(
        serving.deduplicate_queries(stream, run), lambda *_: None
    ).awaitTermination()
    assert values(run.output("received").read_all(), "query_id") == passed


def test_retriever_queries_are_answered_exactly_once(store, deliver):
    short_query, long_query = ({"query_id": n, "query_text": "x" * n} for n in (1, 4))
    run = deliver(
        "text_queries",
        lambda stream, run: serving.serve_retriever(stream, Retriever(store, k=1), run),
        [short_query],
        [short_query, long_query],
    )
    assert values(run.output("answers").read_all(), "query_id", "id") == [
        (1, "one"),
        (4, "four"),
    ]


def test_standing_query_is_refreshed_when_top_hit_embedding_changes(
    spark, store, deliver
):
    queries_df = calls(
        spark, "vector_queries", *({"embedding": [1, y], "k": 1} for y in (0, 6))
    )
    upsert = {"op": "upsert", "page_content": "new"}
    top_hit_update = {"change_no": 2, "id": "one", "embedding": [1, 6], **upsert}
    run = deliver(
        "record_changes",
        lambda stream, run: monitoring.maintain_standing_queries(
            stream, queries_df, store, run
        ),
        [{"change_no": 1, "id": "far", "embedding": [1, 90], **upsert}],
        [top_hit_update],
    )
    results_df = run.output("results").read_latest()
    assert values(results_df, "query_id", "id") == [(0, "four"), (1, "one")]


def test_stream_retains_only_latest_input_and_state_batches(spark, store, tmp_path):
    feed_dir = str(tmp_path / "feed")
    event_time = {"asked_at": datetime(2030, 1, 1, tzinfo=UTC)}
    log = calls(
        spark,
        "text_queries",
        *({"query_text": text, **event_time} for text in ("x", "xx")),
    )
    log.write.option("maxRecordsPerFile", 1).parquet(feed_dir)
    stream = read_parquet_stream(
        spark, feed_dir, SCHEMAS["text_queries"], files_per_batch=1
    )
    run = StreamRun(spark, str(tmp_path / "stream"), batches_kept=1)
    monitoring.monitor_search_health(stream, store, run).awaitTermination()
    (latest_batch_id,) = run.output("received").batches()
    assert latest_batch_id > 0 and run.output("daily").batches() == [latest_batch_id]
    assert values(run.output("daily").read_latest(), "queries") == [2]


def test_late_queries_are_counted_once_by_event_date(store, deliver):
    def make_query(query_id, day, text):
        event_time = datetime(2030, 1, day, 23, 59, tzinfo=UTC)
        return {"query_id": query_id, "query_text": text, "asked_at": event_time}

    run = deliver(
        "text_queries",
        lambda stream, run: monitoring.monitor_search_health(stream, store, run),
        [make_query(1, 1, "x"), make_query(2, 20, None)],
        [make_query(1, 1, "x"), make_query(3, 1, None)],
    )
    daily_df = run.output("daily").read_latest()
    assert values(daily_df, "asked_on", "queries", "unanswered", "mean_best_score") == [
        (date(2030, 1, 1), 2, 1, 1.0),
        (date(2030, 1, 20), 1, 1, None),
    ]
