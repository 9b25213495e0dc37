"""Jobs that delete records and collections."""

from pyspark.sql import DataFrame, SparkSession

from nearframe.functions.loads import IMPORT_LOAD, feed_sequence_number
from nearframe.operators.changes import RECORD_KEYS, validate_changes
from nearframe.operators.filters import with_match_counts
from nearframe.operators.inspection import count_per_collection
from nearframe.operators.nearest import DOCUMENT_COLUMNS
from nearframe.operators.sizing import collection_names
from nearframe.operators.skew import salted_lookup
from nearframe.plans.workspace import Workspace
from nearframe.session import materialize
from nearframe.sources.tables import DIMENSION, deduplicate_calls, create_local_df
from nearframe.store import VectorStore

# Compare texts by digest so that reports do not retain a copy of the purged content.
_TEXT_DIGEST = "unhex(sha2(page_content, 256)) AS text_digest"


def apply_delete_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply delete requests in order and report the removed and remaining counts for each.

    A request specifies ids, a filter, or neither (delete all). Requests with both, or with a
    filter that is not a JSON object, are quarantined. Collections that lose records are rewritten.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return (
        workspace.saved_store()
        .delete(workspace.table("delete_requests"), rewrite=True)
        .report()
    )


def delete_by_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete records by id, rewrite the affected collections, and return the remaining records."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.saved_store()
    requests = workspace.table("delete_requests").filter(
        "ids IS NOT NULL AND metadata_filter IS NULL"
    )
    store.delete(requests, rewrite=True)
    return store.records().selectExpr("seq.no AS record_no", *RECORD_KEYS)


def delete_by_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete records that match any requested filter and return the remaining records."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.saved_store()
    requests = workspace.table("delete_requests").filter(
        "ids IS NULL AND metadata_filter IS NOT NULL"
    )
    store.delete(requests, rewrite=True)
    return store.records().selectExpr("seq.no AS record_no", *RECORD_KEYS, "metadata")


def filter_match_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dry-run each filter delete and report the count and share of its collection that match."""
    workspace = Workspace(spark, data_dir, out_dir)
    requests = workspace.calls("delete_requests", "ids", "metadata_filter").filter(
        "ids IS NULL"
    )
    return with_match_counts(requests, workspace.records()).select(
        "request_no",
        "collection_name",
        "matches",
        "collection_records",
        "share",
        "first_id",
    )


def clear_collections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Truncate the collections that have a delete-all request, preserving their settings.

    Only the catalog changes, so the cost does not depend on the size of the collections.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.copied_store()
    records_before = store.records()
    requests = workspace.table("delete_requests").filter(
        "ids IS NULL AND metadata_filter IS NULL"
    )
    store.clear(collection_names(requests))
    reopened = store.reopen()
    counts = count_per_collection(
        {
            "requests": requests,
            "records_before": records_before,
            "records_after": reopened.records(),
        }
    )
    report = reopened.files.settings().join(counts, "collection_name", "left").fillna(0)
    return report.selectExpr(
        "collection_name",
        "requests > 0 AS cleared",
        "metric",
        "records_before",
        "records_after",
    )


def drop_collections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the change feed's drop operations and report status and counts per collection."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.copied_store()
    drops = workspace.table("record_changes").filter("op = 'drop'")
    workspace.note_leftovers(store.drop(collection_names(drops)))
    counts = count_per_collection(
        {
            "registered": workspace.table("vector_collections"),
            "drops": drops,
            "records_before": workspace.records(),
            "records_after": store.reopen().records(),
        }
    )
    status_expr = """CASE WHEN drops = 0 THEN 'kept'
        WHEN registered + records_before > 0 THEN 'dropped' ELSE 'absent' END"""
    return counts.selectExpr(
        "collection_name",
        f"{status_expr} AS status",
        "records_before - records_after AS records_removed",
        "records_after",
    )


def add_delete_then_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add documents, apply deletes, then run id lookups, reopening the store between steps.

    ``doc_no`` identifies the source document of a record and is null for pre-existing records.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.saved_store(workspace.model)
    store.reopen().add_documents(
        workspace.table("incoming_documents"), load="documents"
    )
    store.reopen().delete(workspace.table("delete_requests"), load="deletes")
    matches = store.reopen().get_by_ids(
        workspace.table("id_lookups"), ["seq", *DOCUMENT_COLUMNS]
    )
    return matches.select(
        "lookup_id", "id", feed_sequence_number().alias("doc_no"), *DOCUMENT_COLUMNS
    )


def purge_deleted_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Purge superseded and deleted versions from all files of an indexed store and report each.

    ``request_no`` is the first request that deleted a version's id, or null if the id still exists.
    ``text_copies`` counts the versions with the same text that remain in any file after the purge.
    Also writes each collection's size in bytes before and after. Results that depend on the old
    files are persisted before the purge, so a restart in the same directory yields the same report.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.copied_store()
    purged = workspace.published("purged")
    dead_versions = None
    if purged is None:
        removals, dead_versions = _apply_upserts_and_deletes(workspace, store)
        versions = dead_versions.drop("part").distinct()
        purged = workspace.publish(
            "purged", salted_lookup(versions, removals, RECORD_KEYS, "seq", "left")
        )
    bytes_before = workspace.published("bytes_before") or workspace.publish(
        "bytes_before", _get_collection_bytes(store, "before")
    )
    workspace.note_leftovers(store.purge(preview=dead_versions))
    workspace.publish(
        "bytes_on_disk",
        bytes_before.join(_get_collection_bytes(store, "after"), "collection_name"),
    )

    remaining = (
        store.files.saved_versions()
        .selectExpr(*RECORD_KEYS, "seq", _TEXT_DIGEST)
        .distinct()
    )
    digest_counts = remaining.groupBy("text_digest").count()
    return salted_lookup(
        purged, digest_counts, ["text_digest"], "seq", "left"
    ).selectExpr(
        f"IF(seq.load = {IMPORT_LOAD}, 'stored', 'upserted') AS origin",
        "seq.no AS seq_no",
        *RECORD_KEYS,
        "request_no",
        "zeroifnull(count) AS text_copies",
    )


def _apply_upserts_and_deletes(
    workspace: Workspace, store: VectorStore
) -> tuple[DataFrame, DataFrame]:
    """Index the store and commit all upserts and deletes.

    Returns the deleted ids and the superseded or deleted versions, each computed only once.
    """
    store.index()
    upserts = validate_changes(
        workspace.table("record_changes").filter("op = 'upsert'"), DIMENSION
    )
    workspace.set_aside("upserts", upserts.rejected.select("change_no", "reason"))
    store.apply_changes(deduplicate_calls(upserts.accepted), load="upserts")
    requests = workspace.table("delete_requests")
    previous_removals = workspace.published("removals")
    removals = previous_removals or workspace.publish(
        "removals", store.would_delete(requests)
    )
    # Don't reuse a previous run's removals as the preview: the store may have changed since.
    store.delete(
        requests, load="deletes", preview=None if previous_removals else removals
    )
    dead_versions = store.dead_versions().selectExpr(
        *RECORD_KEYS, "seq", "part", _TEXT_DIGEST
    )
    return removals, materialize(dead_versions)


def _get_collection_bytes(store: VectorStore, suffix: str) -> DataFrame:
    sizes = store.bytes_on_disk().items()
    rows = [{"collection_name": name, f"bytes_{suffix}": size} for name, size in sizes]
    return create_local_df(
        store.spark, rows, f"collection_name string, bytes_{suffix} bigint"
    )
