"""Jobs that process the change feed, whose upserts include precomputed vectors."""

from pyspark.sql import DataFrame, SparkSession

from nearframe import defaults
from nearframe.functions.loads import feed_sequence_number
from nearframe.functions.vectors import relevance_score
from nearframe.operators import changes
from nearframe.operators.changes import RECORD_KEYS
from nearframe.operators.inspection import build_compaction_report, count_per_collection
from nearframe.operators.nearest import nearest
from nearframe.operators.options import with_defaults
from nearframe.plans.workspace import Workspace
from nearframe.sources.tables import DIMENSION, create_local_df


def upsert_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the feed's upserts, overwriting text, vector and metadata, and return all records."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.saved_store()
    store.upsert_vectors(workspace.table("record_changes"), load="changes")
    return with_change_numbers(store.records())


def upsert_in_small_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 6
) -> DataFrame:
    """Apply the feed's upserts to bucketed collections in incremental loads and return all records.

    Each load writes only its own rows, and a bucket is rewritten only once much of it has changed.
    Also writes each collection's live record count and on-disk row count.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.copied_store()
    feed = workspace.table("record_changes")
    first, last = feed.selectExpr("min(change_no)", "max(change_no)").first()
    step = 1 if first is None else (last - first) // loads + 1
    for start in () if first is None else range(first, last + 1, step):
        batch = feed.filter(f"change_no BETWEEN {start} AND {start + step - 1}")
        store.upsert_vectors(batch, load=f"changes-from-{start}")
    dfs_to_count = {
        "records": store.records(),
        "rows_on_disk": store.files.saved_versions(),
    }
    workspace.publish("rows_on_disk", count_per_collection(dfs_to_count))
    return with_change_numbers(store.records())


def replay_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the entire change feed to the saved collections and return all records."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.saved_store()
    store.apply_changes(workspace.table("record_changes"), rewrite=True, load="changes")
    return with_change_numbers(store.records())


def compact_collections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact each collection's snapshot and changes into one snapshot and report the savings.

    ``entries_before`` counts every change received, including quarantined ones.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.saved_store()
    store.apply_changes(workspace.table("record_changes"), load="changes")
    store.compact()
    entries = workspace.records().unionByName(
        workspace.calls("record_changes"), allowMissingColumns=True
    )
    return build_compaction_report(entries, store.records())


def seal_finished_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the feed, seal the store so that only live records remain, and return those records.

    The feed is then replayed, which is a no-op even though its tombstones have been purged.
    Also writes each collection's size on disk before and after sealing.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.saved_store()
    feed = workspace.table("record_changes")
    store.apply_changes(feed, rewrite=True, load="changes")
    bytes_before = store.bytes_on_disk()
    store.seal()
    workspace.note_leftovers(store.release())
    sizes = [
        {
            "collection_name": name,
            "bytes_before": bytes_before[name],
            "bytes_after": size,
        }
        for name, size in store.bytes_on_disk().items()
    ]
    schema = "collection_name string, bytes_before bigint, bytes_after bigint"
    workspace.publish("bytes_on_disk", create_local_df(spark, sizes, schema))
    store.reopen().apply_changes(feed, load="changes")
    return with_change_numbers(store.records())


def net_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the minimal upserts and deletes needed to sync a replica of the stored records."""
    workspace = Workspace(spark, data_dir, out_dir)
    records, feed = workspace.records_and_changes()
    diff = changes.net_changes(records, feed.accepted).withColumn(
        "change_no", feed_sequence_number()
    )
    return workspace.publish("net_changes", diff.drop("seq")).select(
        *RECORD_KEYS, "action", "change_no"
    )


def search_as_of(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a point-in-time search for each query as of its ``asked_at`` timestamp.

    The feed is not replayed per query. Each record version gets a validity interval, and a single
    search compares each query with the versions that were valid at its timestamp.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    records, feed = workspace.records_and_changes()
    versions = changes.build_version_history(
        records.drop("page_content"), feed.accepted
    )
    queries = workspace.calls(
        "vector_queries", "embedding", "k", "unix_micros(asked_at) AS as_of"
    )
    return to_scored_versions(
        nearest(with_defaults(queries, k=defaults.K), versions, DIMENSION)
    )


def with_change_numbers(records: DataFrame) -> DataFrame:
    """Return full records with the ``change_no`` that wrote them, or null if unchanged."""
    change_no = feed_sequence_number().alias("change_no")
    return records.select(
        *RECORD_KEYS, change_no, "page_content", "embedding", "metadata"
    )


def to_scored_versions(hits: DataFrame) -> DataFrame:
    """Return hits with their relevance score and the ``change_no`` of the matched version."""
    change_no = feed_sequence_number().alias("change_no")
    return hits.select(
        "query_id", "rank", "id", change_no, relevance_score().alias("score")
    )
