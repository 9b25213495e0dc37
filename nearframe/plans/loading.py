"""Jobs that load texts, documents and exports into collections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearframe.functions.loads import IMPORT_LOAD
from nearframe.operators.changes import RECORD_KEYS
from nearframe.operators.embedding import Model
from nearframe.operators.ingest import given_id, source_file
from nearframe.operators.inspection import count_per_collection
from nearframe.operators.migration import validate_records
from nearframe.operators.sizing import collection_names, in_collections, spread
from nearframe.operators.skew import with_position
from nearframe.plans.workspace import Workspace
from nearframe.session import materialize
from nearframe.sources.tables import DIMENSION
from nearframe.store import collect_settings

_CONTENT_COLUMNS = [
    "collection_name",
    "given_id",
    "id",
    "page_content",
    "embedding",
    "metadata",
]
_ORIGIN_EXPRS = [
    f"IF(seq.load = {IMPORT_LOAD}, 'stored', 'added') AS origin",
    "seq.no AS seq_no",
]


def build_from_texts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Create collections from batches of texts and return the saved records.

    A batch with mismatched list lengths is quarantined in full before embedding. Texts are
    deduplicated by id, keeping the latest, and texts without an id get a generated one.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.new_store(model or workspace.model)
    store.add_texts(workspace.table("text_batches"), load="text_batches")
    records = store.records().withColumn("given_id", given_id())
    return records.selectExpr("seq.no AS batch_no", "seq.pos AS pos", *_CONTENT_COLUMNS)


def build_from_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Create collections from documents and return the saved records.

    If any document in a call has its own id, the caller-supplied ids for that call are ignored.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.new_store(model or workspace.model)
    store.add_documents(
        workspace.table("incoming_documents"), own_ids_first=True, load="documents"
    )
    records = store.records().withColumn("given_id", given_id())
    return records.selectExpr("seq.no AS doc_no", *_CONTENT_COLUMNS)


def add_texts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert batches of texts into the saved collections and return the outcome for each text.

    Each accepted text is reported with its saved id, its action (inserted or updated), and its
    embedding unless a later text superseded it.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    add_result = workspace.saved_store(workspace.model).add_texts(
        workspace.table("text_batches"), load="text_batches"
    )
    outcomes = add_result.receipts().withColumn("given_id", given_id())
    output_cols = ["collection_name", "given_id", "id", "action", "kept", "embedding"]
    return outcomes.selectExpr("seq.no AS batch_no", "seq.pos AS pos", *output_cols)


def add_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert documents into the saved collections and return all resulting records.

    A caller-supplied id overrides the document id. Only added documents are embedded and written.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.saved_store(workspace.model)
    store.add_documents(workspace.table("incoming_documents"), load="documents")
    return (
        store.records()
        .withColumn("given_id", given_id())
        .selectExpr(*_ORIGIN_EXPRS, *_CONTENT_COLUMNS)
    )


def reload_with_drop_old(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recreate the ``drop_old`` collections, load documents, and report counts per collection.

    The drop and load commit atomically, so readers never see a partially reloaded collection.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.copied_store(workspace.model)
    documents = workspace.table("incoming_documents")
    settings = workspace.table("vector_collections")
    names_to_drop = collection_names(settings.filter("drop_old"))
    # Materialize the counts now, before the files of the dropped collections are deleted.
    counts_before = materialize(
        count_per_collection({"records_before": store.records()})
    )
    add_result = store.add_documents(
        documents,
        drop_old=names_to_drop,
        settings=collect_settings(settings),
        load="documents",
    )
    workspace.note_leftovers(add_result.cleanup)
    reopened = store.reopen()
    counts = count_per_collection(
        {
            "registered": reopened.files.settings(),
            "updated": add_result.replaced.join(
                add_result.saved, RECORD_KEYS, "left_semi"
            ),
            "written": add_result.saved,
            "records_after": reopened.records(),
        }
    )
    counts = counts.join(counts_before, "collection_name", "left").fillna(0)
    return counts.withColumn("flagged", in_collections(names_to_drop)).selectExpr(
        "collection_name",
        "records_before",
        "IF(flagged, records_before, 0) AS discarded",
        "updated",
        "written - updated AS inserted",
        "records_after",
    )


def rerun_earlier_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload, delete and upsert as three named loads, retry the first two, and return all records.

    Loads must be idempotent because a scheduler may retry any unacknowledged step. The retries run
    before and after a compaction, and neither revert the upserts nor restore deleted records.
    ``id`` is null for generated ids.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.copied_store(workspace.model)
    documents = workspace.table("incoming_documents")
    settings = workspace.table("vector_collections")
    names_to_drop = collection_names(settings.filter("drop_old"))
    settings_by_name = collect_settings(settings)

    def reload_and_delete() -> None:
        store.reopen().add_documents(
            documents, drop_old=names_to_drop, settings=settings_by_name, load="reload"
        )
        store.reopen().delete(workspace.table("delete_requests"), load="deletes")

    reload_and_delete()
    store.reopen().upsert_vectors(workspace.table("record_changes"), load="upserts")
    reload_and_delete()
    store.compact()
    reload_and_delete()

    reopened = store.reopen()
    reload_numbers = [
        number for number, _ in reopened.files.catalog.loads.get("reload", [])
    ]
    load_col = F.col("seq.load")
    origin = F.when(load_col == IMPORT_LOAD, "stored").when(
        load_col.isin(reload_numbers), "added"
    )
    derived_cols = {
        "origin": origin.otherwise("upserted"),
        "seq_no": F.col("seq.no"),
        "id": given_id(),
    }
    records = reopened.records().withColumns(derived_cols)
    return records.select("origin", "seq_no", *RECORD_KEYS, "page_content", "metadata")


def sync_changed_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load documents incrementally: embed only new and changed texts, and skip unchanged ones.

    Returns the action taken for each id. Documents without an id cannot be matched and are rejected.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.saved_store(workspace.model)
    synced = store.sync_documents(
        workspace.table("incoming_documents"), load="documents"
    )
    return synced.selectExpr(*RECORD_KEYS, "seq.no AS doc_no", "action", "embedding")


def replace_source_chunks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace each resubmitted file's chunks with those of its latest call and return all records.

    This avoids leaving stale chunks behind when a source file gets shorter.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.saved_store(workspace.model)
    store.replace_sources(workspace.table("incoming_documents"), load="documents")
    records = spread(store.records()).withColumns(
        {"given_id": given_id(), "source": source_file()}
    )
    return records.selectExpr(*_ORIGIN_EXPRS, "collection_name", "given_id", "source")


def save_and_reopen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import an export into a store and read it back with each record's position in its collection.

    Records with an invalid vector are quarantined; empty collections stay registered.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    accepted, rejected = validate_records(workspace.records(), DIMENSION)
    workspace.set_aside("records", rejected)
    store = workspace.new_store()
    store.import_records(accepted, workspace.table("vector_collections"))
    records = store.reopen().records().withColumn("record_no", F.col("seq.no"))
    numbered_records = with_position(records, ["collection_name"], ["record_no"])
    return numbered_records.select(
        *RECORD_KEYS, "pos", "page_content", "embedding", "metadata"
    )
