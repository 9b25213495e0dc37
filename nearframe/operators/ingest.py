"""Transform requests that add documents or text batches into records ready for embedding.

Both request types are first normalized to *entries*: one row per text, with its
``collection_name``, resolved ``id``, ``id_generated``, ``seq``, ``page_content`` and ``metadata``.
Entries that share an id are deduplicated by keeping the latest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearframe import defaults
from nearframe.functions.loads import Load
from nearframe.functions.metadata import (
    is_json_object,
    coalesce_empty_object,
    get_string_field,
)
from nearframe.operators.changes import RECORD_KEYS
from nearframe.operators.embedding import Model, embed_documents
from nearframe.operators.filters import matches, with_signature
from nearframe.operators.screening import ValidationResult, screen
from nearframe.operators.sizing import broadcast_if_small
from nearframe.operators.skew import get_latest_per_key
from nearframe.session import materialize

SOURCE_KEYS = ["collection_name", "source"]

_COLLECTION_NAME_EXPR = f"coalesce(collection_name, '{defaults.COLLECTION}')"
_HAS_TEXTS = "array_size(texts) > 0"
_BATCH_ERROR_EXPR = """CASE
    WHEN array_size(ids) != array_size(texts) THEN 'ids_length'
    WHEN array_size(metadatas) NOT IN (0, array_size(texts)) THEN 'metadatas_length'
    WHEN exists(texts, text -> text IS NULL) THEN 'null_text' END"""


def given_id() -> Column:
    """Return a record's user-supplied id, or null if the id was generated."""
    return F.expr("IF(id_generated, NULL, id)")


def source_file() -> Column:
    """Extract a chunk's source file from its metadata."""
    return get_string_field("metadata", "source")


def validate_documents(
    documents: DataFrame, *, need_id: bool = False, need_source: bool = False
) -> ValidationResult:
    """Reject documents with null text or with metadata that is not a JSON object.

    Only ``doc_no`` and ``page_content`` are required; other string columns default to null.
    Metadata may also be a struct, map or variant, in which case it is serialized to JSON.
    ``need_source`` also rejects documents whose ``source`` column is null.
    """
    missing_columns = {"collection_name", "id", "caller_id", "metadata"}.difference(
        documents.columns
    )
    documents = documents.selectExpr(
        "*", *(f"string(NULL) AS {name}" for name in sorted(missing_columns))
    )
    if dict(documents.dtypes)["metadata"] != "string":
        documents = documents.withColumn("metadata", F.to_json("metadata"))
    # Skip reparsing metadata from which a source has already been extracted.
    needs_validation = "metadata IS NOT NULL" + (
        " AND source IS NULL" if need_source else ""
    )
    has_invalid_metadata = F.expr(needs_validation) & ~is_json_object("metadata")
    reason = F.when(F.isnull("page_content"), "missing_text").when(
        has_invalid_metadata, "bad_metadata"
    )
    if need_id:
        reason = reason.when(F.expr("id IS NULL AND caller_id IS NULL"), "missing_id")
    if need_source:
        reason = reason.when(F.isnull("source"), "missing_source")
    return screen(
        documents.withColumn("collection_name", F.expr(_COLLECTION_NAME_EXPR)),
        reason,
        "doc_no",
    )


def build_document_entries(
    documents: DataFrame, load: Load, *, own_ids_first: bool = False
) -> DataFrame:
    """Build entries from validated documents.

    ``caller_id`` takes precedence over a document's own ``id``. With ``own_ids_first``, used when
    building a collection, ``caller_id`` is ignored for any request in which a document has an ``id``.
    """
    id_expr = "coalesce(caller_id, id)"
    if own_ids_first:
        requests_with_ids = documents.filter("id IS NOT NULL").selectExpr(
            "call_no", "true AS has_ids"
        )
        documents = documents.join(
            broadcast_if_small(requests_with_ids.distinct()), "call_no", "left"
        )
        id_expr = "IF(has_ids, id, caller_id)"
    return _build_entries(
        documents.selectExpr("*", f"{id_expr} AS given_id", "0 AS pos"), "doc_no", load
    )


def drop_empty_batches(batches: DataFrame) -> DataFrame:
    """Drop batches without texts, which are no-ops rather than errors."""
    return batches.filter(_HAS_TEXTS)


def split_valid_text_batches(batches: DataFrame) -> ValidationResult:
    """Validate non-empty batches, rejecting any with mismatched list lengths or a null text."""
    batches_with_collection = batches.withColumn(
        "collection_name", F.expr(_COLLECTION_NAME_EXPR)
    )
    return screen(batches_with_collection, F.expr(_BATCH_ERROR_EXPR), "batch_no")


def build_text_entries(batches: DataFrame, load: Load) -> DataFrame:
    """Build entries from validated batches by zipping their lists by position."""
    texts = (
        batches.selectExpr(
            "batch_no",
            "collection_name",
            "texts",
            "coalesce(ids, array()) AS ids",
            "coalesce(metadatas, array()) AS metadatas",
        )
        .selectExpr(
            "batch_no",
            "collection_name",
            "posexplode(arrays_zip(texts, ids, metadatas))",
        )
        .selectExpr(
            "*",
            "col.texts AS page_content",
            "col.ids AS given_id",
            "col.metadatas AS metadata",
        )
    )
    return _build_entries(texts, "batch_no", load)


def audit_text_batches(batches: DataFrame) -> DataFrame:
    """Report each batch's delivery count, validation status, and missing and duplicate id counts."""
    checks = batches.selectExpr(
        "batch_no",
        "zeroifnull(array_size(texts)) AS n_texts",
        f"IF({_HAS_TEXTS}, coalesce({_BATCH_ERROR_EXPR}, 'ok'), 'empty') AS status",
        "coalesce(array_compact(ids), array()) AS ids",
    ).selectExpr(
        "batch_no",
        "n_texts",
        "status",
        "IF(status = 'ok', n_texts - size(ids), NULL) AS missing_ids",
        "IF(status = 'ok', size(ids) - size(array_distinct(ids)), NULL) AS repeated_ids",
    )
    delivery_counts = checks.groupBy(*checks.columns).agg(
        F.expr("count(*) AS deliveries")
    )
    return delivery_counts.select("batch_no", "deliveries", *checks.columns[1:])


def embed_latest_entries(entries: DataFrame, model: Model) -> DataFrame:
    """Embed the latest entry for each record key. Superseded entries are never embedded."""
    return embed_documents(get_latest_per_key(entries, RECORD_KEYS), model)


def build_entry_receipts(
    entries: DataFrame, existing_records: DataFrame, written_records: DataFrame
) -> DataFrame:
    """Report each entry's upsert action, ``inserted`` or ``updated``, and whether it was ``kept``.

    ``existing_records`` is the state before the load and ``written_records`` is the load's output.
    Kept entries include their stored ``embedding``.
    """
    entries = entries.select(*RECORD_KEYS, "id_generated", "seq").distinct()
    inserts = (
        entries.groupBy(*RECORD_KEYS)
        .agg(F.expr("min(seq) AS seq"))
        .join(existing_records, RECORD_KEYS, "left_anti")
        .selectExpr("seq", "'inserted' AS action")
    )
    # Join back on seq, which is unique, to avoid skew from hot ids.
    return (
        entries.join(inserts, "seq", "left")
        .join(
            written_records.selectExpr("seq", "true AS kept", "embedding"),
            "seq",
            "left",
        )
        .fillna({"action": "updated", "kept": False})
    )


def sync_with_stored(
    entries: DataFrame, stored_records: DataFrame, model: Model
) -> DataFrame:
    """Compare each id's latest entry with its stored record, embedding only new or changed texts.

    ``action`` is ``new``, ``text_changed``, ``metadata_changed`` or ``unchanged``. The last two
    reuse the stored vector.
    """
    old_records = stored_records.selectExpr(
        *RECORD_KEYS, "struct(page_content, embedding, metadata) AS old"
    )
    action_expr = """CASE
        WHEN old IS NULL THEN 'new'
        WHEN old.page_content != page_content THEN 'text_changed'
        WHEN old.metadata != metadata THEN 'metadata_changed'
        ELSE 'unchanged' END"""
    diff = (
        get_latest_per_key(entries, RECORD_KEYS)
        .join(old_records, RECORD_KEYS, "left")
        .selectExpr(
            *entries.columns,
            f"{action_expr} AS action",
            "nullif(page_content, old.page_content) AS new_text",
            "old.embedding AS old_embedding",
        )
    )
    return (
        embed_documents(diff, model, "new_text")
        .withColumn("embedding", F.expr("nvl2(new_text, embedding, old_embedding)"))
        .drop("new_text", "old_embedding")
    )


def get_latest_chunks(chunks: DataFrame) -> DataFrame:
    """Return the validated chunks from the latest request for each ``source`` file."""
    latest_requests = chunks.groupBy(*SOURCE_KEYS).agg(
        F.expr("max(call_no) AS call_no")
    )
    return chunks.join(
        broadcast_if_small(latest_requests), [*SOURCE_KEYS, "call_no"], "left_semi"
    )


def find_stale_chunks(stored_records: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the ``collection_name, id`` of stored records whose source file appears in ``chunks``.

    Each file becomes a metadata filter, which is pushed down if ``source`` is stored as a column.
    """
    filter_expr = "to_json(map('source', source)) AS metadata_filter"
    source_filters = (
        chunks.select(*SOURCE_KEYS)
        .distinct()
        .selectExpr("collection_name", filter_expr)
    )
    return matches(stored_records, with_signature(source_filters), ["id"]).select(
        *RECORD_KEYS
    )


def _build_entries(texts: DataFrame, sequence_col: str, load: Load) -> DataFrame:
    return texts.select(
        "collection_name",
        F.coalesce("given_id", load.fresh_id(sequence_col, "pos")).alias("id"),
        load.seq(sequence_col, "pos").alias("seq"),
        "page_content",
        coalesce_empty_object().alias("metadata"),
        F.isnull("given_id").alias("id_generated"),
    )
