"""Streaming jobs that write to a store.

Each row's position in the feed becomes its ``seq``, and readers keep the row with the highest
``seq``. Late and duplicate rows therefore need no watermark or state, and the cost of a micro-batch
depends only on its own size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearframe.operators.changes import validate_changes
from nearframe.operators.ingest import (
    build_document_entries,
    embed_latest_entries,
    validate_documents,
)
from nearframe.store import VectorStore
from nearframe.streaming.runner import StreamRun


def ingest_documents(
    documents: DataFrame, store: VectorStore, run: StreamRun
) -> StreamingQuery:
    """Embed and upsert a document stream, writing invalid rows to the run's ``rejected_writes``."""
    return run.start(
        documents, lambda df, batch_id: commit_document_batch(df, batch_id, store, run)
    )


def ingest_changes(
    change_feed: DataFrame, store: VectorStore, run: StreamRun
) -> StreamingQuery:
    """Apply a streaming change feed, writing invalid rows to the run's ``rejected_writes``."""
    return run.start(
        change_feed, lambda df, batch_id: commit_change_batch(df, batch_id, store, run)
    )


def commit_document_batch(
    documents: DataFrame, batch_id: int, store: VectorStore, run: StreamRun
) -> None:
    """Commit one micro-batch of documents."""
    accepted, rejected = validate_documents(documents)
    entries = build_document_entries(accepted, store.files.begin_load(run.load_name))
    upserts = embed_latest_entries(entries, store.embedder).withColumn(
        "op", F.lit("upsert")
    )
    _commit(upserts, rejected, batch_id, store, run)


def commit_change_batch(
    changes: DataFrame, batch_id: int, store: VectorStore, run: StreamRun
) -> None:
    """Commit one micro-batch of changes."""
    accepted, rejected = validate_changes(changes, store.dimension)
    seq = store.files.begin_load(run.load_name).seq("change_no")
    _commit(accepted.withColumn("seq", seq), rejected, batch_id, store, run)


def _commit(
    changes: DataFrame,
    rejected: DataFrame,
    batch_id: int,
    store: VectorStore,
    run: StreamRun,
) -> None:
    # The quarantine is written last and acts as the batch's commit marker. After a failure just
    # before it, the retry appends the same changes again, which has no visible effect on readers.
    quarantine = run.output("rejected_writes")
    if not quarantine.has(batch_id):
        store.files.append(changes, store.files.begin_load(run.load_name))
        quarantine.write(rejected, batch_id)
    if run.release_is_due():
        store.release(grace=run.release_after)
