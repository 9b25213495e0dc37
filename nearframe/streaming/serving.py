"""Streaming jobs that answer queries, writing to the run's ``answers`` and ``rejected_queries``.

Late queries are never dropped. Query ids are kept in on-disk streaming state for deduplication,
either indefinitely or for the run's ``redelivery_window``.

With ``approximate``, each micro-batch incrementally updates the indexes of only the collections it
queries, and reads only the cells that its queries probe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearframe.functions.loads import feed_sequence_number
from nearframe.operators.changes import RECORD_KEYS
from nearframe.operators.nearest import DOCUMENT_COLUMNS
from nearframe.operators.options import validate_vector_queries
from nearframe.operators.sizing import collection_names, in_collections
from nearframe.retriever import ViewProvider, Retriever
from nearframe.store import VectorStore
from nearframe.streaming.ingest import commit_document_batch
from nearframe.streaming.runner import StreamRun
from nearframe.view import StoreView


def deduplicate_queries(queries: DataFrame, run: StreamRun) -> DataFrame:
    """Deduplicate the stream by ``query_id``."""
    if run.redelivery_window is None:
        return queries.dropDuplicates(["query_id"])
    # Base the watermark on processing time so that no row can be dropped as late.
    return (
        queries.withColumn("_received_at", F.current_timestamp())
        .withWatermark("_received_at", run.redelivery_window)
        .dropDuplicatesWithinWatermark(["query_id"])
        .drop("_received_at")
    )


def serve_vector_queries(
    queries: DataFrame,
    store: ViewProvider,
    run: StreamRun,
    *,
    approximate: bool = False,
) -> StreamingQuery:
    """Answer each vector query once with its nearest neighbors and their scores."""
    if approximate and not isinstance(store, VectorStore):
        raise TypeError(
            "Only a VectorStore keeps an index current; give a view its own index."
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        view = _get_search_view(batch_df, store, approximate)
        accepted, rejected = validate_vector_queries(batch_df, view.dimension)
        run.output("rejected_queries").write(rejected, batch_id)
        hits = view.similarity_search(
            _select_query_columns(accepted, "embedding", "asked_at"), columns=()
        )
        answers = hits.select("query_id", "rank", "id", "score", "asked_at")
        run.output("answers").write(answers, batch_id)

    return run.start_logged(deduplicate_queries(queries, run), process_batch)


def serve_retriever(
    requests: DataFrame, retriever: Retriever, run: StreamRun
) -> StreamingQuery:
    """Answer each retriever request once, using the search type of its profile."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = retriever.screen(batch_df)
        run.output("rejected_queries").write(validated.rejected, batch_id)
        run.output("answers").write(retriever.answer(validated, columns=()), batch_id)

    return run.start_logged(deduplicate_queries(requests, run), process_batch)


def serve_while_ingesting(
    documents: DataFrame,
    queries: DataFrame,
    store: VectorStore,
    run: StreamRun,
    *,
    approximate: bool = False,
) -> StreamingQuery:
    """Ingest documents and answer text queries in one stream.

    Each micro-batch commits its documents before running its queries against the store, so a query
    sees every document from the same or an earlier batch. ``doc_no`` identifies the source document
    of a hit, and is null for pre-existing records.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_document_batch(
            batch_df.filter("document IS NOT NULL").select("document.*"),
            batch_id,
            store,
            run,
        )
        batch_queries = batch_df.filter("query IS NOT NULL").select("query.*")
        rejected = batch_queries.filter("query_text IS NULL").selectExpr(
            "*", "'missing_text' AS reason"
        )
        run.output("rejected_queries").write(rejected, batch_id)
        hits = _get_search_view(batch_queries, store, approximate).similarity_search(
            _select_query_columns(batch_queries, "query_text")
        )
        doc_no = feed_sequence_number().alias("doc_no")
        answers = hits.select(
            "query_id", "rank", *RECORD_KEYS, doc_no, *DOCUMENT_COLUMNS, "score"
        )
        run.output("answers").write(answers, batch_id)

    combined_stream = documents.selectExpr("struct(*) AS document").unionByName(
        deduplicate_queries(queries, run).selectExpr("struct(*) AS query"),
        allowMissingColumns=True,
    )
    return run.start_logged(combined_stream, process_batch)


def _get_search_view(
    queries: DataFrame, store: ViewProvider, approximate: bool
) -> StoreView:
    if not approximate:
        return store.view()
    matched_queries = queries.filter(in_collections(store.collections()))
    return store.view(collection_names(matched_queries), approximate=True)


def _select_query_columns(queries: DataFrame, *columns: str) -> DataFrame:
    optional_columns = ["ef_search"] if "ef_search" in queries.columns else []
    return queries.select(
        "query_id", "collection_name", "k", *optional_columns, *columns
    )
