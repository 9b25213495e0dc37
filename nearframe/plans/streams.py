"""Structured Streaming jobs that replay recorded logs as micro-batches.

Rerunning a job with the same ``out_dir`` resumes its stream from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from nearframe.operators.ingest import given_id
from nearframe.plans.changing import to_scored_versions, with_change_numbers
from nearframe.plans.workspace import Workspace
from nearframe.retriever import Retriever
from nearframe.streaming import ingest, monitoring, serving


def stream_ingest_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Embed and upsert a stream of documents into new collections, and return their records."""
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.new_store(workspace.model)
    documents = workspace.replay("incoming_documents", "sent_at")
    ingest.ingest_documents(documents, store, workspace.stream_run()).awaitTermination()
    output_columns = [
        "collection_name",
        "given_id",
        "id",
        "page_content",
        "embedding",
        "metadata",
    ]
    records = store.records().withColumn("given_id", given_id())
    return records.selectExpr("seq.no AS doc_no", *output_columns)


def stream_apply_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply a change feed to the saved collections and return their records.

    Changes may be late or duplicated; the result is the same as applying each once, in order.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.saved_store()
    change_feed = workspace.replay("record_changes", "changed_at")
    ingest.ingest_changes(change_feed, store, workspace.stream_run()).awaitTermination()
    return with_change_numbers(store.records())


def stream_search_by_vector(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve a stream of vector queries exactly once and return all scored results."""
    workspace = Workspace(spark, data_dir, out_dir)
    run = workspace.stream_run()
    queries = workspace.replay("vector_queries", "asked_at")
    serving.serve_vector_queries(queries, workspace.view(), run).awaitTermination()
    return run.output("answers").read_all().drop("batch")


def stream_retrieve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve a stream of retriever calls of any search type exactly once and return all results."""
    workspace = Workspace(spark, data_dir, out_dir)
    run = workspace.stream_run()
    view = workspace.view(model=workspace.model, keep_parsed=True)
    retriever = Retriever(view, profiles=workspace.table("retriever_profiles"))
    calls = workspace.replay("text_queries", "asked_at")
    serving.serve_retriever(calls, retriever, run).awaitTermination()
    return (
        run.output("answers").read_all().select("query_id", "rank", "search_type", "id")
    )


def stream_standing_queries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain exact results for standing queries as upserts arrive, and return the latest results."""
    workspace = Workspace(spark, data_dir, out_dir)
    run = workspace.stream_run()
    change_feed = workspace.replay("record_changes", "changed_at")
    queries = workspace.calls("vector_queries", "embedding", "k")
    monitoring.maintain_standing_queries(
        change_feed, queries, workspace.saved_store(), run
    ).awaitTermination()
    return to_scored_versions(run.output("results").read_latest())


def stream_search_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track zero-result queries and top-hit scores per collection and UTC day."""
    workspace = Workspace(spark, data_dir, out_dir)
    run = workspace.stream_run()
    queries = workspace.replay("text_queries", "asked_at")
    monitoring.monitor_search_health(
        queries, workspace.view(model=workspace.model), run
    ).awaitTermination()
    return run.output("daily").read_latest().drop("total_best_score")


def stream_search_live_collection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest documents while serving text queries from the latest committed state.

    ``batch`` is the micro-batch that served the query. Documents ingested up to and including that
    batch were visible to the query.
    """
    return _serve_during_ingest(Workspace(spark, data_dir, out_dir), approximate=False)


def stream_ann_search_live_collection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest documents while serving text queries from an incrementally updated ANN index.

    Each micro-batch adds its documents to the index cells and reads only the cells its queries probe.
    The output has the same columns as ``stream_search_live_collection``.
    """
    return _serve_during_ingest(Workspace(spark, data_dir, out_dir), approximate=True)


def _serve_during_ingest(workspace: Workspace, *, approximate: bool) -> DataFrame:
    run = workspace.stream_run()
    store = workspace.saved_store(workspace.model)
    streams = workspace.replay("incoming_documents", "sent_at"), workspace.replay(
        "text_queries", "asked_at"
    )
    serving.serve_while_ingesting(
        *streams, store, run, approximate=approximate
    ).awaitTermination()
    return run.output("answers").read_all()
