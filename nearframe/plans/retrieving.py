"""Jobs for maximal marginal relevance (MMR) search and the retriever API."""

from pyspark.sql import DataFrame, SparkSession

from nearframe.operators.diversity import lambda_sweep
from nearframe.operators.embedding import Model, embed_nonzero_queries
from nearframe.operators.evaluation import contexts, with_ranked_lists
from nearframe.operators.ingest import given_id
from nearframe.operators.nearest import DOCUMENT_COLUMNS
from nearframe.operators.options import with_collection_metric
from nearframe.plans.workspace import Workspace
from nearframe.retriever import Retriever
from nearframe.sources.tables import DIMENSION, deduplicate_calls
from nearframe.view import StoreView

LAMBDA_PERCENTS = (0, 25, 50, 75, 100)

_HIT_COLUMNS = ["query_id", "rank", "id"]


def mmr_by_vector(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select ``k`` documents by MMR from each query vector's ``fetch_k`` nearest neighbors."""
    workspace = Workspace(spark, data_dir, out_dir)
    queries = workspace.calls(
        "vector_queries", "embedding", "k", "fetch_k", "lambda_mult"
    )
    return (
        workspace.view()
        .diverse_search(queries)
        .select(*_HIT_COLUMNS, *DOCUMENT_COLUMNS)
    )


def mmr_by_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Embed each query text and select documents for it by MMR."""
    workspace = Workspace(spark, data_dir, out_dir)
    queries = workspace.calls(
        "text_queries", "query_text", "k", "fetch_k", "lambda_mult"
    )
    return (
        workspace.view(model=workspace.model)
        .diverse_search(queries)
        .select(*_HIT_COLUMNS, *DOCUMENT_COLUMNS)
    )


def mmr_filtered(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run MMR over the nearest records that match each query's metadata filter."""
    workspace = Workspace(spark, data_dir, out_dir)
    option_columns = ["k", "fetch_k", "lambda_mult", "metadata_filter"]
    queries = workspace.calls("vector_queries", "embedding", *option_columns)
    return (
        workspace.view()
        .diverse_search(queries, columns=())
        .select(*_HIT_COLUMNS, "candidate_rank")
    )


def mmr_lambda_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the relevance/redundancy trade-off per collection across MMR lambda values."""
    workspace = Workspace(spark, data_dir, out_dir)
    queries = workspace.calls("vector_queries", "embedding")
    return lambda_sweep(queries, workspace.records(), DIMENSION, LAMBDA_PERCENTS)


def retrieve_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run each retriever call with its profile's search type and write the results.

    Call options override profile options. Invalid calls are quarantined with a rejection reason.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return answer_logged_calls(workspace, workspace.view(model=workspace.model))


def answer_logged_calls(workspace: Workspace, view: StoreView) -> DataFrame:
    """Run the logged retriever calls against ``view`` and write the results and rejected calls."""
    retriever = Retriever(view, profiles=workspace.table("retriever_profiles"))
    calls = retriever.screen(deduplicate_calls(workspace.table("text_queries")))
    workspace.set_aside("calls", calls.rejected)
    return workspace.publish(
        "results", retriever.answer(calls).drop("collection_name", "seq")
    )


def retriever_from_texts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a retriever with a default ``k`` of 2 from text batches and run all queries.

    Queries with only out-of-vocabulary words are skipped, since they are equidistant from all texts.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    path = (workspace.out / "store").path
    texts = workspace.table("text_batches")
    retriever = Retriever(
        model=workspace.model, path=path, texts=texts, load="text_batches", k=2
    )
    calls = embed_nonzero_queries(
        workspace.calls("text_queries", "query_text", "k"), workspace.model
    )
    hits = retriever.invoke(calls)
    return hits.selectExpr(
        "query_id", "rank", "seq.no AS batch_no", "seq.pos AS pos", *DOCUMENT_COLUMNS
    )


def retriever_per_collection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Open a retriever on the saved collections, add documents, and return one row per call.

    Each collection uses its own ``metric`` and ``drop_old`` settings. Each row holds arrays of ids
    (null if auto-generated), texts and metadata in rank order; they are empty if there are no hits.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    retriever = Retriever(
        model=workspace.model,
        path=workspace.copied_store().files.location.path,
        collections=workspace.table("vector_collections"),
        documents=workspace.table("incoming_documents"),
        load="documents",
    )
    workspace.note_leftovers(retriever.cleanup)
    calls = workspace.calls("text_queries", "query_text", "k")
    hits = retriever.answer(
        retriever.screen(calls), [*DOCUMENT_COLUMNS, "id_generated"]
    )
    calls_with_metric = with_collection_metric(calls, retriever.store.files.settings())
    return with_ranked_lists(
        calls_with_metric.select("query_id", "metric"),
        hits.withColumn("given_id", given_id()),
        {"ids": "given_id", "page_contents": "page_content", "metadatas": "metadata"},
    )


def ingest_then_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Ingest documents into a new store, run the text queries against it, and write the results.

    Queries with only out-of-vocabulary words are skipped, since they are equidistant from all texts.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    store = workspace.new_store(model or workspace.model)
    store.add_documents(workspace.table("incoming_documents"), load="documents")
    queries = embed_nonzero_queries(
        workspace.calls("text_queries", "query_text", "k"), store.model
    )
    hits = store.reopen().view().similarity_search(queries, columns=["page_content"])
    results = hits.selectExpr(
        "query_id", "rank", "seq.no AS doc_no", "page_content", "score"
    )
    return workspace.publish("results", results)


def retrieval_context(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per question with its retrieved passages and the ids to cite.

    Questions without hits still get a row, so downstream consumers can report that nothing was found.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    questions = workspace.calls("text_queries", "query_text", "k")
    hits = workspace.view(model=workspace.model).similarity_search(
        questions, columns=["page_content"]
    )
    return workspace.publish("contexts", contexts(questions, hits))
