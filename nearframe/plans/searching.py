"""Exact search and id lookup jobs that run over query logs.

Unless noted otherwise, each query returns the ``k`` (default 4) nearest records in its collection
by Euclidean distance, with ties broken by insertion order. Queries and records with invalid
vectors are excluded from vector search.
"""

from pyspark.sql import DataFrame, SparkSession

from nearframe import defaults
from nearframe.functions.vectors import relevance_score
from nearframe.models import LetterCounts
from nearframe.operators.embedding import embed_documents, embed_queries
from nearframe.operators.filters import get_top_filter_keys
from nearframe.operators.nearest import (
    DOCUMENT_COLUMNS,
    search_above_threshold,
    global_nearest,
)
from nearframe.operators.options import validate_vector_queries, with_defaults
from nearframe.operators.sizing import collection_names, in_collections, spread
from nearframe.plans.workspace import Workspace
from nearframe.session import materialize
from nearframe.sources.tables import DIMENSION
from nearframe.store import VectorStore

SCORE_THRESHOLD = 0.7
NUM_FILTER_COLUMNS = 12

_HIT_COLUMNS = ["query_id", "rank", "id"]


def search_by_vector(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the nearest documents for each query vector and quarantine invalid queries."""
    workspace = Workspace(spark, data_dir, out_dir)
    validation = validate_vector_queries(workspace.table("vector_queries"), DIMENSION)
    workspace.set_aside("queries", validation.rejected)
    hits = workspace.view().similarity_search(
        workspace.calls("vector_queries", "embedding", "k")
    )
    return hits.select(*_HIT_COLUMNS, *DOCUMENT_COLUMNS)


def search_by_vector_with_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the nearest documents for each query vector, with distance and relevance score."""
    workspace = Workspace(spark, data_dir, out_dir)
    hits = workspace.view().similarity_search(
        workspace.calls("vector_queries", "embedding", "k")
    )
    return hits.select(*_HIT_COLUMNS, *DOCUMENT_COLUMNS, "distance", "score")


def search_by_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Embed each query text and return its nearest documents."""
    return search_by_text_with_score(spark, data_dir, out_dir).drop("score")


def search_by_text_with_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Embed each query text and return its nearest documents with their relevance scores."""
    workspace = Workspace(spark, data_dir, out_dir)
    queries = workspace.calls("text_queries", "query_text", "k")
    hits = workspace.view(model=workspace.model).similarity_search(queries)
    return hits.select(*_HIT_COLUMNS, *DOCUMENT_COLUMNS, "score")


def search_cosine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Search by cosine similarity, which ignores vector magnitude and is 0 for a zero vector."""
    workspace = Workspace(spark, data_dir, out_dir)
    queries = workspace.calls("vector_queries", "embedding", "k")
    hits = workspace.view().similarity_search(queries, metric="cosine", columns=())
    return hits.selectExpr(*_HIT_COLUMNS, "score AS similarity")


def search_inner_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Search by maximum inner product, for models where vector magnitude is meaningful."""
    workspace = Workspace(spark, data_dir, out_dir)
    queries = workspace.calls("vector_queries", "embedding", "k")
    hits = workspace.view().similarity_search(queries, metric="ip", columns=())
    return hits.selectExpr(*_HIT_COLUMNS, "score AS inner_product")


def search_by_collection_metric(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Search each collection with its configured metric and return the distance or similarity."""
    workspace = Workspace(spark, data_dir, out_dir)
    view = workspace.view(settings=workspace.table("vector_collections"))
    hits = view.similarity_search(
        workspace.calls("vector_queries", "embedding", "k"), columns=()
    )
    return hits.selectExpr(
        *_HIT_COLUMNS, "metric", "IF(metric = 'l2', distance, score) AS metric_value"
    )


def search_filtered(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Search with metadata pre-filtering, so each query gets ``k`` hits if enough records match.

    Queries with an invalid vector or a filter that is not a JSON object are quarantined.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    validation = validate_vector_queries(
        workspace.table("vector_queries"), DIMENSION, filtered=True
    )
    workspace.set_aside("queries", validation.rejected)
    queries = workspace.calls("vector_queries", "embedding", "k", "metadata_filter")
    return (
        workspace.view()
        .similarity_search(queries, columns=())
        .select(*_HIT_COLUMNS, "score")
    )


def search_filtered_on_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``search_filtered`` on a store with the most common filter keys promoted to columns."""
    workspace = Workspace(spark, data_dir, out_dir)
    queries = workspace.calls("vector_queries", "embedding", "k", "metadata_filter")
    view = workspace.copied_store(
        filter_keys=get_top_filter_keys(queries, NUM_FILTER_COLUMNS)
    ).view()
    return view.similarity_search(queries, metric="l2", columns=()).select(
        *_HIT_COLUMNS, "score"
    )


def search_above_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Return all records scoring at least ``threshold`` for each query, with no top-k limit."""
    workspace = Workspace(spark, data_dir, out_dir)
    queries = workspace.calls("vector_queries", "embedding")
    hits = search_above_threshold(queries, workspace.records(), DIMENSION, threshold)
    return hits.select("query_id", "id", "score")


def search_all_collections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Search across all collections and return each hit with its source collection."""
    workspace = Workspace(spark, data_dir, out_dir)
    queries = with_defaults(
        workspace.calls("vector_queries", "embedding", "k"), k=defaults.K
    )
    key_columns = ["collection_name", "id"]
    hits = global_nearest(
        queries.drop("collection_name"), workspace.records(), DIMENSION, key_columns
    )
    return hits.select(
        "query_id", "rank", *key_columns, relevance_score().alias("score")
    )


def search_with_custom_embedder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Search a plain document table using a custom model that embeds one text at a time."""
    workspace = Workspace(spark, data_dir, out_dir)
    model = LetterCounts()
    documents = spread(workspace.table("documents").selectExpr("doc_id AS seq", "text"))
    query_texts = workspace.table("benchmark").selectExpr(
        "item_id AS query_id", "text", f"{defaults.K} AS k"
    )
    queries = embed_queries(query_texts, model, "text").drop("text")
    corpus = materialize(embed_documents(documents, model, "text").drop("text"))
    hits = global_nearest(queries, corpus, model.dimension)
    scored = hits.withColumn("score", relevance_score())
    return scored.selectExpr(
        "query_id AS item_id", "rank", "seq AS doc_id", "distance", "score"
    )


def search_by_collection_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate ``drop_old`` collections to ``LetterCounts``, then search each with its own model.

    The 26- and 64-dimensional collections share one store. Only migrated collections are rewritten.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    word_store = workspace.copied_store(workspace.model)
    letter_store = VectorStore(
        spark, word_store.files.location.path, LetterCounts(), model_name="letters"
    )
    collections_to_migrate = collection_names(
        workspace.table("vector_collections").filter("drop_old")
    )
    workspace.note_leftovers(letter_store.rebuild(collections_to_migrate))
    queries = workspace.calls("text_queries", "query_text", "k")

    def search_store(store: VectorStore, model_name: str) -> DataFrame:
        store_queries = queries.filter(in_collections(store.collections()))
        hits = store.view().similarity_search(
            store_queries, metric="l2", columns=["page_content"]
        )
        model_columns = [f"'{model_name}' AS model", f"{store.dimension} AS dimension"]
        return hits.selectExpr(
            "query_id", "rank", *model_columns, "id", "page_content", "score"
        )

    return search_store(word_store.reopen(), "words").union(
        search_store(letter_store.reopen(), "letters")
    )


def filter_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the first ``k`` documents, in insertion order, that match each query's filter."""
    workspace = Workspace(spark, data_dir, out_dir)
    hits = workspace.view().filter_search(
        workspace.calls("text_queries", "k", "metadata_filter")
    )
    return hits.select(*_HIT_COLUMNS, *DOCUMENT_COLUMNS)


def filter_search_on_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``filter_search`` on a store with the most common filter keys promoted to columns."""
    workspace = Workspace(spark, data_dir, out_dir)
    queries = workspace.calls("text_queries", "k", "metadata_filter")
    store = workspace.copied_store(
        filter_keys=get_top_filter_keys(queries, NUM_FILTER_COLUMNS)
    )
    return store.view().filter_search(queries).select(*_HIT_COLUMNS, *DOCUMENT_COLUMNS)


def get_by_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the documents for each lookup's distinct ids; unknown ids are skipped."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.view().get_by_ids(workspace.table("id_lookups"))


def get_by_ids_from_buckets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``get_by_ids`` on saved collections, reading only the buckets that the ids hash to."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.copied_store().get_by_ids(workspace.table("id_lookups"))


def vectors_by_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the valid vectors for each lookup's ids, with each id's position in the request."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.view().vectors_by_ids(workspace.table("id_lookups"))
