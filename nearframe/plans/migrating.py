"""Batch embedding jobs, and migration jobs that derive new collections without modifying the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearframe.operators import embedding
from nearframe.operators.changes import RECORD_KEYS
from nearframe.operators.embedding import Model
from nearframe.operators.migration import (
    match_filter_profiles,
    merge_by_id,
    reembed,
    validate_records,
)
from nearframe.operators.sizing import spread
from nearframe.operators.skew import with_position
from nearframe.plans.workspace import Workspace
from nearframe.session import materialize
from nearframe.sources.tables import DIMENSION

MERGED_COLLECTION = "MergedCollection"


def embed_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Write an embedding for each incoming document; documents without text get no embedding."""
    workspace = Workspace(spark, data_dir, out_dir)
    documents = spread(workspace.calls("incoming_documents", "page_content"))
    vectors = embedding.embed_documents(documents, model or workspace.model)
    return workspace.publish("document_vectors", vectors.select("doc_no", "embedding"))


def embed_queries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Write the embedding and query count for each distinct query text.

    Only the query encoder of ``model`` is called, so it can differ from the corpus model.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    queries = workspace.calls("text_queries", "query_text").filter(
        "query_text IS NOT NULL"
    )
    text_counts = queries.groupBy("query_text").agg(F.expr("count(*) AS queries"))
    return workspace.publish(
        "query_vectors", embedding.embed_queries(text_counts, model or workspace.model)
    )


def reembed_collections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Re-embed all collections with the current model and report each record's embedding shift.

    The new store is written in a single commit; the old records remain readable throughout.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    reembedded = materialize(reembed(workspace.records(), workspace.model, DIMENSION))
    workspace.new_store().import_records(reembedded)
    return reembedded.selectExpr("seq AS record_no", *RECORD_KEYS, "embedding", "shift")


def copy_by_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the records matching each filter profile into separate collections.

    Each copy is named with a JSON array of the profile name and source collection name, and
    preserves the source's embeddings and record order.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    matches = materialize(
        match_filter_profiles(
            workspace.records(), workspace.table("retriever_profiles")
        )
    )
    target_name = F.expr("to_json(array(profile_name, collection_name))")
    workspace.new_store().import_records(
        matches.withColumn("collection_name", target_name)
    )
    ranked = with_position(matches, ["profile_name", "collection_name"], ["seq"])
    return ranked.select(
        "profile_name", *RECORD_KEYS, "pos", "page_content", "embedding", "metadata"
    )


def merge_collections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all collections into one, keeping the latest record per id, and report conflicts."""
    workspace = Workspace(spark, data_dir, out_dir)
    accepted, rejected = validate_records(workspace.records(), DIMENSION)
    workspace.set_aside("records", rejected)
    merged = materialize(merge_by_id(accepted))
    workspace.new_store().import_records(
        merged.withColumn("collection_name", F.lit(MERGED_COLLECTION))
    )
    return merged.drop("seq")
