"""Read-only validation and inventory jobs that compute no embeddings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from nearframe import defaults
from nearframe.operators import inspection, options
from nearframe.operators.ingest import audit_text_batches
from nearframe.plans.workspace import Workspace
from nearframe.sources.tables import DIMENSION, deduplicate_calls


def validate_text_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether each text batch would pass load validation, and how many ids are missing."""
    return audit_text_batches(Workspace(spark, data_dir, out_dir).table("text_batches"))


def validate_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List invalid vectors in stored records, upserts and queries, with the failure reason."""
    workspace = Workspace(spark, data_dir, out_dir)
    sources = {
        "stored": workspace.table("stored_records"),
        "change": workspace.table("record_changes").filter("op = 'upsert'"),
        "query": workspace.table("vector_queries"),
    }
    tagged = [
        df.selectExpr(
            f"'{origin}' AS origin",
            f"{df.columns[0]} AS seq_no",
            "collection_name",
            "embedding",
        )
        for origin, df in sources.items()
    ]
    return inspection.find_invalid_vectors(
        reduce(DataFrame.union, tagged), DIMENSION
    ).distinct()


def validate_retriever_calls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the resolved options and validation status of each retriever call."""
    workspace = Workspace(spark, data_dir, out_dir)
    calls = deduplicate_calls(workspace.table("text_queries"))
    resolved = options.resolve_retriever_calls(
        calls, workspace.table("retriever_profiles")
    )
    return resolved.select(
        "query_id",
        "search_type",
        "k",
        "fetch_k",
        "lambda_mult",
        "metadata_filter",
        "status",
    )


def resolve_search_options(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the effective ``ef_search`` of each vector query and the source of that setting."""
    workspace = Workspace(spark, data_dir, out_dir)
    queries = workspace.calls("vector_queries", "k", "fetch_k", "ef_search")
    queries = options.with_defaults(queries, k=defaults.K, fetch_k=defaults.FETCH_K)
    return options.with_ef_search(
        queries, workspace.table("vector_collections")
    ).select(
        "query_id",
        "k",
        "fetch_k",
        "origin",
        options.effective_ef_search("k").alias("ef_search"),
        options.effective_ef_search("fetch_k").alias("mmr_ef_search"),
    )


def collection_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every collection, including empty ones, with its size and whether it is searchable."""
    workspace = Workspace(spark, data_dir, out_dir)
    inventory = inspection.build_inventory(
        workspace.records(), workspace.table("vector_collections"), DIMENSION
    )
    return inventory.withColumnRenamed("last_seq", "last_record_no")


def metadata_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile each collection's metadata keys and value types, flagging keys with mixed types."""
    return inspection.profile_metadata(Workspace(spark, data_dir, out_dir).records())
