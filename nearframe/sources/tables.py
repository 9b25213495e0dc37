"""Schemas and readers for a vector store's export and call logs."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearframe.functions.metadata import coalesce_empty_object

# The length of every valid vector in these tables.
DIMENSION = 64

_OPTION_FIELDS = (
    "k int, fetch_k int, lambda_mult double, ef_search int, metadata_filter string"
)

# Calls and feeds have at-least-once delivery; the first column is the deduplication key.
SCHEMAS = {
    "vector_collections": "collection_name string, metric string, ef_search int, drop_old boolean",
    "retriever_profiles": f"profile_name string, search_type string, {_OPTION_FIELDS}",
    "token_vectors": "token string, weights array<float>",
    "stored_records": """record_no bigint, collection_name string, id string, page_content string,
        embedding array<float>, metadata string""",
    "incoming_documents": """doc_no bigint, call_no bigint, collection_name string, id string,
        caller_id string, page_content string, metadata string, sent_at timestamp""",
    "text_batches": """batch_no bigint, collection_name string, texts array<string>,
        ids array<string>, metadatas array<string>, sent_at timestamp""",
    "record_changes": """change_no bigint, collection_name string, op string, id string,
        page_content string, embedding array<float>, metadata string, metadata_filter string,
        changed_at timestamp""",
    "delete_requests": """request_no bigint, collection_name string, ids array<string>,
        metadata_filter string, sent_at timestamp""",
    "id_lookups": "lookup_id bigint, collection_name string, ids array<string>, asked_at timestamp",
    "vector_queries": f"""query_id bigint, collection_name string, embedding array<float>,
        {_OPTION_FIELDS}, asked_at timestamp""",
    "text_queries": f"""query_id bigint, collection_name string, profile_name string,
        query_text string, {_OPTION_FIELDS}, asked_at timestamp""",
    "relevance_labels": "label_id bigint, query_id bigint, id string, grade int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``stored_records`` table for use by operators, renaming ``record_no`` to ``seq``."""
    export_df = spark.read.schema(SCHEMAS["stored_records"]).parquet(path)
    return export_df.withColumnRenamed("record_no", "seq").withColumn(
        "metadata", coalesce_empty_object()
    )


def deduplicate_calls(calls_df: DataFrame) -> DataFrame:
    """Drop redelivered calls by deduplicating on the first column."""
    return calls_df.dropDuplicates(calls_df.columns[:1])


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame whose size is known to the optimizer. Missing fields are null."""
    struct_type = StructType.fromDDL(schema)
    df = spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )
    return df if rows else df.limit(0)
