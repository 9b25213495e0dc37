"""Derive new collections from existing ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearframe.functions.vectors import (
    euclidean_distance,
    is_valid_vector,
    invalid_vector_reason,
)
from nearframe.operators.embedding import Model, embed_documents
from nearframe.operators.filters import matches, with_signature
from nearframe.operators.screening import ValidationResult, screen
from nearframe.operators.sizing import spread


def validate_records(records: DataFrame, dimension: int) -> ValidationResult:
    """Reject records with an invalid vector, which a vector search could never return."""
    return screen(
        records,
        F.concat(F.lit("vector_"), invalid_vector_reason("embedding", dimension)),
        "seq",
    )


def reembed(records: DataFrame, model: Model, dimension: int) -> DataFrame:
    """Re-embed records with a new model, adding ``shift``, the distance from each valid old vector."""
    reembedded = embed_documents(
        spread(records).withColumnRenamed("embedding", "old"), model
    )
    shift = F.when(
        is_valid_vector("old", dimension), euclidean_distance("old", "embedding")
    )
    return reembedded.withColumn("shift", shift).drop("old")


def merge_by_id(records: DataFrame) -> DataFrame:
    """Deduplicate records by id across all collections, keeping the latest.

    ``seq`` must be unique across collections. Each result includes its ``from_collection``, the
    number of records it ``replaced``, and whether their texts were ``conflicting``.
    """
    content_columns = ["page_content", "embedding", "metadata"]
    return records.groupBy("id").agg(
        F.expr("max(seq) AS seq"),
        F.expr("max_by(collection_name, seq) AS from_collection"),
        *(F.expr(f"max_by({name}, seq) AS {name}") for name in content_columns),
        F.expr("count(*) - 1 AS replaced"),
        F.expr(
            "min(sha2(page_content, 256)) != max(sha2(page_content, 256)) AS conflicting"
        ),
    )


def match_filter_profiles(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per record and matching filter profile, with the ``profile_name``."""
    filter_profiles = profiles.filter("search_type = 'filter'").select(
        "profile_name", "metadata_filter"
    )
    return matches(records, with_signature(filter_profiles), records.columns, scope=())
