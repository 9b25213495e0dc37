"""Inventory, profiling and data quality reports for a store."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearframe import defaults
from nearframe.functions.loads import feed_sequence_number
from nearframe.functions.metadata import terms, value_type
from nearframe.functions.vectors import (
    count_non_finite,
    is_valid_vector,
    invalid_vector_reason,
)
from nearframe.operators.sizing import spread


def count_per_collection(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per collection found in any table, with its row count in each table."""
    tagged_tables = [
        tables[name].selectExpr("collection_name", f"'{name}' AS tag")
        for name in tables
    ]
    count_exprs = [F.expr(f"count_if(tag = '{name}') AS {name}") for name in tables]
    return (
        reduce(DataFrame.union, tagged_tables)
        .groupBy("collection_name")
        .agg(*count_exprs)
    )


def build_inventory(
    records: DataFrame, settings: DataFrame, dimension: int
) -> DataFrame:
    """List every registered or non-empty collection with its size and whether it is searchable."""
    collection_stats = records.groupBy("collection_name").agg(
        F.expr("count(*) AS records"),
        F.count_if(is_valid_vector("embedding", dimension)).alias("valid_vectors"),
        F.expr("sum(length(page_content)) AS text_chars"),
        F.expr("max(seq) AS last_seq"),
    )
    registry = settings.selectExpr("collection_name", "true AS registered", "metric")
    return registry.join(collection_stats, "collection_name", "full").selectExpr(
        "collection_name",
        "registered IS NOT NULL AS registered",
        f"coalesce(metric, '{defaults.METRIC}') AS metric",
        "zeroifnull(records) AS records",
        "zeroifnull(valid_vectors) AS valid_vectors",
        "zeroifnull(text_chars) AS text_chars",
        "zeroifnull(valid_vectors) > 0 AS searchable",
        "last_seq",
    )


def build_compaction_report(entries: DataFrame, live_records: DataFrame) -> DataFrame:
    """Compare each collection's ``entries`` before compaction with its ``live_records`` after it."""
    compacted = live_records.select(
        "collection_name", "page_content", feed_sequence_number().alias("change_no")
    )
    return (
        entries.selectExpr("collection_name", "true AS is_entry")
        .unionByName(compacted, allowMissingColumns=True)
        .groupBy("collection_name")
        .agg(
            F.expr("count(is_entry) AS entries_before"),
            F.expr("count_if(is_entry IS NULL) AS live_records"),
            F.expr("count(change_no) AS rewritten_records"),
            F.expr("zeroifnull(sum(length(page_content))) AS live_chars"),
        )
        .selectExpr("*", "entries_before - live_records AS reclaimed")
    )


def profile_metadata(records: DataFrame) -> DataFrame:
    """Count ``records`` and ``distinct_values`` per collection, top-level key and JSON type.

    Distinct values are not counted for arrays and objects. ``mixed`` flags keys with multiple
    types, where an exact filter on one type misses records of the others.
    """
    group_keys = ["collection_name", "meta_key", "value_type"]
    is_scalar = "value_type NOT IN ('array', 'object')"
    return (
        spread(records)
        .select(
            "collection_name", F.explode(terms("metadata")).alias("meta_key", "term")
        )
        .withColumn("value_type", value_type("term"))
        .groupBy(*group_keys, F.expr(f"IF({is_scalar}, term, NULL)"))
        .count()
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(count) AS records"),
            F.expr(f"IF({is_scalar}, count(*), NULL) AS distinct_values"),
        )
        .withColumn(
            "mixed",
            F.expr("count(*) OVER (PARTITION BY collection_name, meta_key) > 1"),
        )
    )


def find_invalid_vectors(df: DataFrame, dimension: int) -> DataFrame:
    """Return rows with an invalid ``embedding``, replacing it with ``fault, n_values, n_bad``."""
    return df.filter(~is_valid_vector("embedding", dimension)).select(
        *(name for name in df.columns if name != "embedding"),
        invalid_vector_reason("embedding", dimension).alias("fault"),
        F.array_size("embedding").alias("n_values"),
        count_non_finite("embedding").alias("n_bad"),
    )
