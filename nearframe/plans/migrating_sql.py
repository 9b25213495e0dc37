"""DuckDB reference queries for the embedding and migration jobs."""

from nearframe.plans.shared_sql import (
    MATCHES_FILTER,
    RECORDS,
    RECORDS_WITH_TERMS,
    TEXT_QUERIES,
    embedding_cte,
    euclidean,
    is_json_object,
    deduplicated,
    valid,
    filter_terms_cte,
)

_FILTER_PROFILES = f"""FROM retriever_profiles
    WHERE search_type = 'filter' AND {is_json_object("metadata_filter")}"""

DOCUMENT_VECTORS = f"""
    WITH {embedding_cte("vectors", f"FROM {deduplicated('incoming_documents', 'doc_no')}", "page_content")}
    SELECT doc_no, embedding FROM vectors"""

QUERY_VECTORS = f"""
    WITH {TEXT_QUERIES}
    SELECT query_text, count(*) AS queries, any_value(embedding) AS embedding
    FROM queries WHERE query_text IS NOT NULL GROUP BY query_text"""

REEMBEDDED_RECORDS = f"""
    WITH old AS (SELECT * RENAME (embedding AS previous) FROM stored_records),
    {embedding_cte("renewed", "FROM old", "page_content")}
    SELECT record_no, collection_name, id, embedding,
        CASE WHEN {valid("previous")} THEN {euclidean("previous", "embedding")} END AS shift
    FROM renewed"""

FILTERED_COPIES = f"""
    WITH {RECORDS_WITH_TERMS}, {filter_terms_cte("profiles", _FILTER_PROFILES, "metadata_filter")}
    SELECT profile_name, collection_name, id,
        row_number() OVER (PARTITION BY profile_name, collection_name ORDER BY seq) - 1 AS pos,
        page_content, embedding, metadata
    FROM profiles q JOIN tagged r ON {MATCHES_FILTER}"""

MERGED_RECORDS = f"""
    WITH {RECORDS}
    SELECT id, arg_max(collection_name, seq) AS from_collection,
        arg_max(page_content, seq) AS page_content, arg_max(embedding, seq) AS embedding,
        arg_max(metadata, seq) AS metadata, count(*) - 1 AS replaced,
        count(DISTINCT page_content) > 1 AS conflicting
    FROM records WHERE {valid()} GROUP BY id"""
