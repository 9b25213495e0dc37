"""DuckDB reference queries for the exact search jobs."""

from nearframe.plans.shared_sql import (
    FILTERED_VECTOR_QUERIES,
    LOOKUP_IDS,
    MATCHES_FILTER,
    RECORDS,
    SCORE,
    RECORDS_WITH_TERMS,
    TEXT_QUERIES,
    VECTOR_QUERIES,
    cosine,
    dot,
    euclidean,
    hits,
    is_json_object,
    deduplicated,
    valid,
    filter_terms_cte,
)

_RESULT_COLUMNS = "query_id, rank, id, page_content, metadata"
_NEGATIVE_DOT = f"0 - {dot('q.embedding', 'r.embedding')}"
_NEGATIVE_COSINE = f"0 - {cosine('q.embedding', 'r.embedding')}"
_DISTANCE_BY_METRIC = f"""CASE metric
    WHEN 'l2' THEN {euclidean()} WHEN 'ip' THEN {_NEGATIVE_DOT} ELSE {_NEGATIVE_COSINE} END"""
_LETTER_COUNTS = """list_transform(
    range(97, 123), lambda code: length(text) - length(replace(text, chr(code::INT), '')))"""
_VALID_FILTER_QUERIES = f"FROM {deduplicated('text_queries', 'query_id')} WHERE {is_json_object('metadata_filter')}"

NEAREST_TO_VECTORS = (
    f"WITH {RECORDS}, {VECTOR_QUERIES}, {hits()} SELECT {_RESULT_COLUMNS} FROM hits"
)

SCORED_NEAREST_TO_VECTORS = f"""
    WITH {RECORDS}, {VECTOR_QUERIES}, {hits()}
    SELECT {_RESULT_COLUMNS}, distance, {SCORE} AS score FROM hits"""

NEAREST_TO_TEXTS = (
    f"WITH {RECORDS}, {TEXT_QUERIES}, {hits()} SELECT {_RESULT_COLUMNS} FROM hits"
)

SCORED_NEAREST_TO_TEXTS = f"""
    WITH {RECORDS}, {TEXT_QUERIES}, {hits()} SELECT {_RESULT_COLUMNS}, {SCORE} AS score FROM hits"""

NEAREST_BY_COSINE = f"""
    WITH {RECORDS}, {VECTOR_QUERIES}, {hits(distance=_NEGATIVE_COSINE)}
    SELECT query_id, rank, id, 0 - distance AS similarity FROM hits"""

NEAREST_BY_INNER_PRODUCT = f"""
    WITH {RECORDS}, {VECTOR_QUERIES}, {hits(distance=_NEGATIVE_DOT)}
    SELECT query_id, rank, id, 0 - distance AS inner_product FROM hits"""

NEAREST_BY_COLLECTION_METRIC = f"""
    WITH {RECORDS}, {VECTOR_QUERIES},
    measured AS (
        SELECT queries.*, coalesce(metric, 'l2') AS metric
        FROM queries LEFT JOIN vector_collections USING (collection_name)),
    {hits("measured", distance=_DISTANCE_BY_METRIC, where="metric IN ('l2', 'ip', 'cosine')")}
    SELECT query_id, rank, id, q.metric, if(q.metric = 'l2', distance, 0 - distance) AS metric_value
    FROM hits"""

NEAREST_WITHIN_FILTERS = f"""
    WITH {RECORDS_WITH_TERMS}, {FILTERED_VECTOR_QUERIES}, {hits(records="tagged", where=MATCHES_FILTER)}
    SELECT query_id, rank, id, {SCORE} AS score FROM hits"""

RECORDS_ABOVE_SCORE = f"""
    WITH {RECORDS}, {VECTOR_QUERIES}, {hits(k="rank")}
    SELECT query_id, id, {SCORE} AS score FROM hits WHERE score >= 0.7"""

NEAREST_IN_ANY_COLLECTION = f"""
    WITH {RECORDS}, {VECTOR_QUERIES}, {hits(on="true")}
    SELECT query_id, rank, collection_name, id, {SCORE} AS score FROM hits"""

NEAREST_BY_LETTER_COUNTS = f"""
    WITH r AS MATERIALIZED (
        SELECT doc_id, {_LETTER_COUNTS} AS embedding FROM documents WHERE text IS NOT NULL),
    q AS MATERIALIZED (SELECT item_id, {_LETTER_COUNTS} AS embedding FROM benchmark),
    pairs AS (SELECT item_id, doc_id, {euclidean()} AS distance FROM q, r)
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY distance, doc_id)::INT AS rank,
        doc_id, distance, {SCORE} AS score
    FROM pairs QUALIFY rank <= 4"""

NEAREST_BY_COLLECTION_MODEL = f"""
    WITH {RECORDS}, {TEXT_QUERIES},
    moved AS (SELECT collection_name FROM vector_collections WHERE drop_old),
    {hits(records="(FROM records ANTI JOIN moved USING (collection_name))")},
    lettered AS MATERIALIZED (
        SELECT * EXCLUDE (embedding), {_LETTER_COUNTS} AS embedding
        FROM (SELECT *, page_content AS text FROM records SEMI JOIN moved USING (collection_name))),
    asked AS MATERIALIZED (
        SELECT query_id, collection_name, k, {_LETTER_COUNTS} AS embedding
        FROM (SELECT *, query_text AS text FROM queries WHERE query_text IS NOT NULL)),
    counted AS (
        SELECT query_id, id, page_content, {euclidean()} AS distance,
            row_number() OVER (PARTITION BY query_id ORDER BY distance, seq)::INT AS rank
        FROM asked q JOIN lettered r USING (collection_name) QUALIFY rank <= coalesce(k, 4))
    SELECT query_id, rank, 'words' AS model, 64 AS dimension, id, page_content, {SCORE} AS score
    FROM hits
    UNION ALL
    SELECT query_id, rank, 'letters', 26, id, page_content, {SCORE} FROM counted"""

FIRST_FILTER_MATCHES = f"""
    WITH {RECORDS_WITH_TERMS}, {filter_terms_cte("calls", _VALID_FILTER_QUERIES, "metadata_filter")}
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY seq)::INT AS rank, id,
        page_content, metadata
    FROM calls q JOIN tagged r USING (collection_name)
    WHERE {MATCHES_FILTER} QUALIFY rank <= coalesce(k, 4)"""

DOCUMENTS_BY_IDS = f"""
    WITH {RECORDS}, {LOOKUP_IDS}
    SELECT lookup_id, id, min(pos) AS pos, page_content, metadata
    FROM listed JOIN records USING (collection_name, id) GROUP BY ALL"""

VECTORS_BY_IDS = f"""
    WITH {LOOKUP_IDS}
    SELECT lookup_id, pos, id, embedding
    FROM listed JOIN stored_records USING (collection_name, id) WHERE {valid()}"""
