"""DuckDB reference queries for the MMR search and retriever jobs."""

from nearframe.plans.auditing_sql import RESOLVED_CALLS
from nearframe.plans.loading_sql import (
    ACCEPTED_DOCUMENTS,
    ACCEPTED_TEXTS,
    latest_per_id,
)
from nearframe.plans.shared_sql import (
    FILTERED_VECTOR_QUERIES,
    MATCHES_FILTER,
    NONZERO_QUERIES,
    RECORDS,
    SCORE,
    RECORDS_WITH_TERMS,
    TEXT_QUERIES,
    VECTOR_QUERIES,
    cosine,
    dot,
    embedding_cte,
    euclidean,
    hits,
    picks,
    filter_terms_cte,
)

_FETCH_K = "coalesce(q.fetch_k, 20)"
_SELECT_MMR_DOCUMENTS = (
    "SELECT query_id, pick_rank AS rank, id, page_content, metadata FROM picks"
)

MMR_BY_VECTOR = f"""
    WITH RECURSIVE {RECORDS}, {VECTOR_QUERIES}, {hits(k=_FETCH_K)}, {picks()} {_SELECT_MMR_DOCUMENTS}"""

MMR_BY_TEXT = f"""
    WITH RECURSIVE {RECORDS}, {TEXT_QUERIES}, {hits(k=_FETCH_K)}, {picks()} {_SELECT_MMR_DOCUMENTS}"""

MMR_FILTERED = f"""
    WITH RECURSIVE {RECORDS_WITH_TERMS}, {FILTERED_VECTOR_QUERIES},
    {hits(records="tagged", k=_FETCH_K, where=MATCHES_FILTER)}, {picks()}
    SELECT query_id, pick_rank AS rank, id, picks.rank AS candidate_rank FROM picks"""

MMR_LAMBDA_SWEEP = f"""
    WITH RECURSIVE {RECORDS}, {VECTOR_QUERIES},
    trials AS (
        SELECT [query_id, lambda_percent] AS query_id, collection_name, embedding, 4 AS k,
            lambda_percent::INT AS lambda_percent, lambda_percent / 100 AS lambda_mult
        FROM queries, range(0, 101, 25) weights(lambda_percent)),
    {hits("trials", k="20")}, {picks()},
    redundancy AS (
        SELECT a.collection_name, a.q.lambda_percent,
            avg({cosine("a.embedding", "b.embedding")}) AS mean_redundancy
        FROM picks a JOIN picks b ON a.query_id = b.query_id AND a.pick_rank < b.pick_rank
        GROUP BY ALL),
    relevance AS (
        SELECT collection_name, q.lambda_percent, count(DISTINCT query_id) AS queries,
            avg({cosine("q.embedding", "picks.embedding")}) AS mean_relevance
        FROM picks GROUP BY ALL)
    FROM relevance LEFT JOIN redundancy USING (collection_name, lambda_percent)"""

RETRIEVER_RESULTS = f"""
    WITH RECURSIVE {RECORDS_WITH_TERMS}, {RESOLVED_CALLS},
    {embedding_cte("calls", "FROM resolved WHERE status = 'ok'", "query_text")},
    {filter_terms_cte("filter_calls", "FROM calls WHERE search_type = 'filter'", "metadata_filter")},
    {hits("(FROM calls WHERE search_type = 'similarity')", name="closest")},
    {hits("(FROM calls WHERE search_type = 'mmr')", k="q.fetch_k")}, {picks()}
    SELECT query_id, rank, 'similarity' AS search_type, id, page_content, metadata FROM closest
    UNION ALL
    SELECT query_id, pick_rank, 'mmr', id, page_content, metadata FROM picks
    UNION ALL
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY seq)::INT AS rank, 'filter',
        id, page_content, metadata
    FROM filter_calls q JOIN tagged r USING (collection_name) WHERE {MATCHES_FILTER} QUALIFY rank <= k"""

NEAREST_AMONG_ADDED_TEXTS = f"""
    WITH {ACCEPTED_TEXTS}, {TEXT_QUERIES},
    texts AS (SELECT *, [batch_no, pos] AS seq FROM accepted WHERE kept),
    {embedding_cte("saved", "FROM texts", "page_content")},
    {hits(NONZERO_QUERIES, "saved", k="coalesce(q.k, 2)")}
    SELECT query_id, rank, batch_no, pos, page_content, metadata FROM hits"""

NEAREST_AMONG_ADDED_DOCUMENTS = f"""
    WITH {ACCEPTED_DOCUMENTS}, {TEXT_QUERIES},
    {embedding_cte("saved", f"SELECT *, doc_no AS seq FROM ({latest_per_id()})", "page_content")},
    {hits(NONZERO_QUERIES, "saved")}
    SELECT query_id, rank, doc_no, page_content, {SCORE} AS score FROM hits"""

_DISTANCE_BY_METRIC = f"""CASE q.metric
    WHEN 'l2' THEN {euclidean()}
    WHEN 'ip' THEN -{dot("q.embedding", "r.embedding")}
    ELSE -{cosine("q.embedding", "r.embedding")} END"""

DOCUMENT_LISTS_AFTER_REOPENING = f"""
    WITH {RECORDS}, {ACCEPTED_DOCUMENTS}, {TEXT_QUERIES},
    {embedding_cte("saved", latest_per_id(), "page_content")},
    live AS (
        SELECT [1, doc_no] AS seq, collection_name, given_id, page_content, embedding, metadata
        FROM saved
        UNION ALL
        SELECT [0, seq], collection_name, id, page_content, embedding, metadata
        FROM records r
        ANTI JOIN (FROM vector_collections WHERE drop_old) USING (collection_name)
        ANTI JOIN saved s ON s.collection_name = r.collection_name AND s.given_id = r.id),
    calls AS (
        SELECT q.*, coalesce(metric, 'l2') AS metric
        FROM queries q LEFT JOIN vector_collections USING (collection_name)),
    {hits("calls", "live", distance=_DISTANCE_BY_METRIC, where="q.metric IN ('l2', 'ip', 'cosine')")}
    SELECT query_id, metric,
        coalesce(list(given_id ORDER BY rank) FILTER (rank > 0), []) AS ids,
        coalesce(list(page_content ORDER BY rank) FILTER (rank > 0), []) AS page_contents,
        coalesce(list(metadata ORDER BY rank) FILTER (rank > 0), []) AS metadatas
    FROM calls LEFT JOIN hits USING (query_id) GROUP BY query_id, metric"""

CONTEXTS_PER_QUESTION = f"""
    WITH {RECORDS}, {TEXT_QUERIES}, {hits()}
    SELECT query_id, coalesce(list(id ORDER BY rank) FILTER (id IS NOT NULL), []) AS ids,
        coalesce(string_agg(page_content, chr(10) || chr(10) ORDER BY rank), '') AS context,
        max({SCORE}) AS best_score
    FROM queries LEFT JOIN hits USING (query_id) GROUP BY query_id"""
