"""DuckDB reference queries for the expected output of the evaluation jobs."""

from nearframe.plans.shared_sql import (
    NONZERO_QUERIES,
    RECORDS,
    SCORE,
    TEXT_QUERIES,
    VECTOR_QUERIES,
    embedding_cte,
    euclidean,
    hits,
    valid,
)

_GRADES = """grades AS (
    SELECT query_id, id, max(grade) AS grade FROM relevance_labels WHERE grade IS NOT NULL
    GROUP BY ALL)"""

HITS_PER_RECORD = f"""
    WITH {RECORDS}, {VECTOR_QUERIES}, {hits()}
    SELECT collection_name, id, count(rank) AS hits, count(*) FILTER (rank = 1) AS first_hits,
        max(q.asked_at) AS last_hit_at
    FROM records LEFT JOIN hits USING (collection_name, id) GROUP BY ALL"""

QUALITY_AT_TEN = f"""
    WITH {RECORDS}, {VECTOR_QUERIES}, {_GRADES}, {hits(k="10")},
    gains AS (
        SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY grade DESC) AS ideal_rank
        FROM grades SEMI JOIN queries USING (query_id) WHERE grade >= 1)
    SELECT query_id, count(*) AS relevant, count(rank) AS found, found / relevant AS recall,
        coalesce(1 / min(rank), 0) AS reciprocal_rank,
        coalesce(sum(grade / log2(rank + 1)), 0)
            / sum(grade / log2(ideal_rank + 1)) FILTER (ideal_rank <= 10) AS ndcg
    FROM gains LEFT JOIN hits USING (query_id, id) GROUP BY query_id"""

OVERLAP_AFTER_REEMBEDDING = f"""
    WITH {RECORDS}, {TEXT_QUERIES},
    searchable AS (SELECT * EXCLUDE (embedding) FROM records WHERE {valid()}),
    {embedding_cte("renewed", "FROM searchable", "page_content")},
    {hits(NONZERO_QUERIES, name="before", k="4")}, {hits(NONZERO_QUERIES, "renewed", name="after", k="4")}
    SELECT query_id, list(b.id ORDER BY rank) AS old_ids, list(a.id ORDER BY rank) AS new_ids,
        len(list_intersect(old_ids, new_ids))::INT AS shared, old_ids[1] = new_ids[1] AS same_first
    FROM before b JOIN after a USING (query_id, rank) GROUP BY query_id"""

CALIBRATION_EXAMPLES = f"""
    WITH {VECTOR_QUERIES}, {_GRADES}
    SELECT collection_name, {euclidean()} AS distance, {SCORE} AS score, grade >= 1 AS positive
    FROM grades JOIN queries q USING (query_id) JOIN stored_records r USING (collection_name, id)
    WHERE {valid("q.embedding")} AND {valid("r.embedding")}"""
