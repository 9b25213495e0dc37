"""DuckDB reference queries for the streaming jobs whose final output has no batch equivalent."""

from nearframe.plans.retrieving_sql import RETRIEVER_RESULTS
from nearframe.plans.shared_sql import (
    RECORDS,
    SCORE,
    TEXT_QUERIES,
    VECTOR_QUERIES,
    hits,
)

TIMESTAMPED_RESULTS = f"""
    WITH {RECORDS}, {VECTOR_QUERIES}, {hits()}
    SELECT query_id, rank, id, {SCORE} AS score, q.asked_at FROM hits"""

RETRIEVED_IDS = f"SELECT query_id, rank, search_type, id FROM ({RETRIEVER_RESULTS})"

DAILY_SEARCH_HEALTH = f"""
    WITH {RECORDS}, {TEXT_QUERIES}, {hits(k="1")}
    SELECT queries.collection_name, make_timestamp(epoch_us(asked_at))::DATE AS asked_on,
        count(*) AS queries, count(*) - count(rank) AS unanswered,
        avg({SCORE}) AS mean_best_score, min({SCORE}) AS min_best_score
    FROM queries LEFT JOIN hits USING (query_id) GROUP BY ALL"""
