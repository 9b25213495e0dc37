"""DuckDB reference queries for the record-to-record similarity jobs."""

from nearframe.plans.shared_sql import (
    LOOKUP_IDS,
    RECORDS,
    SCORE,
    hits,
    is_json_object,
    valid,
)

_LINKS = f"""{RECORDS},
    sources AS (SELECT *, seq AS query_id FROM records),
    {hits("sources", name="links", k="4", where="q.seq != r.seq")}"""

_SEED_RECORDS = f"""{LOOKUP_IDS},
    starts AS (
        SELECT DISTINCT lookup_id, collection_name, id, seq, embedding
        FROM listed JOIN records USING (collection_name, id) WHERE {valid()})"""

_TOPIC_EXPR = f"""CASE WHEN {is_json_object("metadata")} THEN
    CASE WHEN json_type(metadata, '$.topic') = 'VARCHAR' THEN metadata ->> '$.topic' END END"""

_SAME_LABEL = "q.label IS NULL OR q.label = r.label"

NEAREST_TO_EXAMPLES = f"""
    WITH {RECORDS}, {_SEED_RECORDS},
    queries AS (
        SELECT lookup_id AS query_id, collection_name, any_value(examples) AS examples,
            list(mean ORDER BY axis) AS embedding
        FROM (
            SELECT lookup_id, collection_name, axis, list(seq) AS examples,
                sum(embedding[axis]::DOUBLE) / count(*) AS mean
            FROM starts, range(1, 65) axes(axis) GROUP BY ALL)
        GROUP BY ALL),
    {hits(k="4", where="NOT list_contains(q.examples, r.seq)")}
    SELECT query_id AS lookup_id, rank, id, {SCORE} AS score FROM hits"""

NEIGHBOR_LINKS = f"""
    WITH {_LINKS}
    SELECT collection_name, q.id, rank, links.id AS neighbor_id, distance FROM links"""

NEIGHBORS_WITH_SAME_LABEL = f"""
    WITH points AS (SELECT vec_id AS seq, embedding, label FROM embeddings),
    queries AS (SELECT *, seq AS query_id FROM points),
    {hits("queries", "points", k="4", on="q.seq != r.seq", where=_SAME_LABEL)}
    SELECT query_id AS vec_id, rank, seq AS neighbor_id, distance FROM hits"""

RECORDS_WITHIN_THREE_HOPS = f"""
    WITH RECURSIVE {_LINKS}, {_SEED_RECORDS},
    reached AS (
        SELECT lookup_id, seq, id, 0 AS hops FROM starts
        UNION
        SELECT lookup_id, links.seq, links.id, hops + 1
        FROM reached JOIN links ON links.query_id = reached.seq WHERE hops < 3)
    SELECT lookup_id, id, min(hops) AS hops FROM reached GROUP BY ALL"""

PROPOSED_TOPICS = f"""
    WITH {RECORDS},
    labeled AS (SELECT *, {_TOPIC_EXPR} AS topic FROM records WHERE {valid()}),
    queries AS (SELECT *, seq AS query_id FROM labeled WHERE topic IS NULL),
    {hits(records="(FROM labeled WHERE topic IS NOT NULL)", k="4")},
    tallies AS (
        SELECT query_id, topic, count(*) AS votes, sum(votes) OVER (PARTITION BY query_id) AS voters
        FROM hits GROUP BY query_id, topic
        QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, min(rank)) = 1)
    SELECT collection_name, id, tallies.topic, coalesce(votes, 0)::INT AS votes,
        coalesce(voters, 0)::INT AS neighbors
    FROM queries LEFT JOIN tallies USING (query_id)"""
