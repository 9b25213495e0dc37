"""DuckDB reference queries for the change feed jobs."""

from nearframe.plans.shared_sql import (
    MATCHES_FILTER,
    RECORDS,
    SCORE,
    VECTOR_QUERIES,
    hits,
    is_json_object,
    deduplicated,
    valid,
    filter_terms_cte,
)

# Stored records and valid upserts; stored records are ordered before all changes.
_VERSIONS = f"""{RECORDS},
    {filter_terms_cte("feed", f"FROM {deduplicated('record_changes', 'change_no')}", "metadata_filter")},
    written AS (
        SELECT [0, seq] AS seq, NULL::BIGINT AS change_no, '-infinity'::TIMESTAMPTZ AS written_at,
            collection_name, id, page_content, embedding, metadata
        FROM records
        UNION ALL
        SELECT [1, change_no], change_no, changed_at, collection_name, id, page_content, embedding,
            coalesce(metadata, '{{}}')
        FROM feed
        WHERE op = 'upsert' AND id IS NOT NULL AND page_content IS NOT NULL AND {valid()}),
    {filter_terms_cte("versions", "FROM written", "metadata")}"""

# Whether change q supersedes or deletes version r, assuming q comes later.
_ENDS_VERSION_CONDITION = f"""q.collection_name = r.collection_name AND CASE q.op
    WHEN 'upsert' THEN q.id = r.id AND q.page_content IS NOT NULL AND {valid("q.embedding")}
    WHEN 'delete' THEN q.id = r.id
    WHEN 'delete_where' THEN {is_json_object("q.metadata_filter")} AND {MATCHES_FILTER}
    ELSE q.op IN ('clear', 'drop') END"""

LIVE_VERSIONS = f"""{_VERSIONS},
    live AS (FROM versions r ANTI JOIN feed q ON [1, q.change_no] > r.seq AND {_ENDS_VERSION_CONDITION})"""

_LATEST_VERSIONS = f"""{_VERSIONS},
    live AS (FROM versions QUALIFY seq = max(seq) OVER (PARTITION BY collection_name, id))"""

_SELECT_FULL_RECORDS = """
    SELECT collection_name, id, change_no, page_content, embedding, metadata FROM live"""
_SELECT_SCORED_VERSIONS = (
    f"SELECT query_id, rank, id, change_no, {SCORE} AS score FROM hits"
)

RECORDS_AFTER_UPSERTS = f"WITH {_LATEST_VERSIONS} {_SELECT_FULL_RECORDS}"

RECORDS_AFTER_CHANGES = f"WITH {LIVE_VERSIONS} {_SELECT_FULL_RECORDS}"

COMPACTION_REPORT = f"""
    WITH {LIVE_VERSIONS},
    before AS (
        SELECT collection_name, count(*) AS entries_before
        FROM (SELECT collection_name FROM records UNION ALL SELECT collection_name FROM feed)
        GROUP BY ALL)
    SELECT collection_name, entries_before, count(id) AS live_records,
        count(change_no) AS rewritten_records,
        coalesce(sum(length(page_content)), 0)::BIGINT AS live_chars,
        entries_before - live_records AS reclaimed
    FROM before LEFT JOIN live USING (collection_name) GROUP BY collection_name, entries_before"""

NET_CHANGES = f"""
    WITH {LIVE_VERSIONS}
    SELECT collection_name, id,
        CASE WHEN r.seq IS NULL THEN 'insert' WHEN l.seq IS NULL THEN 'delete' ELSE 'update' END
            AS action,
        change_no
    FROM records r FULL JOIN live l USING (collection_name, id)
    WHERE r.page_content IS DISTINCT FROM l.page_content
        OR r.embedding IS DISTINCT FROM l.embedding OR r.metadata IS DISTINCT FROM l.metadata"""

HITS_AS_OF_QUERY_TIME = f"""
    WITH {_VERSIONS}, {VECTOR_QUERIES},
    endings AS (
        SELECT r.seq, min(q.changed_at) AS ended_at
        FROM versions r JOIN feed q ON {_ENDS_VERSION_CONDITION}
        WHERE q.changed_at > r.written_at
            OR q.changed_at = r.written_at AND q.change_no > r.change_no
        GROUP BY ALL),
    spans AS (FROM versions LEFT JOIN endings USING (seq)),
    {hits(records="spans", where="written_at <= asked_at AND coalesce(asked_at < ended_at, true)")}
    {_SELECT_SCORED_VERSIONS}"""

HITS_AFTER_UPSERTS = f"""
    WITH {_LATEST_VERSIONS}, {VECTOR_QUERIES}, {hits(records="live")} {_SELECT_SCORED_VERSIONS}"""
