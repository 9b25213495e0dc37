"""DuckDB reference queries for the expected output of the delete jobs."""

from nearframe.plans.loading_sql import ACCEPTED_DOCUMENTS, latest_per_id
from nearframe.plans.shared_sql import (
    LOOKUP_IDS,
    MATCHES_FILTER,
    RECORDS,
    RECORDS_WITH_TERMS,
    is_json_object,
    deduplicated,
    valid,
    filter_terms_cte,
)

_REQUESTS = filter_terms_cte(
    "requests",
    f"""SELECT *, CASE
            WHEN ids IS NOT NULL AND metadata_filter IS NOT NULL THEN 'rejected_both'
            WHEN ids IS NULL AND metadata_filter IS NULL THEN 'all'
            WHEN ids IS NOT NULL THEN 'by_ids'
            WHEN {is_json_object("metadata_filter")} THEN 'by_filter'
            ELSE 'rejected_filter' END AS status
        FROM {deduplicated("delete_requests", "request_no")}""",
    "metadata_filter",
)

# Join each request to every record it matches, ignoring the effect of earlier requests.
_TARGETS = f"""{_REQUESTS},
    targets AS (
        SELECT request_no, status, r.*
        FROM requests q JOIN tagged r USING (collection_name)
        WHERE status = 'all'
            OR status = 'by_ids' AND list_contains(ids, id)
            OR status = 'by_filter' AND {MATCHES_FILTER})"""

_COLLECTION_SIZES = "sizes AS (SELECT collection_name, count(*) AS size FROM stored_records GROUP BY ALL)"

DELETE_REPORT = f"""
    WITH {RECORDS_WITH_TERMS}, {_TARGETS}, {_COLLECTION_SIZES},
    credited AS (
        SELECT request_no, count(*) AS hits
        FROM (SELECT min(request_no) AS request_no FROM targets GROUP BY seq) GROUP BY ALL)
    SELECT request_no, collection_name, status, coalesce(hits, 0) AS removed,
        (coalesce(size, 0) - sum(removed) OVER (PARTITION BY collection_name ORDER BY request_no)
        )::BIGINT AS remaining
    FROM requests LEFT JOIN credited USING (request_no) LEFT JOIN sizes USING (collection_name)"""

RECORDS_AFTER_ID_DELETES = f"""
    WITH {RECORDS_WITH_TERMS}, {_TARGETS}
    SELECT seq AS record_no, collection_name, id
    FROM records ANTI JOIN (FROM targets WHERE status = 'by_ids') USING (seq)"""

RECORDS_AFTER_FILTER_DELETES = f"""
    WITH {RECORDS_WITH_TERMS}, {_TARGETS}
    SELECT seq AS record_no, collection_name, id, metadata
    FROM records ANTI JOIN (FROM targets WHERE status = 'by_filter') USING (seq)"""

FILTER_MATCH_COUNTS = f"""
    WITH {RECORDS_WITH_TERMS}, {_TARGETS}, {_COLLECTION_SIZES},
    counts AS (
        SELECT request_no, count(*) AS hits, arg_min(id, seq) AS first_id FROM targets GROUP BY ALL)
    SELECT request_no, collection_name, coalesce(hits, 0) AS matches,
        coalesce(size, 0) AS collection_records, matches / size AS share, first_id
    FROM requests LEFT JOIN counts USING (request_no) LEFT JOIN sizes USING (collection_name)
    WHERE status = 'by_filter'"""

CLEARED_COLLECTIONS = f"""
    WITH {_COLLECTION_SIZES},
    clearing AS (
        SELECT DISTINCT collection_name, true AS asked
        FROM delete_requests WHERE ids IS NULL AND metadata_filter IS NULL)
    SELECT collection_name, asked IS NOT NULL AS cleared, coalesce(metric, 'l2') AS metric,
        coalesce(size, 0) AS records_before, if(cleared, 0, records_before) AS records_after
    FROM vector_collections
    FULL JOIN sizes USING (collection_name) FULL JOIN clearing USING (collection_name)"""

DROPPED_COLLECTIONS = f"""
    WITH {_COLLECTION_SIZES},
    drops AS (SELECT DISTINCT collection_name, true AS asked FROM record_changes WHERE op = 'drop')
    SELECT collection_name,
        CASE WHEN asked IS NULL THEN 'kept'
            WHEN drop_old IS NULL AND size IS NULL THEN 'absent' ELSE 'dropped' END AS status,
        if(asked, coalesce(size, 0), 0) AS records_removed,
        coalesce(size, 0) - records_removed AS records_after
    FROM vector_collections
    FULL JOIN sizes USING (collection_name) FULL JOIN drops USING (collection_name)"""

LOOKUPS_AFTER_ADDING_AND_DELETING = f"""
    WITH {RECORDS}, {ACCEPTED_DOCUMENTS}, {LOOKUP_IDS},
    added AS (
        SELECT collection_name, given_id AS id, doc_no, page_content, metadata
        FROM ({latest_per_id()})),
    merged AS (
        FROM added UNION ALL
        SELECT collection_name, id, NULL, page_content, metadata
        FROM records ANTI JOIN added USING (collection_name, id)),
    {filter_terms_cte("tagged", "FROM merged", "metadata")}, {_TARGETS}
    SELECT DISTINCT lookup_id, id, doc_no, page_content, metadata
    FROM listed JOIN merged USING (collection_name, id)
    ANTI JOIN targets USING (collection_name, id)"""

_UPSERTS = f"""
    upserts AS (
        SELECT 'upserted' AS origin, change_no AS seq_no, collection_name, id, page_content,
            coalesce(metadata, '{{}}') AS metadata
        FROM {deduplicated("record_changes", "change_no")}
        WHERE op = 'upsert' AND id IS NOT NULL AND page_content IS NOT NULL AND {valid()})"""

PURGED_VERSIONS = f"""
    WITH {RECORDS}, {_UPSERTS},
    versions AS (
        SELECT *, row_number() OVER (
            PARTITION BY collection_name, id ORDER BY origin DESC, seq_no DESC) = 1 AS is_current
        FROM (
            FROM upserts UNION ALL
            SELECT 'stored', seq, collection_name, id, page_content, metadata FROM records)),
    {filter_terms_cte("tagged", "FROM versions WHERE is_current", "metadata")}, {_TARGETS},
    removed AS (
        SELECT collection_name, id, min(request_no) AS request_no FROM targets GROUP BY ALL)
    SELECT origin, seq_no, collection_name, id, request_no,
        count(*) FILTER (is_current AND request_no IS NULL) OVER (PARTITION BY page_content)
            AS text_copies
    FROM versions LEFT JOIN removed USING (collection_name, id)
    QUALIFY NOT is_current OR request_no IS NOT NULL"""

RECORDS_AFTER_THREE_LOADS = f"""
    WITH {RECORDS}, {ACCEPTED_DOCUMENTS}, {_UPSERTS},
    added AS (
        SELECT 'added' AS origin, doc_no AS seq_no, collection_name, given_id AS id, page_content,
            metadata
        FROM ({latest_per_id()})),
    reloaded AS (
        FROM added UNION ALL
        SELECT 'stored', seq, collection_name, id, page_content, metadata
        FROM records ANTI JOIN (FROM vector_collections WHERE drop_old) USING (collection_name)
        ANTI JOIN added USING (collection_name, id)),
    {filter_terms_cte("tagged", "FROM reloaded", "metadata")}, {_TARGETS}
    FROM reloaded
    ANTI JOIN targets USING (origin, seq_no) ANTI JOIN upserts USING (collection_name, id)
    UNION ALL
    FROM upserts QUALIFY seq_no = max(seq_no) OVER (PARTITION BY collection_name, id)"""
