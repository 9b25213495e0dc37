"""DuckDB reference queries for the load jobs. Generated ids are random, so they are excluded."""

from nearframe.plans.shared_sql import (
    RECORDS,
    embedding_cte,
    is_json_object,
    deduplicated,
    valid,
)

ACCEPTED_DOCUMENTS = f"""
    accepted AS (
        SELECT doc_no, call_no, coalesce(collection_name, 'DefaultCollection') AS collection_name,
            id AS own_id, caller_id, coalesce(caller_id, id) AS given_id, page_content,
            coalesce(metadata, '{{}}') AS metadata
        FROM {deduplicated("incoming_documents", "doc_no")}
        WHERE page_content IS NOT NULL AND (metadata IS NULL OR {is_json_object("metadata")}))"""

ACCEPTED_TEXTS = f"""
    accepted AS (
        SELECT *, given_id IS NULL OR row_number() OVER (
            PARTITION BY collection_name, given_id ORDER BY batch_no DESC, pos DESC) = 1 AS kept
        FROM (
            SELECT batch_no, (place - 1)::INT AS pos,
                coalesce(collection_name, 'DefaultCollection') AS collection_name,
                ids[place] AS given_id, texts[place] AS page_content,
                coalesce(metadatas[place], '{{}}') AS metadata
            FROM {deduplicated("text_batches", "batch_no")}, unnest(range(1, len(texts) + 1)) places(place)
            WHERE list_count(texts) = len(texts)
                AND coalesce(len(ids), len(texts)) = len(texts)
                AND coalesce(len(metadatas), 0) IN (0, len(texts))))"""

_SOURCE_EXPR = f"""CASE WHEN {is_json_object("metadata")} THEN
    CASE WHEN json_type(metadata, '$.source') = 'VARCHAR' THEN metadata ->> '$.source' END END"""


def latest_per_id(table_name: str = "accepted") -> str:
    """Return SQL for the latest document per collection and id, plus all documents with no id."""
    return f"""FROM {table_name} QUALIFY given_id IS NULL
        OR doc_no = max(doc_no) OVER (PARTITION BY collection_name, given_id)"""


RECORDS_BUILT_FROM_TEXTS = f"""
    WITH {ACCEPTED_TEXTS}, {embedding_cte("saved", "FROM accepted WHERE kept", "page_content")}
    SELECT batch_no, pos, collection_name, given_id, page_content, embedding, metadata FROM saved"""

RECORDS_BUILT_FROM_DOCUMENTS = f"""
    WITH {ACCEPTED_DOCUMENTS},
    renamed AS (
        SELECT * REPLACE (
            if(count(own_id) OVER (PARTITION BY call_no) > 0, own_id, caller_id) AS given_id)
        FROM accepted),
    {embedding_cte("saved", latest_per_id("renamed"), "page_content")}
    SELECT doc_no, collection_name, given_id, page_content, embedding, metadata FROM saved"""

INGESTED_DOCUMENTS = f"""
    WITH {ACCEPTED_DOCUMENTS}, {embedding_cte("saved", latest_per_id(), "page_content")}
    SELECT doc_no, collection_name, given_id, page_content, embedding, metadata FROM saved"""

TEXT_RECEIPTS = f"""
    WITH {ACCEPTED_TEXTS}, {embedding_cte("texts", "FROM accepted", "page_content")}
    SELECT batch_no, pos, t.collection_name, given_id,
        if(s.id IS NOT NULL OR given_id IS NOT NULL AND row_number() OVER (
            PARTITION BY t.collection_name, given_id ORDER BY batch_no, pos) > 1,
            'updated', 'inserted') AS action,
        kept, if(kept, t.embedding, NULL) AS embedding
    FROM texts t
    LEFT JOIN stored_records s ON s.collection_name = t.collection_name AND s.id = t.given_id"""

RECORDS_AFTER_ADDING = f"""
    WITH {RECORDS}, {ACCEPTED_DOCUMENTS}, {embedding_cte("added", latest_per_id(), "page_content")}
    SELECT 'added' AS origin, doc_no AS seq_no, collection_name, given_id, page_content, embedding,
        metadata
    FROM added
    UNION ALL
    SELECT 'stored', seq, collection_name, id, page_content, embedding, metadata
    FROM records r ANTI JOIN added a ON a.collection_name = r.collection_name AND given_id = id"""

RELOAD_COUNTS = f"""
    WITH {ACCEPTED_DOCUMENTS},
    added AS (SELECT collection_name, given_id AS id FROM ({latest_per_id()})),
    flagged AS (FROM vector_collections WHERE drop_old),
    surviving AS (FROM stored_records ANTI JOIN flagged USING (collection_name)),
    facts AS (
        SELECT collection_name, 'registered' AS fact FROM vector_collections
        UNION ALL SELECT collection_name, 'before' FROM stored_records
        UNION ALL SELECT collection_name, 'survived' FROM surviving
        UNION ALL SELECT collection_name, if(record_no IS NULL, 'inserted', 'updated')
            FROM added LEFT JOIN surviving USING (collection_name, id))
    SELECT collection_name, count(*) FILTER (fact = 'before') AS records_before,
        records_before - count(*) FILTER (fact = 'survived') AS discarded,
        count(*) FILTER (fact = 'updated') AS updated,
        count(*) FILTER (fact = 'inserted') AS inserted,
        records_before - discarded + inserted AS records_after
    FROM facts GROUP BY collection_name"""

SYNC_ACTIONS = f"""
    WITH {RECORDS}, {ACCEPTED_DOCUMENTS}, {embedding_cte("latest", latest_per_id(), "page_content")}
    SELECT d.collection_name, given_id AS id, doc_no,
        CASE WHEN r.id IS NULL THEN 'new'
            WHEN r.page_content != d.page_content THEN 'text_changed'
            WHEN r.metadata != d.metadata THEN 'metadata_changed' ELSE 'unchanged' END AS action,
        if(action IN ('new', 'text_changed'), d.embedding, r.embedding) AS embedding
    FROM latest d LEFT JOIN records r ON r.collection_name = d.collection_name AND r.id = given_id
    WHERE given_id IS NOT NULL"""

RECORDS_AFTER_REPLACING_SOURCES = f"""
    WITH {ACCEPTED_DOCUMENTS},
    chunks AS (
        FROM (SELECT *, {_SOURCE_EXPR} AS source FROM accepted) WHERE source IS NOT NULL
        QUALIFY call_no = max(call_no) OVER (PARTITION BY collection_name, source)),
    old AS (
        SELECT record_no, collection_name, id AS given_id, {_SOURCE_EXPR} AS source FROM stored_records)
    SELECT 'added' AS origin, doc_no AS seq_no, collection_name, given_id, source
    FROM ({latest_per_id("chunks")})
    UNION ALL
    SELECT 'stored', * FROM old
    ANTI JOIN chunks a USING (collection_name, source)
    ANTI JOIN chunks b USING (collection_name, given_id)"""

REOPENED_RECORDS = f"""
    WITH {RECORDS}
    SELECT collection_name, id,
        row_number() OVER (PARTITION BY collection_name ORDER BY seq) - 1 AS pos,
        page_content, embedding, metadata
    FROM records WHERE {valid()}"""
