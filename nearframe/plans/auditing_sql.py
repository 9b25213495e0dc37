"""DuckDB reference queries for the validation and inventory jobs."""

from nearframe.plans.shared_sql import is_json_object, deduplicated, valid

TEXT_BATCH_VALIDATION = """
    SELECT batch_no, deliveries, coalesce(len(texts), 0)::INT AS n_texts,
        CASE WHEN n_texts = 0 THEN 'empty'
            WHEN len(ids) != n_texts THEN 'ids_length'
            WHEN len(metadatas) > 0 AND len(metadatas) != n_texts THEN 'metadatas_length'
            WHEN list_count(texts) < n_texts THEN 'null_text' ELSE 'ok' END AS status,
        if(status = 'ok', n_texts - coalesce(list_count(ids), 0), NULL)::INT AS missing_ids,
        if(status = 'ok', coalesce(list_count(ids) - list_unique(ids), 0), NULL)::INT
            AS repeated_ids
    FROM (SELECT batch_no, texts, ids, metadatas, count(*) AS deliveries
        FROM text_batches GROUP BY ALL)"""

INVALID_VECTORS = f"""
    SELECT DISTINCT origin, seq_no, collection_name,
        CASE WHEN embedding IS NULL THEN 'missing'
            WHEN len(embedding) != 64 THEN 'wrong_length' ELSE 'not_finite' END AS fault,
        len(embedding)::INT AS n_values,
        (n_values - len(list_filter(embedding, lambda x: isfinite(x))))::INT AS n_bad
    FROM (
        SELECT 'stored' AS origin, record_no AS seq_no, collection_name, embedding
        FROM stored_records
        UNION ALL SELECT 'change', change_no, collection_name, embedding
        FROM record_changes WHERE op = 'upsert'
        UNION ALL SELECT 'query', query_id, collection_name, embedding FROM vector_queries)
    WHERE NOT {valid()}"""

RESOLVED_CALLS = f"""
    merged AS (
        SELECT query_id, collection_name, query_text,
            q.profile_name IS NOT NULL AND p.profile_name IS NULL AS is_unknown,
            coalesce(search_type, 'similarity') AS search_type,
            coalesce(q.k, p.k, 4) AS k, coalesce(q.fetch_k, p.fetch_k, 20) AS fetch_k,
            CASE WHEN isfinite(q.lambda_mult) THEN q.lambda_mult
                WHEN isfinite(p.lambda_mult) THEN p.lambda_mult ELSE 0.5 END AS lambda_mult,
            coalesce(q.metadata_filter, p.metadata_filter) AS metadata_filter
        FROM {deduplicated("text_queries", "query_id")} q
        LEFT JOIN retriever_profiles p ON p.profile_name = q.profile_name),
    resolved AS (
        SELECT *, CASE WHEN is_unknown THEN 'unknown_profile'
            WHEN search_type NOT IN ('similarity', 'mmr', 'filter') THEN 'bad_search_type'
            WHEN search_type = 'filter' AND metadata_filter IS NULL THEN 'missing_filter'
            WHEN search_type = 'filter' AND NOT {is_json_object("metadata_filter")} THEN 'bad_filter'
            WHEN search_type != 'filter' AND query_text IS NULL THEN 'missing_text'
            ELSE 'ok' END AS status
        FROM merged)"""

RETRIEVER_CALL_VALIDATION = f"""
    WITH {RESOLVED_CALLS}
    SELECT query_id, search_type, k, fetch_k, lambda_mult, metadata_filter, status FROM resolved"""

RESOLVED_SEARCH_OPTIONS = f"""
    SELECT query_id, coalesce(k, 4) AS k, coalesce(fetch_k, 20) AS fetch_k,
        CASE WHEN q.ef_search IS NOT NULL THEN 'call'
            WHEN c.ef_search IS NOT NULL THEN 'collection' ELSE 'default' END AS origin,
        greatest(coalesce(q.ef_search, c.ef_search, 10), coalesce(k, 4)) AS ef_search,
        greatest(coalesce(q.ef_search, c.ef_search, 10), coalesce(fetch_k, 20)) AS mmr_ef_search
    FROM {deduplicated("vector_queries", "query_id")} q
    LEFT JOIN vector_collections c USING (collection_name)"""

COLLECTION_INVENTORY = f"""
    SELECT collection_name, drop_old IS NOT NULL AS registered, coalesce(metric, 'l2') AS metric,
        count(id) AS records, count(*) FILTER ({valid()}) AS valid_vectors,
        coalesce(sum(length(page_content)), 0)::BIGINT AS text_chars,
        valid_vectors > 0 AS searchable, max(record_no) AS last_record_no
    FROM vector_collections FULL JOIN stored_records USING (collection_name)
    GROUP BY collection_name, drop_old, metric"""

METADATA_PROFILE = f"""
    WITH objects AS MATERIALIZED (FROM stored_records WHERE {is_json_object("metadata")}),
    fields AS (
        SELECT collection_name, field.key AS meta_key,
            CASE WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN field.type = 'VARCHAR' THEN 'string' ELSE lower(field.type) END AS value_type,
            CASE WHEN value_type = 'number' THEN (field.value::DOUBLE + 0)::VARCHAR
                ELSE field.value::VARCHAR END AS spelling
        FROM objects, json_each(metadata) field)
    SELECT collection_name, meta_key, value_type, count(*) AS records,
        if(value_type IN ('array', 'object'), NULL, count(DISTINCT spelling)) AS distinct_values,
        count(*) OVER (PARTITION BY collection_name, meta_key) > 1 AS mixed
    FROM fields GROUP BY collection_name, meta_key, value_type"""
