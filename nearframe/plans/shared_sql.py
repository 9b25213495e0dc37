"""Shared DuckDB SQL fragments used to build the jobs' reference queries.

The reference queries define each job's expected output using brute-force all-pairs comparison,
whereas the jobs use tiling and pruning. They read the input tables, which are registered as views
with the same names.
"""

SCORE = "1::DOUBLE - distance / sqrt(2::DOUBLE)"


def valid(vector: str = "embedding") -> str:
    """Return a SQL predicate that checks that the vector has exactly 64 values, all finite."""
    finite_count = f"len(list_filter({vector}, lambda x: isfinite(x)))"
    return f"coalesce(len({vector}) = 64 AND {finite_count} = 64, false)"


def is_json_object(column: str) -> str:
    """Return a SQL predicate that checks that ``column`` holds a JSON object."""
    return f"coalesce(CASE WHEN json_valid({column}) THEN json_type({column}) = 'OBJECT' END, false)"


def dot(left: str, right: str) -> str:
    """Return a SQL expression for the dot product in double precision."""
    return _elementwise_sum(left, right, "p[1] * p[2]")


def euclidean(left: str = "q.embedding", right: str = "r.embedding") -> str:
    """Return a SQL expression for the Euclidean distance in double precision."""
    return f"sqrt({_elementwise_sum(left, right, '(p[1] - p[2]) * (p[1] - p[2])')})"


def cosine(left: str, right: str) -> str:
    """Return a SQL expression for the cosine similarity, which is 0 if either vector is zero."""
    norm_product = f"sqrt({dot(left, left)}) * sqrt({dot(right, right)})"
    return f"coalesce({dot(left, right)} / nullif({norm_product}, 0), 0)"


def deduplicated(table: str, key_column: str) -> str:
    """Return a subquery that deduplicates ``table`` on ``key_column`` to drop redelivered rows."""
    return f"(SELECT DISTINCT ON ({key_column}) * FROM {table})"


def embedding_cte(name: str, source_sql: str, text_column: str) -> str:
    """Build the CTE ``name``, which adds the ``embedding`` of ``text_column`` to ``source_sql``."""
    return f"""
    {name}_rows AS ({source_sql}),
    {name}_sums AS (
        SELECT text, list(total ORDER BY axis) AS totals
        FROM (
            SELECT text, axis, sum(uses * weights[axis]::DOUBLE) AS total
            FROM (
                SELECT text, lower(word) AS token, count(*) AS uses
                FROM (
                    SELECT text, unnest(regexp_extract_all(text, '[A-Za-z]+')) AS word
                    FROM (SELECT DISTINCT {text_column} AS text FROM {name}_rows))
                GROUP BY ALL)
            JOIN token_vectors USING (token), range(1, 65) axes(axis)
            GROUP BY ALL)
        GROUP BY ALL),
    {name} AS (
        SELECT r.*, CASE
            WHEN s.length > 0 THEN list_transform(totals, lambda x: x / s.length)
            WHEN r.{text_column} IS NOT NULL THEN list_resize([0::DOUBLE], 64, 0)
            END::FLOAT[] AS embedding
        FROM {name}_rows r
        LEFT JOIN (SELECT *, sqrt({dot("totals", "totals")}) AS length FROM {name}_sums) s
            ON s.text = r.{text_column})"""


def filter_terms_cte(name: str, source_sql: str, json_column: str) -> str:
    """Build the CTE ``name``, which adds the ``terms`` of ``json_column`` to ``source_sql``.

    Each top-level key produces one term, so a record matches a filter if it has all of its terms.
    """
    normalized_value = """CASE WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (node.atom::DOUBLE + 0)::VARCHAR
        ELSE node.type || coalesce(node.atom::VARCHAR, '') END"""
    return f"""
    {name}_rows AS ({source_sql}),
    {name}_texts AS MATERIALIZED (
        SELECT DISTINCT {json_column} AS text FROM {name}_rows WHERE {is_json_object(json_column)}),
    {name} AS (
        SELECT r.*, coalesce(t.terms, []) AS terms
        FROM {name}_rows r
        LEFT JOIN (
            SELECT text, list(term) AS terms
            FROM (
                SELECT text,
                    field.key || list([node.fullkey, {normalized_value}] ORDER BY node.fullkey)::VARCHAR AS term
                FROM {name}_texts, json_each(text) field, json_tree(field.value) node
                GROUP BY text, field.key)
            GROUP BY text) t ON t.text = r.{json_column})"""


def hits(
    queries: str = "queries",
    records: str = "records",
    *,
    name: str = "hits",
    k: str = "coalesce(q.k, 4)",
    distance: str | None = None,
    on: str = "q.collection_name = r.collection_name",
    where: str = "true",
) -> str:
    """Build the CTE ``name`` of the top-k records ``r`` per query ``q``, with rank and distance."""
    return f"""
    {name} AS (
        SELECT q.query_id, q, r.*, {distance or euclidean()} AS distance,
            row_number() OVER (PARTITION BY q.query_id ORDER BY distance, r.seq)::INT AS rank
        FROM (FROM {queries} WHERE {valid()}) q JOIN (FROM {records} WHERE {valid()}) r ON {on}
        WHERE {where}
        QUALIFY rank <= {k})"""


def picks(candidates: str = "hits") -> str:
    """Build the CTE ``picks`` of MMR-selected candidates with ``pick_rank``, using recursion."""
    mmr_score = """CASE WHEN list_contains(chosen, i) THEN '-inf'::DOUBLE
        WHEN len(chosen) = 0 THEN relevance[i]
        ELSE weight * relevance[i]
            - (1 - weight) * list_max(list_transform(chosen, lambda j: likeness[i][j])) END"""
    return f"""
    compared AS (
        SELECT a.query_id, a.rank, any_value(coalesce(a.q.k, 4)) AS wanted,
            any_value(if(isfinite(a.q.lambda_mult), a.q.lambda_mult, 0.5)) AS weight,
            any_value({cosine("a.q.embedding", "a.embedding")}) AS relevance,
            list({cosine("a.embedding", "b.embedding")} ORDER BY b.rank) AS likeness
        FROM {candidates} a JOIN {candidates} b USING (query_id)
        GROUP BY ALL),
    steps AS (
        SELECT query_id, wanted, weight, list(relevance ORDER BY rank) AS relevance,
            list(likeness ORDER BY rank) AS likeness, []::BIGINT[] AS chosen
        FROM compared GROUP BY query_id, wanted, weight
        UNION ALL
        SELECT query_id, wanted, weight, relevance, likeness, list_append(
            chosen,
            list_position(list_transform(merit, lambda m: m >= list_max(merit) - 1e-9), true))
        FROM (
            SELECT *, list_transform(range(1, len(relevance) + 1), lambda i: {mmr_score}) AS merit
            FROM steps WHERE len(chosen) < least(wanted, len(relevance)))),
    picks AS (
        SELECT c.*, len(s.chosen)::INT AS pick_rank
        FROM steps s JOIN {candidates} c ON c.query_id = s.query_id AND c.rank = s.chosen[-1])"""


def _elementwise_sum(left: str, right: str, element_expr: str) -> str:
    pairs = f"list_zip({left}::DOUBLE[], {right}::DOUBLE[])"
    return f"list_sum(list_transform({pairs}, lambda p: {element_expr}))"


MATCHES_FILTER = "list_has_all(r.terms, q.terms)"

RECORDS = """
    records AS (
        SELECT record_no AS seq, collection_name, id, page_content, embedding,
            coalesce(metadata, '{}') AS metadata
        FROM stored_records)"""

RECORDS_WITH_TERMS = (
    f"{RECORDS}, {filter_terms_cte('tagged', 'FROM records', 'metadata')}"
)

VECTOR_QUERIES = f"queries AS {deduplicated('vector_queries', 'query_id')}"

FILTERED_VECTOR_QUERIES = filter_terms_cte(
    "queries",
    f"""FROM {deduplicated("vector_queries", "query_id")}
        WHERE metadata_filter IS NULL OR {is_json_object("metadata_filter")}""",
    "metadata_filter",
)

TEXT_QUERIES = embedding_cte(
    "queries", f"FROM {deduplicated('text_queries', 'query_id')}", "query_text"
)

NONZERO_QUERIES = (
    "(FROM queries WHERE len(list_filter(embedding, lambda x: x != 0)) > 0)"
)

LOOKUP_IDS = f"""
    listed AS (
        SELECT lookup_id, collection_name, unnest(ids) AS id,
            (generate_subscripts(ids, 1) - 1)::INT AS pos
        FROM {deduplicated("id_lookups", "lookup_id")})"""
