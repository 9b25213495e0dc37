"""DuckDB reference queries for the corpus jobs, covering the output that needs no model."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_TEXT_SQL = "coalesce(text, '')"
_LOWERCASE_TEXT_SQL = f"translate({_TEXT_SQL}, '{_UPPER}', '{_LOWER}')"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NOTICE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _windows(text_sql: str, word_pattern: str, width: int) -> str:
    """Build the ``texts`` and ``windows`` CTEs.

    ``texts`` splits each document into ``words``. ``windows`` holds the n-gram (``run``) of up to
    ``width`` words at each ``start`` position.
    """
    return f"""
    texts AS (
        SELECT doc_id, {text_sql} AS body, regexp_extract_all(body, '{word_pattern}') AS words FROM documents),
    windows AS (
        SELECT doc_id, start, list(word) OVER (PARTITION BY doc_id ORDER BY start
            ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS run
        FROM (
            SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts))"""


ARCHIVED_PAGES = f"""
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
            nullif(min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
        FROM pages)
    SELECT page_id, strlen(payload) AS payload_bytes,
        array_to_string(list_transform(range(1, 160, 5), lambda bit:
            '{_UPPER}234567'[('0b' || bits[bit:bit + 4])::INT + 1]), '') AS payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM payloads"""

DOCUMENT_STATISTICS = f"""
    WITH {_windows(_TEXT_SQL, _WORD_PATTERN, 8)},
    lined AS (
        SELECT *, list_filter(split(body, chr(10)), lambda l: regexp_matches(l, '{_WORD_PATTERN}')) AS lines
        FROM texts),
    repeated AS (
        FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT start + step) AS n
        FROM repeated, range(8) steps(step) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM lined LEFT JOIN covered USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE {_windows(_LOWERCASE_TEXT_SQL, _WORD_PATTERN, 5)},
    held AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS n
        FROM (SELECT DISTINCT doc_id, run AS shingle FROM windows WHERE len(run) = 5 OR start = 0)),
    links AS MATERIALIZED (
        SELECT a.doc_id AS here, b.doc_id AS there FROM held a JOIN held b USING (shingle)
        GROUP BY here, there, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS here FROM documents
        UNION
        SELECT doc_id, there FROM reached JOIN links USING (here))
    SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM (SELECT doc_id, min(here) AS component_id FROM reached GROUP BY doc_id)
    LEFT JOIN (SELECT DISTINCT doc_id, n FROM held) USING (doc_id)"""

EXACT_DUPLICATE_GROUPS = rf"""
    WITH texts AS (
        SELECT doc_id, regexp_replace({_TEXT_SQL}, '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents)
    SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
        doc_id = keep_id AS kept, sha256(body) AS text_sha256
    FROM texts WINDOW equal AS (PARTITION BY body)"""

SHARD_ASSIGNMENTS = f"""
    WITH sizes AS (SELECT doc_id, strlen({_TEXT_SQL}) + 1 AS size FROM documents),
    cut AS (
        SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 8
            // (2 * sum(size) OVER ()))::INT AS shard
        FROM sizes)
    SELECT *, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM cut"""

BASE_LICENSE_NOTICES = f"""
    WITH {_windows(_LOWERCASE_TEXT_SQL, _NOTICE_WORD_PATTERN, 4)},
    phrases(phrase, label) AS (VALUES
        (['under', 'the', 'mit', 'license'], 'mit'),
        (['apache', 'license', 'version', '2'], 'apache-2'),
        (['cc', 'by', 'nc'], 'cc-by-nc')),
    places AS (FROM windows, phrases WHERE run[1] = phrase[1] AND run[:len(phrase)] = phrase)
    SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base,
        min(start) AS first_word, max(start) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id"""

TOP_COLLOCATIONS = rf"""
    WITH pieces AS (
        SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
        FROM (
            SELECT coalesce(lang, 'und') AS lang,
                unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
            FROM documents)),
    totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
    frequent AS MATERIALIZED (
        SELECT lang, run, count(*) AS f
        FROM (
            SELECT lang, unnest(list_transform(
                range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS run
            FROM pieces, range(1, 6) sizes(size))
        GROUP BY ALL HAVING f >= 100),
    nested AS (
        SELECT lang, run[i:j] AS run, f FROM frequent, range(1, 6) starts(i), range(1, 6) ends(j)
        WHERE i < j AND j <= len(run) AND j - i + 1 < len(run)),
    scored AS (
        SELECT c.lang, array_to_string(c.run, ' ') AS phrase, c.f AS a, head.f AS l, tail.f AS r, n,
            (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
        FROM (
            SELECT *, unnest(range(1, len(run))) AS k
            FROM frequent ANTI JOIN nested USING (lang, run, f)) c
        JOIN totals USING (lang)
        JOIN frequent head ON head.lang = c.lang AND head.run = c.run[:k]
        JOIN frequent tail ON tail.lang = c.lang AND tail.run = c.run[k + 1:]
        QUALIFY row_number() OVER (PARTITION BY c.lang, c.run ORDER BY score, k) = 1)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
        phrase, a, l, r, n, score
    FROM scored QUALIFY rank <= 2000"""
