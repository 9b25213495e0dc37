"""Column expressions for metadata and filters, both stored as JSON object strings.

Values are canonicalized (keys sorted, strings unescaped, numbers normalized), so JSON equality
reduces to string equality and filters can be matched with ordinary equi-joins.
Columns are passed by name.
"""

import json
import re
from collections.abc import Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMPTY_OBJECT = "{}"
# The signature of the empty filter, which matches every record.
MATCH_ALL = "[]"

_TERM_PREFIX = "metadata_term_"
# Tokenizes JSON into strings, numbers, and the text between them.
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|-?\d[\d.E-]*|[^"\d-]+'
# Numbers with an exponent or very many digits parse as doubles, which print as 300.0 or 3.0E-5.
_MAYBE_DOUBLE_PATTERN = r"\d(?:[eE]|[\d.]{30})"
_DOUBLE_PATTERN = r"-?\d+\.(?:\d+E-?\d+|0\b)"


def _parse_fields_sql(column: str) -> str:
    """Return SQL that parses a JSON object into a map of variants, or null if not a valid object."""
    # The parser ignores anything after the first value. Trailing text cannot be valid in both an
    # array and an object, so wrapping the input in each of them detects it. The array check is
    # skipped when the first closing brace ends the input, as there can be no trailing text.
    return f"""IF(
        instr({column}, '}}') = length({column})
            OR json_array_length(concat('[', {column}, ']')) = 1,
        try_variant_get(
            try_parse_json(concat('{{"v":', {column}, '}}')), '$.v', 'map<string, variant>'),
        NULL)"""


def _normalize_numbers_sql(json_expr: str) -> str:
    """Return SQL that rewrites doubles in a JSON string as decimals without trailing zeros."""
    return rf"""IF(
        {json_expr} NOT RLIKE r'{_DOUBLE_PATTERN}',
        {json_expr},
        array_join(transform(regexp_extract_all({json_expr}, r'{_JSON_TOKEN_PATTERN}', 0), token -> IF(
            token RLIKE r'^{_DOUBLE_PATTERN}$',
            regexp_replace(format_string('%.340f', double(token) + 0D), r'\.?0+$', ''),
            token)), ''))"""


def _terms(column: str) -> str:
    serialized = f"transform_values({_parse_fields_sql(column)}, (name, field) -> to_json(field))"
    normalized = f"transform_values({serialized}, (name, json) -> {_normalize_numbers_sql('json')})"
    return f"IF({column} RLIKE r'{_MAYBE_DOUBLE_PATTERN}', {normalized}, {serialized})"


def is_json_object(column: str) -> Column:
    """Check whether the string is a strictly valid JSON object. Never returns null."""
    return F.expr(f"{_parse_fields_sql(column)} IS NOT NULL")


def terms(column: str) -> Column:
    """Map each top-level key, in sorted order, to its term: the canonical JSON of its value."""
    return F.expr(_terms(column))


def term_column(key: str) -> str:
    """Return the term column name for a metadata key. Distinct keys never collide."""
    escaped_key = re.sub(
        rb"[^a-z0-9]", lambda match: b"_%02x" % ord(match[0]), key.encode()
    )
    return _TERM_PREFIX + escaped_key.decode()


def with_term_columns(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add one column per key holding its term from ``metadata``, or null if the key is missing.

    Terms preserve the JSON type: 3 and 3.0 both become ``3``, while "3" keeps its quotes.
    """
    if not keys:
        return records
    columns = {term_column(key): F.col("_terms")[key] for key in keys}
    return (
        records.withColumn("_terms", terms("metadata"))
        .withColumns(columns)
        .drop("_terms")
    )


def get_term_column_keys(records: DataFrame) -> list[str]:
    """Return the metadata keys for which ``with_term_columns`` has added columns."""
    names = (name for name in records.columns if name.startswith(_TERM_PREFIX))
    return [
        unquote(name.removeprefix(_TERM_PREFIX).replace("_", "%")) for name in names
    ]


def filter_signature(column: str = "metadata_filter") -> Column:
    """Return a canonical string shared by equivalent filters, or null if not a JSON object.

    The first line is a JSON array of the filter's keys, followed by one line per value.
    """
    lines = "array_prepend(map_values(terms), to_json(map_keys(terms)))"
    return F.expr(
        rf"transform(array({_terms(column)}), terms -> array_join({lines}, '\n'))[0]"
    )


def get_string_field(column: str, key: str) -> Column:
    """Return the unescaped value of a top-level key if it is a JSON string, otherwise null."""
    serialized = F.to_json(
        F.try_element_at(F.expr(_parse_fields_sql(column)), F.lit(key))
    )
    quoted = F.regexp_extract(serialized, '(?s)^".*', 0)
    return F.try_parse_json(quoted).cast("string")


def value_type(term: str) -> Column:
    """Return the JSON type of a value produced by ``terms``."""
    return F.expr(f"""CASE left({term}, 1)
            WHEN '"' THEN 'string' WHEN '[' THEN 'array' WHEN '{{' THEN 'object'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
            ELSE 'number' END""")


def coalesce_empty_object(column: str = "metadata") -> Column:
    """Replace null with an empty JSON object."""
    return F.expr(f"coalesce({column}, '{EMPTY_OBJECT}')")


def to_json_object(value: Mapping[str, Any]) -> str:
    """Serialize a metadata or filter mapping to a JSON string."""
    if not isinstance(value, Mapping):
        raise ValueError(
            f"Metadata and filters must be mappings, not {type(value).__name__}."
        )
    return json.dumps(dict(value), allow_nan=False, ensure_ascii=False)
