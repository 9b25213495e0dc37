"""Fetch records by id in bulk, for lookup requests or search hits.

A request is a ``lookup_id, collection_name, ids`` row; redelivered requests are deduplicated.
Unknown and null ids are skipped. The ids are broadcast or used to pre-filter the records, which
avoids shuffling unrequested texts and vectors, and requests for a hot key are spread across tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearframe.functions.literals import sql_in_predicate
from nearframe.functions.vectors import is_valid_vector
from nearframe.operators.changes import RECORD_KEYS
from nearframe.operators.scan import COLLECTION_KEYS
from nearframe.operators.sizing import fits_broadcast, hint_by_size, weigh
from nearframe.operators.skew import salted_join
from nearframe.session import get_size_setting

# A DataFrame of records, or a function that takes materialized ids and reads only candidate records.
RecordSource = DataFrame | Callable[[DataFrame], DataFrame]

_MAX_PUSHDOWN_IDS = 1000
# Hot ids are requested repeatedly, so the row limit is higher than the distinct id limit.
_MAX_INSPECTED_ROWS = 8 * _MAX_PUSHDOWN_IDS
_MAX_PUSHDOWN_ID_LENGTH = 1024
_BYTES_PER_BROADCAST_WORD = 64


def fetch_records_by_ids(
    lookups: DataFrame, source: RecordSource, columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per request and distinct requested record, with the first ``pos`` of its id."""
    requested_ids = (
        _explode_lookup_ids(lookups)
        .groupBy("lookup_id", *RECORD_KEYS)
        .agg(F.expr("min(pos) AS pos"))
    )
    return _join_record_columns(
        requested_ids, "lookup_id", source, RECORD_KEYS, columns
    )


def fetch_vectors_by_ids(
    lookups: DataFrame, source: RecordSource, dimension: int
) -> DataFrame:
    """Return one row per element of ``ids`` that has a valid ``embedding``; ``pos`` is its index."""
    requested_ids = _explode_lookup_ids(lookups).distinct()
    matched = _join_record_columns(
        requested_ids, "lookup_id", source, RECORD_KEYS, ["embedding"]
    )
    valid_vectors = matched.filter(is_valid_vector("embedding", dimension))
    return valid_vectors.select("lookup_id", "pos", "id", "embedding")


def fetch_columns(
    hits: DataFrame,
    source: RecordSource,
    columns: Sequence[str],
    *,
    keys: Sequence[str] = COLLECTION_KEYS,
    size: float | None = None,
) -> DataFrame:
    """Join wide record columns to ``hits``, whose size is measured across all of their columns.

    ``size`` is a known upper bound on their size in bytes. If it is small enough to broadcast, the
    measurement can be skipped.
    """
    if not columns:
        return hits
    join_keys = [*keys, "seq"]
    if (
        size is not None
        and fits_broadcast(hits.sparkSession, size)
        and not callable(source)
    ):
        return F.broadcast(hits).join(source.select(*join_keys, *columns), join_keys)
    return _join_record_columns(hits, "query_id", source, join_keys, columns)


def filter_by_ids(source: RecordSource, ids: DataFrame) -> DataFrame:
    """Return the records whose ``collection_name, id`` appears in ``ids``."""
    ids, size = weigh(ids.select(*RECORD_KEYS))
    records = (
        source(ids)
        if callable(source)
        else source.filter(build_id_pushdown_filter(ids))
    )
    if not fits_broadcast(ids.sparkSession, size):
        records = _apply_bloom_filter(records, ids, RECORD_KEYS)
    return records.join(hint_by_size(ids, size), RECORD_KEYS, "left_semi")


def build_id_pushdown_filter(ids: DataFrame) -> Column:
    """Build a pushdown predicate for the materialized ``ids``; ``true`` if too many or too long."""
    short_id_expr = f"IF(octet_length(id) <= {_MAX_PUSHDOWN_ID_LENGTH}, id, NULL) AS id"
    rows = (
        ids.filter("id IS NOT NULL")
        .selectExpr(short_id_expr)
        .take(_MAX_INSPECTED_ROWS + 1)
    )
    distinct_ids = {id_ for (id_,) in rows}
    within_limits = (
        len(rows) <= _MAX_INSPECTED_ROWS and len(distinct_ids) <= _MAX_PUSHDOWN_IDS
    )
    return F.expr(
        sql_in_predicate("id", distinct_ids)
        if within_limits and None not in distinct_ids
        else "true"
    )


def _explode_lookup_ids(lookups: DataFrame) -> DataFrame:
    return lookups.selectExpr(
        "lookup_id", "collection_name", "posexplode(ids) AS (pos, id)"
    )


def _join_record_columns(
    asked: DataFrame,
    request_id_col: str,
    source: RecordSource,
    keys: list[str],
    columns: Sequence[str],
) -> DataFrame:
    asked, size = weigh(asked)
    records = (source(asked) if callable(source) else source).select(*keys, *columns)
    if fits_broadcast(asked.sparkSession, size):
        return F.broadcast(asked).join(records, keys)
    return salted_join(
        asked, _apply_bloom_filter(records, asked, keys), keys, request_id_col
    )


def _apply_bloom_filter(
    records: DataFrame, listed: DataFrame, keys: list[str]
) -> DataFrame:
    """Drop most records not in ``listed`` before a shuffle, using a size-bounded Bloom filter."""
    num_words = (
        get_size_setting(records.sparkSession, "broadcastBytes")
        // _BYTES_PER_BROADCAST_WORD
    )
    if not num_words:
        return records
    hash_expr = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod(shiftright({hash_expr}, 18), {num_words})")
    bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bitmap = listed.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({bits_expr}) AS _bits")
    )
    might_contain = (word_index == F.col("_word")) & F.expr(
        f"({bits_expr}) & ~_bits = 0"
    )
    return records.join(F.broadcast(bitmap), might_contain, "left_semi")
