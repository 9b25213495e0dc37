"""Match exact metadata filters against records in bulk using equi-joins.

Even a large number of filters has only a few distinct *key sets*. Projecting a record's metadata
onto a key set yields the signature of the only filter with those keys that the record matches, so
the signature serves as the join key between records and filters. The cost per record depends on
the number of key sets, not the number of filters.

Some metadata keys may be stored as dedicated columns. Predicates on those keys are pushed down to
the scan, and if the filters use no other keys, the metadata is neither read nor parsed.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearframe.functions.literals import text_literal
from nearframe.functions.metadata import (
    EMPTY_OBJECT,
    filter_signature,
    get_term_column_keys,
    term_column,
    terms,
)
from nearframe.operators.scan import COLLECTION_KEYS
from nearframe.operators.sizing import (
    broadcast_if_small,
    estimated_bytes,
    fits_broadcast,
    hint_by_size,
    in_collections,
    row_bytes_expr,
    spread,
)
from nearframe.operators.skew import first_k
from nearframe.session import ObservedMetrics, materialize

FILTER_KEYS = ("collection_name", "signature")

_MAX_PUSHDOWN_FILTERS = 128
_SAMPLE_STRIDE = 32
_PARSED_TERMS_COL = "_parsed_terms"
_KEY_SET_EXPR = r"from_json(substring_index(signature, '\n', 1), 'array<string>')"


def with_signature(requests: DataFrame) -> DataFrame:
    """Replace ``metadata_filter`` with its ``signature``, dropping rows without a valid filter."""
    requests_with_signature = requests.withColumn("signature", filter_signature()).drop(
        "metadata_filter"
    )
    return requests_with_signature.filter("signature IS NOT NULL")


def optional_filter() -> Column:
    """Return ``metadata_filter`` with nulls replaced by the empty filter, which matches everything."""
    return F.expr(f"coalesce(metadata_filter, '{EMPTY_OBJECT}')")


def matches(
    records: DataFrame,
    filters: DataFrame,
    carry: Sequence[str],
    scope: Sequence[str] = COLLECTION_KEYS,
) -> DataFrame:
    """Return one row per filter and matching record, with the filter and ``carry`` columns.

    ``filters`` must have a ``signature`` column and apply to records with the same ``scope``
    values. Requests that share a filter should be aggregated first. Metadata that is null or not a
    JSON object is treated as empty.
    """
    return _FilterMatcher(records, filters, scope).pairs(carry)


def materialize_parsed_metadata(records: DataFrame) -> DataFrame:
    """Materialize the columns ``get_first_matches`` needs so that later calls skip JSON parsing."""
    projected = spread(records.select(*COLLECTION_KEYS, "seq", "id", "metadata"))
    return materialize(
        projected.withColumn(_PARSED_TERMS_COL, terms("metadata")).drop("metadata")
    )


def restrict_by_filter(
    queries: DataFrame, records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Prepare a pre-filtered search by adding ``signature`` to queries and ``signatures`` to records.

    Each record appears once regardless of how many filters it matches. Unmatched ones are dropped.
    """
    queries = _materialize_with_signature(queries)
    matcher = _FilterMatcher(records, queries.select(*FILTER_KEYS).distinct())
    return queries, with_signature_lists(matcher.candidates, matcher.pairs(["seq"]))


def match_query_filters(
    queries: DataFrame, records: DataFrame, carry: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the queries with their filter ``signature``, and the ``matches`` for those filters.

    A null filter matches every record. A filter that is not a JSON object matches none.
    """
    queries = _materialize_with_signature(queries)
    return queries, matches(records, queries.select(*FILTER_KEYS).distinct(), carry)


def with_signature_lists(records: DataFrame, eligible: DataFrame) -> DataFrame:
    """Return the matched records with their ``signatures``, at most one per filter key set."""
    join_keys = [*COLLECTION_KEYS, "seq"]
    signatures = F.expr("sort_array(collect_list(signature)) AS signatures")
    return records.join(
        broadcast_if_small(eligible.groupBy(*join_keys).agg(signatures)), join_keys
    )


def get_first_matches(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return the first ``k`` records, in insertion order, that match each request's filter.

    Each distinct filter is ranked once, regardless of how many requests use it.
    """
    metrics = ObservedMetrics(
        with_signature(requests.filter("k >= 1")), largest_k="max(k)"
    )
    requests = materialize(metrics.frame)
    filters = requests.groupBy(*FILTER_KEYS).agg(F.expr("max(k) AS k"))
    candidates = _get_first_match_candidates(records, filters, **metrics.totals())
    ranked = first_k(candidates, FILTER_KEYS, ["seq"], **metrics.totals())
    # Join on power-of-two rank buckets so that one request with a very large k does not inflate
    # the join for every other request with the same filter.
    ranked = ranked.drop("k").withColumn("band", F.expr("length(bin(rank))"))
    requests = requests.withColumn(
        "band", F.expr("explode(sequence(1, length(bin(k))))")
    )
    return (
        requests.join(ranked, [*FILTER_KEYS, "band"])
        .filter("rank <= k")
        .drop("band", "signature")
    )


def with_match_counts(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Add filter selectivity statistics to each request that has a valid filter.

    The added columns are ``matches``, ``collection_records``, their ratio ``share``, and
    ``first_id``, the id of the earliest match.
    """
    requests = with_signature(requests)
    match_counts = (
        matches(records, requests.select(*FILTER_KEYS).distinct(), ["seq", "id"])
        .groupBy(*FILTER_KEYS)
        .agg(F.expr("count(*) AS matches"), F.expr("min_by(id, seq) AS first_id"))
    )
    collection_counts = records.groupBy("collection_name").agg(
        F.expr("count(*) AS collection_records")
    )
    return (
        requests.join(broadcast_if_small(match_counts), list(FILTER_KEYS), "left")
        .join(broadcast_if_small(collection_counts), "collection_name", "left")
        .fillna(0, ["matches", "collection_records"])
        .withColumn("share", F.expr("try_divide(matches, collection_records)"))
        .drop("signature")
    )


def get_top_filter_keys(requests: DataFrame, count: int) -> list[str]:
    """Return the top ``count`` metadata keys used in filters, most frequent first."""
    keys = requests.select(F.explode(F.map_keys(terms("metadata_filter"))).alias("key"))
    key_counts = keys.groupBy("key").count().orderBy(F.desc("count"), "key")
    return [row.key for row in key_counts.take(count)]


class _FilterMatcher:
    """Materializes and sizes filters, and prunes records to ``candidates`` by predicate pushdown."""

    def __init__(
        self,
        records: DataFrame,
        filters: DataFrame,
        scope: Sequence[str] = COLLECTION_KEYS,
    ):
        self._scope = list(scope)
        self._keys = get_term_column_keys(records)
        collection_expr = "collection_name" if scope else "''"
        column_keys_expr = (
            f"CAST(array({', '.join(map(text_literal, self._keys))}) AS array<string>)"
        )
        metrics = ObservedMetrics(
            filters,
            size=f"sum({row_bytes_expr(filters)})",
            asked=f"collect_set({collection_expr})",
            scanned=f"collect_set(IF(arrays_overlap({_KEY_SET_EXPR}, {column_keys_expr}), NULL, {collection_expr}))",
            parsed=f"collect_set(IF(size(array_except({_KEY_SET_EXPR}, {column_keys_expr})) > 0, {collection_expr}, NULL))",
        )
        self._filters = materialize(metrics.frame)
        self._size, queried_collections, full_scan_collections, self._parsed = (
            metrics.totals().values()
        )
        self.candidates = records.filter(self._within(queried_collections))
        if self._keys and len(full_scan_collections or []) < len(
            queried_collections or []
        ):
            self.candidates = self.candidates.filter(
                self._within(full_scan_collections) | self._on_columns()
            )

    def pairs(self, carry: Sequence[str]) -> DataFrame:
        """Return one row per filter and matching record."""
        can_broadcast = fits_broadcast(self._filters.sparkSession, self._size)
        key_sets = (F.broadcast if can_broadcast else broadcast_if_small)(
            _get_filter_key_sets(self._filters, self._scope)
        )
        record_terms = spread(self.candidates).select(
            *self._scope, *carry, self._terms().alias("terms")
        )
        record_signatures = _compute_record_signatures(
            record_terms, key_sets, self._scope, carry
        )
        return record_signatures.join(
            hint_by_size(self._filters, self._size), [*self._scope, "signature"]
        )

    def _within(self, names: Collection[str]) -> Column:
        return in_collections(names or []) if self._scope else F.lit(bool(names))

    def _terms(self) -> Column:
        if _PARSED_TERMS_COL in self.candidates.columns:
            return F.col(_PARSED_TERMS_COL)
        if self._parsed and not self._keys:
            return terms("metadata")
        map_entries = ", ".join(
            f"{text_literal(key)}, {term_column(key)}" for key in self._keys
        )
        map_expr = f"CAST(map({map_entries}) AS map<string, string>)"
        column_terms = F.expr(
            f"map_filter({map_expr}, (name, term) -> term IS NOT NULL)"
        )
        return F.when(self._within(self._parsed), terms("metadata")).otherwise(
            column_terms
        )

    def _on_columns(self) -> Column:
        """Build a pushdown predicate on key columns, using IS NOT NULL if there are too many values."""
        key_position_expr = (
            f"int(nullif(array_position({_KEY_SET_EXPR}, {{}}), 0))".format
        )
        value_exprs = [
            rf"get(split(signature, '\n'), {key_position_expr(text_literal(key))})"
            for key in self._keys
        ]
        for exprs in (
            value_exprs,
            [f"left({value_expr}, 0)" for value_expr in value_exprs],
        ):
            distinct_values = self._filters.selectExpr(
                f"array({', '.join(exprs)})"
            ).distinct()
            if (
                len(rows := distinct_values.take(_MAX_PUSHDOWN_FILTERS + 1))
                <= _MAX_PUSHDOWN_FILTERS
            ):
                return F.expr(
                    " OR ".join(
                        self._having(values)
                        for (values,) in rows
                        if {*values} != {None}
                    )
                )
        return F.lit(True)

    def _having(self, values: Sequence[str | None]) -> str:
        return " AND ".join(
            f"{term_column(key)} {f'= {text_literal(value)}' if value else 'IS NOT NULL'}"
            for key, value in zip(self._keys, values)
            if value is not None
        )


def _get_first_match_candidates(
    records: DataFrame, filters: DataFrame, largest_k: int
) -> DataFrame:
    """Return a superset of the first ``k`` matches of each filter.

    A filter's k-th match in a hash-based sample is an upper bound on their ``seq``. An unselective
    filter therefore leaves about ``_SAMPLE_STRIDE * k`` rows to sort, regardless of collection size.
    """
    if fits_broadcast(records.sparkSession, estimated_bytes(records)):
        return matches(records, filters, ["seq", "id"])
    sample = records.filter(f"pmod(xxhash64(seq), {_SAMPLE_STRIDE}) = 0")
    sample_matches = first_k(
        matches(sample, filters, ["seq"]), FILTER_KEYS, ["seq"], largest_k
    )
    upper_bounds = sample_matches.filter("rank = k").selectExpr(
        *FILTER_KEYS, "seq AS _latest"
    )
    matched = matches(
        records, filters.join(upper_bounds, list(FILTER_KEYS), "left"), ["seq", "id"]
    )
    return matched.filter("coalesce(seq <= _latest, true)").drop("_latest")


def _materialize_with_signature(queries: DataFrame) -> DataFrame:
    return materialize(
        with_signature(queries.withColumn("metadata_filter", optional_filter()))
    )


def _get_filter_key_sets(filters: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the distinct filter key sets, each with an ``anchor`` join key.

    The anchor is the first key prefixed with a dot. The empty key set uses the empty string, which
    cannot collide with any key's anchor.
    """
    return (
        filters.selectExpr(*scope, r"substring_index(signature, '\n', 1) AS heading")
        .distinct()
        .selectExpr("*", "from_json(heading, 'array<string>') AS shape")
        .selectExpr("*", "coalesce(concat('.', get(shape, 0)), '') AS anchor")
    )


def _compute_record_signatures(
    records: DataFrame, key_sets: DataFrame, scope: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Compute each record's signature for every in-scope key set whose first key is in its ``terms``.

    Any other missing key produces an empty line, which never occurs in a filter's signature.
    """
    explode_keys_expr = (
        "explode(array_append(coalesce(map_keys(terms), array()), NULL)) AS meta_key"
    )
    lines_expr = "array_prepend(transform(shape, name -> terms[name]), heading)"
    signature_expr = rf"""CASE size(shape)
        WHEN 0 THEN heading
        WHEN 1 THEN concat(heading, '\n', terms[meta_key])
        ELSE array_join({lines_expr}, '\n', '') END"""
    return (
        records.selectExpr("*", explode_keys_expr)
        .selectExpr("*", "coalesce(concat('.', meta_key), '') AS anchor")
        .join(key_sets, [*scope, "anchor"])
        .selectExpr(*scope, f"coalesce({signature_expr}, '') AS signature", *carry)
    )
