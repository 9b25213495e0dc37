"""Read-only search API over a snapshot of one or more collections."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearframe import defaults
from nearframe.functions.metadata import get_term_column_keys
from nearframe.functions.vectors import relevance_score
from nearframe.operators.diversity import to_candidate_queries, rerank_mmr
from nearframe.operators.embedding import Model, embed_queries
from nearframe.operators.filters import (
    get_first_matches,
    materialize_parsed_metadata,
    restrict_by_filter,
)
from nearframe.operators.lookups import (
    RecordSource,
    fetch_columns,
    fetch_records_by_ids,
    fetch_vectors_by_ids,
)
from nearframe.operators.nearest import DOCUMENT_COLUMNS, nearest
from nearframe.operators.options import (
    with_collection_metric,
    with_defaults,
    with_ef_search,
)
from nearframe.session import materialize
from nearframe.sources.index import CellIndex

_HIT_COLUMNS = ("rank", "id", "seq")
_INPUT_COLUMNS = {
    "embedding",
    "query_text",
    "k",
    "fetch_k",
    "lambda_mult",
    "ef_search",
    "metadata_filter",
}
_OUTPUT_COLUMNS = {
    *_HIT_COLUMNS,
    "metric",
    "distance",
    "score",
    "cosine",
    *DOCUMENT_COLUMNS,
}


@dataclass(frozen=True)
class StoreView:
    """Search interface over ``records``, which may come from a ``VectorStore`` or any table.

    Each method processes a DataFrame of requests as one batch. A query is a row with a unique
    ``query_id``, a ``collection_name``, and an ``embedding`` or a ``query_text``. Non-null values
    in the option columns (``k``, ``fetch_k``, ``lambda_mult``, ``ef_search``) override the method
    arguments, a ``metadata_filter`` column filters records before ranking, and all other columns
    are passed through to the hits. Each hit has a 1-based ``rank``, the record's ``id``, its
    insertion sequence number ``seq``, and the record columns listed in ``columns``.

    Attributes:
        content: The records, or a callable that loads them lazily when a search needs all of them.
        model: Embedding model for text queries.
        settings: Per-collection ``metric`` and ``ef_search``. The defaults apply if omitted.
        index: Index for approximate nearest neighbor search.
        by_id: Record source that reads by id for lookups and hits, avoiding a full scan.
        keep_parsed: Parse the metadata once, on the first ``filter_search``, and materialize it in
            the shared directory. Useful when many query batches run against unchanged records.
    """

    content: DataFrame | Callable[[], DataFrame]
    dimension: int
    model: Model | None = None
    settings: DataFrame | None = None
    index: CellIndex | None = None
    by_id: RecordSource | None = None
    keep_parsed: bool = False

    @cached_property
    def records(self) -> DataFrame:
        """All records. Not loaded by ``by_id`` lookups or ``index`` searches."""
        return self.content() if callable(self.content) else self.content

    @cached_property
    def _filterable(self) -> DataFrame:
        should_materialize = self.keep_parsed and not get_term_column_keys(self.records)
        return (
            materialize_parsed_metadata(self.records)
            if should_materialize
            else self.records
        )

    def similarity_search(
        self,
        queries: DataFrame,
        k: int = defaults.K,
        *,
        metric: str | None = None,
        columns: Sequence[str] = DOCUMENT_COLUMNS,
    ) -> DataFrame:
        """Return the ``k`` nearest records per query, with ``metric``, ``distance`` and ``score``.

        Higher scores are better. The score is the relevance score for ``l2``, and the inner product
        or cosine similarity for the other metrics. ``metric`` overrides the per-collection metric.
        """
        passthrough_columns = _get_passthrough_columns(queries)
        hits = self.find(with_defaults(queries, k=k), metric=metric, fetch=columns)
        similarity = F.expr("0D - distance")
        score = F.when(F.expr("metric = 'l2'"), relevance_score()).otherwise(similarity)
        return hits.select(
            *passthrough_columns,
            *_HIT_COLUMNS,
            *columns,
            "metric",
            "distance",
            score.alias("score"),
        )

    def diverse_search(
        self,
        queries: DataFrame,
        k: int = defaults.K,
        fetch_k: int = defaults.FETCH_K,
        lambda_mult: float = defaults.LAMBDA_MULT,
        *,
        columns: Sequence[str] = DOCUMENT_COLUMNS,
    ) -> DataFrame:
        """Select ``k`` of each query's ``fetch_k`` nearest records by maximal marginal relevance.

        A ``lambda_mult`` of 1 maximizes relevance and 0 maximizes diversity. Hits are ranked in
        selection order, and ``candidate_rank`` is their rank by ``distance``.
        """
        passthrough_columns = _get_passthrough_columns(queries)
        queries = with_defaults(queries, k=k, fetch_k=fetch_k, lambda_mult=lambda_mult)
        candidates = self.find(
            to_candidate_queries(queries), fetch=["embedding"], with_cosine=True
        )
        hits = self.fetch(rerank_mmr(candidates), columns)
        return hits.select(
            *passthrough_columns, *_HIT_COLUMNS, *columns, "candidate_rank", "distance"
        )

    def filter_search(
        self,
        queries: DataFrame,
        k: int = defaults.K,
        *,
        columns: Sequence[str] = DOCUMENT_COLUMNS,
    ) -> DataFrame:
        """Return the first ``k`` records matching each ``metadata_filter``, in insertion order."""
        passthrough_columns = _get_passthrough_columns(queries)
        filter_queries = with_defaults(queries, k=k).select(
            *passthrough_columns, "k", "metadata_filter"
        )
        hits = self.fetch(get_first_matches(filter_queries, self._filterable), columns)
        return hits.select(*passthrough_columns, *_HIT_COLUMNS, *columns)

    def get_by_ids(self, lookups: DataFrame) -> DataFrame:
        """Return the documents requested by each ``lookup_id, collection_name, ids`` row."""
        matched_records = fetch_records_by_ids(
            lookups, self.by_id or self.records, DOCUMENT_COLUMNS
        )
        return matched_records.select("lookup_id", "id", "pos", *DOCUMENT_COLUMNS)

    def vectors_by_ids(self, lookups: DataFrame) -> DataFrame:
        """Return the vectors requested by each lookup, with their ``pos`` in its id list."""
        return fetch_vectors_by_ids(lookups, self.by_id or self.records, self.dimension)

    def fetch(
        self, hits: DataFrame, columns: Sequence[str], size: int | None = None
    ) -> DataFrame:
        """Join record columns onto ``hits``. ``size`` is the size of the hits in bytes, if known."""
        if not columns:
            return hits
        return fetch_columns(hits, self.by_id or self.records, columns, size=size)

    def find(
        self,
        queries: DataFrame,
        *,
        metric: str | None = None,
        fetch: Sequence[str] = (),
        with_cosine: bool = False,
    ) -> DataFrame:
        """Return the hits for queries with a resolved ``k``. Shared by all vector searches."""
        if "embedding" not in queries.columns:
            if self.model is None:
                raise ValueError("Searching by text needs an embedding model.")
            # Materialize first, or each task would run two Python workers (embedding and search).
            queries = materialize(embed_queries(queries, self.model).drop("query_text"))
        resolved_metric = metric or defaults.METRIC
        if metric is None and self.settings is not None:
            queries = with_collection_metric(queries, self.settings)
            resolved_metric = F.col("metric")
        search_options = {"metric": resolved_metric, "with_cosine": with_cosine}

        if self.index is not None:
            if self.settings is not None:
                queries = with_ef_search(queries, self.settings).drop("origin")
            return self.fetch(self.index.search(queries, **search_options), fetch)
        if "metadata_filter" in queries.columns:
            queries, filtered_records = restrict_by_filter(queries, self.records)
            return self.fetch(
                nearest(queries, filtered_records, self.dimension, **search_options),
                fetch,
            )
        return nearest(
            queries, self.records, self.dimension, fetch=fetch, **search_options
        )

    def view(self) -> "StoreView":
        """Return ``self``, so that a view can be used in place of a store for reads."""
        return self


def _get_passthrough_columns(queries: DataFrame) -> list[str]:
    if conflicting_columns := _OUTPUT_COLUMNS.intersection(queries.columns):
        raise ValueError(
            f"Rename the query columns {sorted(conflicting_columns)}; hits have such columns too."
        )
    return [name for name in queries.columns if name not in _INPUT_COLUMNS]
