"""Query API: a single entry point for similarity, MMR and filter retrieval."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearframe import defaults
from nearframe.documents import (
    Document,
    Metadata,
    unpack_documents,
    collect_ordered,
    create_text_batch,
)
from nearframe.functions.metadata import to_json_object
from nearframe.operators.diversity import rerank_mmr
from nearframe.operators.embedding import Model
from nearframe.operators.nearest import DOCUMENT_COLUMNS
from nearframe.operators.options import validate_metric, resolve_retriever_calls
from nearframe.operators.screening import screen
from nearframe.operators.sizing import collect_per_collection, row_bytes_expr
from nearframe.session import ObservedMetrics, materialize
from nearframe.sources.files import Cleanup
from nearframe.sources.tables import create_local_df
from nearframe.store import VectorStore
from nearframe.view import StoreView

_CALL_COLUMNS = ["query_id", "collection_name", "search_type"]
_RESULT_COLUMNS = ["query_id", "collection_name", "rank", "search_type", "id", "seq"]
_PERSISTED_SETTINGS = ("metric", "ef_search")


class ViewProvider(Protocol):
    """A ``VectorStore``, a ``Collection`` or a ``StoreView``."""

    def view(self) -> StoreView:
        """Return a search view of the latest state."""


class ValidatedCalls(NamedTuple):
    """Valid calls with their search types and collections, and rejected calls with a reason."""

    accepted: DataFrame
    rejected: DataFrame
    search_types: set[str]
    collection_names: set[str]


class Retriever:
    """A reusable search configuration bound to a store.

    Either wraps an existing ``store``, or opens one at ``path`` with a ``model`` and populates it
    from ``texts`` or ``documents``. All arguments are validated before anything is written.

    Args:
        texts: A list with optional ``metadatas`` and ``ids``, or a DataFrame of ``text_batches``.
        documents: A list of ``Document``, or a DataFrame of ``incoming_documents``.
        collection_name: The default collection for texts, documents and calls.
        metric, drop_old: Options for opening that collection. ``drop_old`` recreates it, and the
            retriever's ``cleanup`` reports what happened to its old files.
        collections: The same options for multiple collections, as rows of ``collection_name`` and
            any of ``metric``, ``drop_old`` and the default search breadth ``ef_search``.
        approximate: Search a ``VectorStore`` using its saved indexes, which reflect later inserts.
            A retriever that builds its store also indexes it, by default if ``ef_search`` is set.
        load: Idempotency key of the initial load, so a retry after a failure adds no duplicates.
        profiles: Named settings that calls select by ``profile_name``.
        options: Per-call defaults for ``search_type`` (``similarity``, ``mmr`` or ``filter``),
            ``k``, ``fetch_k``, ``lambda_mult``, ``ef_search`` and ``metadata_filter``. Only the
            ``filter`` type applies the filter, and it ignores the query text.
    """

    def __init__(
        self,
        store: ViewProvider | None = None,
        *,
        model: Model | None = None,
        path: str | None = None,
        texts: DataFrame | Sequence[str] | None = None,
        documents: DataFrame | Sequence[Document] | None = None,
        metadatas: Sequence[Metadata] | None = None,
        ids: Sequence[str | None] | None = None,
        collection_name: str = defaults.COLLECTION,
        metric: str | None = None,
        drop_old: bool = False,
        collections: DataFrame | None = None,
        load: str | None = None,
        profiles: DataFrame | None = None,
        approximate: bool | None = None,
        **options: Any,
    ):
        self.options = _merge_options(defaults.RETRIEVER_OPTIONS, options)
        self.profiles = profiles
        self.collection_name = collection_name
        self.cleanup = Cleanup()
        if store is not None:
            build_args = (
                model,
                path,
                texts,
                documents,
                metadatas,
                ids,
                metric,
                collections,
            )
            if drop_old or any(value is not None for value in build_args):
                raise ValueError(
                    "Pass either a store or the inputs for building one, not both."
                )
            if approximate and not isinstance(store, VectorStore):
                raise ValueError(
                    "A collection or a view says itself whether it is approximate."
                )
            self.store = store
            self.approximate = bool(approximate)
            return
        if model is None or path is None:
            raise ValueError(
                "A retriever needs a store, or a model and a path to build one."
            )

        spark = (
            SparkSession.active() if collections is None else collections.sparkSession
        )
        initial_df = _build_initial_documents(
            spark, collection_name, texts, documents, metadatas, ids
        )
        rows = [] if collections is None else collect_per_collection(collections)
        configs = {row.collection_name: row.asDict() for row in rows}
        if collections is None or metric or drop_old:
            default_config = {
                "metric": metric and validate_metric(metric),
                "drop_old": drop_old,
            }
            configs[collection_name] = default_config | {
                "ef_search": self.options["ef_search"]
            }
        self.store = VectorStore(initial_df.sparkSession, path, model)
        add_fn = (
            self.store.add_documents
            if isinstance(documents, DataFrame)
            else self.store.add_texts
        )
        self.cleanup = add_fn(
            initial_df,
            settings={
                name: {s: configs[name].get(s) for s in _PERSISTED_SETTINGS}
                for name in configs
            },
            drop_old=[name for name in configs if configs[name].get("drop_old")],
            load=load,
        ).cleanup
        has_ef_search = self.options["ef_search"] is not None
        self.approximate = has_ef_search if approximate is None else approximate
        if self.approximate:
            self.store.index(configs)

    def invoke(
        self, calls: DataFrame | str, **options: Any
    ) -> DataFrame | list[Document]:
        """Run a single query or a DataFrame of calls. ``options`` override the retriever's own.

        A query string returns its documents, best match first. A DataFrame returns one row per
        hit and no rows for invalid calls; use ``screen`` to get the rejection reasons.
        """
        if not isinstance(calls, str):
            return self.answer(self.screen(calls, **options))
        merged = _merge_options(self.options, options)
        if merged["search_type"] == "filter" and merged["metadata_filter"] is None:
            raise ValueError("Filter retrieval needs a metadata_filter.")
        spark = self._view([]).records.sparkSession
        schema = "query_id bigint, profile_name string, query_text string"
        query_df = create_local_df(
            spark, [{"query_id": 0, "query_text": calls}], schema
        )
        return [
            Document.from_row(hit)
            for hit in collect_ordered(self.invoke(query_df, **options))
        ]

    def resolve(self, calls: DataFrame, **options: Any) -> DataFrame:
        """Return every call with its options resolved and a ``status`` column."""
        calls = _fill_collection_name(calls, self.collection_name)
        return resolve_retriever_calls(
            calls, self.profiles, **_merge_options(self.options, options)
        )

    def screen(self, calls: DataFrame, **options: Any) -> ValidatedCalls:
        """Resolve and materialize the calls, then split them into accepted and rejected."""
        observed = ObservedMetrics(
            self.resolve(calls, **options),
            types="collect_set(IF(status = 'ok', search_type, NULL))",
            names="collect_set(IF(status = 'ok', collection_name, NULL))",
        )
        validated = screen(
            materialize(observed.frame), F.expr("nullif(status, 'ok')"), "query_id"
        )
        return ValidatedCalls(
            *validated, *(set(values or []) for values in observed.totals().values())
        )

    def answer(
        self, calls: ValidatedCalls, columns: Sequence[str] = DOCUMENT_COLUMNS
    ) -> DataFrame:
        """Return the ranked results of the calls that ``screen`` accepted.

        Similarity and MMR calls share a single scan of the vectors. Calls that already have an
        ``embedding`` are not embedded again.
        """
        view, result_dfs = self._view(calls.collection_names), []
        if "filter" in calls.search_types:
            queries = calls.accepted.select(*_CALL_COLUMNS, "k", "metadata_filter")
            result_dfs.append(
                view.filter_search(queries.filter("search_type = 'filter'"), columns=())
            )
        if calls.search_types != {"filter"}:
            result_dfs += _retrieve_by_vector(
                view, calls.accepted, diverse="mmr" in calls.search_types
            )
        hits = reduce(
            DataFrame.union, (df.select(*_RESULT_COLUMNS) for df in result_dfs)
        )
        return view.fetch(hits, columns).select(*_RESULT_COLUMNS, *columns)

    def search_with_scores(
        self, calls: DataFrame, columns: Sequence[str] = DOCUMENT_COLUMNS
    ) -> DataFrame:
        """Return the hits of the similarity calls with ``metric``, ``distance`` and ``score``."""
        validated = self.screen(calls)
        similarity_calls = validated.accepted.filter("search_type = 'similarity'")
        queries = similarity_calls.select(
            "query_id", "collection_name", _get_query_column(calls), "k", "ef_search"
        )
        return self._view(validated.collection_names).similarity_search(
            queries, columns=columns
        )

    def _view(self, collection_names: Iterable[str]) -> StoreView:
        if isinstance(self.store, VectorStore):
            return self.store.view(collection_names, approximate=self.approximate)
        return self.store.view()


def _get_query_column(calls: DataFrame) -> str:
    return "embedding" if "embedding" in calls.columns else "query_text"


def _retrieve_by_vector(
    view: StoreView, calls: DataFrame, *, diverse: bool
) -> list[DataFrame]:
    queries = calls.filter("search_type != 'filter' AND k >= 1").selectExpr(
        *_CALL_COLUMNS,
        _get_query_column(calls),
        "ef_search",
        "lambda_mult",
        "k AS picks",
        "IF(search_type = 'mmr', fetch_k, k) AS k",
    )
    if not diverse:
        return [view.find(queries)]
    neighbors = view.find(queries, with_cosine=True)
    observed = ObservedMetrics(
        neighbors, size=f"sum(IF(search_type = 'mmr', {row_bytes_expr(neighbors)}, 0))"
    )
    neighbors = materialize(observed.frame)
    candidates = view.fetch(
        neighbors.filter("search_type = 'mmr'"), ["embedding"], **observed.totals()
    )
    return [neighbors.filter("search_type = 'similarity'"), rerank_mmr(candidates)]


def _merge_options(
    base: Mapping[str, Any], overrides: Mapping[str, Any]
) -> dict[str, Any]:
    """Validate ``overrides`` and merge them into ``base``, serializing the filter as JSON."""
    if unknown := overrides.keys() - base.keys():
        raise ValueError(f"Unknown search options: {sorted(unknown)}.")
    provided = {name: value for name, value in overrides.items() if value is not None}
    if provided.get("search_type", defaults.SEARCH_TYPE) not in defaults.SEARCH_TYPES:
        raise ValueError(f"The search_type must be one of {defaults.SEARCH_TYPES}.")
    if "metadata_filter" in provided:
        provided["metadata_filter"] = to_json_object(provided["metadata_filter"])
    return {**base, **provided}


def _build_initial_documents(
    spark: SparkSession,
    collection_name: str,
    texts: DataFrame | Sequence[str] | None,
    documents: DataFrame | Sequence[Document] | None,
    metadatas: Sequence[Metadata] | None,
    ids: Sequence[str | None] | None,
) -> DataFrame:
    """Build the rows to load into a new retriever, each with its ``collection_name`` set."""
    if texts is not None and documents is not None:
        raise ValueError(
            "A retriever is built from texts or from documents, not from both."
        )
    source = documents if texts is None else texts
    if metadatas is not None and not isinstance(texts, Sequence):
        raise ValueError("metadatas go with a list of texts.")
    if ids is not None and not isinstance(source, Sequence):
        raise ValueError("ids go with a list of texts or of documents.")
    if isinstance(source, DataFrame):
        return _fill_collection_name(source, collection_name)
    if documents is not None:
        texts, metadatas, ids = unpack_documents(documents, ids, own_ids_first=True)
    return create_text_batch(spark, collection_name, texts or [], metadatas, ids)


def _fill_collection_name(df: DataFrame, default_name: str) -> DataFrame:
    existing_columns = ["collection_name"] if "collection_name" in df.columns else []
    return df.withColumn(
        "collection_name", F.coalesce(*existing_columns, F.lit(default_name))
    )
