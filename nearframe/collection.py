"""A plain-Python API for a single collection, intended for notebooks and small applications.

Each call is sent to the store as a single-row DataFrame, so the collection can be of any size. Only
the call's arguments and results pass through the driver. For batch workloads, use ``VectorStore``
and ``StoreView``, which process many requests in one job.
"""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from nearframe import defaults
from nearframe.documents import (
    Document,
    Metadata,
    unpack_documents,
    collect_ordered,
    create_text_batch,
)
from nearframe.functions.metadata import to_json_object
from nearframe.retriever import Retriever
from nearframe.sources.files import Cleanup
from nearframe.sources.tables import SCHEMAS, create_local_df
from nearframe.store import VectorStore
from nearframe.view import StoreView

Query = str | Sequence[float]


class Collection:
    """A handle to a named collection in a store. The collection is created if it doesn't exist.

    Args:
        metric: ``l2``, ``ip`` or ``cosine``. Defaults to the stored metric, or ``l2`` for a new
            collection.
        ef_search: The default search breadth for approximate searches.
        drop_old: Drop and recreate the collection, discarding its records, settings and index.
        approximate: Use the collection's index instead of exact search.
    """

    def __init__(
        self,
        store: VectorStore,
        name: str = defaults.COLLECTION,
        *,
        metric: str | None = None,
        ef_search: int | None = None,
        drop_old: bool = False,
        approximate: bool = False,
    ):
        self.store = store
        self.name = name
        self.approximate = approximate
        store.configure(name, metric=metric, ef_search=ef_search, drop_old=drop_old)

    @classmethod
    def from_texts(
        cls,
        store: VectorStore,
        texts: Iterable[str],
        metadatas: Sequence[Metadata] | None = None,
        ids: Sequence[str | None] | None = None,
        **settings: Any,
    ) -> "Collection":
        """Open a collection with the given ``settings`` and add texts to it."""
        collection = cls(store, **settings)
        collection.add_texts(texts, metadatas, ids)
        return collection

    @classmethod
    def from_documents(
        cls,
        store: VectorStore,
        documents: Sequence[Document],
        ids: Sequence[str | None] | None = None,
        **settings: Any,
    ) -> "Collection":
        """Open a collection and add documents. ``ids`` is used only if no document has an id."""
        return cls.from_texts(
            store, *unpack_documents(documents, ids, own_ids_first=True), **settings
        )

    def add_texts(
        self,
        texts: Iterable[str],
        metadatas: Sequence[Metadata] | None = None,
        ids: Sequence[str | None] | None = None,
    ) -> list[str]:
        """Embed and upsert texts, returning their ids in input order. Missing ids are generated."""
        result = self.store.add_texts(
            create_text_batch(self.store.spark, self.name, texts, metadatas, ids)
        )
        return [row.id for row in sorted(result.entries.select("seq", "id").collect())]

    def add_documents(
        self, documents: Sequence[Document], ids: Sequence[str | None] | None = None
    ) -> list[str]:
        """Embed and upsert documents. If given, ``ids`` overrides the documents' own ids."""
        return self.add_texts(*unpack_documents(documents, ids, own_ids_first=False))

    def search(
        self, query: Query, k: int = defaults.K, **options: Any
    ) -> list[Document]:
        """Return the ``k`` documents nearest to a text or vector query, best match first.

        Supported ``options`` are ``metadata_filter``, which restricts the search, and ``ef_search``.
        """
        return [
            document for document, _ in self.search_with_scores(query, k, **options)
        ]

    def search_with_scores(
        self, query: Query, k: int = defaults.K, **options: Any
    ) -> list[tuple[Document, float]]:
        """Like ``search``, but return (document, score) pairs. Higher scores are better."""
        hits_df = self.view().similarity_search(self._query(query, **options), k)
        return [(Document.from_row(hit), hit.score) for hit in collect_ordered(hits_df)]

    def diverse_search(
        self,
        query: Query,
        k: int = defaults.K,
        fetch_k: int = defaults.FETCH_K,
        lambda_mult: float = defaults.LAMBDA_MULT,
        **options: Any,
    ) -> list[Document]:
        """Select ``k`` of the ``fetch_k`` nearest documents by maximal marginal relevance (MMR)."""
        hits_df = self.view().diverse_search(
            self._query(query, **options), k, fetch_k, lambda_mult
        )
        return [Document.from_row(hit) for hit in collect_ordered(hits_df)]

    def filter_search(
        self, metadata_filter: Metadata, k: int = defaults.K
    ) -> list[Document]:
        """Return the first ``k`` documents matching ``metadata_filter``, in insertion order."""
        request_df = self._call(
            "text_queries", metadata_filter=to_json_object(metadata_filter)
        )
        hits_df = self.store.view([self.name]).filter_search(request_df, k)
        return [Document.from_row(hit) for hit in collect_ordered(hits_df)]

    def get_by_ids(self, ids: Sequence[str]) -> list[Document]:
        """Return the documents for ``ids`` in request order, skipping duplicate and unknown ids."""
        matched_df = self.store.get_by_ids(self._call("id_lookups", ids=ids))
        return [Document.from_row(row) for row in collect_ordered(matched_df, "pos")]

    def vectors_by_ids(self, ids: Sequence[str]) -> dict[str, list[float]]:
        """Return the stored vectors keyed by id, skipping unknown ids."""
        matched_df = self.store.vectors_by_ids(self._call("id_lookups", ids=ids))
        return {row.id: row.embedding for row in collect_ordered(matched_df, "pos")}

    def delete(
        self, ids: Sequence[str] | None = None, metadata_filter: Metadata | None = None
    ) -> int:
        """Delete by ids or by filter, and return the number of records removed.

        Exactly one of the two is required, so that omitting an argument cannot empty the
        collection. Use ``clear`` to delete all records.
        """
        if (ids is None) == (metadata_filter is None):
            raise ValueError("Delete either by ids or by a metadata_filter.")
        filter_json = (
            None if metadata_filter is None else to_json_object(metadata_filter)
        )
        request_df = self._call(
            "delete_requests", request_no=0, ids=ids, metadata_filter=filter_json
        )
        return self.store.delete(request_df).removed.count()

    def clear(self) -> None:
        """Delete all records and keep the settings."""
        self.store.clear([self.name])

    def purge(self) -> Cleanup:
        """Physically remove deleted and superseded records from the collection's files."""
        return self.store.purge([self.name])

    def drop(self) -> Cleanup:
        """Drop the collection. Later reads return no records, and adding records recreates it."""
        return self.store.drop([self.name])

    def view(self) -> StoreView:
        """Return the DataFrame search API over this collection's latest snapshot."""
        return self.store.view([self.name], approximate=self.approximate)

    def as_retriever(self, **options: Any) -> Retriever:
        """Return a ``Retriever`` backed by this collection."""
        return Retriever(self, collection_name=self.name, **options)

    def _call(self, table: str, **values: Any) -> DataFrame:
        row = {"collection_name": self.name, "query_id": 0, **values}
        return create_local_df(self.store.spark, [row], SCHEMAS[table])

    def _query(
        self,
        query: Query,
        metadata_filter: Metadata | None = None,
        ef_search: int | None = None,
    ) -> DataFrame:
        if isinstance(query, str):
            table = "text_queries"
            values = {"query_text": query}
        elif len(query) == self.store.dimension:
            table = "vector_queries"
            values = {"embedding": [float(value) for value in query]}
        else:
            raise ValueError(f"A query vector must have {self.store.dimension} values.")
        if metadata_filter is not None:
            values["metadata_filter"] = to_json_object(metadata_filter)
        request_df = self._call(table, ef_search=ef_search, **values)
        return request_df.select("query_id", "collection_name", "ef_search", *values)
