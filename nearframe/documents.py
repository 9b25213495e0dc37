"""The ``Document`` type and helpers for converting documents to and from DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from nearframe.functions.metadata import to_json_object
from nearframe.sources.tables import SCHEMAS, create_local_df

Metadata = Mapping[str, Any]


@dataclass(frozen=True)
class Document:
    """A text and its metadata. Any object with these three attributes can be added in its place."""

    page_content: str
    metadata: Metadata = field(default_factory=dict)
    id: str | None = None

    @classmethod
    def from_row(cls, row: Row) -> "Document":
        """Build a document from a record or search hit.

        Metadata that is not a JSON object is treated as empty.
        """
        try:
            metadata = json.loads(row.metadata)
        except json.JSONDecodeError:
            metadata = None
        return cls(
            row.page_content, metadata if isinstance(metadata, dict) else {}, row.id
        )


def create_text_batch(
    spark: SparkSession,
    collection_name: str,
    texts: Iterable[str],
    metadatas: Sequence[Metadata] | None = None,
    ids: Sequence[str | None] | None = None,
) -> DataFrame:
    """Validate the parallel lists and return them as a single-row ``text_batches`` DataFrame."""
    array_columns = {
        "texts": list(texts),
        "metadatas": [to_json_object(metadata) for metadata in metadatas or ()] or None,
        "ids": ids,
    }
    if (
        array_columns["texts"]
        and len(
            {len(values) for values in array_columns.values() if values is not None}
        )
        > 1
    ):
        raise ValueError("There must be as many ids and metadatas as texts.")
    if None in array_columns["texts"]:
        raise ValueError("A text cannot be None.")
    row = {"batch_no": 0, "collection_name": collection_name, **array_columns}
    return create_local_df(spark, [row], SCHEMAS["text_batches"])


def unpack_documents(
    documents: Sequence[Document],
    ids: Sequence[str | None] | None,
    *,
    own_ids_first: bool
) -> tuple[list[str], list[Metadata], Sequence[str | None]]:
    """Split documents into parallel lists of texts, metadatas and ids.

    If given, ``ids`` overrides the documents' own ids, unless ``own_ids_first`` is set and at least
    one document has an id.
    """
    document_ids = [document.id for document in documents]
    if ids is None or (
        own_ids_first and any(doc_id is not None for doc_id in document_ids)
    ):
        ids = document_ids
    return [d.page_content for d in documents], [d.metadata for d in documents], ids


def collect_ordered(df: DataFrame, column: str = "rank") -> list[Row]:
    """Collect the result of a single request to the driver, sorted by ``column``."""
    return sorted(df.collect(), key=lambda row: row[column])
