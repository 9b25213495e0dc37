"""Vector collections on Spark: store, update and search embeddings in batches."""

import sys

from pyspark import cloudpickle

from nearframe.collection import Collection
from nearframe.documents import Document
from nearframe.retriever import Retriever
from nearframe.session import build_session
from nearframe.sources.index import CellIndex
from nearframe.store import VectorStore
from nearframe.view import StoreView

__all__ = [
    "CellIndex",
    "Collection",
    "Document",
    "Retriever",
    "StoreView",
    "VectorStore",
    "build_session",
]

# Pickle the few functions that run in tasks by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
