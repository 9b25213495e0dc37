"""Run a user-supplied embedding model on the executors."""

import hashlib
import logging
import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearframe.functions.arrays import to_vector_array
from nearframe.session import materialize, get_size_setting

logger = logging.getLogger(__name__)

_MAX_CACHED_MODELS = 4
# LRU cache of model broadcasts, keyed by application ID and the digest of the pickled model.
_broadcast_cache: dict[tuple[str, bytes], Broadcast] = {}


class TextModel(Protocol):
    """A picklable model that runs inside tasks.

    It may also implement ``embed_documents(texts)``, which is then used to embed document batches.
    """

    def embed_query(self, text: str) -> Sequence[float]:
        """Return the embedding of a single text."""


@runtime_checkable
class TableModel(Protocol):
    """A model that embeds with DataFrame operations because it is too large to copy to each task."""

    dimension: int

    def embed_column(self, rows: DataFrame, text: str) -> DataFrame:
        """Return ``rows`` with an ``embedding`` column computed from the column named by ``text``."""


Model = TextModel | TableModel


def embed_documents(
    rows: DataFrame, model: Model, text: str = "page_content"
) -> DataFrame:
    """Add an ``embedding`` column for the documents. Null texts get a null embedding.

    Models that do not implement ``embed_documents`` are called one text at a time, with a warning.
    Any other model error fails the job, as does a result with the wrong number of vectors.
    """
    return _embed(rows, model, text, encode_documents)


def embed_queries(rows: DataFrame, model: Model, text: str = "query_text") -> DataFrame:
    """Add an ``embedding`` column for the queries, using the model's query encoder."""
    return _embed(rows, model, text, encode_queries)


def embed_nonzero_queries(queries: DataFrame, model: Model) -> DataFrame:
    """Embed the queries, drop those with an all-zero ``embedding``, and materialize the result."""
    return materialize(
        embed_queries(queries, model).filter("exists(embedding, x -> x != 0)")
    )


def model_dimension(model: Model) -> int:
    """Return the model's declared embedding dimension, or infer it by embedding a sample text."""
    return getattr(model, "dimension", None) or len(model.embed_query("dimension"))


def broadcast_model(spark: SparkSession, model: TextModel) -> Broadcast:
    """Broadcast the pickled model, reusing it across calls and micro-batches while it is unchanged.

    Raises ``ValueError`` if the pickled model exceeds ``spark.nearframe.modelBytes``.
    """
    pickled = cloudpickle.dumps(model)
    if len(pickled) > get_size_setting(spark, "modelBytes"):
        raise ValueError(
            f"The model takes {len(pickled)} bytes, more than spark.nearframe.modelBytes. "
            "Let it load its weights inside the task, or give it an embed_column method."
        )
    key = spark.sparkContext.applicationId, hashlib.sha256(pickled).digest()
    model_broadcast = _broadcast_cache[key] = _broadcast_cache.pop(
        key, None
    ) or spark.sparkContext.broadcast(pickled)
    for evicted_key in list(_broadcast_cache)[:-_MAX_CACHED_MODELS]:
        _broadcast_cache.pop(evicted_key, None)
    return model_broadcast


def encode_queries(model: TextModel, texts: list[str]) -> np.ndarray:
    """Return one vector per text by calling ``embed_query`` on each."""
    return _validate_embeddings([model.embed_query(text) for text in texts], texts)


def encode_documents(model: TextModel, texts: list[str]) -> np.ndarray:
    """Return one vector per text, using the model's batch API if it has one."""
    try:
        return _validate_embeddings(model.embed_documents(texts), texts)
    except NotImplementedError:
        pass
    except AttributeError as error:
        if error.name != "embed_documents":
            raise
    logger.warning(
        "%s cannot embed batches; embedding one text at a time.", type(model).__name__
    )
    return encode_queries(model, texts)


def _validate_embeddings(
    vectors: Sequence[Sequence[float]], texts: list[str]
) -> np.ndarray:
    if len(vectors) != len(texts):
        raise ValueError(
            f"The model returned {len(vectors)} vectors for {len(texts)} texts."
        )
    matrix = np.asarray(vectors, dtype=np.float32)
    if matrix.ndim != 2 or not np.isfinite(matrix).all():
        raise ValueError(
            "The model must return equally long vectors of finite numbers."
        )
    return matrix


def _embed(
    rows: DataFrame,
    model: Model,
    text: str,
    encode: Callable[[TextModel, list[str]], np.ndarray],
) -> DataFrame:
    if isinstance(model, TableModel):
        return model.embed_column(rows, text)
    model_broadcast = broadcast_model(rows.sparkSession, model)

    @F.arrow_udf("array<float>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task_model = pickle.loads(model_broadcast.value)
        for texts in batches:
            dict_array = texts.dictionary_encode()
            if len(dict_array.dictionary):
                yield to_vector_array(
                    encode(task_model, dict_array.dictionary.to_pylist())
                ).take(dict_array.indices)
            else:
                yield pa.nulls(len(texts), pa.list_(pa.float32()))

    # Nondeterministic so the optimizer never duplicates the expensive UDF in a pushed-down filter.
    return rows.withColumn("embedding", embed.asNondeterministic()(text))
