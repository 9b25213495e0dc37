"""Encode and decode a corpus with a byte-level BPE vocabulary.

Null text is treated as empty and yields no tokens. A null token list decodes to an empty string,
and null or unknown ids are skipped. Texts of any length are streamed through the transducers
without truncation. Rows are processed independently, so duplicates and nulls in other columns do
not affect the result, and empty input yields empty output. Added columns overwrite input columns
of the same name.
"""

from array import array

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearframe.llm.documents import add_columns
from nearframe.llm.tokenizer_file import parse_vocabulary
from nearframe.llm.transducer import Decoder, Encoder, PieceCache, Vocabulary
from nearframe.session import get_size_setting
from nearframe.sources.files import Location

_CHUNK_SIZE = 1 << 14


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a vocabulary from a ``tokenizers`` JSON file, which must be small enough to broadcast."""
    text = Location(spark, path).read_text()
    if len(text.encode()) > get_size_setting(spark, "broadcastBytes"):
        raise ValueError(f"{path} is larger than spark.nearframe.broadcastBytes.")
    return parse_vocabulary(text)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into ``token_ids``. Special token strings are encoded as special tokens."""
    codec = _broadcast_codec(docs.sparkSession, vocabulary)
    schema = "token_ids array<int>"
    return add_columns(
        docs, lambda texts: {"token_ids": codec.value.encode(texts)}, schema
    )


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, keeping special tokens."""
    codec = _broadcast_codec(docs.sparkSession, vocabulary)
    schema = "decoded string"
    ids = F.expr("coalesce(token_ids, array())")
    return add_columns(
        docs, lambda token_ids: {"decoded": codec.value.decode(token_ids)}, schema, ids
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, decoded_col: str = "decoded"
) -> DataFrame:
    """Run ``encode`` and then ``decode`` into ``decoded_col`` in a single Python worker pass."""
    codec = _broadcast_codec(docs.sparkSession, vocabulary)

    def round_trip(texts: pa.Array) -> dict:
        token_ids = codec.value.encode(texts)
        return {"token_ids": token_ids, decoded_col: codec.value.decode(token_ids)}

    return add_columns(docs, round_trip, f"token_ids array<int>, {decoded_col} string")


def _broadcast_codec(spark: SparkSession, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast a codec so that workers reuse it, and its cache of merged pieces, across tasks."""
    return spark.sparkContext.broadcast(_Codec(vocabulary))


class _Codec:
    """Applies the transducers to Arrow arrays. Only the piece cache persists between calls."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pieces = PieceCache(vocabulary)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoder = Encoder(self._vocabulary, self._pieces)
        ids = array("i")
        offsets = [0]
        for text in texts.to_pylist():
            *chunk_starts, last_start = range(0, len(text) + 1, _CHUNK_SIZE)
            for start in chunk_starts:
                ids += encoder.feed(text[start : start + _CHUNK_SIZE])
            ids += encoder.finish(text[last_start:])
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.asarray(ids))

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        decoder, texts = Decoder(self._vocabulary), []
        for row in token_ids:
            ids = row.values.drop_null().to_numpy()
            chunks = (
                ids[start : start + _CHUNK_SIZE]
                for start in range(0, len(ids), _CHUNK_SIZE)
            )
            texts.append("".join(map(decoder.feed, chunks)) + decoder.finish())
        return texts
