"""Built-in embedding models. Any object that implements ``embed_query`` can be used instead."""

import string
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearframe.functions.arrays import to_matrix
from nearframe.operators.embedding import Model
from nearframe.operators.sizing import broadcast_if_small
from nearframe.session import materialize, get_size_setting
from nearframe.sources.tables import create_local_df

WORD_PATTERN = "[A-Za-z]+"

# Translation table for UTF-8 bytes: lowercases ASCII letters and maps all other bytes to a space.
_WORD_TRANSLATION_TABLE = bytes(
    byte if bytes([byte]).isalpha() else ord(" ") for byte in range(256)
).lower()


def word_vector_model(token_vectors: DataFrame, dimension: int) -> Model:
    """Build a bag-of-words model from a ``(token, weights)`` table.

    Text is tokenized into lowercased runs of ASCII letters. Its embedding is the L2-normalized sum
    of the token weights, or a zero vector if no token is in the vocabulary. A table within the
    broadcast limit is copied to the tasks; a larger one is joined. Both implementations sum in
    sorted token order, so their embeddings are bitwise identical.
    """
    max_tokens = _max_broadcast_tokens(token_vectors.sparkSession, dimension)
    table = token_vectors.select("token", "weights").limit(max_tokens + 1).toArrow()
    if len(table) > max_tokens:
        return JoinedWordVectors(token_vectors, dimension)
    weights = to_matrix(table["weights"]) if len(table) else np.empty((0, dimension))
    return WordVectors(table["token"].to_pylist(), weights)


class WordVectors:
    """Bag-of-words model with an in-memory vocabulary."""

    def __init__(self, tokens: list[str], weights: np.ndarray):
        self.dimension = weights.shape[1]
        order = sorted(range(len(tokens)), key=tokens.__getitem__)
        self._rows = {
            tokens[token_idx].encode(): row for row, token_idx in enumerate(order)
        }
        self._weights = weights[order].astype(np.float32)

    def embed_documents(self, texts: list[str]) -> np.ndarray:
        """Return one embedding per text."""
        sums = np.array([self._sum(text) for text in texts])
        norms = np.sqrt(np.cumsum(sums * sums, axis=1)[:, -1:])
        return (sums / np.where(norms > 0, norms, 1.0)).astype(np.float32)

    def embed_query(self, text: str) -> np.ndarray:
        """Return the embedding of a single text."""
        return self.embed_documents([text])[0]

    def _sum(self, text: str) -> np.ndarray:
        counts = Counter(
            map(
                self._rows.get, text.encode().translate(_WORD_TRANSLATION_TABLE).split()
            )
        )
        counts.pop(None, None)
        rows = sorted(counts)
        term_freqs = np.fromiter(map(counts.get, rows), np.float64, len(rows))
        return np.add.reduce(
            term_freqs[:, None] * self._weights.take(rows, axis=0), axis=0
        )


class JoinedWordVectors:
    """Bag-of-words model that looks up weights with a join, supporting any vocabulary size."""

    def __init__(self, token_vectors: DataFrame, dimension: int):
        self.dimension = dimension
        self._token_vectors = token_vectors

    def embed_documents(self, texts: list[str]) -> np.ndarray:
        """Return one embedding per text. Triggers a Spark job."""
        rows = [
            {"place": position, "text": text} for position, text in enumerate(texts)
        ]
        texts_df = create_local_df(
            self._token_vectors.sparkSession, rows, "place int, text string"
        )
        embedded = self.embed_column(texts_df, "text").toArrow().sort_by("place")
        return to_matrix(embedded["embedding"]).astype(np.float32)

    def embed_query(self, text: str) -> np.ndarray:
        """Return the embedding of a single text."""
        return self.embed_documents([text])[0]

    def embed_column(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return ``df`` with an ``embedding`` column computed from ``text_col``.

        The most frequent tokens get their weights from a separate small lookup table and are
        excluded from the vocabulary join, where they would be hot keys.
        """
        indexed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        tokenize_expr = (
            f"explode(regexp_extract_all({text_col}, '{WORD_PATTERN}', 0)) AS word"
        )
        words = indexed.selectExpr("_row", tokenize_expr)
        term_freqs = materialize(
            words.groupBy("_row", F.expr("lower(word) AS token")).count()
        )
        max_tokens = _max_broadcast_tokens(df.sparkSession, self.dimension)
        hot_tokens = (
            term_freqs.groupBy("token")
            .count()
            .orderBy(F.desc("count"), "token")
            .limit(max_tokens)
        )
        vocabulary = self._token_vectors.select("token", "weights")
        hot_weights = broadcast_if_small(
            hot_tokens.select("token").join(vocabulary, "token", "left")
        )
        rare_terms = term_freqs.join(hot_weights, "token", "left_anti").join(
            vocabulary, "token"
        )

        sum_expr = f"""aggregate(
            sort_array(collect_list(struct(token, count, weights))),
            array_repeat(0D, {self.dimension}),
            (sums, word) -> zip_with(sums, word.weights, (x, y) -> x + word.count * double(y)))"""
        sums = (
            rare_terms.unionByName(
                term_freqs.join(hot_weights.filter("weights IS NOT NULL"), "token")
            )
            .groupBy("_row")
            .agg(F.expr(f"{sum_expr} AS _sum"))
            .withColumn(
                "_length",
                F.expr("sqrt(aggregate(_sum, 0D, (total, x) -> total + x * x))"),
            )
        )
        embedding_expr = f"""CASE
            WHEN _length > 0 THEN transform(_sum, x -> float(x / _length))
            WHEN {text_col} IS NOT NULL THEN array_repeat(float(0), {self.dimension}) END"""
        return (
            indexed.join(sums, "_row", "left")
            .withColumn("embedding", F.expr(embedding_expr))
            .drop("_row", "_sum", "_length")
        )


class LetterCounts:
    """How often each lower-case letter occurs: a minimal model that embeds one text at a time."""

    dimension = len(string.ascii_lowercase)

    def embed_query(self, text: str) -> np.ndarray:
        """Return the counts of the 26 lowercase letters in ``text``."""
        counts = np.bincount(
            np.frombuffer(text.encode(), dtype=np.uint8), minlength=128
        )
        return counts[ord("a") : ord("z") + 1]


def _max_broadcast_tokens(spark: SparkSession, dimension: int) -> int:
    return get_size_setting(spark, "broadcastBytes") // (4 * dimension + 64)
