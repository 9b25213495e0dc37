"""Importance resampling of a corpus towards a target distribution (after Xie et al., 2023).

Texts are represented as bags of hashed word n-grams. A bucket's *gain* is the log ratio of its
probability in the target to that in the corpus, a document's *weight* is the mean gain of its
features, and its *score* adds Gumbel noise, so the top scores form a sample without replacement.
All three are fixed-point integers in thousandths of a natural log unit, so they do not depend on
partitioning. The corpus is read twice and never shuffled; only one count per bucket is collected to
the driver.

Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts
are never truncated. A text that is null or has no words has no features and weight 0. Duplicate
rows are counted and ranked separately. Ties are broken by the smaller id, and rows with a null id
share one noise value and sort first in a tie. An empty corpus gives an empty result, and an empty
target is treated as uniform. Added columns replace input columns of the same name.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearframe.llm.crc import crc32_of_spans
from nearframe.llm.documents import (
    add_columns,
    filter_by_ids,
    materialize_lookup,
    summarize_texts,
)
from nearframe.llm.spans import WordSpans
from nearframe.operators.skew import with_position
from nearframe.session import ObservedMetrics, materialize
from nearframe.sources.files import Location

# The gains array is sent to every task; this limit caps it at 8 MiB.
MAX_BUCKETS = 1 << 20

_SCORE_SCALE = 1000
_NON_WORD_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Space-joined n-grams of 1 to ``longest`` words, hashed into ``buckets`` with CRC-32."""

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(f"Need longest >= 1 and 1 to {MAX_BUCKETS} buckets.")

    def of(self, words: WordSpans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the starting word index and bucket of every n-gram."""
        for length in range(1, self.longest + 1):
            starts = np.flatnonzero(words.room >= length)
            yield starts, crc32_of_spans(
                words.data, *words.runs(starts, length)
            ) % self.buckets

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count the n-grams in each bucket across all texts."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for batch in batches:
                for _, buckets in self.of(WordSpans.of(batch["text"], _NON_WORD_BYTES)):
                    counts += np.bincount(buckets, minlength=self.buckets)
            nonempty_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {"bucket": nonempty_buckets, "features": counts[nonempty_buckets]}
            )

        partial_counts = summarize_texts(
            docs, count_partition, "bucket long, features long"
        )
        totals = (
            partial_counts.groupBy("bucket")
            .agg(F.sum("features").alias("features"))
            .toArrow()
        )
        counts = np.zeros(self.buckets, np.int64)
        counts[totals["bucket"].to_numpy()] = totals["features"].to_numpy()
        return counts


@dataclass(frozen=True)
class ImportanceModel:
    """A feature configuration (``features``) and its per-bucket log ratios (``gains``)."""

    features: HashedNgramFeatures
    gains: np.ndarray

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ImportanceModel":
        """Load a model written by ``save``, to score later batches on the same scale."""
        payload = json.loads(Location(spark, path).read_text())
        features = HashedNgramFeatures(**payload["features"])
        gains = np.array(payload["gains"], np.int64)
        if gains.shape != (features.buckets,):
            raise ValueError(
                f"{path} lacks a gain for each of its {features.buckets} buckets."
            )
        return ImportanceModel(features, gains)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON file, which must not exist yet."""
        payload = {"features": asdict(self.features), "gains": self.gains.tolist()}
        Location(spark, path).write_text(json.dumps(payload))

    def weigh(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute ``n_words``, ``n_features`` and ``weight`` for each text."""
        words = WordSpans.of(texts, _NON_WORD_BYTES)
        word_offsets = np.append(0, np.cumsum(words.counts))
        feature_counts, gain_sums = np.zeros((2, len(texts)), np.int64)
        for starts, buckets in self.features.of(words):
            feature_offsets = np.searchsorted(starts, word_offsets)
            feature_counts += np.diff(feature_offsets)
            gain_sums += np.diff(
                np.append(0, np.cumsum(self.gains[buckets]))[feature_offsets]
            )
        weights = gain_sums // np.maximum(feature_counts, 1)
        return {
            "n_words": words.counts,
            "n_features": feature_counts,
            "weight": weights,
        }


def fit_importance_model(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> ImportanceModel:
    """Fit per-bucket log ratios of ``target`` to ``docs`` frequencies, with add-one smoothing."""
    corpus_counts = features.count(docs) + 1.0
    target_counts = features.count(target) + 1.0
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        features, np.array([math.floor(_SCORE_SCALE * math.log(r)) for r in ratios])
    )


def add_importance_weights(
    docs: DataFrame, model: ImportanceModel, seed: int = 7
) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` and ``score`` (the weight plus Gumbel noise)."""
    weighted = add_columns(
        docs, model.weigh, "n_words long, n_features long, weight long"
    )
    return weighted.withColumn("score", F.col("weight") + _gumbel_noise(seed))


def sample_documents(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Return ``doc_id``, the ``add_importance_weights`` columns and ``rank`` for every row.

    Among documents with at least ``min_words``, the top ``percent`` by score, rounded down, are
    ranked from 1. All others have a null rank. A rank is the number of higher scores plus the
    position among ties, so only the documents that may be sampled are sorted.
    """
    if not 0 <= percent <= 100:
        raise ValueError("The percent must lie between 0 and 100.")
    weighted = add_importance_weights(docs.select("doc_id", "text"), model, seed).drop(
        "text"
    )
    is_eligible = f"n_words >= {min_words}"
    metrics = ObservedMetrics(weighted, eligible=f"count_if({is_eligible})")
    weighted = materialize(metrics.frame)
    sample_size = percent * metrics.totals()["eligible"] // 100

    top_scores = _count_higher_scores(weighted.filter(is_eligible)).filter(
        f"better < {sample_size}"
    )
    joined = weighted.join(materialize_lookup(top_scores), "score", "left")
    is_candidate = F.expr(f"{is_eligible} AND better IS NOT NULL")
    rank_expr = f"IF(better + pos < {sample_size}, better + pos + 1, NULL) AS rank"
    candidates = with_position(joined.filter(is_candidate), ["score"], ["doc_id"])
    unranked = joined.filter(~is_candidate).selectExpr(*weighted.columns, "NULL")
    return candidates.selectExpr(*weighted.columns, rank_expr).union(unranked)


def resample(
    docs: DataFrame, target: DataFrame | ImportanceModel, **options: int
) -> DataFrame:
    """Return the full rows whose ids ``sample_documents`` selects with the given ``options``.

    Passing a fitted model as ``target`` skips the counting pass over the corpus.
    """
    model = (
        target
        if isinstance(target, ImportanceModel)
        else fit_importance_model(docs, target)
    )
    return filter_by_ids(
        docs, sample_documents(docs, model, **options).filter("rank IS NOT NULL")
    )


def kl_divergence(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> float:
    """Return the Kullback-Leibler divergence KL(target || docs) over the features, in nats.

    It is 0 for identical texts. The drop from a corpus to its sample measures the benefit of
    resampling without training on either. Uses add-one smoothing, as in ``fit_importance_model``.
    """
    corpus_counts = features.count(docs) + 1.0
    target_counts = features.count(target) + 1.0
    return float(
        np.average(
            np.log(
                target_counts
                * corpus_counts.sum()
                / (corpus_counts * target_counts.sum())
            ),
            weights=target_counts,
        )
    )


def _count_higher_scores(weighted: DataFrame) -> DataFrame:
    """Return each distinct ``score`` with ``better``, the number of rows that score higher.

    Scores are thousandths of logarithms of 64-bit numbers, so the unpartitioned window covers
    fewer than 120,000 distinct values.
    """
    higher_window = Window.orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    higher_count = F.zeroifnull(F.sum("count").over(higher_window))
    return (
        weighted.groupBy("score").count().select("score", higher_count.alias("better"))
    )


def _gumbel_noise(seed: int) -> Column:
    """Return Gumbel noise derived only from the seed and id, so task retries are deterministic."""
    digest = F.sha2(
        F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_SCORE_SCALE * F.ln(-F.ln(uniform)))
