"""Classify toxicity by compression distance, comparing two dictionaries on each window of a text.

One Zstandard dictionary is trained on toxic documents and one on non-toxic documents. A window is a
*hit* if the toxic dictionary compresses it better by at least a threshold. A logistic regression
maps a document's hit and window counts to a probability. The threshold and the regression are
calibrated on documents held out from dictionary training.

A text that is null or has no words has no windows and scores 0. Texts are never truncated. The
score depends only on the text, so duplicate rows and rows with nulls in other columns are scored
normally. Empty input produces empty output. Added columns replace input columns of the same name.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearframe.llm.boosting import sigmoid
from nearframe.llm.compression import (
    TERM_BYTES,
    extract_terms,
    window_compression_gains,
)
from nearframe.llm.documents import (
    add_columns,
    binary_labels,
    with_join_hint,
    materialize_lookup,
    get_texts_by_ids,
)
from nearframe.llm.words import splitmix64
from nearframe.session import materialize
from nearframe.sources.tables import create_local_df

# Calibration searches thresholds from 1 up to this many bytes.
_MAX_THRESHOLD = 16
_CALIBRATION_FOLDS = 5
# Minimums for adding a term to a dictionary: document frequency within its class, frequency ratio
# to the other class, and log-likelihood ratio against chance.
_MIN_DOCUMENTS = 3
_MIN_CONTRAST = 10
_MIN_EVIDENCE = 7
_STEPS_PER_LOG_UNIT = 16
_L2_PENALTY = 0.05
_NEWTON_STEPS = 40


@dataclass(frozen=True)
class ToxicityModel:
    """The two compression dictionaries, the hit threshold in bytes, and the regression weights.

    ``weights`` holds the intercept and the coefficients for log hit count and log window count.
    """

    toxic: bytes
    ordinary: bytes
    threshold: int
    weights: tuple[float, float, float]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    dictionary_bytes: int = 64 << 10,
) -> ToxicityModel:
    """Train a toxicity model on the ``toxic`` column of ``labels``.

    The dictionaries are trained on at most ``max_rows`` documents per label, sampled by ID hash.
    The remaining labelled documents, at least a fifth of the total, are held out for calibration.
    A model trained without labels never predicts toxic.
    """
    docs = docs.select("doc_id", "text")
    doc_labels = binary_labels(labels, "toxic").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = materialize(doc_labels)
    train_candidates = doc_labels.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(_CALIBRATION_FOLDS)) > 0
    )
    toxic_sample, non_toxic_sample = (
        train_candidates.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
        for label in (1, 0)
    )
    train_labels = materialize_lookup(toxic_sample.union(non_toxic_sample))
    dictionaries = _train_dictionaries(
        docs.join(train_labels, "doc_id"), dictionary_bytes // TERM_BYTES
    )
    holdout_labels = doc_labels.join(train_labels, "doc_id", "left_anti")
    return ToxicityModel(
        *dictionaries, *_calibrate(docs, holdout_labels, *dictionaries)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``n_windows``, ``n_hits``, the probability ``score``, and ``predicted`` (1 if >= 0.5)."""

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        n_windows, n_hits = _count_window_hits(texts, model.toxic, model.ordinary)[
            :, [0, model.threshold]
        ].T
        logits = (
            _build_design_matrix(np.log1p(n_hits), np.log1p(n_windows)) @ model.weights
        )
        return {
            "n_windows": n_windows,
            "n_hits": n_hits,
            "score": sigmoid(logits) * (n_windows > 0),
        }

    scored = add_columns(docs, score_batch, "n_windows long, n_hits long, score double")
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))


def _count_window_hits(
    texts: pa.Array, toxic_dict: bytes, non_toxic_dict: bytes
) -> np.ndarray:
    """Return one row per text: its window count, followed by its hit count at each threshold."""
    text_indices, gains = window_compression_gains(texts, toxic_dict, non_toxic_dict)
    counts = np.zeros((len(texts), _MAX_THRESHOLD + 1), dtype=np.int64)
    np.add.at(counts, (text_indices, np.clip(gains, 0, _MAX_THRESHOLD)), 1)
    return np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]


def _train_dictionaries(examples: DataFrame, max_terms: int) -> tuple[bytes, bytes]:
    """Build the toxic and non-toxic dictionaries from each class's most discriminative terms.

    The built-in Zstandard trainer selects frequent content, which is the same for both classes.
    Near-duplicates are counted once; otherwise every rare word in a heavily duplicated document
    would look discriminative. A second pass uses only the toxic documents that the first pass
    covers poorly, such as those in a rare language.
    """
    features = add_columns(
        examples, _extract_minhash_and_terms, "family long, terms array<long>"
    )
    representative_terms = F.min_by("terms", "doc_id").alias("terms")
    deduped_docs = materialize(
        features.groupBy("family", "label").agg(representative_terms)
    )
    toxic_terms, non_toxic_terms = _select_discriminative_terms(deduped_docs, max_terms)

    toxic_terms_df = create_local_df(
        examples.sparkSession, [{"term": term} for term in toxic_terms], "term long"
    )
    covered_docs = (
        deduped_docs.filter("label = 1")
        .select("family", "label", F.explode("terms").alias("term"))
        .join(with_join_hint(toxic_terms_df, max_terms), "term")
        .groupBy("family", "label")
        .count()
        .filter("count > 2")
    )
    extra_terms, _ = _select_discriminative_terms(
        deduped_docs.join(
            materialize_lookup(covered_docs), ["family", "label"], "anti"
        ),
        max_terms,
    )
    toxic_terms = list(dict.fromkeys(toxic_terms + extra_terms))[:max_terms]
    return tuple(
        np.array(terms[::-1], dtype=np.int64).tobytes()
        for terms in (toxic_terms, non_toxic_terms)
    )


def _select_discriminative_terms(
    deduped_docs: DataFrame, max_terms: int
) -> tuple[list[int], list[int]]:
    """Return the top toxic and non-toxic terms, each by descending log-likelihood ratio."""
    class_sizes = dict(deduped_docs.groupBy("label").count().collect())
    if len(class_sizes) < 2:
        return [], []
    occurrences = deduped_docs.select("label", F.explode("terms").alias("term"))
    count_exprs = [F.expr(f"count_if(label = {label}) AS n{label}") for label in (0, 1)]
    term_counts = occurrences.groupBy("term").agg(*count_exprs)
    rates = {label: F.col(f"n{label}") / size for label, size in class_sizes.items()}
    overall_rate = (F.col("n0") + F.col("n1")) / sum(class_sizes.values())
    log_likelihood_ratio = sum(
        F.zeroifnull(F.col(f"n{c}") * F.log(rates[c] / overall_rate)) for c in (0, 1)
    )
    significant_terms = materialize(
        term_counts.filter(log_likelihood_ratio >= _MIN_EVIDENCE)
    )

    def get_top_terms(label: int) -> list[int]:
        overrepresented = significant_terms.filter(
            rates[label] > _MIN_CONTRAST * rates[1 - label]
        )
        candidates = overrepresented.filter(f"n{label} >= {_MIN_DOCUMENTS}")
        return [
            row.term
            for row in candidates.orderBy(log_likelihood_ratio.desc(), "term").take(
                max_terms
            )
        ]

    return get_top_terms(1), get_top_terms(0)


def _extract_minhash_and_terms(texts: pa.Array) -> list[tuple]:
    """Return each text's word-pair MinHash (usually equal for near-duplicates) and unique terms."""
    terms, counts = extract_terms(texts)
    return [
        (
            (splitmix64(text_terms[:-2]) + text_terms[2:])
            .view(np.int64)
            .min(initial=0),
            np.unique(text_terms).view(np.int64),
        )
        for text_terms in np.split(terms, np.cumsum(counts)[:-1])
    ]


def _calibrate(
    docs: DataFrame, labels: DataFrame, toxic_dict: bytes, non_toxic_dict: bytes
) -> tuple[int, tuple]:
    """Return the threshold and weights that minimize the logistic loss.

    Examples are aggregated into a log-scale histogram of hit and window counts, and only that is
    collected to the driver. Labels are joined after counting hits to avoid shuffling the texts.
    """

    def count_hits(texts: pa.Array) -> dict[str, list]:
        return {"hits": _count_window_hits(texts, toxic_dict, non_toxic_dict).tolist()}

    def log_bin_expr(column: str) -> str:
        return f"round(log1p({column}) * {_STEPS_PER_LOG_UNIT}) / {_STEPS_PER_LOG_UNIT} AS {column}"

    binned = (
        add_columns(get_texts_by_ids(docs, labels), count_hits, "hits array<long>")
        .join(materialize_lookup(labels), "doc_id")
        .selectExpr(
            "label", "hits", f"explode(sequence(1, {_MAX_THRESHOLD})) AS threshold"
        )
        .selectExpr(
            "threshold", "hits[threshold] AS n_hits", "hits[0] AS n_windows", "label"
        )
        .selectExpr(
            "threshold", log_bin_expr("n_hits"), log_bin_expr("n_windows"), "label"
        )
    )
    histogram = np.array(binned.groupBy(*binned.columns).count().collect()).reshape(
        -1, 5
    )
    fits = {
        threshold: _fit_logistic(*histogram[histogram[:, 0] == threshold, 1:].T)
        for threshold in range(1, _MAX_THRESHOLD + 1)
    }
    best_threshold = min(fits, key=lambda threshold: round(fits[threshold][0], 6))
    return best_threshold, tuple(fits[best_threshold][1].tolist())


def _build_design_matrix(log_hits: np.ndarray, log_windows: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(log_hits)), log_hits, log_windows])


def _fit_logistic(
    log_hits: np.ndarray,
    log_windows: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Fit an L2-regularized logistic regression by Newton's method and return its loss and weights.

    One synthetic non-toxic document with no hits acts as a prior.
    """
    design = _build_design_matrix(np.append(log_hits, 0), np.append(log_windows, 0))
    labels = np.append(labels, 0)
    counts = np.append(counts, 1)
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(design @ weights)
        gradient = (
            design.T @ (counts * (labels - probabilities)) - _L2_PENALTY * weights
        )
        hessian = design.T * (counts * probabilities * (1 - probabilities)) @ design
        weights += np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(len(weights)), gradient
        )
    return counts @ np.logaddexp(0, (1 - 2 * labels) * (design @ weights)), weights
