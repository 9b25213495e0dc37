"""Quality filtering using document statistics, two heuristic rules and boosted trees.

A null text is treated as empty: all its statistics are 0 and it fails the rules. Texts are never
truncated. Results depend only on a row's text, so duplicate rows and nulls in other columns have
no effect, and empty input gives an empty result. Added columns replace input columns of the same
name.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearframe.llm.boosting import Booster, Forest
from nearframe.llm.documents import add_columns, binary_labels, with_join_hint
from nearframe.llm.words import Words, factorize_pairs, factorize_windows

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capital_words",
    "n_letter_words",
    "n_sentence_ends",
)

# Each feature is (numerator, optional denominator, monotonic constraint). The constraint on the
# score is 1 for increasing, -1 for decreasing and 0 for unconstrained.
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_symbols", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_words", "n_lines", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_capital_words", "n_words", -1),
    ("n_letter_words", "n_words", 1),
    ("n_sentence_ends", "n_words", 0),
)

_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns for every text.

    ``word_chars`` counts code points in words and ``n_symbols`` the characters ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by any 8-gram that repeats within the text, including its first occurrence.
    """
    return add_columns(docs, _compute_statistics, _STATISTICS_SCHEMA)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    booster: Booster = Booster(),
) -> Forest:
    """Fit boosted trees to ``labels.quality`` on at most ``max_rows`` documents, sampled by id hash.

    Only their statistics are collected to the driver. Unless both classes are present, the model
    accepts every document.
    """
    matched_labels = binary_labels(labels, "quality").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    texts = docs.select("doc_id", "text").join(
        with_join_hint(sampled_labels, max_rows), "doc_id"
    )
    example = F.min(F.array("label", *STATISTICS)).alias("example")
    examples = (
        with_statistics(texts)
        .groupBy("doc_id")
        .agg(example)
        .toArrow()
        .sort_by("doc_id")
    )
    columns = (
        pc.list_flatten(examples["example"])
        .to_numpy()
        .reshape(-1, len(STATISTICS) + 1)
        .T
    )
    features = build_feature_matrix(dict(zip(STATISTICS, columns[1:])))
    return booster.fit(
        features, columns[0], [constraint for _, _, constraint in FEATURES]
    )


def score_quality(docs: DataFrame, model: Forest, threshold: float = 0.5) -> DataFrame:
    """Add the statistics, the model's ``quality_score``, ``base_failed`` and ``kept``.

    ``base_failed`` means fewer than 20 words, or over 30% of them repeated. A document is kept if
    it passes those rules and its score is at least ``threshold``.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        statistics = _compute_statistics(texts)
        return {
            **statistics,
            "quality_score": model.probabilities(build_feature_matrix(statistics)),
        }

    fails_rules = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        add_columns(docs, score_batch, f"{_STATISTICS_SCHEMA}, quality_score double")
        .withColumn("base_failed", F.expr(fails_rules))
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality_score") >= threshold)
        )
    )


def drop_low_quality(
    docs: DataFrame, model: Forest, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps, with their original columns unchanged."""
    scored = score_quality(
        docs.select(F.struct("*").alias("row"), "text"), model, threshold
    )
    return scored.filter("kept").select("row.*")


def build_feature_matrix(statistics: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return the ``FEATURES`` as a matrix with one row per document."""
    return np.column_stack(
        [
            statistics[numerator]
            / (np.maximum(statistics[denominator], 1) if denominator else 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    vocabulary = words.vocabulary
    per_text_codes = factorize_pairs(words.owners, words.codes)
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(vocabulary)),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": words.count(_repeated_window_mask(per_text_codes)),
        "n_lines": n_lines,
        "n_distinct_words": _count_distinct_per_text(
            per_text_codes, words.owners, len(texts)
        ),
        "n_capital_words": words.total(pc.utf8_is_upper(vocabulary)),
        "n_letter_words": words.total(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_sentence_ends": words.total(
            pc.match_substring_regex(vocabulary, "[.!?。]$")
        ),
    }


def _repeated_window_mask(per_text_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated window.

    No two texts share a code, so a window can only repeat within one text.
    """
    windows = factorize_windows(per_text_codes, REPEAT_WINDOW)
    starts = np.flatnonzero(np.bincount(windows)[windows] > 1)
    mask = np.zeros(len(per_text_codes), dtype=bool)
    for offset in range(REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    text_indices = lines.value_parent_indices().filter(has_word).to_numpy()
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    distinct_counts = _count_distinct_per_text(
        factorize_pairs(text_indices, codes), text_indices, len(texts)
    )
    return np.bincount(text_indices, minlength=len(texts)), distinct_counts


def _count_distinct_per_text(
    per_text_codes: np.ndarray, text_indices: np.ndarray, texts: int
) -> np.ndarray:
    text_index_by_code = np.zeros(per_text_codes.max(initial=-1) + 1, dtype=np.int64)
    text_index_by_code[per_text_codes] = text_indices
    return np.bincount(text_index_by_code, minlength=texts)
