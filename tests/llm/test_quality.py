"""Tests for document statistics (against brute force) and boosted trees (on held-out rows)."""

import re
from collections import Counter

import numpy as np
import pytest

from nearframe.llm.boosting import Booster
from nearframe.llm.jobs import read_corpus_table
from nearframe.llm.quality import drop_low_quality, score_quality, train_quality_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    create_documents_df,
    add_extra_columns,
)
from tests.support import values


@pytest.fixture(scope="module")
def untrained(spark):
    labels = spark.range(0).selectExpr("id AS doc_id", "1 AS quality")
    return train_quality_model(documents(spark, []), labels)


def compute_base_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark, untrained):
    rng = np.random.default_rng(1)
    fragments = ["a ", "a ", "a ", "b\n", "é#", " ", "\n"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choice(fragments, n % 70)) for n in range(400)
    ]
    rows = by_id(score_quality(documents(spark, texts), untrained))
    for text, row in zip(texts, rows, strict=True):
        expected = compute_base_statistics(text or "")
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == expected
        assert row.base_failed == (
            expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        )
        assert row.kept != row.base_failed


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(2)
    rows = rng.uniform(-1, 1, (3000, 3))
    labels = (
        rows[:, 0] + np.sin(7 * rows[:, 0]) - rows[:, 1] * rows[:, 2] - rows[:, 1] / 2
        > 0
    )

    def compute_margin_deltas(ensemble, feature_index):
        grid = np.repeat(rows[:50], 200, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(-1.5, 1.5, 200), 50)
        return np.diff(ensemble.margins(grid).reshape(50, 200))

    unconstrained, constrained = (
        Booster().fit(rows, labels, constraints)
        for constraints in ([0, 0, 0], [1, -1, 0])
    )
    assert (
        compute_margin_deltas(unconstrained, 0).min()
        < 0
        < compute_margin_deltas(unconstrained, 1).max()
    )
    assert (
        compute_margin_deltas(constrained, 0).min() >= -1e-12
        and compute_margin_deltas(constrained, 0).max() > 0
    )
    assert (
        compute_margin_deltas(constrained, 1).max() <= 1e-12
        and compute_margin_deltas(constrained, 1).min() < 0
    )
    assert np.mean((unconstrained.margins(rows) > 0) == labels) > 0.95


def test_vectorized_scoring_matches_tree_traversal():
    rows = np.random.default_rng(3).normal(size=(200, 4))
    ensemble = Booster(trees=5).fit(rows, rows[:, 0] * rows[:, 1] > 0, [0] * 4)

    def traverse_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(ensemble.features, ensemble.thresholds, ensemble.leaves))
    expected = [
        ensemble.bias + sum(traverse_tree(row, *tree) for tree in trees) for row in rows
    ]
    assert ensemble.margins(rows) == pytest.approx(expected)


def test_model_is_accurate_on_held_out_documents(spark, data_dirs):
    docs = read_corpus_table(spark, data_dirs["sample"], "documents")
    labels = read_corpus_table(spark, data_dirs["sample"], "labels")
    model = train_quality_model(docs, labels.filter("doc_id % 3 > 0"), max_rows=250)
    scored_df = score_quality(docs, model).join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    mean_scores_df = (
        scored_df.filter("n_words >= 20")
        .groupBy("quality")
        .agg({"quality_score": "avg"})
    )
    (_, low_quality_mean), (_, high_quality_mean) = sorted(mean_scores_df.collect())
    assert low_quality_mean < 0.1 and high_quality_mean > 0.95
    assert (
        values(scored_df.filter("n_words >= 20"), "avg(int(int(kept) = quality))")[0]
        >= 0.98
    )


def test_filter_preserves_valid_rows_including_duplicates_and_colliding_columns(
    spark, untrained
):
    valid_rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(2)),
    ]
    colliding_columns = "kept", "n_words", "quality_score"
    docs = add_extra_columns(
        create_documents_df(spark, [*valid_rows, (2, None), (3, "too short")]),
        *colliding_columns
    )
    filtered_df = drop_low_quality(docs, untrained)
    expected_df = add_extra_columns(
        create_documents_df(spark, valid_rows), *colliding_columns
    )
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(filtered_df.collect()) == Counter(expected_df.collect())
    assert values(score_quality(docs, untrained), "kept") == [False] * 2 + [True] * 3
    assert drop_low_quality(docs.limit(0), untrained).count() == 0
