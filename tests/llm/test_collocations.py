"""Test flow-based counts, compacted paths and scores against brute-force phrase counting."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from nearframe.llm import de_bruijn
from nearframe.llm.collocations import mine_collocations, score_phrases
from nearframe.llm.count_screen import CountTable, Screen
from nearframe.llm.de_bruijn import PhraseGraph
from nearframe.llm.words import splitmix64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_documents_df,
    add_extra_columns,
)
from tests.support import create_session_with_sizes, values

REPORT_COLUMNS = (
    "lang rank phrase occurrences left_count right_count total_words score".split()
)


def count_phrases(rows, max_words):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^ \t]+", segment))
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts["und" if lang is None else lang, words[start:end]] += 1
    return counts


def brute_force_collocations(rows, max_words, min_count, nested_percent, top_k):
    counts = count_phrases(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    nested = {
        (lang, ngram[i:j])
        for (lang, ngram), count in candidates.items()
        for i in range(len(ngram))
        for j in range(i + 2, len(ngram) + (i > 0))
        if 100 * count >= nested_percent * counts[lang, ngram[i:j]]
    }
    by_lang = {}
    for lang, ngram in candidates.keys() - nested:
        count, total = counts[lang, ngram], counts[lang, ()]
        split_counts = [
            (counts[lang, ngram[:k]], counts[lang, ngram[k:]])
            for k in range(1, len(ngram))
        ]
        left, right = min(
            split_counts,
            key=lambda split: 1000 * count * total // (split[0] * split[1]),
        )
        row = (
            b" ".join(ngram),
            count,
            left,
            right,
            total,
            1000 * count * total // (left * right),
        )
        by_lang.setdefault(lang, []).append(row)
    return [
        (lang, rank, row[0].decode(), *row[1:])
        for lang, scored_rows in sorted(by_lang.items())
        for rank, row in enumerate(
            sorted(scored_rows, key=lambda r: (-r[-1], -r[1], r[0]))[:top_k], 1
        )
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    words = [
        "a",
        "A",
        "b",
        "é",
        "É",
        "😀",
        "\uff5e",
        "x\x00",
        ".",
        "b,",
        "\n",
        "\t",
        "c!?d",
    ]
    random_texts = [
        " ".join(rng.choices(words, k=rng.randrange(90))) for _ in range(150)
    ]
    passage = generate_text(1, 40).replace(".", "")
    quotes = rng.choices([passage[:90], passage], k=40)
    texts_with_quotes = [
        f"{generate_text(n, 4)} {quote} {generate_text(n + 40, 3)}"
        for n, quote in enumerate(quotes)
    ]
    texts = (
        random_texts
        + texts_with_quotes
        + EDGE_CASE_TEXTS
        + ["z " * 50, "p q " * 30]
        + ["x" * 70_000 + " y"] * 20
    )
    langs = ["en", "", "und", None]
    rows = [(n % 200 or None, text, rng.choice(langs)) for n, text in enumerate(texts)]
    return rows + rows[:9]


@pytest.mark.parametrize(
    ("options", "sizes"),
    [
        ((5, 4, 100, 2000), {}),
        ((5, 3, 60, 25), {"broadcastBytes": 0}),
        ((2, 1, 100, 1500), {}),
    ],
)
def test_collocations_match_brute_force(spark, corpus, options, sizes):
    docs = add_extra_columns(
        create_documents_df(create_session_with_sizes(spark, **sizes), corpus),
        "phrase",
        "words",
        "rank",
    )
    assert values(
        mine_collocations(docs, *options), *REPORT_COLUMNS
    ) == brute_force_collocations(corpus, *options)


def test_graph_recovers_frequent_phrase_counts_from_flow_and_segment_ends(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(de_bruijn, "_PENDING_ROWS", 50)
    counts = count_phrases(corpus, 4).items()
    expected = sorted(
        (lang, b" ".join(ngram).decode(), n) for (lang, ngram), n in counts if n >= 5
    )
    graph = PhraseGraph.of(create_documents_df(spark, corpus).repartition(7), 4, 5)
    assert values(graph.phrases, "lang", "phrase", "weight") == expected


def test_unary_paths_end_where_flow_merges_branches_or_terminates(spark):
    long_text = " ".join(f"w{n}" for n in range(300))
    texts = [
        long_text,
        "a b c d e f",
        "x c d e y",
        "k l m n o",
        "k l m",
        "z z z z z",
    ] * 2
    paths = PhraseGraph.of(documents(spark, texts), 3, 2).paths()
    assert dict(values(paths, "array_join(path, ' ')", "weight")) == {
        long_text: 2,
        **{"a b c d": 2, "x c d": 2, "c d e": 4, "d e f": 2, "d e y": 2},
        **{"k l m": 4, "l m n o": 2, "z z z": 6},
    }


def test_rare_ngrams_are_not_shuffled(spark):
    texts = [f"of the {n}a {n}b {n}c {n}d {n}e {n}f" for n in range(2000)]
    counts_df = de_bruijn._count_edges_and_segment_ends(
        documents(spark, texts).coalesce(1), 5, 100
    )
    assert values(counts_df, "sum(weight)") == [16_000]
    assert counts_df.count() < 20


def test_counts_all_ngrams_of_long_text_in_bounded_memory():
    text = " ".join(f"w{n % 5000}" for n in range(1_000_000))
    pass_all_filter = Screen(64, np.array([2**64 - 1], np.uint64))
    batch = pa.record_batch({"text": [text], "lang": ["en"]})
    tracemalloc.start()
    ngram_batches = list(de_bruijn._extract_longest_ngrams(batch, pass_all_filter, 5))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    words = text.split()
    sums = de_bruijn._sum_weights(ngram_batches).to_pydict()
    expected = Counter(" ".join(words[n : n + 5]) for n in range(len(words)))
    assert dict(zip(sums["phrase"], sums["weight"])) == expected
    assert len(ngram_batches) > 1 and peak_bytes < 20 * len(text)


def test_ngram_counts_are_aggregated_across_partitions(spark):
    docs = documents(spark, [generate_text(n % 5) for n in range(500)]).repartition(20)
    ngram_counts = values(
        de_bruijn._count_edges_and_segment_ends(docs, 5, 100), "phrase", "weight"
    )
    assert len(dict(ngram_counts)) == len(ngram_counts) > 100
    assert sum(weight for _, weight in ngram_counts) == 500 * 60


@pytest.mark.parametrize(("least", "budget"), [(7, 1 << 20), (300, 1 << 20), (7, 1600)])
def test_frequency_filter_has_no_false_negatives_and_few_false_positives(
    spark, least, budget
):
    frequent, rare = np.split(splitmix64(np.arange(1, 50_000, dtype=np.uint64)), [100])
    items = np.random.default_rng(0).permutation(
        np.append(np.repeat(frequent, least), rare)
    )
    table = CountTable(len(items), least)
    partial_counts = [
        next(table.partial_counts([partition])).to_pylist()
        for partition in np.array_split(items, 5)
    ]
    session = create_session_with_sizes(spark, broadcastBytes=budget)
    frequency_filter = table.screen(
        session.createDataFrame([row for rows in partial_counts for row in rows])
    )
    assert frequency_filter.passes(frequent).all()
    assert frequency_filter.passes(rare).mean() < 0.02
    assert frequency_filter.bitmap.nbytes <= budget


def test_scores_are_exact_beyond_64_bits(spark):
    factor = 3 * 10**14 + 7
    graph = PhraseGraph.of(documents(spark, ["a b. a b. a. b. b. c c"]), 2, 2)
    scaled_phrases = graph.phrases.withColumn(
        "weight", graph.phrases["weight"] * factor + 1
    )
    occurrences, left, right, total = (count * factor + 1 for count in (2, 3, 4, 9))
    assert values(score_phrases(PhraseGraph(2, scaled_phrases)), "score") == [
        1000 * occurrences * total // (left * right)
    ]


@pytest.mark.parametrize("texts", [[], [None, "", " . "], ["too rare"]])
def test_corpus_without_frequent_phrases_returns_no_rows(spark, texts):
    assert mine_collocations(documents(spark, texts)).isEmpty()
