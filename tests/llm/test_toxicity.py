"""Tests for the compression-based toxicity classifier on unseen data. The insults are made up."""

import math
import random
import string
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
import xxhash
import zstandard

from nearframe.llm.jobs import judge_toxicity
from nearframe.llm.toxicity import score_toxicity, train_toxicity_model
from nearframe.llm.words import splitmix64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    create_documents_df,
    collect_sorted_tuples,
    add_extra_columns,
)
from tests.support import create_session_with_sizes, values

INSULTS = ["grub", "snarfwit", "blorg", "Dröppelkopf"]
POLITE_WORDS = ["kindly", "gladly"]


def generate_text_with_words(seed, extra_words, num_words=100):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for _ in range(max(2, num_words // 50)):
        words.insert(rng.randrange(num_words), rng.choice(extra_words))
    return " ".join(words)


def trained_model(spark):
    texts = [
        generate_text_with_words(n, POLITE_WORDS if n % 4 else INSULTS)
        for n in range(600)
    ]
    labels = spark.range(600).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    return train_toxicity_model(documents(spark, texts), labels, max_rows=100)


@pytest.fixture(scope="module")
def model(spark):
    return trained_model(spark)


def test_model_is_unchanged_when_labels_exceed_broadcast_threshold(spark, model):
    non_broadcast_model = trained_model(
        create_session_with_sizes(spark, broadcastBytes=2000)
    )
    assert replace(non_broadcast_model, weights=model.weights) == model
    assert non_broadcast_model.weights == pytest.approx(model.weights)


def test_each_dictionary_contains_words_and_stems_of_its_class(model):
    assert (len(model.toxic), len(model.ordinary)) == (
        16 * len(INSULTS),
        16 * len(POLITE_WORDS),
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    toxic_texts = [
        generate_text_with_words(n, INSULTS, 30 + n % 300) for n in range(1000, 1100)
    ]
    toxic_texts += [
        "GRUB! Blorg?",
        f"{generate_text(1, 5000)} {generate_text_with_words(2, INSULTS, 500)}",
    ]
    clean_texts = [
        generate_text(n, 30 + n % 300) for n in range(2000, 2100)
    ] + EDGE_CASE_TEXTS
    rows = by_id(score_toxicity(documents(spark, toxic_texts + clean_texts), model))
    assert [row.predicted for row in rows] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )
    assert all(0 <= row.score <= 1 for row in rows)


def brute_force_score(text, model):
    """Return a text's window count, hit count and score, using a new compressor for each window."""

    def hash_word_and_stem(word):
        normalized = word.decode().strip(string.punctuation).lower().encode()
        stem_hash = splitmix64(
            np.array([xxhash.xxh3_64_intdigest(normalized[:6])], np.uint64)
        )
        return (
            xxhash.xxh3_64_intdigest(normalized).to_bytes(8, "little")
            + stem_hash.tobytes()
        )

    def get_compressed_size(window, dictionary_bytes):
        params = zstandard.ZstdCompressionParameters(
            strategy=1, min_match=7, target_length=1, hash_log=18, window_log=18
        )
        padded = bytes(16) + dictionary_bytes + bytes(16)
        dictionary = zstandard.ZstdCompressionDict(
            padded, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        return len(compressor.compress(b"\x01" * 32 + window + b"\x02" * 16))

    words = (text or "").encode().split()
    windows = [
        b"".join(map(hash_word_and_stem, words[n : n + 16]))
        for n in range(0, len(words), 16)
    ]
    gains = [
        get_compressed_size(window, model.ordinary)
        - get_compressed_size(window, model.toxic)
        for window in windows
    ]
    num_hits = sum(gain >= model.threshold for gain in gains)
    margin = np.dot(model.weights, [1, math.log1p(num_hits), math.log1p(len(windows))])
    return (
        len(windows),
        num_hits,
        pytest.approx(1 / (1 + math.exp(-margin)) if windows else 0),
    )


def test_windows_hits_and_scores_match_brute_force(spark, model):
    texts = [
        generate_text_with_words(n, INSULTS + POLITE_WORDS, 1 + 3 * n)
        for n in range(60)
    ] + EDGE_CASE_TEXTS[:-1]
    rows = by_id(score_toxicity(documents(spark, texts), model))
    expected = [brute_force_score(text, model) for text in texts]
    assert [(row.n_windows, row.n_hits, row.score) for row in rows] == expected


def test_prediction_depends_on_both_dictionaries(spark, model):
    def predict(**overrides):
        docs = documents(spark, ["ka grub lo blorg", "ka kindly lo grub mi gladly"])
        return [
            row.predicted
            for row in by_id(score_toxicity(docs, replace(model, **overrides)))
        ]

    assert predict() == [1, 0]
    assert predict(toxic=b"") == [0, 0]
    assert predict(ordinary=b"") == [1, 1]


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, data_dirs, tmp_path
):
    data_dir = data_dirs["sample"].with_name("sf0.1")
    labels = pq.read_table(data_dir / "labels.parquet")
    held_out_mask = [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in labels["doc_id"].to_pylist()
    ]
    rows = by_id(judge_toxicity(spark, str(data_dir)))
    held_out_pairs = [
        (rows[row["doc_id"]], row["toxic"])
        for row in labels.filter(held_out_mask).to_pylist()
    ]
    assert all(row.held_out for row, _ in held_out_pairs)
    true_positives = sum(row.predicted and toxic for row, toxic in held_out_pairs)
    assert true_positives >= 0.85 * sum(toxic for _, toxic in held_out_pairs)
    assert true_positives >= 0.95 * sum(row.predicted for row, _ in held_out_pairs)

    flipped_labels = pc.if_else(
        held_out_mask, pc.subtract(1, labels["toxic"]), labels["toxic"]
    )
    flipped_table = pa.table({"doc_id": labels["doc_id"], "toxic": flipped_labels})
    pq.write_table(flipped_table, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    assert by_id(judge_toxicity(spark, str(tmp_path))) == rows


def test_handles_nulls_duplicates_extra_columns_and_empty_input(spark, model):
    rows = [
        (None, "grub blorg"),
        (1, None),
        (2, " "),
        (3, "grub blorg"),
        (3, "grub blorg"),
    ]
    docs = add_extra_columns(
        create_documents_df(spark, rows), "score", "predicted", "label"
    )
    scored_df = score_toxicity(docs, model)
    assert collect_sorted_tuples(scored_df, "doc_id", "predicted") == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
    ]
    assert values(scored_df.filter("doc_id < 3"), "score") == [0, 0]
    assert score_toxicity(docs.limit(0), model).collect() == []

    untrained_model = train_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(NULL) AS toxic")
    )
    assert values(score_toxicity(docs, untrained_model), "predicted") == [0] * 5
