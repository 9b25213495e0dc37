"""Tests that checksums, importance weights and samples match a brute-force implementation."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from nearframe.llm import jobs
from nearframe.llm.crc import BLOCK_BYTES, crc32_of_spans
from nearframe.llm.resampling import (
    HashedNgramFeatures,
    ImportanceModel,
    kl_divergence,
    sample_documents,
    fit_importance_model,
    resample,
    add_importance_weights,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_documents_df,
    collect_sorted_tuples,
    add_extra_columns,
)
from tests.support import create_session_with_sizes, values

REPORT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def brute_force_resample(
    rows, target_texts, max_ngram=2, num_buckets=10_000, percent=25
):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def extract_features(text):
        tokens = tokenize(text)
        ngrams = (
            tokens[i : i + n]
            for n in range(1, max_ngram + 1)
            for i in range(len(tokens) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]

    source_counts = Counter(
        bucket for _, text in rows for bucket in extract_features(text)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in extract_features(text)
    )
    source_total = source_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    ratios = (
        (target_counts[b] + 1) * source_total / ((source_counts[b] + 1) * target_total)
        for b in range(num_buckets)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    report, eligible = [], []
    for doc_id, text in rows:
        features = extract_features(text)
        weight = sum(log_ratios[bucket] for bucket in features) // max(len(features), 1)
        digest = hashlib.sha256(
            b"7" if doc_id is None else b"7:%d" % doc_id
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        report.append([doc_id, len(features), weight, weight + gumbel_noise, None])
        if len(tokenize(text)) >= 20:
            eligible.append(report[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is not None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, report))


def test_crc32_of_overlapping_variable_length_spans_matches_zlib():
    rng = np.random.default_rng(0)
    data = rng.integers(256, size=200_000, dtype=np.uint8)
    lengths = rng.permutation([*range(1, 4 * BLOCK_BYTES + 2), 70_001, 100_000])
    starts = rng.integers(100_000, size=len(lengths))
    expected = [
        zlib.crc32(data[start : start + n]) for start, n in zip(starts, lengths)
    ]
    assert crc32_of_spans(data, starts, lengths).tolist() == expected
    assert not len(crc32_of_spans(data, starts[:0], lengths[:0]))


def test_job_matches_brute_force(spark, data_dirs):
    docs, target = (
        pq.read_table(data_dirs["sample"] / f"{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    result_df = jobs.resample_towards_benchmark(spark, str(data_dirs["sample"]))
    assert result_df.dtypes == [(name, "bigint") for name in REPORT_COLUMNS]
    expected = brute_force_resample(
        list(zip(docs["doc_id"], docs["text"])), target["text"]
    )
    assert Counter(collect_sorted_tuples(result_df, *REPORT_COLUMNS)) == expected


@pytest.mark.parametrize(
    ("longest", "buckets", "percent", "targets"),
    [
        (2, 10_000, 25, [None, generate_text(3), "ONE"]),
        (3, 1, 70, []),
        (1, 64, 100, [generate_text(4)]),
    ],
)
def test_edge_cases_and_ties_match_brute_force(
    spark, longest, buckets, percent, targets
):
    rows = [(n - 50, generate_text(n % 40, 15 + n % 9)) for n in range(3000)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 5000),
        *rows[:300],
        (None, generate_text(3)),
        (7, "A_b-c@d`e{f"),
    ]
    session = create_session_with_sizes(spark, broadcastBytes=0)
    docs = add_extra_columns(
        create_documents_df(session, rows), "weight", "score", "rank", "pos", "eligible"
    )
    model = fit_importance_model(
        docs, documents(session, targets), HashedNgramFeatures(longest, buckets)
    )
    actual = collect_sorted_tuples(
        sample_documents(docs, model, percent), *REPORT_COLUMNS
    )
    assert Counter(actual) == brute_force_resample(
        rows, targets, longest, buckets, percent
    )
    assert values(
        add_importance_weights(docs, model).select("pos").distinct(), "pos"
    ) == ["mine"]


def test_sample_shifts_toward_target_distribution_and_preserves_schema(spark):
    def generate_in_domain_text(seed):
        return (
            generate_text(seed)
            .replace("a", "y")
            .replace("o", "w")
            .replace("u", "q")
            .replace("i", "j")
        )

    docs = documents(
        spark,
        [
            generate_in_domain_text(n) if n < 100 else generate_text(n)
            for n in range(1000)
        ],
    )
    target_df = documents(spark, [generate_in_domain_text(-n) for n in range(1, 400)])
    sampled_df = resample(docs, target_df, percent=10)
    assert (sampled_df.dtypes, sampled_df.count()) == (docs.dtypes, 100)
    assert sampled_df.filter("doc_id < 100").count() > 30
    assert (
        kl_divergence(target_df, target_df)
        == 0
        < kl_divergence(sampled_df, target_df)
        < kl_divergence(docs, target_df)
    )


def test_reloaded_model_samples_same_rows(spark, tmp_path):
    docs = documents(spark, [generate_text(n) for n in range(40)])
    path = str(tmp_path / "model.json")
    model = fit_importance_model(
        docs, documents(spark, [generate_text(1)]), HashedNgramFeatures(3, 64)
    )
    model.save(spark, path)
    loaded_model = ImportanceModel.load(spark, path)
    assert (loaded_model.features, loaded_model.gains.tolist()) == (
        model.features,
        model.gains.tolist(),
    )
    sampled_df = sample_documents(docs, model).filter("rank IS NOT NULL")
    assert (
        values(resample(docs, loaded_model), "doc_id")
        == values(sampled_df, "doc_id")
        != []
    )


def test_empty_corpus_returns_empty_sample(spark):
    assert resample(documents(spark, []), documents(spark, ["target"])).isEmpty()


def test_crc32_of_spans_with_many_blocks_matches_zlib():
    data = np.random.default_rng(3).integers(256, size=5 << 20, dtype=np.uint8)
    lengths = np.array(
        [(BLOCK_BYTES << shift) + delta for shift in range(16) for delta in (-1, 0, 1)]
    )
    starts = np.arange(len(lengths))
    expected = [
        zlib.crc32(data[start : start + n]) for start, n in zip(starts, lengths)
    ]
    assert crc32_of_spans(data, starts, lengths).tolist() == expected
