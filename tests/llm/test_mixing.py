"""Tests that Poisson resampling matches target source weights regardless of input partitioning."""

import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from nearframe.llm.mixing import mix_sources, poisson_quantile
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    add_extra_columns,
)
from tests.support import create_session_with_sizes, values


def corpus(spark):
    source_expr = (
        "CASE WHEN id < 9000 THEN 'web' WHEN id < 9900 THEN 'books' END AS source"
    )
    text_expr = "repeat('x', id DIV 1000 + 1) AS text"
    return spark.range(10_000).selectExpr("id AS doc_id", text_expr, source_expr)


def compute_source_shares(mixed_df, size_expr="1"):
    source_totals = dict(
        mixed_df.groupBy("source").agg(F.expr(f"sum({size_expr})")).collect()
    )
    return {
        source: total / sum(source_totals.values())
        for source, total in source_totals.items()
    }


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(mean, probability):
        log_pmf = (
            k * math.log(mean) - mean - math.lgamma(k + 1) for k in range(10_000)
        )
        return sum(cdf <= probability for cdf in accumulate(map(math.exp, log_pmf)))

    cases = [
        (m, p)
        for m in (1e-9, 0.3, 1.0, 7.5, 5000.0)
        for p in (1e-6, 0.2, 0.5, 0.9, 0.999999)
    ]
    cases_df = spark.createDataFrame([*cases, (0.0, 0.9)], "mean double, p double")
    result_df = cases_df.withColumn("k", poisson_quantile(F.col("mean"), F.col("p")))
    assert values(result_df, "mean", "p", "k") == [
        (0, 0.9, 0),
        *((*c, reference_quantile(*c)) for c in cases),
    ]


def test_source_shares_match_weights_and_copy_counts_are_poisson(spark):
    mixed_df = mix_sources(
        corpus(spark), {"web": 9, "books": 9, None: 2, "absent": 50}, total=20_000
    )
    assert compute_source_shares(mixed_df) == pytest.approx(
        {"web": 0.45, "books": 0.45, None: 0.1}, abs=0.01
    )
    rows = mixed_df.filter("source = 'web'").collect()
    copy_counts = Counter(row.doc_id for row in rows)
    expected_keys = {
        (doc_id, copy) for doc_id in copy_counts for copy in range(copy_counts[doc_id])
    }
    assert {(row.doc_id, row["copy"]) for row in rows} == expected_keys
    frequencies = Counter(copy_counts[n] for n in range(9000))
    expected = [9000 / math.e / math.factorial(k) for k in range(4)]
    assert [frequencies[k] for k in range(4)] == pytest.approx(expected, rel=0.1)


def test_weights_default_to_sqrt_of_source_size_and_can_apply_to_bytes(spark):
    sqrt_sizes = {"web": 9000**0.5, "books": 30, None: 10}
    expected = {
        source: weight / sum(sqrt_sizes.values())
        for source, weight in sqrt_sizes.items()
    }
    assert compute_source_shares(mix_sources(corpus(spark))) == pytest.approx(
        expected, abs=0.015
    )
    byte_weighted_df = mix_sources(
        corpus(spark), {"web": 1, "books": 1}, size=F.length("text")
    )
    assert compute_source_shares(byte_weighted_df, "length(text)") == pytest.approx(
        {"web": 0.5, "books": 0.5}, abs=0.02
    )


def test_output_order_is_random_and_depends_only_on_seed(spark):
    def collect_order(docs, seed):
        return [
            (row.doc_id, row["copy"]) for row in mix_sources(docs, seed=seed).collect()
        ]

    baseline = collect_order(corpus(spark), 1)
    assert baseline == collect_order(
        corpus(create_session_with_sizes(spark, broadcastBytes=0)).repartition(3), 1
    )
    assert baseline != collect_order(corpus(spark), 2)
    assert sum(a < b for a, b in zip(baseline, baseline[1:])) / len(
        baseline
    ) == pytest.approx(0.5, abs=0.02)


def test_output_is_globally_sorted_with_balanced_partitions(spark):
    mixed_df = mix_sources(corpus(spark)).selectExpr(
        "shuffle_key", "spark_partition_id()"
    )
    keys, partition_ids = zip(*mixed_df.collect())
    assert list(keys) == sorted(keys)
    assert list(Counter(partition_ids).values()) == pytest.approx(
        [len(keys) / 8] * 8, rel=0.1
    )


def test_heavily_upsampled_document_has_unique_consecutive_copy_indices(spark):
    copy_indices = values(mix_sources(documents(spark, ["only"]), total=5000), "copy")
    assert copy_indices == list(range(len(copy_indices)))
    assert len(copy_indices) == pytest.approx(5000, abs=300)


def test_handles_nulls_duplicates_long_texts_extra_columns_and_empty_input(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (99, "twice"), (99, "twice")]
    docs = add_extra_columns(
        create_documents_df(spark, rows), "copy", "size", "weight", "repeat_rate"
    )
    mixed_df = mix_sources(docs, total=200, annotate=False)
    assert mixed_df.dtypes == docs.dtypes
    assert set(mixed_df.collect()) == set(docs.collect())
    assert mixed_df.filter("doc_id = 99").count() % 2 == 0
    assert dict(mix_sources(docs).dtypes)["copy"] == "bigint"
    assert mix_sources(docs.limit(0)).collect() == []


@pytest.mark.parametrize("weights", [{}, {"absent": 1}, {"web": -1}, {"web": math.nan}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        mix_sources(corpus(spark), weights)


def test_per_document_copies_match_brute_force(spark):
    docs = corpus(spark)
    rows = values(docs, "doc_id", "source", "xxhash64(0, doc_id, text)")
    source_counts = Counter(source for _, source, _ in rows)
    expected = []
    for doc_id, source, doc_hash in rows:
        rate = (
            len(rows)
            / math.sqrt(source_counts[source])
            / sum(map(math.sqrt, source_counts.values()))
        )
        pmf = (rate**k * math.exp(-rate) / math.factorial(k) for k in range(60))
        num_copies = sum(
            cdf <= (doc_hash % 2**64 >> 11) / 2**53 for cdf in accumulate(pmf)
        )
        expected += [(doc_id, copy) for copy in range(num_copies)]
    assert values(mix_sources(docs), "doc_id", "copy") == expected
