"""Test fuse filters, snapshots and exact deduplication against brute-force results."""

import hashlib
import random
import re

import numpy as np
import pytest

from nearframe.llm.exact_dedup import (
    Snapshot,
    deduplicate_batch,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from nearframe.llm.fuse import FuseFilter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_df,
    collect_sorted_tuples,
    add_extra_columns,
)
from tests.support import read_all_files, create_session_with_sizes, unreadable, values


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 12, 100, 11_500, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(2**60, size=size + 100_000)
    fuse_filter = FuseFilter.of(np.tile(keys[:size], 2))
    assert fuse_filter.contains(keys[:size]).all()
    assert fuse_filter.contains(keys[size:]).mean() < 0.005
    assert len(fuse_filter.fingerprints) < 1.3 * size + 128


@pytest.mark.parametrize(
    ("batches", "digest_bits", "sizes"),
    [(1, 60, {}), (3, 60, {}), (2, 3, {"broadcastBytes": 0})],
)
def test_duplicate_groups_match_brute_force_despite_hash_collisions(
    spark, batches, digest_bits, sizes
):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab \t\nA", k=rng.randrange(7))) for _ in range(600)]
    texts += EDGE_CASE_TEXTS * 2 + ["a third  of all"] * 300
    rng.shuffle(texts)
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in normalized]
    expected = [
        (
            n,
            normalized.index(text),
            normalized.count(text),
            n == normalized.index(text),
            digests[n],
        )
        for n, text in enumerate(normalized)
    ]
    result_df = find_exact_duplicates(
        documents(create_session_with_sizes(spark, **sizes), texts),
        batches,
        digest_bits,
    )
    assert values(result_df, *result_df.columns) == expected


def test_saved_snapshot_deduplicates_later_batch_and_is_immutable(spark, tmp_path):
    existing_docs = create_documents_df(
        spark, [(n, f"old {n}") for n in range(5000, 5200)]
    )
    deduplicate_batch(existing_docs).freeze().save(str(tmp_path))
    original_files = read_all_files(tmp_path)
    snapshot = Snapshot.open(str(tmp_path), existing_docs)

    rows = [(-1, "old\n5007"), (5001, "old 5001"), (3000, "new 4")]
    new_docs = create_documents_df(spark, rows + [(n, f"new {n}") for n in range(3000)])
    result_df = deduplicate_batch(new_docs, [snapshot]).verdicts
    dropped = values(result_df.filter("NOT kept"), "doc_id", "keep_id")
    assert dropped == [(-1, 5007), (3000, 4), (5001, 5001)]
    digests = result_df.select("digest").distinct()
    positives = values(snapshot.screen(digests, 3002), "digest")
    assert 2 <= len(positives) < 40
    assert values(snapshot.screen(digests, 40 << 20), "digest") == positives
    assert read_all_files(tmp_path) == original_files
    with pytest.raises(FileExistsError):
        snapshot.save(str(tmp_path))


def test_single_document_batch_skips_unrelated_snapshot_files(spark, tmp_path):
    existing_docs = spark.range(0, 10_000, 1, 2).selectExpr(
        "id AS doc_id", "sha1(string(id)) AS text"
    )
    for name, condition in {"low": "doc_id < 5000", "high": "doc_id >= 5000"}.items():
        existing_docs.filter(condition).write.parquet(str(tmp_path / name))
    existing_docs = spark.read.parquet(str(tmp_path / "low"), str(tmp_path / "high"))
    deduplicate_batch(existing_docs).freeze().save(str(tmp_path / "snapshot"))
    snapshot = Snapshot.open(str(tmp_path / "snapshot"), existing_docs)
    new_docs = create_documents_df(spark, [(-1, hashlib.sha1(b"7").hexdigest())])
    with unreadable(tmp_path / "high", "text"):
        assert values(deduplicate_batch(new_docs, [snapshot]).verdicts, "keep_id") == [
            7
        ]


def test_handles_nulls_duplicate_rows_and_extra_columns(spark):
    rows = [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (3, None),
        (4, ""),
        (5, "b"),
        (5, "c"),
    ]
    docs = add_extra_columns(
        create_documents_df(spark, rows), "kept", "digest", "keep_id", "n"
    )
    assert collect_sorted_tuples(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        *[(1, 1, 3, True)] * 2,
        (2, 1, 3, False),
        (3, 3, 2, True),
        (4, 3, 2, False),
        *[(5, 5, 1, True)] * 2,
    ]
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "a"),
        (1, "a"),
        (3, None),
        (5, "b"),
        (5, "c"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
