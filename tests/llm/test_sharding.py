"""Tests that shards are contiguous, have no gaps and are balanced by byte size."""

import random
import zlib

import pyarrow.parquet as pq
import pytest

from nearframe.llm.jobs import shard_corpus
from nearframe.llm.sharding import assign_shards, build_shard_manifest, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    create_documents_df,
    collect_sorted_tuples,
    add_extra_columns,
)
from tests.support import group_rows, get_physical_plan


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = [row["size"] for row in rows]
    rows_by_shard = group_rows(rows, "shard", by="slot")
    assert set(rows_by_shard) <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = rows_by_shard.get(shard, [])
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(
            sum(row["size"] for row in shard_rows) - sum(sizes) / num_shards
        ) <= max(sizes)


@pytest.mark.parametrize("shards", [1, 7, 5000])
def test_shards_are_ordered_by_id_and_within_one_document_of_target_size(spark, shards):
    rng = random.Random(shards)
    rows = [
        (rng.randrange(-(2**63), 2**63), "é" * rng.randrange(200)) for _ in range(2000)
    ]
    assigned_rows = by_id(assign_shards(create_documents_df(spark, rows), shards))
    assert [(row.doc_id, row.text) for row in assigned_rows] == sorted(rows)
    assert [(r.shard, r.slot) for r in assigned_rows] == sorted(
        (r.shard, r.slot) for r in assigned_rows
    )
    assert_balanced_and_contiguous(assigned_rows, shards)


def test_job_reports_sizes_and_checksums_of_full_texts(spark, tmp_path):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    rows = by_id(shard_corpus(spark, str(tmp_path)))
    expected = [
        (len(data) + 1, zlib.crc32(data), "bytes", None) for data in encoded_texts
    ]
    assert [
        (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    ] == expected
    assert_balanced_and_contiguous(rows, 8)


def test_manifest_matches_shard_assignments_without_shuffling_text(spark):
    rows = [(None, None), (None, ""), *((n % 3, f"{n % 50:03}") for n in range(200))]
    docs = add_extra_columns(create_documents_df(spark, rows), "size", "text_crc32")
    manifest_df = build_shard_manifest(docs, 5)
    columns = ("doc_id", "size", "text_crc32", "shard", "slot")
    assigned_df = assign_shards(docs, 5).drop("text_crc32")
    assigned_df = assigned_df.selectExpr(
        "*", "crc32(binary(coalesce(text, ''))) AS text_crc32"
    )
    assert collect_sorted_tuples(manifest_df, *columns) == collect_sorted_tuples(
        assigned_df, *columns
    )
    assert "text#" not in get_physical_plan(manifest_df)
    assert build_shard_manifest(docs.limit(0), 5).collect() == []


def test_handles_nulls_duplicates_extra_columns_and_empty_input(spark, tmp_path):
    rows = [
        (None, "a"),
        (None, None),
        *[(5, "same")] * 40,
        *((n % 9, "x" * n) for n in range(30)),
    ]
    docs = add_extra_columns(
        create_documents_df(spark, rows), "size", "shard", "slot", "rows"
    )
    write_shards(docs, 4, str(tmp_path / "shards"))
    assert_balanced_and_contiguous(pq.read_table(tmp_path / "shards").to_pylist(), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(
        written_df, "doc_id", "text", "rows"
    ) == collect_sorted_tuples(docs, "doc_id", "text", "rows")
    assert collect_sorted_tuples(
        written_df.filter("doc_id IS NULL"), "shard", "slot"
    ) == [(0, 0), (0, 1)]
    assert assign_shards(docs.limit(0), 4).collect() == []
