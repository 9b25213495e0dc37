"""Jobs expressible in SQL match their reference query exactly and write the expected outputs."""

import uuid

import pytest

from nearframe.plans import (
    changing,
    deleting,
    loading,
    loading_sql,
    retrieving,
    searching,
    streams,
)
from tests.support import assert_same_rows, parametrize_jobs

SQL_BY_JOB_WITHOUT_IDS = {
    loading.build_from_texts: loading_sql.RECORDS_BUILT_FROM_TEXTS,
    loading.build_from_documents: loading_sql.RECORDS_BUILT_FROM_DOCUMENTS,
    loading.add_texts: loading_sql.TEXT_RECEIPTS,
    loading.add_documents: loading_sql.RECORDS_AFTER_ADDING,
    streams.stream_ingest_documents: loading_sql.INGESTED_DOCUMENTS,
}

QUARANTINE_CASES = [
    (loading.add_texts, "store/rejected/text_batches", "ids_length"),
    (loading.add_documents, "store/rejected/documents", "bad_metadata"),
    (loading.sync_changed_documents, "store/rejected/documents", "missing_id"),
    (loading.replace_source_chunks, "store/rejected/documents", "missing_source"),
    (loading.save_and_reopen, "rejected/records", "vector_not_finite"),
    (changing.replay_changes, "store/rejected/changes", "unknown_op"),
    (deleting.apply_delete_requests, "store/rejected/delete_requests", "rejected_both"),
    (deleting.purge_deleted_records, "rejected/upserts", "missing_id"),
    (searching.search_filtered, "rejected/queries", "bad_filter"),
    (retrieving.retrieve_documents, "rejected/calls", "unknown_profile"),
    (streams.stream_apply_changes, "stream/rejected_writes", "unknown_op"),
    (streams.stream_retrieve, "stream/rejected_queries", "bad_search_type"),
]


@parametrize_jobs(*SQL_BY_JOB_WITHOUT_IDS)
def test_load_matches_reference_sql_and_generates_unique_ids(job, run):
    assert_same_rows(
        run.result.drop_columns("id"), run.sql(SQL_BY_JOB_WITHOUT_IDS[job])
    )
    assert all(row["given_id"] in (None, row["id"]) for row in run.rows)
    generated_ids = [
        uuid.UUID(row["id"]) for row in run.rows if row["given_id"] is None
    ]
    assert {record_id.version for record_id in generated_ids} == {4}
    assert len(set(generated_ids)) == len(generated_ids)


@pytest.mark.parametrize(("job", "folder", "reason"), QUARANTINE_CASES)
def test_job_quarantines_invalid_rows_once_with_reason(job, run, folder, reason):
    rejected = run.written(folder)
    assert reason in {row["reason"] for row in rejected}
    assert len({str(row) for row in rejected}) == len(rejected)
