"""WARC archives round-trip exactly, regardless of split size and payload content."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from nearframe.llm.warc import (
    list_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from nearframe.llm.warc_records import format_record
from nearframe.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_sorted_tuples,
    add_extra_columns,
)
from tests.support import create_session_with_sizes, values

# A well-formed record to embed in payloads, where a reader could mistake it for a real one.
DECOY_RECORD = format_record(
    {"WARC-Type": "response", "Page-ID": 666}, b"decoy", compress=False
)


def pages(spark, rows):
    row_dicts = [dict(zip(("page_id", "html", "url"), row)) for row in rows]
    return create_local_df(spark, row_dicts, "page_id long, url string, html string")


@pytest.mark.parametrize(
    ("compress", "split_bytes"), [(False, 333), (True, 700), (False, 10**6)]
)
def test_ignores_records_embedded_in_payloads_at_any_split_size(
    spark, tmp_path, compress, split_bytes
):
    decoy = DECOY_RECORD.decode()
    # The truncated decoy shares the enclosing record's terminator, so it is directly followed by
    # a real record.
    payloads = [
        decoy * 20,
        generate_text(0),
        "WARC/1.1\r\n" * 9,
        decoy * 9 + decoy[:-4],
        generate_text(1),
        decoy,
    ]
    pages_df = pages(spark, list(enumerate(payloads))).coalesce(1)
    records_df = read_archives(
        write_archives(pages_df, str(tmp_path), compress=compress), split_bytes
    )
    assert values(records_df, "page_id", "string(payload)") == list(enumerate(payloads))


def test_reads_nested_compressed_archive_as_single_payload(spark, tmp_path):
    random_bytes = random.Random(0).randbytes
    inner_archive = b"".join(
        format_record({"WARC-Type": "resource"}, random_bytes(3000), True)
        for _ in range(9)
    )
    blocks = [b"first", inner_archive, b"last"]
    uncompressed_records = (
        format_record({"WARC-Type": "resource"}, block, False) for block in blocks
    )
    outer_archive = b"".join(
        gzip.compress(record, compresslevel=0) for record in uncompressed_records
    )
    assert outer_archive.count(b"\x1f\x8b\x08") > len(blocks)
    (tmp_path / "nested.warc.gz").write_bytes(outer_archive)
    records_df = read_archives(list_archives(spark, str(tmp_path)), split_bytes=4000)
    assert [payload for _, payload in values(records_df, "offset", "payload")] == blocks


def test_revisits_omit_payload_and_resolve_to_smallest_page_id(spark, tmp_path):
    session = create_session_with_sizes(spark, broadcastBytes=0)
    rows = [(n, "a popular page") for n in range(5, 300)] + [(1, "tiny"), (2, "tiny")]
    archives_df = write_archives(
        pages(session, rows), str(tmp_path), min_revisit_bytes=5
    )
    archive_bytes = gzip.decompress(
        b"".join(map(Path.read_bytes, tmp_path.glob("*.warc.gz")))
    )
    assert (archive_bytes.count(b"a popular page"), archive_bytes.count(b"tiny")) == (
        1,
        2,
    )
    resolved_df = resolve_revisits(read_archives(archives_df), "payload")
    expected = [(n, html, 5 if n > 5 else None) for n, html in sorted(rows)]
    assert values(resolved_df, "page_id", "string(payload)", "refers_to") == expected


def test_handles_nulls_duplicates_long_texts_and_extra_columns(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "one", "http://a/ é\r\nWARC-Type: x"),
    ]
    pages_df = add_extra_columns(pages(spark, rows), "payload", "content", "original")
    records_df = resolve_revisits(
        read_archives(write_archives(pages_df, str(tmp_path))), "payload"
    )
    expected_df = pages(spark, rows).selectExpr(
        "page_id", "binary(coalesce(html, '')) AS payload"
    )
    assert collect_sorted_tuples(
        records_df, "page_id", "payload"
    ) == collect_sorted_tuples(expected_df, "page_id", "payload")
    assert values(records_df.filter("record_type = 'revisit'"), "page_id") == [1]
    assert set(values(records_df, "url")) == {
        "about:blank",
        "http://a/%20%C3%A9%0D%0AWARC-Type:%20x",
    }


@pytest.mark.parametrize("compress", [False, True])
def test_reads_headers_larger_than_split_size(spark, tmp_path, compress):
    url = "http://a/" + random.Random(0).randbytes(1 << 20).hex()
    # The last payload looks like an unterminated header in which every line could start a record.
    rows = [
        (0, "first", "http://a/"),
        (1, "second", url),
        (2, "a: WARC/1.1\r\n" * 100_000, "b"),
    ]
    archives_df = write_archives(
        pages(spark, rows).coalesce(1), str(tmp_path), compress=compress
    )
    assert (
        values(read_archives(archives_df, 300_000), "page_id", "string(payload)", "url")
        == rows
    )


def test_archive_paths_include_filesystem_scheme(spark, tmp_path):
    archives_df = write_archives(pages(spark, [(1, "a")]), str(tmp_path))
    (path,) = values(archives_df, "path")
    assert path.startswith(f"file:{tmp_path}/")
    unqualified_df = archives_df.selectExpr("substring(path, 6) AS path", "length")
    assert values(read_archives(unqualified_df), "path") == [path]


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is gone")

    pages_df = spark.range(0, 30_000, 1, 1).selectExpr(
        "id AS page_id", "'' AS url", "string(id) html"
    )
    write_archives(
        pages_df.mapInArrow(fail_first_attempt, pages_df.schema), str(tmp_path)
    )
    records_df = read_archives(list_archives(spark, str(tmp_path)))
    assert values(records_df, "count(*)", "count(DISTINCT page_id)") == [
        (30_000, 30_000)
    ]


def test_extracts_http_bodies_from_third_party_archives(spark, tmp_path):
    chunked_header = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
    body_by_message = {
        b"HTTP/1.0 200 OK\nServer: old\n\nbare\r\n\r\nline feeds": b"bare\r\n\r\nline feeds",
        chunked_header
        + b"2;note\r\nin\r\nA\r\n 2\r\nchunks\r\n0\r\n\r\n": b"in 2\r\nchunks",
        chunked_header + b"abc\r\nalready joined": b"abc\r\nalready joined",
        b"HTTP/1.1 200 OK\r\n\r\n1\r\na\r\n0\r\n"
        + chunked_header: b"1\r\na\r\n0\r\n"
        + chunked_header,
        b"HTTP/1.1 304 Not Modified\r\n": b"",
    }
    fields = {
        "WARC-Type": "response",
        "Content-Type": "Application/HTTP",
        "Page-ID": 2**63,
    }
    archive = b"".join(format_record(fields, block, False) for block in body_by_message)
    (tmp_path / "other.warc").write_bytes(archive)
    records_df = read_archives(list_archives(spark, str(tmp_path)))
    actual = [row[1:] for row in values(records_df, "offset", "payload", "page_id")]
    assert actual == [(body, None) for body in body_by_message.values()]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert read_archives(write_archives(pages(spark, []), str(tmp_path))).count() == 0


def test_write_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "earlier").touch()
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, [(1, "a")]), str(tmp_path))


def test_reports_truncated_record_without_reading_past_it(spark, tmp_path):
    # The second of the three records is deliberately truncated.
    (tmp_path / "cut.warc").write_bytes(DECOY_RECORD + DECOY_RECORD[:-6] + DECOY_RECORD)
    archives_df = list_archives(spark, str(tmp_path))
    actual = values(
        read_archives(archives_df, 40, strict=False), "offset", "record_type"
    )
    assert actual == [(0, "response"), (len(DECOY_RECORD), "damaged")]
    with pytest.raises(PythonException, match="no whole record"):
        read_archives(archives_df).collect()
