"""Test the corpus jobs against their reference SQL on sample and edge-case tables."""

import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nearframe.llm import jobs, jobs_sql
from nearframe.llm.__main__ import main
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_same_rows

SQL_BY_JOB = {
    jobs.archive_pages: jobs_sql.ARCHIVED_PAGES,
    jobs.judge_quality: jobs_sql.DOCUMENT_STATISTICS,
    jobs.group_near_copies: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.shard_corpus: jobs_sql.SHARD_ASSIGNMENTS,
    jobs.group_exact_copies: jobs_sql.EXACT_DUPLICATE_GROUPS,
    jobs.report_licenses: jobs_sql.BASE_LICENSE_NOTICES,
    jobs.report_collocations: jobs_sql.TOP_COLLOCATIONS,
}


@pytest.fixture(scope="module")
def corpus_dirs(data_dirs, tmp_path_factory):
    """Return the directories of the sample tables and the synthetic edge-case tables.

    The synthetic tables contain duplicates, repeated phrases and license notices.
    """
    texts = [
        *EDGE_CASE_TEXTS[:-1] * 2,
        *(
            generate_text(1, 100) + suffix
            for suffix in ("", " a", "\n\ta", " a b c", " " + generate_text(2, 17))
        ),
        "New York, new\tyork Times! a a a a a a; É é x y z 1 2 3\r" * 100,
        "a b c d e f g h\n" * 3 + generate_text(3, 56),
        "UNDER the MIT-license, (cc) by_nc; cc by ncé apache\nlicense version 2.0 cc cc by nc",
    ]
    ids = list(range(-3, len(texts) - 3))
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents = {"doc_id": ids, "text": texts, "lang": pa.nulls(len(ids), pa.string())}
    pq.write_table(pa.table(documents), corpus_dir / "documents.parquet")
    pages = {
        "page_id": ids,
        "url": [text and text[:20] for text in texts],
        "html": texts,
    }
    pq.write_table(pa.table(pages), corpus_dir / "pages.parquet")
    pq.write_table(
        pa.table({"doc_id": [1], "quality": [1]}), corpus_dir / "labels.parquet"
    )
    return {"sample": data_dirs["sample"], "odd": corpus_dir}


@pytest.mark.parametrize("corpus_job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, corpus_dirs, corpus_job, tables):
    corpus_dir = corpus_dirs[tables]
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        expected = connection.sql(SQL_BY_JOB[corpus_job]).to_arrow_table()
    result = corpus_job(spark, str(corpus_dir)).toArrow()
    assert_same_rows(result.select(expected.column_names), expected)


def test_cli_writes_job_output(spark, corpus_dirs, tmp_path):
    main(["report_licenses", str(corpus_dirs["odd"]), str(tmp_path / "report")])
    assert (
        "apache-2,cc-by-nc,mit"
        in pq.read_table(tmp_path / "report")["labels"].to_pylist()
    )


@pytest.mark.parametrize(
    "corpus_job", [jobs.mix_corpus, jobs.shard_corpus, jobs.format_conversations]
)
def test_mixing_sharding_and_chat_formatting_use_no_python_udfs(
    spark, corpus_dirs, corpus_job, capsys
):
    corpus_job(spark, str(corpus_dirs["sample"])).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
