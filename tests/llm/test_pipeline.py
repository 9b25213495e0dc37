"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    generate_text,
    create_documents_df,
    collect_sorted_tuples,
    add_extra_columns,
)
from tests.support import read_all_files, values

CLEAN_ROWS = [
    (n, generate_text(n, 80 + n), None, "small" if n < 10 else None) for n in range(100)
]


def write_tables(spark, data_dir, rows):
    docs = add_extra_columns(
        create_documents_df(spark, rows), "kept", "copy", "n_words", "label"
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels = spark.range(0, 140, 2).selectExpr(
        "id AS doc_id", "int(id < 100) AS quality"
    )
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return docs


def test_stages_drop_expected_rows_and_rerun_reuses_existing_output(spark, tmp_path):
    # Simulate low-quality documents by appending symbols to each word.
    low_quality_rows = [
        (n, generate_text(n, n - 20).replace(" ", "### ")) for n in range(100, 140)
    ]
    duplicate_rows = [CLEAN_ROWS[0], (200, CLEAN_ROWS[1][1].replace(" ", "  "))]
    edge_case_rows = [
        (201, f"{CLEAN_ROWS[2][1]} more"),
        (202, None),
        (203, ""),
        (204, generate_text(7, 30_000)),
    ]
    docs = write_tables(
        spark, tmp_path, CLEAN_ROWS + low_quality_rows + duplicate_rows + edge_case_rows
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    *filtered_dfs, mixed_df = (
        spark.read.parquet(str(tmp_path / "out" / name / "batch=0"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(stage_df.dtypes == docs.dtypes for stage_df in (*filtered_dfs, mixed_df))
    assert [values(stage_df, "doc_id") for stage_df in filtered_dfs] == [
        [0, *range(100), 200, 201, 204],
        [*range(100), 201, 204],
        [*range(100), 204],
    ]
    assert mixed_df.filter("source = 'small'").count() == pytest.approx(25, abs=12)
    assert values(result_df, "doc_id") == values(mixed_df, "doc_id")
    assert values(result_df, "every(decodes_to_text AND n_tokens > 0)") == [True]

    files_before_rerun = read_all_files(tmp_path)
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert read_all_files(tmp_path) == files_before_rerun

    docs.limit(1).write.mode("append").parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(ValueError, match="other tables"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality", [None, 3, 3, 4, 5]),
        ("exact_dedup", [None, 1, 3, 4, 5]),
        ("near_dedup", [None, 1, 2, 3, 4]),
        ("mixing", None),
        ("bpe", [None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_each_stage_handles_nulls_long_texts_duplicates_and_column_name_collisions(
    spark, tmp_path, name, expected
):
    long_text = generate_text(7, 30_000)
    rows = [
        (None, generate_text(1)),
        (1, None),
        (2, ""),
        *[(3, generate_text(1))] * 2,
        (4, long_text),
        (5, f"{long_text} a"),
    ]
    write_tables(spark, tmp_path, rows)
    colliding_columns = [
        "decoded",
        "_decoded",
        "kept",
        "weight",
        "copy",
        "digest",
        "n_words",
    ]
    docs = add_extra_columns(create_documents_df(spark, rows), *colliding_columns)
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs, str(tmp_path)
    ).checkpoint()
    assert set(collect_sorted_tuples(result_df, *colliding_columns)) == {
        ("mine",) * len(colliding_columns)
    }
    if expected:
        assert collect_sorted_tuples(result_df, "doc_id") == [
            (doc_id,) for doc_id in expected
        ]
    if name == "bpe":
        assert values(
            result_df, "every(decodes_to_text)", "count_if(n_tokens = 0)"
        ) == [(True, 2)]
    else:
        assert result_df.dtypes == docs.dtypes
        assert set(collect_sorted_tuples(result_df, "doc_id", "text")) <= set(rows)
