"""Tests that filter search limits parsing and sorting but still returns the first k matches."""

from nearframe import StoreView
from nearframe.operators import filters
from tests.support import calls, create_session_with_sizes, unreadable, values


def create_sequential_records(spark, num_records):
    return spark.range(num_records).selectExpr(
        "'notes' AS collection_name",
        "id AS seq",
        "string(id) AS id",
        "to_json(struct(id % 2 AS odd, id AS n, sha1(string(id)) AS note)) AS metadata",
    )


def get_first_three_matches(spark, view, *metadata_filters):
    queries_df = calls(
        spark,
        "text_queries",
        *({"metadata_filter": f, "k": 3} for f in metadata_filters),
    )
    hits = values(view.filter_search(queries_df, columns=()), "query_id", "rank", "seq")
    return [(query_id, seq) for query_id, _, seq in hits]


def test_view_with_keep_parsed_reads_metadata_only_for_first_batch(spark, tmp_path):
    records_dir = tmp_path / "records"
    create_sequential_records(spark, 2000).coalesce(1).write.parquet(str(records_dir))
    view = StoreView(spark.read.parquet(str(records_dir)), 1, keep_parsed=True)
    assert get_first_three_matches(spark, view, '{"odd": 1}') == [
        (0, 1),
        (0, 3),
        (0, 5),
    ]
    with unreadable(records_dir, "metadata"):
        assert get_first_three_matches(spark, view, '{"n": 1.2e3, "odd": 0}') == [
            (0, 1200)
        ]


def test_broad_filter_sorts_few_rows_and_selective_filter_keeps_all_matches(
    spark, monkeypatch
):
    session = create_session_with_sizes(spark, broadcastBytes=4096)
    first_k = filters.first_k
    row_counts = []

    def first_k_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return first_k(df, *args, **kwargs)

    monkeypatch.setattr(filters, "first_k", first_k_spy)
    view = StoreView(create_sequential_records(session, 20_000), 1)
    hits = get_first_three_matches(
        session, view, '{"odd": 1}', '{"n": 19999}', '{"n": -1}'
    )
    assert hits == [(0, 1), (0, 3), (0, 5), (1, 19_999)]
    assert sum(row_counts) < 1000
