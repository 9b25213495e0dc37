"""Tests for the approximate index on collections large enough for it to prune most records."""

import re

import numpy as np
import pytest

from nearframe import CellIndex, Collection, Retriever, StoreView, VectorStore
from nearframe.defaults import METRICS
from nearframe.functions.arrays import to_vector_array
from nearframe.functions.codes import decode, encode
from nearframe.operators.cells import describe_cells, train_centroids
from nearframe.operators.nearest import nearest
from nearframe.operators.probing import route_queries, scan_codes
from nearframe.operators.scan import COLLECTION_KEYS
from nearframe.sources import upkeep
from nearframe.sources.tables import create_local_df
from tests.models import LengthModel, JsonVectorModel
from tests.support import (
    RECORDS_SCHEMA,
    calls,
    read_data_files,
    read_all_files,
    get_physical_plan,
    create_session_with_sizes,
    get_shuffled_files,
    unreadable,
    values,
)

DIMENSION = 12
NUM_RECORDS = 6000


@pytest.fixture(scope="module")
def corpus(spark):
    """Return held-out queries and clustered records that span several tiles."""
    rng = np.random.default_rng(9)
    centers = rng.normal(size=(25, DIMENSION))
    noise = rng.normal(0, 0.5, (NUM_RECORDS + 150, DIMENSION))
    vectors = (centers[rng.integers(25, size=len(noise))] + noise).tolist()
    session = create_session_with_sizes(spark, tileRecords=1500)
    rows = [
        {"collection_name": "notes", "id": str(n), "seq": n, "embedding": vector}
        | {"page_content": "", "metadata": f'{{"half": {n % 2}, "rare": {n % 500}}}'}
        for n, vector in enumerate(vectors[:NUM_RECORDS])
    ]
    queries_df = calls(
        session,
        "vector_queries",
        *({"embedding": v, "k": 8} for v in vectors[NUM_RECORDS:]),
    )
    columns = ["query_id", "collection_name", "embedding", "k"]
    return (
        queries_df.select(*columns),
        create_local_df(session, rows, RECORDS_SCHEMA).checkpoint(),
    )


@pytest.fixture(scope="module")
def index_path(corpus, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index"))
    CellIndex(corpus[1].sparkSession, path).build(corpus[1], DIMENSION)
    return path


@pytest.fixture
def index(corpus, index_path):
    return CellIndex(corpus[1].sparkSession, index_path)


def recall(hits_df, queries_df, records_df, dimension=DIMENSION):
    exact_hits = values(nearest(queries_df, records_df, dimension), "query_id", "id")
    hits = values(hits_df, "query_id", "id")
    assert len(hits) == len(exact_hits)
    return len(set(hits) & set(exact_hits)) / len(exact_hits)


def test_default_ef_search_has_high_recall_with_few_comparisons(corpus, index):
    assert recall(index.search(corpus[0]), *corpus) >= 0.95
    queries_df = corpus[0].selectExpr("*", "10 AS ef_search", "'l2' AS metric")
    probes_df = route_queries(queries_df, index.centroids(), COLLECTION_KEYS, DIMENSION)
    assert values(probes_df, "sum(compared)")[0] < 0.25 * 150 * NUM_RECORDS


def test_trained_cells_are_independent_of_tile_size(spark, corpus):
    def get_cell_stats(**sizes):
        records_df = create_session_with_sizes(spark, **sizes).createDataFrame(
            corpus[1].toArrow()
        )
        stats_df = describe_cells(
            records_df, train_centroids(records_df, DIMENSION), DIMENSION
        )
        return np.array(values(stats_df, "records", "squared_error"))

    baseline = get_cell_stats()
    assert (len(baseline), baseline[:, 0].sum()) == (78, NUM_RECORDS)
    assert get_cell_stats(
        tileRecords=256, tileQueries=256, tileBytes=50_000
    ) == pytest.approx(baseline)
    assert get_cell_stats(
        tileRecords=20, tileQueries=500, broadcastBytes=0
    ) == pytest.approx(baseline)


def test_large_and_small_collections_train_identically_and_use_separate_scans(
    spark, corpus, tmp_path
):
    def build_and_search(subdir, **sizes):
        session = create_session_with_sizes(spark, **sizes)
        name_expr = "IF({0} % 2 = 0, 'large', string({0} % 6))"
        queries_df, records_df = (
            session.createDataFrame(df.drop("collection_name").toArrow()).selectExpr(
                "*", f"{name_expr.format(key_col)} AS collection_name"
            )
            for df, key_col in zip(corpus, ("query_id", "seq"))
        )
        index = CellIndex(session, str(tmp_path / subdir)).build(records_df, DIMENSION)
        return index.members(), values(
            index.search(queries_df), "query_id", "rank", "id"
        )

    (combined_df, combined_hits), (split_df, split_hits) = build_and_search(
        "together"
    ), build_and_search("apart", tileRecords=1500)
    assert values(split_df, "id", "round(offset, 9)") == values(
        combined_df, "id", "round(offset, 9)"
    )
    assert split_hits == combined_hits
    assert [
        get_physical_plan(df).count("ReadSchema") for df in (combined_df, split_df)
    ] == [1, 2]


def test_query_probes_nearest_cells_even_if_they_exceed_tile_size(spark, corpus, index):
    def get_probed_cells(session):
        queries_df = corpus[0].selectExpr("*", "10 AS ef_search", "'l2' AS metric")
        input_dfs = (
            session.createDataFrame(df.toArrow())
            for df in (queries_df, index.centroids())
        )
        probes_df = route_queries(*input_dfs, COLLECTION_KEYS, DIMENSION)
        return values(probes_df, "query_id", "explode(flatten(visits.cells))")

    small_tile_session = create_session_with_sizes(
        spark, tileRecords=10, tileQueries=10, broadcastBytes=0
    )
    assert get_probed_cells(small_tile_session) == get_probed_cells(spark)


def test_default_ef_search_increases_for_unclustered_vectors(spark, tmp_path):
    components_sql = ", ".join(f"float(hash(id, {axis}) / 1e9)" for axis in range(48))
    vectors_df = spark.range(NUM_RECORDS + 100).selectExpr(
        "'notes' AS collection_name",
        "id",
        "id AS seq",
        f"array({components_sql}) AS embedding",
    )
    records_df = vectors_df.filter(f"id < {NUM_RECORDS}").selectExpr(
        "*", "'{}' AS metadata"
    )
    queries_df = vectors_df.filter(f"id >= {NUM_RECORDS}").selectExpr(
        "collection_name", "id AS query_id", "embedding", "8 AS k"
    )
    index = CellIndex(spark, str(tmp_path)).build(records_df, 48)
    assert recall(index.search(queries_df), queries_df, records_df, 48) >= 0.9


def test_index_can_be_built_from_pretrained_centroids(corpus, index, tmp_path):
    new_index = CellIndex(index.spark, str(tmp_path))
    new_index.build(corpus[1].filter("seq < 100"), DIMENSION, trained=index.centroids())
    expected = values(index.members().filter("seq < 100"), "id", "cell")
    assert values(new_index.members(), "id", "cell") == expected


def test_small_query_batch_avoids_shuffling_vectors_and_returns_same_hits(
    spark, corpus, index, index_path
):
    queries_df = corpus[0].filter("query_id < 20")
    session = create_session_with_sizes(spark, tileRecords=100, tileQueries=100)
    hits_df = CellIndex(session, index_path).search(
        session.createDataFrame(queries_df.toArrow())
    )
    assert not get_shuffled_files(hits_df)
    assert values(hits_df, "query_id", "id") == values(
        index.search(queries_df), "query_id", "id"
    )


def test_broadcastable_batch_is_planned_from_saved_size_stats(
    spark, corpus, index_path, monkeypatch
):
    def run_search(**sizes):
        session = create_session_with_sizes(spark, tileRecords=1000, **sizes)
        session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        passthrough_cols = (
            "timestamp_seconds(query_id) AS asked_at",
            "map('by', array(query_id)) AS tags",
        )
        queries_df = session.createDataFrame(corpus[0].toArrow()).selectExpr(
            "*", *passthrough_cols
        )
        hits_df = CellIndex(session, index_path).search(queries_df)
        return values(
            hits_df, "query_id", "rank", "id", "unix_seconds(asked_at)", "tags.by[0]"
        )

    expected = run_search(broadcastBytes=0)
    monkeypatch.delattr("nearframe.operators.probing.measure")
    assert run_search() == expected


def test_exhaustive_ef_search_returns_exact_results(corpus, index):
    assert (
        recall(index.search(corpus[0].selectExpr("*", "1000 AS ef_search")), *corpus)
        == 1
    )


@pytest.mark.parametrize(("key", "every"), [("half", 2), ("rare", 500)])
def test_filtered_search_returns_k_hits_at_any_selectivity(corpus, index, key, every):
    queries_df, records_df = corpus
    hits_df = index.search(
        queries_df.selectExpr("*", f"""'{{"{key}": 0}}' AS metadata_filter""")
    )
    assert recall(hits_df, queries_df, records_df.filter(f"seq % {every} = 0")) >= 0.95


def test_filtered_search_reads_vectors_only_from_probed_shards(
    spark, corpus, tmp_path, monkeypatch
):
    probed_cells, plan_nodes = [], []

    def scan_codes_spy(probes_df, codes_df, *args, **kwargs):
        probed_cells.extend(values(probes_df, "explode(flatten(visits.cells))"))
        plan_nodes.extend(get_physical_plan(codes_df).split("\n\n"))
        return scan_codes(probes_df, codes_df, *args, **kwargs)

    monkeypatch.setattr("nearframe.sources.index.scan_codes", scan_codes_spy)
    session = create_session_with_sizes(spark, tileRecords=50)
    queries_df, records_df = (session.createDataFrame(df.toArrow()) for df in corpus)
    index = CellIndex(session, str(tmp_path)).build(records_df, DIMENSION)
    option_exprs = ["1 AS k", "1 AS ef_search", """'{"half": 0}' AS metadata_filter"""]
    hits_df = index.search(queries_df.limit(1).drop("k").selectExpr("*", *option_exprs))
    plan_nodes.extend(get_physical_plan(hits_df).split("\n\n"))

    def get_scanned_shards(column):
        (scan,) = (
            node for node in plan_nodes if re.search(f"ReadSchema.*{column}", node)
        )
        return set(re.findall(r"\b\d{7,}", re.search("PartitionFilters: .*", scan)[0]))

    shard_by_cell = dict(values(index.members(), "cell", "string(shard)"))
    assert (
        get_scanned_shards("code")
        == {shard_by_cell[cell] for cell in probed_cells}
        < set(shard_by_cell.values())
    )
    assert set() < get_scanned_shards("embedding") <= get_scanned_shards("code")


def test_ef_search_precedence_is_query_then_profile_then_collection(corpus, index):
    queries_df, records_df = corpus
    session = index.spark
    schema = "collection_name string, metric string, ef_search int"
    profiles_df = session.sql(
        "VALUES ('wide', 1000), ('narrow', 1) AS t(profile_name, ef_search)"
    )
    exact_hits = set(
        values(
            nearest(queries_df, records_df, DIMENSION).filter("rank = 1"),
            "query_id",
            "id",
        )
    )

    def is_exact(query_ef, profile_name, collection_ef):
        settings_df = session.createDataFrame([("notes", "l2", collection_ef)], schema)
        view = StoreView(records_df, DIMENSION, JsonVectorModel(), settings_df, index)
        option_exprs = (
            f"int({query_ef}) AS ef_search",
            f"string({profile_name}) AS profile_name",
        )
        text_queries_df = queries_df.selectExpr(
            "query_id", "to_json(embedding) AS query_text", *option_exprs
        )
        hits_df = Retriever(
            view, profiles=profiles_df, collection_name="notes", k=1
        ).invoke(text_queries_df)
        return set(values(hits_df, "query_id", "id")) == exact_hits

    assert is_exact("NULL", "NULL", 1000) and not is_exact("NULL", "NULL", 1)
    assert is_exact("NULL", "'wide'", 1) and not is_exact("NULL", "'narrow'", 1000)
    assert is_exact(1000, "'narrow'", 1) and not is_exact(1, "'wide'", 1000)


def test_read_cells_prunes_shard_partitions(index, capsys):
    cell_df = index.read_cells("notes", [3])
    assert (
        values(cell_df, "id") == values(index.members().filter("cell = 3"), "id") != []
    )
    cell_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*shard", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(cell,3\)", plan)


def test_tuned_settings_are_persisted_and_generalize_to_held_out_queries(
    corpus, tmp_path
):
    queries_df, records_df = corpus
    store = VectorStore(records_df.sparkSession, str(tmp_path), dimension=DIMENSION)
    store.import_records(records_df.filter("seq < 1400"))
    (tuned,) = store.tune(queries_df.filter("query_id < 75"), target=0.95).collect()
    assert values(store.reopen().files.settings(), "ef_search", "cell_density") == [
        (tuned.ef_search, tuned.cell_density)
    ]
    held_out_df = queries_df.filter("query_id >= 75")
    hits_df = store.view(approximate=True).similarity_search(held_out_df)
    assert recall(hits_df, held_out_df, store.records()) >= 0.9
    assert tuned.vectors_compared < 1400 / 2


def test_index_syncs_with_store_and_retrains_after_collection_growth(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path), LengthModel())
    notes = Collection.from_texts(store, ["x", "xx"], ids=["1", "2"], approximate=True)
    assert values(store.index().health(), "records", "trained_on") == [(2, 2)]
    files_before = read_all_files(tmp_path / "index")

    notes.add_texts(["x" * 50, "xxx"], ids=["1", "3"])
    assert [document.id for document in notes.search("x")] == ["2", "3", "1"]
    assert values(store.index().health(), "records", "trained_on", "added") == [
        (3, 2, 2)
    ]

    notes.add_texts(["x" * length for length in range(10, 23)])
    assert values(store.index().health(), "records", "trained_on", "cells") == [
        (16, 16, 4)
    ]
    assert files_before.items() <= read_all_files(tmp_path / "index").items()


def test_collections_are_indexed_independently(spark, tmp_path):
    def read_index_files(name):
        paths = tmp_path.glob(f"index/*/collection={name}-*/**/*.parquet")
        return {path: path.read_bytes() for path in paths}

    store = VectorStore(spark, str(tmp_path), LengthModel())
    first, second = (
        Collection.from_texts(
            store, ["x", "xx"], ids=["1", "2"], name=name, approximate=True
        )
        for name in ("first", "second")
    )
    assert [document.id for document in first.search("xx")] == ["2", "1"]
    first_files = read_index_files("first")
    assert first_files and not read_index_files("second")
    assert [document.id for document in second.search("x")] == ["1", "2"]
    assert read_index_files("first") == first_files and read_index_files("second")

    store.reopen().drop(["second"])
    assert read_index_files("first") == first_files and not read_index_files("second")
    assert second.search("x") == []


def test_quantization_uses_one_byte_per_value_with_at_most_half_step_error():
    scales = np.array([0, 1e-40, 1e-3, 1, 5e37])[:, None]
    vectors = (np.random.default_rng(0).normal(size=(5, 64)) * scales).astype(
        np.float32
    )
    codes = encode(to_vector_array(vectors))
    assert {len(code) for code in codes.to_pylist()} == {68}
    errors = np.abs(decode(codes) - vectors).max(axis=1)
    assert (errors <= np.abs(vectors).max(axis=1).astype(float) / 253).all()
    assert (decode(codes[3:]) == decode(codes)[3:]).all()


@pytest.mark.parametrize("metric", METRICS)
def test_small_query_batch_scans_codes_and_fetches_only_candidate_vectors(
    spark, corpus, index, index_path, metric
):
    queries_df = corpus[0].filter("query_id < 3").selectExpr("*", "40 AS ef_search")
    if metric == "cosine":
        queries_df = queries_df.selectExpr("*", """'{"half": 1}' AS metadata_filter""")
    options = {"metric": metric, "with_cosine": True}
    session = create_session_with_sizes(spark, tileRecords=10_000)
    with unreadable(index_path, "embedding"):
        code_hits_df = index.search(queries_df, **options)
    assert "In(id, [" in get_physical_plan(code_hits_df)
    queries_df = session.createDataFrame(queries_df.toArrow())
    vector_hits_df = CellIndex(session, index_path).search(queries_df, **options)
    assert sorted(code_hits_df.dtypes) == sorted(vector_hits_df.dtypes)
    assert (
        values(code_hits_df, *vector_hits_df.columns)
        == values(vector_hits_df, *vector_hits_df.columns)
        != []
    )


def change(change_no, op, id_=None, **fields):
    content = {"page_content": "", "embedding": [change_no] * DIMENSION}
    return {"change_no": change_no, "op": op, "id": id_, **content, **fields}


def assert_index_matches_store(store):
    index = store.index()
    columns = ["id", "seq", "embedding"]
    assert values(index.members(), *columns) == values(store.records(), *columns)
    cell_counts = values(index.members().groupBy("cell").count(), "cell", "count")
    assert (
        values(index.centroids().filter("records > 0"), "cell", "records")
        == cell_counts
    )


def test_incremental_update_does_not_read_or_rewrite_existing_vectors(
    corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(upkeep, "PARTS_PER_MERGE", 2)
    store = VectorStore(corpus[1].sparkSession, str(tmp_path), dimension=DIMENSION)
    store.import_records(corpus[1])
    store.index()
    files_before = read_data_files(tmp_path)
    with unreadable(tmp_path, "embedding"), unreadable(tmp_path / "collections", "id"):
        for change_row in (
            change(5, "upsert", "7"),
            change(6, "delete", "8"),
            change(7, "upsert", "7"),
        ):
            store.apply_changes(calls(store.spark, "record_changes", change_row))
            store.index()
    assert not [
        path
        for path in read_data_files(tmp_path).keys() - files_before
        if "=vectors" in str(path)
    ]
    assert_index_matches_store(store)


def test_index_syncs_after_late_changes_filter_deletes_and_rewrites(
    spark, corpus, tmp_path
):
    session = create_session_with_sizes(spark, bucketRecords=100, tileRecords=100)
    store = VectorStore(session, str(tmp_path), dimension=DIMENSION)
    store.import_records(
        session.createDataFrame(corpus[1].filter("seq < 300").toArrow())
    )
    store.index()
    filter_delete = change(8, "delete_where", metadata_filter='{"half": 1}')
    late_changes = change(2, "upsert", "a"), change(
        3, "upsert", "2", metadata='{"half": 1}'
    )
    for changes, rewrite in (
        ([change(7, "upsert", "a"), change(6, "delete", "0")], True),
        ([change(9, "upsert", "b"), filter_delete], False),
        ([*late_changes, change(4, "upsert", "b"), change(5, "upsert", "c")], False),
    ):
        changes_df = calls(session, "record_changes", *changes)
        store.apply_changes(changes_df, load="feed", rewrite=rewrite)
        assert_index_matches_store(store)
    assert values(store.index().health(), "records", "trained_on", "added") == [
        (151, 300, 3)
    ]


def test_small_filter_delete_propagates_to_index_and_search_without_rescan(
    corpus, tmp_path
):
    queries_df, records_df = corpus
    store = VectorStore(records_df.sparkSession, str(tmp_path), dimension=DIMENSION)
    store.choose_filter_keys(["half", "rare"])
    store.import_records(records_df)
    store.index()
    changes = [
        change(1, "upsert", "0", metadata='{"rare": 7}'),
        change(2, "delete_where", metadata_filter='{"half": 1, "rare": 7}'),
        change(3, "delete_where", metadata_filter='{"rare": 7}'),
        change(4, "upsert", "7", metadata='{"rare": 7}'),
    ]
    store.apply_changes(calls(store.spark, "record_changes", *changes))
    with unreadable(tmp_path / "collections", "id"), unreadable(
        tmp_path / "index", "metadata"
    ):
        with unreadable(tmp_path / "index", "embedding"):
            view = store.view(approximate=True)
        hits_df = view.similarity_search(queries_df, columns=()).checkpoint()
    assert_index_matches_store(store)
    assert values(store.index().health(), "records") == [
        NUM_RECORDS - NUM_RECORDS // 500
    ]
    assert recall(hits_df, queries_df, store.records()) >= 0.95


def test_standalone_filter_deletes_are_applied_once_even_after_merge(
    corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(upkeep, "PARTS_PER_MERGE", 2)
    store = VectorStore(corpus[1].sparkSession, str(tmp_path), dimension=DIMENSION)
    store.import_records(corpus[1].filter("seq < 100"))
    store.index()
    for change_no, (filter_json, expected_count) in enumerate(
        [('{"half": 1}', 50), ('{"rare": 2}', 49), ("{}", 0)]
    ):
        filter_delete = change(change_no, "delete_where", metadata_filter=filter_json)
        store.apply_changes(calls(store.spark, "record_changes", filter_delete))
        index = store.index()
        assert (
            values(index.centroids(), "sum(records)")
            == [index.members().count()]
            == [expected_count]
        )


def test_retriever_constructor_builds_index_and_persists_search_settings(
    spark, tmp_path
):
    store_kwargs = {
        "model": LengthModel(),
        "path": str(tmp_path),
        "collection_name": "trees",
    }
    retriever = Retriever(
        **store_kwargs, texts=["x", "xxxx"], metric="ip", ef_search=30, k=1
    )
    assert list(tmp_path.glob("index/*/collection=trees-*/part=vectors-*"))
    assert values(retriever.store.files.settings(), "metric", "ef_search") == [
        ("ip", 30)
    ]
    Collection(retriever.store, "trees").add_texts(["xxxxxxxx"], ids=["new"])
    assert [document.id for document in retriever.invoke("x")] == ["new"]
    assert list(tmp_path.glob("index/*/collection=trees-*/part=added-*"))
