"""Exact search matches the brute-force result under every execution plan."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearframe.defaults import METRICS
from nearframe.operators import nearest as exact_search
from nearframe.operators import tiles
from nearframe.operators.copies import search_distinct_queries, prune_duplicate_vectors
from nearframe.operators.filters import restrict_by_filter
from nearframe.operators.nearest import search_above_threshold, nearest, global_nearest
from nearframe.operators.scan import COLLECTION_KEYS
from nearframe.operators.tiles import measure
from nearframe.sources.tables import create_local_df
from tests import brute_force
from tests.support import (
    get_physical_plan,
    create_session_with_sizes,
    get_shuffled_files,
    values,
)

DIMENSION = 6
RECORDS_SCHEMA = """collection_name string, seq bigint, id string, embedding array<float>,
    valid_from bigint, valid_until bigint"""
QUERIES_SCHEMA = "collection_name string, query_id bigint, embedding array<float>, k int, as_of bigint"
SIZES_BY_PLAN = {
    "one tile per group": {},
    "broadcast": {"tileRecords": 60, "tileQueries": 16},
    "grid": {"tileRecords": 100, "tileQueries": 16, "broadcastBytes": 0},
    "waves": {
        "tileRecords": 40,
        "tileQueries": 8,
        "tileBytes": 100,
        "broadcastBytes": 9000,
    },
    "fine grid": {
        "tileRecords": 40,
        "tileQueries": 8,
        "tileBytes": 200,
        "broadcastBytes": 0,
    },
}


def make_rows(records_per_collection, queries_per_collection, collection_names=METRICS):
    """Generate clustered queries and records in collections named after their metric.

    About a third of the vectors are identical.
    """
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(6, DIMENSION))

    def make_vector(n):
        noisy = centers[n % 5] * rng.uniform(0.5, 2) + rng.normal(0, 0.2, DIMENSION)
        vector = centers[5] if n % 3 == 0 else noisy * (n % 17 != 1)
        return vector.astype(np.float32).tolist()[: DIMENSION - (n % 29 == 2)]

    def make_row(name, n):
        start, duration, as_of, k = map(int, rng.integers(0, 10, 4))
        return {
            **{
                "collection_name": name,
                "seq": -n,
                "id": f"r{n}",
                "query_id": n,
                "k": k,
            },
            **{
                "embedding": make_vector(n),
                "valid_from": start,
                "valid_until": start + duration,
            },
            "as_of": as_of,
        }

    queries = [
        make_row(name, n)
        for name in collection_names
        for n in range(queries_per_collection)
    ]
    return queries, [
        make_row(name, n)
        for name in collection_names
        for n in range(records_per_collection)
    ]


def create_input_dfs(spark, queries, records, **sizes):
    session = create_session_with_sizes(spark, **sizes)
    return create_local_df(session, queries, QUERIES_SCHEMA), create_local_df(
        session, records, RECORDS_SCHEMA
    )


def search(queries, records):
    hits = nearest(queries, records, DIMENSION, metric=F.col("collection_name"))
    return values(hits, "collection_name", "query_id", "rank", "id", "distance")


def expected_hits(queries, records, is_visible=lambda query, record: True):
    hits = []
    for query in queries:
        name, visible_records = query["collection_name"], [
            r for r in records if is_visible(query, r)
        ]
        top_k = brute_force.rank_records(query, visible_records, name, DIMENSION)[
            : query["k"]
        ]
        hits += [
            (name, query["query_id"], n, r["id"], d)
            for n, (d, r) in enumerate(top_k, start=1)
        ]
    return sorted(hits)


@pytest.mark.parametrize("plan", SIZES_BY_PLAN)
def test_every_plan_finds_exact_neighbors_under_every_metric(spark, plan):
    rows = make_rows(300, 50)
    queries, records = create_input_dfs(spark, *rows, **SIZES_BY_PLAN[plan])
    assert search(queries.drop("as_of"), records) == expected_hits(*rows)


@pytest.mark.parametrize(("side", "sizes"), [("query", (400, 8)), ("record", (8, 400))])
def test_small_side_is_broadcast_only_within_byte_threshold(spark, side, sizes):
    rows = make_rows(*sizes)
    queries, records = create_input_dfs(spark, *rows, tileRecords=30, tileQueries=30)
    assert measure(queries, records, COLLECTION_KEYS, DIMENSION).broadcast_side == side
    assert search(queries.drop("as_of"), records) == expected_hits(*rows)
    wide_dfs = [
        df.withColumn("note", F.repeat(F.lit("x"), 2 << 20))
        for df in (queries, records)
    ]
    assert measure(*wide_dfs, COLLECTION_KEYS, DIMENSION).broadcast_side is None


@pytest.mark.parametrize(
    ("plan", "size"), [("one tile per group", 1200), ("fine grid", 300)]
)
def test_point_in_time_query_returns_only_records_valid_at_that_time(spark, plan, size):
    rows = make_rows(size, 50, ["l2"])
    expected = expected_hits(
        *rows, lambda q, r: r["valid_from"] <= q["as_of"] < r["valid_until"]
    )
    assert search(*create_input_dfs(spark, *rows, **SIZES_BY_PLAN[plan])) == expected


@pytest.mark.parametrize("plan", ["broadcast", "grid", "waves"])
def test_threshold_search_returns_all_records_meeting_threshold(spark, plan):
    rows = make_rows(300, 50, ["l2"])
    queries, records = create_input_dfs(spark, *rows, **SIZES_BY_PLAN[plan])
    expected = [
        (query["query_id"], record["id"])
        for query in rows[0]
        for distance, record in brute_force.rank_records(
            query, rows[1], "l2", DIMENSION
        )
        if 1 - distance / 2**0.5 >= 0.5
    ]
    hits = search_above_threshold(queries.drop("as_of"), records, DIMENSION, 0.5)
    assert values(hits, "query_id", "id") == sorted(expected)


def test_search_stays_exact_when_k_spans_many_tiles(spark):
    queries, records = make_rows(300, 50, ["l2"])
    rows = [{**query, "k": 250} for query in queries], records
    queries, records = create_input_dfs(spark, *rows, **SIZES_BY_PLAN["fine grid"])
    assert search(queries.drop("as_of"), records) == expected_hits(*rows)


def test_duplicate_vectors_are_pruned_to_largest_k_before_replication(spark):
    queries, records = create_input_dfs(
        spark, *make_rows(300, 50, ["l2"]), **SIZES_BY_PLAN["fine grid"]
    )
    records = records.drop("valid_from", "valid_until")
    before = measure(queries, records, COLLECTION_KEYS, DIMENSION)
    pruned, after = prune_duplicate_vectors(queries, records, before)
    is_duplicate = f"seq % 3 = 0 AND size(embedding) = {DIMENSION}"
    duplicates = values(records.filter(is_duplicate), "seq")
    assert values(pruned.filter(is_duplicate), "seq") == duplicates[: before.largest_k]
    assert after.records == before.records - len(duplicates) + before.largest_k


def test_block_size_scales_with_workload_up_to_byte_limit(spark):
    def count_record_blocks(num_rows, dimension):
        session = create_session_with_sizes(
            spark, tileRecords=10, tileQueries=10, tileBytes=40_000
        )
        df = session.range(num_rows).selectExpr("'notes' AS collection_name")
        return measure(df, df, COLLECTION_KEYS, dimension).record_blocks

    assert count_record_blocks(10, 1) == 1
    assert count_record_blocks(1000, 1) == count_record_blocks(10_000, 1) < 100
    assert count_record_blocks(10_000, 100) == 100


def test_broadcast_waves_are_bounded_and_shuffle_is_linear_in_query_count(
    spark, monkeypatch
):
    original_held = tiles._held
    merge_tiles = exact_search.merge_tiles
    broadcast_sizes = []
    shuffle_counts = []

    def spy_held(df, keys):
        broadcast_sizes.append(df.toArrow().nbytes)
        return original_held(df, keys)

    def spy_merge_tiles(hits, *args):
        shuffle_counts.append(hits.count())
        return merge_tiles(hits, *args)

    def run_search(num_queries, **sizes):
        components = ", ".join(f"float(hash(id, {axis}))" for axis in range(DIMENSION))
        columns = "'l2' AS collection_name", "id", f"array({components}) AS embedding"
        df = (
            create_session_with_sizes(spark, **sizes)
            .range(-num_queries, 4 * num_queries)
            .selectExpr(*columns)
        )
        queries = df.filter("id < 0").selectExpr(
            "* EXCEPT (id)", "id AS query_id", "2 AS k"
        )
        return search(queries, df.filter("id >= 0").selectExpr("*", "id AS seq"))

    monkeypatch.setattr(tiles, "_held", spy_held)
    monkeypatch.setattr(exact_search, "merge_tiles", spy_merge_tiles)
    sizes = {
        "tileRecords": 40,
        "tileQueries": 40,
        "tileBytes": 1000,
        "broadcastBytes": 100_000,
    }
    for num_queries in (400, 800, 1600):
        wave_hits = run_search(num_queries, **sizes)
        assert shuffle_counts[-1] < 12 * 2 * num_queries
        assert wave_hits == run_search(num_queries)
    assert len(broadcast_sizes) > 6 and max(broadcast_sizes) < 100_000


@pytest.mark.parametrize(("width", "is_broadcast"), [(1, True), (20_000, False)])
def test_hit_size_estimate_includes_passthrough_columns(spark, width, is_broadcast):
    queries, records = create_input_dfs(
        spark, *make_rows(50, 50, ["l2"]), broadcastBytes=1 << 20
    )
    queries_with_note = queries.drop("as_of").withColumn(
        "note", F.repeat(F.lit("x"), width)
    )
    hits = nearest(queries_with_note, records, DIMENSION, fetch=["valid_from"])
    exchanges = re.findall(r"\) BroadcastExchange\nInput.*", get_physical_plan(hits))
    assert any("note" in exchange for exchange in exchanges) == is_broadcast
    assert hits.count() == len(search(queries.drop("as_of"), records))


@pytest.mark.parametrize("file_per_core", [True, False])
def test_broadcast_search_repartitions_records_only_when_cores_are_idle(
    spark, tmp_path, monkeypatch, file_per_core
):
    queries, records = create_input_dfs(
        spark, *make_rows(400, 20, ["l2"]), tileRecords=30, tileQueries=30
    )
    queries = queries.select("query_id", "embedding", "k")
    shuffled_files = set()
    num_files = spark.sparkContext.defaultParallelism if file_per_core else 1
    null_collection_records = records.withColumn(
        "collection_name", F.lit(None).cast("string")
    )
    null_collection_records.repartition(num_files).write.parquet(
        str(tmp_path / "records")
    )
    saved_records = records.sparkSession.read.parquet(str(tmp_path / "records"))
    merge_tiles = exact_search.merge_tiles

    def spy_merge_tiles(hits, *args):
        shuffled_files.update(get_shuffled_files(hits))
        return merge_tiles(hits, *args)

    monkeypatch.setattr(exact_search, "merge_tiles", spy_merge_tiles)
    monkeypatch.setattr(exact_search, "_QUERIES_WORTH_A_MOVE", 1)
    monkeypatch.setattr(exact_search, "spread", lambda df: df.repartition(3))
    hits = global_nearest(queries, saved_records, DIMENSION, ["collection_name", "id"])
    expected = [hit[1:] for hit in expected_hits(*make_rows(400, 20, ["l2"]))]
    assert values(hits, "query_id", "rank", "id", "distance") == expected
    assert bool(shuffled_files) == (num_files < spark.sparkContext.defaultParallelism)


def test_duplicate_queries_are_searched_once(spark):
    queries, records = create_input_dfs(spark, *make_rows(50, 300, ["l2"]))
    duplicate_queries = queries.filter(
        f"query_id % 3 = 0 AND size(embedding) = {DIMENSION} AND k IN (4, 6)"
    )
    searched_k_values = []

    def spy_search(distinct_queries):
        searched_k_values.extend(values(distinct_queries, "k"))
        return nearest(distinct_queries, records, DIMENSION)

    hits = search_distinct_queries(
        duplicate_queries.drop("as_of"), COLLECTION_KEYS, spy_search
    )
    assert searched_k_values == [6] and duplicate_queries.count() > 10
    columns = "collection_name", "query_id", "rank", "id", "distance"
    assert values(hits, *columns) == search(duplicate_queries.drop("as_of"), records)


@pytest.mark.parametrize(
    ("plan", "size"), [("one tile per group", 1500), ("fine grid", 200)]
)
def test_record_matching_multiple_filters_is_not_duplicated(spark, plan, size):
    rows = make_rows(size, 60, ["l2"])
    queries, records = create_input_dfs(spark, *rows, **SIZES_BY_PLAN[plan])
    remainder_entries = ", ".join(f"'{n}', -seq % {n}" for n in range(1, 8))
    filter_expr = "to_json(map(string(query_id % 7 + 1), 0)) AS metadata_filter"
    queries, eligible = restrict_by_filter(
        queries.drop("as_of").selectExpr("*", filter_expr),
        records.selectExpr("*", f"to_json(map({remainder_entries})) AS metadata"),
    )
    assert values(eligible, "count(*)", "sum(size(signatures)) > 2 * count(*)") == [
        (size, True)
    ]
    expected = expected_hits(
        *rows, lambda q, r: r["seq"] % (q["query_id"] % 7 + 1) == 0
    )
    assert search(queries, eligible) == expected


def test_duplicate_pruning_respects_per_query_k(spark):
    queries, records = make_rows(1500, 60, ["l2"])
    rows = [
        {**queries[0], "k": 2**31 - 1},
        {**queries[3], "k": 300},
        *queries[4:],
    ], records
    queries, records = create_input_dfs(spark, *rows)
    assert search(queries.drop("as_of"), records) == expected_hits(*rows)


def test_empty_inputs_return_no_hits(spark):
    queries, records = create_input_dfs(spark, *make_rows(5, 5))
    assert search(queries.limit(0), records) == search(queries, records.limit(0)) == []


def test_unknown_metric_raises_value_error(spark):
    with pytest.raises(ValueError, match="Unknown metric"):
        nearest(*create_input_dfs(spark, [], []), DIMENSION, metric="L2")
