"""Tests that skew-safe operators match their plain equivalents and plans minimize data movement."""

import pytest

from nearframe.operators import sizing, skew
from nearframe.operators.skew import (
    first_k,
    salted_lookup,
    with_following_min,
    with_position,
    with_preceding_sum,
)
from nearframe.plans import searching
from nearframe.sources.tables import create_local_df
from tests.support import create_session_with_sizes, values


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: a third of the rows share one key, and a third share one time."""
    return spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, id % 50) AS key",
        "IF(id % 9 < 3, 7, hash(id) % 100) AS time",
        "(id * 7919) % 3001 - 1500 AS seq",
        "nullif(pmod(hash(id), 9), 0) AS value",
    )


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def assert_equals_window(result_df, window_expr):
    comparison_df = result_df.selectExpr("*", f"{window_expr} AS expected")
    assert values(comparison_df, "count(*)", "count_if(result <=> expected)") == [
        (3000, 3000)
    ]


def test_with_position_matches_row_number_on_hot_key(rows):
    result = with_position(rows, ["key"], ["seq"]).withColumnRenamed("pos", "result")
    assert_equals_window(
        result, "row_number() OVER (PARTITION BY key ORDER BY seq) - 1"
    )


def test_with_preceding_sum_excludes_current_row(rows):
    running_sum = "zeroifnull(sum(value) OVER (PARTITION BY key ORDER BY seq))"
    result = with_preceding_sum(rows, ["key"], ["seq"], "value", "result")
    assert_equals_window(result, f"{running_sum} - zeroifnull(value)")


def test_with_following_min_handles_many_sort_key_ties(rows):
    window = "PARTITION BY key ORDER BY time, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
    result = with_following_min(rows, ["key"], ["time", "seq"], "value + seq", "result")
    assert_equals_window(result, f"min(value + seq) OVER ({window})")


def test_first_k_limits_before_shuffle_and_honors_per_key_k(rows, capsys):
    input_df = rows.selectExpr("*", "5 - key % 6 AS k")
    ranked = input_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY seq) AS rank"
    )
    result = first_k(input_df, ["key"], ["seq"], largest_k=5)
    assert "row_number(), 5, Partial" in capture_plan(result, capsys)
    assert values(result, "seq", "rank") == values(
        ranked.filter("rank <= k"), "seq", "rank"
    )


def test_first_k_tree_merges_partial_results_from_many_tasks(rows, monkeypatch):
    max_group_sizes = []
    rank_within = skew.rank_within

    def rank_within_spy(df, keys, order):
        max_group_sizes.extend(values(df.groupBy(*keys).count(), "max(count)"))
        return rank_within(df, keys, order)

    monkeypatch.setattr(skew, "_LEADERS_PER_MERGE", 20)
    monkeypatch.setattr(skew, "_LEAST_SHARES_PER_MERGE", 2)
    monkeypatch.setattr(skew, "rank_within", rank_within_spy)
    df = rows.repartition(32).selectExpr("*", "5 AS k").checkpoint()
    result = first_k(df, ["key"], ["seq"], 5)
    expected = rank_within(df, ["key"], ["seq"])
    assert values(result, "seq", "rank") == values(expected, "seq", "rank")
    assert max_group_sizes[1:] == [20, 20, 10]


def test_salted_lookup_spreads_hot_key_across_partitions_and_keeps_all_rows(spark):
    session = create_session_with_sizes(spark, broadcastBytes=0, tileRecords=100)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, nullif(id, 1)) AS key")
    lookup_df = session.range(2000).selectExpr("id AS key", "-id AS value")
    joined = salted_lookup(df, lookup_df, ["key"], "id", "left")
    assert values(joined, "id", "value") == values(
        df.join(lookup_df, "key", "left"), "id", "value"
    )
    hot_key_partitions = joined.selectExpr(
        "IF(key = 0, spark_partition_id(), NULL) AS task"
    )
    assert values(hot_key_partitions, "count(DISTINCT task)")[0] >= 3


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (999, "SortMergeJoin")]
)
def test_join_side_is_broadcast_only_if_measured_size_is_within_limit(
    spark, capsys, limit, join
):
    session = create_session_with_sizes(spark, broadcastBytes=limit)
    joined = session.range(10).join(
        sizing.broadcast_if_small(session.range(1000)), "id"
    )
    assert join in capture_plan(joined, capsys)


def test_collect_per_collection_enforces_collection_limit(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_COLLECTIONS", 3)
    with pytest.raises(ValueError, match="More than 3 collections"):
        sizing.collect_per_collection(spark.range(4))


def test_collection_filter_handles_special_characters_and_case(spark):
    names = ["", "it's", "back\\slash", "${x}", "é", "a", "A"]
    df = create_local_df(
        spark, [{"collection_name": n} for n in names], "collection_name string"
    )
    filtered_df = df.filter(sizing.in_collections(names[:-1]))
    assert values(filtered_df, "collection_name") == sorted(names[:-1])


def test_id_only_search_prunes_text_column_and_avoids_joins(spark, data_dirs, capsys):
    plan = capture_plan(
        searching.search_cosine(spark, str(data_dirs["sample"])), capsys
    )
    assert "MapInArrow" in plan
    assert not any(
        term in plan for term in ("page_content", "Join", "CartesianProduct")
    )
