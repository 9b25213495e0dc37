"""Aggregate search results into contexts, hit counts, ranking quality and recall metrics.

Lists are only collected per query, so their size is bounded by the query's ``k``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearframe.operators.changes import RECORD_KEYS
from nearframe.operators.skew import first_k

PASSAGE_SEPARATOR = "\n\n"


def collect_in_rank_order(column: str) -> Column:
    """Return an aggregate expression that collects ``column`` into a list ordered by rank."""
    return F.expr(f"sort_array(collect_list(struct(rank, {column}))).{column}")


def with_ranked_lists(
    queries: DataFrame, hits: DataFrame, list_columns: Mapping[str, str]
) -> DataFrame:
    """Add rank-ordered lists to each query; ``list_columns`` maps output names to hit columns."""
    agg_exprs = [
        collect_in_rank_order(column).alias(name)
        for name, column in list_columns.items()
    ]
    joined = queries.join(hits.groupBy("query_id").agg(*agg_exprs), "query_id", "left")
    return joined.withColumns(
        {name: F.expr(f"coalesce({name}, array())") for name in list_columns}
    )


def contexts(queries: DataFrame, hits: DataFrame) -> DataFrame:
    """Return one row per query with the ``ids`` to cite, concatenated passages and ``best_score``."""
    aggregated_hits = hits.groupBy("query_id").agg(
        collect_in_rank_order("id").alias("ids"),
        F.array_join(collect_in_rank_order("page_content"), PASSAGE_SEPARATOR).alias(
            "context"
        ),
        F.expr("max(score) AS best_score"),
    )
    return (
        queries.select("query_id")
        .join(aggregated_hits, "query_id", "left")
        .selectExpr(
            "query_id",
            "coalesce(ids, array()) AS ids",
            "coalesce(context, '') AS context",
            "best_score",
        )
    )


def count_hits_per_record(records: DataFrame, hits: DataFrame) -> DataFrame:
    """Return each record's total hit count, rank-1 hit count and latest hit timestamp."""
    counts = hits.groupBy(*RECORD_KEYS).agg(
        F.expr("count(*) AS hits"),
        F.expr("count_if(rank = 1) AS first_hits"),
        F.expr("max(asked_at) AS last_hit_at"),
    )
    return (
        records.select(*RECORD_KEYS)
        .join(counts, RECORD_KEYS, "left")
        .fillna(0, ["hits", "first_hits"])
    )


def get_max_grades(labels: DataFrame) -> DataFrame:
    """Return the highest ``grade`` for each graded ``query_id, id`` pair."""
    graded = labels.filter("grade IS NOT NULL")
    return graded.groupBy("query_id", "id").agg(F.expr("max(grade) AS grade"))


def compute_ranking_metrics(
    relevant_labels: DataFrame, hits: DataFrame, depth: int
) -> DataFrame:
    """Compute recall, reciprocal rank and NDCG for each query's top ``depth`` hits.

    ``relevant_labels`` has one ``query_id, id, grade`` row per relevant record. The grade is used
    as the gain.
    """
    dcg_expr = "sum(grade / log2(rank + 1))"
    ideal_dcg = (
        first_k(
            relevant_labels.withColumn("k", F.lit(depth)),
            ["query_id"],
            ["-grade", "id"],
            depth,
        )
        .groupBy("query_id")
        .agg(F.expr(f"{dcg_expr} AS ideal_gain"))
    )
    return (
        relevant_labels.join(
            hits.select("query_id", "id", "rank"), ["query_id", "id"], "left"
        )
        .groupBy("query_id")
        .agg(
            F.expr("count(*) AS relevant"),
            F.expr("count(rank) AS found"),
            F.expr("min(rank) AS first_rank"),
            F.expr(f"{dcg_expr} AS gain"),
        )
        .join(ideal_dcg, "query_id")
        .selectExpr(
            "query_id",
            "relevant",
            "found",
            "found / relevant AS recall",
            "zeroifnull(1 / first_rank) AS reciprocal_rank",
            "zeroifnull(gain / ideal_gain) AS ndcg",
        )
    )


def compute_result_overlap(old_hits: DataFrame, new_hits: DataFrame) -> DataFrame:
    """Return both id lists per query, their intersection size, and whether the top hits match."""
    old_ids = old_hits.groupBy("query_id").agg(
        collect_in_rank_order("id").alias("old_ids")
    )
    new_ids = new_hits.groupBy("query_id").agg(
        collect_in_rank_order("id").alias("new_ids")
    )
    return old_ids.join(new_ids, "query_id").selectExpr(
        "*",
        "size(array_intersect(old_ids, new_ids)) AS shared",
        "old_ids[0] = new_ids[0] AS same_first",
    )
