"""Measure the recall of approximate search and tune its settings per collection."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearframe import defaults
from nearframe.functions.vectors import is_valid_vector
from nearframe.operators.cells import assign_cells, train_centroids
from nearframe.operators.evaluation import collect_in_rank_order
from nearframe.operators.nearest import nearest
from nearframe.operators.options import (
    effective_ef_search,
    with_collection_metric,
    with_defaults,
    with_metric,
)
from nearframe.operators.probing import count_members, route_queries
from nearframe.operators.sizing import broadcast_if_small
from nearframe.session import materialize

CELL_DENSITIES = (0.5, 1.0, 2.0)
RECALL_TARGET = 0.95

# ef_search values are tried in stages; later stages run only for densities still below the target.
_EF_SEARCH_STAGES = (
    (1, 2, 4, 6, 10, 16),
    (24, 40, 64, 100),
    (200, 400, 1000),
    (2**31 - 1,),
)
_SETTING_KEYS = ["collection_name", "cell_density"]


def expand_ef_search_trials(
    queries: DataFrame, ef_search_values: Sequence[int]
) -> DataFrame:
    """Explode each query into one trial per ``ef_search`` value.

    The ``query_id`` of a trial is a struct of the original ``query_id`` and ``ef_search``.
    """
    trials = queries.withColumn("ef_search", F.explode(F.lit(list(ef_search_values))))
    return trials.withColumn("query_id", F.struct("query_id", "ef_search"))


def recall_per_trial(approximate_hits: DataFrame, exact_hits: DataFrame) -> DataFrame:
    """Compute the recall of each ``expand_ef_search_trials`` trial against the exact hits.

    A hit counts if it lies within ``exact_radius``, the distance of the last exact hit, so
    returning a different record at a tied distance is not a miss.
    """
    radii = exact_hits.groupBy("query_id").agg(
        F.expr("max(rank) AS wanted"), F.expr("max(distance) AS exact_radius")
    )
    return (
        approximate_hits.groupBy("collection_name", "query_id")
        .agg(
            collect_in_rank_order("id").alias("found_ids"),
            F.expr("collect_list(distance) AS distances"),
        )
        .selectExpr("collection_name", "query_id.*", "found_ids", "distances")
        .join(radii, "query_id")
        .withColumn(
            "recall", F.expr("size(filter(distances, d -> d <= exact_radius)) / wanted")
        )
        .drop("distances")
    )


def evaluate_settings(
    queries: DataFrame,
    records: DataFrame,
    settings: DataFrame,
    dimension: int,
    target_recall: float,
) -> DataFrame:
    """Compute mean ``recall`` and ``vectors_compared`` per collection, density and ``ef_search``.

    Each collection uses the metric from its ``settings``. Approximate search finds an exact hit if
    and only if it probes that hit's cell, so routing the queries is enough to compute recall.
    """
    is_valid = is_valid_vector("embedding", dimension)
    metric = F.col("metric")
    queries = with_defaults(queries, k=defaults.K).filter("k >= 1").filter(is_valid)
    queries = queries.select("collection_name", "query_id", "embedding", "k")
    queries = materialize(
        with_metric(with_collection_metric(queries, settings), metric)
    )
    densities = F.explode(F.lit(list(CELL_DENSITIES)))
    vectors = records.filter(is_valid).select(
        "collection_name", "seq", "embedding", densities.alias("cell_density")
    )
    centroids = train_centroids(vectors, dimension, _SETTING_KEYS)
    assigned = assign_cells(vectors, centroids, dimension, _SETTING_KEYS)
    members = materialize(assigned.select(*_SETTING_KEYS, "seq", "cell"))
    cell_directory = materialize(count_members(members, centroids, _SETTING_KEYS))
    index_sizes = cell_directory.groupBy(*_SETTING_KEYS).agg(
        F.expr("int(count(*)) AS cells"), F.expr("sum(records) AS records")
    )
    pending = materialize(
        nearest(queries, records, dimension, metric=metric, carry=())
        .join(members, ["collection_name", "seq"])
        .groupBy(*_SETTING_KEYS, "query_id")
        .agg(F.expr("collect_list(cell) AS hit_cells"))
        .join(queries, ["collection_name", "query_id"])
    )

    stages = []
    for ef_search_values in _EF_SEARCH_STAGES:
        stages.append(
            materialize(
                _aggregate_trial_metrics(
                    expand_ef_search_trials(pending, ef_search_values),
                    cell_directory,
                    dimension,
                )
            )
        )
        passing_keys = (
            stages[-1]
            .filter(F.col("recall") >= target_recall)
            .select(*_SETTING_KEYS)
            .distinct()
        )
        pending = pending.join(
            broadcast_if_small(passing_keys), _SETTING_KEYS, "left_anti"
        )
        if pending.isEmpty():
            break
    results = reduce(DataFrame.union, stages).join(index_sizes, _SETTING_KEYS)
    return results.withColumn("vectors_compared", F.expr("cells + scanned")).drop(
        "scanned"
    )


def choose_settings(
    trials: DataFrame, settings: DataFrame, target_recall: float
) -> DataFrame:
    """Select the cheapest trial that reaches ``target_recall`` for each collection.

    Collections without such a trial keep their current settings.
    """
    metric_cols = ["cells", "records", "queries", "recall"]
    ranking_cols = ["vectors_compared", "ef_search", "cell_density", *metric_cols]
    best_trials = (
        trials.filter(F.col("recall") >= target_recall)
        .groupBy("collection_name")
        .agg(F.min(F.struct(*ranking_cols)).alias("best"))
    )
    current = settings.selectExpr(
        "collection_name", "metric", "ef_search AS previous_ef_search"
    )
    return current.join(best_trials, "collection_name", "full").selectExpr(
        "collection_name",
        f"coalesce(metric, '{defaults.METRIC}') AS metric",
        "best IS NOT NULL AS tuned",
        "previous_ef_search",
        f"coalesce(best.ef_search, previous_ef_search, {defaults.EF_SEARCH}) AS ef_search",
        "coalesce(best.cell_density, 1D) AS cell_density",
        *(f"best.{name}" for name in (*metric_cols, "vectors_compared")),
    )


def _aggregate_trial_metrics(
    trials: DataFrame, cell_directory: DataFrame, dimension: int
) -> DataFrame:
    trials = trials.withColumn("ef_search", effective_ef_search())
    probes = route_queries(trials, cell_directory, _SETTING_KEYS, dimension)
    hit_count_expr = "size(filter(hit_cells, cell -> array_contains(cells, cell)))"
    return (
        probes.withColumn("cells", F.flatten("visits.cells"))
        .groupBy(*_SETTING_KEYS, F.expr("query_id.ef_search AS ef_search"))
        .agg(
            F.expr("count(*) AS queries"),
            F.expr(f"avg({hit_count_expr} / size(hit_cells)) AS recall"),
            F.expr("avg(compared) AS scanned"),
        )
    )
