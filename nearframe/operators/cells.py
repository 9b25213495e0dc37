"""Distributed k-means that partitions each collection's vectors into cells.

All collections are clustered in the same jobs, with the same algorithm regardless of size. Seeds
are sampled from all vectors by a hash of their values over several steps: first uniformly, then in
proportion to their squared distance from the existing seeds (Bahmani et al., 2012). In each seeding
step and Lloyd iteration, every tile of vectors is paired with its collection's centroids and
returns only its best seed candidates or its partial sums, which are merged per cell. A collection
that fits in one tile needs no merge and runs all steps in a single task. Tiling therefore affects
the centroids only through floating-point rounding.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearframe.functions.arrays import (
    to_native_matrix,
    runs,
    to_matrix,
    to_vector_array,
)
from nearframe.functions.kmeans import (
    compute_centroids,
    estimate_nprobe,
    sample_seeds,
    order_by_locality,
    compute_partial_totals,
)
from nearframe.operators.scan import COLLECTION_KEYS, scan_tiles
from nearframe.operators.sizing import hint_by_size, spread, weigh
from nearframe.operators.skew import rank_within
from nearframe.operators.tiles import map_tiles, measure
from nearframe.session import materialize, get_size_setting

SEEDING_STEPS = 4
LLOYD_PASSES = 5

_CELL_FIELDS = """cell int, centroid array<double>, pack int, cells int, cell_size double,
    reach double"""
_SEED_SAMPLING_FIELDS = "k int, heat bigint, time double"


def train_centroids(
    vectors: DataFrame, dimension: int, keys: Sequence[str] = COLLECTION_KEYS
) -> DataFrame:
    """Train up to ``ceil(sqrt(n))`` centroids per group on all ``n`` of its valid vectors.

    An optional ``cell_density`` column, constant per group, scales the number of centroids.

    Returns:
        ``cell`` (consecutive from 0) and ``centroid``; ``pack``, which groups nearby cells into
        roughly one tile of vectors; the group's number of ``cells`` and mean ``cell_size``; and
        ``reach``, the estimated number of cells containing a vector's nearest neighbors (nprobe).
    """
    keys, spark = list(keys), vectors.sparkSession
    density = "cell_density" if "cell_density" in vectors.columns else "1D"
    point_exprs = (
        "seq AS query_id",
        "embedding",
        f"{density} AS density",
        "xxhash64(embedding) AS name",
    )
    draw_exprs = (
        f"xxhash64({step}, embedding) AS draw_{step}" for step in range(SEEDING_STEPS)
    )
    points = vectors.selectExpr(*keys, *point_exprs, *draw_exprs).dropna(subset=keys)

    pack_rows = get_size_setting(spark, "tileRecords")
    tile_rows = min(pack_rows, get_size_setting(spark, "tileBytes") // (4 * dimension))
    num_clusters = F.expr("int(ceil(first(density) * sqrt(count(*)))) AS wanted")
    sizes = points.groupBy(*keys).agg(num_clusters, F.count("*").alias("size"))
    large_groups, large_bytes = weigh(sizes.filter(f"size > {tile_rows}").drop("size"))
    schema = StructType(
        [*vectors.select(*keys).schema, *StructType.fromDDL(_CELL_FIELDS)]
    )

    def build_cells(
        df: DataFrame, get_totals: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        return df.groupBy(*keys).applyInArrow(
            lambda group: _build_cell_table(
                group.select(keys), get_totals(group), dimension, pack_rows
            ),
            schema,
        )

    if not large_bytes:
        return materialize(build_cells(points, _train_in_one_tile))
    large_keys = hint_by_size(large_groups, large_bytes)
    clusters = _train_distributed(
        points.join(large_keys, keys, "left_semi"), large_groups, keys, dimension
    )
    large_group_cells = build_cells(
        clusters, lambda group: to_matrix(group.sort_by("seq")["totals"])
    )
    small_group_cells = build_cells(
        points.join(large_keys, keys, "left_anti"), _train_in_one_tile
    )
    return materialize(large_group_cells.union(small_group_cells))


def assign_cells(
    vectors: DataFrame,
    centroids: DataFrame,
    dimension: int,
    keys: Sequence[str] = COLLECTION_KEYS,
    *,
    with_code: bool = False,
) -> DataFrame:
    """Add each vector's nearest ``cell``, its ``pack`` and the Euclidean ``distance`` to it.

    Ties are broken by the lowest cell. Vectors in groups without centroids are dropped.
    ``with_code`` adds each vector's ``code`` in the same pass, avoiding a second Python worker
    per task.
    """
    query_exprs = [
        "seq AS query_id",
        "embedding",
        "1 AS k",
        "'l2' AS metric",
        "struct(*) AS row",
    ]
    queries = vectors.selectExpr(*keys, *query_exprs)
    records = centroids.selectExpr(
        *keys, "cell AS seq", "centroid AS embedding", "cell", "pack"
    )
    workload = measure(queries, records, keys, dimension, whole_records=True)
    hits = scan_tiles(
        queries, records, workload, ["row"], ["cell", "pack"], with_code=with_code
    )
    return hits.selectExpr(
        "row.*", "cell", "pack", "distance", *(["code"] if with_code else [])
    )


def describe_cells(
    vectors: DataFrame, centroids: DataFrame, dimension: int
) -> DataFrame:
    """Add each centroid's count of assigned ``records`` and their total ``squared_error``."""
    cell_keys = [*COLLECTION_KEYS, "cell"]
    cell_stats = (
        assign_cells(
            vectors.select(*COLLECTION_KEYS, "seq", "embedding"), centroids, dimension
        )
        .groupBy(*cell_keys)
        .agg(
            F.expr("count(*) AS records"),
            F.expr("sum(distance * distance) AS squared_error"),
        )
    )
    return centroids.join(cell_stats, cell_keys, "left").fillna(
        0, ["records", "squared_error"]
    )


def _train_in_one_tile(points: pa.Table) -> np.ndarray:
    """Run k-means in memory on all ``points`` of one group and return the per-cluster totals."""
    vectors = to_native_matrix(points["embedding"])
    hashes = np.asarray(points["name"])
    num_clusters = math.ceil(points["density"][0].as_py() * math.sqrt(len(points)))
    seeds = np.arange(0)
    for step in range(SEEDING_STEPS):
        draws = np.asarray(points[f"draw_{step}"])
        num_seeds = _seed_count_for_step(num_clusters, step)
        seeds = np.append(
            seeds, sample_seeds(vectors, vectors[seeds], draws, num_seeds)[0]
        )
        seeds = seeds[np.argsort(hashes[seeds])]
    centroids = vectors[seeds]
    for passes_left in reversed(range(LLOYD_PASSES)):
        totals = compute_partial_totals(vectors, centroids, with_trials=not passes_left)
        totals = totals[totals[:, 0] > 0]
        centroids = compute_centroids(totals, vectors.shape[1])
    return totals


def _train_distributed(
    points: DataFrame, sizes: DataFrame, keys: list[str], dimension: int
) -> DataFrame:
    """Run k-means across tiles and return one row of ``totals`` per cluster.

    The ``wanted`` column of ``sizes`` holds each group's target number of clusters.
    """
    points = materialize(spread(points))
    # Placeholder clusters yield the same size estimate as the real ones, and pass the target
    # cluster counts to the first seeding step.
    placeholder_exprs = (
        "explode(sequence(1L, wanted)) AS seq",
        "array(double(NULL)) AS totals",
    )
    clusters = sizes.selectExpr("*", *placeholder_exprs)
    workload = measure(points, clusters, keys, dimension + 1, whole_records=True)
    candidate_schema = StructType(
        [*clusters.schema, *StructType.fromDDL(_SEED_SAMPLING_FIELDS)]
    )
    for step in range(SEEDING_STEPS):
        candidates = map_tiles(
            points,
            clusters,
            workload,
            partial(_sample_tile_seeds, step),
            candidate_schema,
        )
        min_by_exprs = (
            F.min_by(name, "time").alias(name) for name in ("seq", "totals", "time")
        )
        best_per_bucket = candidates.groupBy(*keys, "wanted", "k", "heat").agg(
            *min_by_exprs
        )
        seeds = rank_within(best_per_bucket, keys, ["time"]).select(*clusters.columns)
        clusters = materialize(clusters.union(seeds) if step else seeds)

    clusters = materialize(
        clusters.selectExpr("monotonically_increasing_id() AS slot", "*")
    )
    schema = clusters.schema
    for passes_left in reversed(range(LLOYD_PASSES)):
        lloyd_pass = partial(_compute_tile_totals, dimension, not passes_left)
        clusters = map_tiles(
            points, clusters, workload, lloyd_pass, schema, merge=_merge_totals
        )
        if workload.splits_queries:
            clusters = clusters.repartition("slot").mapInArrow(_merge_totals, schema)
    return clusters


def _seed_count_for_step(wanted: int, step: int) -> int:
    return (wanted + SEEDING_STEPS - 1 - step) // SEEDING_STEPS


def _sample_tile_seeds(
    step: int, points: pa.RecordBatch, clusters: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    vectors = to_native_matrix(points["embedding"])
    draws = np.asarray(points[f"draw_{step}"])
    seeds = to_matrix(clusters.sort_by("seq")["totals"])[:, 1:] if step else vectors[:0]
    num_seeds = _seed_count_for_step(clusters["wanted"][0].as_py(), step)
    sampled, buckets, priorities = sample_seeds(vectors, seeds, draws, num_seeds)
    if len(sampled):
        group = clusters.drop_columns(["seq", "totals"]).take(np.zeros_like(sampled))
        totals = np.column_stack([np.ones(len(sampled)), vectors[sampled]])
        cluster_cols = {
            "seq": points["name"].take(sampled),
            "totals": to_vector_array(totals),
        }
        sampling_cols = {
            "k": np.full(len(sampled), num_seeds, np.int32),
            "heat": buckets,
            "time": priorities,
        }
        yield pa.record_batch(
            dict(zip(group.schema.names, group.columns)) | cluster_cols | sampling_cols
        )


def _compute_tile_totals(
    dimension: int, is_last: bool, points: pa.RecordBatch, clusters: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    clusters = clusters.sort_by("seq")
    centroids = compute_centroids(to_matrix(clusters["totals"]), dimension)
    totals = compute_partial_totals(
        to_native_matrix(points["embedding"]), centroids, with_trials=is_last
    )
    yield _with_totals(clusters, totals).filter(totals[:, 0] > 0)


def _merge_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the totals per ``slot``, keeping only one row per slot and one batch in memory."""
    merged: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*merged, batch]).sort_by("slot")
        starts, _ = runs(np.asarray(rows["slot"]))
        totals = np.add.reduceat(to_matrix(rows["totals"]), starts)
        merged = [_with_totals(rows.take(starts), totals)]
    yield from merged


def _with_totals(clusters: pa.RecordBatch, totals: np.ndarray) -> pa.RecordBatch:
    field = clusters.schema.field("totals")
    return clusters.drop_columns("totals").append_column(
        field, to_vector_array(totals).cast(field.type)
    )


def _build_cell_table(
    keys: pa.Table, totals: np.ndarray, dimension: int, pack_rows: int
) -> pa.Table:
    """Build the cell table for one group, which has about ``sqrt(n)`` rows for ``n`` vectors."""
    centroids = compute_centroids(totals, dimension)
    cell_size = totals[:, 0].mean()
    cells_per_pack = max(int(pack_rows / cell_size), 1)
    cell_ids = np.arange(len(totals), dtype=np.int32)
    return pa.table(
        {key: keys[key][: len(cell_ids)] for key in keys.column_names}
        | {
            "cell": cell_ids,
            "centroid": to_vector_array(
                centroids[order_by_locality(centroids, cells_per_pack)]
            ),
            "pack": cell_ids // cells_per_pack,
            "cells": np.full_like(cell_ids, len(cell_ids)),
            "cell_size": np.full(len(cell_ids), cell_size),
            "reach": np.full(len(cell_ids), estimate_nprobe(totals, dimension)),
        }
    )
