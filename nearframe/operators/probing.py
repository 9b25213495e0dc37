"""Approximate search that probes a subset of the cells of an inverted file (IVF) index.

A *probe* is a query with its ``visits``: the ``cells`` to scan, grouped by ``pack``.
A query probes cells in order of distance until its budget (``ef_search``) is exhausted. The default
budget covers a few more average-sized cells than the ``reach`` measured in training, so recall is
similar on well and poorly clustered vectors. Sparse cells use little budget, so selective filters
and deletes widen the search automatically; an oversized cell costs no more than an average one.

Cells are scanned using quantized codes, and each query's top ``ef_search`` candidates are then
reranked using the full vectors. A batch so dense that it would fetch a large fraction of the
vectors anyway scans them directly.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearframe import defaults
from nearframe.functions.arrays import (
    batch_by_cost,
    runs,
    to_list_array,
    to_matrix,
    fast_nonzero,
)
from nearframe.functions.distances import approx_distance_factors
from nearframe.functions.vectors import cosine_similarity, metric_distance
from nearframe.operators.copies import prune_duplicate_vectors
from nearframe.operators.lookups import RecordSource, fetch_columns
from nearframe.operators.scan import (
    COLLECTION_KEYS,
    merge_tiles,
    get_passthrough_columns,
    scan_tiles,
)
from nearframe.operators.sizing import hint_by_size
from nearframe.operators.skew import rank_within
from nearframe.operators.tiles import (
    Workload,
    plan_broadcast_workload,
    map_tiles,
    measure,
)

# Candidates per query from the code scan. Keeping at least 2 * k allows for quantization error.
SHORTLIST_SIZE_EXPR = "greatest(ef_search, 2L * k)"

# Real queries are farther from the records than the sample neighbors used in training.
_EXTRA_PROBE_CELLS = 3
_ROUTES_PER_BATCH = 1 << 19
_PROBE_FIELDS = "visits array<struct<pack: int, cells: array<int>>>, compared bigint"


def count_members(
    members: DataFrame, centroids: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the centroids of non-empty cells, with their member count in ``records``.

    ``keys`` may be more granular than the centroid keys, such as a filter within a collection.
    """
    join_keys = [key for key in keys if key in centroids.columns]
    counts = members.groupBy(*keys, "cell").agg(F.expr("count(*) AS records"))
    return counts.join(centroids.drop("records"), [*join_keys, "cell"])


def route_queries(
    queries: DataFrame,
    cells: DataFrame,
    keys: Sequence[str],
    dimension: int,
    budget_factor: float = 1.0,
    cell_bytes: float = math.inf,
) -> DataFrame:
    """Build probes for queries with an ``ef_search``; ``compared`` counts the records to scan.

    ``cells`` holds centroids with their ``records`` count. Each query is compared with all
    centroids of its group in one task, so it probes exactly the nearest cells. ``budget_factor``
    multiplies every query's budget. If ``cell_bytes`` is known and small enough to broadcast, the
    queries are read once and not shuffled.
    """
    cell_cost = (
        f"{defaults.EF_SEARCH} / ({budget_factor} * (reach + {_EXTRA_PROBE_CELLS}))"
    )
    # Cap a cell's cost at its record count, so a budget of k always finds k records.
    cost_expr = f"least(records, least(1, records / cell_size) * {cell_cost}) AS fill"
    cells = cells.filter("records > 0").selectExpr(
        *keys, "cell AS seq", "cell", "centroid", "pack", "records", cost_expr
    )
    schema = StructType([*queries.schema, *StructType.fromDDL(_PROBE_FIELDS)])
    workload = plan_broadcast_workload(
        cells.sparkSession, "record", cell_bytes, keys, dimension
    )
    workload = workload or measure(queries, cells, keys, dimension, whole_records=True)
    return map_tiles(queries, cells, workload, _route_tile, schema)


def scan_probes(
    probes: DataFrame,
    members: DataFrame,
    dimension: int,
    record_columns: Sequence[str],
    *,
    with_cosine: bool = False,
    workload: Workload | None = None,
) -> DataFrame:
    """Return each query's top hits among the ``members`` of its probed cells, with exact distances.

    ``probes`` is read several times and should be materialized. If it can be broadcast, the vectors
    are not shuffled. Otherwise both sides are grouped by pack, and oversized cells and hot packs
    are split into tiles like any other large group. Passing a known ``workload`` skips the pass
    that measures the members.
    """
    query_cols = [name for name in probes.columns if name not in ("visits", "compared")]
    routed, probes = probes, probes.selectExpr(
        *query_cols, "flatten(visits.cells) AS cells"
    )
    workload = workload or measure(
        probes, members, COLLECTION_KEYS, dimension, sorted_records=True
    )
    if workload.extra_tiles and not workload.broadcast_side:
        probes = routed.selectExpr(*query_cols, "inline(visits)")
        workload = measure(probes, members, [*COLLECTION_KEYS, "pack"], dimension)
    members, workload = prune_duplicate_vectors(probes, members, workload)
    passthrough_cols = [
        name for name in get_passthrough_columns(probes) if name != "pack"
    ]
    hits = scan_tiles(
        probes,
        members,
        workload,
        passthrough_cols,
        record_columns,
        with_cosine=with_cosine,
    )
    return merge_tiles(
        hits, COLLECTION_KEYS, workload.record_blocks, workload.largest_k
    )


def scan_codes(
    probes: DataFrame,
    codes: DataFrame,
    vectors: RecordSource,
    dimension: int,
    query_bytes: int,
    *,
    with_cosine: bool = False,
    workload: Workload | None = None,
) -> DataFrame:
    """Run ``scan_probes`` on quantized ``codes``, then rerank the shortlist by its ``vectors``.

    Full vectors are read only for the shortlist. If ``query_bytes`` is small enough to broadcast,
    exact distances are computed without shuffling those vectors.
    """
    shortlist_probes = probes.withColumns(
        {"k": F.expr(SHORTLIST_SIZE_EXPR), "_wanted": F.col("k")}
    )
    lookup_cols = ["seq", "id", "cell", "pack"]
    shortlists = scan_probes(
        shortlist_probes, codes, dimension, lookup_cols, workload=workload
    )
    query_keys = [*COLLECTION_KEYS, "query_id"]
    vector_cols = ("_asked", "embedding")
    rerank_cols = {"k": F.col("_wanted"), "distance": metric_distance(*vector_cols)}
    if with_cosine:
        rerank_cols["cosine"] = cosine_similarity(*vector_cols)
    rescored = (
        fetch_columns(shortlists, vectors, ["embedding"])
        .join(
            hint_by_size(
                probes.selectExpr(*query_keys, "embedding AS _asked"), query_bytes
            ),
            query_keys,
        )
        .withColumns(rerank_cols)
        .drop(*vector_cols, "_wanted", "cell", "pack")
    )
    return rank_within(rescored, query_keys, ["distance", "seq"])


def _nearest_cells(
    queries: pa.RecordBatch, centroids: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return a boolean query-by-cell matrix that marks the cells each query probes."""
    vectors = to_matrix(queries["embedding"])
    left, right = approx_distance_factors(
        vectors, centroids, queries["metric"][0].as_py()
    )
    order = np.argsort(left @ right.T, axis=1)
    preceding_cost = np.cumsum(costs[order], axis=1) - costs[order]
    budget = np.asarray(queries["ef_search"])[:, None] * (1 - 1e-12)
    is_probed = np.empty(order.shape, dtype=bool)
    np.put_along_axis(is_probed, order, preceding_cost < budget, axis=1)
    return is_probed


def _route_tile(
    queries: pa.RecordBatch, cells: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    cells = cells.sort_by([("pack", "ascending"), ("cell", "ascending")])
    cell_ids, packs, sizes = (
        np.asarray(cells[name]) for name in ("cell", "pack", "records")
    )
    centroids = to_matrix(cells["centroid"])
    costs = np.asarray(cells["fill"])
    for rows in batch_by_cost(np.full(len(queries), len(cells)), _ROUTES_PER_BATCH):
        query_batch = queries.slice(rows[0], len(rows))
        query_idx, cell_idx = fast_nonzero(
            _nearest_cells(query_batch, centroids, costs)
        )
        starts, lengths = runs(query_idx * (int(packs[-1]) + 1) + packs[cell_idx])
        visits = pa.StructArray.from_arrays(
            [packs[cell_idx[starts]], to_list_array(cell_ids[cell_idx], lengths)],
            ["pack", "cells"],
        )
        num_compared = np.add.reduceat(sizes[cell_idx], runs(query_idx)[0])
        probes = query_batch.append_column(
            "visits", to_list_array(visits, runs(query_idx[starts])[1])
        )
        yield probes.append_column("compared", pa.array(num_compared))
