"""Exact nearest-neighbor joins between a table of queries and a table of records.

Every query is compared with all records in its group, tile by tile. When a group needs multiple
tiles, identical queries are deduplicated and redundant duplicate vectors are pruned first.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearframe import defaults
from nearframe.functions.vectors import (
    score_to_distance,
    is_valid_vector,
    relevance_score,
)
from nearframe.operators.copies import search_distinct_queries, prune_duplicate_vectors
from nearframe.operators.lookups import fetch_columns
from nearframe.operators.options import with_metric
from nearframe.operators.scan import (
    COLLECTION_KEYS,
    VALIDITY_COLUMNS,
    merge_tiles,
    get_passthrough_columns,
    scan_tiles,
)
from nearframe.operators.sizing import broadcast_if_small, spread
from nearframe.operators.tiles import Workload, measure, split_by_group_size
from nearframe.session import materialize, get_shuffle_partitions

DOCUMENT_COLUMNS = ("page_content", "metadata")

_SAMPLE_STRIDE = 8
# Below this query count, comparing a record in place is cheaper than shuffling it to an idle core.
_QUERIES_WORTH_A_MOVE = 1024
# Approximate shuffle size of a hit's keys, distance and a few narrow columns.
_PARTIAL_HIT_BYTES = 64
# Merging a hit and joining its vector back costs more than rescanning this many records.
_MIN_RECORDS_FOR_FETCH = 2
_UNLIMITED = 2**62


def nearest(
    queries: DataFrame,
    records: DataFrame,
    dimension: int,
    *,
    keys: Sequence[str] = COLLECTION_KEYS,
    metric: str | Column = defaults.METRIC,
    carry: Sequence[str] = ("id",),
    fetch: Sequence[str] = (),
    with_cosine: bool = False,
) -> DataFrame:
    """Return each query's ``k`` nearest records with matching ``keys``; lower ``seq`` wins ties.

    Args:
        queries: ``query_id`` (unique per key), ``embedding`` and ``k``. Other columns are copied
            to each of the query's hits, so keep them narrow. With an ``as_of`` column, a query
            matches only records where ``valid_from <= as_of < valid_until``. With a ``signature``,
            it matches only records that list it, as prepared by ``restrict_by_filter``.
        records: ``seq`` (unique per key) and ``embedding``.
        dimension: Queries and records without exactly this many finite values are ignored.
        keys: The join keys that scope a search.
        metric: ``l2``, ``ip`` or ``cosine``, or a query column that is constant per key.
        carry: Narrow record columns to pass through the scan along with the vectors.
        fetch: Wide record columns to join to the final hits only.
        with_cosine: Also return the ``cosine`` similarity between query and record.

    Returns:
        One row per hit with its 1-based ``rank`` and its ``distance``, which for ``ip`` and
        ``cosine`` is the negated similarity. Queries with ``k`` below 1 return no hits.
    """
    queries = with_metric(queries.filter("k >= 1"), metric)
    workload = measure(
        queries, _select_search_columns(queries, records, keys, carry), keys, dimension
    )
    searches = [(queries, records, workload)]
    is_rescan_cheaper = (
        workload.one_tile_hits * _MIN_RECORDS_FOR_FETCH >= workload.records
    )
    if "embedding" in fetch and is_rescan_cheaper:
        searches = split_by_group_size(queries, records, workload)
    results = (
        _search_and_fetch(*search, carry, fetch, with_cosine) for search in searches
    )
    return reduce(DataFrame.unionByName, results)


def global_nearest(
    queries: DataFrame, records: DataFrame, dimension: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Run ``nearest`` over all records as one group, which is tiled like any other large group."""
    keyed_dfs = [df.withColumn("corpus", F.lit(0)) for df in (queries, records)]
    return nearest(*keyed_dfs, dimension, keys=["corpus"], carry=carry).drop("corpus")


def search_above_threshold(
    queries: DataFrame, records: DataFrame, dimension: int, threshold: float
) -> DataFrame:
    """Return the records in each query's collection with a relevance ``score >= threshold``.

    Tiles are processed independently, so a query's hits are never merged in a single task,
    no matter how many there are.
    """
    # Widen the radius slightly so that the final score filter decides borderline pairs.
    radius = max(0.0, score_to_distance(threshold - 1e-9 * max(1.0, abs(threshold))))
    bounds = {"k": F.lit(_UNLIMITED), "radius": F.lit(radius)}
    queries = with_metric(queries, "l2").withColumns(bounds)
    vectors = _select_search_columns(queries, records, COLLECTION_KEYS, ["id"])
    workload = measure(queries, vectors, COLLECTION_KEYS, dimension)
    hits = _search_exact(queries, vectors, workload, ["id"], with_cosine=False)
    scored = hits.drop("k", "rank").withColumn("score", relevance_score())
    return scored.filter(F.col("score") >= threshold)


def _select_search_columns(
    queries: DataFrame, records: DataFrame, keys: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    validity_cols = VALIDITY_COLUMNS if "as_of" in queries.columns else ()
    filter_cols = ["signatures"] if "signature" in queries.columns else []
    return records.select(
        *dict.fromkeys(
            [*keys, "seq", *carry, "embedding", *validity_cols, *filter_cols]
        )
    )


def _search_and_fetch(
    queries: DataFrame,
    records: DataFrame,
    workload: Workload,
    carry: Sequence[str],
    fetch: Sequence[str],
    with_cosine: bool,
) -> DataFrame:
    if "embedding" in fetch and not (workload.extra_tiles or workload.broadcast_side):
        # Each tile already holds the vectors and its hits are final, so skip joining them back.
        carry, fetch = [*carry, "embedding"], [
            name for name in fetch if name != "embedding"
        ]
    hits = _search_exact(queries, records, workload, carry, with_cosine)
    num_dropped_vectors = workload.hits * (1 if "embedding" in carry else 2)
    size = workload.hit_bytes - 4 * workload.dimension * num_dropped_vectors
    return fetch_columns(hits, records, fetch, keys=workload.keys, size=size)


def _search_exact(
    queries: DataFrame,
    records: DataFrame,
    workload: Workload,
    carry: Sequence[str],
    with_cosine: bool,
) -> DataFrame:
    keys = workload.keys
    dimension = workload.dimension
    is_valid = is_valid_vector("embedding", dimension)
    records = _select_search_columns(queries, records, keys, carry)

    def scan(query_df: DataFrame, load: Workload | None = None) -> DataFrame:
        load = load or measure(query_df, records, keys, dimension, in_waves=True)
        return _scan(query_df, records.filter(is_valid), load, carry, with_cosine)

    if workload.extra_tiles:
        return search_distinct_queries(queries.filter(is_valid), keys, scan)
    return scan(queries.filter(is_valid), workload)


def _scan(
    queries: DataFrame,
    vectors: DataFrame,
    load: Workload,
    carry: Sequence[str] = (),
    with_cosine: bool = False,
) -> DataFrame:
    is_top_k = "radius" not in queries.columns
    scan_in_place = False
    vectors, load = prune_duplicate_vectors(queries, vectors, load)
    if load.waves and is_top_k:
        queries = _with_search_radius(queries, vectors, load)
    elif (
        load.broadcast_side and not load.waves and load.queries >= _QUERIES_WORTH_A_MOVE
    ):
        if load.broadcast_side == "record":
            queries = spread(queries)
        else:
            scan_in_place = _is_well_partitioned(vectors, load)
            vectors = vectors if scan_in_place else spread(vectors)
    columns = get_passthrough_columns(queries), ["seq", *carry]
    hits = scan_tiles(queries, vectors, load, *columns, with_cosine=with_cosine)
    if load.splits_records and is_top_k:
        if scan_in_place:
            # Every file adds partial hits, so scale the merge parallelism with the file count.
            num_partitions = max(
                len(vectors.inputFiles()), get_shuffle_partitions(hits.sparkSession)
            )
            hits = hits.repartition(num_partitions, *load.keys, "query_id")
        return merge_tiles(hits, load.keys, load.record_blocks, load.largest_k)
    return hits


def _is_well_partitioned(vectors: DataFrame, load: Workload) -> bool:
    """Return whether every core has a file to scan and extra files cost less than a repartition.

    With broadcast queries, every task emits partial hits, which also have to be shuffled.
    """
    extra_files = (
        len(vectors.inputFiles()) - vectors.sparkSession.sparkContext.defaultParallelism
    )
    extra_shuffle_bytes = extra_files * load.hits * _PARTIAL_HIT_BYTES
    return extra_files >= 0 and extra_shuffle_bytes <= 4 * load.dimension * load.records


def _with_search_radius(
    queries: DataFrame, vectors: DataFrame, load: Workload
) -> DataFrame:
    """Add a ``radius`` per query: the distance of its k-th hit in a hash sample of the vectors.

    Without this upper bound, every tile would emit ``k`` hits per query. With it, all tiles
    together emit about ``_SAMPLE_STRIDE * k``, and these always include the true top ``k``.
    """
    keys = list(load.keys)
    hash_expr = f"xxhash64(seq, {load.records}L)"
    sample = materialize(vectors.filter(f"pmod({hash_expr}, {_SAMPLE_STRIDE}) = 0"))
    sample_hits = _scan(
        queries, sample, measure(queries, sample, keys, load.dimension, in_waves=True)
    )
    bounds = sample_hits.filter("rank = k").selectExpr(
        *keys, "query_id", "distance AS radius"
    )
    bounded = queries.join(broadcast_if_small(bounds), [*keys, "query_id"], "left")
    return bounded.fillna({"radius": math.inf})
