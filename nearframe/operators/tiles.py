"""Pair queries with records of the same group in tiles of bounded size.

Pairs are never materialized as rows: a task holds a tile's records as one Arrow batch, streams the
queries through in chunks, and returns only the selected results. The join strategy is chosen from
measured row counts and byte sizes:

* One side is small enough to broadcast and the other spans many tiles: the large side is read
  without a shuffle.
* Every group fits in one tile: both sides are shuffled once, by group key.
* Large groups are hash-partitioned into blocks on both sides, and a tile is a pair of blocks. Each
  block is replicated once per block of the other side, so blocks are made as large as task memory
  allows while still leaving enough tiles for all cores.
* Blocking would replicate each row more than a few times: the queries are broadcast in sequential
  *waves* of bounded size, and the records are read without a shuffle.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain, groupby, pairwise, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearframe.operators.sizing import (
    broadcast_if_small,
    fits_broadcast,
    hint_by_size,
    row_bytes_expr,
)
from nearframe.session import (
    ObservedMetrics,
    materialize,
    get_shuffle_partitions,
    get_size_setting,
)

TileFunction = Callable[[pa.RecordBatch, pa.RecordBatch], Iterator[pa.RecordBatch]]
MergeFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_MAX_TASKS = 100_000
# Query rows can be much wider than their vectors, so query batches are capped by total bytes.
_QUERY_BYTES_PER_BATCH = 8 << 20
# Broadcast a side only if the other fills this many tiles and is therefore read by many tasks.
_IMBALANCE_RATIO = 4
# Every task emits hits for broadcast queries, so hits must be few relative to a task's records.
_HITS_PER_TILE_RECORD = 32
_TILES_PER_CORE = 2
# Up to this factor, replicating vectors costs less than shuffling the partial hits from waves.
_MAX_REPLICATION = 6
# Queries are assigned to waves by hash, so leave headroom for uneven wave sizes.
_WAVE_FILL_RATIO = 0.8
_IS_OVERSIZED = "query_blocks > 1 OR record_blocks > 1"
_MAX_HITS_EXPR = "least(hits, double(queries) * records)"


@dataclass(frozen=True)
class Workload:
    """Upper bounds on the size of a join between queries and records.

    Attributes:
        oversized: The groups that exceed one tile, with their ``query_blocks`` and
            ``record_blocks``. Only needed when neither side is broadcast.
        most_rows: The maximum number of rows per side in a tile.
        broadcast_side: ``query`` or ``record`` if that side is broadcast.
        waves: The number of waves in which the queries are broadcast, if waves are used.
        queries, records: The row count of each side.
        idle_records: The number of records in groups without queries.
        query_blocks, record_blocks: The maximum number of blocks per group on each side.
        extra_tiles: The number of tiles beyond one per group.
        largest_k: The maximum number of hits requested by a single query.
        hits: The maximum total number of hits across all queries.
        hit_bytes: The total size of the hits if each includes its full query and record.
        one_tile_hits: The portion of ``hits`` that comes from single-tile groups.
    """

    keys: tuple[str, ...]
    dimension: int
    oversized: DataFrame | None
    most_rows: int
    broadcast_side: str | None
    waves: int = 0
    queries: int = 0
    records: int = 0
    idle_records: int = 0
    query_blocks: int = 1
    record_blocks: int = 1
    extra_tiles: int = 0
    largest_k: int = 0
    hits: float = 0
    hit_bytes: float = 0
    one_tile_hits: float = 0

    @property
    def splits_records(self) -> bool:
        """Whether the records paired with a query may span multiple tiles."""
        return (
            self.broadcast_side == "query"
            if self.broadcast_side
            else self.record_blocks > 1
        )

    @property
    def splits_queries(self) -> bool:
        """Whether the queries paired with a record may span multiple tiles."""
        return (
            self.broadcast_side == "record"
            if self.broadcast_side
            else self.query_blocks > 1
        )


def plan_broadcast_workload(
    spark: SparkSession,
    side: str,
    size: float,
    keys: Sequence[str],
    dimension: int,
    **bounds: int,
) -> Workload | None:
    """Return a workload that broadcasts ``side``, or None if ``size`` bytes is too large.

    ``size`` is a known upper bound for that side. Unlike ``measure``, this scans neither side, so
    only the statistics passed in ``bounds`` are populated.
    """
    if not fits_broadcast(spark, size):
        return None
    return Workload(
        tuple(keys), dimension, None, _max_tile_rows(spark, dimension), side, **bounds
    )


def measure(
    queries: DataFrame,
    records: DataFrame,
    keys: Sequence[str],
    dimension: int,
    *,
    whole_records: bool = False,
    sorted_records: bool = False,
    in_waves: bool = False,
) -> Workload:
    """Compute per-group row counts and byte sizes for both sides and choose a join strategy.

    No vectors are read, and only totals are collected to the driver.

    Args:
        whole_records: Never split a group's records. Intended for centroids, whose count is only
            the square root of the group size.
        sorted_records: The records are stored in group order, so a broadcast query is processed
            by few tasks.
        in_waves: Allow broadcasting the queries in waves. The caller must then keep the number of
            partial hits per query small.
    """
    spark = queries.sparkSession
    tile_queries = get_size_setting(spark, "tileQueries")
    tile_records = get_size_setting(spark, "tileRecords")
    max_rows = _max_tile_rows(spark, dimension)
    target_tiles = _TILES_PER_CORE * spark.sparkContext.defaultParallelism

    def block_count_expr(side: str, min_rows: int) -> str:
        block_rows = f"least({max_rows}, greatest({min_rows}, sqrt(queries / {target_tiles} * records)))"
        return f"int(ceil({side} / {block_rows}))"

    k_expr = "bigint(k)" if "k" in queries.columns else "0L"
    query_bytes = "0L" if whole_records else row_bytes_expr(queries, dimension)
    record_blocks = (
        "int(records > 0)"
        if whole_records
        else block_count_expr("records", tile_records)
    )
    group_stats = (
        queries.selectExpr(
            *keys, "true AS is_query", f"{k_expr} AS k", f"{query_bytes} AS bytes"
        )
        .union(
            records.selectExpr(*keys, "false", "0L", row_bytes_expr(records, dimension))
        )
        .groupBy(*keys)
        .agg(
            F.expr("count_if(is_query) AS queries"),
            F.expr("count_if(NOT is_query) AS records"),
            F.expr("sum(IF(is_query, bytes, 0)) AS query_bytes"),
            F.expr("sum(IF(is_query, 0, bytes)) AS record_bytes"),
            F.expr("max(k) AS largest_k"),
            F.expr("sum(double(k)) AS hits"),
            F.expr("sum(double(k) * bytes) AS repeated_bytes"),
            F.expr("max(IF(is_query, 0, bytes)) AS widest_record"),
        )
        .selectExpr(
            "*",
            f"{block_count_expr('queries', tile_queries)} AS query_blocks",
            f"{record_blocks} AS record_blocks",
        )
    )
    metrics = ObservedMetrics(
        group_stats,
        queries="sum(queries)",
        records="sum(records)",
        idle_records="sum(IF(queries = 0, records, 0))",
        query_blocks="max(query_blocks)",
        record_blocks="max(record_blocks)",
        extra_tiles="sum(greatest(bigint(query_blocks) * record_blocks - 1, 0))",
        largest_k="max(largest_k)",
        hits=f"sum({_MAX_HITS_EXPR})",
        hit_bytes=f"""sum(least(repeated_bytes, double(query_bytes) * records)
            + {_MAX_HITS_EXPR} * widest_record)""",
        one_tile_hits=f"sum(IF({_IS_OVERSIZED}, 0, {_MAX_HITS_EXPR}))",
        copies="sum(double(queries) * record_blocks + double(records) * query_blocks)",
        largest_group="max(records)",
        query_bytes="sum(query_bytes)",
        record_bytes="sum(record_bytes)",
        oversized_bytes=f"sum(IF({_IS_OVERSIZED}, {row_bytes_expr(group_stats)}, 0))",
    )
    oversized = materialize(metrics.frame.filter(_IS_OVERSIZED))
    totals = metrics.totals()
    oversized = hint_by_size(oversized, totals.pop("oversized_bytes"))
    total_query_bytes = totals.pop("query_bytes")
    replicated_rows = totals.pop("copies")
    queries_fit = fits_broadcast(spark, total_query_bytes) and not whole_records
    groups_fit_tile = totals.pop("largest_group") <= max_rows
    records_fit = fits_broadcast(spark, totals.pop("record_bytes")) and groups_fit_tile

    large_side_threshold = _IMBALANCE_RATIO * max(tile_queries, tile_records)
    # Radius hits are final in any tile, so splitting the records does not multiply them.
    has_few_hits = (
        totals["hits"] <= _HITS_PER_TILE_RECORD * tile_records
        or "radius" in queries.columns
    )
    side = None
    if records_fit and totals["queries"] > max(large_side_threshold, totals["records"]):
        # Broadcasting nearly as many records as queries strains the driver and saves little shuffle.
        side = (
            "record"
            if totals["queries"] > _IMBALANCE_RATIO * totals["records"]
            else None
        )
    elif queries_fit and totals["records"] > large_side_threshold:
        side = (
            "query"
            if sorted_records or (totals["extra_tiles"] and has_few_hits)
            else None
        )

    waves = 0
    wave_bytes = _WAVE_FILL_RATIO * get_size_setting(spark, "broadcastBytes")
    is_over_replicated = replicated_rows > _MAX_REPLICATION * (
        totals["queries"] + totals["records"]
    )
    wave_fills_tile = wave_bytes * totals["queries"] >= total_query_bytes * tile_queries
    if in_waves and not side and is_over_replicated and wave_fills_tile:
        side, waves = "query", math.ceil(total_query_bytes / wave_bytes)
    return Workload(tuple(keys), dimension, oversized, max_rows, side, waves, **totals)


def split_by_group_size(
    queries: DataFrame, records: DataFrame, workload: Workload
) -> list[tuple[DataFrame, DataFrame, Workload]]:
    """Return separate ``(queries, records, workload)`` tuples for oversized and remaining groups.

    This lets the remaining groups use the single-tile plan. If no group is split into blocks, the
    inputs are returned as one tuple.
    """
    if workload.broadcast_side or not workload.extra_tiles:
        return [(queries, records, workload)]

    def join_oversized(how: str) -> Iterator[DataFrame]:
        for side in queries, records:
            yield side.join(workload.oversized, list(workload.keys), how)

    single_tile_workload = replace(
        workload, query_blocks=1, record_blocks=1, extra_tiles=0
    )
    return [
        (*join_oversized("left_semi"), workload),
        (*join_oversized("left_anti"), single_tile_workload),
    ]


def map_tiles(
    queries: DataFrame,
    records: DataFrame,
    workload: Workload,
    function: TileFunction,
    schema: StructType,
    *,
    merge: MergeFunction = iter,
    record_bytes: float = math.inf,
) -> DataFrame:
    """Apply ``function`` to tiles that cover every query-record pair in a group exactly once.

    Queries are partitioned by a hash of ``query_id`` and records by a hash of ``seq``. Both are
    deterministic, so a retried task rebuilds the same tile. As in a join, null keys never match.

    A tile's queries are passed in multiple calls. If ``function`` aggregates over them, ``merge``
    can combine the partial results within the task. When the queries are broadcast, records are
    streamed in chunks of at most ``record_bytes``.
    """
    keys = list(workload.keys)
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    queries, records = queries.filter(keys_not_null), records.filter(keys_not_null)
    tile_records = get_size_setting(records.sparkSession, "tileRecords")
    if workload.idle_records > max(workload.records // 4, tile_records):
        query_keys = broadcast_if_small(queries.select(*keys).distinct())
        records = records.join(query_keys, keys, "left_semi")

    def scan_records(broadcast_queries: Broadcast) -> DataFrame:
        return _run_streamed(
            records,
            broadcast_queries,
            workload,
            lambda r, q: function(q, r),
            merge,
            schema,
            record_bytes,
        )

    if workload.waves:
        return _run_in_waves(queries, workload, scan_records)
    if workload.broadcast_side == "query":
        return scan_records(_held(queries, keys))
    if workload.broadcast_side == "record":
        broadcast = _held(records, keys)
        return _run_streamed(
            queries,
            broadcast,
            workload,
            function,
            merge,
            schema,
            _QUERY_BYTES_PER_BATCH,
        )

    queries = queries.selectExpr(*keys, "struct(*) AS query")
    records = records.selectExpr(*keys, "struct(*) AS record")
    if workload.query_blocks <= 1 and workload.record_blocks <= 1:
        combined = queries.unionByName(records, allowMissingColumns=True)
        return _run_copartitioned(
            combined.repartition(*keys), keys, function, merge, schema
        )

    combined = _replicate_to_grid(
        queries, workload, "query", "record", "query_id"
    ).unionByName(
        _replicate_to_grid(records, workload, "record", "query", "seq"),
        allowMissingColumns=True,
    )
    # Assign a group's tiles to consecutive partitions; hashing them would cause collisions and skew.
    num_tasks = min(
        get_shuffle_partitions(queries.sparkSession) + workload.extra_tiles, _MAX_TASKS
    )
    task_id = F.expr(f"int(pmod(hash({', '.join(keys)}) + tile, {num_tasks}))")
    tile_keys = [*keys, "tile"]
    return _run_copartitioned(
        combined.repartitionById(num_tasks, task_id), tile_keys, function, merge, schema
    )


def _max_tile_rows(spark: SparkSession, dimension: int) -> int:
    return max(get_size_setting(spark, "tileBytes") // (4 * dimension), 1)


def _replicate_to_grid(
    rows: DataFrame, workload: Workload, side: str, other: str, by: str
) -> DataFrame:
    """Hash each row into one block of ``side`` and replicate it for every block of ``other``."""
    keys = list(workload.keys)
    return (
        rows.join(workload.oversized, keys, "left")
        .fillna(1, ["query_blocks", "record_blocks"])
        .filter(f"{other}_blocks > 0")
        .selectExpr(
            "*",
            f"pmod(xxhash64({side}.{by}), {side}_blocks) AS {side}_block",
            f"explode(sequence(0L, {other}_blocks - 1L)) AS {other}_block",
        )
        .selectExpr(*keys, side, "query_block * record_blocks + record_block AS tile")
    )


def _run_copartitioned(
    combined: DataFrame,
    tile_keys: list[str],
    function: TileFunction,
    merge: MergeFunction,
    schema: StructType,
) -> DataFrame:
    """Run ``function`` on co-partitioned sides. Unlike ``cogroup``, this buffers only the records."""
    sort_keys = [*tile_keys, "_is_query"]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tile_records: dict[tuple, pa.RecordBatch] = {}
        for key, slices in groupby(_pieces(batches, sort_keys), key=itemgetter(0)):
            tile_key, side = key[:-1], "query" if key[-1] else "record"
            side_batches = (
                pa.RecordBatch.from_struct_array(batch[side]) for _, batch in slices
            )
            if side == "record":
                tile_records.clear()
                tile_records[tile_key] = pa.concat_batches(list(side_batches))
            elif tile_key in tile_records:
                chunks = _coalesce_batches(
                    side_batches, math.inf, _QUERY_BYTES_PER_BATCH
                )
                yield from merge(
                    chain.from_iterable(
                        map(function, chunks, repeat(tile_records[tile_key]))
                    )
                )

    tagged = combined.withColumn("_is_query", F.isnotnull("query"))
    return tagged.sortWithinPartitions(*sort_keys).mapInArrow(process_partition, schema)


def _run_in_waves(
    queries: DataFrame, workload: Workload, search: Callable[[Broadcast], DataFrame]
) -> DataFrame:
    """Run ``search`` on each wave of broadcast queries and union the results.

    Each result is materialized before the next wave starts, so only one wave is in memory at a time.
    """
    wave_col = F.pmod(F.xxhash64("query_id"), workload.waves)
    results = []
    assigned_queries = materialize(queries.withColumn("_wave", wave_col))
    for wave in range(workload.waves):
        broadcast = _held(
            assigned_queries.filter(f"_wave = {wave}").drop("_wave"), workload.keys
        )
        results.append(materialize(search(broadcast)))
        broadcast.destroy()
    return reduce(DataFrame.union, results)


def _held(small: DataFrame, keys: Sequence[str]) -> Broadcast:
    """Broadcast rows already sized by ``measure`` as an Arrow table sorted by group key."""
    table = (
        small.toArrow().sort_by([(key, "ascending") for key in keys]).combine_chunks()
    )
    return small.sparkSession.sparkContext.broadcast(table)


def _run_streamed(
    large: DataFrame,
    broadcast: Broadcast,
    workload: Workload,
    function: TileFunction,
    merge: MergeFunction,
    schema: StructType,
    max_chunk_bytes: float,
) -> DataFrame:
    """Stream ``large`` tile by tile, applying ``function`` with the matching ``broadcast`` rows."""
    keys = list(workload.keys)
    max_rows = workload.most_rows

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookup = dict(_pieces(broadcast.value.to_batches(), keys))
        for key, slices in groupby(_pieces(batches, keys), key=itemgetter(0)):
            if key in lookup:
                chunks = _coalesce_batches(
                    map(itemgetter(1), slices), max_rows, max_chunk_bytes
                )
                yield from merge(
                    chain.from_iterable(map(function, chunks, repeat(lookup[key])))
                )

    return large.sortWithinPartitions(*keys).mapInArrow(process_partition, schema)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_rows: float, max_bytes: float
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches up to the row and byte limits.

    Once a result is yielded, neither it nor its input batches are retained.
    """
    buffer: list[pa.RecordBatch] = []

    def flush() -> pa.RecordBatch:
        combined = pa.concat_batches(buffer)
        buffer.clear()
        return combined

    num_rows = num_bytes = 0
    for batch in batches:
        num_rows = num_rows + len(batch)
        num_bytes = num_bytes + batch.nbytes
        if buffer and (num_rows > max_rows or num_bytes > max_bytes):
            yield flush()
            num_rows, num_bytes = len(batch), batch.nbytes
        buffer.append(batch)
    yield flush()


def _pieces(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches at key boundaries, yielding ``(key, slice)`` pairs."""
    for batch in filter(len, batches):
        columns = [batch[key] for key in keys]
        key_changed = np.any(
            [np.asarray(pc.not_equal(c[1:], c[:-1])) for c in columns], axis=0
        )
        for start, end in pairwise([0, *(np.flatnonzero(key_changed) + 1), len(batch)]):
            yield tuple(column[start].as_py() for column in columns), batch[start:end]
