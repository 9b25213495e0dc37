"""Deduplicate frequently repeated query and record vectors to avoid redundant search work.

Ties are broken in favor of the earlier record, so only the first ``k`` duplicates of a vector can
appear in a query's top ``k``. Identical queries have identical hits. Neither optimization changes
the results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearframe.operators.scan import (
    SCAN_CONTROL_COLUMNS,
    VISIBILITY_COLUMNS,
    get_passthrough_columns,
)
from nearframe.operators.sizing import broadcast_if_small, hint_by_size, weigh
from nearframe.operators.skew import first_k
from nearframe.operators.tiles import Workload, measure
from nearframe.session import materialize, get_size_setting

# Finding duplicates costs a pass over the records, which only pays off when each record is
# replicated to more than this many tiles.
_MIN_BLOCKS_FOR_DEDUP = 4


def search_distinct_queries(
    queries: DataFrame, keys: Sequence[str], search: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``search`` on deduplicated queries and join the hits back to the original queries.

    Queries share a search only if their ``k`` values are within a factor of two, so that one very
    large ``k`` does not inflate the join output for all the others.
    """
    control_cols = [
        name for name in (*SCAN_CONTROL_COLUMNS, "metric") if name in queries.columns
    ]
    fingerprinted = materialize(
        queries.withColumn("_asked", _fingerprint(*control_cols, "length(bin(k))"))
    )
    distinct_queries = fingerprinted.groupBy(
        *keys, F.col("_asked").alias("query_id")
    ).agg(
        F.expr("max(k) AS k"), *(F.any_value(name).alias(name) for name in control_cols)
    )
    hits = search(materialize(distinct_queries)).withColumnRenamed("query_id", "_asked")
    return (
        fingerprinted.select(*get_passthrough_columns(fingerprinted))
        .join(broadcast_if_small(hits.drop("k", "metric")), [*keys, "_asked"])
        .filter("rank <= k")
        .drop("_asked")
    )


def prune_duplicate_vectors(
    queries: DataFrame, records: DataFrame, workload: Workload
) -> tuple[DataFrame, Workload]:
    """Drop duplicates that cannot reach the top ``k``; return the remaining records and workload.

    Only vectors whose duplicates fill more than half a tile are pruned here. The rest are pruned
    within each tile.
    """
    is_replicated = (
        workload.query_blocks > _MIN_BLOCKS_FOR_DEDUP and workload.record_blocks > 1
    )
    is_single_pass = workload.broadcast_side and not workload.waves
    if is_single_pass or not is_replicated or workload.largest_k >= workload.records:
        return records, workload

    dedup_cols = [
        name
        for name in ("embedding", "code", *VISIBILITY_COLUMNS)
        if name in records.columns
    ]
    dedup_keys = [*workload.keys, "_stored"]
    fingerprinted = records.withColumn("_stored", _fingerprint(*dedup_cols))
    threshold = max(
        workload.largest_k, get_size_setting(records.sparkSession, "tileRecords") // 2
    )
    hot_keys, size_bytes = weigh(
        fingerprinted.groupBy(*dedup_keys).count().filter(f"count > {threshold}")
    )
    if not size_bytes:
        return records, workload

    hot_keys = hint_by_size(hot_keys, size_bytes)
    duplicates = fingerprinted.join(hot_keys, dedup_keys, "left_semi").withColumn(
        "k", F.lit(workload.largest_k)
    )
    earliest = first_k(duplicates, dedup_keys, ["seq"], workload.largest_k)
    other_records = fingerprinted.join(hot_keys, dedup_keys, "left_anti")
    pruned = materialize(
        earliest.select(*records.columns).union(other_records.select(*records.columns))
    )
    in_waves = workload.waves > 0
    return pruned, measure(
        queries, pruned, workload.keys, workload.dimension, in_waves=in_waves
    )


def _fingerprint(*exprs: str) -> Column:
    """Return a 128-bit hash of ``exprs``, which is much faster to group and sort by than a vector."""
    hash_exprs = (
        f"xxhash64({salt}, {', '.join(exprs)}) AS half_{salt}" for salt in range(2)
    )
    return F.expr(f"struct({', '.join(hash_exprs)})")
