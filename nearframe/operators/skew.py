"""Skew-tolerant joins, rankings and running aggregates that stay parallel on hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearframe.operators.sizing import fits_broadcast, weigh
from nearframe.session import (
    ObservedMetrics,
    materialize,
    get_shuffle_partitions,
    get_size_setting,
)

_SLICES_PER_PARTITION = 4
# Fan-in of a top-k merge: as many buckets as fit this row count, but at least the minimum below.
_LEADERS_PER_MERGE = 1 << 18
_LEAST_SHARES_PER_MERGE = 32


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: str = "seq"
) -> DataFrame:
    """Return the row with the highest ``order`` per key. Tied rows must be exact duplicates.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(
        *(F.expr(f"max_by({c}, {order}) AS {c}") for c in value_cols)
    )


def salted_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], by: str, how: str = "inner"
) -> DataFrame:
    """Materialize ``table``, then use a broadcast join if it is small, otherwise ``salted_join``."""
    table, size = weigh(table)
    if fits_broadcast(rows.sparkSession, size):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, by, how)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], by: str, how: str = "inner"
) -> DataFrame:
    """Shuffle-join ``rows`` to a ``table`` with one row per key, salting any hot keys.

    Rows with a hot key are salted by a hash of the ``by`` column, and the matching table row is
    replicated for each salt. The number of keys large enough to fill a partition cannot exceed the
    partition count, so the list of hot keys is capped there.
    """
    spark, keys = rows.sparkSession, list(keys)
    num_partitions = get_shuffle_partitions(spark)
    rows_per_salt = get_size_setting(spark, "tileRecords")
    hot_keys = rows.groupBy(*keys).count().filter(f"count > {rows_per_salt}")
    num_salts_expr = (
        f"least(count DIV {rows_per_salt} + 1, {num_partitions}) AS _shares"
    )
    hot_keys, size = weigh(
        hot_keys.orderBy(F.desc("count"))
        .limit(num_partitions)
        .selectExpr(*keys, num_salts_expr)
    )
    if not size:
        return rows.join(table.hint("merge"), keys, how)

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(F.broadcast(hot_keys), keys, "left").fillna({"_shares": 1})
        return joined.withColumn("_salt", F.expr(salt_expr)).drop("_shares")

    salted_rows = with_salt(rows, f"pmod(xxhash64({by}), _shares)")
    replicated_table = with_salt(table, "explode(sequence(0L, _shares - 1))")
    return salted_rows.join(replicated_table.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def rank_within(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the top rows per key by ``order`` with their ``rank``, limited by the ``k`` column.

    Use this when the row count per key is already bounded, such as the partial hits of one query.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return rows.withColumn("rank", F.expr(rank_expr)).filter("rank <= k")


def first_k(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], largest_k: int
) -> DataFrame:
    """Return the top rows per key like ``rank_within``, for keys with any number of rows.

    The constant ``largest_k`` lets Spark apply the per-key limit in each task, before the shuffle.
    The remaining rows are ranked per bucket of tasks, and the buckets' top rows are tree-merged. No
    window partition holds an entire hot key or grows with the number of tasks.
    """
    num_buckets = get_shuffle_partitions(rows.sparkSession) * _SLICES_PER_PARTITION
    fan_in = max(_LEADERS_PER_MERGE // max(largest_k, 1), _LEAST_SHARES_PER_MERGE)
    candidates = rows.withColumn("_share", F.spark_partition_id())
    while num_buckets > 1:
        bucketed = candidates.withColumn("_share", F.col("_share") % num_buckets)
        candidates = rank_within(bucketed, [*keys, "_share"], order).filter(
            f"rank <= {largest_k}"
        )
        num_buckets = -(-num_buckets // fan_in)
    return rank_within(candidates.drop("_share"), keys, order)


def with_position(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``pos``, the zero-based row number within each key.

    This suits wide, file-backed rows, since only the narrow columns are read more than once.
    """
    bucketed = rows.withColumn("_slice", range_bucket(rows, order))
    return _with_running_aggregate(
        bucketed, keys, order, F.asc, F.sum, _add, "1L", "pos"
    )


def with_preceding_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_expr`` over preceding rows with the same key, or 0 if none."""
    return _with_running_aggregate(
        _with_range_bucket(rows, order),
        keys,
        order,
        F.asc,
        F.sum,
        _add,
        value_expr,
        output_col,
    )


def with_following_min(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the minimum of ``value_expr`` over following rows with the same key, or null if none."""
    return _with_running_aggregate(
        _with_range_bucket(rows, order),
        keys,
        order,
        F.desc,
        F.min,
        F.least,
        value_expr,
        output_col,
    )


def range_bucket(rows: DataFrame, order: Sequence[str]) -> Column:
    """Return a bucket ID that is non-decreasing in ``order``, split at its approximate quantiles.

    A frequent value becomes a bucket boundary, and its rows are split further by the next column.
    """
    return _range_bucket_from_quantiles(
        rows.selectExpr(*_quantile_exprs(rows, order).values()).first(), order
    )


def _with_range_bucket(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add the ``range_bucket`` as ``_slice``; one job materializes rows and computes quantiles."""
    metrics = ObservedMetrics(rows, **_quantile_exprs(rows, order))
    rows = materialize(metrics.frame)
    return rows.withColumn(
        "_slice", _range_bucket_from_quantiles(list(metrics.totals().values()), order)
    )


def _add(near: Column, far: Column) -> Column:
    return F.zeroifnull(near) + F.zeroifnull(far)


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    direction: Callable[[str], Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add a running aggregate without putting an entire key into one window partition.

    ``_slice`` splits the integer ``order`` columns into range buckets of similar size. Each row's
    result combines a window over its own bucket with the subtotals of the preceding buckets.
    """

    def preceding_window(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Window:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    bucket_keys = [*keys, "_slice"]
    preceding_totals = (
        rows.groupBy(*bucket_keys)
        .agg(aggregate(F.expr(value_expr)).alias("_far"))
        .withColumn("_far", aggregate("_far").over(preceding_window(keys, ["_slice"])))
    )
    return (
        rows.withColumn(
            "_near",
            aggregate(F.expr(value_expr)).over(preceding_window(bucket_keys, order)),
        )
        .join(preceding_totals, bucket_keys)
        .withColumn(output_col, combine(F.col("_near"), F.col("_far")))
        .drop("_slice", "_near", "_far")
    )


def _quantile_exprs(rows: DataFrame, order: Sequence[str]) -> dict[str, str]:
    num_buckets = get_shuffle_partitions(rows.sparkSession) * _SLICES_PER_PARTITION
    fractions = ", ".join(f"{step / num_buckets}D" for step in range(num_buckets))
    return {
        name: f"percentile_approx({name}, array({fractions}), {4 * num_buckets})"
        for name in order
    }


def _range_bucket_from_quantiles(
    quantiles: Sequence[Sequence[int]], order: Sequence[str]
) -> Column:
    num_buckets = max(len(points or [0]) for points in quantiles)
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(num_buckets.bit_length()))
    )
    bucket_expr, width = "0L", 1
    for name, points in reversed(list(zip(order, quantiles))):
        boundaries = (
            f"array({', '.join(f'{point}L' for point in sorted(set(points or [0])))})"
        )
        bisect_expr = f"""aggregate(array({strides}), 0, (place, stride) ->
            IF(get({boundaries}, place + stride - 1) <= {name}, place + stride, place))"""
        bucket_expr = f"{bisect_expr} * {width}L + IF(array_contains({boundaries}, {name}), {bucket_expr}, {width - 1})"
        width *= num_buckets + 1
    # Make the column non-nullable so that a join on it does not re-evaluate it in a null check.
    return F.expr(f"coalesce({bucket_expr}, 0L)")
