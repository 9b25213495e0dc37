"""Contiguous, size-balanced sharding using global prefix sums in pure Spark SQL.

Documents are range-partitioned by ``doc_id``. Per-range totals give each range's starting offset,
a running sum within the range gives each document's offset, and the corpus is split at equal byte
intervals.

A null or empty text has size 1. Texts are never split, so one that exceeds the target shard size
leaves neighboring shards smaller or empty. Null ids sort first; rows that share an id are ordered
by size, checksum and text, and each gets its own slot. Empty input gives an empty result. Added
columns replace input columns of the same name.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearframe.llm.documents import (
    materialize_and_count,
    with_join_hint,
    temp_column_name,
    text_or_empty,
)
from nearframe.operators.skew import range_bucket
from nearframe.session import ObservedMetrics, materialize, get_shuffle_partitions


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1 for a separator) and zero-based ``shard`` and ``slot``.

    A document is assigned to the shard containing its middle byte, so a shard deviates from its
    target size by at most the size of the largest document. Texts are shuffled once.
    """
    return _assign_shard_slots(
        _with_size(docs.drop("shard", "slot")),
        num_shards,
        _text_checksum(),
        F.col("text"),
    )


def build_shard_manifest(docs: DataFrame, num_shards: int) -> DataFrame:
    """Return each ``doc_id``'s ``assign_shards`` placement and ``text_crc32``. No text is shuffled."""
    metadata = _with_size(docs).select(
        "doc_id", "size", _text_checksum().alias("text_crc32")
    )
    return _assign_shard_slots(materialize(metadata), num_shards, F.col("text_crc32"))


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write Parquet partitioned by shard to a new ``path``. Multiple tasks write each shard."""
    sharded = assign_shards(docs, num_shards).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)


def _with_size(docs: DataFrame) -> DataFrame:
    return docs.withColumn("size", F.octet_length(text_or_empty()).cast("long") + 1)


def _text_checksum() -> Column:
    return F.crc32(text_or_empty().cast("binary"))


def _assign_shard_slots(
    sized_docs: DataFrame, num_shards: int, *tiebreakers: Column
) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows ordered by ``doc_id``, ``size`` and ``tiebreakers``."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    metrics = ObservedMetrics(sized_docs.select("doc_id", "size"), bytes="sum(size)")
    sizes = materialize(metrics.frame)
    total_bytes = max(metrics.totals()["bytes"], 1)

    temp_columns = [
        temp_column_name(sized_docs, name)
        for name in ("range", "part", "offset", "rank", "first")
    ]
    range_col, partition_col, offset_col, rank_col, first_rank_col = temp_columns
    range_id = range_bucket(sizes, ["doc_id", "size"])
    # This window has one row per range, which scales with the partition count, not the data size.
    preceding_ranges = Window.orderBy(range_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_offsets, num_ranges = materialize_and_count(
        sizes.groupBy(range_id.alias(range_col))
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            range_col,
            F.zeroifnull(F.sum("bytes").over(preceding_ranges)).alias(offset_col),
            F.zeroifnull(F.sum("rows").over(preceding_ranges)).alias(rank_col),
        )
    )
    # Pack consecutive ranges into partitions so that each partition gets about the same bytes.
    num_partitions = get_shuffle_partitions(sized_docs.sparkSession)
    range_offsets = range_offsets.withColumn(
        partition_col,
        F.expr(f"int({offset_col} DIV {total_bytes // num_partitions + 1})"),
    )

    def add_shard_and_rank(df: DataFrame, *order_by: str | Column) -> DataFrame:
        range_window = Window.partitionBy(partition_col, range_col).orderBy(*order_by)
        running_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        doubled_midpoint = f"CAST(2 * {offset_col} - size AS decimal(20))"
        return (
            df.withColumn(range_col, range_id)
            .join(with_join_hint(range_offsets, num_ranges), range_col)
            .repartitionById(num_partitions, partition_col)
            .withColumns(
                {
                    offset_col: F.col(offset_col) + F.sum("size").over(running_window),
                    rank_col: F.col(rank_col) + F.row_number().over(running_window),
                }
            )
            .withColumn(
                "shard",
                F.expr(f"int({doubled_midpoint} * {num_shards} DIV {2 * total_bytes})"),
            )
        )

    first_ranks = (
        add_shard_and_rank(sizes, "doc_id", "size")
        .groupBy("shard")
        .agg(F.min(rank_col).alias(first_rank_col))
    )
    return (
        add_shard_and_rank(sized_docs, "doc_id", "size", *tiebreakers)
        .join(with_join_hint(first_ranks, num_shards), "shard")
        .withColumn("slot", F.col(rank_col) - F.col(first_rank_col))
        .drop(*temp_columns)
    )
