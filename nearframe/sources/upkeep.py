"""Compaction policy and bucket sizing for collections.

A bucket is compacted once its changes reach ``foldPercent`` of its records. This bounds write
amplification per changed row, regardless of collection size or how small each load is.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearframe.operators.changes import RECORD_KEYS, match_bulk_deletes
from nearframe.operators.sizing import (
    collect_per_collection,
    estimated_bytes,
    fits_broadcast,
    row_bytes_expr,
)
from nearframe.session import get_size_setting
from nearframe.sources.buckets import (
    RECORD_FIELDS,
    BucketKey,
    Selection,
    bucket_number_sql,
)
from nearframe.sources.catalog import SizeStats
from nearframe.sources.files import Location, Part, read_parts

PARTS_PER_MERGE = 8

# Lower bound on a record's on-disk size, used to skip counting inputs that must fit in one bucket.
_MIN_RECORD_BYTES = 16


def choose_bucket_counts(records: DataFrame, *sources: DataFrame) -> dict[str, int]:
    """Return bucket counts for collections that need more than one. ``sources`` bound the input size."""
    bucket_size = get_size_setting(records.sparkSession, "bucketRecords")
    size_bytes = sum(estimated_bytes(df, optimized=True) for df in sources or [records])
    if size_bytes < bucket_size * _MIN_RECORD_BYTES:
        return {}
    large_collections = (
        records.groupBy("collection_name").count().filter(f"count > {bucket_size}")
    )
    return {
        name: -(-count // bucket_size)
        for name, count in collect_per_collection(large_collections)
    }


def select_buckets_to_compact(selection: Selection) -> Selection:
    """Select the buckets due for compaction. Requires all part sizes from ``compute_part_sizes``.

    If one of them exceeds twice its target size, its whole collection is selected for rebucketing.
    """
    spark = selection.root.spark
    threshold_pct = get_size_setting(spark, "foldPercent")
    bucket_size = get_size_setting(spark, "bucketRecords")
    to_compact, to_rebucket = set(), set()
    for (name, bucket_id), bucket in selection.buckets.items():
        if bucket.is_changed:
            entry = selection.entries[name]
            num_records, _ = entry.sizes.get(entry.linked or bucket.snapshot, (0, 0))
            change_sizes = [
                bucket.swept or (0, 0),
                *(entry.sizes[part] for part in bucket.changes),
            ]
            if (
                100 * sum(num_rows for num_rows, _ in change_sizes)
                >= threshold_pct * num_records
            ):
                to_compact.add((name, bucket_id))
                to_rebucket.update([name] if num_records > 2 * bucket_size else [])
    return selection.only([*to_compact, *selection.of_collections(to_rebucket).buckets])


def select_parts_to_merge(part_levels: Mapping[str, int], level: int) -> list[str]:
    """Return the parts at a merge level (count of prior merges), if there are enough to merge."""
    candidates = [part for part in part_levels if part_levels[part] == level]
    return candidates if len(candidates) >= PARTS_PER_MERGE else []


def compute_part_sizes(selection: Selection) -> dict[tuple[str, str], SizeStats]:
    """Compute missing size stats for parts and linked tables, keyed by collection and name."""
    entries = selection.entries

    def read_unmeasured_parts(parts: list[Part]) -> DataFrame:
        unmeasured = [
            part
            for part in parts
            if part.name not in entries[part.collection_name].sizes
        ]
        return read_parts_with_names(selection.root, unmeasured)

    changes = read_unmeasured_parts(selection.parts(lambda bucket: bucket.changes))
    snapshots = read_unmeasured_parts(selection.parts(lambda bucket: [bucket.snapshot]))
    linked_tables = selection.only(
        (n, 0) for n, e in entries.items() if e.linked and e.linked not in e.sizes
    )
    row_sizes = (
        changes.selectExpr(
            "collection_name",
            "part",
            f"{row_bytes_expr(changes.select(*RECORD_KEYS))} AS bytes",
        )
        .union(snapshots.selectExpr("collection_name", "part", "0"))
        .union(linked_tables.base().selectExpr("collection_name", "NULL", "0"))
    )
    sizes = (
        row_sizes.groupBy("collection_name", "part")
        .agg(F.count("*"), F.sum("bytes"))
        .collect()
    )
    return {(name, part or entries[name].linked): stats for name, part, *stats in sizes}


def measure_filter_deletes(
    selection: Selection, sweeps: DataFrame
) -> dict[BucketKey, SizeStats]:
    """Measure the rows that filter deletes remove from each snapshot.

    Returns an empty dict if the snapshots are small enough to shuffle anyway.
    """
    base_df = selection.base()
    if fits_broadcast(base_df.sparkSession, estimated_bytes(base_df)):
        return {}
    deleted_keys = match_bulk_deletes(base_df, sweeps).select(*RECORD_KEYS).distinct()
    by_bucket = deleted_keys.groupBy(
        "collection_name", F.expr(bucket_number_sql(selection.layout))
    )
    sizes = by_bucket.agg(
        F.count("*"), F.expr(f"sum({row_bytes_expr(deleted_keys)})")
    ).collect()
    return {(name, bucket_id): stats for name, bucket_id, *stats in sizes}


def read_parts_with_names(root: Location, parts: Iterable[Part]) -> DataFrame:
    """Read the given parts, including each row's ``op`` and source ``part`` name."""
    parts = list(parts)
    part_name_sql = (
        "substring_index(substring_index(_metadata.file_path, '/part=', -1), '/', 1)"
    )
    df = read_parts(root, parts, RECORD_FIELDS | {"op": "string"})
    return df.selectExpr("*", f"{part_name_sql if parts else 'string(NULL)'} AS part")
