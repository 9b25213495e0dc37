"""Bucket-level reads of a store.

A record's bucket is determined by the hash of its id and its collection's bucket count, so lookups
by id can prune to the matching directories. Within those, files are either sorted by id or have a
Bloom filter on it.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearframe.functions.loads import SEQ_TYPE, with_import_seq
from nearframe.functions.metadata import term_column
from nearframe.operators.changes import (
    RECORD_KEYS,
    IS_BULK_DELETE,
    apply_changes,
    drop_stale_changes,
)
from nearframe.operators.lookups import build_id_pushdown_filter
from nearframe.operators.masks import can_broadcast_mask, with_places
from nearframe.operators.sizing import (
    estimated_bytes,
    fits_broadcast,
    in_collections,
    per_collection_expr,
)
from nearframe.operators.skew import get_latest_per_key
from nearframe.sources.catalog import Bucket, CatalogEntry
from nearframe.sources.files import Location, Part, read_parts
from nearframe.sources.tables import read_export

RECORD_FIELDS = {
    "collection_name": "string",
    "id": "string",
    "seq": SEQ_TYPE,
    "page_content": "string",
    "embedding": "array<float>",
    "metadata": "string",
    "id_generated": "boolean",
}
PART_FIELDS = {**RECORD_FIELDS, "op": "string", "metadata_filter": "string"}

# (collection name, bucket number)
BucketKey = tuple[str, int]


def bucket_number_sql(bucket_counts: Mapping[str, int]) -> str:
    """Return SQL that maps a row's id to its bucket, given each collection's bucket count."""
    return f"int(pmod(xxhash64(id), {per_collection_expr(bucket_counts, 1)}))"


def to_part_schema(df: DataFrame) -> DataFrame:
    """Select and cast the ``PART_FIELDS`` columns, filling missing ones with null."""
    existing_columns = df.columns
    return df.selectExpr(
        *(
            f"CAST({name if name in existing_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in PART_FIELDS.items()
        )
    )


class PendingChanges(NamedTuple):
    """Changes that a downstream consumer of a store, such as an index, has not yet applied."""

    edits: DataFrame | None
    """The latest upsert or delete per id. An upsert removed by a filter delete becomes a delete."""

    sweeps: DataFrame | None
    """The filter deletes, which the consumer matches against its own records."""

    rewritten: "Selection"
    """The buckets that have a new snapshot and therefore need to be diffed."""


@dataclass(frozen=True)
class Selection:
    """A set of buckets pinned to one catalog version. Later writes are not visible.

    Attributes:
        key_bytes: The total size of the ids in each write of changes.
        filter_keys: The metadata keys to read as columns.
    """

    root: Location
    entries: Mapping[str, CatalogEntry]
    buckets: Mapping[BucketKey, Bucket]
    key_bytes: Mapping[str, int]
    filter_keys: Sequence[str] = ()

    @cached_property
    def names(self) -> set[str]:
        """The collections with at least one selected bucket."""
        return {name for name, _ in self.buckets}

    @property
    def layout(self) -> dict[str, int]:
        """The total bucket count of each selected collection."""
        return {name: len(self.entries[name].buckets) for name in self.names}

    @property
    def whole(self) -> set[str]:
        """The collections whose buckets are all selected."""
        counts = self.layout.items()
        return {
            name
            for name, n in counts
            if all((name, i) in self.buckets for i in range(n))
        }

    def only(self, bucket_keys: Iterable[BucketKey]) -> "Selection":
        """Restrict the selection to the given bucket keys."""
        selected_keys = self.buckets.keys() & set(map(tuple, bucket_keys))
        return replace(self, buckets={key: self.buckets[key] for key in selected_keys})

    def of_collections(self, names: Collection[str]) -> "Selection":
        """Restrict the selection to the named collections."""
        return self.only(key for key in self.buckets if key[0] in names)

    def split(
        self, predicate: Callable[[Bucket], object]
    ) -> tuple["Selection", "Selection"]:
        """Split the selection into the buckets that match ``predicate`` and the rest."""
        matching_keys = {
            key for key, bucket in self.buckets.items() if predicate(bucket)
        }
        return self.only(matching_keys), self.only(self.buckets.keys() - matching_keys)

    def of_ids(self, ids: DataFrame) -> "Selection":
        """Prune the selection to the buckets that the ``collection_name, id`` rows hash to."""
        if len(self.buckets) <= 1:
            return self
        valid_ids = ids.filter(in_collections(self.names)).filter("id IS NOT NULL")
        bucket_keys = valid_ids.selectExpr(
            "collection_name", bucket_number_sql(self.layout)
        ).distinct()
        return self.only(bucket_keys.collect())

    def covers(self) -> Column:
        """Return a predicate for rows whose ``collection_name, id`` falls in a selected bucket."""
        fully_selected = self.whole
        offsets = {
            name: n << 32 for n, name in enumerate(self.names - fully_selected, 1)
        }
        if not offsets:
            return in_collections(fully_selected)
        in_list = ", ".join(
            str(offsets[name] + n) for name, n in self.buckets if name in offsets
        )
        is_selected = f"{per_collection_expr(offsets, 0)} + {bucket_number_sql(self.layout)} IN ({in_list})"
        return in_collections(fully_selected) | F.expr(is_selected)

    def records(self, id_filter: Column | None = None) -> DataFrame:
        """Return the live records, optionally restricted to ids that match ``id_filter``.

        Snapshots are not shuffled as long as either the changed ids or a bitmask with one bit per
        record can be broadcast. Otherwise only the snapshots of changed buckets are shuffled.
        Filter deletes can remove any number of records, so buckets with uncompacted filter deletes
        are read separately.
        """
        with_filter_deletes, others = self.split(lambda bucket: bucket.swept)
        groups = [with_filter_deletes, others]
        if not fits_broadcast(self.root.spark, others.changed_key_bytes()):
            groups = [with_filter_deletes, *others.split(lambda bucket: bucket.changes)]
        groups = [group for group in groups if group.buckets] or [self]
        return reduce(
            DataFrame.unionByName, (group._live(id_filter) for group in groups)
        )

    def holding(self, ids: DataFrame) -> DataFrame:
        """Return a superset of the live records for materialized ``ids``, pruning other buckets."""
        return self.of_ids(ids).records(build_id_pushdown_filter(ids))

    def base(self) -> DataFrame:
        """Read the records of the snapshots and linked tables."""
        base_dfs = [
            self._read(self.parts(lambda bucket: [bucket.snapshot])),
            *self._links().values(),
        ]
        return reduce(DataFrame.union, base_dfs).drop("op", "metadata_filter")

    def changes(self) -> DataFrame:
        """Read the changes that ``base`` may not reflect yet."""
        return self._read(
            self.parts(lambda bucket: bucket.changes) + self._unfolded_sweeps()
        )

    def marks(self) -> DataFrame:
        """Read the markers retained for changes already compacted into ``base``."""
        return self._read(self.parts(lambda bucket: [bucket.marks]) + self._sweeps())

    def parts(self, selector: Callable[[Bucket], Iterable[str | None]]) -> list[Part]:
        """List the parts that ``selector`` returns for each bucket, skipping missing ones."""
        buckets = self.buckets.items()
        return [
            Part(name, part)
            for (name, _), bucket in buckets
            for part in selector(bucket)
            if part
        ]

    def file_bytes(self) -> int:
        """Estimate the bytes read by a full scan, without opening any file."""
        return estimated_bytes(self.base()) + estimated_bytes(self.changes())

    def changed_key_bytes(self) -> int:
        """Return a size bound for the ids that the changes reference or are known to delete."""
        known_stats = [bucket.swept for bucket in self.buckets.values() if bucket.swept]
        writes_without_stats = set()
        for part in self.parts(lambda bucket: bucket.changes):
            if stats := self.entries[part.collection_name].sizes.get(part.name):
                known_stats.append(stats)
            else:
                writes_without_stats.add(part.write)
        return sum(size for _, size in known_stats) + sum(
            self.key_bytes[write] for write in writes_without_stats
        )

    def stamps(self) -> dict[str, list[str]]:
        """Return the per-collection sync state that a consumer, such as an index, records.

        An empty collection has no state. Any other has its generation, followed by its epochs and
        change parts.
        """
        sync_state = {name: [] for name in self.names}
        for name in self.names:
            if not (entry := self.entries[name]).is_empty:
                tokens = (
                    token for b in entry.buckets for token in (b.epoch, *b.changes)
                )
                sync_state[name] = [entry.generation, *tokens, *entry.sweeps]
        return sync_state

    def since(self, sync_state: Mapping[str, Collection[str]]) -> PendingChanges:
        """Return the changes since a consumer on the same generation recorded ``sync_state``.

        No snapshots are read. Only the ids of older change parts are read, because an edit may
        arrive late.
        """
        seen = {(name, token) for name in self.names for token in sync_state[name]}
        same_epoch = self.only(
            key for key, b in self.buckets.items() if (key[0], b.epoch) in seen
        )
        new_parts = [
            part
            for part in same_epoch.parts(lambda bucket: bucket.changes)
            if part not in seen
        ]
        updated = self.only((part.collection_name, part.number) for part in new_parts)
        edits = self._read(new_parts)
        prior_parts = [
            part
            for part in updated.parts(lambda bucket: bucket.changes)
            if part in seen
        ]
        if prior_parts := prior_parts + updated._unfolded_sweeps():
            edits = drop_stale_changes(edits, self._read([]), self._read(prior_parts))
        filter_delete_parts = [
            part for part in same_epoch._unfolded_sweeps() if part not in seen
        ]
        return PendingChanges(
            edits=get_latest_per_key(edits, RECORD_KEYS) if new_parts else None,
            sweeps=self._read(filter_delete_parts) if filter_delete_parts else None,
            rewritten=self.only(self.buckets.keys() - same_epoch.buckets.keys()),
        )

    def _live(self, id_filter: Column | None) -> DataFrame:
        buckets = self.buckets.values()
        key_bytes = self.changed_key_bytes()
        base = (
            self.base()
            if fits_broadcast(self.root.spark, key_bytes)
            else self._base_for_a_mask()
        )
        base = base if id_filter is None else base.filter(id_filter)
        if not any(bucket.is_changed for bucket in buckets):
            return base
        changes = self.changes()
        has_filter_deletes = any(bucket.swept for bucket in buckets)
        if id_filter is not None:
            changes = changes.filter(
                id_filter | F.expr(IS_BULK_DELETE) if has_filter_deletes else id_filter
            )
        return apply_changes(
            base, changes, sweeps=has_filter_deletes, key_bytes=key_bytes
        )

    def _base_for_a_mask(self) -> DataFrame:
        """Return ``base``, with row positions if it has row counts and its bitmask is broadcastable."""
        snapshots = self.parts(lambda bucket: [bucket.snapshot])
        linked_scans = self._links()
        stats = [self.entries[name].sizes.get(part) for name, part in snapshots]
        if None in stats or not (snapshots or linked_scans):
            return self.base()
        # A bitmask covers whole files, and a linked table's files also contain other collections.
        linked_row_count = sum(
            read_export(self.root.spark, table).count() for table in linked_scans
        )
        scans = [
            *([self._read(snapshots)] if snapshots else []),
            *linked_scans.values(),
        ]
        base = reduce(DataFrame.union, map(with_places, scans)).drop(
            "op", "metadata_filter"
        )
        return (
            base
            if can_broadcast_mask(base, linked_row_count + sum(n for n, _ in stats))
            else self.base()
        )

    def _links(self) -> dict[str, DataFrame]:
        """Return one scan per linked table, filtered to its selected collections."""
        linked_tables = {name: self.entries[name].linked for name in self.names}
        scans = {}
        for table in sorted(set(linked_tables.values()) - {None}):
            collection_filter = in_collections(
                name for name in linked_tables if linked_tables[name] == table
            )
            export_df = read_export(self.root.spark, table).filter(collection_filter)
            scans[table] = to_part_schema(with_import_seq(export_df))
        return scans

    def _sweeps(self) -> list[Part]:
        return [
            Part(name, part)
            for name in self.names
            for part in self.entries[name].sweeps
        ]

    def _unfolded_sweeps(self) -> list[Part]:
        with_filter_deletes, _ = self.split(lambda bucket: bucket.swept)
        return with_filter_deletes._sweeps()

    def _read(self, parts: Iterable[Part]) -> DataFrame:
        term_fields = {term_column(key): "string" for key in self.filter_keys}
        return read_parts(self.root, parts, PART_FIELDS | term_fields)
