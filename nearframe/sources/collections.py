"""Storage for named collections as Parquet directories under one base path.

::

    <path>/catalog/0000000007.json                                  settings and active parts
    <path>/collections/collection=<label>/part=<kind>-<bucket>-*/   immutable Parquet files

Each collection is hash-bucketed by id. A bucket consists of one snapshot part plus the change parts
written since, so write cost scales with the incoming data rather than the collection size. Readers
merge changes on read by broadcasting the changed ids. Once those ids are too large to broadcast,
the writer compacts the buckets with a high share of changes (``nearframe.sources.upkeep``), and
readers keep merging the rest on read.

A single job writes the parts for all collections, and a single catalog file commits them.
A store supports one writer at a time and any number of readers.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, replace
from datetime import timedelta
from functools import reduce
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearframe import defaults
from nearframe.functions.loads import IMPORT_LOAD, Load
from nearframe.functions.metadata import term_column, with_term_columns
from nearframe.operators.changes import (
    RECORD_KEYS,
    IS_EDIT,
    IS_BULK_DELETE,
    apply_changes,
    to_watermarks,
    compact_changes,
    drop_stale_changes,
)
from nearframe.operators.sizing import (
    collection_names,
    fits_broadcast,
    in_collections,
    per_collection_expr,
    row_bytes_expr,
)
from nearframe.session import materialize
from nearframe.sources import upkeep
from nearframe.sources.buckets import (
    PART_FIELDS,
    Selection,
    to_part_schema,
    bucket_number_sql,
)
from nearframe.sources.catalog import (
    Bucket,
    Catalog,
    CatalogEntry,
    CollectionSettings,
    to_name_set,
)
from nearframe.sources.files import (
    Cleanup,
    CommitLog,
    Location,
    Part,
    get_part_dir,
    list_parts,
    read_parts,
    delete_unused_parts,
    unique_name,
    write_parts,
)
from nearframe.sources.tables import create_local_df, read_export

_SETTINGS_SCHEMA = (
    "collection_name string, metric string, ef_search int, cell_density double"
)


class _StagedParts(NamedTuple):
    """Uncommitted parts, with their bucket counts, total key size and highest new row number."""

    parts: list[Part]
    layout: Mapping[str, int]
    key_bytes: int
    highest_no: int | None


class CollectionStorage:
    """File storage for a store. Opening a missing path gives an empty store and writes nothing.

    Record reads and writes are scoped to one ``model_name``, so that their vectors are compatible.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dimension: int | None = None,
        model_name: str = defaults.MODEL_NAME,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.root = self.location / "collections"
        self.model_name = model_name
        self.catalog = Catalog()
        self._journal = CommitLog(self.location / "catalog")
        self.dimension = self.refresh().dimensions.get(model_name, dimension)
        if dimension not in (None, self.dimension):
            raise ValueError(
                f"For the model {model_name!r} the dimension is {self.dimension}, not {dimension}."
            )

    @property
    def version(self) -> int:
        """The last commit version seen, or 0 if the store has no commits."""
        return self._journal.version

    @property
    def filter_keys(self) -> list[str]:
        """The metadata keys that are stored as columns."""
        return self.catalog.filter_keys.get(self.model_name, [])

    def refresh(self) -> Catalog:
        """Load the latest catalog. Existing DataFrames keep reading the earlier version."""
        if state := self._journal.read_newer():
            self.catalog = Catalog.from_dict(state)
        return self.catalog

    def settings(self) -> DataFrame:
        """Return one row per registered collection with its ``metric, ef_search, cell_density``."""
        entries = self.refresh().collections.items()
        rows = [{"collection_name": name, **vars(entry)} for name, entry in entries]
        return create_local_df(self.spark, rows, _SETTINGS_SCHEMA)

    def own(self, names: Iterable[str] | None = None) -> dict[str, CatalogEntry]:
        """Return the named catalog entries (default: all) that use this model or are empty."""
        entries = self.refresh().select(names).items()
        return {
            name: e for name, e in entries if e.model == self.model_name or e.is_empty
        }

    def check_model(self, name: str, catalog: Catalog | None = None) -> None:
        """Raise ``ValueError`` if the collection contains vectors from another model."""
        entry = (catalog or self.refresh()).collections.get(name)
        if entry and entry.model != self.model_name and not entry.is_empty:
            raise ValueError(
                f"Collection {name!r} holds vectors of the model {entry.model!r}."
            )

    def select(
        self, names: Iterable[str] | None = None, *, any_model: bool = False
    ) -> Selection:
        """Select all buckets of the named collections (default: all). Unknown ones are empty."""
        entries = self.refresh().select(names) if any_model else self.own(names)
        omit_keys = any_model or any(entry.linked for entry in entries.values())
        return replace(
            self._selection(entries), filter_keys=() if omit_keys else self.filter_keys
        )

    def saved_versions(self, names: Iterable[str] | None = None) -> DataFrame:
        """Return every stored record version, current or not, with its ``part``."""
        parts = (
            part for name in self.own(names) for part in list_parts(self.root, name)
        )
        return (
            upkeep.read_parts_with_names(self.root, parts)
            .filter("op = 'upsert'")
            .drop("op")
        )

    def begin_load(self, name: str | None = None) -> Load:
        """Start a load whose rows are sequenced after all committed data.

        If ``name`` matches an earlier load, rows up to its high-water mark keep their original
        sequence, so a restarted job or a stream can safely replay or reorder them.
        """
        return self.refresh().next_load(name)

    def configure(
        self,
        settings: CollectionSettings,
        to_drop: Iterable[str] = (),
        load: Load | None = None,
    ) -> None:
        """Drop and recreate the collections in ``to_drop``, then register or update settings."""
        self.refresh()
        with self._commit() as catalog:
            catalog.empty(to_drop, load, anew=True)
            catalog.configure(settings)

    def choose_filter_keys(self, keys: Sequence[str]) -> None:
        """Store these metadata keys as columns. A new key rewrites all the model's collections."""
        keys = list(dict.fromkeys(keys))
        selection = self._selection(self.own())
        staged = None
        if selection.buckets and not set(keys) <= set(self.filter_keys):
            staged = self._write_folded(
                selection, selection.records(), filter_keys=keys
            )
        with self._commit() as catalog:
            catalog.filter_keys[self.model_name] = keys
            if staged:
                self._replace(catalog, selection, staged)

    def link(self, table: str, settings: CollectionSettings) -> None:
        """Replace the contents of an exported table's collections with a zero-copy link to it."""
        self.refresh()
        names = collection_names(read_export(self.spark, table))
        with self._commit() as catalog:
            catalog.empty(catalog.select(names))
            catalog.configure(settings)
            for name in names:
                self._claim(catalog, name).linked = table

    def save(self, records: DataFrame, settings: CollectionSettings) -> None:
        """Overwrite each collection in the imported ``records`` with its rows."""
        self.refresh()
        staged = self._write(
            _as_upserts(records), "'records'", upkeep.choose_bucket_counts(records)
        )
        with self._commit() as catalog:
            catalog.empty(catalog.select(name for name, _ in staged.parts))
            catalog.configure(settings)
            self._add(catalog, staged)

    def upsert(
        self,
        records: DataFrame,
        load: Load,
        to_drop: Iterable[str] = (),
        settings: CollectionSettings | None = None,
    ) -> DataFrame:
        """Upsert a complete load of records with distinct ids, and return them as stored.

        Works like ``append``, but an empty collection gets the records as its snapshots, so reading
        it is a plain scan. The same commit first drops and recreates the collections in ``to_drop``
        and applies ``settings``.
        """
        dropped = to_name_set(to_drop)
        entries = self.catalog.collections.items()
        upserts = self._in_place(_as_upserts(records), load, dropped)
        nonempty = self._selection(
            {name for name, entry in entries if not entry.is_empty} - dropped
        )
        layout = nonempty.layout | upkeep.choose_bucket_counts(
            upserts.filter(~in_collections(nonempty.names))
        )
        staged = self._write(upserts, "'records'", layout, load)
        with self._commit(load, staged.highest_no) as catalog:
            catalog.empty(dropped, load, anew=True)
            catalog.configure(settings or {})
            self._add(catalog, staged)
        self._tidy()
        return read_parts(self.root, staged.parts, PART_FIELDS).filter("op = 'upsert'")

    def append(
        self,
        changes: DataFrame | None,
        load: Load,
        to_clear: Iterable[str] = (),
        max_row_no: int | None = None,
    ) -> None:
        """Truncate the collections in ``to_clear`` and append any ``changes`` in one commit.

        ``max_row_no`` is the highest new row number the load processed, for when some rows produced
        no change. Nothing is committed if there are no changes and no progress to record.
        """
        staged, delete_sizes = _StagedParts([], {}, 0, None), {}
        if changes is not None:
            layout = self._selection(self.catalog.collections).layout
            staged = self._write(
                self._in_place(changes, load), "'changes'", layout, load
            )
        if delete_parts := [part for part in staged.parts if part.kind == "sweeps"]:
            affected = self.select(name for name, _ in delete_parts)
            delete_sizes = upkeep.measure_filter_deletes(
                affected, read_parts(self.root, delete_parts, PART_FIELDS)
            )
        with self._commit(load, staged.highest_no, max_row_no) as catalog:
            catalog.empty(to_clear, load)
            self._add(catalog, staged)
            for name, _ in delete_parts:
                for bucket_no, bucket in enumerate(catalog.entry(name).buckets):
                    sizes = bucket.swept or (0, 0), delete_sizes.get(
                        (name, bucket_no), (0, 0)
                    )
                    bucket.swept = list(map(sum, zip(*sizes)))
        self._tidy()

    def rewrite(self, changes: DataFrame, load: Load) -> None:
        """Apply ``changes`` copy-on-write, by writing new snapshots of the affected buckets."""
        changes = self._in_place(changes, load)
        bucket_expr = bucket_number_sql(
            self._selection(self.catalog.collections).layout
        )
        keys_df = changes.selectExpr(
            "collection_name", f"IF({IS_EDIT}, {bucket_expr}, NULL)"
        )
        bucket_keys = set(map(tuple, keys_df.distinct().collect()))
        candidates = self._selection({name for name, _ in bucket_keys})
        affected = candidates.only(
            k
            for k in candidates.buckets
            if k in bucket_keys or (k[0], None) in bucket_keys
        )
        records = apply_changes(affected.base(), affected.changes().union(changes))
        self.fold(affected, records, changes, load)

    def fold(
        self,
        selection: Selection,
        records: DataFrame,
        changes: DataFrame | None = None,
        load: Load | None = None,
        to_clear: Iterable[str] = (),
        max_row_no: int | None = None,
    ) -> None:
        """Commit ``records`` as the new snapshots of the selected buckets.

        ``records`` must already reflect all changes to those buckets. The ids and filters of those
        changes, and of the new ``changes`` from ``load``, are retained as watermarks, which readers
        skip and late-arriving changes are checked against. See ``append`` for ``to_clear`` and
        ``max_row_no``.
        """
        for name in selection.names:
            self.check_model(name, self.catalog)
        staged = self._write_folded(selection, records, changes, load)
        with self._commit(load, staged.highest_no, max_row_no) as catalog:
            catalog.empty(to_clear, load)
            self._replace(catalog, selection, staged)

    def move_to_model(self, selection: Selection, records: DataFrame) -> None:
        """Like ``fold``, for whole collections whose ``records`` this model has re-embedded."""
        staged = self._write_folded(selection, records)
        with self._commit() as catalog:
            for entry in catalog.select(selection.names).values():
                entry.model, entry.generation = self.model_name, unique_name()
            self._replace(catalog, selection, staged)

    def compact(self, selection: Selection) -> None:
        """Rewrite each selected bucket as a single snapshot of its live records."""
        if selection.buckets:
            self.fold(selection, selection.records())

    def seal(self, names: Iterable[str] | None = None) -> None:
        """Finalize the loads so far in the named collections (default: all). Writes no parts."""
        names = self.own(names)
        with self._commit() as catalog:
            catalog.seal(names)

    def without_void(
        self, changes: DataFrame, first_load: int = IMPORT_LOAD
    ) -> DataFrame:
        """Filter out changes that predate a clear, drop or seal of their collection.

        ``changes`` must come from ``first_load`` or later.
        """
        cutoffs = {
            name: load
            for name, load in self.catalog.emptied.items()
            if load > first_load
        }
        is_valid = f"seq.load >= {per_collection_expr(cutoffs, first_load)}"
        return changes.filter(is_valid) if cutoffs else changes

    def clear(self, names: Iterable[str]) -> None:
        """Truncate collections, keeping their settings and creating any that do not exist."""
        self.refresh()
        with self._commit() as catalog:
            catalog.empty(names)

    def drop(self, names: Iterable[str]) -> None:
        """Remove collections from the catalog, ignoring unknown names."""
        dropped = self.refresh().select(names)
        with self._commit() as catalog:
            catalog.empty(dropped)
            for name in dropped:
                del catalog.collections[name]

    def release(self, names: Iterable[str], grace: timedelta | None = None) -> Cleanup:
        """Delete the collections' parts that this process wrote and are unused for ``grace``."""
        in_use = {name: set() for name in names}
        current = self.refresh()
        recent = map(Catalog.from_dict, self._journal.superseded_within(grace))
        for catalog in chain([current], recent):
            for name, entry in catalog.select(in_use).items():
                in_use[name].update(entry.parts)
        return delete_unused_parts(self.root, in_use)

    def unused_parts(self) -> list[str]:
        """Return the part directories that the current catalog does not reference."""
        parts = (
            Part(name, p)
            for name, e in self.refresh().collections.items()
            for p in e.parts
        )
        used_paths = {get_part_dir(self.root, part).path for part in parts}
        dirs = [
            self.root / name
            for name in self.root.names()
            if name.startswith("collection=")
        ]
        return sorted(
            {(d / name).path for d in dirs for name in d.names()} - used_paths
        )

    def _selection(self, names: Iterable[str]) -> Selection:
        """Select all buckets of these collections, using a default entry for unknown names."""
        entries = {
            name: self.catalog.collections.get(name) or CatalogEntry() for name in names
        }
        buckets = {
            (name, n): b
            for name in entries
            for n, b in enumerate(entries[name].buckets)
        }
        return Selection(self.root, entries, buckets, self.catalog.key_bytes)

    def _in_place(
        self, changes: DataFrame, load: Load, to_drop: Iterable[str] = ()
    ) -> DataFrame:
        """Filter out changes superseded by a later clear or by a later change in a snapshot."""
        catalog = self.catalog
        first_load = load.first_number
        changes = self.without_void(to_part_schema(changes), first_load)
        to_check = {
            name
            for name, entry in catalog.collections.items()
            if entry.folded_load >= first_load
        }
        to_check.difference_update(to_drop)
        if not to_check:
            return changes
        changes = materialize(changes)
        selection = self._selection(to_check).of_ids(changes)
        return materialize(
            drop_stale_changes(changes, selection.base(), selection.marks())
        )

    def _add(self, catalog: Catalog, staged: _StagedParts, level: int = 0) -> None:
        """Register staged parts. Record parts become the snapshots of an empty collection."""
        with_records = {
            part.collection_name for part in staged.parts if part.kind == "records"
        }
        to_initialize = {name for name in with_records if catalog.entry(name).is_empty}
        for name in to_initialize:
            catalog.entry(name).lay_out(staged.layout.get(name, 1))
            catalog.entry(name).folded_load = catalog.load_number
        for part in staged.parts:
            entry = self._claim(catalog, part.collection_name)
            if part.kind == "sweeps":
                entry.sweeps[part.name] = level
            elif part.collection_name in to_initialize:
                entry.buckets[part.number].snapshot = part.name
            else:
                entry.buckets[part.number].changes[part.name] = level
                catalog.key_bytes[part.write] = staged.key_bytes

    def _replace(
        self, catalog: Catalog, selection: Selection, staged: _StagedParts
    ) -> None:
        """Replace all parts of the selected buckets with those staged by ``_write_folded``."""
        for name, bucket_no in selection.buckets:
            catalog.entry(name).buckets[bucket_no] = Bucket()
            catalog.entry(name).folded_load = catalog.load_number
        for name in selection.whole:
            catalog.entry(name).lay_out(staged.layout[name])
        for part in staged.parts:
            entry = self._claim(catalog, part.collection_name)
            if part.kind == "sweeps":
                entry.sweeps[part.name] = 0
            else:
                attr_name = "marks" if part.kind == "marks" else "snapshot"
                setattr(entry.buckets[part.number], attr_name, part.name)

    def _tidy(self) -> None:
        """Run auto-compaction to keep reads fast.

        Compacts eligible buckets once the changed ids are too large to broadcast, and merges change
        parts to limit their number.
        """
        changed, _ = self._selection(self.own()).split(lambda bucket: bucket.is_changed)
        if not fits_broadcast(self.spark, changed.changed_key_bytes()):
            with self._commit() as catalog:
                for (name, part), size in upkeep.compute_part_sizes(changed).items():
                    catalog.entry(name).sizes[part] = size
            self.compact(
                upkeep.select_buckets_to_compact(self._selection(changed.names))
            )
        self._merge_changes()

    def _merge_changes(self) -> None:
        """Merge change parts level by level, so many small writes leave few directories to read."""

        def iter_change_logs(catalog: Catalog) -> Iterator[tuple[str, dict[str, int]]]:
            for name, entry in catalog.select(layout).items():
                yield name, entry.sweeps
                yield from ((name, bucket.changes) for bucket in entry.buckets)

        layout = self._selection(self.own()).layout
        for level in count():
            groups = (
                (name, upkeep.select_parts_to_merge(log, level))
                for name, log in iter_change_logs(self.catalog)
            )
            if not (
                to_merge := [
                    Part(name, part) for name, parts in groups for part in parts
                ]
            ):
                return
            merged = compact_changes(read_parts(self.root, to_merge, PART_FIELDS))
            staged = self._write(merged, "'changes'", layout)
            with self._commit() as catalog:
                for _, log in iter_change_logs(catalog):
                    for part in upkeep.select_parts_to_merge(log, level):
                        del log[part]
                self._add(catalog, staged, level + 1)

    def _write_folded(
        self,
        selection: Selection,
        records: DataFrame,
        changes: DataFrame | None = None,
        load: Load | None = None,
        filter_keys: Sequence[str] | None = None,
    ) -> _StagedParts:
        """Stage snapshot and watermark parts. Fully selected collections are rebucketed."""
        change_dfs = [] if changes is None else [to_part_schema(changes)]
        if existing_parts := selection.parts(
            lambda bucket: [bucket.marks, *bucket.changes]
        ):
            change_dfs.append(read_parts(self.root, existing_parts, PART_FIELDS))
        df = to_part_schema(_as_upserts(records))
        layout = selection.layout
        if change_dfs:
            watermarks = to_watermarks(
                self.without_void(reduce(DataFrame.union, change_dfs))
            )
            df = df.union(to_part_schema(watermarks))
        if to_rebucket := selection.whole:
            rebucket_df = records.filter(in_collections(to_rebucket))
            sources = [
                selection.base(),
                *(change_df.filter("op = 'upsert'") for change_df in change_dfs),
            ]
            layout |= dict.fromkeys(to_rebucket, 1) | upkeep.choose_bucket_counts(
                rebucket_df, *sources
            )
        return self._write(
            df, "IF(op = 'upsert', 'records', 'marks')", layout, load, filter_keys
        )

    def _write(
        self,
        df: DataFrame,
        kind_expr: str,
        layout: Mapping[str, int],
        load: Load | None = None,
        filter_keys: Sequence[str] | None = None,
    ) -> _StagedParts:
        keys = self.filter_keys if filter_keys is None else filter_keys
        df = to_part_schema(df)
        is_new = f"seq.load = {load.number}" if load else "false"
        parts, metrics = write_parts(
            with_term_columns(df, keys),
            self.root,
            kind=f"IF({IS_BULK_DELETE}, 'sweeps', {kind_expr})",
            number=f"IF({IS_BULK_DELETE}, 0, {bucket_number_sql(layout)})",
            order=[*map(term_column, keys), "id"],
            key_bytes=f"sum({row_bytes_expr(df.select(*RECORD_KEYS))})",
            new_rows=f"count_if({is_new})",
            highest_no=f"max(IF({is_new}, seq.no, NULL))",
        )
        max_row_no = metrics["highest_no"] if metrics["new_rows"] else None
        return _StagedParts(parts, layout, metrics["key_bytes"], max_row_no)

    def _claim(self, catalog: Catalog, name: str) -> CatalogEntry:
        """Validate and assign this model to a collection, and return its catalog entry."""
        self.check_model(name, catalog)
        entry = catalog.entry(name)
        entry.model = self.model_name
        return entry

    @contextmanager
    def _commit(
        self, load: Load | None = None, *row_numbers: int | None
    ) -> Iterator[Catalog]:
        """Yield a draft of the next catalog, and commit it on exit if it changed.

        ``row_numbers`` are recorded in the draft as the progress of ``load``.
        """
        draft = deepcopy(self.catalog)
        for row_no in set(row_numbers) - {None}:
            draft.note_load(load, row_no)
        yield draft
        if draft != self.catalog:
            draft.forget_unused_sizes()
            draft.dimensions[self.model_name] = self.dimension
            self._journal.publish(asdict(draft))
            self.catalog = draft


def _as_upserts(records: DataFrame) -> DataFrame:
    return records.withColumn("op", F.lit("upsert"))
