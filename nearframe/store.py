"""Write path: a persistent store of named collections, modified through DataFrames of requests."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearframe import defaults
from nearframe.functions.literals import sql_in_predicate
from nearframe.functions.loads import MIN_ROW_NUMBER, Load, with_import_seq
from nearframe.operators import deletes, ingest, tuning
from nearframe.operators.changes import RECORD_KEYS, validate_changes
from nearframe.operators.embedding import Model, embed_documents, model_dimension
from nearframe.operators.lookups import (
    fetch_records_by_ids,
    fetch_vectors_by_ids,
    filter_by_ids,
)
from nearframe.operators.nearest import DOCUMENT_COLUMNS
from nearframe.operators.options import validate_metric
from nearframe.operators.screening import ValidationResult
from nearframe.operators.sizing import (
    collect_per_collection,
    fits_broadcast,
    hint_by_size,
    in_collections,
    row_bytes_expr,
    spread,
)
from nearframe.operators.skew import get_latest_per_key
from nearframe.session import ObservedMetrics, materialize
from nearframe.sources.buckets import Selection
from nearframe.sources.catalog import CollectionSettings, to_name_set
from nearframe.sources.collections import CollectionStorage
from nearframe.sources.files import Cleanup, get_collection_dir
from nearframe.sources.index import CellIndex
from nearframe.sources.outputs import OutputTable
from nearframe.view import StoreView

_SEQUENCE_COLUMNS = {
    "documents": "doc_no",
    "text_batches": "batch_no",
    "changes": "change_no",
    "delete_requests": "request_no",
}


@dataclass(frozen=True)
class AddResult:
    """Result of adding texts or documents. ``cleanup`` reports the cleanup from ``drop_old``."""

    entries: DataFrame
    before: Selection
    saved: DataFrame
    cleanup: Cleanup = field(default_factory=Cleanup)

    @cached_property
    def replaced(self) -> DataFrame:
        """The records previously stored under the added ids, looked up lazily."""
        return _get_existing_records(self.entries, self.before)

    def receipts(self) -> DataFrame:
        """Return one row per accepted text with its stored ``id``, ``action`` and ``kept`` flag.

        ``seq.no`` and ``seq.pos`` give the text's position in the input.
        """
        return ingest.build_entry_receipts(self.entries, self.replaced, self.saved)


@dataclass(frozen=True)
class DeleteResult:
    """Result of applying delete requests."""

    requests: DataFrame
    removed: DataFrame
    before: Selection

    def report(self) -> DataFrame:
        """Return each request's ``status`` with the records ``removed`` and ``remaining``."""
        return deletes.build_delete_report(
            self.requests, self.removed, self.before.records()
        )


class VectorStore:
    """Collections of ``(id, text, vector, metadata)`` records under one base path.

    Every write is one atomic commit: a job that fails midway leaves the store unchanged. A
    collection is created on its first write. Invalid rows are quarantined, with a reason, in the
    tables that ``rejected`` returns. A write with a ``load`` name is idempotent: retrying it under
    that name does not duplicate records, overwrite later writes or restore records deleted in the
    meantime. Within one load name, a row number must always identify the same row.

    A path may hold collections for several models, each with its own dimension. An instance reads
    and writes the collections of its ``model_name``; ``rebuild`` migrates others to that model.

    Input DataFrames follow the schemas in ``nearframe.sources.tables.SCHEMAS``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: Model | None = None,
        dimension: int | None = None,
        model_name: str = defaults.MODEL_NAME,
    ):
        if dimension is None and model is not None:
            dimension = model_dimension(model)
        self.spark = spark
        self.model = model
        self.files = CollectionStorage(spark, path, dimension, model_name)
        if self.dimension is None:
            raise ValueError("A new store needs a model or a dimension.")

    @property
    def dimension(self) -> int:
        """The embedding dimension of this store's model."""
        return self.files.dimension

    @property
    def embedder(self) -> Model:
        """The embedding model. Raises ``ValueError`` if none is configured."""
        if self.model is None:
            raise ValueError("Adding texts needs an embedding model.")
        return self.model

    def reopen(self) -> "VectorStore":
        """Return a new instance loaded from the persisted files only, as in a new session."""
        path = self.files.location.path
        model_name = self.files.model_name
        return VectorStore(self.spark, path, self.model, self.dimension, model_name)

    def collections(self) -> list[str]:
        """Return the names of this model's collections and of any empty collections."""
        return sorted(self.files.own())

    def configure(
        self,
        name: str,
        *,
        metric: str | None = None,
        ef_search: int | None = None,
        drop_old: bool = False,
    ) -> None:
        """Create a collection if missing, or recreate it with ``drop_old``, and apply settings."""
        overrides = {
            "metric": metric and validate_metric(metric),
            "ef_search": ef_search,
        }
        if not drop_old:
            self.files.check_model(name)
        self._open({name: overrides}, {name} if drop_old else set())

    def records(self, names: Iterable[str] | None = None) -> DataFrame:
        """Return a snapshot of the records in the given collections (default: all)."""
        return self.files.select(names).records()

    def view(
        self, names: Iterable[str] | None = None, *, approximate: bool = False
    ) -> StoreView:
        """Return a search view of the current records, exact or using the refreshed ``index``."""
        names = None if names is None else to_name_set(names)
        index = self.index(names) if approximate else None
        settings = self.files.settings()
        selection = self.files.select(names)
        # For a small store, a full scan is faster than pruning buckets by id.
        id_lookup = (
            None
            if fits_broadcast(self.spark, selection.file_bytes())
            else selection.holding
        )
        return StoreView(
            selection.records, self.dimension, self.model, settings, index, id_lookup
        )

    def get_by_ids(
        self, lookups: DataFrame, columns: Sequence[str] = DOCUMENT_COLUMNS
    ) -> DataFrame:
        """Like ``StoreView.get_by_ids``, but read only the buckets of the requested ids."""
        matches = fetch_records_by_ids(lookups, self.files.select().holding, columns)
        return matches.select("lookup_id", "id", "pos", *columns)

    def vectors_by_ids(self, lookups: DataFrame) -> DataFrame:
        """Like ``StoreView.vectors_by_ids``, but read only the buckets of the requested ids."""
        return fetch_vectors_by_ids(
            lookups, self.files.select().holding, self.dimension
        )

    def choose_filter_keys(self, keys: Sequence[str]) -> None:
        """Store the given metadata keys as columns to enable predicate pushdown.

        Files are sorted by the keys in this order, so list the most frequently filtered key first.
        Query results are unaffected. Indexes include these columns too. Adding a key rewrites the
        store and causes its indexes to be rebuilt, so set the keys before loading data.
        """
        if isinstance(keys, str):
            raise TypeError(f"Pass a list of keys, such as [{keys!r}].")
        self.files.choose_filter_keys(keys)

    def rejected(self, kind: str) -> OutputTable:
        """Return the quarantine table for an input type.

        ``kind`` is ``documents``, ``text_batches``, ``changes`` or ``delete_requests``.
        """
        return OutputTable(self.files.location / "rejected" / kind)

    def import_records(
        self, records: DataFrame, settings: DataFrame | None = None
    ) -> None:
        """Import external records with a numeric ``seq`` as complete collections.

        ``settings`` registers collections, even empty ones, with their ``metric`` and ``ef_search``.
        """
        self.files.save(with_import_seq(records), collect_settings(settings))

    def link_records(self, path: str, settings: DataFrame | None = None) -> None:
        """Like ``import_records``, but reference an immutable ``stored_records`` table in place.

        The store never modifies the linked table. Writes go to each collection's own directory,
        and ``compact`` migrates the entire collection there.
        """
        self.files.link(path, collect_settings(settings))

    def add_texts(
        self,
        batches: DataFrame,
        *,
        drop_old: Iterable[str] = (),
        settings: CollectionSettings | None = None,
        load: str | None = None,
    ) -> AddResult:
        """Embed and upsert batches containing parallel arrays of texts, ids and metadata.

        See ``add_documents`` for ``drop_old`` and ``settings``. If there are no texts, no part is
        written.
        """
        current_load = self.files.begin_load(load)
        batches = ingest.drop_empty_batches(batches)
        if batches.isEmpty():
            dropped = self.files.catalog.not_emptied_by(current_load, drop_old)
            empty_df = self.records([])
            cleanup = self._open(settings or {}, dropped, current_load)
            return AddResult(empty_df, self.files.select([]), empty_df, cleanup)
        accepted = self._quarantine(
            "text_batches", ingest.split_valid_text_batches(batches), current_load
        )
        return self._add(
            ingest.build_text_entries(accepted, current_load),
            current_load,
            drop_old,
            settings,
        )

    def add_documents(
        self,
        documents: DataFrame,
        *,
        own_ids_first: bool = False,
        drop_old: Iterable[str] = (),
        settings: CollectionSettings | None = None,
        load: str | None = None,
    ) -> AddResult:
        """Embed and upsert documents.

        Args:
            own_ids_first: Prefer document ids over caller-supplied ids, as when building a store.
            drop_old: Collections to drop and recreate first, in the same commit.
            settings: The ``metric`` or ``ef_search`` to apply next, keyed by collection name.
        """
        current_load = self.files.begin_load(load)
        accepted = self._quarantine(
            "documents", ingest.validate_documents(documents), current_load
        )
        entries = ingest.build_document_entries(
            accepted, current_load, own_ids_first=own_ids_first
        )
        return self._add(entries, current_load, drop_old, settings)

    def sync_documents(
        self, documents: DataFrame, *, load: str | None = None
    ) -> DataFrame:
        """Upsert documents that differ from their stored record, embedding only new texts.

        Only records matching the documents' ids are fetched, using bucket pruning. Returns the
        latest document per id with its ``action`` and ``embedding``.
        """
        current_load = self.files.begin_load(load)
        validated = ingest.validate_documents(documents, need_id=True)
        entries = ingest.build_document_entries(
            self._quarantine("documents", validated, current_load), current_load
        )
        existing = _get_existing_records(entries, self.files.select())
        synced = materialize(ingest.sync_with_stored(entries, existing, self.embedder))
        self.files.upsert(synced.filter("action != 'unchanged'"), current_load)
        return synced

    def replace_sources(self, documents: DataFrame, *, load: str | None = None) -> None:
        """Atomically replace the records of each re-ingested ``source`` file with its new chunks."""
        current_load = self.files.begin_load(load)
        with_source = materialize(
            spread(documents).withColumn("source", ingest.source_file())
        )
        validated = ingest.validate_documents(with_source, need_source=True)
        chunks = ingest.get_latest_chunks(
            self._quarantine("documents", validated, current_load)
        )
        embedded = ingest.embed_latest_entries(
            ingest.build_document_entries(chunks, current_load), self.embedder
        )
        tombstones = ingest.find_stale_chunks(self.records(), chunks).withColumns(
            {"op": F.lit("delete"), "seq": current_load.seq(str(MIN_ROW_NUMBER))}
        )
        upserts = embedded.withColumn("op", F.lit("upsert"))
        self.files.append(
            upserts.unionByName(tombstones, allowMissingColumns=True), current_load
        )

    def upsert_vectors(
        self, change_feed: DataFrame, *, load: str | None = None
    ) -> None:
        """Apply a change feed's upserts with their precomputed vectors, ignoring other ops."""
        current_load = self.files.begin_load(load)
        validated = validate_changes(
            change_feed.filter("op = 'upsert'"), self.dimension
        )
        accepted = self._quarantine("changes", validated, current_load)
        upserts = accepted.withColumn("seq", current_load.seq("change_no"))
        self.files.upsert(get_latest_per_key(upserts, RECORD_KEYS), current_load)

    def apply_changes(
        self, change_feed: DataFrame, *, rewrite: bool = False, load: str | None = None
    ) -> None:
        """Apply a change feed of upserts, deletes, filter deletes, clears and drops.

        By default only the changes are written (merge-on-read). With ``rewrite``, the affected
        buckets are rewritten (copy-on-write), which suits a feed that changes much of their data.
        """
        current_load = self.files.begin_load(load)
        accepted = self._quarantine(
            "changes", validate_changes(change_feed, self.dimension), current_load
        )
        changes = accepted.withColumn("seq", current_load.seq("change_no"))
        if rewrite:
            self.files.rewrite(changes, current_load)
        else:
            self.files.append(changes, current_load)

    def delete(
        self,
        requests: DataFrame,
        *,
        rewrite: bool = False,
        load: str | None = None,
        preview: DataFrame | None = None,
    ) -> DeleteResult:
        """Delete records by id, by filter or for a whole collection, as each request specifies.

        By default only tombstones are written. With ``rewrite``, the affected buckets are rewritten
        so that no active file contains the deleted records; ``purge`` erases them permanently.

        ``preview`` is the persisted result of ``would_delete`` for these requests, valid only if
        nothing has been written since. It lets a new load skip the scan for matching records.
        """
        current_load = self.files.begin_load(load)
        classified = deletes.with_status(requests.dropDuplicates(["request_no"]))
        is_latest_sql = f"seq.load > {self.files.catalog.load_number}"
        metrics = ObservedMetrics(
            classified.withColumn("seq", current_load.seq("request_no")),
            asked=f"collect_set(struct(collection_name, status, {is_latest_sql}))",
            last="max(seq)",
        )
        requests = materialize(metrics.frame)
        request_summary = metrics.totals()["asked"] or []
        max_seq = metrics.totals()["last"]
        statuses = {status for _, status, _ in request_summary}
        if statuses.difference(deletes.ACCEPTED_STATUSES):
            invalid_requests = requests.filter(
                f"status NOT IN {deletes.ACCEPTED_STATUSES}"
            )
            rejected = invalid_requests.drop("seq").withColumnRenamed(
                "status", "reason"
            )
            self._set_aside("delete_requests", rejected, current_load)

        selection = self.files.select(name for name, _, _ in request_summary)
        # A replayed delete-all must preserve later writes, so it is treated as a filter delete.
        cleared = {
            name
            for name, status, is_latest in request_summary
            if status == "all" and is_latest
        }
        # Even requests that deleted nothing must keep their sequence position if the load is replayed.
        high_water_mark = (
            max_seq.no
            if load is not None and max_seq and max_seq.load == current_load.number
            else None
        )
        matches = preview
        if preview is None or load in self.files.catalog.loads:
            matches = self._removals(selection, requests, statuses, current_load)
        removed = self._remove(
            matches,
            selection if rewrite else None,
            current_load,
            cleared,
            high_water_mark,
        )
        return DeleteResult(requests, removed, selection)

    def would_delete(self, requests: DataFrame) -> DataFrame:
        """Dry-run a new ``delete`` and return the ``removed`` ids that it would report."""
        seq = self.files.begin_load().seq("request_no")
        classified = deletes.with_status(requests).withColumn("seq", seq)
        return deletes.removals(self.records(), classified)

    def clear(self, names: Iterable[str]) -> None:
        """Truncate the given collections, keeping their catalog entries and settings."""
        self.files.clear(names)

    def drop(self, names: Iterable[str]) -> Cleanup:
        """Drop collections with their catalog entries and indexes, and ``release`` their files.

        Unknown names are ignored.
        """
        names = to_name_set(names)
        self.files.drop(names)
        return self._discard(names)

    def rebuild(self, names: Iterable[str]) -> Cleanup:
        """Re-embed the given collections with this store's model, whatever their previous model.

        Ids, texts, metadata, order and settings are preserved. Old files and indexes are cleaned up
        as in ``drop``.
        """
        selection = self.files.select(names, any_model=True)
        texts = spread(selection.records().drop("embedding"))
        self.files.move_to_model(selection, embed_documents(texts, self.embedder))
        return self._discard(selection.names)

    def compact(self, names: Iterable[str] | None = None) -> None:
        """Merge all accumulated changes into their buckets. Query results are unaffected."""
        selection = self.files.select(names)
        changed, _ = selection.split(lambda bucket: bucket.is_changed)
        linked = [
            (name, 0) for name in selection.names if selection.entries[name].linked
        ]
        self.files.compact(selection.only([*changed.buckets, *linked]))

    def seal(self, names: Iterable[str] | None = None) -> None:
        """Mark all existing loads as complete for the given collections (default: all).

        To order late-arriving rows correctly, the store tracks every id and filter ever changed.
        Sealing discards that history, so ``release`` can free it and compaction stops copying it.
        Replaying a sealed load is still a no-op, and the load may continue with higher row numbers.
        Rows with lower numbers are treated as duplicates, so seal only once no late rows can arrive.
        """
        self.files.seal(names)

    def release(
        self, names: Iterable[str] | None = None, *, grace: timedelta | None = None
    ) -> Cleanup:
        """Delete superseded data and index files of the given collections (default: all).

        DataFrames created before those files were superseded become unreadable. Files that were
        active within the ``grace`` period are retained so that running readers can finish. Only
        files written by this process are deleted; the result lists the rest for a retention job.
        """
        names = (
            self.files.refresh().collections.keys()
            if names is None
            else to_name_set(names)
        )
        storages = [*self._saved_indexes(), self.files]
        return sum((storage.release(names, grace) for storage in storages), Cleanup())

    def purge(
        self, names: Iterable[str] | None = None, *, preview: DataFrame | None = None
    ) -> Cleanup:
        """Physically erase deleted and replaced records from the given collections (default: all).

        Buckets containing such records are rewritten. Indexes are retrained, since even their
        centroids derive from those records. Old files are deleted last, by ``release``, so an
        interruption loses no data and the next call resumes. Other collections are unaffected.

        ``preview`` is the persisted result of ``dead_versions`` for these collections, valid only
        if nothing has been written since. It skips the scan for obsolete records and needs only
        the ``collection_name`` and ``part`` columns.
        """
        selection = self.files.select(names)
        obsolete = self.dead_versions(selection.names) if preview is None else preview
        part_rows = obsolete.select("collection_name", "part").distinct().collect()
        affected_parts = {
            (name, part) for name, part in part_rows if name in selection.names
        }
        active_parts = (
            part
            for part in selection.parts(lambda bucket: bucket.parts)
            if part in affected_parts
        )
        self.files.compact(
            selection.only((part.collection_name, part.number) for part in active_parts)
        )
        names = {name for name, _ in affected_parts}
        if indexed := names & self._saved_index(self.files.model_name).origins.keys():
            self.index(indexed, rebuild=True)
        return self.release(names)

    def dead_versions(self, names: Iterable[str] | None = None) -> DataFrame:
        """Return deleted and replaced records still on disk, once per ``part`` containing them."""
        selection = self.files.select(names)
        version_keys = [*RECORD_KEYS, "seq"]
        live_versions = selection.records().select(*version_keys).hint("merge")
        return self.files.saved_versions(selection.names).join(
            live_versions, version_keys, "left_anti"
        )

    def bytes_on_disk(self) -> dict[str, int]:
        """Return the size of each collection's data and index files, including superseded ones."""
        roots = [self.files.root, *(index.location for index in self._saved_indexes())]
        names = self.files.refresh().collections
        return {
            name: sum(get_collection_dir(root, name).size() for root in roots)
            for name in names
        }

    def index(
        self, names: Iterable[str] | None = None, *, rebuild: bool = False
    ) -> CellIndex:
        """Return the approximate search indexes of the given collections (default: all).

        Each index is built on first use, updated incrementally from later changes, and retrained
        once it outgrows its cells. Indexes of other collections are unaffected.
        """
        selection = self.files.select(names)
        index = self._saved_index(self.files.model_name)
        versions = selection.stamps()
        filter_keys = self.files.filter_keys
        is_usable = index.exists and index.filter_keys == filter_keys
        indexed_versions = {
            name: index.origins.get(name, []) if is_usable else [] for name in versions
        }
        stale = {
            name
            for name in versions
            if rebuild or versions[name] != indexed_versions[name]
        }
        to_update = {
            name
            for name in stale
            if not rebuild and versions[name][:1] == indexed_versions[name][:1]
        }
        if to_update:
            row_changes, bulk_deletes, rewritten = selection.of_collections(
                to_update
            ).since(indexed_versions)
            to_compare = (
                (rewritten.records(), rewritten.covers()) if rewritten.buckets else None
            )
            index.catch_up(
                row_changes,
                bulk_deletes,
                to_compare,
                {name: versions[name] for name in to_update},
            )
        to_rebuild = (stale - to_update) | index.outgrown(versions)
        if to_rebuild or not is_usable:
            densities = self.files.settings().select("collection_name", "cell_density")
            records = (
                selection.of_collections(to_rebuild)
                .records()
                .join(densities, "collection_name")
            )
            index.renew(
                records,
                self.dimension,
                {name: versions[name] for name in to_rebuild},
                filter_keys,
            )
        return index.of(versions)

    def tune(
        self, queries: DataFrame, target: float = tuning.RECALL_TARGET
    ) -> DataFrame:
        """Save each collection's cheapest settings that reach ``target`` recall on vector ``queries``.

        Rebuilds the index and returns the selected settings with their measured recall and cost.
        """
        settings = self.files.settings()
        trials = tuning.evaluate_settings(
            queries, self.records(), settings, self.dimension, target
        )
        best_settings = materialize(tuning.choose_settings(trials, settings, target))
        self.files.configure(collect_settings(best_settings.filter("tuned")))
        self.index(rebuild=True)
        return best_settings

    def _add(
        self,
        entries: DataFrame,
        load: Load,
        drop_old: Iterable[str],
        settings: CollectionSettings | None,
    ) -> AddResult:
        dropped = self.files.catalog.not_emptied_by(load, drop_old)
        before = self.files.select(self.files.catalog.collections.keys() - dropped)
        records = ingest.embed_latest_entries(entries, self.embedder)
        saved = self.files.upsert(records, load, dropped, settings)
        return AddResult(entries, before, saved, self._discard(dropped))

    def _removals(
        self, selection: Selection, requests: DataFrame, statuses: set[str], load: Load
    ) -> DataFrame:
        """Find the records in the selected buckets that match the delete requests of a ``load``."""
        if not statuses & {"by_filter", "all"} and len(selection.buckets) > len(
            selection.names
        ):
            candidates = selection.holding(deletes.explode_delete_ids(requests))
        else:
            candidates = selection.records()
        active_requests = self.files.without_void(requests, load.first_number)
        return deletes.removals(candidates, active_requests, statuses)

    def _remove(
        self,
        matches: DataFrame,
        rewrite_selection: Selection | None,
        load: Load,
        cleared: set[str],
        high_water_mark: int | None,
    ) -> DataFrame:
        """Materialize and commit deletes, as tombstones or by rewriting the affected buckets."""
        size_sql = f"sum(IF({sql_in_predicate('collection_name', cleared)}, 0, {row_bytes_expr(matches)}))"
        metrics = ObservedMetrics(matches, size=size_sql)
        removed = materialize(metrics.frame)
        size_bytes = metrics.totals()["size"]
        tombstones = removed.filter(~in_collections(cleared)).withColumns(
            {"op": F.lit("delete"), "seq": load.seq("request_no")}
        )
        if size_bytes and rewrite_selection:
            affected = rewrite_selection.of_ids(tombstones)
            remaining = affected.records().join(
                hint_by_size(tombstones, size_bytes), RECORD_KEYS, "left_anti"
            )
            self.files.fold(
                affected, remaining, tombstones, load, cleared, high_water_mark
            )
        else:
            self.files.append(
                tombstones if size_bytes else None, load, cleared, high_water_mark
            )
        return removed

    def _open(
        self, settings: CollectionSettings, dropped: set[str], load: Load | None = None
    ) -> Cleanup:
        self.files.configure(settings, dropped, load)
        return self._discard(dropped)

    def _saved_index(self, model_name: str) -> CellIndex:
        index_dir = self.files.location / "index" / f"of-{quote(model_name, safe='')}"
        return CellIndex(self.spark, index_dir.path)

    def _saved_indexes(self) -> list[CellIndex]:
        return [
            self._saved_index(model_name)
            for model_name in self.files.catalog.dimensions
        ]

    def _discard(self, names: Collection[str]) -> Cleanup:
        """Drop the indexes of replaced collections and release all their superseded files."""
        if not names:
            return Cleanup()
        for index in self._saved_indexes():
            index.drop(names)
        return self.release(names)

    def _quarantine(
        self, kind: str, validated: ValidationResult, load: Load
    ) -> DataFrame:
        self._set_aside(kind, validated.rejected, load)
        return validated.accepted

    def _set_aside(self, kind: str, rejected: DataFrame, load: Load) -> None:
        """Quarantine rejected rows with their ``load_name``, skipping those from earlier attempts."""
        table = self.rejected(kind)
        join_keys = [_SEQUENCE_COLUMNS[kind], "load_name"]
        rejected = rejected.withColumn("load_name", F.lit(load.name).cast("string"))
        if load.name in self.files.catalog.loads and table.batches():
            existing = self.spark.read.schema(
                rejected.select(*join_keys).schema
            ).parquet(table.folder.path)
            rejected = rejected.join(existing, join_keys, "left_anti").select(
                *rejected.columns
            )
        table.write(rejected)


def _get_existing_records(entries: DataFrame, selection: Selection) -> DataFrame:
    """Return the stored records whose ids match the given entries."""
    return filter_by_ids(selection.holding, entries.select(*RECORD_KEYS).distinct())


def collect_settings(settings: DataFrame | None) -> CollectionSettings:
    """Collect a DataFrame with one row per collection into settings keyed by collection name."""
    if settings is None:
        return {}
    columns = [
        name
        for name in ("metric", "ef_search", "cell_density")
        if name in settings.columns
    ]
    rows = collect_per_collection(settings)
    return {row.collection_name: {name: row[name] for name in columns} for row in rows}
