"""A persisted approximate index per collection: centroids, plus vectors clustered by cell.

::

    <path>/versions/<version>/0000000002.json              manifest of active parts
    <path>/collection=<label>/part=cells-*/                centroids, with their counts
    <path>/collection=<label>/part=vectors-*/shard=<n>/    vectors and their codes, sorted by cell
    <path>/collection=<label>/part=added-*/shard=<n>/      same layout, for incremental writes
    <path>/collection=<label>/part=removed-*/              tombstones (ids of deleted vectors)

A single job handles all collections affected by a build or update. It appends parts to their
directories and does not read or write other collections. Versions share their common parts.
An update reads only the vectors it adds, and adjusts the per-cell counts incrementally.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy, deepcopy
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearframe import defaults
from nearframe.functions.metadata import term_column, with_term_columns
from nearframe.functions.vectors import is_valid_vector
from nearframe.operators.cells import assign_cells, train_centroids
from nearframe.operators.changes import (
    RECORD_KEYS,
    compute_change_effects,
    match_bulk_deletes,
)
from nearframe.operators.filters import (
    FILTER_KEYS,
    match_query_filters,
    with_signature_lists,
)
from nearframe.operators.lookups import build_id_pushdown_filter, filter_by_ids
from nearframe.operators.options import effective_ef_search, with_defaults, with_metric
from nearframe.operators.probing import (
    SHORTLIST_SIZE_EXPR,
    count_members,
    route_queries,
    scan_codes,
    scan_probes,
)
from nearframe.operators.scan import COLLECTION_KEYS
from nearframe.operators.sizing import (
    broadcast_if_small,
    collection_names,
    hint_by_size,
    in_collections,
    row_bytes_expr,
)
from nearframe.operators.tiles import plan_broadcast_workload
from nearframe.session import ObservedMetrics, materialize, get_size_setting
from nearframe.sources.files import (
    Cleanup,
    CommitLog,
    Location,
    Part,
    get_part_dir,
    delete_unused_parts,
    write_parts,
)
from nearframe.sources.tables import create_local_df
from nearframe.sources.upkeep import select_parts_to_merge

_VECTOR_COLUMNS = ["collection_name", "id", "seq", "embedding", "metadata"]
_VERSION_KEY = [*RECORD_KEYS, "seq"]
_MEMBER_KEY = [*RECORD_KEYS, "added_in"]
_LOCATION_COLUMNS = ["added_in", "cell"]
_CELL_KEY = ["collection_name", "cell"]
# The part kinds that make up each table.
_PART_KINDS = {
    "cells": ["cells"],
    "vectors": ["vectors", "added"],
    "removed": ["removed"],
}
_PACKS_PER_SHARD = 8
# Offset shard numbers by a hash of the collection name, so a single IN list can prune partitions.
_SHARD_SQL = (
    f"int(pmod(xxhash64(collection_name), {1 << 30}) + pack DIV {_PACKS_PER_SHARD})"
)
_MAX_PUSHDOWN_CELLS = 1000
# Broadcast size of one cell, excluding its centroid and collection name.
_CELL_BYTES = 96
_PROBE_BYTES_SQL = "16 + 4L * size(flatten(visits.cells))"
# Vectors that fill fewer tiles span too few input splits to use all cores on a dense batch.
_MAX_IN_PLACE_TILES = 4
# Scanning codes is only worthwhile if at least this many are scanned per vector fetched.
_CODES_PER_VECTOR = 16
# Records that match a filter are often far from the query, where centroid routing is less accurate.
_FILTERED_SAFETY_FACTOR = 3.0
# With four times the records, a collection should have twice the cells.
_RETRAIN_GROWTH_FACTOR = 4
_TRAINING_SIZE_SQL = "bigint(round(cells * cell_size)) AS trained_on"
_SIZE_STATS_SQL = f"""struct(sum(records) OVER (PARTITION BY collection_name) AS records,
    sum(void) OVER (PARTITION BY collection_name) AS void,
    count(*) OVER (PARTITION BY collection_name) AS cells, {_TRAINING_SIZE_SQL})"""


@dataclass
class _IndexState:
    """Index metadata as of one commit.

    Attributes:
        filter_keys: The metadata keys stored as columns alongside the vectors.
        update: The number of updates since the build.
        parts: Part names per collection.
        origins: Caller-supplied lineage of the indexed data, per collection.
        sizes: Per-collection counts of ``cells``, live ``records``, tombstoned vectors (``void``)
            and records at training time (``trained_on``).
        id_bytes: The maximum row size across all ``removed`` parts.
    """

    dimension: int = 0
    filter_keys: list[str] = field(default_factory=list)
    update: int = 0
    schemas: dict[str, str] = field(default_factory=dict)
    parts: dict[str, list[str]] = field(default_factory=dict)
    origins: dict[str, list[str]] = field(default_factory=dict)
    sizes: dict[str, dict[str, int]] = field(default_factory=dict)
    id_bytes: int = 0


class CellIndex:
    """Inverted-file (IVF) indexes for any number of collections, persisted across sessions."""

    def __init__(self, spark: SparkSession, path: str, version: str = "current"):
        self.spark = spark
        self.version = version
        self.location = Location(spark, path)
        self._journal = CommitLog(self.location / "versions" / version)
        self._state = _IndexState(**self._journal.read_newer() or {})
        self._scope: set[str] | None = None

    @property
    def exists(self) -> bool:
        """Whether this version has been committed."""
        return self._journal.version > 0

    @property
    def filter_keys(self) -> list[str]:
        """The metadata keys that a search can filter on without reading or parsing JSON."""
        return self._state.filter_keys

    @property
    def origins(self) -> Mapping[str, list[str]]:
        """The latest source data lineage recorded for each collection."""
        return self._state.origins

    def branch(self, version: str) -> "CellIndex":
        """Open an independent version, initialized from this one if it does not exist yet."""
        branched = CellIndex(self.spark, self.location.path, version)
        if not branched.exists:
            branched._state = self._state
        return branched

    def of(self, names: Iterable[str]) -> "CellIndex":
        """Return a view of this index that reads and searches only the given collections."""
        scoped_index = copy(self)
        scoped_index._scope = set(names)
        return scoped_index

    def build(
        self, records: DataFrame, dimension: int, trained: DataFrame | None = None
    ) -> "CellIndex":
        """Index the records that have a valid vector, replacing any existing index contents.

        Collections with centroids in ``trained`` reuse them. For the others, an optional
        ``cell_density`` column scales the number of cells.
        """
        with self._commit(_IndexState(dimension)) as staged:
            staged._index_anew(records, trained)
        return self

    def apply(self, changes: DataFrame) -> None:
        """Apply validated changes, which must be newer than everything already indexed."""
        members = self.members(collection_names(changes))
        removed, added = compute_change_effects(
            members.select(*_VECTOR_COLUMNS), changes
        )
        with self._commit() as staged:
            staged._update(filter_by_ids(members, removed), materialize(added))

    def retrain(self, names: Sequence[str]) -> None:
        """Retrain the cells of the given collections on all their current vectors."""
        with self._commit() as staged:
            if names:
                staged._forget(names)
                staged._index_anew(self.members(names).select(*_VECTOR_COLUMNS))

    def renew(
        self,
        records: DataFrame,
        dimension: int,
        origins: Mapping[str, list[str]],
        filter_keys: Sequence[str] = (),
    ) -> None:
        """Retrain and reindex the collections in ``origins`` from their full set of ``records``.

        If ``filter_keys`` has changed, all other collections are dropped from the index.
        """
        reuse_state = self.exists and self.filter_keys == list(filter_keys)
        with self._commit(
            None if reuse_state else _IndexState(dimension, list(filter_keys))
        ) as staged:
            staged._forget(origins)
            staged._state.origins.update(origins)
            staged._index_anew(records)

    def catch_up(
        self,
        edits: DataFrame | None,
        sweeps: DataFrame | None,
        compared: tuple[DataFrame, Column] | None,
        origins: Mapping[str, list[str]],
    ) -> None:
        """Incrementally update the collections in ``origins`` without retraining their cells.

        Args:
            edits: The latest upsert or delete for each changed id.
            sweeps: Filter deletes, matched against the metadata stored in the index. Predicates on
                ``filter_keys`` are pushed down to that scan.
            compared: All records whose id satisfies a predicate, and that predicate. Records
                missing from the index are detected by comparing only id and ``seq``.
        """
        members = self.members(origins)
        existing_dfs, desired_dfs = [], [members.limit(0)]
        if edits is not None:
            edits = materialize(edits.select(*_VECTOR_COLUMNS, "op"))
            existing_dfs.append(filter_by_ids(members, edits))
            desired_dfs.append(edits.filter("op = 'upsert'"))
        if sweeps is not None:
            existing_dfs.append(match_bulk_deletes(members, sweeps, _LOCATION_COLUMNS))
        if compared is not None:
            existing_dfs.append(members.filter(compared[1]))
            desired_dfs.append(compared[0])
        with self._commit() as staged:
            staged._state.origins.update(origins)
            if existing_dfs:
                replaced = _union_all(existing_dfs, [*_VERSION_KEY, *_LOCATION_COLUMNS])
                # Deduplicate: several filter deletes and an edit can all match the same member.
                replaced = replaced if sweeps is None else replaced.distinct()
                staged._update(replaced, _union_all(desired_dfs, _VECTOR_COLUMNS))

    def outgrown(self, names: Iterable[str]) -> set[str]:
        """Return the given collections that have grown enough to need retraining."""
        sizes = ((name, self._state.sizes.get(name)) for name in names)
        return {
            name
            for name, n in sizes
            if n and n["records"] > _RETRAIN_GROWTH_FACTOR * n["trained_on"]
        }

    def drop(self, names: Iterable[str]) -> None:
        """Remove collections from the index."""
        if indexed_names := (
            self._state.parts.keys() | self._state.origins.keys()
        ) & set(names):
            with self._commit() as staged:
                staged._forget(indexed_names)

    def release(self, names: Iterable[str], grace: timedelta | None = None) -> Cleanup:
        """Delete this process's parts in these collections if no version used them within ``grace``."""
        in_use = {name: set() for name in names}
        for version in (self.location / "versions").names():
            index = CellIndex(self.spark, self.location.path, version)
            recent_parts = (
                state["parts"] for state in index._journal.superseded_within(grace)
            )
            for parts in chain([index._state.parts], recent_parts):
                for name in in_use.keys() & parts.keys():
                    in_use[name].update(parts[name])
        return delete_unused_parts(self.location, in_use)

    def health(self) -> DataFrame:
        """Report how well the trained cells still fit each non-empty collection.

        ``added`` counts the records added since training, and ``drift`` is their mean squared
        distance to their centroids relative to that of the other records. ``outgrown`` flags
        collections whose cells are so large that searches compare more records than necessary.
        """
        mse_sql = "avg(offset * offset) FILTER (WHERE {})".format
        return (
            self.members()
            .join(broadcast_if_small(self._trainings()), "collection_name")
            .selectExpr("*", "added_in > trained_in AS is_new")
            .groupBy("collection_name", "cells", "trained_on")
            .agg(
                F.expr("count(*) AS records"),
                F.expr("count_if(is_new) AS added"),
                F.expr(
                    f"try_divide({mse_sql('is_new')}, {mse_sql('NOT is_new')}) AS drift"
                ),
            )
            .selectExpr(
                "*", f"records > {_RETRAIN_GROWTH_FACTOR} * trained_on AS outgrown"
            )
        )

    def centroids(self, names: Iterable[str] | None = None) -> DataFrame:
        """Return the ``train_centroids`` cells with their ``records`` count and ``trained_in`` update."""
        return self._read("cells", names)

    def members(self, names: Iterable[str] | None = None) -> DataFrame:
        """Return the indexed vectors with their ``cell`` and distance to its centroid (``offset``).

        Large collections are scanned separately. Combined with the many files of small collections
        they would get few input splits, even though they account for most of the search work.
        """
        names, tile_size = self._names(names), get_size_setting(
            self.spark, "tileRecords"
        )
        large_names = {
            name for name in names if self._state.sizes[name]["records"] > tile_size
        }
        scan_groups = [
            group for group in (large_names, names - large_names) if group
        ] or [names]
        members = reduce(
            DataFrame.union, (self._read("vectors", group) for group in scan_groups)
        )
        if not (num_tombstones := self._total("void", names)):
            return members
        tombstones = hint_by_size(
            self._read("removed", names), num_tombstones * self._state.id_bytes
        )
        return members.join(tombstones, _MEMBER_KEY, "left_anti")

    def read_cells(self, name: str, cells: Sequence[int]) -> DataFrame:
        """Read the members of the given cells in one collection.

        Other shards are pruned, and within a shard the sort order lets the scan skip other cells.
        """
        in_cells = F.col("cell").isin(list(cells))
        return self.members([name]).filter(
            _build_cell_filter(self.centroids([name]).filter(in_cells)) & in_cells
        )

    def search(
        self,
        queries: DataFrame,
        *,
        metric: str | Column = defaults.METRIC,
        with_cosine: bool = False,
    ) -> DataFrame:
        """Run an approximate ``nearest`` search: distances are exact, but only some cells are read.

        Queries may specify ``ef_search`` and a ``metadata_filter``. Each query returns ``k`` hits
        whenever that many records are eligible. Queries are routed using per-cell counts, and only
        the probed shards are read. The index stores its own size statistics, so a batch small
        enough to broadcast is planned without scanning the members.
        """
        dimension = self._state.dimension
        queries = with_defaults(queries, k=defaults.K, ef_search=defaults.EF_SEARCH)
        queries = queries.filter("k >= 1").filter(
            is_valid_vector("embedding", dimension)
        )
        queries = with_metric(queries, metric).withColumn(
            "ef_search", effective_ef_search()
        )
        eligible = None
        if "metadata_filter" in queries.columns:
            queries, eligible = match_query_filters(
                queries, self.members(), ["seq", "cell", "shard"]
            )
            eligible = materialize(eligible)
            cells = materialize(count_members(eligible, self.centroids(), FILTER_KEYS))
            probes = route_queries(
                queries, cells, FILTER_KEYS, dimension, _FILTERED_SAFETY_FACTOR
            )
        else:
            cells = self.centroids()
            size_bytes = self._cell_bytes()
            probes = route_queries(
                queries, cells, COLLECTION_KEYS, dimension, cell_bytes=size_bytes
            )

        observed = ObservedMetrics(
            probes,
            names="collect_set(collection_name)",
            compared="sum(compared)",
            shortlisted=f"sum(least({SHORTLIST_SIZE_EXPR}, compared))",
            size=f"sum({row_bytes_expr(probes.drop('visits'), dimension)} + {_PROBE_BYTES_SQL})",
            largest_k="max(k)",
            longest_shortlist=f"max({SHORTLIST_SIZE_EXPR})",
        )
        probes = materialize(observed.frame)
        cell_filter = F.lit(True)
        workload = None
        names, num_compared, num_shortlisted, size_bytes, max_k, max_shortlist = (
            observed.totals().values()
        )
        num_records = self._total("records", names or [])
        tile_size = get_size_setting(self.spark, "tileRecords")
        use_codes = min(num_compared, num_records) > max(
            _CODES_PER_VECTOR * num_shortlisted, tile_size
        )
        if num_records > tile_size:
            max_hits = max_shortlist if use_codes else max_k
            bounds = {
                "record_blocks": math.ceil(num_records / tile_size),
                "largest_k": max_hits,
            }
            if (
                num_records > _MAX_IN_PLACE_TILES * tile_size
                or num_compared <= _MAX_IN_PLACE_TILES * tile_size
            ):
                workload = plan_broadcast_workload(
                    self.spark,
                    "query",
                    size_bytes,
                    COLLECTION_KEYS,
                    dimension,
                    **bounds,
                )
            visits = probes.coalesce(1) if workload else probes
            visits = visits.selectExpr("collection_name", "inline(visits)")
            cell_filter = _build_cell_filter(
                visits.withColumn("cell", F.explode("cells"))
            )
        candidates = members = (
            self.members(names or []).filter(cell_filter).drop("metadata")
        )
        if eligible is not None:
            candidates = with_signature_lists(members, eligible.filter(cell_filter))
        candidates = candidates.drop(
            "offset", "added_in", "shard", *map(term_column, self.filter_keys)
        )
        scan_kwargs = {"with_cosine": with_cosine, "workload": workload}
        if not use_codes:
            return scan_probes(
                probes, candidates.drop("code"), dimension, ["seq", "id"], **scan_kwargs
            )

        def fetch_vectors(shortlists: DataFrame) -> DataFrame:
            shortlists = (
                shortlists.coalesce(1) if num_shortlisted <= tile_size else shortlists
            )
            return members.filter(
                _build_cell_filter(shortlists) & build_id_pushdown_filter(shortlists)
            )

        return scan_codes(
            probes,
            candidates.drop("embedding"),
            fetch_vectors,
            dimension,
            size_bytes,
            **scan_kwargs,
        )

    @contextmanager
    def _commit(self, start: _IndexState | None = None) -> Iterator["CellIndex"]:
        """Yield a staged copy of the index, and commit its state if the block succeeds."""
        staged = copy(self)
        staged._scope = None
        staged._state = start or replace(
            deepcopy(self._state), update=self._state.update + 1
        )
        yield staged
        self._journal.publish(asdict(staged._state))
        self._state = staged._state

    def _forget(self, names: Iterable[str]) -> None:
        for name in names:
            for mapping in (self._state.parts, self._state.origins, self._state.sizes):
                mapping.pop(name, None)

    def _let_go(self, parts: Iterable[Part]) -> None:
        for name, part in parts:
            self._state.parts[name].remove(part)

    def _index_anew(self, records: DataFrame, trained: DataFrame | None = None) -> None:
        """Train and index collections that are not yet in the index."""
        dimension = self._state.dimension
        vectors = records.filter(is_valid_vector("embedding", dimension))
        if trained is None:
            centroids = train_centroids(vectors, dimension)
        else:
            untrained = vectors.join(
                trained.filter("cell = 0"), "collection_name", "left_anti"
            )
            centroids = train_centroids(untrained, dimension)
            centroids = materialize(centroids.union(trained.select(*centroids.columns)))
        initial_stats = (
            f"{self._state.update} AS trained_in",
            "0L AS records",
            "0L AS void",
        )
        centroids = centroids.selectExpr("*", *initial_stats)
        self._count(centroids, self._write("vectors", self._placed(vectors, centroids)))

    def _update(self, existing: DataFrame, wanted: DataFrame) -> None:
        """Replace the ``existing`` members with the ``wanted`` records, skipping rows in both.

        Only collections that have no centroids yet are trained.
        """
        state = self._state
        indexed_names = set(self._state.parts)
        diff = (
            existing.select(*_VERSION_KEY, *_LOCATION_COLUMNS)
            .join(
                wanted.selectExpr(*_VERSION_KEY, "true AS is_wanted"),
                _VERSION_KEY,
                "full",
            )
            .filter("cell IS NULL OR is_wanted IS NULL")
        )
        observed = ObservedMetrics(
            diff,
            gaining="collect_set(IF(is_wanted, collection_name, NULL))",
            losing="collect_set(IF(is_wanted, NULL, collection_name))",
            size=f"sum({row_bytes_expr(diff)})",
        )
        diff = materialize(observed.frame)
        with_inserts, with_deletes = (
            set(observed.totals()[key] or []) for key in ("gaining", "losing")
        )
        missing_keys = hint_by_size(diff.filter("is_wanted"), observed.totals()["size"])
        added = wanted.filter(is_valid_vector("embedding", state.dimension))
        added = added.join(missing_keys, _VERSION_KEY, "left_semi")
        removed = diff.filter("cell >= 0")

        centroids = self.centroids(with_inserts | with_deletes)
        new_parts = []
        if with_deletes:
            self._write("removed", removed.select(*_MEMBER_KEY))
        if with_inserts & indexed_names:
            new_parts = self._write("vectors", self._placed(added, centroids), "added")
        if with_deletes or new_parts:
            self._count(centroids, new_parts, removed)
            self._tidy((with_inserts | with_deletes) & indexed_names)
        if with_inserts - indexed_names:
            self._index_anew(added.filter(~in_collections(indexed_names)))

    def _tidy(self, names: set[str]) -> None:
        """Compact collections with many tombstones, and merge the small parts of the others."""
        threshold_pct, tile_size = (
            get_size_setting(self.spark, key) for key in ("foldPercent", "tileRecords")
        )
        sizes = {name: self._state.sizes[name] for name in names}.items()
        to_compact = {
            name
            for name, n in sizes
            if 100 * n["void"] > threshold_pct * max(n["records"], tile_size)
        }
        if to_compact:
            members = self.members(to_compact)
            zero = F.lit(0).cast("long")
            centroids = self.centroids(to_compact).withColumns(
                {"records": zero, "void": zero}
            )
            self._let_go(
                self._parts("vectors", to_compact) + self._parts("removed", to_compact)
            )
            self._count(centroids, self._write("vectors", members))
        self._merge("vectors", "added", names)
        self._merge("removed", "removed", names)

    def _merge(self, table: str, kind: str, names: set[str]) -> None:
        """Merge parts level by level. A part's number is its merge level (count of prior merges)."""
        for level in count():
            to_merge = []
            for name in names:
                part_levels = {
                    p.name: p.number
                    for p in self._parts(table, [name])
                    if p.kind == kind
                }
                to_merge += [
                    Part(name, part)
                    for part in select_parts_to_merge(part_levels, level)
                ]
            if not to_merge:
                return
            self._let_go(to_merge)
            self._write(table, self._read_parts(table, to_merge), kind, level + 1)

    def _trainings(self) -> DataFrame:
        first_cells = self.centroids().filter("cell = 0")
        return first_cells.selectExpr(
            "collection_name", "trained_in", "cells", _TRAINING_SIZE_SQL
        )

    def _placed(self, vectors: DataFrame, centroids: DataFrame) -> DataFrame:
        extra_columns = {
            "added_in": F.lit(self._state.update),
            "shard": F.expr(_SHARD_SQL),
        }
        vectors = vectors.select(*_VECTOR_COLUMNS)
        assigned = assign_cells(
            vectors, centroids, self._state.dimension, with_code=True
        )
        return (
            with_term_columns(assigned, self.filter_keys)
            .withColumnRenamed("distance", "offset")
            .withColumns(extra_columns)
        )

    def _count(
        self, cells: DataFrame, added: list[Part], ended: DataFrame | None = None
    ) -> None:
        """Write ``cells`` with counts adjusted for ``added`` parts and removed (``ended``) members."""
        deltas = self._read_parts("vectors", added).selectExpr(
            *_CELL_KEY, "true AS is_new"
        )
        if ended is not None:
            deltas = deltas.union(ended.selectExpr(*_CELL_KEY, "false"))
        count_exprs = F.expr("count_if(is_new) AS came"), F.expr(
            "count_if(NOT is_new) AS went"
        )
        updated_cells = (
            cells.join(deltas.groupBy(*_CELL_KEY).agg(*count_exprs), _CELL_KEY, "left")
            .fillna(0, ["came", "went"])
            .withColumn("records", F.expr("records + came - went"))
            .withColumn("void", F.expr("void + went"))
            .withColumn("sizes", F.expr(_SIZE_STATS_SQL))
        )
        previous_parts = self._parts("cells", None)
        written_names = {
            name for name, _ in self._write("cells", updated_cells.drop("came", "went"))
        }
        self._let_go(
            part for part in previous_parts if part.collection_name in written_names
        )

    def _write(
        self, table: str, rows: DataFrame, kind: str = "", level: int = 0
    ) -> list[Part]:
        """Write one part per collection in ``rows``, and record the parts and their stats in the state."""
        write_options = {
            "cells": {
                "small": True,
                "sizes": "collect_set(struct(collection_name, sizes))",
            },
            "vectors": {"by": ["shard"], "order": ["cell", "id"]},
            "removed": {"widest": f"max({row_bytes_expr(rows)})"},
        }
        state, kind = self._state, f"'{kind or table}'"
        new_parts, metrics = write_parts(
            rows, self.location, kind, str(level), **write_options[table]
        )
        state.sizes.update(
            (name, sizes.asDict()) for name, sizes in metrics.get("sizes") or []
        )
        state.id_bytes = max(state.id_bytes, metrics.get("widest", 0))
        state.schemas.setdefault(table, rows.drop("sizes").schema.toDDL())
        for name, part in new_parts:
            state.parts.setdefault(name, []).append(part)
        return new_parts

    def _names(self, names: Iterable[str] | None) -> set[str]:
        requested = self._scope if names is None else names
        return (
            set(self._state.parts)
            if requested is None
            else self._state.parts.keys() & set(requested)
        )

    def _total(self, size: str, names: Iterable[str] | None) -> int:
        return sum(self._state.sizes[name][size] for name in self._names(names))

    def _cell_bytes(self) -> float:
        """Return an upper bound on the size of all cells; infinite if empty or a count is missing."""
        bytes_per_cell = _CELL_BYTES + 8 * self._state.dimension
        cell_counts = {
            name: self._state.sizes[name].get("cells", math.inf)
            for name in self._names(None)
        }
        return (
            sum(
                n * (bytes_per_cell + len(name.encode()))
                for name, n in cell_counts.items()
            )
            or math.inf
        )

    def _parts(self, table: str, names: Iterable[str] | None) -> list[Part]:
        parts = (
            Part(name, p)
            for name in self._names(names)
            for p in self._state.parts[name]
        )
        return [part for part in parts if part.kind in _PART_KINDS[table]]

    def _read(self, table: str, names: Iterable[str] | None) -> DataFrame:
        return self._read_parts(table, self._parts(table, names))

    def _read_parts(self, table: str, parts: list[Part]) -> DataFrame:
        schema = self._state.schemas[table]
        if not parts:
            return create_local_df(self.spark, [], schema)
        paths = sorted(get_part_dir(self.location, part).path for part in parts)
        reader = self.spark.read.schema(schema).option("basePath", self.location.path)
        return reader.parquet(*paths).drop("collection", "part")


def _union_all(dfs: Iterable[DataFrame], columns: Sequence[str]) -> DataFrame:
    return reduce(DataFrame.union, (df.select(*columns) for df in dfs))


def _build_cell_filter(cells: DataFrame) -> Column:
    """Build a pushdown filter on these cells' shard partitions and, if few enough, their cell ids."""
    cell_ids_sql = f"slice(collect_set(cell), 1, {_MAX_PUSHDOWN_CELLS + 1}) AS cell"
    in_lists = (
        cells.selectExpr(f"collect_set({_SHARD_SQL}) AS shard", cell_ids_sql)
        .first()
        .asDict()
    )
    if not in_lists["shard"]:
        return F.lit(False)
    if len(in_lists["cell"]) > _MAX_PUSHDOWN_CELLS:
        del in_lists["cell"]
    predicates = (
        f"{name} IN ({', '.join(map(str, sorted(in_lists[name])))})"
        for name in in_lists
    )
    return F.expr(" AND ".join(predicates))
