"""Store metadata: the collections, their settings and their data files."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from nearframe import defaults
from nearframe.functions.loads import MIN_ROW_NUMBER, IMPORT_LOAD, Load
from nearframe.sources.files import Part, unique_name

CollectionSettings = Mapping[str, Mapping[str, Any]]
# (row count, broadcast size of the rows' ids in bytes)
SizeStats = Sequence[int]


def to_name_set(names: Iterable[str]) -> set[str]:
    """Convert names to a set. Reject a bare string, which would be split into characters."""
    if isinstance(names, str):
        raise TypeError(f"Pass a list of collection names, such as [{names!r}].")
    return set(names)


@dataclass
class Bucket:
    """A partition of a collection by id hash. Each bucket is rewritten independently.

    Attributes:
        snapshot: The part holding its base records.
        changes: The upsert and delete parts written since the snapshot, each with its merge count.
        marks: The part that tracks the ids of the changes compacted into the snapshot.
        swept: If filter deletes followed the snapshot, the known ``SizeStats`` of what they delete.
        epoch: An identifier that changes only when the bucket gets a new snapshot.
    """

    snapshot: str | None = None
    changes: dict[str, int] = field(default_factory=dict)
    marks: str | None = None
    swept: SizeStats | None = None
    epoch: str = field(default_factory=unique_name)

    @property
    def parts(self) -> list[str]:
        """The parts that this bucket references."""
        return [part for part in (self.snapshot, self.marks, *self.changes) if part]

    @property
    def is_changed(self) -> bool:
        """Whether the bucket's records may differ from its snapshot."""
        return bool(self.changes or self.swept)


@dataclass
class CatalogEntry:
    """The catalog metadata of one collection.

    Attributes:
        model: The name of the embedding model that produced its vectors.
        linked: The external table that its single bucket uses in place of a snapshot.
        sweeps: Its filter delete parts, each with its merge count.
        sizes: The ``SizeStats`` of its parts and linked table, where they have been computed.
        folded_load: The latest load compacted into a snapshot.
        generation: Stays the same as long as an id and ``seq`` identify the same record.
    """

    metric: str = defaults.METRIC
    ef_search: int | None = None
    cell_density: float = 1.0
    model: str = defaults.MODEL_NAME
    linked: str | None = None
    buckets: list[Bucket] = field(default_factory=lambda: [Bucket()])
    sweeps: dict[str, int] = field(default_factory=dict)
    sizes: dict[str, SizeStats] = field(default_factory=dict)
    folded_load: int = IMPORT_LOAD
    generation: str = field(default_factory=unique_name)

    @property
    def parts(self) -> list[str]:
        """The parts in the collection's directory that are still referenced."""
        return [
            *(part for bucket in self.buckets for part in bucket.parts),
            *self.sweeps,
        ]

    @property
    def is_empty(self) -> bool:
        """Whether the collection has neither parts nor a linked table."""
        return not (
            self.linked or self.sweeps or any(bucket.parts for bucket in self.buckets)
        )

    def lay_out(self, num_buckets: int) -> None:
        """Reset the collection to ``num_buckets`` empty buckets and unlink any external table."""
        self.linked, self.buckets = None, [Bucket() for _ in range(num_buckets)]


@dataclass
class Catalog:
    """The metadata of one version of a store.

    Attributes:
        dimensions: The embedding dimension for each model name.
        filter_keys: For each model name, the metadata keys stored as columns in its parts.
        loads: The segments of each named load, in the format of ``Load.earlier``.
        emptied: The load number at which a collection was last cleared, dropped or sealed. Rows
            from earlier loads are ignored, and retrying that load does not truncate it again.
        key_bytes: The total size of the ids in each write of changes.
    """

    store_id: str = field(default_factory=unique_name)
    dimensions: dict[str, int] = field(default_factory=dict)
    filter_keys: dict[str, list[str]] = field(default_factory=dict)
    load_number: int = IMPORT_LOAD
    loads: dict[str, list[list[int]]] = field(default_factory=dict)
    emptied: dict[str, int] = field(default_factory=dict)
    key_bytes: dict[str, int] = field(default_factory=dict)
    collections: dict[str, CatalogEntry] = field(default_factory=dict)

    @classmethod
    def from_dict(cls, state: Mapping[str, Any]) -> "Catalog":
        """Deserialize a catalog from the output of ``dataclasses.asdict``."""
        if "emptied" not in state:
            raise ValueError(
                "This store predates version 0.3; export its records and import them."
            )
        entries = {
            name: CatalogEntry(
                **entry | {"buckets": [Bucket(**bucket) for bucket in entry["buckets"]]}
            )
            for name, entry in state["collections"].items()
        }
        return cls(**{**state, "collections": entries})

    def entry(self, name: str) -> CatalogEntry:
        """Return the named collection's entry, creating it with default settings if missing."""
        return self.collections.setdefault(name, CatalogEntry())

    def select(self, names: Iterable[str] | None = None) -> dict[str, CatalogEntry]:
        """Return the entries of the named collections that exist, or all entries by default."""
        if names is None:
            return dict(self.collections)
        return {
            name: self.collections[name]
            for name in to_name_set(names) & self.collections.keys()
        }

    def configure(self, settings: CollectionSettings) -> None:
        """Register collections or update their settings; None leaves a setting unchanged."""
        for name, options in settings.items():
            updates = {
                option: value for option, value in options.items() if value is not None
            }
            self.collections[name] = replace(self.entry(name), **updates)

    def empty(
        self, names: Iterable[str], load: Load | None = None, *, anew: bool = False
    ) -> None:
        """Truncate the named collections, and also reset their settings if ``anew`` is set."""
        load = load or self.next_load(None)
        for name in to_name_set(names):
            template = CatalogEntry() if anew else self.entry(name)
            self.collections[name] = CatalogEntry(
                template.metric, template.ef_search, template.cell_density
            )
            self.emptied[name] = load.number
            self.note_load(load, MIN_ROW_NUMBER)

    def seal(self, names: Iterable[str]) -> None:
        """Close collections to all earlier loads and drop the state kept for late-arriving rows."""
        load = self.next_load(None)
        for name, entry in self.select(names).items():
            self.emptied[name] = load.number
            self.note_load(load, MIN_ROW_NUMBER)
            for bucket in entry.buckets:
                bucket.marks = None
            if not any(bucket.swept for bucket in entry.buckets):
                entry.sweeps = {}

    def not_emptied_by(self, load: Load, names: Iterable[str]) -> set[str]:
        """Return the named collections that have not been emptied since ``load`` first ran."""
        return {
            name
            for name in to_name_set(names)
            if self.emptied.get(name, 0) < load.first_number
        }

    def forget_unused_sizes(self) -> None:
        """Drop the size statistics of parts that are no longer referenced."""
        active_writes = set()
        for name, entry in self.collections.items():
            active_parts = entry.sizes.keys() & {entry.linked, *entry.parts}
            entry.sizes = {part: entry.sizes[part] for part in active_parts}
            active_writes.update(
                Part(name, part).write for b in entry.buckets for part in b.changes
            )
        self.key_bytes = {write: self.key_bytes[write] for write in active_writes}

    def next_load(self, name: str | None) -> Load:
        """Return a load whose new rows sort after all saved rows. A known name resumes that load."""
        segments = self.loads.get(name, [])
        earlier_segments = [
            segment for segment in segments if segment[0] < self.load_number
        ]
        number = self.load_number + (earlier_segments == segments)
        return Load(
            name, number, f"{self.store_id}/{name or unique_name()}", earlier_segments
        )

    def note_load(self, load: Load, max_row_number: int) -> None:
        """Record that ``load`` has written new rows numbered up to ``max_row_number``."""
        self.load_number = load.number
        if load.name is not None:
            segments = dict(self.loads.get(load.name, []))
            segments[load.number] = max(
                max_row_number, segments.get(load.number, max_row_number)
            )
            self.loads[load.name] = [list(segment) for segment in segments.items()]
