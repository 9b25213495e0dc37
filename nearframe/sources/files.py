"""File and directory utilities for any file system that Spark can write to."""

import hashlib
import json
import re
import time
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from nearframe.operators.sizing import estimated_bytes
from nearframe.session import ObservedMetrics

# Below this size, opening files dominates write time, so the write is spread across all cores.
_SMALL_WRITE_BYTES = 32 << 20
# Small row groups let a scan skip most of a sorted file, and let many tasks read it in parallel.
_SORTED_ROW_GROUP_BYTES = 8 << 20
# Lets id lookups skip row groups. Needed even for files sorted by id: for an IN list of more than
# ten values, Parquet compares only the list's min and max with the row group statistics.
_BLOOM_FILTER_ON_ID = {
    "parquet.bloom.filter.enabled#id": True,
    "parquet.bloom.filter.fpp#id": 0.0001,
    "parquet.bloom.filter.max.bytes": 256 << 10,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number#id": 8,
}
# SQL equivalent of the partition value that ``get_collection_dir`` computes.
_COLLECTION_DIR_SQL = """concat(
    left(regexp_replace(collection_name, '[^A-Za-z0-9]+', '_'), 40),
    '-', left(sha2(collection_name, 256), 16))"""

# Part directories created by this process, keyed by root path. Only these are ever deleted.
_own_parts: dict[str, dict["Part", "Location"]] = defaultdict(dict)


class Part(NamedTuple):
    """A directory added to one collection by one write, named ``<kind>-<number>-<write>``."""

    collection_name: str
    name: str

    @property
    def kind(self) -> str:
        """The type of rows stored in this part."""
        return self.name.split("-")[0]

    @property
    def number(self) -> int:
        """The number that distinguishes parts of the same kind within a write."""
        return int(self.name.split("-")[1])

    @property
    def write(self) -> str:
        """The write id, shared by all parts from the same write."""
        return self.name.split("-")[2]


@dataclass(frozen=True)
class Cleanup:
    """The result of cleaning up unused directories.

    Attributes:
        freed_bytes: Total size of the deleted directories, all written by this process.
        left: Sizes of the remaining unused directories, by path. The library never deletes these;
            a retention job may.
    """

    freed_bytes: int = 0
    left: Mapping[str, int] = field(default_factory=dict)

    @property
    def left_bytes(self) -> int:
        """The total size of the directories in ``left``."""
        return sum(self.left.values())

    def __add__(self, other: "Cleanup") -> "Cleanup":
        return Cleanup(
            self.freed_bytes + other.freed_bytes, {**self.left, **other.left}
        )


def unique_name() -> str:
    """Generate a file or directory name that is unique across past and concurrent writes."""
    return uuid.uuid4().hex[:16]


@dataclass(frozen=True)
class Location:
    """A path on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._target)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it is missing."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._target)
        ]

    def qualified(self) -> str:
        """Return the normalized, fully qualified path."""
        return self._files.makeQualified(self._target).toString()

    def stamp(self) -> str:
        """Return a fingerprint that is unique to this path and changes when it is rewritten."""
        return f"{self.qualified()} {self.modified()} {self.size()}"

    def modified(self) -> int:
        """Return the modification time in milliseconds since the epoch."""
        return self._files.getFileStatus(self._target).getModificationTime()

    def size(self) -> int:
        """Return the total size of this file or directory tree in bytes, or 0 if it is missing."""
        return (
            self._files.getContentSummary(self._target).getLength()
            if self.exists()
            else 0
        )

    def read_text(self) -> str:
        """Read the whole file as text. Intended for small files."""
        stream = self._files.open(self._target)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file, which must not already exist."""
        stream = self._files.create(self._target, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def set_modified(self, epoch_millis: int) -> None:
        """Set this file's modification time, if the file system supports it."""
        self._files.setTimes(self._target, epoch_millis, -1)

    def publish_as(self, target: "Location") -> None:
        """Rename a fully written file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._target, target._target):
            raise FileExistsError(
                f"Cannot publish {target.path}; is another writer at work?"
            )

    def remove(self) -> None:
        """Delete this directory recursively. Only use on directories created in the same run."""
        self._files.delete(self._target, True)

    @cached_property
    def _target(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> Any:
        return self._target.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )


def get_collection_dir(root: Location, name: str) -> Location:
    """Return a collection's directory.

    Its name is a readable slug plus a hash, which avoids collisions on any file system.
    """
    slug = re.sub("[^A-Za-z0-9]+", "_", name)
    digest = hashlib.sha256(name.encode()).hexdigest()
    return root / f"collection={slug[:40]}-{digest[:16]}"


def get_part_dir(root: Location, part: Part) -> Location:
    """Return a part's directory."""
    return get_collection_dir(root, part.collection_name) / f"part={part.name}"


def list_parts(root: Location, name: str) -> list[Part]:
    """List all parts in a collection's directory, including unused ones."""
    dir_names = (
        d for d in get_collection_dir(root, name).names() if d.startswith("part=")
    )
    return [Part(name, dir_name.removeprefix("part=")) for dir_name in dir_names]


def write_parts(
    rows: DataFrame,
    root: Location,
    kind: str,
    number: str = "0",
    by: Sequence[str] = (),
    order: Sequence[str] = (),
    small: bool = False,
    **aggregates: str,
) -> tuple[list[Part], dict[str, Any]]:
    """Write ``rows`` as new parts under ``root`` in a single job, partitioned by collection.

    ``kind`` and ``number`` are SQL expressions that assign each row to a part. ``by`` lists extra
    partition columns and ``order`` the sort columns within each file. Set ``small`` if no part
    needs more than one task. Returns the new parts and the ``aggregates`` computed over all rows.
    """
    parts_df = rows.selectExpr(
        "*", f"concat_ws('-', {kind}, {number}, '{unique_name()}') AS part"
    )
    # Rebalancing gives small parts one file each and splits large ones across many tasks.
    partitioned_df = parts_df.hint("rebalance", "collection_name", "part", *by)
    if small or estimated_bytes(rows) < _SMALL_WRITE_BYTES:
        num_partitions = root.spark.sparkContext.defaultParallelism
        partitioned_df = parts_df.repartition(num_partitions, "collection_name", "part")
    observation = ObservedMetrics(
        partitioned_df.selectExpr("*", f"{_COLLECTION_DIR_SQL} AS collection"),
        parts="collect_set(struct(collection_name, part))",
        **aggregates,
    )
    partition_cols = ["collection", "part", *by]
    writer = observation.frame.sortWithinPartitions(*partition_cols, *order).write
    if order:
        writer = writer.option("parquet.block.size", _SORTED_ROW_GROUP_BYTES)
        writer = writer.options(**_BLOOM_FILTER_ON_ID)
    writer.mode("append").partitionBy(*partition_cols).parquet(root.path)
    metrics = observation.totals()
    parts = [Part(*row) for row in metrics.pop("parts") or []]
    _own_parts[root.qualified()].update(
        {part: get_part_dir(root, part) for part in parts}
    )
    return parts, metrics


def delete_unused_parts(root: Location, in_use: Mapping[str, Iterable[str]]) -> Cleanup:
    """Delete unused parts of the collections in ``in_use``, but only those this process wrote."""
    owned_parts = _own_parts[root.qualified()]
    freed_bytes = 0
    remaining = {}
    for name, used_names in in_use.items():
        for part in set(list_parts(root, name)) - {Part(name, p) for p in used_names}:
            part_dir = get_part_dir(root, part)
            if part in owned_parts:
                freed_bytes += part_dir.size()
                owned_parts[part].remove()
                del owned_parts[part]
            else:
                remaining[part_dir.path] = part_dir.size()
    return Cleanup(freed_bytes, remaining)


def read_parts(
    root: Location, parts: Iterable[Part], fields: Mapping[str, str]
) -> DataFrame:
    """Read ``parts`` using the schema in ``fields``, a mapping of column name to data type."""
    if paths := sorted(get_part_dir(root, part).path for part in parts):
        schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
        return (
            root.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
    null_cols = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in fields.items()
    )
    return root.spark.sql(f"SELECT {null_cols} LIMIT 0")


class CommitLog:
    """A directory of versioned JSON files, where the highest version holds the current state.

    Data is written first and committed here last, so a job that fails midway has no visible effect.
    """

    def __init__(self, folder: Location):
        self._folder = folder
        self.version = 0

    def read_newer(self) -> dict | None:
        """Advance to the latest version and return its state, or None if already up to date."""
        last_seen = self.version
        if not last_seen:
            stems = (name.removesuffix(".json") for name in self._folder.names())
            self.version = max(map(int, filter(str.isdigit, stems)), default=0)
        while self._file(self.version + 1).exists():
            self.version += 1
        return (
            json.loads(self._file(self.version).read_text())
            if self.version > last_seen
            else None
        )

    def superseded_within(self, grace: timedelta | None) -> Iterator[dict]:
        """Yield the earlier states that were superseded within the ``grace`` period."""
        for version in range(self.version if grace else 0, 1, -1):
            if (
                time.time() - self._file(version).modified() / 1000
                > grace.total_seconds()
            ):
                return
            yield json.loads(self._file(version - 1).read_text())

    def publish(self, state: dict) -> None:
        """Commit ``state``. Fails if another writer has committed since the last read."""
        temp_file = self._folder / f"_draft-{unique_name()}"
        temp_file.write_text(json.dumps(state, indent=1))
        temp_file.publish_as(self._file(self.version + 1))
        self.version += 1

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:010d}.json"
