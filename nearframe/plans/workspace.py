"""Shared job context: the input table locations and the output directory of a run."""

import hashlib
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from nearframe.functions.loads import IMPORT_LOAD, with_import_seq, make_seq
from nearframe.models import word_vector_model
from nearframe.operators.changes import validate_changes
from nearframe.operators.embedding import Model
from nearframe.operators.screening import ValidationResult
from nearframe.session import get_shared_dir
from nearframe.sources.files import Cleanup, Location, unique_name
from nearframe.sources.index import CellIndex
from nearframe.sources.outputs import OutputTable
from nearframe.sources.tables import (
    DIMENSION,
    deduplicate_calls,
    create_local_df,
    read_export,
    read_table,
    table_path,
)
from nearframe.store import VectorStore
from nearframe.streaming.runner import StreamRun, replay_log
from nearframe.view import StoreView


class Workspace:
    """The inputs and output directory of one job. Reusing ``out_dir`` resumes an earlier run."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self._data_dir = data_dir
        self._out_dir = out_dir

    @cached_property
    def out(self) -> Location:
        """The output directory of this run."""
        default_dir = f"{get_shared_dir(self.spark)}/nearframe-runs/{unique_name()}"
        return Location(self.spark, self._out_dir or default_dir)

    @cached_property
    def model(self) -> Model:
        """The embedding model defined by the ``token_vectors`` table."""
        return word_vector_model(self.table("token_vectors"), DIMENSION)

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self._data_dir, name)

    def calls(self, name: str, *columns: str) -> DataFrame:
        """Read a deduplicated call log with its call number, collection and the given columns."""
        log_df = self.table(name)
        return deduplicate_calls(
            log_df.selectExpr(log_df.columns[0], "collection_name", *columns)
        )

    def records(self) -> DataFrame:
        """Read the stored records in place, using ``record_no`` as ``seq``."""
        return read_export(self.spark, table_path(self._data_dir, "stored_records"))

    def records_and_changes(self) -> tuple[DataFrame, ValidationResult]:
        """Return the stored records and the validated change feed, ordered by a common ``seq``."""
        valid_df, rejected_df = validate_changes(
            self.table("record_changes"), DIMENSION
        )
        changes_df = valid_df.withColumn("seq", make_seq(IMPORT_LOAD + 1, "change_no"))
        return with_import_seq(self.records()), ValidationResult(
            changes_df, rejected_df
        )

    def view(self, **view_kwargs: object) -> StoreView:
        """Return a search view of the stored records, passing ``view_kwargs`` to ``StoreView``."""
        return StoreView(self.records(), DIMENSION, **view_kwargs)

    def new_store(self, model: Model | None = None) -> VectorStore:
        """Open this run's store, which is initially empty."""
        path = (self.out / "store").path
        return VectorStore(self.spark, path, model, None if model else DIMENSION)

    def saved_store(self, model: Model | None = None) -> VectorStore:
        """Open this run's store, linking the stored records in place and persisting only writes."""
        store = self.new_store(model)
        if store.files.version == 0:
            store.link_records(table_path(self._data_dir, "stored_records"))
        return store

    def copied_store(
        self, model: Model | None = None, filter_keys: Sequence[str] = ()
    ) -> VectorStore:
        """Open this run's store, importing all settings and each collection to its own directory."""
        store = self.new_store(model)
        if not (store.files.catalog.collections or store.files.catalog.emptied):
            if filter_keys:
                store.choose_filter_keys(filter_keys)
            store.import_records(self.records(), self.table("vector_collections"))
        return store

    def search_settings(self) -> DataFrame:
        """Return the collection settings tuned earlier in this run, or else the input settings."""
        return self.published("search_settings") or self.table("vector_collections")

    def fingerprint(self, name: str) -> str:
        """Return a short hash that identifies an input table and changes when it is rewritten."""
        stamp = Location(self.spark, table_path(self._data_dir, name)).stamp()
        return hashlib.sha256(stamp.encode()).hexdigest()[:16]

    def index(self, *, tuned: bool = False) -> CellIndex:
        """Return the approximate index of the stored records, building it if it does not exist.

        The index is versioned by source table and ``tuned`` settings, so a job never opens an
        index built from different data. A build reuses centroids saved for the same table.
        """
        fingerprint = self.fingerprint("stored_records")
        tuning_batches = (
            OutputTable(self.out / "search_settings").batches() if tuned else []
        )
        version = (
            f"{fingerprint}-tuned-{tuning_batches[-1]}"
            if tuning_batches
            else fingerprint
        )
        index = CellIndex(self.spark, (self.out / "index").path, version)
        if index.exists:
            return index
        records = with_import_seq(self.records())
        centroids = self.published("centroids")
        if tuning_batches:
            densities = self.search_settings().select("collection_name", "cell_density")
            records = records.join(densities, "collection_name", "left").fillna(
                {"cell_density": 1}
            )
            return index.build(records, DIMENSION)
        return index.build(
            records,
            DIMENSION,
            centroids and centroids.filter(f"source = '{fingerprint}'"),
        )

    def indexed_view(self, *, tuned: bool = False, **view_kwargs: object) -> StoreView:
        """Return a ``view`` whose searches use the approximate ``index``."""
        index = self.index(tuned=tuned)
        return StoreView(
            with_import_seq(self.records()), DIMENSION, index=index, **view_kwargs
        )

    def replay(self, name: str, time_column: str) -> DataFrame:
        """Replay an input table as a stream."""
        return replay_log(self.table(name), time_column, self.out / "feeds" / name)

    def stream_run(self) -> StreamRun:
        """Return the ``StreamRun`` for this run's stream directory."""
        return StreamRun(self.spark, (self.out / "stream").path)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a result table and return the written rows."""
        return OutputTable(self.out / name).write(df)

    def published(self, name: str) -> DataFrame | None:
        """Read the latest version of a result table, or return None if this run has none."""
        return OutputTable(self.out / name).read_latest()

    def note_leftovers(self, cleanup: Cleanup) -> None:
        """Publish a list of any unused directories that this process must not delete."""
        if rows := [
            {"folder": folder, "bytes": size} for folder, size in cleanup.left.items()
        ]:
            self.publish(
                "leftovers",
                create_local_df(self.spark, rows, "folder string, bytes bigint"),
            )

    def set_aside(self, name: str, rejected_df: DataFrame) -> None:
        """Quarantine rows that cannot be processed, along with their rejection reason."""
        OutputTable(self.out / "rejected" / name).write(rejected_df)
