"""File stream sources, and management of a stream's checkpoint and output directory."""

import math
import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from nearframe.session import is_single_machine, unless_configured
from nearframe.sources.files import Location, unique_name
from nearframe.sources.outputs import OutputTable

BatchHandler = Callable[[DataFrame, int], None]

_ROWS_PER_FILE = 500_000
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_log(
    log: DataFrame, time_column: str, feed_dir: Location, num_batches: int = 3
) -> DataFrame:
    """Replay a static table as a file stream from ``feed_dir``, in time-ordered micro-batches.

    A directory from an earlier run is reused unchanged so that its checkpoint stays valid.
    """
    if not feed_dir.exists():
        num_files = num_batches * max(
            1, math.ceil(log.count() / num_batches / _ROWS_PER_FILE)
        )
        staging_dir = Location(feed_dir.spark, f"{feed_dir.path}-draft-{unique_name()}")
        log.repartitionByRange(num_files, time_column, log.columns[0]).write.parquet(
            staging_dir.path
        )
        # The file source orders files by modification time, so set it to match the partition order.
        for mtime_seconds, name in enumerate(_list_data_files(staging_dir), start=1):
            (staging_dir / name).set_modified(mtime_seconds * 1000)
        staging_dir.publish_as(feed_dir)
    return read_parquet_stream(
        feed_dir.spark,
        feed_dir.path,
        log.schema,
        math.ceil(len(_list_data_files(feed_dir)) / num_batches),
    )


class StreamRun:
    """A stream's directory and settings. Restarting in that directory resumes from its checkpoint.

    Args:
        interval: Processing-time trigger interval, such as ``"30 seconds"``. If omitted, the
            stream processes all available input and stops.
        batches_kept: Number of logged input batches and result snapshots to retain on disk.
            A restart needs only the latest, but a reader may still be using an earlier one.
        redelivery_window: Minimum time after arrival that a query id is kept for deduplication,
            such as ``"7 days"``. This bounds the state; a query redelivered later is answered
            again. If omitted, ids are kept indefinitely. An existing stream cannot switch between
            the two modes because their state is incompatible.
        release_after: Minimum retention for store files superseded by the stream's merges and
            compactions; allow for the slowest reader. Only the process that wrote the files can
            release them, so if omitted they accumulate for as long as the stream runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        interval: str | None = None,
        batches_kept: int = 10,
        redelivery_window: str | None = None,
        release_after: timedelta | None = None,
    ):
        if batches_kept < 1:
            raise ValueError("A stream must keep its newest batch.")
        self.folder = Location(spark, path)
        self.batches_kept = batches_kept
        self.redelivery_window = redelivery_window
        self.release_after = release_after
        self._released_at = time.monotonic()
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    @property
    def load_name(self) -> str:
        """The load name that all micro-batches of this stream use when writing to a store."""
        return f"stream:{self.folder.path}"

    def release_is_due(self) -> bool:
        """Return True once per ``release_after``, since a release lists all store directories."""
        elapsed = timedelta(seconds=time.monotonic() - self._released_at)
        if is_due := self.release_after is not None and elapsed >= self.release_after:
            self._released_at = time.monotonic()
        return is_due

    def output(self, name: str) -> OutputTable:
        """Return an output table of this stream, with batches numbered by micro-batch id."""
        return OutputTable(self.folder / name)

    def start(self, stream: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Start the stream, calling ``handler`` for each micro-batch and again if it is retried."""
        writer = stream.writeStream.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        return writer.foreachBatch(handler).trigger(**self._trigger).start()

    def start_logged(self, stream: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Start a stateful stream, writing each micro-batch to ``received`` before handling it.

        State is then updated exactly once however often ``handler`` reads the batch, and the
        handler's jobs can use adaptive query execution, which Spark disables in stateful streams.
        On a cluster the state is stored in RocksDB, so it can exceed executor memory.
        """
        received = self.output("received")

        def log_and_handle(batch_df: DataFrame, batch_id: int) -> None:
            if received.has(batch_id):
                batch_df.write.format("noop").mode("append").save()
            handler(received.write(batch_df, batch_id), batch_id)
            received.retire(self.batches_kept)

        spark = stream.sparkSession
        with unless_configured(
            spark, {} if is_single_machine(spark) else _ROCKSDB_STATE_CONF
        ):
            return self.start(stream, log_and_handle)


def _list_data_files(folder: Location) -> list[str]:
    names = [name for name in folder.names() if name.startswith("part-")]
    return sorted(names, key=lambda name: int(name.split("-")[1]))
