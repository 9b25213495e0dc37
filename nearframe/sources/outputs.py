"""Result and quarantine tables whose writes are safe to retry after a failure."""

from pyspark.sql import DataFrame

from nearframe.sources.files import Location, unique_name

_BATCH_PREFIX = "batch="


class OutputTable:
    """A Parquet table partitioned into numbered batches, each committed atomically.

    Use ``read_all`` for event tables and ``read_latest`` for snapshot tables.
    Existing batches are never overwritten.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self._written: list[Location] = []

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        names = [name for name in self.folder.names() if name.startswith(_BATCH_PREFIX)]
        return sorted(int(name.removeprefix(_BATCH_PREFIX)) for name in names)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._batch(batch_id).exists()

    def write(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write the given batch (default: the next) unless it exists, and return its stored rows."""
        if batch_id is None:
            batch_id = max(self.batches(), default=-1) + 1
        if not self.has(batch_id):
            staging_dir = self.folder / f"_draft-{unique_name()}"
            df.write.parquet(staging_dir.path)
            staging_dir.publish_as(self._batch(batch_id))
            self._written.append(self._batch(batch_id))
        return self.folder.spark.read.schema(df.schema).parquet(
            self._batch(batch_id).path
        )

    def retire(self, keep: int) -> None:
        """Delete the batches written by this instance, except for the latest ``keep``."""
        while len(self._written) > keep:
            self._written.pop(0).remove()

    def read_all(self) -> DataFrame | None:
        """Read all batches with their ``batch`` partition column, or return None if there are none."""
        return (
            self.folder.spark.read.parquet(self.folder.path) if self.batches() else None
        )

    def read_latest(self) -> DataFrame | None:
        """Read the latest batch, or return None if there are no batches."""
        batch_ids = self.batches()
        return (
            self.folder.spark.read.parquet(self._batch(batch_ids[-1]).path)
            if batch_ids
            else None
        )

    def _batch(self, batch_id: int) -> Location:
        return self.folder / f"{_BATCH_PREFIX}{batch_id}"
