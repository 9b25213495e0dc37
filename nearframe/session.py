"""Session setup, size settings and the shared checkpoint directory for intermediate results."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Size thresholds for choosing between equivalent plans; override with spark.nearframe.<name>.
SIZE_DEFAULTS = {
    "tileRecords": 32_768,
    "tileQueries": 8_192,
    "tileBytes": 32 << 20,
    "broadcastBytes": 32 << 20,
    "modelBytes": 512 << 20,
    "bucketRecords": 1 << 20,
    "foldPercent": 25,
}

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The library also runs in any other session."""
    builder = SparkSession.builder.appName("nearframe")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


def get_size_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for a setting in ``SIZE_DEFAULTS``."""
    return int(spark.conf.get(f"spark.nearframe.{name}", str(SIZE_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unless_configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given Spark settings, skipping any that the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="nearframe-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


class ObservedMetrics:
    """SQL aggregates observed during the job that writes ``frame``, avoiding an extra pass."""

    def __init__(self, frame: DataFrame, **aggregates: str):
        self._names = list(aggregates)
        self._observation = Observation()
        columns = (
            F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
        )
        self.frame = frame.observe(self._observation, *columns)

    def totals(self) -> dict[str, Any]:
        """Return the aggregates, with nulls replaced by 0. Call only after the job has run."""
        metrics = self._observation.get
        return {name: metrics.get(name) or 0 for name in self._names}
