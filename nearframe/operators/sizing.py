"""Size-based decisions about when to broadcast, collect or repartition a DataFrame."""

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    FractionalType,
    IntegerType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from nearframe.functions.literals import sql_in_predicate
from nearframe.session import ObservedMetrics, materialize, get_size_setting

MAX_COLLECTIONS = 100_000

_SMALL_INPUT_BYTES = 256 << 20
_MIN_BYTES_PER_TASK = 256 << 10


def estimated_bytes(rows: DataFrame, *, optimized: bool = False) -> int:
    """Return Spark's size estimate for ``rows``. Use it to choose parallelism, never as a bound.

    The ``optimized`` plan is slower to compute, but accounts for empty branches.
    """
    query_execution = rows._jdf.queryExecution()
    plan = query_execution.optimizedPlan() if optimized else query_execution.analyzed()
    return int(plan.stats().sizeInBytes())


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    An input with few Parquet row groups keeps only a few tasks busy. Large inputs are not shuffled.
    """
    size = estimated_bytes(rows)
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, size // _MIN_BYTES_PER_TASK
    )
    return (
        rows.repartition(num_partitions)
        if num_partitions > 2 and size <= _SMALL_INPUT_BYTES
        else rows
    )


def row_bytes_expr(frame: DataFrame, dimension: int | None = None) -> str:
    """Build a SQL expression for a row's size in bytes. Given ``dimension``, vectors aren't read."""

    def field_bytes_expr(name: str, data_type: DataType) -> str:
        if isinstance(data_type, StructType):
            return " + ".join(
                field_bytes_expr(f"{name}.`{field.name}`", field.dataType)
                for field in data_type
            )
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            element_bytes = (
                4 if isinstance(data_type.elementType, FloatType | IntegerType) else 8
            )
            is_vector = dimension and isinstance(data_type.elementType, FractionalType)
            length = dimension if is_vector else f"zeroifnull(array_size({name}))"
            return f"16 + {element_bytes}L * {length}"
        if isinstance(
            data_type, StringType | BinaryType | ArrayType | MapType | VariantType
        ):
            return f"8 + zeroifnull(octet_length(string({name})))"
        return "8"

    return " + ".join(
        [
            "16L",
            *(
                field_bytes_expr(f"`{field.name}`", field.dataType)
                for field in frame.schema
            ),
        ]
    )


def weigh(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``frame`` and return it with its measured size in bytes."""
    metrics = ObservedMetrics(frame, size=f"sum({row_bytes_expr(frame)})")
    return materialize(metrics.frame), metrics.totals()["size"]


def fits_broadcast(spark: SparkSession, size: float) -> bool:
    """Return whether data known to be at most ``size`` bytes is within the broadcast threshold."""
    return size <= get_size_setting(spark, "broadcastBytes")


def hint_by_size(frame: DataFrame, size: float) -> DataFrame:
    """Hint a broadcast join if ``size`` bytes is small enough, otherwise a sort-merge join."""
    return frame.hint(
        "broadcast" if fits_broadcast(frame.sparkSession, size) else "merge"
    )


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Prepare the one-row-per-key side of a join whose other side is large or has hot keys.

    ``frame`` is materialized and measured. If it is small, it is broadcast and the large side is
    not shuffled. Otherwise both sides are shuffled. Since this side now starts from a plain scan,
    AQE can split the other side's skewed partitions, which it cannot do next to an aggregate.
    """
    return hint_by_size(*weigh(frame))


def collect_per_collection(frame: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per collection, raising if it exceeds ``MAX_COLLECTIONS``."""
    rows = frame.take(MAX_COLLECTIONS + 1)
    if len(rows) > MAX_COLLECTIONS:
        raise ValueError(f"More than {MAX_COLLECTIONS} collections are not supported.")
    return rows


def collection_names(rows: DataFrame) -> list[str]:
    """Return the distinct collection names in ``rows``."""
    return [
        name
        for (name,) in collect_per_collection(rows.select("collection_name").distinct())
    ]


def in_collections(names: Iterable[str]) -> Column:
    """Build a predicate that matches the named collections and can be pushed down to scans."""
    return F.expr(sql_in_predicate("collection_name", names))


def per_collection_expr(values_by_name: Mapping[str, int], default: int) -> str:
    """Build a SQL expression that maps a row's collection to its value, or to ``default``."""
    names_by_value = defaultdict(list)
    for name, value in values_by_name.items():
        names_by_value[value].append(name)
    names_by_value.pop(default, None)
    cases = "".join(
        f"WHEN {sql_in_predicate('collection_name', names_by_value[n])} THEN {n} "
        for n in names_by_value
    )
    return f"CASE {cases}ELSE {default} END" if cases else str(default)
