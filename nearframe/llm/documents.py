"""Shared helpers for corpus operators: deriving columns from text and filtering documents by id."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from nearframe.functions.arrays import batch_by_cost
from nearframe.operators.sizing import estimated_bytes, hint_by_size, spread
from nearframe.session import ObservedMetrics, materialize, get_shared_dir
from nearframe.sources.files import Location, unique_name
from nearframe.sources.outputs import OutputTable

# Intermediate arrays are many times the size of the text, so tasks process slices of this size.
_SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64
# Size of a numeric row in a broadcast hash table: bytes per value, and overhead per entry.
_NUMBER_BYTES, _HASH_ENTRY_BYTES = 8, 96
# Tables below this size have too few row groups to keep all cores busy.
_SMALL_INPUT_BYTES = 32 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def temp_column_name(docs: DataFrame, purpose: str) -> str:
    """Return a temporary column name that does not collide with any column of ``docs``."""
    name = f"_{purpose}"
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def add_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], dict | list],
    schema: str,
    source: Column | None = None,
) -> DataFrame:
    """Add the columns in ``schema``, replacing any input columns with the same names.

    ``compute`` receives about 1 MB of whole texts (or ``source`` values) per call, and returns
    either a dict of columns or a list of rows. No other columns are serialized to Python.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def to_struct_array(result: dict | list) -> pa.StructArray:
        if isinstance(result, list):
            return pa.array(result, arrow_type)
        columns = [pa.array(result[field.name], field.type) for field in arrow_type]
        return pa.StructArray.from_arrays(columns, fields=list(arrow_type))

    @F.arrow_udf(struct_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, length in _iter_slices(batch):
                yield to_struct_array(compute(batch.slice(start, length)))

    # Nondeterministic, so the optimizer does not inline the UDF in a later filter and run it twice.
    computed = compute_udf.asNondeterministic()(
        text_or_empty() if source is None else source
    )
    temp_col = temp_column_name(docs, "computed")
    fields = {field: F.col(temp_col)[field] for field in struct_type.names}
    return (
        _repartition_if_small(docs)
        .withColumn(temp_col, computed)
        .withColumns(fields)
        .drop(temp_col)
    )


def summarize_texts(
    docs: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    *columns: Column,
) -> DataFrame:
    """Apply ``summarize`` to each partition of documents, for example to compute partial counts.

    ``summarize`` receives batches of ``text`` and ``columns``, each with about 1 MB of text.
    """

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        return summarize(
            b.slice(*span) for b in batches for span in _iter_slices(b["text"])
        )

    texts = _repartition_if_small(docs).select(text_or_empty().alias("text"), *columns)
    return texts.mapInArrow(summarize_partition, schema)


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` to the shared directory and count its rows in the same job."""
    metrics = ObservedMetrics(df, n="count(*)")
    return materialize(metrics.frame), metrics.totals()["n"]


def create_iteration_table(spark: SparkSession) -> OutputTable:
    """Create a table in the shared directory for the intermediate state of an iterative algorithm.

    A written table has accurate size statistics. A checkpoint keeps its plan's size estimate, which
    joins multiply on every iteration until planning takes longer than execution.
    """
    return OutputTable(
        Location(spark, f"{get_shared_dir(spark)}/loops/{unique_name()}")
    )


def with_join_hint(numeric_df: DataFrame, count: int) -> DataFrame:
    """Hint a broadcast join if up to ``count`` numeric rows fit, and a shuffle join otherwise."""
    return hint_by_size(
        numeric_df,
        count * (_NUMBER_BYTES * len(numeric_df.columns) + _HASH_ENTRY_BYTES),
    )


def materialize_lookup(numeric_df: DataFrame) -> DataFrame:
    """Materialize a lookup table and apply ``with_join_hint`` for a join to a large or skewed one.

    If a shuffle is needed, it starts from a plain scan, so adaptive execution can split hot keys.
    """
    return with_join_hint(*materialize_and_count(numeric_df))


def filter_by_ids(docs: DataFrame, ids: DataFrame, *, listed: bool = True) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``, or all others if ``listed=False``.

    Ids are packed into 64-bit bitmap words, so large sets can be broadcast if they are dense.
    Above the broadcast limit, the documents are shuffled once.
    """
    word_col = temp_column_name(docs, "listed")
    bits_col = temp_column_name(docs, "bits")
    word_expr = "shiftright(bigint(doc_id), 6)"
    bit_expr = "shiftleft(1L, int(doc_id & 63))"
    by_word = ids.groupBy(F.expr(word_expr).alias(word_col))
    id_bitmap = by_word.agg(F.expr(f"bit_or({bit_expr}) AS {bits_col}"))
    is_listed = F.expr(f"{word_expr} = {word_col} AND {bits_col} & {bit_expr} != 0")
    return docs.join(
        materialize_lookup(id_bitmap), is_listed, "left_semi" if listed else "left_anti"
    )


def get_texts_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for the documents whose ``doc_id`` is in ``ids``."""
    return filter_by_ids(docs.select("doc_id", text_or_empty().alias("text")), ids)


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents kept by ``decisions``, which has ``doc_id`` and ``kept`` for every row.

    Rows with a null id are retained. Rows that share an id are retained if any of them is kept,
    and are deduplicated by text.
    """
    by_id = decisions.where("doc_id IS NOT NULL").groupBy("doc_id")
    flagged_ids = by_id.agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    metrics = ObservedMetrics(
        flagged_ids.where("NOT kept OR n > 1"), repeated="count_if(kept)"
    )
    flagged_ids = materialize(metrics.frame)
    kept_docs = filter_by_ids(docs, flagged_ids, listed=False)
    if metrics.totals()["repeated"]:
        kept_docs = kept_docs.union(
            filter_by_ids(docs, flagged_ids.where("kept")).dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return kept_docs


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Only 0 and 1 are valid, and conflicts resolve to 1."""
    int_labels = labels.select("doc_id", F.col(column).cast("int").alias("label"))
    valid_labels = int_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def _repartition_if_small(docs: DataFrame) -> DataFrame:
    return spread(docs) if estimated_bytes(docs) < _SMALL_INPUT_BYTES else docs


def _iter_slices(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield ``(start, length)`` for slices of texts or lists small enough to process at once."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    for row_idx in batch_by_cost(
        length_fn(values).to_numpy() + _ROW_OVERHEAD_BYTES, _SLICE_BYTES
    ):
        yield row_idx[0], len(row_idx)
        # Otherwise the allocator retains freed pages for as long as the worker is reused.
        pa.default_memory_pool().release_unused()
