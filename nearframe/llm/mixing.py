"""Mix sources to target weights using Poisson resampling, in pure Spark SQL.

A source's sampling rate is its target size divided by its current size. Each document's copy count
is Poisson-distributed with that mean and derived from a hash, so retries and reruns are
deterministic.

A null source is treated as its own source, and texts pass through unchanged whether null, empty or
long. Rows with the same ID and text get the same number of copies; a null ID is hashed like any
other value. Empty input produces empty output. Output columns overwrite input columns of the same
name.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearframe.llm.documents import temp_column_name
from nearframe.operators.sizing import hint_by_size
from nearframe.session import ObservedMetrics, materialize, get_shuffle_partitions

_COPIES_PER_RUN = 1024
_RATE_ROW_BYTES = 64


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    size: Column | None = None,
    total: float | None = None,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Return the resampled corpus in a random global order, with one row per copy.

    ``weights`` gives each source's relative weight and need not sum to 1. Unlisted sources are
    dropped, and the share of sources with no documents is redistributed to the others. Without
    ``weights``, each source is weighted by its size raised to ``exponent``: 1 keeps the current
    proportions and 0 makes them uniform.

    Source size is the document count, or the sum of ``size`` (e.g. a token count) if given.
    ``total`` is the expected output size and defaults to the input size.

    ``annotate`` adds the columns ``target_share``, ``repeat_rate``, ``copy`` (zero-based) and
    ``shuffle_key`` (the sort key).
    """
    rates, max_rate = _compute_sampling_rates(
        docs, weights, exponent, F.lit(1) if size is None else size, total
    )
    base_names = "source", "share", "rate", "copies", "first", "copy", "key"
    temp_cols = [temp_column_name(docs, base_name) for base_name in base_names]
    source_col, share_col, rate_col, count_col, start_col, copy_col, key_col = temp_cols
    joined_df = docs.join(
        rates.toDF(source_col, share_col, rate_col),
        F.col("source").eqNullSafe(F.col(source_col)),
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    uniform = F.shiftrightunsigned(doc_hash, 11) / float(2**53)
    sampled_df = joined_df.withColumn(
        count_col, poisson_quantile(F.col(rate_col), uniform)
    )

    # Generate copies in chunks so that a heavily upsampled document is spread across many tasks.
    chunk_starts = (
        f"IF({count_col} > 0, sequence(0L, {count_col} - 1, {_COPIES_PER_RUN}), NULL)"
    )
    chunks_df = sampled_df.withColumn(start_col, F.explode(F.expr(chunk_starts)))
    if max_rate > _COPIES_PER_RUN:
        chunks_df = chunks_df.repartition(
            get_shuffle_partitions(docs.sparkSession), doc_hash, start_col
        )
    copy_indices = F.expr(
        f"sequence({start_col}, least({start_col} + {_COPIES_PER_RUN}, {count_col}) - 1)"
    )
    mixed_df = chunks_df.withColumn(copy_col, F.explode(copy_indices)).withColumn(
        key_col, F.xxhash64(doc_hash, copy_col)
    )
    annotation_cols = {
        "target_share": share_col,
        "repeat_rate": rate_col,
        "copy": copy_col,
        "shuffle_key": key_col,
    }
    added_cols = {
        name: F.col(column) for name, column in annotation_cols.items() if annotate
    }
    return _sort_by_hash(mixed_df, key_col).withColumns(added_cols).drop(*temp_cols)


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``.

    Terms are computed in log space because the first one underflows for large means. The sum stops
    ten standard deviations above the mean, where the remaining tail is below double precision.
    """

    def make_state(count: Column, log_term: Column, prev_cumulative: Column) -> Column:
        cumulative = (prev_cumulative + F.exp(log_term)).alias("cumulative")
        return F.struct(count.alias("count"), log_term.alias("log_term"), cumulative)

    def accumulate(acc: Column, count: Column) -> Column:
        next_state = make_state(
            count, acc["log_term"] + F.log(mean / count), acc["cumulative"]
        )
        return F.when(acc["cumulative"] > probability, acc).otherwise(next_state)

    counts = F.sequence(F.lit(1).cast("long"), F.ceil(mean + 10 * F.sqrt(mean)) + 10)
    initial_state = make_state(F.lit(0).cast("long"), -mean, F.lit(0.0))
    return F.aggregate(counts, initial_state, accumulate, lambda acc: acc["count"])


def _sort_by_hash(df: DataFrame, hash_col: str) -> DataFrame:
    """Sort globally by a 64-bit hash column.

    Hashes are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = F.expr(
        f"int(shiftright((shiftright({hash_col}, 32) + {2**31}L) * {num_partitions}, 32))"
    )
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        hash_col
    )


def _compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    size: Column,
    total: float | None,
) -> tuple[DataFrame, float]:
    """Return a join-hinted table of each weighted source's share and rate, and the maximum rate."""
    sizes = (
        docs.groupBy("source")
        .agg(F.sum(size).cast("double").alias("size"))
        .filter("size > 0")
    )
    weight = F.pow("size", exponent) if weights is None else _source_weight(weights)
    metrics = ObservedMetrics(
        sizes.withColumn("weight", weight),
        size="sum(size)",
        weight="sum(weight)",
        density="max(weight / size)",
        bytes=f"sum(coalesce(octet_length(source), 0) + {_RATE_ROW_BYTES})",
    )
    sources = materialize(metrics.frame).filter("weight > 0")
    stats = metrics.totals()
    if stats["size"] and not stats["weight"]:
        raise ValueError("No source with documents has a positive weight.")
    total_weight = stats["weight"] or 1.0
    target_size = stats["size"] if total is None else total
    share = F.col("weight") / total_weight
    rates = sources.select(
        "source",
        share.alias("target_share"),
        (share * target_size / F.col("size")).alias("repeat_rate"),
    )
    return (
        hint_by_size(rates, stats["bytes"]),
        stats["density"] * target_size / total_weight,
    )


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)).cast("array<string>"),
        F.lit(list(named_weights.values())).cast("array<double>"),
    )
    null_source_weight = F.when(F.col("source").isNull(), float(weights.get(None, 0)))
    return F.coalesce(
        null_source_weight, F.try_element_at(weight_map, F.col("source")), F.lit(0.0)
    )
