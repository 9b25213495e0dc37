"""Maximal marginal relevance (MMR) reranking for diverse results (Carbonell and Goldstein, 1998)."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearframe import defaults
from nearframe.functions.arrays import rowwise_dot, runs, to_matrix, normalize_rows
from nearframe.operators.nearest import nearest

# Candidates within this tolerance of the best score are tied, and the earliest one is selected.
TIE_TOLERANCE = 1e-9

_QUERY_KEYS = ("collection_name", "query_id")
_SELECTION_FIELDS = "lambda_mult double, pick_rank int, overlap double"


def to_candidate_queries(queries: DataFrame) -> DataFrame:
    """Build the k-NN queries that fetch ``fetch_k`` candidates, keeping ``k`` as ``picks``."""
    return (
        queries.filter("k >= 1")
        .withColumnRenamed("k", "picks")
        .withColumnRenamed("fetch_k", "k")
    )


def rerank_mmr(candidates: DataFrame) -> DataFrame:
    """Apply MMR to the hits of ``to_candidate_queries`` and rank the results in selection order.

    ``candidate_rank`` holds each result's original rank by distance.
    """
    return selection_to_hits(select_diverse(candidates))


def select_diverse(candidates: DataFrame, weights: Sequence[float] = ()) -> DataFrame:
    """Select up to ``picks`` candidates per query and add their ``pick_rank`` (null if unselected).

    The candidate with the highest cosine similarity to the query is selected first. Each later
    selection maximizes
    ``lambda_mult * query similarity - (1 - lambda_mult) * max similarity to a selected candidate``.
    ``overlap`` is the sum of a selected candidate's similarities to those selected before it.

    Args:
        candidates: Ranked hits with their ``cosine`` to the query and the record's ``embedding``.
            All candidates of a query are processed in one task; ``fetch_k`` bounds their number.
        weights: If given, run the selection once per value, overriding each query's ``lambda_mult``.
    """
    passthrough_schema = candidates.drop("embedding", "lambda_mult").schema

    def select_in_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_queries(batches):
            unit_vectors = normalize_rows(to_matrix(batch["embedding"]))
            weight_overrides = [np.full(len(batch), weight) for weight in weights]
            for weight in weight_overrides or [np.asarray(batch["lambda_mult"])]:
                pick_rank, overlap = _greedy_mmr_select(batch, unit_vectors, weight)
                yield (
                    batch.select(passthrough_schema.names)
                    .append_column("lambda_mult", pa.array(weight))
                    .append_column(
                        "pick_rank", pa.array(pick_rank, mask=pick_rank == 0)
                    )
                    .append_column("overlap", pa.array(overlap))
                )

    return (
        candidates.repartition(*_QUERY_KEYS)
        .sortWithinPartitions(*_QUERY_KEYS, "rank")
        .mapInArrow(
            select_in_partition,
            StructType([*passthrough_schema, *StructType.fromDDL(_SELECTION_FIELDS)]),
        )
        .withColumnRenamed("rank", "candidate_rank")
    )


def selection_to_hits(selection: DataFrame) -> DataFrame:
    """Filter the output of ``select_diverse`` to the selected hits, ranked in selection order."""
    return selection.filter("pick_rank IS NOT NULL").withColumnRenamed(
        "pick_rank", "rank"
    )


def lambda_sweep(
    queries: DataFrame,
    records: DataFrame,
    dimension: int,
    lambda_percents: Sequence[int],
) -> DataFrame:
    """Compute the mean relevance and redundancy of MMR results per collection and lambda value.

    Uses the default ``k`` and ``fetch_k``. Candidates are fetched once and reused for all values.
    """
    candidate_queries = queries.selectExpr(
        *_QUERY_KEYS, "embedding", f"{defaults.FETCH_K} AS k", f"{defaults.K} AS picks"
    )
    hits = nearest(
        candidate_queries,
        records,
        dimension,
        carry=(),
        fetch=["embedding"],
        with_cosine=True,
    )
    candidates = hits.select(*_QUERY_KEYS, "picks", "rank", "cosine", "embedding")
    return (
        selection_to_hits(
            select_diverse(candidates, [percent / 100 for percent in lambda_percents])
        )
        .withColumn("lambda_percent", F.expr("int(round(100 * lambda_mult))"))
        .groupBy("collection_name", "lambda_percent")
        .agg(
            F.expr("count_if(rank = 1) AS queries"),
            F.expr("avg(cosine) AS mean_relevance"),
            F.expr("try_divide(sum(overlap), sum(rank - 1)) AS mean_redundancy"),
        )
    )


def _align_batches_to_queries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rechunk sorted batches so that a query's candidates are never split across batches."""
    pending = []
    for batch in batches:
        starts = np.flatnonzero(np.asarray(batch["rank"]) == 1)
        if len(starts) and (pending or starts[-1]):
            yield pa.concat_batches([*pending, batch[: starts[-1]]])
            pending = [batch[starts[-1] :]]
        elif len(batch):
            pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def _greedy_mmr_select(
    candidates: pa.RecordBatch, unit_vectors: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorized greedy MMR on a batch of queries, selecting one candidate per query per step."""
    query_idx = np.cumsum(np.asarray(candidates["rank"]) == 1) - 1
    relevance = np.asarray(candidates["cosine"])
    num_picks = np.asarray(candidates["picks"])

    pick_rank = np.zeros(len(query_idx), dtype=np.int32)
    overlap = np.zeros(len(query_idx))
    redundancy = np.full(len(query_idx), -np.inf)
    last_selected = np.zeros(query_idx[-1] + 1, dtype=np.int64)
    remaining = np.arange(len(query_idx))
    scores = relevance
    step = 1
    while len(remaining):
        starts, lengths = runs(query_idx[remaining])
        best_scores = np.repeat(np.maximum.reduceat(scores, starts), lengths)
        tied = remaining[scores >= best_scores - TIE_TOLERANCE]
        selected = tied[runs(query_idx[tied])[0]]
        pick_rank[selected], last_selected[query_idx[selected]] = step, selected

        remaining = remaining[
            (pick_rank[remaining] == 0) & (num_picks[remaining] > step)
        ]
        similarity = rowwise_dot(
            unit_vectors[remaining], unit_vectors[last_selected[query_idx[remaining]]]
        )
        overlap[remaining] += similarity
        redundancy[remaining] = np.maximum(redundancy[remaining], similarity)
        scores = (
            weight[remaining] * relevance[remaining]
            - (1 - weight[remaining]) * redundancy[remaining]
        )
        step += 1
    return pick_rank, overlap
