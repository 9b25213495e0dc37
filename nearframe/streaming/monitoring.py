"""Streaming jobs that maintain a result table. Each micro-batch updates the previous snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearframe import defaults
from nearframe.operators.changes import RECORD_KEYS
from nearframe.operators.nearest import nearest
from nearframe.operators.options import with_defaults
from nearframe.operators.sizing import broadcast_if_small
from nearframe.operators.skew import rank_within
from nearframe.retriever import ViewProvider
from nearframe.session import materialize
from nearframe.store import VectorStore
from nearframe.streaming.ingest import commit_change_batch
from nearframe.streaming.runner import StreamRun
from nearframe.streaming.serving import deduplicate_queries

_RESULT_COLUMNS = ["collection_name", "query_id", "k", "rank", "id", "seq", "distance"]
_MEAN_SCORE_SQL = "try_divide(sum(total_best_score), sum(queries - unanswered))"
_UTC_DATE_SQL = "date_from_unix_date(int(floor(unix_seconds(asked_at) / 86400)))"


def maintain_standing_queries(
    change_feed: DataFrame, queries: DataFrame, store: VectorStore, run: StreamRun
) -> StreamingQuery:
    """Apply a change feed's upserts and maintain exact hits for ``queries`` in the run's ``results``.

    The stream must be the store's only writer.
    """
    queries = materialize(
        with_defaults(queries, k=defaults.K).select(*_RESULT_COLUMNS[:3], "embedding")
    )
    results = run.output("results")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if results.has(batch_id):
            return
        upserts = batch_df.filter("op = 'upsert'")
        commit_change_batch(upserts, batch_id, store, run)
        previous_hits = results.read_latest()
        if previous_hits is None:
            hits = nearest(queries, store.records(), store.dimension)
        else:
            hits = refresh_hits(
                previous_hits, queries, store.records(), upserts, store.dimension
            )
        results.write(hits.select(*_RESULT_COLUMNS), batch_id)
        results.retire(run.batches_kept)

    return run.start(change_feed, process_batch)


def refresh_hits(
    previous_hits: DataFrame,
    queries: DataFrame,
    records: DataFrame,
    changed_ids: DataFrame,
    dimension: int,
) -> DataFrame:
    """Incrementally compute the exact hits on ``records`` after ``changed_ids`` were written.

    If none of a query's previous hits changed, they are reused and re-ranked against only the
    changed records. Only the remaining queries search their whole collection again.
    """
    changed_ids = broadcast_if_small(changed_ids.select(*RECORD_KEYS).distinct())
    stale_queries = broadcast_if_small(
        previous_hits.join(changed_ids, RECORD_KEYS).select("query_id").distinct()
    )
    changed_records = materialize(
        records.join(changed_ids, RECORD_KEYS).select(*RECORD_KEYS, "seq", "embedding")
    )
    recomputed_hits = nearest(
        queries.join(stale_queries, "query_id", "left_semi"), records, dimension
    )
    incremental_hits = nearest(
        queries.join(stale_queries, "query_id", "left_anti"), changed_records, dimension
    )
    retained_hits = previous_hits.join(stale_queries, "query_id", "left_anti")
    candidates = retained_hits.unionByName(
        recomputed_hits.unionByName(incremental_hits).select(*_RESULT_COLUMNS)
    )
    return rank_within(candidates, ["query_id"], ["distance", "seq"])


def monitor_search_health(
    queries: DataFrame, store: ViewProvider, run: StreamRun
) -> StreamingQuery:
    """Maintain search quality metrics for text queries in the run's ``daily`` table.

    There is one row per collection and UTC day. Late queries are counted by event time.
    """
    daily = run.output("daily")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if daily.has(batch_id):
            return
        text_queries = batch_df.select("query_id", "collection_name", "query_text")
        top_scores = (
            store.view()
            .similarity_search(text_queries, k=1, columns=())
            .select("query_id", "score")
        )
        metrics = batch_df.join(top_scores, "query_id", "left").selectExpr(
            "collection_name",
            f"{_UTC_DATE_SQL} AS asked_on",
            "1L AS queries",
            "bigint(score IS NULL) AS unanswered",
            "score AS total_best_score",
            "score AS min_best_score",
        )
        if (previous := daily.read_latest()) is not None:
            metrics = metrics.union(previous.select(*metrics.columns))
        totals = metrics.groupBy("collection_name", "asked_on").agg(
            *(
                F.sum(name).alias(name)
                for name in ("queries", "unanswered", "total_best_score")
            ),
            F.expr(f"{_MEAN_SCORE_SQL} AS mean_best_score"),
            F.expr("min(min_best_score) AS min_best_score"),
        )
        daily.write(totals, batch_id)
        daily.retire(run.batches_kept)

    return run.start_logged(deduplicate_queries(queries, run), process_batch)
