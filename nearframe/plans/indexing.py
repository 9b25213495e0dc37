"""Jobs that build, query and tune the approximate nearest neighbor (ANN) index.

ANN searches report exact distances and always fill ``k`` results; only candidate selection is
approximate. Jobs with the same ``out_dir`` share their centroids, tuned settings and index. A job
that modifies the index writes a separate version, so the jobs can run in any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearframe import defaults
from nearframe.functions.loads import feed_sequence_number
from nearframe.functions.vectors import is_valid_vector
from nearframe.operators import diversity, tuning
from nearframe.operators.cells import describe_cells, train_centroids
from nearframe.operators.changes import RECORD_KEYS
from nearframe.operators.filters import get_top_filter_keys
from nearframe.operators.ingest import given_id
from nearframe.operators.migration import validate_records
from nearframe.operators.options import validate_vector_queries, with_defaults
from nearframe.operators.related import as_own_queries, without_self
from nearframe.operators.sizing import broadcast_if_small, collection_names
from nearframe.plans.retrieving import answer_logged_calls
from nearframe.plans.searching import NUM_FILTER_COLUMNS
from nearframe.plans.workspace import Workspace
from nearframe.retriever import Retriever
from nearframe.sources.index import CellIndex
from nearframe.sources.outputs import OutputTable
from nearframe.sources.tables import DIMENSION

GRAPH_NEIGHBORS = 10
RECALL_DEPTH = 10
RECALL_EF_SEARCH_VALUES = (10, 40, 160)


def train_index_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save about ``sqrt(n)`` centroids per collection, with cell sizes and errors."""
    workspace = Workspace(spark, data_dir, out_dir)
    vectors = workspace.records().filter(is_valid_vector("embedding", DIMENSION))
    cells = describe_cells(vectors, train_centroids(vectors, DIMENSION), DIMENSION)
    source_fingerprint = F.lit(workspace.fingerprint("stored_records"))
    cells = workspace.publish(
        "centroids", cells.withColumn("source", source_fingerprint)
    )
    return cells.select(
        "collection_name", "cell", "centroid", "records", "squared_error"
    )


def build_ann_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save the index, and return the cell of every record with a valid vector."""
    workspace = Workspace(spark, data_dir, out_dir)
    workspace.set_aside(
        "records", validate_records(workspace.records(), DIMENSION).rejected
    )
    return workspace.index().members().select(*RECORD_KEYS, "cell")


def ann_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ANN search with each query's ``ef_search``, falling back to the collection setting."""
    workspace = Workspace(spark, data_dir, out_dir)
    view = workspace.indexed_view(settings=workspace.table("vector_collections"))
    queries = workspace.calls("vector_queries", "embedding", "k", "ef_search")
    hits = view.similarity_search(queries, metric="l2", columns=())
    return hits.select("query_id", "rank", *RECORD_KEYS, "distance", "score")


def ann_search_by_collection_metric(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ANN search with each collection's metric, using tuned settings if available."""
    workspace = Workspace(spark, data_dir, out_dir)
    view = workspace.indexed_view(tuned=True, settings=workspace.search_settings())
    queries = workspace.calls("vector_queries", "embedding", "k", "ef_search")
    hits = view.similarity_search(queries, columns=())
    return hits.select("query_id", "rank", *RECORD_KEYS, "metric", "distance", "score")


def ann_retrieve_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every retriever call against the index, using its collection's metric.

    ``ef_search`` is resolved from the call, then its profile, then its collection.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    view = workspace.indexed_view(
        tuned=True, model=workspace.model, settings=workspace.search_settings()
    )
    return answer_logged_calls(workspace, view)


def indexed_retriever_with_adds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add documents to an indexed retriever and then run text queries, in weekly batches.

    Weeks run from Monday to Sunday in UTC. Each week's documents are indexed incrementally from
    their own files, so queries see them immediately. ``id`` is null for generated ids, ``doc_no``
    is null for pre-existing records, and ``metric_value`` is the distance or the similarity.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    retriever = Retriever(
        model=workspace.model,
        path=workspace.copied_store().files.location.path,
        collections=workspace.table("vector_collections").drop("drop_old"),
        approximate=True,
    )
    documents = workspace.table("incoming_documents").selectExpr(
        "*", _week_start_expr("sent_at")
    )
    queries = workspace.calls(
        "text_queries", "query_text", "k", "ef_search", _week_start_expr("asked_at")
    )
    weeks = documents.select("week").union(queries.select("week")).distinct().collect()

    output_table = OutputTable(workspace.out / "answers")
    for batch_id, (week,) in enumerate(sorted(weeks) or [(0,)]):
        if not output_table.has(batch_id):
            in_week = F.col("week") == week
            retriever.store.add_documents(
                documents.filter(in_week), load=f"week-{week}"
            )
            hits = retriever.search_with_scores(
                queries.filter(in_week), ["id_generated"]
            )
            metric_value = F.expr("IF(metric = 'l2', distance, score) AS metric_value")
            id_cols = given_id().alias("id"), feed_sequence_number().alias("doc_no")
            output_table.write(
                hits.select("query_id", "rank", "metric", *id_cols, metric_value),
                batch_id,
            )
    return output_table.read_all().drop("batch")


def ann_search_filtered(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ANN search with each query's metadata filter; selective filters widen the search."""
    workspace = Workspace(spark, data_dir, out_dir)
    validated = validate_vector_queries(
        workspace.table("vector_queries"), DIMENSION, filtered=True
    )
    workspace.set_aside("queries", validated.rejected)
    queries = workspace.calls(
        "vector_queries", "embedding", "k", "ef_search", "metadata_filter"
    )
    hits = workspace.index().search(queries)
    return hits.select("query_id", "rank", *RECORD_KEYS, "distance")


def ann_search_filtered_on_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Like ``ann_search_filtered``, with the most-used filter keys stored as index columns."""
    workspace = Workspace(spark, data_dir, out_dir)
    queries = workspace.calls(
        "vector_queries", "embedding", "k", "ef_search", "metadata_filter"
    )
    store = workspace.copied_store(
        filter_keys=get_top_filter_keys(queries, NUM_FILTER_COLUMNS)
    )
    return (
        store.index()
        .search(queries)
        .select("query_id", "rank", *RECORD_KEYS, "distance")
    )


def ann_mmr(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fetch ANN candidates, apply exact maximal marginal relevance, and return all candidates."""
    workspace = Workspace(spark, data_dir, out_dir)
    queries = with_defaults(
        workspace.calls(
            "vector_queries", "embedding", "k", "fetch_k", "lambda_mult", "ef_search"
        ),
        k=defaults.K,
        fetch_k=defaults.FETCH_K,
        lambda_mult=defaults.LAMBDA_MULT,
    )
    view = workspace.indexed_view()
    candidates = view.find(
        diversity.to_candidate_queries(queries), fetch=["embedding"], with_cosine=True
    )
    selection = diversity.select_diverse(candidates)
    return selection.select("query_id", "candidate_rank", "id", "distance", "pick_rank")


def ann_recall_by_breadth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each query's recall@10 against exact search at three ``ef_search`` values.

    Also writes the mean recall per collection and ``ef_search`` value.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    queries = workspace.calls("vector_queries", "embedding", f"{RECALL_DEPTH} AS k")
    exact_hits = workspace.view().find(queries)
    ann_hits = workspace.index().search(
        tuning.expand_ef_search_trials(queries, RECALL_EF_SEARCH_VALUES)
    )
    recalls = workspace.publish(
        "recall_per_query", tuning.recall_per_trial(ann_hits, exact_hits)
    )
    grouped = recalls.groupBy("collection_name", "ef_search")
    workspace.publish(
        "recall_per_collection", grouped.agg(F.expr("avg(recall) AS mean_recall"))
    )
    return recalls.select(
        "query_id", "ef_search", "wanted", "exact_radius", "found_ids", "recall"
    )


def ann_search_after_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the stored records, apply the change feed to the saved index, and search it.

    Upserts are assigned to existing cells; only collections that start empty are trained.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    queries = workspace.calls("vector_queries", "embedding", "k", "ef_search")
    hits = _index_after_changes(workspace).search(queries)
    return hits.select(
        "query_id", "rank", "id", feed_sequence_number().alias("change_no"), "distance"
    )


def index_health_after_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to the index and report index health metrics per collection."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.publish("index_health", _index_after_changes(workspace).health())


def retrain_outgrown_indexes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to the indexes and retrain those that now need more cells.

    The target for ``n`` vectors is ``ceil(sqrt(n))`` cells. Collections that need no more keep
    their cells and files. Returns each remaining vector's ``cell`` and its ``old_cell``, which is
    null for upserted vectors.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    updated_index = _index_after_changes(workspace)
    version = f"{updated_index.version}-retrained"
    if not (index := updated_index.branch(version)).exists:
        to_retrain = updated_index.health().filter(
            "ceil(sqrt(records)) > ceil(sqrt(trained_on))"
        )
        index.retrain(collection_names(to_retrain))

    reopened = updated_index.branch(version)
    join_keys = ["collection_name", "seq"]
    training_info = (
        reopened.centroids().filter("cell = 0").select("collection_name", "trained_in")
    )
    return (
        reopened.members()
        .join(broadcast_if_small(training_info), "collection_name")
        .join(
            workspace.index().members().selectExpr(*join_keys, "cell AS old_cell"),
            join_keys,
            "left",
        )
        .withColumn("change_no", feed_sequence_number())
        .selectExpr(
            *RECORD_KEYS, "change_no", "trained_in > 0 AS retrained", "old_cell", "cell"
        )
    )


def ann_neighbor_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each record's 10 approximate nearest neighbors, probing only nearby cells."""
    workspace = Workspace(spark, data_dir, out_dir)
    index = workspace.index()
    hits = index.search(as_own_queries(index.members(), GRAPH_NEIGHBORS))
    return workspace.publish("related_documents", without_self(hits))


def tune_search_breadth(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: float = tuning.RECALL_TARGET,
) -> DataFrame:
    """Save each collection's cheapest cell density and ``ef_search`` that meet the recall target.

    Settings are evaluated on the collection's own query log, and cost is the mean number of vector
    comparisons per query. Collections without records or queries keep their settings.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    settings = workspace.table("vector_collections")
    queries = workspace.calls("vector_queries", "embedding", "k")
    trials = tuning.evaluate_settings(
        queries, workspace.records(), settings, DIMENSION, target
    )
    best_settings = tuning.choose_settings(
        workspace.publish("trials", trials), settings, target
    )
    return workspace.publish("search_settings", best_settings)


def _week_start_expr(timestamp_col: str) -> str:
    """Return SQL that truncates a timestamp to the start of its UTC week, in epoch microseconds.

    The three-day offset aligns weeks to Monday, since the Unix epoch was a Thursday.
    """
    micros_expr = f"unix_micros({timestamp_col})"
    micros_per_day = 86_400_000_000
    return f"{micros_expr} - pmod({micros_expr} + {3 * micros_per_day}, {7 * micros_per_day}) AS week"


def _index_after_changes(workspace: Workspace) -> CellIndex:
    base_index = workspace.index()
    updated_index = base_index.branch(
        f"{base_index.version}-after-{workspace.fingerprint('record_changes')}"
    )
    if not updated_index.exists:
        _, changes = workspace.records_and_changes()
        workspace.set_aside("changes", changes.rejected)
        updated_index.apply(changes.accepted)
    return updated_index
