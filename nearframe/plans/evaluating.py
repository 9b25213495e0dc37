"""Jobs that evaluate search quality."""

from pyspark.sql import DataFrame, SparkSession

from nearframe.functions.vectors import is_valid_vector
from nearframe.operators import evaluation
from nearframe.operators.calibration import fit_logistic, build_labeled_examples
from nearframe.operators.embedding import embed_documents, embed_nonzero_queries
from nearframe.operators.sizing import spread
from nearframe.plans.workspace import Workspace
from nearframe.sources.tables import DIMENSION
from nearframe.view import StoreView

QUALITY_DEPTH = 10


def record_hit_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the query log and count how often each record is retrieved."""
    workspace = Workspace(spark, data_dir, out_dir)
    queries = workspace.calls("vector_queries", "embedding", "k", "asked_at")
    return evaluation.count_hits_per_record(
        workspace.records(), workspace.view().similarity_search(queries, columns=())
    )


def retrieval_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute top-10 ranking metrics for each query that has a record labeled as relevant."""
    workspace = Workspace(spark, data_dir, out_dir)
    queries = workspace.calls("vector_queries", "embedding")
    labels = workspace.table("relevance_labels").filter("grade >= 1")
    max_grades = evaluation.get_max_grades(labels)
    labeled_queries = queries.join(labels.select("query_id").distinct(), "query_id")
    hits = workspace.view().similarity_search(
        labeled_queries, QUALITY_DEPTH, columns=()
    )
    metrics = evaluation.compute_ranking_metrics(max_grades, hits, QUALITY_DEPTH)
    return metrics.join(queries, "query_id", "left_semi")


def reembed_result_overlap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each text query's top 4 results before and after re-embedding the records."""
    workspace = Workspace(spark, data_dir, out_dir)
    queries = embed_nonzero_queries(
        workspace.calls("text_queries", "query_text"), workspace.model
    )
    valid_records = spread(
        workspace.records().filter(is_valid_vector("embedding", DIMENSION))
    )
    reembedded_view = StoreView(
        embed_documents(valid_records, workspace.model), DIMENSION
    )
    return evaluation.compute_result_overlap(
        workspace.view().similarity_search(queries, columns=()),
        reembedded_view.similarity_search(queries, columns=()),
    )


def calibrate_relevance_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a per-collection logistic regression of relevance labels on relevance score."""
    workspace = Workspace(spark, data_dir, out_dir)
    queries = workspace.calls("vector_queries", "embedding")
    examples = build_labeled_examples(
        workspace.table("relevance_labels"), queries, workspace.records(), DIMENSION
    )
    return workspace.publish("score_calibration", fit_logistic(examples))
