"""Per-collection calibration of hit scores to relevance probabilities."""

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from nearframe.functions.vectors import (
    euclidean_distance,
    is_valid_vector,
    relevance_score,
)
from nearframe.operators.changes import RECORD_KEYS
from nearframe.operators.evaluation import get_max_grades
from nearframe.operators.sizing import collect_per_collection
from nearframe.session import materialize
from nearframe.sources.tables import create_local_df

# The L2 penalty makes the loss 1-strongly convex, so the gradient norm bounds the distance to
# the optimum.
_GRADIENT_TOLERANCE = 1e-4
_STEP_TOLERANCE = 1e-7
_MAX_PASSES = 500

_FIT_SCHEMA = """collection_name string, examples bigint, positives bigint,
    intercept double, slope double, loss double"""
_SUM_EXPRS = {
    "examples": "count(*)",
    "positives": "sum(positive)",
    "log_loss": "sum(greatest(wrong, 0D) + log1p(exp(-abs(wrong))))",
    "gradient": "array(sum(error), sum(error * score))",
    "hessian": "array(sum(weight), sum(weight * score), sum(weight * score * score))",
}


def build_labeled_examples(
    labels: DataFrame, queries: DataFrame, records: DataFrame, dimension: int
) -> DataFrame:
    """Return the ``score`` and 0/1 ``positive`` label of each labeled pair of valid vectors."""
    is_valid = is_valid_vector("embedding", dimension)
    query_vectors = queries.filter(is_valid).selectExpr(
        "query_id", "collection_name", "embedding AS asked"
    )
    return (
        get_max_grades(labels)
        .join(materialize(query_vectors), "query_id")
        .join(records.filter(is_valid), RECORD_KEYS)
        .withColumn("distance", euclidean_distance("asked", "embedding"))
        .withColumn("score", relevance_score())
        .selectExpr("collection_name", "score", "int(grade >= 1) AS positive")
    )


def fit_logistic(examples: DataFrame) -> DataFrame:
    """Fit the ``intercept`` and ``slope`` minimizing L2-regularized log ``loss`` per collection.

    All collections are fitted together using Newton's method. Each iteration is one aggregation
    over the examples that returns a fixed number of sums per collection, regardless of its size.
    """
    spark = examples.sparkSession
    examples = materialize(examples)
    states: dict[str, _FitState] = {}
    trials = examples.selectExpr("*", "0D AS intercept", "0D AS slope")
    for _ in range(_MAX_PASSES):
        for loss_terms in collect_per_collection(_aggregate_loss_terms(trials)):
            states.setdefault(loss_terms.collection_name, _FitState()).advance(
                loss_terms
            )
        pending = [
            state.next_trial(name)
            for name, state in states.items()
            if not state.converged
        ]
        if not pending:
            return create_local_df(
                spark, [state.report for state in states.values()], _FIT_SCHEMA
            )
        schema = "collection_name string, intercept double, slope double"
        trials = examples.join(
            create_local_df(spark, pending, schema), "collection_name"
        )
    raise RuntimeError(f"The calibration did not converge in {_MAX_PASSES} passes.")


@dataclass
class _FitState:
    """Optimizer state for one collection: the best coefficients so far and the trial step."""

    point: np.ndarray = field(default_factory=lambda: np.zeros(2))
    step: np.ndarray = field(default_factory=lambda: np.zeros(2))
    report: dict = field(default_factory=lambda: {"loss": np.inf})
    converged: bool = False

    def next_trial(self, collection_name: str) -> dict:
        intercept, slope = self.point + self.step
        return {
            "collection_name": collection_name,
            "intercept": intercept,
            "slope": slope,
        }

    def advance(self, loss_terms: Row) -> None:
        """Accept the trial step, or backtrack by halving it if the loss increased."""
        trial_point = self.point + self.step
        loss = loss_terms.log_loss + trial_point @ trial_point / 2
        if loss > self.report["loss"] * (1 + 1e-12):
            self.step = self.step / 2
            return
        self.report = {
            **loss_terms.asDict(),
            **self.next_trial(loss_terms.collection_name),
            "loss": loss,
        }
        gradient = np.array(loss_terms.gradient) + trial_point
        hessian = np.array([loss_terms.hessian[:2], loss_terms.hessian[1:]]) + np.eye(2)
        self.point, self.step = trial_point, -np.linalg.solve(hessian, gradient)
        self.converged = bool(
            np.linalg.norm(gradient) < _GRADIENT_TOLERANCE
            or np.all(np.abs(self.step) <= _STEP_TOLERANCE * np.abs(trial_point))
        )


def _aggregate_loss_terms(trials: DataFrame) -> DataFrame:
    # "wrong" is the log-odds of the incorrect class, and "miss" is the corresponding probability.
    return (
        trials.selectExpr(
            "*", "(1 - 2 * positive) * (intercept + slope * score) AS wrong"
        )
        .selectExpr("*", "1 / (1 + exp(-wrong)) AS miss")
        .selectExpr(
            "*", "(1 - 2 * positive) * miss AS error", "miss * (1 - miss) AS weight"
        )
        .groupBy("collection_name")
        .agg(
            *(F.expr(f"{sum_expr} AS {name}") for name, sum_expr in _SUM_EXPRS.items())
        )
    )
