"""Column expressions for vectors. Columns are passed by name."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(column: str, dimension: int) -> Column:
    """Check that the vector has exactly ``dimension`` values, all finite. Never returns null."""
    # Avoid higher-order functions to stay within whole-stage codegen: array_max orders NaN above
    # infinity, and array_contains returns null when the array contains a null.
    return F.expr(f"""coalesce(
            size({column}) = {dimension}
            AND array_max({column}) < float('inf')
            AND NOT array_contains({column}, float('-inf')),
            false)""")


def invalid_vector_reason(column: str, dimension: int) -> Column:
    """Return why a vector is invalid (``missing``, ``wrong_length``, ``not_finite``), or null."""
    return (
        F.when(F.isnull(column), "missing")
        .when(F.size(column) != dimension, "wrong_length")
        .when(~is_valid_vector(column, dimension), "not_finite")
    )


def count_non_finite(column: str) -> Column:
    """Count the null, NaN and infinite elements. Returns null for a null vector."""
    return F.expr(
        f"array_size(filter({column}, x -> x IS NULL OR abs(x) >= float('inf')))"
    )


def euclidean_distance(left: str, right: str) -> Column:
    """Compute the Euclidean distance between two vectors in double precision."""
    return F.expr(f"""sqrt(aggregate(
            zip_with({left}, {right}, (x, y) -> double(x) - double(y)),
            0D, (total, gap) -> total + gap * gap))""")


def dot_product(left: str, right: str) -> Column:
    """Compute the dot product of two vectors in double precision."""
    products = f"zip_with({left}, {right}, (x, y) -> double(x) * double(y))"
    return F.expr(f"aggregate({products}, 0D, (total, product) -> total + product)")


def cosine_similarity(left: str, right: str) -> Column:
    """Compute the cosine similarity of two vectors, or 0 if either is a zero vector."""
    norm_product = F.sqrt(dot_product(left, left)) * F.sqrt(dot_product(right, right))
    return F.coalesce(F.try_divide(dot_product(left, right), norm_product), F.lit(0.0))


def metric_distance(left: str, right: str) -> Column:
    """Compute the distance for the row's ``metric``; ``ip`` and ``cosine`` negate the similarity."""
    return (
        F.when(F.expr("metric = 'l2'"), euclidean_distance(left, right))
        .when(F.expr("metric = 'ip'"), 0.0 - dot_product(left, right))
        .otherwise(0.0 - cosine_similarity(left, right))
    )


def mean_vector(column: str, dimension: int) -> Column:
    """Aggregate vectors to their element-wise mean in double precision, with map-side combine."""
    means = ", ".join(f"sum({column}[{axis}]) / count(*)" for axis in range(dimension))
    return F.expr(f"array({means})")


def relevance_score(distance: str = "distance") -> Column:
    """Convert a distance to an unclipped score: 1 for equal vectors, 0 for orthonormal ones."""
    return F.expr(f"1D - {distance} / sqrt(2D)")


def score_to_distance(score: float) -> float:
    """Convert a score back to a distance. Inverse of ``relevance_score``."""
    return (1.0 - score) * math.sqrt(2.0)
