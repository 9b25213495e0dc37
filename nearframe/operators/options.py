"""Search option resolution. The order of precedence is call, profile, collection, default."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearframe import defaults
from nearframe.functions.metadata import is_json_object
from nearframe.functions.vectors import invalid_vector_reason
from nearframe.operators.screening import ValidationResult, screen

OPTION_TYPES = {
    "search_type": "string",
    "k": "int",
    "fetch_k": "int",
    "lambda_mult": "double",
    "ef_search": "int",
    "metadata_filter": "string",
}


def with_defaults(calls: DataFrame, **fallbacks: Any) -> DataFrame:
    """Fill each named option with its fallback where the column is missing, null or not finite."""
    option_cols = {}
    for name, value in fallbacks.items():
        existing = [_option_or_null(name)] if name in calls.columns else []
        option_cols[name] = F.coalesce(*existing, F.lit(value).cast(OPTION_TYPES[name]))
    return calls.withColumns(option_cols)


def validate_metric(metric: str) -> str:
    """Return ``metric`` if it is supported, otherwise raise ``ValueError``."""
    if metric not in defaults.METRICS:
        raise ValueError(
            f"Unknown metric {metric!r}; choose one of {defaults.METRICS}."
        )
    return metric


def with_metric(queries: DataFrame, metric: str | Column) -> DataFrame:
    """Add the ``metric`` column.

    An unknown metric name raises an error. For a column, rows with an unknown metric are dropped.
    """
    if isinstance(metric, Column):
        return queries.withColumn("metric", metric).filter(
            f"metric IN {defaults.METRICS}"
        )
    return queries.withColumn("metric", F.lit(validate_metric(metric)))


def with_collection_metric(queries: DataFrame, settings: DataFrame) -> DataFrame:
    """Add the ``metric`` that each query's collection was created with."""
    metrics = settings.select("collection_name", "metric")
    return queries.join(metrics, "collection_name", "left").fillna(
        {"metric": defaults.METRIC}
    )


def with_ef_search(queries: DataFrame, settings: DataFrame) -> DataFrame:
    """Resolve ``ef_search`` and add its ``origin``: ``call``, ``collection`` or ``default``."""
    presets = settings.selectExpr("collection_name", "ef_search AS preset")
    origin_expr = "nvl2(ef_search, 'call', nvl2(preset, 'collection', 'default'))"
    ef_search_expr = f"coalesce(ef_search, preset, {defaults.EF_SEARCH})"
    return (
        with_defaults(queries, ef_search=None)
        .join(presets, "collection_name", "left")
        .withColumns(
            {"origin": F.expr(origin_expr), "ef_search": F.expr(ef_search_expr)}
        )
        .drop("preset")
    )


def effective_ef_search(limit_col: str = "k") -> Column:
    """Return ``ef_search``, raised to at least the number of requested results."""
    return F.greatest("ef_search", limit_col)


def validate_vector_queries(
    queries: DataFrame, dimension: int, *, filtered: bool = False
) -> ValidationResult:
    """Reject queries with an invalid vector or, if ``filtered``, an invalid metadata filter."""
    reason = F.concat(F.lit("vector_"), invalid_vector_reason("embedding", dimension))
    if filtered:
        is_invalid_filter = F.isnotnull("metadata_filter") & ~is_json_object(
            "metadata_filter"
        )
        reason = F.coalesce(reason, F.when(is_invalid_filter, "bad_filter"))
    return screen(queries, reason, "query_id")


def resolve_retriever_calls(
    calls: DataFrame, profiles: DataFrame | None, **fallbacks: Any
) -> DataFrame:
    """Merge each call's options with those of its ``profile_name`` and add a ``status`` column.

    The status is ``ok`` or the reason the call cannot run: ``unknown_profile``,
    ``bad_search_type``, ``missing_filter``, ``bad_filter`` or ``missing_text``.
    """
    calls = with_defaults(calls, **dict.fromkeys(OPTION_TYPES))
    is_unknown_profile = F.lit(False)
    if profiles is not None:
        profile_df = with_defaults(profiles, **dict.fromkeys(OPTION_TYPES))
        profile_df = profile_df.selectExpr(
            "profile_name", f"struct({', '.join(OPTION_TYPES)}) AS profile"
        )
        calls = calls.join(profile_df, "profile_name", "left").withColumns(
            {name: F.expr(f"coalesce({name}, profile.{name})") for name in OPTION_TYPES}
        )
        is_unknown_profile = F.expr("profile_name IS NOT NULL AND profile IS NULL")
    status = (
        F.when(is_unknown_profile, "unknown_profile")
        .when(F.expr(f"search_type NOT IN {defaults.SEARCH_TYPES}"), "bad_search_type")
        .when(
            F.expr("search_type != 'filter'"),
            F.expr("nvl2(query_text, 'ok', 'missing_text')"),
        )
        .when(F.isnull("metadata_filter"), "missing_filter")
        .when(is_json_object("metadata_filter"), "ok")
        .otherwise("bad_filter")
    )
    resolved = with_defaults(calls, **{**defaults.RETRIEVER_OPTIONS, **fallbacks})
    return resolved.withColumn("status", status).drop("profile")


def _option_or_null(name: str) -> Column:
    finite_expr = f"IF(abs({name}) < double('inf'), {name}, NULL)"
    return F.expr(finite_expr if OPTION_TYPES[name] == "double" else name)
