"""Apply an ordered change feed without replaying it sequentially.

A change is either an *edit* of one id (``upsert``, ``delete``) or a *bulk delete* on a collection
(``delete_where``, or ``clear`` and ``drop``, which use the empty filter). The final state of an id
is determined by its latest edit, unless a later bulk delete matches that version. Both conditions
are computed as aggregates, so row order, duplicate deliveries and hot keys have no effect.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearframe.functions.metadata import (
    MATCH_ALL,
    filter_signature,
    is_json_object,
    coalesce_empty_object,
)
from nearframe.functions.vectors import invalid_vector_reason
from nearframe.operators.filters import FILTER_KEYS, matches
from nearframe.operators.masks import ROW_POSITION_COLUMNS, anti_join_with_mask
from nearframe.operators.screening import ValidationResult, screen
from nearframe.operators.sizing import broadcast_if_small, hint_by_size
from nearframe.operators.skew import get_latest_per_key, with_following_min
from nearframe.session import materialize

RECORD_KEYS = ["collection_name", "id"]
IS_EDIT = "op IN ('upsert', 'delete')"
IS_BULK_DELETE = "op IN ('delete_where', 'clear', 'drop')"

_MIN_TIMESTAMP = -(2**62)
_MAX_TIMESTAMP = 2**62


class ChangeEffects(NamedTuple):
    """The effects of a change feed on a set of records."""

    ended: DataFrame
    """The ``collection_name, id`` keys whose existing records are deleted or replaced."""

    added: DataFrame
    """The upserts that are still live after all changes, with the same columns as the records."""


def validate_changes(feed: DataFrame, dimension: int) -> ValidationResult:
    """Reject changes with an unknown ``op`` or with missing or invalid required fields."""
    vector_error = F.concat(
        F.lit("vector_"), invalid_vector_reason("embedding", dimension)
    )
    reason = (
        F.when(
            F.expr(f"op IS NULL OR NOT ({IS_EDIT} OR {IS_BULK_DELETE})"), "unknown_op"
        )
        .when(F.expr("collection_name IS NULL"), "missing_collection")
        .when(F.expr(f"{IS_EDIT} AND id IS NULL"), "missing_id")
        .when(F.expr("op = 'upsert' AND page_content IS NULL"), "missing_text")
        .when(F.expr("op = 'upsert'"), vector_error)
        .when(
            F.expr("op = 'delete_where'") & ~is_json_object("metadata_filter"),
            "bad_filter",
        )
    )
    accepted, rejected = screen(feed, reason, "change_no")
    return ValidationResult(
        accepted.withColumn("metadata", coalesce_empty_object()), rejected
    )


def compute_change_effects(
    records: DataFrame, changes: DataFrame, *, sweeps: bool = True
) -> ChangeEffects:
    """Compute the effects of applying validated ``changes`` in ``seq`` order.

    An edit must not be older than the record with the same id; ``drop_stale_changes`` ensures this.
    Pass ``sweeps=False`` to skip reading metadata when the changes contain no bulk deletes.
    """
    columns = records.columns
    edits = changes.filter(IS_EDIT)
    edited_keys = edits.select(*RECORD_KEYS)
    upserts = get_latest_per_key(edits.selectExpr(*columns, "op"), RECORD_KEYS).filter(
        "op = 'upsert'"
    )
    if not sweeps:
        return ChangeEffects(edited_keys.distinct(), upserts.selectExpr(*columns))

    version_cols = [*RECORD_KEYS, "seq", "metadata"]
    versions = records.select(*version_cols).union(
        edits.filter("op = 'upsert'").select(*version_cols)
    )
    bulk_deleted = materialize(match_bulk_deletes(versions, changes))
    return ChangeEffects(
        ended=broadcast_if_small(
            edited_keys.union(bulk_deleted.select(*RECORD_KEYS)).distinct()
        ),
        added=upserts.join(bulk_deleted, [*RECORD_KEYS, "seq"], "left_anti").selectExpr(
            *columns
        ),
    )


def apply_changes(
    records: DataFrame,
    changes: DataFrame,
    *,
    sweeps: bool = True,
    key_bytes: int | None = None,
) -> DataFrame:
    """Apply ``changes`` to ``records``, avoiding a shuffle of the records if few ids are affected.

    ``key_bytes`` is a known upper bound on the size of the edited ids. Records with row position
    columns are filtered with a mask, so they are not shuffled however many ids are affected.
    """
    ended_keys, upserts = compute_change_effects(
        records.drop(*ROW_POSITION_COLUMNS), changes, sweeps=sweeps
    )
    if key_bytes is not None and not sweeps:
        ended_keys = hint_by_size(ended_keys, key_bytes)
    if ROW_POSITION_COLUMNS[0] in records.columns:
        return upserts.unionByName(
            anti_join_with_mask(records, ended_keys, RECORD_KEYS)
        )
    return upserts.unionByName(records.join(ended_keys, RECORD_KEYS, "left_anti"))


def to_watermarks(changes: DataFrame) -> DataFrame:
    """Reduce applied changes to watermarks: the latest ``seq`` for each id and each filter."""
    op_expr = f"IF({IS_EDIT}, 'delete', op) AS op"
    return compact_changes(
        changes.selectExpr(*RECORD_KEYS, "seq", op_expr, "metadata_filter")
    )


def drop_stale_changes(
    changes: DataFrame, records: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Reconcile late-arriving ``changes`` with ``records`` that already reflect newer changes.

    An edit is dropped unless it is newer than both the record and the watermark for its id. An
    upsert matched by a later bulk delete still supersedes the previous version, so it is converted
    to a delete.
    """
    version_keys = [*RECORD_KEYS, "seq"]
    edited_keys = broadcast_if_small(
        changes.filter(IS_EDIT).select(*RECORD_KEYS).distinct()
    )
    last_applied = (
        records.select(*version_keys)
        .union(watermarks.filter(IS_EDIT).select(*version_keys))
        .join(edited_keys, RECORD_KEYS, "left_semi")
        .groupBy(*RECORD_KEYS)
        .agg(F.expr("max(seq) AS settled_at"))
    )
    bulk_deleted = match_bulk_deletes(
        changes.filter("op = 'upsert'"), watermarks
    ).distinct()
    return (
        changes.join(broadcast_if_small(last_applied), RECORD_KEYS, "left")
        .filter(f"{IS_BULK_DELETE} OR settled_at IS NULL OR seq > settled_at")
        .join(bulk_deleted.selectExpr("*", "true AS swept"), version_keys, "left")
        .withColumn("op", F.expr("IF(swept, 'delete', op)"))
        .select(*changes.columns)
    )


def net_changes(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the minimal set of edits with the same effect as ``changes``.

    Each row has an ``action`` (``insert``, ``update`` or ``delete``), the corresponding ``op``, and
    the full new record, if any.
    """
    ended_keys, upserts = compute_change_effects(records, changes)
    content_expr = "struct(page_content, embedding, metadata)"
    before = records.join(ended_keys, RECORD_KEYS, "left_semi").selectExpr(
        *RECORD_KEYS, f"{content_expr} AS before"
    )
    action_expr = f"""CASE
        WHEN before IS NULL THEN 'insert'
        WHEN seq IS NULL THEN 'delete'
        WHEN before != {content_expr} THEN 'update' END"""
    return (
        upserts.join(before, RECORD_KEYS, "full")
        .selectExpr(
            *upserts.columns,
            f"{action_expr} AS action",
            "nvl2(seq, 'upsert', 'delete') AS op",
        )
        .filter("action IS NOT NULL")
    )


def compact_changes(changes: DataFrame) -> DataFrame:
    """Keep the latest edit per id and the latest bulk delete per filter.

    The result is equivalent to the full feed on any records, even if late changes are added to it.
    """
    latest_bulk_deletes = get_latest_per_key(_sweeps(changes), FILTER_KEYS).drop(
        "signature"
    )
    return get_latest_per_key(changes.filter(IS_EDIT), RECORD_KEYS).unionByName(
        latest_bulk_deletes
    )


def build_version_history(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of each record with its ``valid_from`` and ``valid_until`` timestamps.

    ``changes`` must be validated and are applied in ``changed_at, change_no`` order. A version ends
    at the next edit of its id or the next matching bulk delete. Timestamps are in microseconds.
    """
    timed_changes = materialize(
        changes.dropDuplicates(["change_no"]).selectExpr(
            *records.columns,
            "op",
            "metadata_filter",
            "unix_micros(changed_at) AS valid_from",
            "change_no AS turn",
        )
    )
    initial = records.selectExpr(
        "*", f"{_MIN_TIMESTAMP}L AS valid_from", "bigint(hash(seq)) AS turn"
    )
    versions = initial.unionByName(
        timed_changes.filter("op = 'upsert'").selectExpr(*initial.columns)
    )

    # Partition versions and changes by a shared key: either an id or a filter signature.
    order_cols = ["valid_from", "turn"]
    id_key_exprs = ["collection_name", "concat('id:', id) AS signature"]
    edits = timed_changes.filter(IS_EDIT)
    bulk_deletes = _sweeps(timed_changes)
    id_matches = versions.join(
        edits.select(*RECORD_KEYS).distinct(), RECORD_KEYS, "left_semi"
    )
    filter_matches = matches(
        versions, bulk_deletes.select(*FILTER_KEYS).distinct(), [*order_cols, "seq"]
    )
    affected_versions = filter_matches.unionByName(
        id_matches.selectExpr(*id_key_exprs, *order_cols, "seq")
    )
    events = (
        edits.selectExpr(*id_key_exprs, *order_cols)
        .unionByName(bulk_deletes.select(*FILTER_KEYS, *order_cols))
        .selectExpr("*", "valid_from AS happened_at")
    )
    # Sort each upsert just before the version it creates so that it does not end that version.
    timeline = affected_versions.unionByName(
        events, allowMissingColumns=True
    ).selectExpr("*", "nvl2(seq, 1, 0) AS is_version")
    end_times = (
        with_following_min(
            timeline, FILTER_KEYS, [*order_cols, "is_version"], "happened_at", "ends_at"
        )
        .filter("is_version = 1 AND ends_at IS NOT NULL")
        .groupBy("collection_name", "seq")
        .agg(F.expr("min(ends_at) AS valid_until"))
    )
    history = versions.join(
        broadcast_if_small(end_times), ["collection_name", "seq"], "left"
    )
    return history.selectExpr(
        *records.columns,
        "valid_from",
        f"coalesce(valid_until, {_MAX_TIMESTAMP}L) AS valid_until",
    )


def match_bulk_deletes(
    versions: DataFrame, changes: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the versions matched by a later bulk delete, with one row per matching filter.

    The output columns are ``collection_name, id, seq`` followed by ``extra_cols``.
    """
    latest_bulk_deletes = (
        _sweeps(changes).groupBy(*FILTER_KEYS).agg(F.expr("max(seq) AS swept_at"))
    )
    matched = matches(versions, latest_bulk_deletes, ["id", "seq", *extra_cols])
    return matched.filter("seq < swept_at").select(*RECORD_KEYS, "seq", *extra_cols)


def _sweeps(changes: DataFrame) -> DataFrame:
    signature = F.when(F.expr("op = 'delete_where'"), filter_signature()).otherwise(
        MATCH_ALL
    )
    return changes.filter(IS_BULK_DELETE).withColumn("signature", signature)
