"""Classify delete requests and attribute each deleted record to the first request that removes it."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearframe.functions.metadata import is_json_object
from nearframe.operators.changes import RECORD_KEYS
from nearframe.operators.filters import (
    FILTER_KEYS,
    matches,
    optional_filter,
    with_signature,
)
from nearframe.operators.skew import with_preceding_sum

ACCEPTED_STATUSES = ("by_ids", "by_filter", "all")


def with_status(requests: DataFrame) -> DataFrame:
    """Add a ``status``: one of ``ACCEPTED_STATUSES``, ``rejected_both`` or ``rejected_filter``.

    Null ``ids`` with a null ``metadata_filter`` deletes all records; an empty list deletes none.
    """
    status = (
        F.when(
            F.expr("ids IS NOT NULL AND metadata_filter IS NOT NULL"), "rejected_both"
        )
        .when(F.isnotnull("ids"), "by_ids")
        .when(F.isnull("metadata_filter"), "all")
        .when(is_json_object("metadata_filter"), "by_filter")
        .otherwise("rejected_filter")
    )
    return requests.withColumn("status", status)


def removals(
    records: DataFrame,
    requests: DataFrame,
    statuses: Collection[str] = ACCEPTED_STATUSES,
) -> DataFrame:
    """Return the ``collection_name, id`` of each deleted record and the ``request_no`` deleting it.

    A request only deletes records with a lower ``seq`` than its own, so replaying it does not
    affect later writes. Deletes never restore a record, so their order only affects attribution:
    a record is attributed to the lowest ``request_no`` that lists or matches it. Pass the
    ``statuses`` present in ``requests`` to skip reading metadata when all deletes are by id.
    """
    min_request_no = F.expr("min(request_no) AS request_no")
    max_seq = F.expr("max(seq) AS asked_at")
    requested_ids = (
        explode_delete_ids(requests)
        .groupBy(*RECORD_KEYS, "seq.load")
        .agg(min_request_no, max_seq)
    )
    targets = records.select(*RECORD_KEYS, "seq").join(requested_ids, RECORD_KEYS)
    if "by_filter" in statuses or "all" in statuses:
        bulk_deletes = requests.filter("status IN ('by_filter', 'all')")
        keyed_deletes = with_signature(
            bulk_deletes.withColumn("metadata_filter", optional_filter())
        )
        filters = keyed_deletes.groupBy(*FILTER_KEYS, "seq.load").agg(
            min_request_no, max_seq
        )
        targets = targets.unionByName(
            matches(records, filters, ["id", "seq"]).drop("signature")
        )
    return targets.filter("seq < asked_at").groupBy(*RECORD_KEYS).agg(min_request_no)


def explode_delete_ids(requests: DataFrame) -> DataFrame:
    """Explode delete-by-id requests into one row per request and ``id``."""
    id_requests = requests.filter("status = 'by_ids'")
    return id_requests.selectExpr(
        "collection_name", "explode(ids) AS id", "request_no", "seq"
    )


def build_delete_report(
    requests: DataFrame, removed: DataFrame, records: DataFrame
) -> DataFrame:
    """Return each request's ``status`` and its ``removed`` and ``remaining`` record counts."""
    request_stats = (
        requests.select("request_no", "collection_name", "status")
        .union(removed.selectExpr("request_no", "collection_name", "NULL"))
        .groupBy("request_no", "collection_name")
        .agg(
            F.expr("max(status) AS status"),
            F.expr("count_if(status IS NULL) AS removed"),
        )
    )
    # Safe to broadcast: one row per collection, and a catalog has a bounded number of collections.
    record_counts = records.groupBy("collection_name").agg(
        F.expr("count(*) AS records")
    )
    return (
        with_preceding_sum(
            request_stats, ["collection_name"], ["request_no"], "removed", "gone"
        )
        .join(F.broadcast(record_counts), "collection_name", "left")
        .selectExpr(
            *request_stats.columns, "zeroifnull(records) - gone - removed AS remaining"
        )
    )
