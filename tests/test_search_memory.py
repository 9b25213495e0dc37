"""Tests that a cell index search uses one Python worker per task, with bounded memory."""

import re

import numpy as np
import pyarrow as pa

from nearframe import StoreView
from nearframe.functions.arrays import to_vector_array
from nearframe.operators import scan
from nearframe.operators.tiles import plan_broadcast_workload
from nearframe.sources import index
from tests.models import LengthModel
from tests.support import get_physical_plan, random_vectors, values

NOTES_COLLECTION_SQL = "'notes' AS collection_name"


def test_query_embedding_and_routing_run_in_separate_tasks(
    spark, tmp_path, monkeypatch
):
    records = spark.range(1, 10).selectExpr(
        NOTES_COLLECTION_SQL,
        "id AS seq",
        "string(id) AS id",
        "array(1F, float(id)) AS embedding",
    )
    records = records.selectExpr("*", "'{}' AS metadata")
    cell_index = index.CellIndex(spark, str(tmp_path)).build(records, 2)
    materialize = index.materialize
    python_operators = []

    def materialize_spy(df):
        python_operators.extend(
            re.findall(r"\) (\w*(?:Arrow|Python)\w*)", get_physical_plan(df))
        )
        return materialize(df)

    monkeypatch.setattr(index, "materialize", materialize_spy)
    queries = spark.range(2, 5).selectExpr(
        NOTES_COLLECTION_SQL, "id AS query_id", "repeat('x', id) AS query_text"
    )
    view = StoreView(records, 2, LengthModel(), index=cell_index)
    hits = view.similarity_search(queries, k=1, columns=())
    assert values(hits, "query_id", "id") == [(2, "2"), (3, "3"), (4, "4")]
    assert python_operators == ["MapInArrow"]


def test_cell_scan_with_broadcast_queries_bounds_record_batch_bytes(spark, monkeypatch):
    def report_batch_size(_query_cols, _record_cols, _cosine, queries, records):
        size_stats = {"query_id": [len(records)], "seq": [records.nbytes]}
        yield pa.record_batch(
            size_stats | {"rank": np.ones(1, np.int32), "distance": [0.0]}
        )

    monkeypatch.setattr(scan, "_search_tile", report_batch_size)
    table = pa.table(
        {"seq": np.arange(60_000), "embedding": to_vector_array(random_vectors(60_000))}
    )
    records = (
        spark.createDataFrame(table)
        .coalesce(1)
        .selectExpr("*", NOTES_COLLECTION_SQL, "0 AS cell")
    )
    queries = spark.range(3).selectExpr(
        NOTES_COLLECTION_SQL, "id AS query_id", "array(0) AS cells"
    )
    workload = plan_broadcast_workload(spark, "query", 0, scan.COLLECTION_KEYS, 64)
    batch_sizes_df = scan.scan_tiles(queries, records, workload, ["query_id"], ["seq"])
    [(scanned_rows, max_batch_bytes)] = values(
        batch_sizes_df, "sum(query_id)", "max(seq)"
    )
    assert scanned_rows == 60_000
    assert max_batch_bytes <= 8 << 20
