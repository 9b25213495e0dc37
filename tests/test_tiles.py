"""Tests for how queries and records are distributed to search tasks."""

from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from nearframe.operators.scan import COLLECTION_KEYS
from nearframe.operators.tiles import map_tiles, measure
from tests.support import create_session_with_sizes, values


@pytest.mark.parametrize("side", [None, "record"])
def test_wide_queries_scan_all_records_in_size_bounded_batches(spark, side):
    def report_batch_size(queries, records):
        yield pa.record_batch(
            {"rows": [len(queries)], "bytes": [queries.nbytes], "n": [len(records)]}
        )

    name_expr = "'notes' AS collection_name"
    queries_df = spark.range(0, 60_000, 1, 1).selectExpr(
        name_expr, "id", "repeat('x', 500) AS note"
    )
    records_df = spark.range(12_000).selectExpr(name_expr, "id AS seq")
    workload = measure(queries_df, records_df, COLLECTION_KEYS, 1)
    single_tile_workload = replace(workload, broadcast_side=side, query_blocks=1)
    schema = StructType.fromDDL("rows bigint, bytes bigint, n bigint")
    sizes_df = map_tiles(
        queries_df, records_df, single_tile_workload, report_batch_size, schema
    )
    [(query_count, min_records, max_bytes)] = values(
        sizes_df, "sum(rows)", "min(n)", "max(bytes)"
    )
    assert (query_count, min_records) == (60_000, 12_000)
    assert max_bytes <= 8 << 20


@pytest.mark.parametrize(("records", "side"), [(50, "record"), (300, None)])
def test_records_are_broadcast_only_if_far_fewer_than_queries(spark, records, side):
    session = create_session_with_sizes(spark, tileRecords=30, tileQueries=30)
    input_dfs = (
        session.range(n).selectExpr("'notes' AS collection_name")
        for n in (600, records)
    )
    assert measure(*input_dfs, COLLECTION_KEYS, 64).broadcast_side == side
