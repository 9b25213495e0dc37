"""Index-building tasks need little memory beyond the vectors in their tile."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark import AccumulatorParam

from nearframe.functions.arrays import to_matrix, to_vector_array
from nearframe.functions.codes import encode
from nearframe.operators import cells
from nearframe.operators.cells import _sample_tile_seeds, _compute_tile_totals
from nearframe.sources import index
from tests.support import (
    get_physical_plan,
    random_vectors,
    create_session_with_sizes,
    measure_peak_memory,
    values,
)


def test_training_does_not_upcast_entire_tile():
    vectors = random_vectors(120_000)
    row_ids = np.arange(120_000)
    draws = np.random.default_rng(1).integers(2**62, size=len(vectors))
    points = pa.record_batch(
        {"embedding": to_vector_array(vectors), "name": row_ids, "draw_1": draws}
    )
    seeds = to_vector_array(np.column_stack([np.ones(300), vectors[:300]]))
    clusters = pa.record_batch(
        {"wanted": [400] * 300, "seq": row_ids[:300], "totals": seeds}
    )

    [sampled_seeds], sampling_peak = measure_peak_memory(
        list, _sample_tile_seeds(1, points, clusters)
    )
    [tile_totals], totals_peak = measure_peak_memory(
        list, _compute_tile_totals(64, True, points, clusters)
    )
    assert max(sampling_peak, totals_peak) < 2.5 * vectors.nbytes
    assert len(sampled_seeds) == 100
    expected = [len(vectors), *vectors.sum(axis=0, dtype=np.float64)]
    assert to_matrix(tile_totals["totals"])[:, :65].sum(axis=0) == pytest.approx(
        expected, rel=1e-10
    )


def test_cell_assignment_and_encoding_share_one_python_worker(
    spark, tmp_path, monkeypatch
):
    write_parts = index.write_parts
    python_operators = []

    def spy_write_parts(df, *args, **kwargs):
        if "code" in df.columns:
            python_operators.extend(
                re.findall(r"\) (\w*(?:Arrow|Python)\w*)", get_physical_plan(df))
            )
        return write_parts(df, *args, **kwargs)

    monkeypatch.setattr(index, "write_parts", spy_write_parts)
    vectors = pa.table(
        {"seq": np.arange(50), "embedding": to_vector_array(random_vectors(50))}
    )
    records = spark.createDataFrame(vectors).selectExpr(
        "*", "'notes' AS collection_name", "string(seq) AS id", "'{}' AS metadata"
    )
    members = (
        index.CellIndex(spark, str(tmp_path)).build(records, 64).members().toArrow()
    )
    assert python_operators == ["MapInArrow"]
    assert len(members) == 50
    assert members["code"].to_pylist() == encode(members["embedding"]).to_pylist()


def test_training_bounds_batch_size_and_emits_one_sum_per_cell(spark, monkeypatch):
    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, value1, value2):
            return max(value1, value2)

    max_batch_bytes, max_output_rows = (
        spark.sparkContext.accumulator(0, MaxAccumulatorParam()) for _ in range(2)
    )
    map_tiles = cells.map_tiles

    def spy_map_tiles(points, clusters, workload, function, schema, **kwargs):
        def track_batch_bytes(point_batch, cluster_batch):
            max_batch_bytes.add(point_batch.nbytes)
            return function(point_batch, cluster_batch)

        def track_output_rows(batches):
            buffered = list(batches)
            max_output_rows.add(sum(map(len, buffered)))
            return iter(buffered)

        df = map_tiles(points, clusters, workload, track_batch_bytes, schema, **kwargs)
        return (
            df.mapInArrow(track_output_rows, schema) if "slot" in schema.names else df
        )

    monkeypatch.setattr(cells, "map_tiles", spy_map_tiles)
    monkeypatch.setattr(cells, "spread", lambda df: df.coalesce(1))
    table = pa.table(
        {"seq": np.arange(60_000), "embedding": to_vector_array(random_vectors(60_000))}
    )
    vectors = create_session_with_sizes(spark, tileRecords=10_000).createDataFrame(
        table
    )
    centroids = cells.train_centroids(
        vectors.selectExpr("*", "'notes' AS collection_name"), 64
    )
    [(num_cells, total_cell_size)] = values(centroids, "count(*)", "sum(cell_size)")
    assert total_cell_size == pytest.approx(60_000)
    assert max_batch_bytes.value <= 8 << 20
    assert max_output_rows.value == num_cells
