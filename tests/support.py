"""Helpers for building small inputs and comparing results."""

import math
import re
import tracemalloc
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nearframe.sources.tables import SCHEMAS, create_local_df

# These thresholds make a few hundred rows trigger the plans normally used for billions of rows.
TINY_SIZES = {
    "tileRecords": 48,
    "tileQueries": 24,
    "tileBytes": 1 << 14,
    "broadcastBytes": 0,
    "bucketRecords": 30,
}

RECORDS_SCHEMA = """collection_name string, id string, seq bigint, page_content string,
    embedding array<float>, metadata string"""


@dataclass
class JobRun:
    """The result of a built-in job, with its input and output directories."""

    result: pa.Table
    data_dir: Path
    out_dir: Path

    @property
    def rows(self):
        """The result rows as dictionaries."""
        return self.result.to_pylist()

    def table(self, name):
        """Return the rows of an input table, deduplicated and sorted by its first column."""
        table = pq.read_table(self.data_dir / f"{name}.parquet")
        rows_by_key = dict(zip(table[0].to_pylist(), table.to_pylist()))
        return [rows_by_key[key] for key in sorted(rows_by_key)]

    def records(self):
        """Return the stored records, with ``record_no`` copied to ``seq``."""
        return [
            {**row, "seq": row["record_no"]} for row in self.table("stored_records")
        ]

    def written(self, folder):
        """Return the rows of one of the job's output tables."""
        return pq.read_table(self.out_dir / folder).to_pylist()

    def sql(self, statement):
        """Run a DuckDB statement against the input tables and return an Arrow table."""
        with duckdb.connect() as conn:
            conn.execute("SET TimeZone = 'UTC'")
            for name in SCHEMAS:
                conn.execute(
                    f"CREATE VIEW {name} AS FROM '{self.data_dir}/{name}.parquet'"
                )
            return conn.sql(statement).to_arrow_table()


def parametrize_jobs(*jobs):
    """Parametrize a test to run against the result of each given job."""
    return pytest.mark.parametrize("job", jobs)


def create_session_with_sizes(spark, **sizes):
    """Create a new session that overrides the given ``spark.nearframe.*`` size settings."""
    session = spark.newSession()
    for name, size in sizes.items():
        session.conf.set(f"spark.nearframe.{name}", size)
    return session


def calls(spark, table_name, *rows):
    """Build an input table DataFrame, defaulting to sequential keys and the ``notes`` collection."""
    key_column = SCHEMAS[table_name].split()[0]
    rows_with_defaults = [
        {key_column: n, "collection_name": "notes", **row} for n, row in enumerate(rows)
    ]
    return create_local_df(spark, rows_with_defaults, SCHEMAS[table_name])


def values(df, *columns):
    """Collect column expressions as sorted tuples, or as sorted values for a single expression."""
    rows = sorted(map(tuple, df.selectExpr(*columns).collect()))
    return [row[0] for row in rows] if len(columns) == 1 else rows


def group_rows(rows, *keys, by=None):
    """Group rows by ``keys``, optionally sorting each group by the ``by`` column."""
    groups = {}
    for row in sorted(rows, key=lambda row: row[by]) if by else rows:
        key = tuple(row[name] for name in keys)
        groups.setdefault(key[0] if len(keys) == 1 else key, []).append(row)
    return groups


def random_vectors(num_rows, seed=0):
    """Return a matrix of random 64-dimensional float32 vectors."""
    return np.random.default_rng(seed).standard_normal((num_rows, 64), dtype=np.float32)


def measure_peak_memory(func, *args):
    """Call ``func`` and return its result and peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def read_all_files(folder):
    """Map the path of every file under ``folder`` to its contents."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def read_data_files(folder):
    """Map the path of every Parquet file under ``folder`` to its contents."""
    return {
        path: data
        for path, data in read_all_files(folder).items()
        if path.suffix == ".parquet"
    }


@contextmanager
def unreadable(folder, column):
    """Temporarily corrupt ``column`` in the Parquet files under ``folder`` so reading it fails."""
    original_files = read_data_files(folder)
    num_corrupted = 0
    for path, data in original_files.items():
        footer, corrupted_data = pq.read_metadata(path), bytearray(data)
        row_groups = map(footer.row_group, range(footer.num_row_groups))
        for chunk in (
            group.column(n) for group in row_groups for n in range(footer.num_columns)
        ):
            if (
                chunk.path_in_schema.split(".")[0] == column
                and chunk.total_compressed_size > 2048
            ):
                start = chunk.dictionary_page_offset or chunk.data_page_offset
                corrupted_data[start + chunk.total_compressed_size // 2] ^= 0xFF
                num_corrupted += 1
        path.write_bytes(corrupted_data)
    assert num_corrupted
    try:
        yield
    finally:
        for path, data in original_files.items():
            path.write_bytes(data)


def get_physical_plan(df):
    """Return the formatted physical plan of ``df``, including scan details."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffled_files(df):
    """Return the input files whose text or vector columns are shuffled in the plan of ``df``."""

    def find_shuffled_files(node, is_shuffled):
        if node.nodeName() == "Exchange":
            is_shuffled = re.search("page_content|ARRAY<FLOAT>", node.schema().toDDL())
        if node.nodeName().startswith("Scan parquet") and is_shuffled:
            yield from node.relation().inputFiles()
        for i in range(node.children().size()):
            yield from find_shuffled_files(node.children().apply(i), is_shuffled)

    plan = df._jdf.queryExecution().executedPlan()
    return set(
        find_shuffled_files(
            plan.initialPlan() if "Adaptive" in plan.nodeName() else plan, False
        )
    )


def count_scanned_rows(df):
    """Execute ``df`` and count the rows in the Parquet row groups and pages that it scanned."""

    def sum_scan_rows(node):
        if "Adaptive" in node.nodeName():
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema)) == list(
        map(_type_name, expected.schema)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _type_name(field):
    if pa.types.is_list(field.type):
        return f"list of {field.type.value_type}"
    return "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)


def _sort_rows(table):
    sort_key_mask = [
        not (pa.types.is_floating(t) or pa.types.is_list(t)) for t in table.schema.types
    ]
    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(
        rows,
        key=lambda row: [
            str(value) for value, is_key in zip(row, sort_key_mask) if is_key
        ],
    )


def _is_close(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
