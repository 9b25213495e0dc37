"""Test jobs that reopen collections, using synthetic tables and hand-computed results."""

import math
import shutil

import pyarrow.parquet as pq
import pytest

from nearframe.plans import retrieving, searching
from nearframe.plans.workspace import Workspace
from nearframe.sources.tables import DIMENSION, SCHEMAS, create_local_df, table_path
from tests.support import values


def point(x, y):
    return [float(x), float(y), *[0.0] * (DIMENSION - 2)]


TABLES = {
    "token_vectors": ("token weights", [("east", point(1, 0)), ("north", point(0, 1))]),
    "vector_collections": (
        "collection_name metric drop_old",
        [("kept", "ip", False), ("renewed", "cosine", True)],
    ),
    "stored_records": (
        "record_no collection_name id page_content embedding metadata",
        [
            (1, "kept", "near", "due east", point(1, 0), None),
            (2, "kept", "long", "far east", point(4, 4), '{"far": true}'),
            (3, "kept", "broken", "no vector", None, None),
            (4, "renewed", "old", "seat", point(1, 0), None),
            (5, "renewed", "older", "teas and", None, None),
            (6, "unlisted", "only", "up", point(0, 1), None),
        ],
    ),
    "incoming_documents": (
        "doc_no collection_name id caller_id page_content metadata",
        [
            (10, "kept", "own", "near", "north", '{"v": 1}'),
            (11, "kept", "near", None, "east north", '{"v": 2}'),
            (12, "kept", "long", None, "east", "[]"),
            (13, "renewed", None, None, "north", None),
            (14, "renewed", "new", None, "East, east!", None),
        ],
    ),
    "text_queries": (
        "query_id collection_name query_text k",
        [
            (1, "kept", "east", None),
            (2, "renewed", "east", 5),
            (3, "unlisted", "east", 1),
            (4, "kept", None, 1),
            (5, "renewed", "east", 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    base_dir = str(tmp_path_factory.mktemp("by-hand"))
    for name, (columns, rows) in TABLES.items():
        row_dicts = [dict(zip(columns.split(), row)) for row in rows]
        create_local_df(spark, row_dicts, SCHEMAS[name]).coalesce(1).write.parquet(
            table_path(base_dir, name)
        )
    return base_dir


def test_retriever_applies_metric_and_drop_old_per_collection(spark, data_dir):
    results = retrieving.retriever_per_collection(spark, data_dir)
    assert values(results, *results.columns) == [
        (
            1,
            "ip",
            ["long", "near"],
            ["far east", "east north"],
            ['{"far": true}', '{"v": 2}'],
        ),
        (2, "cosine", ["new", None], ["East, east!", "north"], ["{}", "{}"]),
        (3, "l2", ["only"], ["up"], ["{}"]),
        (4, "ip", [], [], []),
        (5, "cosine", [], [], []),
    ]


def test_retriever_preserves_and_reports_files_from_another_process(
    spark, data_dir, tmp_path
):
    Workspace(spark, data_dir, str(tmp_path / "saved")).copied_store()
    out_dir = shutil.copytree(tmp_path / "saved", tmp_path / "foreign")
    (existing_part,) = out_dir.glob("store/collections/collection=renewed-*/part=*")
    retrieving.retriever_per_collection(spark, data_dir, str(out_dir))
    assert pq.read_table(out_dir / "leftovers")["folder"].to_pylist() == [
        str(existing_part)
    ]
    assert existing_part.exists()


def test_rebuilt_collection_uses_letter_model_and_others_use_word_model(
    spark, data_dir
):
    def expected_score(squared_distance):
        return pytest.approx(1 - math.sqrt(squared_distance / 2))

    hits = searching.search_by_collection_model(spark, data_dir)
    assert values(hits, *hits.columns) == [
        (1, 1, "words", 64, "near", "due east", expected_score(0)),
        (1, 2, "words", 64, "long", "far east", expected_score(25)),
        (2, 1, "letters", 26, "old", "seat", expected_score(0)),
        (2, 2, "letters", 26, "older", "teas and", expected_score(3)),
        (3, 1, "words", 64, "only", "up", expected_score(2)),
    ]
