"""One Spark session, the input tables, and the runs of the ready-made jobs."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from nearframe import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import TINY_SIZES, JobRun, create_session_with_sizes

_MAX_CONCURRENT_JOBS = 5


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in which a failed task gets a second attempt, as on a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory):
    """The folders of the ``sample`` tables and of the ``odd`` ones that the tests build."""
    odd = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(odd)
    return {"sample": Path(os.environ["TEST_DATA_DIR"]) / "sf0.01", "odd": odd}


@pytest.fixture(params=["sample", "odd"])
def tables(request):
    """The name of a set of input tables."""
    return request.param


@pytest.fixture(scope="session")
def run_job(request, spark, data_dirs, tmp_path_factory):
    """Runs a job once per set of tables. The odd ones get tiny sizes, and so large-data plans.

    Small jobs mostly wait, so those that the selected tests need are run side by side at the start.
    """

    def run(job, tables, out_dir):
        session = create_session_with_sizes(
            spark, **(TINY_SIZES if tables == "odd" else {})
        )
        result = job(session, str(data_dirs[tables]), str(out_dir))
        return JobRun(result.toArrow(), data_dirs[tables], out_dir)

    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:

        @cache
        def start(job, tables):
            return pool.submit(run, job, tables, tmp_path_factory.mktemp(job.__name__))

        for item in request.session.items:
            parameters = item.callspec.params if hasattr(item, "callspec") else {}
            if {"job", "tables"} <= parameters.keys():
                start(parameters["job"], parameters["tables"])
        yield lambda job, tables: start(job, tables).result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(run_job, job, tables):
    """The outcome of the test's ``job`` on its ``tables``."""
    return run_job(job, tables)
