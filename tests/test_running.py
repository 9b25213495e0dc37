"""Tests for running jobs: the CLI, the shared directory and the session configuration."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from nearframe.__main__ import jobs, main
from nearframe.plans import indexing
from nearframe.plans.workspace import Workspace
from nearframe.session import get_shared_dir, unless_configured
from nearframe.sources.files import Location
from nearframe.sources.outputs import OutputTable
from tests.support import values


def test_cli_runs_job_and_writes_output(spark, data_dirs, tmp_path, capsys):
    main(["collection_inventory", str(data_dirs["sample"]), "--out", str(tmp_path)])
    assert "valid_vectors" in capsys.readouterr().out
    record_count = pq.read_metadata(
        data_dirs["sample"] / "stored_records.parquet"
    ).num_rows
    assert (
        sum(pq.read_table(tmp_path / "result")["records"].to_pylist()) == record_count
    )


def test_later_job_in_same_directory_builds_index_with_tuned_settings(spark, run_job):
    tuning = run_job(indexing.tune_search_breadth, "sample")
    tuned_cells = {
        row["collection_name"]: row["cells"] for row in tuning.rows if row["tuned"]
    }
    workspace = Workspace(spark, str(tuning.data_dir), str(tuning.out_dir))
    built_cells = values(
        workspace.index(tuned=True).health(), "collection_name", "cells"
    )
    assert tuned_cells and tuned_cells.items() <= set(built_cells)
    assert "cell_density" in workspace.search_settings().columns


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in jobs() if f"`{name}`" not in readme] == []


def test_job_output_defaults_to_session_checkpoint_dir(spark):
    assert Workspace(spark, "unused").out.path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_output_table_expires_only_its_own_batches(spark, tmp_path):
    earlier_table, table = (
        OutputTable(Location(spark, str(tmp_path))) for _ in range(2)
    )
    for writer in (earlier_table, table, table):
        writer.write(spark.range(1))
    table.retire(keep=1)
    assert table.batches() == [0, 2]


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_config_is_reverted_and_does_not_override_user_config(spark):
    session = spark.newSession()
    key = "spark.sql.streaming.minBatchesToRetain"
    with unless_configured(session, {key: "99"}):
        assert session.conf.get(key) == "99"
    assert session.conf.get(key, None) is None
    session.conf.set(key, "5")
    with unless_configured(session, {key: "99"}):
        assert session.conf.get(key) == "5"
