"""Run one of the built-in jobs: ``python -m nearframe JOB DATA_DIR [--out OUT_DIR]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from nearframe.plans import (
    auditing,
    changing,
    deleting,
    evaluating,
    indexing,
    loading,
    migrating,
    relating,
    retrieving,
    searching,
    streams,
)
from nearframe.session import build_session
from nearframe.sources.files import Location
from nearframe.sources.outputs import OutputTable

_JOB_MODULES = (
    loading,
    changing,
    deleting,
    migrating,
    searching,
    retrieving,
    relating,
    indexing,
    evaluating,
    auditing,
    streams,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in ``modules`` that take a ``data_dir`` parameter, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and "data_dir" in inspect.signature(member).parameters
    }


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in ``nearframe.plans``, keyed by name."""
    return discover_jobs(*_JOB_MODULES)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job given on the command line and show the first rows of its result."""
    registry = jobs()
    job_summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in registry.items()
    )
    parser = argparse.ArgumentParser(
        prog="nearframe",
        description="Run a job over a folder of input tables.",
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=registry, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "--out", help="where the job saves its work, and its rows under result/"
    )
    args = parser.parse_args(argv)

    spark = build_session()
    result_df = registry[args.job](spark, args.data_dir, args.out)
    if args.out:
        result_df = OutputTable(Location(spark, args.out) / "result").write(result_df)
    result_df.show(truncate=40)


if __name__ == "__main__":
    main()
