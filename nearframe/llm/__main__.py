"""Run a corpus job: ``python -m nearframe.llm JOB DATA_DIR OUT_DIR``."""

import argparse
from collections.abc import Sequence

from nearframe.__main__ import discover_jobs
from nearframe.llm import jobs
from nearframe.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job given on the command line and write its output as Parquet."""
    jobs_by_name = discover_jobs(jobs)
    parser = argparse.ArgumentParser(prog="nearframe.llm", description=jobs.__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("out_dir", help="a new folder for the result")
    args = parser.parse_args(argv)
    jobs_by_name[args.job](build_session(), args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
