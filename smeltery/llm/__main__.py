"""Run a named corpus job and write its full result to Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from smeltery.llm import queries
from smeltery.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if inspect.getmodule(job) is queries
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m smeltery.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in JOBS.items():
        command = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir",
            help="the folder of corpus tables, each stored as <table>.parquet",
        )
        command.add_argument("output", help="a new folder for the result as Parquet")
    args = parser.parse_args(argv)
    args.job(
        SparkSession.getActiveSession() or build_session(), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
