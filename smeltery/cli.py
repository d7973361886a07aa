"""Command-line interface with one subcommand per schedulable job and one for named queries."""

import argparse
import inspect
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.checks import CheckFailed
from smeltery.operators.compaction import compact_files
from smeltery.operators.date_ranges import apply_retention
from smeltery.plans.replication import queries as replication_queries
from smeltery.plans.retail import gold, incremental, medallion
from smeltery.plans.retail import queries as retail_queries
from smeltery.plans.retail.lakehouse import Lakehouse
from smeltery.plans.school import queries as school_queries
from smeltery.plans.school.models import read_raw_tables
from smeltery.plans.school.warehouse import Warehouse
from smeltery.plans.segments import queries as segment_queries
from smeltery.plans.segments.deployed import DEPLOYED_MODEL
from smeltery.plans.segments.training import SEGMENTS
from smeltery.session import build_session
from smeltery.sources.raw import read_raw
from smeltery.streaming.batches import await_query
from smeltery.streaming.retail import stream_files_to_gold

QUERIES = {
    name: function
    for module in (retail_queries, segment_queries, replication_queries, school_queries)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query and show its first rows or write the full result."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args.output)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement against the layers, reports and models under a root directory."""
    Lakehouse.at(spark, args.root).register()
    Warehouse(spark, args.root).register()
    _write_or_show(spark.sql(args.statement), args.output)


def retail_run(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Bronze, Silver, the model and Gold from CSV files, then evaluate and validate them."""
    lake = Lakehouse.at(spark, args.root, args.grain)
    medallion.run(args.landing, lake, args.run_id, args.segments, args.strict).show(
        40, truncate=False
    )


def retail_train(spark: SparkSession, args: Namespace) -> None:
    """Retrain the segment model on the Silver table and replace the saved model."""
    medallion.train(Lakehouse.at(spark, args.root), args.segments)


def retail_score(spark: SparkSession, args: Namespace) -> None:
    """Refresh Gold from the Silver table using the saved model."""
    _refresh_gold(Lakehouse.at(spark, args.root))


def retail_evaluate(spark: SparkSession, args: Namespace) -> None:
    """Recompute the saved model's metrics, centroids and segment profile."""
    lake = Lakehouse.at(spark, args.root)
    medallion.evaluate(lake)
    lake.report("model_metrics").read().show(truncate=40)


def retail_validate(spark: SparkSession, args: Namespace) -> None:
    """Validate and reconcile the existing layers, and exit with status 1 if an assertion fails."""
    lake = Lakehouse.at(spark, args.root)
    medallion.validate(lake)
    medallion.run_report(lake).show(40, truncate=False)
    medallion.require_valid(lake)


def retail_follow(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming CSV files through Bronze, Silver and Gold, using the deployed model if none is saved."""
    lake = Lakehouse.at(spark, args.root, args.grain)
    if not lake.model.version():
        lake.model.save(DEPLOYED_MODEL)
    await_query(stream_files_to_gold(args.landing, lake, args.every))
    gold.require_matching_row_count(lake)


def retail_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge new deliveries into Silver and rescore the affected dates."""
    lake = Lakehouse.at(spark, args.root)
    incremental.merge_deliveries(
        read_raw(spark, args.data_dir, "transaction_loads"), lake.silver
    )
    _refresh_gold(lake)


def retail_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a date range in Silver and Gold from Bronze and the corrections in all deliveries."""
    lake = Lakehouse.at(spark, args.root)
    loads = read_raw(spark, args.data_dir, "transaction_loads")
    incremental.backfill(lake.bronze.read(), loads, lake.silver, args.first, args.last)
    _refresh_gold(lake)


def retail_withdraw(spark: SparkSession, args: Namespace) -> None:
    """Roll back deliveries in Silver and Gold, restoring the rows they replaced."""
    lake = Lakehouse.at(spark, args.root)
    loads = read_raw(spark, args.data_dir, "transaction_loads")
    incremental.withdraw_deliveries(
        lake.bronze.read(), loads, lake.silver, args.deliveries
    )
    _refresh_gold(lake)


def retail_maintain(spark: SparkSession, args: Namespace) -> None:
    """Apply retention and compaction to Silver and Gold, and list unused directories in all three layers."""
    lake = Lakehouse.at(spark, args.root)
    apply_retention(lake.silver, args.as_of, args.retention_days)
    compact_files(lake.silver)
    _refresh_gold(lake)
    for table in (lake.bronze, lake.silver, lake.gold):
        for folder in table.unused_folders():
            print(folder)


def school_replicate(spark: SparkSession, args: Namespace) -> None:
    """Merge change feed records received since the last run into the replica tables."""
    Warehouse(spark, args.root).replicate(read_raw_tables(spark, args.data_dir))


def school_build(spark: SparkSession, args: Namespace) -> None:
    """Sync the replicas, then build and test the staging, intermediate and star-schema models."""
    warehouse = Warehouse(spark, args.root)
    raw_tables = warehouse.replicate(read_raw_tables(spark, args.data_dir))
    warehouse.build(raw_tables, args.run_id)
    warehouse.summary().show(truncate=False)


def school_refresh(spark: SparkSession, args: Namespace) -> None:
    """Sync the replicas, then incrementally refresh the built models, updating only rows affected by new data."""
    warehouse = Warehouse(spark, args.root)
    warehouse.refresh(warehouse.replicate(read_raw_tables(spark, args.data_dir)))
    warehouse.summary().show(truncate=False)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(40, truncate=40)


def _refresh_gold(lake: Lakehouse) -> None:
    gold.refresh(lake)
    gold.require_matching_row_count(lake)


_ARGUMENTS = {
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of the names that 'list' shows",
    },
    "statement": {"help": "the SQL text"},
    "data_dir": {"help": "the folder of raw tables, each stored as <table>.parquet"},
    "landing": {"help": "the folder in which CSV files are delivered"},
    "root": {"help": "the folder under which tables are stored"},
    "first": {"type": date.fromisoformat, "help": "the first day of the range"},
    "last": {"type": date.fromisoformat, "help": "the last day of the range"},
    "as_of": {
        "type": date.fromisoformat,
        "help": "the day from which the retention period is counted back",
    },
    "deliveries": {
        "type": datetime.fromisoformat,
        "nargs": "+",
        "help": "the loaded_at of each delivery",
    },
    "--retention-days": {"type": int, "help": "how many days to keep; by default all"},
    "--output": {"help": "a new folder for the whole result as Parquet"},
    "--run-id": {"help": "a name for the run; give it again to resume after a stop"},
    "--segments": {
        "type": int,
        "default": SEGMENTS,
        "help": "the number of segments (default %(default)s)",
    },
    "--grain": {
        "choices": ("day", "month"),
        "default": "day",
        "help": "the date partitions of new tables",
    },
    "--strict": {
        "action": "store_true",
        "help": "publish Silver, model and Gold only if every check passes",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
}
_COMMANDS: dict[Callable[[SparkSession, Namespace], None], tuple[str, ...]] = {
    query: ("name", "data_dir", "--output"),
    sql: ("root", "statement", "--output"),
    retail_run: ("landing", "root", "--run-id", "--segments", "--grain", "--strict"),
    retail_train: ("root", "--segments"),
    retail_score: ("root",),
    retail_evaluate: ("root",),
    retail_validate: ("root",),
    retail_follow: ("landing", "root", "--grain", "--every"),
    retail_merge: ("data_dir", "root"),
    retail_backfill: ("data_dir", "root", "first", "last"),
    retail_withdraw: ("data_dir", "root", "deliveries"),
    retail_maintain: ("root", "as_of", "--retention-days"),
    school_replicate: ("data_dir", "root"),
    school_build: ("data_dir", "root", "--run-id"),
    school_refresh: ("data_dir", "root"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="smeltery", description="Layered data warehousing on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(job=None)
    for job, arguments in _COMMANDS.items():
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if a data quality check failed."""
    args = _build_parser().parse_args(argv)
    if args.job is None:
        for name, function in QUERIES.items():
            print(f"{name:<32}{function.__doc__}")
        return 0
    try:
        args.job(SparkSession.getActiveSession() or build_session(), args)
    except CheckFailed as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0
