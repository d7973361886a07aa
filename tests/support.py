"""Test helpers for comparing results, building small raw tables and injecting job failures."""

import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.sources.files import Folder
from smeltery.sources.raw import SCHEMAS

VALID_TRANSACTION = {
    "transaction_id": "T1",
    "customer_id": "C1",
    "signup_date": "2024-01-01",
    "purchase_date": "2024-03-10",
    "amount": "10",
    "item_category": "Home",
    "is_returned": "FALSE",
}


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(day: int, hour: int = 0) -> datetime:
    """Return the timestamp for the given day and hour in January 2025."""
    return datetime(2025, 1, day, hour)


def transaction(**overrides: object) -> dict:
    return VALID_TRANSACTION | overrides


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with a raw table's schema, filling omitted columns with null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_raw_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every raw table as Parquet and return the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_landing_csv(
    landing_dir: Path,
    file_name: str,
    transactions: Iterable[Mapping],
    *extra_lines: str,
) -> str:
    """Write a CSV file with a header to the landing directory and return the directory."""
    records = (
        ",".join(row[field] or "" for field in VALID_TRANSACTION)
        for row in transactions
    )
    landing_dir.mkdir(exist_ok=True)
    (landing_dir / file_name).write_text(
        "\n".join([",".join(VALID_TRANSACTION), *records, *extra_lines])
    )
    return str(landing_dir)


def run_queries_concurrently(
    spark: SparkSession, data_dir: str, queries: Iterable[Callable]
) -> dict[Callable, Future]:
    """Run queries concurrently, which suits small data. Each future holds the result or exception for that query's test."""

    def run_query(query: Callable) -> pa.Table:
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            query: pool.submit(inheritable_thread_target(spark)(run_query), query)
            for query in queries
        }


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table_name} AS FROM '{Path(data_dir, table_name)}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.10g}") for value in row if isinstance(value, float)
    ]


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def assert_same_rows(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly and with the same type."""
    actual_rows = to_sorted_rows(result)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    expected = run_duckdb(sql, data_dir)
    assert result.schema.names == expected.column_names
    assert_same_rows(result, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _collect_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def measure_shuffle_write(
    spark: SparkSession, job: Callable[[], object]
) -> tuple[int, int]:
    """Return a job's shuffle write records and bytes, with automatic broadcast joins disabled."""
    stages = _collect_stage_metrics(spark, job)
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )


def count_scanned_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the total number of rows a job reads across all scans."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, job))


def generate_transactions(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate valid synthetic transactions for one day, each with a unique transaction ID and customer ID."""
    overrides = {
        "transaction_id": "'T' || id",
        "customer_id": "'C' || id",
        "amount": "string(1 + pmod(hash(id), 9999) / 4)",
    }
    column_exprs = {
        name: repr(value) for name, value in VALID_TRANSACTION.items()
    } | overrides
    return spark.range(num_rows).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_before_publishing(path: str) -> Iterator[None]:
    """Inject a failure between the write and commit of the table or model at ``path``, and expect the block to raise."""
    original_add_text = Folder.add_text

    def failing_add_text(folder: Folder, name: str, text: str) -> None:
        if folder.path in (path, f"{path}/journal"):
            raise RuntimeError("power cut")
        original_add_text(folder, name, text)

    with mock.patch.object(Folder, "add_text", failing_add_text), pytest.raises(
        Exception, match="power cut"
    ):
        yield
