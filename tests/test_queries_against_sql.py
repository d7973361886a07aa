"""Compare each query that has reference SQL against DuckDB on typical, edge-case and empty tables."""

import inspect

import pytest

from smeltery.operators import joins, running
from smeltery.plans.replication import duckdb_sql as replication_sql
from smeltery.plans.replication import queries as replication
from smeltery.plans.retail import duckdb_sql as retail_sql
from smeltery.plans.retail import queries as retail
from smeltery.plans.school import duckdb_sql as school_sql
from smeltery.plans.school import queries as school
from smeltery.plans.segments import duckdb_sql as segments_sql
from smeltery.plans.segments import queries as segments
from tests.support import assert_matches_sql, run_queries_concurrently, settings

QUERY_AND_SQL_MODULES = (
    (retail, retail_sql),
    (segments, segments_sql),
    (replication, replication_sql),
    (school, school_sql),
)
REFERENCE_SQL_BY_QUERY = {
    query: getattr(sql_module, name.upper())
    for query_module, sql_module in QUERY_AND_SQL_MODULES
    for name, query in inspect.getmembers(query_module, inspect.isfunction)
    if hasattr(sql_module, name.upper())
}


@pytest.fixture(scope="module")
def outcomes(spark, data_dir):
    return run_queries_concurrently(spark, data_dir, REFERENCE_SQL_BY_QUERY)


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(query, outcomes, data_dir):
    assert_matches_sql(
        outcomes[query].result(), REFERENCE_SQL_BY_QUERY[query], data_dir
    )


def test_large_table_plans_match_reference_sql(spark, awkward, monkeypatch):
    """Lower the size thresholds to force hot-key splitting and shuffle joins."""
    monkeypatch.setattr(running, "ROWS_PER_WINDOW", 2)
    monkeypatch.setattr(running, "EVENTS_PER_LIST", 1)
    monkeypatch.setattr(joins, "MOST_BROADCAST_HASHES", 0)
    queries = (
        retail.bronze_load_audit,
        retail.silver_merge_audit,
        retail.gold_incremental_refresh,
        retail.partition_retention,
        replication.cdc_students_history,
        replication.cdc_out_of_order_changes,
        school.student_performance_report,
        school.submissions_student_as_of,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for query, future in run_queries_concurrently(spark, awkward, queries).items():
            assert_matches_sql(future.result(), REFERENCE_SQL_BY_QUERY[query], awkward)
