"""Tests comparing approximate distinct counts and percentiles with exact results."""

import numpy as np
import pytest

from smeltery.plans.replication.duckdb_sql import CHANGES
from smeltery.plans.replication.queries import replication_lag_percentiles
from smeltery.plans.retail.duckdb_sql import LAYERS
from smeltery.plans.retail.queries import (
    bronze_distinct_approx,
    monthly_customers_approx,
)
from smeltery.plans.segments.queries import segment_profile_approx
from tests.support import run_duckdb, sample_dir


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request):
    return (
        sample_dir("sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def assert_approx_count(estimate: int, values) -> None:
    exact_count = len(set(values) - {None})
    assert abs(estimate - exact_count) <= 0.03 * exact_count


def assert_approx_percentiles(estimates: dict[float, float], values) -> None:
    values = np.array(values)
    assert list(estimates.values()) == sorted(estimates.values())
    for probability, estimate in estimates.items():
        assert (values < estimate - 1e-10).mean() <= probability + 0.001
        assert (values <= estimate + 1e-10).mean() >= probability - 0.001


def test_approx_distinct_count_per_raw_column(spark, folder):
    raw_columns = run_duckdb("FROM raw_transactions", folder).to_pydict()
    rows = bronze_distinct_approx(spark, folder).collect()
    assert [row.column_name for row in rows] == list(raw_columns)
    for name, non_null_count, estimate in rows:
        assert non_null_count == len(raw_columns[name]) - raw_columns[name].count(None)
        assert_approx_count(estimate, raw_columns[name])


def test_approx_monthly_and_cumulative_customer_counts(spark, folder):
    columns = "date_trunc('month', purchase_date)::DATE, list(customer_id)"
    months = run_duckdb(
        f"{LAYERS} SELECT {columns} FROM silver GROUP BY 1 ORDER BY 1", folder
    )
    cumulative_customers = []
    for row, expected in zip(
        sorted(monthly_customers_approx(spark, folder).collect()),
        months.to_pylist(),
        strict=True,
    ):
        month, customers = expected.values()
        cumulative_customers += customers
        assert (row.purchase_month, row.transactions) == (month, len(customers))
        assert_approx_count(row.customers_estimate, customers)
        assert_approx_count(row.customers_to_date_estimate, cumulative_customers)


def test_approx_customer_count_and_amount_percentiles_per_segment(spark, folder):
    columns = "customer_segment, list(customer_id), list(amount::DOUBLE)"
    segments = run_duckdb(
        f"{LAYERS} SELECT {columns} FROM gold GROUP BY 1 ORDER BY 1", folder
    )
    for row, expected in zip(
        sorted(segment_profile_approx(spark, folder).collect()),
        segments.to_pylist(),
        strict=True,
    ):
        segment, customers, amounts = expected.values()
        assert (row.customer_segment, row.transactions) == (segment, len(amounts))
        assert_approx_count(row.customers_estimate, customers)
        assert_approx_percentiles(
            {0.5: row.p50_amount, 0.9: row.p90_amount, 0.99: row.p99_amount}, amounts
        )


def test_approx_lag_percentiles_per_feed_and_operation(spark, folder):
    groups = run_duckdb(
        f"{CHANGES} SELECT feed, op, list(lag) FROM changes GROUP BY 1, 2 ORDER BY 1, 2",
        folder,
    )
    rows = sorted(replication_lag_percentiles(spark, folder).collect())
    for row, expected in zip(rows, groups.to_pylist(), strict=True):
        feed, op, lags = expected.values()
        assert (row.feed, row.op, row.change_count) == (feed, op, len(lags))
        assert_approx_percentiles(
            {
                0.5: row.p50_lag_seconds,
                0.95: row.p95_lag_seconds,
                0.99: row.p99_lag_seconds,
            },
            lags,
        )
