"""Data quality checks: single-pass named checks, primary and foreign key tests, and assertions that fail a run."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.operators.rows import union_all
from smeltery.operators.tallies import PrecomputedCounts, compute_aggregates
from smeltery.session import create_local_dataframe


class CheckFailed(Exception):
    """Raised when data fails an assertion. ``violations`` holds the count for each failed check."""

    def __init__(self, subject: str, violations: Mapping[str, int]):
        self.violations = dict(violations)
        failed = ", ".join(
            f"{name} ({count})" for name, count in sorted(violations.items())
        )
        super().__init__(f"{subject} failed these checks: {failed}")


def require_no_violations(subject: str, violations: Mapping[str, int]) -> None:
    """Raise :class:`CheckFailed` if any check has violations."""
    if failed := {name: count for name, count in violations.items() if count}:
        raise CheckFailed(subject, failed)


def count_violations(
    source: DataFrame | PrecomputedCounts, checks: Mapping[str, Column]
) -> DataFrame:
    """Evaluate the violation-count aggregates in one scan and return ``check_name, passed, violations``."""
    return as_check_report(compute_aggregates(source, checks), list(checks))


def as_check_report(
    counts: DataFrame, checks: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot violation counts from one column per check to one row per check."""
    return counts.unpivot(
        list(passthrough_cols), list(checks), "check_name", "violations"
    ).select(
        "check_name",
        (F.col("violations") == 0).alias("passed"),
        "violations",
        *passthrough_cols,
    )


class KeyedTable(NamedTuple):
    """A table under test. Each foreign key in ``refers_to`` has the same name as its parent table's ``key``."""

    rows: DataFrame
    key: str
    refers_to: Sequence[str] = ()


def run_key_tests(tables: Mapping[str, KeyedTable]) -> DataFrame:
    """Test primary keys for ``not_null`` and ``unique``, and foreign keys for ``not_null`` and ``relationships``.

    Each table is scanned once and aggregated to counts per ID. Foreign keys are then matched to primary keys
    in a window with at most one row per table, which avoids both a join and skew from hot keys.
    """
    spark = next(iter(tables.values())).rows.sparkSession
    ids = union_all(
        table.rows.unpivot(
            [], [table.key, *table.refers_to], "column_name", "id"
        ).withColumns(
            {"table_name": F.lit(name), "is_key": F.col("column_name") == table.key}
        )
        for name, table in tables.items()
    )
    group_cols = ["table_name", "column_name", "is_key"]
    has_id = F.col("id").isNotNull()
    violations = (
        ids.groupBy(*group_cols, "id")
        .count()
        .withColumn(
            "has_parent", F.max("is_key").over(Window.partitionBy("column_name", "id"))
        )
        .select(
            *group_cols,
            F.when(~has_id, F.col("count")).alias("not_null"),
            (F.col("count") - has_id.cast("bigint")).alias("unique"),
            F.when(has_id & ~F.col("has_parent"), F.col("count")).alias(
                "relationships"
            ),
        )
    )
    empty_table_defaults = create_local_dataframe(
        spark,
        [
            (name, column_name, column_name == table.key, 0, 0, 0)
            for name, table in tables.items()
            for column_name in (table.key, *table.refers_to)
        ],
        violations.schema,
    )
    tests = ["not_null", "unique", "relationships"]
    return (
        violations.unionByName(empty_table_defaults)
        .groupBy(*group_cols)
        .agg(*(F.sum(test).alias(test) for test in tests))
        .unpivot(group_cols, tests, "test_name", "violations")
        .filter(
            F.col("test_name")
            != F.when(F.col("is_key"), "relationships").otherwise("unique")
        )
        .select(
            "table_name",
            "column_name",
            "test_name",
            (F.col("violations") == 0).alias("passed"),
            "violations",
        )
    )
