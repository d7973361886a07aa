"""Read, overwrite and expire date ranges in date-partitioned tables."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.sources.tables import Table


def _overlapping_partitions(table: Table, start: date, end: date) -> set[str]:
    table.check_layout()
    low = table.layout.partition_of(start)
    high = table.layout.partition_of(end)
    return {partition for partition in table.partitions() if low <= partition <= high}


def read_days(table: Table, start: date, end: date) -> DataFrame:
    """Read the rows from ``start`` to ``end``, inclusive. Other partitions are pruned before file listing."""
    return table.read(_overlapping_partitions(table, start, end)).filter(
        F.col(table.layout.column).between(start, end)
    )


def replace_days(
    table: Table, start: date, end: date, df: DataFrame, progress: Mapping | None = None
) -> None:
    """Overwrite the date range with the rows of ``df`` that fall in it. Days with no new rows are left empty."""
    in_range = F.col(table.layout.column).between(start, end)
    affected = _overlapping_partitions(table, start, end)
    boundary = affected & {
        table.layout.partition_of(start),
        table.layout.partition_of(end),
    }
    table.replace_partitions(
        affected,
        table.read(boundary).filter(~in_range).unionByName(df.filter(in_range)),
        progress,
    )


def apply_retention(table: Table, as_of: date, retention_days: int | None) -> None:
    """Delete rows dated more than ``retention_days`` before ``as_of``; ``None`` keeps everything.

    Fully expired partitions are dropped without being read. Only a monthly partition spanning the cutoff is rewritten.
    """
    if retention_days is None:
        return
    if retention_days < 0:
        raise ValueError(f"A retention period cannot be negative: {retention_days}")
    cutoff_date = as_of - timedelta(days=retention_days)
    expired = _overlapping_partitions(table, date.min, cutoff_date - timedelta(days=1))
    retained_df = None
    if boundary := expired & {table.layout.partition_of(cutoff_date)}:
        boundary_df = table.read(boundary)
        is_expired = F.col(table.layout.column) < cutoff_date
        if boundary_df.filter(is_expired).isEmpty():
            expired -= boundary
        else:
            retained_df = boundary_df.filter(~is_expired)
    if expired:
        table.replace_partitions(expired, retained_df)
