"""Table layouts: how rows are partitioned into directories and sorted within files.

Rows are distributed with Spark's ``rebalance`` hint, which coalesces small partitions into one
task and splits skewed ones across many. A day with a third of all rows is therefore written by many
tasks, while a low-volume day does not produce many small files.
"""

from dataclasses import asdict, dataclass
from datetime import date
from typing import ClassVar, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Grain = Literal["day", "month"]

# Top-level partition column: every table has one directory per write, above the layout's partitions.
WRITE_COLUMN = "write_id"
# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DatePartitioning:
    """Partition by the day or month of a date or timestamp column, with files sorted by ``cluster_by``."""

    column: str
    grain: Grain = "day"
    cluster_by: tuple[str, ...] = ()
    is_timestamp: bool = False
    partition_type: ClassVar[str] = "date"

    def __post_init__(self) -> None:
        if self.grain not in ("day", "month"):
            raise ValueError(f"The grain must be 'day' or 'month', not {self.grain!r}")

    @property
    def partition_column(self) -> str:
        return (
            self.column
            if self.grain == "day" and not self.is_timestamp
            else f"{self.column}_{self.grain}"
        )

    def partition(self) -> Column:
        """Return the expression that computes each row's partition value."""
        return (
            F.col(self.column).cast("date")
            if self.grain == "day"
            else F.trunc(self.column, "month")
        )

    def partition_of(self, day: date) -> str:
        """Return the partition value for ``day``, formatted as it appears in directory names."""
        return (day if self.grain == "day" else day.replace(day=1)).isoformat()

    @property
    def sort_columns(self) -> tuple[str, ...]:
        return tuple(
            dict.fromkeys([self.partition_column, *self.cluster_by, self.column])
        )


@dataclass(frozen=True)
class IdRangePartitioning:
    """Assign ranges of consecutive ids round-robin to a fixed number of partitions.

    Most changes affect recent ids. Co-locating adjacent ids lets a merge rewrite only a few
    partitions, whereas hash partitioning would spread the same changes across all of them.
    """

    column: str
    ids_per_range: int = 65_536
    partitions: int = 4_096
    partition_type: ClassVar[str] = "bigint"

    @property
    def partition_column(self) -> str:
        return f"{self.column}_range"

    def partition(self) -> Column:
        """Return the expression that computes each row's partition value."""
        return F.pmod(
            F.expr(f"`{self.column}` div {self.ids_per_range}"), F.lit(self.partitions)
        )

    @property
    def sort_columns(self) -> tuple[str, ...]:
        return self.partition_column, self.column


Layout = DatePartitioning | IdRangePartitioning


def group(df: DataFrame, layout: Layout) -> DataFrame:
    """Rebalance rows so that each table partition spans as few tasks as its size allows."""
    with_partition_df = df.withColumn(layout.partition_column, layout.partition())
    return with_partition_df.hint("rebalance", layout.partition_column).select(
        *(f"`{name}`" for name in df.columns)
    )


def apply_layout(
    df: DataFrame, layout: Layout, pre_partitioned: bool = False
) -> DataFrame:
    """Add the partition column, then rebalance and sort the rows for writing.

    Set ``pre_partitioned`` to skip the shuffle for rows read directly from a table with the same partitioning.
    """
    with_partition_df = df.withColumn(layout.partition_column, layout.partition())
    if not pre_partitioned:
        with_partition_df = with_partition_df.hint("rebalance", layout.partition_column)
    return with_partition_df.sortWithinPartitions(*layout.sort_columns)


def serialize_layout(layout: Layout | None) -> dict | None:
    """Convert a layout to the dict stored in its table's metadata."""
    return asdict(layout) if layout else None


def deserialize_layout(record: dict | None) -> Layout | None:
    """Rebuild a layout from the output of :func:`serialize_layout`."""
    if record is None:
        return None
    if "grain" in record:
        return DatePartitioning(**record | {"cluster_by": tuple(record["cluster_by"])})
    return IdRangePartitioning(**record)
