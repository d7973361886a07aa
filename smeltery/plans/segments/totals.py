"""Aggregates of the points assigned to each centroid, and the fit metrics derived from them."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

CENTROID_KEY = ("model", "customer_segment")

# For each centroid of a model, the partial aggregates that together cover its assigned points.
CentroidTotals = tuple[tuple[Row, ...], ...]


def aggregate_per_category(assigned_df: DataFrame) -> DataFrame:
    """Aggregate by centroid and category. Rows count as reassigned unless a ``previous`` column matches their segment."""
    reassigned_weight_sql = (
        "if(customer_segment = previous, 0, weight)"
        if "previous" in assigned_df.columns
        else "weight"
    )
    agg_exprs = (
        "sum(weight) AS rows",
        f"sum({reassigned_weight_sql}) AS moved_rows",
        "sum(weight * amount) AS amounts",
        "min(amount) AS lowest",
        "max(amount) AS highest",
        "sum(weight * sqrt(squared_distance)) AS distances",
        "sum(weight * squared_distance) AS squared_distances",
    )
    return assigned_df.groupBy(*CENTROID_KEY, "category_index").agg(
        *map(F.expr, agg_exprs)
    )


def aggregate_per_centroid(category_totals_df: DataFrame) -> DataFrame:
    """Roll up category totals by centroid, adding ``squared_rows``, the sum of squared per-category row counts."""
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("rows", "moved_rows", "amounts", "distances", "squared_distances")
    )
    other_exprs = (
        "min(lowest) AS lowest",
        "max(highest) AS highest",
        "sum(pow(`rows`, 2)) AS squared_rows",
    )
    return category_totals_df.groupBy(*CENTROID_KEY).agg(
        *sum_exprs, *map(F.expr, other_exprs)
    )


def collect_per_centroid(
    totals_df: DataFrame, centroid_counts: Sequence[int]
) -> list[CentroidTotals]:
    """Collect totals to the driver, grouped by model and centroid, given each model's number of centroids."""
    rows_by_centroid = defaultdict(list)
    for row in sorted(totals_df.collect()):
        rows_by_centroid[row.model, row.customer_segment].append(row)
    return [
        tuple(tuple(rows_by_centroid[model_index, i + 1]) for i in range(k))
        for model_index, k in enumerate(centroid_counts)
    ]


def mean_amount(totals: Sequence[Row]) -> float:
    """Return the mean amount, clamped to the observed range to guard against floating-point error."""
    mean = math.fsum(total.amounts for total in totals) / sum(
        total.rows for total in totals
    )
    return min(
        max(mean, min(total.lowest for total in totals)),
        max(total.highest for total in totals),
    )


@dataclass(frozen=True)
class FitMetrics:
    """Metrics for how well a model's centroids fit their assigned points."""

    totals: CentroidTotals

    def _per_centroid(self, col_name: str) -> list:
        return [sum(row[col_name] for row in rows) for rows in self.totals]

    @property
    def sizes(self) -> list[int]:
        """The number of rows assigned to each centroid."""
        return self._per_centroid("rows")

    @property
    def moved_rows(self) -> int:
        return sum(self._per_centroid("moved_rows"))

    @property
    def mean_squared_distance(self) -> float | None:
        row_count = sum(self.sizes)
        return (
            sum(self._per_centroid("squared_distances")) / row_count
            if row_count
            else None
        )

    @property
    def scatters(self) -> list[float | None]:
        """The mean distance to the centroid within each cluster, or None for an empty cluster."""
        pairs = zip(self._per_centroid("distances"), self.sizes, strict=True)
        return [
            total_distance / row_count if row_count else None
            for total_distance, row_count in pairs
        ]
