"""Feature space for clustering transactions: standardised amount and one-hot encoded category."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from smeltery.functions.literals import nested_literal
from smeltery.operators.joins import lookup
from smeltery.session import create_local_dataframe

Categories = tuple[str | None, ...]

# Maximum number of categories to inline in the query plan as a literal; larger sets use a lookup join.
INLINE_CATEGORIES = 64


def sort_categories(categories: Iterable[str | None]) -> Categories:
    """Deduplicate categories and sort them by code point, nulls first."""
    return tuple(
        sorted(
            set(categories), key=lambda category: (category is not None, category or "")
        )
    )


def collect_per_category(
    rows: DataFrame, /, **aggregates: Column
) -> dict[str | None, Row]:
    """Collect aggregates by ``item_category`` in feature order, one row per category coordinate of a centroid."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    row_by_category = {
        row.item_category: row
        for row in rows.groupBy("item_category").agg(*agg_exprs).collect()
    }
    return {
        category: row_by_category[category]
        for category in sort_categories(row_by_category)
    }


def collect_categories(rows: DataFrame) -> Categories:
    """Collect the distinct categories in feature order."""
    return tuple(collect_per_category(rows, rows=F.count("*")))


def with_category_index(rows: DataFrame, categories: Categories) -> DataFrame:
    """Add a zero-based ``category_index``. All unseen categories map to ``len(categories)``."""
    unseen_index = len(categories)
    null_index = categories.index(None) if None in categories else unseen_index
    category = F.col("item_category")
    if len(categories) <= INLINE_CATEGORIES:
        position = F.array_position(
            nested_literal(list(categories), "array<string>"), category
        )
        index = F.pmod(position - 1, F.lit(unseen_index + 1))
    else:
        lookup_df = create_local_dataframe(
            rows.sparkSession,
            enumerate(categories),
            "category_index bigint, item_category string",
        )
        rows = lookup(rows, lookup_df, "item_category")
        index = F.coalesce("category_index", F.lit(unseen_index))
    return rows.withColumn(
        "category_index",
        F.when(category.isNull(), null_index).otherwise(index).cast("int"),
    )


def with_category_value(
    rows: DataFrame, col_name: str, values: Sequence, data_type: str
) -> DataFrame:
    """Add a column holding the element of ``values`` at each row's ``category_index``."""
    if len(values) <= INLINE_CATEGORIES + 1:
        return rows.withColumn(
            col_name,
            nested_literal(list(values), f"array<{data_type}>")[
                F.col("category_index")
            ],
        )
    lookup_df = create_local_dataframe(
        rows.sparkSession,
        enumerate(values),
        f"category_index int, {col_name} {data_type}",
    )
    return lookup(rows, lookup_df, "category_index")


@dataclass(frozen=True)
class FeatureSpace:
    """The mean and sample standard deviation of the training amounts, and the ordered training categories."""

    mean: float
    deviation: float
    categories: Categories

    @classmethod
    def of(cls, silver_df: DataFrame) -> "FeatureSpace":
        """Fit the feature space to cleaned transactions in a single pass by pooling per-category moments."""
        amount = F.col("amount").cast("double")
        moments = collect_per_category(
            silver_df,
            rows=F.count("*"),
            mean=F.avg(amount),
            variance=F.var_pop(amount),
            lowest=F.min(amount),
            highest=F.max(amount),
        )
        category_stats = moments.values()
        bounds = {
            bound for stats in category_stats for bound in (stats.lowest, stats.highest)
        }
        if len(bounds) < 2:
            return cls(max(bounds, default=0.0), 0.0, tuple(moments))
        row_count = sum(stats.rows for stats in category_stats)
        mean = (
            math.fsum(stats.rows * stats.mean for stats in category_stats) / row_count
        )
        sum_of_squares = math.fsum(
            stats.rows * (stats.variance + (stats.mean - mean) ** 2)
            for stats in category_stats
        )
        return cls(mean, math.sqrt(sum_of_squares / (row_count - 1)), tuple(moments))

    def features(self, silver_df: DataFrame) -> DataFrame:
        """Build a dense feature vector for each row. Training and scoring do not need this representation."""
        amount = F.col("amount").cast("double")
        index = F.col("category_index")
        scaled_amount = (
            (amount - self.mean) / self.deviation if self.deviation else F.lit(0.0)
        )
        leading_zeros, trailing_zeros = (
            F.array_repeat(F.lit(0.0), n)
            for n in (index, len(self.categories) - 1 - index)
        )
        return with_category_index(silver_df, self.categories).select(
            "transaction_id",
            amount.alias("amount"),
            "item_category",
            scaled_amount.alias("amount_scaled"),
            index.cast("bigint").alias("category_index"),
            F.concat(
                F.array(scaled_amount),
                leading_zeros,
                F.array(F.lit(1.0)),
                trailing_zeros,
            ).alias("features"),
        )
