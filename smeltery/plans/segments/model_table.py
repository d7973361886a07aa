"""Distributed training state for feature spaces with too many categories to collect totals on every iteration.

Centroid category coordinates are stored in a DataFrame that is joined to the points. Only each centroid's amount,
weight and squared norm are held on the driver. A model is collected once, when training finishes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.literals import nested_literal
from smeltery.operators.joins import expand, lookup
from smeltery.plans.segments.features import FeatureSpace
from smeltery.plans.segments.model import (
    Centroid,
    SegmentModel,
    find_nearest_centroid_by_terms,
)
from smeltery.plans.segments.totals import (
    CENTROID_KEY,
    FitMetrics,
    collect_per_centroid,
    mean_amount,
    aggregate_per_centroid,
    aggregate_per_category,
)
from smeltery.session import create_local_dataframe, materialize

_CATEGORY_SHARES_SCHEMA = (
    "model int, customer_segment bigint, category_index int, share double"
)
_CENTROID_SUMMARIES_TYPE = (
    "array<array<struct<amount: double, weight: double, squared_length: double>>>"
)


class Outline(NamedTuple):
    """A centroid summary that holds the squared norm of the category coordinates instead of the coordinates."""

    amount: float
    weight: float
    squared_length: float

    def recentred(self, totals: Sequence[Row]) -> "Outline":
        if not totals:
            return self._replace(weight=0.0)
        (total,) = totals
        return Outline(
            mean_amount(totals), float(total.rows), total.squared_rows / total.rows**2
        )


@dataclass(frozen=True)
class ModelTable:
    """Models that share a feature space. ``shares`` has one row per non-zero category coordinate."""

    space: FeatureSpace
    outlines: Sequence[Sequence[Outline]]
    shares: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, models: Sequence[SegmentModel]) -> "ModelTable":
        def summarise_centroid(centroid: Centroid) -> Outline:
            return Outline(
                centroid.amount,
                centroid.weight,
                math.fsum(share * share for share in centroid.shares),
            )

        share_rows = (
            (model_index, segment_id, category_index, share)
            for model_index, model in enumerate(models)
            for segment_id, centroid in enumerate(model.centroids, 1)
            for category_index, share in enumerate(centroid.shares)
            if share
        )
        summaries = [list(map(summarise_centroid, model.centroids)) for model in models]
        return cls(
            models[0].space,
            summaries,
            materialize(
                create_local_dataframe(spark, share_rows, _CATEGORY_SHARES_SCHEMA),
                "shares",
            ),
        )

    def steps(
        self, points_df: DataFrame, count_reassignments: bool
    ) -> Iterator[list["TabledAssignment"]]:
        """Yield Lloyd iterations indefinitely. Each is materialized, so executor loss recomputes at most the current one."""
        previous_table, table = None, self
        while True:
            input_df = points_df
            if previous_table and count_reassignments:
                input_df = previous_table._with_nearest(points_df).selectExpr(
                    *points_df.columns, "customer_segment AS previous"
                )
            category_totals_df = materialize(
                aggregate_per_category(table._with_nearest(input_df)), "step-totals"
            )
            model_totals = collect_per_centroid(
                aggregate_per_centroid(category_totals_df),
                list(map(len, table.outlines)),
            )
            summaries = [
                list(map(Outline.recentred, *pair))
                for pair in zip(table.outlines, model_totals, strict=True)
            ]
            previous_table, table = table, table._recentred(
                summaries, category_totals_df
            )
            yield [
                TabledAssignment(totals, table, model_index)
                for model_index, totals in enumerate(model_totals)
            ]

    def model(self, model_index: int) -> SegmentModel:
        """Collect the model at ``model_index`` to the driver."""
        summaries = self.outlines[model_index]
        share_matrix = [[0.0] * len(self.space.categories) for _ in summaries]
        arrow_table = (
            self.shares.filter(F.col("model") == model_index).drop("model").toArrow()
        )
        for segment_id, category_index, share in zip(
            *arrow_table.to_pydict().values(), strict=True
        ):
            share_matrix[segment_id - 1][category_index] = share
        pairs = zip(summaries, share_matrix, strict=True)
        return SegmentModel(
            self.space,
            tuple(
                Centroid(summary.amount, tuple(shares), summary.weight)
                for summary, shares in pairs
            ),
        )

    def _with_nearest(self, points_df: DataFrame) -> DataFrame:
        """Return one row per point and ``model``, with its ``customer_segment`` and ``squared_distance``."""

        def build_distance_term(summary: Column, centroid_index: Column) -> Column:
            key = F.struct(
                "model", (centroid_index + 1).cast("bigint").alias("customer_segment")
            )
            share = F.coalesce(F.try_element_at("_shares", key), F.lit(0.0))
            category_term = F.greatest(
                1 + summary.squared_length - 2 * share, F.lit(0.0)
            )
            return F.struct(
                summary.amount.alias("amount"), category_term.alias("category_term")
            )

        shares_map = F.map_from_entries(
            F.collect_list(F.struct(F.struct(*CENTROID_KEY), "share"))
        ).alias("_shares")
        category_indexes_df = points_df.sparkSession.range(
            len(self.space.categories)
        ).selectExpr("int(id) AS category_index")
        terms_df = (
            lookup(
                category_indexes_df,
                self.shares.groupBy("category_index").agg(shares_map),
                "category_index",
            )
            .select(
                "*",
                F.posexplode(_centroid_summaries_literal(self.outlines)).alias(
                    "model", "_outlines"
                ),
            )
            .select(
                "model",
                "category_index",
                F.transform("_outlines", build_distance_term).alias("_terms"),
            )
        )
        return find_nearest_centroid_by_terms(
            expand(points_df, terms_df, "category_index"),
            self.space,
            max(map(len, self.outlines)),
        )

    def _recentred(
        self, summaries: Sequence[Sequence[Outline]], category_totals_df: DataFrame
    ) -> "ModelTable":
        """Update each centroid to the mean of its assigned rows; empty clusters keep their coordinates."""
        weight = _centroid_summaries_literal(summaries)[F.col("model")][
            F.col("customer_segment").cast("int") - 1
        ].weight
        updated_df = category_totals_df.select(
            *CENTROID_KEY, "category_index", (F.col("rows") / weight).alias("share")
        )
        shares_df = updated_df.unionByName(self.shares.filter(weight == 0))
        return ModelTable(self.space, summaries, materialize(shares_df, "shares"))


def _centroid_summaries_literal(summaries: Sequence[Sequence[Outline]]) -> Column:
    return nested_literal(
        [
            [summary._asdict() for summary in model_summaries]
            for model_summaries in summaries
        ],
        _CENTROID_SUMMARIES_TYPE,
    )


@dataclass(frozen=True)
class TabledAssignment(FitMetrics):
    """An iteration's result: one row of totals per centroid, and the model's ``position`` in the updated table."""

    next_table: ModelTable
    position: int

    def recentred(self) -> SegmentModel:
        return self.next_table.model(self.position)
