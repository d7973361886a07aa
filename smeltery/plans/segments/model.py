"""The segment model: centroids, scoring and persistence.

Each row has an amount and a one-hot category, so its squared distance to a centroid has two terms: one
for the amount, and one that depends only on the category. The category term is precomputed, so
assigning a row costs a few multiplications per centroid regardless of the number of categories.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.plans.segments.features import (
    Categories,
    FeatureSpace,
    with_category_index,
    with_category_value,
)
from smeltery.sources.files import Journal

# Squared distances within this tolerance of the minimum are ties, broken by the lowest centroid id.
TIE_TOLERANCE = 1e-9

_DISTANCE_TERMS_TYPE = "array<struct<amount: double, category_term: double>>"


@dataclass(frozen=True)
class Centroid:
    """A cluster centre: amount in original units, one coordinate per category, and total weight of its rows."""

    amount: float
    shares: tuple[float, ...]
    weight: float = 0.0


@dataclass(frozen=True)
class SegmentModel:
    """A k-means model defined by its feature space and centroids. Centroid ids start at 1."""

    space: FeatureSpace
    centroids: tuple[Centroid, ...]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``unseen_category``, ``customer_segment`` and ``distance`` to every row.

        The columns are emitted by a single-row generator. Otherwise Spark would inline the nearest-centroid
        expression into downstream filters and joins on them, making those too large for efficient codegen.
        """
        prediction = F.struct(
            (F.col("category_index") == len(self.space.categories)).alias(
                "unseen_category"
            ),
            "customer_segment",
            F.sqrt("squared_distance").alias("distance"),
        )
        indexed_df = with_category_index(df, self.space.categories)
        return self.with_nearest_centroid(indexed_df).select(
            *df.columns, F.inline(F.array(prediction))
        )

    def with_nearest_centroid(self, indexed_df: DataFrame) -> DataFrame:
        """Add ``customer_segment`` and ``squared_distance`` to rows that have a ``category_index``."""
        with_terms_df = with_category_value(
            indexed_df, "_terms", self.distance_terms(), _DISTANCE_TERMS_TYPE
        )
        return find_nearest_centroid_by_terms(
            with_terms_df, self.space, len(self.centroids)
        )

    def with_squared_distances(self, indexed_df: DataFrame) -> DataFrame:
        """Add ``squared_distances``, one for each centroid, to rows that have a ``category_index``."""
        squared_distances_sql = (
            f"transform(_terms, term -> {_squared_distance_sql('term', self.space)})"
        )
        with_terms_df = with_category_value(
            indexed_df, "_terms", self.distance_terms(), _DISTANCE_TERMS_TYPE
        )
        return with_terms_df.withColumn(
            "squared_distances", F.expr(squared_distances_sql)
        ).drop("_terms")

    def distance_terms(self) -> list[list[dict]]:
        """Precompute each centroid's amount and category term per category, with the unseen category last."""
        terms = [[] for _ in range(len(self.space.categories) + 1)]
        for centroid in self.centroids:
            squared_norm = math.fsum(share * share for share in centroid.shares)
            for terms_for_category, share in zip(
                terms, (*centroid.shares, 0.0), strict=True
            ):
                category_term = max(1 + squared_norm - 2 * share, 0.0)
                terms_for_category.append(
                    {"amount": centroid.amount, "category_term": category_term}
                )
        return terms

    def gap(self, left: Centroid, right: Centroid) -> float:
        """Return the Euclidean distance between two centroids in the model's feature space."""
        scaled_amount_diff = (left.amount - right.amount) / (
            self.space.deviation or math.inf
        )
        return math.hypot(scaled_amount_diff, math.dist(left.shares, right.shares))

    def gaps(self) -> list[list[float]]:
        """Return the pairwise distance matrix of the centroids."""
        return [
            [self.gap(left, right) for right in self.centroids]
            for left in self.centroids
        ]

    def named_shares(self, centroid: Centroid) -> list[dict]:
        """Return a centroid's category coordinates, labelled with their category names."""
        pairs = zip(self.space.categories, centroid.shares, strict=True)
        return [{"category": category, "value": share} for category, share in pairs]

    def over_categories(self, categories: Categories) -> "SegmentModel":
        """Return the model extended to a larger set of categories, with the new coordinates set to 0."""

        def pad_centroid(centroid: Centroid) -> Centroid:
            share_by_category = dict(
                zip(self.space.categories, centroid.shares, strict=True)
            )
            return replace(
                centroid,
                shares=tuple(
                    share_by_category.get(category, 0.0) for category in categories
                ),
            )

        return SegmentModel(
            replace(self.space, categories=categories),
            tuple(map(pad_centroid, self.centroids)),
        )


def with_nearest_centroid_per_model(
    indexed_df: DataFrame, models: Sequence[SegmentModel]
) -> DataFrame:
    """Assign rows in one pass for several models that share a feature space; ``model`` holds the model index."""
    terms = list(zip(*(model.distance_terms() for model in models), strict=True))
    exploded_df = with_category_value(
        indexed_df, "_terms", terms, f"array<{_DISTANCE_TERMS_TYPE}>"
    ).select(*indexed_df.columns, F.posexplode("_terms").alias("model", "_terms"))
    return find_nearest_centroid_by_terms(
        exploded_df, models[0].space, max(len(model.centroids) for model in models)
    )


def _squared_distance_sql(term: str, space: FeatureSpace) -> str:
    scale = f"double('{space.deviation or math.inf!r}')"
    return f"pow((double(amount) - {term}.amount) / {scale}, 2) + {term}.category_term"


def find_nearest_centroid_by_terms(
    df: DataFrame, space: FeatureSpace, num_centroids: int
) -> DataFrame:
    """Find each row's nearest centroid from ``_terms``, unrolled for codegen. Missing centroids have null distance."""
    segments = range(1, max(num_centroids, 2) + 1)
    distance_exprs = [
        f"{_squared_distance_sql(f'get(_terms, {segment - 1})', space)} AS _to_{segment}"
        for segment in segments
    ]
    distance_cols_sql = ", ".join(f"_to_{segment}" for segment in segments)
    when_clauses = " ".join(
        f"WHEN _to_{segment} - squared_distance <= {TIE_TOLERANCE}D THEN {segment}L"
        for segment in segments
    )
    passthrough_cols = [f"`{name}`" for name in df.columns if name != "_terms"]
    return (
        df.selectExpr(*passthrough_cols, *distance_exprs)
        .selectExpr("*", f"least({distance_cols_sql}) AS squared_distance")
        .selectExpr(
            *passthrough_cols,
            f"CASE {when_clauses} END AS customer_segment",
            "squared_distance",
        )
    )


class ModelStore:
    """Versioned storage for a named model. Saves are atomic, and earlier versions remain readable."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._journal = Journal(spark, path)

    def version(self) -> int:
        """Return the current version, which equals the number of saves."""
        return self._journal.version()

    def progress(self) -> dict:
        """Return the metadata saved with the current model, such as the run that trained it."""
        version = self.version()
        return self._journal.read(version)["progress"] if version else {}

    def save(self, model: SegmentModel, progress: Mapping | None = None) -> None:
        """Save a model, including its scaling parameters and categories, as the new current version."""
        self._journal.write(
            self.version() + 1, {**asdict(model), "progress": dict(progress or {})}
        )

    def load(self, version: int | None = None) -> SegmentModel:
        """Load the given model version, defaulting to the current one."""
        record = self._journal.read(self.version() if version is None else version)
        space = record["space"]
        return SegmentModel(
            FeatureSpace(space["mean"], space["deviation"], tuple(space["categories"])),
            tuple(
                Centroid(entry["amount"], tuple(entry["shares"]), entry["weight"])
                for entry in record["centroids"]
            ),
        )
