"""K-means clustering on amount and category.

Transactions are read once and aggregated into distinct (amount, category) points, each weighted by
its row count. This is lossless, and prices repeat so often that the number of points grows far more
slowly than the table. Each iteration is one aggregation over the points, which several models can share.
Unless there are few enough categories to inline in the query plan, their totals and coordinates stay
in tables between iterations, and only one row per centroid is collected to the driver.

Spark ML's KMeans is not used because it does not accept initial centroids, has no tie-breaking rule,
ignores weights during initialization, and trains one model at a time.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from smeltery.operators.quantiles import exact_quantiles
from smeltery.plans.segments.features import (
    INLINE_CATEGORIES,
    FeatureSpace,
    collect_categories,
    collect_per_category,
    sort_categories,
    with_category_index,
)
from smeltery.plans.segments.model import (
    Centroid,
    SegmentModel,
    with_nearest_centroid_per_model,
)
from smeltery.plans.segments.model_table import ModelTable, TabledAssignment
from smeltery.plans.segments.totals import (
    FitMetrics,
    collect_per_centroid,
    mean_amount,
    aggregate_per_category,
)
from smeltery.session import cached, materialize

SEGMENTS = 5
MAX_STEPS = 50
FIXED_START_STEPS = 10
# A model has converged once an iteration reduces its mean squared distance by no more than this fraction.
SETTLED_GAIN = 0.001
# Number of initializations trained together. Keeping the best guards against a poor local optimum.
RESTARTS = 4
SEED = 42
# Points are repartitioned across the cluster's cores; this threshold avoids creating many tiny tasks.
_LEAST_POINTS_PER_TASK = 25_000


@dataclass(frozen=True)
class TrainingSet:
    """Points with ``amount``, ``category_index`` and ``weight``, plus their feature space and summary statistics."""

    points: DataFrame
    space: FeatureSpace
    category_rows: tuple[int, ...]
    lowest_amount: float
    highest_amount: float

    @property
    def rows(self) -> int:
        return sum(self.category_rows)


@contextmanager
def training_set(silver: DataFrame) -> Iterator[TrainingSet]:
    """Aggregate cleaned transactions into weighted points and cache them for the duration of the context.

    The points are first materialized in the shared directory, so executor loss never triggers a rescan of the input.
    """
    amount, weight = F.col("amount"), F.col("weight")
    distinct_points = materialize(
        silver.groupBy(amount.cast("double").alias("amount"), "item_category").agg(
            F.count("*").alias("weight")
        ),
        "points",
    )
    totals = collect_per_category(
        distinct_points,
        points=F.count("*"),
        rows=F.sum(weight),
        amounts=F.sum(weight * amount),
        lowest=F.min(amount),
        highest=F.max(amount),
    )
    categories = tuple(totals)
    category_rows = tuple(total.rows for total in totals.values())
    min_amount = min((total.lowest for total in totals.values()), default=0.0)
    max_amount = max((total.highest for total in totals.values()), default=0.0)
    max_partitions = (
        1 + sum(total.points for total in totals.values()) // _LEAST_POINTS_PER_TASK
    )
    num_partitions = min(
        max_partitions, silver.sparkSession.sparkContext.defaultParallelism
    )
    indexed_points = with_category_index(distinct_points, categories).drop(
        "item_category"
    )
    with cached(
        indexed_points.repartition(num_partitions, "amount", "category_index")
    ) as points:
        mean, stddev = min_amount, 0.0
        if min_amount < max_amount:
            mean = math.fsum(total.amounts for total in totals.values()) / sum(
                category_rows
            )
            (sum_of_squares,) = points.agg(F.sum(weight * (amount - mean) ** 2)).first()
            stddev = math.sqrt(sum_of_squares / (sum(category_rows) - 1))
        yield TrainingSet(
            points,
            FeatureSpace(mean, stddev, categories),
            category_rows,
            min_amount,
            max_amount,
        )


def to_unit_weight_points(silver: DataFrame, space: FeatureSpace) -> DataFrame:
    """Convert transactions to points of weight 1, for a single pass where pre-aggregation is not worth the cost."""
    return with_category_index(silver, space.categories).select(
        F.col("amount").cast("double"), "category_index", F.lit(1).alias("weight")
    )


@dataclass(frozen=True)
class Assignment(FitMetrics):
    """The assignment of points to a model's centroids, as one row of totals per centroid and category."""

    model: SegmentModel

    @property
    def variances(self) -> list[float | None]:
        """Within-cluster variances: the mean squared distance of each cluster's rows to their own mean."""
        shifts = map(self.model.gap, self.model.centroids, self.recentred().centroids)
        cluster_stats = zip(
            self._per_centroid("squared_distances"), self.sizes, shifts, strict=True
        )
        return [
            max(sse / count - shift**2, 0.0) if count else None
            for sse, count, shift in cluster_stats
        ]

    def recentred(self, decay_factor: float = 0.0) -> SegmentModel:
        """Return the model with each centroid moved to the mean of its rows. Empty clusters keep their position.

        ``decay_factor`` is the weight of each previously assigned row relative to a newly assigned row.
        """
        pairs = zip(self.model.centroids, self.totals, strict=True)
        return replace(
            self.model,
            centroids=tuple(
                _update_centroid(old, totals, old.weight * decay_factor)
                for old, totals in pairs
            ),
        )


def _update_centroid(
    old: Centroid, totals: Sequence[Row], old_weight: float
) -> Centroid:
    if not totals:
        return replace(old, weight=old_weight)
    row_counts = {total.category_index: total.rows for total in totals}
    weight = old_weight + sum(row_counts.values())
    mean = mean_amount(totals)
    shares = tuple(
        (share * old_weight + row_counts.get(index, 0)) / weight
        for index, share in enumerate(old.shares)
    )
    return Centroid(mean + (old.amount - mean) * old_weight / weight, shares, weight)


def assign_points(
    points: DataFrame,
    models: Sequence[SegmentModel],
    previous: SegmentModel | None = None,
) -> list[Assignment]:
    """Assign points to each model's centroids in one pass. Rows count as moved if ``previous`` assigned them elsewhere."""
    if previous:
        points = previous.with_nearest_centroid(points).selectExpr(
            *points.columns, "customer_segment AS previous"
        )
    totals = aggregate_per_category(with_nearest_centroid_per_model(points, models))
    totals_per_model = collect_per_centroid(
        totals, [len(model.centroids) for model in models]
    )
    return list(map(Assignment, totals_per_model, models))


def _iterate_lloyd_steps(
    data: TrainingSet, models: Sequence[SegmentModel], count_moves: bool = False
) -> Iterator[list[Assignment] | list[TabledAssignment]]:
    """Run Lloyd's algorithm indefinitely, yielding each model's assignment. ``count_moves`` requires a single model."""
    if len(data.space.categories) > INLINE_CATEGORIES:
        yield from ModelTable.of(data.points.sparkSession, models).steps(
            data.points, count_moves
        )
    else:
        previous = None
        while True:
            assignments = assign_points(
                data.points, models, previous if count_moves else None
            )
            yield assignments
            previous = models[0]
            models = [assignment.recentred() for assignment in assignments]


def _validate_cluster_counts(*cluster_counts: int) -> None:
    if min(cluster_counts) < 1:
        raise ValueError(
            f"A model needs at least one segment, not {min(cluster_counts)}"
        )


def init_fixed_centroids(
    data: TrainingSet, cluster_counts: Sequence[int]
) -> list[SegmentModel]:
    """For each k, initialize centroids at the medians of k equal-frequency amount bins.

    Every centroid starts with the overall category distribution.
    """
    _validate_cluster_counts(*cluster_counts)
    if not data.rows:
        return [SegmentModel(data.space, ()) for _ in cluster_counts]
    probabilities = [
        Fraction(2 * bin_index + 1, 2 * k)
        for k in cluster_counts
        for bin_index in range(k)
    ]
    amount_stats = data.rows, data.lowest_amount, data.highest_amount
    amounts = iter(
        exact_quantiles(data.points, "amount", "weight", probabilities, *amount_stats)
    )
    shares = tuple(count / data.rows for count in data.category_rows)
    return [
        SegmentModel(
            data.space, tuple(Centroid(next(amounts), shares) for _ in range(k))
        )
        for k in cluster_counts
    ]


def train_from_fixed_init(
    data: TrainingSet,
    cluster_counts: Sequence[int] = (SEGMENTS,),
    steps: int = FIXED_START_STEPS,
) -> list[SegmentModel]:
    """Train one reproducible model per cluster count, using fixed initial centroids and a fixed iteration count."""
    models = init_fixed_centroids(data, cluster_counts)
    if steps < 1:
        return models
    *_, final_assignments = islice(_iterate_lloyd_steps(data, models), steps)
    return [assignment.recentred() for assignment in final_assignments]


def iterate_until_converged(
    data: TrainingSet, model: SegmentModel, max_steps: int = MAX_STEPS
) -> Iterator[FitMetrics]:
    """Yield fit metrics for each iteration, until no row changes cluster or ``max_steps`` is reached."""
    for (assignment,) in islice(
        _iterate_lloyd_steps(data, [model], count_moves=True),
        max_steps if data.rows else 0,
    ):
        yield assignment
        if not assignment.moved_rows:
            return


def init_kmeans_plus_plus(
    data: TrainingSet, size: int = SEGMENTS, starts: int = 1, seed: int = SEED
) -> list[SegmentModel]:
    """Return independent k-means++ initializations.

    Each centroid after the first is a row sampled in proportion to its squared distance from the nearest centroid.
    Every point gets an exponentially distributed key whose rate is its sampling weight, so weighted sampling
    reduces to taking the minimum. The randomness comes from a hash of the point, so task retries are deterministic.
    If there are fewer than ``size`` distinct points, all of them become centroids.
    """
    _validate_cluster_counts(size)
    models = [SegmentModel(data.space, ())] * starts
    for centroid_index in range(size):
        point_hash = F.xxhash64(
            F.lit(seed), F.lit(centroid_index), "model", "category_index", "amount"
        )
        uniform = (F.shiftrightunsigned(point_hash, 12) + 0.5) / 2.0**52
        sampling_key = F.try_divide(
            -F.log(uniform),
            F.col("weight") * F.coalesce("squared_distance", F.lit(1.0)),
        )
        sampled_points = (
            with_nearest_centroid_per_model(data.points, models)
            .withColumn("wait", sampling_key)
            .groupBy("model")
            .agg(F.min_by("amount", "wait"), F.min_by("category_index", "wait"))
        )
        for model_index, amount, category_index in sampled_points.dropna().collect():
            shares = tuple(
                float(index == category_index)
                for index in range(len(data.space.categories))
            )
            models[model_index] = SegmentModel(
                data.space, (*models[model_index].centroids, Centroid(amount, shares))
            )
    return models


def train(
    data: TrainingSet,
    size: int = SEGMENTS,
    max_steps: int = MAX_STEPS,
    seed: int = SEED,
) -> SegmentModel:
    """Train several k-means++ initializations together and return the model with the lowest cost.

    Training stops when the best model converges or ``max_steps`` is reached. Segment ids are ordered by ascending amount.
    """
    if not data.rows:
        return SegmentModel(data.space, ())
    initial_models = init_kmeans_plus_plus(data, size, RESTARTS, seed)
    previous_costs = [math.inf] * RESTARTS
    best_assignment = None
    for assignments in islice(_iterate_lloyd_steps(data, initial_models), max_steps):
        costs = [assignment.mean_squared_distance for assignment in assignments]
        best_index = costs.index(min(costs))
        best_assignment = assignments[best_index]
        if costs[best_index] >= previous_costs[best_index] * (1 - SETTLED_GAIN):
            break
        previous_costs = costs
    best_model = best_assignment.recentred() if best_assignment else initial_models[0]
    return replace(
        best_model,
        centroids=tuple(
            sorted(best_model.centroids, key=lambda centroid: centroid.amount)
        ),
    )


def apply_mini_batch_update(
    model: SegmentModel, silver: DataFrame, decay_factor: float = 1.0
) -> SegmentModel:
    """Update a model with new transactions without rereading historical data (mini-batch k-means).

    With a ``decay_factor`` of 1, each centroid remains the mean of all rows ever assigned to it; lower values
    down-weight older rows. Feature scaling is unchanged, and new categories are added as new dimensions.
    """
    extended_model = model.over_categories(
        sort_categories([*model.space.categories, *collect_categories(silver)])
    )
    (assignment,) = assign_points(
        to_unit_weight_points(silver, extended_model.space), [extended_model]
    )
    return assignment.recentred(decay_factor)
