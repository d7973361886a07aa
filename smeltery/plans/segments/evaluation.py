"""Model inspection and evaluation: centroid listings, clustering metrics, drift and segment migration."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.literals import nested_literal
from smeltery.operators.rows import union_all
from smeltery.plans.segments.model import SegmentModel
from smeltery.plans.segments.totals import FitMetrics
from smeltery.plans.segments.training import Assignment
from smeltery.session import create_local_dataframe

_CATEGORY_SHARES_TYPE = "array<struct<category: string, value: double>>"
_CLUSTER_GEOMETRY_SCHEMA = "scatters array<double>, gaps array<array<double>>"


def davies_bouldin_index(scatters: Column, centroid_distances: Column) -> Column:
    """Compute the mean similarity of each cluster to its most similar cluster; lower is better.

    Empty clusters have a null scatter and are excluded. Returns null if fewer than two clusters remain.
    """

    def max_similarity(scatter: Column, index: Column) -> Column:
        return F.array_max(
            F.zip_with(
                scatters,
                centroid_distances[index],
                lambda other, distance: F.try_divide(scatter + other, distance),
            )
        )

    similarities = F.array_compact(F.transform(scatters, max_similarity))
    total = F.aggregate(similarities, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.size(similarities)).alias("davies_bouldin_index")


def centroids(spark: SparkSession, model: SegmentModel) -> DataFrame:
    """Return one row per centroid with its amount, category coordinates and weight."""
    rows = [
        (centroid_id, centroid.amount, model.named_shares(centroid), centroid.weight)
        for centroid_id, centroid in enumerate(model.centroids, 1)
    ]
    return create_local_dataframe(
        spark,
        rows,
        f"centroid_id bigint, amount double, categorical_value {_CATEGORY_SHARES_TYPE}, weight double",
    )


def get_centroid_features(spark: SparkSession, model: SegmentModel) -> DataFrame:
    """Return one row per centroid and feature, sorted by both, with the amount in original units."""
    rows = []
    for centroid_id, centroid in enumerate(model.centroids, 1):
        rows += [
            (centroid_id, "amount", centroid.amount, []),
            (centroid_id, "item_category", None, model.named_shares(centroid)),
        ]
    schema = f"centroid_id bigint, feature string, numerical_value double, categorical_value {_CATEGORY_SHARES_TYPE}"
    return create_local_dataframe(spark, rows, schema).orderBy("centroid_id", "feature")


def compute_cluster_metrics(spark: SparkSession, assignment: Assignment) -> DataFrame:
    """Return each cluster's size and scatter, with the model's Davies-Bouldin index and mean squared distance."""
    model = assignment.model
    scatters = assignment.scatters
    model_stats = assignment.mean_squared_distance, scatters, model.gaps()
    rows = [
        (
            centroid_id,
            centroid.amount,
            model.named_shares(centroid),
            size,
            scatter,
            *model_stats,
        )
        for centroid_id, (centroid, size, scatter) in enumerate(
            zip(model.centroids, assignment.sizes, scatters), 1
        )
    ]
    schema = (
        f"centroid_id bigint, amount double, categorical_value {_CATEGORY_SHARES_TYPE}, transactions bigint, scatter double, "
        f"mean_squared_distance double, {_CLUSTER_GEOMETRY_SCHEMA}"
    )
    return create_local_dataframe(spark, rows, schema).select(
        "centroid_id",
        "amount",
        "categorical_value",
        "transactions",
        "scatter",
        davies_bouldin_index(F.col("scatters"), F.col("gaps")),
        "mean_squared_distance",
    )


def compare_models(spark: SparkSession, assignments: Iterable[Assignment]) -> DataFrame:
    """Return each model's segment count ``k``, mean squared distance, Davies-Bouldin index and segment sizes."""
    rows = [
        (
            len(assignment.sizes),
            assignment.mean_squared_distance,
            assignment.sizes,
            assignment.scatters,
            assignment.model.gaps(),
        )
        for assignment in assignments
        if assignment.sizes
    ]
    schema = f"k bigint, mean_squared_distance double, segment_sizes array<bigint>, {_CLUSTER_GEOMETRY_SCHEMA}"
    return create_local_dataframe(spark, rows, schema).select(
        "k",
        "mean_squared_distance",
        davies_bouldin_index(F.col("scatters"), F.col("gaps")),
        "segment_sizes",
    )


def evaluate_per_dataset(
    spark: SparkSession, assignments: Mapping[str, Assignment]
) -> DataFrame:
    """Return a model's mean squared distance and Davies-Bouldin index on each non-empty named dataset."""
    return union_all(
        compare_models(spark, [assignment] if sum(assignment.sizes) else []).select(
            F.lit(name).alias("data_set"),
            F.lit(sum(assignment.sizes)).cast("bigint").alias("transactions"),
            "mean_squared_distance",
            "davies_bouldin_index",
            "segment_sizes",
        )
        for name, assignment in assignments.items()
    )


def compute_silhouette_scores(
    points_df: DataFrame, assignment: Assignment
) -> DataFrame:
    """Compute each segment's mean silhouette score using squared Euclidean distance; near 1 means well separated.

    A row's mean squared distance to all rows of a segment equals its squared distance to their mean plus
    their variance, so the result is exact without pairwise comparisons. A row in a singleton segment
    scores 0. The score is null if there is only one segment.
    """
    recentred_model = assignment.recentred()
    sizes = assignment.sizes
    variances = nested_literal(assignment.variances, "array<double>")
    segment_index = F.col("customer_segment").cast("int") - 1
    size = F.col("size")
    segment_distances = F.zip_with(
        "squared_distances",
        variances,
        lambda squared_distance, variance: squared_distance + variance,
    )
    within = F.col("to_segments")[segment_index] * size / (size - 1)
    between = F.array_min(
        F.filter("to_segments", lambda _, index: index != segment_index)
    )
    silhouette = F.when(
        size > 1, F.try_divide(between - within, F.greatest(between, within))
    ).otherwise(between * 0)
    return (
        recentred_model.with_squared_distances(
            assignment.model.with_nearest_centroid(points_df)
        )
        .withColumns(
            {
                "to_segments": segment_distances,
                "size": nested_literal(sizes, "array<bigint>")[segment_index],
            }
        )
        .groupBy("customer_segment")
        .agg(
            F.sum("weight").alias("transactions"),
            (F.sum(F.col("weight") * silhouette) / F.sum("weight")).alias("silhouette"),
        )
    )


def build_training_log(
    spark: SparkSession, iteration_metrics: Iterable[FitMetrics]
) -> DataFrame:
    """Return one row of metrics per training iteration."""
    rows = [
        (step, metrics.moved_rows, metrics.mean_squared_distance, metrics.sizes)
        for step, metrics in enumerate(iteration_metrics, 1)
    ]
    schema = "step bigint, moved_rows bigint, mean_squared_distance double, segment_sizes array<bigint>"
    return create_local_dataframe(spark, rows, schema)


def compute_monthly_drift(silver_df: DataFrame, model: SegmentModel) -> DataFrame:
    """Compute the mean squared distance and Davies-Bouldin index per purchase month against fixed centroids."""
    distance = F.col("distance")
    segment = F.col("customer_segment")
    scatters = [
        F.avg(F.when(segment == segment_id, distance))
        for segment_id in range(1, len(model.centroids) + 1)
    ]
    return (
        model.score(silver_df)
        .groupBy(F.trunc("purchase_date", "month").alias("purchase_month"))
        .agg(
            F.count("*").alias("transactions"),
            F.avg(distance * distance).alias("mean_squared_distance"),
            F.array(*scatters).alias("scatters"),
            F.count_if("unseen_category").alias("unknown_category_rows"),
        )
        .select(
            "purchase_month",
            "transactions",
            "mean_squared_distance",
            davies_bouldin_index(
                F.col("scatters"), nested_literal(model.gaps(), "array<array<double>>")
            ),
            "unknown_category_rows",
        )
    )


def compute_delivery_drift(deliveries_df: DataFrame, baseline: Assignment) -> DataFrame:
    """Measure the drift of each cleaned delivery from the model's historical baseline.

    ``segment_shift`` is the population stability index (PSI) of the segment shares; by convention, a value
    above 0.1 warrants investigation. Both distributions are smoothed by 0.5 per segment to avoid zero counts.
    """
    num_segments = len(baseline.sizes)
    distance = F.col("distance")
    psi = F.lit(0.0)
    for segment_id, size in enumerate(baseline.sizes, 1):
        expected_share = (size + 0.5) / (sum(baseline.sizes) + num_segments / 2)
        actual_share = (F.count_if(F.col("customer_segment") == segment_id) + 0.5) / (
            F.count("*") + num_segments / 2
        )
        psi += (actual_share - expected_share) * F.log(actual_share / expected_share)
    return (
        baseline.model.score(deliveries_df)
        .groupBy("loaded_at")
        .agg(
            F.count("*").alias("transactions"),
            F.count_if("unseen_category").alias("unknown_category_rows"),
            F.avg(distance * distance).alias("mean_squared_distance"),
            psi.alias("segment_shift"),
        )
    )


def compute_segment_migration(
    silver_df: DataFrame, old_model: SegmentModel, new_model: SegmentModel
) -> DataFrame:
    """Summarise segment migration between two models. Both score the same row, so no join key is needed."""
    old_scored_df = old_model.score(silver_df).selectExpr(
        "amount", "item_category", "customer_segment AS old_segment"
    )
    old_segment_total = F.sum("transactions").over(Window.partitionBy("old_segment"))
    return (
        new_model.score(old_scored_df)
        .groupBy("old_segment", F.col("customer_segment").alias("new_segment"))
        .agg(F.count("*").alias("transactions"), F.sum("amount").alias("total_amount"))
        .withColumn("share_of_old", F.col("transactions") / old_segment_total)
    )
