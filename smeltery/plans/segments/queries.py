"""Entry points for segmentation jobs and reports. Each takes a Spark session and the raw data directory.

Any persisted output is written to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.plans.retail.inputs import (
    clean_rows,
    create_deployed_model_store,
    create_scratch_lakehouse,
    derive_gold_rows,
)
from smeltery.plans.segments import customers, evaluation, profiles, training
from smeltery.plans.segments.features import FeatureSpace


def segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned transaction with its standardised amount and one-hot encoded category."""
    silver_df = clean_rows(spark, data_dir)
    return FeatureSpace.of(silver_df).features(silver_df)


def segment_seeding(
    spark: SparkSession, data_dir: str, seed: int = training.SEED
) -> DataFrame:
    """Sample five initial centroids from all cleaned transactions with k-means++, in selection order."""
    with training.training_set(clean_rows(spark, data_dir)) as dataset:
        (assignment,) = training.assign_points(
            dataset.points, training.init_kmeans_plus_plus(dataset, seed=seed)
        )
    return evaluation.compute_cluster_metrics(spark, assignment).select(
        "centroid_id",
        "amount",
        F.filter("categorical_value", lambda share: share["value"] == 1)[0][
            "category"
        ].alias("item_category"),
        "transactions",
        "mean_squared_distance",
    )


def segment_model_train(
    spark: SparkSession, data_dir: str, size: int = training.SEGMENTS
) -> DataFrame:
    """Train and save the segment model, then return one row per centroid and feature of the saved model."""
    lakehouse = create_scratch_lakehouse(spark, namespace="training")
    lakehouse.gold.entry.namespace.create_if_missing(spark)
    with training.training_set(clean_rows(spark, data_dir)) as dataset:
        lakehouse.model.save(training.train(dataset, size))
    return evaluation.get_centroid_features(spark, lakehouse.model.load())


def segment_model_evaluate(
    spark: SparkSession, data_dir: str, size: int = training.SEGMENTS
) -> DataFrame:
    """Train and save the segment model, then evaluate the saved model on all cleaned transactions."""
    store = create_scratch_lakehouse(spark).model
    with training.training_set(clean_rows(spark, data_dir)) as dataset:
        store.save(training.train(dataset, size))
        (assignment,) = training.assign_points(dataset.points, [store.load()])
    return evaluation.compute_cluster_metrics(spark, assignment)


def segment_model_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a five-segment model with deterministic ids and centroids, and return its cluster metrics."""
    with training.training_set(clean_rows(spark, data_dir)) as dataset:
        (assignment,) = training.assign_points(
            dataset.points, training.train_from_fixed_init(dataset)
        )
    return evaluation.compute_cluster_metrics(spark, assignment).drop(
        "scatter", "davies_bouldin_index"
    )


def segment_training_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-iteration metrics from the fixed initialisation until no row is reassigned."""
    with training.training_set(clean_rows(spark, data_dir)) as dataset:
        (initial_model,) = training.init_fixed_centroids(dataset, [training.SEGMENTS])
        return evaluation.build_training_log(
            spark, training.iterate_until_converged(dataset, initial_model)
        )


def segment_k_comparison(
    spark: SparkSession, data_dir: str, sizes: range = range(2, 9)
) -> DataFrame:
    """Compare models with different numbers of segments. All are trained in the same passes over the data."""
    with training.training_set(clean_rows(spark, data_dir)) as dataset:
        return evaluation.compare_models(
            spark,
            training.assign_points(
                dataset.points, training.train_from_fixed_init(dataset, sizes)
            ),
        )


def segment_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deterministic model on its training data and on a holdout set of later deliveries."""
    with training.training_set(clean_rows(spark, data_dir)) as dataset:
        models = training.train_from_fixed_init(dataset)
        holdout_df = training.to_unit_weight_points(
            clean_rows(spark, data_dir, "transaction_loads"), dataset.space
        )
        (train_result,), (holdout_result,) = training.assign_points(
            dataset.points, models
        ), training.assign_points(holdout_df, models)
    return evaluation.evaluate_per_dataset(
        spark, {"training": train_result, "held_out": holdout_result}
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score for each segment of the deterministic model."""
    with training.training_set(clean_rows(spark, data_dir)) as dataset:
        (assignment,) = training.assign_points(
            dataset.points, training.train_from_fixed_init(dataset)
        )
    return evaluation.compute_silhouette_scores(dataset.points, assignment)


def segment_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly fit metrics for the deployed model to show when it needs retraining."""
    return evaluation.compute_monthly_drift(
        clean_rows(spark, data_dir), create_deployed_model_store(spark).load()
    )


def segment_retrain_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the deployed model with a retrained one, and count the transactions that move between segments."""
    silver_df = clean_rows(spark, data_dir)
    store = create_deployed_model_store(spark)
    old_model = store.load()
    with training.training_set(silver_df) as dataset:
        store.save(*training.train_from_fixed_init(dataset))
    return evaluation.compute_segment_migration(silver_df, old_model, store.load())


def segment_score_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score later deliveries with a saved model trained only on historical data."""
    store = create_scratch_lakehouse(spark).model
    with training.training_set(clean_rows(spark, data_dir)) as dataset:
        store.save(*training.train_from_fixed_init(dataset))
    scored_df = store.load().score(clean_rows(spark, data_dir, "transaction_loads"))
    return scored_df.withColumn("amount", F.col("amount").cast("double")).select(
        "row_id",
        "transaction_id",
        "amount",
        "item_category",
        "unseen_category",
        "customer_segment",
        "distance",
    )


def segment_delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each delivery's segment distribution from the historical baseline, using the deployed model."""
    model = create_deployed_model_store(spark).load()
    (baseline,) = training.assign_points(
        training.to_unit_weight_points(clean_rows(spark, data_dir), model.space),
        [model],
    )
    return evaluation.compute_delivery_drift(
        clean_rows(spark, data_dir, "transaction_loads"), baseline
    )


def customer_level_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a segment based on their spend level and category preference."""
    return customers.segment_customers(clean_rows(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the deployed model's segments by size, customer count, spend, dominant category and return rate."""
    return profiles.profile_segments(
        create_deployed_model_store(spark).load().score(clean_rows(spark, data_dir))
    )


def segment_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the deployed model's segments with approximate customer counts and spend percentiles."""
    return profiles.profile_segments_approx(derive_gold_rows(spark, data_dir))


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category breakdown for each segment of the deployed model."""
    return profiles.compute_category_mix(derive_gold_rows(spark, data_dir))


def segment_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly customer count, spend and return rate for each segment of the deployed model."""
    return profiles.compute_monthly_trend(derive_gold_rows(spark, data_dir))


def customer_segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's dominant segment and category under the deployed model."""
    return profiles.roll_up_customers(derive_gold_rows(spark, data_dir))


def customer_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between the deployed model's segments from one active month to the next."""
    return profiles.count_customer_transitions(derive_gold_rows(spark, data_dir))


def segment_farthest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 transactions farthest from their centroid in each segment of the deployed model."""
    return profiles.find_farthest_transactions(derive_gold_rows(spark, data_dir))
