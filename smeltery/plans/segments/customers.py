"""Segmentation at the customer level rather than the transaction level."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.functions.literals import nested_literal
from smeltery.plans.segments.features import collect_categories, with_category_index
from smeltery.plans.segments.training import MAX_STEPS, RESTARTS, SEED, SEGMENTS
from smeltery.session import materialize

# Convergence tolerance: training stops once no centroid moves further than this in an iteration.
_SETTLED_MOVE = 0.001


def segment_customers(
    silver: DataFrame, size: int = SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Cluster customers by standardised mean spend and by the share of each category in their purchases.

    All customers are weighted equally, including the guest account. Segment ids are ordered by ascending spend.
    """
    purchases = materialize(
        silver.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "item_category")
        .agg(
            F.count("*").alias("transactions"),
            F.sum(F.col("amount").cast("double")).alias("amount"),
        ),
        "customer-categories",
    )
    categories = collect_categories(purchases)
    customers = materialize(
        with_category_index(purchases, categories)
        .groupBy("customer_id")
        .agg(
            F.sum("transactions").alias("transactions"),
            (F.sum("amount") / F.sum("transactions")).alias("avg_amount"),
            F.sort_array(
                F.collect_list(F.struct("category_index", "transactions"))
            ).alias("per_category"),
        ),
        "customers",
    )
    output_cols = ["customer_id", "transactions", "avg_amount"]
    if not categories:
        return customers.select(
            *output_cols, F.lit(None).cast("bigint").alias("customer_segment")
        )

    mean, stddev = customers.agg(F.avg("avg_amount"), F.stddev("avg_amount")).first()
    scaled_spend = (F.col("avg_amount") - mean) / stddev if stddev else F.lit(0.0)
    indices = F.array_prepend(
        F.transform("per_category", lambda entry: entry.category_index + 1), 0
    )
    shares = F.transform(
        "per_category", lambda entry: entry.transactions / F.col("transactions")
    )
    features = _sparse_vector(
        1 + len(categories), indices, F.array_prepend(shares, scaled_spend)
    )
    points = materialize(
        customers.select(*output_cols, features.alias("features")), "customer-points"
    )
    model = _fit(points, size, seed)
    centroids_by_spend = sorted(
        enumerate(model.clusterCenters()), key=lambda item: tuple(item[1])
    )
    segment_by_cluster = {
        cluster: segment for segment, (cluster, _) in enumerate(centroids_by_spend, 1)
    }
    segment_ids = nested_literal(
        [segment_by_cluster[cluster] for cluster in sorted(segment_by_cluster)],
        "array<bigint>",
    )
    return model.transform(points).select(
        *output_cols, segment_ids[F.col("prediction")].alias("customer_segment")
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via its JSON representation, since no built-in function creates one from arrays."""
    vector_struct = F.struct(
        F.lit(0).alias("type"), F.lit(size).alias("size"), indices.alias("indices")
    )
    vector_json = F.to_json(
        F.struct(vector_struct.withField("values", values).alias("vector"))
    )
    return F.from_json(
        vector_json, StructType().add("vector", VectorUDT()), {"mode": "FAILFAST"}
    ).vector


def _fit(points: DataFrame, size: int, seed: int) -> KMeansModel:
    """Fit with k-means|| and Lloyd's algorithm, retrying with a new seed in the rare case of an empty cluster."""
    # The block solver can fail if there are fewer points than clusters.
    kmeans = KMeans(
        k=size, initSteps=size, maxIter=MAX_STEPS, tol=_SETTLED_MOVE, solver="row"
    )
    for attempt in range(RESTARTS):
        model = kmeans.setSeed(seed + attempt).fit(points)
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            break
    return model
