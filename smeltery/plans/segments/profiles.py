"""Reports on segmented transactions. Each scans its input once and aggregates before shuffling."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.measures import (
    distinct_sketch,
    estimated_percentiles,
    most_frequent,
    percent_of_rows,
    rounded_quotient,
)
from smeltery.functions.parsing import MONEY
from smeltery.operators.rows import union_all


def _round_to_cents(amount: Column) -> Column:
    """Round to cents as a decimal. Values that overflow the decimal type have no cents and are left unchanged."""
    return F.coalesce(F.round(amount.try_cast(MONEY), 2).cast("double"), amount)


def _to_money_decimal(amount: Column) -> Column:
    """Convert to ``MONEY``. Whole-cent values take a fast path that avoids the cast's double-to-string conversion."""
    value = amount.cast("double")
    cents = F.rint(value * 100)
    decimal_amount = cents.cast("int").cast("decimal(10,0)") * F.lit(Decimal("0.01"))
    return F.when(
        (F.abs(value) < 1e6) & (cents / 100 == value), decimal_amount.cast(MONEY)
    ).otherwise(amount.try_cast(MONEY))


def profile_segments(gold_df: DataFrame, stored: bool = False) -> DataFrame:
    """Compute each segment's size, customer count, spend, dominant category and return rate.

    A single scan aggregates at three levels: segment, segment and category, and segment and customer. Metrics are only
    computed at segment level, so the many customer rows are shuffled with null metrics. Set ``stored`` if the input is
    materialized and cheap to rescan: customers are then counted in a two-column scan, which avoids shuffling the nulls.
    """
    is_segment, is_category, is_customer = (
        F.col("level") == level for level in range(3)
    )
    row_count = F.count("*")
    amount = F.when(is_segment, F.col("amount").cast("double"))
    total_days = F.sum(F.when(is_segment, F.col("days_to_first_purchase")))
    return_count = F.when(is_segment, F.count_if(is_segment & F.col("is_returned")))
    exact_mean = rounded_quotient(
        F.try_sum(F.when(is_segment, _to_money_decimal(F.col("amount")))), row_count, 2
    )
    metrics = {
        "total_transactions": row_count,
        "avg_spend": F.coalesce(exact_mean, F.avg(amount)),
        "min_spend": _round_to_cents(F.min(amount)),
        "max_spend": _round_to_cents(F.max(amount)),
        "stddev_spend": _round_to_cents(F.stddev(amount)),
        "avg_days_to_purchase": rounded_quotient(
            total_days.cast("decimal(20,0)"), row_count, 1
        ),
        "return_rate_pct": rounded_quotient(return_count * 100, row_count, 1),
    }
    category = F.when(is_category, F.col("item_category"))
    customer = F.when(is_customer, F.col("customer_id"))
    aggregated_df = (
        gold_df.withColumn("level", F.explode(F.lit([0, 1] if stored else [0, 1, 2])))
        .groupBy(
            "customer_segment",
            "level",
            category.alias("category"),
            customer.alias("customer"),
        )
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("customers", F.col("customer").isNotNull().cast("bigint"))
    )
    if stored:
        customer_counts_df = gold_df.groupBy("customer_segment").agg(
            F.count_distinct("customer_id").alias("customers")
        )
        aggregated_df = union_all([aggregated_df, customer_counts_df])
    return (
        aggregated_df.groupBy("customer_segment")
        .agg(
            *(F.max(F.when(is_segment, F.col(name))).alias(name) for name in metrics),
            F.sum("customers").alias("unique_customers"),
            most_frequent(
                "category", F.when(is_category, F.col("total_transactions"))
            ).alias("dominant"),
        )
        .select(
            "customer_segment",
            "total_transactions",
            "unique_customers",
            "avg_spend",
            "min_spend",
            "max_spend",
            "stddev_spend",
            F.col("dominant.value").alias("dominant_category"),
            F.col("dominant.count").alias("dominant_category_transactions"),
            "avg_days_to_purchase",
            "return_rate_pct",
        )
        .orderBy("customer_segment")
    )


def profile_segments_approx(gold_df: DataFrame) -> DataFrame:
    """Estimate distinct customers and spend percentiles per segment using sketches, so only sketches are shuffled."""
    return gold_df.groupBy("customer_segment").agg(
        F.count("*").alias("transactions"),
        F.hll_sketch_estimate(distinct_sketch(F.col("customer_id"))).alias(
            "customers_estimate"
        ),
        *estimated_percentiles("amount", "amount", (50, 90, 99)),
    )


def compute_category_mix(gold_df: DataFrame) -> DataFrame:
    """Compute each category's share and rank within its segment. Ties are broken by name, nulls first.

    The window functions run on pre-aggregated data, with one row per segment and category.
    """
    segment_window = Window.partitionBy("customer_segment")
    count = F.col("category_transactions")
    return (
        gold_df.groupBy("customer_segment", "item_category")
        .agg(F.count("*").alias("category_transactions"))
        .withColumn("share_pct", count * 100.0 / F.sum(count).over(segment_window))
        .withColumn(
            "category_rank",
            F.row_number()
            .over(segment_window.orderBy(count.desc(), "item_category"))
            .cast("bigint"),
        )
    )


def compute_monthly_trend(gold_df: DataFrame) -> DataFrame:
    """Compute monthly metrics per segment, including its share of the month's spend and its previous month's spend."""
    total = F.col("total_amount")
    month = F.col("purchase_month")
    segment_window = Window.partitionBy("customer_segment").orderBy(month)
    is_consecutive_month = F.add_months(F.lag(month).over(segment_window), 1) == month
    return (
        gold_df.groupBy(
            "customer_segment",
            F.trunc("purchase_date", "month").alias("purchase_month"),
        )
        .agg(
            F.count("*").alias("transactions"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.sum("amount").alias("total_amount"),
            percent_of_rows("is_returned").alias("return_rate_pct"),
        )
        .withColumn(
            "amount_share_pct",
            total * 100.0 / F.sum(total).over(Window.partitionBy(month)),
        )
        .withColumn(
            "previous_month_amount",
            F.when(is_consecutive_month, F.lag(total).over(segment_window)),
        )
    )


def roll_up_customers(gold_df: DataFrame) -> DataFrame:
    """Compute each customer's totals and their most frequent segment and category."""
    customer_col = "customer_id"
    segment_col = "customer_segment"
    category_col = "item_category"
    aggregated_df = (
        gold_df.filter(F.col(customer_col).isNotNull())
        .groupingSets(
            [[customer_col, segment_col], [customer_col, category_col]],
            customer_col,
            segment_col,
            category_col,
        )
        .agg(
            (F.grouping(segment_col) == 0).alias("is_segment"),
            F.count("*").alias("transactions"),
            F.count_if("is_returned").alias("returned"),
            F.sum("amount").alias("total_amount"),
        )
    )
    is_segment = F.col("is_segment")
    transaction_count = F.col("transactions")
    metric_cols = ("transactions", "returned", "total_amount")
    return aggregated_df.groupBy(customer_col).agg(
        *(F.sum(F.when(is_segment, F.col(name))).alias(name) for name in metric_cols),
        F.count_if(is_segment).alias("segments"),
        most_frequent(segment_col, F.when(is_segment, transaction_count))[
            "value"
        ].alias("dominant_segment"),
        most_frequent(category_col, F.when(~is_segment, transaction_count))[
            "value"
        ].alias("dominant_category"),
    )


def count_customer_transitions(gold_df: DataFrame) -> DataFrame:
    """Count customers by month, current segment and the segment of their previous active month.

    A customer's monthly segment is their most frequent one, with ties broken by the lowest id.
    ``from_segment`` is null for new customers. The window function runs on one row per customer and month.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("purchase_month")
    return (
        gold_df.filter(F.col("customer_id").isNotNull())
        .groupBy(
            "customer_id",
            F.trunc("purchase_date", "month").alias("purchase_month"),
            "customer_segment",
        )
        .count()
        .repartition("customer_id")
        .groupBy("customer_id", "purchase_month")
        .agg(
            most_frequent("customer_segment", F.col("count"))["value"].alias(
                "to_segment"
            )
        )
        .withColumn("from_segment", F.lag("to_segment").over(customer_window))
        .groupBy("purchase_month", "from_segment", "to_segment")
        .agg(F.count("*").alias("customers"))
    )


def find_farthest_transactions(gold_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` rows farthest from their centroid in each segment.

    Spark applies the limit within each task before the shuffle, so a whole segment is never sent to one partition.
    """
    distance_window = Window.partitionBy("customer_segment").orderBy(
        F.round(F.col("distance") ** 2, 9).desc(),
        "amount",
        "item_category",
        "transaction_id",
    )
    return (
        gold_df.withColumn("distance_rank", F.row_number().over(distance_window))
        .filter(F.col("distance_rank") <= top_n)
        .withColumn("distance_rank", F.col("distance_rank").cast("bigint"))
        .select(
            "customer_segment",
            "distance_rank",
            "transaction_id",
            "amount",
            "item_category",
            "distance",
        )
    )
