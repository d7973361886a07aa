"""Reports on cleaned transactions that do not depend on customer segments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.measures import distinct_sketch, percent_of_rows


def compute_daily_totals(
    df: DataFrame, *group_by: str, **count_conditions: Column
) -> DataFrame:
    """Return the transaction count and total amount per purchase date, plus a count for each named condition."""
    return df.groupBy("purchase_date", *group_by).agg(
        F.count("*").alias("transactions"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.sum("amount").alias("total_amount"),
    )


def summarize_category_spend(silver_df: DataFrame) -> DataFrame:
    """Summarize spend, customers and returns by product category."""
    return silver_df.groupBy("item_category").agg(
        F.count("*").alias("transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("amount").alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        (F.sum("amount").cast("double") / F.count("*")).alias("avg_amount"),
        F.stddev("amount").alias("stddev_amount"),
        percent_of_rows("is_returned").alias("return_rate_pct"),
    )


def summarize_signup_cohorts(silver_df: DataFrame) -> DataFrame:
    """Compute the average days from signup to first purchase for each monthly signup cohort.

    Silver's ``days_to_first_purchase`` cannot be used because it is measured to each row's own purchase date.
    """
    return (
        silver_df.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("signup_date").alias("signup"),
            F.min("purchase_date").alias("first_purchase"),
            F.count("*").alias("transactions"),
            F.sum("amount").alias("total_amount"),
        )
        .groupBy(F.trunc("signup", "month").alias("signup_month"))
        .agg(
            F.count("*").alias("customers"),
            F.avg(F.date_diff("first_purchase", "signup")).alias(
                "avg_days_to_first_purchase"
            ),
            F.sum("transactions").alias("transactions"),
            F.sum("total_amount").alias("total_amount"),
        )
    )


def build_daily_customer_sketches(silver_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customer IDs for each purchase date.

    The sketches are a few kilobytes each and can be merged to estimate distinct customers over any date range.
    """
    return silver_df.groupBy("purchase_date").agg(
        F.count("*").alias("transactions"),
        distinct_sketch(F.col("customer_id")).alias("customers"),
    )


def estimate_monthly_customers(daily_sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct customers. The unpartitioned window has only one row per month."""
    cumulative_window = Window.orderBy("purchase_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        daily_sketches_df.groupBy(
            F.trunc("purchase_date", "month").alias("purchase_month")
        )
        .agg(
            F.sum("transactions").alias("transactions"),
            F.hll_union_agg("customers").alias("customers"),
        )
        .select(
            "purchase_month",
            "transactions",
            F.hll_sketch_estimate("customers").alias("customers_estimate"),
            F.hll_sketch_estimate(
                F.hll_union_agg("customers").over(cumulative_window)
            ).alias("customers_to_date_estimate"),
        )
    )
