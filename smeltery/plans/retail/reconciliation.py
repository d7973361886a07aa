"""Row count reconciliation across Bronze, Silver and Gold. Each layer is measured independently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.parsing import parse_money
from smeltery.functions.text import is_missing
from smeltery.operators.rows import sum_by_key
from smeltery.operators.tallies import PrecomputedCounts, compute_aggregates, counted
from smeltery.plans.retail.silver import is_valid_transaction, cast_to_silver_schema

# Boolean columns returned by :func:`totals` that must all be true.
RECONCILIATION_CHECKS = (
    "silver_has_data",
    "gold_matches_silver",
    "filtered_count_valid",
)


def bronze_count_conditions() -> dict[str, Column]:
    """Return the row predicate for each Bronze count."""
    return {
        "bronze_total": F.lit(True),
        "bronze_invalid_amounts": ~F.coalesce(
            parse_money(F.col("amount")) > 0, F.lit(False)
        ),
        "bronze_null_purchase_dates": is_missing(F.col("purchase_date")),
    }


def count_bronze_rows(bronze_rows: DataFrame | PrecomputedCounts) -> DataFrame:
    """Return one row with the Bronze counts required by :func:`totals`."""
    return counted(bronze_rows, bronze_count_conditions())


def row_count(rows: DataFrame | PrecomputedCounts, layer: str) -> DataFrame:
    """Return the row count of the ``silver`` or ``gold`` layer as a one-row DataFrame for :func:`totals`."""
    return compute_aggregates(rows, {f"{layer}_total": F.count("*")})


def totals(
    bronze_rows: DataFrame | PrecomputedCounts,
    silver_rows: DataFrame | PrecomputedCounts,
    gold_rows: DataFrame | PrecomputedCounts,
) -> DataFrame:
    """Return one row with the layer totals, their differences and the three reconciliation checks.

    ``expected_filtered_rows`` is only an estimate. It double-counts rows with both an invalid amount and
    a missing date, and misses unparseable dates, so only a lower bound is checked.
    """
    return reconcile_layer_counts(
        count_bronze_rows(bronze_rows),
        row_count(silver_rows, "silver"),
        row_count(gold_rows, "gold"),
    )


def reconcile_layer_counts(*layer_counts: DataFrame) -> DataFrame:
    """Build the :func:`totals` report from the aggregated counts of the three layers."""
    bronze_total = F.col("bronze_total")
    silver_total = F.col("silver_total")
    gold_total = F.col("gold_total")
    invalid_amounts = F.col("bronze_invalid_amounts")
    null_dates = F.col("bronze_null_purchase_dates")
    filtered_count = bronze_total - silver_total
    return sum_by_key(layer_counts).select(
        bronze_total,
        invalid_amounts,
        null_dates,
        (invalid_amounts + null_dates).alias("expected_filtered_rows"),
        silver_total,
        filtered_count.alias("actual_filtered_rows"),
        gold_total,
        (silver_total - gold_total).alias("silver_to_gold_diff"),
        (silver_total > 0).alias("silver_has_data"),
        (gold_total == silver_total).alias("gold_matches_silver"),
        (filtered_count >= invalid_amounts).alias("filtered_count_valid"),
    )


def reconcile_by_day(
    bronze_df: DataFrame, silver_df: DataFrame, gold_df: DataFrame
) -> DataFrame:
    """Compare row counts and amounts across layers by purchase date.

    Raw rows with a missing or unparseable date are grouped under a null date.
    """
    date_column = "purchase_date"
    rejected_count = F.count_if(~is_valid_transaction()).alias("rejected_rows")
    daily_totals = [
        cast_to_silver_schema(bronze_df)
        .groupBy(date_column)
        .agg(F.count("*").alias("bronze_rows"), rejected_count),
        silver_df.groupBy(date_column).agg(
            F.count("*").alias("silver_rows"), F.sum("amount").alias("silver_amount")
        ),
        gold_df.groupBy(date_column).agg(
            F.count("*").alias("gold_rows"), F.sum("amount").alias("gold_amount")
        ),
    ]
    is_bronze_reconciled = F.col("bronze_rows") == F.col("rejected_rows") + F.col(
        "silver_rows"
    )
    return sum_by_key(daily_totals, date_column).select(
        date_column,
        "bronze_rows",
        "rejected_rows",
        "silver_rows",
        "gold_rows",
        "silver_amount",
        "gold_amount",
        (is_bronze_reconciled & (F.col("gold_rows") == F.col("silver_rows"))).alias(
            "balanced"
        ),
    )
