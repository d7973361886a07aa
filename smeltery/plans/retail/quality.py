"""Data quality checks for Silver and Gold, row-level violation reports, and a quality gate for deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.parsing import parse_date, parse_flag
from smeltery.operators.checks import as_check_report, count_violations
from smeltery.operators.joins import lookup, matching
from smeltery.operators.merging import get_pending_increment
from smeltery.operators.repeats import count_distinct_and_matching
from smeltery.operators.tallies import PrecomputedCounts
from smeltery.plans.retail import silver
from smeltery.plans.retail.silver import SILVER_COLUMNS
from smeltery.sources.tables import Table

# Allowed product categories, as defined by the business.
VALID_CATEGORIES = ("Electronics", "Beauty", "Sports", "Home", "Apparel", "Automotive")
DUPLICATE_CHECK = "no_duplicate_transaction_ids"


def silver_rules() -> dict[str, Column]:
    """Return the violation predicate for each row-level Silver check."""
    required_columns = (
        "transaction_id",
        "customer_id",
        "signup_date",
        "purchase_date",
        "is_returned",
    )
    return {
        **{f"no_null_{name}": F.col(name).isNull() for name in required_columns},
        "all_amounts_positive": F.col("amount") <= 0,
        "days_to_first_purchase_non_negative": F.col("days_to_first_purchase") < 0,
        "valid_item_categories": ~F.col("item_category").isin(*VALID_CATEGORIES),
    }


def silver_checks(among: Column | None = None) -> dict[str, Column]:
    """Return aggregate expressions that count violations of the nine Silver checks in rows matching ``among``.

    Every null transaction ID counts as a duplicate.
    """
    among = F.lit(True) if among is None else among
    duplicate_count = F.count_if(among) - F.count_distinct(
        F.when(among, F.col("transaction_id"))
    )
    return {
        **{
            name: F.count_if(among & is_violation)
            for name, is_violation in silver_rules().items()
        },
        DUPLICATE_CHECK: duplicate_count,
    }


def silver_counts(silver_rows: DataFrame | PrecomputedCounts) -> DataFrame:
    """Return one row with violation counts per rule, distinct ``ids`` and ``silver_total``, using a single scan."""
    return count_distinct_and_matching(
        silver_rows,
        "transaction_id",
        "ids",
        {**silver_rules(), "silver_total": F.lit(True)},
    )


def silver_report(silver_rows: DataFrame | PrecomputedCounts) -> DataFrame:
    """Run the nine checks in :func:`silver_checks` on the full table in a single scan."""
    counts_df = silver_counts(silver_rows).withColumn(
        DUPLICATE_CHECK, F.col("silver_total") - F.col("ids")
    )
    return as_check_report(counts_df, [*silver_rules(), DUPLICATE_CHECK])


def gold_rules() -> dict[str, Column]:
    """Return the violation predicate for each row-level Gold check."""
    return {"gold_all_rows_have_segment": F.col("customer_segment").isNull()}


def gold_report(gold_rows: DataFrame | PrecomputedCounts) -> DataFrame:
    """Check that every Gold row has a segment and report the violation count."""
    return count_violations(
        gold_rows,
        {name: F.count_if(is_violation) for name, is_violation in gold_rules().items()},
    )


def report(
    silver_rows: DataFrame | PrecomputedCounts, gold_rows: DataFrame | PrecomputedCounts
) -> DataFrame:
    """Run all ten checks with one scan per layer. Failures are reported without raising."""
    return silver_report(silver_rows).unionByName(gold_report(gold_rows))


def silver_profile(silver_rows: DataFrame) -> DataFrame:
    """Return a one-row profile for verifying that cleaning filled nulls and removed invalid amounts."""
    rules = silver_rules()
    return silver_rows.agg(
        F.count("*").alias("total_rows"),
        F.count_if(rules["no_null_signup_date"]).alias("null_signup_dates"),
        F.count_if(rules["no_null_is_returned"]).alias("null_is_returned"),
        F.count_if(rules["all_amounts_positive"]).alias("invalid_amounts"),
        F.count_distinct("item_category").alias("distinct_categories"),
    )


def imputation_effects(raw_df: DataFrame) -> DataFrame:
    """Count imputed values per purchase month and compute days to purchase and return rate with and without them.

    A missing signup date counts as zero days and a missing flag as not returned, which biases both
    metrics downward. Raw data is needed because Silver does not record which values were imputed.
    """
    has_signup_date = F.col("signup_known")
    has_return_flag = F.col("flag_known")
    days_to_purchase = F.col("days_to_first_purchase")
    returned_pct = F.col("is_returned").cast("int") * 100
    flagged_df = raw_df.withColumns(
        {
            "signup_known": parse_date(F.col("signup_date")).isNotNull(),
            "flag_known": parse_flag(F.col("is_returned")).isNotNull(),
        }
    )
    return (
        silver.clean_transactions(flagged_df)
        .groupBy(F.trunc("purchase_date", "month").alias("purchase_month"))
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(~has_signup_date).alias("filled_signup_dates"),
            F.avg(days_to_purchase).alias("avg_days_to_purchase"),
            F.avg(F.when(has_signup_date, days_to_purchase)).alias(
                "known_avg_days_to_purchase"
            ),
            F.count_if(~has_return_flag).alias("filled_return_flags"),
            F.avg(returned_pct).alias("return_rate_pct"),
            F.avg(F.when(has_return_flag, returned_pct)).alias("known_return_rate_pct"),
        )
    )


def violation_rows(silver_rows: DataFrame) -> DataFrame:
    """Return each Silver row once for every row-level check it violates."""
    failed_checks = F.array(
        *(F.when(is_violation, name) for name, is_violation in silver_rules().items())
    )
    return silver_rows.select(
        F.explode(failed_checks).alias("check_name"), *SILVER_COLUMNS
    ).dropna(subset="check_name")


def duplicate_ids(silver_rows: DataFrame) -> DataFrame:
    """Return duplicate transaction IDs. ``versions`` is 1 for exact duplicates and higher for conflicting records."""
    return (
        silver_rows.filter(F.col("transaction_id").isNotNull())
        .groupBy(*SILVER_COLUMNS)
        .count()
        .groupBy("transaction_id")
        .agg(
            F.sum("count").alias("occurrences"),
            F.count("*").alias("versions"),
            F.min("purchase_date").alias("first_purchase_date"),
            F.max("purchase_date").alias("last_purchase_date"),
        )
        .filter(F.col("occurrences") > 1)
    )


def validate_deliveries(loads_df: DataFrame) -> DataFrame:
    """Return raw and clean row counts and failed checks for each delivery, computed in a single pass."""
    is_valid = silver.is_valid_transaction()
    failure_conditions = {
        name: violations > 0
        for name, violations in silver_checks(among=is_valid).items()
    }
    failure_conditions["silver_has_data"] = F.count_if(is_valid) == 0
    return (
        silver.cast_to_silver_schema(loads_df)
        .groupBy("loaded_at")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(is_valid).alias("clean_rows"),
            F.array_compact(
                F.array(
                    *(
                        F.when(failure_conditions[name], name)
                        for name in sorted(failure_conditions)
                    )
                )
            ).alias("failed_checks"),
        )
    )


def publish_valid_deliveries(
    loads_df: DataFrame, audit_table: Table, target_table: Table
) -> None:
    """Validate new deliveries, record the results, then publish the cleaned rows of those that passed.

    Each table keeps its own checkpoint, so if a run fails between the two writes, the next run completes it.
    """
    audit_table.create_if_missing(validate_deliveries(loads_df))
    target_table.create_if_missing(
        silver.with_processed_at(silver.clean_transactions(loads_df))
    )
    if load_increment := get_pending_increment(
        loads_df, "transaction_loads", audit_table
    ):
        audit_table.append(
            validate_deliveries(loads_df.filter(load_increment.window)),
            load_increment.progress,
        )
    if audit_increment := get_pending_increment(
        audit_table.read(), "verdicts", target_table
    ):
        passed_df = (
            audit_table.read()
            .filter(audit_increment.window & (F.size("failed_checks") == 0))
            .select("loaded_at")
        )
        target_table.append(
            silver.with_processed_at(
                silver.clean_transactions(
                    matching(loads_df.filter(audit_increment.window), passed_df)
                )
            ),
            audit_increment.progress,
        )


def quality_gate_report(audit_df: DataFrame, published_df: DataFrame) -> DataFrame:
    """Join each delivery's validation result with its actual row count in the published table."""
    counts_df = published_df.groupBy("loaded_at").agg(
        F.count("*").alias("published_rows")
    )
    status_df = audit_df.withColumn("published", F.size("failed_checks") == 0)
    return lookup(status_df, counts_df, "loaded_at", defaults={"published_rows": 0})
