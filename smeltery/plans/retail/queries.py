"""Entry points for retail jobs and reports. Each takes a Spark session and the raw data directory.

Output is written to a new working directory and to catalog namespaces prefixed with ``scratch_``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.clock import moment
from smeltery.operators.compaction import TARGET_FILE_BYTES, compact_files
from smeltery.operators.date_ranges import apply_retention, read_days
from smeltery.operators.joins import lookup
from smeltery.operators.rows import union_all
from smeltery.plans.retail import (
    bronze,
    gold,
    incremental,
    medallion,
    quality,
    reconciliation,
    reports,
    silver,
)
from smeltery.plans.retail.inputs import (
    clean_rows,
    create_deployed_model_store,
    create_scratch_lakehouse,
    derive_gold_rows,
)
from smeltery.plans.retail.lakehouse import Lakehouse
from smeltery.plans.segments.deployed import DEPLOYED_MODEL
from smeltery.session import run_concurrently
from smeltery.sources.raw import read_raw


def _read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "raw_transactions")


def _read_transaction_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "transaction_loads")


def _build_with_deployed_model(raw_df: DataFrame, lake: Lakehouse) -> None:
    silver.build(raw_df, lake.silver)
    lake.model.save(DEPLOYED_MODEL)
    gold.refresh(lake)


def _build_lakehouse_with_stale_gold(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> Lakehouse:
    """Build a lakehouse where Bronze and Silver include the deliveries but Gold has not been refreshed."""
    raw_df = _read_raw_transactions(spark, data_dir)
    loads_df = _read_transaction_loads(spark, data_dir)
    lake = create_scratch_lakehouse(spark, namespace)
    combined_df = raw_df.unionByName(loads_df.select(*raw_df.columns))
    run_concurrently(
        spark,
        lambda: lake.bronze.replace(combined_df),
        lambda: _build_with_deployed_model(raw_df, lake),
    )
    incremental.merge_deliveries(loads_df, lake.silver)
    return lake


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct IDs, missing values and non-positive amounts in the raw transactions."""
    return bronze.profile(_read_raw_transactions(spark, data_dir))


def bronze_column_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, placeholder, invalid and valid values in each raw column."""
    return bronze.profile_columns(_read_raw_transactions(spark, data_dir))


def bronze_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each raw column."""
    return bronze.estimated_distinct_values(_read_raw_transactions(spark, data_dir))


def bronze_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each input file for header mismatches, rejected lines and duplicate delivery."""
    return bronze.audit_loaded_files(read_raw(spark, data_dir, "transaction_csv_lines"))


def silver_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the partitioned, clustered and labelled Silver table, and return its rows."""
    lake = create_scratch_lakehouse(spark, namespace="cleaning")
    return silver.build(_read_raw_transactions(spark, data_dir), lake.silver).select(
        *silver.SILVER_COLUMNS
    )


def silver_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows dropped during cleaning and return them with their rejection reasons."""
    return create_scratch_lakehouse(spark).rejected_rows.replace(
        silver.get_rejected_rows(_read_raw_transactions(spark, data_dir))
    )


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile cleaned transactions to verify that no null signup dates, null flags or invalid amounts remain."""
    return quality.silver_profile(clean_rows(spark, data_dir))


def silver_imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly counts of imputed values in cleaned transactions and their effect on the metrics."""
    return quality.imputation_effects(_read_raw_transactions(spark, data_dir))


def gold_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver, train and save a model, build Gold from the saved model, and return Gold's rows."""
    lake = create_scratch_lakehouse(spark, namespace="segmenting")
    medallion.refine(_read_raw_transactions(spark, data_dir), lake, run_id="first")
    return lake.gold.read().select(*gold.GOLD_COLUMNS)


def gold_score_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cleaned transactions with the deployed model, adding the segment and centroid distance."""
    return derive_gold_rows(spark, data_dir)


def gold_date_range_read(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 11, 15),
    last: date = date(2024, 12, 5),
    segment: int = 2,
    category: str = "Electronics",
) -> DataFrame:
    """Write the full Gold table, then read one segment and category for a date range using partition pruning."""
    table = create_scratch_lakehouse(spark).gold
    table.replace(
        gold.table_rows(
            silver.with_processed_at(clean_rows(spark, data_dir)),
            create_deployed_model_store(spark).load(),
        )
    )
    predicate = (F.col("customer_segment") == segment) & (
        F.col("item_category") == category
    )
    return read_days(table, first, last).filter(predicate).select(*gold.GOLD_COLUMNS)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violation counts for the ten Silver and Gold quality checks."""
    return quality.report(
        clean_rows(spark, data_dir), derive_gold_rows(spark, data_dir)
    )


def quality_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned transactions that violate each row-level check."""
    return quality.violation_rows(clean_rows(spark, data_dir))


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in cleaned transactions, distinguishing exact duplicates from conflicting records."""
    return quality.duplicate_ids(clean_rows(spark, data_dir))


def quality_gate_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish deliveries that pass all quality checks and return the status of every delivery."""
    lake = create_scratch_lakehouse(spark)
    audit_table = lake.report("delivery_verdicts")
    quality.publish_valid_deliveries(
        _read_transaction_loads(spark, data_dir), audit_table, lake.silver
    )
    return quality.quality_gate_report(audit_table.read(), lake.silver.read())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per layer, their differences, and three checks for silent data loss."""
    return reconciliation.totals(
        _read_raw_transactions(spark, data_dir),
        clean_rows(spark, data_dir),
        derive_gold_rows(spark, data_dir),
    )


def layer_reconciliation_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and amounts across the three layers by purchase date."""
    return reconciliation.reconcile_by_day(
        _read_raw_transactions(spark, data_dir),
        clean_rows(spark, data_dir),
        derive_gold_rows(spark, data_dir),
    )


def layer_catalog_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the three layers and return their catalog metadata."""
    raw_df = _read_raw_transactions(spark, data_dir)
    lake = create_scratch_lakehouse(spark, namespace="retail")
    run_concurrently(
        spark,
        lambda: lake.bronze.replace(raw_df),
        lambda: _build_with_deployed_model(raw_df, lake),
    )
    return lake.describe_layers()


def partition_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 1, 1),
    periods: Sequence[int | None] = (None, 60),
) -> DataFrame:
    """Build Silver, apply the retention periods in order, and return daily totals of the data retained after each."""
    table = create_scratch_lakehouse(spark).silver
    silver.build(_read_raw_transactions(spark, data_dir), table)
    retained_totals = []
    for retention_days in periods:
        apply_retention(table, as_of, retention_days)
        policy = F.lit(
            "keep_all" if retention_days is None else f"{retention_days}_days"
        ).alias("policy")
        retained_totals.append(
            reports.compute_daily_totals(table.read()).select(policy, "*")
        )
    return union_all(retained_totals)


def silver_partition_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 12, 1),
    last: date = date(2024, 12, 31),
) -> DataFrame:
    """Build Silver, backfill a date range with corrections from later deliveries, and return daily totals."""
    raw_df = _read_raw_transactions(spark, data_dir)
    table = create_scratch_lakehouse(spark).silver
    silver.build(raw_df, table)
    incremental.backfill(
        raw_df, _read_transaction_loads(spark, data_dir), table, first, last
    )
    daily_totals_df = reports.compute_daily_totals(
        table.read(), returned=F.col("is_returned")
    )
    return daily_totals_df.withColumn(
        "rebuilt", F.col("purchase_date").between(first, last)
    )


def silver_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions each delivery would insert, update, delete or ignore, without writing to Silver."""
    return incremental.count_merge_outcomes(
        clean_rows(spark, data_dir), _read_transaction_loads(spark, data_dir)
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and Gold, merge the deliveries, rescore only the affected partitions, and report the changes."""
    lake = create_scratch_lakehouse(spark)
    _build_with_deployed_model(_read_raw_transactions(spark, data_dir), lake)
    previous_version = lake.gold.version()
    incremental.merge_deliveries(_read_transaction_loads(spark, data_dir), lake.silver)
    gold.refresh(lake)
    gold.require_matching_row_count(lake)
    changed_partitions = lake.gold.changed_partitions(
        previous_version, lake.gold.version()
    )
    return gold.changes(
        lake.gold.read(changed_partitions, previous_version),
        lake.gold.read(changed_partitions),
    )


def stored_layers_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored layers after a merge leaves Gold stale, and again after refreshing Gold."""
    lake = _build_lakehouse_with_stale_gold(spark, data_dir)

    def get_validation_report(state: str) -> DataFrame:
        return (
            medallion.run_report(lake)
            .filter("report != 'bronze_profile'")
            .select(F.lit(state).alias("state"), "*")
        )

    layer_counts = medallion.validate(lake)
    stale_report_df = get_validation_report("stale")
    gold.refresh(lake)
    medallion.validate(lake, earlier=layer_counts)
    return stale_report_df.unionByName(get_validation_report("refreshed"))


def segment_named_model_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run model retraining, Gold rescoring, evaluation and validation as separate jobs after a merge."""
    lake = _build_lakehouse_with_stale_gold(spark, data_dir, namespace="lifecycle")
    for job in (medallion.train, gold.refresh, medallion.evaluate, medallion.validate):
        job(lake)
    by_segment = lake.gold.read().groupBy(
        F.col("customer_segment").alias("centroid_id")
    )
    segment_totals_df = by_segment.agg(
        F.count("*").alias("transactions"), F.sum("amount").alias("total_amount")
    )
    metrics_df = lake.report("model_metrics").read().drop("transactions")
    layer_totals = lake.report("layer_reconciliation").read().first()
    return lookup(
        metrics_df,
        segment_totals_df,
        "centroid_id",
        defaults={"transactions": 0, "total_amount": 0.0},
    ).select(
        "centroid_id",
        "amount",
        "categorical_value",
        "transactions",
        "total_amount",
        "davies_bouldin_index",
        "mean_squared_distance",
        *(
            F.lit(layer_totals[name]).cast("bigint").alias(name)
            for name in ("silver_total", "gold_total")
        ),
    )


def delivery_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries into Silver and Gold, roll back those that fail the quality gate, and return Gold."""
    raw_df = _read_raw_transactions(spark, data_dir)
    loads_df = _read_transaction_loads(spark, data_dir)
    lake = create_scratch_lakehouse(spark)
    silver.build(raw_df, lake.silver)
    incremental.merge_deliveries(loads_df, lake.silver)
    lake.model.save(DEPLOYED_MODEL)
    gold.refresh(lake)
    failed_deliveries = (
        quality.validate_deliveries(loads_df)
        .filter("size(failed_checks) > 0")
        .collect()
    )
    incremental.withdraw_deliveries(
        raw_df,
        loads_df,
        lake.silver,
        [delivery.loaded_at for delivery in failed_deliveries],
    )
    gold.refresh(lake)
    gold.require_matching_row_count(lake)
    return lake.gold.read().select(*gold.GOLD_COLUMNS)


def silver_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Build Silver, append each delivery separately, compact the table, and report daily row and file counts."""
    loads_df = _read_transaction_loads(spark, data_dir)
    table = create_scratch_lakehouse(spark).silver
    silver.build(_read_raw_transactions(spark, data_dir), table)
    for (loaded_at,) in sorted(loads_df.select("loaded_at").distinct().collect()):
        delivery_df = silver.clean_transactions(
            loads_df.filter(F.col("loaded_at") == moment(loaded_at))
        )
        table.append(
            silver.with_processed_at(delivery_df.select(*silver.SILVER_COLUMNS))
        )
    date_expr = "date(partition) AS purchase_date"
    stats_before_df = table.storage().selectExpr(
        date_expr, "writes", "bytes AS bytes_before", "files AS files_before"
    )
    is_compacted = (
        F.col("purchase_date").cast("string").isin(*compact_files(table, target_bytes))
    )
    stats_after_df = (
        table.storage()
        .selectExpr(date_expr, "files AS files_after")
        .withColumn("compacted", is_compacted)
    )
    daily_totals_df = reports.compute_daily_totals(
        table.read(), returned=F.col("is_returned")
    )
    return daily_totals_df.join(stats_before_df, "purchase_date").join(
        stats_after_df, "purchase_date"
    )


def category_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spend, customers and returns by product category for cleaned transactions."""
    return reports.summarize_category_spend(clean_rows(spark, data_dir))


def signup_cohort_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average time to first purchase for each monthly signup cohort."""
    return reports.summarize_signup_cohorts(clean_rows(spark, data_dir))


def monthly_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HyperLogLog sketches and estimate monthly and cumulative distinct customers from them alone."""
    table = create_scratch_lakehouse(spark).report("daily_customers")
    return reports.estimate_monthly_customers(
        table.replace(
            reports.build_daily_customer_sketches(clean_rows(spark, data_dir))
        )
    )
