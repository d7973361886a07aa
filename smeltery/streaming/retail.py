"""Retail streaming jobs: medallion file ingestion, upserts, running totals, quality checks and model updates."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltery.operators.merging import upsert_latest
from smeltery.operators.rows import sum_by_key
from smeltery.plans.retail import gold, quality, reports, silver
from smeltery.plans.retail.incremental import LOAD_ORDER, MERGE_KEY, with_merge_key
from smeltery.plans.retail.lakehouse import Lakehouse
from smeltery.plans.segments import training
from smeltery.plans.segments.model import ModelStore, SegmentModel
from smeltery.session import cached, run_concurrently, create_local_dataframe
from smeltery.sources import csv_files
from smeltery.sources.raw import TRANSACTION_SCHEMA
from smeltery.sources.tables import Table
from smeltery.streaming.batches import (
    append_once,
    deduplicate_stream,
    start,
    get_pending_progress,
)

_QUALITY_REPORT_SCHEMA = (
    "check_name string, passed boolean, violations bigint, rows_checked bigint"
)


def stream_files_to_bronze(
    landing_path: str, lake: Lakehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest each new CSV file into Bronze exactly once, and quarantine its malformed lines."""
    return _start_file_ingestion(landing_path, lake, every, refine=False)


def stream_files_to_gold(
    landing_path: str, lake: Lakehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest like :func:`stream_files_to_bronze`, updating Silver and Gold (with the saved model) in the same batch."""
    return _start_file_ingestion(landing_path, lake, every, refine=True)


def _start_file_ingestion(
    landing_path: str, lake: Lakehouse, every: str | None, refine: bool
) -> StreamingQuery:
    """Start ingestion. Each table tracks its own progress, so a partly committed batch resumes without duplicates."""

    def build_outputs(records_df: DataFrame) -> dict[Table, DataFrame]:
        accepted_df = csv_files.get_accepted_records(records_df)
        outputs = {
            lake.bronze: accepted_df,
            lake.rejected_lines: csv_files.get_rejected_records(records_df).hint(
                "rebalance"
            ),
        }
        return (
            {
                **outputs,
                lake.silver: silver.with_processed_at(
                    silver.clean_transactions(accepted_df)
                ),
            }
            if refine
            else outputs
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df, measure=True):
            append_tasks = (
                partial(append_once, table, df, batch_id)
                for table, df in build_outputs(batch_df).items()
            )
            run_concurrently(lake.spark, *append_tasks)
        if refine:
            gold.refresh(lake)

    stream_df = csv_files.stream_records(lake.spark, landing_path, TRANSACTION_SCHEMA)
    for table, df in build_outputs(stream_df).items():
        table.create_if_missing(df)
    if refine:
        gold.refresh(lake)
    return start(stream_df, process_batch, lake.bronze, every)


def upsert_transactions(
    loads_df: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest loaded version of each transaction, regardless of the order in which rows are read.

    An invalid latest version stays in the table as a tombstone, so that an older version cannot
    reappear. :func:`read_current_transactions` filters out the tombstones.
    """
    versions_df = with_merge_key(silver.cast_to_silver_schema(loads_df))
    table.create_if_missing(versions_df)
    return start(
        versions_df,
        lambda batch_df, _: upsert_latest(table, batch_df, MERGE_KEY, *LOAD_ORDER),
        table,
        every,
    )


def read_current_transactions(table: Table) -> DataFrame:
    """Read the valid rows of a table maintained by :func:`upsert_transactions`."""
    return table.read().filter(silver.is_valid_transaction()).drop(MERGE_KEY)


def aggregate_daily_segment_totals(
    raw_df: DataFrame, model: SegmentModel, table: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain totals per purchase date and segment. They are the only state, so no watermark is needed."""
    totals_df = reports.compute_daily_totals(
        model.score(silver.clean_transactions(raw_df)),
        "customer_segment",
        returned=F.col("is_returned"),
    )
    table.create_if_missing(totals_df)
    return start(
        totals_df,
        lambda batch_df, _: table.replace(batch_df.repartition(1)),
        table,
        every,
        mode="complete",
    )


def monitor_quality(
    raw_df: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain cumulative results of the nine Silver checks. IDs stay in the state store to detect all duplicates."""
    clean_df = silver.clean_transactions(raw_df)
    rules = quality.silver_rules()
    counters = {name: is_violated.cast("int") for name, is_violated in rules.items()}
    # Count every row as a duplicate, then subtract one for the first occurrence of each ID.
    counters |= {quality.DUPLICATE_CHECK: F.lit(1), "rows_checked": F.lit(1)}
    new_ids_df = deduplicate_stream(clean_df.select("transaction_id").dropna()).select(
        F.lit(-1).alias(quality.DUPLICATE_CHECK)
    )
    increments_df = clean_df.select(
        *(value.alias(name) for name, value in counters.items())
    ).unionByName(new_ids_df, allowMissingColumns=True)

    def publish_report(report: list[tuple[str, int, int]], progress: dict) -> None:
        results = [
            (name, violations == 0, violations, checked)
            for name, violations, checked in report
        ]
        table.replace(
            create_local_dataframe(
                table.spark, results, _QUALITY_REPORT_SCHEMA
            ).coalesce(1),
            progress,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas = sum_by_key([batch_df]).first()
        if progress := get_pending_progress(table, batch_id):
            prev_totals = table.read().drop("passed").collect()
            totals = [
                (name, count + deltas[name], checked + deltas.rows_checked)
                for name, count, checked in prev_totals
            ]
            publish_report(totals, progress)

    if not table.version():
        publish_report([(name, 0, 0) for name in (*rules, quality.DUPLICATE_CHECK)], {})
    return start(increments_df, process_batch, table, every, mode="update")


def update_model(
    raw_df: DataFrame,
    store: ModelStore,
    decay_factor: float = 1.0,
    every: str | None = None,
) -> StreamingQuery:
    """Apply a mini-batch update to the saved model's centroids for each batch of transactions, without retraining.

    ``decay_factor`` is the fraction of their weight that earlier rows retain after each batch; 1 means no decay.
    """
    if not 0 <= decay_factor <= 1:
        raise ValueError(f"The memory must lie between 0 and 1, not {decay_factor}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if progress := get_pending_progress(store, batch_id):
            with cached(batch_df):
                store.save(
                    training.apply_mini_batch_update(
                        store.load(), batch_df, decay_factor
                    ),
                    progress,
                )

    return start(
        silver.clean_transactions(raw_df).select("amount", "item_category"),
        process_batch,
        store,
        every,
    )
