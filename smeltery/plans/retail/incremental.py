"""Update Silver incrementally from daily deliveries, without a full reload.

Each job commits its rows together with a high-water mark of the last processed delivery. Jobs are idempotent:
rerunning after a success or a failure at any point neither loses nor duplicates rows.
"""

from collections.abc import Collection, Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.clock import epoch_microseconds, moment
from smeltery.functions.parsing import parse_date
from smeltery.operators.date_ranges import replace_days
from smeltery.operators.joins import KeyFilter, lookup, matching, not_matching
from smeltery.operators.merging import (
    is_processed,
    replace_keys,
    replace_rows,
    get_pending_increment,
)
from smeltery.operators.rows import latest_per_key
from smeltery.operators.running import TIME_SLICE, with_preceding_max
from smeltery.plans.retail.silver import (
    SILVER_COLUMNS,
    clean_transactions,
    is_valid_transaction,
    with_processed_at,
    cast_to_silver_schema,
)
from smeltery.session import cached, materialize
from smeltery.sources.tables import Table

# When a transaction has multiple load rows, the one that sorts last by these columns takes precedence.
LOAD_ORDER = ("loaded_at", "row_id")
MERGE_KEY = "merge_key"


def with_merge_key(loads: DataFrame) -> DataFrame:
    """Add a merge key based on ``transaction_id``, falling back to ``row_id`` when it is null."""
    key = F.coalesce(
        F.concat(F.lit("id:"), "transaction_id"),
        F.concat(F.lit("row:"), F.col("row_id").cast("string")),
    )
    return loads.withColumn(MERGE_KEY, key)


def get_latest_load_rows(loads: DataFrame) -> DataFrame:
    """Return the latest load row per transaction, valid or not, plus all rows with a null ID."""
    return latest_per_key(with_merge_key(loads), MERGE_KEY, *LOAD_ORDER).drop(MERGE_KEY)


def _non_null_transaction_ids(latest_rows: DataFrame) -> DataFrame:
    return latest_rows.select("transaction_id").dropna()


def append_deliveries(loads: DataFrame, table: Table) -> None:
    """Append the cleaned rows of deliveries loaded since the last run, without deduplicating by ID."""
    table.create_if_missing(with_processed_at(clean_transactions(loads)))
    if increment := get_pending_increment(loads, "transaction_loads", table):
        table.append(
            with_processed_at(clean_transactions(loads.filter(increment.window))),
            increment.progress,
        )


def merge_deliveries(loads: DataFrame, table: Table) -> None:
    """Upsert new deliveries: each transaction's latest row replaces all of its stored rows.

    If cleaning rejects that row (e.g. for a zero amount), the transaction is deleted. Withdrawn deliveries are
    skipped, as are null-ID rows that a backfill has already written.
    """
    if increment := get_pending_increment(loads, "transaction_loads", table):
        backfills = table.progress().get("backfills", [])
        with cached(
            get_latest_load_rows(
                _exclude_withdrawn(loads, table).filter(increment.window)
            ),
            measure=True,
        ) as latest_rows:
            updates = clean_transactions(latest_rows)
            for start_date, end_date, backfill_watermark in backfills:
                is_backfilled = F.col("purchase_date").between(start_date, end_date) & (
                    F.col("loaded_at") <= moment(backfill_watermark)
                )
                updates = updates.filter(
                    F.col("transaction_id").isNotNull() | ~is_backfilled
                )
            updates = with_processed_at(updates.select(*SILVER_COLUMNS))
            table.create_if_missing(updates)
            (watermark,) = increment.progress.values()
            progress = increment.progress | {
                "backfills": [entry for entry in backfills if entry[2] > watermark]
            }
            replace_keys(
                table,
                _non_null_transaction_ids(latest_rows),
                _align_to_table_schema(table, updates),
                progress,
            )


def _align_to_table_schema(table: Table, df: DataFrame) -> DataFrame:
    return table.read(partitions=()).unionByName(df, allowMissingColumns=True)


def _in_deliveries(delivery_times: Iterable[str]) -> Column:
    return F.col("loaded_at").isin(*map(moment, delivery_times))


def _exclude_withdrawn(loads: DataFrame, table: Table) -> DataFrame:
    return loads.filter(~_in_deliveries(table.progress().get("withdrawn", [])))


def _apply_corrections(history: DataFrame, latest_rows: DataFrame) -> DataFrame:
    """Upsert the latest load rows into the cleaned history, deleting transactions whose latest row is invalid."""
    corrections = clean_transactions(latest_rows).select(*SILVER_COLUMNS)
    return with_processed_at(
        not_matching(history, _non_null_transaction_ids(latest_rows)).unionByName(
            corrections, allowMissingColumns=True
        )
    )


def _recompute_key(purchase_date: Column) -> Column:
    """Return the key by which a rollback recomputes rows: the transaction ID, or ``purchase_date`` if it is null."""
    id_key = F.concat(F.lit("id:"), "transaction_id")
    date_key = F.concat(F.lit("day:"), purchase_date.cast("string"))
    return F.coalesce(id_key, date_key).alias("subject")


def _get_affected_keys(loads: DataFrame, delivery_times: Collection[str]) -> DataFrame:
    """Return the distinct recompute keys of transactions whose latest row is in one of the given deliveries.

    Earlier deliveries cannot affect the result, so they are skipped.
    """
    recent_loads = cast_to_silver_schema(
        loads.filter(F.col("loaded_at") >= moment(min(delivery_times)))
    )
    outcomes = recent_loads.select(
        "transaction_id",
        "purchase_date",
        *LOAD_ORDER,
        is_valid_transaction().alias("kept"),
    )
    affected_rows = (
        get_latest_load_rows(outcomes)
        .filter(_in_deliveries(delivery_times))
        .filter("transaction_id IS NOT NULL OR kept")
    )
    return affected_rows.select(_recompute_key(F.col("purchase_date"))).distinct()


def withdraw_deliveries(
    raw: DataFrame, loads: DataFrame, table: Table, delivery_times: Iterable[datetime]
) -> None:
    """Roll back the given deliveries from Silver and exclude them from future merges.

    Affected transactions are recomputed from ``raw`` and the remaining merged deliveries. Null-ID rows cannot be
    identified individually, so they are recomputed for every date to which the deliveries added any.
    Raw and load rows are filtered while still untyped, so only the rows being recomputed are cleaned.
    """
    already_withdrawn = set(table.progress().get("withdrawn", []))
    withdrawn = sorted(already_withdrawn | set(map(str, delivery_times)))
    if len(withdrawn) == len(already_withdrawn):
        return
    if table.progress().get("backfills"):
        merge_deliveries(loads, table)
    merged_loads = _exclude_withdrawn(loads, table).filter(
        is_processed("transaction_loads", table.progress())
    )
    affected_keys = KeyFilter(
        materialize(
            _get_affected_keys(merged_loads, set(withdrawn) - already_withdrawn),
            "withdrawn-subjects",
        )
    )
    raw_key = _recompute_key(parse_date(F.col("purchase_date")))
    stored_key = _recompute_key(F.col("purchase_date"))

    def filter_affected(df: DataFrame, key: Column) -> DataFrame:
        return affected_keys.matching(df.select("*", key)).drop("subject")

    remaining_loads = filter_affected(
        merged_loads.filter(~_in_deliveries(withdrawn)), raw_key
    )
    restored_rows = _apply_corrections(
        clean_transactions(filter_affected(raw, raw_key)),
        get_latest_load_rows(remaining_loads),
    )
    affected_partitions = table.partitions_of(filter_affected(table.read(), stored_key))
    stored_rows = table.read(affected_partitions).select("*", stored_key)
    replace_rows(
        table,
        affected_partitions,
        stored_rows,
        affected_keys,
        _align_to_table_schema(table, restored_rows),
        {"withdrawn": withdrawn},
    )


def count_merge_outcomes(silver: DataFrame, loads: DataFrame) -> DataFrame:
    """Count the transactions that each delivery would insert, replace, void or ignore when merged into ``silver``.

    Deliveries are applied in load order. A transaction is ignored if its latest row in the delivery is invalid
    and there is no stored row to delete. Each null-ID row counts as a separate transaction.
    """
    outcomes = materialize(
        with_merge_key(cast_to_silver_schema(loads))
        .groupBy(MERGE_KEY, "transaction_id", "loaded_at")
        .agg(F.max_by(is_valid_transaction(), "row_id").alias("kept"))
        .withColumn("turn", epoch_microseconds(F.col("loaded_at"))),
        "delivered-transactions",
    )
    stored_ids = matching(
        silver.select("transaction_id").distinct(), outcomes.select("transaction_id")
    )
    with_previous = with_preceding_max(
        outcomes, [MERGE_KEY], "turn", TIME_SLICE, F.struct("turn", "kept"), "earlier"
    )
    is_valid = F.col("kept")
    existed = F.coalesce("earlier.kept", "stored")
    return (
        lookup(
            with_previous,
            stored_ids.withColumn("stored", F.lit(True)),
            "transaction_id",
            defaults={"stored": False},
        )
        .groupBy("loaded_at")
        .agg(
            F.count_if(is_valid & ~existed).alias("inserted"),
            F.count_if(is_valid & existed).alias("replaced"),
            F.count_if(~is_valid & existed).alias("voided"),
            F.count_if(~is_valid & ~existed).alias("ignored"),
        )
    )


def backfill(
    raw: DataFrame, loads: DataFrame, table: Table, start_date: date, end_date: date
) -> None:
    """Rebuild ``start_date`` through ``end_date`` (inclusive) from the raw history and all its corrections.

    If this includes deliveries that have not been merged yet, the table records the backfill for the next merge.
    """
    backfills = table.progress().get("backfills", [])
    if increment := get_pending_increment(loads, "transaction_loads", table):
        backfills.append([str(start_date), str(end_date), *increment.progress.values()])
    history = clean_transactions(raw).filter(
        F.col("purchase_date").between(start_date, end_date)
    )
    with cached(
        get_latest_load_rows(_exclude_withdrawn(loads, table)), measure=True
    ) as latest_rows:
        replace_days(
            table,
            start_date,
            end_date,
            _apply_corrections(history, latest_rows),
            {"backfills": backfills},
        )
