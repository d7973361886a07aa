"""Gold layer: Silver rows enriched with a customer segment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.checks import require_no_violations
from smeltery.operators.joins import KeyFilter
from smeltery.operators.rows import sum_by_key
from smeltery.plans.retail.lakehouse import Lakehouse
from smeltery.plans.retail.silver import SILVER_COLUMNS
from smeltery.plans.segments.model import SegmentModel
from smeltery.session import materialize

GOLD_COLUMNS = (*SILVER_COLUMNS, "customer_segment")
PREDICTED_AT = "_predicted_at"
# Number of hash buckets per date and segment when comparing snapshots.
_BUCKETS = 32


def assign_segments(silver: DataFrame, model: SegmentModel) -> DataFrame:
    """Cast ``amount`` to double and add each Silver row's segment and distance to the segment centroid."""
    return model.score(
        silver.withColumn("amount", F.col("amount").cast("double"))
    ).drop("unseen_category")


def table_rows(silver: DataFrame, model: SegmentModel) -> DataFrame:
    """Score Silver rows and return them in the Gold table schema."""
    return (
        assign_segments(silver, model)
        .drop("distance")
        .withColumn(PREDICTED_AT, F.current_timestamp())
    )


def lineage(lake: Lakehouse) -> dict[str, int]:
    """Return the Silver and model versions that an up-to-date Gold table is built from."""
    return {
        "silver_version": lake.silver.version(),
        "model_version": lake.model.version(),
    }


def refresh(lake: Lakehouse) -> None:
    """Refresh Gold from the stored Silver table and the saved model, incrementally where possible.

    Gold records the versions it was built from. A new model triggers a full rescore; otherwise only
    appended rows and rewritten partitions are scored. Gold is partitioned like Silver, so no shuffle is needed.
    """
    current_lineage = lineage(lake)
    stored_lineage = lake.gold.progress()
    silver_version = current_lineage["silver_version"]
    model_version = current_lineage["model_version"]
    model = lake.model.load(model_version)
    if stored_lineage.get("model_version") != model_version:
        lake.gold.replace(
            table_rows(lake.silver.read(version=silver_version), model),
            current_lineage,
            grouped=True,
        )
    elif stored_lineage["silver_version"] != silver_version:
        dropped_partitions, added_rows = lake.silver.changes(
            stored_lineage["silver_version"], silver_version
        )
        lake.gold.replace_partitions(
            dropped_partitions,
            table_rows(added_rows, model),
            current_lineage,
            grouped=True,
        )
    else:
        lake.gold.register()


def require_matching_row_count(lake: Lakehouse) -> None:
    """Raise if the Gold and Silver row counts differ. Counting only reads the Parquet footers."""
    require_no_violations(
        "Gold",
        {
            "gold_matches_silver": abs(
                lake.silver.read().count() - lake.gold.read().count()
            )
        },
    )


def _digest_parts() -> list[Column]:
    """Return a 128-bit hash of a Gold row, split into 32-bit parts to avoid overflow when summing.

    ``xxhash64`` skips nulls, so null indicators are hashed too.
    """
    hash_inputs = [*(F.col(name).isNull() for name in GOLD_COLUMNS), *GOLD_COLUMNS]
    hashes = [F.xxhash64(F.lit(seed), *hash_inputs) for seed in range(2)]
    return [
        F.shiftright(F.shiftleft(row_hash, bit_offset), 32)
        for row_hash in hashes
        for bit_offset in (0, 32)
    ]


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two Gold snapshots as multisets and return row counts for each date and segment that differs.

    Hash buckets are first compared by count and digest. Only mismatched buckets are shuffled for a row-level diff.
    """
    group_cols = ("purchase_date", "customer_segment")
    sign = F.col("sign")
    combined = before.select(*GOLD_COLUMNS, F.lit(-1).alias("sign")).unionByName(
        after.select(*GOLD_COLUMNS, F.lit(1).alias("sign"))
    )
    combined = combined.withColumn(
        "bucket",
        F.xxhash64(*group_cols, F.pmod(F.xxhash64("transaction_id"), F.lit(_BUCKETS))),
    )
    bucket_stats = combined.groupBy(*group_cols, "bucket").agg(
        F.count_if(sign < 0).alias("rows_before"),
        F.count_if(sign > 0).alias("rows_after"),
        F.greatest(
            F.sum(sign) != 0, *(F.sum(sign * part) != 0 for part in _digest_parts())
        ).alias("differs"),
    )
    bucket_stats = materialize(bucket_stats, "compared-buckets")
    candidate_rows = KeyFilter(
        bucket_stats.filter("differs").select("bucket")
    ).candidates(combined)
    deltas = candidate_rows.groupBy(*GOLD_COLUMNS).agg(F.sum(sign).alias("gained"))
    diffs = deltas.selectExpr(
        *group_cols,
        "greatest(gained, 0) AS rows_added",
        "greatest(-gained, 0) AS rows_removed"
    )
    totals = sum_by_key([bucket_stats.drop("bucket", "differs"), diffs], *group_cols)
    return totals.filter((F.col("rows_added") > 0) | (F.col("rows_removed") > 0))
