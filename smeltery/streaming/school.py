"""School streaming jobs: CDC replication, the activity fact table, live assessment metrics and replication lag."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltery.operators.joins import bloom_semi_join, not_matching
from smeltery.operators.rows import sum_by_key
from smeltery.plans.replication.monitoring import union_change_metadata
from smeltery.plans.replication.replicas import Replica, get_latest_changes, is_delete
from smeltery.plans.school import marts, staging
from smeltery.session import cached, run_concurrently
from smeltery.sources.layouts import DatePartitioning, IdRangePartitioning
from smeltery.sources.tables import Table
from smeltery.streaming.batches import append_once, start, get_pending_progress


def replicate(
    changes_df: DataFrame, replica: Replica, every: str | None = None
) -> StreamingQuery:
    """Apply a CDC stream to a replica. Applying a batch is idempotent."""
    replica.create_if_missing(changes_df)
    return start(
        changes_df, lambda batch_df, _: replica.apply(batch_df), replica.table, every
    )


def append_activity(
    log_df: DataFrame,
    stg_students: DataFrame,
    dim_content: DataFrame,
    fact_table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Append each event to the activity fact table exactly once, however late its duplicates arrive.

    Events are deduplicated against the table itself. Duplicates share a date, so if the table is partitioned
    by ``activity_date``, only the IDs for the dates in a batch are read and no streaming state accumulates.
    """
    fact_table.create_if_missing(
        marts.fact_student_activity(staging.activity(log_df), stg_students, dim_content)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            marts.fact_student_activity(
                staging.activity(batch_df), stg_students, dim_content
            )
        ) as events_df:
            append_once(
                fact_table,
                _filter_new_keys(fact_table, events_df, "activity_id"),
                batch_id,
            )

    return start(log_df, process_batch, fact_table, every)


def _filter_new_keys(table: Table, df: DataFrame, *key_cols: str) -> DataFrame:
    """Return rows whose key is not in the table. Duplicates share a partition, so only matching partitions are read."""
    existing_keys_df = table.read(table.partitions_of(df)).select(*key_cols)
    return not_matching(df, bloom_semi_join(existing_keys_df, df.select(*key_cols)))


class AssessmentScores:
    """Maintains per-assessment metrics under ``root`` as submissions are inserted, regraded and deleted.

    A change must retract its submission's previous contribution, but a maximum does not support
    retraction. The latest change per submission is therefore stored, along with submission counts per
    assessment and score. Each batch adjusts the counts, and the metrics are derived from them.
    """

    def __init__(
        self, spark: SparkSession, root: str, layout: IdRangePartitioning | None = None
    ):
        self.figures = Table(spark, f"{root}/figures")
        self._score_counts = Table(spark, f"{root}/score_counts")
        self._submissions = Replica.at(
            spark, f"{root}/submissions", "submission_changes", layout
        )

    def follow(self, changes_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that updates the ``figures`` table from a stream of submission changes."""
        staged_df = staging.standardise_columns(
            changes_df, "submission_changes"
        ).select(
            "submission_id",
            "change_seq",
            "op",
            "assessment_id",
            "score",
            staging.is_completed().alias("is_completed"),
        )
        counts_df = sum_by_key(
            [_to_signed_contributions(staged_df, 1)], "assessment_id", "score"
        )
        self._submissions.create_if_missing(staged_df)
        self._score_counts.create_if_missing(counts_df)
        self.figures.create_if_missing(_aggregate_score_metrics(counts_df))
        return start(staged_df, self._handle, self.figures, every)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the counts first, since they need the pre-batch submissions. The remaining writes are idempotent."""
        with cached(get_latest_changes(batch_df, "submission_id")) as changes_df:
            if progress := get_pending_progress(self._score_counts, batch_id):
                before_df = self._submissions.last_changes(
                    changes_df.select("submission_id")
                )
                after_df = get_latest_changes(
                    before_df.unionByName(changes_df), "submission_id"
                )
                count_dfs = (
                    self._score_counts.read(),
                    _to_signed_contributions(before_df, -1),
                    _to_signed_contributions(after_df, 1),
                )
                counts_df = sum_by_key(count_dfs, "assessment_id", "score").filter(
                    F.col("submissions") > 0
                )
                self._score_counts.replace(counts_df, progress)
            spark = self.figures.spark
            metrics_df = _aggregate_score_metrics(self._score_counts.read())
            run_concurrently(
                spark,
                lambda: self._submissions.apply(changes_df),
                lambda: self.figures.replace(metrics_df),
            )


def _to_signed_contributions(changes_df: DataFrame, sign: int) -> DataFrame:
    completed = F.col("is_completed").cast("int") * sign
    return changes_df.filter(~is_delete()).select(
        "assessment_id",
        "score",
        F.lit(sign).alias("submissions"),
        completed.alias("completed"),
    )


def _aggregate_score_metrics(score_counts_df: DataFrame) -> DataFrame:
    submissions = F.col("submissions")
    score = F.col("score")
    scored_count = F.sum(F.when(score.isNotNull(), submissions).otherwise(0))
    return score_counts_df.groupBy("assessment_id").agg(
        F.sum(submissions).alias("submissions"),
        F.sum("completed").alias("completed"),
        scored_count.alias("scored"),
        F.try_divide(F.sum(score * submissions).cast("double"), scored_count).alias(
            "avg_score"
        ),
        F.max(score).alias("top_score"),
    )


def monitor_replication_lag(
    feeds: Mapping[str, DataFrame], table: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain the change count and the mean and maximum lag per feed and arrival hour.

    Feeds may be read in any order, and late data is never dropped. For deduplication, processed changes are
    stored partitioned by arrival date, which duplicates share; each batch reads only its own dates.
    """
    seen_table = Table(
        table.spark,
        f"{table.path}/seen_changes",
        DatePartitioning("loaded_at", is_timestamp=True),
    )
    changes_df = union_change_metadata(feeds).select(
        "feed", "change_seq", "loaded_at", "lag"
    )
    seen_table.create_if_missing(changes_df)
    table.create_if_missing(_aggregate_hourly_lag(_to_lag_metrics(changes_df)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        """Update the metrics first, since they need the pre-batch state of ``seen_table``."""
        with cached(batch_df.distinct()) as distinct_df:
            new_changes_df = _filter_new_keys(
                seen_table, distinct_df, "feed", "change_seq"
            )
            if progress := get_pending_progress(table, batch_id):
                lags_df = table.read().unionByName(
                    _to_lag_metrics(new_changes_df), allowMissingColumns=True
                )
                table.replace(_aggregate_hourly_lag(lags_df), progress)
            append_once(seen_table, new_changes_df, batch_id)

    return start(changes_df, process_batch, table, every)


def _to_lag_metrics(changes_df: DataFrame) -> DataFrame:
    return changes_df.select(
        "feed",
        F.window("loaded_at", "1 hour")["start"].alias("window_start"),
        F.lit(1).alias("change_count"),
        F.col("lag").cast("double").alias("max_lag_seconds"),
        F.col("lag").cast("decimal(38,6)").alias("total_lag_seconds"),
    )


def _aggregate_hourly_lag(lags_df: DataFrame) -> DataFrame:
    return lags_df.groupBy("feed", "window_start").agg(
        F.sum("change_count").alias("change_count"),
        (F.sum("total_lag_seconds").cast("double") / F.sum("change_count")).alias(
            "avg_lag_seconds"
        ),
        F.max("max_lag_seconds").alias("max_lag_seconds"),
        F.sum("total_lag_seconds").alias("total_lag_seconds"),
    )
