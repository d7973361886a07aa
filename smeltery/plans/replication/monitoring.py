"""Monitor CDC feeds for replication lag, backlog, outages and out-of-order changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.clock import (
    epoch_hour,
    epoch_hour_to_timestamp,
    epoch_microseconds,
    seconds_between,
)
from smeltery.functions.measures import estimated_percentiles
from smeltery.operators.rows import union_all
from smeltery.operators.running import TIME_SLICE, with_preceding_max
from smeltery.plans.replication.replicas import FEED_KEYS, is_delete


def union_change_metadata(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the CDC metadata columns of all feeds and add each change's ``lag`` in seconds. Duplicates are kept."""
    return union_all(
        changes.select(
            F.lit(feed).alias("feed"),
            "change_seq",
            F.col(FEED_KEYS[feed]).alias("entity_id"),
            "op",
            "committed_at",
            "loaded_at",
            seconds_between(F.col("committed_at"), F.col("loaded_at")).alias("lag"),
        )
        for feed, changes in feeds.items()
    )


def _deduplicate_changes(metadata_df: DataFrame, *columns: str) -> DataFrame:
    return metadata_df.select("feed", "change_seq", *columns).distinct()


def daily_lag(metadata_df: DataFrame) -> DataFrame:
    """Compute the average and maximum lag, slowest change and last load time per feed and commit date."""
    return (
        _deduplicate_changes(metadata_df, "committed_at", "loaded_at", "lag")
        .groupBy("feed", F.col("committed_at").cast("date").alias("commit_date"))
        .agg(
            F.count("*").alias("change_count"),
            (F.sum("lag").cast("double") / F.count("*")).alias("avg_lag_seconds"),
            F.max("lag").cast("double").alias("max_lag_seconds"),
            F.min(F.struct(-F.col("lag"), "change_seq"))["change_seq"].alias(
                "slowest_change_seq"
            ),
            F.max("loaded_at").alias("caught_up_at"),
        )
    )


def lag_percentiles(metadata_df: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 lag per feed and operation type."""
    return (
        _deduplicate_changes(metadata_df, "op", "lag")
        .groupBy("feed", "op")
        .agg(
            F.count("*").alias("change_count"),
            *estimated_percentiles(
                F.col("lag").cast("double"), "lag_seconds", (50, 95, 99)
            ),
        )
    )


def hourly_backlog(metadata_df: DataFrame) -> DataFrame:
    """Count the changes that were committed but not yet loaded at each hour boundary, per feed.

    Each change is pending over a span of hours. Identical spans are merged, split by day, merged again and
    only then split by hour, so the row count scales with an outage's duration rather than its change volume.
    """
    epsilon = F.expr("INTERVAL 1 MICROSECOND")
    pending_df = metadata_df.withColumns(
        {
            "first": epoch_hour(F.col("committed_at") - epsilon) + 1,
            "last": epoch_hour(F.col("loaded_at") - epsilon),
        }
    ).filter(F.col("first") <= F.col("last"))
    spans = _merge_equal_spans(
        _deduplicate_changes(
            pending_df, "op", "committed_at", "first", "last"
        ).withColumns(
            {
                "pending_changes": F.lit(1),
                "pending_deletes": is_delete().cast("int"),
                "oldest_committed_at": F.col("committed_at"),
            }
        )
    )
    for hours in (24, 1):
        spans = _merge_equal_spans(_split_spans(spans, hours))
    checked_at = epoch_hour_to_timestamp(F.col("first")).alias("checked_at")
    return spans.select(
        "feed", checked_at, "pending_changes", "pending_deletes", "oldest_committed_at"
    )


def _split_spans(spans: DataFrame, hours: int) -> DataFrame:
    first = F.col("first")
    last = F.col("last")
    start = F.col("start")
    split_df = spans.withColumn(
        "start",
        F.explode(F.sequence(first - F.pmod(first, F.lit(hours)), last, F.lit(hours))),
    )
    return split_df.withColumns(
        {"first": F.greatest(first, start), "last": F.least(last, start + hours - 1)}
    )


def _merge_equal_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy("feed", "first", "last").agg(
        F.sum("pending_changes").alias("pending_changes"),
        F.sum("pending_deletes").alias("pending_deletes"),
        F.min("oldest_committed_at").alias("oldest_committed_at"),
    )


def detect_outages(metadata_df: DataFrame, min_hours: float = 6.0) -> DataFrame:
    """Find gaps of at least ``min_hours`` in which a feed loaded nothing while its source kept committing.

    An idle source is not an outage: ``held_up_changes``, the number committed during the gap's full clock
    hours, must be positive. A gap before a feed's first load starts at its first commit, and an ongoing
    gap is measured up to its last commit. The windows process only one row per feed and hour.
    """
    commit_and_load = F.array(
        F.struct("committed_at", F.lit(None).alias("loaded_at")),
        F.struct(F.lit(None).alias("committed_at"), "loaded_at"),
    )
    events = _deduplicate_changes(metadata_df, "committed_at", "loaded_at").select(
        "feed", F.inline(commit_and_load)
    )
    hourly_df = events.groupBy(
        "feed", epoch_hour(F.coalesce("committed_at", "loaded_at")).alias("hour")
    ).agg(
        F.count("committed_at").alias("commits"),
        F.min("committed_at").alias("first_commit"),
        F.max("committed_at").alias("last_commit"),
        F.min("loaded_at").alias("first_load"),
        F.max("loaded_at").alias("last_load"),
    )
    w_asc = Window.partitionBy("feed").orderBy("hour")
    w_desc = Window.partitionBy("feed").orderBy(F.desc("hour"))
    gap_hours = (
        seconds_between(F.col("stalled_at"), F.col("resumed_at")).cast("double") / 3600
    )
    return (
        hourly_df.withColumns(
            {
                "before": F.max("last_load").over(w_asc),
                "after": F.min("first_load").over(w_desc),
            }
        )
        .filter(F.col("first_load").isNull())
        .groupBy("feed", "before", "after")
        .agg(
            F.coalesce("before", F.min("first_commit")).alias("stalled_at"),
            F.coalesce("after", F.max("last_commit")).alias("resumed_at"),
            F.sum("commits").alias("held_up_changes"),
        )
        .select(
            "feed",
            "stalled_at",
            "resumed_at",
            gap_hours.alias("silent_hours"),
            "held_up_changes",
        )
        .filter(F.col("silent_hours") >= min_hours)
    )


def out_of_order_changes(metadata_df: DataFrame) -> DataFrame:
    """Find changes that arrived after a newer change to the same row and would corrupt a naive replica."""
    arrivals_df = metadata_df.withColumn(
        "arrival", epoch_microseconds(F.col("loaded_at"))
    )
    change = F.struct("change_seq", "op")
    return (
        with_preceding_max(
            arrivals_df, ["feed", "entity_id"], "arrival", TIME_SLICE, change, "earlier"
        )
        .filter(F.col("earlier.change_seq") > F.col("change_seq"))
        .select(
            "feed",
            "change_seq",
            "entity_id",
            "op",
            "loaded_at",
            F.col("earlier.change_seq").alias("overtaken_by"),
            ((F.col("earlier.op") == "D") & ~is_delete()).alias("would_revive"),
        )
        .distinct()
    )
