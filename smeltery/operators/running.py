"""Skew-safe ranks, running maxima and as-of lookups.

A window sends all rows of a key to one task. That is the cheapest plan for regular keys, but does
not scale to hot keys. A hot key's rows are therefore split into slices of the ordering column, such
as days. Windows then run within each slice, and across the key's per-slice aggregates. Rows that tie
on the ordering column are pre-aggregated before they reach either window.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.clock import epoch_microseconds
from smeltery.operators.joins import expand, lookup, matching, not_matching
from smeltery.session import materialize

# Keys with more rows than this are treated as hot and never use a plain window.
ROWS_PER_WINDOW = 50_000
# Maximum number of events per key that an as-of lookup collects into an array.
EVENTS_PER_LIST = 256
# Maximum number of hot keys to broadcast when separating hot from regular rows; larger sets use a shuffle join.
_MOST_BROADCAST_KEYS = 100_000
# Ten seconds in microseconds: at most ten million timestamps per slice, and about three million slices per year.
TIME_SLICE = 10_000_000
# Every timestamp in epoch microseconds fits in fewer bits than this.
_TIME_BITS = 59

# For each type of running aggregate: the aggregate function, and a function to merge two partial results.
_FOLDS = {
    "sum": (
        F.sum,
        lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0)),
    ),
    "max": (F.max, F.greatest),
}


def with_rank(
    rows: DataFrame, keys: Sequence[str], order: str, slice_by: Column, name: str
) -> DataFrame:
    """Add each row's rank within its key by ascending ``order``, or null where ``order`` is null.

    Ties share a rank and leave gaps. ``slice_by`` must be a non-decreasing function of the ``order`` column.
    """
    has_order = F.col(order).isNotNull()
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.asc_nulls_last(order)))

    def rank_hot_keys(hot_df: DataFrame) -> DataFrame:
        preceding_counts_df = _running_aggregate(
            hot_df.filter(has_order), keys, order, slice_by, "sum", F.lit(1), name
        )
        return preceding_counts_df.withColumn(name, F.col(name) + 1)

    return _apply_skew_aware_window(
        rows, keys, order, {name: F.when(has_order, rank).cast("bigint")}, rank_hot_keys
    )


def with_preceding_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    slice_width: int,
    value: Column,
    name: str,
) -> DataFrame:
    """Add the maximum ``value`` over the key's rows with a strictly lower ``order``, an integer column."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def aggregate_hot_keys(hot_df: DataFrame) -> DataFrame:
        return _running_aggregate(
            hot_df,
            keys,
            order,
            F.expr(f"`{order}` div {slice_width}"),
            "max",
            value,
            name,
        )

    return _apply_skew_aware_window(
        rows,
        keys,
        order,
        {name: F.max(value).over(preceding_window)},
        aggregate_hot_keys,
    )


def as_of_lookup(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, event_time: str
) -> DataFrame:
    """Join each row to the latest event for its key at or before the row's timestamp.

    Ties on event time are broken by the highest payload column values. Null keys and timestamps never match.
    For hot keys, events and rows are unioned into a single timeline, which is sliced by day.
    """
    payload_cols = events.drop(*keys, event_time).columns
    events = events.select(
        *keys,
        F.col(event_time).alias(time),
        F.struct(event_time, *payload_cols).alias("_event"),
    )

    def lookup_hot_keys(times: DataFrame, events: DataFrame) -> DataFrame:
        timeline = events.unionByName(times, allowMissingColumns=True)
        day = F.col(time).cast("date")
        return _running_aggregate(
            timeline, keys, time, day, "max", F.col("_event"), "_event", inclusive=True
        )

    joined_df = _with_max_matching_event(
        rows,
        events,
        keys,
        time,
        lambda e: e[event_time] <= F.col(time),
        lookup_hot_keys,
    )
    return joined_df.select(*rows.columns, *(f"_event.{name}" for name in payload_cols))


def version_lookup(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Join each row to the version of its key that was valid at the row's timestamp (a point-in-time join).

    A version is valid over ``[valid_from, valid_to)``, and is open-ended if ``valid_to`` is null. Overlaps are
    resolved by the highest payload column values. Null keys and timestamps never match.

    For hot keys, each version is covered by aligned spans of 1, 2, 4, ... microseconds, at most two per length,
    and each timestamp probes the one span of each length that contains it. This avoids a per-key cross join.
    """
    payload_cols = versions.drop(*keys, "valid_from", "valid_to").columns
    version = F.struct(*payload_cols, "valid_from", "valid_to").alias("_event")
    events = versions.select(*keys, F.col("valid_from").alias(time), version)

    def is_valid(version: Column) -> Column:
        return (version.valid_from <= F.col(time)) & F.coalesce(
            F.col(time) < version.valid_to, F.lit(True)
        )

    def lookup_hot_keys(times: DataFrame, events: DataFrame) -> DataFrame:
        bits = F.explode(F.lit(list(range(_TIME_BITS))))
        start = epoch_microseconds(F.col(time))
        end = F.coalesce(
            epoch_microseconds(F.col("_event.valid_to")), F.lit(2**_TIME_BITS)
        )
        first = F.expr("-shiftright(-_start, _bits)")
        last = F.expr("shiftright(_end, _bits) - 1")
        spans = (
            events.withColumns({"_start": start, "_end": end})
            .withColumn("_bits", bits)
            .filter(first <= last)
        )
        spans = spans.withColumn("_span", F.explode(F.array(first, last))).groupBy(
            *keys, "_bits", "_span"
        )
        probes = times.distinct().withColumn("_start", start).withColumn("_bits", bits)
        probes = probes.selectExpr("*", "shiftright(_start, _bits) AS _span")
        max_event = F.max("_event").alias("_event")
        return (
            expand(probes, spans.agg(max_event), *keys, "_bits", "_span")
            .groupBy(*keys, time)
            .agg(max_event)
        )

    joined_df = _with_max_matching_event(
        rows, events, keys, time, is_valid, lookup_hot_keys
    )
    return joined_df.select(*rows.columns, *(f"_event.{name}" for name in payload_cols))


def _with_max_matching_event(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    predicate: Callable[[Column], Column],
    hot_key_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Add the greatest ``_event`` for the row's key that satisfies ``predicate``.

    For keys with few events, the events are joined as one array, so rows are shuffled at most once and skew is
    handled as in any other join. For keys with more than ``EVENTS_PER_LIST`` events, ``hot_key_fn`` receives the
    rows' keys and timestamps, plus the events, and returns the result for each key and timestamp.
    """

    def lookup_in_arrays(rows: DataFrame, events: DataFrame) -> DataFrame:
        joined_df = lookup(
            rows,
            events.groupBy(*keys).agg(F.collect_list("_event").alias("_events")),
            *keys,
        )
        return joined_df.withColumn(
            "_event", F.array_max(F.filter("_events", predicate))
        ).drop("_events")

    events = events.dropna()
    hot_keys = _find_hot_keys(events, keys, EVENTS_PER_LIST)
    if hot_keys is None:
        return lookup_in_arrays(rows, events)
    hot_df = matching(rows, hot_keys)
    regular_df = lookup_in_arrays(
        not_matching(rows, hot_keys), not_matching(events, hot_keys)
    )
    hot_results_df = hot_key_fn(
        hot_df.select(*keys, time).dropna(), matching(events, hot_keys)
    )
    return regular_df.unionByName(lookup(hot_df, hot_results_df, *keys, time))


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with more than ``max_rows`` rows, or ``None`` if there are none. Evaluated eagerly."""
    counts_df = rows.groupBy(*keys).count()
    hot_keys = materialize(
        counts_df.filter(F.col("count") > max_rows).select(*keys), "hot-keys"
    )
    num_hot_keys = hot_keys.count()
    if not num_hot_keys:
        return None
    return F.broadcast(hot_keys) if num_hot_keys <= _MOST_BROADCAST_KEYS else hot_keys


def _apply_skew_aware_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    window_cols: dict[str, Column],
    hot_key_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute ``window_cols`` directly for regular keys, and join the result of ``hot_key_fn`` for hot keys.

    Keys must not be null. Hot key detection runs eagerly.
    """
    hot_keys = _find_hot_keys(rows, keys, ROWS_PER_WINDOW)
    if hot_keys is None:
        return rows.withColumns(window_cols)
    hot_df = matching(rows, hot_keys)
    return (
        not_matching(rows, hot_keys)
        .withColumns(window_cols)
        .unionByName(lookup(hot_df, hot_key_fn(hot_df), *keys, order))
    )


def _running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    slice_by: Column,
    fold: Literal["sum", "max"],
    value: Column,
    name: str,
    inclusive: bool = False,
) -> DataFrame:
    """Return one row per key and ``order`` value, with the sum or maximum of ``value`` over preceding rows.

    If ``inclusive``, rows at the current ``order`` value are included. Keys and ``order`` must not be null.
    """
    agg_fn, merge_fn = _FOLDS[fold]
    preaggregated_df = (
        rows.groupBy(*keys, order)
        .agg(agg_fn(value).alias("_value"))
        .withColumn("_slice", slice_by)
    )
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_slices_df = (
        preaggregated_df.groupBy(*keys, "_slice")
        .agg(agg_fn("_value").alias("_value"))
        .select(
            *keys,
            "_slice",
            agg_fn("_value").over(prior_slices_window).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    frame_end = Window.currentRow if inclusive else -1
    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    within_slice_df = preaggregated_df.withColumn(
        "_within", agg_fn("_value").over(slice_window)
    )
    return within_slice_df.join(prior_slices_df, [*keys, "_slice"], "left").select(
        *keys, order, merge_fn(F.col("_carried"), F.col("_within")).alias(name)
    )
