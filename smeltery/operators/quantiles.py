"""Exact weighted quantiles, computed without sorting the values or collecting them to the driver."""

import math
from collections import defaultdict
from collections.abc import Collection, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.literals import nested_literal

_BINS = 256


class _ValueRange(NamedTuple):
    """An inclusive range from ``low`` to ``high``, and the number of rows below it."""

    low: float
    high: float
    rows_below: int


def exact_quantiles(
    df: DataFrame,
    value: str,
    weight: str,
    probabilities: Sequence[Fraction],
    row_count: int,
    low: float,
    high: float,
) -> list[float]:
    """Return the linearly interpolated value at sorted position ``p * (row_count - 1)`` for each probability p.

    Each input record represents ``weight`` rows. ``row_count`` is the total weight, and ``low`` and
    ``high`` are the minimum and maximum values.
    """
    positions = [probability * (row_count - 1) for probability in probabilities]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    values = _find_values_at_ranks(
        df.select(F.col(value).alias("value"), F.col(weight).alias("weight")),
        ranks,
        low,
        high,
    )
    quantiles = []
    for position in positions:
        lower = values[math.floor(position)]
        upper = values[math.ceil(position)]
        quantiles.append(lower + float(position % 1) * (upper - lower))
    return quantiles


def _find_values_at_ranks(
    df: DataFrame, ranks: Collection[int], low: float, high: float
) -> dict[int, float]:
    """Find the value at each rank by repeatedly binning its range and keeping the bin that contains the rank."""
    range_by_rank = dict.fromkeys(ranks, _ValueRange(low, high, 0))
    while unresolved := sorted({r for r in range_by_rank.values() if r.low < r.high}):
        bins = _split_into_bins(df, unresolved)
        for rank, value_range in range_by_rank.items():
            if value_range in bins:
                range_by_rank[rank] = max(
                    subrange
                    for subrange in bins[value_range]
                    if subrange.rows_below <= rank
                )
    return {rank: r.low for rank, r in range_by_rank.items()}


def _split_into_bins(
    df: DataFrame, ranges: list[_ValueRange]
) -> dict[_ValueRange, list[_ValueRange]]:
    """Return the non-empty histogram bins of each range. ``ranges`` must be disjoint and in ascending order."""
    when_clauses = " ".join(
        f"WHEN value <= {r.high!r}D THEN {index}" for index, r in enumerate(ranges)
    )
    bounds = nested_literal(
        [r._asdict() for r in ranges], "array<struct<low: double, high: double>>"
    )[F.col("span")]
    histogram = (
        df.withColumn("span", F.expr(f"CASE {when_clauses} END"))
        .filter(F.col("value") >= bounds["low"])
        .groupBy(
            "span",
            F.floor(
                (F.col("value") - bounds["low"])
                / (bounds["high"] - bounds["low"])
                * _BINS
            ),
        )
        .agg(F.min("value"), F.max("value"), F.sum("weight"))
        .collect()
    )
    bins = defaultdict(list)
    rows_below = [r.rows_below for r in ranges]
    for index, _, min_value, max_value, row_count in sorted(histogram):
        bins[ranges[index]].append(_ValueRange(min_value, max_value, rows_below[index]))
        rows_below[index] += row_count
    return bins
