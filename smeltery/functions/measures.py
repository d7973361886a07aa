"""Aggregates shared by reports: percentages, exactly rounded means, modes and sketches."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give an HLL sketch of about 8 kB with a standard error of 0.8%.
SKETCH_PRECISION = 14
# Approximate percentiles have a rank error of at most 1/5,000 of the row count.
PERCENTILE_ACCURACY = 5_000


def percent_of_rows(condition: Column | str) -> Column:
    """Return the percentage of rows in a group that satisfy the condition."""
    return F.count_if(condition) * 100.0 / F.count("*")


def rounded_quotient(total: Column, count: Column, scale: int) -> Column:
    """Divide an exact total by a count, round half away from zero, and return a double.

    Decimal division already rounds, and double rounding can push up a value just below the midpoint.
    To avoid this, the total is first truncated so that the quotient is exact at ``scale + 1`` places.
    """
    step = count * F.lit(Decimal(1).scaleb(-scale - 1))
    return F.round((total - total % step) / count, scale).cast("double")


def most_frequent(value: Column | str, count: Column) -> Column:
    """Return the mode of pre-aggregated (value, count) rows as a struct containing ``value`` and ``count``.

    Null is treated as a regular value. Ties are broken by ascending value, nulls first. Rows with a
    null count are ignored.
    """
    value = F.col(value) if isinstance(value, str) else value
    candidate = F.struct(
        (-count).alias("rank"), value.alias("value"), count.alias("count")
    )
    return F.min(F.when(count.isNotNull(), candidate))


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HLL sketch of the non-null values. They are hashed first so empty strings are counted."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_PRECISION
    )


def estimated_percentiles(
    value: Column | str, name: str, percents: tuple[int, ...]
) -> list[Column]:
    """Return one ``p<percent>_<name>`` column per approximate percentile, all from a single aggregate."""
    estimates = F.percentile_approx(
        value, [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percent}_{name}")
        for index, percent in enumerate(percents)
    ]
