"""Counts computed in a single table scan and shared across reports."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class PrecomputedCounts(NamedTuple):
    """A single row of named counts for a table. Reports that only need counts accept it in place of the table."""

    counts: DataFrame


def compute_aggregates(
    rows: DataFrame | PrecomputedCounts, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return one row of named aggregates, computed in a single scan or selected from precomputed counts."""
    if isinstance(rows, PrecomputedCounts):
        return rows.counts.select(*aggregates)
    return rows.agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))


def counted(
    rows: DataFrame | PrecomputedCounts, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows that satisfy each named condition, using :func:`compute_aggregates`."""
    return compute_aggregates(
        rows, {name: F.count_if(cond) for name, cond in conditions.items()}
    )
