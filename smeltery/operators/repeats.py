"""Exact distinct counts for nearly unique columns, such as IDs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.tallies import PrecomputedCounts

# With this many groups, a task falls back to sort-based aggregation, which can spill and builds one set at a time.
_BUCKETS_PER_PARTITION = 512


def count_distinct_and_matching(
    source: DataFrame | PrecomputedCounts,
    column: str,
    name: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Return one row with the distinct non-null count as ``name`` and a row count per condition, in a single scan.

    ``count_distinct`` would shuffle one row per value, each carrying all the other counts, between two hash tables
    as large as their tasks' input. Instead, values are hashed into buckets, each with one small set and its counts.
    A frequent value is shuffled once per task, and hash collisions cannot affect the counts. Up to 63 conditions
    are packed into a bitmask, so the sort does not have to carry the columns they reference.
    """
    if isinstance(source, PrecomputedCounts):
        return source.counts.select(name, *conditions)
    num_buckets = _BUCKETS_PER_PARTITION * int(
        source.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bitmask = sum(
        (
            F.when(cond, 1 << bit).otherwise(0)
            for bit, cond in enumerate(conditions.values())
        ),
        F.lit(0),
    )
    counts = (
        F.sum(F.bit_get("_met", F.lit(bit))).alias(label)
        for bit, label in enumerate(conditions)
    )
    return (
        source.select(F.col(column).alias(name), bitmask.alias("_met"))
        .groupBy(F.pmod(F.xxhash64(name), F.lit(num_buckets)))
        .agg(F.size(F.collect_set(name)).alias(name), *counts)
        .agg(
            *(
                F.coalesce(F.sum(label), F.lit(0)).alias(label)
                for label in (name, *conditions)
            )
        )
    )
