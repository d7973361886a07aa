"""Helpers to union, aggregate, filter and deduplicate DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_by_key(dfs: Iterable[DataFrame], *keys: str) -> DataFrame:
    """Sum every non-key column by key across all DataFrames, defaulting to 0 where there are no values.

    Use this instead of outer joins between aggregates: it needs one shuffle for any number of
    DataFrames, groups null keys together, and returns a single row if no keys are given.
    """
    combined_df = union_all(dfs)
    measures = [
        (name, data_type) for name, data_type in combined_df.dtypes if name not in keys
    ]
    return combined_df.groupBy(*keys).agg(
        *(
            F.coalesce(F.sum(name), F.lit(0).cast(data_type)).alias(name)
            for name, data_type in measures
        )
    )


def count_by_key(dfs: Mapping[str, DataFrame], *keys: str) -> DataFrame:
    """Count rows by key, with one count column for each named DataFrame."""
    return sum_by_key(
        (df.select(*keys, F.lit(1).alias(name)) for name, df in dfs.items()), *keys
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without triggering predicate pushdown.

    A regular filter is pushed below the projection with a copy of each expression it references, so
    parsed columns would be parsed twice. A generator that emits zero or one rows is not pushed down.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def latest_per_key(df: DataFrame, key: str, *version: str) -> DataFrame:
    """Return the row with the highest version for each key. Rows with the same key and version must be identical.

    Uses an aggregate rather than a window, so each task shuffles one row per key regardless of skew.
    """
    values = F.struct(*(name for name in df.columns if name != key))
    return (
        df.groupBy(key)
        .agg(F.max_by(values, F.struct(*version)).alias("_latest"))
        .select(key, "_latest.*")
    )


def latest_per_key_by_column(df: DataFrame, key: str, version: str) -> DataFrame:
    """Like :func:`latest_per_key`, but aggregates each column separately so that unused columns are pruned."""
    return df.groupBy(key).agg(
        *(F.max_by(name, version).alias(name) for name in df.columns if name != key)
    )
