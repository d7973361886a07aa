"""Insert, update and delete rows in stored tables, rewriting only the partitions that contain affected keys."""

from collections.abc import Collection, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.clock import moment
from smeltery.operators.joins import KeyFilter, bloom_semi_join, not_matching
from smeltery.operators.rows import latest_per_key
from smeltery.session import cached, materialize
from smeltery.sources import layouts
from smeltery.sources.tables import Table, mean_file_bytes

# Once the average file size drops to this threshold, the next merge compacts the affected partitions.
MIN_FILE_BYTES = 32 * 2**10


class Increment(NamedTuple):
    """A predicate that selects new rows, and the high-water mark to commit with them."""

    window: Column
    progress: dict[str, str]


def is_processed(name: str, progress: Mapping) -> Column:
    """Return a predicate for the rows at or before the named feed's high-water mark in ``progress``."""
    high_water_mark = progress.get(f"{name}.loaded_at")
    return (
        F.col("loaded_at") <= moment(high_water_mark)
        if high_water_mark
        else F.lit(False)
    )


def get_pending_increment(
    feed: DataFrame, name: str, table: Table, before: datetime | None = None
) -> Increment | None:
    """Return the increment of ``feed`` loaded after the table's high-water mark, or ``None`` if there is none.

    Rows must become visible in ``loaded_at`` order, and atomically for each ``loaded_at`` value. Both
    bounds of the increment are simple comparisons, so the scan can skip older files.
    """
    is_new = ~is_processed(name, table.progress())
    before_cutoff = F.col("loaded_at") < moment(before) if before else F.lit(True)
    (max_loaded_at,) = (
        feed.filter(is_new & before_cutoff)
        .agg(F.max("loaded_at").cast("string"))
        .first()
    )
    progress = {f"{name}.loaded_at": max_loaded_at}
    return (
        Increment(is_new & is_processed(name, progress), progress)
        if max_loaded_at
        else None
    )


def _locate_keys(
    table: Table, keys: DataFrame, partition_counts: Mapping[str, int] | None = None
) -> tuple[Collection[str], KeyFilter]:
    """Return the partitions that contain the keys, and a filter for the keys that may be stored.

    Partitions come from ``partition_counts`` if given, else from the keys alone if possible, else from a key scan.
    """
    located_df = keys
    if partition_counts is None:
        if table.layout is not None and table.layout.column not in keys.columns:
            existing_df = table.read().select(*keys.columns, table.layout.column)
            located_df = materialize(
                bloom_semi_join(existing_df, keys).distinct(), "stored-keys"
            )
        partition_counts = table.partitions_of(located_df)
    return partition_counts, KeyFilter(
        located_df.select(*keys.columns), sum(partition_counts.values())
    )


def replace_rows(
    table: Table,
    partitions: Collection[str],
    existing_df: DataFrame,
    deletes: KeyFilter,
    new_df: DataFrame,
    progress: Mapping | None = None,
) -> None:
    """Rewrite ``partitions`` without the rows matching ``deletes``, and insert ``new_df`` into any partition.

    ``existing_df`` is the content of those partitions, plus any extra key columns. Rows ruled out by the Bloom filter
    are copied straight to new files, so the shuffle scales with the size of the change rather than the table.
    """
    passthrough_df = deletes.others(existing_df).select(*new_df.columns)
    merged_df = (
        not_matching(deletes.candidates(existing_df), deletes.keys)
        .select(*new_df.columns)
        .unionByName(new_df)
    )
    pregrouped = (
        table.layout is not None and mean_file_bytes(existing_df) > MIN_FILE_BYTES
    )
    output_df = passthrough_df.unionByName(
        layouts.group(merged_df, table.layout) if pregrouped else merged_df
    )
    table.replace_partitions(partitions, output_df, progress, pregrouped)


def replace_keys(
    table: Table,
    keys: DataFrame,
    new_df: DataFrame,
    progress: Mapping | None = None,
    partition_counts: Mapping[str, int] | None = None,
) -> None:
    """Delete every existing row that matches ``keys``, which must be distinct, and insert ``new_df``.

    ``keys`` is read several times, so it should be cached or materialized. If the number of keys in each
    partition is already known, pass it as ``partition_counts`` to avoid searching the table.
    """
    table.create_if_missing(new_df)
    partitions, deletes = _locate_keys(table, keys, partition_counts)
    replace_rows(table, partitions, table.read(partitions), deletes, new_df, progress)


def upsert_latest(
    table: Table,
    changes: DataFrame,
    key: str,
    *version: str,
    progress: Mapping | None = None,
) -> None:
    """Upsert ``changes`` into ``table``, keeping the row with the highest version for each key.

    Duplicate and late-arriving changes are therefore safe. Deletes are treated like any other change:
    they stay in the table as tombstones, so that an older change cannot restore the row.
    """
    latest_df = latest_per_key(changes, key, *version)
    table.create_if_missing(latest_df)
    if not table.partitions():
        table.append(latest_df, progress)
        return
    with cached(latest_df, measure=True):
        partitions, key_filter = _locate_keys(table, latest_df.select(key))
        existing_df = table.read(partitions)
        upserts_df = latest_per_key(
            key_filter.matching(existing_df).unionByName(latest_df), key, *version
        )
        replace_rows(table, partitions, existing_df, key_filter, upserts_df, progress)
