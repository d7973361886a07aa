"""Compact the small files produced by appends into fewer, clustered files."""

from pyspark.sql import functions as F

from smeltery.operators.joins import lookup
from smeltery.session import create_local_dataframe
from smeltery.sources.tables import Table

TARGET_FILE_BYTES = 128 * 2**20


def compact_files(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> set[str]:
    """Compact partitions with more than ``ceil(bytes / target_bytes)`` files to that count, and return their names.

    Row data is unchanged, other partitions are not rewritten, and the change is atomic for readers.
    """
    storage_stats = table.storage().withColumn(
        "allowance", F.ceil(F.col("bytes") / target_bytes)
    )
    target_file_counts = dict(
        storage_stats.filter("files > allowance")
        .select("partition", "allowance")
        .collect()
    )
    if target_file_counts:
        df = table.read(target_file_counts)
        keyed_df = df.withColumn("_partition", table.layout.partition().cast("string"))
        file_counts_df = create_local_dataframe(
            table.spark, target_file_counts.items(), "_partition string, _files bigint"
        )
        file_index = F.pmod(F.xxhash64(*df.columns), F.col("_files"))
        repartitioned_df = lookup(keyed_df, file_counts_df, "_partition").repartition(
            "_partition", file_index
        )
        table.replace_partitions(
            target_file_counts, repartitioned_df.select(*df.columns), grouped=True
        )
    return set(target_file_counts)
