"""Versioned tables stored as plain Parquet directories, using the write-audit-publish pattern.

Every write goes to a new directory. One small journal record then lists the directories that make
up the table, together with its input progress. Data and progress are therefore committed
atomically: a job that stops at any point can safely be rerun, and readers never see a partial
write. No file is overwritten or deleted.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.session import create_local_dataframe
from smeltery.sources import layouts
from smeltery.sources.catalog import CatalogEntry
from smeltery.sources.files import Folder, Journal
from smeltery.sources.layouts import NULL_PARTITION, WRITE_COLUMN, Layout

_UNPARTITIONED_KEY = "all"
# Replaced files are never deleted, so every full rewrite adds the table's whole size to storage.
_COMPRESSION = "zstd"

# An audit validates staged rows before they are visible to readers. It raises to block publishing,
# and may return metrics to be recorded with the table's progress.
Audit = Callable[[DataFrame], Mapping | None]


def _parse_partition_value(folder: str) -> str:
    """Parse the partition value from ``write_id=<id>`` or ``write_id=<id>/<column>=<partition>``."""
    return folder.rpartition("=")[2] if "/" in folder else _UNPARTITIONED_KEY


def _to_schema_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def _journal(spark: SparkSession, path: str) -> Journal:
    return Journal(spark, f"{path}/journal")


def read_table_layout(spark: SparkSession, path: str) -> Layout | None:
    """Return the layout of the table at ``path``, or None if it is unpartitioned or does not exist."""
    journal = _journal(spark, path)
    version = journal.version()
    return (
        layouts.deserialize_layout(journal.read(version)["layout"]) if version else None
    )


def mean_file_bytes(df: DataFrame) -> float:
    """Return the mean file size of a single table scan, or 0. Uses Spark's file listing, so no file is opened."""
    files = df.inputFiles()
    if not files:
        return 0
    scan = df._jdf.queryExecution().analyzed().collectLeaves().head()
    return scan.computeStats().sizeInBytes() / len(files)


class StagedWrite(NamedTuple):
    """Written but unpublished rows, and a callback that publishes them with the given progress."""

    rows: DataFrame
    publish: Callable[[Mapping | None], None]


def write_multi_table(df: DataFrame, folder: str, routing_col: Column) -> str:
    """Write the rows of several tables in one pass, and return the directory name to pass to :meth:`Table.adopt`.

    The tables must be unpartitioned and store their data in ``<folder>/side=<value>``.
    """
    write_id = uuid.uuid4().hex
    routed_df = df.withColumns({"side": routing_col, WRITE_COLUMN: F.lit(write_id)})
    routed_df.write.partitionBy("side", WRITE_COLUMN).parquet(
        folder, mode="append", compression=_COMPRESSION
    )
    return f"{WRITE_COLUMN}={write_id}"


class Table:
    """A versioned table at ``path`` that supports concurrent readers and a single writer."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout | None = None,
        entry: CatalogEntry | None = None,
        data_path: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.entry = entry
        self._data = data_path or f"{path}/data"
        self._journal = _journal(spark, path)

    def version(self) -> int:
        """Return the current version (the number of commits), or 0 if the table does not exist."""
        return self._journal.version()

    def progress(self) -> dict:
        """Return the progress metadata committed with the data, such as the last delivery processed."""
        return self._record(self.version())["progress"]

    def partitions(self) -> set[str]:
        """Return the published partition values, formatted as in directory names."""
        return {
            _parse_partition_value(folder)
            for folder in self._record(self.version())["folders"]
        }

    def partition_name(self) -> Column:
        """Return an expression for each row's partition value, formatted as in directory names."""
        if self.layout is None:
            return F.lit(_UNPARTITIONED_KEY)
        return F.coalesce(self.layout.partition().cast("string"), F.lit(NULL_PARTITION))

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` per table partition. The calendar or the layout bounds the result size."""
        return dict(df.groupBy(self.partition_name()).count().collect())

    def changed_partitions(self, from_version: int, to_version: int) -> set[str]:
        """Return the partitions that were added, rewritten or dropped between two versions."""
        changed_folders = set(self._record(from_version)["folders"]) ^ set(
            self._record(to_version)["folders"]
        )
        return {_parse_partition_value(folder) for folder in changed_folders}

    def changes(self, from_version: int, to_version: int) -> tuple[set[str], DataFrame]:
        """Return the partitions to drop and the rows to add to get from one version to a later one."""
        old_folders = set(self._record(from_version)["folders"])
        record = self._journal.read(to_version)
        dropped = {
            _parse_partition_value(folder)
            for folder in old_folders.difference(record["folders"])
        }
        added = [
            folder
            for folder in record["folders"]
            if folder not in old_folders or _parse_partition_value(folder) in dropped
        ]
        return dropped, self._read({**record, "folders": added})

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot of some or all partitions. Later writes do not affect the result."""
        record = self._journal.read(self.version() if version is None else version)
        folders = [
            folder
            for folder in record["folders"]
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        return self._read({**record, "folders": folders})

    def create_if_missing(self, like: DataFrame) -> None:
        """Create an empty table with the schema of ``like`` if none exists, so that it is readable immediately."""
        if not self.version():
            self._publish(1, self._new_record(like, []))

    def replace(
        self,
        df: DataFrame,
        progress: Mapping | None = None,
        audit: Audit | None = None,
        grouped: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``df``, discard earlier progress, and return the stored rows.

        For ``grouped``, see :func:`smeltery.sources.layouts.apply_layout`.
        """
        staged_write = self.draft(df, grouped)
        audit_metrics = audit(staged_write.rows) if audit else None
        staged_write.publish({**(progress or {}), **(audit_metrics or {})})
        return staged_write.rows

    def draft(self, df: DataFrame, grouped: bool = False) -> StagedWrite:
        """Stage a :meth:`replace` without publishing, for jobs that audit several tables before publishing any."""
        return self._draft(
            self.version(), self._new_record(df, self._write(df, grouped))
        )

    def adopt(self, write_folder: str, like: DataFrame) -> StagedWrite:
        """Stage this table's output from :func:`write_multi_table`, with the schema of ``like``."""
        folders = (
            [write_folder] if Folder(self.spark, self._data).has(write_folder) else []
        )
        return self._draft(self.version(), self._new_record(like, folders))

    def append(self, df: DataFrame, progress: Mapping | None = None) -> None:
        """Atomically append ``df`` and record ``progress``."""
        self.replace_partitions((), df, progress)

    def replace_partitions(
        self,
        partitions: Collection[str],
        df: DataFrame | None,
        progress: Mapping | None = None,
        grouped: bool = False,
    ) -> None:
        """Atomically drop ``partitions`` and append ``df``, if given. All other files are left untouched."""
        version = self.version()
        record = self._journal.read(version)
        self.check_layout()
        if df is not None and dict(df.dtypes) != record["columns"]:
            raise ValueError(
                f"{self.path} has the columns {record['columns']}, not {dict(df.dtypes)}"
            )
        retained_folders = [
            folder
            for folder in record["folders"]
            if _parse_partition_value(folder) not in partitions
        ]
        folders = retained_folders + ([] if df is None else self._write(df, grouped))
        progress = {**record["progress"], **(progress or {})}
        self._publish(version + 1, {**record, "folders": folders, "progress": progress})

    def compact(
        self,
        max_writes: int = 1,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Rewrite partitions that span more than ``max_writes`` writes, applying ``fold`` to their rows."""
        write_counts = Counter(
            map(_parse_partition_value, self._record(self.version())["folders"])
        )
        if fragmented := {
            partition
            for partition, num_writes in write_counts.items()
            if num_writes > max_writes
        }:
            self.replace_partitions(fragmented, fold(self.read(fragmented)))

    def merge_writes(self, max_writes: int) -> None:
        """Run tiered compaction on an unpartitioned table, avoiding a full rewrite for a small append.

        Once a generation has more than ``max_writes`` directories, they are merged into one of the next generation.
        """
        for generation in count():
            version = self.version()
            record = self._record(version)
            generations = {
                folder: record.get("generations", {}).get(folder, 0)
                for folder in record["folders"]
            }
            candidates = [
                folder for folder, gen in generations.items() if gen == generation
            ]
            if len(candidates) <= max_writes:
                return
            (merged,) = self._write(
                self._read({**record, "folders": candidates}), grouped=True
            )
            active = {
                folder: gen for folder, gen in generations.items() if gen != generation
            } | {merged: generation + 1}
            self._publish(
                version + 1, {**record, "folders": list(active), "generations": active}
            )

    def storage(self) -> DataFrame:
        """Return the number of ``writes``, ``files`` and ``bytes`` per ``partition``, without opening any file."""
        paths = [
            f"{self._data}/{folder}"
            for folder in self._record(self.version())["folders"]
        ]
        files_df = create_local_dataframe(self.spark, [], "path string, length bigint")
        if paths:
            files_df = self.spark.read.load(
                paths, "binaryFile", recursiveFileLookup=True
            )
        folder = F.regexp_extract("path", "(.*)/", 1)
        partition = (
            F.substring_index(folder, "=", -1)
            if self.layout
            else F.lit(_UNPARTITIONED_KEY)
        )
        return files_df.groupBy(partition.alias("partition")).agg(
            F.count_distinct(folder).alias("writes"),
            F.count("*").alias("files"),
            F.sum("length").alias("bytes"),
        )

    def check_layout(self) -> None:
        """Raise if the stored layout differs from the configured one, since partitions would be misread."""
        stored_layout = layouts.deserialize_layout(
            self._journal.read(self.version())["layout"]
        )
        if stored_layout != self.layout:
            raise ValueError(
                f"{self.path} is laid out as {stored_layout}, not as {self.layout}"
            )

    def register(self) -> None:
        """Point the table's catalog entry, if it has one, at the published directories."""
        if self.entry:
            record = self._journal.read(self.version())
            data_path = Folder(self.spark, self._data).absolute_path()
            self.entry.point_at(
                self.spark,
                data_path,
                record["columns"],
                record["folder_columns"],
                record["folders"],
            )

    def create_view(self, name: str) -> None:
        """Register the current snapshot as a temporary view, if the table exists."""
        if self.version():
            self.read().createOrReplaceTempView(name)

    def unused_folders(self) -> list[str]:
        """List replaced, expired and orphaned directories for the storage owner to clean up."""
        active_folders = set(self._record(self.version())["folders"])
        active_writes = {folder.partition("/")[0] for folder in active_folders}
        all_folders = []
        for write_folder in Folder(self.spark, self._data).names():
            all_folders += (
                self._partition_folders(write_folder)
                if write_folder in active_writes
                else [write_folder]
            )
        return [
            f"{self._data}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _record(self, version: int) -> dict:
        return (
            self._journal.read(version) if version else {"folders": [], "progress": {}}
        )

    def _new_record(self, df: DataFrame, folders: list[str]) -> dict:
        partition_schema = (
            {self.layout.partition_column: self.layout.partition_type}
            if self.layout
            else {}
        )
        return {
            "columns": dict(df.dtypes),
            "folder_columns": {WRITE_COLUMN: "string", **partition_schema},
            "layout": layouts.serialize_layout(self.layout),
            "folders": folders,
            "progress": {},
        }

    def _draft(self, version: int, record: dict) -> StagedWrite:
        def publish(progress: Mapping | None) -> None:
            self._publish(version + 1, {**record, "progress": dict(progress or {})})

        return StagedWrite(self._read(record), publish)

    def _read(self, record: dict) -> DataFrame:
        if not record["folders"]:
            return create_local_dataframe(
                self.spark, [], _to_schema_ddl(record["columns"])
            )
        reader = self.spark.read.schema(
            _to_schema_ddl(record["columns"] | record["folder_columns"])
        )
        paths = [f"{self._data}/{folder}" for folder in record["folders"]]
        return (
            reader.option("basePath", self._data)
            .parquet(*paths)
            .select(*record["columns"])
        )

    def _write(self, df: DataFrame, grouped: bool) -> list[str]:
        write_folder = f"{WRITE_COLUMN}={uuid.uuid4().hex}"
        if self.layout is None:
            df.write.parquet(f"{self._data}/{write_folder}", compression=_COMPRESSION)
            return [write_folder]
        writer = layouts.apply_layout(df, self.layout, grouped).write.partitionBy(
            self.layout.partition_column
        )
        writer.parquet(f"{self._data}/{write_folder}", compression=_COMPRESSION)
        return self._partition_folders(write_folder)

    def _partition_folders(self, write_folder: str) -> list[str]:
        return [
            f"{write_folder}/{name}"
            for name in Folder(self.spark, f"{self._data}/{write_folder}").names()
            if "=" in name
        ]

    def _publish(self, version: int, record: dict) -> None:
        self._journal.write(version, record)
        self.register()
