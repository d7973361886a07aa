"""Tests for table publishing, upserts, date range operations and catalog registration."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from smeltery.operators.checks import CheckFailed, require_no_violations
from smeltery.operators.date_ranges import apply_retention, read_days, replace_days
from smeltery.operators.merging import upsert_latest, replace_keys
from smeltery.session import create_local_dataframe
from smeltery.sources.catalog import (
    CatalogEntry,
    Namespace,
    get_namespace_labels,
    get_table_labels,
)
from smeltery.sources.files import Journal
from smeltery.sources.layouts import DatePartitioning, IdRangePartitioning
from smeltery.sources.tables import Table
from tests.support import (
    assert_same_rows,
    count_scanned_rows,
    settings,
    stop_before_publishing,
)

SCHEMA = "id bigint, day date, version int"
DAYS = [
    date(2024, 1, 31),
    date(2024, 2, 10),
    date(2024, 2, 11),
    date(2024, 2, 20),
    date(2024, 3, 1),
]
ROWS = [(row_id, day, 1) for row_id, day in enumerate(DAYS)]


@pytest.fixture(params=["day", "month"])
def table(request, spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path / "table"),
        DatePartitioning("day", request.param, ("version",)),
    )
    table.replace(create_local_dataframe(spark, ROWS, SCHEMA), {"mark": 1})
    return table


def get_input_files(df) -> set[str]:
    return set(df.inputFiles())


def test_journal_finds_latest_version_and_rejects_conflicting_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for version in range(1, 11):
        assert journal.version() == version - 1
        journal.write(version, {"text": f"é{version}"})
        assert Journal(spark, str(tmp_path)).version() == version
    with pytest.raises(FileExistsError):
        journal.write(10, {})
    assert journal.read(10) == {"text": "é10"}


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_interrupted_write_leaves_rows_and_progress_unchanged(spark, table):
    with stop_before_publishing(table.path):
        table.append(create_local_dataframe(spark, ROWS, SCHEMA), {"mark": 2})
    assert_same_rows(table.read(), ROWS)
    assert table.progress() == {"mark": 1}
    assert len(table.unused_folders()) == 1


def test_failed_audit_prevents_publishing(spark, table):
    with pytest.raises(CheckFailed):
        table.replace(
            create_local_dataframe(spark, ROWS[:2], SCHEMA),
            audit=lambda df: require_no_violations("Rows", {"none": df.count()}),
        )
    assert_same_rows(table.read(), ROWS)


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    snapshot_df = table.read()
    table.replace(create_local_dataframe(spark, [], SCHEMA))
    assert_same_rows(snapshot_df, ROWS)
    assert_same_rows(table.read(), [])


def test_append_rejects_schema_or_partitioning_mismatch(spark, table):
    with pytest.raises(ValueError, match="columns"):
        table.append(
            create_local_dataframe(spark, [], "id string, day date, version int")
        )
    with pytest.raises(ValueError, match="laid out"):
        Table(spark, table.path, IdRangePartitioning("id")).append(
            create_local_dataframe(spark, [], SCHEMA)
        )


def test_read_days_prunes_partitions(table):
    df = read_days(table, date(2024, 2, 11), date(2024, 2, 29))
    assert_same_rows(df, ROWS[2:4])
    assert all("=2024-02-" in path for path in get_input_files(df))


def test_replace_days_overwrites_entire_range_and_preserves_other_days(spark, table):
    untouched_files = {
        path for path in get_input_files(table.read()) if "=2024-02-" not in path
    }
    corrected_rows = [(8, date(2024, 2, 12), 2), (9, date(2024, 3, 1), 2)]
    replace_days(
        table,
        date(2024, 2, 11),
        date(2024, 2, 25),
        create_local_dataframe(spark, corrected_rows, SCHEMA),
    )
    assert_same_rows(table.read(), [ROWS[0], ROWS[1], corrected_rows[0], ROWS[4]])
    assert untouched_files < get_input_files(table.read())


def test_retention_keeps_boundary_day_and_is_idempotent(table):
    as_of = DAYS[2] + timedelta(days=30)
    march_files = get_input_files(table.read({"2024-03-01"}))
    apply_retention(table, as_of, None)
    assert table.version() == 1
    for _ in range(2):
        apply_retention(table, as_of, 30)
        assert table.version() == 2
    assert_same_rows(table.read(), ROWS[2:])
    assert march_files < get_input_files(table.read())
    unused_folders = table.unused_folders()
    assert len(unused_folders) == 2 and not any(
        folder in path
        for folder in unused_folders
        for path in get_input_files(table.read())
    )


def test_replace_keys_moves_rows_and_rewrites_only_affected_partitions(spark, table):
    untouched_files = {
        path for path in get_input_files(table.read()) if "=2024-01-" not in path
    }
    moved_row = (0, date(2024, 3, 1), 2)
    replace_keys(
        table,
        create_local_dataframe(spark, [(0,), (77,)], "id bigint"),
        create_local_dataframe(spark, [moved_row], SCHEMA),
    )
    assert_same_rows(table.read(), [moved_row, *ROWS[1:]])
    assert untouched_files < get_input_files(table.read())


@pytest.mark.parametrize(
    "layout",
    [None, DatePartitioning("day"), IdRangePartitioning("id", ids_per_range=2)],
    ids=repr,
)
def test_upsert_keeps_highest_version_regardless_of_order(spark, tmp_path, layout):
    table = Table(spark, str(tmp_path), layout)
    newer_rows = [(1, None, 3), (-5, DAYS[0], 1)]
    upsert_latest(table, create_local_dataframe(spark, ROWS, SCHEMA), "id", "version")
    initial_files = get_input_files(table.read())
    for changes in (newer_rows, [(1, DAYS[4], 2)], newer_rows):
        upsert_latest(
            table, create_local_dataframe(spark, changes, SCHEMA), "id", "version"
        )
    assert_same_rows(table.read(), [ROWS[0], *ROWS[2:], *newer_rows])
    assert bool(initial_files & get_input_files(table.read())) == (layout is not None)


def test_compaction_rewrites_only_partitions_with_several_writes(spark, table):
    untouched_files = {
        path for path in get_input_files(table.read()) if "=2024-03-" not in path
    }
    table.append(create_local_dataframe(spark, ROWS[4:], SCHEMA))
    for _ in range(2):
        table.compact()
        assert table.version() == 3
    assert_same_rows(table.read(), ROWS + ROWS[4:])
    assert len(
        get_input_files(table.read()) - untouched_files
    ) == 1 and untouched_files < get_input_files(table.read())
    assert table.progress() == {"mark": 1}


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "xxhash64(id) AS id",
        "date_add(DATE '2024-01-01', int(if(id % 3 = 0, 0, id % 20))) AS day",
    )
    table = Table(spark, str(tmp_path), DatePartitioning("day"))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        table.replace(skewed_df)
    assert len(get_input_files(table.read({"2024-01-01"}))) > 2


def test_catalog_is_updated_on_every_publish(spark, tmp_path):
    namespace = Namespace(
        "followed", str(tmp_path), "It's a test", {"team": "data, sales"}
    )
    entry = CatalogEntry(
        namespace,
        "rows",
        "Rows with a \\ and a '",
        {"kind": "test"},
        {"id": "The row's id"},
    )
    table = Table(spark, str(tmp_path / "rows"), DatePartitioning("day"), entry)
    table.replace(create_local_dataframe(spark, ROWS, SCHEMA))
    new_rows = [(7, DAYS[1], 1), (8, None, 1)]
    table.replace_partitions(
        {"2024-01-31"}, create_local_dataframe(spark, new_rows, SCHEMA)
    )
    assert_same_rows(spark.sql("SELECT * FROM followed.rows"), ROWS[1:] + new_rows)
    (catalog_table,) = spark.catalog.listTables("followed")
    assert (catalog_table.name, catalog_table.description) == (
        "rows",
        entry.description,
    )
    assert spark.catalog.listColumns("followed.rows")[0].description == "The row's id"
    assert get_namespace_labels(spark, "followed") == {"team": "data, sales"}
    assert get_table_labels(spark, entry.full_name) == {"kind": "test"}


def test_catalog_entry_with_missing_files_can_be_replaced(spark, tmp_path):
    entry = CatalogEntry(Namespace("stale", str(tmp_path), "Left over"), "rows", "Rows")
    entry.point_at(
        spark,
        str(tmp_path / "gone"),
        {"id": "bigint"},
        {"write_id": "string"},
        ["write_id=a"],
    )
    shutil.rmtree(tmp_path / "gone")
    Table(spark, str(tmp_path / "rows"), entry=entry).replace(spark.range(3))
    assert spark.table(entry.full_name).count() == 3


def test_managed_table_with_same_name_is_not_overwritten(spark, tmp_path):
    namespace = Namespace("occupied", str(tmp_path / "namespace"), "Someone else's")
    namespace.create_if_missing(spark)
    spark.range(3).write.saveAsTable("occupied.rows")
    table = Table(
        spark, str(tmp_path / "rows"), entry=CatalogEntry(namespace, "rows", "Ours")
    )
    with pytest.raises(ValueError, match="managed"):
        table.replace(create_local_dataframe(spark, ROWS, SCHEMA))
    assert spark.table("occupied.rows").count() == 3
    assert list(Path(tmp_path, "namespace", "rows").glob("*.parquet"))


@pytest.mark.parametrize("layout", [None, DatePartitioning("day")], ids=repr)
def test_tables_use_zstd_compression(spark, tmp_path, layout):
    Table(spark, str(tmp_path), layout).replace(
        create_local_dataframe(spark, ROWS, SCHEMA).coalesce(1)
    )
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


@pytest.mark.parametrize("days", [1, 30], ids=["large files", "small files"])
def test_rewrite_compacts_small_files_without_extra_count_scan(spark, tmp_path, days):
    df = spark.range(30_000).selectExpr(
        "id", f"DATE '2024-01-01' + int(id % {days}) AS day", "hash(id) AS x"
    )
    table = Table(spark, str(tmp_path), DatePartitioning("day"))
    table.replace(df)
    updates_df = create_local_dataframe(
        spark, df.filter("id < 30").withColumn("x", -df.x).collect(), df.schema
    )
    assert (
        0
        < count_scanned_rows(
            spark,
            lambda: replace_keys(table, updates_df.select("id", "day"), updates_df),
        )
        <= 60_000
    )
    assert len(get_input_files(table.read())) == {1: 2, 30: 30}[days]
    assert_same_rows(table.read(), df.filter("id >= 30").union(updates_df))
