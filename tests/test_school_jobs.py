"""Test the school jobs on persisted tables: CDC replicas, audited builds and incremental refreshes."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from smeltery.functions.clock import moment
from smeltery.operators import joins
from smeltery.operators.checks import CheckFailed
from smeltery.plans.replication import replicas
from smeltery.plans.replication.duckdb_sql import CDC_STUDENTS_CURRENT
from smeltery.plans.replication.replicas import STUDENT_REPLICA_COLUMNS, Replica
from smeltery.plans.school import duckdb_sql
from smeltery.plans.school.incremental import (
    find_affected_keys,
    filter_arrived_before,
    compute_signed_diff,
)
from smeltery.plans.school.models import (
    DIMENSIONS,
    MODELS,
    build_model_plans,
    read_raw_tables,
)
from smeltery.plans.school.warehouse import Warehouse, _apply_signed_changes, audit
from smeltery.session import create_local_dataframe
from smeltery.sources.layouts import IdRangePartitioning
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_raw_df,
    count_scanned_rows,
    stop_before_publishing,
    write_tables,
)


def make_change_record(change_seq: int, op: str, day: int, **fields: object) -> dict:
    return {
        "change_seq": change_seq,
        "op": op,
        "committed_at": at(day),
        "loaded_at": at(day),
        **fields,
    }


def test_replica_catches_up_incrementally_and_after_interruption(
    spark, tmp_path, awkward
):
    changes_df = read_raw_tables(spark, awkward)("student_changes")
    replica = Replica.at(spark, str(tmp_path), "student_changes")
    for cutoff in ("2024-03-10 03:00:00", "2024-10-01 00:00:00"):
        replica.catch_up(changes_df.filter(F.col("loaded_at") <= moment(cutoff)))
    with stop_before_publishing(replica.table.path):
        replica.catch_up(changes_df)
    restarted = Replica.at(
        spark,
        str(tmp_path),
        "student_changes",
        IdRangePartitioning("student_id", ids_per_range=7),
    )
    restarted.catch_up(changes_df)
    assert_matches_sql(
        restarted.live().select(*STUDENT_REPLICA_COLUMNS), CDC_STUDENTS_CURRENT, awkward
    )


def test_late_change_does_not_overwrite_newer_rows_or_restore_deleted_rows(
    spark, tmp_path
):
    replica = Replica.at(spark, str(tmp_path), "student_changes")
    newer = [
        make_change_record(5, "D", 1, student_id=1),
        make_change_record(6, "U", 1, student_id=2, status="new"),
    ]
    older = [
        make_change_record(1, "I", 2, student_id=1),
        make_change_record(2, "I", 2, student_id=2, status="old"),
    ]
    for changes in (newer, older):
        replica.apply(make_raw_df(spark, "student_changes", changes))
    assert_same_rows(replica.live().select("student_id", "status"), [(2, "new")])


def test_batch_preserves_replica_files_until_partition_is_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replicas, "MOST_UNFOLDED_BATCHES", 2)
    replica = Replica.at(
        spark,
        str(tmp_path),
        "student_changes",
        IdRangePartitioning("student_id", ids_per_range=10),
    )
    file_snapshots = []
    for changes in (
        [make_change_record(i, "I", 1, student_id=i) for i in range(30)],
        *[[make_change_record(40, "D", 2, student_id=3)]] * 2,
    ):
        replica.apply(make_raw_df(spark, "student_changes", changes))
        file_snapshots.append(set(replica.table.read().inputFiles()))
    assert [len(file_snapshots[0] & snapshot) for snapshot in file_snapshots] == [
        3,
        3,
        2,
    ]
    assert (replica.table.read().count(), replica.live().count()) == (30, 29)


def test_resumed_build_skips_completed_models_and_matches_reference_sql(
    spark, tmp_path, awkward
):
    warehouse = Warehouse(spark, str(tmp_path))
    raw_tables = read_raw_tables(spark, awkward)
    with stop_before_publishing(warehouse.table("dim_classes").path):
        warehouse.build(raw_tables, "nightly")
    assert not warehouse.table("fact_student_activity").version()
    warehouse.build(raw_tables, "nightly")
    for name in MODELS:
        assert warehouse.table(name).version() == 1
        assert_matches_sql(
            warehouse.table(name).read(), getattr(duckdb_sql, name.upper()), awkward
        )


def test_failed_audit_blocks_downstream_models(spark, tmp_path):
    event = {"activity_id": 1, "occurred_at": at(1), "loaded_at": at(1)}
    data_dir = write_tables(
        tmp_path, {"activity_log": [event, event | {"status": "not a copy"}]}
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(CheckFailed, match=r"stg_activity .* unique_key \(1\)"):
        warehouse.build(read_raw_tables(spark, data_dir))
    downstream = ("stg_activity", "fact_student_activity", "fact_performance_metrics")
    assert not any(warehouse.table(name).version() for name in downstream)


def test_audit_detects_null_keys_duplicates_orphans_and_row_count_mismatch(spark):
    fact_df = create_local_dataframe(
        spark, [(1, 7), (1, 8), (None, 8)], "activity_id bigint, student_id bigint"
    )
    tables = {
        "stg_activity": spark.range(2),
        "dim_students": create_local_dataframe(spark, [(7,)], "student_id bigint"),
    }
    with pytest.raises(CheckFailed) as exc_info:
        audit(
            MODELS["fact_student_activity"],
            tables.get,
            fact_df,
            [MODELS["dim_students"]],
        )
    assert exc_info.value.violations == {
        "not_null_activity_id": 1,
        "unique_key": 2,
        "relationship_to_dim_students": 2,
        "same_rows_as_stg_activity": 1,
    }


def test_incremental_refresh_after_interruption_matches_full_build(
    spark, tmp_path, awkward
):
    warehouse = Warehouse(spark, str(tmp_path))
    raw_tables = read_raw_tables(spark, awkward)
    with pytest.raises(RuntimeError, match="no complete build"):
        warehouse.refresh(raw_tables)
    warehouse.build(
        warehouse.replicate(filter_arrived_before(raw_tables, datetime(2024, 6, 1)))
    )
    with stop_before_publishing(warehouse.table("fact_student_activity").path):
        warehouse.refresh(
            warehouse.replicate(
                filter_arrived_before(raw_tables, datetime(2024, 10, 1, 0, 30))
            )
        )
    for _ in range(2):
        warehouse.refresh(warehouse.replicate(raw_tables))
    for name in MODELS:
        assert warehouse.table(name).version() == 3
        assert_matches_sql(
            warehouse.table(name).read(), getattr(duckdb_sql, name.upper()), awkward
        )
    assert_matches_sql(warehouse.summary(), duckdb_sql.WAREHOUSE_FULL_BUILD, awkward)


def test_change_reverted_after_interrupted_refresh_leaves_fact_rows_unchanged(
    spark, tmp_path
):
    id_in_other_partition = 5 * 65_536
    students = [
        make_change_record(1, "I", 1, student_id=1),
        make_change_record(2, "I", 1, student_id=id_in_other_partition),
        make_change_record(3, "D", 2, student_id=1),
        make_change_record(4, "I", 3, student_id=1),
    ]
    events = [
        {
            "activity_id": student_id,
            "student_id": student_id,
            "occurred_at": at(1),
            "loaded_at": at(1),
        }
        for student_id in (1, id_in_other_partition)
    ]
    raw_tables = read_raw_tables(
        spark,
        write_tables(tmp_path, {"student_changes": students, "activity_log": events}),
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    fact_table = warehouse.table("fact_performance_metrics")
    warehouse.build(filter_arrived_before(raw_tables, at(2)))
    with stop_before_publishing(fact_table.path):
        warehouse.refresh(filter_arrived_before(raw_tables, at(3)))
    warehouse.refresh(raw_tables)
    assert_same_rows(
        fact_table.read().select("student_id", "activities"),
        [(1, 1), (id_in_other_partition, 1)],
    )
    assert "5" not in fact_table.changed_partitions(1, fact_table.version())


def test_audit_checks_all_foreign_keys_in_one_scan(spark):
    id_exprs = (
        "id AS submission_id",
        "id % 3 AS student_id",
        "id % 4 AS class_id",
        "0L AS programme_id",
    )
    fact_df = spark.range(1_200).selectExpr(
        *id_exprs, "if(id < 5, NULL, 1L) AS content_id"
    )
    tables = {
        dimension.name: spark.range(2).toDF(*dimension.key) for dimension in DIMENSIONS
    }
    tables |= {
        "dim_classes": spark.range(3).toDF("class_id"),
        "int_student_performance": spark.range(1_200),
    }

    def assert_audit_reports_orphans():
        with pytest.raises(CheckFailed) as exc_info:
            audit(MODELS["fact_student_assessments"], tables.get, fact_df, DIMENSIONS)
        orphan_counts = {"students": 400, "classes": 300, "content": 5}
        assert exc_info.value.violations == {
            f"relationship_to_dim_{name}": count
            for name, count in orphan_counts.items()
        }

    assert 0 < count_scanned_rows(spark, assert_audit_reports_orphans) < 4 * 1_200


def test_find_affected_keys_scans_once_and_ignores_changes_to_unused_columns(spark):
    def make_diff_df(schema, old_rows, new_rows):
        return compute_signed_diff(
            create_local_dataframe(spark, old_rows, schema),
            create_local_dataframe(spark, new_rows, schema),
        )

    events_df = spark.range(1_000).selectExpr(
        "id AS activity_id", "nullif(id, 0) AS student_id", "999 - id AS content_id"
    )
    content_schema = "content_id bigint, programme_id bigint, title string"
    diffs_by_table = {
        "stg_activity": make_diff_df("activity_id bigint", [], [(1_000,), (None,)]),
        "stg_students": make_diff_df(
            "student_id bigint, status string",
            [(1, "a"), (2, "a")],
            [(1, "b"), (3, None)],
        ),
        "dim_content": make_diff_df(
            content_schema,
            [(5, 1, "a"), (999, 1, "a")],
            [(5, 1, "b"), (999, 2, "a"), (None, 1, "a")],
        ),
    }

    def assert_affected_keys():
        keys_df = find_affected_keys(
            MODELS["fact_student_activity"],
            diffs_by_table.get,
            {"stg_activity": events_df}.get,
        )
        assert_same_rows(keys_df, [(0,), (2,), (3,), (1_000,)])

    assert 1_000 <= count_scanned_rows(spark, assert_affected_keys) < 1_100


def test_applying_changes_to_fact_does_not_scan_unaffected_partitions(spark, tmp_path):
    model = MODELS["fact_student_assessments"]
    schema = "submission_id bigint, student_id bigint, submitted_at timestamp_ntz"
    unchanged_rows = [(i, 1, at(1)) for i in range(10, 2_000)] + [(3, 1, None)]
    old_rows = [(1, 1, None), (2, 1, at(2))]
    new_rows = [(1, -99, at(3))]
    table = Warehouse(spark, str(tmp_path)).table(model.name)
    initial_stats = {"row_count": 1_993, "distinct_keys": 1_993, "defaulted_rows": 0}
    table.replace(
        create_local_dataframe(spark, unchanged_rows + old_rows, schema), initial_stats
    )
    changes_df = compute_signed_diff(
        create_local_dataframe(spark, old_rows, schema),
        create_local_dataframe(spark, new_rows, schema),
    )
    assert (
        0
        < count_scanned_rows(
            spark, lambda: _apply_signed_changes(table, model, changes_df, {})
        )
        < 100
    )
    assert_same_rows(table.read(), unchanged_rows + new_rows)
    assert table.progress() == {
        "row_count": 1_992,
        "distinct_keys": 1_992,
        "defaulted_rows": 1,
    }


def test_small_refresh_limits_scanned_rows_and_matches_full_build(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "FEW_KEYS", 1)
    id_in_other_partition = 5 * 65_536
    # The student names are synthetic test data.
    students = [
        make_change_record(1, "I", 1, student_id=1, full_name="first name"),
        make_change_record(2, "I", 1, student_id=id_in_other_partition),
        make_change_record(
            3, "U", 2, student_id=1, full_name="first name", status="paused"
        ),
        *[
            make_change_record(
                4, "U", 2, student_id=id_in_other_partition, full_name="second name"
            )
        ]
        * 2,
    ]
    submissions = [
        make_change_record(i, "I", 1, submission_id=i, student_id=1)
        for i in range(5_000)
    ] + [
        make_change_record(
            5_000,
            "I",
            1,
            submission_id=id_in_other_partition,
            student_id=id_in_other_partition,
        ),
        make_change_record(5_001, "I", 1, submission_id=-id_in_other_partition),
        make_change_record(5_002, "D", 2, submission_id=-id_in_other_partition),
        make_change_record(
            5_003,
            "I",
            2,
            submission_id=id_in_other_partition + 1,
            submitted_at="2025-01-02 00:00:00",
        ),
    ]
    raw_tables = read_raw_tables(
        spark,
        write_tables(
            tmp_path, {"student_changes": students, "submission_changes": submissions}
        ),
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.build(filter_arrived_before(raw_tables, at(2)))
    assert (
        0
        < count_scanned_rows(spark, lambda: warehouse.refresh(raw_tables))
        < 10 * 5_000
    )
    for name in (
        "stg_submissions",
        "int_student_performance",
        "fact_student_assessments",
        "fact_performance_metrics",
    ):
        assert_same_rows(
            warehouse.table(name).read(), build_model_plans(raw_tables)(name)
        )
