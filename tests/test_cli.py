"""End-to-end CLI tests, from command arguments to output tables."""

import pytest

from smeltery.cli import main
from smeltery.plans.replication.replicas import Replica
from smeltery.plans.retail.duckdb_sql import BRONZE_PROFILE
from smeltery.plans.retail.lakehouse import Lakehouse
from smeltery.plans.school.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    write_landing_csv,
    transaction,
    write_tables,
)


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("segment_profile ") for line in lines)
    assert all(line.endswith(".") for line in lines)


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])


def test_query_writes_result_to_output_path(spark, awkward, tmp_path):
    output = str(tmp_path / "result")
    assert main(["query", "bronze_profile", awkward, "--output", output]) == 0
    assert_matches_sql(spark.read.parquet(output), BRONZE_PROFILE, awkward)


def test_strict_run_exits_nonzero_and_reports_failed_checks(spark, tmp_path, capsys):
    landing_dir = write_landing_csv(
        tmp_path / "landing", "a.csv", [transaction(customer_id=None)]
    )
    assert (
        main(
            [
                "retail-run",
                landing_dir,
                str(tmp_path / "lake"),
                "--segments",
                "1",
                "--strict",
            ]
        )
        == 1
    )
    assert "no_null_customer_id (1)" in capsys.readouterr().err


@pytest.fixture
def views_dropped_afterwards(spark):
    yield
    for table in spark.catalog.listTables():
        spark.catalog.dropTempView(table.name)


def test_sql_resolves_stored_layers_reports_and_models_by_name(
    spark, tmp_path, views_dropped_afterwards
):
    root = str(tmp_path / "stored")
    output = str(tmp_path / "result")
    lake = Lakehouse.at(spark, root, namespace=None)
    tables = {
        "retail_bronze.raw_transactions": lake.bronze,
        "model_metrics": lake.report("model_metrics"),
        "dim_content": Warehouse(spark, root).table("dim_content"),
    }
    for num_rows, table in enumerate(tables.values(), 1):
        table.replace(spark.range(num_rows).toDF("content_id"))
    statement = " UNION ALL ".join(
        f"SELECT count(*) AS n FROM {name}" for name in tables
    )
    assert main(["sql", root, statement, "--output", output]) == 0
    assert_same_rows(spark.read.parquet(output), [(1,), (2,), (3,)])


def test_incrementally_loaded_layers_support_merge_backfill_and_retention(
    spark, tmp_path, capsys
):
    root = str(tmp_path / "lake")
    expired_transaction = transaction(transaction_id="T0", purchase_date="2024-01-05")
    landing_dir = write_landing_csv(
        tmp_path / "landing", "a.csv", [expired_transaction, transaction()]
    )
    data_dir = write_tables(
        tmp_path,
        {"transaction_loads": [transaction(amount="1500", row_id=1, loaded_at=at(1))]},
    )
    for command in (
        ["retail-follow", landing_dir, root, "--grain", "month"],
        ["retail-merge", data_dir, root],
        ["retail-backfill", data_dir, root, "2024-03-01", "2024-03-31"],
        ["retail-maintain", root, "2024-04-01", "--retention-days", "60"],
    ):
        assert main(command) == 0
    unreferenced_dirs = [
        path for path in capsys.readouterr().out.split() if "/gold/" in path
    ]
    reader = spark.read.schema("transaction_id string")
    assert any(
        reader.parquet(path).filter("transaction_id = 'T0'").count()
        for path in unreferenced_dirs
    )
    gold_df = Lakehouse.at(spark, root).gold.read()
    assert_same_rows(
        gold_df.select("transaction_id", "amount", "customer_segment"),
        [("T1", 1500.0, 2)],
    )


def test_model_jobs_and_load_rollback_run_on_stored_layers(spark, tmp_path):
    root = str(tmp_path / "lake")
    landing_dir = write_landing_csv(tmp_path / "landing", "a.csv", [transaction()])
    bad_transaction = transaction(item_category="Toys", row_id=1, loaded_at=at(1))
    data_dir = write_tables(tmp_path, {"transaction_loads": [bad_transaction]})
    for command, exit_code in (
        (["retail-follow", landing_dir, root], 0),
        (["retail-merge", data_dir, root], 0),
        (["retail-validate", root], 1),
        (["retail-withdraw", data_dir, root, "2025-01-01T00:00"], 0),
        (["retail-train", root, "--segments", "1"], 0),
        *(
            ([job, root], 0)
            for job in ("retail-score", "retail-evaluate", "retail-validate")
        ),
    ):
        assert main(command) == exit_code
    assert_same_rows(
        spark.sql(
            "SELECT centroid_id, amount FROM retail_gold.customer_segmentation_model"
        ),
        [(1, 10.0)],
    )
    profile_df = Lakehouse.at(spark, root).report("segment_profile").read()
    assert_same_rows(
        profile_df.select("customer_segment", "dominant_category"), [(1, "Home")]
    )


def test_sql_reflects_school_refresh_changes(spark, tmp_path, views_dropped_afterwards):
    root = str(tmp_path / "school")
    output = str(tmp_path / "result")
    inserts = [
        {
            "change_seq": n,
            "op": "I",
            "committed_at": at(n),
            "loaded_at": at(n),
            "student_id": n,
        }
        for n in (1, 2)
    ]
    for command, num_changes in (
        ("school-replicate", 1),
        ("school-build", 1),
        ("school-refresh", 2),
    ):
        assert (
            main(
                [
                    command,
                    write_tables(tmp_path, {"student_changes": inserts[:num_changes]}),
                    root,
                ]
            )
            == 0
        )
    assert (
        main(["sql", root, "SELECT student_id FROM dim_students", "--output", output])
        == 0
    )
    assert_same_rows(spark.read.parquet(output), [(-99,), (1,), (2,)])
    replica = Replica.at(spark, f"{root}/raw/student_changes", "student_changes")
    assert_same_rows(replica.live().select("student_id"), [(1,), (2,)])
