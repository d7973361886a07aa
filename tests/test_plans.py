"""Tests for query plan properties that matter at scale: scans, shuffles and broadcasts."""

import re

import pytest
from pyspark.sql import functions as F

from smeltery.operators import running
from smeltery.operators.checks import count_violations
from smeltery.operators.merging import get_pending_increment
from smeltery.plans.retail import quality
from smeltery.plans.retail.inputs import clean_rows, derive_gold_rows
from smeltery.plans.school.models import MODELS, build_model_plans, read_raw_tables
from smeltery.plans.segments import queries as segments
from smeltery.plans.segments import training
from smeltery.session import get_shared_folder
from smeltery.sources import csv_files
from smeltery.sources.raw import TRANSACTION_SCHEMA, read_raw
from smeltery.sources.tables import Table
from tests.support import write_landing_csv, settings, transaction


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def get_scanned_columns(plan_text: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    ]


def test_cleaning_and_scoring_use_no_shuffle_join_or_python_udf(spark, sample, plan):
    assert not re.search("Exchange|Join|Python", plan(derive_gold_rows(spark, sample)))


def test_cleaning_parses_filtered_column_once(spark, sample, plan):
    assert plan(clean_rows(spark, sample)).count("RLIKE(purchase_date") == 1


def test_segment_filter_does_not_recompute_nearest_centroid(spark, sample, plan):
    assert (
        plan(derive_gold_rows(spark, sample).filter("customer_segment = 2")).count(
            "least("
        )
        == 1
    )


def test_csv_files_are_parsed_without_a_shuffle(spark, tmp_path, plan):
    records_df = csv_files.read_records(
        spark, write_landing_csv(tmp_path, "a.csv", [transaction()]), TRANSACTION_SCHEMA
    )
    plan_text = plan(csv_files.get_accepted_records(records_df))
    assert (
        "Exchange" not in plan_text
        and plan_text.count("RLIKE") == 1
        and plan_text.count("from_csv") == 1
    )


def test_all_silver_checks_share_one_scan(spark, sample, plan):
    assert (
        len(
            get_scanned_columns(
                plan(
                    count_violations(clean_rows(spark, sample), quality.silver_checks())
                )
            )
        )
        == 1
    )


def test_segment_profile_scans_once_with_column_pruning(spark, sample, plan):
    (columns,) = get_scanned_columns(plan(segments.segment_profile(spark, sample)))
    assert "transaction_id" not in columns


def test_farthest_transactions_apply_window_limit_before_shuffle(spark, sample, plan):
    assert re.search(
        r"row_number\(\), 20, Partial",
        plan(segments.segment_farthest_transactions(spark, sample)),
    )


def test_both_increment_bounds_are_pushed_down_to_scan(spark, sample, tmp_path, plan):
    loads_df = read_raw(spark, sample, "transaction_loads")
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(0), {"loads.loaded_at": "2025-01-03 00:00:00"})
    plan_text = plan(
        loads_df.filter(get_pending_increment(loads_df, "loads", table).window)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThan\(loaded_at.*LessThanOrEqual\(loaded_at",
        plan_text,
    )


@pytest.mark.parametrize("name", MODELS)
def test_models_use_no_forced_broadcast_cross_join_or_python_udf(
    spark, sample, plan, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Broadcast|Cartesian|Python",
            plan(build_model_plans(read_raw_tables(spark, sample))(name)),
        )


def test_performance_fact_does_not_scan_long_text_or_enrolment_columns(
    spark, sample, plan
):
    scanned_columns = set().union(
        *get_scanned_columns(
            plan(
                build_model_plans(read_raw_tables(spark, sample))(
                    "fact_performance_metrics"
                )
            )
        )
    )
    assert "score" in scanned_columns and not scanned_columns & {
        "feedback",
        "summary",
        "full_name",
        "enrolment_id",
    }


def test_hot_key_ranking_is_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_WINDOW", 1000)
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "id"
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        ranked_df = running.with_rank(
            skewed_df, ["key"], "id", F.floor(F.col("id") / 100), "rank"
        )
        partition_counts = ranked_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 5000


def test_training_reloads_points_from_shared_folder_after_cache_loss(spark, awkward):
    with training.training_set(clean_rows(spark, awkward)) as training_data:
        models = training.init_fixed_centroids(training_data, [3])
        (before,) = training.assign_points(training_data.points, models)
        spark.catalog.clearCache()
        (after,) = training.assign_points(training_data.points, models)
        assert after.sizes == before.sizes
        input_files = training_data.points.select("amount").inputFiles()
        assert input_files and all(
            get_shared_folder(spark) in path for path in input_files
        )


@pytest.mark.parametrize("name", ["int_student_performance", "dim_classes"])
def test_students_are_not_broadcast_regardless_of_size_estimate(
    spark, sample, plan, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        plan_text = plan(build_model_plans(read_raw_tables(spark, sample))(name))
    assert re.findall(r"(\w+Join).*\nLeft keys \[2\]: \[student_id", plan_text) == [
        "SortMergeJoin"
    ]
