"""Test the retail jobs on persisted tables: full runs, failure recovery and incremental loads.

The purchases and the truncated CSV line are synthetic test data.
"""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from smeltery.functions.clock import moment
from smeltery.operators.checks import CheckFailed
from smeltery.operators.compaction import compact_files
from smeltery.plans.retail import (
    bronze,
    gold,
    incremental,
    medallion,
    quality,
    reconciliation,
    silver,
)
from smeltery.plans.retail.duckdb_sql import (
    MERGED_SILVER,
    QUALITY_GATE_PUBLISH,
    silver_sql,
)
from smeltery.plans.retail.lakehouse import Lakehouse
from smeltery.plans.retail.queries import (
    layer_catalog_metadata,
    segment_named_model_lifecycle,
    silver_compaction,
)
from smeltery.plans.segments import profiles
from smeltery.plans.segments.deployed import DEPLOYED_MODEL
from smeltery.sources.raw import TRANSACTION_FIELDS, read_raw
from tests import dense_kmeans as dense
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    write_landing_csv,
    run_duckdb,
    get_executed_plan,
    generate_transactions,
    make_raw_df,
    count_scanned_rows,
    measure_shuffle_write,
    stop_before_publishing,
    transaction,
    write_tables,
)

PURCHASES = [
    transaction(
        transaction_id=f"T{i}",
        amount=str(10 * 2**i),
        purchase_date=f"2024-03-{10 + i % 3}",
    )
    for i in range(8)
]


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse.at(spark, str(tmp_path / "lake"), namespace=None)


@pytest.fixture
def loads(spark, awkward):
    return read_raw(spark, awkward, "transaction_loads")


def filter_loaded_until(loads, day):
    return loads.filter(F.col("loaded_at") <= moment(at(day)))


def test_resumed_run_skips_completed_stages(spark, tmp_path):
    landing_dir = write_landing_csv(
        tmp_path / "landing",
        "march.csv",
        [*PURCHASES, transaction(amount="-1")],
        "cut,off",
    )
    lake = Lakehouse.at(spark, str(tmp_path / "lake"), namespace="resumed")
    stages = [lake.bronze, lake.silver, lake.model, lake.gold]
    for num_completed, interrupted_stage in enumerate(stages):
        with stop_before_publishing(interrupted_stage.path):
            medallion.run(landing_dir, lake, "nightly")
        assert [stage.version() for stage in stages] == [1] * num_completed + [0] * (
            4 - num_completed
        )
    report = {
        row.measure: row.value
        for row in medallion.run(landing_dir, lake, "nightly").collect()
    }
    medallion.require_valid(lake)

    assert [stage.version() for stage in stages] == [1] * 4
    assert len(report) == 26
    assert [report[f"{layer}_total"] for layer in ("bronze", "silver", "gold")] == [
        9,
        8,
        8,
    ]
    assert_same_rows(lake.rejected_lines.read(), [("march.csv", "cut,off")])
    assert_same_rows(
        lake.rejected_rows.read().select("amount", "amount_problem"),
        [("-1", "not_positive")],
    )
    model_reports = ("model_metrics", "model_centroids", "segment_profile")
    assert [lake.report(name).read().count() for name in model_reports] == [5, 10, 5]
    catalog_query = """
        SELECT count(*), count(DISTINCT customer_segment), count(DISTINCT _predicted_at),
               every(_processed_at = (SELECT max(_processed_at) FROM resumed_silver.cleaned_transactions))
        FROM resumed_gold.analytics_customer_segments"""
    assert_same_rows(spark.sql(catalog_query), [(8, 5, 1, True)])


def test_new_run_overwrites_layers_and_reports_failed_checks(tmp_path, lake):
    medallion.run(
        write_landing_csv(tmp_path / "first", "a.csv", PURCHASES), lake, segments=2
    )
    medallion.run(
        write_landing_csv(
            tmp_path / "second", "b.csv", [transaction(item_category="Toys")] * 3
        ),
        lake,
        segments=2,
    )
    assert_same_rows(
        lake.gold.read().select("file_name", "customer_segment"), [("b.csv", 1)] * 3
    )
    with pytest.raises(CheckFailed) as exc_info:
        medallion.require_valid(lake)
    assert exc_info.value.violations == {
        "no_duplicate_transaction_ids": 2,
        "valid_item_categories": 3,
    }


def test_catalog_registration_is_idempotent(spark, awkward):
    raw_count, clean_count = (
        len(run_duckdb(f"FROM {relation}", awkward))
        for relation in ("raw_transactions", silver_sql("raw_transactions"))
    )
    first_df, second_df = (layer_catalog_metadata(spark, awkward) for _ in range(2))
    assert_same_rows(second_df, first_df)
    assert_same_rows(
        first_df.drop("namespace_name", "table_description"),
        [
            (
                "bronze",
                "domain=retail,layer=bronze",
                "raw_transactions",
                "layer=bronze,source=csv",
                raw_count,
            ),
            (
                "silver",
                "domain=retail,layer=silver",
                "cleaned_transactions",
                "layer=silver,source=bronze",
                clean_count,
            ),
            (
                "gold",
                "domain=retail,layer=gold",
                "analytics_customer_segments",
                "layer=gold,model=kmeans_v1",
                clean_count,
            ),
        ],
    )
    assert all(
        row.namespace_name and row.table_description for row in first_df.collect()
    )
    bronze_columns = spark.catalog.listColumns(
        f"{first_df.first().namespace_name}.raw_transactions"
    )
    assert (
        tuple(column.name for column in bronze_columns if column.description)
        == TRANSACTION_FIELDS
    )


def test_layers_keep_original_partition_granularity(spark, tmp_path):
    monthly_lake = Lakehouse.at(spark, str(tmp_path), "month", namespace=None)
    silver.build(make_raw_df(spark, "raw_transactions", PURCHASES), monthly_lake.silver)
    assert (
        Lakehouse.at(spark, str(tmp_path), "day", namespace=None).gold.layout
        == monthly_lake.gold.layout
    )


def test_incremental_append_matches_full_load(lake, loads, awkward):
    incremental.append_deliveries(filter_loaded_until(loads, 2), lake.silver)
    with stop_before_publishing(lake.silver.path):
        incremental.append_deliveries(filter_loaded_until(loads, 3), lake.silver)
    for day in (4, 7):
        incremental.append_deliveries(filter_loaded_until(loads, day), lake.silver)
    version = lake.silver.version()
    incremental.append_deliveries(loads, lake.silver)
    assert lake.silver.version() == version
    assert_matches_sql(
        lake.silver.read().drop(silver.PROCESSED_AT),
        f"FROM {silver_sql('transaction_loads')}",
        awkward,
    )


@pytest.mark.parametrize("days", [[7], [1, 4, 7, 7]], ids=["at once", "in runs"])
def test_merge_result_is_independent_of_batching(spark, lake, loads, awkward, days):
    silver.build(read_raw(spark, awkward, "raw_transactions"), lake.silver)
    with stop_before_publishing(lake.silver.path):
        incremental.merge_deliveries(filter_loaded_until(loads, 2), lake.silver)
    for day in days:
        incremental.merge_deliveries(filter_loaded_until(loads, day), lake.silver)
    assert_matches_sql(
        lake.silver.read().drop(silver.PROCESSED_AT), MERGED_SILVER, awkward
    )


def test_gold_rescores_only_partitions_changed_by_merge(spark, lake):
    silver.build(make_raw_df(spark, "raw_transactions", PURCHASES), lake.silver)
    lake.model.save(DEPLOYED_MODEL)
    gold.refresh(lake)
    redated = transaction(
        transaction_id="T0", purchase_date="2024-04-01", row_id=1, loaded_at=at(1)
    )
    voided = transaction(transaction_id="T3", amount="0", row_id=2, loaded_at=at(1))
    incremental.merge_deliveries(
        make_raw_df(spark, "transaction_loads", [redated, voided]), lake.silver
    )
    with pytest.raises(CheckFailed, match="gold_matches_silver"):
        gold.require_matching_row_count(lake)
    for _ in range(2):
        gold.refresh(lake)
    gold.require_matching_row_count(lake)
    assert lake.gold.version() == 2
    assert lake.gold.changed_partitions(1, 2) == {"2024-03-10", "2024-04-01"}
    lake.model.save(DEPLOYED_MODEL)
    gold.refresh(lake)
    assert lake.gold.changed_partitions(2, 3) == lake.silver.partitions()


def test_append_only_refresh_preserves_existing_gold_files(spark, lake):
    lake.model.save(DEPLOYED_MODEL)
    file_snapshots = [set()]
    for day in (1, 2):
        delivery_df = make_raw_df(
            spark, "transaction_loads", [transaction(row_id=day, loaded_at=at(day))]
        )
        incremental.append_deliveries(delivery_df, lake.silver)
        gold.refresh(lake)
        file_snapshots.append(set(lake.gold.read().inputFiles()))
    assert file_snapshots[0] < file_snapshots[1] < file_snapshots[2]
    assert_same_rows(lake.gold.read().select("row_id"), [(1,), (2,)])


def test_backfill_preserves_other_partitions_when_correction_crosses_date_range(
    spark, lake
):
    raw_df = make_raw_df(spark, "raw_transactions", PURCHASES[:3])
    silver.build(raw_df, lake.silver)
    moved_out = transaction(
        transaction_id="T0", purchase_date="2024-03-12", row_id=1, loaded_at=at(1)
    )
    moved_in = transaction(
        transaction_id="T2", purchase_date="2024-03-11", row_id=2, loaded_at=at(1)
    )
    loads = make_raw_df(spark, "transaction_loads", [moved_out, moved_in])
    incremental.backfill(
        raw_df, loads, lake.silver, date(2024, 3, 10), date(2024, 3, 11)
    )
    purchase_days_df = lake.silver.read().select(
        "transaction_id", F.day("purchase_date")
    )
    assert_same_rows(purchase_days_df, [("T1", 11), ("T2", 11), ("T2", 12)])


def test_quality_gate_interrupted_after_validation_publishes_on_retry(
    lake, loads, awkward
):
    gate_results = lake.report("verdicts")
    quality.publish_valid_deliveries(
        filter_loaded_until(loads, 3), gate_results, lake.silver
    )
    with stop_before_publishing(lake.silver.path):
        quality.publish_valid_deliveries(loads, gate_results, lake.silver)
    assert lake.silver.read().isEmpty()
    for _ in range(2):
        quality.publish_valid_deliveries(loads, gate_results, lake.silver)
    assert not lake.silver.read().isEmpty()
    assert_matches_sql(
        quality.quality_gate_report(gate_results.read(), lake.silver.read()),
        QUALITY_GATE_PUBLISH,
        awkward,
    )


def test_catalog_query_exposes_only_layer_columns_and_prunes_partitions(
    spark, tmp_path
):
    lake = Lakehouse.at(spark, str(tmp_path), namespace="pruned")
    silver.build(make_raw_df(spark, "raw_transactions", PURCHASES), lake.silver)
    df = spark.sql(
        "SELECT * FROM pruned_silver.cleaned_transactions WHERE purchase_date = '2024-03-11'"
    )
    assert (
        df.columns == [*silver.SILVER_COLUMNS, silver.PROCESSED_AT] and df.count() == 3
    )
    assert (
        "InMemoryFileIndex(1 paths)" in get_executed_plan(df)
        and len(lake.silver.partitions()) == 3
    )


def test_merge_does_not_duplicate_backfilled_rows(spark, lake):
    raw_df = make_raw_df(spark, "raw_transactions", PURCHASES[:1])
    load_and_purchase_days = [
        (1, "2024-03-10"),
        (1, "2024-04-01"),
        (2, "2024-03-10"),
        (3, "2024-03-10"),
    ]
    null_id_rows = [
        transaction(
            transaction_id=None,
            purchase_date=purchase_date,
            row_id=i,
            loaded_at=at(load_day),
        )
        for i, (load_day, purchase_date) in enumerate(load_and_purchase_days)
    ]
    loads = make_raw_df(spark, "transaction_loads", null_id_rows)
    silver.build(raw_df, lake.silver)
    incremental.backfill(
        raw_df,
        filter_loaded_until(loads, 2),
        lake.silver,
        date(2024, 3, 1),
        date(2024, 3, 31),
    )
    for day in (1, 3):
        incremental.merge_deliveries(filter_loaded_until(loads, day), lake.silver)
    assert lake.silver.read().filter("transaction_id IS NULL").count() == len(
        null_id_rows
    )


def test_delivery_rollback_restores_overwritten_rows_and_persists_across_merges(
    spark, lake
):
    raw_df = make_raw_df(
        spark,
        "raw_transactions",
        [PURCHASES[0], *PURCHASES[:3], transaction(transaction_id=None)],
    )
    updates = [
        ("T0", "0", 1),
        (None, "10", 1),
        ("T1", "5", 1),
        ("T1", "6", 2),
        (None, "10", 2),
        ("T2", "7", 3),
    ]
    rows = [
        transaction(
            transaction_id=transaction_id, amount=amount, row_id=i, loaded_at=at(day)
        )
        for i, (transaction_id, amount, day) in enumerate(updates)
    ]
    loads = make_raw_df(spark, "transaction_loads", rows)
    silver.build(raw_df, lake.silver)
    incremental.merge_deliveries(filter_loaded_until(loads, 2), lake.silver)
    for _ in range(2):
        incremental.withdraw_deliveries(raw_df, loads, lake.silver, [at(1), at(3)])
    assert (lake.silver.version(), lake.silver.changed_partitions(2, 3)) == (
        3,
        {"2024-03-10"},
    )
    incremental.merge_deliveries(loads, lake.silver)
    expected = [("T0", 10), ("T0", 10), ("T1", 6), ("T2", 40), (None, 10), (None, 10)]
    assert_same_rows(
        lake.silver.read().selectExpr("transaction_id", "int(amount)"), expected
    )


def test_failed_strict_run_keeps_previous_release_published(spark, lake, monkeypatch):
    valid_df, duplicates_df = (
        make_raw_df(spark, "raw_transactions", rows)
        for rows in (PURCHASES, [transaction()] * 2)
    )
    medallion.run(valid_df, lake, "first", segments=1, strict=True)
    with pytest.raises(CheckFailed, match="no_duplicate_transaction_ids"):
        medallion.run(duplicates_df, lake, "bad silver", strict=True)
    original_table_rows = gold.table_rows
    monkeypatch.setattr(
        gold, "table_rows", lambda *args: original_table_rows(*args).limit(3)
    )
    with pytest.raises(CheckFailed, match="gold_matches_silver"):
        medallion.run(valid_df, lake, "bad gold", segments=1, strict=True)
    assert [stage.version() for stage in (lake.silver, lake.model, lake.gold)] == [
        1,
        1,
        1,
    ]
    releases_df = (
        lake.report("releases")
        .read()
        .selectExpr("run_id", "clean_rows", "size(failed_checks)")
    )
    assert_same_rows(
        releases_df, [("first", 8, 0), ("bad silver", 2, 1), ("bad gold", 8, 1)]
    )


def test_compaction_rewrites_only_partitions_over_file_limit_and_preserves_rows(
    spark, lake
):
    silver_df = silver.build(
        make_raw_df(spark, "raw_transactions", PURCHASES), lake.silver
    )
    for _ in range(3):
        lake.silver.append(silver_df.filter("purchase_date = '2024-03-10'"))
    before_df = lake.silver.read()
    fragmented_partition = lake.silver.storage().filter("files = 4").first()
    target_bytes = fragmented_partition.bytes // 2 + 1
    assert [compact_files(lake.silver, target_bytes) for _ in range(2)] == [
        {"2024-03-10"},
        set(),
    ]
    assert lake.silver.changed_partitions(4, lake.silver.version()) == {"2024-03-10"}
    assert len(lake.silver.read({"2024-03-10"}).inputFiles()) <= 2
    assert_same_rows(lake.silver.read(), before_df)


def test_compaction_report_counts_rows_writes_and_files(spark, tmp_path):
    loads = [
        transaction(row_id=day, loaded_at=at(day), is_returned="TRUE") for day in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path, {"raw_transactions": PURCHASES[:2], "transaction_loads": loads}
    )
    report_df = (
        silver_compaction(spark, data_dir).drop("bytes_before").sort("purchase_date")
    )
    assert [row[1:] for row in report_df.collect()] == [
        (3, 2, 30, 3, 3, 1, True),
        (1, 0, 20, 1, 1, 1, False),
    ]


def test_retrained_model_metrics_match_merged_rows(spark, awkward):
    actual = (
        segment_named_model_lifecycle(spark, awkward)
        .sort("centroid_id")
        .toArrow()
        .to_pylist()
    )
    merged = run_duckdb(
        f"SELECT amount::DOUBLE AS amount, item_category FROM ({MERGED_SILVER})",
        awkward,
    )
    features = dense.DenseFeatureSpace(merged.to_pylist())
    centroids = np.array(
        [features.centroid(row["amount"], row["categorical_value"]) for row in actual]
    )
    assert actual[0]["mean_squared_distance"] == pytest.approx(
        dense.mean_squared_distance(features.points, centroids)
    )
    assert [row["transactions"] for row in actual] == np.bincount(
        dense.find_nearest_centroids(features.points, centroids)[0]
    ).tolist()
    assert {(row["silver_total"], row["gold_total"]) for row in actual} == {
        (len(features.points),) * 2
    }


def make_corrections_df(spark):
    corrections = [
        {"transaction_id": "T1", "amount": "0"},
        {"transaction_id": "T2", "purchase_date": "2024-03-11"},
    ]
    rows = [
        transaction(row_id=i, loaded_at=at(1), **fields)
        for i, fields in enumerate(corrections)
    ]
    return make_raw_df(
        spark,
        "transaction_loads",
        [*rows, transaction(row_id=2, loaded_at=at(1), transaction_id=None)],
    )


def test_merge_does_not_shuffle_unchanged_rows(spark, lake):
    raw_df = generate_transactions(spark, 20_000)
    loads = make_corrections_df(spark)
    silver.build(raw_df, lake.silver)
    shuffled_rows, _ = measure_shuffle_write(
        spark, lambda: incremental.merge_deliveries(loads, lake.silver)
    )
    assert 0 < shuffled_rows < 200
    expected_df = raw_df.filter("transaction_id NOT IN ('T1', 'T2')").union(
        loads.select(*raw_df.columns)
    )
    assert_same_rows(
        lake.silver.read().drop(silver.PROCESSED_AT),
        silver.clean_transactions(expected_df),
    )


def test_delivery_rollback_does_not_shuffle_unchanged_rows(spark, lake):
    raw_df = generate_transactions(spark, 20_000)
    loads = make_corrections_df(spark)
    silver.build(raw_df, lake.silver)
    incremental.merge_deliveries(loads, lake.silver)
    shuffled_rows, _ = measure_shuffle_write(
        spark,
        lambda: incremental.withdraw_deliveries(raw_df, loads, lake.silver, [at(1)]),
    )
    assert 0 < shuffled_rows < 200
    assert_same_rows(
        lake.silver.read().drop(silver.PROCESSED_AT), silver.clean_transactions(raw_df)
    )


def test_gold_snapshot_diff_shuffles_only_changed_buckets(spark):
    gold_df = gold.assign_segments(
        silver.clean_transactions(generate_transactions(spark, 20_000)), DEPLOYED_MODEL
    )
    gold_df = gold_df.withColumn("customer_segment", F.lit(1))
    single_row_df = gold_df.filter("transaction_id = 'T1'")
    null_string = F.lit(None).cast("string")
    before_df = gold_df.union(single_row_df.withColumn("customer_id", null_string))
    after_df = gold_df.union(single_row_df)
    expected = [(date(2024, 3, 10), 1, 20_001, 20_001, 1, 1)]
    shuffled_rows, _ = measure_shuffle_write(
        spark, lambda: assert_same_rows(gold.changes(before_df, after_df), expected)
    )
    assert 0 < shuffled_rows < 4_000


def test_segment_profile_shuffles_customer_ids_without_measures(spark):
    gold_df = gold.assign_segments(
        silver.clean_transactions(generate_transactions(spark, 20_000)), DEPLOYED_MODEL
    )
    profile_df = profiles.profile_segments(gold_df)
    plan = get_executed_plan(profile_df)
    assert (
        "distinct" not in plan
        and "partial_min(CASE WHEN (level" in plan
        and "partial_min(amount" not in plan
    )
    assert sum(segment.unique_customers for segment in profile_df.collect()) == 20_000


def test_segment_profile_does_not_shuffle_per_customer_amount_totals(spark):
    varied_df = silver.clean_transactions(
        generate_transactions(spark, 20_000)
    ).withColumn("customer_segment", F.lit(1))
    constant_df = varied_df.withColumn("amount", F.sign("amount"))
    varied_bytes, constant_bytes = (
        measure_shuffle_write(
            spark, lambda df=df: profiles.profile_segments(df).collect()
        )[1]
        for df in (varied_df, constant_df)
    )
    assert varied_bytes < 1.05 * constant_bytes


def test_strict_run_reuses_quality_gate_metrics_without_rereading_silver(
    spark, lake, monkeypatch
):
    def read_reports():
        names = ("quality_report", "layer_reconciliation", "model_metrics")
        return [lake.report(name).read().drop("categorical_value") for name in names]

    raw_df = make_raw_df(
        spark,
        "raw_transactions",
        [*PURCHASES, transaction(transaction_id="T9"), transaction(amount="-1")],
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            lake.silver,
            "read",
            lambda: pytest.fail("The published Silver was read again"),
        )
        medallion.run(raw_df, lake, segments=2, strict=True)
    published_reports = read_reports()
    medallion.evaluate(lake)
    medallion.validate(lake)
    for actual_df, expected_df in zip(published_reports, read_reports(), strict=True):
        assert actual_df.dtypes == expected_df.dtypes
        assert sorted(actual_df.collect()) == [
            pytest.approx(tuple(row)) for row in sorted(expected_df.collect())
        ]


def test_stored_profile_matches_derived_profile_with_less_shuffle(spark):
    edge_cases = [
        transaction(customer_id=None, amount=amount)
        for amount in ("1.005", "999999.99", "1e6", "1e-9")
    ]
    edge_cases += [transaction(item_category=None)] * 2
    raw_df = generate_transactions(spark, 20_000).unionByName(
        make_raw_df(spark, "raw_transactions", edge_cases)
    )
    segment = F.when(F.col("customer_id").isNotNull(), F.col("customer_segment"))
    gold_df = gold.assign_segments(
        silver.clean_transactions(raw_df), DEPLOYED_MODEL
    ).withColumn("customer_segment", segment)
    stored_df = profiles.profile_segments(gold_df, stored=True)
    derived_df = profiles.profile_segments(gold_df)
    assert (
        measure_shuffle_write(spark, stored_df.collect)[1]
        < measure_shuffle_write(spark, derived_df.collect)[1]
    )
    assert stored_df.collect() == derived_df.collect()


def test_bronze_profile_sorts_ids_without_other_columns(spark):
    plan = get_executed_plan(bronze.profile(generate_transactions(spark, 100)))
    (aggregate_node,) = (
        line for line in plan.splitlines() if "partial_collect_set" in line
    )
    assert "_met" in aggregate_node and "RLIKE" not in aggregate_node


def test_rejection_reasons_are_computed_only_for_rejected_rows(spark):
    rejected_df = silver.get_rejected_rows(
        generate_transactions(spark, 4).withColumn(
            "amount", F.substring("transaction_id", 2, 1)
        )
    )
    plan = get_executed_plan(rejected_df)
    assert plan.index("not_positive") < plan.index("Filter")
    assert_same_rows(
        rejected_df.select("transaction_id", "amount_problem"), [("T0", "not_positive")]
    )


@pytest.mark.parametrize("copies", [0, 10], ids=["empty", "odd rows"])
def test_validation_scans_each_layer_once_and_rescans_only_updated_layers(
    spark, lake, copies
):
    edge_cases = [
        {},
        transaction(transaction_id=None),
        transaction(amount="-1"),
        transaction(purchase_date="NULL"),
    ]
    raw_df = make_raw_df(
        spark,
        "raw_transactions",
        [*PURCHASES, *edge_cases, transaction(item_category=None)] * copies,
    )
    silver.build(lake.bronze.replace(raw_df), lake.silver)
    lake.gold.replace(
        gold.table_rows(
            lake.silver.read().filter("transaction_id = 'T0'"), DEPLOYED_MODEL
        )
    )
    cached_metrics = {}

    def validate_and_count_scanned_rows(previous_metrics):
        scanned_rows = count_scanned_rows(
            spark,
            lambda: cached_metrics.update(
                medallion.validate(lake, earlier=previous_metrics)
            ),
        )
        layers = lake.bronze.read(), lake.silver.read(), lake.gold.read()
        assert_same_rows(
            lake.report("bronze_profile").read(), bronze.profile(layers[0])
        )
        assert_same_rows(
            lake.report("quality_report").read(), quality.report(*layers[1:])
        )
        assert_same_rows(
            lake.report("layer_reconciliation").read(), reconciliation.totals(*layers)
        )
        return scanned_rows

    assert validate_and_count_scanned_rows(None) == (13 + 10 + 1) * copies
    lake.model.save(DEPLOYED_MODEL)
    gold.refresh(lake)
    assert validate_and_count_scanned_rows(cached_metrics) == 10 * copies
    assert (
        count_scanned_rows(
            spark, lambda: medallion.validate(lake, earlier=cached_metrics)
        )
        == 0
    )
    assert (
        count_scanned_rows(spark, lambda: medallion.validate(lake))
        == (13 + 10 + 10) * copies
    )


def test_delivery_rollback_does_not_shuffle_rows_affected_only_by_other_deliveries(
    spark, lake
):
    edge_cases = [
        {"transaction_id": None, "purchase_date": " 2024-3-10"},
        {"transaction_id": None, "purchase_date": None},
    ]
    edge_cases += [
        {"transaction_id": ""},
        {"transaction_id": ""},
        {"transaction_id": "", "amount": None},
        {},
    ]
    raw_df = make_raw_df(
        spark, "raw_transactions", [transaction(**fields) for fields in edge_cases]
    )
    valid_df = generate_transactions(spark, 20_000).withColumn(
        "loaded_at", moment(at(1))
    )
    valid_df = valid_df.withColumn(
        "row_id", F.substring("transaction_id", 2, 9).cast("bigint")
    )
    bad_rows = [
        transaction(row_id=-1 - i, loaded_at=at(2), **fields)
        for i, fields in enumerate(edge_cases)
    ]
    loads = valid_df.unionByName(make_raw_df(spark, "transaction_loads", bad_rows))
    silver.build(raw_df, lake.silver)
    incremental.merge_deliveries(loads, lake.silver)
    shuffled_rows, _ = measure_shuffle_write(
        spark,
        lambda: incremental.withdraw_deliveries(raw_df, loads, lake.silver, [at(2)]),
    )
    assert 0 < shuffled_rows < 200
    expected_df = raw_df.filter("transaction_id IS DISTINCT FROM 'T1'").union(
        valid_df.select(*raw_df.columns)
    )
    assert_same_rows(
        lake.silver.read().drop(silver.PROCESSED_AT),
        silver.clean_transactions(expected_df),
    )
