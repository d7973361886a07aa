"""Tests for data quality checks and reports on small synthetic datasets with hand-calculated results."""

import math
from datetime import date, timedelta
from decimal import Decimal

from smeltery.plans.replication import monitoring, replicas
from smeltery.plans.retail import incremental, quality, reconciliation, silver
from smeltery.plans.school import intermediate, reports
from smeltery.plans.segments import evaluation, profiles, training
from smeltery.plans.segments.deployed import DEPLOYED_MODEL
from smeltery.session import create_local_dataframe
from tests.support import assert_same_rows, at, make_raw_df, transaction

DAY = date(2024, 3, 10)
LAYER_SCHEMA = (
    "transaction_id string, customer_id string, signup_date date, purchase_date date, amount decimal(38,9), "
    "item_category string, is_returned boolean, days_to_first_purchase bigint, customer_segment bigint"
)
VALID_ROW = {
    "customer_id": "C1",
    "signup_date": DAY,
    "purchase_date": DAY,
    "amount": Decimal(10),
    "item_category": "Home",
    "is_returned": False,
    "days_to_first_purchase": 0,
    "customer_segment": 1,
}


def layer(spark, *row_overrides: dict):
    """Build a Silver or Gold DataFrame from valid defaults and per-row overrides, bypassing cleaning."""
    rows = (
        {"transaction_id": f"T{i}", **VALID_ROW, **overrides}
        for i, overrides in enumerate(row_overrides)
    )
    return create_local_dataframe(spark, [row.values() for row in rows], LAYER_SCHEMA)


def create_student_changes_df(spark, *changes: tuple):
    columns = ("change_seq", "op", "committed_at", "loaded_at", "home_region")
    return make_raw_df(
        spark,
        "student_changes",
        [dict(zip(columns, change), student_id=1) for change in changes],
    )


def test_each_check_counts_its_own_violations(spark):
    overrides_by_check = {
        "no_null_transaction_id": {"transaction_id": None},
        "no_null_customer_id": {"customer_id": None},
        "no_null_signup_date": {"signup_date": None},
        "no_null_purchase_date": {"purchase_date": None},
        "all_amounts_positive": {"amount": Decimal(0)},
        "no_null_is_returned": {"is_returned": None},
        "days_to_first_purchase_non_negative": {"days_to_first_purchase": -1},
        "no_duplicate_transaction_ids": {
            "transaction_id": "eight times, and the null id counts as well"
        },
        "valid_item_categories": {"item_category": "home"},
        "gold_all_rows_have_segment": {"customer_segment": None},
    }
    invalid_rows = [
        overrides
        for count, overrides in enumerate(overrides_by_check.values(), 1)
        for _ in range(count)
    ]
    df = layer(spark, *invalid_rows, {}, {"amount": None, "item_category": None})
    assert_same_rows(
        quality.report(df, df),
        [(name, False, count) for count, name in enumerate(overrides_by_check, 1)],
    )


def test_reconciliation_checks_fail_independently(spark):
    bronze_df = make_raw_df(
        spark, "raw_transactions", [transaction(), transaction(amount="-1")]
    )
    for silver_count, gold_count, expected_failures in (
        (1, 1, []),
        (0, 0, ["silver_has_data"]),
        (1, 2, ["gold_matches_silver"]),
        (2, 2, ["filtered_count_valid"]),
    ):
        layer_dfs = (
            layer(spark, *[{}] * row_count) for row_count in (silver_count, gold_count)
        )
        totals = reconciliation.totals(bronze_df, *layer_dfs).first()
        assert [
            name for name in reconciliation.RECONCILIATION_CHECKS if not totals[name]
        ] == expected_failures


def test_daily_reconciliation_flags_rows_missing_from_silver_or_gold(spark):
    daily_rows = [{"purchase_date": date(2024, 3, day)} for day in (1, 2, 3)]
    bronze_df = make_raw_df(
        spark,
        "raw_transactions",
        [transaction(purchase_date=f"2024-03-0{day}") for day in (1, 2, 3)],
    )
    actual_df = reconciliation.reconcile_by_day(
        bronze_df, layer(spark, *daily_rows[:2]), layer(spark, daily_rows[0])
    )
    assert_same_rows(
        actual_df.selectExpr("day(purchase_date)", "balanced"),
        [(1, True), (2, False), (3, False)],
    )


def test_imputation_halves_both_metrics_when_half_of_values_are_missing(spark):
    rows = [
        transaction(signup_date="2024-03-02", is_returned="TRUE"),
        transaction(signup_date="NULL", is_returned="?"),
    ]
    actual_df = quality.imputation_effects(make_raw_df(spark, "raw_transactions", rows))
    assert_same_rows(actual_df, [(date(2024, 3, 1), 2, 1, 4.0, 8.0, 1, 50.0, 100.0)])


def test_merge_outcomes_track_transaction_state_across_deliveries(spark):
    delivered_rows = [
        ("T0", "5", 1),
        ("new", "5", 1),
        (None, "5", 1),
        ("new", "0", 2),
        ("never", "0", 2),
        ("new", "5", 3),
    ]
    loads = [
        transaction(
            transaction_id=transaction_id,
            amount=amount,
            row_id=row_id,
            loaded_at=at(day),
        )
        for row_id, (transaction_id, amount, day) in enumerate(delivered_rows)
    ]
    actual_df = incremental.count_merge_outcomes(
        layer(spark, {}), make_raw_df(spark, "transaction_loads", loads)
    )
    assert_same_rows(
        actual_df, [(at(1), 2, 1, 0, 0), (at(2), 0, 0, 1, 1), (at(3), 1, 0, 0, 0)]
    )


def test_delivery_drift_measures_segment_distribution_shift_from_history(spark):
    """With additive smoothing of 0.5 for each of four segments, a single row gives proportions of 1/2 and 1/6."""
    baseline_row = transaction(amount="593.76", loaded_at=at(1))
    drifted_row = transaction(amount="220.55", item_category="Toys", loaded_at=at(2))
    history_df, loads_df = (
        silver.clean_transactions(make_raw_df(spark, "transaction_loads", rows))
        for rows in ([baseline_row], [baseline_row, drifted_row])
    )
    (assignment,) = training.assign_points(
        training.to_unit_weight_points(history_df, DEPLOYED_MODEL.space),
        [DEPLOYED_MODEL],
    )
    expected = [
        (at(1), 1, 0, 0.3, 0.0),
        (at(2), 1, 1, 1.3, 2 * (1 / 2 - 1 / 6) * math.log(3)),
    ]
    assert_same_rows(evaluation.compute_delivery_drift(loads_df, assignment), expected)


def test_customer_transitions_use_dominant_segment_of_previous_active_month(spark):
    purchases = [(1, 2), (1, 2), (1, 1), (4, 4), (4, 3)]
    rows = [
        {"purchase_date": date(2024, month, 9), "customer_segment": segment}
        for month, segment in purchases
    ]
    actual_df = profiles.count_customer_transitions(
        layer(spark, *rows, {"customer_id": None})
    )
    assert_same_rows(
        actual_df, [(date(2024, 1, 1), None, 2, 1), (date(2024, 4, 1), 2, 3, 1)]
    )


def test_version_history_and_point_in_time_submission_join(spark):
    changes = [
        (1, "I", at(2), at(9), "North"),
        (2, "U", at(4), at(4), "South"),
        (3, "D", at(6), at(6)),
    ]
    changes_df = create_student_changes_df(
        spark, *changes, changes[1], (4, "I", at(8), at(8), " ")
    )
    actual_df = replicas.build_version_history(changes_df, "student_id").select(
        "version_no", "valid_from", "valid_to", "ended_by"
    )
    assert_same_rows(
        actual_df,
        [(1, at(2), at(4), "U"), (2, at(4), at(6), "D"), (3, at(8), None, None)],
    )
    schema = (
        "submission_id bigint, student_id bigint, submitted_at timestamp_ntz, score int"
    )
    submissions_df = create_local_dataframe(
        spark, [(day, 1, at(day), 0) for day in (1, 3, 4, 7, 9)], schema
    )
    actual_df = intermediate.submissions_with_student_as_of(submissions_df, changes_df)
    matched = [(3, 1, False, "north"), (4, 2, False, "south"), (9, 3, True, "n/a")]
    unmatched = [(1, None, None, "n/a"), (7, None, None, "n/a")]
    assert_same_rows(
        actual_df.select("submission_id", "version_no", "is_current", "home_region"),
        matched + unmatched,
    )


def test_detects_outages_before_first_delivery_and_between_deliveries(spark):
    hours = [at(1) + timedelta(hours=hour) for hour in range(100)]
    delayed_changes = [(hour, "U", hours[hour], hours[48]) for hour in range(40)]
    changes_df = create_student_changes_df(
        spark,
        *delayed_changes,
        (50, "U", hours[50], hours[60]),
        (99, "U", hours[99], hours[99]),
    )
    actual_df = monitoring.detect_outages(
        monitoring.union_change_metadata({"student_changes": changes_df})
    ).drop("feed")
    assert_same_rows(
        actual_df, [(hours[0], hours[48], 48.0, 40), (hours[48], hours[60], 12.0, 1)]
    )


def test_retakes_compare_first_and_last_score_per_student(spark):
    attempts = [
        (1, 1, 40.0),
        (1, 2, 90.0),
        (1, 3, 70.0),
        (2, 1, 60.0),
        (2, 2, 50.0),
        (3, 1, 80.0),
        (3, 2, None),
    ]
    rows = [
        (submission_id, 7, student_id, at(day), score)
        for submission_id, (student_id, day, score) in enumerate(attempts)
    ]
    schema = "submission_id long, assessment_id long, student_id long, submitted_at timestamp_ntz, score_pct double"
    assert_same_rows(
        reports.summarize_retakes(create_local_dataframe(spark, rows, schema)),
        [(7, 3, 60.0, 2, 1, 10.0)],
    )
