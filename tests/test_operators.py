"""Tests for shared operators against plain Python reference implementations and under key skew."""

import random
from datetime import datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from smeltery.operators import joins, running
from smeltery.operators.checks import (
    CheckFailed,
    KeyedTable,
    run_key_tests,
    require_no_violations,
)
from smeltery.operators.joins import (
    bloom_semi_join,
    expand,
    lookup,
    matching,
    not_matching,
)
from smeltery.operators.quantiles import exact_quantiles
from smeltery.operators.rows import latest_per_key, sum_by_key
from smeltery.operators.running import (
    as_of_lookup,
    version_lookup,
    with_preceding_max,
    with_rank,
)
from smeltery.session import create_local_dataframe
from tests.support import assert_same_rows, get_executed_plan, settings

# Lower the thresholds so a few hundred kilobytes trigger the same skew handling as terabytes on a cluster.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.mark.parametrize(
    "join",
    [
        lambda df, lookup_df: lookup(df, lookup_df, "key"),
        lambda df, lookup_df: expand(df, lookup_df, "key"),
        lambda df, lookup_df: matching(df, lookup_df.select("key")),
        lambda df, lookup_df: not_matching(
            df, lookup_df.select("key").filter("key < 10")
        ),
    ],
    ids=["lookup", "expand", "matching", "not_matching"],
)
def test_skew_join_applies_between_aggregations_on_join_key(spark, join):
    skewed_df = spark.range(0, 120_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "hash(id) AS value"
    )
    lookup_df = spark.range(10_000).groupBy((F.col("id") % 5000).alias("key")).count()
    with settings(spark, SKEW_JOIN_SETTINGS):
        assert "skew=true" in get_executed_plan(
            join(skewed_df, lookup_df).groupBy("key").max()
        )


def test_as_of_lookup_uses_single_skew_join(spark):
    skewed_df = spark.range(0, 120_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "hash(id) AS time"
    )
    events_df = spark.range(10_000).selectExpr(
        "id % 5000 AS key", "hash(id) AS since", "id AS event"
    )
    with settings(spark, SKEW_JOIN_SETTINGS):
        plan = get_executed_plan(
            as_of_lookup(skewed_df, events_df, ["key"], "time", "since").agg(
                F.max("event")
            )
        )
    assert "skew=true" in plan and "Window" not in plan
    assert (plan.count("Join"), plan.count("Exchange hashpartitioning")) == (1, 3)


def test_bloom_semi_join_filters_rows_before_shuffle(spark):
    with settings(spark, SKEW_JOIN_SETTINGS):
        result_df = bloom_semi_join(
            spark.range(100_000),
            create_local_dataframe(spark, [(7,), (-1,)], "id bigint"),
        )
        plan = get_executed_plan(result_df)
    assert_same_rows(result_df, [(7,)])
    plan_above_scan = plan.split("Range (0, 100000")[0]
    assert plan_above_scan.rindex("BroadcastHashJoin") > plan_above_scan.rindex(
        "Exchange hashpartitioning"
    )


def test_null_join_keys_never_match(spark):
    df = create_local_dataframe(
        spark, [("a", 1), ("b", 2), ("c", None)], "name string, key int"
    )
    lookup_df = create_local_dataframe(
        spark, [(1, "one"), (None, "none")], "key int, word string"
    )
    result_df = lookup(df, lookup_df, "key", defaults={"word": "?"})
    assert_same_rows(result_df, [("a", 1, "one"), ("b", 2, "?"), ("c", None, "?")])
    assert_same_rows(matching(df, lookup_df.select("key")), [("a", 1)])
    assert_same_rows(not_matching(df, lookup_df.select("key")), [("b", 2), ("c", None)])


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="bigint"):
        lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_latest_per_key_returns_whole_row_including_nulls(spark):
    rows = [
        (1, 1, 9, "old", "old"),
        (1, 2, 1, "middle", "middle"),
        (1, 2, 3, None, "new"),
        (1, 2, 3, None, "new"),
    ]
    versions_df = create_local_dataframe(
        spark, rows, "key int, major int, minor int, a string, b string"
    ).repartition(3)
    assert_same_rows(
        latest_per_key(versions_df, "key", "major", "minor"), [(1, 2, 3, None, "new")]
    )


def test_sum_by_key_groups_null_keys_and_fills_missing_with_zero(spark):
    left_df = create_local_dataframe(
        spark, [("a", 1), (None, 2), (None, 3)], "key string, left bigint"
    )
    right_df = create_local_dataframe(
        spark, [("b", 4), (None, 5)], "key string, right bigint"
    )
    assert_same_rows(
        sum_by_key([left_df, right_df], "key"), [("a", 1, 0), ("b", 0, 4), (None, 5, 5)]
    )


@pytest.fixture(
    params=[0, 100, 1000], ids=["all keys hot", "one key hot", "no key hot"]
)
def any_heat(request, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_WINDOW", request.param)


def test_preceding_max_excludes_ties(spark, any_heat):
    rng = random.Random(8)
    rows = [
        (rng.choice("aaabc"), rng.randrange(-30, 30), rng.randrange(1000))
        for _ in range(300)
    ]
    expected = [
        (
            key,
            order,
            value,
            max((v for k, o, v in rows if k == key and o < order), default=None),
        )
        for key, order, value in rows
    ]
    df = create_local_dataframe(spark, rows, "key string, order bigint, value int")
    assert_same_rows(
        with_preceding_max(df, ["key"], "order", 7, F.col("value"), "earlier"), expected
    )


def test_ranks_continue_across_buckets(spark, any_heat):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaabc"), rng.choice([None, *range(-30, 30)])) for _ in range(300)
    ]
    expected = [
        (
            key,
            value,
            (
                None
                if value is None
                else 1 + sum(k == key and v is not None and v < value for k, v in rows)
            ),
        )
        for key, value in rows
    ]
    df = create_local_dataframe(spark, rows, "key string, value int")
    assert_same_rows(
        with_rank(df, ["key"], "value", F.floor(F.col("value") / 7), "rank"), expected
    )


@pytest.mark.parametrize(
    "listed", [0, 9, 100], ids=["all keys hot", "one key hot", "no key hot"]
)
def test_as_of_lookup_returns_latest_event_at_or_before_each_row(
    spark, monkeypatch, listed
):
    monkeypatch.setattr(running, "EVENTS_PER_LIST", listed)
    rng = random.Random(2)
    timestamps = [
        None,
        *(datetime(2024, 1, 1) + timedelta(hours=7 * step) for step in range(25)),
    ]
    rows = [
        (row_id, rng.choice([1, 1, 2, 3, None]), rng.choice(timestamps))
        for row_id in range(200)
    ]
    events = [
        (rng.choice([1, 1, 2, None]), rng.choice(timestamps), event_id)
        for event_id in range(30)
    ]

    def get_latest_event(key, ts):
        prior_events = [
            (event_ts, event_id)
            for k, event_ts, event_id in events
            if key and ts and event_ts and k == key and event_ts <= ts
        ]
        return max(prior_events)[1] if prior_events else None

    result_df = as_of_lookup(
        create_local_dataframe(spark, rows, "number int, key int, time timestamp_ntz"),
        create_local_dataframe(
            spark, events, "key int, since timestamp_ntz, event int"
        ),
        ["key"],
        "time",
        "since",
    )
    assert_same_rows(
        result_df,
        [(row_id, key, ts, get_latest_event(key, ts)) for row_id, key, ts in rows],
    )


@pytest.mark.parametrize("listed", [0, 100], ids=["all keys hot", "no key hot"])
def test_version_lookup_returns_highest_overlapping_version(spark, monkeypatch, listed):
    monkeypatch.setattr(running, "EVENTS_PER_LIST", listed)
    rng = random.Random(4)
    timestamps = [
        None,
        *(
            datetime(1969, 12, 30) + timedelta(day, 0, micros)
            for day in range(8)
            for micros in range(3)
        ),
    ]
    rows = [(key, ts) for key in (*range(8), None) for ts in timestamps]
    versions = [
        (rng.randrange(7), rng.choice(timestamps), rng.choice(timestamps), version)
        for version in range(60)
    ]

    def get_highest_version(key, ts):
        candidates = [
            (end, version)
            for k, start, end, version in versions
            if k == key and ts and start and start <= ts
        ]
        return max(
            (version for end, version in candidates if end is None or ts < end),
            default=None,
        )

    result_df = version_lookup(
        create_local_dataframe(spark, rows, "key int, time timestamp_ntz"),
        create_local_dataframe(
            spark,
            versions,
            "key int, valid_from timestamp_ntz, valid_to timestamp_ntz, number int",
        ),
        ["key"],
        "time",
    )
    assert_same_rows(
        result_df, [(key, ts, get_highest_version(key, ts)) for key, ts in rows]
    )


@pytest.mark.parametrize(
    "values",
    [
        [5.0],
        [1.0, 2.0],
        [1e-9, *(100 + step * 1e-9 for step in range(3000)), 1e28],
        np.random.default_rng(3).lognormal(5, 2, 5000).tolist(),
    ],
    ids=["one", "two", "crowded between outliers", "long tail"],
)
def test_quantiles_are_exact(spark, values):
    weights = np.random.default_rng(4).integers(1, 9, len(values))
    weights[len(values) // 2] += weights.sum() // 2
    points_df = create_local_dataframe(
        spark, zip(values, weights.tolist()), "amount double, rows bigint"
    )
    probabilities = [Fraction(step, 14) for step in range(15)]
    quantiles = exact_quantiles(
        points_df,
        "amount",
        "rows",
        probabilities,
        int(weights.sum()),
        min(values),
        max(values),
    )
    assert quantiles == pytest.approx(
        np.quantile(np.repeat(values, weights), list(map(float, probabilities))),
        rel=1e-14,
    )


def test_key_tests_count_violations_per_constraint(spark):
    parents_df = create_local_dataframe(
        spark, [(1,), (1,), (2,), (None,)], "parent_id int"
    )
    children_df = create_local_dataframe(
        spark, [(1, 1), (2, 9), (3, 9), (4, None)], "child_id int, parent_id int"
    )
    tables = {
        "parents": KeyedTable(parents_df, "parent_id"),
        "children": KeyedTable(children_df, "child_id", ["parent_id"]),
    }
    assert_same_rows(
        run_key_tests(tables),
        [
            ("parents", "parent_id", "not_null", False, 1),
            ("parents", "parent_id", "unique", False, 2),
            ("children", "child_id", "not_null", True, 0),
            ("children", "child_id", "unique", True, 0),
            ("children", "parent_id", "not_null", False, 1),
            ("children", "parent_id", "relationships", False, 2),
        ],
    )


def test_require_no_violations_reports_only_failed_checks():
    require_no_violations("Orders", {"unique": 0})
    with pytest.raises(
        CheckFailed, match=r"Orders failed these checks: not_null \(2\)$"
    ):
        require_no_violations("Orders", {"unique": 0, "not_null": 2})


def test_large_key_set_reaches_driver_only_as_bloom_filter(spark):
    result_df = bloom_semi_join(spark.range(100_000), spark.range(0, 100_000, 5))
    assert get_executed_plan(result_df).count("BroadcastExchange") == 1
    assert_same_rows(result_df, [(key,) for key in range(0, 100_000, 5)])


@pytest.mark.parametrize("step", [5, 5_000])
def test_key_filter_splits_rows_with_few_false_positives(spark, step):
    df = spark.range(100_000).selectExpr("string(nullif(id, 1)) AS key")
    keys_df = spark.range(0, 100_000, step).selectExpr("string(id) AS key")
    key_filter = joins.KeyFilter(keys_df)
    assert_same_rows(key_filter.candidates(df).union(key_filter.others(df)), df)
    assert_same_rows(key_filter.matching(df), keys_df)
    assert key_filter.candidates(df).count() < keys_df.count() + 2_000
