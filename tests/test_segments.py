"""Tests for training, scoring and evaluation against a brute-force k-means reference implementation."""

from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pytest import approx

from smeltery.plans.retail import silver
from smeltery.plans.retail.duckdb_sql import GOLD_SCORE_STORED_MODEL
from smeltery.plans.retail.queries import gold_customer_segments
from smeltery.plans.segments import (
    customers,
    evaluation,
    features,
    profiles,
    queries,
    training,
)
from smeltery.plans.segments.deployed import DEPLOYED_MODEL
from smeltery.plans.segments.model import ModelStore
from smeltery.session import create_local_dataframe
from tests import dense_kmeans as dense
from tests.support import (
    assert_same_rows,
    run_duckdb,
    make_raw_df,
    run_queries_concurrently,
    stop_before_publishing,
    transaction,
)

TRAINING_QUERIES = [
    queries.segment_training_convergence,
    queries.segment_k_comparison,
    gold_customer_segments,
    queries.segment_model_train,
    queries.segment_model_evaluate,
    queries.segment_model_fixed_start,
    queries.segment_retrain_migration,
    queries.segment_score_new_deliveries,
    queries.customer_level_segments,
    queries.segment_seeding,
    queries.segment_features,
    queries.segment_model_holdout,
    queries.segment_silhouette,
]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def space(folder):
    return dense.DenseFeatureSpace(dense.clean_rows(folder))


@pytest.fixture(scope="module")
def outcomes(spark, folder):
    return run_queries_concurrently(spark, folder, TRAINING_QUERIES)


@pytest.fixture(scope="module")
def result(outcomes):
    return lambda query: outcomes[query].result().to_pylist()


def make_purchases_df(spark, rows):
    return create_local_dataframe(spark, rows, "amount double, item_category string")


def test_features_match_dense_vectors(result, space):
    rows = result(queries.segment_features)
    assert Counter(row["transaction_id"] for row in rows) == Counter(
        row["transaction_id"] for row in space.rows
    )
    np.testing.assert_allclose(
        [row["features"] for row in rows], space.vectors(rows)[:, :-1], atol=1e-12
    )
    assert all(row["features"][0] == row["amount_scaled"] for row in rows)
    assert all(row["features"][1 + row["category_index"]] for row in rows)


def test_fixed_init_model_matches_reference(result, space):
    rows = result(queries.segment_model_fixed_start)
    expected = space.after_ten_steps(5)
    assert np.array(
        [space.centroid(row["amount"], row["categorical_value"]) for row in rows]
    ) == approx(expected)
    assert [row["transactions"] for row in rows] == dense.sizes(space.points, expected)
    assert [row["mean_squared_distance"] for row in rows] == approx(
        [dense.mean_squared_distance(space.points, expected)] * 5
    )


def test_jointly_trained_models_match_individually_trained_models(result, space):
    rows = result(queries.segment_k_comparison)
    assert [row["k"] for row in rows] == list(range(2, 9))
    for row in rows:
        centroids = space.after_ten_steps(row["k"])
        assert row["segment_sizes"] == dense.sizes(space.points, centroids)
        assert row["mean_squared_distance"] == approx(
            dense.mean_squared_distance(space.points, centroids)
        )
        assert row["davies_bouldin_index"] == approx(
            dense.davies_bouldin(space.points, centroids)
        )


def test_training_log_records_every_iteration(result, space):
    expected = []
    centroids = space.fixed_start(5)
    previous_labels = -1
    while len(expected) < 50 and (not expected or expected[-1][1]):
        labels, squared_distances = dense.find_nearest_centroids(
            space.points, centroids
        )
        reassigned_count = int((labels != previous_labels).sum())
        expected.append(
            (
                len(expected) + 1,
                reassigned_count,
                approx(squared_distances.mean()),
                dense.sizes(space.points, centroids),
            )
        )
        centroids = dense.lloyd_step(space.points, centroids)
        previous_labels = labels
    assert [
        tuple(row.values()) for row in result(queries.segment_training_convergence)
    ] == expected


def test_trained_model_converges_with_low_cost(result, space):
    rows = result(queries.segment_model_train)
    assert [(row["centroid_id"], row["feature"]) for row in rows] == [
        (centroid_id, feature)
        for centroid_id in range(1, 6)
        for feature in ("amount", "item_category")
    ]
    amounts = [row["numerical_value"] for row in rows[::2]]
    centroids = np.array(
        [
            space.centroid(amount, row["categorical_value"])
            for amount, row in zip(amounts, rows[1::2])
        ]
    )
    assert (
        space.amounts.min() <= amounts[0]
        and amounts == sorted(amounts)
        and amounts[-1] <= space.amounts.max()
    )
    assert centroids[:, 1:].min() >= 0 and centroids[:, 1:].sum(axis=1) == approx(1)
    cost = dense.mean_squared_distance(space.points, centroids)
    assert cost <= 1.15 * dense.mean_squared_distance(
        space.points, space.after_ten_steps(5)
    )
    assert (
        dense.mean_squared_distance(
            space.points, dense.lloyd_step(space.points, centroids)
        )
        > 0.99 * cost
    )


def test_metrics_are_consistent_with_reported_centroids(result, space):
    rows = result(queries.segment_model_evaluate)
    centroids = np.array(
        [space.centroid(row["amount"], row["categorical_value"]) for row in rows]
    )
    labels, squared_distances = dense.find_nearest_centroids(space.points, centroids)
    assert [row["transactions"] for row in rows] == dense.sizes(space.points, centroids)
    for index, row in enumerate(rows):
        assert row["scatter"] == approx(
            np.sqrt(squared_distances[labels == index]).mean()
        )
        assert row["mean_squared_distance"] == approx(squared_distances.mean())
        assert row["davies_bouldin_index"] == approx(
            dense.davies_bouldin(space.points, centroids)
        )


def test_gold_assigns_every_clean_row_to_converged_segment(outcomes, space, folder):
    gold = outcomes[gold_customer_segments].result()
    expected = run_duckdb(
        f"SELECT * EXCLUDE (customer_segment, distance) FROM ({GOLD_SCORE_STORED_MODEL})",
        folder,
    )
    assert_same_rows(gold.drop_columns("customer_segment"), expected)
    cost = dense.assert_converged_clustering(
        space.vectors(gold.to_pylist()), gold["customer_segment"].to_numpy()
    )
    assert cost <= 1.15 * dense.mean_squared_distance(
        space.points, space.after_ten_steps(5)
    )


def test_migration_counts_each_row_once(outcomes, space, folder):
    scored = run_duckdb(GOLD_SCORE_STORED_MODEL, folder).to_pylist()
    amounts_by_transition = defaultdict(list)
    for row, new_label in zip(
        scored,
        dense.find_nearest_centroids(space.vectors(scored), space.after_ten_steps(5))[
            0
        ],
    ):
        amounts_by_transition[row["customer_segment"], int(new_label) + 1].append(
            round(Decimal(row["amount"]), 9)
        )
    old_sizes = Counter(row["customer_segment"] for row in scored)
    assert_same_rows(
        outcomes[queries.segment_retrain_migration].result(),
        [
            (old, new, len(amounts), sum(amounts), len(amounts) / old_sizes[old])
            for (old, new), amounts in amounts_by_transition.items()
        ],
    )


def test_new_deliveries_are_scored_in_training_feature_space(result, space, folder):
    rows = result(queries.segment_score_new_deliveries)
    loads = dense.clean_rows(folder, "transaction_loads")
    assert sorted(row["row_id"] for row in rows) == sorted(
        row["row_id"] for row in loads
    )
    points = space.vectors(rows)
    labels, squared_distances = dense.find_nearest_centroids(
        points, space.after_ten_steps(5)
    )
    assert [row["customer_segment"] for row in rows] == (labels + 1).tolist()
    assert [row["distance"] for row in rows] == approx(np.sqrt(squared_distances))
    assert [row["unseen_category"] for row in rows] == points[:, -1].astype(
        bool
    ).tolist()


def test_holdout_set_is_evaluated_against_training_centroids(result, space, folder):
    centroids = space.after_ten_steps(5)
    datasets = {
        "training": space.points,
        "held_out": space.vectors(dense.clean_rows(folder, "transaction_loads")),
    }
    assert result(queries.segment_model_holdout) == [
        {
            "data_set": name,
            "transactions": len(points),
            "mean_squared_distance": approx(
                dense.mean_squared_distance(points, centroids)
            ),
            "davies_bouldin_index": approx(dense.davies_bouldin(points, centroids)),
            "segment_sizes": dense.sizes(points, centroids),
        }
        for name, points in datasets.items()
    ]


def test_silhouette_scores_match_pairwise_reference(result, space):
    labels, _ = dense.find_nearest_centroids(space.points, space.after_ten_steps(5))
    expected = dense.silhouette_samples(space.points, labels)
    assert sorted(
        tuple(row.values()) for row in result(queries.segment_silhouette)
    ) == [
        (label + 1, (labels == label).sum(), approx(expected[labels == label].mean()))
        for label in np.unique(labels)
    ]


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [([5.0, 5.0], [(1, 2, None)]), ([5.0, 5.0, 9.0], [(1, 2, 1.0), (2, 1, 0.0)])],
)
def test_silhouette_handles_single_segment_and_single_row_segment(
    spark, amounts, expected
):
    with training.training_set(
        make_purchases_df(spark, [(amount, None) for amount in amounts])
    ) as data:
        (assignment,) = training.assign_points(
            data.points, [training.train(data, size=2)]
        )
        assert_same_rows(
            evaluation.compute_silhouette_scores(data.points, assignment), expected
        )


def test_customer_segmentation_converges(result, space):
    vectors_by_customer = defaultdict(list)
    for row, point in zip(space.rows, space.points):
        vectors_by_customer[row["customer_id"]].append(
            [float(row["amount"]), *point[1:]]
        )
    rows = result(queries.customer_level_segments)
    assert Counter(row["customer_id"] for row in rows) == Counter(
        vectors_by_customer.keys() - {None}
    )
    points = np.array(
        [np.mean(vectors_by_customer[row["customer_id"]], axis=0) for row in rows]
    )
    assert [row["transactions"] for row in rows] == [
        len(vectors_by_customer[row["customer_id"]]) for row in rows
    ]
    assert [row["avg_amount"] for row in rows] == approx(points[:, 0])
    points[:, 0] = (points[:, 0] - points[:, 0].mean()) / points[:, 0].std(ddof=1)
    dense.assert_converged_clustering(
        points, np.array([row["customer_segment"] for row in rows])
    )


def test_initial_centroids_are_five_distinct_transactions(result, space):
    rows = result(queries.segment_seeding)
    seeds = {(row["amount"], row["item_category"]) for row in rows}
    assert len(seeds) == 5 and seeds <= {
        (float(row["amount"]), row["item_category"]) for row in space.rows
    }
    assert [row["transactions"] for row in rows] == dense.sizes(
        space.points, space.vectors(rows)
    )


def test_training_queries_return_no_rows_for_empty_input(spark, empty):
    assert [
        future.result().num_rows
        for future in run_queries_concurrently(spark, empty, TRAINING_QUERIES).values()
    ] == [0] * len(TRAINING_QUERIES)


def test_kmeans_plus_plus_samples_by_weighted_squared_distance(spark):
    weights = {1.0: 6, 2.0: 3, 5.0: 1}
    num_starts = 3000
    purchases_df = make_purchases_df(
        spark,
        [(amount, "Home") for amount, weight in weights.items() for _ in range(weight)],
    )
    with training.training_set(purchases_df) as data:
        models = training.init_kmeans_plus_plus(data, size=2, starts=num_starts)
    pair_counts = Counter(
        tuple(centroid.amount for centroid in model.centroids) for model in models
    )
    for first, first_weight in weights.items():
        sampling_weights = {
            second: second_weight * (second - first) ** 2
            for second, second_weight in weights.items()
        }
        for second in weights:
            probability = (
                first_weight
                / 10
                * sampling_weights[second]
                / sum(sampling_weights.values())
            )
            assert pair_counts[first, second] / num_starts == approx(
                probability, abs=0.025
            )


@pytest.mark.parametrize(
    "rows",
    [
        [(0.1, None)],
        [(0.1, "Home")] * 3 + [(0.1, "")] * 7,
        [(0.1, "Home"), (0.7, "Home"), (0.7, None)] * 3,
    ],
    ids=["one row", "one amount", "three points"],
)
def test_each_distinct_point_becomes_centroid_when_fewer_than_k(spark, rows):
    with training.training_set(make_purchases_df(spark, rows)) as data:
        model = training.train(data)
        (assignment,) = training.assign_points(data.points, [model])
    assert sorted(assignment.sizes) == sorted(Counter(rows).values())
    assert {centroid.amount for centroid in model.centroids} == {
        amount for amount, _ in rows
    }
    metrics = evaluation.compute_cluster_metrics(spark, assignment).first()
    assert metrics.mean_squared_distance == 0
    assert metrics.davies_bouldin_index == (0 if len(set(rows)) > 1 else None)


def test_empty_cluster_keeps_its_centroid(spark):
    with training.training_set(
        make_purchases_df(spark, [(1.0, "Home")] * 9 + [(9.0, "Home")])
    ) as data:
        (model,) = training.train_from_fixed_init(data, [3], steps=1)
    assert [(centroid.amount, centroid.weight) for centroid in model.centroids] == [
        (1.8, 10),
        (1, 0),
        (1, 0),
    ]


def test_high_cardinality_category_join_matches_reference(spark):
    rng = np.random.default_rng(6)
    categories = [None, *(f"kind {i}" for i in range(3 * features.INLINE_CATEGORIES))]
    rows = [
        {
            "amount": rng.uniform(1, 900),
            "item_category": categories[int(len(categories) * rng.random() ** 3)],
        }
        for _ in range(600)
    ]
    space = dense.DenseFeatureSpace(rows)
    with training.training_set(
        make_purchases_df(spark, [tuple(row.values()) for row in rows])
    ) as data:
        (model,) = training.train_from_fixed_init(data, [4], steps=2)
    assert len(model.space.categories) > features.INLINE_CATEGORIES
    scored = (
        model.score(
            make_purchases_df(
                spark, [(300.0, category) for category in [*categories, "new"]]
            )
        )
        .toArrow()
        .to_pylist()
    )
    centroids = dense.lloyd_step(
        space.points, dense.lloyd_step(space.points, space.fixed_start(4))
    )
    assert [row["distance"] ** 2 for row in scored] == approx(
        dense.find_nearest_centroids(space.vectors(scored), centroids)[1]
    )


def test_table_based_iterations_match_inlined_category_iterations(spark, monkeypatch):
    rng = np.random.default_rng(7)
    rows = [(1.0, "Home")] * 300 + [
        (rng.uniform(1, 900), f"kind {rng.integers(9)}") for _ in range(200)
    ]

    def compute_training_stats(data):
        one_step_models = training.train_from_fixed_init(data, [1, 4], steps=1)
        assert 0 in [centroid.weight for centroid in one_step_models[1].centroids]
        models = [*one_step_models, training.train(data, size=2, max_steps=2)]
        training_log = training.iterate_until_converged(
            data, one_step_models[1], max_steps=2
        )
        return np.concatenate(
            [
                [centroid.amount, centroid.weight, *centroid.shares]
                for model in models
                for centroid in model.centroids
            ]
            + [
                [step.moved_rows, step.mean_squared_distance, *step.sizes]
                for step in training_log
            ]
        )

    with training.training_set(make_purchases_df(spark, rows)) as data:
        expected = compute_training_stats(data)
        monkeypatch.setattr(training, "INLINE_CATEGORIES", 0)
        assert compute_training_stats(data) == approx(expected)


def test_high_cardinality_iteration_collects_one_row_per_centroid(spark):
    purchases_df = spark.range(5000).selectExpr(
        "double(id % 700) AS amount", "string(id % 999) AS item_category"
    )
    with training.training_set(purchases_df) as data:
        (step,) = training.iterate_until_converged(
            data, *training.init_fixed_centroids(data, [3]), max_steps=1
        )
    assert list(map(len, step.totals)) == [1, 1, 1] and sum(step.sizes) == 5000


def test_sparse_customer_vectors_omit_unpurchased_categories(spark, monkeypatch):
    original_fit, captured_rows = customers._fit, []
    monkeypatch.setattr(
        customers,
        "_fit",
        lambda points, *args: captured_rows.extend(points.collect())
        or original_fit(points, *args),
    )
    rows = [("A", Decimal(5), category) for category in "ddda"] + [
        ("B", Decimal(5), category) for category in "bc"
    ]
    schema = "customer_id string, amount decimal(38,9), item_category string"
    customers.segment_customers(create_local_dataframe(spark, rows, schema))
    features_by_customer = {
        row.customer_id: dict(zip(row.features.indices, row.features.values))
        for row in captured_rows
    }
    assert features_by_customer == {
        "A": {0: 0, 1: 0.25, 4: 0.75},
        "B": {0: 0, 2: 0.5, 3: 0.5},
    }


def test_collect_categories_has_no_cardinality_limit(spark):
    assert (
        len(
            features.collect_categories(
                spark.range(300_000).selectExpr("string(id) AS item_category")
            )
        )
        == 300_000
    )


def test_near_tie_resolves_to_lowest_centroid_id(spark):
    midpoint = (593.76 + 220.55) / 2
    scored_df = DEPLOYED_MODEL.score(
        make_purchases_df(
            spark, [(midpoint - offset, "Toys") for offset in (0, 1e-8, 1e-5)]
        )
    )
    assert [row.customer_segment for row in scored_df.collect()] == [1, 1, 3]


def test_model_save_is_atomic(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.save(DEPLOYED_MODEL)
    extended_model = DEPLOYED_MODEL.over_categories(
        (None, *DEPLOYED_MODEL.space.categories, "雑貨")
    )
    with stop_before_publishing(store.path):
        store.save(extended_model)
    assert store.load() == DEPLOYED_MODEL
    store.save(extended_model)
    assert store.load() == extended_model


@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_each_distinct_customer_vector_gets_own_segment_when_at_most_k(spark, kinds):
    rows = [(f"C{i}", Decimal(10 + i % kinds), "Home") for i in range(kinds)]
    rows += [(f"like C0 {i}", Decimal(10), "Home") for i in range(500)]
    segmented_df = customers.segment_customers(
        create_local_dataframe(
            spark,
            rows,
            "customer_id string, amount decimal(38,9), item_category string",
        )
    )
    pairs = {(row.avg_amount, row.customer_segment) for row in segmented_df.collect()}
    assert pairs == {(10 + i, i + 1) for i in range(kinds)}


def test_profile_rounds_doubles_using_decimal_representation(spark):
    rows = [(1, "C1", "Home", 1.005, False, -1), (2, None, "a", 2.675, True, -1)]
    rows += [(2, None, "b", 2.675, False, 0)] * 3
    schema = (
        "customer_segment bigint, customer_id string, item_category string, amount double, is_returned boolean, "
        "days_to_first_purchase bigint"
    )
    assert [
        tuple(row)
        for row in profiles.profile_segments(
            create_local_dataframe(spark, rows, schema)
        ).collect()
    ] == [
        (1, 1, 1, 1.01, 1.01, 1.01, None, "Home", 1, -1.0, 0.0),
        (2, 4, 0, 2.68, 2.68, 2.68, 0.0, "b", 3, -0.3, 25.0),
    ]


def test_profile_mean_handles_decimal_sum_overflow(spark):
    silver_df = silver.clean_transactions(
        make_raw_df(spark, "raw_transactions", [transaction(amount="9e28")] * 2)
    )
    profile = profiles.profile_segments(DEPLOYED_MODEL.score(silver_df)).first()
    assert (profile.avg_spend, profile.max_spend, profile.stddev_spend) == (
        9e28,
        9e28,
        0,
    )


def test_customer_segmentation_handles_decimal_sum_overflow(spark):
    silver_df = silver.clean_transactions(
        make_raw_df(spark, "raw_transactions", [transaction(amount="9e28")] * 2)
    )
    assert_same_rows(customers.segment_customers(silver_df), [("C1", 2, 9e28, 1)])
