"""Test the pruned top-k inner product search against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm import top_k
from smeltery.llm.top_k import top_inner_products
from smeltery.session import create_local_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows


def make_vectors_df(spark, rows, element_type="bigint"):
    vectors_df = create_local_dataframe(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )
    return with_conflicting_columns(vectors_df, "score", "length", "rank", "band")


def brute_force_top_k(queries, items, k, skip_own_id):
    for query_id, query in queries:
        candidates = [
            (vec_id, item)
            for vec_id, item in items
            if not (skip_own_id and vec_id == query_id)
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, item)), vec_id)
            for vec_id, item in candidates
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


def make_skewed_vectors(num_vectors: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    correlated = (
        rng.normal(size=(num_vectors, 12))
        * 0.6 ** np.arange(12)
        @ rng.normal(size=(12, 12))
    )
    return correlated * rng.lognormal(size=(num_vectors, 1))


@pytest.mark.parametrize(("element", "number"), [("bigint", int), ("double", float)])
def test_search_over_many_small_blocks_matches_brute_force(spark, element, number):
    vectors = make_skewed_vectors(400).astype(number).tolist()
    items = list(
        enumerate([*vectors, *[vectors[7]] * 200, [number(0)] * 12, [number(3)]])
    )
    queries = [*items[::7], *items[-2:]]
    input_dfs = (make_vectors_df(spark, rows, element) for rows in (queries, items))
    result_df = top_inner_products(
        *input_dfs, k=5, skip_own_id=True, queries_per_block=30, items_per_block=50
    )
    assert_same_rows(result_df, brute_force_top_k(queries, items, 5, True))


def test_handles_invalid_vectors_ties_and_scores_beyond_double_precision(spark):
    large_value = 2**31
    valid_rows = [
        (1, [large_value, 1]),
        (2, [large_value, 2]),
        (3, [large_value, 2]),
        (4, [-large_value, 0]),
        (5, []),
        (6, [0, 1, 9]),
    ]
    invalid_rows = [
        (1, [large_value, 1]),
        (6, [7]),
        (None, [1, 1]),
        (7, None),
        (8, [1, None]),
    ]
    vectors_df = make_vectors_df(spark, valid_rows + invalid_rows)
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, items_per_block=2),
        brute_force_top_k(valid_rows, valid_rows, 10, False),
    )


def test_large_vector_is_scored_and_only_int64_overflow_is_clamped(spark):
    vectors_df = make_vectors_df(spark, [(1, [2**40]), (2, [3])])
    expected = [
        (1, 1, 1, 2**63 - 1),
        (1, 2, 2, 3 * 2**40),
        (2, 1, 1, 3 * 2**40),
        (2, 2, 2, 9),
    ]
    assert_same_rows(top_inner_products(vectors_df, vectors_df), expected)


def test_returns_no_rows_when_either_side_has_no_valid_vectors(spark):
    valid_df = make_vectors_df(spark, [(1, [1.0])], "float")
    nan_df = make_vectors_df(spark, [(1, [np.nan])], "float")
    assert (
        top_inner_products(valid_df, nan_df).collect()
        == top_inner_products(nan_df, valid_df).collect()
        == []
    )


def test_bounds_prune_most_inner_products(monkeypatch):
    vectors = make_skewed_vectors(5000)
    exact_scores = top_k._exact_scores
    pair_counts = []
    table = pa.table(
        {
            "vec_id": np.arange(5000),
            "embedding": list(vectors),
            "length": np.linalg.norm(vectors, axis=1),
        }
    )
    monkeypatch.setattr(
        top_k,
        "_exact_scores",
        lambda *args: pair_counts.append(len(args[2])) or exact_scores(*args),
    )
    actual = top_k._search_block(
        table[:100].append_column("floor", pa.nulls(100, pa.float64())),
        table,
        10,
        False,
    )
    assert (
        actual["vec_id"].to_pylist()
        == np.argsort(-vectors[:100] @ vectors.T)[:, :10].ravel().tolist()
    )
    assert sum(pair_counts) < 0.02 * 100 * 5000
