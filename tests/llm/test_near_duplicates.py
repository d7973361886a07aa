"""Test near-duplicate grouping against an all-pairs comparison, and check the error rates of Bayesian pruning."""

import io
import math
import random
import re
from contextlib import redirect_stdout
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm import near_duplicates
from smeltery.llm.components import connected_components
from smeltery.llm.minhash import ANY_BAND, MinHash
from smeltery.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from smeltery.session import create_local_dataframe, materialize
from tests.llm.support import generate_text, make_documents_df, split_words
from tests.support import assert_same_rows, settings


def find_component_roots(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def brute_force_near_duplicates(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 0 < 4 * len(shingles[a] | shingles[b]) <= 5 * len(shingles[a] & shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in find_component_roots(shingles, edges).items()
    ]


def numbered_words(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def make_edge_case_corpus() -> list[tuple]:
    """Build a synthetic corpus of deduplication edge cases.

    Includes a cluster around the similarity threshold, a transitive chain, many exact duplicates,
    and pairs at and just below the threshold.
    """
    rng = random.Random(1)
    base_words = generate_text(1, 100).split()
    cluster = [
        " ".join(f"x{n}" if rng.random() < 0.04 else word for word in base_words)
        for n in range(70)
    ]
    chain = [numbered_words(start, start + 100) for start in range(0, 200, 8)]
    boundary_texts = [
        numbered_words(0, stop, prefix)
        for prefix, stop in (("a", 101), ("a", 81), ("b", 101), ("b", 80))
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one one",
        "É",
        "é",
        "two\twords",
        "two  words ",
    ]
    texts = [
        *cluster,
        *chain,
        *boundary_texts,
        *edge_cases,
        *[generate_text(2, 30)] * 60,
        generate_text(3, 60_000),
        generate_text(3, 59_000),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


def test_groups_match_brute_force(spark):
    rows = make_edge_case_corpus()
    docs_df = make_documents_df(
        spark,
        [*rows, *rows[:20], (None, "one")],
        "kept",
        "component_id",
        "weight",
        "text_hash",
    )
    assert_same_rows(
        near_duplicate_groups(docs_df), brute_force_near_duplicates(rows, 5)
    )


def test_split_bucket_search_alone_finds_all_edges(spark, monkeypatch):
    original_fn = near_duplicates._seat_by_leader
    rows = make_edge_case_corpus()
    monkeypatch.setattr(
        near_duplicates,
        "_seat_by_leader",
        lambda *args: original_fn(*args).filter("doc_id % 3 = 0"),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        groups_df = near_duplicate_groups(
            make_documents_df(spark, rows),
            MinHash(shingle_words=2),
            block_weight=25_000,
        )
        assert_same_rows(groups_df, brute_force_near_duplicates(rows, 2))


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    rows = [
        (2, generate_text(1, 60)),
        (2, generate_text(1, 60)),
        (3, generate_text(1, 59)),
        (4, None),
        (5, "this"),
        (5, "that"),
        (None, "x"),
    ]
    deduped_rows = sorted(
        drop_near_duplicates(make_documents_df(spark, rows, "row", "kept")).collect()
    )
    assert [tuple(row) for row in deduped_rows[:2]] == [
        (2, generate_text(1, 60), "clash", "clash"),
        (4, None, "clash", "clash"),
    ]
    assert [row.doc_id for row in deduped_rows[2:]] == [5]


def test_unique_and_duplicate_ids_reuse_one_text_shuffle(spark):
    rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in (1, 2, 2, 3)]
    docs_df = materialize(make_documents_df(spark, rows, "is_repeated"), "documents")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_near_duplicates(docs_df)
        assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 2, 3]
    with redirect_stdout(io.StringIO()) as plan:
        deduped_df.explain()
    assert re.search(r"ReusedExchange \[[^\]]*\brow#", plan.getvalue())


def test_false_negative_rate_at_threshold_is_below_miss_probability():
    minhash = MinHash(miss_probability=1e-3)
    batch_pmf = [
        math.comb(32, matches) * 0.8**matches * 0.2 ** (32 - matches)
        for matches in range(33)
    ]
    survival_probs = np.ones(1)
    for min_matches in minhash.least_matches:
        survival_probs = np.convolve(survival_probs, batch_pmf)
        survival_probs[:min_matches] = 0
    assert (
        1e-5
        < 1 - survival_probs.sum() + minhash.banding_miss(minhash.band_width)
        < 1e-3
    )


@pytest.mark.parametrize(("shift", "survivors"), [(10, 300), (30, 0)])
def test_signatures_keep_pairs_at_80_percent_similarity_and_prune_at_50(
    shift, survivors
):
    minhash = MinHash(shingle_words=1)
    texts = [
        numbered_words(start, start + 90, f"p{pair_id}-")
        for pair_id in range(300)
        for start in (0, shift)
    ]
    batch = pa.RecordBatch.from_struct_array(minhash.sketch(pa.array(texts)))
    batch = batch.append_column("tile", np.arange(600) // 2).append_column(
        "band", np.full(600, ANY_BAND)
    )
    assert (
        sum(len(left) for left, _ in minhash.survivors(batch, np.arange(600)))
        == survivors
    )


def test_connected_components_handles_long_path_star_and_cycles(spark):
    path = random.Random(2).sample(range(150), 150)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )
