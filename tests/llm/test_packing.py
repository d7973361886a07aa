"""Test best-fit packing against a linear scan of all bins, and check that assembled sequences preserve every token."""

import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm import packing
from smeltery.session import create_local_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows

COSTS = {8: 12.0, 16: 20.0, 32: 48.0}
LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint"


def test_best_fit_matches_hand_computed_example():
    """Capacity 16 is the cheapest per token, but the first chunk only fits in 32 and the last bin needs just 8."""
    bins, offsets, capacities = packing.pack_best_fit([20, 13, 12, 9, 7, 5, 3], COSTS)
    assert (bins, offsets, capacities) == (
        [0, 1, 0, 2, 2, 3, 3],
        [0, 0, 20, 0, 9, 0, 5],
        [32, 16, 16, 8],
    )


def test_bins_are_downsized_to_fit_contents():
    assert packing.pack_best_fit([6, 6, 6], {6: 7.0, 10: 10.0})[2] == [6, 6, 6]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32), max_size=60))
def test_each_chunk_is_assigned_to_best_fitting_bin(sizes):
    bins, _, capacities = packing.pack_best_fit(sizes, COSTS)
    free_space, loads = [], defaultdict(int)
    for i, (size, bin_id) in enumerate(zip(sizes, bins)):
        if max(free_space, default=0) < size:
            candidate_lengths = [length for length in COSTS if length >= size]
            free_space.append(
                min(
                    candidate_lengths,
                    key=lambda length: COSTS[length] / min(length, sum(sizes[i:])),
                )
            )
        assert free_space[bin_id] == min(space for space in free_space if space >= size)
        free_space[bin_id] -= size
        loads[bin_id] += size
    assert capacities == [
        min(length for length in COSTS if length >= load) for load in loads.values()
    ]


def test_sequences_preserve_all_tokens_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sizes = [rng.choice([5, 32, 70, doc_id % 23]) for doc_id in range(300)]
    tokens_by_doc = {
        doc_id: [1000 * doc_id + i for i in range(size)]
        for doc_id, size in enumerate(sizes)
    }
    tokens_df = create_local_dataframe(
        spark, tokens_by_doc.items(), "doc_id bigint, token_ids array<int>"
    )
    lengths_df = tokens_df.selectExpr("doc_id", "size(token_ids) AS n_tokens")
    placements_df = packing.pack(lengths_df, COSTS, pieces_per_shard=100)
    assert_same_rows(
        placements_df,
        packing.pack(lengths_df.repartition(5), COSTS, pieces_per_shard=100),
    )
    sequences = packing.assemble_sequences(
        placements_df, tokens_df.union(tokens_df), pad_id=-1
    ).collect()
    packed = [token for row in sequences for token in row.token_ids]
    assert sorted(token for token in packed if token >= 0) == [
        token for doc_tokens in tokens_by_doc.values() for token in doc_tokens
    ]
    assert (
        packed.count(-1) < 0.08 * len(packed)
        and {len(row.token_ids) for row in sequences} <= COSTS.keys()
    )
    assert all(
        [row.token_ids[offset] // 1000 for offset in row.offsets] == row.doc_ids
        for row in sequences
    )


def test_pack_handles_duplicate_and_invalid_rows(spark):
    rows = [(1, 40), (1, 40), (1, 3), (2, 0), (3, None), (4, -1), (None, 5), (5, 8)]
    lengths_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, LENGTHS_SCHEMA), "bin_id", "shard", "total"
    )
    assert_same_rows(
        packing.pack(lengths_df, COSTS),
        [(1, 0, 32, 0, 0, 32), (1, 32, 8, 1, 0, 16), (5, 0, 8, 1, 8, 16)],
    )
    assert packing.pack(lengths_df.limit(0)).collect() == []
