"""Test the array, word, batch and fitting helpers against pure Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.arrays import KeyIndex, hash64, hash64_scalar
from smeltery.llm.batches import chunk_slices, rebatch_by_key
from smeltery.llm.fitting import collect_labelled_sample, minimize
from smeltery.llm.words import find_words
from smeltery.session import create_local_dataframe
from tests.llm.support import make_documents_df, split_words

INT64_VALUES = st.integers(-(2**63), 2**63 - 1)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(INT64_VALUES, unique=True), st.lists(INT64_VALUES))
def test_key_index_finds_only_indexed_keys(keys, other_keys):
    lookup_keys = [*keys, *other_keys, 0]
    positions = KeyIndex(np.array(keys, np.int64)).find(np.array(lookup_keys))
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in lookup_keys
    ]
    assert hash64(np.array(lookup_keys)).tolist() == [
        hash64_scalar(key) for key in lookup_keys
    ]


@no_deadline
@given(st.lists(st.none() | st.text("aé\0 \n\x0b\xa0", max_size=60)))
def test_word_counts_hashes_and_ids_match_regex_tokenization(texts):
    words, counts = find_words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert counts.tolist() == [len(split_words(text)) for text in texts]
    for codes in (words.hashes().tolist(), words.exact_ids().tolist()):
        assert (
            len(set(zip(expected, codes, strict=True)))
            == len(set(expected))
            == len(set(codes))
        )


def test_chunk_slices_cover_all_items_and_split_after_oversized_item():
    assert list(chunk_slices(np.array([2, 2, 50, 0, 3, 3]), 5)) == [
        slice(0, 3),
        slice(3, 5),
        slice(5, 6),
    ]
    assert list(chunk_slices(np.array([], int), 5)) == [slice(0, 0)]


def test_rebatch_by_key_keeps_each_group_in_one_batch():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3, 4], [4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 3],
        [4, 4],
    ]


def test_minimize_converges_on_ill_conditioned_problem():
    scales = np.array([1, 30, 1000])
    optimum = np.array([3, -2, 0.5])
    solution = minimize(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)), 3, steps=50
    )
    assert np.allclose(solution, optimum, atol=1e-4)


def test_labelled_sample_respects_limits_and_includes_minority_class(spark):
    docs_df = make_documents_df(
        spark,
        [(doc_id, "x" * (900 if doc_id == 1 else 10)) for doc_id in range(1000)] * 2,
    )
    labels_df = create_local_dataframe(
        spark,
        [(doc_id, doc_id < 10) for doc_id in range(1000)],
        "doc_id bigint, rare boolean",
    )
    row_limited, byte_limited = (
        collect_labelled_sample(docs_df, labels_df, 40, max_bytes)
        for max_bytes in (10_000, 95)
    )
    assert (
        len(set(row_limited["doc_id"].to_pylist())) == len(row_limited) <= 40
        and sum(row_limited["rare"].to_pylist()) == 10
    )
    assert byte_limited["text"].to_pylist() == ["x" * 10] * 9
