"""Test BPE merge dropout against SentencePiece and a naive reference, and check encode/decode round trips."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from smeltery.llm import merge_dropout
from smeltery.llm.arrays import hash64_scalar
from tests.llm.support import generate_text, make_documents_df

TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "tab\tand\nline",
    "<s> 日本語 🙂 ﬁ\0",
    " " * 70,
    "ab" * 45,
    generate_text(1, 40, "de"),
]


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], merge_dropout.DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return merge_dropout.load_vocabulary()


def reference_encode(model, text: str, key: int, dropout: float) -> list[int]:
    """Encode with naive BPE dropout, rescanning the whole text for the best merge at every step."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁"))) if text else []
    dropped_merges = set()
    while True:
        pairs = enumerate(zip(symbols, symbols[1:]))
        merges = [
            (i, start, model.piece_to_id(left + right))
            for i, ((start, left), (_, right)) in pairs
        ]
        candidates = [
            merge
            for merge in merges
            if merge[2] > 258 and merge[1:] not in dropped_merges
        ]
        if not candidates:
            break
        i, start, piece_id = max(
            candidates, key=lambda merge: model.get_score(merge[2])
        )
        if hash64_scalar(key + (start << 21) + piece_id) / 2**64 < dropout:
            dropped_merges.add((start, piece_id))
        else:
            symbols[i : i + 2] = [(start, model.id_to_piece(piece_id))]
    symbol_pieces = (
        [s] if model.piece_to_id(s) else [f"<0x{byte:02X}>" for byte in s.encode()]
        for _, s in symbols
    )
    return [model.piece_to_id(piece) for pieces in symbol_pieces for piece in pieces]


def test_ids_and_counts_match_sentencepiece_without_dropout(model, vocabulary):
    texts = pa.array(TEXTS)
    expected = model.encode(TEXTS)
    assert vocabulary.encode(texts, np.arange(len(TEXTS)), 0).to_pylist() == expected
    assert vocabulary.count(texts).to_pylist() == [len(ids) for ids in expected]


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_matches_reference_encoder(model, vocabulary, dropout):
    keys = [hash64_scalar(i) - 2**63 for i in range(len(TEXTS))]
    expected = [
        reference_encode(model, text, key, dropout) for text, key in zip(TEXTS, keys)
    ]
    assert (
        vocabulary.encode(pa.array(TEXTS), np.array(keys), dropout).to_pylist()
        == expected
    )


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.text("▁ thea\n")), st.floats(0, 1))
def test_encode_decode_round_trips_at_any_dropout(vocabulary, texts, dropout):
    ids = vocabulary.encode(
        pa.array(texts, pa.string()), np.arange(len(texts)), dropout
    )
    assert vocabulary.decode(ids).cast(pa.string()).to_pylist() == texts


def test_segmentation_depends_only_on_key_and_seed(spark, vocabulary):
    text = generate_text(2, 200)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, None),
        (4, ""),
        (5, f"{text} " * 600 + "x" * 50_000),
    ]
    docs_df = make_documents_df(spark, rows, "ids").repartition(3)
    ids_col, reseeded_col = (
        merge_dropout.encode("text", "doc_id", vocabulary, seed=seed) for seed in (0, 1)
    )
    encoded_df = docs_df.withColumns({"ids": ids_col, "reseeded": reseeded_col})
    actual = encoded_df.withColumn(
        "back", merge_dropout.decode("ids", vocabulary)
    ).collect()
    assert len(actual) == len(rows) and all(row.back == row.text for row in actual)
    assert (
        len(
            {
                tuple(ids)
                for row in actual
                if row.text == text
                for ids in (row.ids, row.reseeded)
            }
        )
        == 6
    )
    assert {row.doc_id: row.ids for row in actual if not row.text} == {3: None, 4: []}
    assert docs_df.limit(0).select(ids_col).collect() == []


def test_decode_skips_special_and_invalid_token_ids(spark, model, vocabulary):
    ids_col = F.array(
        *map(F.lit, [1, *model.encode("hello there"), None, -5, 10**6, 2])
    )
    count_col = merge_dropout.token_count(F.lit(None).cast("string"), vocabulary)
    assert tuple(
        spark.range(1)
        .select(merge_dropout.decode(ids_col, vocabulary), count_col)
        .first()
    ) == ("hello there", 0)
