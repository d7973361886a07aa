"""Test the CRF against brute-force enumeration and the language tagger on held-out data."""

import tracemalloc
import zlib
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm import language_id, queries
from smeltery.llm.crf import LinearChainCRF, forward_backward
from smeltery.session import create_local_dataframe
from tests.llm.support import (
    LANGUAGES,
    generate_text,
    read_table,
    make_documents_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import sample_dir

DOCS_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (doc_id, generate_text(doc_id, 80, lang), lang)
        for doc_id, lang in enumerate(list(LANGUAGES) * 20)
    ]
    rows += [
        rows[0],
        (None, "abc", "xx"),
        (70, None, "xx"),
        (71, "123", "xx"),
        (72, generate_text(72, 9), None),
    ]
    return language_id.train_tagger(
        with_conflicting_columns(
            create_local_dataframe(spark, rows, DOCS_SCHEMA), "_class", "score"
        )
    )


def detect_languages(spark, tagger, texts):
    predictions_df = make_documents_df(spark, enumerate(texts), "lang").select(
        "doc_id", tagger.identify("text")
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 5, 1, 4])
    potentials = rng.random((12, 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros((12, 3))
    pair_marginals = np.zeros((3, 3))
    log_partition = 0
    for positions in np.split(np.arange(12), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        weights = potentials[positions, paths].prod(axis=1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        np.add.at(marginals, (positions, paths), weights[:, None] / weights.sum())
        np.add.at(
            pair_marginals,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
        log_partition += np.log(weights.sum())
    assert all(
        map(
            np.allclose,
            forward_backward(potentials, lengths, transitions),
            (marginals, pair_marginals, log_partition),
        )
    )


def test_mixed_language_text_is_split_at_language_boundaries(spark, tagger):
    segments = [
        (lang, generate_text(99, num_words, lang))
        for lang, num_words in (("de", 12), ("es", 60), ("en", 8))
    ]
    text = "1. " + "! ".join(segment for _, segment in segments).title()
    (prediction,) = detect_languages(spark, tagger, [text.replace("Ss", "ß")])
    assert [(span.lang, span.end - span.start) for span in prediction.spans] == [
        (lang, len(segment)) for lang, segment in segments
    ]
    assert (prediction.lang, prediction.score, prediction.spans[0].start) == (
        "es",
        pytest.approx(0.75, abs=0.02),
        3,
    )


def test_identify_handles_edge_case_texts(spark, tagger):
    long_text = f"{generate_text(1, 20_000, 'en')} {generate_text(1, 60_000, 'de')}"
    *non_alphabetic, cyrillic, duplicate, mostly_german = detect_languages(
        spark, tagger, [None, "", "12 € 🙂 —", "ж", "ж", long_text]
    )
    assert [tuple(prediction) for prediction in non_alphabetic] == [("und", 0, [])] * 3
    assert (
        cyrillic == duplicate
        and cyrillic.lang in LANGUAGES
        and tagger.languages == ("de", "en", "es")
    )
    assert (mostly_german.lang, mostly_german.score) == (
        "de",
        pytest.approx(0.75, abs=0.01),
    )


def test_ties_resolve_to_first_language(spark, tagger):
    uniform_tagger = replace(
        tagger,
        field=LinearChainCRF(0 * tagger.field.emissions, 0 * tagger.field.transitions),
    )
    assert detect_languages(spark, uniform_tagger, ["any words"])[0][:2] == (
        "de",
        pytest.approx(1 / 3),
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(30) if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    data_dir = write_corpus(
        tmp_path, documents=[(doc_id, "some words", "xx") for doc_id in held_out_ids]
    )
    assert {
        row[1:4] for row in queries.document_languages(spark, data_dir).collect()
    } == {(True, "und", 0)}


def test_held_out_accuracy_on_sample_corpus(spark):
    lang_by_id = {
        row["doc_id"]: row["lang"]
        for row in read_table(sample_dir("sf0.01"), "documents")
    }
    predictions = queries.document_languages(spark, sample_dir("sf0.01")).collect()
    assert len(predictions) == len(lang_by_id) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == lang_by_id[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_fit_tagger_peak_memory_stays_bounded_as_sample_grows():
    langs = list(LANGUAGES) * 5
    texts = [generate_text(seed, 1000, lang) for seed, lang in enumerate(langs)]

    def measure_peak_bytes(num_copies):
        sample = pa.array(texts * num_copies), pa.array(langs * num_copies)
        tracemalloc.start()
        try:
            assert language_id.fit_tagger(*sample).languages == tuple(sorted(LANGUAGES))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 1.5 * measure_peak_bytes(10) > measure_peak_bytes(100)
