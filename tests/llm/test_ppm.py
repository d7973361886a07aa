"""Test PPM and the unigram baseline against reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from smeltery.llm import ppm, queries
from smeltery.llm.word_baseline import baseline_scores
from tests.llm.support import (
    generate_text,
    read_table,
    make_documents_df,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows

TRAINING_TEXTS = [
    generate_text(1, 300),
    generate_text(2, 80, "es"),
    "ABRACADABRA",
    "ABRACADABRA",
    "",
    None,
]
HELD_OUT_TEXTS = [
    generate_text(3, 60),
    generate_text(4, 30, "de"),
    "abra\0cad É🙂",
    "a",
    " \n",
]
ROWS = [
    *enumerate(TRAINING_TEXTS + HELD_OUT_TEXTS),
    (0, TRAINING_TEXTS[0]),
    (0, "same id"),
    (None, "no id"),
]


class ReferencePpm:
    def __init__(self, order: int, escape: ppm.EscapeEstimator, texts=()):
        self.order = order
        self.escape = escape
        self.counts = defaultdict(Counter)
        for text in texts:
            self.code(text, learn=True)

    def code(self, text: str | None, learn: bool = False) -> float:
        history, log_prob = ["start"] * self.order, 0.0
        for symbol in [*(text or "").encode().lower(), "end"]:
            contexts = [
                tuple(history[len(history) - depth :])
                for depth in range(self.order, -1, -1)
            ]
            log_prob += math.log10(self.probability(symbol, contexts))
            for context in contexts if learn else ():
                self.counts[context][symbol] += 1
            history.append(symbol)
        return log_prob

    def probability(self, symbol, contexts) -> float:
        escape_prob, excluded = 1.0, set()
        for symbol_counts in (
            self.counts[context] for context in contexts if self.counts[context]
        ):
            discounted_counts = {
                candidate: count - self.escape.discount
                for candidate, count in symbol_counts.items()
                if candidate not in excluded
            }
            mass = sum(discounted_counts.values()) + self.escape.count(
                len(symbol_counts)
            )
            if symbol in discounted_counts:
                return escape_prob * discounted_counts[symbol] / mass
            escape_prob *= self.escape.count(len(symbol_counts)) / mass
            excluded |= symbol_counts.keys()
        return escape_prob / (257 - len(excluded))


def reference_unigram_baseline(rows, training_texts):
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), score


def test_reference_probabilities_sum_to_one():
    model = ReferencePpm(2, ppm.METHOD_C, TRAINING_TEXTS)
    contexts = [tuple(b"ra"), tuple(b"a"), ()]
    assert sum(
        model.probability(symbol, contexts) for symbol in [*range(256), "end"]
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "escape", "broadcast_edges"),
    [(4, ppm.METHOD_C, 10**6), (6, ppm.METHOD_D, 60), (0, ppm.METHOD_A, 0)],
)
def test_scores_match_reference_at_any_broadcast_limit(
    spark, order, escape, broadcast_edges
):
    trie = ppm.train(
        make_documents_df(spark, enumerate(TRAINING_TEXTS), "key", "count"),
        order,
        escape,
    )
    scores_df = ppm.score(
        make_documents_df(spark, ROWS, "score", "row_no", "partial"),
        trie,
        broadcast_edges,
    )
    reference = ReferencePpm(order, escape, TRAINING_TEXTS)
    assert_same_rows(
        scores_df.select("doc_id", "score"),
        [(doc_id, reference.code(text)) for doc_id, text in ROWS],
    )


def test_text_longer_than_window_is_fully_counted_and_scored(spark):
    length = 1_500_000
    docs_df = make_documents_df(spark, [(1, "a" * length)])
    actual = ppm.score(
        docs_df, ppm.train(docs_df, order=1, escape=ppm.METHOD_A)
    ).first()
    expected = (
        math.log10(1 / 2)
        + (length - 1) * math.log10((length - 1) / (length + 1))
        + math.log10(1 / (length + 1))
    )
    assert (actual.n_symbols, actual.score) == (length + 1, pytest.approx(expected))


def test_adaptive_scores_match_reference(spark):
    expected = [
        (doc_id, ReferencePpm(3, ppm.METHOD_D).code(text, learn=True))
        for doc_id, text in ROWS
    ]
    assert_same_rows(
        make_documents_df(spark, ROWS).select(
            "doc_id", ppm.adaptive_score("text", 3, ppm.METHOD_D)
        ),
        expected,
    )


def test_empty_training_set_gives_uniform_model(spark):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [(1, "ab")])
    assert_same_rows(
        ppm.score(docs_df, ppm.train(empty_df)),
        [(1, 3, -3 * math.log10(257), math.log2(257))],
    )
    assert_same_rows(baseline_scores(docs_df, empty_df), [(1, 2, 0, 0, 0.0)])


def test_baseline_joins_words_beyond_broadcast_limit(spark):
    scores_df = baseline_scores(
        make_documents_df(spark, ROWS, "n_tokens"),
        make_documents_df(spark, enumerate(TRAINING_TEXTS)),
        8,
    )
    assert_same_rows(scores_df, reference_unigram_baseline(ROWS, TRAINING_TEXTS))


def test_query_excludes_held_out_documents_from_training(spark, sample):
    text_by_id = {row["doc_id"]: row["text"] for row in read_table(sample, "documents")}
    held_out_ids = {
        doc_id for doc_id in text_by_id if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    training_texts = [text_by_id[doc_id] for doc_id in text_by_id.keys() - held_out_ids]
    actual = queries.ppm_scores(spark, sample).collect()
    reference = ReferencePpm(4, ppm.METHOD_C, training_texts)
    assert_same_rows(
        [(row.doc_id, *row[2:6]) for row in actual],
        reference_unigram_baseline(text_by_id.items(), training_texts),
    )
    scores = [(row.doc_id, row.score) for row in actual if row.held_out]
    assert_same_rows(
        scores,
        [(doc_id, reference.code(text_by_id[doc_id])) for doc_id in held_out_ids],
    )


def test_query_scores_rows_with_duplicate_or_null_ids_separately(spark, tmp_path):
    training_texts = [
        text
        for doc_id, text in ROWS
        if doc_id is None or zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    reference = ReferencePpm(4, ppm.METHOD_C, training_texts)
    scores_df = queries.ppm_scores(spark, write_corpus(tmp_path, documents=ROWS))
    assert_same_rows(
        scores_df.select("doc_id", "score"),
        [(doc_id, reference.code(text)) for doc_id, text in ROWS],
    )
