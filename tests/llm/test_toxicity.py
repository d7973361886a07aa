"""Test the toxicity classifier chain's accuracy on held-out data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from smeltery.llm import toxicity
from smeltery.llm.tables import read_corpus
from smeltery.session import create_local_dataframe
from tests.llm.support import generate_text, make_documents_df, with_conflicting_columns
from tests.support import sample_dir

LABELS_SCHEMA = "doc_id bigint, insult boolean, threat boolean, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def comment(number: int) -> tuple[str, bool, bool]:
    """Return a synthetic comment and its labels as (text, insult, threat)."""
    insult, threat = number % 5 == 0, number % 7 == 0
    return (
        generate_text(number, 40) + " you Dolt" * insult + " or else" * threat,
        insult,
        threat,
    )


@pytest.fixture(scope="module")
def chain(spark):
    rows = [(doc_id, *comment(doc_id)) for doc_id in range(400)]
    docs = [row[:2] for row in rows] + [
        rows[0][:2],
        (None, "no id"),
        (900, None),
        (901, ""),
    ]
    labels = [
        (doc_id, insult, None if doc_id % 11 == 0 else threat, int(insult or threat))
        for doc_id, _, insult, threat in rows
    ]
    labels += [
        labels[0],
        (None, True, True, 1),
        (900, True, True, 1),
        (901, False, False, 0),
        (999, True, True, 1),
    ]
    labels = with_conflicting_columns(
        create_local_dataframe(spark, labels, LABELS_SCHEMA), "text", "label_0"
    )
    return toxicity.train_chain(
        make_documents_df(spark, docs, "toxic", "_class"), labels, CATEGORIES
    )


def probabilities(spark, chain, texts):
    scored_df = make_documents_df(spark, enumerate(texts), "toxic").select(
        "doc_id", chain.probabilities("text")
    )
    return [tuple(probs) for _, probs in sorted(scored_df.collect())]


def test_predicts_all_categories_correctly_on_unseen_comments(spark, chain):
    texts, insults, threats = zip(*map(comment, range(1000, 1200)))
    predictions = np.array(probabilities(spark, chain, texts)) > 0.5
    assert predictions.tolist() == [
        [insult, threat, insult or threat] for insult, threat in zip(insults, threats)
    ]
    assert (chain.links[-1].earlier_weights > 0).all()


def test_scoring_handles_edge_case_texts(spark, chain):
    toxic_text = comment(5)[0]
    texts = [None, "", "12 3", toxic_text, toxic_text, f"{toxic_text} " * 9000]
    null_probs, empty_probs, digit_probs, toxic_probs, duplicate_probs, long_probs = (
        probabilities(spark, chain, texts)
    )
    assert null_probs == empty_probs == digit_probs == (0, 0, 0)
    assert toxic_probs == duplicate_probs == pytest.approx(long_probs)


def test_downstream_classifiers_train_only_on_out_of_fold_probabilities(monkeypatch):
    """The stub memorizes its training labels and predicts a constant for other rows, exposing any label leakage."""
    captured_probs = []

    class MemorizingClassifier:
        def __init__(self, words, upstream_probs, target):
            self.target = target
            captured_probs.append(upstream_probs)

        def probabilities(self, words, upstream_probs):
            return np.nan_to_num(self.target, nan=0.25)

    monkeypatch.setattr(toxicity, "_fit_link", MemorizingClassifier)
    toxicity.fit_classifiers(pa.array(list("abcdefaa")), np.ones((8, 3)), folds=3)
    assert captured_probs[-1].tolist() == [[0.25, 0.25]] * 8


def test_single_class_and_unlabelled_categories_predict_constants(spark):
    docs_df = make_documents_df(spark, [(1, "some words")])
    single_class_chain = toxicity.train_chain(
        docs_df,
        create_local_dataframe(spark, [(1, True, None, 0)], LABELS_SCHEMA),
        CATEGORIES,
    )
    untrained_chain = toxicity.train_chain(
        make_documents_df(spark, []),
        create_local_dataframe(spark, [], LABELS_SCHEMA),
        CATEGORIES,
    )
    assert probabilities(spark, single_class_chain, ["any"]) == [(1, 0, 0)]
    assert probabilities(spark, untrained_chain, ["any"]) == [(0, 0, 0)]
    assert probabilities(spark, untrained_chain, []) == []


def test_held_out_recall_and_false_positive_rate_on_sample_corpus(spark):
    docs_df, labels_df = (
        read_corpus(spark, sample_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    chain = toxicity.train_chain(
        docs_df, labels_df.filter("doc_id % 4 > 0"), ["quality", "toxic"]
    )
    held_out_df = docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    predictions_df = held_out_df.select(
        "toxic", (chain.probabilities("text").toxic >= 0.5).cast("int").alias("flagged")
    )
    positive_rates = dict(
        predictions_df.groupBy("toxic").agg(F.avg("flagged")).collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
