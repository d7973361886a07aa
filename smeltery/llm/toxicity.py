"""Toxicity scoring with a classifier chain: one logistic model per category, with earlier predictions as features.

Each model is trained on the out-of-fold probabilities of the earlier ones. This way it learns how reliable
they are on unseen texts, which matches the conditions at inference time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import hash64, parent_indices, struct_array
from smeltery.llm.batches import make_text_udf, text_chunk_slices
from smeltery.llm.fitting import SparseRows, collect_labelled_sample, minimize
from smeltery.llm.words import LETTERS, PUNCTUATION, find_words
from smeltery.operators.joins import matching

_FEATURE_BITS = 22
_STEM_BYTES = (5, 7)
# Minimum G-test statistic against the label for a word to be selected as a feature (p = 0.001).
_LEAST_EVIDENCE = 10.83
# Standard deviation of the prior on each weight; the ridge penalty is inversely proportional to its square.
_WEIGHT_SCALE = 10.0


def word_features(texts: pa.Array) -> SparseRows:
    """Return the square root of the relative frequency of each hashed word, stem and punctuation run per text."""
    lowered = pc.utf8_lower(texts)
    (words, word_counts), (punct, punct_counts) = find_words(
        lowered, LETTERS
    ), find_words(lowered, PUNCTUATION)
    text_indices = parent_indices(word_counts)
    terms = [
        (text_indices, words.hashes()),
        (parent_indices(punct_counts), punct.hashes()),
    ]
    for stem_bytes in _STEM_BYTES:
        has_stem = words.lengths >= stem_bytes
        terms.append(
            (
                text_indices[has_stem],
                hash64(words.read(words.starts[has_stem], stem_bytes)).view(np.int64),
            )
        )
    packed_keys = np.concatenate(
        [
            rows << _FEATURE_BITS | hashes & 2**_FEATURE_BITS - 1
            for rows, hashes in terms
        ]
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    rows = packed_keys >> _FEATURE_BITS
    columns = packed_keys & 2**_FEATURE_BITS - 1
    term_freqs = counts / (word_counts + punct_counts)[rows]
    return SparseRows(
        rows,
        columns,
        np.sqrt(term_freqs, dtype=np.float32),
        (len(texts), 2**_FEATURE_BITS),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class CategoryClassifier:
    """A logistic regression model for one category."""

    word_columns: np.ndarray
    word_weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def probabilities(self, features: SparseRows, earlier: np.ndarray) -> np.ndarray:
        weights = np.zeros(features.shape[1], np.float32)
        weights[self.word_columns] = self.word_weights
        return _sigmoid(
            features.times(weights) + earlier @ self.earlier_weights + self.bias
        )


@dataclass(frozen=True)
class ClassifierChain:
    categories: tuple[str, ...]
    links: tuple[CategoryClassifier, ...]

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct with the probability of each category, computed from the full text.

        A text that is null, or has neither letters nor punctuation, gets 0 in every category.
        Rows are scored independently, so duplicate rows get the same result and other columns have no effect.
        """
        fields = ", ".join(f"`{category}`: double" for category in self.categories)
        return make_text_udf(self._predict, f"struct<{fields}>", 2**21)(
            F.make_valid_utf8(text)
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        features = word_features(texts)
        probs = np.empty((len(texts), 0))
        for classifier in self.links:
            probs = np.column_stack([probs, classifier.probabilities(features, probs)])
        probs[np.bincount(features.rows, minlength=len(texts)) == 0] = 0
        return struct_array(**dict(zip(self.categories, probs.T)))


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 4,
    sample_rows: int = 6_000,
    sample_bytes: int = 16 * 2**20,
) -> ClassifierChain:
    """Fit a classifier chain in the order of ``categories``, which name boolean or 0/1 columns of ``labels``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id``; other columns are ignored. The models are fitted
    on a class-balanced sample of at most ``sample_rows`` untruncated texts and ``sample_bytes`` bytes.

    A null label excludes the row from that category only. Rows with a missing ID or text are dropped, and duplicate
    rows count once. A category with no positive examples, as in an empty table, always gets probability 0;
    one with only positive examples gets 1.
    """
    if folds < 2 or not categories:
        raise ValueError("A chain needs at least one category and two folds")
    label_cols = [f"label_{i}" for i in range(len(categories))]
    label_df = labels.select(
        "doc_id", *(F.col(category).cast("boolean") for category in categories)
    )
    label_df = matching(
        label_df.toDF("doc_id", *label_cols).dropna("all", subset=label_cols),
        docs.select("doc_id"),
    )
    sample = collect_labelled_sample(docs, label_df, sample_rows, sample_bytes)
    targets = np.column_stack(
        [sample[name].cast(pa.float64()).to_numpy() for name in label_cols]
    )
    return ClassifierChain(
        tuple(categories),
        fit_classifiers(sample["text"].combine_chunks(), targets, folds),
    )


def fit_classifiers(
    texts: pa.Array, targets: np.ndarray, folds: int
) -> tuple[CategoryClassifier, ...]:
    """Fit one classifier per column of ``targets``, where NaN marks a missing label. Identical texts share a fold."""
    features = _sample_features(texts)
    fold_ids = texts.dictionary_encode().indices.to_numpy() % folds
    classifiers = []
    earlier = np.empty((len(texts), 0))
    for target in targets.T[:-1]:
        classifiers.append(_fit_link(features, earlier, target))
        out_of_fold = np.zeros(len(texts))
        for fold in range(folds):
            classifier = _fit_link(
                features, earlier, np.where(fold_ids == fold, np.nan, target)
            )
            out_of_fold[fold_ids == fold] = classifier.probabilities(features, earlier)[
                fold_ids == fold
            ]
        earlier = np.column_stack([earlier, out_of_fold])
    return (*classifiers, _fit_link(features, earlier, targets[:, -1]))


def _sample_features(texts: pa.Array) -> SparseRows:
    """Compute :func:`word_features` for the whole sample, in chunks to limit memory usage."""
    chunk_features = (
        (chunk.start, word_features(texts[chunk])) for chunk in text_chunk_slices(texts)
    )
    coo_parts = zip(
        *(
            (features.rows + start, features.columns, features.values)
            for start, features in chunk_features
        )
    )
    return SparseRows(*map(np.concatenate, coo_parts), (len(texts), 2**_FEATURE_BITS))


def _select_features(
    features: SparseRows, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select columns by G-test and return them with the log ratio of their occurrence rates in the two classes."""
    class_sizes = np.array([[np.sum(target == 1)], [np.sum(target == 0)]])
    entry_labels = target[features.rows]
    doc_freqs = [
        np.bincount(
            features.columns[entry_labels == label], minlength=features.shape[1]
        )
        for label in (1, 0)
    ]
    columns = np.flatnonzero(doc_freqs[0] + doc_freqs[1] > 1)
    doc_freqs = np.stack([counts[columns] for counts in doc_freqs])
    observed = np.stack([doc_freqs, class_sizes - doc_freqs])
    expected = observed.sum(axis=1, keepdims=True) * class_sizes / class_sizes.sum()
    g_statistic = 2 * np.sum(
        observed * np.log((observed + 1e-9) / (expected + 1e-9)), axis=(0, 1)
    )
    is_significant = g_statistic >= _LEAST_EVIDENCE
    rates = (
        doc_freqs[:, is_significant] + class_sizes / class_sizes.sum()
    ) / class_sizes
    return columns[is_significant], np.log(rates[0] / rates[1])


def _fit_link(
    features: SparseRows, earlier: np.ndarray, target: np.ndarray
) -> CategoryClassifier:
    """Fit a ridge logistic regression with balanced class weights.

    Word features are scaled by their log ratio, which reduces the penalty on the most discriminative ones.
    """
    is_labelled = ~np.isnan(target)
    if len(np.unique(target[is_labelled])) < 2:
        return CategoryClassifier(
            np.empty(0, int),
            np.empty(0),
            np.zeros(earlier.shape[1]),
            np.inf if 1 in target else -np.inf,
        )
    columns, log_ratios = _select_features(features, target)
    selected = features.with_columns(
        np.bincount(columns, minlength=features.shape[1]) > 0
    )
    n_selected = len(columns)
    dense = np.column_stack([earlier, np.ones(len(target))])
    y = np.nan_to_num(target)
    scales = _WEIGHT_SCALE * np.append(np.abs(log_ratios), np.ones(dense.shape[1]))
    sample_weights = is_labelled / (
        2 * np.where(y, np.nanmean(target), 1 - np.nanmean(target))
    )

    def loss_and_gradient(unscaled: np.ndarray) -> tuple[float, np.ndarray]:
        word_weights, dense_weights = np.split(unscaled * scales, [n_selected])
        logits = selected.times(word_weights) + dense @ dense_weights
        errors = (_sigmoid(logits) - y) * sample_weights
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - y * logits)
            + unscaled @ unscaled / 2
        )
        return (
            loss,
            np.append(selected.transposed().times(errors), errors @ dense) * scales
            + unscaled,
        )

    weights = minimize(loss_and_gradient, len(scales), steps=60) * scales
    return CategoryClassifier(
        columns, weights[:n_selected], weights[n_selected:-1], weights[-1]
    )
