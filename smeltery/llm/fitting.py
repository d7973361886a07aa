"""Shared classifier training utilities: bounded sampling of labelled texts, sparse features and an optimizer."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect up to ``max_rows`` complete texts and their labels to the driver, with at most ``max_bytes`` of text.

    ``labels`` has ``doc_id`` and any label columns. The sample is stratified, with about the same number of rows
    per label combination, so rare classes are well represented. Sampling is deterministic, based on hashed ids.
    If the texts exceed the byte limit, the longest are dropped. Null ids and null texts are excluded.
    """
    labelled = labels.dropna(subset="doc_id").distinct()
    labelled = labelled.withColumn(
        "_class", F.to_json(F.struct(*labels.drop("doc_id").columns))
    )
    expected_rank = (
        F.pmod(F.xxhash64("doc_id"), F.lit(2**52)) / 2**52 * F.col("_class_size")
    )
    sampled = (
        lookup(
            labelled,
            labelled.groupBy("_class").agg(F.count("*").alias("_class_size")),
            "_class",
        )
        .filter(expected_rank < max_rows)
        .orderBy(expected_rank, *labels.columns)
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").dropna().join(F.broadcast(sampled), "doc_id")
    texts = texts.groupBy(*labels.columns).agg(
        F.make_valid_utf8(F.min("text")).alias("text")
    )
    window = Window.partitionBy(F.lit(0)).orderBy(
        F.octet_length("text"), *labels.columns
    )
    capped = texts.withColumn(
        "_bytes", F.sum(F.octet_length("text")).over(window)
    ).filter(f"_bytes <= {max_bytes}")
    return (
        capped.drop("_bytes")
        .toArrow()
        .sort_by([(name, "ascending") for name in labels.columns])
    )


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, weights[self.columns] * self.values, self.shape[0]
        ).astype(float, copy=False)

    def transposed(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])

    def with_columns(self, mask: np.ndarray) -> "SparseRows":
        """Select columns with a boolean mask and reindex them from zero."""
        entry_mask = mask[self.columns]
        columns = (np.cumsum(mask) - 1)[self.columns[entry_mask]]
        return SparseRows(
            self.rows[entry_mask],
            columns,
            self.values[entry_mask],
            (self.shape[0], int(mask.sum())),
        )


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    steps: int,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS, starting from the zero vector."""
    x, history = np.zeros(size), deque(maxlen=8)
    loss, gradient = loss_and_gradient(x)
    for _ in range(steps):
        step = -_lbfgs_direction(gradient, history)
        while not (trial := loss_and_gradient(x + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        x, grad_diff = x + step, trial[1] - gradient
        if loss - trial[0] <= 1e-6 * abs(loss) or step @ grad_diff <= 0:
            break
        history.append((step, grad_diff))
        loss, gradient = trial
    return x


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from recent steps and gradient differences."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
