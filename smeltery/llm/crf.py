"""A linear-chain conditional random field (CRF), vectorized over batches of sequences."""

from dataclasses import dataclass

import numpy as np

from smeltery.llm.arrays import lockstep_schedule, lengths_to_offsets
from smeltery.llm.fitting import SparseRows, minimize


def forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute per-position marginals, expected transition counts and the log partition function.

    ``potentials[position, label]`` covers all sequences, concatenated. It and ``transitions`` are positive factors.
    """
    _, steps = lockstep_schedule(lengths)
    ones = np.ones((len(transitions), 1))
    log_partition = 0.0
    forward = []
    for positions in steps:
        emission = potentials.take(positions, 0)
        alpha = (
            emission * (forward[-1][0][: len(positions)] @ transitions)
            if forward
            else emission
        )
        normalizer = alpha @ ones
        forward.append((alpha / normalizer, emission / normalizer))
        log_partition += np.log(normalizer).sum()
    marginals = np.empty(potentials.shape)
    pair_weights = np.zeros(transitions.shape)
    backward_message = np.empty((0, len(transitions)))
    for positions, (alpha, emission) in zip(reversed(steps), reversed(forward)):
        beta = np.ones(alpha.shape)
        beta[: len(backward_message)] = backward_message @ transitions.T
        pair_weights += alpha[: len(backward_message)].T @ backward_message
        marginals[positions], backward_message = alpha * beta, emission * beta
    return marginals, pair_weights * transitions, log_partition


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with weights ``emissions[label, feature]`` and ``transitions[from, to]``.

    Positions with identical features share a row of ``features``, and ``rows`` maps each position to its row.
    """

    emissions: np.ndarray
    transitions: np.ndarray

    def scores(self, features: SparseRows) -> np.ndarray:
        """Return label scores minus each row's maximum, which avoids overflow without changing probabilities."""
        scores = np.stack([features.times(weights) for weights in self.emissions])
        return np.ascontiguousarray((scores - scores.max(axis=0)).T)

    def marginals(
        self, features: SparseRows, rows: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return forward_backward(
            np.exp(self.scores(features)).take(rows, 0),
            lengths,
            np.exp(self.transitions),
        )[0]


def fit_crf(
    features: SparseRows,
    rows: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    n_labels: int,
    steps: int = 30,
) -> LinearChainCRF:
    """Fit a CRF to labelled sequences by maximum likelihood with L2 regularization."""
    feature_mask = np.bincount(features.columns, minlength=features.shape[1]) > 0
    features = features.with_columns(feature_mask)
    non_start_positions = np.setdiff1d(
        np.arange(len(rows)), lengths_to_offsets(lengths)
    )
    observed_counts = np.zeros((n_labels, n_labels))
    np.add.at(
        observed_counts,
        (labels[non_start_positions - 1], labels[non_start_positions]),
        1,
    )

    def unpack_weights(weights: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            weights[n_labels**2 :].reshape(n_labels, -1),
            weights[: n_labels**2].reshape(n_labels, -1),
        )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        crf = unpack_weights(weights)
        scores = crf.scores(features)
        errors, expected_counts, log_z = forward_backward(
            np.exp(scores)[rows], lengths, np.exp(crf.transitions)
        )
        errors[np.arange(len(rows)), labels] -= 1
        loss = (
            log_z
            - scores[rows, labels].sum()
            - np.sum(observed_counts * crf.transitions)
        )
        grads = [
            features.transposed().times(np.bincount(rows, error, len(scores)))
            for error in errors.T
        ]
        return (
            loss + weights @ weights / 2,
            np.concatenate([(expected_counts - observed_counts).ravel(), *grads])
            + weights,
        )

    crf = unpack_weights(
        minimize(loss_and_gradient, n_labels * (n_labels + features.shape[1]), steps)
    )
    emissions = np.zeros((n_labels, len(feature_mask)), np.float32)
    emissions[:, feature_mask] = crf.emissions
    return LinearChainCRF(emissions, crf.transitions)
