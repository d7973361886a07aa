"""Exact, distributed Viterbi decoding of sequences that may be too long for a single task.

Sequences are split into blocks. Each block of a multi-block sequence is summarized by its best score for every pair
of entry and exit states. The summaries form a shorter sequence, which is split and reduced recursively until one
block remains. Backtracking then assigns each block its entry and exit states, so it can be decoded independently.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    list_array,
    lockstep_schedule,
    lengths_to_offsets,
    parent_indices,
    struct_array,
)
from smeltery.operators.joins import lookup, matching
from smeltery.session import materialize

START = 0
SUMMARIES_PER_BLOCK = 256

_BEST_EXIT = -1
# Boundary conditions for a sequence that consists of a single block.
_SINGLE_BLOCK_DEFAULTS = {"entry": START, "exit": _BEST_EXIT, "opened_before": 0}


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Log probabilities ``transitions[from, to]`` and ``emissions[symbol, state]``. The initial state is ``START``."""

    transitions: np.ndarray
    emissions: np.ndarray
    opens_segment: np.ndarray


@dataclass(frozen=True)
class _Paths:
    """The best paths through blocks of ``lengths`` steps, for every pair of entry and exit states.

    ``scores[block, entry, exit]`` is the path score, ``states[step, entry, exit]`` is the state after a step, and
    ``opened[step, entry, exit]`` is the number of segments that the step starts.
    """

    scores: np.ndarray
    states: np.ndarray
    opened: np.ndarray
    lengths: np.ndarray

    def summaries(self) -> pa.Array:
        segment_counts = np.add.reduceat(
            self.opened, lengths_to_offsets(self.lengths)[:-1], dtype=np.int64
        )
        matrix_sizes = np.full(len(self.lengths), self.scores.shape[1] ** 2)
        return struct_array(
            scores=list_array(self.scores.ravel(), matrix_sizes),
            opened=list_array(segment_counts.ravel(), matrix_sizes),
        )

    def follow(
        self, entries: np.ndarray, exits: np.ndarray, segment_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and cumulative segment count after each step, given each block's entry and exit states."""
        exits = np.where(
            exits == _BEST_EXIT,
            self.scores[np.arange(len(entries)), entries].argmax(axis=1),
            exits,
        )
        block_indices = parent_indices(self.lengths)
        path_index = (
            np.arange(len(block_indices)),
            entries[block_indices],
            exits[block_indices],
        )
        return self.states[path_index], segment_offsets[block_indices] + _running_sums(
            self.opened[path_index], self.lengths
        )


def _best_paths(
    score_steps: Callable, lengths: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``scores[sequence, entry, exit]`` for the best paths, and each element's state on each path.

    ``score_steps(elements)[element, from, to]`` is the score of the transition into an element.
    """
    order, steps = lockstep_schedule(lengths)
    scores = np.tile(np.where(np.eye(size), 0, -np.inf), (len(lengths), 1, 1))
    paths = np.empty((lengths.sum(), size, size), np.int8)
    for indices in steps:
        candidates = (
            scores[: len(indices), :, None, :]
            + score_steps(indices).swapaxes(1, 2)[:, None]
        )
        paths[indices] = backpointers = candidates.argmax(axis=3)
        scores[: len(indices)] = np.take_along_axis(
            candidates, backpointers[..., None], axis=3
        )[..., 0]
    states = np.tile(np.arange(size), (len(lengths), size, 1))
    for indices in reversed(steps):
        previous_states = np.take_along_axis(
            paths[indices], states[: len(indices)], axis=2
        )
        paths[indices] = states[: len(indices)]
        states[: len(indices)] = previous_states
    return scores[np.argsort(order)], paths


def _running_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    totals = lengths_to_offsets(values)
    return totals[1:] - np.repeat(totals[lengths_to_offsets(lengths)[:-1]], lengths)


def _lag_within_blocks(
    values: np.ndarray, initial_values: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Lag ``values`` by one step, filling the first step of each block from ``initial_values``."""
    shifted = np.roll(values, 1, axis=0)
    shifted[lengths_to_offsets(lengths)[:-1]] = initial_values
    return shifted


def _paths_from_symbols(model: HiddenMarkovModel, blocks: pa.Array) -> _Paths:
    emission_scores = model.emissions[blocks.flatten().to_numpy()][:, None, :]
    lengths = blocks.value_lengths().to_numpy()
    scores, states = _best_paths(
        lambda indices: model.transitions + emission_scores[indices],
        lengths,
        len(model.transitions),
    )
    return _Paths(scores, states, model.opens_segment[states], lengths)


def _paths_from_summaries(size: int, blocks: pa.Array) -> _Paths:
    step_scores, segment_counts = (
        field.flatten().to_numpy().reshape(-1, size, size)
        for field in blocks.flatten().flatten()[1:]
    )
    lengths = blocks.value_lengths().to_numpy()
    scores, states = _best_paths(step_scores.__getitem__, lengths, size)
    entries = _lag_within_blocks(states, np.arange(size)[:, None], lengths)
    return _Paths(
        scores,
        states,
        segment_counts[np.arange(len(states))[:, None, None], entries, states],
        lengths,
    )


def decode(
    blocks: DataFrame,
    sequence_col: str,
    model: HiddenMarkovModel,
    summaries_per_block: int = SUMMARIES_PER_BLOCK,
) -> DataFrame:
    """Add ``labels`` to rows with ``sequence_col``, ``block`` (the sort key) and a non-empty ``symbols`` array.

    Each label holds a symbol's ``state`` on the most likely path through its whole sequence, and the cumulative
    count of ``segments`` started. Ties resolve to the lower state. ``blocks`` is scanned more than once.
    Regardless of sequence length, a row holds at most about ``summaries_per_block`` block summaries.
    """
    if summaries_per_block < 2:
        raise ValueError("A block must hold at least two summaries")
    find_symbol_paths = partial(_paths_from_symbols, model)
    find_summary_paths = partial(_paths_from_summaries, len(model.transitions))

    @F.arrow_udf(
        "array<struct<block: bigint, entry: tinyint, exit: tinyint, opened_before: bigint>>"
    )
    def resolve_child_boundaries(
        summary_lists: pa.Array, *boundary_cols: pa.Array
    ) -> pa.Array:
        paths, (entries, exits, segment_offsets) = find_summary_paths(summary_lists), (
            col.to_numpy() for col in boundary_cols
        )
        states, segments = paths.follow(entries, exits, segment_offsets)
        boundaries = struct_array(
            block=summary_lists.flatten().field("block"),
            entry=_lag_within_blocks(states, entries, paths.lengths),
            exit=states,
            opened_before=_lag_within_blocks(segments, segment_offsets, paths.lengths),
        )
        return list_array(boundaries, paths.lengths)

    @F.arrow_udf("array<struct<state: tinyint, segments: bigint>>")
    def label_symbols(symbol_lists: pa.Array, *boundary_cols: pa.Array) -> pa.Array:
        paths = find_symbol_paths(symbol_lists)
        states, segments = paths.follow(*(col.to_numpy() for col in boundary_cols))
        return list_array(struct_array(state=states, segments=segments), paths.lengths)

    def with_boundaries(
        level: DataFrame, steps_col: str, find_paths: Callable[[pa.Array], _Paths]
    ) -> DataFrame:
        @F.arrow_udf("struct<scores: array<double>, opened: array<bigint>>")
        def summarize(step_lists: pa.Array) -> pa.Array:
            return find_paths(step_lists).summaries()

        multi_block_rows = matching(
            level,
            level.groupBy(sequence_col)
            .count()
            .filter("count > 1")
            .select(sequence_col),
        )
        summaries = multi_block_rows.select(
            sequence_col, "block", summarize(steps_col).alias("summary")
        )
        sorted_summaries = F.sort_array(
            F.collect_list(F.struct("block", "summary.scores", "summary.opened"))
        )
        parent_level = summaries.groupBy(
            sequence_col, F.expr(f"block div {summaries_per_block}")
        ).agg(sorted_summaries)
        parent_level = materialize(
            parent_level.toDF(sequence_col, "block", "summaries"), "block-summaries"
        )
        if parent_level.isEmpty():
            return level.withColumns(
                {name: F.lit(value) for name, value in _SINGLE_BLOCK_DEFAULTS.items()}
            )
        parent_level = with_boundaries(parent_level, "summaries", find_summary_paths)
        boundaries = parent_level.select(
            sequence_col,
            F.inline(resolve_child_boundaries("summaries", *_SINGLE_BLOCK_DEFAULTS)),
        )
        return lookup(
            level, boundaries, sequence_col, "block", defaults=_SINGLE_BLOCK_DEFAULTS
        )

    resolved_blocks = with_boundaries(blocks, "symbols", find_symbol_paths)
    return resolved_blocks.withColumn(
        "labels", label_symbols("symbols", *_SINGLE_BLOCK_DEFAULTS)
    ).drop(*_SINGLE_BLOCK_DEFAULTS)
