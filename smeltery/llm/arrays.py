"""NumPy building blocks for tasks: hashing, key lookup, and lists of uneven length laid end to end."""

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator: its increment, then the shift and multiplier of each round.
_INCREMENT = 0x9E3779B97F4A7C15
_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def hash64(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each integer. Different integers never share one."""
    mixed = values.astype(np.uint64)
    mixed += _INCREMENT
    for shift, multiplier in _ROUNDS:
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash64_scalar(value: int) -> int:
    """:func:`mix` for a single Python integer."""
    value = (value + _INCREMENT) % 2**64
    for shift, multiplier in _ROUNDS:
        value = (value ^ value >> shift) * multiplier % 2**64
    return value ^ value >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each list starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element, the number of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each list, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any column differs from the position before, 0 included."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lockstep_schedule(lengths: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """A schedule for walking many sequences at once.

    Returns the sequences, longest first, and for each step the elements that those still running are at.
    The running sequences are thus always a prefix of that order.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return order, [starts[:count] + step for step, count in enumerate(running)]


class KeyIndex:
    """Finds many 64-bit keys at once among fixed, distinct ones: a hash table with linear probing."""

    def __init__(self, keys: np.ndarray):
        self._bits = len(keys).bit_length() + 2
        self._keys = np.append(keys, 0)
        homes = self._homes(keys)
        order = np.argsort(homes)
        rank = np.arange(len(keys))
        slots = np.maximum.accumulate(homes[order] - rank) + rank
        self._positions = np.full(slots.max(initial=2**self._bits) + 2, -1, np.int32)
        self._positions[slots] = order

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _INCREMENT >> 64 - self._bits).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1. A default appended to an array of values therefore serves the misses."""
        slots = self._homes(keys)
        found = self._positions[slots].astype(np.int64)
        pending = np.flatnonzero((self._keys[found] != keys) & (found >= 0))
        distance = 1
        while pending.size:
            found[pending] = probed = self._positions[slots[pending] + distance]
            pending = pending[(self._keys[probed] != keys[pending]) & (probed >= 0)]
            distance = distance + 1
        return found
