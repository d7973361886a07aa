"""MinHash signatures over word shingles, with a sequential Bayesian test to prune candidate pairs within a task."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from smeltery.llm.arrays import hash64, lengths_to_offsets, concat_ranges, struct_array
from smeltery.llm.words import find_words

SKETCH_TYPE = "struct<n_shingles: bigint, fingerprint: binary, signature: binary>"
ANY_BAND = -1


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for near-duplicate detection, with a configurable threshold and false negative rate.

    Two texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least
    ``threshold``. Texts are ASCII-lowercased and split on whitespace. A text shorter than a shingle forms one shingle.

    The false negative budget, ``miss_probability``, is split evenly between LSH banding and Bayesian pruning.
    Banding uses the widest bands within budget for a pair exactly at the threshold. Signatures are then compared
    ``batch_size`` values at a time, and a pair is pruned once its posterior probability of meeting the threshold
    falls below the per-batch budget.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    hashes: int = 256
    batch_size: int = 32

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.hashes % self.batch_size
        ):
            raise ValueError(
                "Shingles need a word, the threshold must lie in (0, 1], and batches must be whole"
            )
        if self.banding_miss(1) > self.miss_probability / 2:
            raise ValueError("That threshold and miss probability need more hashes")

    def banding_miss(self, width: int) -> float:
        """Return the probability that a pair exactly at the threshold matches in no band of ``width`` values."""
        return (1 - self.threshold**width) ** (self.hashes // width)

    @cached_property
    def band_width(self) -> int:
        widths = range(1, self.hashes + 1)
        return max(
            width
            for width in widths
            if self.banding_miss(width) <= self.miss_probability / 2
        )

    @property
    def bands(self) -> int:
        return self.hashes // self.band_width

    @property
    def value_type(self) -> np.dtype:
        """The signature dtype. Values are truncated to their low bytes, and collisions can only add candidates."""
        return np.dtype(
            "u1" if self.band_width >= 6 else "<u2" if self.band_width >= 3 else "<u4"
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative match count a pair needs after each batch to avoid being pruned.

        Under a uniform prior, the posterior similarity after m matches in n values is Beta(m + 1, n - m + 1).
        P(similarity >= t) equals the probability of at most m successes in n + 1 trials with success probability t.
        """
        batch_budget = self.miss_probability / 2 * self.batch_size / self.hashes
        t = self.threshold
        min_matches = []
        for n in range(self.batch_size, self.hashes + 1, self.batch_size):
            posteriors = accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches.append(
                sum(posterior < batch_budget for posterior in posteriors)
            )
        return min_matches

    def _shingle_sets(
        self, word_ids: np.ndarray, word_counts: np.ndarray, combine: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, unique shingles as a flat array and offsets. ``combine`` appends one word id."""
        pad_length = self.shingle_words - 1
        padded = np.insert(word_ids, np.repeat(np.cumsum(word_counts), pad_length), 0)
        shingles = padded[: len(padded) - pad_length]
        for step in range(1, self.shingle_words):
            shingles = combine(shingles, padded[step : step + len(shingles)])
        shingle_counts = np.maximum(
            word_counts - pad_length, np.minimum(word_counts, 1)
        )
        shingles = shingles[
            concat_ranges(
                lengths_to_offsets(word_counts + pad_length)[:-1], shingle_counts
            )
        ]
        offsets = lengths_to_offsets(shingle_counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        unique_positions = np.flatnonzero(is_first[:-1])
        return shingles[unique_positions], np.searchsorted(unique_positions, offsets)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
        words, word_counts = find_words(pc.ascii_lower(texts))
        shingles, offsets = self._shingle_sets(
            words.hashes(), word_counts, lambda a, b: hash64(a).view(np.int64) + b
        )
        shingle_counts = np.diff(offsets)
        values = shingles.astype(np.uint32) | 1
        starts = offsets[:-1][shingle_counts > 0]
        min_hashes = np.empty((self.hashes, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for multiplier, row in zip(
            hash64(np.arange(self.hashes)).astype(np.uint32) | 1, min_hashes
        ):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(texts), self.hashes), self.value_type)
        signatures[shingle_counts > 0] = (min_hashes.T >> 1).astype(self.value_type)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[start:stop].tobytes())
            for start, stop in pairwise(offsets)
        ]
        return struct_array(
            n_shingles=shingle_counts,
            fingerprint=pa.array(fingerprints, pa.binary()),
            signature=pa.array([row.tobytes() for row in signatures], pa.binary()),
        )

    def exact_test(self, texts: pa.Array) -> Callable[[int, int], bool]:
        """Return a predicate that checks whether two texts, given by index, meet the Jaccard threshold.

        The comparison is exact: it uses the full shingle sets without hashing.
        """
        words, word_counts = find_words(pc.ascii_lower(texts))
        shingles, offsets = self._shingle_sets(
            words.exact_ids() + 1,
            word_counts,
            lambda a, b: np.unique(a << 32 | b, return_inverse=True)[1],
        )
        shingle_sets = np.split(shingles, offsets[1:-1])
        in_left = np.zeros(shingles.max(initial=0) + 1, bool)
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )

        def are_similar(left: int, right: int) -> bool:
            in_left[shingle_sets[left]] = True
            n_shared = np.count_nonzero(in_left[shingle_sets[right]])
            in_left[shingle_sets[left]] = False
            return (
                n_shared * denominator
                >= (len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared)
                * numerator
            )

        return are_similar

    def survivors(
        self, rows: pa.RecordBatch, groups: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row index pairs within a ``tile`` that share a band and pass the Bayesian test.

        Pairs in the same group are skipped, and the caller may merge ``groups`` in place between iterations. A pair
        is emitted only in the tile of its first matching ``band``, unless that column is ``ANY_BAND``.
        """
        tiles, bands, shingle_counts = (
            rows[name].to_numpy() for name in ("tile", "band", "n_shingles")
        )
        signatures = np.frombuffer(
            b"".join(rows["signature"].to_pylist()), self.value_type
        ).reshape(len(rows), -1)
        signature_batches = [
            batch.copy() for batch in np.hsplit(signatures, len(self.least_matches))
        ]
        banded = signatures[:, : self.bands * self.band_width].reshape(
            len(rows), self.bands, -1
        )
        band_keys = banded @ hash64(np.arange(self.band_width))
        remaining_in_tile = (
            np.searchsorted(tiles, tiles, side="right") - np.arange(len(rows)) - 1
        )
        for offset in range(1, remaining_in_tile.max() + 1):
            left = np.flatnonzero(
                (remaining_in_tile[:-offset] >= offset)
                & (groups[:-offset] != groups[offset:])
            )
            left_sizes = shingle_counts[left]
            right_sizes = shingle_counts[left + offset]
            left = left[
                np.minimum(left_sizes, right_sizes) + 1
                > self.threshold * np.maximum(left_sizes, right_sizes)
            ]
            matches = np.zeros(len(left), np.int64)
            for batch, min_matches in zip(signature_batches, self.least_matches):
                if not left.size:
                    break
                matches += np.count_nonzero(
                    batch.take(left, 0) == batch.take(left + offset, 0), axis=1
                )
                left = left[matches >= min_matches]
                matches = matches[matches >= min_matches]
            if left.size:
                band_matches = band_keys[left] == band_keys[left + offset]
                left = left[
                    band_matches.any(axis=1)
                    & (
                        (bands[left] == ANY_BAND)
                        | (bands[left] == band_matches.argmax(axis=1))
                    )
                ]
                yield left, left + offset
