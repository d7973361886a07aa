"""Vectorized word tokenization and hashing that operate directly on UTF-8 bytes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from smeltery.llm.arrays import hash64, lengths_to_offsets, concat_ranges

# Lookup tables of word characters, with one flag per byte value. All non-ASCII characters count as letters.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
LETTERS = bytes(byte > 127 or chr(byte) in string.ascii_letters for byte in range(256))
PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))

_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Null text is treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``. The inverse of :func:`to_utf8_buffer`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


@dataclass(frozen=True)
class Words:
    """Words stored as spans of ``data``, which ends with eight bytes of padding."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def take(self, indices: np.ndarray) -> "Words":
        return Words(self.data, self.starts[indices], self.lengths[indices])

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to the first eight bytes of each given span of ``data`` as a little-endian integer."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return windows[starts] & _LOW_BYTES[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = hash64(self.read(self.starts, self.lengths)) + self.lengths.view(
            np.uint64
        )
        long_indices = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = self.read(
            self.starts[word_indices] + chunk_offsets,
            self.lengths[word_indices] - chunk_offsets,
        )
        np.add.at(
            hashes, word_indices, hash64(hash64(chunks) + chunk_offsets.view(np.uint64))
        )
        return hashes.view(np.int64)

    def exact_ids(self) -> np.ndarray:
        """Dictionary-encode the words as dense, collision-free integer IDs."""
        word_array = from_utf8_buffer(
            self.data[concat_ranges(self.starts, self.lengths)],
            lengths_to_offsets(self.lengths),
        )
        return word_array.dictionary_encode().indices.to_numpy().astype(np.int64)


def find_words(
    texts: pa.Array, alphabet: bytes = NOT_SPACE
) -> tuple[Words, np.ndarray]:
    """Return the words (maximal runs of ``alphabet`` bytes) in order, and the word count per text."""
    data, offsets = to_utf8_buffer(texts)
    is_word_byte = np.frombuffer(data.tobytes().translate(alphabet), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    return Words(np.pad(data, (0, 8)), starts, inclusive_ends + 1 - starts), np.diff(
        np.searchsorted(starts, offsets)
    )
