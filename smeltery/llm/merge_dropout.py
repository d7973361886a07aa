"""SentencePiece byte-pair encoding (BPE) with seeded merge dropout and lossless decoding.

The encoder keeps a priority queue of candidate merges between adjacent symbols, ordered by highest score, then
leftmost position. With dropout, a candidate is skipped if the hash of the seed, row key, position and piece id
falls below the dropout rate. The result is one of many valid segmentations, and is deterministic across runs
and partitionings.
"""

import heapq
import os
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    KeyIndex,
    list_array,
    hash64,
    hash64_scalar,
    lengths_to_offsets,
)
from smeltery.llm.batches import chunk_slices, make_text_udf, text_chunk_slices
from smeltery.llm.words import from_utf8_buffer, to_utf8_buffer

DEFAULT_MODEL = "piece_bpe_32k.model"

# A queue entry packs three fields of this width into one integer: rank, position and piece id. Lowest merges first.
_FIELD_BITS = 21
_FIELD_MASK = 2**_FIELD_BITS - 1
_NO_MERGE = 2**62
_TOMBSTONE = -1
# Runs up to this length use vectorized merging in a matrix of about _MATRIX_CELLS cells. Longer runs each use a heap.
_MAX_MATRIX_RUN_LENGTH = 40
_MATRIX_CELLS = 2**16
_IDS_PER_BATCH = 2**17


class Vocabulary:
    """A BPE vocabulary with precomputed merge tables. Keys of ``pieces`` use literal spaces rather than U+2581."""

    def __init__(
        self, pieces: dict[str, int], scores: list[float], byte_ids: list[int]
    ):
        self._unknown = len(scores)
        self._byte_ids = np.array(byte_ids)
        bytes_by_id = {piece_id: piece.encode() for piece, piece_id in pieces.items()}
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        self._spellings = pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in range(self._unknown + 1)]
        )
        id_by_code_point = {
            ord(piece): piece_id
            for piece, piece_id in pieces.items()
            if len(piece) == 1
        }
        self._character_ids = np.full(max(id_by_code_point) + 2, self._unknown)
        self._character_ids[list(id_by_code_point)] = list(id_by_code_point.values())

        ranks = np.unique(np.negative(scores), return_inverse=True)[1].tolist()
        entries = {pair: _NO_MERGE for piece in pieces for pair in pairwise(piece)}
        for piece, piece_id in pieces.items():
            for split in range(1, len(piece)):
                if piece[:split] in pieces and piece[split:] in pieces:
                    entries[piece[:split], piece[split:]] = (
                        ranks[piece_id] << 2 * _FIELD_BITS | piece_id
                    )
        pairs = [
            (left, right)
            for left, right in entries
            if left in pieces and right in pieces
        ]
        self._pair_keys = np.array(
            [pieces[left] << _FIELD_BITS | pieces[right] for left, right in pairs],
            np.int64,
        )
        self._pairs = KeyIndex(self._pair_keys)
        self._entries = np.array([*map(entries.get, pairs), _NO_MERGE])

    @cached_property
    def _merges(self) -> dict[int, int]:
        return {
            key: entry
            for key, entry in zip(self._pair_keys.tolist(), self._entries.tolist())
            if entry < _NO_MERGE
        }

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        ids, counts = self._segment(
            _with_leading_space(texts), keys, int(dropout * 2**63)
        )
        return pc.if_else(
            texts.is_valid(), list_array(ids.astype(np.int32), counts), None
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Count tokens without dropout. Pieces never cross word boundaries, so each unique word is encoded once."""
        data, offsets = to_utf8_buffer(_with_leading_space(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_utf8_buffer(data, boundaries).dictionary_encode()
        unique_words = words.dictionary.cast(pa.large_string())
        keys = np.zeros(len(unique_words), np.int64)
        counts = np.concatenate(
            [
                self._segment(unique_words[chunk], keys[chunk], 0)[1]
                for chunk in text_chunk_slices(unique_words)
            ]
        )
        return pa.array(
            np.diff(
                lengths_to_offsets(counts[words.indices.to_numpy()])[
                    np.searchsorted(boundaries, offsets)
                ]
            )
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        piece_bytes = self._spellings.take(
            np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        )
        joined = pc.binary_join(
            list_array(piece_bytes, id_lists.value_lengths().fill_null(0).to_numpy()),
            b"",
        )
        texts = pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, ""),
            joined,
        )
        return pc.if_else(id_lists.is_valid(), texts, None)

    def _segment(
        self, texts: pa.Array, keys: np.ndarray, dropout_threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count per text.

        Two characters can only merge if they are adjacent in some piece. Texts are split between all other
        character pairs into short runs, each with its own merge queue.
        """
        text_lengths = pc.utf8_length(texts).to_numpy()
        offsets = lengths_to_offsets(text_lengths)
        code_points = np.frombuffer(
            to_utf8_buffer(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        symbols = self._character_ids.take(code_points, mode="clip")
        salts = np.repeat(keys - (offsets[:-1] << _FIELD_BITS), text_lengths) + (
            np.arange(len(code_points)) << _FIELD_BITS
        )
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            self._pairs.find(symbols[:-1] << _FIELD_BITS | symbols[1:]) < 0
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        run_lengths = np.diff(boundaries)
        for length in range(
            2, min(run_lengths.max(initial=0), _MAX_MATRIX_RUN_LENGTH) + 1
        ):
            starts = boundaries[:-1][run_lengths == length]
            batch_size = _MATRIX_CELLS // length
            for batch_start in range(0, len(starts), batch_size):
                positions = (
                    np.arange(length)[:, None]
                    + starts[batch_start : batch_start + batch_size]
                )
                symbols[positions] = self._merge_side_by_side(
                    symbols[positions], salts[positions].ravel(), dropout_threshold
                )
        for run_index in np.flatnonzero(run_lengths > _MAX_MATRIX_RUN_LENGTH):
            run = slice(boundaries[run_index], boundaries[run_index + 1])
            symbols[run] = self._merge_on_heap(
                symbols[run].tolist(), int(salts[run.start]), dropout_threshold
            )
        return self._with_byte_fallback(symbols, code_points, offsets)

    def _merge_side_by_side(
        self, runs: np.ndarray, salts: np.ndarray, dropout_threshold: int
    ) -> np.ndarray:
        """Apply vectorized merges to equal-length runs (one per column), taking one candidate per run at each step."""
        n_runs = runs.shape[1]
        symbols = np.append(runs, np.full(n_runs, self._unknown))
        positions = np.arange(len(symbols))
        prev_pos = np.roll(positions, n_runs)
        next_pos = positions + n_runs
        candidates = np.full(len(symbols), _NO_MERGE)

        def update_candidates(left: np.ndarray, right: np.ndarray) -> None:
            pair_indices = self._pairs.find(
                symbols[left] << _FIELD_BITS | symbols[right]
            )
            candidates[left] = self._entries[pair_indices] | left << _FIELD_BITS

        update_candidates(positions[: -2 * n_runs], positions[n_runs:-n_runs])
        while (best := candidates.reshape(-1, n_runs).min(axis=0)).min() < _NO_MERGE:
            best = best[best < _NO_MERGE]
            left = best >> _FIELD_BITS & _FIELD_MASK
            candidates[left] = _NO_MERGE
            best = best[
                hash64(salts[left] + (best & _FIELD_MASK)) >> 1 >= dropout_threshold
            ]
            left = best >> _FIELD_BITS & _FIELD_MASK
            right = next_pos[left]
            successor = next_pos[right]
            symbols[left], symbols[right], candidates[right] = (
                best & _FIELD_MASK,
                _TOMBSTONE,
                _NO_MERGE,
            )
            next_pos[left], prev_pos[successor] = successor, left
            update_candidates(
                np.append(prev_pos[left], left), np.append(left, successor)
            )
        return symbols[:-n_runs].reshape(runs.shape)

    def _merge_on_heap(
        self, run: list[int], salt: int, dropout_threshold: int
    ) -> list[int]:
        """Apply merges to a single run of any length using a min-heap, in O(n log n)."""
        symbols, candidates = [*run, self._unknown], []
        prev_pos = list(range(-1, len(run)))
        next_pos = list(range(1, len(run) + 2))

        def push_candidate(left: int, right: int) -> None:
            pair_key = symbols[left] << _FIELD_BITS | symbols[right]
            if (entry := self._merges.get(pair_key)) is not None:
                heapq.heappush(
                    candidates,
                    (entry >> 2 * _FIELD_BITS, left, entry & _FIELD_MASK, pair_key),
                )

        for left in range(len(run) - 1):
            push_candidate(left, left + 1)
        while candidates:
            _, left, piece_id, pair_key = heapq.heappop(candidates)
            right = next_pos[left]
            is_current = pair_key == symbols[left] << _FIELD_BITS | symbols[right]
            if (
                is_current
                and hash64_scalar(salt + (left << _FIELD_BITS) + piece_id) >> 1
                >= dropout_threshold
            ):
                successor = next_pos[right]
                symbols[left], symbols[right], next_pos[left], prev_pos[successor] = (
                    piece_id,
                    _TOMBSTONE,
                    successor,
                    left,
                )
                push_candidate(prev_pos[left], left)
                push_candidate(left, successor)
        return symbols[:-1]

    def _with_byte_fallback(
        self, symbols: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Remove the tombstones left by merges and encode unknown characters as UTF-8 byte tokens."""
        live_positions = np.flatnonzero(symbols != _TOMBSTONE)
        is_unknown = symbols[live_positions] == self._unknown
        unknown_code_points = code_points[live_positions[is_unknown]]
        ids_per_symbol = np.ones(len(live_positions), np.int64)
        ids_per_symbol[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown_code_points, side="right"
        )
        ids = np.repeat(symbols[live_positions], ids_per_symbol)
        fallback_bytes = np.frombuffer(
            unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self._unknown] = self._byte_ids[fallback_bytes]
        return ids, np.diff(
            lengths_to_offsets(ids_per_symbol)[np.searchsorted(live_positions, offsets)]
        )


def _with_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each non-empty text so that the first word is encoded like any other."""
    texts = texts.cast(pa.string()).fill_null("")
    return pc.binary_join_element_wise(
        pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
    )


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a SentencePiece BPE model, which must use byte fallback and no normalization.

    The file is read on the driver. The path defaults to ``DEFAULT_MODEL`` under ``$TOKENIZER_DIR``.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in ids
        if not any(is_special(piece_id) for is_special in special_checks)
    ]
    pieces = {
        model.id_to_piece(piece_id).replace("▁", " "): piece_id
        for piece_id in normal_ids
    }
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)) or any(
        " " in piece.lstrip(" ") for piece in pieces
    ):
        raise ValueError(
            f"{path} must have byte fallback, and no piece that reaches past the end of a word"
        )
    return Vocabulary(pieces, [model.get_score(piece_id) for piece_id in ids], byte_ids)


def encode(
    text: Column | str,
    key: Column | str,
    vocabulary: Vocabulary,
    dropout: float = 0.1,
    seed: int = 0,
) -> Column:
    """Encode the full text as token ids. Vary ``seed``, e.g. per epoch, to get different segmentations.

    Dropout 0 gives the model's standard segmentation, and dropout 1 gives single characters. A literal "▁"
    is encoded as bytes so that it does not decode to a space. Null text returns null, empty text returns an empty
    array, and invalid UTF-8 becomes U+FFFD. Null keys are allowed. Rows with the same key and text get the same ids.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    encode_udf = make_text_udf(
        lambda texts, keys: vocabulary.encode(texts, keys.to_numpy(), dropout),
        "array<int>",
    )
    return encode_udf(
        F.make_valid_utf8(text), F.xxhash64(F.lit(seed).cast("bigint"), key)
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode any segmentation to text, skipping control, null and out-of-vocabulary ids. Null input returns null."""

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        chunks = chunk_slices(
            id_lists.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
        )
        return pa.concat_arrays(
            [vocabulary.decode(id_lists[chunk]) for chunk in chunks]
        )

    return F.make_valid_utf8(decode_udf(ids).cast("string"))


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count the tokens :func:`encode` would produce without dropout, at much lower cost. Null text returns 0."""
    return make_text_udf(vocabulary.count, "bigint", 2**23)(F.make_valid_utf8(text))
