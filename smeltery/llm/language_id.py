"""Word-level language identification with support for code-switched text.

A conditional random field (CRF) scores each word from its affixes, byte n-grams and lexicon memberships, with
learned transition weights between adjacent words. Only document-level labels are required: the CRF is trained on
synthetic sequences built by concatenating segments of different documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    KeyIndex,
    list_array,
    hash64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    struct_array,
)
from smeltery.llm.batches import release_memory, make_text_udf, text_chunk_slices
from smeltery.llm.crf import LinearChainCRF, fit_crf
from smeltery.llm.fitting import SparseRows, collect_labelled_sample
from smeltery.llm.words import (
    LETTERS,
    Words,
    from_utf8_buffer,
    find_words,
    to_utf8_buffer,
)

UNDETERMINED = "und"
# Maximum words per CRF sequence. Longer texts are split into consecutive sequences.
CHAIN_WORDS = 512

_RESULT_TYPE = "struct<lang: string, score: double, spans: array<struct<lang: string, start: bigint, end: bigint>>>"
_FEATURE_BITS = 18
_AFFIX_SIZES = (1, 2, 3, 4)
_GRAM_SIZES = (2, 3, 4)
_MIN_DOC_FREQUENCY = 3
_TRAINING_CHAINS = 2000
_STRETCHES_PER_CHAIN = 3
_LONGEST_STRETCH = 24


def _deduplicate_words(words: Words) -> tuple[Words, np.ndarray]:
    """Return the unique words and their inverse indices, so features are computed once per unique word."""
    encoded = pa.array(words.hashes()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    unique_positions = np.empty(len(encoded.dictionary), np.int64)
    unique_positions[word_ids] = np.arange(len(word_ids))
    return words.take(unique_positions), word_ids


def _lowercase_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts, preserving character offsets. Texts with no letters become null."""
    return pc.if_else(
        pc.match_substring_regex(texts, r"\pL"), pc.utf8_lower(texts), None
    )


class Lexicons:
    """Per-language sets of words that meet the minimum document frequency."""

    def __init__(self, hashes: np.ndarray, languages: np.ndarray):
        keys, key_indices = np.unique(hashes, return_inverse=True)
        self._index = KeyIndex(keys)
        self._memberships = np.zeros(len(keys) + 1, np.uint64)
        np.add.at(self._memberships, key_indices, hash64(languages))

    def memberships(self, hashes: np.ndarray) -> np.ndarray:
        """Return, for each word, a hash of the set of lexicons that contain it."""
        return self._memberships[self._index.find(hashes)]


def _extract_features(words: Words, lexicons: Lexicons) -> SparseRows:
    hashes = words.hashes()
    word_ids = np.arange(len(words))
    ends = words.starts + words.lengths
    templates = [
        (word_ids, hashes.view(np.uint64)),
        (word_ids, lexicons.memberships(hashes)),
    ]
    for size in (np.minimum(words.lengths, size) for size in _AFFIX_SIZES):
        templates += [
            (word_ids, words.read(words.starts, size)),
            (word_ids, words.read(ends - size, size)),
        ]
    for size in _GRAM_SIZES:
        ngram_counts = np.maximum(words.lengths - size + 1, 0)
        templates.append(
            (
                parent_indices(ngram_counts),
                words.read(concat_ranges(words.starts, ngram_counts), size),
            )
        )
    multipliers = hash64(np.arange(len(templates))) | 1
    columns = [
        values * multiplier >> 64 - _FEATURE_BITS
        for (_, values), multiplier in zip(templates, multipliers)
    ]
    rows = np.concatenate([row_indices for row_indices, _ in templates])
    shape = (len(words), 2**_FEATURE_BITS)
    return SparseRows(
        rows,
        np.concatenate(columns).view(np.int64),
        np.broadcast_to(1.0, len(rows)),
        shape,
    )


@dataclass(frozen=True)
class LanguageTagger:
    languages: tuple[str, ...]
    lexicons: Lexicons
    field: LinearChainCRF

    def identify(self, text: Column | str) -> Column:
        """Identify the language of the full text, returning a struct of ``lang``, ``score`` and ``spans``.

        ``lang`` is the language with the highest expected fraction of words, and ``score`` is that fraction. Ties
        are broken alphabetically. ``spans`` lists single-language spans as zero-based, end-exclusive character
        offsets. Null texts and texts with no letters return ``und`` with score 0 and no spans, as do all texts if
        the model has no languages. The result depends only on the text, so duplicate rows get identical results.
        """
        return make_text_udf(
            self.tag, _RESULT_TYPE, 2**23 // max(4, len(self.languages))
        )(F.make_valid_utf8(text))

    def tag(self, texts: pa.Array) -> pa.Array:
        lowercased = (
            _lowercase_texts(texts)
            if self.languages
            else pa.nulls(len(texts), pa.string())
        )
        words, word_counts = find_words(lowercased, LETTERS)
        unique_words, word_ids = _deduplicate_words(words)
        chain_counts = -(-word_counts // CHAIN_WORDS)
        chain_lengths = np.minimum(
            np.repeat(word_counts, chain_counts)
            - CHAIN_WORDS * concat_ranges(0, chain_counts),
            CHAIN_WORDS,
        )
        marginals = self.field.marginals(
            _extract_features(unique_words, self.lexicons), word_ids, chain_lengths
        )
        text_indices = parent_indices(word_counts)
        scores = np.stack(
            [np.bincount(text_indices, column, len(texts)) for column in marginals.T]
        ) / np.maximum(word_counts, 1)
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        return struct_array(
            lang=lang_codes.take(
                np.where(word_counts > 0, scores.argmax(axis=0), len(self.languages))
            ),
            score=np.minimum(scores.max(axis=0), 1.0),
            spans=_build_language_spans(
                lowercased, words, text_indices, marginals.argmax(axis=1), lang_codes
            ),
        )


def _build_language_spans(
    texts: pa.Array,
    words: Words,
    text_indices: np.ndarray,
    labels: np.ndarray,
    lang_codes: pa.Array,
) -> pa.Array:
    data, offsets = to_utf8_buffer(texts)
    continuation_offsets = np.flatnonzero(data >> 6 == 2)
    first_words = run_starts(text_indices, labels)
    last_words = np.append(first_words, len(labels))[1:] - 1
    byte_offsets = np.stack(
        [
            offsets[text_indices[first_words]],
            words.starts[first_words],
            words.starts[last_words] + words.lengths[last_words],
        ]
    )
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    spans = struct_array(
        lang=lang_codes.take(labels[first_words]),
        start=starts - text_starts,
        end=ends - text_starts,
    )
    return list_array(
        spans, np.bincount(text_indices[first_words], minlength=len(texts))
    )


def train_tagger(
    docs: DataFrame, sample_rows: int = 2_000, sample_bytes: int = 8 * 2**20
) -> LanguageTagger:
    """Train a tagger on a sample of at most ``sample_rows`` texts and ``sample_bytes`` total bytes.

    The sample is balanced across languages. Rows with a null ``doc_id``, ``text`` or ``lang``, or with no letters
    in the text, are excluded. Duplicate rows count once, and other columns are ignored.
    """
    sample = collect_labelled_sample(
        docs, docs.select("doc_id", "lang").dropna(), sample_rows, sample_bytes
    )
    tagger = fit_tagger(
        sample["text"].combine_chunks(), sample["lang"].combine_chunks()
    )
    del sample
    release_memory()
    return tagger


def _count_words(texts: pa.Array, labels: np.ndarray) -> tuple[Lexicons, np.ndarray]:
    """Return the lexicons and each text's word count, tokenizing one chunk at a time to limit memory use."""
    entries = np.empty((3, 0), np.int64)
    word_counts = []
    for chunk in text_chunk_slices(texts):
        words, chunk_word_counts = find_words(_lowercase_texts(texts[chunk]), LETTERS)
        hashes = words.hashes()
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        text_indices = parent_indices(chunk_word_counts)[order]
        first_occurrences = run_starts(hashes, text_indices)
        entries = np.hstack(
            [
                entries,
                [
                    hashes[first_occurrences],
                    labels[chunk][text_indices[first_occurrences]],
                    np.ones_like(first_occurrences),
                ],
            ]
        )
        entries = entries[:, np.lexsort(entries[:2])]
        group_starts = run_starts(*entries[:2])
        entries = np.vstack(
            [entries[:2, group_starts], np.add.reduceat(entries[2], group_starts)]
        )
        word_counts.append(chunk_word_counts)
    hashes, languages, doc_frequencies = entries
    is_frequent = doc_frequencies >= _MIN_DOC_FREQUENCY
    return Lexicons(hashes[is_frequent], languages[is_frequent]), np.concatenate(
        word_counts
    )


def _words_at(texts: pa.Array, positions: np.ndarray) -> Words:
    """Copy the words at the given corpus-wide positions into a compact buffer, without retaining the full texts."""
    unique_positions, inverse_indices = np.unique(positions, return_inverse=True)
    word_chunks, word_offset = [], 0
    for chunk in text_chunk_slices(texts):
        words, _ = find_words(_lowercase_texts(texts[chunk]), LETTERS)
        selected = words.take(
            unique_positions[
                (unique_positions >= word_offset)
                & (unique_positions < word_offset + len(words))
            ]
            - word_offset
        )
        word_chunks.append(
            from_utf8_buffer(
                selected.data[concat_ranges(selected.starts, selected.lengths)],
                lengths_to_offsets(selected.lengths),
            )
        )
        word_offset += len(words)
    data, offsets = to_utf8_buffer(pa.concat_arrays(word_chunks))
    return Words(np.pad(data, (0, 8)), offsets[:-1], np.diff(offsets)).take(
        inverse_indices
    )


def fit_tagger(texts: pa.Array, langs: pa.Array) -> LanguageTagger:
    has_letter = pc.match_substring_regex(texts, r"\pL")
    languages, labels = np.unique(
        langs.filter(has_letter).to_pylist(), return_inverse=True
    )
    texts = texts.filter(has_letter)
    lexicons, word_counts = _count_words(texts, labels)
    if not languages.size:
        return LanguageTagger(
            (),
            lexicons,
            LinearChainCRF(np.zeros((1, 2**_FEATURE_BITS)), np.zeros((1, 1))),
        )

    rng = np.random.default_rng(0)
    sampling_probs = 1 / np.bincount(labels)[labels] / len(languages)
    text_indices = rng.choice(
        len(word_counts), _TRAINING_CHAINS * _STRETCHES_PER_CHAIN, p=sampling_probs
    )
    segment_lengths = np.minimum(
        rng.integers(1, _LONGEST_STRETCH + 1, len(text_indices)),
        word_counts[text_indices],
    )
    segment_starts = lengths_to_offsets(word_counts)[text_indices] + rng.integers(
        word_counts[text_indices] - segment_lengths + 1
    )
    unique_words, word_ids = _deduplicate_words(
        _words_at(texts, concat_ranges(segment_starts, segment_lengths))
    )
    chain_lengths = segment_lengths.reshape(_TRAINING_CHAINS, -1).sum(axis=1)
    crf = fit_crf(
        _extract_features(unique_words, lexicons),
        word_ids,
        chain_lengths,
        np.repeat(labels[text_indices], segment_lengths),
        len(languages),
    )
    return LanguageTagger(tuple(languages.tolist()), lexicons, crf)
