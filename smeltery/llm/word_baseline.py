"""A unigram baseline with add-one (Laplace) smoothing for evaluating language models."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import list_array, parent_indices, struct_array
from smeltery.llm.batches import make_text_udf
from smeltery.llm.key_tables import (
    BROADCAST_KEYS,
    add_rare_weights,
    count_keys,
    collect_frequent_keys,
)
from smeltery.llm.words import find_words
from smeltery.session import materialize

_END_KEY = 0


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes, with an end-of-text key after each text, and the token count per text."""
    words, counts = find_words(pc.ascii_lower(texts))
    return np.insert(words.hashes(), np.cumsum(counts), _END_KEY), counts + 1


def baseline_scores(
    docs: DataFrame, train_docs: DataFrame, broadcast_words: int = BROADCAST_KEYS
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` (log10) per row of ``docs``.

    Tokens are ASCII-lowercased, whitespace-delimited words plus an end-of-text token, identified by a 64-bit hash.
    Null text is treated as empty. Duplicate rows are counted and scored separately, regardless of their IDs.
    """
    counts = materialize(
        count_keys(train_docs, lambda texts: _tokenize(texts)[:1]), "word-counts"
    )
    total_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    word_weights = counts.withColumn("weight", F.log10(F.col("count") + 1))
    frequent_keys, weights = collect_frequent_keys(
        word_weights, "weight", broadcast_words
    )

    def score_frequent_words(texts: pa.Array) -> pa.Array:
        keys, token_counts = _tokenize(texts)
        key_indices = frequent_keys.find(keys)
        doc_indices = parent_indices(token_counts)
        miss_counts = np.bincount(doc_indices[key_indices < 0], minlength=len(texts))
        return struct_array(
            n_tokens=token_counts,
            frequent_hits=token_counts - miss_counts,
            score=np.bincount(doc_indices, weights[key_indices], len(texts)),
            rare_keys=list_array(keys[key_indices < 0], miss_counts),
        )

    score_schema = "struct<n_tokens: bigint, frequent_hits: bigint, score: double, rare_keys: array<bigint>>"
    return add_rare_weights(
        docs, make_text_udf(score_frequent_words, score_schema)("text"), word_weights
    ).select(
        "doc_id",
        "n_tokens",
        (F.col("frequent_hits") + F.col("rare_hits")).alias("n_known"),
        F.lit(total_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("score")
            - F.col("n_tokens") * math.log10(total_tokens + vocab_size + 1)
        ).alias("base_score"),
    )
