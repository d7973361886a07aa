"""Text scoring with prediction by partial matching (PPM).

Each byte, followed by an end-of-text symbol, is predicted from the longest context of preceding bytes. If the symbol
is unseen in that context, the model emits an escape and backs off to the next shorter context, excluding the symbols
already considered. Below the empty context, the remaining symbols are uniformly distributed. ASCII is lowercased.

The context trie is a table with one row per edge. A row's ``key`` encodes its path as 9-bit digits: the
context, oldest byte first, then the symbol. Dropping the last digit gives the context, and dropping the first
gives the same symbol in the backoff (next shorter) context.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.arrays import list_array, parent_indices, struct_array
from smeltery.llm.batches import make_text_udf
from smeltery.llm.key_tables import (
    BROADCAST_KEYS,
    add_rare_weights,
    count_keys,
    collect_frequent_keys,
)
from smeltery.llm.words import to_utf8_buffer
from smeltery.operators.joins import lookup
from smeltery.session import materialize

# A byte is encoded as its value plus one. The boundary symbol terminates a text and pads its initial contexts.
_DIGIT_BITS = 9
_BOUNDARY = 257
_ALPHABET_SIZE = 257
_MAX_ORDER = 6
_WINDOW = 2**20


@dataclass(frozen=True)
class EscapeEstimator:
    """Escape estimation parameters: the discount on each observed symbol's count, and the escape pseudo-count."""

    discount: float
    per_symbol: float
    fixed: float

    def count(self, distinct_symbols: Column | int) -> Column | float:
        return distinct_symbols * self.per_symbol + self.fixed


METHOD_A = EscapeEstimator(discount=0.0, per_symbol=0.0, fixed=1.0)
METHOD_C = EscapeEstimator(discount=0.0, per_symbol=1.0, fixed=0.0)
METHOD_D = EscapeEstimator(discount=0.5, per_symbol=0.5, fixed=0.0)


@dataclass(frozen=True)
class ContextTrie:
    """A trained PPM model. ``edges`` is a regular DataFrame that can be saved and reloaded.

    Each edge has a ``key``, a ``count`` and the ``log_prob`` of its symbol when coding starts in its context.
    Every context also has an escape edge, with symbol digit 0 and a null count. Weights are additive deltas:
    a symbol's log probability equals that in the backoff context, plus the ``weight`` of the context's escape edge,
    plus the ``weight`` of the symbol's own edge. Missing edges have weight 0.
    """

    order: int
    edges: DataFrame


def _iter_context_keys(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each symbol's longest-context key and text index, in chunks of at most ``_WINDOW`` symbols."""
    data, offsets = to_utf8_buffer(pc.ascii_lower(texts))
    pad_positions = np.concatenate(
        [np.zeros(order, np.int64), np.repeat(offsets[1:], order + 1)]
    )
    digits = np.insert(data.astype(np.int16) + 1, pad_positions, _BOUNDARY)
    is_symbol = np.ones(len(digits) - order, bool)
    ends = offsets[1:] + (order + 1) * np.arange(1, len(offsets))
    is_symbol[(ends[:, None] - np.arange(1, order + 1)).ravel()] = False
    for start in range(0, len(is_symbol), _WINDOW):
        mask = is_symbol[start : start + _WINDOW]
        keys = np.zeros(len(mask), np.int64)
        for i in range(order + 1):
            keys <<= _DIGIT_BITS
            keys |= digits[start + i : start + i + len(mask)]
        yield keys[mask], parent_indices(
            np.diff(np.clip(ends - start, 0, len(mask)), prepend=0)
        )[mask]


def _key_suffix(n_digits_sql: str) -> Column:
    return F.expr(f"key & ~shiftleft(-1L, {_DIGIT_BITS} * ({n_digits_sql}))")


def train(
    docs: DataFrame, order: int = 4, escape: EscapeEstimator = METHOD_C
) -> ContextTrie:
    """Build a trie of all contexts of up to ``order`` bytes in the ``text`` column, without sampling or pruning.

    Null texts are treated as empty, and duplicate rows are all counted. A context has at most 257 edges and
    is the backoff context of at most 257 others, so these steps have no hot keys.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {_MAX_ORDER}")
    leaves = count_keys(
        docs, lambda texts: (keys for keys, _ in _iter_context_keys(texts, order))
    )
    suffixes = leaves.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(order))))
    counts = suffixes.groupBy(_key_suffix("depth + 1").alias("key"), "depth").agg(
        F.sum("count").alias("count")
    )

    by_context = Window.partitionBy("context")
    stats = counts.selectExpr(
        "*", f"key >> {_DIGIT_BITS} AS context", f"count - {escape.discount}D AS share"
    )
    stats = stats.withColumn("escape", escape.count(F.count("*").over(by_context)))
    stats = materialize(
        stats.withColumn("mass", F.sum("share").over(by_context) + F.col("escape")),
        "context-counts",
    )

    backoff = stats.selectExpr(
        "key AS shorter_key", "share AS shorter_share", "mass AS shorter_mass"
    )
    uniform = {"shorter_share": 1.0, "shorter_mass": float(_ALPHABET_SIZE)}
    joined = lookup(
        stats.withColumn("shorter_key", _key_suffix("depth")),
        backoff,
        "shorter_key",
        defaults=uniform,
    )
    joined = joined.withColumns(
        {
            "excluded": F.sum("shorter_share").over(by_context),
            "is_first": F.col("key") == F.min("key").over(by_context),
        }
    )
    log_prob = F.expr("log10(share / mass)")
    escape_weight = F.expr(
        "log10(escape / mass) + log10(shorter_mass / (shorter_mass - excluded))"
    )
    symbol_weight = (
        log_prob - F.expr("log10(shorter_share / shorter_mass)") - escape_weight
    )

    def make_edge(*values: Column) -> Column:
        return F.struct(
            *(
                value.alias(name)
                for value, name in zip(values, ("key", "count", "log_prob", "weight"))
            )
        )

    symbol_edge = make_edge(F.col("key"), F.col("count"), log_prob, symbol_weight)
    escape_edge = make_edge(
        F.shiftleft("context", _DIGIT_BITS), F.lit(None), F.lit(None), escape_weight
    )
    edges = F.when(F.col("is_first"), F.array(symbol_edge, escape_edge)).otherwise(
        F.array(symbol_edge)
    )
    return ContextTrie(
        order, materialize(joined.select(F.inline(edges)), "context-trie")
    )


def score(
    docs: DataFrame, trie: ContextTrie, max_broadcast_edges: int = BROADCAST_KEYS
) -> DataFrame:
    """Compute the code length of each full text under a trained model, with one output row per row of ``docs``.

    Returns ``doc_id``, ``n_symbols`` (bytes plus the end-of-text symbol), ``score`` (the log10 probability) and
    ``bits_per_symbol``. A null text is scored as empty. IDs are passed through, so they may be null or duplicated;
    other columns are ignored. If the model was trained on no texts, every symbol has probability 1/257.
    At most ``max_broadcast_edges`` edges are broadcast and the rest are joined; the limit does not affect the result.
    """
    order = trie.order
    frequent_keys, log_probs = collect_frequent_keys(
        trie.edges, "log_prob", max_broadcast_edges
    )

    def score_partial(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        rare_keys = [np.empty(0, np.int64)]
        rare_text_indices = [np.empty(0, np.int64)]
        for keys, text_indices in _iter_context_keys(texts, order):
            for depth in range(order, -1, -1):
                positions = frequent_keys.find(keys)
                scores += np.bincount(text_indices, log_probs[positions], len(texts))
                keys = keys[positions < 0]
                text_indices = text_indices[positions < 0]
                rare_keys += [keys, keys >> _DIGIT_BITS << _DIGIT_BITS]
                rare_text_indices += [text_indices, text_indices]
                keys = keys & (1 << _DIGIT_BITS * depth) - 1
            scores -= np.bincount(text_indices, minlength=len(texts)) * math.log10(
                _ALPHABET_SIZE
            )
        text_indices = np.concatenate(rare_text_indices)
        rare_keys_by_text = np.concatenate(rare_keys)[
            np.argsort(text_indices, kind="stable")
        ]
        return struct_array(
            n_symbols=np.diff(to_utf8_buffer(texts)[1]) + 1,
            score=scores,
            rare_keys=list_array(
                rare_keys_by_text, np.bincount(text_indices, minlength=len(texts))
            ),
        )

    partial = make_text_udf(
        score_partial,
        "struct<n_symbols: bigint, score: double, rare_keys: array<bigint>>",
    )("text")
    bits_per_symbol = (-math.log2(10) * F.col("score") / F.col("n_symbols")).alias(
        "bits_per_symbol"
    )
    return add_rare_weights(docs, partial, trie.edges).select(
        "doc_id", "n_symbols", "score", bits_per_symbol
    )


def adaptive_score(
    text: Column | str, order: int = 4, escape: EscapeEstimator = METHOD_C
) -> Column:
    """Return a text's log10 probability under an adaptive model that starts empty and learns only from that text.

    This corresponds to its PPM-compressed size and measures how repetitive it is. A null text is scored as
    empty. The model is updated after every byte, which makes this many times slower than :func:`score`.
    """

    def score_text(data: bytes) -> float:
        counts_by_context, history, log_prob = (
            defaultdict(Counter),
            (_BOUNDARY,) * order,
            0.0,
        )
        for symbol in (*data.lower(), _BOUNDARY):
            contexts, excluded = [
                counts_by_context[history[start:]] for start in range(order + 1)
            ], ()
            for counts in filter(None, contexts):
                symbol_mass = sum(
                    count - escape.discount
                    for other, count in counts.items()
                    if other not in excluded
                )
                adjusted_count = (
                    counts[symbol] - escape.discount
                    if symbol in counts
                    else escape.count(len(counts))
                )
                log_prob += math.log10(
                    adjusted_count / (symbol_mass + escape.count(len(counts)))
                )
                if symbol in counts:
                    break
                excluded = counts
            else:
                log_prob -= math.log10(_ALPHABET_SIZE - len(excluded))
            for counts in contexts:
                counts[symbol] += 1
            history = (*history, symbol)[1:]
        return log_prob

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [score_text(data or b"") for data in texts.cast(pa.binary()).to_pylist()],
            pa.float64(),
        )

    return make_text_udf(score_batch, "double")(text)
