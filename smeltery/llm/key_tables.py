"""Models stored as lookup tables of 64-bit keys, such as words or byte contexts, that grow with the corpus.

These tables are too large to broadcast in full or to join against every key occurrence. Instead, a bounded number
of the most frequent keys are broadcast, and only occurrences of the remaining keys are joined. The result does
not depend on that limit, and hot keys are never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import KeyIndex, run_starts
from smeltery.llm.batches import text_chunk_slices
from smeltery.operators.joins import expand, lookup
from smeltery.session import materialize

BROADCAST_KEYS = 500_000
_KEYS_PER_TASK = 300_000


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    """Merge count tables sorted by key. A stable sort exploits the existing order and avoids a hash table."""
    keys, counts = (column.to_numpy() for column in pa.concat_tables(tables).columns)
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return pa.table(
        {"key": keys[order[starts]], "count": np.add.reduceat(counts[order], starts)}
    )


def count_keys(
    docs: DataFrame, extract_keys: Callable[[pa.Array], Iterable[np.ndarray]]
) -> DataFrame:
    """Return ``key`` and ``count`` over all texts. Tasks pre-aggregate in a bounded buffer and flush it when full."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        chunks = (
            batch["text"][chunk]
            for batch in batches
            for chunk in text_chunk_slices(batch["text"])
        )
        for keys in (keys for texts in chunks for keys in extract_keys(texts)):
            buffer.append(
                pa.table(np.unique(keys, return_counts=True), ["key", "count"])
            )
            if sum(map(len, buffer)) > 2 * _KEYS_PER_TASK:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > _KEYS_PER_TASK:
                    yield from buffer.pop().to_batches(2**16)
        if buffer:
            yield from _merge_counts(buffer).to_batches(2**16)
        pa.default_memory_pool().release_unused()

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "key bigint, count bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def collect_frequent_keys(
    table: DataFrame, value_col: str, limit: int
) -> tuple[KeyIndex, np.ndarray]:
    """Collect up to ``limit`` of the top keys by ``count`` and their values, with a trailing 0 for lookup misses."""
    bucketed = table.filter("count > 0").withColumn(
        "magnitude", F.floor(4 * F.log2("count"))
    )
    cumulative_keys, min_magnitude = 0, float("inf")
    for magnitude, n_keys in sorted(
        bucketed.groupBy("magnitude").count().collect(), reverse=True
    ):
        cumulative_keys += n_keys
        if cumulative_keys <= limit:
            min_magnitude = magnitude
    frequent = (
        bucketed.filter(F.col("magnitude") >= min_magnitude)
        .select("key", value_col)
        .toArrow()
    )
    return KeyIndex(frequent["key"].to_numpy()), np.append(
        frequent[value_col].to_numpy(), 0
    )


def add_rare_weights(
    docs: DataFrame, partial_score: Column, weights: DataFrame
) -> DataFrame:
    """Add rare-key weights to the partial scores, returning one row per row of ``docs``.

    ``partial_score`` is a struct with ``score``, a ``rare_keys`` array and any other metrics. Each rare key found
    in ``weights`` adds its ``weight``. The result has ``doc_id``, the metrics and the match count as ``rare_hits``.
    """
    partials = docs.select("doc_id", partial_score.alias("partial")).select(
        "doc_id", "partial.*"
    )
    partials = materialize(
        partials.withColumn("row_no", F.monotonically_increasing_id()), "partial-scores"
    )
    hits = expand(
        partials.select("row_no", F.explode("rare_keys").alias("key")),
        weights.select("key", "weight"),
        "key",
    )
    rare_totals = hits.groupBy("row_no").agg(
        F.sum("weight").alias("rest"), F.count("*").alias("rare_hits")
    )
    scores = lookup(
        partials.drop("rare_keys"),
        rare_totals,
        "row_no",
        defaults={"rest": 0.0, "rare_hits": 0},
    )
    return scores.withColumn("score", F.col("score") + F.col("rest")).drop(
        "row_no", "rest"
    )
