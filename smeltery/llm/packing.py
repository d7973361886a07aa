"""Pack documents into training sequences of several allowed lengths using best-fit decreasing bin packing.

Pieces are processed longest first. Each goes into the open bin with the least free space that fits it, regardless
of that bin's capacity. If none fits, a new bin is opened with the capacity that has the lowest cost per token among
those large enough. Finally, each bin is downsized to the cheapest capacity that holds its contents.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.columns import hash_bucket
from smeltery.operators.joins import expand
from smeltery.session import materialize

PIECES_PER_SHARD = 25_000


def sequence_costs(
    lengths: Sequence[int], overhead: float = 128, attention_scale: float = 32_768
) -> dict[int, float]:
    """Estimate the training cost of each sequence length, in tokens: fixed overhead + length + quadratic attention."""
    return {
        length: overhead + length + length**2 / attention_scale for length in lengths
    }


DEFAULT_COSTS = sequence_costs([512, 1024, 2048, 4096, 8192])


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces in the given order, returning each piece's bin id and offset, and each bin's final capacity."""
    bin_ids, offsets, loads = [], [], []
    free_spaces, bins_by_free_space, remaining_tokens = (
        [],
        defaultdict(list),
        sum(sizes),
    )
    for size in sizes:
        fit_index = bisect_left(free_spaces, size)
        if fit_index < len(free_spaces):
            free_space = free_spaces[fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[fit_index]
        else:
            free_space = min(
                (cost / min(length, remaining_tokens), length)
                for length, cost in costs.items()
                if length >= size
            )[1]
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    capacities = [
        min((cost, length) for length, cost in costs.items() if length >= load)[1]
        for load in loads
    ]
    return bin_ids, offsets, capacities


def pack(
    doc_lengths: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack ``doc_lengths`` (``doc_id``, ``n_tokens``) into bins. The keys of ``costs`` are the allowed capacities.

    Returns one row per piece: ``n_tokens`` tokens of ``doc_id``, starting at ``first_token``, are placed at
    ``bin_offset`` in bin ``bin_id`` of length ``capacity``. Only documents longer than the largest capacity are
    split, and none are truncated. Pieces are hashed into shards that are packed independently, so the result does
    not depend on input partitioning.

    Ties in piece size are broken by id. Rows with a null id, or a null or non-positive length, are dropped.
    Rows are deduplicated by id, keeping the maximum length. Other columns are ignored.
    """
    if min(costs, default=0) < 1:
        raise ValueError(
            "At least one sequence length is needed, and all must be positive"
        )
    max_length = max(costs)
    total_tokens = F.col("total")
    docs = doc_lengths.groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
    # Filter after aggregating so Spark does not evaluate an expensive length expression twice.
    docs = docs.agg(F.max("n_tokens").cast("bigint").alias("total")).filter(
        "doc_id IS NOT NULL AND total > 0"
    )
    pieces = docs.withColumn(
        "first_token",
        F.explode(F.sequence(F.lit(0), total_tokens - 1, F.lit(max_length))),
    )
    piece_size = F.least(total_tokens - F.col("first_token"), F.lit(max_length)).alias(
        "n_tokens"
    )
    pieces = materialize(pieces.select("doc_id", "first_token", piece_size), "pieces")

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("first_token", "ascending"),
            ]
        )
        bin_ids, offsets, capacities = map(
            np.array, pack_best_fit(shard["n_tokens"].to_pylist(), costs)
        )
        placement_cols = {
            "bin_id": shard["shard"].to_numpy() << 32 | bin_ids,
            "bin_offset": offsets,
            "capacity": capacities[bin_ids],
        }
        return pa.table(
            {name: shard[name] for name in ("doc_id", "first_token", "n_tokens")}
            | placement_cols
        )

    shard_id = hash_bucket(
        max(1, math.ceil(pieces.count() / pieces_per_shard)), "doc_id", "first_token"
    )
    schema = "doc_id bigint, first_token bigint, n_tokens bigint, bin_id bigint, bin_offset bigint, capacity bigint"
    return (
        pieces.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def assemble_sequences(
    placements: DataFrame, tokens: DataFrame, pad_id: int = 0
) -> DataFrame:
    """Build one sequence per bin: ``bin_id``, padded ``token_ids``, and the ``doc_ids`` and ``offsets`` of its pieces.

    ``tokens`` must have ``doc_id`` and ``token_ids``. As in :func:`pack`, the longest row is used for duplicate ids.
    """
    longest_token_ids = F.max_by(
        "token_ids", F.struct(F.array_size("token_ids"), "token_ids")
    ).alias("token_ids")
    piece_token_ids = F.slice(
        "token_ids",
        (F.col("first_token") + 1).cast("int"),
        F.col("n_tokens").cast("int"),
    ).alias("ids")
    pieces = F.sort_array(
        F.collect_list(F.struct("bin_offset", "doc_id", piece_token_ids))
    ).alias("pieces")
    docs = tokens.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        longest_token_ids
    )
    bins = expand(placements, docs, "doc_id").groupBy("bin_id", "capacity").agg(pieces)
    unpadded_ids = F.flatten("pieces.ids")
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("capacity") - F.size(unpadded_ids)).cast("int")
    )
    return bins.select(
        "bin_id",
        F.concat(unpadded_ids, padding).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.bin_offset").alias("offsets"),
    )
