"""Exact top-k maximum inner product search (MIPS) with upper-bound pruning.

Items are scanned by descending norm. Since q·p <= |q||p|, a query terminates as soon as the item norms are too
small to reach its current k-th best score. For the remaining pairs, both vectors are rotated into the items' SVD
basis, where the leading coordinates account for most of the product. That partial sum plus the product of the
residual norms gives a second upper bound, and only pairs that pass it are scored exactly.

Queries and items are partitioned into blocks, so neither side is broadcast. Each query first searches the block with
the largest norms, and is then routed only to the blocks that its k-th best score cannot prune.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from smeltery.llm.arrays import parent_indices, concat_ranges
from smeltery.llm.columns import hash_bucket
from smeltery.operators.joins import lookup
from smeltery.session import create_local_dataframe, materialize

_BANDS_PER_DOUBLING = 8
_LEAST_LENGTH = 1e-300
_LARGEST_SCORE = 2**63 - 1
_LEADING_ENERGY = 0.9
# Bounds are relaxed by this fraction of |q||p|, which far exceeds any floating-point rounding error.
_SLACK = 1e-9
_LONGEST_STRIP = 512
_CELLS_AT_ONCE = 2**20


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    skip_own_id: bool = False,
    queries_per_block: int = 2048,
    items_per_block: int = 8192,
) -> DataFrame:
    """Return up to ``k`` best items per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an array ``embedding``; other columns are ignored. Scores are exact
    integers, saturating at the 64-bit limits, if both arrays hold integers, and doubles otherwise. Ties go to the
    smaller ID. Vectors with fewer dimensions are zero-padded. Rows are deduplicated by ID, keeping the vector that
    sorts first. A row is dropped if its ID or vector is null, or the vector contains a null or has a non-finite norm.
    """
    if min(k, queries_per_block, items_per_block) < 1:
        raise ValueError("k and the block sizes must be positive")
    element_types = (
        df.select("embedding").schema[0].dataType.elementType for df in (queries, items)
    )
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries = materialize(_prepare_vectors(queries, numeric_type), "query-vectors")
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    items = (
        _prepare_vectors(items, numeric_type)
        .withColumn("copy_no", duplicate_rank)
        .filter(F.col("copy_no") <= k + 1)
    )
    items = materialize(items.drop("copy_no"), "item-vectors")

    n_query_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    queries = queries.withColumn("query_block", hash_bucket(n_query_blocks, "vec_id"))
    bands = _build_norm_bands(items)
    position = F.col("longer") + hash_bucket(F.col("size"), "vec_id")
    items = items.withColumn("band", _norm_band(F.col("length"))).join(
        bands.table, "band"
    )
    items = items.withColumn("item_block", F.floor(position / items_per_block))
    items = items.withColumn(
        "query_block", F.explode(F.expr(f"sequence(0L, {n_query_blocks - 1})"))
    )

    def search_block(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        return _search_block(query_table, item_table, k, skip_own_id)

    def search(query_df: DataFrame, first_block: int, last_block: int) -> DataFrame:
        block_keys = ["query_block", "item_block"]
        vector_cols = ["vec_id", "embedding", "length"]
        item_df = items.filter(
            F.col("item_block").between(first_block, last_block)
        ).select(*block_keys, *vector_cols)
        query_df = query_df.select(
            *block_keys, *vector_cols, F.col("floor").cast("double")
        )
        cogrouped = query_df.groupBy(*block_keys).cogroup(item_df.groupBy(*block_keys))
        return cogrouped.applyInArrow(
            search_block, f"query_id bigint, vec_id bigint, score {numeric_type}"
        )

    first_hits = search(
        queries.selectExpr("*", "0L AS item_block", "NULL AS floor"), 0, 0
    )
    first_hits = materialize(first_hits, "first-hits")
    pending = _with_pruning_bounds(
        queries, first_hits, k, bands, items_per_block
    ).filter("last_block > 0")
    (max_block,) = pending.agg(F.max("last_block")).first()
    other_hits = search(
        pending.withColumn("item_block", F.expr("explode(sequence(1, last_block))")),
        1,
        max_block or 0,
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    return (
        first_hits.union(other_hits)
        .select("query_id", rank, "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _prepare_vectors(vectors: DataFrame, numeric_type: str) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast(f"array<{numeric_type}>"),
    )
    norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    )
    valid_df = (
        typed_df.withColumn("length", norm).dropna().filter(F.col("length") < math.inf)
    )
    return (
        valid_df.groupBy("vec_id")
        .agg(F.min(F.struct("embedding", "length")).alias("one"))
        .select("vec_id", "one.*")
    )


def _norm_band(length: Column) -> Column:
    return F.floor(
        _BANDS_PER_DOUBLING * F.log2(F.greatest(length, F.lit(_LEAST_LENGTH)))
    )


@dataclass(frozen=True)
class _NormBands:
    """Norm histogram: each ``band`` from lowest to highest, its ``size`` and the item count above it (``longer``)."""

    table: DataFrame
    lowest: int
    highest: int


def _build_norm_bands(items: DataFrame) -> _NormBands:
    """Build the norm histogram. The range of a double allows about 12,000 bands, so it is safe to broadcast.

    Items are hash-bucketed within a band, so blocks stay balanced however many items have the same norm.
    """
    sizes = dict(items.groupBy(_norm_band(F.col("length"))).count().collect()) or {0: 0}
    bands = range(max(sizes), min(sizes) - 1, -1)
    counts = [sizes.get(band, 0) for band in bands]
    rows = zip(bands, counts, accumulate(counts, initial=0))
    table = create_local_dataframe(
        items.sparkSession, rows, "band bigint, size bigint, longer bigint"
    )
    return _NormBands(F.broadcast(table), min(sizes), max(sizes))


def _with_pruning_bounds(
    queries: DataFrame, hits: DataFrame, k: int, bands: _NormBands, items_per_block: int
) -> DataFrame:
    """Add each query's current k-th best score as ``floor``, and the ``last_block`` whose item norms can reach it."""
    kth_score = F.when(F.count("*") == k, F.min("score"))
    thresholds = hits.groupBy(F.col("query_id").alias("vec_id")).agg(
        kth_score.alias("floor")
    )
    min_band = _norm_band(F.try_divide(F.col("floor") * (1 - _SLACK), "length"))
    band = F.least(F.greatest(min_band, F.lit(bands.lowest)), F.lit(bands.highest))
    joined = (
        lookup(queries, thresholds, "vec_id")
        .withColumn("band", band)
        .join(bands.table, "band")
    )
    return joined.withColumn(
        "last_block", F.expr(f"(longer + size - 1) div {items_per_block}")
    )


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    embeddings = [table["embedding"].combine_chunks() for table in tables]
    dims_by_table = [vectors.value_lengths().to_numpy() for vectors in embeddings]
    width = max(dims.max(initial=1) for dims in dims_by_table)
    matrices = []
    for vectors, dims in zip(embeddings, dims_by_table):
        values = vectors.flatten().to_numpy()
        matrices.append(np.zeros((len(dims), width), values.dtype))
        matrices[-1][parent_indices(dims), concat_ranges(0, dims)] = values
    return matrices


@dataclass(frozen=True)
class _RotatedVectors:
    """Vectors in the SVD basis: their leading coordinates and the norm of the remaining coordinates."""

    leading: np.ndarray
    residual: np.ndarray


def _rotate(
    queries: np.ndarray, items: np.ndarray
) -> tuple[_RotatedVectors, _RotatedVectors]:
    scaled = items / (np.abs(items).max(initial=0) or 1)
    basis, energy, _ = np.linalg.svd(scaled.T @ scaled, hermitian=True)
    n_leading = 1 + np.searchsorted(np.cumsum(energy), _LEADING_ENERGY * energy.sum())
    rotated = (matrix @ basis for matrix in (queries, items))
    return tuple(
        _RotatedVectors(
            matrix[:, :n_leading], np.linalg.norm(matrix[:, n_leading:], axis=1)
        )
        for matrix in rotated
    )


def _search_block(
    queries: pa.Table, items: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Find each query's top ``k`` in one item block, scanning the items in batches by descending norm."""
    items = items.sort_by([("length", "descending")])
    query_vectors, item_vectors = _to_matrices(queries, items)
    rotated_queries, rotated_items = _rotate(query_vectors, item_vectors)
    query_ids = queries["vec_id"].to_numpy()
    item_ids = items["vec_id"].to_numpy()
    query_norms = queries["length"].to_numpy()
    item_norms = items["length"].to_numpy()
    best = np.empty(
        0, [("query", np.int64), ("vec_id", np.int64), ("score", item_vectors.dtype)]
    )
    thresholds = queries["floor"].fill_null(-np.inf).to_numpy().copy()
    batch = slice(0, 2 * k)
    while batch.start < len(items):
        norm_bounds = query_norms * item_norms[batch.start]
        active = np.flatnonzero(norm_bounds * (1 + _SLACK) >= thresholds)
        if not active.size:
            break
        pair_bounds = rotated_queries.leading[active] @ rotated_items.leading[batch].T
        pair_bounds += np.outer(
            rotated_queries.residual[active], rotated_items.residual[batch]
        )
        query, item = np.nonzero(
            pair_bounds >= (thresholds - _SLACK * norm_bounds)[active, None]
        )
        query, item = active[query], batch.start + item
        scores = _exact_scores(query_vectors, item_vectors, query, item)
        if scores.dtype.kind == "i" and norm_bounds.max() > _LARGEST_SCORE:
            approx = _exact_scores(
                query_vectors.astype(float), item_vectors, query, item
            )
            scores = np.where(
                abs(approx) > _LARGEST_SCORE,
                np.sign(approx).astype(np.int64) * _LARGEST_SCORE,
                scores,
            )
        hits = np.rec.fromarrays([query, item_ids[item], scores], best.dtype)
        hits = hits[
            (scores >= thresholds[query])
            & ~(skip_own_id & (query_ids[query] == item_ids[item]))
        ]
        best = np.concatenate([best, hits])
        best = best[np.lexsort((best["vec_id"], -best["score"], best["query"]))]
        ranks = concat_ranges(1, np.bincount(best["query"]))
        thresholds[best["query"][ranks == k]] = best["score"][ranks == k]
        best = best[ranks <= k]
        batch = slice(batch.stop, batch.stop + min(batch.stop, _LONGEST_STRIP))
    return pa.table(
        {
            "query_id": query_ids[best["query"]],
            "vec_id": best["vec_id"],
            "score": best["score"],
        }
    )


def _exact_scores(
    queries: np.ndarray, items: np.ndarray, query: np.ndarray, item: np.ndarray
) -> np.ndarray:
    chunks = np.array_split(
        np.arange(len(query)), 1 + len(query) * queries.shape[1] // _CELLS_AT_ONCE
    )
    return np.concatenate(
        [
            np.einsum("ij,ij->i", queries[query[chunk]], items[item[chunk]])
            for chunk in chunks
        ]
    )
