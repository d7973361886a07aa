"""Near-duplicate detection using MinHash LSH, Bayesian candidate pruning and exact Jaccard verification.

Candidate pairs are never materialized as rows. Documents are assigned to *tiles* of bounded size. Within a tile, a
task compares only documents that are not yet connected, and emits only edges that merge groups. Three steps keep
very large groups cheap to process:

1. Texts with identical shingle sets are deduplicated to one representative.
2. Each representative is compared with others that have the same leader, the smallest id in any of its LSH buckets.
   This connects most of a large group in time linear in its size.
3. Buckets that still span several groups are searched exhaustively, except for pairs within their largest group.
   Bucket sizes are not capped, so step 2 affects only performance.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import run_starts
from smeltery.llm.batches import chunk_slices, make_text_udf, rebatch_by_key
from smeltery.llm.columns import hash_bucket
from smeltery.llm.components import connected_components
from smeltery.llm.minhash import ANY_BAND, SKETCH_TYPE, MinHash
from smeltery.operators.joins import expand, lookup
from smeltery.session import materialize

# A tile holds one or two blocks. A document's weight is its size in bytes plus a fixed overhead, which limits a
# block to about a thousand documents, or fewer if they are long.
BLOCK_WEIGHT = 2**21
_SEAT_WEIGHT = 2**11
_SEAT = "tile bigint, band bigint, doc_id bigint, group bigint"


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true only for that document.
    Null texts and texts with no words have no shingles and form singleton groups. Rows with a null id are dropped.
    Rows are deduplicated by id, keeping the text with the highest hash. Other columns are ignored.
    """
    return _assign_duplicate_groups(docs, minhash, block_weight).drop(
        "text_hash", "is_repeated"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row of ``docs``, with all its columns, for each group from :func:`near_duplicate_groups`.

    Rows are shuffled once to join with the retained ids. Only rows with duplicate ids are shuffled again for
    deduplication.
    """
    retained_keys = (
        _assign_duplicate_groups(docs, minhash, BLOCK_WEIGHT)
        .filter("kept")
        .select("doc_id", "text_hash", "is_repeated")
    )
    matched = expand(
        _select_docs_with_id(docs, F.struct("*").alias("row")),
        materialize(retained_keys, "kept"),
        "doc_id",
        "text_hash",
    )
    deduplicated = matched.filter("is_repeated").dropDuplicates(["doc_id"])
    return matched.filter("NOT is_repeated").unionByName(deduplicated).select("row.*")


def _select_docs_with_id(docs: DataFrame, content: Column | str) -> DataFrame:
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        content,
    )
    return rows.filter("doc_id IS NOT NULL")


def _join_content(selected_docs: DataFrame, doc_contents: DataFrame) -> DataFrame:
    """Join the selected documents to their content and deduplicate by ``doc_id``."""
    return expand(doc_contents, selected_docs, "doc_id", "text_hash").dropDuplicates(
        ["doc_id"]
    )


def _assign_duplicate_groups(
    docs: DataFrame, minhash: MinHash, block_weight: int
) -> DataFrame:
    texts = _select_docs_with_id(docs, "text")
    row_sketches = texts.select(
        "doc_id",
        "text_hash",
        (F.octet_length("text").cast("bigint") + _SEAT_WEIGHT).alias("weight"),
        make_text_udf(minhash.sketch, SKETCH_TYPE)("text").alias("sketch"),
    ).select("doc_id", "text_hash", "weight", "sketch.*")
    max_hash_row = F.max_by(F.struct(*row_sketches.columns), "text_hash").alias(
        "picked"
    )
    sketches = row_sketches.groupBy("doc_id").agg(
        max_hash_row, (F.count("*") > 1).alias("is_repeated")
    )
    sketches = materialize(sketches.select("picked.*", "is_repeated"), "sketches")
    min_id_row = F.min_by(F.struct(*sketches.columns), "doc_id").alias("first")
    representatives = (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(min_id_row)
        .select("first.*")
    )
    representatives = materialize(representatives, "originals")

    members = materialize(_find_candidate_buckets(representatives, minhash), "buckets")
    leaders = members.groupBy("doc_id").agg(F.min("first_id").alias("leader"))
    candidates = materialize(
        _join_content(expand(representatives, leaders, "doc_id"), texts), "suspects"
    )

    roots = connected_components(
        _find_verified_edges(
            _seat_by_leader(candidates, block_weight), candidates, minhash
        )
    )
    groups = candidates.select("doc_id", "weight", F.col("doc_id").alias("group"))
    groups = materialize(_merge_groups(groups, roots), "groups")
    assignments = _filter_by_signature(
        _assign_tiles_by_bucket(members, groups, minhash, block_weight),
        candidates,
        minhash,
    )
    groups = _merge_groups(
        groups,
        connected_components(_find_verified_edges(assignments, candidates, minhash)),
    )

    component_lookup = lookup(
        representatives.select("fingerprint", "doc_id"),
        groups.select("doc_id", "group"),
        "doc_id",
    )
    component_lookup = component_lookup.select(
        "fingerprint", F.coalesce("group", "doc_id").alias("component_id")
    )
    labelled_docs = lookup(sketches.drop("signature"), component_lookup, "fingerprint")
    component_id = F.coalesce("component_id", "doc_id")
    result_cols = component_id.alias("component_id"), (
        component_id == labelled_docs.doc_id
    ).alias("kept")
    return labelled_docs.select(
        "doc_id", "text_hash", "is_repeated", "n_shingles", *result_cols
    )


def _merge_groups(groups: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup(groups, roots.toDF("group", "root"), "group")
    return joined.withColumn("group", F.coalesce("root", "group")).drop("root")


def _find_candidate_buckets(representatives: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and the bucket's smallest id (``first_id``) for buckets with multiple members.

    The band index is encoded in the bucket key as ``bucket % minhash.bands``.
    """
    band_bytes = minhash.band_width * minhash.value_type.itemsize
    banded = representatives.select(
        "doc_id",
        "signature",
        F.explode(F.lit(list(range(minhash.bands)))).alias("band"),
    )
    band_hash = F.shiftrightunsigned(
        F.xxhash64(
            F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
        ),
        2,
    )
    members = banded.select(
        "doc_id",
        (band_hash - band_hash % minhash.bands + F.col("band")).alias("bucket"),
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("size")
    )
    return expand(members, buckets.filter("size > 1").drop("size"), "bucket")


def _seat_by_leader(suspects: DataFrame, block_weight: int) -> DataFrame:
    """Assign candidate documents to tiles by leader.

    If a leader needs several tiles, each document is hashed to up to two of them so the overlap connects the tiles.
    """
    members = suspects.select("doc_id", "leader", "weight")
    leader_stats = members.groupBy("leader").agg(
        F.ceil(F.sum("weight") / block_weight).alias("tiles"),
        F.count("*").alias("size"),
    )
    tile_indices = F.array_distinct(
        F.array(
            *(hash_bucket(F.col("tiles"), "doc_id", F.lit(salt)) for salt in range(2))
        )
    )
    assignments = expand(members, leader_stats.filter("size > 1"), "leader").withColumn(
        "choice", F.explode(tile_indices)
    )
    return assignments.selectExpr(
        "xxhash64(leader, choice) AS tile",
        f"{ANY_BAND}L AS band",
        "doc_id",
        "doc_id AS group",
    )


def _assign_tiles_by_bucket(
    members: DataFrame, groups: DataFrame, minhash: MinHash, block_weight: int
) -> DataFrame:
    """Assign tiles so that every pair in a bucket shares one, except pairs within the bucket's largest group."""
    members = expand(
        members.select("bucket", "doc_id"),
        groups.select("doc_id", "group", "weight"),
        "doc_id",
    )
    group_weights = members.groupBy("bucket", "group").agg(
        F.sum("weight").alias("weight")
    )
    buckets = group_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "group")).group.alias("main_group"),
        F.ceil(F.max("weight") / block_weight).alias("main_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "other_blocks"
        ),
    )
    is_main = F.col("group") == F.col("main_group")
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    block = F.when(
        is_main, other_blocks + hash_bucket(main_blocks, "doc_id")
    ).otherwise(hash_bucket(other_blocks, "doc_id"))
    paired_blocks = F.sequence(
        F.lit(0).cast("bigint"),
        F.when(is_main, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )
    assignments = expand(
        members, buckets.filter(other_blocks > 0), "bucket"
    ).withColumn("block", block)
    return (
        assignments.withColumn("partner", F.explode(paired_blocks))
        .filter("partner != block")
        .selectExpr(
            "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
            f"bucket % {minhash.bands} AS band",
            "doc_id",
            "group",
        )
    )


def _partition_by_tile(
    assignments: DataFrame, suspects: DataFrame, *content_cols: str
) -> DataFrame:
    joined = expand(
        assignments, suspects.select("doc_id", "n_shingles", *content_cols), "doc_id"
    )
    return joined.repartition("tile").sortWithinPartitions("tile", "doc_id")


def _filter_by_signature(
    assignments: DataFrame, suspects: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the tile assignments that have a signature match, so full texts are shuffled only for those rows."""
    return _partition_by_tile(assignments, suspects, "signature").mapInArrow(
        partial(_screen_tiles, minhash), _SEAT
    )


def _find_verified_edges(
    assignments: DataFrame, suspects: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return enough edges between groups to connect all pairs within a tile that pass exact verification."""
    tiles = _partition_by_tile(assignments, suspects, "signature", "text")
    return tiles.mapInArrow(
        partial(_verify_tiles, minhash), "group bigint, other_group bigint"
    )


def _screen_tiles(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_key(batches, "tile"):
        has_match = np.zeros(len(rows), bool)
        for left, right in minhash.survivors(rows, rows["group"].to_numpy()):
            has_match[left] = has_match[right] = True
        yield rows.select(["tile", "band", "doc_id", "group"]).filter(has_match)


def _verify_tiles(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_key(batches, "tile"):
        tile_starts = run_starts(rows["tile"].to_numpy())
        tile_offsets = [*tile_starts.tolist(), len(rows)]
        for chunk in chunk_slices(
            np.add.reduceat(pc.binary_length(rows["text"]).to_numpy(), tile_starts),
            BLOCK_WEIGHT,
        ):
            yield _find_spanning_edges(
                minhash, rows[tile_offsets[chunk.start] : tile_offsets[chunk.stop]]
            )


def _find_spanning_edges(minhash: MinHash, rows: pa.RecordBatch) -> pa.RecordBatch:
    groups = rows["group"].to_numpy().copy()
    are_similar = minhash.exact_test(rows["text"])
    for left_indices, right_indices in minhash.survivors(rows, groups):
        for left, right in zip(left_indices.tolist(), right_indices.tolist()):
            if groups[left] != groups[right] and are_similar(left, right):
                groups[groups == max(groups[left], groups[right])] = min(
                    groups[left], groups[right]
                )
    edges = pa.record_batch({"group": rows["group"], "other_group": groups})
    return edges.filter(pc.not_equal(*edges.columns))
