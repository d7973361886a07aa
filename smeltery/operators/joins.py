"""Skew-safe joins that stay balanced when one key holds a large share of the rows.

Spark broadcasts a side that is below the session's broadcast threshold; otherwise it shuffles both
sides and splits skewed partitions. The only explicit broadcast hint here is guarded by a key count.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.session import materialize

# Maximum number of Bloom filter words that is safe to broadcast. Each takes eight bytes, regardless of key length.
MOST_BROADCAST_HASHES = 4_000_000
# Key sets up to this size can pass through the driver unaggregated, in every job that uses them.
FEW_KEYS = 5_000
# Each key sets one bit in every word of its block, giving a false positive rate of about 5%.
_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 40
_LEAST_BLOCKS = 1_024


def _check_key_types(rows: DataFrame, right_df: DataFrame, keys: list[str]) -> None:
    left_types = dict(rows.dtypes)
    right_types = dict(right_df.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"The join key {key} is {left_types[key]} on one side and {right_types[key]} on the other"
            )


def _skew_safe_join(
    rows: DataFrame, right_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can always split a hot key across tasks.

    AQE only does so if both sides come directly from the join's own shuffle and nothing downstream
    relies on that shuffle. A side just grouped by the key would reuse its partitioning and silently
    disable skew handling. Adding the key's hash as an extra join key prevents that reuse.
    """
    _check_key_types(rows, right_df, keys)
    left_types = dict(rows.dtypes)
    right_types = dict(right_df.dtypes)
    key_hash = F.hash(*keys)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (rows, right_df))
    columns = (
        left_types if how in ("left_semi", "left_anti") else left_types | right_types
    )
    return left.join(right, [*keys, "_key_hash"], how).selectExpr(
        *(f"`{name}`" for name in columns)
    )


def lookup(
    rows: DataFrame,
    right_df: DataFrame,
    *keys: str,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Left join ``rows`` to ``right_df``, which should be unique per key, and fill nulls from ``defaults``."""
    joined_df = _skew_safe_join(rows, right_df, list(keys), "left")
    if not defaults:
        return joined_df
    return joined_df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def expand(rows: DataFrame, children: DataFrame, *keys: str) -> DataFrame:
    """Inner join ``rows`` to ``children``, one row per match. Aggregate both sides to the target grain first."""
    return _skew_safe_join(rows, children, list(keys), "inner")


def matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``rows`` to ``keys`` on all columns of ``keys``. Null keys never match."""
    return _skew_safe_join(rows, keys, keys.columns, "left_semi")


def not_matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join ``rows`` to ``keys``, returning the complement of :func:`matching`."""
    return _skew_safe_join(rows, keys, keys.columns, "left_anti")


class KeyFilter:
    """Bloom filter for finding a batch of keys in large tables. The keys should be cached or materialized.

    The filter takes about one byte per key and is broadcast to drop most non-matching rows during the scan. The keys
    themselves stay on the executors unless there are few. If the filter is too large to broadcast, all rows pass.
    Pass ``count`` if the number of keys is already known, to save a scan.
    """

    def __init__(self, keys: DataFrame, count: int | None = None):
        key_hash = F.xxhash64(*keys.columns)
        distinct_count = count
        if count is None:
            count, distinct_count = keys.agg(
                F.count("*"), F.approx_count_distinct(key_hash)
            ).first()
        num_blocks = max(distinct_count // _KEYS_PER_BLOCK, _LEAST_BLOCKS)
        block_id = F.shiftrightunsigned(key_hash, 6 * _WORDS_PER_BLOCK) % num_blocks
        bits = {
            f"_word_{word}": F.call_function(
                "shiftleft",
                F.lit(1).cast("bigint"),
                F.shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int"),
            )
            for word in range(_WORDS_PER_BLOCK)
        }
        self.keys = keys if count <= FEW_KEYS else keys.hint("merge")
        self._passes = [
            block_id == F.col("_block"),
            *(bit.bitwiseAND(F.col(word)) != 0 for word, bit in bits.items()),
        ]
        self._blocks = None
        if num_blocks * _WORDS_PER_BLOCK <= MOST_BROADCAST_HASHES:
            bitmasks_df = keys.select(
                block_id.alias("_block"),
                *(bit.alias(word) for word, bit in bits.items()),
            )
            if count > FEW_KEYS:
                merged_df = bitmasks_df.groupBy("_block").agg(
                    *(F.bit_or(word).alias(word) for word in bits)
                )
                bitmasks_df = materialize(merged_df, "key-filter")
            self._blocks = F.broadcast(bitmasks_df)

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows that pass the Bloom filter, including false positives, without a shuffle."""
        _check_key_types(rows, self.keys, self.keys.columns)
        return (
            rows
            if self._blocks is None
            else rows.join(self._blocks, self._passes, "left_semi")
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the complement of :meth:`candidates`, without a shuffle."""
        _check_key_types(rows, self.keys, self.keys.columns)
        return (
            rows.limit(0)
            if self._blocks is None
            else rows.join(self._blocks, self._passes, "left_anti")
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows that match the keys. Only the candidates are shuffled."""
        return matching(self.candidates(rows), self.keys)


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Like :func:`matching`, but for a large table and a batch of keys, prefiltered with :class:`KeyFilter`."""
    return KeyFilter(keys).matching(rows)
