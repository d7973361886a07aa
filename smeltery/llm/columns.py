"""Column expression helpers shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer may inline a regular column, which is then re-evaluated for every element in any
    higher-order function that references it. A lambda argument cannot be inlined.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Check whether the CRC32 of the key as a string, modulo ``folds``, equals ``fold``. False for null keys."""
    return (F.crc32(F.col(key).cast("string").cast("binary")) % folds).eqNullSafe(fold)


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic bucket from 0 to ``n_buckets`` - 1."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets))
