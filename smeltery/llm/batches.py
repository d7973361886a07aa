"""Utilities for passing Arrow batches to NumPy code in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.llm.arrays import lengths_to_offsets, run_starts

CHUNK_BYTES = 2**19


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split all items into consecutive slices, each totalling less than ``limit`` excluding its last item."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // limit)[1:]
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *starts.tolist(), len(sizes)])
    )


def text_chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def release_memory() -> None:
    """Release unused memory to the OS. The allocators would otherwise retain it until the process exits."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF over a text column and any extra columns. ``func`` receives chunks of complete texts."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        chunks = text_chunk_slices(texts, chunk_bytes)
        return pa.concat_arrays(
            [
                func(texts[chunk], *(column[chunk] for column in extra_columns))
                for chunk in chunks
            ]
        )

    return apply_in_chunks


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Re-split batches sorted by a numeric key so that no key spans two batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = run_starts(combined[key].to_numpy())[-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
