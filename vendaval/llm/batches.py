"""Arrow and NumPy helpers that keep task memory usage bounded regardless of input size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2**21


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose `sizes` sum to at most `max_size`.

    An item larger than `max_size` gets its own slice.
    """
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_offset = end_offsets[start] - sizes[start] + max_size
        stop = max(
            int(np.searchsorted(end_offsets, max_offset, side="right")), start + 1
        )
        yield slice(start, stop)
        start = stop


def text_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Apply `chunk_slices` to the byte lengths of a string or binary array without nulls."""
    return chunk_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive block, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index i repeated `counts[i]` times, and each repeat's position within its run."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - counts_to_offsets(counts)[indices]


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(mark_run_starts(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def to_numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def to_string_list(column: pa.Array) -> list[str]:
    """Convert a string array to a list, avoiding the intermediate Arrow scalars of `to_pylist`."""
    return column.to_numpy(zero_copy_only=False).tolist()


def text_udf(
    func: Callable[..., pa.Array], return_type: str, max_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` in chunks of about `max_bytes` of its first column."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = text_chunk_slices(columns[0], max_bytes)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Repartition and sort `df` by integer `keys`, then apply `func` to batches of complete groups.

    Unlike `applyInArrow`, a single call can process thousands of small groups. The caller must
    bound the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            last_group_start = find_runs(*to_numpy_columns(buffer, *keys))[0][-1]
            if last_group_start:
                yield from func(buffer[:last_group_start])
                buffer = buffer[last_group_start:]
        if buffer is not None:
            yield from func(buffer)

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return sorted_df.mapInArrow(process_partition, schema)
