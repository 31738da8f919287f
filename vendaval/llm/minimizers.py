"""Minimizers: content-defined anchors shared by identical byte windows, regardless of position."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vendaval.llm.batches import mark_run_starts, counts_to_offsets, text_chunk_slices

_MULTIPLIERS = (
    0x9E3779B97F4A7C15,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0xD6E8FEB86659FD93,
)

# An n-gram's position is packed into the low bits of its hash, so a single minimum yields both.
_POSITION_BITS = 24

# Bytes hashed per chunk, sized so that the hashes fit in the CPU cache.
_CHUNK_BYTES = 2**15


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows sharing a minimizer: row, start offset, window count and hash."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray


def find_minimizer_runs(values: pa.Array, window: int, gram: int) -> MinimizerRuns:
    """Group the `window`-byte windows of binary `values` (each under 16 MB) into minimizer runs.

    A window's minimizer is its leftmost `gram`-byte substring with the lowest hash. Identical
    windows therefore have the same anchor and never belong to the same run.
    """
    runs = [np.empty((len(MinimizerRuns._fields), 0), np.int64)]
    for chunk in text_chunk_slices(values, _CHUNK_BYTES):
        chunk_runs = _find_chunk_minimizer_runs(values[chunk], window, gram)
        runs.append(chunk_runs._replace(row=chunk_runs.row + chunk.start))
    return MinimizerRuns(*np.hstack(runs))


def _find_chunk_minimizer_runs(
    values: pa.Array, window: int, gram: int
) -> MinimizerRuns:
    sizes = pc.binary_length(values).to_numpy()
    offsets = counts_to_offsets(sizes)
    data = np.frombuffer(b"".join([*values.to_pylist(), bytes(window)]), np.uint8)
    hashes = _hash_ngrams(data, gram)
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    for step in doubling_steps(gram, window, reach=1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    # Windows that extend past the end of their value form separate runs, which are dropped.
    limits = offsets[:-1] + np.maximum(sizes - window + 1, 0)
    is_run_start = mark_run_starts(minimizers)
    is_run_start[offsets] = is_run_start[limits] = True
    run_bounds = np.flatnonzero(is_run_start)
    start = run_bounds[:-1]
    length = np.diff(run_bounds)
    row = np.searchsorted(offsets, start, side="right") - 1
    in_bounds = start < limits[row]
    row = row[in_bounds]
    start = start[in_bounds]
    length = length[in_bounds]
    anchor = hashes[minimizers[start] & (2**_POSITION_BITS - 1)].view(np.int64)
    return MinimizerRuns(row, start - offsets[row], length, anchor)


def doubling_steps(begin: int, end: int, reach: int | None = None) -> list[int]:
    """Return offsets that grow a length from `begin` to `end`, each at most doubling `reach`."""
    reach, steps = reach or begin, []
    while begin < end:
        steps.append(min(reach, end - begin))
        begin = begin + steps[-1]
        reach = reach + steps[-1]
    return steps


def _hash_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    """Compute a 64-bit hash of the `gram` bytes at each position from overlapping machine words."""
    width = min(1 << gram.bit_length() - 1, 8)
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1)
    hashes = words.astype(np.uint64)
    for i, step in enumerate([0, *doubling_steps(width, gram)]):
        mixed = hashes[: len(hashes) - step] * _MULTIPLIERS[i % len(_MULTIPLIERS)]
        mixed ^= mixed >> 32
        hashes = np.add(mixed, hashes[step:], out=mixed) if step else mixed
    return hashes
