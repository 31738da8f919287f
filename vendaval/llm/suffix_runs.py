"""Executor-side helpers for `suffixes`: byte chunking and operations on run-length encoded ranks.

A run `(position, length, rank)` means that the suffix at `position + i` has rank `rank + i`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext

from vendaval.llm import batches
from vendaval.llm.batches import (
    to_numpy_columns,
    counts_to_offsets,
    find_runs,
    expand_counts,
)
from vendaval.llm.corpus import DOCUMENT_KEY
from vendaval.llm.minimizers import find_minimizer_runs

# Long texts are split into overlapping regions with at most this many suffixes each.
REGION_SUFFIXES = 2**16
# Runs of rank pairs are split and grouped at multiples of this rank.
BLOCK_RANKS = 256
# Size of the disjoint range of byte positions reserved for each task.
_TASK_POSITIONS = 2**38


def find_anchors(
    stream: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of suffixes in each `text` whose first `min_bytes` share a minimizer."""
    for batch in stream:
        for chunk in batches.text_chunk_slices(batch["text"]):
            docs = batch[chunk]
            sizes = pc.binary_length(docs["text"]).to_numpy()
            full_spans = np.arange(len(docs)), np.zeros_like(sizes), sizes
            doc_idx, start, regions = _split_spans(docs["text"], *full_spans, min_bytes)
            runs = find_minimizer_runs(regions, min_bytes, gram=max(min_bytes // 3, 1))
            yield _with_columns(
                docs.select(DOCUMENT_KEY).take(doc_idx[runs.row]),
                start=(start[runs.row] + runs.start).astype(np.int32),
                length=runs.length.astype(np.int32),
                anchor=runs.anchor,
            )


def cut_regions(
    stream: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes covered by each text's `spans` as regions with unique positions."""
    next_position = TaskContext.get().partitionId() * _TASK_POSITIONS
    for batch in stream:
        for chunk in batches.text_chunk_slices(batch["text"]):
            docs = batch[chunk]
            doc_idx, start, regions = _split_spans(
                docs["text"], *_merge_spans(docs["spans"]), min_bytes
            )
            # Leave one unused position after each region so runs and pairs cannot cross regions.
            positions = next_position + counts_to_offsets(
                pc.binary_length(regions).to_numpy() + 1
            )
            next_position = positions[-1]
            keys = docs.select(DOCUMENT_KEY).take(doc_idx)
            yield _with_columns(keys, start=start, bytes=regions).add_column(
                0, "region", pa.array(positions[:-1])
            )


def parse_phrases(
    stream: Iterator[pa.RecordBatch], depth: int, form: Callable[[bytes], bytes]
) -> Iterator[pa.RecordBatch]:
    """Yield each region's phrases, encoded by `form`, with their positions and minimizers."""
    for batch in stream:
        for chunk in batches.text_chunk_slices(batch["bytes"]):
            values = batch["bytes"][chunk]
            runs = find_minimizer_runs(values, depth, gram=max(depth // 3, 1))
            region = batch["region"][chunk].to_numpy()[runs.row]
            phrases = _extract_substrings(
                values, runs.row, runs.start, runs.length + depth - 1
            )
            yield pa.record_batch(
                {
                    "region": region,
                    "position": region + runs.start,
                    "anchor": runs.anchor,
                    "phrase": pa.array(map(form, phrases), pa.binary()),
                }
            )


def rank_phrases(phrases: pa.RecordBatch, depth: int) -> Iterator[pa.RecordBatch]:
    """Rank the prefixes in `phrases`, which must include every phrase for each of its minimizers."""
    anchor, first_positions, counts = to_numpy_columns(
        phrases, "anchor", "first", "copies"
    )
    sizes = pc.binary_length(phrases["phrase"]).to_numpy()
    phrase_idx, offset = expand_counts(sizes - depth + 1)
    # A phrase with a unique minimizer shares no prefix, so skip the byte comparison.
    group_sizes = find_runs(anchor)[1]
    candidates = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes)[phrase_idx])
    data = np.frombuffer(
        b"".join(phrases["phrase"].to_numpy(zero_copy_only=False)), np.uint8
    )
    windows = np.lib.stride_tricks.sliding_window_view(data, depth)
    prefixes = windows[
        counts_to_offsets(sizes)[phrase_idx[candidates]] + offset[candidates]
    ]
    buffers = [None, pa.py_buffer(prefixes)]
    prefix_array = pa.Array.from_buffers(pa.binary(depth), len(candidates), buffers)
    label = np.arange(len(phrase_idx))
    label[candidates] = candidates[prefix_array.dictionary_encode().indices.to_numpy()]
    row, runs = _build_ranked_runs(label, phrase_idx, offset, first_positions, counts)
    yield pa.record_batch({"phrase": digests(phrases["phrase"].take(row)), **runs})


def pair_ranks(runs: pa.RecordBatch, offset: int) -> Iterator[pa.RecordBatch]:
    """Yield runs that pair the rank at each position with the rank `offset` positions later.

    The input must contain complete regions. The pair is `(left, left + gap)` at the run's first
    position, and both ranks increase by one per position.
    """
    region, position, length, rank = to_numpy_columns(
        runs, "region", "position", "length", "rank"
    )
    run_starts, _ = find_runs(
        rank - position, position - counts_to_offsets(length)[:-1]
    )
    region = region[run_starts]
    start = position[run_starts]
    shift = (rank - position)[run_starts]
    end = start + np.add.reduceat(length, run_starts)

    # Find every overlap between a run and a run shifted back by the offset.
    first_overlap = np.searchsorted(end, start + offset, side="right")
    left_run, step = expand_counts(np.searchsorted(start, end + offset) - first_overlap)
    right_run = first_overlap[left_run] + step
    rank_start = (
        np.maximum(start[left_run], start[right_run] - offset) + shift[left_run]
    )
    rank_end = np.minimum(end[left_run], end[right_run] - offset) + shift[left_run]

    overlap, step = expand_counts(
        (rank_end - 1) // BLOCK_RANKS - rank_start // BLOCK_RANKS + 1
    )
    block_start = (rank_start[overlap] // BLOCK_RANKS + step) * BLOCK_RANKS
    left = np.maximum(rank_start[overlap], block_start)
    left_run = left_run[overlap]
    right_run = right_run[overlap]
    yield pa.record_batch(
        {
            "region": region[left_run],
            "position": left - shift[left_run],
            "left": left,
            "gap": offset + shift[right_run] - shift[left_run],
            "size": np.minimum(rank_end[overlap], block_start + BLOCK_RANKS) - left,
        }
    )


def rerank_pairs(pairs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Assign new ranks to sorted runs of pairs. Within a block and gap, `left` identifies a pair."""
    block, gap, left, size = to_numpy_columns(pairs, "block", "gap", "left", "size")
    group = np.cumsum(batches.mark_run_starts(block, gap)) - 1
    run, offset = expand_counts(size)
    label = (group * BLOCK_RANKS + left % BLOCK_RANKS)[run] + offset
    row, runs = _build_ranked_runs(
        label, run, offset, *to_numpy_columns(pairs, "first", "copies")
    )
    yield _with_columns(pairs.select(["left", "gap", "size"]).take(row), **runs)


def _build_ranked_runs(
    label: np.ndarray,
    row: np.ndarray,
    offset: np.ndarray,
    first_positions: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Rank suffixes by the first position with their `label`, drop unique ones, and build runs.

    Each suffix starts at an `offset` within a `row`. `counts` and `first_positions` give each row's
    number of occurrences and earliest position.
    """
    min_positions = np.full(label.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_positions, label, first_positions[row] + offset)
    is_duplicate = np.bincount(label, counts[row])[label] > 1
    row = row[is_duplicate]
    offset = offset[is_duplicate]
    rank = min_positions[label[is_duplicate]]
    run_starts, length = find_runs(row, rank - offset, offset - np.arange(len(offset)))
    return row[run_starts], {
        "skip": offset[run_starts],
        "length": length,
        "rank": rank[run_starts],
    }


def remove_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove `spans` from each value, returning the merged spans and the remaining bytes."""
    doc_idx, start, end = _merge_spans(spans)
    fragments: list[list[bytes]] = [[] for _ in range(len(column))]
    values = column.to_pylist()
    cursors = [0] * len(column)
    for row, span_start, span_end in zip(
        doc_idx.tolist(), start.tolist(), end.tolist()
    ):
        fragments[row].append(values[row][cursors[row] : span_start])
        cursors[row] = span_end
    remaining = [
        b"".join([*parts, value[cursor:]])
        for parts, value, cursor in zip(fragments, values, cursors)
    ]
    offsets = counts_to_offsets(np.bincount(doc_idx, minlength=len(column))).astype(
        np.int32
    )
    merged_spans = pc.make_struct(start, end, field_names=["start", "end"])
    removed = pa.ListArray.from_arrays(offsets, merged_spans)
    return pc.make_struct(
        removed, pa.array(remaining, pa.binary()), field_names=["removed", "kept"]
    )


def _merge_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their rows, starts and ends.

    Both the starts and the ends in each list must be in ascending order.
    """
    row, _ = expand_counts(spans.value_lengths().to_numpy())
    start, end = (
        field.to_numpy().astype(np.int64) for field in spans.flatten().flatten()
    )
    is_new_span = batches.mark_run_starts(row)
    is_new_span[1:] |= start[1:] > end[:-1]
    return row[is_new_span], start[is_new_span], end[np.roll(is_new_span, -1)]


def _split_spans(
    values: pa.Array,
    row: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    min_bytes: int,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split spans into regions of bounded size and return their rows, starts and bytes.

    Each `min_bytes` window of a span falls within exactly one region.
    """
    span, region_idx = expand_counts(
        np.maximum((end - start - min_bytes) // REGION_SUFFIXES + 1, 0)
    )
    region_start = start[span] + region_idx * REGION_SUFFIXES
    size = np.minimum(end[span] - region_start, REGION_SUFFIXES + min_bytes - 1)
    return (
        row[span],
        region_start,
        pa.array(
            _extract_substrings(values, row[span], region_start, size), pa.binary()
        ),
    )


def _extract_substrings(
    values: pa.Array, row: np.ndarray, start: np.ndarray, size: np.ndarray
) -> list[bytes]:
    texts = values.to_pylist()
    return [
        texts[i][lo:hi]
        for i, lo, hi in zip(row.tolist(), start.tolist(), (start + size).tolist())
    ]


def digests(phrases: pa.Array) -> pa.Array:
    return pa.array(map(xxhash.xxh3_128_digest, np.asarray(phrases)), pa.binary())


def _with_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch({**dict(zip(batch.column_names, batch.columns)), **columns})
