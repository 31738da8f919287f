"""Generate candidate pairs for an edit-distance similarity join by matching line segments.

Lines of similar length form a band and are split at the same offsets into k + 1 segments, where k
is the band's maximum edit distance. Count the edits to a longer matching line from the left, and
take the last segment i preceded by at least i edits. It is preceded by exactly i, which bounds its
shift, and contains none. The next segment contains at most one edit, so one of its halves is also
unchanged; after the last segment, the entire remainder is unchanged. A signature combines a segment
with such a continuation, which makes chance matches very unlikely.

Spark sends each task the same slice of the lines in one band. The task indexes a bounded number of
segments and streams the probe side against that index, so only matches are written. A slice that
needs many tasks is partitioned by minimizer, the minimum hash of a machine word within a segment.
Equal segments share a minimizer and adjacent windows usually do, so each probe is replicated to
only a few tasks, regardless of the total task count.

Near-duplicates match each other at every segment and shift. A task therefore clusters them into a
family, emitted as a single bucket. One membership row replaces all of a line's matches within it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.llm import batches
from vendaval.operators.joins import union_all
from vendaval.runtime.scratch import materialize_and_cleanup
from vendaval.runtime.session import create_local_dataframe

# Approximate maximum number of segments indexed per task.
INDEX_SEGMENTS = 2**20
# Exclusive upper bound on the ratio of lengths within a band, and maximum zones per line.
_BAND_RATIO, _ZONES = 1.2, 24
# Characters hashed per chunk, and matches enumerated per chunk.
_PORTION_CHARS, _PORTION_MATCHES = 2**19, 2**18
# Only one zone is in the CPU cache at a time, so chunk size scales with zone count up to this cap.
_CHUNK_ZONES = 3
# Above this count, per signature or between a line and a family, matches are not emitted as pairs.
_FAMILY_MATCHES = 3
# Slices overlap, so shuffle in rounds of this fraction of the text, or this many bytes if larger.
_ROUND_SHARE, _ROUND_BYTES = 0.8, 2**28
# Bytes of text sliced per chunk, and approximate bytes of slices per shuffled row.
_SLICED_BYTES, _BLOCK_BYTES = 2**22, 2**13
# Maximum number of words at the start of a segment that are scanned for its minimizer.
_MINIMIZER_WORDS = 24
# Characters per machine word, and approximate maximum number of words hashed per substring.
_WORD, _HASHED_WORDS = 8, 32
# Minimum number of Bloom filter bits per stored hash.
_FILTER_BITS = 12
_HASH_BASE = 0x9E3779B97F4A7C15

_BLOCKS_SCHEMA = "task long, cut long, indexed boolean, lines long, slices binary"
_MATCHES_SCHEMA = "line_id long, edits long, other long, bucket long, indexed boolean"

EditLimitFn = Callable[[np.ndarray], np.ndarray]
# Per zone, the run indices of the matched signatures and the row indices of the probing lines.
Hits = list[tuple[np.ndarray, np.ndarray]]


class _SliceSpec(NamedTuple):
    """A subset of a band's `zones` (segment ranges), with `lines` indexed in `parts` partitions."""

    shortest: int
    longest: int
    edits: int
    zones: tuple[range, ...]
    lines: int
    parts: int

    @property
    def width(self) -> int:
        return self.shortest // (self.edits + 1)

    def offsets(self, zone: range) -> range:
        """Return the offsets at which a zone's segments can start in a matching line."""
        first, last = zone[0], zone[-1]
        min_offset = first * self.width - min(first, self.edits - first)
        return range(min_offset, last * self.width + last + 1)

    @property
    def chars(self) -> range:
        """The range of character offsets that the signatures of these zones can cover."""
        first = self.offsets(self.zones[0])
        last = self.offsets(self.zones[-1])
        return range(first.start, last.stop + 2 * self.width)

    @property
    def lengths(self) -> range:
        """The length range of the band's lines and of longer lines that can match them."""
        return range(self.shortest, self.longest + self.edits + 1)

    @property
    def record(self) -> np.dtype:
        """The dtype of one line's zero-padded slice. Each character is stored as its last byte."""
        chars = ("chars", "u1", (len(self.chars) + _WORD,))
        return np.dtype([("line_id", "<i8"), ("length", "<i4"), chars])

    @property
    def words(self) -> int:
        """The number of words scanned for a segment's minimizer."""
        return min(max(self.width - _WORD + 1, 1), _MINIMIZER_WORDS)

    @property
    def visits(self) -> int:
        """The estimated task fan-out per line: all partitions, or one per minimizer if fewer."""
        minimizer_changes = math.ceil(
            2 * len(self.offsets(self.zones[0])) / (self.words + 1)
        )
        return min(self.parts, len(self.zones[0]) + minimizer_changes)

    @property
    def routes(self) -> int:
        """The number of minimizer hash partitions. On average, each fills half an index."""
        return 2 * self.parts * len(self.zones[0]) if self.visits < self.parts else 1


def find_segment_matches(lines: DataFrame, edits: EditLimitFn, few: int) -> DataFrame:
    """Return candidate matches that include every pair of lines within the edit-distance limit.

    `lines` has columns `line_id, line, length`, and `edits` maps a length to its limit.

    Each output row has a `line_id`, the maximum `edits` of the band it was found in, and the ID of
    an `other` line. For a family, or a signature shared by more than `few` other lines, rows instead
    give the line's `bucket` and whether it is `indexed` there. The output may contain duplicates.
    """
    spark = lines.sparkSession
    banded = lines.withColumn("band", F.floor(F.log(_BAND_RATIO, "length"))).filter(
        "length > 0"
    )
    band_stats = banded.groupBy("band").agg(
        F.min("length"), F.max("length"), F.count("*")
    )
    bands = sorted(band_stats.collect())
    specs = [cut for _, *stats in bands for cut in _plan_slices(*stats, edits)]

    def build_matches(cuts: list[_SliceSpec]) -> DataFrame:
        task_counts = _count_tasks_per_route(lines, cuts)
        return (
            _distribute_blocks(lines, cuts, task_counts)
            .repartitionById(
                int(sum(map(np.sum, task_counts))), F.col("task").cast("int")
            )
            .sortWithinPartitions(F.expr("2 * task + int(NOT indexed)"))
            .mapInArrow(
                partial(_find_task_matches, cuts=cuts, edits=edits, few=few),
                _MATCHES_SCHEMA,
            )
        )

    shuffle_bytes = np.array(
        [cut.lines * cut.visits * cut.record.itemsize for cut in specs]
    )
    text_size = sum(longest * count for *_, longest, count in bands)
    rounds = batches.chunk_slices(
        shuffle_bytes, max(int(text_size * _ROUND_SHARE), _ROUND_BYTES)
    )
    results = [
        materialize_and_cleanup(spark, partial(build_matches, specs[chunk]), "matches")
        for chunk in rounds
    ]
    return union_all(results or [create_local_dataframe(spark, [], _MATCHES_SCHEMA)])


def _plan_slices(
    shortest: int, longest: int, lines: int, edits: EditLimitFn
) -> Iterator[_SliceSpec]:
    """Partition a band by zone, then by line, so that each partition's segments fit in an index."""
    max_edits = int(edits(longest))
    segments = range(max_edits + (max_edits > 0))
    zone_size = max_edits // _ZONES + 1
    zones = [segments[start : start + zone_size] for start in segments[::zone_size]]
    num_partitions = min(math.ceil(lines * zone_size / INDEX_SEGMENTS), lines)
    num_slices = math.ceil(len(zones) / max(INDEX_SEGMENTS // (lines * zone_size), 1))
    for i in range(num_slices):
        slice_zones = zones[
            i * len(zones) // num_slices : (i + 1) * len(zones) // num_slices
        ]
        yield _SliceSpec(
            shortest, longest, max_edits, tuple(slice_zones), lines, num_partitions
        )


def _count_tasks_per_route(
    lines: DataFrame, cuts: list[_SliceSpec]
) -> list[np.ndarray]:
    """Return the number of tasks needed per route for each slice spec.

    Templated text can cause enough skew for a single segment to fill several tasks.
    """
    task_counts = {cut: np.array([cut.parts]) for cut in cuts}
    if routed := [cut for cut in cuts if cut.routes > 1]:
        blocks = _distribute_blocks(
            lines, routed, [np.ones(cut.routes, np.int64) for cut in routed]
        )
        route_offsets = batches.counts_to_offsets([cut.routes for cut in routed])
        indexed_counts = np.zeros(route_offsets[-1], np.int64)
        for route, count in (
            blocks.filter("indexed").groupBy("task").sum("lines").collect()
        ):
            indexed_counts[route] = count
        for cut, counts in zip(routed, np.split(indexed_counts, route_offsets[1:])):
            task_counts[cut] = np.minimum(
                -(-counts * len(cut.zones[0]) // INDEX_SEGMENTS), counts
            )
    return list(task_counts.values())


def _distribute_blocks(
    lines: DataFrame, cuts: list[_SliceSpec], parts: list[np.ndarray]
) -> DataFrame:
    """Pack line slices into blocks, each assigned to a `task` numbered across all `parts`."""
    length_filter = F.col("length").between(
        cuts[0].shortest, max(cut.lengths[-1] for cut in cuts)
    )
    salted = lines.filter(length_filter).selectExpr(
        "line_id", "length", "xxhash64(line_id) salt", "line"
    )
    return salted.mapInArrow(
        partial(_build_blocks, cuts=cuts, parts=parts), _BLOCKS_SCHEMA
    )


def _build_blocks(
    stream: Iterator[pa.RecordBatch], cuts: list[_SliceSpec], parts: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    task_offsets = batches.counts_to_offsets(list(map(np.sum, parts)))
    chunks = (
        batch[bounds]
        for batch in stream
        for bounds in batches.text_chunk_slices(batch["line"], _SLICED_BYTES)
    )
    for chunk in chunks:
        for cut_idx, slices, salts in _slice_lines(chunk, cuts):
            cut, task_counts = cuts[cut_idx], parts[cut_idx]
            row, route, is_index_route = _route_slices(slices, cut)
            source_idx, partition = batches.expand_counts(task_counts[route])
            row, route = row[source_idx], route[source_idx]
            task = (
                task_offsets[cut_idx]
                + batches.counts_to_offsets(task_counts)[route]
                + partition
            )
            block_keys = 2 * task + (
                is_index_route[source_idx]
                & (partition == salts[row] % task_counts[route])
            )
            if len(order := np.argsort(block_keys, kind="stable")):
                yield _pack_blocks(slices.take(row[order]), block_keys[order], cut_idx)


def _slice_lines(
    lines: pa.RecordBatch, cuts: list[_SliceSpec]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the spec index, slices and salts for each slice spec that applies to any of `lines`."""
    ids, lengths, salts = batches.to_numpy_columns(lines, "line_id", "length", "salt")
    chars = _as_byte_array(lines["line"])
    starts = batches.counts_to_offsets(lengths)
    if len(chars) > starts[-1]:
        chars = chars[np.append(chars[1:] & 0xC0 != 0x80, True)]
    for band, band_cuts in groupby(enumerate(cuts), lambda item: item[1].lengths):
        rows = np.flatnonzero((lengths >= band.start) & (lengths < band.stop))
        if not len(rows):
            continue
        band_cuts = list(band_cuts)
        size = band_cuts[-1][1].chars.stop + _WORD
        if (padding := starts[rows[-1]] + size - len(chars)) > 0:
            chars = np.pad(chars, (0, padding))
        char_matrix = sliding_window_view(chars, size)[starts[rows]]
        char_matrix[:, band.start :] *= (
            np.arange(band.start, size) < lengths[rows, None]
        )
        for cut_idx, cut in band_cuts:
            slices = np.empty(len(rows), cut.record)
            slices["line_id"], slices["length"] = ids[rows], lengths[rows]
            slices["chars"] = char_matrix[:, cut.chars.start : cut.chars.stop + _WORD]
            yield cut_idx, slices, salts[rows]


def _route_slices(
    slices: np.ndarray, cut: _SliceSpec
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Route each row by the minimizers of its windows.

    Return the distinct (row, route) pairs as two arrays, plus a mask of the pairs where the row
    must be indexed because one of its own segments takes that route.
    """
    rows = np.arange(len(slices))
    in_band = slices["length"] <= cut.longest
    if cut.routes == 1:
        return rows, np.zeros_like(rows), in_band
    (zone,) = cut.zones
    num_windows = len(cut.offsets(zone))
    positions = np.s_[:, : num_windows + cut.words - 1]
    word_hashes = _mix_hashes(
        _create_hasher(slices, cut).hash(positions, 0, min(cut.width, _WORD))
    )
    minimizers = reduce(
        np.minimum, (word_hashes[:, i : i + num_windows] for i in range(cut.words))
    )
    route_keys = (
        rows[:, None] * cut.routes
        + (_mix_hashes(minimizers) >> 32).view(np.int64) % cut.routes
    )
    is_probe_only = np.ones(route_keys.shape, bool)
    is_probe_only[:, np.array(zone) * cut.width - cut.chars.start] = ~in_band[:, None]
    route_keys, is_probe_only = np.divmod(
        np.sort(2 * route_keys + is_probe_only, axis=None), 2
    )
    is_first = batches.mark_run_starts(route_keys)
    return *np.divmod(route_keys[is_first], cut.routes), is_probe_only[is_first] == 0


def _pack_blocks(
    slices: np.ndarray, block_keys: np.ndarray, cut: int
) -> pa.RecordBatch:
    """Pack `slices` into blocks by their sorted `block_keys`, encoded as `2 * task + indexed`."""
    _, run_offset = batches.expand_counts(batches.find_runs(block_keys)[1])
    starts = np.flatnonzero(run_offset % math.ceil(_BLOCK_BYTES / slices.itemsize) == 0)
    bounds = np.append(starts, len(slices))
    buffers = map(
        pa.py_buffer, ((bounds * slices.itemsize).astype(np.int32), slices.view("u1"))
    )
    return pa.record_batch(
        {
            "task": block_keys[starts] // 2,
            "cut": np.full(len(starts), cut),
            "indexed": block_keys[starts] % 2 == 1,
            "lines": np.diff(bounds),
            "slices": pa.Array.from_buffers(pa.binary(), len(starts), [None, *buffers]),
        }
    )


def _find_task_matches(
    stream: Iterator[pa.RecordBatch],
    cuts: list[_SliceSpec],
    edits: EditLimitFn,
    few: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the matches in one task's blocks. The `indexed` blocks must come first."""
    indexed_chunks, probe_batches = [], []
    for batch in stream:
        cut = cuts[batch["cut"][0].as_py()]
        num_indexed = batch["indexed"].true_count
        indexed_chunks += _iter_slice_chunks([batch[:num_indexed]], cut)
        if num_indexed < len(batch):
            probe_batches = [batch[num_indexed:]]
            break
    if not indexed_chunks:
        return
    index = _SegmentIndex(cut, indexed_chunks, few)
    yield from index.own_matches(edits)
    for chunk in _iter_slice_chunks(chain(probe_batches, stream), cut):
        yield from index.probe(chunk, edits)


class _SliceHasher(NamedTuple):
    """Substring hasher that views line slices as the machine word at each offset.

    A hash collision only adds a false-positive candidate.
    """

    words: np.ndarray

    def hash(self, positions: tuple, skip: int, size: int) -> np.ndarray:
        """Hash the `size` characters at offset `skip` from each (row, column) position."""
        if size < _WORD:
            return (self.words[:, skip:][positions] & 256**size - 1) * _HASH_BASE
        hashes = self.words[:, skip + size - _WORD :][positions] * _HASH_BASE
        for offset in range(
            skip, skip + size - _WORD, max(size // _HASHED_WORDS, _WORD)
        ):
            hashes += self.words[:, offset:][positions]
            hashes *= _HASH_BASE
        return hashes

    def signatures(
        self, positions: tuple, width: int, shifts: list[int]
    ) -> list[np.ndarray]:
        """Hash a segment with the next one's first half, and with its second half at each shift."""
        half = width // 2
        segment_hash = _mix_hashes(self.hash(positions, 0, width))
        tail_hashes = (
            self.hash(positions, width + half + shift, width - half) for shift in shifts
        )
        return [
            segment_hash - self.hash(positions, width, half),
            *(segment_hash + tail for tail in tail_hashes),
        ]


def _iter_slice_chunks(
    stream: Iterable[pa.RecordBatch], cut: _SliceSpec
) -> Iterator[np.ndarray]:
    chunk_size = max(
        _PORTION_CHARS * min(len(cut.zones), _CHUNK_ZONES) // len(cut.chars), 1
    )
    for blocks in stream:
        slices = _as_byte_array(blocks["slices"]).view(cut.record)
        yield from (
            slices[start : start + chunk_size]
            for start in range(0, len(slices), chunk_size)
        )


def _as_byte_array(column: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated values of a string or binary column."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]


def _create_hasher(slices: np.ndarray, cut: _SliceSpec) -> _SliceHasher:
    shape = (len(slices), len(cut.chars))
    chars_offset = slices.dtype.fields["chars"][1]
    return _SliceHasher(
        np.ndarray(shape, "<u8", slices, chars_offset, (slices.itemsize, 1))
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 32) * _HASH_BASE


class _BloomFilter:
    """A Bloom filter that sets one bit per hash. The bits are packed to fit in the CPU cache."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._shift = 64 - (hashes.size * _FILTER_BITS + 8).bit_length()
        is_set = np.zeros(2 ** (64 - self._shift), bool)
        is_set[(hashes >> self._shift).view(np.int64)] = True
        self._bytes = np.packbits(is_set, bitorder="little")

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> self._shift).view(np.int64)
        bits = slots.astype(np.uint8) & 7
        slots >>= 3
        return (self._bytes.take(slots) >> bits & 1).view(bool)


class _ZoneIndex:
    """A sorted signature index for one zone, prefiltered by Bloom filters on its segments.

    The lines with the n-th signature form a run (posting list) of `sizes[n]` entries in `rows`,
    starting at `firsts[n]`. An index is packed into the low bits of each signature, so a single
    sort orders by both.
    """

    def __init__(self, segments: np.ndarray, signatures: np.ndarray) -> None:
        """Index two arrays with one row per line; `signatures` tiles the columns of `segments`."""
        sorted_segments = np.sort(segments, axis=None)
        self._present = _BloomFilter(sorted_segments)
        self._confirmed = _BloomFilter(_mix_hashes(sorted_segments))
        self._repeated = _BloomFilter(
            sorted_segments[~batches.mark_run_starts(sorted_segments)]
        )

        self._spare = max(signatures.size, _PORTION_CHARS).bit_length()
        sorted_signatures, entry = self._sorted(
            signatures.ravel(), np.arange(signatures.size)
        )
        # Deduplicate signatures that repeat within a line.
        is_first = batches.mark_run_starts(
            sorted_signatures, entry // signatures.shape[1]
        )
        sorted_signatures, entry = sorted_signatures[is_first], entry[is_first]
        self.rows = (entry // signatures.shape[1]).astype(np.int32)
        self.firsts, self.sizes = (
            run.astype(np.int32) for run in batches.find_runs(sorted_signatures)
        )
        self.signatures = sorted_signatures[self.firsts]
        self._known = _BloomFilter(self.signatures << self._spare)
        self._shared = np.flatnonzero(self.sizes > 1)
        run_starts = self.firsts[self._shared]
        self._segments = segments[
            self.rows[run_starts], entry[run_starts] % segments.shape[1]
        ]

    def may_hold(
        self, windows: np.ndarray, indexed_columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of windows that may match an indexed segment.

        Windows in `indexed_columns` are checked against repeated segments only.
        """
        is_candidate = self._present.may_hold(windows)
        is_candidate[:, indexed_columns] = self._repeated.may_hold(
            windows[:, indexed_columns]
        )
        candidates = np.flatnonzero(is_candidate)
        candidates = candidates.compress(
            self._confirmed.may_hold(_mix_hashes(windows.take(candidates)))
        )
        return np.divmod(candidates, windows.shape[1])

    def find(
        self, signatures: np.ndarray, row: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up `signatures` and return the distinct (run, row) pairs that match."""
        candidates = np.flatnonzero(self._known.may_hold(signatures))
        signatures, row = self._sorted(signatures[candidates], row[candidates])
        starts, counts = batches.find_runs(signatures)
        run = np.repeat(
            np.searchsorted(self.signatures[:-1], signatures[starts]), counts
        )
        is_match = (self.signatures[run] == signatures) & batches.mark_run_starts(
            signatures, row
        )
        return run[is_match], row[is_match]

    def segment(self, runs: np.ndarray) -> np.ndarray:
        """Return the segment hash of each run. The runs must contain more than one line."""
        return self._segments[np.searchsorted(self._shared, runs)]

    def entries(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the run index and position in `rows` of every entry in the given runs."""
        run, offset = batches.expand_counts(self.sizes[runs])
        return runs[run], self.firsts[runs[run]] + offset

    def majority(self, labels: np.ndarray) -> np.ndarray:
        """Return the label shared by more than half of each run's lines, or 0 if there is none."""
        run, position = self.entries(self._shared)
        votes, counts = np.unique(
            run << 32 | labels[self.rows[position]], return_counts=True
        )
        run, label = np.divmod(votes[2 * counts > self.sizes[votes >> 32]], 2**32)
        majority_labels = labels.take(self.rows.take(self.firsts))
        majority_labels[self._shared] = 0
        majority_labels[run] = label
        return majority_labels

    def arrange(self, families: np.ndarray) -> None:
        """Move members of each run's majority `family` to its front, and count them in `kin`."""
        self.family = self.majority(families)
        run, position = self.entries(np.flatnonzero(self.family))
        is_member = families[self.rows[position]] == self.family[run]
        self.kin = np.bincount(run[is_member], minlength=len(self.sizes)).astype(
            np.int32
        )
        self.rows[position] = self.rows[
            position[np.argsort(2 * run - is_member, kind="stable")]
        ]

    def _sorted(
        self, hashes: np.ndarray, numbers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = np.sort(hashes >> self._spare << self._spare | numbers.view(np.uint64))
        return keys >> self._spare, (keys & 2**self._spare - 1).view(np.int64)


class _SegmentIndex:
    """A segment index over one slice of a set of lines, with each line's family assignment."""

    def __init__(
        self, cut: _SliceSpec, indexed_chunks: list[np.ndarray], few: int
    ) -> None:
        self._cut = cut
        self._few = few
        self._held = indexed_chunks
        self._ids, self._lengths = (
            np.concatenate([chunk[name] for chunk in indexed_chunks])
            for name in ("line_id", "length")
        )
        tables = [[] for _ in cut.zones]
        for hasher in (_create_hasher(chunk, cut) for chunk in self._held):
            for table, segments in zip(tables, cut.zones):
                start = segments.start * cut.width - cut.chars.start
                positions = np.s_[
                    :, start : start + len(segments) * cut.width : cut.width
                ]
                head_signatures, tail_signatures = hasher.signatures(
                    positions, cut.width, [0]
                )
                if cut.edits in segments:
                    tail_signatures[:, -1] = head_signatures[:, -1]
                table.append(
                    (
                        hasher.hash(positions, 0, cut.width),
                        np.hstack([head_signatures, tail_signatures]),
                    )
                )
        self._zones = [
            _ZoneIndex(*map(np.vstack, zip(*tables.pop(0)))) for _ in cut.zones
        ]
        self._kept_hits: dict[int, Hits] = {}
        self._families, self._founders = self._found_families()
        for zone in self._zones:
            zone.arrange(self._families)

    def own_matches(self, edits: EditLimitFn) -> Iterator[pa.RecordBatch]:
        """Yield the bucket memberships and self-join matches of the indexed lines."""
        row = np.flatnonzero(self._families)
        yield from self._in_buckets(
            self._ids[row], self._founders[self._families[row]], True
        )
        for segments, zone in zip(self._cut.zones, self._zones):
            run, position = zone.entries(
                np.flatnonzero(zone.sizes - zone.kin > self._few)
            )
            is_nonmember = position >= zone.firsts[run] + zone.kin[run]
            keys = zone.segment(run[is_nonmember]) + segments.start
            yield from self._in_buckets(
                self._ids[zone.rows[position[is_nonmember]]], keys, True
            )
        for start, chunk, hits in self._own_hits():
            yield from self._listed(
                chunk, hits, self._families[start : start + len(chunk)], edits
            )

    def probe(self, chunk: np.ndarray, edits: EditLimitFn) -> Iterator[pa.RecordBatch]:
        """Return the matches for a chunk of lines that are not in this index."""
        hits = self._hits(chunk, indexed=False)
        return self._listed(chunk, hits, np.zeros(len(chunk), np.int32), edits)

    def _found_families(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each indexed line's family (0 if none) and each family's representative signature.

        Each line is labeled with the most frequently matched signature it contains at any shift,
        then adopts the majority label of the lines indexed under that signature. The assignment
        affects performance only, never the result.
        """
        run_offsets = batches.counts_to_offsets(
            [len(zone.sizes) for zone in self._zones]
        )
        match_counts = np.zeros(run_offsets[-1], np.int64)
        best = np.zeros(len(self._ids), np.int64)
        for *_, hits in self._own_hits():
            for offset, (run, _) in zip(run_offsets, hits):
                np.add.at(match_counts, offset + run, 1)
        for start, _, hits in self._own_hits():
            for offset, (run, row) in zip(run_offsets, hits):
                np.maximum.at(
                    best, start + row, match_counts[offset + run] << 32 | offset + run
                )
        for offset, end, zone in zip(run_offsets, run_offsets[1:], self._zones):
            run, position = zone.entries(
                np.flatnonzero(match_counts[offset:end] > _FAMILY_MATCHES)
            )
            np.maximum.at(
                best,
                zone.rows[position],
                match_counts[offset + run] << 32 | offset + run,
            )

        max_matches, run = np.divmod(best, 2**32)
        labels = np.where(max_matches > _FAMILY_MATCHES, run + 1, 0).astype(np.int32)
        majority_labels = np.concatenate(
            [[0], *(zone.majority(labels) for zone in self._zones)]
        )
        labels = np.where(majority_labels[labels] > 0, majority_labels[labels], labels)
        unique_labels, families = np.unique(np.append(labels, 0), return_inverse=True)
        signatures = np.concatenate([zone.signatures for zone in self._zones])
        return families[:-1].astype(np.int32), signatures[unique_labels - 1]

    def _own_hits(self) -> Iterator[tuple[int, np.ndarray, Hits]]:
        """Yield `(start_row, chunk, hits)` for each indexed chunk, with its hits on other lines.

        Hits are cached for the next call only if they use no more memory than the chunk's index.
        """
        start = 0
        for chunk in self._held:
            if not (hits := self._kept_hits.get(start, [])):
                for zone, (run, row) in zip(
                    self._zones, self._hits(chunk, indexed=True)
                ):
                    matches_other = (zone.sizes[run] > 1) | (
                        zone.rows[zone.firsts[run]] != start + row
                    )
                    hits.append((run[matches_other], row[matches_other]))
                if sum(len(run) for run, _ in hits) <= len(chunk) * sum(
                    map(len, self._cut.zones)
                ):
                    self._kept_hits[start] = hits
            yield start, chunk, hits
            start += len(chunk)

    def _hits(self, chunk: np.ndarray, indexed: bool) -> Hits:
        cut = self._cut
        hasher = _create_hasher(chunk, self._cut)
        hits = []
        for segments, zone in zip(cut.zones, self._zones):
            offsets = cut.offsets(segments)
            skip = offsets.start - cut.chars.start
            windows = hasher.hash(np.s_[:, : len(offsets)], skip, cut.width)
            indexed_columns = (
                np.array(segments if indexed else [], np.int64) * cut.width
                - offsets.start
            )
            row, column = zone.may_hold(windows, indexed_columns)
            signatures = hasher.signatures((row, column + skip), cut.width, [-1, 0, 1])
            hits.append(
                zone.find(np.concatenate(signatures), np.tile(row, len(signatures)))
            )
        return hits

    def _listed(
        self,
        chunk: np.ndarray,
        hits: Hits,
        own_families: np.ndarray,
        edits: EditLimitFn,
    ) -> Iterator[pa.RecordBatch]:
        """Yield bucket and pair rows for a chunk's `hits`, skipping hits in a line's own family."""
        ids, lengths = chunk["line_id"], chunk["length"]
        family_hits = [
            (row << 32 | z.family[run], z.kin[run])
            for z, (run, row) in zip(self._zones, hits)
        ]
        family_hits, member_counts = np.hstack(family_hits)
        family_hits, inverse = np.unique(family_hits, return_inverse=True)
        memberships = family_hits[np.bincount(inverse, member_counts) > _FAMILY_MATCHES]
        line, family = np.divmod(memberships, 2**32)
        is_other_family = family != own_families[line]
        yield from self._in_buckets(
            ids[line[is_other_family]], self._founders[family[is_other_family]], False
        )
        memberships = np.append(memberships, np.iinfo(np.int64).max)

        def is_in_family_bucket(line: np.ndarray, family: np.ndarray) -> np.ndarray:
            key = line << 32 | family
            return (family > 0) & (family == own_families[line]) | (
                memberships[memberships.searchsorted(key)] == key
            )

        pairs = [np.empty(0, np.int64)]
        for segments, zone, (run, row) in zip(self._cut.zones, self._zones, hits):
            member_counts = zone.kin[run]
            run_sizes = zone.sizes[run]
            is_hot_key = run_sizes - member_counts > self._few
            keys = zone.segment(run[is_hot_key]) + segments.start
            yield from self._in_buckets(ids[row[is_hot_key]], keys, False)
            skipped = member_counts * is_in_family_bucket(row, zone.family[run])
            starts = zone.firsts[run] + skipped
            counts = np.where(is_hot_key, member_counts, run_sizes) - skipped
            for bounds in batches.chunk_slices(counts, _PORTION_MATCHES):
                hit, offset = batches.expand_counts(counts[bounds])
                other = zone.rows[starts[bounds][hit] + offset]
                pairs.append(_dedup_sorted(row[bounds][hit] << 32 | other))
        line, other = np.divmod(_dedup_sorted(np.concatenate(pairs)), 2**32)
        probe_ids = ids[line]
        indexed_ids = self._ids[other]
        length_diff = lengths[line] - self._lengths[other]
        # Similar lines of equal length match symmetrically, so keep only one direction.
        is_candidate = (length_diff >= (probe_ids <= indexed_ids)) & (
            length_diff <= edits(self._lengths[other])
        )
        is_candidate &= ~is_in_family_bucket(line, self._families[other])
        yield from _build_match_batches(
            probe_ids[is_candidate], self._cut.edits, other=indexed_ids[is_candidate]
        )

    def _in_buckets(
        self, ids: np.ndarray, keys: np.ndarray, indexed: bool
    ) -> Iterator[pa.RecordBatch]:
        bucket = (_mix_hashes(keys) + self._cut.shortest).view(np.int64)
        order = np.lexsort((ids, bucket))
        unique_idx = order[batches.mark_run_starts(ids[order], bucket[order])]
        is_indexed = np.full(len(unique_idx), indexed)
        return _build_match_batches(
            ids[unique_idx],
            self._cut.edits,
            bucket=bucket[unique_idx],
            indexed=is_indexed,
        )


def _dedup_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[batches.mark_run_starts(values)]


def _build_match_batches(
    ids: np.ndarray, edits: int, **columns: np.ndarray
) -> Iterator[pa.RecordBatch]:
    if count := len(ids):
        null_columns = dict.fromkeys(("other", "bucket"), pa.nulls(count, pa.int64()))
        null_columns["indexed"] = pa.nulls(count, pa.bool_())
        yield pa.record_batch(
            {"line_id": ids, "edits": np.full(count, edits), **null_columns, **columns}
        )
