"""Fuzzy line deduplication based on edit distance.

The similarity join uses segment partitioning (Li, Deng, Wang and Feng, "Pass-Join", 2011). A line
that allows t edits is split into t + 1 segments, at least one of which must appear unchanged in any
match. `segments` finds candidates that share a segment, and `edit_distance` verifies them.

Exact duplicates are removed first. Small buckets are expanded into distinct pairs, and heavily
overlapping buckets or pairs are merged. Buckets are verified in tiles of bounded size, and tasks
return a spanning forest of their matches rather than all pairs. Templated text can still produce an
oversized bucket:

- If its lines are similar (e.g. a page counter), a few tiles per line connect nearly all of them.
  Only outsiders, the lines outside the largest component, are then compared with the whole bucket.
- If they are dissimilar (e.g. random ids), a second pigeonhole argument splits the bucket. This
  requires a low edit threshold; longer lines are compared tile by tile instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.functions.columns import ColumnOrName
from vendaval.llm import batches
from vendaval.llm.corpus import DOCUMENT_KEY
from vendaval.llm.edit_distance import (
    to_code_points,
    compact_codes,
    pairs_within_edit_distance,
)
from vendaval.llm.screening import bloom_prefilter
from vendaval.llm.segments import find_segment_matches
from vendaval.llm.units import UnitConfig, find_first_occurrences, keep_units
from vendaval.operators import bloom
from vendaval.operators.components import connected_components
from vendaval.operators.joins import skew_safe_join, union_all
from vendaval.runtime.scratch import materialize_and_cleanup, materialize

# Approximate number of lines on each side (indexed and probing) that a task compares at a time.
TILE_LINES = 512
# Buckets with at most this many lines are expanded into pairs.
_SMALL_BUCKET_LINES = 48
# Buckets are merged only if their pair count grows by at most this factor.
_MERGED_BUCKET_PAIRS = 4
# Buckets with more than `_OUTSIDER_TILES` tiles of outsiders are split, up to `_MAX_SPLITS` times.
_OUTSIDER_TILES, _MAX_SPLITS = 4, 3
# Candidate pairs per chunk. Kept small so that edges already found prune most later candidates.
_CHUNK_PAIRS = 2**14
# Above this edit threshold, alphabets are too small for `_hash_projections` to distinguish lines.
_SPLIT_EDITS = 4
# Characters per chunk when counting bigrams.
_SKETCH_CHARS = 2**17
_BIGRAM_BINS = 256
# Width of the size prefix in bytes, and lines per page (the unit a length-filtered scan can skip).
_SIZE_BYTES, _PAGE_LINES = 4, 1000


@dataclass(frozen=True)
class EditTolerance:
    """Allow one edit per `chars_per_edit` characters of the shorter line, up to `max_edits` if set.

    Short lines may still differ by up to `typos` edits, one per `chars_per_typo` characters.
    """

    max_edits: int | None = None
    chars_per_edit: int = 20
    typos: int = 2
    chars_per_typo: int = 10

    def __post_init__(self) -> None:
        if min(self.max_edits or 0, self.typos) < 0:
            raise ValueError("max_edits and typos must be at least 0")
        if min(self.chars_per_edit, self.chars_per_typo) < 2:
            raise ValueError("chars_per_edit and chars_per_typo must be at least 2")

    def edits(self, length: np.ndarray) -> np.ndarray:
        typos = np.minimum(length // self.chars_per_typo, self.typos)
        edits = np.maximum(length // self.chars_per_edit, typos)
        return edits if self.max_edits is None else np.minimum(edits, self.max_edits)


def dedup_similar_lines(
    docs: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    units: UnitConfig = UnitConfig(),
    rank: ColumnOrName | None = None,
    report: str | None = "removed",
) -> DataFrame:
    """Deduplicate similar lines in `text`, keeping the earliest line of each cluster.

    Clusters are the connected components of normalised lines within `tolerance`. Ranks, ties,
    blank lines, null texts, duplicate rows and `report` are handled as in `units.dedup_units`.
    """

    def get_earliest_lines() -> DataFrame:
        clusters = cluster_lines(docs, tolerance, units, rank)
        merged = (
            clusters.filter("NOT single")
            .groupBy("class_id")
            .agg(F.min("first").alias("first"))
        )
        earliest = union_all(
            part.select("first.*") for part in (clusters.filter("single"), merged)
        )
        return earliest.select(*DOCUMENT_KEY, "start")

    retained_lines = materialize_and_cleanup(
        docs.sparkSession, get_earliest_lines, "kept"
    )
    # A document's lines are spread across partitions, so map-side aggregation would not help.
    return keep_units(docs, units, retained_lines.repartition(*DOCUMENT_KEY), report)


def cluster_lines(
    docs: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    units: UnitConfig = UnitConfig(),
    rank: ColumnOrName | None = None,
) -> DataFrame:
    """Return each distinct normalised `line` with its `copies`, `first` occurrence and `class_id`.

    Most lines have no match. Those that a Bloom filter proves to be `single` skip further shuffles.
    """
    distinct = find_first_occurrences(docs, units, _size_prefixed_key, rank).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.substr("key", F.lit(_SIZE_BYTES + 1)).cast("string").alias("line"),
        "copies",
        "first",
    )
    lines = materialize(_with_length(distinct), "lines", page_rows=_PAGE_LINES)
    components = connected_components(
        _build_edges(lines.select("line_id", "line", "length"), tolerance)
    )
    bloom_filter = materialize(bloom.build_bloom_filter(components.select("node")))
    singletons, candidates = (
        bloom.apply_bloom_filter(lines, "line_id", bloom_filter, how)
        for how in ("anti", "semi")
    )
    candidates = candidates.join(components, F.col("line_id") == F.col("node"), "left")
    parts = singletons.withColumn("single", F.lit(True)), candidates.withColumn(
        "single", F.lit(False)
    )
    return union_all(parts).select(
        "line",
        "copies",
        "first",
        F.coalesce("component", "line_id").alias("class_id"),
        "single",
    )


def find_similarity_edges(
    lines: DataFrame, tolerance: EditTolerance, tile: int = TILE_LINES
) -> DataFrame:
    """Return verified `line_id` edges `(a, b)` connecting all distinct lines within tolerance."""
    return _build_edges(_with_length(lines), tolerance, tile)


def _size_prefixed_key(line: bytes) -> bytes:
    """Build a key that sorts by size, so exact deduplication keeps each length band together."""
    return len(line).to_bytes(_SIZE_BYTES, "big") + line


def _with_length(lines: DataFrame) -> DataFrame:
    return lines.withColumn("length", F.length("line"))


def _build_edges(
    lines: DataFrame, tolerance: EditTolerance, tile: int = TILE_LINES
) -> DataFrame:
    build_entries = partial(
        _build_bucket_entries, lines, tolerance, min(tile, _SMALL_BUCKET_LINES)
    )
    entries = materialize_and_cleanup(lines.sparkSession, build_entries, "entries")
    edge_dfs = []

    def verify_tiles(tiles: DataFrame) -> None:
        verify_batch = partial(_verify_edges, tolerance=tolerance)
        tiles = tiles.select("bucket", "tile", "line_id", "line", "indexed", "probing")
        edges = batches.map_groups(
            tiles, ["bucket", "tile"], verify_batch, "a long, b long"
        )
        edge_dfs.append(materialize(edges, "links"))

    for split_depth in range(_MAX_SPLITS + 1):
        entries = entries.withColumn("probing", F.lit(True))
        verify_tiles(
            entries.withColumn("tile", _hash_salt(F.ceil(F.col("size") / tile)))
        )
        oversized = entries.filter(F.col("size") > tile)
        if oversized.isEmpty():
            break
        sorted_tile_id = F.expr(f"monotonically_increasing_id() div {tile}")
        verify_tiles(
            materialize(
                oversized.orderBy("bucket", "line").withColumn("tile", sorted_tile_id)
            )
        )

        marked = materialize(_mark_outsiders(oversized, union_all(edge_dfs)), "crowded")
        skip_split = (F.col("outsiders") <= _OUTSIDER_TILES * tile) | (
            split_depth == _MAX_SPLITS
        )
        skip_split |= F.col("edits") > _SPLIT_EDITS
        verify_tiles(_tile_outsider_comparisons(marked.filter(skip_split), tile))
        if marked.filter(~skip_split).isEmpty():
            break
        entries = _split_buckets(marked.filter(~skip_split), seed=split_depth)
    return union_all(edge_dfs)


def _build_bucket_entries(
    lines: DataFrame, tolerance: EditTolerance, few: int
) -> DataFrame:
    """Return `bucket, size, edits, line_id, indexed, line` for lines that share a segment."""
    matches = find_segment_matches(lines, tolerance.edits, few)
    large_buckets = (
        matches.filter("bucket IS NOT NULL")
        .groupBy("bucket", "line_id")
        .agg(F.max("edits").alias("edits"), F.max("indexed").alias("indexed"))
    )
    star_buckets = _build_star_buckets(matches.filter("other IS NOT NULL"))
    members = materialize(
        _merge_overlapping_buckets(
            materialize(union_all([_prune_buckets(large_buckets), star_buckets]))
        )
    )
    texts = bloom_prefilter(
        lines.select("line_id", "line"), "line_id", members.select("line_id")
    )
    return members.join(texts, "line_id")


def _build_star_buckets(pairs: DataFrame) -> DataFrame:
    """Bucket each line with its higher-id candidates, indexing only that line.

    Long near-duplicates share many segment buckets but only one star bucket. Verifying a star is
    linear in its line count, so its `size` is set to that of a pair.
    """
    hub_expr = "least(line_id, other) hub"
    endpoint_expr = "explode(array(line_id, other)) line_id"
    endpoints = pairs.selectExpr(hub_expr, endpoint_expr, "edits").groupBy(
        "hub", "line_id"
    )
    return endpoints.agg(F.max("edits").alias("edits")).selectExpr(
        "*", "xxhash64(hub) bucket", "2L size", "line_id = hub indexed"
    )


def _merge_overlapping_buckets(entries: DataFrame) -> DataFrame:
    """Merge heavily overlapping buckets so that a group of near-duplicates is compared only once.

    A bucket's `hub` is its minimum line id. Its `family` is the minimum hub of all buckets that
    contain that line.
    """
    families = entries.groupBy(F.col("line_id").alias("hub")).agg(
        F.min("hub").alias("family")
    )
    entries = materialize(
        skew_safe_join(entries, materialize(families), "hub", spread_by="line_id")
    )
    line_aggs = map(
        F.expr, ("max(indexed) indexed", "max(edits) edits", "sum(size) met")
    )
    merged = materialize(entries.groupBy("family", "line_id").agg(*line_aggs))
    dense_families = materialize(
        merged.groupBy("family")
        .agg(
            F.count("*").alias("size"),
            F.max("edits").alias("edits"),
            F.avg("met").alias("met"),
        )
        .filter(F.col("size") <= _MERGED_BUCKET_PAIRS * F.col("met"))
        .selectExpr("family", "xxhash64(family, 'united') bucket", "size", "edits")
    )
    parts = (
        skew_safe_join(
            merged.drop("edits"), dense_families, "family", spread_by="line_id"
        ),
        skew_safe_join(
            entries,
            dense_families.select("family"),
            "family",
            "anti",
            spread_by="line_id",
        ),
    )
    return union_all(
        part.select("bucket", "size", "edits", "line_id", "indexed") for part in parts
    )


def _prune_buckets(entries: DataFrame) -> DataFrame:
    """Keep buckets with an indexed line and at least one other line, adding `size` and `hub`.

    Buckets with identical entries are deduplicated, so long near-duplicates are not compared once
    per segment.
    """
    entries = materialize(entries, "signatures")
    members_hash = F.bit_xor(F.xxhash64("line_id", "indexed")).alias("members")
    hub = F.min("line_id").alias("hub")
    valid_buckets = materialize(
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.max("indexed").alias("has_segment"),
            members_hash,
            hub,
        )
        .filter("size > 1 AND has_segment")
        .groupBy("members", "size", "hub")
        .agg(F.min("bucket").alias("bucket"))
        .drop("members")
    )
    candidates = bloom_prefilter(entries, "bucket", valid_buckets.select("bucket"))
    return materialize(
        skew_safe_join(
            candidates, valid_buckets, "bucket", spread_by="line_id", skew_of=entries
        )
    )


def _mark_outsiders(entries: DataFrame, edges: DataFrame) -> DataFrame:
    """Flag lines outside their bucket's largest component as `outsider` and add their count."""
    components = connected_components(edges).withColumnRenamed("node", "line_id")
    clustered = entries.join(components, "line_id", "left").withColumn(
        "component", F.coalesce("component", "line_id")
    )
    largest = (
        clustered.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max_by(component, count) AS largest"),
            F.expr("sum(count) - max(count) AS outsiders"),
        )
    )
    marked = skew_safe_join(
        clustered, materialize(largest), "bucket", spread_by="line_id", skew_of=entries
    )
    return marked.withColumn("outsider", F.expr("component != largest")).filter(
        "outsiders > 0"
    )


def _tile_outsider_comparisons(entries: DataFrame, tile: int) -> DataFrame:
    """Build a tile grid per bucket: lines probe one column, and outsiders are indexed in one row."""
    height, width = (
        F.ceil(F.col(count_col) / tile) for count_col in ("outsiders", "size")
    )
    row = _hash_salt(height)
    column = _hash_salt(width)
    probe_tiles = F.sequence(column, column + (height - 1) * width, width)
    index_tiles = F.when(
        F.col("outsider"), F.sequence(row * width, (row + 1) * width - 1)
    )
    tile_id = F.explode(F.array_union(probe_tiles, index_tiles.otherwise(F.array())))
    tiles = entries.withColumn("tile", tile_id)
    in_row = F.col("tile").between(row * width, (row + 1) * width - 1)
    roles = {
        "indexed": F.col("outsider") & in_row,
        "probing": F.col("tile") % width == column,
    }
    return tiles.withColumns(roles)


def _split_buckets(entries: DataFrame, seed: int) -> DataFrame:
    """Split each bucket so that any two of its similar lines still share a sub-bucket."""
    projection_udf = batches.text_udf(
        partial(_hash_projections, seed=seed), "array<long>"
    )
    exploded = entries.withColumn(
        "shadow", F.explode(projection_udf("line", 2 * F.col("edits") + 1))
    )
    bucket = F.xxhash64("bucket", "shadow").alias("bucket")
    return _prune_buckets(
        exploded.select(bucket, "edits", "line_id", "indexed", "line")
    )


def _hash_salt(num_salts: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "line_id"), num_salts)


def _hash_projections(column: pa.Array, counts: pa.Array, seed: int) -> pa.Array:
    """Hash each line's projection onto each of k character classes, with k given by `counts`.

    A projection keeps only the characters of one class. An edit affects at most two classes, so
    lines within (k - 1) / 2 edits share a projection. Each block of k code points is assigned one
    per class, using a random permutation determined by `seed`.
    """

    @cache
    def build_class_lookup(num_classes: int) -> np.ndarray:
        blocks = np.tile(np.arange(num_classes), (256, 1))
        return np.random.default_rng(seed).permuted(blocks, axis=1).ravel()

    def hash_line(line: str, num_classes: int) -> list[int]:
        codes, _ = to_code_points([line])
        classes = build_class_lookup(num_classes)[codes % (256 * num_classes)]
        return [
            xxhash.xxh32_intdigest(codes[classes == n].tobytes(), n)
            for n in range(num_classes)
        ]

    return pa.array(
        map(hash_line, column.to_pylist(), counts.to_pylist()), pa.list_(pa.int64())
    )


def _verify_edges(
    tiles: pa.RecordBatch, tolerance: EditTolerance
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the similar pairs in a batch of complete tiles."""
    ids, first_rows, row_to_line = np.unique(
        tiles["line_id"], return_index=True, return_inverse=True
    )
    codes, lengths = to_code_points(
        batches.to_string_list(tiles["line"].take(first_rows))
    )
    codes = compact_codes(codes)
    offsets = batches.counts_to_offsets(lengths)
    sketch = _count_bigrams(codes, lengths)
    roots = np.arange(len(ids))
    edges = []
    max_edits = tolerance.edits(lengths)

    def generate_candidates() -> Iterator[np.ndarray]:
        for indexed, probing in _generate_tile_pairs(tiles):
            left = row_to_line[indexed]
            right = row_to_line[probing]
            edits = np.minimum(max_edits[left], max_edits[right])
            is_candidate = (roots[left] != roots[right]) & (
                abs(lengths[left] - lengths[right]) <= edits
            )
            left = left[is_candidate]
            right = right[is_candidate]
            edits = edits[is_candidate]
            bigram_diffs = np.abs(
                sketch.take(left, axis=0) - sketch.take(right, axis=0)
            ).view(np.uint8)
            may_match = bigram_diffs.sum(axis=1, dtype=np.uint16) <= 4 * edits
            yield np.stack([left[may_match], right[may_match], edits[may_match]])

    for left, right, edits in _coalesce_pair_chunks(generate_candidates()):
        # Verify one pair per component first. For near-duplicates, this prunes most other pairs.
        is_first = np.zeros(len(left), bool)
        is_first[np.unique(roots[right], return_index=True)[1]] = True
        for mask in (is_first, ~is_first):
            mask = mask & (roots[left] != roots[right])
            a, b = left[mask], right[mask]
            is_match = pairs_within_edit_distance(codes, offsets, a, b, edits[mask])
            edges += _union_pairs(roots, a[is_match], b[is_match])
    endpoints = ids[np.array(edges, np.int64).reshape(-1, 2)]
    yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _coalesce_pair_chunks(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Coalesce chunks (one column per pair), as small ones take as many steps to verify as large."""
    buffer, num_pairs = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (num_pairs := num_pairs + chunk.shape[1]) >= _CHUNK_PAIRS:
            yield np.hstack(buffer)
            buffer, num_pairs = [], 0
    if num_pairs:
        yield np.hstack(buffer)


def _union_pairs(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> list[tuple[int, int]]:
    """Apply union-find to the pairs and return those that merge two components.

    `parents` is updated in place and maps each line directly to its root on both entry and exit.
    """

    def find_root(line: int) -> int:
        while parents[line] != line:
            parents[line] = parents[parents[line]]
            line = parents[line]
        return line

    edges = []
    for a, b in zip(left.tolist(), right.tolist()):
        if (root_a := find_root(a)) != (root_b := find_root(b)):
            parents[root_b] = root_a
            edges.append((a, b))
    while (parents != parents[parents]).any():
        parents[:] = parents[parents]
    return edges


def _generate_tile_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row indices pairing each indexed line with each probing line in its tile.

    Two lines that are both indexed and probing are paired only once.
    """
    tile = np.cumsum(
        batches.mark_run_starts(*batches.to_numpy_columns(tiles, "bucket", "tile"))
    )
    roles = batches.to_numpy_columns(tiles, "indexed", "probing")
    has_both, (indexed, probing) = np.logical_and(*roles), map(np.flatnonzero, roles)
    begin, end = (
        np.searchsorted(tile[probing], tile[indexed], side)
        for side in ("left", "right")
    )
    for chunk in batches.chunk_slices(end - begin, _CHUNK_PAIRS):
        row, offset = batches.expand_counts(end[chunk] - begin[chunk])
        left = indexed[chunk][row]
        right = probing[begin[chunk][row] + offset]
        dedup_mask = (left < right) | ~(has_both[left] & has_both[right])
        yield left[dedup_mask], right[dedup_mask]


def _count_bigrams(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count each line's bigrams per hash bin, modulo 256.

    One edit changes the counts by at most four in total.
    """
    offsets = batches.counts_to_offsets(lengths)
    counts = np.empty((len(lengths), _BIGRAM_BINS), np.int8)
    for chunk in batches.chunk_slices(lengths, _SKETCH_CHARS):
        chunk_codes = codes[offsets[chunk.start] : offsets[chunk.stop]].astype(np.uint8)
        prev_codes = np.roll(chunk_codes, 1)
        prev_codes[offsets[chunk] - offsets[chunk.start]] = 0
        bin_index = np.repeat(
            np.arange(chunk.stop - chunk.start) * _BIGRAM_BINS, lengths[chunk]
        )
        bin_index += prev_codes * 0x9D + chunk_codes
        counts[chunk] = np.bincount(bin_index, minlength=counts[chunk].size).reshape(
            -1, _BIGRAM_BINS
        )
    return counts
