"""Detect near-duplicate documents with SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance r share a variant within half that distance of each. Every
distinct fingerprint therefore emits its Hamming ball of half the radius, and Spark shuffles on the
variants. A bucket holds at most one fingerprint per point in that ball (65 for r = 2), regardless
of the number of duplicates.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendaval.functions.columns import constant_array
from vendaval.llm.batches import counts_to_offsets, expand_counts, text_udf
from vendaval.llm.corpus import DOCUMENT_KEY, join_results, texts
from vendaval.operators.components import connected_components
from vendaval.operators.joins import skew_safe_join
from vendaval.runtime.scratch import materialize_and_cleanup, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a non-null text column.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half the shingles, including duplicates. Text shorter than a shingle
    counts as one shingle, and text with no words has a fingerprint of zero.
    """
    return text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id, text_hash, fingerprint, component_id` for each row.

    Fingerprints are connected if they differ in at most `max_distance` bits. `component_id` is the
    lowest document ID in the connected component. Null and blank texts all have a fingerprint of
    zero, so they form one group. Duplicate rows are preserved; rows without an ID are dropped.
    """

    def build_groups() -> DataFrame:
        fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        doc_fingerprints = materialize(
            texts(docs).select(*DOCUMENT_KEY, fingerprint_col), "fingerprints"
        )
        nodes = materialize(
            doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
        )
        components = connected_components(find_hamming_edges(nodes, max_distance))
        members = materialize(
            nodes.join(
                components, F.col("fingerprint") == F.col("node"), "left"
            ).select(
                "fingerprint",
                "first",
                F.coalesce("component", "fingerprint").alias("component"),
            )
        )
        component_ids = members.groupBy("component").agg(
            F.min("first").alias("component_id")
        )
        labeled_members = skew_safe_join(
            members, component_ids, "component", spread_by="fingerprint"
        )
        groups = skew_safe_join(
            doc_fingerprints, labeled_members, "fingerprint", spread_by="doc_id"
        )
        return groups.select(*DOCUMENT_KEY, "fingerprint", "component_id")

    return materialize_and_cleanup(docs.sparkSession, build_groups, "groups")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the row with the lowest ID in each group, unchanged. Duplicate rows are kept once."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_keys = (
        groups.filter("doc_id = component_id").select(DOCUMENT_KEY).distinct()
    )
    canonical_docs = join_results(docs, canonical_keys, "inner")
    # The join has already co-located duplicate rows, so this window needs no extra shuffle.
    window = Window.partitionBy("results.doc_id", "results.text_hash").orderBy(
        "results.doc_id"
    )
    ranked = canonical_docs.select(
        F.struct("docs.*").alias("row"), F.row_number().over(window).alias("n")
    )
    return ranked.filter("n = 1").select("row.*")


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified edges `(a, b)` connecting all distinct fingerprints within `max_distance`.

    Each fingerprint in a bucket is paired only with the center, the fingerprint nearest to the
    bucket's variant. Any pair within `max_distance` shares a bucket whose center is within
    `max_distance` of both.
    """
    masks = constant_array(flip_masks(64, (max_distance + 1) // 2), "long")
    variants = fingerprints.select(
        "fingerprint", F.explode(masks).alias("flips")
    ).selectExpr("fingerprint ^ flips AS variant", "flips")
    bucket_window = Window.partitionBy("variant").orderBy(F.bit_count("flips"), "flips")
    center_flips = F.first("flips").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    pairs = (
        variants.withColumn("centre", center_flips)
        .filter("flips != centre")
        .selectExpr("variant ^ centre AS a", "variant ^ flips AS b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )
    return pairs.distinct().filter(F.expr("bit_count(a ^ b)") <= max_distance)


def flip_masks(width: int, radius: int) -> list[int]:
    """Return every signed 64-bit mask with at most `radius` of the lowest `width` bits set."""
    bits = [1 << i if i < 63 else -(1 << 63) for i in range(width)]
    return [
        sum(subset)
        for count in range(radius + 1)
        for subset in combinations(bits, count)
    ]


def _compute_fingerprints(column: pa.Array, shingle_words: int) -> pa.Array:
    shingles, counts = _shingles(column, shingle_words)
    digests = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    hashes = np.fromiter(digests, np.uint64, len(shingles))
    nonempty_rows = np.flatnonzero(counts)
    starts = counts_to_offsets(counts)[nonempty_rows]
    threshold = counts[nonempty_rows] // 2

    # Count two bit positions per sum, one in each half of a 64-bit word.
    fingerprints = np.zeros(len(column), np.uint64)
    for bit in range(32 if len(nonempty_rows) else 0):
        packed_counts = np.add.reduceat((hashes >> bit) & 0x1_0000_0001, starts)
        for position, count in (
            (bit, packed_counts & 0xFFFF_FFFF),
            (bit + 32, packed_counts >> 32),
        ):
            fingerprints[nonempty_rows] |= (count > threshold).astype(
                np.uint64
            ) << position
    return pa.array(fingerprints.view(np.int64))


def _shingles(column: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles of all texts as bytes, and the shingle count per text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(column))
    tokenized = pc.ascii_split_whitespace(trimmed)
    words = tokenized.flatten().cast(pa.large_binary())
    word_counts = tokenized.value_lengths().to_numpy()
    counts = np.maximum(word_counts - shingle_words + 1, 1) * (
        pc.binary_length(trimmed).to_numpy() > 0
    )
    row, offset = expand_counts(counts)
    start = counts_to_offsets(word_counts)[row] + offset
    remaining = word_counts[row] - offset
    parts = [
        words.take(pa.array(start + i, mask=remaining <= i))
        for i in range(shingle_words)
    ]
    separator = pa.scalar(b" ", pa.large_binary())
    shingles = pc.binary_join_element_wise(*parts, separator, null_handling="skip")
    return shingles.to_numpy(zero_copy_only=False), counts
