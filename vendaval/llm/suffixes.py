"""Remove long duplicate substrings using distributed prefix doubling over all suffixes.

Suffixes with the same first h bytes share a rank, defined as their lowest position. Each round
pairs the rank at a position with the rank h bytes later, sorts the pairs in Spark, and reranks
them, doubling h. Suffixes with a unique rank are discarded. Any suffix remaining when h reaches
the threshold starts a duplicate substring. Three optimizations keep the cost down:

- Suffixes whose minimizer occurs only once in the corpus are unique and are filtered out first.
- Initial ranks are computed directly from the bytes, using prefixes a quarter of the threshold.
- Within a duplicate substring, positions and ranks increase together, so ranks are run-length
  encoded: a row `(position, length, rank)` represents `length` suffixes. Only the distinct
  phrases around a very frequent minimizer are shuffled as one row per byte.

Identical runs are aggregated before ranking, so even a passage in a third of all documents
produces one row per task. The groups that are ranked together have a fixed maximum size.
"""

from __future__ import annotations

from functools import partial

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendaval.llm import suffix_runs as runs
from vendaval.llm.batches import map_groups, text_udf
from vendaval.llm.corpus import DOCUMENT_KEY, collect_per_document, texts
from vendaval.llm.minimizers import doubling_steps
from vendaval.llm.screening import bloom_prefilter
from vendaval.operators.joins import skew_safe_join
from vendaval.runtime.scratch import materialize_and_cleanup, materialize

MIN_BYTES = 200

# Minimizers with more distinct phrases than this are skewed and are ranked by a Spark aggregation.
PHRASE_SKEW_THRESHOLD = 4096


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, crowd: int = PHRASE_SKEW_THRESHOLD
) -> DataFrame:
    """Remove duplicate substrings, returning `doc_id, text_hash, n_bytes, removed, kept` per row.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` that also occurs
    at another position, in the same document or a different one. All occurrences are removed.
    `removed` lists the maximal spans as `start` and `end` byte offsets. `kept` is the remaining
    text, stored as binary because a removal may split a character.

    Nothing is removed from null or short texts. Duplicate rows do not match each other and are
    all returned. Rows with a null id are dropped.
    """
    spark = docs.sparkSession
    rows = texts(docs).withColumn("text", F.col("text").cast("binary"))

    def find_duplicate_spans() -> DataFrame:
        regions = materialize_and_cleanup(
            spark, partial(_find_candidate_regions, rows, min_bytes), "regions"
        )
        depth = max(min_bytes // 4, 1)
        ranks = materialize_and_cleanup(
            spark, partial(_compute_initial_ranks, regions, depth, crowd), "ranks"
        )
        for offset in doubling_steps(depth, min_bytes):
            ranks = materialize_and_cleanup(
                spark, partial(_run_doubling_round, ranks, offset), "ranks"
            )
        start = F.col("start") + F.col("position") - F.col("region")
        return ranks.join(
            regions.select("region", *DOCUMENT_KEY, "start"), "region"
        ).select(
            *DOCUMENT_KEY,
            start.alias("start"),
            (start + F.col("length") + min_bytes - 1).alias("end"),
        )

    spans = materialize_and_cleanup(spark, find_duplicate_spans, "repeats")
    remove_spans_udf = text_udf(
        runs.remove_spans,
        "struct<removed: array<struct<start: long, end: long>>, kept: binary>",
    )
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    return (
        collect_per_document(rows, spans, F.struct("start", "end"), "spans")
        .select(*DOCUMENT_KEY, n_bytes, remove_spans_udf("text", "spans").alias("cut"))
        .select(*DOCUMENT_KEY, "n_bytes", "cut.*")
    )


def _find_candidate_regions(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Return the regions of text whose suffixes may be duplicates.

    Each row has the document key, the `start` offset in that document, the region's `bytes`, and
    `region`, the global position of its first byte. No window of `min_bytes` lies in two regions.
    """
    find_anchors = partial(runs.find_anchors, min_bytes=min_bytes)
    schema = "doc_id long, text_hash long, start int, length int, anchor long"
    anchors = materialize(rows.mapInArrow(find_anchors, schema), "anchors")
    duplicate_anchors = materialize(
        anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    prefiltered = bloom_prefilter(anchors, "anchor", duplicate_anchors)
    candidates = skew_safe_join(
        prefiltered,
        duplicate_anchors,
        "anchor",
        "semi",
        spread_by="doc_id",
        skew_of=anchors,
    )
    end = F.col("start") + F.col("length") + (min_bytes - 1)
    spans = candidates.groupBy(DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", end.alias("end")))).alias("spans")
    )
    unique_docs = rows.join(materialize(spans), DOCUMENT_KEY).dropDuplicates(
        DOCUMENT_KEY
    )
    schema = "region long, doc_id long, text_hash long, start long, bytes binary"
    return unique_docs.mapInArrow(
        partial(runs.cut_regions, min_bytes=min_bytes), schema
    )


def _compute_initial_ranks(regions: DataFrame, depth: int, crowd: int) -> DataFrame:
    """Rank suffixes by their first `depth` bytes and return runs of those that are not unique.

    Regions are parsed into phrases, each covering consecutive suffixes that share a minimizer.
    Equal prefixes can only occur in phrases with the same minimizer, so those are ranked together.
    """
    schema = "region long, position long, anchor long, phrase binary"
    distinct_phrases = materialize(
        regions.mapInArrow(partial(runs.parse_phrases, depth=depth, form=bytes), schema)
        .groupBy("anchor", "phrase")
        .agg(F.min("position").alias("first"), F.count("*").alias("copies")),
        "phrases",
    )
    skewed_anchors = materialize(
        distinct_phrases.groupBy("anchor").count().filter(F.col("count") > crowd)
    )
    flagged_phrases = skew_safe_join(
        distinct_phrases, skewed_anchors, "anchor", "left", spread_by="first"
    )
    ranked = map_groups(
        flagged_phrases.filter("count IS NULL").drop("count"),
        ["anchor"],
        partial(runs.rank_phrases, depth=depth),
        "phrase binary, skip long, length long, rank long",
    ).unionByName(
        _rank_skewed_phrases(flagged_phrases.filter("count IS NOT NULL"), depth)
    )

    parse_hashed_phrases = partial(
        runs.parse_phrases, depth=depth, form=xxhash.xxh3_128_digest
    )
    occurrences = materialize(
        regions.mapInArrow(parse_hashed_phrases, schema).drop("anchor"), "uses"
    )
    return _join_ranks_to_occurrences(
        occurrences, materialize(ranked, "ranked"), ["phrase"]
    )


def _rank_skewed_phrases(phrases: DataFrame, depth: int) -> DataFrame:
    """Rank phrases like `runs.rank_phrases`, grouping by prefix so no task holds all of them."""
    digest = text_udf(runs.digests, "binary")("phrase").alias("digest")
    prefix_offsets = F.explode(
        F.sequence(F.lit(0), F.octet_length("phrase") - depth)
    ).alias("skip")
    prefixes = materialize(
        phrases.select("*", digest)
        .select("*", prefix_offsets)
        .selectExpr(
            "digest AS phrase",
            "skip",
            "copies",
            "first + skip AS position",
            f"substring(phrase, skip + 1, {depth}) AS prefix",
        )
    )
    ranks = prefixes.groupBy("prefix").agg(
        F.min("position").alias("rank"), F.sum("copies").alias("n")
    )
    duplicate_prefixes = skew_safe_join(
        prefixes, ranks.filter("n > 1"), "prefix", spread_by="position"
    )
    # Gaps and islands: within a run, both `rank - skip` (the shift) and `skip - row_number` are
    # constant. A shift can recur after a different one, in which case it starts a new run.
    row_number = F.row_number().over(
        Window.partitionBy("phrase", "shift").orderBy("skip")
    )
    return (
        duplicate_prefixes.withColumn("shift", F.expr("rank - skip"))
        .withColumn("dropped", F.col("skip") - row_number)
        .groupBy("phrase", "dropped", "shift")
        .agg(F.min("skip").alias("skip"), F.count("*").alias("length"))
        .selectExpr("phrase", "skip", "length", "skip + shift AS rank")
    )


def _run_doubling_round(ranks: DataFrame, offset: int) -> DataFrame:
    """Rerank each suffix by its current rank and the rank `offset` bytes later."""
    pair_key = ["left", "gap", "size"]
    schema = "region long, position long, left long, gap long, size long"
    pair_ranks = partial(runs.pair_ranks, offset=offset)
    pairs = materialize(
        map_groups(ranks, ["region"], pair_ranks, schema, order=["position"]), "pairs"
    )
    distinct_pairs = pairs.groupBy(pair_key).agg(
        F.min("position").alias("first"), F.count("*").alias("copies")
    )
    reranked = map_groups(
        distinct_pairs.withColumn("block", F.expr(f"left div {runs.BLOCK_RANKS}")),
        ["block", "gap"],
        runs.rerank_pairs,
        "left long, gap long, size long, skip long, length long, rank long",
        order=["left"],
    )
    return _join_ranks_to_occurrences(
        pairs, materialize(reranked, "reranked"), pair_key
    )


def _join_ranks_to_occurrences(
    occurrences: DataFrame, ranked: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join the ranks of each distinct run back to all of its occurrences."""
    joined = skew_safe_join(occurrences, ranked, join_keys, spread_by="position")
    return joined.selectExpr("region", "position + skip AS position", "length", "rank")
