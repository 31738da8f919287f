"""Corpus jobs that each take `(spark, data_dir)` and process a full table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval.llm import (
    credentials,
    decontamination,
    edit_join,
    packing,
    privacy,
    simhash,
    suffixes,
    top_k,
    toxicity,
    units,
)
from vendaval.llm.corpus import DOCUMENT_KEY, collect_per_document, texts
from vendaval.llm.tokens import Vocabulary, get_tokenizer_path
from vendaval.sources.dataset import read_table

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
QUERY_EVERY = 50
NEIGHBOURS = 5
FOLDS = 5
PASSAGES = units.UnitConfig("sentence", min_words=20)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and its matched benchmark items with positions."""
    docs = read_table(spark, data_dir, "documents")
    matches = decontamination.find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )
    match = F.struct("start_word", "n_words", "item_id", "distance", "similarity")
    return collect_per_document(
        texts(docs).select(DOCUMENT_KEY), matches, match, "matches"
    ).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
        "matches",
    )


def repeated_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines, and sentences that repeat 20 or more consecutive words."""
    return _summarise_removals(
        units.dedup_units(read_table(spark, data_dir, "documents"), PASSAGES)
    )


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences that each match the corpus's source distribution."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` and return each chunk's sequence position, token `ids` and their checksum."""
    chunks = packing.pack(
        docs, Vocabulary(get_tokenizer_path(TOKENIZER)), END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    placement_cols = ("doc_tokens", "sequence_id", "offset")
    return chunks.select(
        "doc_id", "start", "length", checksum, *placement_cols, "source", "ids"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by maximum integer inner product."""
    vectors = top_k.quantise(read_table(spark, data_dir, "embeddings"))
    return top_k.top_k(
        vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within 5% edit distance of an earlier line from every document."""
    return _summarise_removals(
        edit_join.dedup_similar_lines(read_table(spark, data_dir, "documents"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scores, _ = toxicity.score_toxicity(docs, training_labels(spark, data_dir))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for credentials, treating each source as an owner and each document as a repository."""
    scanned = credentials.scan_secrets(read_table(spark, data_dir, "documents"))
    kinds = [
        detector.kind
        for detector in credentials.BASE_DETECTORS + credentials.WIDE_DETECTORS
    ]
    base_kinds = kinds[: len(credentials.BASE_DETECTORS)]
    return scanned.select(
        "doc_id",
        *_span_summary("findings", kinds, base_kinds, order=("start", "place")),
        _count_spans("findings", "verdict", "live"),
        _count_spans("findings", "verdict", "example"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining text."""
    deduplicated = suffixes.remove_repeats(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the personal data in each document and the terms that could disclose it."""
    doc_spans = privacy.find_personal_data(read_table(spark, data_dir, "documents"))
    summary = _span_summary(
        "spans", privacy.KINDS, list(privacy.PATTERNS), ("place", "start")
    )
    return doc_spans.select("doc_id", *summary)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def _summarise_removals(df: DataFrame) -> DataFrame:
    n_chars_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return df.select(
        "doc_id",
        F.size("removed").cast("long").alias("n_removed"),
        n_chars_removed.alias("n_chars_removed"),
        "removed",
        "text",
    )


def _count_spans(spans_col: str, field: str, value: str) -> Column:
    matching = F.filter(spans_col, lambda span: span[field] == value)
    return F.size(matching).cast("long").alias(f"n_{value}")


def _span_summary(
    spans_col: str,
    kinds: Sequence[str],
    base_kinds: Sequence[str],
    order: Sequence[str],
) -> list[Column]:
    """Return counts and a digest of the `base_kinds` spans, plus all spans as `kind:start:end`.

    `order` lists the sort keys: `start` (the span's offset) and `place` (its kind's position in
    `kinds`).
    """

    def to_sort_struct(span: Column) -> Column:
        keys = {
            "start": span["start"],
            "place": F.array_position(F.lit(list(kinds)), span["kind"]),
        }
        label = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            *(keys[name].alias(name) for name in order), label.alias("label")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sort_struct))["label"], ","
        )

    base_spans = F.filter(spans_col, lambda span: span["kind"].isin(*base_kinds))
    return [
        *(_count_spans(spans_col, "kind", kind) for kind in base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col(spans_col)).alias("spans"),
    ]
