"""Benchmark contamination detection using only DataFrame operations.

Each sliding window of a document with the same length as a benchmark item gets a SimHash of its
weighted shingles. Item fingerprints are split into blocks, and each block is indexed with all its
variants within a few bit flips (Norouzi, Punjani and Fleet, "Fast search in Hamming space with
multi-index hashing", 2012). Any fingerprint within the Hamming radius must match a variant in at
least one block, so the index has no false negatives. Candidates are then verified using the
weighted Jaccard similarity of the two bags of shingles.

A window needs a minimum number of benchmark shingles to reach the similarity threshold with any
item. Windows with fewer are pruned before fingerprinting, which skips nearly all clean text without
affecting the results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendaval.functions.columns import constant_array
from vendaval.llm.corpus import DOCUMENT_KEY, join_results, texts, valid_text_or_empty
from vendaval.llm.screening import bloom_prefilter
from vendaval.llm.simhash import flip_masks
from vendaval.operators.joins import skew_safe_join
from vendaval.runtime.scratch import materialize_and_cleanup, materialize

# Benchmark-derived tables are broadcast up to this row count; larger ones use a shuffle join.
BROADCAST_ROWS = 1_000_000

# Maximum shingle weight. It drops by 1 for every 4x increase in the number of items containing the
# shingle, to a minimum of 1, so template boilerplate counts less than item-specific text.
FULL_WEIGHT = 4

# Each long packs the weight sums of three bit positions, which limits the item length.
_LANES, _LANE_BITS = 22, 21
MAX_ITEM_SHINGLES = (2**_LANE_BITS - 1) // (2 * FULL_WEIGHT)

_TILE_KEY = [*DOCUMENT_KEY, "origin"]


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds: Hamming distance at most `radius`, similarity at least `min_similarity`."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 20

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
            or not 0 <= self.radius <= 64
        ):
            raise ValueError(f"Out of range: {self}")

    @property
    def blocks(self) -> list[tuple[int, int]]:
        """Bit offset and width of each block, sized so no block needs more than two bit flips."""
        num_blocks = max(self.radius // 3 + 1, 4)
        boundaries = [64 * n // num_blocks for n in range(num_blocks + 1)]
        return [(low, high - low) for low, high in zip(boundaries, boundaries[1:])]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return the best window for each matching document and `benchmark` item (`item_id, text`).

    Output columns are `doc_id, text_hash, item_id, start_word, n_words, distance, similarity`; ties
    are broken by the earliest window. Text is tokenized into lowercase runs of letters and digits.
    A document shorter than an item is treated as a single window. Null texts, and documents or
    items shorter than a shingle, never match. In both inputs, duplicate rows are counted once and
    rows with a null id are dropped.
    """
    index = _BenchmarkIndex(benchmark, config, broadcast_rows)
    return materialize_and_cleanup(
        docs.sparkSession, lambda: index.matches(texts(docs)), "contamination"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of `docs` that have no `find_contamination` match, unchanged."""
    matches = find_contamination(docs, benchmark, config)
    return join_results(docs, matches.select(DOCUMENT_KEY), "anti")


class _BenchmarkIndex:
    """Search index over a benchmark. `_bags` holds each item's shingles, counts and weights."""

    def __init__(
        self, benchmark: DataFrame, config: MatchConfig, broadcast_rows: int
    ) -> None:
        self._matching = config
        self._broadcast_rows = broadcast_rows
        items = benchmark.filter(F.col("item_id").isNotNull())
        items = items.select(
            "item_id", _words(valid_text_or_empty()).alias("words")
        ).distinct()
        items = items.withColumn("item", F.xxhash64("words"))
        self._names = materialize(items.select("item", "item_id"), "items")

        bags = materialize(
            self._shingles(items.select("item", "words").distinct())
            .groupBy("item", "shingle", self._shingle_count().alias("size"))
            .agg(F.count("*").alias("in_item"))
        )
        idf_weight = F.greatest(
            FULL_WEIGHT - F.floor(F.log2(F.count("*") + 0.5) / 2), F.lit(1)
        )
        self._weights = materialize(
            bags.groupBy("shingle").agg(idf_weight.alias("weight")), "weights"
        )
        self._bags = materialize(
            skew_safe_join(bags, self._weights, "shingle", spread_by="item"), "bags"
        )

        # At most MAX_ITEM_SHINGLES distinct sizes are collected, each with the minimum number of
        # benchmark shingles required for a match.
        self._items = materialize(
            self._bags.groupBy("item", "size")
            .agg(_sum_bit_weights(F.expr("weight * in_item"), F.sum).alias("tally"))
            .select(
                "item",
                "size",
                "tally.weight",
                _fingerprint("tally.{}").alias("item_print"),
            )
            .withColumnRenamed("weight", "item_weight")
        )
        min_hits = F.floor(F.min("item_weight") * config.min_similarity / FULL_WEIGHT)
        sizes = self._items.groupBy("size").agg(
            F.greatest(min_hits, F.lit(1)).alias("needed")
        )
        self._sizes = [row.asDict() for row in sizes.collect()]
        self._longest = max((row["size"] for row in self._sizes), default=1)
        if self._longest > MAX_ITEM_SHINGLES:
            raise ValueError(
                f"Split benchmark items of more than {MAX_ITEM_SHINGLES} words"
            )

    def matches(self, docs: DataFrame) -> DataFrame:
        shingles = materialize(self._tile_shingles(docs), "tiles")
        candidates = self._within_radius(self._windows(shingles))
        best_window = F.min(
            F.struct(-F.col("similarity"), "start_word", "distance", "similarity")
        )
        best_matches = (
            self._verified(materialize(candidates, "candidates"), shingles)
            .groupBy(*DOCUMENT_KEY, "item", "n_words")
            .agg(best_window.alias("best"))
        )
        return self._join(best_matches, self._names, "item").select(
            *DOCUMENT_KEY,
            "item_id",
            "best.start_word",
            "n_words",
            "best.distance",
            "best.similarity",
        )

    def _tile_shingles(self, docs: DataFrame) -> DataFrame:
        """Return the weighted shingles of tiles that may have enough benchmark shingles to match.

        A tile fully covers the windows that start in the first `_longest` positions from its
        `origin`. `at` is relative to the origin.
        """
        stride = self._longest
        tokenized = docs.select(*DOCUMENT_KEY, _words("text").alias("words"))
        hits = bloom_prefilter(
            self._shingles(tokenized), "shingle", self._weights.select("shingle")
        )
        origins = F.expr(
            f"explode(sequence(greatest(at - {stride - 1}, 0) div {stride} * {stride}, at, {stride}))"
        )
        tile_length = 2 * stride + self._matching.shingle_words - 2
        tiles = hits.withColumn("origin", origins).select(
            *_TILE_KEY,
            F.slice("words", (F.col("origin") + 1).cast("int"), tile_length).alias(
                "words"
            ),
        )
        # Prune tiles that only match a common phrase an item shares with much of the corpus.
        min_hits = min((row["needed"] for row in self._sizes), default=1)
        tiles = (
            tiles.groupBy(tiles.columns)
            .count()
            .filter(F.col("count") >= min_hits)
            .drop("count")
        )
        shingles = self._shingles(materialize(tiles)).drop("words")
        return self._join(shingles, self._weights, "shingle", "left").withColumns(
            {
                "known": F.isnotnull("weight"),
                "weight": F.coalesce("weight", F.lit(FULL_WEIGHT)),
            }
        )

    def _windows(self, shingles: DataFrame) -> DataFrame:
        """Compute each window's fingerprint from the difference of two prefix sums."""
        prefix_window = (
            Window.partitionBy(_TILE_KEY)
            .orderBy("at")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        prefix_sums = _sum_bit_weights(
            F.col("weight"), lambda value: F.sum(value).over(prefix_window)
        )
        known_count = F.sum(F.col("known").cast("int")).over(prefix_window)
        zero_sums = _sum_bit_weights(
            F.lit(0), lambda _: F.lit(0).cast("long")
        ).withField("known", F.lit(0))
        tiles = (
            shingles.select(
                *_TILE_KEY, prefix_sums.alias("tally"), known_count.alias("known")
            )
            .groupBy(_TILE_KEY)
            .agg(
                F.collect_list(F.col("tally").withField("known", F.col("known"))).alias(
                    "sums"
                )
            )
            .withColumn("sums", F.concat(F.array(zero_sums), F.sort_array("sums")))
        )
        num_shingles = F.size("sums") - 1
        begin = F.col("begin")
        size = F.col("size")
        spans = (
            tiles.withColumn(
                "begin",
                F.explode(
                    F.sequence(
                        F.lit(0), F.least(num_shingles, F.lit(self._longest)) - 1
                    )
                ),
            )
            .select(
                "*",
                F.inline(constant_array(self._sizes, "struct<size: int, needed: int>")),
            )
            .filter((begin + size <= num_shingles) | (F.col("origin") + begin == 0))
            .withColumn("end", F.least(begin + size, num_shingles))
            .filter("sums[end].known - sums[begin].known >= needed")
        )
        fingerprint = _fingerprint("(sums[end].{0} - sums[begin].{0})")
        return spans.select(
            *_TILE_KEY, "begin", "end", "size", fingerprint.alias("print")
        )

    def _within_radius(self, windows: DataFrame) -> DataFrame:
        """Pair each window with all same-size items whose fingerprints are within the radius."""
        blocks = self._matching.blocks
        radius = self._matching.radius

        def explode_blocks(column: str) -> Column:
            values = (
                F.shiftright(column, low).bitwiseAND(2**bits - 1)
                for low, bits in blocks
            )
            return F.posexplode(F.array(*values)).alias("block", "value")

        masks_by_block = [flip_masks(bits, radius // len(blocks)) for _, bits in blocks]
        masks = constant_array(masks_by_block, "array<long>")
        index = (
            self._items.select("*", explode_blocks("item_print"))
            .withColumn("flips", F.explode(masks[F.col("block")]))
            .withColumn("value", F.expr("value ^ flips"))
        )
        join_key = F.xxhash64("size", "block", "value").alias("slot")
        index = materialize(
            index.select(join_key, "item", "item_weight", "item_print"), "index"
        )
        probes = (
            materialize(windows)
            .select("*", explode_blocks("print"))
            .select("*", join_key)
        )
        return (
            self._join(probes, index, "slot")
            .withColumn("distance", F.expr("bit_count(print ^ item_print)"))
            .filter(F.col("distance") <= radius)
            .select(*_TILE_KEY, "begin", "end", "item", "item_weight", "distance")
            .distinct()
        )

    def _verified(self, candidates: DataFrame, shingles: DataFrame) -> DataFrame:
        """Keep the candidates whose exact weighted Jaccard similarity meets the threshold."""
        window_shingles = candidates.join(shingles, _TILE_KEY).filter(
            "begin <= at AND at < end"
        )
        window_bags = window_shingles.groupBy(
            *candidates.columns, "shingle", "weight"
        ).count()
        item_bags = self._bags.select("item", "shingle", "in_item")
        joined = self._join(window_bags, item_bags, ["item", "shingle"], "left")
        intersection_weight = F.sum(
            F.expr("weight * least(count, coalesce(in_item, 0))")
        )
        union_weight = (
            F.sum(F.expr("weight * count")) + F.col("item_weight") - intersection_weight
        )
        return (
            joined.groupBy(candidates.columns)
            .agg((intersection_weight / union_weight).alias("similarity"))
            .filter(F.col("similarity") >= self._matching.min_similarity)
            .withColumn("start_word", F.expr("origin + begin"))
            .withColumn(
                "n_words", F.expr(f"end - begin + {self._matching.shingle_words - 1}")
            )
        )

    def _shingle_count(self) -> Column:
        return F.size("words") - (self._matching.shingle_words - 1)

    def _shingles(self, df: DataFrame) -> DataFrame:
        """Explode `words` into one row per shingle, adding its position `at` and hash `shingle`."""
        num_shingles = self._shingle_count()
        positions = F.explode(
            F.when(num_shingles > 0, F.sequence(F.lit(0), num_shingles - 1))
        )
        words = (
            F.col("words")[F.col("at") + n] for n in range(self._matching.shingle_words)
        )
        return df.withColumn("at", positions).withColumn("shingle", F.xxhash64(*words))

    def _join(
        self, df: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner"
    ) -> DataFrame:
        """Join to a materialized benchmark table: broadcast if small, else use a salted join."""
        if table.count() <= self._broadcast_rows:
            return df.join(F.broadcast(table), on, how)
        return skew_safe_join(df, table, on, how, spread_by="doc_id")


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _sum_bit_weights(weight: Column, agg_func: Callable[[Column], Column]) -> Column:
    """Aggregate `weight` with `agg_func`, overall and for each bit position set in `shingle`."""

    def sum_lane(lane_index: int) -> Column:
        positions = range(3 * lane_index, min(3 * lane_index + 3, 64))
        bit_exprs = (
            f"shiftleft(bigint(getbit(shingle, {pos})), {pos % 3 * _LANE_BITS})"
            for pos in positions
        )
        return agg_func(F.expr(" | ".join(bit_exprs)) * weight).alias(
            f"lane{lane_index}"
        )

    return F.struct(agg_func(weight).alias("weight"), *map(sum_lane, range(_LANES)))


def _fingerprint(field_template: str) -> Column:
    """Build a SimHash by setting each bit that has more than half the total weight.

    `field_template` is a SQL format string that reads a named field of a `_sum_bit_weights` struct.
    """

    def build_bit_sql(pos: int) -> str:
        lane = field_template.format(f"lane{pos // 3}")
        bit_weight = (
            f"(shiftright({lane}, {pos % 3 * _LANE_BITS}) & {2**_LANE_BITS - 1})"
        )
        return f"shiftleft(bigint({bit_weight} > shiftright({field_template.format('weight')}, 1)), {pos})"

    return F.expr(" | ".join(map(build_bit_sql, range(64))))
