"""Exact inner-product search with the three-phase uniform threshold (TPUT) algorithm.

Based on Cao and Wang, "Efficient top-k query calculation in distributed networks" (2004). The
dimensions are partitioned into m lists, and a score is the sum of its m partial scores.

1. Select the local top rows of each list. The k-th highest of their full scores across all tasks
   is a lower bound for the result. Full scores are used because partial scores can be negative.
2. Broadcast the lower bound. A row can only reach it by scoring at least bound / m in some list,
   so only entries that meet this uniform threshold are candidates.
3. Add the remaining partial scores of those candidates and rank the exact scores.

All lists of a row are in the same task, so the last two phases share a scan and no vectors are
shuffled. Queries are processed in bounded blocks, and each task returns at most k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendaval.llm.batches import find_runs, expand_counts
from vendaval.runtime import files
from vendaval.runtime.scratch import materialize, new_folder

# Number of vector components per broadcast query block, and the shape of each score matrix tile.
BLOCK_COMPONENTS = 2**22
_TILE_QUERIES, _TILE_ROWS = 128, 4096

# Returns a mask of candidate (query, row) pairs, given the partial scores of a query tile.
CandidateSelector = Callable[[np.ndarray, slice], np.ndarray]


def quantise(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 256
) -> DataFrame:
    """Return `vec_id, vector` with each component x quantised to floor(scale * x).

    Drops rows with a null id, a null vector, or a null or non-finite component.
    """
    values = F.col(vector).cast("array<double>")
    all_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return df.filter(F.col(key).isNotNull() & all_finite).select(
        F.col(key).cast("long").alias("vec_id"),
        F.transform(values, lambda x: F.floor(x * scale)).alias("vector"),
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    lists: int = 4,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return `query_id, rank, vec_id, score` for up to `k` highest inner products per query.

    Both inputs must be in the format returned by `quantise`. A query never matches a row with its
    own id, and ties are broken by lowest `vec_id`. Short vectors are zero-padded. Duplicate id
    pairs keep only their highest score. The search fails if scores could overflow a long.
    """
    spark = vectors.sparkSession
    queries = materialize(queries.select("vec_id", "vector").distinct(), "queries")
    num_queries, max_length = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_dims = max(max_length or 0, 1)
    num_blocks = max(math.ceil(num_queries * num_dims / block_components), 1)
    scores_dir = new_folder(spark, "scores")
    for block_id in range(num_blocks):
        block_queries = queries.filter(
            F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_blocks)) == block_id
        )
        table = block_queries.toArrow()
        query_matrix = _to_matrix(table["vector"].combine_chunks(), num_dims)
        _search_block(
            vectors, table["vec_id"].to_numpy(), query_matrix, k, lists, scores_dir
        )
    reader = spark.read.schema("query_id long, vec_id long, score long")
    return _rank_top_k(reader.parquet(files.escape_glob(scores_dir)), "query_id", k)


def _search_block(
    vectors: DataFrame,
    query_ids: np.ndarray,
    query_matrix: np.ndarray,
    k: int,
    lists: int,
    scores_dir: str,
) -> None:
    """Run all three phases for one query block and append the exact scores to `scores_dir`."""
    sc = vectors.sparkSession.sparkContext
    block = sc.broadcast((query_ids, query_matrix))

    def scan(choose: CandidateSelector) -> DataFrame:
        score_partition = partial(
            _score_candidates, block=block, choose=choose, k=k, lists=lists
        )
        schema = "query long, query_id long, vec_id long, score long"
        return vectors.select("vec_id", "vector").mapInArrow(score_partition, schema)

    kth_scores = (
        _rank_top_k(scan(partial(_select_top_per_list, k=k)), "query", k)
        .filter(F.col("rank") == k)
        .toArrow()
    )
    lower_bounds = np.full(len(query_ids), np.iinfo(np.int64).min)
    lower_bounds[kth_scores["query"].to_numpy()] = kth_scores["score"].to_numpy()
    broadcast_bounds = sc.broadcast(lower_bounds)

    exact_scores = scan(partial(_select_above_threshold, floors=broadcast_bounds))
    exact_scores.drop("query").write.mode("append").parquet(scores_dir)
    block.destroy()
    broadcast_bounds.destroy()


def _select_top_per_list(partials: np.ndarray, _: slice, k: int) -> np.ndarray:
    """Phase 1: select the top k + 1 rows of each list. The extra row allows for a self-match."""
    num_candidates = min(k + 1, partials.shape[2])
    mask = np.zeros(partials.shape[1:], bool)
    for scores in partials:
        np.put_along_axis(
            mask,
            np.argpartition(scores, -num_candidates)[:, -num_candidates:],
            True,
            axis=1,
        )
    return mask


def _select_above_threshold(
    partials: np.ndarray, tile: slice, floors: Broadcast
) -> np.ndarray:
    """Phase 2: select rows that meet the threshold in any list and could reach the lower bound."""
    lower_bound = floors.value[tile, None]
    threshold = lower_bound // len(partials)
    meets_threshold = partials >= threshold
    # A partial score that does not meet the threshold is at most threshold - 1.
    upper_bound = np.where(meets_threshold, partials, threshold - 1).sum(axis=0)
    return meets_threshold.any(axis=0) & (upper_bound >= lower_bound)


def _score_candidates(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    choose: CandidateSelector,
    k: int,
    lists: int,
) -> Iterator[pa.RecordBatch]:
    """Compute exact scores for the candidates from `choose` and yield the top k per query."""
    query_ids, queries = block.value
    tiles = [
        slice(start, start + _TILE_QUERIES)
        for start in range(0, len(queries), _TILE_QUERIES)
    ]
    top_entries = [np.empty((3, 0), np.int64) for _ in tiles]
    for batch in batches:
        for start in range(0, len(batch), _TILE_ROWS):
            chunk = batch[start : start + _TILE_ROWS]
            vec_ids = chunk["vec_id"].to_numpy()
            vectors = _to_matrix(chunk["vector"], queries.shape[1])
            for tile_index, tile in enumerate(tiles):
                partials = _compute_partial_scores(queries[tile], vectors, lists)
                query, row = np.nonzero(
                    choose(partials, tile) & (query_ids[tile, None] != vec_ids)
                )
                entries = [
                    query + tile.start,
                    vec_ids[row],
                    partials[:, query, row].sum(axis=0),
                ]
                top_entries[tile_index] = _trim_to_top_k(
                    np.hstack([top_entries[tile_index], entries]), k
                )
    for query, vec_ids, scores in top_entries:
        columns = {
            "query": query,
            "query_id": query_ids[query],
            "vec_id": vec_ids,
            "score": scores,
        }
        yield pa.record_batch(columns)


def _compute_partial_scores(
    queries: np.ndarray, vectors: np.ndarray, lists: int
) -> np.ndarray:
    """Return exact partial scores indexed by (list, query, row).

    Uses float64, which is faster, when the sums are small enough to be represented exactly.
    """
    score_bound = (
        np.linalg.norm(queries, axis=1).max() * np.linalg.norm(vectors, axis=1).max()
    )
    if score_bound >= 2**61:
        raise OverflowError("These vectors are too long for scores to fit 64 bits")
    dtype = np.float64 if score_bound < 2**52 else np.int64
    splits = (
        np.array_split(matrix.astype(dtype), lists, axis=1)
        for matrix in (queries, vectors)
    )
    return np.stack([(left @ right.T).astype(np.int64) for left, right in zip(*splits)])


def _trim_to_top_k(entries: np.ndarray, k: int) -> np.ndarray:
    """Keep the top k distinct ids per query. Each column of `entries` is (query, id, score)."""
    entries = entries[:, np.lexsort((-entries[2], entries[1], entries[0]))]
    entries = entries[:, find_runs(entries[0], entries[1])[0]]
    entries = entries[:, np.lexsort((-entries[2], entries[0]))]
    return entries[:, expand_counts(find_runs(entries[0])[1])[1] < k]


def _to_matrix(vectors: pa.Array, num_dims: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each to `num_dims` components.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    row, column = expand_counts(vectors.value_lengths().to_numpy())
    in_bounds = column < num_dims
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[row[in_bounds], column[in_bounds]] = vectors.flatten().to_numpy()[in_bounds]
    return matrix


def _rank_top_k(scores: DataFrame, query_col: str, k: int) -> DataFrame:
    pairs = scores.groupBy(query_col, "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy(query_col).orderBy(F.desc("score"), "vec_id")
    )
    return pairs.select(query_col, rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
