"""Tests for exact top-k inner-product search."""

import math

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from vendaval.llm import queries, queries_sql
from vendaval.llm.top_k import quantise, top_k
from vendaval.runtime.session import create_local_dataframe

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in rows:
        candidates = (row for row in rows if row[0] != query_id)
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def test_nearest_vectors_query_matches_sql(spark, small_dir):
    result_df = queries.nearest_vectors(spark, small_dir)
    assert_matches_sql(result_df, small_dir, queries_sql.NEAREST_VECTORS)


@pytest.mark.parametrize("count, scale, lists", [(200, 1, 3), (4, 2**28 + 1, 9)])
def test_handles_ties_negatives_and_variable_lengths_across_blocks(
    spark, chance, count, scale, lists
):
    rows = [
        (i - 2, [chance.randint(-2, 2) * scale for _ in range(chance.randint(0, 6))])
        for i in range(count)
    ]
    vectors_df = create_local_dataframe(
        spark, rows + rows[:3], VECTOR_SCHEMA
    ).repartition(5)
    result_df = top_k(vectors_df, vectors_df, 5, lists, block_components=700)
    assert_rows_equal(result_df, brute_force_top_k(rows, 5))


def test_quantise_drops_invalid_vectors(spark):
    embeddings = [[0.5, -0.001], None, [None, 1.0], [math.nan], [1.0, -math.inf], []]
    schema = "vec_id long, embedding array<float>"
    embeddings_df = create_local_dataframe(
        spark, [*enumerate(embeddings), (None, [1.0])], schema
    )
    assert_rows_equal(
        quantise(embeddings_df.selectExpr("*", "1 AS vector")),
        [(0, [128, -1]), (5, [])],
    )


def test_raises_when_scores_overflow_int64(spark):
    vectors_df = create_local_dataframe(
        spark, [(1, [2**40]), (2, [2**40])], VECTOR_SCHEMA
    )
    with pytest.raises(Exception, match="64 bits"):
        top_k(vectors_df, vectors_df, 1)


def test_handles_empty_input(spark):
    vectors_df = create_local_dataframe(spark, [], VECTOR_SCHEMA)
    assert collect_rows(top_k(vectors_df, vectors_df, 5)) == []
