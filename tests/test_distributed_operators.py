"""Test row numbering, joins, medians and connected components against brute force on skewed data."""

import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.brute_force import find_connected_components
from tests.compare import assert_rows_equal, collect_rows
from vendaval.operators.analyses import revenue_pareto
from vendaval.operators.components import connected_components
from vendaval.operators.joins import skew_safe_join, find_new_rows
from vendaval.operators.medians import exact_medians
from vendaval.operators.ordering import (
    deduplicate_keep_first,
    add_row_numbers,
    add_running_total,
)
from vendaval.runtime.scratch import materialize
from vendaval.runtime.session import create_local_dataframe


@pytest.fixture
def many_partitions(settings):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a fifth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 < 3 THEN NULL ELSE id % 500 END AS key"
    return spark.range(60_000, numPartitions=6).selectExpr("id", key_expr)


def test_deduplication_keeps_first_row_by_order_column(skewed):
    expected = {}
    for seq, key in sorted(collect_rows(skewed), reverse=True):
        if key is not None:
            expected.setdefault(key, -seq)
    result_df = deduplicate_keep_first(
        skewed.selectExpr("key", "-id AS seq").repartition(5), "key"
    )
    assert_rows_equal(result_df, expected.items())


def test_hot_key_detection_scans_once_and_unique_keys_are_not_salted(
    spark, no_broadcast
):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    ids_df = spark.range(60_000, numPartitions=6)
    joined_df = skew_safe_join(
        ids_df.mapInArrow(count_rows, "id long"), ids_df, "id", spread_by="id"
    )
    assert rows_scanned.value == 60_000
    assert "_salt" not in joined_df._jdf.queryExecution().analyzed().toString()


def test_row_numbers_are_consecutive_across_range_partitions(spark, many_partitions):
    names = ["", "Z", "a", "á", "\uffee", "🌻", *(f"n{i}" for i in range(300))]
    df = create_local_dataframe(spark, zip(names), "name string").repartition(4)
    expected = [(name, row_number) for row_number, name in enumerate(sorted(names), 1)]
    assert_rows_equal(add_row_numbers(df, ["name"], "key"), expected)


def test_range_boundaries_can_be_derived_from_cheaper_dataframe(spark):
    """The sort key has an extreme outlier, and the filter leaves some ranges empty."""
    seq = "if(id = 0, 9223372036854775807, id * id - 5000) AS seq"
    source_df = spark.range(250_000, numPartitions=7).selectExpr(seq)
    filtered_df = source_df.filter("seq % 3 != 0 AND seq NOT BETWEEN 1e9 AND 2e10")
    numbered_df = add_row_numbers(filtered_df, ["seq"], "key", like=source_df)
    assert (
        len(numbered_df.inputFiles()) > 1 or spark.sparkContext.defaultParallelism == 1
    )
    expected = [
        (seq, row_number)
        for row_number, (seq,) in enumerate(sorted(collect_rows(filtered_df)), 1)
    ]
    assert sorted(collect_rows(numbered_df)) == expected


def test_range_partitions_are_balanced_and_ordered(spark, monkeypatch):
    monkeypatch.setattr("vendaval.operators.ordering._RANGE_ROWS", (1000, 1000))
    source_df = spark.range(37_000, numPartitions=5).selectExpr("-3 * id AS seq")
    numbered_df = add_row_numbers(source_df, ["seq"], "key", like=source_df)
    assert numbered_df.filter("key != 37000 + seq / 3").isEmpty()
    partition_sizes = [
        size for _, size in numbered_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert (
        len(partition_sizes) == 37
        and sum(partition_sizes) == 37_000
        and max(partition_sizes) < 1500
    )


def test_running_totals_are_exact(spark, many_partitions):
    values = [Decimal(random.Random(i).randint(-500, 10**17)) / 100 for i in range(400)]
    df = create_local_dataframe(
        spark, enumerate(values), "i int, value decimal(30,2)"
    ).repartition(3)
    result_df = add_running_total(df, ["i"], "value", "total").select("i", "total")
    assert_rows_equal(result_df, enumerate(accumulate(values)))


def test_running_totals_are_correct_when_ranges_coalesce_into_one_file(
    spark, many_partitions, monkeypatch
):
    """Adaptive query execution may coalesce partitions after the range boundaries are computed."""
    monkeypatch.setattr(
        "vendaval.operators.ordering.materialize",
        lambda df, _: materialize(df.coalesce(1)),
    )
    totals_df = add_running_total(
        spark.range(1000).selectExpr("id", "1L AS one"), ["id"], "one", "total"
    )
    assert (
        len(totals_df.inputFiles()) == 1
        and totals_df.filter("total != id + 1").isEmpty()
    )


def test_pareto_cumulative_share_reaches_one_with_partition_coalescing(spark, settings):
    fact_df = spark.range(150_000).selectExpr(
        "id AS business_key", "double(id + 1) AS valor"
    )
    with settings({"spark.sql.shuffle.partitions": 200}):
        pareto_df = revenue_pareto(fact_df, fact_df.select("business_key"))
        result_df = pareto_df.selectExpr(
            "max_by(participacao_acumulada, posicao)", "count_if(top_80)"
        )
        running_totals = list(accumulate(range(150_000, 0, -1), initial=0))
        assert collect_rows(result_df) == [
            (1.0, sum(5 * total < 4 * running_totals[-1] for total in running_totals))
        ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, no_broadcast, how):
    dim_df = spark.range(400).selectExpr("int(id) AS key", "id * 2 AS value")
    salted_df = skew_safe_join(skewed, dim_df, "key", how, spread_by="id")
    assert Counter(collect_rows(salted_df)) == Counter(
        collect_rows(skewed.join(dim_df, "key", how))
    )


def test_salted_join_distributes_hot_keys_across_partitions(
    spark, skewed, no_broadcast, many_partitions
):
    dim_df = spark.range(400).selectExpr("id AS key", "id * 2 AS value")
    joined_df = skew_safe_join(skewed, dim_df, "key", "left", spread_by="id")
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_rows(
            joined_df.select(F.spark_partition_id(), "value")
        )
    )
    assert max(partition_sizes.values()) < 1.5 * 60_000 / len(partition_sizes)


@pytest.mark.parametrize("threshold", [-1, 1000, 10**9])
def test_finds_new_rows_at_any_broadcast_threshold(spark, skewed, settings, threshold):
    incoming_df = create_local_dataframe(
        spark, [(7,), (499,), (500,), (-1,)], "key long"
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_rows_equal(find_new_rows(incoming_df, skewed, "key"), [(500,), (-1,)])


@pytest.mark.parametrize("max_candidates", [0, 50, 10**6])
def test_medians_are_exact(spark, max_candidates):
    rng = random.Random(2)
    groups = [
        [5.0],
        [0.0, 1.0, 1e9],
        [10.0, 20.0, 30.0, 40.0],
        [rng.lognormvariate(0, 4) for _ in range(9001)],
        [1.0] * 3000 + [rng.random() * 3 for _ in range(6000)],
        [1e12 + i for i in range(5000)] + [-1.7e308, 1.7e308],
        [-0.0, 0.0, -1.0, 5e-324, 1.0],
        [0.0] * 50 + [1e6] * 50,
    ]
    rows = [
        (key, value) for key, values in enumerate(groups) for value in [*values, None]
    ]
    values = create_local_dataframe(
        spark, [*rows, (99, None)], "posicao int, valor double"
    ).repartition(4)
    actual = dict(exact_medians(values, max_candidates=max_candidates).collect())
    assert actual == {
        key: statistics.median(values) for key, values in enumerate(groups)
    }


@pytest.mark.parametrize("chunk_edges", [1, 100_000])
def test_connected_components_match_brute_force_on_path_and_star_graphs(
    spark, chunk_edges
):
    rng = random.Random(4)
    path_nodes = rng.sample(range(-150, 150), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1000, leaf) for leaf in range(1001, 1200)),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2400)) for _ in range(200)
    ]
    edges += [(1001, 1000), (1001, 1001)]
    labels_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), chunk_edges
    )
    actual = collect_rows(labels_df)
    assert len(actual) == len({node for edge in edges for node in edge})
    assert len({component for _, component in actual}) == len(
        find_connected_components(edges)
    )
    assert find_connected_components(actual) == find_connected_components(edges)
