"""Tests for the Bloom filter that prunes rows before a join."""

from vendaval.llm import screening


def test_no_false_negatives_and_few_false_positives(spark):
    filtered_df = screening.bloom_prefilter(
        spark.range(200_000), "id", spark.range(0, 200_000, 4)
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 4 = 0)", "count_if(id % 4 != 0)"
    ).first()
    assert true_positives == 50_000 and false_positives < 50


def test_saturated_filter_passes_all_rows_instead_of_resizing(spark, monkeypatch):
    monkeypatch.setattr(screening, "_SLOT_BITS", 2)
    assert (
        screening.bloom_prefilter(
            spark.range(20_000), "id", spark.range(10_000)
        ).count()
        == 20_000
    )
