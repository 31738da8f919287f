"""Tests for the weakly supervised toxicity classifier. All abusive text is synthetic test data."""

import zlib

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    random_text,
    read_column_by_key,
)
from vendaval.llm import queries
from vendaval.llm.label_model import fit_label_model
from vendaval.llm.logistic import fit_logistic, sigmoid
from vendaval.llm.toxicity import drop_toxic, sample_examples, score_toxicity
from vendaval.runtime.session import create_local_dataframe


def test_label_model_recovers_accuracies_and_correlations():
    rng = np.random.default_rng(1)
    true_labels = rng.random(40_000) < 0.3
    vote_rates = np.array([[0.02, 0.1, 0.2, 0.05], [0.8, 0.7, 0.6, 0.5]])
    votes = rng.random((len(true_labels), 4)) < vote_rates[true_labels.astype(int)]
    correlated_votes = votes[:, 2] ^ (rng.random(len(true_labels)) < 0.03)
    votes = np.column_stack([votes, correlated_votes]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), np.ones(5, int)
    )
    assert np.allclose(
        model.accuracies, true_labels @ votes / votes.sum(axis=0), atol=0.04
    )
    assert abs(model.prior - 0.3) < 0.03
    assert model.correlations[2, 4] > 0.85 and abs(model.correlations[0, 1]) < 0.1


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(1).normal(size=(500, 3))
    weights = np.array([2.0, -1.0, 0.0])
    coo_entries = *np.nonzero(features), features.ravel()
    fitted_weights = fit_logistic(
        *coo_entries, sigmoid(features @ weights), np.full(3, 1e-3)
    )
    assert np.allclose(fitted_weights, weights, atol=0.02)


def test_held_out_precision_and_recall(spark, data_root):
    labels = read_column_by_key(f"{data_root}/sf0.1", "labels", "doc_id", "toxic")
    rows = queries.toxicity_scores(spark, f"{data_root}/sf0.1").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 50 and outcomes.count((0, 1)) < 0.02 * true_positives
    # Recall is capped because about 1 in 15 toxic texts is corrupted and no longer contains abuse.
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.9


def test_training_labels_exclude_held_out_documents(spark, small_dir):
    doc_ids = [
        row.doc_id for row in queries.training_labels(spark, small_dir).collect()
    ]
    assert doc_ids and all(zlib.crc32(b"%d" % doc_id) % 5 for doc_id in doc_ids)


def test_learns_slang_from_few_labels_with_edge_cases(spark, chance):
    def make_text(is_toxic: bool) -> str:
        slang = ["grok" + suffix for suffix in chance.sample(SYLLABLES, 3)] * is_toxic
        return " ".join([random_text(chance, 30), *slang])

    rows = [(n, make_text(n % 8 == 0)) for n in range(400)]
    long_text = random_text(chance, 800_000)
    rows += [
        rows[0],
        (401, None),
        (402, ""),
        (403, long_text),
        (408, f"{long_text} {make_text(True)}"),
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(100)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = create_documents_df(spark, [*rows, (None, "no id")])
    non_toxic_df = drop_toxic(
        docs_df, create_local_dataframe(spark, labels, "doc_id long, toxic int")
    )
    assert non_toxic_df.columns == docs_df.columns
    assert sorted(row[0] for row in collect_rows(non_toxic_df)) == [
        doc_id for doc_id, _ in rows if doc_id % 8
    ]


def test_lexicons_detect_toxicity_without_labels(spark, chance):
    toxic_phrases = [
        "You stupid IDIOT!",
        "shut up, worthless trash",
        "“pathetic” loser, scumbag",
    ]
    rows = [
        (n, f"{random_text(chance, 30)} {chance.choice(toxic_phrases) * (n % 9 == 0)}")
        for n in range(300)
    ]
    scores_df, model = score_toxicity(create_documents_df(spark, rows))
    assert all(
        (row.score >= 0.5) == (row.doc_id % 9 == 0) for row in scores_df.collect()
    )
    unseen_df = create_documents_df(
        spark, [(1, "what a pathetic, stupid moron"), (2, "thank you, it works")]
    )
    assert collect_rows(
        unseen_df.filter(model.score(unseen_df.text) >= 0.5).select("doc_id")
    ) == [(1,)]


def test_drops_nothing_from_non_toxic_corpus(spark, chance):
    docs_df = create_documents_df(
        spark, [(n, random_text(chance, 30)) for n in range(3)] + [(3, None)]
    )
    assert drop_toxic(docs_df).count() == 4


def test_handles_empty_input(spark):
    assert collect_rows(drop_toxic(create_documents_df(spark, []))) == []


@pytest.mark.parametrize("size", [1, 300, 9000])
def test_sample_examples_returns_distinct_rows_with_lowest_hashes(spark, size):
    df = spark.range(0, 30_000, numPartitions=5).selectExpr(
        "xxhash64(if(id < 20000, 0, id div 2)) AS text_hash", "id % 2 AS toxic"
    )
    lowest_hashes = sorted({row.text_hash for row in df.collect()})[:size]
    assert_rows_equal(
        sample_examples(df, df.text_hash, size),
        [(text_hash, 1) for text_hash in lowest_hashes],
    )
