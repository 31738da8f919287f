"""A toxicity classifier trained by weak supervision.

1. Mine a corpus-specific lexicon of abusive terms from a small labelled set, if one is provided.
2. Apply the voters (labelling functions) to every document: the mined lexicon, fixed word lists
   and patterns.
3. Count the vote patterns across the corpus in Spark, and fit a generative label model to those
   counts to estimate the voters' accuracies and correlations.
4. Train a linear classifier on the label model's posteriors. It also learns weights for terms that
   no voter covers, because they co-occur with terms that are covered.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.llm.batches import text_chunk_slices, text_udf
from vendaval.llm.corpus import DOCUMENT_KEY, drop_null_ids, join_results, texts
from vendaval.llm.label_model import LabelModel, fit_label_model
from vendaval.llm.logistic import fit_logistic, sigmoid
from vendaval.llm.terms import WordSets
from vendaval.llm.voters import (
    TEXT_FEATURES_DDL,
    PATTERNS,
    VOTER_LABELS,
    VOTERS,
    TextFeatures,
    VoterEnsemble,
)
from vendaval.runtime.scratch import materialize

MAX_EXAMPLES = 30_000
VOCABULARY_TERMS = 1000
THRESHOLD = 0.5

_CHUNK_BYTES = 2**22
_LONG_TEXT_WORDS = 500
# Oversampling margin: in small samples, the hash filter may keep under half the expected rows.
_SPARE_EXAMPLES = 100
# A term's precision is estimated this many standard errors below its observed value.
_WILSON_Z_SCORE = 2.5
# Maximum number of hits a term can cover in one toxic text, scaled by the term's precision.
_HITS_PER_TEXT = 8
# Minimum number of new hits a term must cover to be added to the lexicon.
_MIN_NEW_HITS = 4
# Term features are numerous and sparse, so they get a stronger L2 penalty than aggregate features.
_TERM_RIDGE, _TOTAL_RIDGE = 1.0, 0.03


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier `weights`, with the voter ensemble (`panel`) and `label_model` used to train it."""

    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a non-null text is toxic."""
        extract_features = self.panel.read
        return text_udf(
            lambda column: self._chances(extract_features(column)),
            "double",
            _CHUNK_BYTES,
        )(text)

    def score_evidence(self, features: Column | str) -> Column:
        """Compute `score` from features already extracted by the voter ensemble."""

        def predict_batch(column: pa.Array) -> pa.Array:
            return self._chances(TextFeatures.from_arrow(column))

        return F.arrow_udf(predict_batch, "double")(features)

    def _chances(self, features: TextFeatures) -> pa.Array:
        row, column, value = _build_features(self.panel, features)
        return pa.array(sigmoid(np.bincount(row, value * self.weights[column])))


def score_toxicity(
    docs: DataFrame, labels: DataFrame | None = None, max_examples: int = MAX_EXAMPLES
) -> tuple[DataFrame, ToxicityModel]:
    """Return `doc_id, text_hash, score` for each row, and the fitted model for scoring new text.

    `labels` has `doc_id` and `toxic` (0 or 1) for the labelled training documents. Null labels and
    unknown ids are ignored, and conflicting labels resolve to 1. The lexicon and the classifier
    are each fitted on at most `max_examples` documents, sampled by hash; the votes and the label
    model use all documents. Scores depend only on the text, and null text is treated as empty.
    Duplicate rows are all returned. Rows with a null id are dropped.
    """
    documents = texts(docs)
    if labels is None:
        labels = documents.select("doc_id", F.lit(None).alias("toxic"))
    valid_labels = (
        drop_null_ids(labels)
        .select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
    )
    sampled_labels = materialize(
        sample_examples(valid_labels, F.xxhash64("doc_id"), max_examples), "labels"
    )
    documents = documents.join(F.broadcast(sampled_labels), "doc_id", "left")

    candidates = _find_candidate_terms(documents.filter("toxic IS NOT NULL"))
    extractor = VoterEnsemble(list(candidates))
    features_udf = text_udf(
        lambda column: extractor.read(column).to_arrow(),
        TEXT_FEATURES_DDL,
        _CHUNK_BYTES,
    )
    doc_features = materialize(
        documents.select(
            *DOCUMENT_KEY, "toxic", features_udf("text").alias("evidence")
        ),
        "seen",
    )

    toxic_features, _ = _sample_evidence(doc_features.filter("toxic = 1"), max_examples)
    ensemble = VoterEnsemble(
        extractor.vocabulary, mine_lexicon(extractor, toxic_features, candidates)
    )
    label_model = _fit_to_votes(doc_features, ensemble)
    weights = fit_classifier(
        ensemble, label_model, *_sample_evidence(doc_features, max_examples)
    )
    model = ToxicityModel(ensemble, label_model, weights)
    return (
        doc_features.select(
            *DOCUMENT_KEY, model.score_evidence("evidence").alias("score")
        ),
        model,
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that `score_toxicity` scores below `threshold`, unchanged."""
    scores, _ = score_toxicity(docs, labels)
    toxic_keys = materialize(
        scores.filter(F.col("score") >= threshold).select(DOCUMENT_KEY), "toxic"
    )
    return join_results(docs, toxic_keys, "anti")


def sample_examples(df: DataFrame, hash_col: Column, sample_size: int) -> DataFrame:
    """Return the `sample_size` distinct rows with the lowest 64-bit hash and their max `toxic`.

    Hashes are uniform, so a prefilter keeps about twice that many rows before the shuffle. The
    input to the final task therefore stays bounded as the corpus grows.
    """
    num_distinct = df.agg(F.approx_count_distinct(hash_col)).first()[0]
    hash_range = min(
        (2 * sample_size + _SPARE_EXAMPLES) * 2**64 // max(num_distinct, 1), 2**64 - 1
    )
    return (
        df.filter(hash_col <= hash_range - 2**63)
        .groupBy(df.drop("toxic").columns)
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(hash_col)
        .limit(sample_size)
    )


def mine_lexicon(
    ensemble: VoterEnsemble,
    toxic_features: TextFeatures,
    precisions: Mapping[str, float],
) -> list[str]:
    """Select candidate terms that cover the toxic texts missed by the fixed word lists.

    Terms are selected greedily by the new hits they cover, weighted by their `precisions`. This
    excludes terms that appear in toxic texts only by chance, as those texts are already covered.
    """
    precision = np.array([precisions.get(term, 0.0) for term in ensemble.vocabulary])
    max_hits = _HITS_PER_TEXT * precision[toxic_features.term]
    covered_hits = np.where(toxic_features.hits(ensemble.listed) >= 2, np.inf, 0)
    term_weights = precision**2

    def exclude_overlapping(selected_term: str) -> None:
        term_weights[
            [_terms_overlap(term, selected_term) for term in ensemble.vocabulary]
        ] = 0

    for term_index in np.flatnonzero(ensemble.listed):
        exclude_overlapping(ensemble.vocabulary[term_index])
    lexicon = []
    while True:
        new_hits = np.clip(
            max_hits - covered_hits[toxic_features.text], 0, toxic_features.count
        )
        gains = np.bincount(toxic_features.term, new_hits, len(term_weights))
        term_scores = gains * term_weights * (gains >= _MIN_NEW_HITS)
        if not term_scores.any():
            return lexicon
        is_best_term = toxic_features.term == term_scores.argmax()
        covered_hits[toxic_features.text[is_best_term]] += new_hits[is_best_term]
        lexicon.append(ensemble.vocabulary[term_scores.argmax()])
        exclude_overlapping(lexicon[-1])


def fit_classifier(
    ensemble: VoterEnsemble,
    label_model: LabelModel,
    examples: TextFeatures,
    labels: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression to `labels`, filling NaNs with the label model's posteriors."""
    ridge = np.repeat(
        [_TERM_RIDGE, _TOTAL_RIDGE], [len(ensemble.vocabulary), 4 + len(PATTERNS)]
    )
    posteriors = np.where(
        np.isnan(labels), label_model.posterior(ensemble.votes(examples)), labels
    )
    return fit_logistic(*_build_features(ensemble, examples), posteriors, ridge)


def _build_features(
    ensemble: VoterEnsemble, features: TextFeatures
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the sparse (row, column, value) feature matrix: terms, then per-text aggregates.

    Term features are downweighted in long texts, which contain many rare terms by chance.
    """
    length_norm = 1 + features.words[features.text] / _LONG_TEXT_WORDS
    aggregates = np.stack(
        [
            np.ones(len(features.words)),
            np.log1p(features.words / 100),
            np.log1p(features.hits(ensemble.listed)),
            np.log1p(features.hits(ensemble.mined)),
            *(features.patterns >> bit & 1 for bit in range(len(PATTERNS))),
        ]
    )
    column, row = np.nonzero(aggregates)
    return (
        np.concatenate([features.text, row]),
        np.concatenate([features.term, len(ensemble.vocabulary) + column]),
        np.concatenate(
            [np.log1p(features.count) / length_norm, aggregates[column, row]]
        ),
    )


def _find_candidate_terms(examples: DataFrame) -> dict[str, float]:
    """Map the terms most predictive of toxicity to the Wilson lower bound on their precision."""
    term_counts = (
        examples.select("text", "toxic")
        .distinct()
        .mapInArrow(_count_term_occurrences, "term string, uses double, toxic double")
        .groupBy("term")
        .agg(F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic"))
        .filter("toxic >= 2 AND toxic > 0.5 * uses")
    )
    hits = F.col("toxic")
    n = F.col("uses")
    z = _WILSON_Z_SCORE
    lower_bound = (
        hits + z**2 / 2 - z * F.sqrt(hits * (n - hits) / n + z**2 / 4)
    ) / (n + z**2)
    ranked = term_counts.select("term", lower_bound.alias("bound")).orderBy(
        F.desc("bound"), F.length("term").desc(), "term"
    )
    return dict(ranked.head(VOCABULARY_TERMS))


def _count_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in text_chunk_slices(batch["text"], _CHUNK_BYTES):
            labels = batch["toxic"][chunk_slice].to_numpy()
            for terms, totals in WordSets(batch["text"][chunk_slice]).all_terms(
                np.ones(len(labels)), labels
            ):
                counts = (pa.array(total, pa.float64()) for total in totals)
                yield pa.record_batch([terms, *counts], ["term", "uses", "toxic"])


def _terms_overlap(term: str, other: str) -> bool:
    """Return whether any word matches both terms."""

    def stem_matches(stem: str, candidate: str) -> bool:
        return (
            stem.endswith("*")
            and candidate.startswith(stem[:-1])
            and candidate != stem[:-1]
        )

    return term == other or stem_matches(term, other) or stem_matches(other, term)


def _fit_to_votes(doc_features: DataFrame, ensemble: VoterEnsemble) -> LabelModel:
    """Fit the label model to all documents, collecting at most 3 * 2**len(VOTERS) counts."""
    voter_bits = 1 << np.arange(len(VOTERS))

    def encode_votes(column: pa.Array) -> pa.Array:
        return pa.array(ensemble.votes(TextFeatures.from_arrow(column)) @ voter_bits)

    vote_mask = F.arrow_udf(encode_votes, "long")("evidence").alias("ballot")
    counts = (
        doc_features.select(vote_mask, F.col("toxic").cast("double"))
        .groupBy("ballot", "toxic")
        .count()
    )
    table = counts.toArrow().sort_by([("ballot", "ascending"), ("toxic", "ascending")])
    vote_mask, labels, count = (column.to_numpy() for column in table.columns)
    return fit_label_model(
        (vote_mask[:, None] & voter_bits > 0).astype(int), count, labels, VOTER_LABELS
    )


def _sample_evidence(
    doc_features: DataFrame, sample_size: int
) -> tuple[TextFeatures, np.ndarray]:
    """Sample distinct texts by lowest hash and return their features and labels (NaN if absent)."""
    examples = doc_features.select(
        "text_hash", "evidence", F.col("toxic").cast("double")
    )
    table = sample_examples(examples, F.col("text_hash"), sample_size).toArrow()
    return (
        TextFeatures.from_arrow(table["evidence"].combine_chunks()),
        table["toxic"].to_numpy(),
    )
