"""Labelling functions for toxicity: word lists, regexes and a lexicon mined from labelled texts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vendaval.llm.batches import counts_to_offsets
from vendaval.llm.terms import WordSets

# Common abusive terms in English. The mined lexicon covers other languages and corpus-specific slang.
WORD_LISTS = {
    "insult": "bastard clown cretin dumbass idiot idiot* imbecile jerk loser losers moron moron*",
    "contempt": "brainless disgusting dumb hideous pathetic stupid ugly worthless",
    "dehumanising": "filth garbage parasites scum scum* subhuman trash vermin",
    "profanity": "asshole bitch bitch* bullshit cunt fuck fuck* shit shitty",
}

# Phrase patterns in RE2 syntax. All except "courtesy" indicate toxicity.
PATTERNS = {
    "name_calling": r"(?i)\byou('re| are)? (such )?(an? )?(idiot|moron|loser|fool|joke|pig)\b",
    "threat": r"(?i)\b(?:kill|hurt|beat|strangle|shoot) (?:you|yourself)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|drop dead|nobody likes you)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a\$\$)",
    "courtesy": r"(?i)\b(?:thank you|kind regards|much appreciated)\b",
}

_LEXICON_VOTERS = ("mined", "mined_stem", "two_hits", "three_hits", "dense_hits")
VOTERS = (*_LEXICON_VOTERS, *WORD_LISTS, *PATTERNS)
VOTER_LABELS = np.array([name != "courtesy" for name in VOTERS], int)

# Minimum ratio of term hits to distinct words for the "dense_hits" voter to fire.
_MIN_HIT_DENSITY = 0.01

TEXT_FEATURES_DDL = (
    "struct<terms: array<int>, counts: array<int>, words: long, patterns: long>"
)


class TextFeatures(NamedTuple):
    """Features of a text batch: sparse term counts, distinct word counts and pattern bitmasks."""

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray
    words: np.ndarray
    patterns: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array) -> TextFeatures:
        terms, counts, words, patterns = column.flatten()
        arrays = (
            terms.value_parent_indices(),
            terms.flatten(),
            counts.flatten(),
            words,
            patterns,
        )
        return cls(*(array.to_numpy() for array in arrays))

    def to_arrow(self) -> pa.Array:
        offsets = counts_to_offsets(
            np.bincount(self.text, minlength=len(self.words))
        ).astype(np.int32)
        lists = (
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in self[1:3]
        )
        names = ["terms", "counts", "words", "patterns"]
        return pa.StructArray.from_arrays([*lists, self.words, self.patterns], names)

    def hits(self, term_mask: np.ndarray, at_least: int = 1) -> np.ndarray:
        """Sum the counts of the terms in `term_mask` per text, ignoring counts below `at_least`."""
        masked_counts = self.count * (term_mask[self.term] & (self.count >= at_least))
        return np.bincount(self.text, masked_counts, len(self.words))


class VoterEnsemble:
    """Toxicity voters over the word lists and `candidates`; `lexicon` holds the mined toxic terms."""

    def __init__(self, candidates: Sequence[str], lexicon: Sequence[str] = ()) -> None:
        builtin_terms = " ".join(WORD_LISTS.values()).split()
        self.vocabulary = list(dict.fromkeys([*builtin_terms, *candidates]))
        self.lexicon = list(lexicon)
        self.listed, self.mined = (
            np.isin(self.vocabulary, terms) for terms in (builtin_terms, lexicon)
        )
        self._lists = [
            np.isin(self.vocabulary, words.split()) for words in WORD_LISTS.values()
        ]

    def read(self, texts: pa.Array) -> TextFeatures:
        word_sets = WordSets(texts)
        matches = (
            pc.match_substring_regex(texts, pattern) for pattern in PATTERNS.values()
        )
        bitmask = sum(
            np.asarray(match).astype(np.int64) << i for i, match in enumerate(matches)
        )
        return TextFeatures(
            *word_sets.counts(pa.array(self.vocabulary)), word_sets.sizes, bitmask
        )

    def votes(self, features: TextFeatures) -> np.ndarray:
        """Return a binary vote matrix with one row per text and one column per entry in `VOTERS`."""
        hits = features.hits(self.listed | self.mined)
        vote_columns = [
            features.hits(self.mined) > 0,
            features.hits(self.mined, at_least=2) > 0,
            hits >= 2,
            hits >= 3,
            hits >= _MIN_HIT_DENSITY * features.words,
            *(features.hits(term_mask) > 0 for term_mask in self._lists),
            *(features.patterns >> i & 1 for i in range(len(PATTERNS))),
        ]
        return np.stack(vote_columns, axis=1)
