"""Extract word and word-stem features from text.

A term is either a lowercase word or a stem with a trailing wildcard: `idio*` matches every longer
word with that prefix. A term's count in a text is the number of distinct words it matches.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vendaval.llm.batches import find_runs

STEM_LENGTHS = range(3, 9)

_NOT_LETTERS = (string.punctuation + string.digits).encode()
_TO_SPACES = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))
_UNICODE_PUNCTUATION = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"


class WordSets:
    """The distinct words of each text in a batch. `sizes` holds the count per text."""

    def __init__(self, column: pa.Array) -> None:
        lowercased = pc.replace_substring_regex(
            pc.utf8_lower(column), _UNICODE_PUNCTUATION, " "
        )
        text_bytes = lowercased.cast(pa.large_binary()).to_pylist()
        cleaned = pa.array(
            [text.translate(_TO_SPACES).strip() for text in text_bytes], pa.string()
        )
        word_lists = pc.ascii_split_whitespace(cleaned)
        words = word_lists.flatten().dictionary_encode()
        self._dictionary = words.dictionary
        text_indices = word_lists.value_parent_indices().to_numpy()
        self._text, self._word, _ = _count_pairs(text_indices, words.indices.to_numpy())
        self.sizes = np.bincount(self._text, minlength=len(column))

    def all_terms(
        self, *weights: np.ndarray
    ) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
        """Yield batches of terms with their weighted counts for each per-text `weights` array."""
        word_totals = [
            np.bincount(self._word, weight[self._text]) for weight in weights
        ]
        for word_indices, terms in self._terms():
            encoded = terms.dictionary_encode()
            codes = encoded.indices.to_numpy()
            yield encoded.dictionary, [
                np.bincount(codes, totals[word_indices]) for totals in word_totals
            ]

    def counts(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted (text index, term index, count) arrays for the terms in `vocabulary`."""
        text_indices, term_indices = [], []
        for word_indices, terms in self._terms():
            word_to_term = np.full(len(self._dictionary), -1, np.int32)
            word_to_term[word_indices] = (
                pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
            )
            matches = np.flatnonzero((word_to_term >= 0)[self._word])
            text_indices.append(self._text[matches])
            term_indices.append(word_to_term[self._word[matches]])
        return _count_pairs(np.concatenate(text_indices), np.concatenate(term_indices))

    def _terms(self) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield (word indices, terms), first for whole words and then for each stem length."""
        lengths = pc.utf8_length(self._dictionary).to_numpy()
        yield np.flatnonzero(lengths), self._dictionary.filter(lengths > 0)
        for stem_length in STEM_LENGTHS:
            word_indices = np.flatnonzero(lengths > stem_length)
            stems = pc.utf8_slice_codeunits(
                self._dictionary.take(word_indices), 0, stem_length
            )
            yield word_indices, pc.binary_join_element_wise(stems, "*", "")


def _count_pairs(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs as two arrays, followed by the count of each pair."""
    packed_pairs = np.sort(major.astype(np.int64) << 32 | minor)
    run_starts, counts = find_runs(packed_pairs)
    return (
        packed_pairs[run_starts] >> 32,
        packed_pairs[run_starts] & 0xFFFF_FFFF,
        counts,
    )
