"""Tests for repeated substring removal using prefix doubling."""

import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import create_documents_df, random_text
from vendaval.llm import queries
from vendaval.llm.minimizers import find_minimizer_runs
from vendaval.llm.suffix_runs import REGION_SUFFIXES
from vendaval.llm.suffixes import remove_repeats


def brute_force_remove_repeats(texts: dict, window_size: int) -> list[tuple]:
    """Return (ID, byte length, removed spans, remaining bytes) rows by counting every window."""
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[i : i + window_size]
        for data in encoded_texts.values()
        for i in range(len(data) - window_size + 1)
    )
    rows = []
    for doc_id, content in encoded_texts.items():
        removal_mask = bytearray(len(content))
        for i in range(len(content) - window_size + 1):
            if counts[content[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = b"\1" * window_size
        spans = [
            {"start": m.start(), "end": m.end()}
            for m in re.finditer(b"\1+", removal_mask)
        ]
        rows.append(
            (
                doc_id,
                len(content),
                spans,
                bytes(
                    b for b, is_removed in zip(content, removal_mask) if not is_removed
                ),
            )
        )
    return rows


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=60), max_size=5),
    st.integers(1, 12),
    st.integers(0, 9),
)
def test_identical_windows_share_anchor_but_not_minimizer_run(values, gram, extra):
    window_size = gram + extra
    occurrences_by_window = {}
    runs = find_minimizer_runs(
        pa.array([value.encode() for value in values], pa.binary()), window_size, gram
    )
    for run_id, (row, start, length, anchor) in enumerate(zip(*runs)):
        for i in range(start, start + length):
            occurrences_by_window.setdefault(
                values[row][i : i + window_size], []
            ).append((run_id, anchor))
    assert runs.length.sum() == sum(
        max(len(value) - window_size + 1, 0) for value in values
    )
    for text, occurrences in occurrences_by_window.items():
        run_ids, anchors = zip(*occurrences)
        assert (
            len(text) == window_size
            and len(set(anchors)) == 1
            and len(set(run_ids)) == len(run_ids)
        )


def test_repeated_passages_query_matches_brute_force(spark, small_dir, small_texts):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_remove_repeats(
            small_texts, 200
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, small_dir), expected)


@pytest.mark.parametrize("size, crowd", [(13, 4096), (21, 3)])
def test_matches_brute_force_on_binary_alphabet(
    spark, chance, no_broadcast, size, crowd
):
    lengths = (chance.randrange(120) for _ in range(150))
    texts = {
        n: "".join(chance.choices("ab", [4, 1], k=k)) for n, k in enumerate(lengths)
    }
    result_df = remove_repeats(create_documents_df(spark, texts), size, crowd).drop(
        "text_hash"
    )
    assert_rows_equal(result_df, brute_force_remove_repeats(texts, size))


def test_handles_frequent_phrases_sharing_only_an_inner_substring(spark, chance):
    """A short excerpt of a phrase interrupts the phrase's run of ranks, which resumes after it."""
    texts = []
    for _ in range(20):
        passage = chance.randbytes(200).hex()
        excerpts = [passage[i : i + 52] for i in range(0, 340, 13)]
        texts += chance.sample([passage, "|".join(excerpts)], 2) * 2
    texts = dict(enumerate(texts))
    result_df = remove_repeats(create_documents_df(spark, texts), crowd=1).drop(
        "text_hash"
    )
    assert_rows_equal(result_df, brute_force_remove_repeats(texts, 200))


def test_handles_edge_case_documents(spark, chance):
    passage = chance.randbytes(100).hex()
    short_passage = chance.randbytes(100).hex()[1:]
    long_text = random_text(chance, REGION_SUFFIXES // 2)
    unique_text = random_text(chance, 100)
    edge_cases = [
        None,
        "",
        "a" * 200,
        "b" * 201,
        "ç😀" * 300,
        unique_text,
        f"x{short_passage}y",
        f"z{short_passage}w",
    ]
    overlapping_texts = [f"é{passage}é", f"©{passage}è", passage[:150], passage[50:]]
    edited_text = long_text[:70_000] + "!" + long_text[70_001:150_000]
    texts = dict(
        enumerate(
            [
                *edge_cases,
                *overlapping_texts,
                long_text,
                edited_text,
                random_text(chance, REGION_SUFFIXES // 4),
            ]
        )
    )
    result_df = remove_repeats(
        create_documents_df(
            spark, [*texts.items(), (5, unique_text), (None, unique_text)]
        )
    )
    expected = brute_force_remove_repeats(texts, 200)
    assert_rows_equal(result_df.drop("text_hash"), [*expected, expected[5]])


def test_handles_empty_input(spark):
    assert collect_rows(remove_repeats(create_documents_df(spark, []))) == []
