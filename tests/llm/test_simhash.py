"""Tests for SimHash fingerprinting and near-duplicate grouping."""

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import label_components, create_documents_df, random_text
from vendaval.llm import queries, simhash
from vendaval.runtime.session import create_local_dataframe


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(texts: dict) -> list[tuple]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return [
        (doc_id, fingerprints[doc_id], group_id)
        for doc_id, group_id in label_components(fingerprints, edges).items()
    ]


def test_near_duplicates_query_matches_brute_force(spark, medium_dir, medium_texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in brute_force_groups(medium_texts)
    ]
    assert_rows_equal(queries.near_duplicates(spark, medium_dir), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_hamming_edges_yield_same_components_as_brute_force(spark, chance, radius):
    bits = [0, 1, 2, 3, 17, 30, 31, 32, 33, 40, 50, 61, 62, 63]
    unsigned = {
        sum(1 << bit for bit in bits if chance.random() < 0.3) for _ in range(80)
    }
    signed_to_unsigned = {value - (value >> 63 << 64): value for value in unsigned}
    pairs = combinations(signed_to_unsigned, 2)
    expected_edges = [
        (a, b)
        for a, b in pairs
        if (signed_to_unsigned[a] ^ signed_to_unsigned[b]).bit_count() <= radius
    ]
    df = create_local_dataframe(spark, zip(signed_to_unsigned), "fingerprint long")
    assert label_components(
        signed_to_unsigned, collect_rows(simhash.find_hamming_edges(df, radius))
    ) == label_components(signed_to_unsigned, expected_edges)


def test_handles_edge_case_documents(spark, chance, no_broadcast):
    long_text = random_text(chance, 500_000)
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "one\x0b",
        "a B",
        "É x y",
        "é x y z",
        "a\x1cb c\x85d e",
    ]
    texts = dict(enumerate([*edge_cases, long_text, long_text + " more"], start=-2))
    docs_df = create_documents_df(spark, [*texts.items(), (1, "One"), (None, "one")])
    actual = collect_rows(simhash.find_near_duplicate_groups(docs_df).drop("text_hash"))
    expected = brute_force_groups(texts)
    assert_rows_equal(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in actual
        ],
        [*expected, expected[3]],
    )

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    representatives = [
        (doc_id, texts[doc_id])
        for doc_id, _, group_id in expected
        if doc_id == group_id
    ]
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), representatives)


def test_handles_empty_input(spark):
    assert (
        collect_rows(simhash.drop_near_duplicates(create_documents_df(spark, []))) == []
    )
