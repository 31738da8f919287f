"""Tests for benchmark decontamination."""

import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    create_documents_df,
    random_text,
    read_column_by_key,
    random_word,
)
from vendaval.llm import queries
from vendaval.llm.decontamination import MatchConfig, decontaminate, find_contamination
from vendaval.runtime.session import create_local_dataframe

BENCHMARK_SCHEMA = "item_id long, text string"


def hash_shingles(text: str, size: int) -> list[int]:
    """Hash word shingles as Spark does, using each word's XXH64 as the seed for the next."""
    words = re.findall(r"\w+", text.lower())
    hashes = []
    for start in range(len(words) - size + 1):
        digest = 42
        for word in words[start : start + size]:
            digest = xxhash.xxh64_intdigest(word.encode(), digest)
        hashes.append(digest)
    return hashes


def brute_force_contamination(
    texts: dict, items: dict, config: MatchConfig
) -> list[tuple]:
    shingles_by_item = {
        key: hash_shingles(text, config.shingle_words) for key, text in items.items()
    }
    item_freq = Counter(
        shingle for shingles in shingles_by_item.values() for shingle in set(shingles)
    )

    def idf_weight(shingle: int) -> int:
        return max(4 - int(math.log(item_freq.get(shingle, 1) + 0.5, 4)), 1)

    def simhash(shingles: list[int]) -> np.ndarray:
        bits = (
            np.array(shingles, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
        )
        return (
            np.array([idf_weight(shingle) for shingle in shingles]) @ (2.0 * bits - 1)
            > 0
        )

    best_matches = []
    for doc_id, text in texts.items():
        doc_shingles = hash_shingles(text, config.shingle_words)
        for item_id, item_shingles in shingles_by_item.items():
            matches = []
            for start in range(max(len(doc_shingles) - len(item_shingles) + 1, 1)):
                window = doc_shingles[start : start + len(item_shingles)]
                left = Counter(window)
                right = Counter(item_shingles)
                intersection_weight = sum(map(idf_weight, (left & right).elements()))
                union_weight = sum(map(idf_weight, (left | right).elements()))
                if intersection_weight / union_weight >= config.min_similarity:
                    distance = int((simhash(window) != simhash(item_shingles)).sum())
                    num_words = len(window) + config.shingle_words - 1
                    if distance <= config.radius:
                        matches.append(
                            (
                                start,
                                num_words,
                                distance,
                                intersection_weight / union_weight,
                            )
                        )
            if matches:
                best_matches.append(
                    (doc_id, item_id, *max(matches, key=lambda match: match[3]))
                )
    return best_matches


@pytest.mark.parametrize(
    "matching, limit", [(MatchConfig(), 10**6), (MatchConfig(2, 0.5, 9), 0)]
)
def test_verifies_every_window_within_hamming_radius(
    spark, chance, no_broadcast, matching, limit
):
    template = "answer the following question in one word"
    items = {
        n: f"{template} {random_text(chance, chance.randint(8, 70))}" for n in range(10)
    }
    items[10] = "again and " * 12

    def make_contaminated_text() -> str:
        words = chance.choice(list(items.values())).split()[chance.randint(0, 2) :]
        for _ in range(chance.randint(0, 2)):
            words[chance.randrange(len(words))] = random_word(chance)
        padding = (
            random_text(chance, chance.choice([0, 0, 31, 150])) for _ in range(2)
        )
        return f" {', '.join(words).upper()}\n".join(padding)

    texts = {
        n: make_contaminated_text() + " " + make_contaminated_text() * (n % 2)
        for n in range(60)
    }
    benchmark_df = create_local_dataframe(spark, items.items(), BENCHMARK_SCHEMA)
    result_df = find_contamination(
        create_documents_df(spark, texts), benchmark_df, matching, limit
    )
    expected = brute_force_contamination(texts, items, matching)
    assert 20 < len(expected) < 90
    assert_rows_equal(result_df.drop("text_hash"), expected)


def test_default_radius_misses_no_edited_quotes(spark, chance):
    items = {n: random_text(chance, 50) for n in range(300)}
    texts, expected = {}, []
    for n, item in items.items():
        words = item.split()
        words[chance.randrange(5, 45)] = "changed"
        texts[n] = " ".join(words)
        expected += brute_force_contamination(
            {n: texts[n]}, {n: item}, MatchConfig(radius=64)
        )
    assert len(expected) == 300 and any(distance > 14 for *_, distance, _ in expected)
    result_df = find_contamination(
        create_documents_df(spark, texts),
        create_local_dataframe(spark, items.items(), BENCHMARK_SCHEMA),
    )
    assert_rows_equal(result_df.drop("text_hash"), expected)


def test_query_finds_exactly_the_quoted_items(spark, medium_dir, medium_texts):
    def normalise(text: str) -> str:
        return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "

    items = [
        normalise(text)
        for text in read_column_by_key(
            medium_dir, "benchmark", "item_id", "text"
        ).values()
    ]
    quote_counts = {
        k: sum(map(normalise(text).__contains__, items))
        for k, text in medium_texts.items()
    }
    result_df = queries.benchmark_contamination(spark, medium_dir)
    assert sum(quote_counts.values()) > 10
    assert_rows_equal(
        result_df.select(result_df.columns[:3]),
        [(k, n > 0, n) for k, n in quote_counts.items()],
    )


def test_handles_edge_case_rows(spark, chance):
    item = random_text(chance, 30)
    long_text = random_text(chance, 200_000)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (3, None),
        (4, "too short"),
        (None, long_text[:99]),
    ]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (3, "too short"),
        (4, long_text),
        (5, "own"),
    ]
    docs_df = create_documents_df(
        spark,
        [*clean_rows, (5, item), (5, item), (6, f"{long_text} {item}"), (None, "x")],
    )
    result_df = decontaminate(
        docs_df, create_local_dataframe(spark, items, BENCHMARK_SCHEMA)
    )
    assert result_df.columns == docs_df.columns
    assert_rows_equal(result_df.select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b c d e f")]), ([(1, "a b c d e f")], [])]
)
def test_empty_input_returns_no_rows(spark, rows, items):
    benchmark_df = create_local_dataframe(spark, items, BENCHMARK_SCHEMA)
    assert (
        collect_rows(find_contamination(create_documents_df(spark, rows), benchmark_df))
        == []
    )
