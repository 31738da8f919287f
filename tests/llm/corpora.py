"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval.runtime.session import create_local_dataframe

SYLLABLES = "ba ke ri so mu ta ne lo vi du pé ça ño zü".split()

# Column names the operators use internally, added to the input to expose name collisions.
CONFLICTING_COLUMNS = [
    *("text_hash", "start", "end", "row", "cut", "key", "rank", "words"),
    *("spans", "ids", "term", "score", "toxic", "count", "n", "a.b"),
]


def random_word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_word(rng) for _ in range(num_words))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple] | dict) -> DataFrame:
    """Build a three-partition DataFrame of (id, text[, source]) rows plus conflicting columns."""
    rows = [
        (*row, None)[:3] for row in (rows.items() if isinstance(rows, dict) else rows)
    ]
    df = create_local_dataframe(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(3)
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def read_column_by_key(data_dir: str, table: str, key_col: str, value_col: str) -> dict:
    """Read a Parquet table into a dict that maps `key_col` to `value_col`."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(
        zip(arrow_table[key_col].to_pylist(), arrow_table[value_col].to_pylist())
    )


def label_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
