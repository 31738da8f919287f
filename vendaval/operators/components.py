"""Connected components of a graph with long chains and high-degree nodes.

Implements randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each iteration merges every node into the lowest-hash node known to be connected
to it. This shrinks the graph by a constant factor regardless of its shape, so the iteration count
grows with the logarithm of its size rather than with its diameter. Each task fully resolves the
components within a chunk, so the algorithm terminates once the remaining edges fit in one chunk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.operators.joins import skew_safe_join
from vendaval.runtime.scratch import materialize

# Maximum number of edges a task processes at a time, which bounds its memory usage.
CHUNK_EDGES = 500_000


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Return `(node, component)` for every node connected to at least one other node.

    `edges` holds `(a, b)` pairs of long ids. A component is identified by one of its node ids.
    """
    edges = _simplify_edges(edges)
    contractions = []
    while True:
        num_chunks = math.ceil(edges.count() / chunk_edges)
        contractions.append(
            _label_local_components(
                edges.coalesce(max(num_chunks, 1)), len(contractions), chunk_edges
            )
        )
        if num_chunks <= 1:
            break
        relabeled = edges.withColumn("edge", F.xxhash64("a", "b"))
        for endpoint in ("a", "b"):
            relabeled = _relabel_nodes(
                relabeled, contractions[-1], endpoint, spread_by="edge"
            )
        edges = _simplify_edges(relabeled)

    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = materialize(
            _relabel_nodes(contraction, labels, "component", spread_by="node"),
            "components",
        )
    return labels.select("node", "component")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, then materialize the result to truncate lineage."""
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct(), "edges")


def _relabel_nodes(
    df: DataFrame, labels: DataFrame, column: str, spread_by: str
) -> DataFrame:
    """Replace each node id in `column` with its component from `labels`, if it has one."""
    mapping = labels.selectExpr(f"node AS {column}", "component AS renamed")
    joined = skew_safe_join(df, mapping, column, "left", spread_by=spread_by)
    return joined.withColumn(column, F.coalesce("renamed", column)).drop("renamed")


def _label_local_components(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Label each node with the lowest-hash node reachable within any one chunk, possibly itself."""

    def label_chunk(chunk: pa.Table) -> pa.RecordBatch:
        ids, hashes = (
            np.hstack([chunk[f"{prefix}a"], chunk[f"{prefix}b"]])
            for prefix in ("", "hash_")
        )
        # Hashing a long is collision-free, so this indexes the nodes in hash order.
        ranks, first_idx, endpoints = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(ranks))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.record_batch(
            {"node": ids[first_idx], "root": ids[first_idx][root], "rank": ranks[root]}
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch])
            while table.num_rows >= chunk_edges:
                yield label_chunk(table[:chunk_edges])
                table = table[chunk_edges:]
            buffered = table.to_batches() if table.num_rows else []
        if buffered:
            yield label_chunk(pa.Table.from_batches(buffered))

    hashed = edges.selectExpr(
        "*", *(f"xxhash64({seed}, {endpoint}) AS hash_{endpoint}" for endpoint in "ab")
    )
    local_roots = hashed.mapInArrow(label_partition, "node long, root long, rank long")
    return materialize(
        local_roots.groupBy("node").agg(F.min_by("root", "rank").alias("component"))
    )
