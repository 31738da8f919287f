"""Pack documents into training sequences with a target mixture of sources.

Each source is a queue of tokens. In each round of deficit round-robin, a queue is credited its
share of one window, emits the whole tokens that its credit covers, and carries the remainder over
as its deficit. A queue's cumulative output depends only on the round number, so each task can
resume the schedule at its own documents with the deficits left by all earlier windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.functions.columns import ColumnOrName, as_column, constant_array
from vendaval.llm.batches import (
    to_numpy_columns,
    counts_to_offsets,
    expand_counts,
    text_chunk_slices,
    text_udf,
)
from vendaval.llm.corpus import DOCUMENT_KEY, texts
from vendaval.llm.tokens import Vocabulary
from vendaval.operators.joins import skew_safe_join
from vendaval.operators.ordering import add_running_total
from vendaval.runtime.scratch import materialize

WINDOW_TOKENS = 4096
MAX_QUEUES = 256

_PIECES_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


class DeficitRoundRobinSchedule:
    """Deficit round-robin over queues of `sizes` tokens, with `window` tokens per round.

    When a queue is exhausted, its share goes to the others in proportion to their `weights`.
    """

    def __init__(
        self, sizes: Sequence[int], weights: Sequence[float], window: int
    ) -> None:
        self.sizes = np.array(sizes, np.int64)
        self.weights = np.array(weights, np.float64)
        self.window = window
        self.rounds = math.ceil(self.sizes.sum() / window)
        # Queues are exhausted in this order. Each ends a phase, at `_phase_ends` cumulative tokens.
        order = np.argsort(self.sizes / self.weights, kind="stable")
        self._drained = counts_to_offsets(self.sizes[order])[:-1]
        self._live_weight = np.cumsum(self.weights[order][::-1])[::-1]
        phase_ends = (
            self._drained + (self.sizes / self.weights)[order] * self._live_weight
        )
        self._phase_ends = np.maximum.accumulate(phase_ends)[:-1]

    def sent(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Count the tokens a queue has emitted after `rounds` rounds (credit minus deficit)."""
        return self._covered(queue, self._credit(rounds))

    def round_of(self, queue: np.ndarray, token_index: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which a queue emits the token at `token_index`."""
        round_index = np.zeros(len(token_index), np.int64)
        for bit in reversed(range(self.rounds.bit_length())):
            round_index += (
                self.sent(queue, round_index + 2**bit) <= token_index
            ) * 2**bit
        return round_index

    def sent_by_others(self, queue: np.ndarray, round_index: np.ndarray) -> np.ndarray:
        """Count the tokens emitted by all other queues before this queue's turn in `round_index`."""
        credit_before = self._credit(round_index)
        credit_after = self._credit(round_index + 1)
        return sum(
            self._covered(other, np.where(other < queue, credit_after, credit_before))
            * (other != queue)
            for other in range(len(self.sizes))
        )

    def _credit(self, rounds: np.ndarray) -> np.ndarray:
        """Return the cumulative credit per unit of weight after `rounds` rounds."""
        tokens = rounds * self.window
        phase = np.searchsorted(self._phase_ends, tokens)
        credit = (tokens - self._drained[phase]) / self._live_weight[phase]
        return np.where(rounds < self.rounds, credit, np.inf)

    def _covered(self, queue: np.ndarray | int, credit: np.ndarray) -> np.ndarray:
        return np.minimum(credit * self.weights[queue], self.sizes[queue]).astype(
            np.int64
        )


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    window: int = WINDOW_TOKENS,
    source: ColumnOrName = "source",
    targets: Mapping[str, float] | None = None,
) -> DataFrame:
    """Split documents into pieces that fill `window`-token sequences; only the last may be shorter.

    A document is its token ids followed by `end_id`, so a null or empty text is one token. A piece
    has `doc_id`, `source`, `start` and `length` within the `doc_tokens` of its document,
    `sequence_id`, `offset` in that sequence, and `ids` as little-endian 32-bit integers.

    `targets` maps sources to their share of a window. Unlisted sources split the remainder by size,
    so by default every window matches the corpus mixture; with no remainder, they are packed last.
    Every token is packed once, so a share holds until its source is exhausted. The `MAX_QUEUES`
    largest sources and those in `targets` each get a dedicated queue, ordered by `doc_id`. Null and
    all remaining sources share one queue, interleaved so that each source keeps its proportion to
    within one document. Duplicate rows are packed separately; rows without an id are dropped.
    """
    rows = texts(docs, source=as_column(source).cast("string"))
    ids = vocabulary.encode(docs.sparkSession, F.col("text"))
    token_count = (F.octet_length("ids") / vocabulary.id_type.itemsize).cast("long") + 1
    encoded = materialize(
        rows.select(*DOCUMENT_KEY, "source", ids.alias("ids")).withColumns(
            {"doc_tokens": token_count, "row": F.monotonically_increasing_id()}
        ),
        "tokens",
    )
    queue, schedule, has_shared_queue = _plan_queues(encoded, targets or {}, window)
    queued = encoded.select(
        queue.alias("queue"), "source", *DOCUMENT_KEY, "row", "doc_tokens"
    )
    queued = (
        _with_progress(queued)
        if has_shared_queue
        else queued.withColumn("progress", F.lit(0.0))
    )
    sort_keys = ["queue", "progress", *DOCUMENT_KEY, "row"]
    running_totals = add_running_total(
        queued.drop("source"), sort_keys, "doc_tokens", "through"
    )
    split_docs = partial(
        _cut, schedule=schedule, id_type=vocabulary.id_type, end_id=end_id
    )
    return encoded.join(
        running_totals.select("row", "queue", "through"), "row"
    ).mapInArrow(split_docs, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = WINDOW_TOKENS
) -> DataFrame:
    """Aggregate the pieces from `pack` into `sequence_id, n_tokens, piece_offsets, input_ids`.

    A short sequence is padded to `window`, unless its length is a power of two.
    """

    def pad_sequences(column: pa.Array) -> pa.Array:
        id_arrays = [np.frombuffer(ids, "<i4") for ids in column.to_pylist()]
        pad_widths = [
            window - len(ids) if len(ids).bit_count() > 1 else 0 for ids in id_arrays
        ]
        padded = [
            np.pad(ids, (0, width), constant_values=pad_id)
            for ids, width in zip(id_arrays, pad_widths)
        ]
        return pa.array(padded, pa.list_(pa.int32()))

    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list("offset")).alias("piece_offsets"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("input_ids"),
    )
    return sequences.withColumn(
        "input_ids", text_udf(pad_sequences, "array<int>")("input_ids")
    )


def _plan_queues(
    encoded: DataFrame, targets: Mapping[str, float], window: int
) -> tuple[Column, DeficitRoundRobinSchedule, bool]:
    """Return the queue assignment column, the schedule, and whether sources may share queue 0."""
    if (
        any(share <= 0 for share in targets.values())
        or sum(targets.values()) > 1 + 1e-9
    ):
        raise ValueError("Target shares must be positive and add up to at most 1")
    totals = encoded.rollup("source").agg(
        F.sum("doc_tokens").alias("tokens"), F.grouping("source").alias("overall")
    )
    sort_keys = (
        F.desc("overall"),
        F.col("source").isin(*targets).desc(),
        F.desc("tokens"),
        "source",
    )
    row_limit = 1 + len(targets) + MAX_QUEUES
    top_rows = totals.orderBy(*sort_keys).head(row_limit)
    dedicated_sizes = dict(
        sorted((row.source, row.tokens) for row in top_rows if row.source is not None)
    )
    sizes = {
        None: (top_rows[0].tokens if top_rows else 0) - sum(dedicated_sizes.values()),
        **dedicated_sizes,
    }

    unlisted_tokens = sum(size for name, size in sizes.items() if name not in targets)
    weight_per_token = max(1 - sum(targets.values()), 1e-18) / max(unlisted_tokens, 1)
    weights = [
        targets.get(name, weight_per_token * max(size, 1))
        for name, size in sizes.items()
    ]
    queue = F.coalesce(
        F.array_position(constant_array(dedicated_sizes, "string"), F.col("source")),
        F.lit(0),
    )
    return (
        queue,
        DeficitRoundRobinSchedule(list(sizes.values()), weights, window),
        len(top_rows) == row_limit,
    )


def _with_progress(queued: DataFrame) -> DataFrame:
    """Add `progress`: in queue 0, the fraction of a source's tokens before a document's midpoint."""
    sort_keys = ["source", *DOCUMENT_KEY, "row"]
    shared_queue = add_running_total(
        queued.filter("queue = 0"), sort_keys, "doc_tokens", "reached"
    )
    # Wrap the source in an array to get a null-safe join key.
    shared_queue = shared_queue.withColumn("owner", F.array("source"))
    totals = shared_queue.groupBy("owner").agg(
        F.expr("min(reached - doc_tokens) AS origin"),
        F.sum("doc_tokens").alias("total"),
    )
    progress = F.expr("(reached - origin - doc_tokens / 2) / total AS progress")
    return (
        skew_safe_join(
            shared_queue, materialize(totals, "sources"), "owner", spread_by="row"
        )
        .select(*queued.columns, progress)
        .unionByName(queued.filter("queue > 0").withColumn("progress", F.lit(0.0)))
    )


def _cut(
    batches: Iterator[pa.RecordBatch],
    schedule: DeficitRoundRobinSchedule,
    id_type: np.dtype,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunk_slices(batch["ids"]):
            docs = batch[chunk]
            queue, running_total, doc_tokens = to_numpy_columns(
                docs, "queue", "through", "doc_tokens"
            )
            queue_offset = (
                running_total - doc_tokens - counts_to_offsets(schedule.sizes)[queue]
            )
            doc_index, start, length, position = _place_pieces(
                schedule, queue, queue_offset, doc_tokens
            )

            # Pieces are in document order, so they are consecutive slices of one token id buffer.
            id_arrays = (np.frombuffer(ids, id_type) for ids in docs["ids"].to_pylist())
            flat_ids = np.concatenate(
                [run for ids in id_arrays for run in (ids, [end_id])]
            ).astype("<u4")
            byte_offsets = (4 * counts_to_offsets(length)).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(flat_ids)]
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_index),
                    "source": docs["source"].take(doc_index),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_index],
                    "sequence_id": position // schedule.window,
                    "offset": position % schedule.window,
                    "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
                }
            )


def _place_pieces(
    schedule: DeficitRoundRobinSchedule,
    queue: np.ndarray,
    queue_offset: np.ndarray,
    doc_tokens: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each piece's document index, start, length and position in the packed token stream.

    `queue_offset` is where each document starts in its queue. Documents are split at round and
    window boundaries.
    """
    first_round, last_round = (
        schedule.round_of(queue, i)
        for i in (queue_offset, queue_offset + doc_tokens - 1)
    )
    doc_index, step = expand_counts(last_round - first_round + 1)
    queue, round_index = queue[doc_index], first_round[doc_index] + step
    begin = np.maximum(schedule.sent(queue, round_index), queue_offset[doc_index])
    end = np.minimum(
        schedule.sent(queue, round_index + 1), (queue_offset + doc_tokens)[doc_index]
    )
    other_tokens = schedule.sent_by_others(queue, round_index)
    begin = begin + other_tokens
    end = end + other_tokens

    window = schedule.window
    span_index, step = expand_counts(
        ((end - 1) // window - begin // window + 1) * (end > begin)
    )
    window_start = (begin[span_index] // window + step) * window
    position = np.maximum(begin[span_index], window_start)
    length = np.minimum(end[span_index], window_start + window) - position
    return (
        doc_index[span_index],
        position - (other_tokens + queue_offset[doc_index])[span_index],
        length,
        position,
    )
