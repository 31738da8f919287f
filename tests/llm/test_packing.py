"""Tests for tokenisation and mixture-controlled sequence packing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.compare import collect_rows
from tests.llm.corpora import create_documents_df, random_text
from vendaval.llm import packing, queries
from vendaval.llm.tokens import Vocabulary, get_tokenizer_path


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(get_tokenizer_path(queries.TOKENIZER))


def encode(texts: dict, tokenizer_name: str = queries.TOKENIZER) -> dict:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [t or "" for t in texts.values()], add_special_tokens=False
    )
    return {key: [*encoding.ids, 2] for key, encoding in zip(texts, encodings)}


def assert_contiguous_coverage(
    chunks: list, key_col: str, start_col: str, sizes: dict
) -> None:
    """Assert that each key's chunks cover the range from 0 to its size with no gaps or overlaps."""
    end_offsets = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk[start_col]):
        assert chunk[start_col] == end_offsets[chunk[key_col]] and chunk.length > 0
        end_offsets[chunk[key_col]] += chunk.length
    assert end_offsets == sizes


def assert_packed(chunks: list, token_ids: dict, window: int) -> None:
    total = sum(map(len, token_ids.values()))
    assert_contiguous_coverage(
        chunks, "doc_id", "start", {key: len(value) for key, value in token_ids.items()}
    )
    sequence_lengths = {
        start // window: min(window, total - start) for start in range(0, total, window)
    }
    assert_contiguous_coverage(chunks, "sequence_id", "offset", sequence_lengths)


def count_sources_per_sequence(chunks: list) -> list[Counter]:
    token_counts = defaultdict(Counter)
    for chunk in chunks:
        token_counts[chunk.sequence_id][chunk.source] += chunk.length
    return [token_counts[sequence_id] for sequence_id in sorted(token_counts)]


def test_query_packs_each_token_once_and_preserves_source_mixture(
    spark, small_dir, small_texts
):
    chunks = queries.mixture_packing(spark, small_dir).collect()
    token_ids = encode(small_texts)
    assert_packed(chunks, token_ids, 4096)
    for chunk in chunks:
        doc_token_ids = np.array(token_ids[chunk.doc_id], "<u4")
        assert chunk.doc_tokens == len(doc_token_ids)
        assert chunk.ids_crc32 == zlib.crc32(
            doc_token_ids[chunk.start : chunk.start + chunk.length]
        )
    windows = count_sources_per_sequence(chunks)
    totals = sum(windows, Counter())
    for window in windows[:-1]:
        deviations = [
            abs(window[source] - 4096 * n / totals.total())
            for source, n in totals.items()
        ]
        assert max(deviations) <= len(totals)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_texts_round_trip(spark, chance, name):
    edge_cases = [
        None,
        "",
        " \n ",
        "Á ́b ΟΔΟΣ's\xa0 12\x1c3 x",
        "a<|endoftext|>b 😀\0",
    ]
    texts = dict(enumerate([*edge_cases, random_text(chance, 20_000)]))
    rows = [(key, text, chance.choice(["a", None])) for key, text in texts.items()]
    docs_df = create_documents_df(spark, [*rows, (None, "lost", "a")])
    packed_df = packing.pack(
        docs_df, Vocabulary(get_tokenizer_path(name)), end_id=2, window=100
    )
    chunks = packed_df.collect()
    token_ids = encode(texts, name)
    assert_packed(chunks, token_ids, 100)
    sequences = {
        s.sequence_id: s
        for s in packing.assemble_sequences(packed_df, 0, 100).collect()
    }
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        packed_ids = sequence.input_ids[chunk.offset : chunk.offset + chunk.length]
        assert (
            packed_ids
            == token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        assert chunk.offset in sequence.piece_offsets and len(sequence.input_ids) == 100


def test_follows_target_mixture_until_source_is_exhausted(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(packing, "MAX_QUEUES", 2)
    sources = ["web"] * 60 + ["books"] * 20 + [f"site{n}" for n in range(20)]
    docs_df = create_documents_df(
        spark, [(n, "word " * 99, source) for n, source in enumerate(sources)]
    )
    targets = {"books": 0.5, "web": 0.25}
    windows = count_sources_per_sequence(
        packing.pack(docs_df, vocabulary, 2, 200, targets=targets).collect()
    )
    assert all(
        abs(w["books"] - 100) <= 3 and abs(w["web"] - 50) <= 3 for w in windows[:20]
    )
    assert all(w["books"] == 0 and abs(w["web"] - 100) <= 3 for w in windows[21:30])
    assert windows[31:] == [{"web": 200}] * 19


def test_sources_that_share_a_queue_keep_their_proportions(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(packing, "MAX_QUEUES", 1)
    doc_counts = {"web": 200, "a": 100, "b": 60, None: 40}
    rows = [
        (n, "word " * 9, source)
        for n, source in enumerate(Counter(doc_counts).elements())
    ]
    chunks = packing.pack(
        create_documents_df(spark, rows), vocabulary, 2, 400
    ).collect()
    assert_packed(chunks, encode({n: text for n, text, _ in rows}), 400)
    cumulative_tokens = Counter()
    for num_windows, window in enumerate(count_sources_per_sequence(chunks), 1):
        cumulative_tokens += window
        assert all(
            abs(cumulative_tokens[source] - num_windows * count) <= 10
            for source, count in doc_counts.items()
        )


def test_schedule_matches_deficit_round_robin():
    sizes = np.array([1000, 300, 2100])
    quanta = np.array([3.125, 0.625, 6.25])
    schedule = packing.DeficitRoundRobinSchedule(sizes, quanta, window=10)
    deficit, sent = np.zeros(3), np.zeros(3)
    for num_rounds in range(1, 300):
        deficit += quanta
        sent, deficit = sent + deficit // 1, deficit % 1
        assert (schedule.sent(np.arange(3), np.full(3, num_rounds)) == sent).all()


def test_duplicate_row_is_packed_twice(spark, vocabulary):
    packed_df = packing.pack(
        create_documents_df(spark, [(1, "word"), (1, "word")]), vocabulary, 2
    )
    assert (
        packing.assemble_sequences(packed_df, 0).first().input_ids
        == encode({1: "word"})[1] * 2
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        collect_rows(packing.pack(create_documents_df(spark, []), vocabulary, 2)) == []
    )
