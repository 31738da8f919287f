"""Tests for fuzzy line deduplication by edit distance."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import label_components, create_documents_df, random_text
from vendaval.llm import edit_distance, edit_join, queries, segments
from vendaval.llm.batches import counts_to_offsets
from vendaval.llm.edit_distance import (
    to_code_points,
    pairs_within_edit_distance,
    within_edit_distance,
)
from vendaval.llm.edit_join import (
    EditTolerance,
    dedup_similar_lines,
    find_similarity_edges,
)
from vendaval.llm.units import dedup_units
from vendaval.runtime import scratch
from vendaval.runtime.session import create_local_dataframe


def distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


def apply_random_edits(rng, line: str, edits: int) -> str:
    for _ in range(edits):
        pos = rng.randrange(len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@settings(max_examples=2000, deadline=None, database=None)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 7))
def test_banded_edit_distance_matches_full_matrix(left, right, limit):
    assert within_edit_distance(left, right, limit) == (distance(left, right) <= limit)


@pytest.mark.parametrize(
    "tolerance, tile", [(EditTolerance(2, 10), 512), (EditTolerance(3, 5), 3)]
)
def test_connected_components_match_brute_force(
    spark, chance, no_broadcast, tolerance, tile
):
    bases = [random_text(chance, chance.randint(2, 6)) + "abcde" for _ in range(20)] + [
        "ab" * 12
    ]
    lines = sorted(
        {
            apply_random_edits(chance, b, chance.randint(0, 4))
            for b in bases
            for _ in range(14)
        }
    )
    similar_pairs = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(lines), 2)
        if abs(len(left) - len(right)) <= tolerance.max_edits
        and distance(left, right) <= tolerance.edits(min(len(left), len(right)))
    ]
    lines_df = create_local_dataframe(
        spark, enumerate(lines), "line_id long, line string"
    )
    edges = collect_rows(find_similarity_edges(lines_df, tolerance, tile))
    assert len(similar_pairs) > 100 and {tuple(sorted(edge)) for edge in edges} <= set(
        similar_pairs
    )
    assert label_components(range(len(lines)), edges) == label_components(
        range(len(lines)), similar_pairs
    )


def test_clusters_templated_lines_in_skewed_buckets(spark, chance, monkeypatch):
    """Lines differing by a counter form one cluster; random IDs match only their typo variants."""
    monkeypatch.setattr("vendaval.llm.edit_join._MAX_SPLITS", 1)
    pages = [f"you are reading page {n:04d} of the catalogue" for n in range(3000)]
    tickets = [
        f"the number of your request is {chance.randbytes(6).hex()}"
        for _ in range(1000)
    ]
    lines = [
        *pages,
        *tickets,
        *(f"{ticket[:-3]}x{ticket[-2:]}!" for ticket in tickets[:200]),
    ]
    lines_df = create_local_dataframe(
        spark, enumerate(lines), "line_id long, line string"
    )
    edges = collect_rows(find_similarity_edges(lines_df, EditTolerance(), tile=16))
    expected = [
        *((0, n) for n in range(3000)),
        *((3000 + n, 4000 + n) for n in range(200)),
    ]
    assert label_components(range(len(lines)), edges) == label_components(
        range(len(lines)), expected
    )
    assert len(edges) < 10 * len(lines)


def test_finds_all_isolated_pairs(spark, chance):
    bases = [random_text(chance, 12) for _ in range(600)]
    pairs = {
        n: (base, apply_random_edits(chance, base, 2)) for n, base in enumerate(bases)
    }
    rows = [(2 * n + m, p[m]) for n, p in pairs.items() if p[0] != p[1] for m in (0, 1)]
    edges = collect_rows(
        find_similarity_edges(
            create_local_dataframe(spark, rows, "line_id long, line string"),
            EditTolerance(),
        )
    )
    assert {node for edge in edges for node in edge} == {line_id for line_id, _ in rows}


def test_query_allows_one_edit_per_twenty_chars_in_long_lines(spark, chance, tmp_path):
    """Evenly spaced edits are the worst case: fewest intact segments and largest shifts."""
    texts, duplicate_ids = [], set()
    for length in [*range(40, 700, 7), 876, 2000, 9000]:
        for kind in ("replace", "insert", "mixed"):
            for extra_edits in (0, 1):
                line = random_text(chance, length).replace(" ", "_")[:length]
                edits = length // 20 + extra_edits
                chars = list(line)
                for n in range(edits):
                    pos = n * length // (edits + 1) + chance.randrange(8)
                    is_insert = (
                        kind == "insert" or kind == "mixed" and chance.random() < 0.5
                    )
                    chars[pos] = chars[pos] * is_insert + "#"
                texts += chance.sample([line, "".join(chars)], 2)
                duplicate_ids |= set() if extra_edits else {len(texts) - 1}
        line = random_text(chance, length).replace(" ", "_")[: length + length // 20]
        texts += line, apply_random_edits(chance, line, length // 20)
        duplicate_ids.add(len(texts) - 1)
    create_documents_df(spark, dict(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    emptied_df = queries.similar_lines(spark, str(tmp_path)).filter("text = ''")
    assert {row.doc_id for row in emptied_df.collect()} == duplicate_ids


def test_batched_pairs_do_not_affect_each_other(chance, monkeypatch):
    monkeypatch.setattr("vendaval.llm.edit_distance._FIRST_BAND", 14)
    texts = []
    for _ in range(60):
        line = random_text(chance, 60)[: chance.randint(80, 160)]
        texts += chance.sample(
            [line, apply_random_edits(chance, line, chance.randint(1, 70))], 2
        )
    distances = np.array(list(map(distance, texts[::2], texts[1::2])))
    codes, lengths = to_code_points(texts)
    pairs = codes, counts_to_offsets(lengths), *np.arange(len(texts)).reshape(-1, 2).T
    assert pairs_within_edit_distance(*pairs, distances).all()
    assert not pairs_within_edit_distance(*pairs, distances - 1).any()


@pytest.fixture
def aligned(monkeypatch):
    """Record the number of columns and pairs processed in each edit distance step."""
    steps = []
    original_advance = edit_distance._advanced

    def advance_spy(state, equals):
        steps.append(equals.shape[:2])
        return original_advance(state, equals)

    monkeypatch.setattr(edit_distance, "_advanced", advance_spy)
    return steps


def find_bucket_edges(buckets: list[list[str]]) -> set[tuple[int, int]]:
    """Return verified edges for single-tile buckets, numbering lines across all buckets."""
    members = ((bucket, line) for bucket, lines in enumerate(buckets) for line in lines)
    tiles = pa.RecordBatch.from_pylist(
        [
            dict(
                bucket=bucket, tile=0, line_id=n, line=line, indexed=True, probing=True
            )
            for n, (bucket, line) in enumerate(members)
        ]
    )
    (edges,) = edit_join._verify_edges(tiles, EditTolerance())
    return {tuple(sorted(edge.values())) for edge in edges.to_pylist()}


def test_alignment_skips_common_prefix_and_suffix(chance, aligned):
    prefix = random_text(chance, 3000)
    suffix = random_text(chance, 3000)
    left = f"{prefix} kitten {suffix}"
    right = f"{prefix} sitting {suffix}"
    assert within_edit_distance(left, right, 3) and not within_edit_distance(
        left, right, 2
    )
    assert sum(columns for columns, _ in aligned) < 100


def test_alignment_skips_lines_sharing_only_a_phrase(chance, aligned):
    def make_line() -> str:
        return f"{chance.randbytes(80).hex()} as was said before {chance.randbytes(80).hex()}"

    assert find_bucket_edges([[make_line(), make_line()] for _ in range(200)]) == set()
    assert aligned == []


def test_alignment_batches_sparse_pairs_across_buckets(chance, aligned):
    buckets = [[chance.randbytes(100).hex() for _ in range(199)] for _ in range(20)]
    edges = find_bucket_edges([[f"#{lines[0]}#", *lines] for lines in buckets])
    assert edges == {(n, n + 1) for n in range(0, 4000, 200)}
    assert sum(columns for columns, _ in aligned) < 2 * 200


def test_clusters_only_connected_lines(spark, chance):
    lines = [chance.randbytes(chance.randint(20, 200)).hex() for _ in range(500)]
    lines += [f"{line}é" for line in lines[:10]]
    actual = edit_join.cluster_lines(
        create_documents_df(spark, dict(enumerate(lines)))
    ).collect()
    assert sorted(row.line for row in actual) == sorted(lines)
    assert len({row.class_id for row in actual}) == 500
    assert {row.line for row in actual if not row.single} == {*lines[:10], *lines[500:]}


def test_unrelated_lines_do_not_write_a_row_per_segment(spark, chance, monkeypatch):
    row_counts, original_write = [], scratch._write

    def write_spy(df, folder):
        row_counts.append((written_df := original_write(df, folder)).count())
        return written_df

    monkeypatch.setattr(scratch, "_write", write_spy)
    lines = [chance.randbytes(chance.randint(100, 400)).hex() for _ in range(2000)]
    lines_df = create_local_dataframe(
        spark, enumerate(lines), "line_id long, line string"
    )
    assert collect_rows(find_similarity_edges(lines_df, EditTolerance())) == []
    assert sum(row_counts) < len(lines)


def test_near_duplicates_are_not_shuffled_once_per_segment(spark, chance):
    base = chance.randbytes(320).hex()
    lines = sorted({apply_random_edits(chance, base, 8) for _ in range(200)})
    lines_df = create_local_dataframe(
        spark, enumerate(lines), "line_id long, line string"
    )
    entries_df = edit_join._build_bucket_entries(
        edit_join._with_length(lines_df), EditTolerance(), 48
    )
    assert len(lines) <= entries_df.count() < 3 * len(lines)


@pytest.mark.parametrize("copies", [100, 1000])
def test_segment_matches_scale_linearly_with_near_duplicates(spark, chance, copies):
    base = chance.randbytes(320).hex()
    lines = sorted({apply_random_edits(chance, base, 12) for _ in range(copies)})
    lines_df = create_local_dataframe(
        spark, enumerate(lines), "line_id long, line string"
    )
    matches_df = segments.find_segment_matches(
        edit_join._with_length(lines_df), EditTolerance().edits, 48
    )
    assert len(lines) <= matches_df.count() < 3 * len(lines)


@pytest.mark.parametrize("index_segments", [segments.INDEX_SEGMENTS, 400])
def test_sparse_clusters_stay_connected(spark, chance, monkeypatch, index_segments):
    """Repeatedly edited copies diverge and cross length bands, so most edges are bridges."""
    monkeypatch.setattr(segments, "INDEX_SEGMENTS", index_segments)
    lines = [random_text(chance, 60)[:length] for length in (55, 78, 80, 95, 114, 115)]
    for _ in range(1200):
        lines.append(
            apply_random_edits(chance, chance.choice(lines), chance.randint(3, 8))
        )
    lines = sorted(set(lines))
    (codes, lengths), (a, b) = to_code_points(lines), np.triu_indices(len(lines), 1)
    limits = EditTolerance().edits(np.minimum(lengths[a], lengths[b]))
    is_similar = pairs_within_edit_distance(
        codes, counts_to_offsets(lengths), a, b, limits
    )
    similar_pairs = list(zip(a[is_similar].tolist(), b[is_similar].tolist()))
    lines_df = create_local_dataframe(
        spark, enumerate(lines), "line_id long, line string"
    )
    edges = collect_rows(find_similarity_edges(lines_df, EditTolerance()))
    assert len(similar_pairs) > 300 and {tuple(sorted(edge)) for edge in edges} <= set(
        similar_pairs
    )
    assert label_components(range(len(lines)), edges) == label_components(
        range(len(lines)), similar_pairs
    )


def test_finds_all_pairs_with_small_indexes_and_multiple_rounds(
    spark, chance, monkeypatch
):
    monkeypatch.setattr(segments, "INDEX_SEGMENTS", 500)
    monkeypatch.setattr(segments, "_ROUND_BYTES", 300_000)
    bases = [chance.randbytes(52).hex() for _ in range(400)]
    pairs = [
        pair
        for base in bases
        if len(pair := {base, apply_random_edits(chance, base, 4)}) == 2
    ]
    lines = [line for pair in pairs for line in sorted(pair)]
    lines_df = create_local_dataframe(
        spark, enumerate(lines), "line_id long, line string"
    )
    edges = {
        tuple(sorted(edge))
        for edge in collect_rows(find_similarity_edges(lines_df, EditTolerance()))
    }
    assert edges == {(n, n + 1) for n in range(0, len(lines), 2)}


def test_shuffle_size_scales_linearly_with_lines_per_band(spark, chance, monkeypatch):
    dataframe_cls = type(spark.range(0))
    shuffle_sizes = []
    original_repartition = dataframe_cls.repartitionById

    def repartition_spy(df, *args):
        shuffle_sizes.append(
            df.selectExpr("sum(length(to_json(struct(*))))").first()[0]
        )
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartitionById", repartition_spy)
    monkeypatch.setattr(segments, "INDEX_SEGMENTS", 2000)
    for count in (6000, 24000):
        lines = (chance.randbytes(28).hex() for _ in range(count))
        lines_df = create_local_dataframe(
            spark, enumerate(lines), "line_id long, line string"
        )
        segments.find_segment_matches(
            edit_join._with_length(lines_df), EditTolerance().edits, 48
        )
    small, large = shuffle_sizes
    assert large < 4.4 * small


def test_routing_finds_all_pairs_and_avoids_template_skew(spark, chance, monkeypatch):
    monkeypatch.setattr(segments, "INDEX_SEGMENTS", 200)
    bases = [chance.randbytes(26).hex() for _ in range(250)]
    bases += [f"the number of it is {chance.randbytes(16).hex()}" for _ in range(250)]
    pairs = [
        pair
        for base in bases
        if len(pair := {base, apply_random_edits(chance, base, 2)}) == 2
    ]
    lines = [line for pair in pairs for line in sorted(pair)]
    lines_df = create_local_dataframe(
        spark, enumerate(lines), "line_id long, line string"
    )
    edges = {
        tuple(sorted(edge))
        for edge in collect_rows(find_similarity_edges(lines_df, EditTolerance()))
    }
    assert edges == {(n, n + 1) for n in range(0, len(lines), 2)}

    slice_plans = list(segments._plan_slices(50, 54, len(lines), EditTolerance().edits))
    assert all(plan.routes > 1 for plan in slice_plans)
    lines_df = edit_join._with_length(lines_df)
    blocks_df = segments._distribute_blocks(
        lines_df, slice_plans, segments._count_tasks_per_route(lines_df, slice_plans)
    )
    lines_per_task = [
        count
        for _, count in collect_rows(
            blocks_df.filter("indexed").groupBy("task").sum("lines")
        )
    ]
    assert (
        sum(lines_per_task) == len(slice_plans) * len(lines)
        and max(lines_per_task) < 250
    )


@pytest.mark.parametrize("letters", [2, 127, 128, 400])
@pytest.mark.parametrize("array_bits", [0, 2**30])
def test_edit_distance_across_alphabet_sizes_and_bit_vector_types(
    chance, monkeypatch, letters, array_bits
):
    monkeypatch.setattr(edit_distance, "_ARRAY_BITS", array_bits)
    alphabet = [chr(0x4E00 + n) for n in range(letters)]
    texts = ["".join(alphabet), "".join(alphabet[1:])]
    for _ in range(30):
        chars = chance.choices(alphabet, k=chance.randint(1, 120))
        texts.append("".join(chars))
        for _ in range(chance.randint(1, 80)):
            chars[chance.randrange(len(chars))] = chance.choice(
                alphabet
            ) * chance.randint(0, 2)
        texts.append("".join(chars) + "a")
    distances = np.array(list(map(distance, texts[::2], texts[1::2])))
    codes, lengths = to_code_points(texts)
    pair_indices = np.arange(len(texts)).reshape(-1, 2).T
    pairs = (
        edit_distance.compact_codes(codes),
        counts_to_offsets(lengths),
        *pair_indices,
    )
    assert pairs_within_edit_distance(*pairs, distances).all()
    assert not pairs_within_edit_distance(*pairs, distances - 1).any()


def test_handles_transitive_matches_and_edge_case_rows(spark, chance):
    line = "the quick brown fox jumps over it"
    long_line = random_text(chance, 500_000)
    rows = [
        (1, f"{line}\ncat"),
        (1, f"{line}\ncat"),
        (2, f"{line}1234\ncar\n\nCAT"),
        (3, f"{line.upper()}12"),
        (4, None),
        (None, "car"),
        (5, long_line),
        (6, f"!{long_line}?\nown"),
    ]
    result_df = dedup_similar_lines(create_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    expected = [*rows[:2], (2, "car\n"), (3, ""), (4, ""), (5, long_line), (6, "own")]
    assert_rows_equal(result_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(dedup_similar_lines(create_documents_df(spark, []))) == []


def test_query_removes_all_exact_duplicates(spark, small_dir, small_texts):
    def collect_removed(deduped_df):
        return set(collect_rows(deduped_df.selectExpr("doc_id", "inline(removed)")))

    exact_duplicates = collect_removed(
        dedup_units(create_documents_df(spark, small_texts))
    )
    assert (
        set()
        < exact_duplicates
        <= collect_removed(queries.similar_lines(spark, small_dir))
    )
