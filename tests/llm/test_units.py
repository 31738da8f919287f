"""Tests for exact deduplication of paragraphs, lines and sentences."""

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, create_documents_df, random_text
from vendaval.llm import queries
from vendaval.llm.units import UnitConfig, dedup_units


def edits(df):
    rows = collect_rows(df.select("doc_id", "text", "removed"))
    return [
        (doc_id, text, [tuple(span.values()) for span in spans])
        for doc_id, text, spans in rows
    ]


def test_line_deduplication_matches_brute_force(spark, medium_dir, medium_texts):
    seen, expected = set(), []
    for doc_id, text in sorted(medium_texts.items()):
        retained_lines, removed_spans, start = [], [], 0
        for line in text.split("\n"):
            key = tuple(line.casefold().split())
            if key and key in seen:
                removed_spans.append((start, start + len(line)))
            else:
                retained_lines.append(line)
            seen.add(key)
            start += len(line) + 1
        expected.append((doc_id, "\n".join(retained_lines), removed_spans))
    assert sum(bool(removed_spans) for *_, removed_spans in expected) > 100
    assert_rows_equal(
        edits(dedup_units(create_documents_df(spark, medium_texts))), expected
    )


def test_query_removes_passages_within_lines_and_keeps_short_duplicates(
    spark, chance, tmp_path
):
    sentence_a, sentence_b, sentence_c, line = (
        random_text(chance, count) + "." for count in (12, 12, 30, 25)
    )
    texts = {
        1: f"Yes. {sentence_a} {sentence_b}  {sentence_c}\n{line}",
        2: f"It said {sentence_a} {sentence_b.upper()} {sentence_c}\nOwn words. Yes.",
        3: f"Yes. {sentence_b} Mine!\r\n{line}\r\nEnd",
    }
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = edits(queries.repeated_units(spark, str(tmp_path)))
    expected = [
        (1, texts[1], []),
        (2, f"It said {sentence_a}\nOwn words. Yes.", [sentence_b.upper(), sentence_c]),
        (3, f"Yes. {sentence_b} Mine!\r\nEnd", [line]),
    ]
    actual = [
        (doc_id, text, [texts[doc_id][start:end] for start, end in spans])
        for doc_id, text, spans in rows
    ]
    assert_rows_equal(actual, expected)


def test_query_removes_duplicate_lines_after_first_occurrence(
    spark, medium_dir, medium_texts
):
    seen, duplicate_spans = set(), set()
    for doc_id, text in sorted(medium_texts.items()):
        start = 0
        for line in text.split("\n"):
            key = tuple(line.casefold().split())
            if key and key in seen:
                duplicate_spans.add((doc_id, start, start + len(line)))
            seen.add(key)
            start += len(line) + 1
    removed_df = queries.repeated_units(spark, medium_dir).selectExpr(
        "doc_id", "inline(removed)"
    )
    assert len(duplicate_spans) > 100 and duplicate_spans <= set(
        collect_rows(removed_df)
    )


def test_short_duplicates_are_removed_only_as_whole_lines(spark, tmp_path):
    texts = {
        1: "Hi. Sign in.\nHome\nHome",
        2: "HI.  Sign in. \r\nSign in.\nNew. Hi.",
        3: "home",
    }
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (1, "Hi. Sign in.\nHome", [(18, 22)]),
        (2, "Sign in.\nNew. Hi.", [(0, 14)]),
        (3, "", [(0, 4)]),
    ]
    assert_rows_equal(edits(queries.repeated_units(spark, str(tmp_path))), expected)


def test_handles_edge_case_documents(spark):
    long_line = "x" * 3_000_000
    rows = [
        (2, "😀 ﬁne  Straße\r\n\r\nnew\nnew"),
        (1, "😀 FINE strasse\n\nlast"),
        (1, "😀 FINE strasse\n\nlast"),
        (3, None),
        (4, "last\n"),
        (None, "new"),
        (5, f"{long_line}\n{long_line}"),
    ]
    result_df = dedup_units(create_documents_df(spark, rows))
    assert result_df.columns == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMNS,
        "removed",
    ]
    assert {row[3:-1] for row in collect_rows(result_df)} == {
        tuple(CONFLICTING_COLUMNS)
    }
    expected = [
        (1, "😀 FINE strasse\n\nlast", []),
        (1, "😀 FINE strasse\n\nlast", []),
        (2, "\r\nnew", [(0, 13), (21, 24)]),
        (3, "", []),
        (4, "", [(0, 4)]),
        (5, long_line, [(3_000_001, 6_000_001)]),
    ]
    assert_rows_equal(edits(result_df), expected)


def test_paragraph_deduplication_orders_by_rank_with_nulls_last(spark):
    rows = [
        (1, "one\ntwo\n\nok", None),
        (2, "ok\n \none two", "b"),
        (3, "ok\n\none  two", "a"),
    ]
    result_df = dedup_units(
        create_documents_df(spark, rows),
        UnitConfig("paragraph", min_chars=3),
        rank="source",
    )
    expected = [(1, "ok", [(0, 7)]), (2, "ok", [(5, 12)]), (3, "ok\n\none  two", [])]
    assert_rows_equal(edits(result_df), expected)


def test_handles_empty_input(spark):
    assert edits(dedup_units(create_documents_df(spark, []))) == []


def test_config_rejects_unknown_unit():
    with pytest.raises(ValueError, match="chapter"):
        UnitConfig("chapter")
