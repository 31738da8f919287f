"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import re

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import create_documents_df
from vendaval.llm import queries
from vendaval.llm.credentials import scan_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_DETECTORS = [
    ("assign", ASSIGNMENT_PATTERN, 12),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]


def summary(doc_id: int, text: str | None) -> tuple:
    findings = sorted(
        (match.start(), detector_idx, f"{kind}:{match.start()}:{match.end()}")
        for detector_idx, (kind, pattern, min_length) in enumerate(REFERENCE_DETECTORS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    counts = [
        sum(detector_idx == n for _, detector_idx, _ in findings)
        for n in range(len(REFERENCE_DETECTORS))
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(f[2] for f in findings).encode()).hexdigest(),
    )


def test_base_spans_match_reference_regexes(spark, chance, medium_texts, tmp_path):
    fragments = [
        "Token",
        "api_key=",
        "to\u212aen=",
        "SECRET: ",
        '"',
        " ",
        "=",
        ":",
        "😀",
    ]
    fragments += ["AKIA", "A1B2C3D4", "E5F6G7", "0a1b2c3d"]
    fuzzed_texts = ["".join(chance.choices(fragments, k=60)) for _ in range(900)]
    texts = dict(
        enumerate([None, "", "f" * 3_000_000, *fuzzed_texts, *medium_texts.values()])
    )
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_rows(queries.secret_scan(spark, str(tmp_path)))
    assert_rows_equal(
        [row[:5] for row in actual], [summary(*row) for row in texts.items()]
    )
    assert all(sum(row[n] for row in actual) > 50 for n in (1, 2, 3))


def test_owner_count_distinguishes_examples_from_leaks(spark, no_broadcast):
    example_token = "Bearer tQ7mZp4LrX9vKc2WdH8s"
    leaked_token = "Bearer Jh3nB6yTf0GqUe5aRw1M"
    rows = [
        (n, f"{example_token} secret=k4Jd8sLq2Zx7", f"owner{n % 3}") for n in range(6)
    ]
    rows += [(n, leaked_token, None) for n in range(10, 20)]
    rows += [(20, "password: your_password_1", "a")] * 2 + [
        (21, None, "a"),
        (None, leaked_token, "b"),
    ]
    findings_df = scan_secrets(create_documents_df(spark, rows)).selectExpr(
        "doc_id", "inline_outer(findings)"
    )
    expected = [(n, 28, 47, "assign", 3, 6, "example") for n in range(6)]
    expected += [(n, 0, 27, "bearer", 1, 10, "live") for n in range(10, 20)]
    expected += [(20, 0, 25, "assign", 1, 1, "weak")] * 2 + [(21, *[None] * 6)]
    assert_rows_equal(findings_df.drop("digest"), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(scan_secrets(create_documents_df(spark, []))) == []
