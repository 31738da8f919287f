"""Tests for detecting and redacting PII and revealing terms. All personal data here is fake."""

import hashlib
import math
import re
from collections import Counter

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import create_documents_df, random_text
from vendaval.llm import privacy, queries
from vendaval.llm.corpus import texts as plain


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]


def summary(doc_id: int, text: str | None) -> tuple:
    spans = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, pattern, is_valid in REFERENCE_DETECTORS
    ]
    return (
        doc_id,
        *map(len, spans),
        hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest(),
    )


def test_base_spans_match_reference_regexes(spark, chance, medium_texts, tmp_path):
    fragments = [
        *"a_@.. -+(😀\n",
        "x@y.z",
        "1.",
        "255.",
        "256",
        "0007",
        "41111",
        "9.9.9",
        "+1 555",
    ]
    fuzzed_texts = ["".join(chance.choices(fragments, k=150)) for _ in range(500)]
    texts = dict(enumerate([None, "", *fuzzed_texts, *medium_texts.values()]))
    expected = [summary(*row) for row in texts.items()]
    texts[-1] = "1" * 500_000 + " " + "2 " * 500_000 + "a" * 500_000
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_rows(queries.personal_data(spark, str(tmp_path)))
    assert_rows_equal([row[:6] for row in actual], [*expected, summary(-1, "")])
    assert all(sum(row[n] for row in actual) > 10 for n in (1, 2, 3, 4))


def test_disclosure_scores_match_reference_over_distinct_texts(
    spark, chance, no_broadcast
):
    emails = [f"p{n}@mail.test" for n in range(6)]
    contents = [
        " ".join([random_text(chance, 12), *chance.sample(emails, n % 3)])
        for n in range(120)
    ]
    doc_freq = Counter()
    cooccurrences = Counter()
    nearby_pairs = set()
    for text in set(contents):
        words = set(re.findall(r"\w+", text))
        terms = {(word, False) for word in words} | {
            (word[:3] + "*", True) for word in words
        }
        doc_emails = [email for email in emails if email in text]
        doc_freq.update([*terms, *doc_emails])
        cooccurrences.update((email, term) for email in doc_emails for term in terms)
        for email in doc_emails:
            before, email_words, after = (
                re.findall(r"\w+", part) for part in text.partition(email)
            )
            for word in before[-5:] + email_words + after[:5]:
                nearby_pairs |= {
                    (email, (word, False)),
                    (email, (word[:3] + "*", True)),
                }
    expected = {}
    for (email, term), count in cooccurrences.items():
        score = math.log(count / doc_freq[term]) / math.log(120 / doc_freq[email]) + 1
        if count >= 3 or (email, term) in nearby_pairs:
            expected[term] = max(expected.get(term, -math.inf), score)

    docs_df = plain(
        create_documents_df(spark, dict(enumerate(contents + contents[:30])))
    )
    result_df = privacy.compute_disclosure_scores(
        docs_df, privacy.find_entities(docs_df), privacy.PrivacyPolicy()
    )
    assert_rows_equal(result_df, [(*term, score) for term, score in expected.items()])


def test_long_email_list_avoids_entity_word_cross_join(spark):
    members = [f"member{n}" for n in range(20_000)]
    email_text = " ".join(f"{member}@mail.test" for member in members)
    contents = [f"issue{n} {email_text}" for n in range(3)] + [
        f"mail test {n}" for n in range(50)
    ]
    docs_df = plain(create_documents_df(spark, dict(enumerate(contents))))
    result_df = privacy.find_revealing_terms(
        docs_df, privacy.find_entities(docs_df), privacy.PrivacyPolicy()
    )
    issues = [f"issue{n}" for n in range(3)]
    assert_rows_equal(result_df, [(word, 1.0, None) for word in members + issues])


def test_rare_words_near_pii_in_one_or_two_texts_are_sanitised(spark):
    filler = "it is to be had at the harbour"
    cases = [
        (f"Zzyzx is at ann@mail.test {filler} quux", f" is at [EMAIL] {filler} quux"),
        ("Harpway 12, 4111 1111 1111 1111", "har* 12, [CARD]"),
        ("+1 555 0100 000 is Xylander", "[PHONE] is "),
        (f"Xylander {filler} +1 555 0100 000", f" {filler} [PHONE]"),
        *((f"{filler} {n}",) * 2 for n in range(50)),
    ]
    rows, expected = (list(enumerate(texts)) for texts in zip(*cases))
    assert_rows_equal(
        privacy.sanitise(create_documents_df(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_revealing_terms_are_generalised_or_removed(spark):
    rows = [(n, f"note{n}: the Harpist of Zzyzx is ann@mail.test") for n in range(8)]
    rows += [(n, f"note{n}: the harbour of it is") for n in range(8, 100)]
    edge_cases = [
        (100, "😀 ZZYZX!"),
        (101, None),
        (102, "Bob: +1 555 0100 0000 2, bobcat"),
    ]
    docs_df = create_documents_df(
        spark, [*rows, *edge_cases, edge_cases[0], (None, "Zzyzx")]
    )
    result_df = privacy.sanitise(docs_df, privacy.PrivacyPolicy(names=["bob"]))
    expected = [(n, f"note{n}: the har* of  is [EMAIL]") for n in range(8)] + rows[8:]
    expected += [(100, "😀 !"), (100, "😀 !"), (101, ""), (102, "[NAME]: [PHONE], ")]
    assert result_df.columns == docs_df.columns
    assert_rows_equal(result_df.select("doc_id", "text"), expected)


def test_name_inside_common_word_is_not_redacted(spark):
    docs_df = create_documents_df(
        spark, {1: "Bob, a bobcat", 2: "a bobcat", 3: "a cat"}
    )
    result_df = privacy.sanitise(docs_df, privacy.PrivacyPolicy(names=["bob"])).filter(
        "doc_id = 1"
    )
    assert result_df.first().text == "[NAME], a bobcat"


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(privacy.sanitise(create_documents_df(spark, []))) == []
