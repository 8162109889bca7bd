"""Tests for PII detection and redaction. All addresses and numbers are synthetic or standard published examples."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from shelfkin.llm.pii import BASE_RECOGNIZERS, detect_pii, personal_data_report, redact
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    deduplicate_texts_by_id,
)
from tests.support import to_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(5)
    fragments = [*"a_@.+- (😀é\n0", "a@b.c", ".1", ".256", "1.2.3.4", "0000000000001"]
    fragments += ["4111 1111 1111 1111", "+49 30 123456", " order version "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(2000)]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate([*texts, "a@b.c_d@e.f"])]
    expected = [
        (doc_id, *span)
        for doc_id, text in deduplicate_texts_by_id(rows).items()
        for span in find_reference_spans(text)
    ]
    assert {kind for _, kind, *_ in expected} == REFERENCE_PATTERNS.keys()
    spans_df = detect_pii(make_documents_df(spark, rows), BASE_RECOGNIZERS)
    assert sorted(to_tuples(spans_df.drop("score"))) == sorted(expected)


def test_handles_long_repetitive_texts_and_many_spans(spark):
    prefixes = [
        "a" * 500_000,
        "1" * 500_000,
        "1 " * 200_000,
        "1." * 20_000,
        "+1" + " " * 200_000,
        "x@y" + ".z" * 100_000,
    ]
    rows = [
        *enumerate(f"{prefix}\nme@example.org" for prefix in prefixes),
        (9, "me@example.org " * 20_000),
    ]
    spans_df = detect_pii(make_documents_df(spark, rows)).where("kind = 'email'")
    expected = [(0, 1), (1, 1), (2, 1), (3, 1), (4, 1), (5, 2), (9, 20_000)]
    assert sorted(to_tuples(spans_df.groupBy("doc_id").count())) == expected


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        "4111-1111-1111-1111": [("card", 0.75)],
        "Visa: 4111-1111-1111-1111": [("card", 1.0)],
        "4111-1111-1111-1111 is the order": [("card", 0.55)],
        "Visa" + " " * 50 + "4111-1111-1111-1111": [("card", 0.75)],
        "Visa: 4111-1111-1111-1112": [],
        "to GB82 WEST 1234 5698 7654 32 or NL91ABNA0417164300.": [
            ("iban", 0.85),
            ("iban", 0.85),
        ],
        "IBAN NL92ABNA0417164300": [],
        "SSN 078-05-1120": [("ssn", 0.9)],
        "SSN 666-05-1120": [],
        "serial 078-05-1120": [],
        "Téléphone (212) 555-0123": [("local_phone", 0.65)],
        "212-555-0123": [],
        "call +1 (212) 555-0123": [("phone", 1.0)],
    }
    spans_df = detect_pii(make_documents_df(spark, list(enumerate(cases))))
    expected = [
        (doc_id, *span)
        for doc_id, expected_spans in enumerate(cases.values())
        for span in expected_spans
    ]
    assert sorted(to_tuples(spans_df.select("doc_id", "kind", "score"))) == expected


def test_redacts_overlapping_spans(spark):
    documents_df = make_documents_df(
        spark, [(1, "é me@10.0.0.1, 😀 +1 212 555 0123!"), (2, "clean"), (3, None)]
    )
    expected = [(1, "é [email], 😀 [phone]!"), (2, "clean"), (3, "")]
    assert sorted(to_tuples(redact(documents_df, detect_pii(documents_df)))) == expected


def test_report_matches_reference_patterns_on_sample_tables(spark, sample_tables):
    report = {
        row.doc_id: row for row in personal_data_report(spark, sample_tables).collect()
    }
    texts = dict(
        to_tuples(
            pq.read_table(
                f"{sample_tables}/documents.parquet", columns=["doc_id", "text"]
            )
        )
    )
    assert report.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans, row = find_reference_spans(text), report[doc_id]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
