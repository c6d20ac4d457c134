"""All addresses, numbers and credentials in these tests are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from footfall.llm import queries
from footfall.llm.pii import ALL_KINDS, PiiScanner, find_pii, mask_pii
from footfall.llm.pii_parsers import BASE_KINDS
from tests.llm.support import (
    CLASHING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    sha256,
    read_stored_documents,
)
from tests.support.compare import assert_rows


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    weighted_digits = [
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(digits(text)))
    ]
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}


def by_plain_search(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_scanner_matches_regex_reference_on_fuzzed_text():
    rng = random.Random(0)
    fragments = [
        *"@@..+- ()aZ_é😀019",
        "25",
        "256",
        "1.2",
        "a@b.c",
        "4111 1111",
        "1111-1111",
        "+49 30",
        "1234",
        "٣",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(20_000)
    ]
    detected_spans = [
        spans for _, spans in PiiScanner(BASE_KINDS).scan(pa.array(texts))
    ]
    assert detected_spans == list(map(by_plain_search, texts))
    assert {
        kind for spans in detected_spans for kind, *_ in spans
    } == PII_PATTERNS.keys()


def test_query_matches_regex_reference(spark, sample_tables):
    def build_expected_row(doc_id, text):
        spans = by_plain_search(text)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_PATTERNS]
        return (
            doc_id,
            *counts,
            sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)),
        )

    expected = [
        build_expected_row(*row) for row in read_stored_documents(sample_tables)
    ]
    assert_rows(queries.personal_data(spark, sample_tables).drop("spans"), expected)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("from 2001:db8::8a2e:370:7334.", [("ipv6", "2001:db8::8a2e:370:7334")]),
        ("ftp://ann:hunter2@host/file", [("login", "ann:hunter2")]),
        (
            "Tel. (030) 555 0100, or tel:5550100",
            [("local_phone", "(030) 555 0100"), ("local_phone", "5550100")],
        ),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 please",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("my SSN is 123-45-6789", [("ssn", "123-45-6789")]),
        ("Account No. 0012 3456", [("account", "0012 3456")]),
        ('db_password = "made4the4test"', [("secret", "made4the4test")]),
        (
            "IBAN GB82 WEST 1234 5698 7654 33, SSN 000-12-3456, hotel 1234567, account 12",
            [],
        ),
        (
            "at 12:30:45, a::b, https://example.com/a, token = get_token(), version 4.0.",
            [],
        ),
    ],
)
def test_detects_pii_from_context_cues(text, expected):
    [(_, spans)] = PiiScanner(ALL_KINDS).scan(pa.array([text]))
    assert [(kind, text[start:end]) for kind, start, end in spans] == expected


def test_scans_long_repetitive_text_in_linear_time():
    texts = [
        "a" * 300_000 + "@",
        "@" * 100_000,
        "1" * 100_000 + ".1.1.1",
        "1." * 50_000,
        "+1" * 50_000,
        "a:" * 50_000,
    ]
    assert [
        len(spans) for _, spans in PiiScanner(BASE_KINDS).scan(pa.array(texts))
    ] == [0, 0, 0, 12_500, 0, 0]


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    rows = [
        (1, "😀 ann@example.com, 10.0.0.1@example.com and +1 (555) 555-0100."),
        *make_edge_case_rows(),
    ]
    docs_df = make_documents_df(spark, rows, extras=True)
    expected = [(1, "😀 [EMAIL], [EMAIL] and [PHONE]."), *make_edge_case_rows()]
    assert_rows(
        mask_pii(docs_df),
        [(*row, *["extra"] * len(CLASHING_COLUMNS)) for row in expected],
    )
    assert_rows(
        find_pii(docs_df),
        [(1, by_plain_search(rows[0][1])), *((doc_id, []) for doc_id, _ in rows[1:])],
    )


def test_empty_table(spark):
    docs_df = make_documents_df(spark, [])
    assert find_pii(docs_df).collect() == mask_pii(docs_df).collect() == []
