"""Tests for PII handling, using reference regexes. All addresses and numbers are fictitious."""

import hashlib
import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_texts,
    with_conflicting_columns,
)
from tidemart.llm.personal_data import find_personal_data, mask_personal_data
from tidemart.llm.queries import personal_data_spans


def passes_luhn(digits: str) -> bool:
    products = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(int(digit) for product in products for digit in str(product)) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda span, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span, digits: max(map(int, span.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda span, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span, digits: 10 <= len(digits) <= 15,
    ),
}


def plain_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_pii_types_match_reference_regardless_of_context(spark):
    rng = random.Random(1)
    fragments = [
        *"@.-+ (_aé🙂٣",
        "x@y.z",
        "1.2",
        ".0255",
        ".256",
        "4111",
        "1111",
        "+49",
    ]
    fragments += ["version ", "order"]
    numeric_fragments = ["4111", "1111", " ", "-", "7", "+"]
    texts = ["".join(rng.choices(fragments, k=50)) for _ in range(2000)]
    texts += ["".join(rng.choices(numeric_fragments, k=30)) for _ in range(500)]
    actual = collect_by_id(find_personal_data(make_documents_df(spark, texts)), "spans")
    expected = [plain_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_RULES)
    for doc_id, spans in enumerate(expected):
        assert [
            span[:3] for span in actual[doc_id] if span.kind in REFERENCE_RULES
        ] == spans


def test_detection_and_scores_depend_on_checksums_and_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 now": [("iban", 0.85)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE89370400440532013001": [],
        "4111 1111 1111 1111": [("card", 0.75)],
        "Visa 4111 1111 1111 1111": [("card", 1.0)],
        "order 4111 1111 1111 1111": [("card", 0.55)],
        "card 4111 1111 1111 1112": [],
        "9999999999999990 4111111111111111": [("card_among_digits", 0.55)],
        "SSN 123-45-6789": [("ssn", 0.65)],
        "SSN 666-45-6789": [],
        "lot 123-45-6789": [],
        "born 29.02.2000": [("birth_date", 0.55)],
        "born 29.02.2001": [],
        "printed 29.02.2000": [],
        "Telefon 030 1234 5678": [("national_phone", 0.6)],
        "(202) 555-0143": [("area_code_phone", 0.6)],
        "from 2001:db8::1 at 12:30:45": [("ipv6", 0.6)],
        "zoë@example.org": [("international_email", 0.6)],
    }
    actual = collect_by_id(
        find_personal_data(make_documents_df(spark, list(cases))), "spans"
    )
    assert {
        text: [(s.kind, s.score) for s in actual[n]] for n, text in enumerate(cases)
    } == cases


def test_iban_match_ends_at_country_specific_length(spark):
    cases = {
        "BE68 5390 0754 7034 2024": "[IBAN] 2024",
        "BE68 5390 0754 7034 12 EUR": "[IBAN] 12 EUR",
        "ES91 2100 0418 4502 0005 1332 BE68 5390 0754 7034": "[IBAN] [IBAN]",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "[IBAN]",
        "DE89 37040044 0532013000": "[IBAN]",
        "AO06 0044 0000 6729 5030 1010 2": "[IBAN]",
        "BE69 5390 0754 7034 2024": "BE69 5390 0754 7034 2024",
    }
    masked = collect_by_id(
        mask_personal_data(make_documents_df(spark, list(cases))), "text"
    )
    assert masked == dict(enumerate(cases.values()))


def test_long_character_runs_avoid_quadratic_runtime(spark):
    texts = [
        "a" * 500_000 + " x@y.z",
        "7" * 500_000 + " 1.2.3.4",
        "0" * 9_000 + ".2.3.4",
    ]
    actual = collect_by_id(find_personal_data(make_documents_df(spark, texts)), "spans")
    assert [[span.kind for span in actual[n]] for n in range(3)] == [
        ["email"],
        ["ip"],
        ["ip"],
    ]


def test_masking_removes_all_pii_and_preserves_other_content(spark):
    cases = {
        "🙂 a@b.co, 10.0.0.1!": "🙂 [EMAIL], [IP]!",
        "1.2.3.4@example.org": "[EMAIL]",
        "10.0.0.1 3782 822463 10005": "[IP] [CARD]",
    }
    docs = with_conflicting_columns(
        make_documents_df(spark, [*cases, *EDGE_CASE_TEXTS]), "spans"
    )
    masked_df = mask_personal_data(docs)
    assert masked_df.columns == docs.columns
    assert collect_by_id(masked_df, "text") == dict(
        enumerate([*cases.values(), *EDGE_CASE_TEXTS])
    )
    assert find_personal_data(masked_df).filter("size(spans) != 0").count() == 0


@pytest.mark.parametrize("operator", [find_personal_data, mask_personal_data])
def test_handles_duplicate_rows_and_empty_input(spark, operator):
    first, second = operator(
        make_documents_df(spark, ["a@b.co"] * 2, [None, None])
    ).collect()
    assert first == second
    assert operator(make_documents_df(spark, [])).collect() == []


def test_query_counts_and_digests_match_reference(spark, sample_data):
    rows = collect_by_id(personal_data_spans(spark, sample_data))
    for doc_id, text in read_texts(sample_data).items():
        spans = plain_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert rows[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(rows[doc_id].spans.split(","))
