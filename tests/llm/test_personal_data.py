"""Test PII detection against reference regular expressions. All addresses and numbers here are synthetic."""

from __future__ import annotations

import random
import re

from tauline.llm.personal_data import detect_pii
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_texts,
    has_no_python_udfs,
    with_conflicting_columns,
)

CARD = "4111111111111111"
OTHER_CARD = "5500 0000 0000 0004"
IBAN = "DE89 3704 0044 0532 0130 00"


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 14 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def found_directly(text: str | None) -> list[tuple[str, int, int]]:
    matches = (
        (pii_type, match)
        for pii_type, rule in REFERENCE_PII_RULES.items()
        for match in re.finditer(rule[0], text or "")
    )
    spans = [
        (pii_type, *match.span())
        for pii_type, match in matches
        if REFERENCE_PII_RULES[pii_type][1](match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts) -> list[list]:
    rows_by_id = collect_by_doc_id(detect_pii(make_documents(spark, enumerate(texts))))
    return [rows_by_id[doc_id].spans for doc_id in range(len(texts))]


def test_base_spans_match_reference_rules_on_fuzzed_texts(spark):
    fragments = [
        *"@._-+ 0é😀\n(",
        "a@b.c",
        "x.y",
        "1.2.3.4",
        "255.",
        "256.",
        "0000000000001.",
        CARD,
        OTHER_CARD,
    ]
    fragments += ["+1 (555) 010-", "4477"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3_000)
    ] + ["a@b.c_d@e.f"]
    actual = [
        [span[:3] for span in spans if span.base]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == list(map(found_directly, texts))
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_PII_RULES)


def test_additional_spans_require_valid_checksums(spark):
    texts = [f"😀 {IBAN}.", IBAN.replace(" ", ""), IBAN.replace("89", "88")]
    texts += [f"{CARD} {OTHER_CARD}", CARD[:-1] + "2", CARD]
    assert [
        [(*span[:3], span.base) for span in spans]
        for spans in collect_pii_spans(spark, texts)
    ] == [
        [("iban", 2, 29, False)],
        [("iban", 0, 22, False)],
        [],
        [("card", 0, 16, False), ("card", 17, 36, False)],
        [],
        [("card", 0, 16, True)],
    ]


def test_context_words_adjust_score_without_removing_base_spans(spark):
    expected_scores = {
        "Call 555-010-4477": [0.7],
        "555-010-4477": [],
        "call" + " la" * 20 + " 555-010-4477": [],
        "123-45-6789 is the SSN": [0.7],
        "666-45-6789 is the SSN": [],
        "server 10.0.0.1": [0.8],
        "version 10.0.0.1": [0.2],
    }
    assert [
        [span.score for span in spans]
        for spans in collect_pii_spans(spark, list(expected_scores))
    ] == list(expected_scores.values())


def test_long_runs_and_many_matches_take_linear_time(spark):
    texts = [
        "1" * 500_000,
        "x" * 500_000 + " @",
        "a@" + "b." * 99_999,
        "a@b.c " * 20_000,
    ]
    *empty_results, long_domain_spans, repeated_email_spans = collect_pii_spans(
        spark, texts
    )
    assert empty_results == [[], []] and long_domain_spans[0][:3] == (
        "email",
        0,
        199_999,
    )
    assert [span.start for span in repeated_email_spans] == list(range(0, 120_000, 6))


def test_handles_edge_case_rows_without_python_udfs(spark):
    rows = [*enumerate(make_edge_case_texts()), (None, "a@b.c"), (None, "a@b.c")]
    result_df = detect_pii(
        with_conflicting_columns(make_documents(spark, rows)).coalesce(1)
    )
    assert [len(row.spans) for row in result_df.collect()] == [0] * len(
        make_edge_case_texts()
    ) + [1, 1]
    assert has_no_python_udfs(result_df)
    assert detect_pii(make_documents(spark, [])).collect() == []
