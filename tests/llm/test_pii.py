"""Tests for PII detection. All addresses, card numbers, accounts and credentials are synthetic."""

import random
import re

from forgepulse.llm.pii import with_personal_data
from tests.llm.corpora import assert_extra_columns_preserved, documents, final_plan


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(text)))
    ]
    return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def scan_for_pii(spark, texts):
    return with_personal_data(documents(spark, enumerate(texts))).collect()


def test_base_pii_types_match_reference_on_dense_text(spark):
    fragments = [
        *"@ . - + _ ( ) a é 😀 0 7 255 256 0000000000000000000001".split(),
        *(
            " ",
            "\n",
            "a@example.org",
            "192.0.2.1",
            "4111 1111 1111 1111",
            "+1 555 010 0100",
        ),
    ]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    for row in scan_for_pii(spark, texts):
        actual = [
            span[:3] for span in row.personal_data if span.kind in REFERENCE_RULES
        ]
        assert actual == reference_spans(row.text), row.text


def test_validates_matches_with_checksums_and_context(spark):
    cases = {
        "pay 4111-1111-1111-1111 now": "pay [CARD] now",
        "pay 4111-1111-1111-1112 now": None,
        "to GB82 WEST 1234 5698 7654 32 today": "to [IBAN] today",
        "to GB82WEST12345698765432.": "to [IBAN].",
        "to GB83WEST12345698765432.": None,
        "Amex: 378282246310005": "Amex: [SHORT_CARD]",
        "parcel 378282246310005": None,
        "SSN 123-45-6789, 234-56-7890": "SSN [SSN], [SSN]",
        "SSN 000-45-6789": None,
        "part 123-45-6789": None,
        "(555) 010-0100 is my phone": "[LOCAL_PHONE] is my phone",
        "phone" + " " * 41 + "555-010-0100": None,
        f'api_key = "{"0a" * 20}"': 'api_key = "[SECRET]"',
        f"key commit {'0a' * 20}": None,
        "😀\ufeff a@example.org\ufeffé 192.0.2.1@example.org": "😀\ufeff [EMAIL]\ufeffé [EMAIL]",
    }
    assert [row.redacted for row in scan_for_pii(spark, cases)] == [
        redacted or text for text, redacted in cases.items()
    ]


def test_context_adjusts_score_without_dropping_base_pii_types(spark):
    rows = scan_for_pii(
        spark, ["version 192.0.2.1", "at 192.0.2.1", "server 192.0.2.1"]
    )
    assert [row.personal_data[0].score for row in rows] == [0.5, 0.65, 1.0]


def test_handles_long_character_runs_and_many_spans(spark):
    long_runs = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @1",
        "a@b" + ".c" * 100_000,
    ]
    dense_text = "é a@example.org " * 20_000
    *clean_rows, long_email_row, dense_row = scan_for_pii(
        spark, [*long_runs, dense_text]
    )
    assert [row.personal_data for row in clean_rows] == [
        []
    ] * 3 and long_email_row.redacted == "[EMAIL]"
    assert [span[:3] for span in dense_row.personal_data] == reference_spans(dense_text)
    assert dense_row.redacted == "é [EMAIL] " * 20_000


def test_handles_edge_case_rows_without_python_udfs_or_shuffle(spark):
    rows = [(1, None), (2, ""), (None, "a@example.org"), (None, "a@example.org")]
    result = with_personal_data(documents(spark, rows).coalesce(1))
    assert [row.redacted for row in result.collect()] == [
        None,
        "",
        "[EMAIL]",
        "[EMAIL]",
    ]
    assert_extra_columns_preserved(result)
    assert not re.search("Python|Exchange", final_plan(result))
    assert scan_for_pii(spark, []) == []
