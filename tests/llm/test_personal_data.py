"""All names, numbers, addresses and passwords in this module are synthetic test data."""

import re
from collections import Counter
from random import Random

from modelyard.llm.personal_data import BASE_PARSERS, find_personal_data, redact
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    preserves_conflicting_columns,
    create_texts_df,
    with_conflicting_columns,
)

PRIVATE_KEY = "-----BEGIN RSA PRIVATE KEY-----\nmade-up\n-----END RSA PRIVATE KEY-----"


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + n % 2), 10))
            for n, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_anchor_expansion_matches_full_regex_scan(spark):
    rng = Random(10)
    fragments = [
        *"@@..+ -()a_é\U0001f600\u0663",
        "b.c",
        "1.",
        "25.",
        "256",
        "0007",
        "+1 ",
        "555",
        "4111 1111 ",
        "11111111",
        "0000000",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(20_000)),
    ]
    rows = collect_sorted_by_id(
        find_personal_data(create_texts_df(spark, texts), BASE_PARSERS)
    )
    expected = list(map(brute_force_pii_spans, texts))
    assert [list(map(tuple, row.spans)) for row in rows] == expected
    assert (
        min(
            Counter(kind for spans in expected for kind, _, _ in spans)[kind]
            for kind in REFERENCE_PII_RULES
        )
        >= 10
    )


def test_detects_pii_using_context_keywords_and_check_digits(spark):
    expected = {
        "write to jo [at] example [dot] org.": [
            ("masked_email", "jo [at] example [dot] org")
        ],
        "from 2001:db8::8a2e:7334: at 12:30:45, std::vector": [
            ("ipv6", "2001:db8::8a2e:7334")
        ],
        "ftp://jo:opensesame@host/ and http://host:80/a@b": [
            ("login", "jo:opensesame")
        ],
        "pay GB82 WEST 1234 5698 7654 32, not GB83WEST12345698765432": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "123-45-6789 but not 000-45-6789": [("ssn", "123-45-6789")],
        "at 12 Old Mill Road, 3 roads on": [("street_address", "12 Old Mill Road")],
        "Tel: (030) 555-0100, saxophone 5550100": [("local_phone", "(030) 555-0100")],
        "Passport no. X1234567 and an account of 1999": [("account", "X1234567")],
        'db_password = "made-up-42"; a token = something': [("secret", "made-up-42")],
        "İ to BE68 5390 0754 7034 EUR 20": [("iban", "BE68 5390 0754 7034")],
        "apiKey: made-up-43, accessToken=made-up-44, betoken=made-up-45": [
            ("secret", "made-up-43"),
            ("secret", "made-up-44"),
        ],
        "BEARER made-up.made-up.made-up-46, the bearer of news": [
            ("bearer_token", "made-up.made-up.made-up-46")
        ],
        f"-----BEGIN PUBLIC KEY----- is harmless, {PRIVATE_KEY} is not": [
            ("private_key", PRIVATE_KEY)
        ],
        "Version 2.0 costs 1,200 + 5% @ 3 shops.": [],
    }
    rows = find_personal_data(
        with_conflicting_columns(create_texts_df(spark, expected), "spans")
    ).collect()
    assert preserves_conflicting_columns(rows)
    assert {
        row.text: [(kind, row.text[start:end]) for kind, start, end in row.spans]
        for row in rows
    } == expected


def test_repeated_anchors_scan_in_linear_time_without_missing_matches(spark):
    texts = [
        fragment * 100_000 + " jo@example.org"
        for fragment in ("1", "1.", "a@", "a", "+1", "A1", "f:", "1 ", "://", "token=")
    ]
    texts.append("-----BEGIN PRIVATE KEY-----" * 50_000 + " jo@example.org")
    texts.append("1.2.3." + "9" * 10_000 + " jo@example.org")
    assert all(
        row.spans[-1] == ("email", len(row.text) - 14, len(row.text))
        for row in find_personal_data(create_texts_df(spark, texts)).collect()
    )


def test_redaction(spark):
    docs = create_texts_df(
        spark, ["é root@10.0.0.1, +1 (555) 555-0100.", "nothing", None]
    )
    assert [row.text for row in collect_sorted_by_id(redact(docs))] == [
        "é <email>, <phone>.",
        "nothing",
        None,
    ]
