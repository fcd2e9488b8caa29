"""Tests for PII and secret detection. All addresses, numbers and keys here are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_and_check_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from txnlake.llm.credentials import find_secrets
from txnlake.llm.personal_data import BootstrapConfig, find_personal_data
from txnlake.llm.spans import redact_spans


def extract_digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def passes_luhn(match: re.Match) -> bool:
    terms = [
        sum(divmod(d * (1 + position % 2), 10))
        for position, d in enumerate(extract_digits(match)[::-1])
    ]
    return 12 <= len(terms) <= 19 and sum(terms) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(float(octet) <= 255 for octet in m[0].split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
ACCESS_ID = "AKIA" + "TEST" * 4
OPAQUE = "MadeUp0Secret1Value2ForThisTest3/abcd"


def find_reference_spans(text: str | None, patterns: dict) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def make_fuzz_rows(fragments: list[str], count: int) -> list[tuple]:
    rng = random.Random(0)
    return [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(count)
    ]


def extract_span_texts(row, column: str) -> list[tuple]:
    return [(span.kind, row.text[span.start : span.end]) for span in row[column]]


def test_seed_spans_and_redaction_match_reference_regexes(spark):
    fragments = [*"@.-+ ()_é\U0001f600\n", "a", "ab@c.de", "1", "25", "256", "0001."]
    fragments += [
        "10.0.0.",
        "x.y",
        "4111 1111 1111 1111",
        "+1 (202) 555-0100",
        "000000",
    ]
    rows = make_fuzz_rows(fragments, 1500) + make_edge_case_rows(2000)
    rows += [
        (3000, "1 " * 30_000),
        (3001, "é a@b.cd " * 20_000),
        (3002, "a@b" + ".c" * 30_000),
    ]
    rows += [(3003, "1 " * 500_000 + "1a")]
    pii_df = find_personal_data(
        make_documents_df(spark, rows).withColumn("personal_data", F.lit(1))
    )
    for row in collect_and_check_rows(
        pii_df.withColumn("masked", redact_spans(F.col("personal_data"))), rows
    ):
        spans = [(span.kind, span.start, span.end) for span in row.personal_data]
        assert [
            span for span in spans if span[0] in PII_PATTERNS
        ] == find_reference_spans(row.text, PII_PATTERNS)
        parts, cursor = [], 0
        for kind, start, end in spans:
            parts += (
                [row.text[cursor:start], f"[{kind.upper()}]"] if start >= cursor else []
            )
            cursor = max(cursor, end)
        assert row.masked == (row.text and "".join(parts) + row.text[cursor:])


def make_contact_rows() -> list[tuple]:
    snippets = [f"reach me via user{n}@example.org" for n in range(9)]
    snippets += [f"reach me via handle_{n}x" for n in range(5)]
    snippets += [f"my nickname: handle_{n}x" for n in range(5)] + [
        "my nickname: k9-falcon"
    ]
    snippets += ["seen again k9-falcon", "order number 2024-000123"]
    snippets += [f"of the shop{n}@example.org" for n in range(9)] + [
        "of the model-3000"
    ]
    snippets += ["one of the many uses of the words"] * 30
    return [
        (n, f"{generate_text(n, 300)} {snippet} {generate_text(-n, 300)}")
        for n, snippet in enumerate(snippets)
    ]


def discover_identifiers(spark, config: BootstrapConfig) -> list[str]:
    rows = find_personal_data(
        make_documents_df(spark, make_contact_rows()), config
    ).collect()
    spans = [span for row in rows for span in extract_span_texts(row, "personal_data")]
    return sorted(value for kind, value in spans if kind == "identifier")


def test_bootstrapping_finds_new_identifiers_from_seed_contexts(
    spark, without_broadcasts
):
    handles = sorted([f"handle_{n}x" for n in range(5)] * 2)
    assert discover_identifiers(spark, BootstrapConfig(min_confidence=0.4)) == [
        *handles,
        "k9-falcon",
        "k9-falcon",
    ]


def test_pattern_learned_from_new_identifiers_requires_second_iteration(spark):
    assert "k9-falcon" not in discover_identifiers(
        spark, BootstrapConfig(min_confidence=0.4, iterations=1)
    )


def test_strong_secrets_match_reference_regexes(spark):
    fragments = [
        *"=: \"'\néKſ",
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "AKIA",
        "ecret",
    ]
    fragments += ["ABCD1234", "abcdef012345", "xy", "user=", "://", "\n\n"]
    rows = (
        make_fuzz_rows(fragments, 1500)
        + make_edge_case_rows(2000)
        + [(3000, "user=bob token=abcdef " * 5000)]
    )
    for row in collect_and_check_rows(
        find_secrets(make_documents_df(spark, rows)), rows
    ):
        spans = [
            (span.kind, span.start, span.end)
            for span in row.secrets
            if span.kind in SECRET_PATTERNS
        ]
        assert spans == find_reference_spans(row.text, SECRET_PATTERNS)


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        f"{ACCESS_ID} and {OPAQUE}": ["access", "opaque"],
        f"{ACCESS_ID}{' ' * 200}{OPAQUE}": ["access", "opaque"],
        f"{ACCESS_ID}{' ' * 201}{OPAQUE}": ["access"],
        f"{ACCESS_ID}\n\n{OPAQUE}": ["access"],
        f"[one]\n{ACCESS_ID}\n[two]\n{OPAQUE}": ["access"],
        OPAQUE: [],
        f"see https://example.org/page {OPAQUE}": [],
        "user=alice host=db.example.org": [],
        "pwd=x!7": [],
        "host=db.example.org\nuser=alice\npwd=x!7": ["host", "account", "passphrase"],
        "https://api.example.org token=madeup123": ["url", "assign"],
    }
    rows = {
        row.text: row
        for row in find_secrets(make_documents_df(spark, enumerate(cases))).collect()
    }
    assert {
        text: [span.kind for span in row.secrets] for text, row in rows.items()
    } == cases
    assert [span.credential for span in rows[f"{ACCESS_ID} and {OPAQUE}"].secrets] == [
        25,
        25,
    ]
    assert rows[f"{ACCESS_ID}\n\n{OPAQUE}"].secrets[0].credential is None


def test_links_named_credential_fields_at_any_distance_within_scope(spark):
    # Synthetic config values.
    gap = "\nretries=3" * 300 + "\n"
    cases = {
        f"user=alice{gap}pwd=x!7": [("account", "pwd=x"), ("passphrase", "pwd=x")],
        f"secret_key={OPAQUE}{gap}{ACCESS_ID}": [
            ("passphrase", "secre"),
            ("access", "secre"),
        ],
        f"pwd=x!7{gap}debug=1{gap}user=alice{gap}pwd=y!8": [
            ("passphrase", "pwd=x"),
            ("account", "pwd=y"),
            ("passphrase", "pwd=y"),
        ],
        f"db://example.org?pwd=x!7{gap}pwd=y!8": [
            ("url", "pwd=y"),
            ("passphrase", "pwd=y"),
        ],
        f"user=alice{gap}[other]\npwd=x!7": [],
        f"user=alice{gap}host=db.example.org": [],
        f"user=alice{gap}{OPAQUE}": [],
    }
    actual = {
        row.text: [(span.kind, row.text[span.credential :][:5]) for span in row.secrets]
        for row in find_secrets(make_documents_df(spark, enumerate(cases))).collect()
    }
    assert actual == cases


@pytest.mark.parametrize("find", [find_personal_data, find_secrets])
def test_empty_input_returns_no_rows(spark, find):
    assert find(make_documents_df(spark, [])).collect() == []
