"""Fuzz the lake and validator rule sets against pure Python reference implementations.

The payloads are synthetic and deliberately corrupted with thousands of random mutations.
"""

import json
import re
from datetime import datetime
from random import Random

import pytest

from tests.builders import make_message_df, make_messages, payload, collect_dicts
from txnlake.operators.letters import parse_dead_letters, encode_dead_letters
from txnlake.operators.quality import validate_messages
from txnlake.operators.validation import (
    NUMERIC_FIELDS,
    REQUIRED_FIELDS,
    get_rejected_messages,
    validate,
)

VALID_PAYLOADS = [
    payload(12345),
    payload(
        7, merchant='Café "}" \\', extra={"tags": [1, {"amount": None}], "on": True}
    ),
    payload(7, customer_id="12", amount="3.50", currency=["EUR", {"rate": 1.5e-7}]),
    payload(-7, customer_id={"id": [2]}, amount=1e22).replace(", ", ",\n\t"),
]
MUTATION_BYTES = [
    bytes([byte]) for byte in b'{}[]",:\\ \t\n\x00-.0e1tn\xff\xc3\xe2\xf0\x80'
]
MUTATION_BYTES += [b"\\u", b"\xed\xa0\x80", b"\xef\xbb\xbf", b"null", b'"x":']

TIME_PATTERN = r"[T ]\d\d:?\d\d(:?\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?[0-5]\d)?)?"
TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d|\d{4}-?\d\d-?\d\d" + TIME_PATTERN


def generate_corrupted_payloads(count: int) -> list[bytes]:
    rng = Random(0)
    values = [
        text.encode()[:end] for text in VALID_PAYLOADS for end in range(len(text))
    ]
    for _ in range(count):
        value = rng.choice(VALID_PAYLOADS).encode()
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(value) + 1)
            insertion = rng.choice([b"", *MUTATION_BYTES])
            delete_count = rng.choice([0, 1, 1, 5])
            value = value[:position] + insertion + value[position + delete_count :]
        values.append(value)
    return values


CORRUPTED_PAYLOADS = generate_corrupted_payloads(20_000)


def lake_reading(value: bytes) -> tuple:
    """Parse a payload as the lake does: decode the first JSON value and ignore trailing content."""
    text = value.decode(errors="replace")
    try:
        document, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        document = None
    fields = document if isinstance(document, dict) else {}

    def get_typed_field(name: str, *allowed_types: type):
        return fields[name] if type(fields.get(name)) in allowed_types else None

    ids = get_typed_field("transaction_id", int), get_typed_field("customer_id", int)
    return (
        text,
        *ids,
        get_typed_field("amount", int, float),
        fields.get("event_id") is None,
    )


def coerce_value(value, target_type: type):
    try:
        number = target_type(value)
    except (TypeError, ValueError, OverflowError):
        return None
    return number if target_type is float or abs(number) < 2**63 else None


def validator_error(value: bytes) -> str | None:
    try:
        document = json.loads(value.decode())
    except UnicodeDecodeError:
        return "json_parse:invalid_utf8"
    except ValueError:
        return "json_parse:malformed"
    fields = document if isinstance(document, dict) else {}
    field_types = zip(NUMERIC_FIELDS, (int, int, float))
    numbers = {
        name: coerce_value(fields.get(name), target_type)
        for name, target_type in field_types
    }
    errors = [
        f"missing_or_null_field:{n}" for n in REQUIRED_FIELDS if fields.get(n) is None
    ]
    errors += [
        f"type_error:{name}" for name, number in numbers.items() if number is None
    ]
    if errors:
        return errors[0]
    if numbers["amount"] <= 0:
        return "amount_must_be_positive"
    return None if is_valid_timestamp(fields["timestamp"]) else "invalid_timestamp"


def is_valid_timestamp(text) -> bool:
    try:
        return bool(
            re.fullmatch(TIMESTAMP_PATTERN, text) and datetime.fromisoformat(text)
        )
    except (TypeError, ValueError):
        return False


@pytest.fixture(scope="module")
def messages(spark):
    return make_message_df(spark, make_messages(CORRUPTED_PAYLOADS))


def find_mismatches(rows: list[dict], get_actual, get_expected) -> list[tuple]:
    pairs = [(CORRUPTED_PAYLOADS[row["kafka_offset"]], get_actual(row)) for row in rows]
    return [(value, actual) for value, actual in pairs if actual != get_expected(value)]


def test_lake_parsing_matches_python_reference(messages):
    def get_parsed_fields(row: dict) -> tuple:
        return row["raw_value"], *map(row.get, NUMERIC_FIELDS), row["event_id"] is None

    assert (
        find_mismatches(
            collect_dicts(validate_messages(messages)), get_parsed_fields, lake_reading
        )
        == []
    )


def test_validator_errors_match_python_reference(messages):
    validated_rows = collect_dicts(validate(messages))
    assert (
        find_mismatches(validated_rows, lambda row: row["error"], validator_error) == []
    )


def test_dead_letters_are_valid_json_and_round_trip(messages):
    dead_letters = collect_dicts(
        parse_dead_letters(
            encode_dead_letters(get_rejected_messages(validate(messages)))
        )
    )
    assert dead_letters
    for dead_letter in dead_letters:
        expected = json.loads(dead_letter["kafka_value"])
        assert dead_letter["readable"] and dead_letter["raw"] == expected.get("raw")
        assert json.loads(dead_letter["payload"] or "null") == expected.get("payload")
