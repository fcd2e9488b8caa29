"""Tests for the message parsing and validation rules of the lake and the validator."""

import json
import math
from datetime import date

import pytest

from tests.builders import (
    ABSENT,
    BASE_TIME,
    ts_at,
    make_df,
    make_message_df,
    make_messages,
    payload,
    collect_dicts,
)
from txnlake import schemas
from txnlake.operators.ingest import decode_envelope, encode_messages, parse_payload
from txnlake.operators.letters import parse_dead_letters, encode_dead_letters
from txnlake.operators.quality import validate_messages, get_valid_events
from txnlake.operators.validation import accepted, get_rejected_messages, validate

NO_ID = "null_transaction_id"
MISSING_ID = "missing_or_null_field:transaction_id"
MALFORMED = "json_parse:malformed"

# Spark stores each lone surrogate as "?", so these field names collide.
LONE_SURROGATE_FIELDS = {"\ud800": 1, "a": 2, "\ud801": 3}

# Synthetic and deliberately corrupted inputs: (payload, lake failure reason, validator error).
CASES = [
    (payload(), None, None),
    (payload(extra={"amount": -1}), None, None),
    (payload(currency=ABSENT, merchant=None, event_id=ABSENT), None, None),
    (f" \n{payload()}\t", None, None),
    (payload(transaction_id=None), NO_ID, MISSING_ID),
    (payload(transaction_id=ABSENT, Transaction_Id=1), NO_ID, MISSING_ID),
    (payload(transaction_id=2**63 - 1), None, None),
    (payload(transaction_id=2**63), NO_ID, "type_error:transaction_id"),
    (payload(transaction_id=[1]), NO_ID, "type_error:transaction_id"),
    (
        payload(transaction_id={"in": LONE_SURROGATE_FIELDS}),
        NO_ID,
        "type_error:transaction_id",
    ),
    (payload(customer_id="7"), "null_customer_id", None),
    (payload(customer_id=7.0), "null_customer_id", None),
    (payload(customer_id=True), "null_customer_id", None),
    (payload(customer_id="7.0"), "null_customer_id", "type_error:customer_id"),
    (payload(customer_id=""), "null_customer_id", "type_error:customer_id"),
    (
        payload(customer_id="x", amount=ABSENT),
        "null_customer_id",
        "missing_or_null_field:amount",
    ),
    (payload(amount=3), None, None),
    (payload(amount="9.5"), "null_amount", None),
    (payload(amount="9" * 200_000 + "x"), "null_amount", "type_error:amount"),
    (payload(amount="9.5d"), "null_amount", "type_error:amount"),
    (payload(amount={"value": 1}), "null_amount", "type_error:amount"),
    (payload(amount=[LONE_SURROGATE_FIELDS]), "null_amount", "type_error:amount"),
    (payload(amount=False), "null_amount", "amount_must_be_positive"),
    (payload(amount="NaN"), None, None),
    (payload(amount=0), "non_positive_amount", "amount_must_be_positive"),
    (
        payload(amount=-1, timestamp="x"),
        "non_positive_amount",
        "amount_must_be_positive",
    ),
    (payload(timestamp=ABSENT), "bad_timestamp", "missing_or_null_field:timestamp"),
    (payload(timestamp="2024-02-30T00:00:00"), "bad_timestamp", "invalid_timestamp"),
    (payload(timestamp=1743465600), "bad_timestamp", "invalid_timestamp"),
    (payload(timestamp="2024-01-01"), None, None),
    (payload(timestamp="2024-1-1"), None, "invalid_timestamp"),
    (
        payload()[:-1] + ', "amount": -1}',
        "non_positive_amount",
        "amount_must_be_positive",
    ),
    (payload()[:-1] + ', "amount": "x"}', "null_amount", "type_error:amount"),
    (payload().replace('"', "'"), None, MALFORMED),
    (payload() + " trailing", None, MALFORMED),
    (payload().encode().replace(b"Corner", b"\xff"), None, "json_parse:invalid_utf8"),
    (payload()[:-1], NO_ID, MALFORMED),
    (payload()[:-1] + ",}", NO_ID, MALFORMED),
    (payload()[:-1] + ', "merchant": {"a":', NO_ID, MALFORMED),
    (payload().replace("Corner", "\t"), NO_ID, MALFORMED),
    ('1, "other": 2', NO_ID, MALFORMED),
    ('{}, "well_formed": true}', NO_ID, MALFORMED),
    ("not json", NO_ID, MALFORMED),
    ("", NO_ID, MALFORMED),
    (None, NO_ID, MALFORMED),
    (b"\xffA", NO_ID, "json_parse:invalid_utf8"),
    (f"[{payload()}]", NO_ID, MISSING_ID),
    (json.dumps(payload()), NO_ID, MISSING_ID),
    ("42", NO_ID, MISSING_ID),
    ("null", NO_ID, MISSING_ID),
    ('""', NO_ID, MISSING_ID),
]
PAYLOADS = [value for value, _, _ in CASES]


def make_payload_df(spark, *payloads):
    return make_message_df(spark, make_messages(payloads))


@pytest.fixture(scope="module")
def verdicts(spark) -> list[tuple]:
    messages_df = (
        make_payload_df(spark, *PAYLOADS)
        .repartition(1)
        .sortWithinPartitions("kafka_offset")
    )
    row_pairs = zip(
        collect_dicts(validate_messages(messages_df)),
        collect_dicts(validate(messages_df)),
    )
    return [
        (lake_row["failure_reason"], validator_row["error"])
        for lake_row, validator_row in row_pairs
    ]


@pytest.mark.parametrize("index", range(len(CASES)))
def test_lake_and_validator_report_expected_errors(verdicts, index):
    value, *expected = CASES[index]
    assert verdicts[index] == tuple(expected), value


def test_type_mismatch_does_not_affect_other_fields(spark):
    value = payload(
        customer_id="x", currency=978, merchant={"b": 1, "a": [True]}, event_id=1.5
    )
    [row] = collect_dicts(validate_messages(make_payload_df(spark, value)))
    field_values = [row[name] for name in schemas.EVENT.names]
    assert field_values == [
        1,
        None,
        9.5,
        "978",
        '{"b":1,"a":[true]}',
        BASE_TIME.isoformat(),
        "1.5",
    ]


def test_bronze_uses_ingestion_date_for_malformed_messages(spark):
    messages_df = make_message_df(
        spark, make_messages([b"a\xffb", payload()], kafka_key=b"\xc3")
    )
    malformed_row, valid_row = collect_dicts(
        validate_messages(messages_df, clock=ts_at(days=2))
    )
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    assert (malformed_row["raw_value"], malformed_row["kafka_key"]) == (
        f"a{replacement_char}b",
        replacement_char,
    )
    assert (malformed_row["event_date"], valid_row["event_date"]) == (
        date(2025, 4, 3),
        date(2025, 4, 1),
    )


def test_defaults_fill_nulls_but_not_empty_strings(spark):
    sparse_payload = payload(currency=None, event_id=ABSENT, timestamp="2025-04-01")
    messages_df = make_payload_df(
        spark, sparse_payload, payload(currency="", event_id="")
    )
    events = collect_dicts(get_valid_events(validate_messages(messages_df)))
    assert [(row["currency"], row["event_id"]) for row in events] == [
        ("USD", "1-2-2025-04-01"),
        ("", ""),
    ]


def test_payloads_can_be_parsed_with_extended_schema(spark):
    extended_schema = schemas.schema(schemas.EVENT, tip=schemas.DOUBLE)
    envelopes_df = decode_envelope(
        make_payload_df(spark, payload(tip=2), payload(tip="2"), payload())
    )
    assert [
        row["tip"]
        for row in collect_dicts(parse_payload(envelopes_df, extended_schema))
    ] == [2.0, None, None]


def test_accepted_messages_include_coerced_and_raw_values(spark):
    value = payload(transaction_id=-7.9, customer_id=True, amount="1e2")
    [row] = collect_dicts(accepted(validate(make_payload_df(spark, value, "junk"))))
    assert (row["transaction_id"], row["customer_id"], row["amount"]) == (-7, 1, 100.0)
    assert json.loads(row["as_sent"]) == [-7.9, True, "1e2"]


def test_dead_letters_include_rejected_payload(spark):
    dead_letters_df = encode_dead_letters(
        get_rejected_messages(validate(make_payload_df(spark, *PAYLOADS)))
    )
    expected = []
    for offset, (value, _, error) in enumerate(CASES):
        if error:
            text = value.decode(errors="replace") if isinstance(value, bytes) else value
            payload_field = (
                ("raw", text)
                if "json_parse" in error
                else ("payload", json.loads(text))
            )
            source_fields = [("source_partition", 0), ("source_offset", offset)]
            expected.append([("error", error), payload_field, *source_fields])

    parsed_rows = collect_dicts(parse_dead_letters(dead_letters_df))
    assert [
        list(json.loads(row["kafka_value"]).items()) for row in parsed_rows
    ] == expected
    assert [
        row for row in parsed_rows if not row["readable"] or row["kafka_key"] != b"2"
    ] == []


def test_payment_serialization_round_trips(spark):
    payments = [
        (
            "e",
            2**63 - 1,
            -5,
            0.1 + 0.2,
            " eur",
            'Café "\\\n\U0001f6d2',
            ts_at(0.000001),
            BASE_TIME,
        ),
        ("", 1, 0, math.inf, "", "", BASE_TIME, BASE_TIME),
        (None, None, None, None, None, None, None, BASE_TIME),
    ]
    rows = collect_dicts(
        validate_messages(encode_messages(make_df(spark, payments, schemas.OUTBOX)))
    )
    assert [row["kafka_key"] for row in rows] == ["-5", "unknown", "unknown"]
    assert [
        (*map(row.get, schemas.PAYMENT.names), BASE_TIME) for row in rows
    ] == payments
    assert list(json.loads(rows[2]["raw_value"])) == schemas.EVENT.names
