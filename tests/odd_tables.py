"""Generate a small synthetic dataset with a high density of edge cases.

Values are sampled from short lists, so ties, duplicate IDs, boundary values and hot keys are common.
"""

import json
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.builders import (
    ABSENT,
    make_arrow_table,
    make_message,
    payload,
    make_silver_row,
)
from txnlake import schemas

_SCHEMAS = {
    "topic_messages": schemas.BATCHED_MESSAGE,
    "outbox_payments": schemas.OUTBOX,
    "group_offsets": schemas.OFFSET_COMMIT,
    "dead_letters": schemas.MESSAGE,
    "stored_quarantine": schemas.QUARANTINE,
    "stored_silver": schemas.SILVER,
    "stored_gold": schemas.GOLD,
    "dispute_labels": schemas.DISPUTE_LABEL,
    "stored_bronze": schemas.schema(schemas.ENVELOPE, schemas.BRONZE[-2:]),
}

_TOPIC_START = datetime(2025, 3, 31, 23, 40, tzinfo=timezone.utc)
_HISTORY_START = datetime(2025, 3, 14, 23, 55, tzinfo=timezone.utc)

_CUSTOMERS = [7] * 6 + [1, 2, 3, 4, 5, 6, 0, -3, 2**62]
_MERCHANTS = ["Shop"] * 4 + ["shop", " Shop", "Café", "Cafe\N{COMBINING ACUTE ACCENT}"]
_MERCHANTS += ["\N{SHOPPING TROLLEY}", "", None]
_CURRENCIES = ["USD"] * 5 + ["usd", " USD ", "EUR", ""]
_AMOUNTS = [9.5] * 5 + [0.005, 1.005, 2.675, 10.0, 12.25, 900.0]
_NON_FINITE = [float("nan"), float("inf")]

_FIELD_FAULTS = [
    *[
        {"transaction_id": value}
        for value in (None, ABSENT, "7", 7.0, 7.9, True, [7], "7.0", "")
    ],
    *[
        {"customer_id": value}
        for value in (None, "not-an-int", "8", "-8", -8.9, False, {"id": 8})
    ],
    *[
        {"amount": value}
        for value in (None, ABSENT, 0, -1, "9.5", "12,50", "1e2", True, False, 3)
    ],
    *[
        {"timestamp": value}
        for value in (ABSENT, "soon", "2025-02-30", 1743465600, "2025-04-01")
    ],
    *[{"event_id": value} for value in (None, ABSENT, "", 17)],
    {"timestamp": "2025-04-01 05:30:00.1234569+05:30"},
    {"currency": None},
    {"merchant": {"name": "Shop"}},
    {"Amount": 1, "extra": {"amount": [None, -1]}},
]

# Deliberately corrupted values.
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"not json",
    b"\xffA",
    b"[]",
    b"42",
    b"null",
    b'"text"',
    b"{}",
    b'{"amount": 1',
]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the dataset as Parquet files. Tables that are not provided are written empty."""
    for name, schema in _SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), schema)
        if name == "stored_quarantine":
            table = table.rename_columns({"timestamp": "timestamp_text"})
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = Random(seed)
    silver_rows = _generate_silver_rows(rng)
    labelled_ids = rng.sample(range(400), 200)
    return {
        "topic_messages": generate_edge_case_messages(rng, 600),
        "outbox_payments": _generate_outbox_rows(rng),
        "group_offsets": _generate_offset_commits(rng),
        "dead_letters": _generate_dead_letters(rng),
        "stored_quarantine": _generate_quarantine_rows(rng),
        "stored_silver": _with_retries(rng, silver_rows, "silver_processed_ts"),
        "stored_gold": _with_retries(
            rng, _build_gold_rows(silver_rows), "gold_processed_ts"
        ),
        "dispute_labels": [
            {"transaction_id": n, "disputed": n % 5 == 0} for n in labelled_ids
        ],
        "stored_bronze": _generate_bronze_rows(rng),
    }


def generate_edge_case_messages(rng: Random, count: int) -> list[dict]:
    """Generate Kafka messages over a 40-minute period that crosses midnight."""
    messages = []
    offsets = defaultdict(lambda: 65_500)
    for index in range(count):
        step = index * 80 // count
        ingest_ts = _TOPIC_START + timedelta(
            seconds=30 * (step + rng.choice([0, 0, 0, 1]))
        )
        value = _random_message_value(rng, ingest_ts, rng.randrange(count // 2) + 250)
        if messages and rng.random() < 0.15:
            value = rng.choice(messages[-40:])["kafka_value"]
        partition = rng.choice([0, 0, 1, 2, 9])
        offsets[partition] += rng.choice([1] * 9 + [3])
        messages.append(
            make_message(
                b"not json" if step // 5 == 3 else value,
                offsets[partition],
                kafka_key=rng.choice(
                    [b"7", b"7", b"1", b"2", b"unknown", b"", b"\xff", None]
                ),
                kafka_partition=partition,
                kafka_ingest_ts=ingest_ts,
                batch_id=2**33 + 3 * (step // 5),
            )
        )
    return messages


def _random_purchase(rng: Random) -> dict:
    return {
        "customer_id": rng.choice(_CUSTOMERS),
        "amount": rng.choice(_AMOUNTS),
        "currency": rng.choice(_CURRENCIES),
        "merchant": rng.choice(_MERCHANTS),
    }


def _random_event_delay(rng: Random) -> timedelta:
    seconds = (
        [0] * 60
        + [30, 299.999999, 300, 600, 600.000001, 900] * 4
        + [-60, -61, 9e4, -3e7]
    )
    return timedelta(seconds=rng.choice(seconds))


def _random_message_value(
    rng: Random, ingest_ts: datetime, txn_id: int, fault_rate: float = 0.3
) -> bytes | None:
    if rng.random() < 0.05:
        return rng.choice(_MALFORMED_PAYLOADS)
    fields = _random_purchase(rng) | {"event_id": f"e-{txn_id + rng.choice([0, 0, 1])}"}
    fault = rng.choice(_FIELD_FAULTS) if rng.random() < fault_rate else {}
    return payload(
        txn_id, ingest_ts - _random_event_delay(rng), **fields | fault
    ).encode()


def _random_history_timestamp(rng: Random) -> datetime:
    return _HISTORY_START + timedelta(
        days=rng.choice([0, 1, 2, 8, 9, 10, 17]),
        minutes=rng.choice([0, 1, 2, 10, 11]),
        microseconds=rng.choice([0, 0, 0, 1, 30_000_000]),
    )


def _generate_silver_rows(rng: Random) -> list[dict]:
    rows = []
    for offset in range(400):
        txn_id = rng.randrange(380)
        event_ts = _random_history_timestamp(rng)
        processed_ts = event_ts + _random_event_delay(rng)
        row = make_silver_row(
            txn_id, event_ts, **_random_purchase(rng), kafka_offset=offset
        )
        row["event_id"] = f"e-{txn_id + rng.choice([0, 0, 1])}"
        row["kafka_partition"], row["batch_id"] = offset % 3, offset // 20
        row["bronze_ingest_ts"] = row["silver_processed_ts"] = processed_ts
        if offset % 40 == 0:
            row["amount"], row["customer_id"] = rng.choice(_NON_FINITE), rng.choice(
                [1, 2]
            )
        rows.append(row)
    extreme_id_rows = [
        make_silver_row(n, kafka_offset=400 + (n > 0)) for n in (-(2**61), 2**61)
    ]
    return rows + extreme_id_rows


def _build_gold_rows(silver_rows: list[dict]) -> list[dict]:
    amounts_by_key = defaultdict(list)
    for row in silver_rows:
        window_start = row["event_ts"].replace(second=0, microsecond=0)
        # Remap one batch ID so that Silver and Gold each have a batch missing from the other.
        batch_id = 99 if row["batch_id"] == 4 else row["batch_id"]
        amounts_by_key[batch_id, window_start, row["customer_id"]].append(row["amount"])
    return [
        {
            "window_start": window_start,
            "window_end": window_start + timedelta(minutes=1),
            "customer_id": customer_id,
            "transaction_count": len(amounts),
            "total_revenue": sum(amounts) + (batch_id == 5) * 0.01,
            "avg_transaction_value": sum(amounts) / len(amounts),
            "batch_id": batch_id,
            "gold_processed_ts": _HISTORY_START,
            "window_date": window_start.date(),
        }
        for (batch_id, window_start, customer_id), amounts in amounts_by_key.items()
    ]


def _with_retries(rng: Random, rows: list[dict], ts_column: str) -> list[dict]:
    retried = [
        row | {ts_column: row[ts_column] + timedelta(hours=1)}
        for row in rng.sample(rows, 30)
    ]
    all_rows = rows + retried + rng.sample(rows + retried, 30)
    return rng.sample(all_rows, len(all_rows))


def _generate_quarantine_rows(rng: Random) -> list[dict]:
    rows = []
    for offset in range(200):
        ingest_ts = _random_history_timestamp(rng)
        txn_id = rng.randrange(340, 420)
        value = _random_message_value(rng, ingest_ts, txn_id, fault_rate=1)
        row = make_message(
            None,
            offset,
            kafka_key="7",
            kafka_ingest_ts=ingest_ts,
            bronze_ingest_ts=ingest_ts,
        )
        row["raw_value"] = value.decode(errors="replace") if value is not None else None
        row["transaction_id"] = rng.choice([txn_id, txn_id, None])
        row["amount"] = rng.choice([None, -1.0, float("nan")])
        row["failure_reason"] = rng.choice(
            ["null_amount", "bad_timestamp", "Other", ""]
        )
        rows.append(row | {"event_date": ingest_ts.date()})
    return _with_retries(rng, rows, "bronze_ingest_ts")


def _generate_bronze_rows(rng: Random) -> list[dict]:
    devices = [
        {"kind": "till", "build": 7},
        {"kind": 1, "build": 7.0},
        {"Kind": "x"},
        "till",
        None,
    ]
    rows = []
    for offset in range(100, 450):
        ingest_ts = _random_history_timestamp(rng)
        extra_fields = {
            "device": rng.choice(
                [*devices, '{"kind": "quoted"}', [devices[0]], ABSENT]
            ),
            "tags": rng.choice(
                [["b", "a", "b"], [], ["a", 1], ["a", None], "a", ABSENT]
            ),
            "contactless": rng.choice([True, False, "true", 1, ABSENT]),
            "timestamp": rng.choice(
                ["2025-03-04T10:00", "20250304T100000Z", "20250230T1000"]
            ),
        }
        value = rng.choice(
            [
                _random_message_value(rng, ingest_ts, offset),
                payload(offset, **extra_fields).encode(),
            ]
        )
        row = make_message(
            None, offset, kafka_partition=offset % 3, bronze_ingest_ts=ingest_ts
        )
        row["kafka_key"] = rng.choice(["7", "07", "1", "-3", "unknown", None])
        row["raw_value"] = value.decode(errors="replace") if value is not None else None
        rows.append(row | {"event_date": ingest_ts.date()})
    return _with_retries(rng, rows, "bronze_ingest_ts")


def _generate_dead_letters(rng: Random) -> list[dict]:
    errors = [
        "type_error:x: y",
        "missing_or_null_field:amount",
        "invalid_timestamp",
        "",
        5,
        None,
    ]
    edge_case_bodies = [
        {"raw": "x"},
        {"payload": None},
        {"payload": [1]},
        {"payload": "{}"},
    ]
    dead_letters = []
    for offset in range(150):
        ingest_ts = _random_history_timestamp(rng)
        event = {
            "payload": json.loads(
                payload(offset, ingest_ts, **rng.choice(_FIELD_FAULTS))
            )
        }
        dead_letter = rng.choice([event, event, rng.choice(edge_case_bodies)]) | {
            "error": rng.choice(errors),
            "source_partition": rng.choice([0] * 8 + [1, "0"]),
            "source_offset": rng.choice([rng.randrange(170, 230)] * 9 + [7.5]),
        }
        value = rng.choice(
            [json.dumps(dead_letter)] * 9 + [rng.choice(_MALFORMED_PAYLOADS)]
        )
        key = rng.choice([b"7", b"\xff", None])
        dead_letters.append(
            make_message(
                value,
                offset,
                kafka_key=key,
                kafka_partition=offset % 2,
                kafka_ingest_ts=ingest_ts,
            )
        )
    return dead_letters


def _generate_outbox_rows(rng: Random) -> list[dict]:
    rows = []
    for index in range(200):
        queued_ts = _TOPIC_START + timedelta(seconds=5 * (index // 3))
        txn_id = index // 2
        row = _random_purchase(rng) | {"transaction_id": txn_id, "queued_ts": queued_ts}
        row |= {
            "event_id": f"e-{index // 3}",
            "event_ts": queued_ts - _random_event_delay(rng),
        }
        fault = rng.choice(
            [{name: None} for name in schemas.PAYMENT.names] + [{"amount": 0.0}]
        )
        rows.append(row | fault if rng.random() < 0.3 else row)
    return rows + rng.sample(rows, 20) + [rows[0] | {"merchant": 'a "b" \\ \n\t\u0001'}]


def _generate_offset_commits(rng: Random) -> list[dict]:
    return [
        {
            "group_name": rng.choice(
                ["transaction-validators", "Transaction-Validators", ""]
            ),
            "kafka_partition": rng.choice([0, 1, 2, 5]),
            "next_offset": rng.choice([3, 65_520, 65_536, 65_570, 10**6]),
            "commit_ts": _TOPIC_START + timedelta(minutes=rng.randrange(3)),
        }
        for _ in range(40)
    ]
