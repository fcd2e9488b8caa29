"""Boundary tests for audits and analytics, using small inputs with hand-computed results."""

import json
from datetime import date, timedelta

import pytest

from tests.builders import (
    BASE_TIME,
    ts_at,
    make_message,
    make_messages,
    payload,
    make_silver_row,
    collect_tuples,
)
from tests.odd_tables import write_tables
from txnlake.plans import analytics, audits, health, lake
from txnlake.plans.replay import REPLAY_TIME
from txnlake.sources.lake import Lake

ONE_MICROSECOND = 0.000001


def date_at(offset: int) -> date:
    return BASE_TIME.date() + timedelta(days=offset)


def make_gold_row(batch_id: int, count: int, revenue: float, **overrides) -> dict:
    return {
        "window_start": BASE_TIME,
        "window_end": ts_at(60),
        "window_date": date_at(0),
        "customer_id": 2,
        "transaction_count": count,
        "total_revenue": revenue,
        "avg_transaction_value": revenue / count,
        "batch_id": batch_id,
        "gold_processed_ts": BASE_TIME,
    } | overrides


def make_quarantine_row(offset: int, **overrides) -> dict:
    defaults = {
        "bronze_ingest_ts": BASE_TIME,
        "event_date": date_at(0),
        "failure_reason": "null_amount",
    }
    return make_message(None, offset, kafka_key="2") | defaults | overrides


def make_dead_letter(error, source_offset) -> str:
    return json.dumps(
        {"error": error, "source_partition": 0, "source_offset": source_offset}
    )


@pytest.fixture
def result(spark, tmp_path):
    return lambda plan, **tables: collect_tuples(
        plan(spark, write_tables(tmp_path, **tables))
    )


def test_rule_sets_disagree_only_when_exactly_one_accepts(result):
    values = [
        payload(),
        payload(amount="3"),
        "junk",
        payload(amount="4"),
        payload(amount=0),
    ]
    assert result(
        audits.validator_disagreement, topic_messages=make_messages(values)
    ) == [
        ("non_positive_amount", "amount_must_be_positive", 1, False, 0, 4),
        ("null_amount", "accepted", 2, True, 0, 1),
        ("null_transaction_id", "json_parse:malformed", 1, False, 0, 2),
        ("valid", "accepted", 1, False, 0, 0),
    ]


def test_evictions_count_payments_dropped_only_due_to_clock_skew(result):
    seconds_by_amount = {1: 3600, 2: 60, 4: -540, 8: -540 - ONE_MICROSECOND}
    values = [
        payload(amount, ts_at(seconds), amount=amount)
        for amount, seconds in seconds_by_amount.items()
    ]
    messages = make_messages(values, kafka_ingest_ts=BASE_TIME)
    messages += make_messages(
        [payload(9, ts_at(60))], 9, kafka_ingest_ts=BASE_TIME, batch_id=1
    )
    assert result(audits.clock_skew_evictions, topic_messages=messages) == [
        (0, 1, ts_at(3600), 3, 2, 6.0)
    ]


def test_lateness_bound_is_inclusive(result):
    values = [
        payload(1),
        payload(2, ts_at(-120), amount=2),
        payload(3, ts_at(-120 - ONE_MICROSECOND), amount=4),
    ]
    messages = make_messages(values) + make_messages(
        [payload(2, ts_at(-120))], 3, batch_id=1
    )
    assert result(audits.lateness_bound_sweep, topic_messages=messages) == [
        (1, 2, 6.0, 0.5, 1),
        (2, 1, 4.0, 0.25, 1),
        *[(minutes, 0, 0.0, 0.0, 0) for minutes in (5, 10, 30, 60, 1440)],
    ]


def test_longer_trigger_intervals_drop_more_duplicates_and_late_events(result):
    payloads_by_second = {
        0: payload(1, amount=1),
        2: payload(1, amount=1),
        59: payload(2, ts_at(-601), amount=4),
    }
    messages = [
        make_message(value, second) for second, value in payloads_by_second.items()
    ]
    assert result(audits.trigger_interval_sweep, topic_messages=messages) == [
        (2, 3, 6.0, 1, 0),
        (10, 2, 5.0, 0, 0),
        (60, 1, 1.0, 0, 1),
        (600, 1, 1.0, 0, 1),
    ]


def test_conflicting_resends_compares_parsed_values(result):
    values = [payload(1), payload(1, timestamp="2025-04-01T14:00:00+02:00")]
    values += [payload(2), payload(2, merchant=None, amount=3), payload(1, amount=0)]
    assert result(audits.conflicting_resends, topic_messages=make_messages(values)) == [
        ("e-2", 2, "amount,merchant", 3.0, 9.5, ts_at(2), ts_at(3))
    ]


def test_cross_batch_duplicates_ignores_retried_writes(result):
    rows = [
        make_silver_row(1),
        make_silver_row(1, silver_processed_ts=ts_at(1), batch_id=1),
    ]
    rows += [make_silver_row(2, batch_id=5, amount=1.0, kafka_offset=9)]
    rows += [
        make_silver_row(2, batch_id=7, amount=2.0),
        make_silver_row(3, transaction_id=2, batch_id=7),
    ]
    assert result(audits.cross_batch_duplicates, stored_silver=rows) == [
        (2, 3, 2, 2, 5, 7, 11.5)
    ]


def test_reconciliation_reports_offsetting_differences_as_mismatches(result):
    silver = [make_silver_row(n, batch_id=n, amount=4.0) for n in range(3)] + [
        make_silver_row(3, ts_at(days=1))
    ]
    gold = [
        make_gold_row(0, 1, 5.0),
        make_gold_row(1, 1, 3.0),
        make_gold_row(2, 1, 4 + 2**-14),
    ]
    assert result(
        audits.gold_silver_reconcile, stored_silver=silver, stored_gold=gold
    ) == [
        (date_at(0), 3, 3, 12.0, 12 + 2**-14, 2),
        (date_at(1), 1, 0, 9.5, 0.0, 1),
    ]


def test_flags_batches_retried_or_missing_from_one_layer(result):
    silver = [make_silver_row(n, batch_id=n) for n in (0, 1, 2)]
    gold = [make_gold_row(n, 1, 9.5) for n in (0, 1, 3)] + [
        make_gold_row(1, 1, 9.5, gold_processed_ts=ts_at(5))
    ]
    assert result(audits.troubled_batches, stored_silver=silver, stored_gold=gold) == [
        (1, "retried", 1, 2, 1, 2, BASE_TIME, ts_at(5)),
        (2, "missing_from_gold", 1, 0, 1, 0, BASE_TIME, BASE_TIME),
        (3, "missing_from_silver", 0, 1, 0, 1, BASE_TIME, BASE_TIME),
    ]


def test_unmatched_rejects_report_earliest_reason(result):
    earlier_row = make_quarantine_row(2, bronze_ingest_ts=ts_at(-1), failure_reason="x")
    rows = [make_quarantine_row(1), make_quarantine_row(2), earlier_row]
    dead_letters = make_messages(
        [
            make_dead_letter("a", 1),
            make_dead_letter(None, 2),
            make_dead_letter("z", 3),
            make_dead_letter("b", 3),
        ]
    )
    assert result(
        audits.reject_reconcile, stored_quarantine=rows, dead_letters=dead_letters
    ) == [
        (0, 2, "quarantine", "x", 2),
        (0, 3, "dead_letters", "z", 2),
    ]


def test_unresolved_transaction_reports_latest_message_including_nulls(result):
    first_row = make_quarantine_row(
        1, transaction_id=7, customer_id=2, amount=-1.0, failure_reason="x"
    )
    rows = [
        first_row,
        first_row,
        make_quarantine_row(2, transaction_id=7),
        make_quarantine_row(3, transaction_id=8),
    ]
    rows += [make_quarantine_row(4)]
    tables = {
        "stored_quarantine": rows,
        "stored_silver": [make_silver_row(8, ts_at(-9))],
    }
    assert result(audits.quarantine_unresolved, **tables) == [
        (7, 2, ts_at(1), ts_at(2), "null_amount", None, None)
    ]


def test_partition_skew_ignores_null_keys_and_breaks_ties_by_byte_order(result):
    keys = [None, None, None, b"a", b"\xff", b"B"]
    messages = [make_message("é", n, kafka_key=key) for n, key in enumerate(keys)]
    messages += make_messages([None, "abc"], kafka_key=None, kafka_partition=1)
    assert result(health.partition_skew, topic_messages=messages) == [
        (0, 6, 12, 1.5, 3, "B", 1),
        (1, 2, 3, 0.5, 0, None, 0),
    ]


def test_flags_customers_with_multiple_partitions_or_mismatched_keys(result):
    messages = [
        make_message(payload(), 0, kafka_partition=4),
        make_message(payload(), 1, kafka_partition=3),
        make_message(payload(customer_id=5), 2, kafka_key=None),
        make_message(payload(customer_id=0), 3, kafka_key=b"unknown"),
    ]
    assert result(health.scattered_customers, topic_messages=messages) == [
        (2, 2, 2, 3, 1, 0),
        (5, 1, 1, 0, 0, 1),
    ]


def test_schema_drift_counts_top_level_fields_after_unescaping(result):
    values = ['{"amount": 1, "Amount": null}', r'{"amount": 2.5, "x": {"amount": "1"}}']
    values += ['[{"amount": 1}]', b'{"amount": "\xff"}', '{"amount": true']
    assert result(
        health.payload_schema_drift, topic_messages=make_messages(values)
    ) == [
        ("Amount", "null", 1, BASE_TIME, BASE_TIME, False),
        ("amount", "number", 2, BASE_TIME, ts_at(1), True),
        ("x", "object", 1, ts_at(1), ts_at(1), False),
    ]


def test_triage_strips_error_details_but_keeps_missing_field_name(result):
    values = [
        make_dead_letter("type_error:a", 1),
        make_dead_letter("type_error:b: c", 1),
        make_dead_letter("type_error", 2),
    ]
    values += [
        make_dead_letter("missing_or_null_field:amount", 3),
        make_dead_letter("x", "4"),
        None,
    ]
    assert result(health.dead_letter_triage, dead_letters=make_messages(values)) == [
        (date_at(0), "missing_or_null_field:amount", 1, 1),
        (date_at(0), "type_error", 3, 2),
        (date_at(0), "unreadable", 2, 0),
    ]


def test_reject_rate_exactly_at_spike_threshold_is_not_flagged(result):
    valid_days = [0, 0, 0, 0, *[7] * 7, 8, 16]
    reject_days = [0, 7, 7, 7, 8]
    silver = [make_silver_row(n, ts_at(days=day)) for n, day in enumerate(valid_days)]
    rejects = [
        make_quarantine_row(n, bronze_ingest_ts=ts_at(days=day))
        for n, day in enumerate(reject_days)
    ]
    rejects += [make_quarantine_row(0, bronze_ingest_ts=ts_at(days=7))]
    assert result(
        health.daily_reject_rate, stored_silver=silver, stored_quarantine=rejects
    ) == [
        (date_at(0), 4, 1, 0.2, None, False),
        (date_at(7), 7, 3, 0.3, 0.2, False),
        (date_at(8), 1, 1, 0.5, 0.3, True),
        (date_at(16), 1, 0, 0.0, None, False),
    ]


def test_subtotals_distinguish_null_and_empty_merchants(result):
    rows = [make_silver_row(1, currency=" eur", merchant=None, amount=1.0)]
    rows += [
        make_silver_row(2, merchant="", amount=3.0),
        make_silver_row(3, amount=float("nan")),
    ]
    rows += [make_silver_row(4, transaction_id=3)]
    assert result(analytics.revenue_subtotals, stored_silver=rows) == [
        ("currency", "EUR", None, None, 2, 4.0, 2.0, 1),
        ("day", "EUR", date_at(0), None, 2, 4.0, 2.0, 1),
        ("merchant", "EUR", date_at(0), None, 1, 1.0, 1.0, 1),
        ("merchant", "EUR", date_at(0), "", 1, 3.0, 3.0, 1),
    ]


def test_top_customers_tie_at_six_decimals_and_shares_use_daily_total(result):
    amounts = [1.0, 1.0, 1.0, 1.0, 1.0000001, 5.0]
    rows = [
        make_silver_row(n, customer_id=n, amount=amount)
        for n, amount in enumerate(amounts)
    ]
    top_customers = result(analytics.daily_top_customers, stored_silver=rows)
    assert [row[1:3] for row in top_customers] == [
        (1, 5),
        (2, 0),
        (3, 1),
        (4, 2),
        (5, 3),
    ]
    assert [row[-1] for row in top_customers] == pytest.approx(
        [0.5, 0.1, 0.1, 0.1, 0.1]
    )


def test_revenue_trend_fills_missing_dates_and_uses_seven_day_lookback(result):
    rows = [
        make_silver_row(1, amount=420.0),
        make_silver_row(2, ts_at(days=7), amount=7.0),
    ]
    rows += [make_silver_row(3, merchant=None), make_silver_row(4, merchant="")]
    assert [
        row[1:] for row in result(analytics.daily_revenue_trend, stored_silver=rows)
    ] == [
        (date_at(0), 1, 420.0, 420.0, 420.0, None),
        *[(date_at(n), 0, 0.0, 420.0, 420 / (n + 1), None) for n in range(1, 7)],
        (date_at(7), 1, 7.0, 427.0, 1.0, 420.0),
    ]


def test_cohort_weeks_start_on_monday_and_omit_inactive_weeks(result):
    sunday, monday = -2, -1
    payments = [
        (1, sunday),
        (1, monday),
        (1, monday + 14),
        (2, sunday - 6),
        (3, monday),
    ]
    rows = [
        make_silver_row(n, ts_at(days=day), customer_id=customer_id)
        for n, (customer_id, day) in enumerate(payments)
    ]
    assert result(analytics.customer_cohorts, stored_silver=rows) == [
        (date_at(monday - 7), 0, 2, 2, 1.0, 19.0),
        (date_at(monday - 7), 1, 2, 1, 0.5, 9.5),
        (date_at(monday - 7), 3, 2, 1, 0.5, 9.5),
        (date_at(monday), 0, 1, 1, 1.0, 9.5),
    ]


def test_snapshot_reflects_latest_batch_with_valid_rows(
    spark, result, tmp_path, monkeypatch
):
    output_lake = Lake(spark, str(tmp_path / "lake"))
    monkeypatch.setattr(lake, "new_lake", lambda spark: output_lake)
    messages = make_messages([payload(1)]) + make_messages(["junk"], 9, batch_id=5)
    messages += make_messages(
        [payload(1), payload(2, customer_id=3, amount=0.5)], 1, batch_id=4
    )
    expected_snapshot = (2, 10.0, 5.0, 2, REPLAY_TIME)
    totals = result(lake.batch_snapshots, topic_messages=messages)
    assert totals == [(0, 1, 9.5, 9.5, 1, REPLAY_TIME), (4, *expected_snapshot)]
    assert collect_tuples(output_lake.snapshot.read()) == [expected_snapshot]
