"""Tests for transforming valid events into Silver, Gold and reports."""

from datetime import timedelta
from operator import itemgetter
from random import Random

import pytest

from tests.builders import (
    BASE_TIME,
    ts_at,
    collect_column,
    make_message_df,
    make_messages,
    payload,
    collect_dicts,
    make_silver_df,
    make_silver_row,
    collect_tuples,
)
from tests.odd_tables import generate_edge_case_messages
from txnlake import schemas
from txnlake.operators import reports
from txnlake.operators.fates import classify_message_outcomes
from txnlake.operators.metrics import compute_batch_totals, get_latest_totals, to_gold
from txnlake.operators.quality import (
    validate_messages,
    get_invalid_messages,
    get_valid_events,
)
from txnlake.operators.refine import SilverRules, to_silver


def messages_to_silver(spark, messages, rules=SilverRules()):
    return to_silver(
        get_valid_events(validate_messages(make_message_df(spark, messages))), rules
    )


def test_event_exactly_at_lateness_threshold_is_kept(spark):
    payloads = [
        payload(1, ts_at(600)),
        payload(2, BASE_TIME),
        payload(3, ts_at(microseconds=-1)),
    ]
    assert collect_column(
        messages_to_silver(spark, make_messages(payloads)), "transaction_id"
    ) == [1, 2]


@pytest.mark.parametrize(
    "amount, lateness, survivors",
    [
        (5, timedelta(minutes=10), [2]),
        (-5, timedelta(minutes=10), [1]),
        (5, None, [1, 2]),
    ],
)
def test_future_event_advances_batch_watermark_only_if_valid(
    spark, amount, lateness, survivors
):
    messages = make_messages([payload(1), payload(2, ts_at(days=365), amount=amount)])
    assert (
        collect_column(
            messages_to_silver(spark, messages, SilverRules(lateness)), "transaction_id"
        )
        == survivors
    )


def test_deduplicates_by_event_id_then_transaction_id(spark):
    ids = [("a", 1), ("a", 2), ("b", 2), ("c", 1)]
    messages = make_messages(
        payload(txn_id, event_id=event_id) for event_id, txn_id in ids
    )
    assert collect_tuples(
        messages_to_silver(spark, messages), "event_id", "transaction_id"
    ) == [("a", 1), ("b", 2)]


def test_batches_do_not_affect_each_other(spark):
    messages = make_messages([payload(1)]) + make_messages([payload(1)], 1, batch_id=1)
    messages += make_messages([payload(2, ts_at(days=9))], 2, batch_id=2)
    assert collect_column(messages_to_silver(spark, messages), "transaction_id") == [
        1,
        1,
        2,
    ]


def test_silver_and_outcomes_match_row_by_row_reference(spark):
    validated_df = validate_messages(
        make_message_df(spark, generate_edge_case_messages(Random(5), 500)).repartition(
            7
        )
    )
    events = sorted(
        collect_dicts(get_valid_events(validated_df)),
        key=itemgetter(*schemas.ARRIVAL_ORDER),
    )
    expected, seen_keys = [], set()
    for event in events:
        batch_id, outcome = event["batch_id"], "silver"
        max_event_ts = max(
            other["event_ts"] for other in events if other["batch_id"] == batch_id
        )
        if max_event_ts - event["event_ts"] > timedelta(minutes=10):
            outcome = "late"
        for key_type in ("event", "transaction"):
            dedup_key = (batch_id, key_type, event[f"{key_type}_id"])
            if outcome == "silver" and dedup_key in seen_keys:
                outcome = f"duplicate_{key_type}"
            elif outcome == "silver":
                seen_keys.add(dedup_key)
        expected.append((event["kafka_partition"], event["kafka_offset"], outcome))

    assert len({outcome for *_, outcome in expected}) == 4
    outcomes_df = classify_message_outcomes(
        get_valid_events(validated_df), get_invalid_messages(validated_df)
    )
    actual = collect_tuples(
        outcomes_df.filter("fate != 'quarantined'"), *schemas.POSITION_COLUMNS, "fate"
    )
    assert actual == sorted(expected)
    expected_positions = sorted(row[:2] for row in expected if row[2] == "silver")
    assert (
        collect_tuples(
            to_silver(get_valid_events(validated_df)), *schemas.POSITION_COLUMNS
        )
        == expected_positions
    )


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    event_times = [BASE_TIME, ts_at(59.999999), ts_at(60)]
    silver_df = make_silver_df(
        spark, [make_silver_row(n, event_ts) for n, event_ts in enumerate(event_times)]
    )
    columns = ("window_start", "window_end", "transaction_count")
    assert collect_tuples(to_gold(silver_df), *columns) == [
        (BASE_TIME, ts_at(60), 2),
        (ts_at(60), ts_at(120), 1),
    ]
    assert collect_tuples(to_gold(silver_df, timedelta(hours=1)), *columns) == [
        (BASE_TIME, ts_at(hours=1), 3)
    ]


def test_snapshot_covers_only_latest_batch(spark):
    rows = [
        make_silver_row(1, amount=99.0),
        make_silver_row(2, batch_id=4),
        make_silver_row(3, batch_id=4),
    ]
    assert collect_tuples(
        get_latest_totals(compute_batch_totals(make_silver_df(spark, rows)))
    ) == [(2, 19, 9.5, 1, BASE_TIME)]


def test_gold_report_uses_mean_of_means_and_silver_report_uses_true_mean(spark):
    payments = [(BASE_TIME, 10.0), (BASE_TIME, 20.0), (ts_at(60), 60.0)]
    rows = [
        make_silver_row(n, event_ts, amount=amount)
        for n, (event_ts, amount) in enumerate(payments)
    ]
    silver_df = make_silver_df(spark, rows)
    assert (
        reports.gold_top_customers(to_gold(silver_df)).first()["avg_txn_value"] == 37.5
    )
    assert (
        reports.silver_top_customers(silver_df).first()["avg_transaction_value"] == 30
    )


def test_top_customers_rank_nan_first_and_break_ties_by_customer_id(spark):
    payments = [
        (5, 0.1),
        (5, 0.2),
        (4, 0.3),
        (9, float("nan")),
        (8, float("inf")),
        (1, 0.01),
    ]
    rows = [
        make_silver_row(n, customer_id=customer_id, amount=amount)
        for n, (customer_id, amount) in enumerate(payments)
    ]
    silver_df = make_silver_df(spark, rows)
    report_dfs = reports.silver_top_customers(silver_df, 4), reports.gold_top_customers(
        to_gold(silver_df), 4
    )
    assert [[row.customer_id for row in df.collect()] for df in report_dfs] == [
        [9, 8, 4, 5]
    ] * 2
