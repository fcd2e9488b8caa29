"""Tests for boundary conditions and extreme values in payment analytics."""

import pytest

from tests.builders import (
    BASE_TIME,
    ts_at,
    make_df,
    make_message_df,
    make_messages,
    make_silver_df,
    make_silver_row,
    collect_tuples,
)
from tests.comparison import assert_matches_reference_sql
from txnlake import schemas
from txnlake.operators import networks, offsets, risk, senders
from txnlake.sources.dataset import Dataset


def test_velocity_window_is_inclusive_and_stays_exact_after_large_amount_expires(spark):
    payments = [
        (BASE_TIME, 1e18),
        (ts_at(600), 1.0),
        (ts_at(600.000001), 0.25),
        (ts_at(600.000001), 0.5),
    ]
    rows = [
        make_silver_row(n, event_ts, amount=amount)
        for n, (event_ts, amount) in enumerate(payments)
    ]
    result = risk.compute_velocity(make_silver_df(spark, rows))
    assert collect_tuples(
        result, "transaction_id", "count_10m", "amount_10m", "count_24h"
    ) == [
        (0, 1, 1e18, 1),
        (1, 2, 1e18, 2),
        (2, 3, 1.75, 4),
        (3, 3, 1.75, 4),
    ]


def test_detects_consecutive_double_charges_up_to_max_gap(spark):
    timestamps = [BASE_TIME, BASE_TIME, ts_at(60), ts_at(120.000001)]
    rows = [make_silver_row(n, event_ts) for n, event_ts in enumerate(timestamps)]
    rows += [
        make_silver_row(8, currency="eur"),
        make_silver_row(9, merchant=""),
        make_silver_row(10, merchant=""),
    ]
    result = risk.find_double_charges(make_silver_df(spark, rows))
    columns = ("transaction_id", "previous_transaction_id", "gap_microseconds")
    assert collect_tuples(result, *columns) == [(1, 0, 0), (2, 1, 60_000_000)]


@pytest.mark.parametrize("usual, flagged", [(7, []), (8, [(5.1,)])])
def test_outliers_require_ten_payments_and_minimum_deviation(spark, usual, flagged):
    amounts = [5.0] * usual + [5.0000005, 5.1]
    rows = [make_silver_row(n, amount=amount) for n, amount in enumerate(amounts)]
    assert (
        collect_tuples(risk.find_amount_outliers(make_silver_df(spark, rows)), "amount")
        == flagged
    )


def test_risk_propagation_matches_reference_sql_above_merchant_broadcast_limit(
    spark, odd_data
):
    dataset = Dataset(spark, odd_data)
    rates = networks.compute_dispute_rates(dataset.silver(), dataset.dispute_labels())
    risks = networks.propagate_risk(
        rates, networks.get_customer_merchant_pairs(dataset.silver()), merchant_bound=1
    )
    assert_matches_reference_sql(risks, "dispute_risk_spread", odd_data)


def test_computes_consumer_lag_for_thousands_of_groups(spark):
    commits = [(f"group-{n:04}", 0, n % 12, BASE_TIME) for n in range(2500)]
    messages = make_message_df(spark, make_messages([None] * 10))
    lag = offsets.compute_consumer_lag(
        messages, make_df(spark, commits, schemas.OFFSET_COMMIT), block_bits=2
    )
    expected = [(group, max(0, 10 - offset)) for group, _, offset, _ in commits]
    assert collect_tuples(lag, "group_name", "unread_messages") == expected


def test_merchant_variants_differ_only_in_case_whitespace_or_unicode_form(spark):
    canonical = "Café Blue"
    variants = ["CAFÉ BLUE", " Café  Blue\t", "Cafe\N{COMBINING ACUTE ACCENT} Blue"]
    merchants = [canonical, canonical, *variants, "Cafe Blue", "", None]
    rows = [
        make_silver_row(n, merchant=merchant) for n, merchant in enumerate(merchants)
    ]
    result = senders.merchant_spellings(make_silver_df(spark, rows))
    expected = [(name, canonical, 4) for name in (canonical, *variants)] + [
        ("Cafe Blue", "Cafe Blue", 1)
    ]
    assert collect_tuples(result, "merchant", "usual_spelling", "spellings") == sorted(
        expected
    )
