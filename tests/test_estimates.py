"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_column, collect_dicts, collect_tuples
from txnlake.operators import customers, revenue, topic_health
from txnlake.plans import analytics, health, streams
from txnlake.plans.history import read_stored_payments
from txnlake.plans.replay import stage_topic_events
from txnlake.sources.dataset import Dataset


@pytest.fixture(params=["medium_data", "odd_data"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_hot_keys(actual_rows: list[dict], keys: list[bytes]) -> None:
    counts = Counter(key.decode(errors="replace") for key in keys)
    total = len(keys)
    estimates = {row["message_key"]: row["estimated_messages"] for row in actual_rows}
    assert {row["keyed_messages"] for row in actual_rows} == {total}
    assert {key for key, count in counts.items() if count >= total / 100} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert counts[key] >= total / 200
        assert abs(estimate - counts[key]) <= total / 400


def assert_quantiles(actual_rows: list[dict], payments_df) -> None:
    groups = defaultdict(list)
    for merchant, currency, amount in collect_tuples(
        payments_df, "merchant", "currency", "amount"
    ):
        groups[merchant, currency].append(amount)
    assert len(actual_rows) == len(groups)
    for row in actual_rows:
        amounts = groups[row["merchant"], row["currency"]]
        size = len(amounts)
        rank_tolerance = len(amounts) / 1000 + 1
        exact_stats = (row["transactions"], row["min_amount"], row["max_amount"])
        assert exact_stats == (size, amounts[0], amounts[-1])
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}"]
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= size * percentile / 100
                <= max_rank + rank_tolerance
            )


def test_active_customers(spark, tables):
    activity = collect_tuples(
        Dataset(spark, tables).silver(), "event_date", "customer_id"
    )
    result = collect_dicts(analytics.approx_active_customers(spark, tables))
    rows_per_day = Counter(day for day, _ in activity)
    assert {row["event_date"]: row["silver_rows"] for row in result} == rows_per_day
    for row in result:
        for days in (1, 7, 28):
            active_ids = {
                customer_id
                for day, customer_id in activity
                if 0 <= (row["event_date"] - day).days < days
            }
            assert row[f"customers_{days}d"] == approx_count(len(active_ids))


def test_sketches_stay_small_and_ignore_duplicates_at_high_cardinality(spark):
    activity_df = spark.range(600_000).selectExpr(
        "date_from_unix_date(int(id % 2)) AS event_date", "id AS customer_id"
    )
    inputs = activity_df, activity_df.union(activity_df).repartition(5)
    sketches_df, duplicated_sketches_df = (
        customers.build_daily_sketches(df) for df in inputs
    )
    assert sketches_df.agg(F.max(F.length("customers"))).first()[0] < 300_000

    columns = ("event_date", "customers_1d", "customers_7d")
    estimates = collect_tuples(
        customers.estimate_active_customers(sketches_df), *columns
    )
    assert estimates == collect_tuples(
        customers.estimate_active_customers(duplicated_sketches_df), *columns
    )
    assert estimates[1][1:] == (approx_count(300_000), approx_count(600_000))


def test_amount_quantiles(spark, tables):
    result_df = analytics.approx_amount_quantiles(spark, tables)
    assert_quantiles(collect_dicts(result_df), read_stored_payments(spark, tables))


def test_amount_quantiles_of_a_large_group(spark):
    payments_df = spark.range(120_000).selectExpr(
        "'Shop' AS merchant",
        "'EUR' AS currency",
        "exp(pmod(hash(id), 90001) / 1e4) AS amount",
    )
    assert_quantiles(
        collect_dicts(revenue.estimate_amount_quantiles(payments_df)), payments_df
    )


def test_hot_keys(spark, tables):
    keys = collect_column(
        Dataset(spark, tables).messages().dropna(subset="kafka_key"), "kafka_key"
    )
    assert_hot_keys(collect_dicts(health.approx_hot_keys(spark, tables)), keys)


def test_hot_keys_near_thresholds_with_many_rare_keys(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 ELSE id END"
    messages_df = spark.range(200_000).selectExpr(
        f"binary(string({key_expr})) AS kafka_key"
    )
    assert_hot_keys(
        collect_dicts(topic_health.find_hot_keys(messages_df)),
        collect_column(messages_df, "kafka_key"),
    )


def test_streaming_distinct_customers_per_window(spark, tables):
    windows = defaultdict(list)
    for event_ts, customer_id in collect_tuples(
        stage_topic_events(spark, tables, ["event_ts", "customer_id"])
    ):
        windows[
            event_ts.replace(minute=event_ts.minute // 10 * 10, second=0, microsecond=0)
        ].append(customer_id)
    expected = [
        (start, len(ids), approx_count(len(set(ids)))) for start, ids in windows.items()
    ]
    assert collect_tuples(streams.stream_approx_customers(spark, tables)) == expected
