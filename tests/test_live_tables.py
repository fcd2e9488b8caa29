"""Stateful streams converge to the same tables regardless of ordering, batching and failures."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    BASE_TIME,
    ts_at,
    make_message,
    make_message_df,
    make_messages,
    payload,
    collect_tuples,
)
from tests.comparison import assert_matches_reference_sql, assert_dataframes_equal
from tests.odd_tables import generate_edge_case_tables
from txnlake.operators.risk import detect_overspending, compute_spending_baselines
from txnlake.operators.summaries import CustomerTotals, Sessions, SlidingRevenue
from txnlake.plans import streams
from txnlake.plans.history import read_stored_payments
from txnlake.sources.topics import FolderTopic
from txnlake.streaming.closed_windows import ClosedWindowAggregator
from txnlake.streaming.correction_job import CorrectionTracker
from txnlake.streaming.live_tables import LiveScores, LiveSummary
from txnlake.streaming.monitors import AudienceMonitor, RejectMonitor
from txnlake.streaming.runner import UNTIL_CAUGHT_UP
from txnlake.streaming.unique_events import EventDeduplicator


def deliver_random_batches(spark, base_dir):
    """Publish the edge-case messages in three random batches, yielding the topic after each."""
    topic = FolderTopic(f"{base_dir}/topic")
    messages = generate_edge_case_tables()["topic_messages"]
    Random(0).shuffle(messages)
    for batch_index in range(3):
        topic.archive(make_message_df(spark, messages[batch_index::3]))
        yield topic


def test_deduplicated_tables_match_batch_results_after_failure(
    spark, odd_data, tmp_path
):
    baselines_df = compute_spending_baselines(read_stored_payments(spark, odd_data))
    totals = LiveSummary(spark, f"{tmp_path}/totals", CustomerTotals())
    live_tables = {
        "stream_sliding_revenue": LiveSummary(
            spark, f"{tmp_path}/sliding", SlidingRevenue()
        ),
        "stream_customer_sessions": LiveSummary(
            spark, f"{tmp_path}/sessions", Sessions()
        ),
        "stream_spend_alerts": LiveScores(
            spark,
            f"{tmp_path}/alerts",
            lambda df: detect_overspending(df, baselines_df),
        ),
    }
    deduplicator = EventDeduplicator(spark, str(tmp_path))
    had_retractions = []

    def run_stream(topic, last_listener) -> None:
        listeners = [totals, *live_tables.values(), last_listener]
        deduplicator.start(
            topic, *listeners, trigger=UNTIL_CAUGHT_UP
        ).awaitTermination()

    for batch_index, topic in enumerate(deliver_random_batches(spark, tmp_path)):
        if batch_index == 1:
            with pytest.raises(StreamingQueryException):
                run_stream(topic, lambda changes: 1 / 0)
        run_stream(
            topic, lambda changes: had_retractions.append(changes.withdrawn is not None)
        )

    assert had_retractions == [False, True, True]
    deduplicated_df = deduplicator.read()
    assert_matches_reference_sql(
        deduplicated_df.drop("kafka_ingest_ts"), "stream_dedup_events", odd_data
    )
    assert_dataframes_equal(
        totals.table.read(), CustomerTotals().summarize(deduplicated_df)
    )
    for name, live_table in live_tables.items():
        assert_matches_reference_sql(live_table.table.read(), name, odd_data)


def test_monitors_match_reference_results(spark, odd_data, tmp_path):
    rejects = RejectMonitor(spark, f"{tmp_path}/rejects")
    audience = AudienceMonitor(spark, f"{tmp_path}/audience")
    corrections = CorrectionTracker(spark, f"{tmp_path}/corrections")
    for topic in deliver_random_batches(spark, tmp_path):
        queries = [
            monitor.start(topic, UNTIL_CAUGHT_UP)
            for monitor in (rejects, audience, corrections)
        ]
        for query in queries:
            query.awaitTermination()

    assert_matches_reference_sql(
        rejects.minutes.read(), "stream_reject_alerts", odd_data
    )
    assert_matches_reference_sql(
        corrections.matches.read(), "stream_correction_match", odd_data
    )
    assert_dataframes_equal(
        audience.windows.read(), streams.stream_approx_customers(spark, odd_data)
    )


def test_alert_is_retracted_when_reject_rate_recovers(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    monitor = RejectMonitor(spark, str(tmp_path))
    spike_batch = make_messages(["junk"] * 6 + [payload()] * 14)
    valid_batch = make_messages([payload()] * 4, 20)
    for messages, expected_alerts in (
        (spike_batch, [(BASE_TIME, 0.3)]),
        (valid_batch, []),
    ):
        topic.archive(make_message_df(spark, messages))
        monitor.start(topic, UNTIL_CAUGHT_UP).awaitTermination()
        assert (
            collect_tuples(monitor.alerts.read(), "minute", "reject_rate")
            == expected_alerts
        )


def test_late_event_merges_two_sessions(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    sessions = LiveSummary(spark, f"{tmp_path}/sessions", Sessions())
    separate_case = make_messages([payload(1, BASE_TIME), payload(2, ts_at(600))]), [
        (BASE_TIME, 1),
        (ts_at(600), 1),
    ]
    merged_case = make_messages([payload(3, ts_at(300))], 2), [(BASE_TIME, 3)]
    for messages, expected in (separate_case, merged_case):
        topic.archive(make_message_df(spark, messages))
        deduplicator = EventDeduplicator(spark, str(tmp_path))
        deduplicator.start(topic, sessions, trigger=UNTIL_CAUGHT_UP).awaitTermination()
        assert (
            collect_tuples(sessions.table.read(), "first_ts", "transactions")
            == expected
        )


def test_window_stays_open_across_restarts_and_closes_once(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    aggregator = ClosedWindowAggregator(spark, f"{tmp_path}/windows")

    def process_events(*event_seconds: float) -> list[tuple]:
        """Ingest events at BASE_TIME + 1h; return closed windows as (minutes from BASE_TIME, count)."""
        metadata = {"kafka_ingest_ts": ts_at(hours=1)}
        messages = [
            make_message(payload(n, ts_at(n)), n, **metadata) for n in event_seconds
        ]
        topic.archive(make_message_df(spark, messages))
        deduplicator = EventDeduplicator(spark, str(tmp_path))
        deduplicator.start(
            topic, aggregator, trigger=UNTIL_CAUGHT_UP
        ).awaitTermination()
        aggregator.start(UNTIL_CAUGHT_UP).awaitTermination()
        rows = collect_tuples(
            aggregator.closed.read(), "window_start", "transaction_count"
        )
        return [
            ((start - BASE_TIME) // timedelta(minutes=1), count)
            for start, count in rows
        ]

    assert process_events(0, 659, 10**7) == []
    assert process_events(1, 0, 660) == [(0, 2)]
    assert process_events(2, 1260) == [(0, 2), (10, 1)]
    assert aggregator.closed.read().agg(F.sum("total_revenue")).first()[0] == 28.5
