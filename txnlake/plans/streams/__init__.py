"""Plans that run each stateful streaming job until it has caught up with the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.operators.risk import detect_overspending, compute_spending_baselines
from txnlake.operators.summaries import (
    CustomerTotals,
    Sessions,
    SlidingRevenue,
    Summary,
)
from txnlake.plans.history import read_stored_payments
from txnlake.plans.replay import (
    INTERRUPTION_TIME,
    run_until_caught_up,
    run_unique_events_stream,
    new_lake,
    topic_messages,
)
from txnlake.sources.dataset import Dataset
from txnlake.sources.topics import FolderTopic
from txnlake.sources.workspace import new_run_path, materialize
from txnlake.streaming.closed_windows import ClosedWindowAggregator
from txnlake.streaming.correction_job import CorrectionTracker
from txnlake.streaming.gold_tables import CumulativeSnapshot
from txnlake.streaming.lake_writer import LakeWriter
from txnlake.streaming.live_tables import LiveScores, LiveSummary
from txnlake.streaming.monitors import AudienceMonitor, RejectMonitor
from txnlake.streaming.runner import UNTIL_CAUGHT_UP
from txnlake.streaming.unique_events import EventDeduplicator


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid events across the whole stream, however late the duplicates arrive."""
    return run_unique_events_stream(spark, data_dir).read().drop("kafka_ingest_ts")


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final per-customer totals for one-minute windows closed by a ten-minute watermark."""
    aggregator = ClosedWindowAggregator(spark, new_run_path(spark, "windows"))
    run_unique_events_stream(spark, data_dir, aggregator)
    aggregator.start(UNTIL_CAUGHT_UP).awaitTermination()
    return aggregator.closed.read().drop("window_date")


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue per merchant over five-minute windows that slide every minute."""
    return _run_streaming_summary(spark, data_dir, SlidingRevenue())


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's payments, splitting on gaps of more than five minutes."""
    return _run_streaming_summary(spark, data_dir, Sessions())


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per customer, stopping and resuming the job midstream."""
    messages = topic_messages(spark, data_dir)
    run_path = new_run_path(spark, "totals")
    topic = FolderTopic(f"{run_path}/topic")
    is_before_interruption = F.col("kafka_ingest_ts") < INTERRUPTION_TIME
    for condition in (is_before_interruption, ~is_before_interruption):
        topic.archive(messages.filter(condition))
        totals = LiveSummary(spark, f"{run_path}/totals", CustomerTotals())
        EventDeduplicator(spark, run_path).start(
            topic, totals, trigger=UNTIL_CAUGHT_UP
        ).awaitTermination()
    return totals.table.read().select(
        "customer_id",
        "transactions",
        "revenue",
        (F.col("revenue") / F.col("transactions")).alias("avg_transaction_value"),
        F.col("last.event_ts").alias("last_event_ts"),
        F.col("last.amount").alias("last_amount"),
    )


def stream_spend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on streamed payments that exceed four times the customer's historical average."""
    baselines = materialize(
        compute_spending_baselines(read_stored_payments(spark, data_dir))
    )
    alerts = LiveScores(
        spark,
        new_run_path(spark, "alerts"),
        lambda events: detect_overspending(events, baselines),
    )
    run_unique_events_stream(spark, data_dir, alerts)
    return alerts.table.read()


def stream_cumulative_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative totals after each batch."""
    topic = Dataset(spark, data_dir).topic()
    lake = new_lake(spark)
    snapshot = CumulativeSnapshot(lake)
    run_until_caught_up(topic, LakeWriter(lake, layers=["gold"]), follow_ups=[snapshot])
    return snapshot.history.read()


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute reject rate and alert on spikes."""
    monitor = RejectMonitor(spark, new_run_path(spark, "rejects"))
    monitor.start(Dataset(spark, data_dir).topic(), UNTIL_CAUGHT_UP).awaitTermination()
    return monitor.minutes.read()


def stream_approx_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct paying customers per ten-minute window."""
    monitor = AudienceMonitor(spark, new_run_path(spark, "audience"))
    monitor.start(Dataset(spark, data_dir).topic(), UNTIL_CAUGHT_UP).awaitTermination()
    return monitor.windows.read()


def stream_correction_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each invalid message to a valid correction within ten minutes, if one exists."""
    tracker = CorrectionTracker(spark, new_run_path(spark, "corrections"))
    tracker.start(Dataset(spark, data_dir).topic(), UNTIL_CAUGHT_UP).awaitTermination()
    return tracker.matches.read()


def _run_streaming_summary(
    spark: SparkSession, data_dir: str, summary: Summary
) -> DataFrame:
    live_summary = LiveSummary(spark, new_run_path(spark, "summary"), summary)
    run_unique_events_stream(spark, data_dir, live_summary)
    return live_summary.table.read()
