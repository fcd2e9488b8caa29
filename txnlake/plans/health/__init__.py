"""Health checks for the topic, its consumers and the lake job."""

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators import lake_health, letters, offsets, senders, topic_health
from txnlake.operators.quality import get_valid_events
from txnlake.plans.replay import read_validated_messages, topic_messages
from txnlake.sources.dataset import Dataset


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offsets missing from the topic, which the lake job silently skips."""
    return topic_health.find_offset_gaps(Dataset(spark, data_dir).messages())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag per consumer group and partition."""
    dataset = Dataset(spark, data_dir)
    return offsets.compute_consumer_lag(dataset.messages(), dataset.offset_commits())


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load and the hottest key for each partition."""
    return topic_health.compute_partition_load(Dataset(spark, data_dir).messages())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that account for roughly 1% or more of the traffic."""
    return topic_health.find_hot_keys(Dataset(spark, data_dir).messages())


def scattered_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose payments span multiple keys or partitions, which breaks ordering."""
    return senders.find_mispartitioned_customers(
        get_valid_events(read_validated_messages(spark, data_dir))
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that producers send, including those the lake ignores."""
    return topic_health.profile_field_usage(topic_messages(spark, data_dir))


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dead letters by day and error class."""
    return letters.summarize_dead_letters(
        letters.parse_dead_letters(Dataset(spark, data_dir).dead_letters())
    )


def silver_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event-to-Silver latency by day."""
    delays = lake_health.compute_processing_delays(Dataset(spark, data_dir).silver())
    return lake_health.compute_freshness(delays)


def daily_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily quarantine rate and flag spikes."""
    dataset = Dataset(spark, data_dir)
    return lake_health.compute_reject_rates(dataset.silver(), dataset.quarantine())
