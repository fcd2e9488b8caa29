"""Message outcome audits and cross-layer reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from txnlake import schemas
from txnlake.operators import fates, networks, reconcile, senders
from txnlake.operators.letters import parse_dead_letters
from txnlake.operators.quality import (
    fill_defaults,
    get_invalid_messages,
    get_valid_events,
)
from txnlake.operators.stored import deduplicate_silver
from txnlake.plans.replay import (
    read_validated_messages,
    stage_topic_events,
    topic_messages,
)
from txnlake.sources.dataset import Dataset
from txnlake.sources.workspace import materialize


def message_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message as written to Silver, quarantined, late or duplicate."""
    columns = ("event_id", "transaction_id", "event_ts", "batch_id", "failure_reason")
    validated = fill_defaults(read_validated_messages(spark, data_dir))
    validated = materialize(validated.select(*columns, *schemas.ARRIVAL_ORDER))
    return fates.classify_message_outcomes(
        validated.filter("failure_reason IS NULL"), get_invalid_messages(validated)
    )


def validator_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the lake's validation results against the validator's."""
    return fates.compare_validation_outcomes(topic_messages(spark, data_dir))


def clock_skew_evictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches where a future-dated event caused on-time payments to be dropped as late."""
    columns = ("batch_id", "event_ts", "kafka_ingest_ts", "amount")
    return fates.find_clock_skew_drops(stage_topic_events(spark, data_dir, columns))


def lateness_bound_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what lateness thresholds from one minute to one day would drop, to guide tuning."""
    columns = ("batch_id", "event_ts", "transaction_id", "amount")
    return fates.sweep_lateness_thresholds(stage_topic_events(spark, data_dir, columns))


def trigger_interval_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments that other trigger intervals would double-count or drop, to guide tuning."""
    columns = (
        "event_id",
        "transaction_id",
        "amount",
        "event_ts",
        *schemas.ARRIVAL_ORDER,
    )
    return fates.sweep_trigger_intervals(stage_topic_events(spark, data_dir, columns))


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs resent with conflicting payloads. The lake keeps only the first version."""
    return senders.find_conflicting_resends(
        get_valid_events(read_validated_messages(spark, data_dir))
    )


def cross_batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions duplicated across Silver batches and the resulting overstated revenue."""
    columns = (
        "transaction_id",
        "event_id",
        "amount",
        "batch_id",
        *schemas.POSITION_COLUMNS,
    )
    messages = deduplicate_silver(Dataset(spark, data_dir).silver())
    return reconcile.find_cross_batch_duplicates(materialize(messages.select(*columns)))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate transactions that are transitively linked by shared IDs."""
    return networks.find_duplicate_clusters(Dataset(spark, data_dir).silver())


def gold_silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily totals between Gold and Silver."""
    dataset = Dataset(spark, data_dir)
    return reconcile.reconcile_daily_totals(dataset.silver(), dataset.gold())


def troubled_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that were written more than once, or to only one of Silver and Gold."""
    dataset = Dataset(spark, data_dir)
    return reconcile.find_inconsistent_batches(dataset.silver(), dataset.gold())


def reject_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rejected messages that are in Quarantine or the dead-letter topic, but not both."""
    dataset = Dataset(spark, data_dir)
    return reconcile.find_unmatched_rejects(
        dataset.quarantine(), parse_dead_letters(dataset.dead_letters())
    )


def quarantine_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quarantined transactions that were never resent as a valid message."""
    dataset = Dataset(spark, data_dir)
    return reconcile.find_unresolved_transactions(
        dataset.quarantine(), dataset.silver()
    )


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of transaction IDs missing from both Silver and Quarantine."""
    dataset = Dataset(spark, data_dir)
    return reconcile.find_missing_transaction_ids(
        dataset.silver(), dataset.quarantine()
    )
