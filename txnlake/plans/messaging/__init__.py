"""Plans for the publisher, the validator and the dead-letter queue (DLQ)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.functions.payloads import decode_utf8
from txnlake.jobs.publishing import (
    DeadLetterRedriver,
    backfill_dead_letters,
    publish_outbox,
    with_redrive_metadata,
)
from txnlake.operators.ingest import decode_envelope, parse_payload
from txnlake.operators.letters import (
    SOURCE_POSITION_COLUMNS,
    parse_dead_letters,
    encode_dead_letters,
)
from txnlake.operators.offsets import get_group_offsets
from txnlake.operators.refine import SilverRules
from txnlake.operators.reports import silver_per_minute
from txnlake.operators.validation import accepted, get_rejected_messages, validate
from txnlake.plans.replay import run_until_caught_up, new_lake, topic_messages
from txnlake.sources.dataset import Dataset
from txnlake.sources.topics import FolderTopic, StartPosition
from txnlake.sources.workspace import new_run_path
from txnlake.streaming.lake_writer import LakeWriter
from txnlake.streaming.runner import UNTIL_CAUGHT_UP
from txnlake.streaming.validator_job import Validator

# Payments enqueued with the same timestamp get arbitrary offsets, so break ties on payload fields.
_QUEUE_ORDER = (
    "kafka_ingest_ts",
    "transaction_id",
    "customer_id",
    "event_ts",
    "amount",
    *schemas.POSITION_COLUMNS,
)


def publish_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox, then read the messages back and parse them as a consumer would."""
    messages = decode_envelope(_publish_outbox(spark, data_dir).read(spark))
    return parse_payload(messages).select(
        F.col("kafka_key").alias("message_key"),
        F.col("raw_value").alias("message_value"),
        *schemas.EVENT.names,
    )


def publish_to_minute_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox, stream it into a lake and report Silver's latest per-minute metrics."""
    lake = new_lake(spark)
    writer = LakeWriter(lake, SilverRules(arrival_order=_QUEUE_ORDER))
    run_until_caught_up(_publish_outbox(spark, data_dir), writer)
    return silver_per_minute(lake.silver.read())


def validator_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation error for each message, or null if it is valid."""
    return validate(topic_messages(spark, data_dir)).select(
        *schemas.POSITION_COLUMNS, "error"
    )


def accepted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that pass the validator, with both their coerced and raw IDs and amount."""
    return accepted(validate(topic_messages(spark, data_dir)))


def dead_letter_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rejected messages to the DLQ, then read back and return the dead letters."""
    dlq_topic = _create_topic(spark, "transactions.dlq")
    dlq_topic.publish(
        encode_dead_letters(
            get_rejected_messages(validate(topic_messages(spark, data_dir)))
        )
    )
    return _read_dead_letters(spark, dlq_topic)


def dead_letter_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing dead letters from the stored Bronze layer, then read them back."""
    dataset = Dataset(spark, data_dir)
    dlq_topic = _create_topic(spark, "transactions.dlq")
    backfill_dead_letters(
        dataset.envelopes(), dlq_topic, sent_elsewhere=dataset.dead_letters()
    )
    return _read_dead_letters(spark, dlq_topic)


def validator_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validator over the whole topic, and return valid, invalid and dead-letter counts."""
    validator = _create_validator(spark)
    topic = Dataset(spark, data_dir).topic()
    validator.start(topic, UNTIL_CAUGHT_UP, StartPosition.EARLIEST).awaitTermination()
    dead_letter_count = validator.dead_letters.read(spark).agg(F.count("*")).scalar()
    return validator.totals().withColumn("letters_sent", dead_letter_count)


def validator_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the validator from its group's committed offsets and report progress per partition."""
    validator = _create_validator(spark)
    dataset = Dataset(spark, data_dir)
    commits = dataset.offset_commits()
    validator.start(
        dataset.topic(), UNTIL_CAUGHT_UP, resume_from=commits
    ).awaitTermination()

    partitions = dataset.messages().select("kafka_partition").distinct()
    return (
        partitions.join(
            get_group_offsets(commits, validator.group), "kafka_partition", "left"
        )
        .join(validator.progress(), "kafka_partition", "left")
        .select(
            "kafka_partition",
            F.col("committed_offset").alias("resumed_from"),
            F.zeroifnull("valid_count").alias("valid_count"),
            F.zeroifnull("invalid_count").alias("invalid_count"),
            "next_offset",
        )
    )


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive dead-lettered events to a retry topic and return that topic's messages."""
    dead_letters = Dataset(spark, data_dir).dead_letters()
    retry_topic = _create_topic(spark, "transactions.retry")
    DeadLetterRedriver(spark, retry_topic, new_run_path(spark, "redrive")).run(
        dead_letters
    )
    return with_redrive_metadata(retry_topic.read(spark, headers=True)).select(
        *SOURCE_POSITION_COLUMNS,
        decode_utf8("kafka_key").alias("message_key"),
        decode_utf8("kafka_value").alias("message_value"),
        "error",
        "letters",
    )


def _read_dead_letters(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    return parse_dead_letters(topic.read(spark)).select(
        *SOURCE_POSITION_COLUMNS,
        decode_utf8("kafka_key").alias("kafka_key"),
        "error",
        "raw",
        "payload",
    )


def _create_topic(spark: SparkSession, name: str) -> FolderTopic:
    return FolderTopic(new_run_path(spark, name), name).create(spark)


def _create_validator(spark: SparkSession) -> Validator:
    return Validator(
        spark,
        _create_topic(spark, "transactions.dlq"),
        new_run_path(spark, "validator"),
    )


def _publish_outbox(spark: SparkSession, data_dir: str) -> FolderTopic:
    topic = _create_topic(spark, "transactions")
    publish_outbox(Dataset(spark, data_dir).outbox(), topic)
    return topic
