"""Jobs that publish the outbox and backfill or redrive dead letters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.operators.ingest import encode_messages
from txnlake.operators.letters import (
    SOURCE_POSITION_COLUMNS,
    deduplicate_dead_letters,
    has_object_payload,
    parse_dead_letters,
    encode_dead_letters,
)
from txnlake.operators.stored import deduplicate_bronze
from txnlake.operators.validation import (
    get_rejected_messages,
    validate,
    drop_accepted_payloads,
)
from txnlake.scaling.frames import run_concurrently, spread
from txnlake.scaling.keys import without_keys_in
from txnlake.schemas import BOOLEAN, INT, LONG, STRING
from txnlake.sources.layer import Layer
from txnlake.sources.topics import Topic
from txnlake.sources.workspace import materialize

_SENT_SCHEMA = schemas.schema(
    source_partition=INT, source_offset=LONG, error=STRING, letters=LONG
)
_PARKED_SCHEMA = schemas.schema(schemas.MESSAGE, readable=BOOLEAN)


def publish_outbox(outbox: DataFrame, topic: Topic, label: str | None = None) -> None:
    """Publish each pending payment once. A folder topic ignores reruns with the same label."""
    topic.publish(encode_messages(outbox), label)


def backfill_dead_letters(
    bronze: DataFrame, dead_letter_topic: Topic, sent_elsewhere: DataFrame | None = None
) -> int:
    """Validate Bronze and publish a dead letter for each rejected message without a parseable one.

    This covers periods when the validator was not running. Existing dead letters are read from
    ``dead_letter_topic``, which makes the job idempotent, and from ``sent_elsewhere``, such as an
    export of dead letters that the topic no longer retains. Returns the number published.
    """
    dead_letters = dead_letter_topic.read(bronze.sparkSession).select("kafka_value")
    if sent_elsewhere is not None:
        dead_letters = dead_letters.union(sent_elsewhere.select("kafka_value"))
    published_positions = (
        parse_dead_letters(dead_letters)
        .filter("readable")
        .select(*SOURCE_POSITION_COLUMNS)
        .toDF(*schemas.POSITION_COLUMNS)
    )

    ingest_attempts = bronze.select(
        *schemas.POSITION_COLUMNS,
        "bronze_ingest_ts",
        F.col("kafka_key").cast("binary"),
        F.col("raw_value").cast("binary").alias("kafka_value"),
    )
    rejected = get_rejected_messages(
        deduplicate_bronze(drop_accepted_payloads(validate(spread(ingest_attempts))))
    )
    new_dead_letters = materialize(
        encode_dead_letters(
            without_keys_in(rejected, published_positions, schemas.POSITION_COLUMNS)
        )
    )
    dead_letter_topic.publish(new_dead_letters)
    return new_dead_letters.count()


def with_redrive_metadata(retry_messages: DataFrame) -> DataFrame:
    """Add source position, error and dead letter count from :class:`DeadLetterRedriver` headers."""
    headers = F.col("kafka_headers")
    return retry_messages.withColumns(
        {field.name: headers[field.name].cast(field.dataType) for field in _SENT_SCHEMA}
    )


class DeadLetterRedriver:
    """Republishes dead-lettered events to ``retry_topic``.

    Redriven source messages are recorded in ``sent`` under ``folder`` so that later runs skip
    them. Dead letters that are unparseable or have no JSON object payload are parked in
    ``set_aside`` for manual review.
    """

    def __init__(self, spark: SparkSession, retry_topic: Topic, folder: str):
        self.spark = spark
        self.retry_topic = retry_topic
        self.sent = Layer(spark, f"{folder}/sent", _SENT_SCHEMA)
        self.set_aside = Layer(spark, f"{folder}/set_aside", _PARKED_SCHEMA)

    def run(self, dead_letters: DataFrame) -> DataFrame:
        """Publish and return one retry message for each source message not yet redriven."""
        parsed = parse_dead_letters(dead_letters)
        header_values = [F.col(name).cast("string") for name in _SENT_SCHEMA.names]
        events = deduplicate_dead_letters(
            parsed, "kafka_key", "error", "payload", "payload_type"
        )
        retry_messages = materialize(
            without_keys_in(
                events.filter(has_object_payload()),
                self.sent.read(),
                SOURCE_POSITION_COLUMNS,
            )
            .withColumn("kafka_value", F.col("payload").cast("binary"))
            .withColumn("kafka_ingest_ts", F.current_timestamp())
            .withColumn(
                "kafka_headers",
                F.map_from_arrays(F.lit(_SENT_SCHEMA.names), F.array(*header_values)),
            )
            .drop("payload", "payload_type")
        )

        def publish_retries() -> None:
            # At-least-once: record after publishing, so a failure duplicates rather than loses data.
            self.retry_topic.publish(retry_messages)
            self.sent.append(retry_messages)

        def park_non_retryable() -> None:
            non_retryable = parsed.filter(~(F.col("readable") & has_object_payload()))
            self.set_aside.append(
                without_keys_in(
                    non_retryable, self.set_aside.read(), schemas.POSITION_COLUMNS
                )
            )

        run_concurrently(self.spark, publish_retries, park_non_retryable)
        return retry_messages
