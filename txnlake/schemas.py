"""Schemas for the Kafka topics and lake layers."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``, all nullable."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# The columns that identify a message within its topic.
POSITION_COLUMNS = ("kafka_partition", "kafka_offset")

# The sort columns that define message arrival order.
ARRIVAL_ORDER = ("kafka_ingest_ts", *POSITION_COLUMNS)

MESSAGE = schema(
    kafka_key=BINARY,
    kafka_topic=STRING,
    kafka_partition=INT,
    kafka_offset=LONG,
    kafka_ingest_ts=TIMESTAMP,
    kafka_value=BINARY,
)

BATCHED_MESSAGE = schema(MESSAGE, batch_id=LONG)

# Optional Kafka message headers.
HEADERS = schema(kafka_headers=MapType(STRING, STRING))

# The fields of a payment's JSON payload, in serialization order.
EVENT = schema(
    transaction_id=LONG,
    customer_id=LONG,
    amount=DOUBLE,
    currency=STRING,
    merchant=STRING,
    timestamp=STRING,
    event_id=STRING,
)

ENVELOPE = schema(
    kafka_key=STRING,
    kafka_topic=STRING,
    kafka_partition=INT,
    kafka_offset=LONG,
    kafka_ingest_ts=TIMESTAMP,
    bronze_ingest_ts=TIMESTAMP,
    raw_value=STRING,
)

# Bronze keeps batch_id so that downstream layers can be rebuilt from it.
BRONZE = schema(ENVELOPE, EVENT, event_date=DATE, batch_id=LONG)

QUARANTINE = schema(
    ENVELOPE,
    EVENT,
    event_date=DATE,
    event_ts=TIMESTAMP,
    failure_reason=STRING,
    batch_id=LONG,
)

PAYMENT = schema(
    event_id=STRING,
    transaction_id=LONG,
    customer_id=LONG,
    amount=DOUBLE,
    currency=STRING,
    merchant=STRING,
    event_ts=TIMESTAMP,
)

SILVER = schema(
    PAYMENT,
    event_date=DATE,
    kafka_partition=INT,
    kafka_offset=LONG,
    bronze_ingest_ts=TIMESTAMP,
    silver_processed_ts=TIMESTAMP,
    batch_id=LONG,
)

RECOVERED = schema(kafka_partition=INT, kafka_offset=LONG)

GOLD = schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    customer_id=LONG,
    transaction_count=LONG,
    total_revenue=DOUBLE,
    avg_transaction_value=DOUBLE,
    batch_id=LONG,
    gold_processed_ts=TIMESTAMP,
    window_date=DATE,
)

# The columns that identify a partial aggregate in Gold.
GOLD_KEY_COLUMNS = ("batch_id", "window_start", "customer_id")

SNAPSHOT = schema(
    total_transactions=LONG,
    total_revenue=DOUBLE,
    avg_transaction_value=DOUBLE,
    unique_customers=LONG,
    as_of=TIMESTAMP,
)

OUTBOX = schema(PAYMENT, queued_ts=TIMESTAMP)

OFFSET_COMMIT = schema(
    group_name=STRING, kafka_partition=INT, next_offset=LONG, commit_ts=TIMESTAMP
)

DISPUTE_LABEL = schema(transaction_id=LONG, disputed=BOOLEAN)
