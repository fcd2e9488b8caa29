"""Serialize payments to Kafka messages and parse messages into Bronze rows."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, VariantType

from txnlake import schemas
from txnlake.functions.instants import format_iso, now, parse_lenient, utc_date
from txnlake.functions.payloads import as_integer, as_number, decode_utf8
from txnlake.functions.reuse import built_once
from txnlake.scaling.frames import with_columns_once

# Message key for payments without a customer id.
UNKNOWN_KEY = "unknown"

# Spark populates this field when it cannot parse a payload with the given schema.
_CORRUPT_RECORD_COLUMN = "_fault"

# Converts a variant field to a typed value, returning null for values it does not accept.
Reader = Callable[[Column], Column]


@dataclass(frozen=True)
class NumberReaders:
    """Readers for JSON integer and number fields. The defaults do not coerce other types."""

    integer: Reader = as_integer
    number: Reader = as_number

    def for_type(self, data_type: DataType) -> Reader | None:
        """Return the reader for ``data_type``, or None if Spark's built-in conversion applies."""
        return {schemas.LONG: self.integer, schemas.DOUBLE: self.number}.get(data_type)


def message_key() -> Column:
    """Build the message key from the customer id, so a customer's payments share a partition."""
    return F.coalesce(
        F.nullif("customer_id", F.lit(0)).cast("string"), F.lit(UNKNOWN_KEY)
    )


def encode_messages(outbox: DataFrame) -> DataFrame:
    """Encode each outbox payment as a keyed JSON message, without validation or defaults."""
    payload = F.to_json(F.struct(*schemas.EVENT.names), {"ignoreNullFields": "false"})
    return outbox.withColumn("timestamp", format_iso("event_ts")).select(
        message_key().cast("binary").alias("kafka_key"),
        payload.cast("binary").alias("kafka_value"),
        F.col("queued_ts").alias("kafka_ingest_ts"),
    )


def decode_envelope(
    messages: DataFrame, ingest_time: datetime | None = None
) -> DataFrame:
    """Decode the key and value as UTF-8 and add the ingestion timestamp."""
    return messages.withColumns(
        {
            "kafka_key": decode_utf8("kafka_key"),
            "bronze_ingest_ts": now(ingest_time),
            "raw_value": decode_utf8("kafka_value"),
        }
    ).drop("kafka_value")


def parse_payload(
    envelopes: DataFrame,
    fields: StructType = schemas.EVENT,
    readers: NumberReaders = NumberReaders(),
) -> DataFrame:
    """Parse each of ``fields`` from ``raw_value`` into a column. No rows are dropped.

    A field is null if it is missing or if the reader for its type rejects it. Malformed JSON
    makes all fields null.

    Most payloads match the schema and are parsed directly. The rest are parsed again as
    variants, which is slower but lets the readers validate each field independently.
    """
    for columns in _parsing_steps(fields, readers):
        envelopes = with_columns_once(envelopes, **columns)
    return envelopes.drop("typed", "loose")


def with_event_time(parsed: DataFrame) -> DataFrame:
    """Add ``event_ts`` (null if unparseable) and ``event_date`` (ingestion date as fallback)."""
    event_ts, event_date = _event_time_columns()
    return with_columns_once(parsed, event_ts=event_ts).withColumn(
        "event_date", event_date
    )


def to_bronze(envelopes: DataFrame) -> DataFrame:
    """Convert decoded messages to Bronze rows, including ``event_ts``."""
    return with_event_time(parse_payload(envelopes))


@built_once
def _parsing_steps(
    fields: StructType, readers: NumberReaders
) -> list[dict[str, Column]]:
    matches_schema = F.isnull(f"typed.{_CORRUPT_RECORD_COLUMN}")
    is_json = F.isnull(f"loose.{_CORRUPT_RECORD_COLUMN}")
    fallback_schema, columns = StructType(), {}
    for field in fields:
        reader = readers.for_type(field.dataType)
        fallback_value = F.col("loose")[field.name]
        fallback_schema.add(field.name, VariantType() if reader else field.dataType)
        columns[field.name] = F.when(matches_schema, F.col("typed")[field.name]).when(
            is_json, reader(fallback_value) if reader else fallback_value
        )
    fallback_parse = F.when(~matches_schema, _parse_with_schema(fallback_schema))
    return [{"typed": _parse_with_schema(fields)}, {"loose": fallback_parse}, columns]


def _parse_with_schema(schema: StructType) -> Column:
    """Parse ``raw_value``. Spark's partial results for corrupt records must be ignored."""
    parse_schema = schemas.schema(schema, **{_CORRUPT_RECORD_COLUMN: schemas.STRING})
    return F.from_json(
        "raw_value", parse_schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )


@built_once
def _event_time_columns() -> tuple[Column, Column]:
    return parse_lenient(F.col("timestamp")), utc_date(
        F.coalesce("event_ts", "bronze_ingest_ts")
    )
