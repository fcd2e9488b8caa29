"""Test data builders. All payments, customers and merchants are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnlake import schemas

BASE_TIME = datetime(2025, 4, 1, 12, tzinfo=timezone.utc)

# Sentinel value that omits a field from the payload.
ABSENT = object()


def ts_at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``BASE_TIME``."""
    return BASE_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def payload(number: int = 1, time: datetime = BASE_TIME, **changes) -> str:
    """Build a valid JSON payload with ids derived from ``number``; ``changes`` overrides fields."""
    fields = {
        "transaction_id": number,
        "customer_id": 2,
        "amount": 9.5,
        "currency": "EUR",
        "merchant": "Corner Shop",
        "timestamp": time.isoformat(),
        "event_id": f"e-{number}",
    } | changes
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ABSENT}
    )


def make_message(value: str | bytes | None, offset: int, **changes) -> dict:
    """Build a Kafka message timestamped ``offset`` seconds after ``BASE_TIME``."""
    return {
        "kafka_key": b"2",
        "kafka_topic": "transactions",
        "kafka_partition": 0,
        "kafka_offset": offset,
        "kafka_ingest_ts": ts_at(offset),
        "kafka_value": value.encode() if isinstance(value, str) else value,
        "batch_id": 0,
    } | changes


def make_messages(
    values: Iterable[str | bytes | None], first_offset: int = 0, **changes
) -> list[dict]:
    """Build one Kafka message per value, at consecutive offsets."""
    return [
        make_message(value, offset, **changes)
        for offset, value in enumerate(values, first_offset)
    ]


def make_silver_row(number: int, event_ts: datetime = BASE_TIME, **changes) -> dict:
    """Build a Silver row with its ids and offset derived from ``number``."""
    return {
        "event_id": f"e-{number}",
        "transaction_id": number,
        "customer_id": 2,
        "amount": 9.5,
        "currency": "EUR",
        "merchant": "Corner Shop",
        "event_ts": event_ts,
        "event_date": event_ts.date(),
        "kafka_partition": 0,
        "kafka_offset": number,
        "bronze_ingest_ts": event_ts,
        "silver_processed_ts": event_ts,
        "batch_id": 0,
    } | changes


def make_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts or from tuples in schema order."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from ``rows`` and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_message_df(spark: SparkSession, messages: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of Kafka messages."""
    return make_df(spark, messages, schemas.BATCHED_MESSAGE)


def make_silver_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of Silver rows."""
    return make_df(spark, rows, schemas.SILVER)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted with nulls first."""
    values = [
        tuple(row.values()) for row in collect_dicts(df.select(*columns or df.columns))
    ]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, name: str) -> list:
    """Collect the sorted values of one column."""
    return [value for (value,) in collect_tuples(df, name)]
