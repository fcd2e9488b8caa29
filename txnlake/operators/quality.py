"""Data quality rules that separate valid payments from messages routed to Quarantine."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.reuse import built_once
from txnlake.functions.rules import first_failed_rule
from txnlake.operators.ingest import decode_envelope, to_bronze, with_event_time

DEFAULT_CURRENCY = "USD"


def lake_rules() -> dict[str, Column]:
    """Return a mapping of failure reason to failure condition, in order of precedence."""
    return {
        "null_transaction_id": F.isnull("transaction_id"),
        "null_customer_id": F.isnull("customer_id"),
        "null_amount": F.isnull("amount"),
        "non_positive_amount": F.col("amount") <= 0,
        "bad_timestamp": F.isnull("event_ts"),
    }


def with_failure_reason(bronze: DataFrame) -> DataFrame:
    """Add ``failure_reason``: the first rule the row fails, or null for a valid row."""
    return bronze.withColumn("failure_reason", _failure_reason())


def validate_messages(messages: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Decode, parse and validate Kafka messages into Bronze rows with a ``failure_reason``."""
    return with_failure_reason(to_bronze(decode_envelope(messages, clock)))


def validate_bronze(bronze: DataFrame) -> DataFrame:
    """Revalidate stored Bronze rows without reparsing their payloads."""
    return with_failure_reason(with_event_time(bronze))


def fill_defaults(
    valid_events: DataFrame, currency: str = DEFAULT_CURRENCY
) -> DataFrame:
    """Fill in a missing currency, and derive a missing event id from the payment fields."""
    derived_id = F.concat_ws("-", "transaction_id", "customer_id", "timestamp")
    return valid_events.fillna({"currency": currency}).withColumn(
        "event_id", F.coalesce("event_id", derived_id)
    )


def get_valid_events(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with defaults filled in."""
    return fill_defaults(validated.filter(F.isnull("failure_reason")))


def get_invalid_messages(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, exactly as they were parsed."""
    return validated.filter(F.isnotnull("failure_reason"))


@built_once
def _failure_reason() -> Column:
    return first_failed_rule(lake_rules())
