"""Validation rules for messages that producers publish to the topic.

These rules intentionally differ from the lake's. The validator enforces strict encoding (UTF-8,
standard JSON, ISO 8601) but coerces types, so a quoted number is valid. The lake is lenient about
encoding and strict about types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.functions.instants import parse_iso
from txnlake.functions.payloads import (
    coerce_to_integer,
    coerce_to_number,
    is_missing,
    is_utf8,
    parse_json_strict,
)
from txnlake.functions.reuse import built_once
from txnlake.functions.rules import first_failed_rule
from txnlake.scaling.frames import with_columns_once

# Required payload fields, in validation order.
REQUIRED_FIELDS = ("transaction_id", "customer_id", "amount", "timestamp")
NUMERIC_FIELDS = ("transaction_id", "customer_id", "amount")

# Prefixes for error classes that take a detail suffix.
JSON_PARSE_PREFIX = "json_parse:"
MISSING_FIELD_PREFIX = "missing_or_null_field:"
TYPE_ERROR_PREFIX = "type_error:"


def validator_rules() -> dict[str, Column]:
    """Map each error code to its failure condition, in order of precedence."""
    parse_failed = F.isnull("parsed")
    return {
        f"{JSON_PARSE_PREFIX}invalid_utf8": parse_failed & ~is_utf8("kafka_value"),
        f"{JSON_PARSE_PREFIX}malformed": parse_failed,
        **{
            f"{MISSING_FIELD_PREFIX}{name}": is_missing(_raw_field(name))
            for name in REQUIRED_FIELDS
        },
        **{f"{TYPE_ERROR_PREFIX}{name}": F.isnull(name) for name in NUMERIC_FIELDS},
        "amount_must_be_positive": F.col("amount") <= 0,
        "invalid_timestamp": parse_iso(F.col("timestamp")).isNull(),
    }


def validate(messages: DataFrame) -> DataFrame:
    """Validate messages, adding ``error`` (null if valid) and the coerced IDs and amount.

    ``as_sent`` is a JSON array of the same three values before coercion.
    """
    parsed = with_columns_once(messages, parsed=_parse_required_fields())
    return with_columns_once(parsed, **_conversions()).select(
        *messages.columns, *_verdict()
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return each valid message's position, IDs and amount, keeping duplicates and late events."""
    return validated.filter(F.isnull("error")).select(
        *schemas.POSITION_COLUMNS, *NUMERIC_FIELDS, "as_sent"
    )


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation."""
    return validated.filter(F.isnotnull("error"))


def drop_accepted_payloads(validated: DataFrame) -> DataFrame:
    """Null out valid payloads before a shuffle or cache, since only dead letters need a payload."""
    return validated.withColumn(
        "kafka_value", F.when(F.isnotnull("error"), F.col("kafka_value"))
    )


def progress_by_partition(validated: DataFrame) -> DataFrame:
    """Return the next offset and the valid and invalid message counts for each partition."""
    return validated.groupBy("kafka_partition").agg(
        (F.max("kafka_offset") + 1).alias("next_offset"),
        F.count_if(F.isnull("error")).alias("valid_count"),
        F.count("error").alias("invalid_count"),
    )


@built_once
def _parse_required_fields() -> Column:
    fields_ddl = ", ".join(f"`{name}`: variant" for name in REQUIRED_FIELDS)
    return parse_json_strict("kafka_value", f"struct<{fields_ddl}>")


@built_once
def _conversions() -> dict[str, Column]:
    return {
        "transaction_id": coerce_to_integer(_raw_field("transaction_id")),
        "customer_id": coerce_to_integer(_raw_field("customer_id")),
        "amount": coerce_to_number(_raw_field("amount")),
        "timestamp": _raw_field("timestamp").cast("string"),
    }


@built_once
def _verdict() -> list[Column | str]:
    raw_values = F.to_json(F.array(*map(_raw_field, NUMERIC_FIELDS)))
    error = first_failed_rule(validator_rules())
    return [error.alias("error"), *NUMERIC_FIELDS, raw_values.alias("as_sent")]


def _raw_field(field: str) -> Column:
    return F.col("parsed")[field]
