"""Dead letters: rejected messages wrapped with their error and source position."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.functions.instants import utc_date
from txnlake.functions.payloads import (
    as_integer,
    as_text,
    is_single_json_value,
    json_type,
    parse_json_strict,
    decode_utf8,
)
from txnlake.functions.reuse import built_once
from txnlake.operators.validation import JSON_PARSE_PREFIX, MISSING_FIELD_PREFIX
from txnlake.scaling.frames import with_columns_once

# Partition and offset of the original rejected message.
SOURCE_POSITION_COLUMNS = ("source_partition", "source_offset")

# Matches a dead letter with its fields in the standard order and captures the payload.
_STANDARD_LAYOUT_PATTERN = (
    r'(?s)\A\{"error": ?"(?:[^"\\]++|\\.)*+", ?"payload": ?(.*),'
    r' ?"source_partition": ?-?\d+, ?"source_offset": ?-?\d+\}\z'
)


def encode_dead_letters(rejected: DataFrame) -> DataFrame:
    """Encode each rejected message for the dead-letter topic, preserving its key.

    Invalid JSON is stored as a string in ``raw``. Valid JSON is embedded verbatim as
    ``payload``, which preserves unknown fields and number formatting.
    """
    text = decode_utf8("kafka_value")
    value_member = F.when(
        F.col("error").startswith(JSON_PARSE_PREFIX),
        _to_json_members(text.alias("raw")),
    ).otherwise(F.concat(F.lit('"payload":'), text))
    source_cols = [
        F.col(column).alias(name)
        for column, name in zip(schemas.POSITION_COLUMNS, SOURCE_POSITION_COLUMNS)
    ]
    members = F.concat_ws(
        ",",
        _to_json_members(F.col("error")),
        value_member,
        _to_json_members(*source_cols),
    )
    return rejected.select(
        "kafka_key",
        F.concat(F.lit("{"), members, F.lit("}")).cast("binary").alias("kafka_value"),
        F.current_timestamp().alias("kafka_ingest_ts"),
    )


def parse_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Parse dead letters into columns, including ``payload`` as JSON text and ``payload_type``.

    A dead letter is ``readable`` if it is a JSON object with an error and a source position.
    """
    parsed_cols, metadata_cols, verbatim_cols, content_cols = _parsing_steps()
    parsed = with_columns_once(
        with_columns_once(dead_letters, **parsed_cols), **metadata_cols
    )
    return (
        parsed.withColumns(verbatim_cols)
        .withColumns(content_cols)
        .drop(*parsed_cols, *verbatim_cols)
    )


def has_object_payload() -> Column:
    """Return whether a parsed dead letter's payload is a JSON object and so eligible for retry."""
    return F.col("payload_type").eqNullSafe("object")


def deduplicate_dead_letters(parsed: DataFrame, *columns: str) -> DataFrame:
    """Count readable dead letters per source message and keep ``columns`` from the first one."""
    return (
        parsed.filter("readable")
        .groupBy(*SOURCE_POSITION_COLUMNS)
        .agg(
            F.min_by(F.struct(*columns), F.struct(*schemas.POSITION_COLUMNS)).alias(
                "first"
            ),
            F.count("*").alias("letters"),
        )
        .select(*SOURCE_POSITION_COLUMNS, "first.*", "letters")
    )


def summarize_dead_letters(parsed: DataFrame) -> DataFrame:
    """Count dead letters and distinct source messages per day and error class.

    The free-text detail after the colon is stripped, unless it names a missing field.
    """
    error_class = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("error").startswith(MISSING_FIELD_PREFIX), F.col("error"))
        .otherwise(F.substring_index("error", ":", 1))
    )
    source_cols = [
        F.when(F.col("readable"), F.col(name)) for name in SOURCE_POSITION_COLUMNS
    ]
    return parsed.groupBy(
        utc_date("kafka_ingest_ts").alias("day"), error_class.alias("error_class")
    ).agg(
        F.count("*").alias("letters"),
        F.count_distinct(*source_cols).alias("source_messages"),
    )


@built_once
def _parsing_steps() -> list[dict[str, Column]]:
    variant_fields = ", ".join(
        f"{name}: variant" for name in ("error", "payload", *SOURCE_POSITION_COLUMNS)
    )
    dead_letter = F.col("letter")
    metadata_cols = {
        "error": as_text(dead_letter["error"]),
        "source_partition": as_integer(dead_letter["source_partition"]).try_cast("int"),
        "source_offset": as_integer(dead_letter["source_offset"]),
    }
    # Parsing reformats numbers and sorts fields, so extract the payload as text where possible.
    verbatim_cols = {
        "verbatim": F.regexp_extract(
            decode_utf8("kafka_value"), _STANDARD_LAYOUT_PATTERN, 1
        )
    }
    verbatim = F.col("verbatim")
    content_cols = {
        "raw": dead_letter["raw"],
        "payload": F.when(is_single_json_value(verbatim), verbatim).otherwise(
            F.to_json(dead_letter["payload"])
        ),
        "payload_type": json_type(dead_letter["payload"]),
        "readable": reduce(and_, map(F.isnotnull, metadata_cols)),
    }
    parsed_cols = {
        "letter": parse_json_strict(
            "kafka_value", f"struct<raw: string, {variant_fields}>"
        )
    }
    return [parsed_cols, metadata_cols, verbatim_cols, content_cols]


def _to_json_members(*fields: Column) -> Column:
    """Serialize ``fields`` as JSON object members, without the enclosing braces."""
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return F.btrim(text, F.lit("{}"))
