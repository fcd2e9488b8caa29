"""Expressions that parse untrusted bytes as text and JSON without failing the task.

Fields whose JSON type matters are parsed as variants, which distinguish ``7``, ``7.0`` and ``"7"``.
The ``as_*`` functions then convert a variant and return null for any value they do not accept.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload encodings of non-finite doubles, which JSON numbers cannot represent.
_NON_FINITE = ("NaN", "Infinity", "-Infinity")

_DECIMAL_PATTERN = r"(?:\d+(?:\.\d*)?|\.\d+)"


def decode_utf8(data: Column | str) -> Column:
    """Decode ``data`` as UTF-8, replacing invalid bytes with U+FFFD and preserving nulls."""
    return F.make_valid_utf8(_cast_to_string(data))


def is_utf8(data: Column | str) -> Column:
    """Return whether ``data`` is valid UTF-8, or null for null input."""
    return F.is_valid_utf8(_cast_to_string(data))


def parse_json_strict(data: Column | str, schema: str) -> Column:
    """Parse ``data`` into a struct or map. Return null unless it is exactly one UTF-8 JSON value.

    Non-object values are treated as having no fields. Spark's parsers ignore trailing content
    after the first value. An object whose only closing brace is the last character cannot have
    any, so it takes a single-parse fast path. Other payloads are validated in full first.
    """
    text = F.try_validate_utf8(_cast_to_string(data))
    all_but_last_byte = _cast_to_string(F.substring(data, 1, F.length(data) - 1))
    fast_path = F.when(
        ~all_but_last_byte.contains("}"), F.try_parse_json(text).try_cast(schema)
    )
    fields = F.coalesce(F.from_json(text, schema), F.from_json(F.lit("{}"), schema))
    return F.coalesce(fast_path, F.when(is_single_json_value(text), fields))


def is_single_json_value(text: Column) -> Column:
    """Return true if ``text`` is exactly one JSON value, otherwise false or null.

    The text is wrapped in a JSON array, followed by its own digest as a sentinel. The digest
    parses as the second element only if the text is a single value.
    """
    digest = F.md5(text)
    json_array = F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    return (
        F.get(
            F.from_json(json_array, "array<string>", {"allowSingleQuotes": "false"}), 1
        )
        == digest
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of ``value``, or null if it is absent.

    The type is one of ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``.
    """
    type_names = {
        "VOI": "null",
        "BOO": "boolean",
        "STR": "string",
        "ARR": "array",
        "OBJ": "object",
    }
    type_names |= {"BIG": "number", "DEC": "number", "DOU": "number"}
    type_by_prefix = F.create_map(
        *[F.lit(text) for pair in type_names.items() for text in pair]
    )
    return F.try_element_at(type_by_prefix, F.substring(_sql_type(value), 1, 3))


def is_missing(value: Column) -> Column:
    """Return whether a field is absent or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def as_text(value: Column) -> Column:
    """Extract a JSON string."""
    return F.when(_sql_type(value) == "STRING", value.cast("string"))


def as_boolean(value: Column) -> Column:
    """Extract a JSON boolean."""
    return F.when(_sql_type(value) == "BOOLEAN", value.try_cast("boolean"))


def as_integer(value: Column) -> Column:
    """Extract a JSON integer that fits in 64 bits. Rejects ``7.0`` and ``"7"``."""
    return F.when(_sql_type(value) == "BIGINT", value.try_cast("long"))


def as_number(value: Column) -> Column:
    """Extract a double from a JSON number, ``"NaN"``, ``"Infinity"`` or ``"-Infinity"``."""
    is_convertible = (json_type(value) == "number") | value.cast("string").isin(
        *_NON_FINITE
    )
    return F.when(is_convertible, value.try_cast("double"))


def as_unambiguous_integer(value: Column) -> Column:
    """Extract a long from a JSON integer, a string of digits or a whole number like ``7.0``."""
    text = value.cast("string")
    is_integral = text.try_cast("decimal(38,19)") % 1 == 0
    is_convertible = F.when(json_type(value) == "number", is_integral).otherwise(
        text.rlike(r"\A\d+\z")
    )
    return F.when(is_convertible, value.try_cast("long"))


def as_unambiguous_number(value: Column) -> Column:
    """Extract a double from a number or a string of digits with an optional decimal point."""
    from_string = F.when(
        as_text(value).rlike(rf"\A{_DECIMAL_PATTERN}\z"), value.try_cast("double")
    )
    return F.coalesce(as_number(value), from_string)


def coerce_to_integer(value: Column) -> Column:
    """Coerce a number (truncated toward zero), boolean (1 or 0) or integer string to a long."""
    return value.try_cast("long")


def coerce_to_number(value: Column) -> Column:
    """Coerce a number, boolean (1 or 0) or decimal string to a double."""
    number_pattern = (
        rf"(?i)\A\s*[+-]?(?:{_DECIMAL_PATTERN}(?:e[+-]?\d+)?|nan|inf|infinity)\s*\z"
    )
    is_convertible = F.coalesce(as_text(value).rlike(number_pattern), F.lit(True))
    return F.when(is_convertible, value.try_cast("double"))


def _sql_type(value: Column) -> Column:
    """Return the SQL type name of a variant.

    Objects and arrays bypass ``schema_of_variant``, which fails on some field names.
    """
    return (
        F.when(value.try_cast("struct<>").isNotNull(), "OBJECT")
        .when(value.try_cast("array<struct<>>").isNotNull(), "ARRAY")
        .otherwise(F.schema_of_variant(value))
    )


def _cast_to_string(data: Column | str) -> Column:
    return (F.col(data) if isinstance(data, str) else data).cast("string")
