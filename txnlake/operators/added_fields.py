"""Additional payload fields, outside the fixed schema, that can be configured for Silver."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from txnlake import schemas
from txnlake.functions.payloads import as_boolean, as_integer, as_number, as_text
from txnlake.functions.reuse import built_once
from txnlake.scaling.frames import with_columns_once

_CORRUPT_RECORD_COLUMN = "_fault"
_READERS = {
    schemas.STRING: as_text,
    schemas.LONG: as_integer,
    schemas.DOUBLE: as_number,
    schemas.BOOLEAN: as_boolean,
}


@dataclass(frozen=True)
class AddedField:
    """Maps the payload field at ``path``, such as ``device.kind``, to the column ``name``.

    ``type`` is ``string``, ``bigint``, ``double``, ``boolean``, or an array of one of them.
    """

    name: str
    path: str
    type: str

    @classmethod
    def parse(cls, spec: str) -> "AddedField":
        """Parse a field specification of the form ``name=path:type``."""
        name, _, rest = spec.partition("=")
        path, _, type_name = rest.rpartition(":")
        if not (name and path and type_name):
            raise ValueError(f"Expected name=path:type, got {spec!r}.")
        return cls(name, path, type_name)


def build_added_schema(fields: Sequence[AddedField]) -> StructType:
    """Build the schema for ``fields``.

    Raises ValueError for a reserved, duplicate or invalid name, or an unsupported type.
    """
    used_names = {
        *schemas.QUARANTINE.names,
        *schemas.SILVER.names,
        "position",
        "filed_under",
    }
    columns = {}
    for field in fields:
        if field.name.lower() in used_names or not field.name.isidentifier():
            raise ValueError(f"{field.name!r} cannot be the name of a further column.")
        used_names.add(field.name.lower())
        columns[field.name] = DataType.fromDDL(field.type)
        _reader(columns[field.name])
    return schemas.schema(**columns)


def with_added_fields(df: DataFrame, fields: Sequence[AddedField]) -> DataFrame:
    """Extract ``fields`` from ``raw_value``. Only missing or mistyped fields become null."""
    if not fields:
        return df
    return with_columns_once(
        df, **{field.name: _extract_field(field) for field in fields}
    )


@built_once
def _extract_field(field: AddedField) -> Column:
    """Extract ``field`` one nesting level at a time, since variants cannot hold duplicate keys."""
    *parents, leaf = field.path.split(".")
    payload = text = F.col("raw_value")
    for name in parents:
        is_object = F.from_json(text, StructType().add(name, StructType()))[
            name
        ].isNotNull()
        text = F.when(is_object, _parse_json_field(text, name, schemas.STRING))
    value = F.array(_parse_json_field(text, leaf, VariantType()))
    may_have_key = _may_contain_key(payload, leaf)
    return F.when(
        may_have_key, F.transform(value, _reader(DataType.fromDDL(field.type)))[0]
    )


def _may_contain_key(payload: Column, name: str) -> Column:
    """Return whether ``payload`` may contain the key ``name``, either literally or escaped."""
    has_escape = payload.contains("\\")
    if re.fullmatch(r"\w+", name, re.ASCII):
        # Word characters only have Unicode escapes in JSON, so other escapes need no parsing.
        code_points = "|".join(sorted({f"{ord(character):04x}" for character in name}))
        has_escape &= payload.rlike(rf"\\u(?i:{code_points})")
    return payload.contains(name) | has_escape


def _parse_json_field(text: Column, name: str, data_type: DataType) -> Column:
    schema = (
        StructType().add(name, data_type).add(_CORRUPT_RECORD_COLUMN, schemas.STRING)
    )
    parsed = F.array(
        F.from_json(text, schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN})
    )
    return F.transform(
        parsed, lambda row: F.when(row[_CORRUPT_RECORD_COLUMN].isNull(), row[name])
    )[0]


def _reader(data_type: DataType) -> Callable[[Column], Column]:
    if isinstance(data_type, ArrayType):
        read_element = _reader(data_type.elementType)

        def read_array(value: Column) -> Column:
            elements = F.transform(value.try_cast("array<variant>"), read_element)
            return F.when(
                F.forall(elements, lambda element: element.isNotNull()), elements
            )

        return read_array
    if data_type not in _READERS:
        raise ValueError(
            f"A further field cannot be of the type {data_type.simpleString()}."
        )
    return _READERS[data_type]
