"""Helpers to compare a plan's result with its reference SQL, run by DuckDB on the same files."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from txnlake.plans.definitions import sql_definition

# JSON string columns, compared after parsing because their formatting may differ.
JSON_COLUMNS = ("as_sent", "payload", "message_value")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            source = (
                table_path / "**" / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(source)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_reference_sql(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows as the reference query ``name``."""
    assert_tables_equal(result.toArrow(), run_sql(data_dir, sql_definition(name)))


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames are equal, ignoring row order."""
    assert_tables_equal(actual.toArrow(), expected.toArrow())


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for ours, theirs in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, ours, theirs)), (
            actual.column_names,
            ours,
            theirs,
        )


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _normalize_type_name(field.type)) for field in table.schema]


def _normalize_type_name(data_type: pa.DataType) -> str:
    """Return a type name without time zones or list element names, which differ between engines."""
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type_name(data_type.value_type)}"
    return "instant" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def normalize_column(name: str) -> list:
        column = table[name]
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64()).to_pylist()
        if name in JSON_COLUMNS:
            return [
                None if text is None else [json.loads(text)]
                for text in column.to_pylist()
            ]
        return column.to_pylist()

    sort_fields = [
        pair for pair in enumerate(table.schema) if pair[1].name not in JSON_COLUMNS
    ]
    exact_indices = [
        index for index, field in sort_fields if not pa.types.is_floating(field.type)
    ]
    float_indices = [
        index for index, field in sort_fields if pa.types.is_floating(field.type)
    ]

    def sort_key(row: tuple) -> list[str]:
        doubles = [
            f"{row[index]:.6g}" if row[index] is not None else ""
            for index in float_indices
        ]
        return [repr(row[index]) for index in exact_indices] + doubles

    return sorted(zip(*map(normalize_column, table.column_names)), key=sort_key)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-12)
    return ours == theirs
