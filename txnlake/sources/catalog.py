"""Register directories as external tables and sync their metadata without modifying any files."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from txnlake.sources import files


def register_file_table(
    spark: SparkSession,
    table: str,
    path: str,
    fmt: str,
    schema: StructType,
    partition_col: str | None,
) -> None:
    """Register plain files as an external table, optionally partitioned by ``partition_col``."""
    partition_clause = f"PARTITIONED BY ({partition_col})" if partition_col else ""
    _create_table(
        spark, table, f"({schema.toDDL()}) USING {fmt} {partition_clause}", path
    )
    if partition_col:
        _sync_partitions(spark, table, path, partition_col)
    spark.catalog.refreshTable(table)


def register_transactional_table(
    spark: SparkSession, table: str, path: str, fmt: str
) -> None:
    """Register a table whose transaction log tracks its schema and partitions, such as Delta."""
    _create_table(spark, table, f"USING {fmt}", path)
    spark.catalog.refreshTable(table)


def _create_table(spark: SparkSession, table: str, definition: str, path: str) -> None:
    location = files.qualify_path(spark, path).replace("'", r"\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {definition} LOCATION '{location}'")


def _sync_partitions(spark: SparkSession, table: str, path: str, column: str) -> None:
    """Add and drop catalog partitions to match the directories under ``path``.

    Avoids ``REPAIR TABLE``, which lists every file in the table, because streams call this often.
    """
    stored = {
        name for name in files.children(spark, path) if name.startswith(f"{column}=")
    }
    registered = {name for (name,) in spark.sql(f"SHOW PARTITIONS {table}").collect()}

    def build_partition_specs(names: set[str]) -> list[str]:
        return [
            f"PARTITION ({column} = '{name.partition('=')[2]}')"
            for name in sorted(names)
        ]

    if new_specs := build_partition_specs(stored - registered):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(new_specs)}")
    if stale_specs := build_partition_specs(registered - stored):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(stale_specs)}")
