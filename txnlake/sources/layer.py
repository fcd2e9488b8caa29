"""Read and write operations for a stored table with a fixed schema.

Partition values are passed as strings, such as ``"2025-04-01"``, because Python dates end at the
year 9999 and a producer with a faulty clock can send a later one.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnlake.scaling.keys import without_keys_in
from txnlake.sources import catalog, files

# Plain file formats. Any other format is assumed to have its own transaction log.
_FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


@dataclass(frozen=True)
class Layer:
    """A table stored in a directory, optionally partitioned by date or another unit of time.

    If ``table_name`` is set, the table is also registered in the catalog and read through it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    format: str = "parquet"
    table_name: str | None = None

    @classmethod
    def create(
        cls, path: str, rows: DataFrame, partition_by: str | None = None
    ) -> "Layer":
        """Create a Parquet layer from ``rows``. Fails if ``path`` already exists."""
        layer = cls(rows.sparkSession, path, rows.schema, partition_by)
        if layer.exists():
            raise FileExistsError(f"{path} is in use; name a new folder.")
        layer.append(rows)
        return layer

    def exists(self) -> bool:
        """Return whether the layer has been written to."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows in schema column order. The result is empty if the layer does not exist."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        if self.table_name and self.spark.catalog.tableExists(self.table_name):
            return self.spark.table(self.table_name).select(*self.schema.names)
        return self._reader().load(self.path).select(*self.schema.names)

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        if self.format not in _FILE_FORMATS:
            return self.read().filter(self._lies_in(partitions))
        requested_dirs = {f"{self.partition_by}={value}" for value in partitions}
        existing_dirs = sorted(
            requested_dirs.intersection(files.children(self.spark, self.path))
        )
        if not existing_dirs:
            return create_empty_df(self.spark, self.schema)
        reader = self._reader().option("basePath", self.path)
        return reader.load([f"{self.path}/{name}" for name in existing_dirs]).select(
            *self.schema.names
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``rows``. Time partitioning bounds the count."""
        values = rows.select(self.partition_by).distinct()
        return {value for (value,) in values.select(self._partition()).collect()}

    def append(self, rows: DataFrame, in_place: Collection[str] = ()) -> None:
        """Append ``rows``. Partitions listed in ``in_place`` are written without a shuffle."""
        self._writer(rows, in_place).mode("append").save(self.path)
        self.update_catalog()

    def overwrite(self, rows: DataFrame, in_place: Collection[str] = ()) -> None:
        """Overwrite the entire layer with ``rows``."""
        writer = self._writer(rows, in_place).option("partitionOverwriteMode", "static")
        writer.mode("overwrite").save(self.path)
        self.update_catalog()

    def clear(self) -> None:
        """Truncate the layer if it exists."""
        if self.exists():
            self.overwrite(create_empty_df(self.spark, self.schema))

    def overwrite_partitions(
        self, rows: DataFrame, may_be_empty: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows``. ``rows`` may be read from this layer.

        Partitions listed in ``may_be_empty`` are overwritten even if ``rows`` has no data for them.
        """
        empty_partitions = set(may_be_empty)
        if empty_partitions:
            empty_partitions -= self.partitions_of(
                rows.filter(self._lies_in(empty_partitions))
            )
        writer = self._writer(rows).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").save(self.path)
        for value in empty_partitions:
            self._write_empty_partition(value)
        self.update_catalog()

    def merge(self, remove: DataFrame, add: DataFrame, keys: Sequence[str]) -> None:
        """Delete rows matching ``remove`` on ``keys`` and the partition column, and insert ``add``.

        Only affected partitions are rewritten; with nothing to delete, this is a plain append.
        Both inputs are evaluated more than once.
        """
        delete_partitions = self.partitions_of(remove)
        if not delete_partitions:
            self.append(add)
            return
        insert_partitions = self.partitions_of(add)
        existing_df = self.read_partitions(delete_partitions | insert_partitions)
        retained_df = without_keys_in(existing_df, remove, [*keys, self.partition_by])
        self.overwrite_partitions(
            retained_df.unionByName(add.select(*self.schema.names)),
            may_be_empty=delete_partitions - insert_partitions,
        )

    def declare_columns(self) -> None:
        """Add any schema columns that are missing from the catalog table."""
        if self.table_name and self.spark.catalog.tableExists(self.table_name):
            existing_columns = self.spark.table(self.table_name).columns
            if new_fields := StructType(
                [field for field in self.schema if field.name not in existing_columns]
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.table_name} ADD COLUMNS ({new_fields.toDDL()})"
                )

    def update_catalog(self) -> None:
        """Register the table and all its partitions in the catalog, if ``table_name`` is set."""
        if not self.table_name:
            return
        table_args = (self.spark, self.table_name, self.path, self.format)
        if self.format in _FILE_FORMATS:
            catalog.register_file_table(*table_args, self.schema, self.partition_by)
        else:
            catalog.register_transactional_table(*table_args)

    def _partition(self) -> Column:
        return F.col(self.partition_by).cast("string")

    def _lies_in(self, partitions: Collection[str]) -> Column:
        data_type = self.schema[self.partition_by].dataType
        return F.col(self.partition_by).isin(
            [F.lit(value).cast(data_type) for value in partitions]
        )

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format(self.format)
        return reader.schema(self.schema) if self.format in _FILE_FORMATS else reader

    def _writer(
        self, rows: DataFrame, in_place: Collection[str] = ()
    ) -> DataFrameWriter:
        """Build a writer, rebalancing to avoid small files and split skewed partitions."""
        rows = rows.select(*self.schema.names)
        if self.partition_by is None:
            return rows.hint("rebalance").write.format(self.format)
        if in_place:
            skip_shuffle = self._lies_in(in_place)
            rows = (
                rows.filter(~skip_shuffle)
                .hint("rebalance", self.partition_by)
                .union(rows.filter(skip_shuffle))
            )
        else:
            rows = rows.hint("rebalance", self.partition_by)
        return rows.write.format(self.format).partitionBy(self.partition_by)

    def _write_empty_partition(self, value: str) -> None:
        empty_df = create_empty_df(self.spark, self.schema)
        if self.format in _FILE_FORMATS:
            writer = empty_df.drop(self.partition_by).write.format(self.format)
            writer.mode("overwrite").save(f"{self.path}/{self.partition_by}={value}")
        else:
            writer = self._writer(empty_df).option(
                "replaceWhere", f"{self.partition_by} = '{value}'"
            )
            writer.mode("overwrite").save(self.path)
