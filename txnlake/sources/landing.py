"""Staging area that holds a parsed micro-batch while it is loaded into the layers."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.instants import utc_date
from txnlake.scaling.frames import union_with_label
from txnlake.sources import files
from txnlake.sources.layer import Layer

_VALIDATION_STATUS_COLUMN = "_verdict"

# A task reuses its file name across partitions, so prefix rejected files to avoid Bronze clashes.
_FILE_PREFIXES = {"valid": "", "rejected": "rejected-"}


@dataclass(frozen=True)
class Landing:
    """Rows staged next to Bronze in the same layout, so that files can be moved into the layer.

    Most events are sent on their event date, and each task writes those directly to that date's
    partition. Events from any other date share the null partition. Valid and rejected messages
    are stored separately, so that Silver and Quarantine each scan only the files they need.
    """

    spark: SparkSession
    folder: str
    bronze: Layer
    tally: DataFrame | None = None

    def read(self) -> DataFrame:
        """Read all staged rows, preserving the staging partition value in ``filed_under``.

        ``event_date`` and ``filed_under`` are null where the event and ingest dates differ.
        """
        rows = self.spark.read.schema(self.bronze.schema).parquet(f"{self.folder}/rows")
        return rows.withColumn("filed_under", F.col("event_date").cast("string"))

    def with_tally(self, counts_df: DataFrame) -> "Landing":
        """Materialize ``counts_df`` next to the staged rows and return a copy with ``tally`` set."""
        path = f"{self.folder}/tally"
        counts_df.write.parquet(path)
        return replace(
            self, tally=self.spark.read.schema(counts_df.schema).parquet(path)
        )

    def rest(self, rows: DataFrame, bulk_dates: Collection[str]) -> DataFrame:
        """Return the staged ``rows`` outside the ``bulk_dates`` partitions."""
        return rows.filter(
            ~F.coalesce(F.col("filed_under").isin(list(bulk_dates)), F.lit(False))
        )

    def copy_rest(self, rows: DataFrame, bulk_dates: Collection[str]) -> None:
        """Append to Bronze the staged ``rows`` whose files will not be moved."""
        self.bronze.append(self.rest(rows, bulk_dates))

    def move(self, bulk_dates: Collection[str]) -> dict[str, list[str]]:
        """Move the ``bulk_dates`` files into Bronze and return the new paths by validation status.

        After the move, only :meth:`read_with` returns all rows.
        """
        moved_paths = {status: [] for status in _FILE_PREFIXES}
        for date in bulk_dates:
            target = f"{self.bronze.path}/event_date={date}"
            for status, prefix in _FILE_PREFIXES.items():
                source = f"{self._folder_of(status)}/event_date={date}"
                moved_paths[status] += files.move_children(
                    self.spark, source, target, prefix
                )
        return moved_paths

    def read_with(self, moved_paths: Mapping[str, Collection[str]]) -> DataFrame:
        """Read the remaining staged files and ``moved_paths``, with a null ``event_date``.

        Avoids listing the Bronze files of other micro-batches.
        """
        reader = self.spark.read.schema(self.bronze.schema).option(
            "recursiveFileLookup", True
        )
        dfs_by_status = {
            status: reader.parquet(self._folder_of(status), *paths)
            for status, paths in moved_paths.items()
            if files.exists(self.spark, self._folder_of(status))
        }
        return union_with_label(_VALIDATION_STATUS_COLUMN, dfs_by_status)

    def _folder_of(self, status: str) -> str:
        return f"{self.folder}/rows/{_VALIDATION_STATUS_COLUMN}={status}"


def filter_by_validation_status(rows: DataFrame, status: str) -> DataFrame:
    """Filter staged ``rows`` to ``valid`` or ``rejected``. No-op without the status column."""
    return (
        rows.filter(F.col(_VALIDATION_STATUS_COLUMN) == status)
        if _VALIDATION_STATUS_COLUMN in rows.columns
        else rows
    )


@contextmanager
def landed(rows: DataFrame, bronze: Layer) -> Iterator[Landing]:
    """Stage validated Bronze ``rows`` in one pass without a shuffle, and clean up on exit."""
    is_same_day = F.col("event_date") == utc_date("kafka_ingest_ts")
    rows = rows.withColumn("event_date", F.when(is_same_day, F.col("event_date")))
    status = F.when(F.isnull("failure_reason"), "valid").otherwise("rejected")
    rows = rows.select(*bronze.schema.names, status.alias(_VALIDATION_STATUS_COLUMN))
    with files.scratch_folder(bronze.spark, f"{bronze.path}_landing") as staging_dir:
        rows.write.partitionBy(_VALIDATION_STATUS_COLUMN, "event_date").parquet(
            f"{staging_dir}/rows"
        )
        yield Landing(rows.sparkSession, staging_dir, bronze)
