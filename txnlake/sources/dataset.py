"""Readers for a directory of exported tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnlake import schemas
from txnlake.sources.topics import FolderTopic


@dataclass(frozen=True)
class Dataset:
    """The topic archive, the outbox and the stored layers of one deployment."""

    spark: SparkSession
    folder: str

    def topic(self) -> FolderTopic:
        """Return the payments topic."""
        return FolderTopic(self._path("topic_messages"))

    def messages(self) -> DataFrame:
        """Read the payments topic as a batch DataFrame."""
        return self.topic().read(self.spark)

    def dead_letters(self) -> DataFrame:
        """Read the messages in the dead-letter topic."""
        return self._read("dead_letters", schemas.MESSAGE)

    def outbox(self) -> DataFrame:
        """Read the payments waiting to be published."""
        return self._read("outbox_payments", schemas.OUTBOX)

    def offset_commits(self) -> DataFrame:
        """Read all offset commits of the topic's consumer groups."""
        return self._read("group_offsets", schemas.OFFSET_COMMIT)

    def envelopes(self) -> DataFrame:
        """Read the Bronze layer. Exports omit the fields parsed from ``raw_value``."""
        export_schema = schemas.schema(
            schemas.ENVELOPE, event_date=schemas.DATE, batch_id=schemas.LONG
        )
        return self._read("stored_bronze", export_schema)

    def quarantine(self) -> DataFrame:
        """Read the Quarantine layer, renaming the exported ``timestamp_text`` to ``timestamp``."""
        export_schema = schemas.schema(
            schemas.QUARANTINE, timestamp_text=schemas.STRING
        )
        df = self._read("stored_quarantine", export_schema).drop("timestamp")
        return df.withColumnRenamed("timestamp_text", "timestamp").select(
            *schemas.QUARANTINE.names
        )

    def silver(self) -> DataFrame:
        """Read the Silver layer."""
        return self._read("stored_silver", schemas.SILVER)

    def gold(self) -> DataFrame:
        """Read the Gold layer."""
        return self._read("stored_gold", schemas.GOLD)

    def dispute_labels(self) -> DataFrame:
        """Read the dispute labels of transactions with a known outcome."""
        return self._read("dispute_labels", schemas.DISPUTE_LABEL)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))
