"""Helpers for starting streaming queries and managing their checkpoints across runs."""

import hashlib
from collections.abc import Callable
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnlake.session import default_settings, local_defaults
from txnlake.sources import files
from txnlake.sources.topics import StartPosition, Topic

# Processing-time trigger interval. None processes all available messages and then stops.
Trigger = timedelta | None
DEFAULT_TRIGGER = timedelta(seconds=10)
UNTIL_CAUGHT_UP = None

# Each query runs in a cloned session, which uses these defaults unless the original sets them.
_STREAM_DEFAULTS = {
    # A micro-batch is cached for only seconds, and compressing it costs half as much as parsing it.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Keep state on executor disks rather than on the heap, and upload only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report requires a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Checkpoint:
    """A job's checkpoint directory, with one subdirectory per generation.

    A reset starts a new generation and leaves earlier ones untouched and unread, so a job never
    has to delete from a caller-supplied path.
    """

    _PREFIX = "generation-"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.generation = max(
            files.list_child_numbers(spark, root, self._PREFIX), default=0
        )

    @property
    def location(self) -> str:
        """The path where Spark stores the current generation's offsets and state."""
        return f"{self.root}/{self._PREFIX}{self.generation}/stream"

    def read_note(self) -> dict | None:
        """Return the current generation's metadata, or None if it is not initialized."""
        return files.read_note(self.spark, self._note_path())

    def write_note(self, **metadata) -> dict:
        """Initialize the current generation by writing ``metadata`` with a unique ``id`` added."""
        metadata["id"] = uuid4().hex
        files.write_note(self.spark, self._note_path(), metadata)
        return metadata

    def begin(self, source: Topic, start_position: StartPosition, **metadata) -> dict:
        """Return the current generation's metadata, initializing at ``start_position`` if new."""
        if (existing_metadata := self.read_note()) is not None:
            return existing_metadata
        if StartPosition(start_position) is StartPosition.LATEST:
            source.skip_backlog(self.spark, self.location)
        return self.write_note(**metadata)

    def start_over(self) -> None:
        """Reset the checkpoint by advancing to a new generation."""
        self.generation += 1

    def _note_path(self) -> str:
        return f"{self.root}/{self._PREFIX}{self.generation}/begun.json"


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    name: str,
    checkpoint_path: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start ``writer`` with its checkpoint at ``checkpoint_path`` and a query name unique to it."""
    if trigger is UNTIL_CAUGHT_UP:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.total_seconds()} seconds")
    suffix = hashlib.sha256(checkpoint_path.encode()).hexdigest()[:8]
    writer = writer.queryName(f"{name}_{suffix}").option(
        "checkpointLocation", checkpoint_path
    )
    with default_settings(spark, _STREAM_DEFAULTS | local_defaults(spark)):
        return writer.start()


def for_each_delivery(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    name: str,
    checkpoint_path: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch's new or updated rows and its ID.

    An incomplete micro-batch is replayed after a failure, so ``handler`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(handler)
    return start_query(stream_df.sparkSession, writer, name, checkpoint_path, trigger)
