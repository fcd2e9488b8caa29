"""Topics of keyed messages, backed by a Kafka cluster or a Parquet archive."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from enum import Enum
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.functions.instants import periods_since_epoch
from txnlake.scaling.frames import repartition_across_cores, is_underpartitioned
from txnlake.sources import files

_KAFKA_SCHEME = "kafka://"

# FolderTopic interleaves offsets across up to this many write tasks and fails if there are more.
_OFFSET_STRIDE = 2**24

# Sentinel for a partition's earliest offset in the connector's startingOffsets option.
_EARLIEST_OFFSET = -2

# Starting offset per partition. Unlisted partitions are read from their earliest offset.
PartitionOffsets = Mapping[int, int]


class StartPosition(str, Enum):
    """The position from which a job with a new checkpoint starts reading."""

    EARLIEST = "earliest"
    LATEST = "latest"


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector: credentials, ``maxOffsetsPerTrigger``,
    ``minPartitions`` and so on. ``connector`` may name another compatible data source format.
    """

    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def reader_options(self, start: StartPosition | PartitionOffsets) -> dict[str, str]:
        """Return reader options that tolerate data loss and split large partitions across tasks.

        The connector requires an offset for every partition and fails if the topic has partitions
        above the highest one in ``start``. In that case, set ``startingOffsets`` in ``options``.
        """
        if isinstance(start, Mapping):
            offsets = {
                partition: start.get(partition, _EARLIEST_OFFSET)
                for partition in range(max(start) + 1)
            }
            starting_offsets = json.dumps({self.name: offsets})
        else:
            starting_offsets = StartPosition(start).value
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": "500000",
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return writer options for an idempotent producer that waits for all replica acks."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            "kafka.linger.ms": "50",
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        reader = spark.read.format(self.connector).options(
            **self.reader_options(StartPosition.EARLIEST)
        )
        return from_kafka_records(reader.load())

    def create(self, spark: SparkSession) -> "KafkaTopic":
        """No-op: Kafka topics are created on the cluster."""
        return self

    def stream(
        self,
        spark: SparkSession,
        start: StartPosition | PartitionOffsets = StartPosition.EARLIEST,
    ) -> DataFrame:
        """Read the topic as a stream. ``start`` applies only to a new checkpoint."""
        reader = spark.readStream.format(self.connector).options(
            **self.reader_options(start)
        )
        return _filter_from_offsets(from_kafka_records(reader.load()), start)

    def skip_backlog(self, spark: SparkSession, checkpoint: str) -> None:
        """No-op: the connector records the latest offsets when the stream starts."""

    def publish(self, messages: DataFrame, write_id: str | None = None) -> None:
        """Publish ``kafka_key``, ``kafka_value`` and any ``kafka_headers``, at least once."""
        records = to_kafka_records(messages)
        records.write.format(self.connector).options(**self.writer_options()).mode(
            "append"
        ).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic archived as a Parquet file or directory, with a ``batch_id`` per message.

    ``options`` are passed to Spark's file stream source, for example ``maxFilesPerTrigger``.
    """

    path: str
    name: str = "transactions"
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 3
    batch_interval: timedelta = timedelta(seconds=10)

    def read(self, spark: SparkSession, headers: bool = False) -> DataFrame:
        """Read the topic's current messages, optionally including ``kafka_headers``."""
        extra_schemas = [schemas.HEADERS] if headers else []
        reader = spark.read.schema(
            schemas.schema(schemas.BATCHED_MESSAGE, *extra_schemas)
        )
        return reader.option("recursiveFileLookup", True).parquet(self.path)

    def create(self, spark: SparkSession) -> "FolderTopic":
        """Create the directory if it is missing, so consumers can start before any producer."""
        files.make_folder(spark, self.path)
        return self

    def stream(
        self,
        spark: SparkSession,
        start: StartPosition | PartitionOffsets = StartPosition.EARLIEST,
    ) -> DataFrame:
        """Read the topic as a stream. To start at the end, call :meth:`skip_backlog` first."""
        reader = spark.readStream.schema(schemas.BATCHED_MESSAGE).options(
            **self.options
        )
        if not files.is_file(spark, self.path):
            reader = reader.option("recursiveFileLookup", True)
            return _filter_from_offsets(reader.parquet(self.path), start)
        # The file source accepts directories and glob patterns, but not a single file path.
        parent, _, name = files.qualify_path(spark, self.path).rpartition("/")
        messages = _filter_from_offsets(reader.parquet(f"{parent}/{{{name}}}"), start)
        return (
            repartition_across_cores(messages)
            if is_underpartitioned(self.read(spark))
            else messages
        )

    def skip_backlog(self, spark: SparkSession, checkpoint: str) -> None:
        """Mark all existing files as consumed in ``checkpoint`` without reading them."""
        writer = self.stream(spark).writeStream.foreachBatch(
            lambda batch_df, batch_id: None
        )
        writer = writer.option("checkpointLocation", checkpoint).trigger(
            availableNow=True
        )
        writer.start().awaitTermination()

    def publish(self, messages: DataFrame, write_id: str | None = None) -> None:
        """Append ``kafka_key``, ``kafka_value``, ``kafka_ingest_ts`` and any ``kafka_headers``.

        Messages are hash-partitioned by key. Offsets increase across calls but are not consecutive,
        so each task can assign its own without a shuffle. Publishing is idempotent for a given
        ``write_id``. Concurrent producers are not supported.
        """
        row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
        task_id = F.when(
            F.spark_partition_id() < _OFFSET_STRIDE, F.spark_partition_id()
        ).otherwise(
            F.raise_error(
                f"Offsets would collide: publish from at most {_OFFSET_STRIDE} tasks."
            )
        )
        base_offset = self._end_offset(messages.sparkSession)
        messages_with_offsets = messages.withColumns(
            {
                "kafka_topic": F.lit(self.name),
                "kafka_partition": F.pmod(F.hash("kafka_key"), F.lit(self.partitions)),
                "kafka_offset": base_offset + row_index * _OFFSET_STRIDE + task_id,
                "batch_id": periods_since_epoch("kafka_ingest_ts", self.batch_interval),
            }
        )
        self.archive(messages_with_offsets, write_id)

    def archive(self, messages: DataFrame, write_id: str | None = None) -> None:
        """Append messages that already have partitions, offsets and batch IDs."""
        spark = messages.sparkSession
        write_id = write_id or uuid4().hex
        if files.is_write_complete(spark, f"{self.path}/{write_id}"):
            return
        if metadata := files.read_note(spark, self._offsets_note()):
            files.write_note(
                spark,
                self._offsets_note(),
                metadata | {"since": [*metadata["since"], write_id]},
            )
        header_columns = [
            name for name in schemas.HEADERS.names if name in messages.columns
        ]
        df = messages.select(*schemas.BATCHED_MESSAGE.names, *header_columns)
        df.write.mode("overwrite").parquet(f"{self.path}/{write_id}")

    def is_rationed(self) -> bool:
        """Return whether a per-trigger rate limit can split the backlog across micro-batches."""
        return any(name.lower().endswith("pertrigger") for name in self.options)

    def _end_offset(self, spark: SparkSession) -> int:
        """Compute and save the end offset, scanning only files added since it was last saved."""
        if metadata := files.read_note(spark, self._offsets_note()):
            end_offset, unread_paths = metadata["end"], [
                f"{self.path}/{write_id}" for write_id in metadata["since"]
            ]
        else:
            end_offset, unread_paths = 0, [self.path]
        if paths := [path for path in unread_paths if files.children(spark, path)]:
            reader = spark.read.schema("kafka_offset long").option(
                "recursiveFileLookup", True
            )
            end_offset = max(
                end_offset,
                reader.parquet(*paths).agg(F.max("kafka_offset") + 1).first()[0] or 0,
            )
        files.write_note(spark, self._offsets_note(), {"end": end_offset, "since": []})
        return end_offset

    def _offsets_note(self) -> str:
        return f"{self.path}/_offsets.json"


Topic = KafkaTopic | FolderTopic


def open_topic(uri: str, options: Mapping[str, str] | None = None) -> Topic:
    """Open a topic from a ``kafka://host:port[,host:port]/name`` URI or a file system path."""
    if not uri.startswith(_KAFKA_SCHEME):
        return FolderTopic(uri, options=options or {})
    servers, _, name = uri.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {_KAFKA_SCHEME}host:port/topic, got {uri!r}.")
    return KafkaTopic(servers, name, options or {})


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to match the message schema."""
    columns = ("key", "topic", "partition", "offset", "timestamp", "value")
    return records.select(*columns).toDF(*schemas.MESSAGE.names)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Select the columns for the Kafka sink. Kafka assigns the timestamp, partition and offset."""
    columns = [F.col("kafka_key").alias("key"), F.col("kafka_value").alias("value")]
    if "kafka_headers" in messages.columns:
        headers = F.map_entries(F.col("kafka_headers").cast("map<string, binary>"))
        columns.append(headers.alias("headers"))
    return messages.select(*columns)


def _filter_from_offsets(
    messages: DataFrame, start: StartPosition | PartitionOffsets
) -> DataFrame:
    """Keep messages at or after their partition's starting offset.

    The first predicate lets Parquet skip row groups; the second is the exact filter.
    """
    if not isinstance(start, Mapping):
        return messages
    partitions, offsets = (
        ", ".join(map(str, values)) for values in (start, start.values())
    )
    offset_map_sql = f"map_from_arrays(array({partitions}), array({offsets}))"
    return messages.filter(
        f"kafka_offset >= {min(start.values())} OR kafka_partition NOT IN ({partitions})"
    ).filter(
        f"kafka_offset >= coalesce(try_element_at({offset_map_sql}, kafka_partition), kafka_offset)"
    )
