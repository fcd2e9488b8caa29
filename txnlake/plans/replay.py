"""Helpers that replay an exported topic with a fixed clock for deterministic output."""

from collections.abc import Callable, Collection, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators.quality import validate_messages, get_valid_events
from txnlake.operators.refine import EVENT_COLUMNS, to_silver
from txnlake.scaling.frames import spread
from txnlake.sources.dataset import Dataset
from txnlake.sources.lake import ALL_LAYERS, Lake
from txnlake.sources.topics import StartPosition, Topic
from txnlake.sources.workspace import new_run_path, materialize
from txnlake.streaming.lake_job import DeliveryCallback, catch_up_lake
from txnlake.streaming.lake_writer import LakeWriter
from txnlake.streaming.runner import UNTIL_CAUGHT_UP
from txnlake.streaming.unique_events import EventChanges, EventDeduplicator

# Processing timestamp assigned to replayed rows.
REPLAY_TIME = datetime(2025, 4, 3, tzinfo=timezone.utc)

# Ingestion time at which recovery drills interrupt the replay.
INTERRUPTION_TIME = datetime(2025, 4, 1, tzinfo=timezone.utc)


def new_lake(spark: SparkSession, table_format: str = "parquet") -> Lake:
    """Create an empty lake in the workspace."""
    return Lake(spark, new_run_path(spark, "lake"), table_format)


def run_until_caught_up(
    source: Topic,
    writer: LakeWriter,
    start_position: StartPosition = StartPosition.EARLIEST,
    follow_ups: Sequence[DeliveryCallback] = (),
) -> None:
    """Run the lake job until it catches up with ``source``, checkpointing under the lake root."""
    catch_up_lake(
        source,
        writer,
        f"{writer.lake.root}/checkpoint",
        start_position,
        REPLAY_TIME,
        follow_ups,
    )


def stream_to_new_lake(
    spark: SparkSession,
    data_dir: str,
    layers: Collection[str] = ALL_LAYERS,
    table_format: str = "parquet",
) -> Lake:
    """Stream the whole topic into the given ``layers`` of a new lake and return the lake."""
    lake = new_lake(spark, table_format)
    run_until_caught_up(
        Dataset(spark, data_dir).topic(), LakeWriter(lake, layers=layers)
    )
    return lake


def run_unique_events_stream(
    spark: SparkSession, data_dir: str, *listeners: Callable[[EventChanges], None]
) -> EventDeduplicator:
    """Stream the whole topic's deduplicated events into a new table and notify ``listeners``."""
    topic = Dataset(spark, data_dir).topic()
    deduplicator = EventDeduplicator(spark, new_run_path(spark, "events"))
    deduplicator.start(topic, *listeners, trigger=UNTIL_CAUGHT_UP).awaitTermination()
    return deduplicator


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic as a batch DataFrame with enough partitions to parse it on all cores."""
    return spread(Dataset(spark, data_dir).messages())


def read_validated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all topic messages, parsed and validated against the lake's rules."""
    return validate_messages(topic_messages(spark, data_dir), REPLAY_TIME)


def stage_topic_events(
    spark: SparkSession, data_dir: str, columns: Collection[str] = EVENT_COLUMNS
) -> DataFrame:
    """Materialize the topic's valid events, since the late-event filter reads them twice."""
    return materialize(
        get_valid_events(read_validated_messages(spark, data_dir)).select(*columns)
    )


def build_topic_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Silver rows that the lake job would produce from the topic."""
    return to_silver(stage_topic_events(spark, data_dir))
