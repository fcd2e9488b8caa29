"""Deduplication of valid events over a stream's entire lifetime, as the input to live tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlake import schemas
from txnlake.operators.quality import validate_messages, get_valid_events
from txnlake.scaling.frames import run_concurrently
from txnlake.schemas import BOOLEAN, INT, LONG, TIMESTAMP
from txnlake.sources.changelog import ChangeLog
from txnlake.sources.topics import Topic
from txnlake.streaming.runner import DEFAULT_TRIGGER, Trigger, for_each_delivery

EVENT_SCHEMA = schemas.schema(
    schemas.PAYMENT, kafka_partition=INT, kafka_offset=LONG, kafka_ingest_ts=TIMESTAMP
)


@dataclass(frozen=True)
class EventChanges:
    """The changes that one micro-batch made to the deduplicated events.

    ``delivery`` is the micro-batch ID. ``added`` holds new events and the replacements for
    superseded ones. ``withdrawn`` holds the superseded versions, or None in the usual case that
    there are none. ``events_matching`` reads the events that match the values in a given
    DataFrame, as of the end of this micro-batch.
    """

    delivery: int
    added: DataFrame
    withdrawn: DataFrame | None
    events_matching: Callable[[DataFrame], DataFrame]


class EventDeduplicator:
    """Stores the earliest message for each event ID in ``folder/events``.

    Messages are ordered by their own timestamps and positions, not by processing order.
    ``dropDuplicates`` cannot guarantee that, and it shuffles all duplicates of an event to one
    task. A streaming minimum per event ID avoids both problems: it is partially aggregated before
    the shuffle, and an earlier message that arrives late supersedes the stored version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        log_schema = schemas.schema(EVENT_SCHEMA, displaces=BOOLEAN)
        self._log = ChangeLog(spark, f"{folder}/events", log_schema, ["event_id"])

    def start(
        self,
        source: Topic,
        *listeners: Callable[[EventChanges], None],
        trigger: Trigger = DEFAULT_TRIGGER,
    ) -> StreamingQuery:
        """Consume ``source``, notifying ``listeners`` before each micro-batch is checkpointed."""

        def process_micro_batch(updates_df: DataFrame, micro_batch_id: int) -> None:
            self._log.upsert(micro_batch_id, updates_df)
            if listeners:
                changes = self._changes(micro_batch_id)
                run_concurrently(
                    self.spark, *[partial(listener, changes) for listener in listeners]
                )

        updates_df = _get_first_message_updates(
            get_valid_events(validate_messages(source.stream(self.spark)))
        )
        return for_each_delivery(
            updates_df,
            process_micro_batch,
            "events",
            f"{self.folder}/checkpoint",
            trigger,
        )

    def read(self) -> DataFrame:
        """Return the deduplicated events, one row per event ID."""
        return self._log.read().select(*EVENT_SCHEMA.names)

    def _changes(self, micro_batch_id: int) -> EventChanges:
        added_df = self._log.written_by(micro_batch_id)
        superseded_df = None
        superseded_ids_df = added_df.filter("displaces").select("event_id")
        if micro_batch_id > 0 and not superseded_ids_df.isEmpty():
            superseded_df = self._log.read(
                before=micro_batch_id, matching=superseded_ids_df
            )
        return EventChanges(
            micro_batch_id,
            added_df,
            superseded_df,
            partial(self._log.read, micro_batch_id + 1),
        )


def _get_first_message_updates(valid_df: DataFrame) -> DataFrame:
    """Return each event's earliest message, emitted only in the micro-batch that contains it.

    In a streaming plan, ``current_timestamp`` is the micro-batch timestamp, even on a retry, so it
    distinguishes messages in this micro-batch from those already in the state store.
    """
    other_columns = [
        name
        for name in EVENT_SCHEMA.names
        if name not in (*schemas.ARRIVAL_ORDER, "event_id")
    ]
    return (
        valid_df.withColumn("delivered", F.current_timestamp())
        .groupBy("event_id")
        .agg(
            F.min(F.struct(*schemas.ARRIVAL_ORDER, "delivered", *other_columns)).alias(
                "first"
            ),
            (F.min("delivered") != F.max("delivered")).alias("displaces"),
        )
        .filter(F.col("first.delivered") == F.current_timestamp())
        .select("event_id", "first.*", "displaces")
    )
