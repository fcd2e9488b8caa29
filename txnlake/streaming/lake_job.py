"""The lake job: stream a topic into Bronze, Quarantine, Silver, Gold and the snapshot."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlake import schemas
from txnlake.jobs.maintenance import replay_bronze
from txnlake.operators.ingest import decode_envelope
from txnlake.operators.quality import validate_messages
from txnlake.sources.layer import create_empty_df
from txnlake.sources.topics import FolderTopic, StartPosition, Topic
from txnlake.streaming.delivery import Delivery
from txnlake.streaming.gold_tables import refresh_gold_tables
from txnlake.streaming.lake_writer import LakeWriter
from txnlake.streaming.marks import Marks
from txnlake.streaming.runner import (
    DEFAULT_TRIGGER,
    UNTIL_CAUGHT_UP,
    Checkpoint,
    Trigger,
    for_each_delivery,
)

log = logging.getLogger(__name__)

# Updates a downstream table after a micro-batch has been written to the lake.
DeliveryCallback = Callable[[Delivery], None]


def start_lake_job(
    source: Topic,
    writer: LakeWriter,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    start: StartPosition = StartPosition.LATEST,
    clock: datetime | None = None,
    follow_ups: Sequence[DeliveryCallback] = (),
) -> StreamingQuery:
    """Stream ``source`` into the writer's lake, resuming from ``checkpoint``.

    ``start`` applies only to a new checkpoint. ``clock`` overrides the processing timestamp added
    to rows. The ``follow_ups`` callbacks run for each micro-batch with valid rows, after it is
    written and before it is checkpointed.
    """
    writer.settle(partial(_log_and_notify, follow_ups))
    return _start_lake_query(
        source, writer, checkpoint, trigger, start, clock, follow_ups, defer=False
    )


def catch_up_lake(
    source: Topic,
    writer: LakeWriter,
    checkpoint: str,
    start: StartPosition = StartPosition.LATEST,
    clock: datetime | None = None,
    follow_ups: Sequence[DeliveryCallback] = (),
    wait: Callable[[StreamingQuery], object] = StreamingQuery.awaitTermination,
) -> None:
    """Run the lake job until it has written all data currently available in ``source``.

    A rate-limited folder source may split a batch across many micro-batches. In that case they
    write only Bronze and Quarantine, and the derived layers are computed once, at the end.
    """
    defer = (
        isinstance(source, FolderTopic)
        and source.is_rationed()
        and "bronze" in writer.layers
    )
    wait(
        _start_lake_query(
            source, writer, checkpoint, UNTIL_CAUGHT_UP, start, clock, follow_ups, defer
        )
    )
    writer.settle(partial(_log_and_notify, follow_ups))


def rebuild_lake(
    source: Topic,
    writer: LakeWriter,
    checkpoint: str,
    reset: bool = False,
    lateness: timedelta | None = None,
    clock: datetime | None = None,
) -> None:
    """Rebuild the lake from the entire topic, as a single batch with ID 0.

    Late-event filtering is off by default because it would drop most of a backlog. Replacing an
    existing lake or checkpoint requires ``reset``. The lake job can then resume from the same
    checkpoint to process newer messages.
    """
    lake, spark = writer.lake, writer.lake.spark
    checkpoint_state = Checkpoint(spark, checkpoint)
    if checkpoint_state.read_note() or any(
        layer.exists() for layer in lake.layers().values()
    ):
        if not reset:
            raise FileExistsError(
                f"{lake.root} or {checkpoint} is in use; ask for a reset."
            )
        checkpoint_state.start_over()
    checkpoint_state.write_note(rebuilding=True)
    writer = replace(writer, rules=replace(writer.rules, lateness=lateness))
    deliveries = []

    def process_micro_batch(envelopes: DataFrame, micro_batch_id: int) -> None:
        write_fn = writer.land if deliveries else writer.write_anew
        deliveries.append(write_fn(_with_batch_id(envelopes, 0)))
        _log_and_notify((), deliveries[-1])

    envelopes = decode_envelope(source.stream(spark, StartPosition.EARLIEST), clock)
    query = for_each_delivery(
        envelopes,
        process_micro_batch,
        "lake",
        checkpoint_state.location,
        UNTIL_CAUGHT_UP,
    )
    query.awaitTermination()
    if not deliveries:
        process_micro_batch(create_empty_df(spark, schemas.ENVELOPE), 0)
    if len(deliveries) > 1:
        # The batch spanned several micro-batches, so recompute the derived layers now it is complete.
        replay_bronze(lake, writer.rules, writer.window, writer.layers)
    refresh_gold_tables(lake)
    checkpoint_state.write_note(first_batch=1)


def _start_lake_query(
    source: Topic,
    writer: LakeWriter,
    checkpoint: str,
    trigger: Trigger,
    start: StartPosition,
    clock: datetime | None,
    follow_ups: Sequence[DeliveryCallback],
    defer: bool,
) -> StreamingQuery:
    spark = writer.lake.spark
    checkpoint_state = Checkpoint(spark, checkpoint)
    # A new checkpoint restarts micro-batch IDs at 0, but the lake's batch IDs must keep increasing.
    last_batch = Marks.of(writer.lake).last_batch
    metadata = checkpoint_state.begin(
        source, start, first_batch=0 if last_batch is None else last_batch + 1
    )
    if metadata.get("rebuilding"):
        raise RuntimeError(
            f"A rebuild of {writer.lake.root} did not finish. Run it again first."
        )

    def read_full_topic() -> DataFrame:
        return validate_messages(source.read(spark), clock)

    def process_micro_batch(envelopes: DataFrame, micro_batch_id: int) -> None:
        label = f"{metadata['id']}-{micro_batch_id}"
        if "batch_id" in envelopes.columns:
            delivery = writer.write(envelopes, label, read_full_topic, defer)
        else:
            delivery = writer.write(
                _with_batch_id(envelopes, metadata["first_batch"] + micro_batch_id),
                label,
            )
        _log_and_notify(() if defer else follow_ups, delivery)

    # Add the processing time on the stream so that it is checkpointed and stays the same on retry.
    envelopes = decode_envelope(source.stream(spark, start), clock)
    return for_each_delivery(
        envelopes, process_micro_batch, "lake", checkpoint_state.location, trigger
    )


def _with_batch_id(envelopes: DataFrame, batch_id: int) -> DataFrame:
    return envelopes.withColumn("batch_id", F.lit(batch_id).cast("long"))


def _log_and_notify(follow_ups: Sequence[DeliveryCallback], delivery: Delivery) -> None:
    """Log the micro-batch's statistics and call ``follow_ups`` if it had any valid messages."""
    if not delivery.messages:
        log.info("A delivery was empty.")
        return
    log.info(
        "Batches %d to %d hold %d messages, %d of them invalid.%s",
        delivery.first_batch,
        delivery.last_batch,
        delivery.messages,
        delivery.invalid,
        (
            ""
            if delivery.silver_rows is None
            else f" Silver has {delivery.silver_rows} of them."
        ),
    )
    if delivery.last_valid_batch is not None:
        for callback in follow_ups:
            callback(delivery)
