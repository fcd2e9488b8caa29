"""Build Silver from valid events: drop late events and deduplicate by event and transaction id.

Each rule applies within a batch. ``batch_id`` is part of every key, so the same plan handles a
streaming micro-batch and a backfill of any number of batches.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.functions.instants import to_micros, micros_between
from txnlake.scaling.keys import broadcast_if_small, first_per_key, join_hot

ALLOWED_LATENESS = timedelta(minutes=10)

UNKNOWN_COUNT = math.inf

# The columns the rules need from a valid message. Notably, this excludes the raw payload.
EVENT_COLUMNS = (
    *schemas.PAYMENT.names,
    *schemas.ARRIVAL_ORDER,
    "event_date",
    "bronze_ingest_ts",
    "batch_id",
)


@dataclass(frozen=True)
class SilverRules:
    """Lateness and deduplication settings for a batch.

    ``lateness`` is the allowed lag behind the batch's maximum event time; None disables the check.
    ``arrival_order`` lists the sort columns that determine which duplicate arrived first.
    """

    lateness: timedelta | None = ALLOWED_LATENESS
    arrival_order: Sequence[str] = schemas.ARRIVAL_ORDER


def get_batch_max_event_time(valid_events: DataFrame) -> DataFrame:
    """Return the maximum event time of each batch."""
    return valid_events.groupBy("batch_id").agg(
        F.max("event_ts").alias("newest_event_ts")
    )


def with_micros_behind(
    valid_events: DataFrame,
    batch_bound: float | None = None,
    event_times: DataFrame | None = None,
) -> DataFrame:
    """Add ``micros_behind``: each event's lag behind the maximum event time of its batch.

    A window over ``batch_id`` would put a whole batch into one task, so the maxima are joined
    back instead. ``batch_bound`` is an upper bound on the number of batches; if omitted, they are
    counted first. With ``UNKNOWN_COUNT`` no job runs, and adaptive query execution chooses the
    join strategy. Pass ``event_times`` to avoid a second scan of ``valid_events``: it must hold
    event times by ``batch_id``, including each batch's maximum.
    """
    max_event_times = get_batch_max_event_time(
        valid_events if event_times is None else event_times
    )
    return (
        join_hot(
            valid_events, broadcast_if_small(max_event_times, batch_bound), ["batch_id"]
        )
        .withColumn("micros_behind", micros_between("event_ts", "newest_event_ts"))
        .drop("newest_event_ts")
    )


def is_late(allowed_lateness: timedelta) -> Column:
    """Check if ``micros_behind`` exceeds the allowed lateness. An event at the limit is on time."""
    return F.col("micros_behind") > to_micros(allowed_lateness)


def drop_late(
    valid_events: DataFrame,
    allowed_lateness: timedelta | None = ALLOWED_LATENESS,
    batch_bound: float | None = None,
    event_times: DataFrame | None = None,
) -> DataFrame:
    """Drop events more than ``allowed_lateness`` behind the maximum event time of their batch.

    Unlike a watermark, this ignores other batches. A single far-future event makes the rest of
    its batch late.
    """
    if allowed_lateness is None:
        return valid_events
    events_with_lag = with_micros_behind(valid_events, batch_bound, event_times)
    return events_with_lag.filter(~is_late(allowed_lateness)).drop("micros_behind")


def deduplicate_events(
    events: DataFrame,
    within: Sequence[str] = ("batch_id",),
    order: Sequence[str] = schemas.ARRIVAL_ORDER,
) -> DataFrame:
    """Deduplicate by event id and then by transaction id, keeping the first row of each."""
    for id_col in ("event_id", "transaction_id"):
        events = first_per_key(events, [id_col, *within], order)
    return events


def to_silver(
    valid_events: DataFrame,
    rules: SilverRules = SilverRules(),
    batch_bound: float | None = None,
    extra_cols: Sequence[str] = (),
    event_times: DataFrame | None = None,
) -> DataFrame:
    """Build Silver rows from valid events, using the Bronze ingest time as the processing time.

    ``extra_cols`` names further columns to keep. See :func:`with_micros_behind` for
    ``event_times``.
    """
    on_time_events = drop_late(valid_events, rules.lateness, batch_bound, event_times)
    deduplicated = deduplicate_events(on_time_events, order=rules.arrival_order)
    return deduplicated.withColumn(
        "silver_processed_ts", F.col("bronze_ingest_ts")
    ).select(*schemas.SILVER.names, *extra_cols)
