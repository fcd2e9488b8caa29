"""Recovery of payments that were excluded from Silver as late or invalid."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.functions.instants import SECOND, floor_div, to_micros
from txnlake.functions.payloads import as_unambiguous_integer, as_unambiguous_number
from txnlake.operators.ingest import NumberReaders, parse_payload, with_event_time
from txnlake.operators.merges import exclude_known_events
from txnlake.operators.quality import with_failure_reason
from txnlake.operators.refine import (
    ALLOWED_LATENESS,
    deduplicate_events,
    is_late,
    with_micros_behind,
)
from txnlake.scaling.keys import semi_join

_LENIENT_READERS = NumberReaders(as_unambiguous_integer, as_unambiguous_number)


def find_dropped_late_events(
    valid_events: DataFrame,
    silver: DataFrame,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Find valid events that were dropped as late and never reached ``silver`` in another message.

    Events are deduplicated across batches. ``seconds_behind`` is the lag behind the batch's
    maximum event time, in whole seconds.
    """
    late_events = with_micros_behind(valid_events).filter(is_late(allowed_lateness))
    return (
        deduplicate_events(exclude_known_events(late_events, silver), within=())
        .withColumn(
            "seconds_behind", floor_div(F.col("micros_behind"), to_micros(SECOND))
        )
        .drop("micros_behind")
    )


def merge_recovered_events(
    silver: DataFrame, valid_events: DataFrame, recovered: DataFrame
) -> DataFrame:
    """Union ``silver``, built from ``valid_events``, with the valid events listed in ``recovered``.

    A recovered message is skipped if its event or transaction is already in ``silver``.
    """
    new_events = exclude_known_events(
        semi_join(valid_events, recovered, schemas.POSITION_COLUMNS), silver
    )
    new_silver_rows = new_events.withColumn(
        "silver_processed_ts", F.col("bronze_ingest_ts")
    )
    return silver.union(new_silver_rows.select(*silver.columns))


def revalidate_quarantined(quarantined: DataFrame) -> DataFrame:
    """Revalidate quarantined messages, coercing numbers that have the wrong JSON type.

    Only unambiguous values are accepted: ``"7"`` and ``7.0`` are, but ``true``, ``7.5`` as an
    id and ``"12,50"`` are not. The original Quarantine row is kept in ``stored``.
    """
    envelopes = quarantined.select(
        *schemas.ENVELOPE.names,
        "batch_id",
        F.struct(*schemas.QUARANTINE.names).alias("stored")
    )
    return with_failure_reason(
        with_event_time(parse_payload(envelopes, readers=_LENIENT_READERS))
    )
