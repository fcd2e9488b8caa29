"""Classify message outcomes under the lake's rules and simulate alternative settings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.functions.instants import (
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    periods_since_epoch,
)
from txnlake.operators.quality import validate_messages
from txnlake.operators.refine import (
    ALLOWED_LATENESS,
    drop_late,
    deduplicate_events,
    is_late,
    with_micros_behind,
)
from txnlake.operators.validation import validate
from txnlake.scaling.frames import union_with_label
from txnlake.scaling.keys import broadcast_if_small, join_hot

# How far a producer's clock may run ahead of Kafka's before its events count as future-dated.
CLOCK_SKEW_TOLERANCE = timedelta(minutes=1)

# Default lateness thresholds and trigger intervals for the parameter sweeps.
LATENESS_SWEEP_MINUTES = (1, 2, 5, 10, 30, 60, 1440)
TRIGGER_SWEEP_SECONDS = (2, 10, 60, 600)


def is_future_dated(tolerance: timedelta = CLOCK_SKEW_TOLERANCE) -> Column:
    """Return whether the event time is more than ``tolerance`` after the Kafka timestamp."""
    return micros_between("kafka_ingest_ts", "event_ts") > to_micros(tolerance)


def classify_message_outcomes(
    valid: DataFrame, invalid: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return each message's outcome (``fate``) and, for duplicates, the retained position."""
    with_lag = with_micros_behind(valid)
    on_time = with_lag.filter(~is_late(lateness))
    first_events = _get_first_per_batch(on_time, "event_id")
    first_transactions = _get_first_per_batch(
        first_events.select("batch_id", "kept.*"), "transaction_id"
    )

    def is_duplicate_of(retained_col: str) -> Column:
        return (
            F.col(f"{retained_col}.kafka_partition") != F.col("kafka_partition")
        ) | (F.col(f"{retained_col}.kafka_offset") != F.col("kafka_offset"))

    joined = with_lag
    for first_records, id_col in (
        (first_events, "event_id"),
        (first_transactions, "transaction_id"),
    ):
        duplicated = first_records.filter(F.col("copies") > 1)
        lookup = duplicated.select(
            id_col, "batch_id", F.col("kept").alias(f"by_{id_col}")
        )
        joined = join_hot(joined, lookup, [id_col, "batch_id"], "left")
    outcome = (
        F.when(is_late(lateness), "late")
        .when(is_duplicate_of("by_event_id"), "duplicate_event")
        .when(is_duplicate_of("by_transaction_id"), "duplicate_transaction")
        .otherwise("silver")
    )
    retained = F.when(F.col("fate") == "duplicate_event", F.col("by_event_id")).when(
        F.col("fate") == "duplicate_transaction", F.col("by_transaction_id")
    )
    message_cols = (*schemas.POSITION_COLUMNS, "batch_id")
    classified = joined.withColumn("fate", outcome).select(
        *message_cols,
        "fate",
        retained["kafka_partition"].alias("kept_partition"),
        retained["kafka_offset"].alias("kept_offset"),
    )
    quarantined = invalid.select(*message_cols, F.lit("quarantined").alias("fate"))
    return classified.unionByName(quarantined, allowMissingColumns=True)


def compare_validation_outcomes(messages: DataFrame) -> DataFrame:
    """Count messages for each combination of lake outcome and validator outcome."""
    validated = validate_messages(validate(messages).select(*messages.columns, "error"))
    example = F.min(F.struct(*schemas.POSITION_COLUMNS))
    return validated.groupBy(
        F.coalesce("failure_reason", F.lit("valid")).alias("lake_outcome"),
        F.coalesce("error", F.lit("accepted")).alias("validator_outcome"),
    ).agg(
        F.count("*").alias("messages"),
        F.bool_or(F.isnull("failure_reason") != F.isnull("error")).alias("disagree"),
        example["kafka_partition"].alias("example_partition"),
        example["kafka_offset"].alias("example_offset"),
    )


def find_clock_skew_drops(
    valid: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """For each batch with a future-dated event, summarize the on-time payments it made late."""
    events = valid.withColumn("future", is_future_dated())
    affected_batches = (
        events.groupBy("batch_id")
        .agg(
            F.count_if("future").alias("future_messages"),
            F.max("event_ts").alias("newest_event_ts"),
            F.max(F.when(~F.col("future"), F.col("event_ts"))).alias("newest_sound_ts"),
        )
        .filter(F.col("future_messages") > 0)
    )
    late = micros_between("event_ts", "newest_event_ts") > to_micros(lateness)
    on_time_without_skew = micros_between("event_ts", "newest_sound_ts") <= to_micros(
        lateness
    )
    dropped_by_skew = late & on_time_without_skew & ~F.col("future")
    return (
        join_hot(events, broadcast_if_small(affected_batches), ["batch_id"])
        .groupBy("batch_id", "future_messages", "newest_event_ts")
        .agg(
            F.count_if(late).alias("late_messages"),
            F.count_if(dropped_by_skew).alias("evicted_messages"),
            _sum_amount_where(dropped_by_skew).alias("evicted_revenue"),
        )
    )


def sweep_lateness_thresholds(
    valid: DataFrame, minutes: Sequence[int] = LATENESS_SWEEP_MINUTES
) -> DataFrame:
    """Report what each lateness threshold would drop, using one aggregation for all thresholds.

    A transaction is lost if even its least delayed message is dropped.
    """
    with_lag = with_micros_behind(valid)
    min_lag = F.min("micros_behind").alias("micros_behind")
    transaction_lags = with_lag.groupBy("transaction_id").agg(min_lag)
    is_message = F.col("unit") == "message"

    def build_metrics(threshold: int) -> Column:
        late = is_late(threshold * MINUTE)
        dropped_count = F.count_if(late & is_message)
        return F.struct(
            F.lit(threshold).alias("bound_minutes"),
            dropped_count.alias("dropped_messages"),
            _sum_amount_where(late).alias("dropped_revenue"),
            F.try_divide(dropped_count, F.count_if(is_message)).alias("dropped_share"),
            F.count_if(late & ~is_message).alias("lost_transactions"),
        )

    return (
        union_with_label("unit", {"message": with_lag, "transaction": transaction_lags})
        .agg(F.array(*map(build_metrics, minutes)).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def sweep_trigger_intervals(
    valid: DataFrame, seconds: Sequence[int] = TRIGGER_SWEEP_SECONDS
) -> DataFrame:
    """Summarize what Silver would contain for each trigger interval in ``seconds``.

    Longer intervals remove more duplicates, but they also drop more events as late.
    """
    # Give each interval disjoint batch ids so that all intervals are evaluated in one pass.
    periods = [
        periods_since_epoch("kafka_ingest_ts", duration * SECOND)
        for duration in seconds
    ]
    batch_ids = F.array(
        *[period * len(seconds) + index for index, period in enumerate(periods)]
    )
    interval = F.lit(list(seconds))[F.pmod("batch_id", F.lit(len(seconds))).cast("int")]
    silver = deduplicate_events(
        drop_late(valid.withColumn("batch_id", F.explode(batch_ids)))
    )

    sent_count = valid.agg(F.count_distinct("transaction_id"))
    retained_count = F.count_distinct("transaction_id")
    outcomes = silver.groupBy(interval.alias("trigger_seconds")).agg(
        F.count("*").alias("silver_rows"),
        F.sum("amount").alias("revenue"),
        (F.count("*") - retained_count).alias("double_counted_rows"),
        retained_count.alias("kept"),
    )
    return outcomes.withColumn(
        "lost_transactions", sent_count.scalar() - F.col("kept")
    ).drop("kept")


def _get_first_per_batch(events: DataFrame, id_col: str) -> DataFrame:
    first = F.min(F.struct(*schemas.ARRIVAL_ORDER, "transaction_id"))
    return events.groupBy(id_col, "batch_id").agg(
        first.alias("kept"), F.count("*").alias("copies")
    )


def _sum_amount_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0.0))
