"""Summary statistics that determine how a micro-batch (a delivery) is written."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Minimum rows per task for a date to be written without a shuffle, as one file per task.
_FILE_ROWS = 5_000


@dataclass(frozen=True)
class Delivery:
    """Summary statistics for a set of validated messages.

    ``batches_by_date`` maps each event date to its first and last batch ID, and ``valid_dates``
    lists the dates with valid messages. ``bulk_dates`` have enough messages per task to be written
    without a shuffle. ``revisited`` is set if the lake may already have contained some of these
    batches, or later ones. ``silver_rows`` is the resulting Silver row count, set after the write.
    """

    messages: int
    invalid: int
    first_batch: int | None
    last_batch: int | None
    last_valid_batch: int | None
    batches_by_date: dict[str, tuple[int, int]]
    valid_dates: list[str]
    bulk_dates: list[str]
    revisited: bool = False
    silver_rows: int | None = None

    @classmethod
    def of(
        cls, validated_df: DataFrame, batch_stats: DataFrame | None = None
    ) -> "Delivery":
        """Summarize validated messages in a single pass, collecting one row per event date.

        If ``batch_stats`` from :func:`compute_batch_stats` is given, the messages are not scanned.
        """
        stats = _per_message_stats(validated_df) if batch_stats is None else batch_stats
        daily_stats = (
            stats.groupBy("event_date")
            .agg(
                F.sum("messages").alias("messages"),
                F.sum(F.when(F.col("is_valid"), 0).otherwise(F.col("messages"))).alias(
                    "invalid"
                ),
                F.min("batch_id").alias("first_batch"),
                F.max("batch_id").alias("last_batch"),
                F.max(F.when(F.col("is_valid"), F.col("batch_id"))).alias("last_valid"),
                F.max("task").alias("last_task"),
            )
            .withColumn("event_date", F.col("event_date").cast("string"))
            .collect()
        )
        shuffle_partitions = int(
            validated_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_tasks = max(
            [shuffle_partitions, *(day.last_task + 1 for day in daily_stats)]
        )
        return cls(
            messages=sum(day.messages for day in daily_stats),
            invalid=sum(day.invalid for day in daily_stats),
            first_batch=min((day.first_batch for day in daily_stats), default=None),
            last_batch=max_batch_id(day.last_batch for day in daily_stats),
            last_valid_batch=max_batch_id(day.last_valid for day in daily_stats),
            batches_by_date={
                day.event_date: (day.first_batch, day.last_batch) for day in daily_stats
            },
            valid_dates=[
                day.event_date for day in daily_stats if day.invalid < day.messages
            ],
            bulk_dates=[
                day.event_date
                for day in daily_stats
                if day.messages >= num_tasks * _FILE_ROWS
            ],
        )

    @property
    def dates(self) -> list[str]:
        """The event dates of all messages, valid or invalid."""
        return list(self.batches_by_date)

    @property
    def batch_bound(self) -> int:
        """An upper bound on the number of distinct batches in these messages."""
        return (
            min(self.last_batch - self.first_batch + 1, self.messages)
            if self.messages
            else 0
        )


def compute_batch_stats(validated_df: DataFrame) -> DataFrame:
    """Aggregate message count, latest event time and max partition ID by batch, date and validity."""
    grouped = _per_message_stats(validated_df).groupBy(
        "batch_id", "event_date", "is_valid"
    )
    return grouped.agg(
        F.sum("messages").alias("messages"),
        F.max("event_ts").alias("event_ts"),
        F.max("task").alias("task"),
    )


def max_batch_id(batch_ids: Iterable[int | None]) -> int | None:
    """Return the highest non-null batch ID, or ``None`` if there is none."""
    return max(
        (batch_id for batch_id in batch_ids if batch_id is not None), default=None
    )


def _per_message_stats(validated_df: DataFrame) -> DataFrame:
    """Select the batch statistics columns without aggregating, one row per message."""
    return validated_df.select(
        "batch_id",
        "event_date",
        F.isnull("failure_reason").alias("is_valid"),
        F.lit(1).alias("messages"),
        "event_ts",
        F.spark_partition_id().alias("task"),
    )
