"""Final per-minute totals: each customer's window is emitted once, after the watermark passes it."""

from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlake import schemas
from txnlake.functions.instants import (
    MINUTE,
    floor_timestamp,
    to_micros,
    shift_timestamp,
    utc_date,
)
from txnlake.operators.fates import is_future_dated
from txnlake.operators.refine import ALLOWED_LATENESS
from txnlake.schemas import DATE, DOUBLE, LONG, TIMESTAMP
from txnlake.sources.changelog import AppendLog
from txnlake.sources.layer import Layer
from txnlake.streaming.runner import DEFAULT_TRIGGER, Trigger, start_query
from txnlake.streaming.unique_events import EventChanges

_WINDOW_KEYS = ("window_start", "customer_id")

_INCREMENT_SCHEMA = schemas.schema(
    window_start=TIMESTAMP,
    customer_id=LONG,
    count=LONG,
    revenue=DOUBLE,
    newest_ts=TIMESTAMP,
)
_WINDOW_SCHEMA = schemas.schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    customer_id=LONG,
    transaction_count=LONG,
    total_revenue=DOUBLE,
    avg_transaction_value=DOUBLE,
    window_date=DATE,
)


class ClosedWindowAggregator:
    """Aggregates deduplicated events and appends each finalized window to ``closed``.

    Spark cannot chain a windowed aggregation after the update-mode aggregation that deduplicates
    events, so two streaming queries are needed. As a listener on the first, this class logs each
    micro-batch's per-window increments. The second, launched by :meth:`start`, reads that log and
    keeps open windows in state until the watermark passes them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lateness: timedelta = ALLOWED_LATENESS
    ):
        self.spark = spark
        self.folder = folder
        self.lateness = lateness
        self.increments = AppendLog(
            spark, f"{folder}/increments", _INCREMENT_SCHEMA, _WINDOW_KEYS
        )
        self.closed = Layer(spark, f"{folder}/closed", _WINDOW_SCHEMA, "window_date")

    def __call__(self, changes: EventChanges) -> None:
        """Log per-window increments, skipping future-dated events, which could close every window."""
        events = changes.added.withColumn("sign", F.lit(1))
        if changes.withdrawn is not None:
            events = events.unionByName(changes.withdrawn.withColumn("sign", F.lit(-1)))
        increments = (
            events.filter(~is_future_dated())
            .groupBy(
                floor_timestamp("event_ts", MINUTE).alias("window_start"), "customer_id"
            )
            .agg(
                F.sum("sign").alias("count"),
                F.sum(F.col("sign") * F.col("amount")).alias("revenue"),
                F.max("event_ts").alias("newest_ts"),
            )
        )
        self.increments.append(changes.delivery, increments)

    def start(self, trigger: Trigger = DEFAULT_TRIGGER) -> StreamingQuery:
        """Start a query that emits windows ending at least ``lateness`` before the latest event."""
        # The watermark starts at the Unix epoch, so clamp earlier event times. Otherwise they
        # would be dropped even in the first micro-batch.
        clamped_ts = F.greatest("newest_ts", F.timestamp_micros(F.lit(0)))
        count = F.col("transaction_count")
        revenue = F.col("total_revenue")
        windows = (
            self.increments.follow()
            .withColumn("clock", clamped_ts)
            .withWatermark("clock", f"{to_micros(self.lateness)} microseconds")
            .groupBy(F.window("clock", "1 minute"), *_WINDOW_KEYS)
            .agg(
                F.sum("count").alias("transaction_count"),
                F.sum("revenue").alias("total_revenue"),
            )
            .filter(count > 0)
            .withColumns(
                {
                    "window_end": shift_timestamp("window_start", MINUTE),
                    "avg_transaction_value": revenue / count,
                    "window_date": utc_date("window_start"),
                }
            )
            .select(*_WINDOW_SCHEMA.names)
        )
        writer = windows.writeStream.outputMode("append").partitionBy("window_date")
        writer = writer.format("parquet").option("path", self.closed.path)
        return start_query(
            self.spark, writer, "windows", f"{self.folder}/checkpoint", trigger
        )
