"""Live traffic metrics for a topic, computed as streaming aggregates.

There is no watermark, so late messages are always counted. The state holds one bounded-size row
per window, so it grows with the number of windows rather than with message volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlake import schemas
from txnlake.functions.instants import MINUTE, to_micros
from txnlake.functions.sketches import estimate_distinct_count, distinct_sketch
from txnlake.operators.quality import validate_messages, lake_rules, get_valid_events
from txnlake.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP
from txnlake.sources.changelog import ChangeLog
from txnlake.sources.topics import Topic
from txnlake.streaming.runner import DEFAULT_TRIGGER, Trigger, for_each_delivery

_REJECTS_SCHEMA = schemas.schema(
    minute=TIMESTAMP,
    messages=LONG,
    invalid_messages=LONG,
    reject_rate=DOUBLE,
    top_reason=STRING,
    alert=BOOLEAN,
)
_AUDIENCE_SCHEMA = schemas.schema(
    window_start=TIMESTAMP, messages=LONG, unique_customers=LONG
)


class RejectMonitor:
    """Tracks the per-minute reject rate in ``minutes`` and records spikes in ``alerts``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_rate: float = 0.25,
        min_messages: int = 20,
    ):
        self.spark = spark
        self.folder = folder
        self.max_rate = max_rate
        self.min_messages = min_messages
        self.minutes = ChangeLog(
            spark, f"{folder}/minutes", _REJECTS_SCHEMA, ["minute"]
        )
        self.alerts = ChangeLog(spark, f"{folder}/alerts", _REJECTS_SCHEMA, ["minute"])

    def start(
        self, source: Topic, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Monitor ``source``. An alert is cleared if its minute's rate falls back within limits."""

        def process_micro_batch(updates_df: DataFrame, micro_batch_id: int) -> None:
            self.minutes.upsert(micro_batch_id, updates_df)
            minutes_df = self.minutes.written_by(micro_batch_id)
            existing_alerts_df = self.alerts.read(
                before=micro_batch_id, matching=minutes_df.select("minute")
            )
            self.alerts.upsert(
                micro_batch_id, minutes_df.filter("alert"), replacing=existing_alerts_df
            )

        rates_df = self._rates(validate_messages(source.stream(self.spark)))
        return for_each_delivery(
            rates_df,
            process_micro_batch,
            "rejects",
            f"{self.folder}/checkpoint",
            trigger,
        )

    def _rates(self, validated_df: DataFrame) -> DataFrame:
        def build_sort_key(reason: str) -> Column:
            negated_count = -F.count_if(F.col("failure_reason") == reason)
            return F.struct(
                negated_count.alias("rarity"), F.lit(reason).alias("reason")
            )

        message_count = F.count("*")
        invalid_count = F.count("failure_reason")
        top_reason = F.least(*map(build_sort_key, lake_rules()))["reason"]
        should_alert = (message_count >= self.min_messages) & (
            invalid_count > self.max_rate * message_count
        )
        return (
            validated_df.groupBy(F.window("kafka_ingest_ts", "1 minute"))
            .agg(
                message_count.alias("messages"),
                invalid_count.alias("invalid_messages"),
                (invalid_count / message_count).alias("reject_rate"),
                F.when(invalid_count > 0, top_reason).alias("top_reason"),
                should_alert.alias("alert"),
            )
            .withColumn("minute", F.col("window.start"))
        )


class AudienceMonitor:
    """Tracks the approximate distinct count of paying customers per event-time window."""

    def __init__(
        self, spark: SparkSession, folder: str, window_duration: timedelta = 10 * MINUTE
    ):
        self.spark = spark
        self.folder = folder
        self.width = window_duration
        self.windows = ChangeLog(
            spark, f"{folder}/windows", _AUDIENCE_SCHEMA, ["window_start"]
        )

    def start(
        self, source: Topic, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Monitor ``source``. Each window's state is a sketch of bounded size."""
        audience_df = (
            get_valid_events(validate_messages(source.stream(self.spark)))
            .groupBy(F.window("event_ts", f"{to_micros(self.width)} microseconds"))
            .agg(
                F.count("*").alias("messages"),
                estimate_distinct_count(distinct_sketch("customer_id")).alias(
                    "unique_customers"
                ),
            )
            .withColumn("window_start", F.col("window.start"))
        )

        def process_micro_batch(updates_df: DataFrame, micro_batch_id: int) -> None:
            self.windows.upsert(micro_batch_id, updates_df)

        return for_each_delivery(
            audience_df,
            process_micro_batch,
            "audience",
            f"{self.folder}/checkpoint",
            trigger,
        )
