"""Streaming job that matches invalid messages to their corrections."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlake import schemas
from txnlake.functions.instants import HOUR, to_micros, periods_since_epoch
from txnlake.operators.corrections import CORRECTION_WAIT, match_corrections
from txnlake.operators.quality import validate_messages, get_invalid_messages
from txnlake.scaling.frames import cached, spread
from txnlake.scaling.keys import prune_by_key_values, semi_join
from txnlake.schemas import INT, LONG, STRING, TIMESTAMP
from txnlake.sources.changelog import ChangeLog
from txnlake.sources.layer import Layer
from txnlake.sources.topics import Topic
from txnlake.streaming.runner import DEFAULT_TRIGGER, Trigger, for_each_delivery

_MESSAGE_SCHEMA = schemas.schema(
    kafka_partition=INT, kafka_offset=LONG, transaction_id=LONG, failure_reason=STRING
)
_ATTEMPT_SCHEMA = schemas.schema(
    _MESSAGE_SCHEMA, kafka_ingest_ts=TIMESTAMP, period=LONG
)
_MATCH_SCHEMA = schemas.schema(
    _MESSAGE_SCHEMA, fix_partition=INT, fix_offset=LONG, wait_microseconds=LONG
)


class CorrectionTracker:
    """Maintains one row per invalid message in ``matches``, with its correction once one arrives.

    A stream-stream join would delay unmatched messages until the watermark passes and would drop
    late-arriving matches. Instead, invalid messages are recorded immediately, and each micro-batch
    rematches its own transactions against their stored messages within ``wait`` of its time range.
    Messages are partitioned by hour (or by ``wait``, if longer), and only changed matches are
    upserted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, wait: timedelta = CORRECTION_WAIT
    ):
        self.spark = spark
        self.folder = folder
        self.wait = wait
        self.matches = ChangeLog(
            spark, f"{folder}/matches", _MATCH_SCHEMA, schemas.POSITION_COLUMNS
        )
        self._attempts = Layer(
            spark, f"{folder}/attempts", _ATTEMPT_SCHEMA, partition_by="period"
        )

    def start(
        self, source: Topic, trigger: Trigger = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start a streaming query that tracks corrections in ``source``."""
        messages = source.stream(self.spark)
        checkpoint = f"{self.folder}/checkpoint"
        return for_each_delivery(
            messages, self._process, "corrections", checkpoint, trigger
        )

    def _process(self, messages: DataFrame, micro_batch_id: int) -> None:
        keyed_df = validate_messages(spread(messages)).filter(
            F.isnotnull("transaction_id")
        )
        period = periods_since_epoch("kafka_ingest_ts", max(HOUR, self.wait))
        ingest_us = F.unix_micros("kafka_ingest_ts")
        wait_us = to_micros(self.wait)
        with cached(
            keyed_df.withColumn("period", period).select(*_ATTEMPT_SCHEMA.names)
        ) as new_df:
            time_range = new_df.agg(
                F.min(ingest_us), F.max(ingest_us), F.collect_set("period")
            )
            min_us, max_us, periods = time_range.first()
            if periods:
                self._attempts.append(new_df)
                partitions = {
                    str(period_id + offset)
                    for period_id in periods
                    for offset in (-1, 0, 1)
                }
                candidates = self._attempts.read_partitions(partitions)
                self._match(
                    new_df,
                    candidates.filter(
                        ingest_us.between(min_us - wait_us, max_us + wait_us)
                    ),
                    micro_batch_id,
                )

    def _match(
        self, new_df: DataFrame, candidates: DataFrame, micro_batch_id: int
    ) -> None:
        """Upsert matches whose invalid message or correction is in ``new_df``; no others can change."""
        related = semi_join(
            prune_by_key_values(candidates, new_df, "transaction_id"),
            new_df,
            ["transaction_id"],
        )
        # Deduplicate, because a retried micro-batch appends its messages again.
        invalid_txn_messages = semi_join(
            related, get_invalid_messages(related), ["transaction_id"]
        ).distinct()
        position = F.struct(*schemas.POSITION_COLUMNS)
        fix_position = F.struct("fix_partition", "fix_offset").cast(_MESSAGE_SCHEMA[:2])
        with cached(invalid_txn_messages):
            matches = match_corrections(invalid_txn_messages, self.wait)
            exploded = matches.withColumn(
                "end", F.explode(F.array(position, fix_position))
            )
            changed = semi_join(
                exploded, new_df.select(position.alias("end")), ["end"]
            ).drop("end")
            self.matches.upsert(micro_batch_id, changed.distinct())
