"""Streaming job that validates a topic's messages and routes rejects to a dead-letter topic."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlake import schemas
from txnlake.operators.letters import encode_dead_letters
from txnlake.operators.offsets import get_group_offsets
from txnlake.operators.validation import (
    accepted,
    progress_by_partition,
    get_rejected_messages,
    validate,
    drop_accepted_payloads,
)
from txnlake.scaling.frames import cached, run_concurrently, spread
from txnlake.schemas import DOUBLE, INT, LONG, STRING
from txnlake.sources.changelog import COMPACT_EVERY, AppendLog
from txnlake.sources.topics import StartPosition, Topic
from txnlake.streaming.runner import (
    DEFAULT_TRIGGER,
    Checkpoint,
    Trigger,
    for_each_delivery,
)

DEFAULT_GROUP = "transaction-validators"

_ACCEPTED_SCHEMA = schemas.schema(
    kafka_partition=INT,
    kafka_offset=LONG,
    transaction_id=LONG,
    customer_id=LONG,
    amount=DOUBLE,
    as_sent=STRING,
)
_COMMIT_SCHEMA = schemas.schema(
    schemas.OFFSET_COMMIT, valid_count=LONG, invalid_count=LONG
)
_COUNT_COLUMNS = ("valid_count", "invalid_count")
_BEFORE_FIRST_DELIVERY = -1


class Validator:
    """Validates messages for one consumer group.

    Under ``folder/group`` it stores its own checkpoint, the log of ``accepted`` messages, and its
    offset ``commits``, each with its valid and invalid message counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        dead_letters: Topic,
        folder: str,
        group: str = DEFAULT_GROUP,
    ):
        self.spark = spark
        self.dead_letters = dead_letters
        self.group = group
        self.home = group_dir = f"{folder}/{group}"
        create_log = partial(AppendLog, spark, compact_every=COMPACT_EVERY)
        self.accepted = create_log(
            f"{group_dir}/accepted", _ACCEPTED_SCHEMA, schemas.POSITION_COLUMNS
        )
        self.commits = create_log(
            f"{group_dir}/commits", _COMMIT_SCHEMA, ["kafka_partition"]
        )

    def start(
        self,
        source: Topic,
        trigger: Trigger = DEFAULT_TRIGGER,
        start_position: StartPosition = StartPosition.LATEST,
        resume_from: DataFrame | None = None,
    ) -> StreamingQuery:
        """Validate ``source`` from the group's checkpoint, falling back to ``start_position``.

        ``resume_from`` initializes a new checkpoint from another consumer's offset commits,
        overriding ``start_position``. Each partition starts at the group's committed offset, or at
        the earliest offset if it has none. The inherited offsets become the group's first commits.
        """
        checkpoint = Checkpoint(self.spark, f"{self.home}/checkpoint")
        if resume_from is not None and checkpoint.read_note() is None:
            checkpoint.write_note(positions=self._inherit(resume_from))
        metadata = checkpoint.begin(source, start_position)
        if "positions" in metadata:
            start_position = dict(metadata["positions"]) or StartPosition.EARLIEST
        messages_df = source.stream(self.spark, start_position)

        def process_micro_batch(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
            self._process(
                micro_batch_df,
                micro_batch_id,
                label=f"{metadata['id']}-{micro_batch_id}",
            )

        return for_each_delivery(
            messages_df, process_micro_batch, "validator", checkpoint.location, trigger
        )

    def totals(self) -> DataFrame:
        """Return the group's total valid and invalid message counts."""
        return self.commits.read().agg(*_sum_count_columns())

    def progress(self) -> DataFrame:
        """Return the valid and invalid counts and next offset for each partition with a commit."""
        by_partition = self.commits.read().groupBy("kafka_partition")
        return by_partition.agg(
            *_sum_count_columns(), F.max("next_offset").alias("next_offset")
        )

    def _inherit(self, commits_df: DataFrame) -> list[tuple[int, int]]:
        """Commit and return the group's inherited offsets, so idle partitions retain theirs too."""
        offsets_df = get_group_offsets(commits_df, self.group).toDF(
            "kafka_partition", "next_offset"
        )
        zero_counts = dict.fromkeys(_COUNT_COLUMNS, F.lit(0).cast("long"))
        self._commit(_BEFORE_FIRST_DELIVERY, offsets_df.withColumns(zero_counts))
        return (
            self.commits.written_by(_BEFORE_FIRST_DELIVERY)
            .select(*offsets_df.columns)
            .collect()
        )

    def _commit(self, micro_batch_id: int, progress_df: DataFrame) -> None:
        commit_columns = {
            "group_name": F.lit(self.group),
            "commit_ts": F.current_timestamp(),
        }
        self.commits.append(micro_batch_id, progress_df.withColumns(commit_columns))

    def _process(self, messages_df: DataFrame, micro_batch_id: int, label: str) -> None:
        """Validate and route a micro-batch, committing offsets last so no dead letter is lost."""
        with cached(
            drop_accepted_payloads(validate(spread(messages_df)))
        ) as validated_df:
            run_concurrently(
                self.spark,
                lambda: self.dead_letters.publish(
                    encode_dead_letters(get_rejected_messages(validated_df)), label
                ),
                lambda: self.accepted.append(micro_batch_id, accepted(validated_df)),
            )
            self._commit(micro_batch_id, progress_by_partition(validated_df))


def _sum_count_columns() -> list[Column]:
    return [F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS]
