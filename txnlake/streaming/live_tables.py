"""Tables maintained from the deduplicated event stream. One stream can feed any number of them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators.summaries import Summary
from txnlake.scaling.frames import cached
from txnlake.scaling.keys import without_keys_in
from txnlake.sources.changelog import ChangeLog
from txnlake.sources.layer import create_empty_df
from txnlake.streaming.unique_events import EVENT_SCHEMA, EventChanges


class LiveSummary:
    """Incrementally maintains ``summary`` over all deduplicated events in the table at ``path``.

    New events are aggregated separately and merged with the matching stored rows. A superseded
    event cannot be retracted from a maximum or a session, so in that rare case the summary for
    its customer or merchant is recomputed from all their events.
    """

    def __init__(self, spark: SparkSession, path: str, summary: Summary):
        self.summary = summary
        schema = summary.summarize(create_empty_df(spark, EVENT_SCHEMA)).schema
        self.table = ChangeLog(spark, path, schema, summary.keys)

    def __call__(self, changes: EventChanges) -> None:
        summary = self.summary
        micro_batch_id = changes.delivery
        new_df = summary.summarize(changes.added)
        if micro_batch_id == 0:
            self.table.upsert(micro_batch_id, new_df)
            return

        existing_df = self.table.read(
            before=micro_batch_id, matching=new_df.select(*summary.meets_on)
        )
        merged_df = summary.combine(existing_df.unionByName(new_df))
        if changes.withdrawn is not None:
            scope_columns = [summary.scope]
            stale_keys_df = changes.withdrawn.select(*scope_columns)
            recomputed_df = summary.summarize(changes.events_matching(stale_keys_df))
            merged_df = without_keys_in(
                merged_df, stale_keys_df, scope_columns
            ).unionByName(recomputed_df)
            existing_df = existing_df.unionByName(
                self.table.read(before=micro_batch_id, matching=stale_keys_df)
            )
        with cached(merged_df):
            self.table.upsert(micro_batch_id, merged_df, replacing=existing_df)


class LiveScores:
    """Scores deduplicated events with ``score_fn`` and upserts them into the table at ``path``.

    ``score_fn`` returns at most one row per event, so a resent event never creates a duplicate.
    """

    def __init__(
        self, spark: SparkSession, path: str, score_fn: Callable[[DataFrame], DataFrame]
    ):
        self.judge = score_fn
        self.table = ChangeLog(
            spark,
            path,
            score_fn(create_empty_df(spark, EVENT_SCHEMA)).schema,
            ["event_id"],
        )

    def __call__(self, changes: EventChanges) -> None:
        self.table.upsert(
            changes.delivery, self.judge(changes.added), changes.withdrawn
        )
