"""Exactly-once streaming sinks on plain Parquet.

Each micro-batch is written to its own ``delivery=<id>`` directory, and files are never replaced:
a retried micro-batch appends only the rows that the failed attempt did not write. A log is tied to
a single checkpoint, whose micro-batch IDs it uses.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnlake import schemas
from txnlake.scaling.keys import (
    first_per_key,
    prune_by_key_values,
    semi_join,
    without_keys_in,
)
from txnlake.sources import files
from txnlake.sources.layer import create_empty_df

# Number of segments at one level that are compacted into a single segment at the next level.
COMPACT_EVERY = 16


class _Segment(NamedTuple):
    """A directory holding micro-batches ``first`` to ``last`` at compaction level ``level``."""

    first: int
    last: int
    level: int


@dataclass(frozen=True)
class AppendLog:
    """An append-only log. ``keys`` uniquely identify a row within a micro-batch.

    If ``compact_every`` is set, that many segments at the same level are compacted into one, and
    ``condense`` selects the rows to retain. Read and write amplification then grow only
    logarithmically with the number of micro-batches.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    compact_every: int | None = None
    condense: Callable[[DataFrame], DataFrame] | None = None

    def append(self, delivery: int, rows: DataFrame) -> None:
        """Append ``rows``, skipping any written by an earlier attempt of the same micro-batch."""
        rows = rows.select(*self.schema.names)
        if files.exists(self.spark, self._folder(delivery)):
            rows = without_keys_in(rows, self.written_by(delivery), self.keys)
        rows.write.mode("append").parquet(self._folder(delivery))
        if self.compact_every:
            self._compact(delivery)

    def deliveries(self) -> list[int]:
        """Return the IDs of the logged micro-batches in ascending order."""
        return files.list_child_numbers(self.spark, self.path, "delivery=")

    def has_recorded(self, delivery: int) -> bool:
        """Return whether a write of the given micro-batch has completed."""
        return files.is_write_complete(self.spark, self._folder(delivery))

    def read(self) -> DataFrame:
        """Read all rows in the log."""
        return self.entries(self.parts()).drop("delivery")

    def parts(self, before: int | None = None) -> list[_Segment]:
        """Return the fewest segments covering all micro-batches below ``before``, newest first."""
        compacted_ids = set(
            files.list_child_numbers(self.spark, f"{self.path}/compacted", "after-")
        )
        segments = []
        for last_id in sorted(compacted_ids.union(self.deliveries()), reverse=True):
            if before is None or last_id < before:
                metadata = last_id in compacted_ids and files.read_note(
                    self.spark, self._span(last_id)
                )
                segments.append(
                    _Segment(**metadata) if metadata else _Segment(last_id, last_id, 0)
                )
                before = segments[-1].first
        return segments

    def entries(self, segments: Sequence[_Segment]) -> DataFrame:
        """Read the given segments, including the ``delivery`` column."""
        entry_schema = schemas.schema(self.schema, delivery=schemas.LONG)
        df = create_empty_df(self.spark, entry_schema)
        if compacted_paths := [
            self._merged(segment.last) for segment in segments if segment.level
        ]:
            df = df.union(
                self.spark.read.schema(entry_schema).parquet(*compacted_paths)
            )
        if uncompacted_paths := [
            self._folder(segment.last) for segment in segments if not segment.level
        ]:
            reader = self.spark.read.schema(entry_schema).option("basePath", self.path)
            df = df.union(reader.parquet(*uncompacted_paths))
        return df

    def written_by(self, delivery: int) -> DataFrame:
        """Read the rows written by one micro-batch."""
        return self.spark.read.schema(self.schema).parquet(self._folder(delivery))

    def follow(self) -> DataFrame:
        """Read the log as a stream that emits each row once. The log must not be compacted."""
        files.make_folder(self.spark, self.path)
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.path)

    def _compact(self, delivery: int) -> None:
        """Compact the latest segments once a level is full, cascading to higher levels."""
        segments, merge_count, level = self.parts(delivery + 1), 1, 0
        sibling_count = self.compact_every - 1
        while [
            segment.level
            for segment in segments[merge_count : merge_count + sibling_count]
        ] == [level] * sibling_count:
            merge_count, level = merge_count + sibling_count, level + 1
        if level and not segments[0].level:
            df = self.entries(segments[:merge_count])
            df = self.condense(df) if self.condense else df
            # Sort by key so that lookups can skip most files. The overwrite can only replace
            # output left by an interrupted compaction.
            writer = df.orderBy(*self.keys).write.mode("overwrite")
            writer.parquet(self._merged(delivery))
            compacted_segment = _Segment(
                segments[merge_count - 1].first, delivery, level
            )
            files.write_note(
                self.spark, self._span(delivery), compacted_segment._asdict()
            )

    def _folder(self, delivery: int) -> str:
        return f"{self.path}/delivery={delivery}"

    def _merged(self, last_id: int) -> str:
        return f"{self.path}/compacted/after-{last_id}"

    def _span(self, last_id: int) -> str:
        return f"{self._merged(last_id)}/_span.json"


class ChangeLog:
    """A keyed, merge-on-read table that a stream maintains by logging upserts and deletes.

    Write cost therefore does not grow with table size. Both reads and compaction keep the latest
    version of each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int | None = COMPACT_EVERY,
    ):
        self.schema = schema
        self.keys = keys
        log_schema = schemas.schema(schema, removed=schemas.BOOLEAN)
        self._log = AppendLog(
            spark, f"{path}/changes", log_schema, keys, compact_every, self._newest
        )

    def upsert(
        self, delivery: int, rows: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and delete keys that are in ``replacing`` but not in ``rows``."""
        changes = rows.select(*self.schema.names, F.lit(False).alias("removed"))
        if replacing is not None:
            deleted_keys = without_keys_in(
                replacing.select(*self.keys).distinct(), rows, self.keys
            )
            changes = changes.unionByName(
                deleted_keys.withColumn("removed", F.lit(True)),
                allowMissingColumns=True,
            )
        self._log.append(delivery, changes)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot as of the start of micro-batch ``before``.

        ``matching`` holds a subset of the columns and filters the result to its values before any
        shuffle. It is evaluated more than once.
        """
        segments = self._log.parts(before)
        changes = self._log.entries(segments)
        if matching is None:
            return self._present(
                self._newest(changes) if len(segments) > 1 else changes
            )

        def filter_changes(lookup_df: DataFrame) -> DataFrame:
            pruned_df = prune_by_key_values(changes, lookup_df, lookup_df.columns[0])
            return semi_join(pruned_df, lookup_df, lookup_df.columns)

        if set(matching.columns) <= set(self.keys):
            return self._present(self._newest(filter_changes(matching)))
        # Non-key columns can change, so read all versions of every key that ever matched.
        versions = filter_changes(filter_changes(matching).select(*self.keys))
        return semi_join(
            self._present(self._newest(versions)), matching, matching.columns
        )

    def written_by(self, delivery: int) -> DataFrame:
        """Read the rows inserted or updated by one micro-batch."""
        return self._present(self._log.written_by(delivery))

    def has_recorded(self, delivery: int) -> bool:
        """Return whether a write of the given micro-batch has completed."""
        return self._log.has_recorded(delivery)

    def next_delivery(self) -> int:
        """Return the next micro-batch ID, for writers that assign their own IDs."""
        return max((segment.last for segment in self._log.parts()), default=-1) + 1

    def _newest(self, changes: DataFrame) -> DataFrame:
        return first_per_key(changes, self.keys, [F.desc("delivery")])

    def _present(self, changes: DataFrame) -> DataFrame:
        return changes.filter(~F.col("removed")).select(*self.schema.names)
