"""Downstream tables that merge the lake job's partial Gold aggregates.

Both tables are recomputed from the stored Gold layer, which holds each row exactly once, rather
than incremented. They therefore stay correct when a micro-batch is replayed or arrives out of order.
"""

from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.operators.merges import merge_gold_windows
from txnlake.operators.metrics import compute_cumulative_totals, get_latest_totals
from txnlake.scaling.frames import cached, union_with_label
from txnlake.scaling.keys import prune_by_key_values, semi_join, without_keys_in
from txnlake.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP
from txnlake.sources import files
from txnlake.sources.changelog import ChangeLog
from txnlake.sources.lake import Lake
from txnlake.sources.layer import Layer
from txnlake.streaming.delivery import Delivery

_WINDOW_KEYS = ("window_start", "customer_id")
_FINAL_WINDOW_SCHEMA = schemas.schema(
    window_start=TIMESTAMP,
    customer_id=LONG,
    transaction_count=LONG,
    total_revenue=DOUBLE,
    avg_transaction_value=DOUBLE,
    change=STRING,
)
_FIRST_BATCH_SCHEMA = schemas.schema(customer_id=LONG, batch_id=LONG)
_TOTALS_SCHEMA = schemas.schema(
    batch_id=LONG,
    total_transactions=LONG,
    total_revenue=DOUBLE,
    avg_transaction_value=DOUBLE,
    unique_customers=LONG,
)


@dataclass
class _PendingChangeLog:
    """The active change log generation, with the dates and message count awaiting compaction."""

    generation: str = field(default_factory=lambda: uuid4().hex)
    dates: Collection[str] = ()
    messages: int = 0


class FinalWindows:
    """``gold/final``: one row per customer and minute, partitioned by date.

    The table is merge-on-read: each micro-batch logs only the rows it changes, and :meth:`read`
    applies them to the base table. The affected partitions are compacted once the pending message
    count reaches half their row count, so a micro-batch's amortized cost is proportional to its size.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        storage_schema = schemas.schema(
            _FINAL_WINDOW_SCHEMA,
            history_count=LONG,
            history_revenue=DOUBLE,
            window_date=DATE,
        )
        self.table = Layer(
            lake.spark, f"{lake.root}/gold/final", storage_schema, "window_date"
        )
        self._pending_note = f"{self.table.path}_changes/pending.json"

    def __call__(self, delivery: Delivery) -> None:
        if (
            not self.exists()
            or files.read_note(self.lake.spark, self._pending_note) is None
        ):
            self.refresh()
            return
        pending = self._pending()
        pending.dates = sorted({*pending.dates, *delivery.valid_dates})
        pending.messages += delivery.messages
        self._note(pending)
        if delivery.revisited:
            self._rewrite(pending.dates, may_shrink=True)
        elif 2 * pending.messages >= self.table.read_partitions(pending.dates).count():
            self._rewrite(pending.dates, may_shrink=False)
        else:
            self._log_changed_cells(delivery)

    def exists(self) -> bool:
        """Return whether this table exists in the lake."""
        return self.table.exists()

    def load(self, history: DataFrame) -> None:
        """Initialize the table from historical partial aggregates that predate the lake's own."""
        self.table.overwrite(merge_gold_windows(history, self.lake.gold.read()))
        self._note(_PendingChangeLog())

    def refresh(self) -> None:
        """Recompute every date partition."""
        combined = union_with_label(
            "layer", {"final": self.table.read(), "gold": self.lake.gold.read()}
        )
        self._rewrite(self.table.partitions_of(combined), may_shrink=True)

    def read(self) -> DataFrame:
        """Return the full table with pending changes applied."""
        changed = self._changes().read()
        merged = without_keys_in(self.table.read(), changed, _WINDOW_KEYS).unionByName(
            changed
        )
        return merged.select(*_FINAL_WINDOW_SCHEMA.names)

    def _log_changed_cells(self, delivery: Delivery) -> None:
        gold = self.lake.gold.read_partitions(delivery.valid_dates)
        changed_keys = gold.filter(F.col("batch_id") >= delivery.first_batch).select(
            *_WINDOW_KEYS
        )
        history, current = (
            semi_join(
                prune_by_key_values(df, changed_keys, "window_start"),
                changed_keys,
                _WINDOW_KEYS,
            )
            for df in (self._history(delivery.valid_dates), gold)
        )
        change_log = self._changes()
        change_log.upsert(
            change_log.next_delivery(), merge_gold_windows(history, current)
        )

    def _rewrite(self, dates: Collection[str], may_shrink: bool) -> None:
        merged = merge_gold_windows(
            self._history(dates), self.lake.gold.read_partitions(dates)
        )
        self.table.overwrite_partitions(
            merged, may_be_empty=dates if may_shrink else ()
        )
        self._note(_PendingChangeLog())

    def _history(self, dates: Collection[str]) -> DataFrame:
        return (
            self.table.read_partitions(dates)
            .filter(F.isnotnull("history_count"))
            .withColumn("transaction_count", F.col("history_count"))
            .withColumn("total_revenue", F.col("history_revenue"))
        )

    def _changes(self) -> ChangeLog:
        path = f"{self.table.path}_changes/generation-{self._pending().generation}"
        return ChangeLog(self.lake.spark, path, self.table.schema, _WINDOW_KEYS)

    def _pending(self) -> _PendingChangeLog:
        return _PendingChangeLog(
            **files.read_note(self.lake.spark, self._pending_note) or {}
        )

    def _note(self, pending: _PendingChangeLog) -> None:
        files.write_note(self.lake.spark, self._pending_note, asdict(pending))


class CumulativeSnapshot:
    """Maintains running totals per batch in ``history`` and the latest totals in ``snapshot``.

    Distinct customers are counted exactly by recording the batch in which each first appears. Each
    micro-batch recomputes the totals from its first batch onward, starting from the preceding row.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        spark = lake.spark
        folder = f"{lake.root}/gold/cumulative"
        self.first_batches = ChangeLog(
            spark, f"{folder}/customers", _FIRST_BATCH_SCHEMA, ["customer_id"]
        )
        self.history = ChangeLog(
            spark, f"{folder}/history", _TOTALS_SCHEMA, ["batch_id"]
        )
        self.snapshot = Layer(
            spark, f"{folder}/snapshot", schemas.schema(_TOTALS_SCHEMA[1:])
        )

    def __call__(self, delivery: Delivery) -> None:
        is_prior_batch = F.col("batch_id") < delivery.first_batch
        if not self.exists():
            self.refresh()
        elif delivery.revisited:
            self._work_out(self.lake.gold.read(), is_prior_batch, revising=True)
        else:
            self._work_out(
                self.lake.gold.read_partitions(delivery.valid_dates), is_prior_batch
            )

    def exists(self) -> bool:
        """Return whether this table exists in the lake."""
        return self.snapshot.exists()

    def refresh(self) -> None:
        """Recompute the totals for every batch."""
        has_versions = self.first_batches.next_delivery() > 0
        self._work_out(
            self.lake.gold.read(), settled=F.lit(False), revising=has_versions
        )

    def _work_out(
        self, gold: DataFrame, settled: Column, revising: bool = False
    ) -> None:
        # The change logs are versioned independently, so they survive a lake job checkpoint reset.
        version = self.first_batches.next_delivery()
        gold = gold.filter(~settled)
        customers = self.first_batches.read()
        history = self.history.read()

        def get_stale_rows(df: DataFrame) -> DataFrame | None:
            return df.filter(~settled) if revising else None

        first_seen = gold.groupBy("customer_id").agg(
            F.min("batch_id").alias("batch_id")
        )
        existing = (
            self.first_batches.read(matching=gold.select("customer_id"))
            if version
            else customers
        )
        new_customers = without_keys_in(
            first_seen, existing.filter(settled), ["customer_id"]
        )
        self.first_batches.upsert(
            version, new_customers, replacing=get_stale_rows(customers)
        )

        parts = {
            "base": self._totals_before(version, settled)
            .orderBy(F.desc("batch_id"))
            .limit(1),
            "gold": gold.withColumnRenamed("transaction_count", "total_transactions"),
            "new": self.first_batches.written_by(version).withColumn(
                "unique_customers", F.lit(1)
            ),
        }
        measures = ("total_transactions", "total_revenue", "unique_customers")
        per_batch = union_with_label("part", parts).groupBy("batch_id")
        with cached(
            per_batch.agg(*[F.sum(name).alias(name) for name in measures])
        ) as increments:
            totals = compute_cumulative_totals(increments).filter(~settled)
            self.history.upsert(version, totals, replacing=get_stale_rows(history))
        self.snapshot.overwrite(get_latest_totals(self.history.written_by(version)))

    def _totals_before(self, version: int, settled: Column) -> DataFrame:
        """Return prior totals matching ``settled``, trying the previous version before a full read.

        Every version writes through the latest batch, so the previous one usually has the row needed.
        """
        if self.history.has_recorded(version - 1):
            latest = self.history.written_by(version - 1).filter(settled)
            if not latest.isEmpty():
                return latest
        return self.history.read().filter(settled)


# Table classes, keyed by the name used to request them.
GOLD_TABLES = {"final-windows": FinalWindows, "cumulative-snapshot": CumulativeSnapshot}


def resolve_gold_tables(lake: Lake, requested: Collection[str] = ()) -> list:
    """Return the Gold tables that already exist in ``lake`` or are named in ``requested``."""
    tables = {name: table_cls(lake) for name, table_cls in GOLD_TABLES.items()}
    return [
        table for name, table in tables.items() if name in requested or table.exists()
    ]


def refresh_gold_tables(lake: Lake) -> None:
    """Refresh the existing downstream tables after a job other than the lake job has changed Gold."""
    for table in resolve_gold_tables(lake):
        table.refresh()
