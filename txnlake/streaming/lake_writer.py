"""Write a micro-batch to every layer of a lake with exactly-once semantics.

Each layer is written separately, so a failure can occur between any two writes. The writer
therefore advances the lake's progress markers (``Marks``) first. They distinguish three cases:

* New batches: rows are simply appended. This is the common case and reads no existing lake data.
* A retry of the last micro-batch: completed layers are skipped, and missing rows are added to the
  others. Checksums detect whether a write completed, so only partial writes need a row-level
  comparison. If Bronze was completed, the messages are not parsed again.
* More messages for existing batches: those batches are recomputed from all their messages, and
  each layer is reconciled with the result.
"""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.functions.instants import MINUTE
from txnlake.jobs.maintenance import derive_silver
from txnlake.operators.added_fields import with_added_fields
from txnlake.operators.ingest import to_bronze
from txnlake.operators.metrics import compute_batch_totals, to_gold
from txnlake.operators.quality import (
    validate_bronze,
    get_invalid_messages,
    get_valid_events,
    with_failure_reason,
)
from txnlake.operators.refine import EVENT_COLUMNS, SilverRules
from txnlake.scaling.frames import cached, run_concurrently, spread
from txnlake.scaling.keys import broadcast_if_small, join_hot, without_keys_in
from txnlake.sources.lake import ALL_LAYERS, Lake
from txnlake.sources.landing import Landing, filter_by_validation_status, landed
from txnlake.sources.layer import Layer
from txnlake.streaming.delivery import Delivery, compute_batch_stats
from txnlake.streaming.marks import Marks

# A strategy for writing rows to a layer, such as append, overwrite or merge.
LayerWriteFn = Callable[[Layer, DataFrame], None]

_RAW_LAYERS = ("bronze", "quarantine")
_DERIVED_LAYERS = tuple(name for name in ALL_LAYERS if name not in _RAW_LAYERS)


@dataclass(frozen=True)
class LakeWriter:
    """Writes the given ``layers`` of ``lake``, calling ``on_written`` as each one completes."""

    lake: Lake
    rules: SilverRules = SilverRules()
    window: timedelta = MINUTE
    layers: Collection[str] = ALL_LAYERS
    on_written: Callable[[str], None] = field(default=lambda layer: None)

    def __post_init__(self):
        if unknown := set(self.layers) - set(ALL_LAYERS):
            raise ValueError(
                f"Unknown layers {sorted(unknown)}; choose from {ALL_LAYERS}."
            )

    def write(
        self,
        envelopes: DataFrame,
        label: str | None = None,
        read_history: Callable[[], DataFrame] | None = None,
        defer: bool = False,
    ) -> Delivery:
        """Idempotently write decoded messages, some or all of which may already be stored.

        Using the same ``label`` on every attempt makes retries cheaper. A batch's earlier messages
        are read from Bronze. If Bronze is disabled, they come from ``read_history``, which returns
        validated messages; without either, batches must be complete. With ``defer``, the derived
        layers are left to :meth:`settle`.
        """
        writer = replace(self, layers=self._kept(*_RAW_LAYERS)) if defer else self
        previous_marks = Marks.of(self.lake)
        is_retry = label is not None and label == previous_marks.label
        if is_retry and (saved := previous_marks.delivery_in_bronze()):
            parsed = nullcontext(
                (
                    validate_bronze(_read_delivery_rows(self.lake.bronze, saved)),
                    None,
                    saved,
                )
            )
        else:
            parsed = writer._parsed(envelopes)
        with parsed as (checked, landing, delivery):
            if not delivery.messages:
                return delivery
            marks = (
                previous_marks if is_retry else previous_marks.after(delivery, label)
            )
            marks = marks.owing(delivery) if defer else marks
            marks.save(self.lake)
            if is_retry:
                return writer._finish(checked, landing, delivery, marks)
            if not previous_marks.are_behind(delivery):
                return writer._revisit(checked, delivery, marks, read_history)
            return writer._fill_new(checked, landing, delivery, marks)

    def settle(self, callback: Callable[[Delivery], None]) -> None:
        """Compute the derived layers for all deferred batches at once, then call ``callback``."""
        marks = Marks.of(self.lake)
        if marks.owed:
            deferred = marks.bronze_between(self.lake, *marks.owed)
            callback(self._derive_again(validate_bronze(deferred), marks))
            replace(marks, owed=()).save(self.lake)

    def write_anew(self, envelopes: DataFrame) -> Delivery:
        """Clear every layer and rebuild the lake from decoded messages."""
        with self._parsed(envelopes) as (checked, landing, delivery):
            marks = Marks().after(delivery)
            marks.save(self.lake)
            for layer in (*self.lake.layers().values(), self.lake.recovered):
                layer.clear()
            return self._fill_new(checked, landing, delivery, marks)

    def land(self, envelopes: DataFrame) -> Delivery:
        """Append decoded messages to Bronze and Quarantine only, without checking for duplicates."""
        writer = replace(self, layers=self._kept(*_RAW_LAYERS))
        with writer._parsed(envelopes) as (checked, landing, delivery):
            marks = Marks.of(self.lake).after(delivery)
            marks.save(self.lake)
            return writer._fill_new(checked, landing, delivery, marks)

    @contextmanager
    def _parsed(
        self, envelopes: DataFrame
    ) -> Iterator[tuple[DataFrame, Landing | None, Delivery]]:
        """Parse each message once and compute statistics. Raw payloads are staged, never cached."""
        bronze = with_failure_reason(to_bronze(spread(envelopes)))
        if self._kept(*_RAW_LAYERS) == ["quarantine"] and not self.lake.added_fields:
            invalid_payload = F.when(F.isnotnull("failure_reason"), F.col("raw_value"))
            bronze = bronze.withColumn("raw_value", invalid_payload)
        if self._kept(*_RAW_LAYERS):
            with landed(bronze, self.lake.bronze) as landing:
                checked = validate_bronze(landing.read())
                if self._kept(*_DERIVED_LAYERS) and self.rules.lateness is not None:
                    # Share one scan between the micro-batch statistics and the late-event filter.
                    landing = landing.with_tally(compute_batch_stats(checked))
                yield checked, landing, Delivery.of(checked, landing.tally)
        else:
            with cached(self._without_text(bronze)) as checked:
                yield checked, None, Delivery.of(checked)

    def _fill_new(
        self,
        checked: DataFrame,
        landing: Landing | None,
        delivery: Delivery,
        marks: Marks,
    ) -> Delivery:
        """Append new batches, recording each completed layer in the progress markers.

        Bronze is written first so that a retry after a later failure need not reparse the messages.
        """
        completed_layers, marks_lock = [], Lock()

        def mark_completed(name: str) -> None:
            self.on_written(name)
            with marks_lock:
                completed_layers.append(name)
                replace(marks, stored=completed_layers).save(self.lake)

        remaining_writer = replace(
            self, layers=set(self.layers) - {"bronze"}, on_written=mark_completed
        )
        append = partial(Layer.append, in_place=delivery.bulk_dates)
        if self._kept("bronze"):
            landing.copy_rest(checked, delivery.bulk_dates)
            moved = landing.move(delivery.bulk_dates)
            mark_completed("bronze")
            if delivery.bulk_dates and remaining_writer.layers:
                checked = validate_bronze(landing.read_with(moved))
        batch_stats = landing.tally if landing else None
        return remaining_writer._fill(
            checked, delivery, marks, append, tally=batch_stats
        )

    def _finish(
        self,
        checked: DataFrame,
        landing: Landing | None,
        delivery: Delivery,
        marks: Marks,
    ) -> Delivery:
        """Complete a failed attempt's writes, reusing its Silver rows if either copy was completed."""
        silver_name = next(
            (name for name in ("silver", "silver_table") if name in marks.stored), None
        )
        silver = (
            _read_delivery_rows(self.lake.layers()[silver_name], delivery)
            if silver_name
            else None
        )
        remaining_writer = replace(
            self, layers=set(self.layers) - {"bronze", *marks.stored}
        )
        recover = partial(_recover_partial_write, checked, delivery)
        result = remaining_writer._fill(checked, delivery, marks, recover, silver)
        if self._kept("bronze") and "bronze" not in marks.stored:
            _recover_bronze_write(checked, delivery, landing)
            self.on_written("bronze")
        return replace(result, revisited=True)

    def _revisit(
        self,
        checked: DataFrame,
        delivery: Delivery,
        marks: Marks,
        read_history: Callable[[], DataFrame] | None,
    ) -> Delivery:
        self._land(checked, delivery, partial(_reconcile_layer, checked, delivery))
        if not self._kept(*_DERIVED_LAYERS):
            return replace(delivery, revisited=True)
        if self._kept("bronze"):
            batch_range = delivery.first_batch, delivery.last_batch
            messages = validate_bronze(marks.bronze_between(self.lake, *batch_range))
        else:
            messages = read_history() if read_history else checked
        complete_batches = self._without_text(
            _filter_to_delivery_batches(messages, checked, delivery)
        )
        with cached(complete_batches):
            return self._derive_again(complete_batches, marks)

    def _derive_again(self, complete_batches: DataFrame, marks: Marks) -> Delivery:
        delivery = Delivery.of(complete_batches)
        silver_count = self._derive(
            complete_batches,
            delivery,
            marks,
            partial(_reconcile_layer, complete_batches, delivery),
        )
        return replace(delivery, revisited=True, silver_rows=silver_count)

    def _fill(
        self,
        checked: DataFrame,
        delivery: Delivery,
        marks: Marks,
        write_fn: LayerWriteFn,
        silver: DataFrame | None = None,
        tally: DataFrame | None = None,
    ) -> Delivery:
        _, silver_count = run_concurrently(
            self.lake.spark,
            lambda: self._land(checked, delivery, write_fn),
            lambda: self._derive(checked, delivery, marks, write_fn, silver, tally),
        )
        return replace(delivery, silver_rows=silver_count)

    def _land(
        self, checked: DataFrame, delivery: Delivery, write_fn: LayerWriteFn
    ) -> None:
        """Write Bronze and Quarantine, which handle each message independently."""
        rejected = filter_by_validation_status(checked, "rejected")
        quarantine_kwargs = (
            {"quarantine": get_invalid_messages(rejected)} if delivery.invalid else {}
        )
        self._store(write_fn, bronze=checked, **quarantine_kwargs)

    def _derive(
        self,
        checked: DataFrame,
        delivery: Delivery,
        marks: Marks,
        write_fn: LayerWriteFn,
        silver: DataFrame | None = None,
        tally: DataFrame | None = None,
    ) -> int | None:
        """Write Silver, then Gold and the snapshot. These layers require complete batches.

        ``silver`` holds the batches' Silver rows if they are already stored, and ``tally`` holds
        their latest event times. Returns the Silver row count, or ``None`` if counting would
        require recomputing the rows.
        """
        derived_layers = self._kept(*_DERIVED_LAYERS)
        if not derived_layers:
            return None
        if delivery.last_valid_batch is None:
            return 0
        is_stored = silver is not None
        if not is_stored:
            valid = get_valid_events(
                self._without_text(filter_by_validation_status(checked, "valid"))
            )
            valid_stats = None if tally is None else tally.filter("is_valid")
            silver = derive_silver(
                self.lake, valid, self.rules, delivery.batch_bound, valid_stats
            )

        def write_gold() -> int | None:
            if not (gold_layers := self._kept("gold", "gold_table")):
                return None
            gold = to_gold(silver, self.window)
            with _cache_if_reused(
                gold, gold_layers, F.sum("transaction_count")
            ) as transaction_count:
                self._store(write_fn, gold=gold, gold_table=gold)
            return transaction_count

        def write_snapshot() -> None:
            if (
                self._kept("snapshot")
                and delivery.last_valid_batch == marks.last_valid_batch
            ):
                latest_batch = silver.filter(
                    F.col("batch_id") == delivery.last_valid_batch
                )
                self._store(
                    Layer.overwrite, snapshot=compute_batch_totals(latest_batch)
                )

        with (
            nullcontext()
            if is_stored
            else _cache_if_reused(silver, derived_layers, F.count("*"))
        ) as silver_count:
            self._store(write_fn, silver=silver, silver_table=silver)
            transaction_count, _ = run_concurrently(
                self.lake.spark, write_gold, write_snapshot
            )
        # Gold's transaction count equals the Silver row count, so reuse it to avoid another scan.
        return (transaction_count or silver.count()) if is_stored else silver_count

    def _without_text(self, checked: DataFrame) -> DataFrame:
        """Select the derived layers' input columns, extracting added fields before dropping the payload."""
        if "raw_value" in checked.columns:
            checked = with_added_fields(checked, self.lake.added_fields)
        added_columns = [added_field.name for added_field in self.lake.added_fields]
        return checked.select(
            *EVENT_COLUMNS, *added_columns, "timestamp", "failure_reason"
        )

    def _kept(self, *layers: str) -> list[str]:
        return [name for name in layers if name in self.layers]

    def _store(self, write_fn: LayerWriteFn, **rows_by_layer: DataFrame) -> None:
        def write_layer(name: str) -> None:
            write_fn(self.lake.layers()[name], rows_by_layer[name])
            self.on_written(name)

        writes = [partial(write_layer, name) for name in self._kept(*rows_by_layer)]
        run_concurrently(self.lake.spark, *writes)


@contextmanager
def _cache_if_reused(
    rows: DataFrame, readers: Collection[str], total: Column
) -> Iterator[int | None]:
    """Cache ``rows`` and yield the ``total`` aggregate if several layers read them, else ``None``.

    The aggregation materializes the cache. Otherwise each reader's scans would all start jobs to do so.
    """
    if len(readers) < 2:
        yield None
        return
    with cached(rows):
        yield rows.agg(total).first()[0]


def _filter_to_delivery_batches(
    rows: DataFrame, checked: DataFrame, delivery: Delivery
) -> DataFrame:
    """Filter ``rows`` to the batch IDs in ``checked``.

    The range predicate lets Parquet statistics skip the files of other batches.
    """
    in_range = rows.filter(
        F.col("batch_id").between(delivery.first_batch, delivery.last_batch)
    )
    if delivery.batch_bound == 1:
        return in_range
    batch_ids = broadcast_if_small(
        checked.select("batch_id").distinct(), delivery.batch_bound
    )
    return join_hot(in_range, batch_ids, ["batch_id"], "left_semi")


def _read_delivery_rows(layer: Layer, delivery: Delivery) -> DataFrame:
    """Read the latest micro-batch's rows from ``layer``. All of its batches must have been new."""
    rows = _read_delivery_partitions(layer, delivery)
    return rows.filter(
        F.col("batch_id").between(delivery.first_batch, delivery.last_batch)
    )


def _read_delivery_partitions(layer: Layer, delivery: Delivery) -> DataFrame:
    return layer.read_partitions(delivery.dates) if layer.partition_by else layer.read()


def _recover_partial_write(
    checked: DataFrame, delivery: Delivery, layer: Layer, wanted: DataFrame
) -> None:
    """Write ``wanted`` to ``layer`` after a failed attempt that wrote none, some or all of it."""
    written = _read_delivery_rows(layer, delivery)
    if written.isEmpty():
        layer.append(wanted, in_place=delivery.bulk_dates)
    elif _counts_and_checksums_match(layer, written, wanted):
        # The attempt may have failed after writing the files but before updating the catalog.
        layer.update_catalog()
    else:
        _reconcile_layer(checked, delivery, layer, wanted)


def _recover_bronze_write(
    checked: DataFrame, delivery: Delivery, landing: Landing
) -> None:
    """Move staged files into Bronze, or reconcile it if a failed attempt began moving its own."""
    bronze = landing.bronze
    bulk_dates = delivery.bulk_dates
    written = _read_delivery_rows(bronze, delivery)
    if written.isEmpty():
        landing.copy_rest(checked, bulk_dates)
    elif not _counts_and_checksums_match(
        bronze, written, landing.rest(checked, bulk_dates)
    ):
        _recover_partial_write(checked, delivery, bronze, checked)
        return
    landing.move(bulk_dates)


def _counts_and_checksums_match(
    layer: Layer, existing: DataFrame, wanted: DataFrame
) -> bool:
    """Compare two DataFrames by row count and checksum, shuffling only one row per task."""
    comparison_columns = _get_comparison_columns(layer)
    checksum = F.sum(F.xxhash64(*comparison_columns.values()).cast("decimal(38, 0)"))
    actual, expected = (
        rows.agg(F.count("*"), checksum).first() for rows in (existing, wanted)
    )
    return actual == expected


def _get_comparison_columns(layer: Layer) -> dict[str, Column]:
    """Return the columns that must match for an existing row to equal an expected one."""
    if layer.schema != schemas.GOLD:
        return {name: F.col(name) for name in schemas.POSITION_COLUMNS}
    exact_columns = {
        name: F.col(name) for name in (*schemas.GOLD_KEY_COLUMNS, "transaction_count")
    }
    # Round, because floating-point sums can differ slightly between attempts.
    return exact_columns | {"revenue": F.round("total_revenue", 6)}


def _reconcile_layer(
    checked: DataFrame, delivery: Delivery, layer: Layer, wanted: DataFrame
) -> None:
    """Merge ``wanted`` into a layer that may already contain rows from the same batches."""
    if not layer.exists():
        layer.append(wanted, in_place=delivery.bulk_dates)
        return
    existing = _filter_to_delivery_batches(
        _read_delivery_partitions(layer, delivery), checked, delivery
    )
    keys = (
        schemas.GOLD_KEY_COLUMNS
        if layer.schema == schemas.GOLD
        else schemas.POSITION_COLUMNS
    )
    if layer.schema in (schemas.BRONZE, schemas.QUARANTINE):
        layer.append(without_keys_in(wanted, existing, keys))
        return
    existing, wanted = (
        rows.withColumns(_get_comparison_columns(layer)) for rows in (existing, wanted)
    )
    comparison_columns = list(_get_comparison_columns(layer))
    stale_rows = without_keys_in(existing, wanted, comparison_columns)
    layer.merge(
        remove=stale_rows,
        add=without_keys_in(wanted, existing, comparison_columns),
        keys=keys,
    )
