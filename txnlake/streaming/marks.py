"""Metadata that tracks a lake's write progress."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.sources import files
from txnlake.sources.lake import Lake
from txnlake.sources.layer import Layer
from txnlake.streaming.delivery import Delivery, max_batch_id


@dataclass(frozen=True)
class Marks:
    """High-water marks: the highest batch ID whose write began, and the highest with a valid row.

    If the latest delivery contained only new batches, ``label`` identifies it, ``figures`` holds
    its statistics and ``stored`` lists the layers known to be fully written. ``owed`` is the range
    of Bronze batches, if any, still pending for the downstream layers. ``batches_by_date`` maps
    each Bronze date partition to its batch ID range.
    """

    last_batch: int | None = None
    last_valid_batch: int | None = None
    label: str | None = None
    stored: Sequence[str] = ()
    owed: Sequence[int] = ()
    batches_by_date: Mapping[str, Sequence[int]] = field(default_factory=dict)
    figures: Mapping[str, object] | None = None

    @classmethod
    def of(cls, lake: Lake) -> "Marks":
        """Load the marks for ``lake``, deriving any missing metadata from its layers."""
        metadata = files.read_note(lake.spark, _note_path(lake)) or _get_max_batch_ids(
            lake
        )
        if "batches_by_date" not in metadata:
            metadata["batches_by_date"] = _get_batch_ranges_by_date(lake.bronze)
        return cls(**metadata)

    def bronze_between(
        self, lake: Lake, first_batch: int, last_batch: int
    ) -> DataFrame:
        """Read Bronze rows in the inclusive batch range, without listing other date partitions."""
        ranges = self.batches_by_date.items()
        dates = [
            date
            for date, (low, high) in ranges
            if low <= last_batch and first_batch <= high
        ]
        return lake.bronze.read_partitions(dates).filter(
            F.col("batch_id").between(first_batch, last_batch)
        )

    def delivery_in_bronze(self) -> Delivery | None:
        """Return the latest delivery if it is known to be fully written to Bronze."""
        if not self.figures or "bronze" not in self.stored:
            return None
        delivery = Delivery(**self.figures)
        ranges = {
            date: tuple(batch_range)
            for date, batch_range in delivery.batches_by_date.items()
        }
        return replace(delivery, batches_by_date=ranges)

    def are_behind(self, delivery: Delivery) -> bool:
        """Return whether all batches in ``delivery`` are above the high-water mark."""
        return self.last_batch is None or self.last_batch < delivery.first_batch

    def after(self, delivery: Delivery, label: str | None = None) -> "Marks":
        """Return updated marks recording that the write of ``delivery`` has started."""
        ranges = dict(self.batches_by_date)
        for date, new_range in delivery.batches_by_date.items():
            batch_ids = [*ranges.get(date, ()), *new_range]
            ranges[date] = (min(batch_ids), max(batch_ids))
        label = label if label and self.are_behind(delivery) else None
        return Marks(
            max_batch_id([self.last_batch, delivery.last_batch]),
            max_batch_id([self.last_valid_batch, delivery.last_valid_batch]),
            label,
            owed=self.owed,
            batches_by_date=ranges,
            figures=asdict(delivery) if label else None,
        )

    def owing(self, delivery: Delivery) -> "Marks":
        """Return marks with the pending downstream batch range extended to cover ``delivery``."""
        batch_ids = [*self.owed, delivery.first_batch, delivery.last_batch]
        return replace(self, owed=(min(batch_ids), max(batch_ids)))

    def save(self, lake: Lake) -> None:
        """Write these marks to the metadata file of ``lake``."""
        files.write_note(lake.spark, _note_path(lake), asdict(self))


def _note_path(lake: Lake) -> str:
    return f"{lake.root}/_marks.json"


def _get_max_batch_ids(lake: Lake) -> dict:
    last_valid_batch = _get_last_stored_batch_id(
        lake.silver, lake.silver_table, lake.gold, lake.gold_table
    )
    last_batch = _get_last_stored_batch_id(lake.bronze, lake.quarantine)
    return {
        "last_batch": max_batch_id([last_batch, last_valid_batch]),
        "last_valid_batch": last_valid_batch,
    }


def _get_batch_ranges_by_date(bronze: Layer) -> dict[str, Sequence[int]]:
    if not bronze.exists():
        return {}
    by_date = bronze.read().groupBy(F.col("event_date").cast("string"))
    return {
        date: batch_range
        for date, *batch_range in by_date.agg(
            F.min("batch_id"), F.max("batch_id")
        ).collect()
    }


def _get_last_stored_batch_id(*layers: Layer) -> int | None:
    layer_dfs = [layer.read() for layer in layers if layer.exists()]
    return max_batch_id(df.agg(F.max("batch_id")).first()[0] for df in layer_dfs)
