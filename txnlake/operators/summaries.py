"""Incremental event aggregations: compute partial aggregates, then merge them."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.functions.instants import (
    MINUTE,
    floor_timestamp,
    to_micros,
    micros_between,
    periods_since_epoch,
)


class Summary(Protocol):
    """A mergeable aggregation whose result does not depend on how the events were split.

    ``keys`` identify a result row. Partial aggregates can merge only if their ``meets_on`` columns
    match, and an event affects only rows that share its value of the ``scope`` column.
    """

    keys: Sequence[str]
    meets_on: Sequence[str]
    scope: str

    def summarize(self, events: DataFrame) -> DataFrame:
        """Compute the partial aggregates for the given events."""

    def combine(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates into the result for all events."""


class CustomerTotals:
    """Payment count, revenue and latest payment (``last``) per customer."""

    keys = meets_on = ("customer_id",)
    scope = "customer_id"

    def summarize(self, events: DataFrame) -> DataFrame:
        last_payment = F.struct("event_ts", *schemas.POSITION_COLUMNS, "amount")
        return self.combine(
            _to_partial_aggregates(events).withColumn("last", last_payment)
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self.keys).agg(
            *_sum_partial_aggregates(), F.max("last").alias("last")
        )


@dataclass(frozen=True)
class SlidingRevenue:
    """Sliding-window payment aggregates per merchant. ``length`` must be a multiple of ``step``."""

    length: timedelta = 5 * MINUTE
    step: timedelta = MINUTE

    keys = meets_on = ("window_start", "window_end", "merchant")
    scope = "merchant"

    def summarize(self, events: DataFrame) -> DataFrame:
        # Pre-aggregate to one row per step and merchant before expanding into overlapping windows.
        step_totals = events.groupBy(
            floor_timestamp("event_ts", self.step).alias("step"), "merchant"
        ).agg(
            F.count("*").alias("transactions"),
            F.sum("amount").alias("revenue"),
            F.max("amount").alias("max_amount"),
        )
        durations = [
            f"{to_micros(duration)} microseconds"
            for duration in (self.length, self.step)
        ]
        return self.combine(
            step_totals.withColumn("window", F.window("step", *durations)).withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self.keys).agg(
            *_sum_partial_aggregates(), F.max("max_amount").alias("max_amount")
        )


@dataclass(frozen=True)
class Sessions:
    """Payment sessions per customer, split wherever inactivity exceeds ``gap``."""

    gap: timedelta = 5 * MINUTE

    keys = ("customer_id", "first_ts")
    meets_on = ("customer_id",)
    scope = "customer_id"

    def summarize(self, events: DataFrame) -> DataFrame:
        session_bounds = dict.fromkeys(("first_ts", "last_ts"), F.col("event_ts"))
        return self.combine(_to_partial_aggregates(events).withColumns(session_bounds))

    def combine(self, partials: DataFrame) -> DataFrame:
        """Merge partial sessions that are at most ``gap`` apart.

        Partials that start in the same time bucket of length ``gap`` always share a session.
        Merging those first leaves one row per customer and bucket regardless of payment volume,
        so the window that merges the rest stays small.
        """
        bucketed = self._merge(
            partials.withColumn("run", periods_since_epoch("first_ts", self.gap))
        )
        customer_window = Window.partitionBy("customer_id").orderBy("first_ts")
        previous_end_ts = F.max("last_ts").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        with_gap_flag = bucketed.withColumn(
            "paused", micros_between(previous_end_ts, "first_ts") > to_micros(self.gap)
        )
        return self._merge(
            with_gap_flag.withColumn("run", F.count_if("paused").over(customer_window))
        )

    @staticmethod
    def _merge(partials: DataFrame) -> DataFrame:
        session_bounds = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias(
            "last_ts"
        )
        return (
            partials.groupBy("customer_id", "run")
            .agg(*session_bounds, *_sum_partial_aggregates())
            .drop("run")
        )


def _to_partial_aggregates(events: DataFrame) -> DataFrame:
    return events.withColumns({"transactions": F.lit(1), "revenue": F.col("amount")})


def _sum_partial_aggregates():
    return [F.sum(measure).alias(measure) for measure in ("transactions", "revenue")]
