"""Standard reports on the lake's layers. Rows are counted as stored, without deduplication."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.instants import MINUTE, floor_timestamp
from txnlake.functions.money import revenue_sort_order, rounded_mean, rounded_sum


@dataclass(frozen=True)
class Report:
    """A summary of one layer, with an optional sort order and row ``limit``."""

    layer: str
    summarize: Callable[[DataFrame], DataFrame]
    order: Callable[[], list[Column]] | None = None
    limit: int | None = None

    def __call__(self, rows: DataFrame, limit: int | None = None) -> DataFrame:
        """Run the report on the layer's ``rows``, optionally overriding the default limit."""
        summary = self.summarize(rows)
        if self.order:
            summary = summary.orderBy(*self.order())
        limit = self.limit if limit is None else limit
        return summary if limit is None else summary.limit(limit)


def _gold_totals(gold: DataFrame) -> DataFrame:
    return gold.agg(
        F.sum("total_revenue").alias("revenue_sum_of_windows"),
        F.sum("transaction_count").alias("txn_sum_of_windows"),
    )


def _aggregate_gold_by(gold: DataFrame, *keys: str) -> DataFrame:
    """Aggregate Gold by ``keys``. The unweighted mean of means depends on batch boundaries."""
    return gold.groupBy(*keys).agg(
        F.sum("transaction_count").alias("transactions"),
        F.sum("total_revenue").alias("revenue"),
        F.avg("avg_transaction_value").alias("avg_transaction_value"),
    )


def _aggregate_gold_by_customer(gold: DataFrame) -> DataFrame:
    avg_txn_value = F.col("avg_transaction_value").alias("avg_txn_value")
    return _aggregate_gold_by(gold, "customer_id").select(
        "customer_id", "revenue", "transactions", avg_txn_value
    )


def _silver_totals(silver: DataFrame) -> DataFrame:
    return silver.agg(
        F.count("*").alias("total_transactions"),
        rounded_sum("amount").alias("total_revenue"),
        rounded_mean("amount").alias("avg_transaction_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def _aggregate_silver_by(silver: DataFrame, key: Column | str) -> DataFrame:
    return silver.groupBy(key).agg(
        F.count("*").alias("transactions"),
        rounded_sum("amount").alias("revenue"),
        rounded_mean("amount").alias("avg_transaction_value"),
    )


latest_snapshot = Report(
    "snapshot", lambda snapshot: snapshot, order=lambda: [F.desc("as_of")], limit=5
)

gold_totals = Report("gold", _gold_totals)

gold_top_customers = Report(
    "gold",
    _aggregate_gold_by_customer,
    order=lambda: [revenue_sort_order("revenue"), F.asc("customer_id")],
    limit=10,
)

gold_per_window = Report(
    "gold",
    lambda gold: _aggregate_gold_by(gold, "window_start", "window_end"),
    order=lambda: [F.desc("window_start")],
    limit=20,
)

silver_totals = Report("silver", _silver_totals)

silver_top_customers = Report(
    "silver",
    lambda silver: _aggregate_silver_by(silver, "customer_id"),
    order=lambda: [F.desc("revenue"), F.asc("customer_id")],
    limit=5,
)

silver_per_minute = Report(
    "silver",
    lambda silver: _aggregate_silver_by(
        silver, floor_timestamp("event_ts", MINUTE).alias("minute")
    ),
    order=lambda: [F.desc("minute")],
    limit=20,
)

quarantine_reasons = Report(
    "quarantine",
    lambda quarantine: quarantine.groupBy("failure_reason").agg(
        F.count("*").alias("n")
    ),
    order=lambda: [F.desc("n"), F.asc("failure_reason")],
)

REPORTS = {
    "report_latest_snapshot": latest_snapshot,
    "report_gold_totals": gold_totals,
    "report_gold_top_customers": gold_top_customers,
    "report_gold_per_window": gold_per_window,
    "report_silver_totals": silver_totals,
    "report_silver_top_customers": silver_top_customers,
    "report_silver_per_minute": silver_per_minute,
    "report_quarantine_reasons": quarantine_reasons,
}
