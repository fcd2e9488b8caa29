"""Silver-to-Gold aggregations: revenue per customer and window, per batch, and per hour or day."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.functions.instants import (
    DAY,
    HOUR,
    MINUTE,
    floor_timestamp,
    shift_timestamp,
    utc_date,
)
from txnlake.scaling.frames import union_with_label
from txnlake.scaling.sequences import running_sums

ROLLUP_GRAINS = {"hour": HOUR, "day": DAY}


def to_gold(silver: DataFrame, window_size: timedelta = MINUTE) -> DataFrame:
    """Compute the count, sum and mean of amounts per batch, customer and tumbling window.

    Rows are partial aggregates: a customer's window appears once per contributing batch.
    """
    return (
        silver.withColumn("window_start", floor_timestamp("event_ts", window_size))
        .groupBy(*schemas.GOLD_KEY_COLUMNS)
        .agg(
            F.count("*").alias("transaction_count"),
            *_revenue_aggregates(),
            F.max("silver_processed_ts").alias("gold_processed_ts"),
        )
        .withColumns(
            {
                "window_end": shift_timestamp("window_start", window_size),
                "window_date": utc_date("window_start"),
            }
        )
        .select(*schemas.GOLD.names)
    )


def merge_partial_aggregates(gold: DataFrame) -> DataFrame:
    """Merge partial aggregates over disjoint sets of payments into one row per Gold key."""
    count = F.sum("transaction_count")
    revenue = F.sum("total_revenue")
    return gold.groupBy(*schemas.GOLD_KEY_COLUMNS, "window_end", "window_date").agg(
        count.alias("transaction_count"),
        revenue.alias("total_revenue"),
        (revenue / count).alias("avg_transaction_value"),
        F.max("gold_processed_ts").alias("gold_processed_ts"),
    )


def compute_batch_totals(silver: DataFrame) -> DataFrame:
    """Compute per-batch totals. The latest batch's row is the lake's snapshot."""
    return silver.groupBy("batch_id").agg(
        F.count("*").alias("total_transactions"),
        *_revenue_aggregates(),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.max("silver_processed_ts").alias("as_of"),
    )


def compute_cumulative_totals(increments: DataFrame) -> DataFrame:
    """Compute running totals from the transactions, revenue and customers added by each batch."""
    sums = {
        f"{name}_so_far": F.col(name)
        for name in increments.columns
        if name != "batch_id"
    }
    cumulative = running_sums(increments, [], ["batch_id"], sums).select(
        "batch_id", *[F.col(name).alias(name.removesuffix("_so_far")) for name in sums]
    )
    mean = F.col("total_revenue") / F.col("total_transactions")
    return cumulative.withColumn("avg_transaction_value", mean)


def get_latest_totals(totals: DataFrame) -> DataFrame:
    """Return the snapshot: the latest batch's row from :func:`compute_batch_totals`."""
    return totals.orderBy(F.desc("batch_id")).limit(1).drop("batch_id")


def build_batch_report(
    bronze: DataFrame, quarantine: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Report each batch's row counts per layer, its revenue and whether it had valid rows."""
    layers = {
        "bronze": bronze.select("batch_id"),
        "quarantine": quarantine.select("batch_id"),
        "silver": silver.select("batch_id"),
        "gold": gold.select("batch_id", "total_revenue"),
    }
    counts = (
        union_with_label("layer", layers)
        .groupBy("batch_id")
        .agg(
            *[
                F.count_if(F.col("layer") == name).alias(f"{name}_rows")
                for name in layers
            ],
            F.coalesce(F.sum("total_revenue"), F.lit(0.0)).alias("revenue"),
        )
    )
    had_valid_rows = F.col("bronze_rows") > F.col("quarantine_rows")
    status = F.when(had_valid_rows, "written").otherwise("no_valid_rows")
    return counts.select("batch_id", status.alias("status"), *counts.columns[1:])


def roll_up(gold: DataFrame) -> DataFrame:
    """Roll up partial Gold rows by hour and day, with weighted means and peak per-minute counts.

    One pass aggregates Gold by customer-hour and by minute; both grains are derived from that.
    """
    preaggregated = (
        gold.withColumn("hour", floor_timestamp("window_start", HOUR))
        .groupingSets(
            [("hour", "customer_id"), ("hour", "window_start")],
            "hour",
            "customer_id",
            "window_start",
        )
        .agg(
            F.sum("transaction_count").alias("count"),
            F.sum("total_revenue").alias("revenue"),
        )
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_timestamp("hour", duration).alias("period_start"),
        )
        for grain, duration in ROLLUP_GRAINS.items()
    ]

    def get_minute_value(name: str) -> Column:
        return F.when(F.isnotnull("window_start"), F.col(name))

    transactions = F.sum(get_minute_value("count"))
    revenue = F.sum(get_minute_value("revenue"))
    return (
        preaggregated.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            transactions.alias("transactions"),
            revenue.alias("revenue"),
            (revenue / transactions).alias("avg_transaction_value"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.max(get_minute_value("count")).alias("peak_minute_transactions"),
        )
    )


def _revenue_aggregates() -> list[Column]:
    return [
        F.sum("amount").alias("total_revenue"),
        F.avg("amount").alias("avg_transaction_value"),
    ]
