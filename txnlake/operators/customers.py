"""Customer profiles, cohort retention and active customer estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    merge_sketches,
)
from txnlake.operators.stored import has_merchant
from txnlake.scaling.ranks import compute_medians


def profiles(payments: DataFrame) -> DataFrame:
    """Return one row per customer with recency, frequency, spend and most frequent merchant."""
    activity = payments.groupBy("customer_id").agg(
        F.count("*").alias("transactions"),
        F.sum("amount").alias("revenue"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count_distinct("event_date").alias("active_days"),
    )
    merchant_stats = (
        payments.filter(has_merchant())
        .groupBy("customer_id", "merchant")
        .count()
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("merchants"),
            F.min_by("merchant", F.struct(-F.col("count"), "merchant")).alias(
                "top_merchant"
            ),
        )
    )
    return (
        activity.join(
            compute_medians(payments, ["customer_id"], "amount"), "customer_id"
        )
        .join(merchant_stats, "customer_id", "left")
        .select(
            "customer_id",
            "transactions",
            "revenue",
            F.col("median").alias("median_amount"),
            "first_ts",
            "last_ts",
            "active_days",
            F.zeroifnull("merchants").alias("merchants"),
            "top_merchant",
        )
    )


def compute_weekly_cohorts(payments: DataFrame) -> DataFrame:
    """Compute retention and revenue by cohort (week of first payment) and weeks elapsed.

    Both windows run on weekly totals, so each partition has at most one row per calendar week.
    """
    weekly = payments.groupBy(
        "customer_id", F.trunc("event_date", "week").alias("week")
    ).agg(F.sum("amount").alias("revenue"))
    week_number = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohorts = (
        weekly.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", week_number.alias("week_number"))
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    # Every customer is active in their first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("cohort_size", cohort_size).select(
        "cohort_week",
        "week_number",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


def build_daily_sketches(silver: DataFrame) -> DataFrame:
    """Build a bounded-size sketch per day for estimating distinct customers over any period."""
    return silver.groupBy("event_date").agg(
        F.count("*").alias("silver_rows"),
        distinct_sketch("customer_id").alias("customers"),
    )


def estimate_active_customers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct customers per date over each trailing window in ``window_days``."""

    def estimate_for_window(days: int):
        sketch_in_window = F.when(F.col("age") < days, F.col("customers"))
        return estimate_distinct_count(merge_sketches(sketch_in_window)).alias(
            f"customers_{days}d"
        )

    current_day_rows = F.max(F.when(F.col("age") == 0, F.col("silver_rows")))
    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(max(window_days))))))
        .groupBy(F.date_add("event_date", "age").alias("event_date"))
        .agg(
            current_day_rows.alias("silver_rows"),
            *map(estimate_for_window, window_days),
        )
        .filter(F.isnotnull("silver_rows"))
    )
