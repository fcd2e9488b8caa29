"""Revenue by currency, day, customer and merchant. All inputs have one row per payment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.money import revenue_sort_order
from txnlake.operators.stored import has_merchant
from txnlake.scaling.keys import top_per_key

_SUBTOTAL_LEVELS = ("currency", "event_date", "merchant")

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_subtotals(payments: DataFrame) -> DataFrame:
    """Roll up revenue by currency, day and merchant, with a subtotal at each level.

    There is no grand total, because it would add up different currencies.
    """
    level = (
        F.when(F.grouping("event_date") == 1, "currency")
        .when(F.grouping("merchant") == 1, "day")
        .otherwise("merchant")
    )
    measures = {
        "transactions": F.count("*"),
        "revenue": F.sum("amount"),
        "avg_transaction_value": F.avg("amount"),
        "unique_customers": F.count_distinct("customer_id"),
    }
    return (
        payments.withColumn("currency", F.upper(F.trim("currency")))
        .groupingSets(
            [_SUBTOTAL_LEVELS[:depth] for depth in (1, 2, 3)], *_SUBTOTAL_LEVELS
        )
        .agg(
            level.alias("level"),
            *[agg_expr.alias(name) for name, agg_expr in measures.items()],
        )
        .select("level", *_SUBTOTAL_LEVELS, *measures)
    )


def get_daily_top_customers(payments: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's highest-spending customers, with their share of that day's revenue."""
    customer_totals = payments.groupBy("event_date", "customer_id").agg(
        F.count("*").alias("transactions"), F.sum("amount").alias("revenue")
    )
    daily_totals = customer_totals.groupBy("event_date").agg(
        F.sum("revenue").alias("day_revenue")
    )
    top_customers = top_per_key(
        customer_totals,
        ["event_date"],
        [revenue_sort_order("revenue"), "customer_id"],
        top_n,
    )
    return top_customers.join(daily_totals, "event_date").select(
        "event_date",
        "position",
        "customer_id",
        "transactions",
        "revenue",
        (F.col("revenue") / F.col("day_revenue")).alias("revenue_share"),
    )


def compute_merchant_trends(payments: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue per merchant, with a running total and 7-day moving average.

    The windows run on daily totals, so a merchant has at most one row per calendar day.
    """
    daily_totals = (
        payments.filter(has_merchant())
        .groupBy("merchant", "event_date")
        .agg(F.count("*").alias("transactions"), F.sum("amount").alias("revenue"))
    )
    next_active_date = F.lead("event_date").over(
        Window.partitionBy("merchant").orderBy("event_date")
    )
    is_active_day = F.col("day") == F.col("event_date")
    daily_series = (
        daily_totals.withColumn(
            "until", F.coalesce(F.date_sub(next_active_date, 1), "event_date")
        )
        .withColumn(
            "idle", F.explode(F.sequence(F.lit(0), F.datediff("until", "event_date")))
        )
        .withColumn("day", F.date_add("event_date", "idle"))
        .select(
            "merchant",
            "day",
            F.when(is_active_day, F.col("transactions"))
            .otherwise(0)
            .alias("transactions"),
            F.when(is_active_day, F.col("revenue")).otherwise(0.0).alias("revenue"),
        )
    )
    merchant_window = Window.partitionBy("merchant").orderBy("day")
    cumulative_window = merchant_window.rowsBetween(Window.unboundedPreceding, 0)
    rolling_7d_window = merchant_window.rowsBetween(-6, 0)
    return daily_series.withColumns(
        {
            "running_revenue": F.sum("revenue").over(cumulative_window),
            "mean_revenue_7d": F.avg("revenue").over(rolling_7d_window),
            "revenue_week_before": F.lag("revenue", 7).over(merchant_window),
        }
    )


def estimate_amount_quantiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate amount quantiles per merchant and currency, within ``1 / accuracy`` rank error."""
    estimates = F.percentile_approx("amount", list(_QUANTILES.values()), accuracy)
    return payments.groupBy("merchant", "currency").agg(
        F.count("*").alias("transactions"),
        F.min("amount").alias("min_amount"),
        *[estimates[index].alias(name) for index, name in enumerate(_QUANTILES)],
        F.max("amount").alias("max_amount"),
    )
