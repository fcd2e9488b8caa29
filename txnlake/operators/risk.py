"""Risk signals and anomaly detection for payments that passed validation."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.instants import MINUTE, floor_div, to_micros, micros_between
from txnlake.functions.money import exceeds
from txnlake.operators.stored import has_merchant
from txnlake.scaling.keys import join_hot
from txnlake.scaling.ranks import quantile_rank, value_counts, get_values_at_ranks
from txnlake.scaling.sequences import with_previous

# Lookback periods for the velocity measures, in minutes, keyed by column suffix.
VELOCITY_MINUTES = {"10m": 10, "24h": 24 * 60}

_DOUBLE_CHARGE_KEYS = ("customer_id", "merchant", "currency", "amount")
_OUTLIER_GROUP_KEYS = ("merchant", "currency")


def compute_velocity(
    payments: DataFrame, lookback_minutes: Mapping[str, int] = VELOCITY_MINUTES
) -> DataFrame:
    """For each payment, compute the customer's rolling payment count and sum per lookback period.

    A range window per customer would put a high-volume customer's entire history in one task and
    re-aggregate the frame for every row. Each period is instead split into three parts: the start
    of the payment's own minute, the full minutes before it, and the end of the minute in which
    the period begins. The two partial minutes are running sums over distinct timestamps,
    partitioned by customer and minute; the full minutes come from per-minute totals. Nothing is
    subtracted, so a very large amount causes no rounding error once it leaves the period.
    """
    measures = ("count", "amount")
    timestamp_totals = payments.groupBy(
        "customer_id", F.unix_micros("event_ts").alias("at")
    ).agg(F.count("*").alias("count"), F.sum("amount").alias("amount"))

    # Repeat each row one lookback period later, at the last timestamp whose period includes it.
    shifted_totals = (
        timestamp_totals.withColumn(
            "delay", F.explode(F.lit([0, *lookback_minutes.values()]))
        )
        .withColumn("at", F.col("at") + F.col("delay").cast("long") * to_micros(MINUTE))
        .withColumn("minute", floor_div(F.col("at"), to_micros(MINUTE)))
    )

    def sum_for_delay(measure: str, delay: int) -> Column:
        return F.sum(F.when(F.col("delay") == delay, F.col(measure)).otherwise(0))

    minute_window = Window.partitionBy("customer_id", "minute")
    ascending_window = minute_window.orderBy("at")
    descending_window = minute_window.orderBy(F.desc("at"))
    column_specs = {
        f"{measure}_{suffix}": (measure, minutes)
        for suffix, minutes in lookback_minutes.items()
        for measure in measures
    }
    partial_minute_totals = shifted_totals.withColumns(
        {
            name: sum_for_delay(measure, 0).over(ascending_window)
            + sum_for_delay(measure, minutes).over(descending_window)
            for name, (measure, minutes) in column_specs.items()
        }
    ).filter(F.col("delay") == 0)

    customer_window = Window.partitionBy("customer_id").orderBy("minute")
    full_minute_totals = (
        timestamp_totals.groupBy(
            "customer_id", floor_div(F.col("at"), to_micros(MINUTE)).alias("minute")
        )
        .agg(*[F.sum(measure).alias(measure) for measure in measures])
        .select(
            "customer_id",
            "minute",
            *[
                F.sum(measure)
                .over(customer_window.rangeBetween(1 - minutes, -1))
                .alias(f"middle_{name}")
                for name, (measure, minutes) in column_specs.items()
            ],
        )
    )

    velocity = join_hot(
        partial_minute_totals, full_minute_totals, ["customer_id", "minute"]
    ).select(
        "customer_id",
        F.timestamp_micros("at").alias("event_ts"),
        *[
            (F.col(name) + F.zeroifnull(f"middle_{name}")).alias(name)
            for name in column_specs
        ],
    )
    payment_keys = payments.select("transaction_id", "customer_id", "event_ts")
    return join_hot(payment_keys, velocity, ["customer_id", "event_ts"]).select(
        *payment_keys.columns, *column_specs
    )


def find_double_charges(payments: DataFrame, max_gap: timedelta = MINUTE) -> DataFrame:
    """Find payments that repeat a customer, merchant, currency and amount within ``max_gap``."""
    payments_with_previous = with_previous(
        payments.filter(has_merchant()),
        _DOUBLE_CHARGE_KEYS,
        ["event_ts", "transaction_id"],
    )
    gap_micros = micros_between("previous.event_ts", "event_ts")
    return payments_with_previous.filter(gap_micros <= to_micros(max_gap)).select(
        "transaction_id",
        F.col("previous.transaction_id").alias("previous_transaction_id"),
        *_DOUBLE_CHARGE_KEYS,
        "event_ts",
        gap_micros.alias("gap_microseconds"),
    )


def find_amount_outliers(
    payments: DataFrame, iqr_multiplier: float = 3, min_payments: int = 10
) -> DataFrame:
    """Find payments above ``Q3 + iqr_multiplier * IQR`` for their merchant and currency."""
    merchant_payments = payments.filter(has_merchant())

    def make_quartile_rank(quartile: int):
        return lambda group_size: F.when(
            group_size >= min_payments, quantile_rank(quartile, 4)(group_size)
        )

    amount_counts = value_counts(merchant_payments, _OUTLIER_GROUP_KEYS, "amount")
    thresholds = get_values_at_ranks(
        amount_counts,
        _OUTLIER_GROUP_KEYS,
        "amount",
        {"q1": make_quartile_rank(1), "q3": make_quartile_rank(3)},
    )
    thresholds = thresholds.withColumn(
        "upper_fence", F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
    )
    return (
        join_hot(merchant_payments, thresholds, _OUTLIER_GROUP_KEYS)
        .filter(exceeds(F.col("amount"), F.col("upper_fence")))
        .select("transaction_id", *_DOUBLE_CHARGE_KEYS, "q1", "q3", "upper_fence")
    )


def compute_spending_baselines(payments: DataFrame, min_payments: int = 5) -> DataFrame:
    """Compute the count and mean amount per customer and currency with enough past payments."""
    return (
        payments.groupBy("customer_id", "currency")
        .agg(F.count("*").alias("past_payments"), F.avg("amount").alias("past_mean"))
        .filter(F.col("past_payments") >= min_payments)
    )


def detect_overspending(
    events: DataFrame, baselines: DataFrame, multiplier: float = 4
) -> DataFrame:
    """Find events above ``multiplier`` times the mean from :func:`compute_spending_baselines`."""
    return (
        join_hot(events, baselines, ["customer_id", "currency"])
        .filter(exceeds(F.col("amount"), multiplier * F.col("past_mean")))
        .select(
            "event_id",
            "transaction_id",
            "customer_id",
            "currency",
            "amount",
            "event_ts",
            "past_payments",
            "past_mean",
        )
    )
