"""Forecast hourly payment volume per Kafka partition for capacity planning."""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions.instants import HOUR, floor_div, to_micros, micros_between
from txnlake.sources.workspace import materialize

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 7 * _HOURS_PER_DAY

# Each week's weight relative to the following week, so that a partition's level tracks growth.
_WEEKLY_DECAY = 0.5

# Pseudo-count of payments that shrinks each seasonal factor toward 1.
_PRIOR_PAYMENTS = 5


def forecast_volume(
    payments: DataFrame, start: datetime, hours: int = _HOURS_PER_WEEK
) -> DataFrame:
    """Forecast ``hours`` hours from the hour-aligned ``start``, training only on earlier payments.

    The forecast is a partition's level times an hour-of-day and a day-of-week factor. The level
    and factors use the full history, with recent weeks weighted more heavily in the level. The
    factors are pooled across all partitions, which share the same seasonality.
    ``baseline`` is the partition's unweighted hourly mean and ``actual`` is the observed count.
    """
    hour = F.col("hour")
    hourly_counts = materialize(
        payments.groupBy(
            "kafka_partition",
            floor_div(micros_between(F.lit(start), "event_ts"), to_micros(HOUR)).alias(
                "hour"
            ),
        ).agg(F.count("*").alias("actual"))
    )
    weight = F.pow(_WEEKLY_DECAY, floor_div(-hour - 1, _HOURS_PER_WEEK))
    train_df = hourly_counts.filter(hour < 0)
    totals, train_hours = _totals_by_hour_of_week(train_df)
    # Count how often each hour of the week occurs in the training period.
    week_counts = (train_hours + np.arange(_HOURS_PER_WEEK)) // _HOURS_PER_WEEK
    factors = _seasonal_factors(totals, week_counts)

    total_weight = float(factors @ (1 - _WEEKLY_DECAY**week_counts)) / (
        1 - _WEEKLY_DECAY
    )
    levels = train_df.groupBy("kafka_partition").agg(
        (F.sum("actual") / train_hours).alias("baseline"),
        (F.sum(weight * F.col("actual")) / total_weight).alias("level"),
    )
    hour_start = F.timestamp_micros(
        F.unix_micros(F.lit(start)) + hour * to_micros(HOUR)
    )
    return (
        levels.withColumn(
            "hour", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(hours - 1)))
        )
        .join(hourly_counts, ["kafka_partition", "hour"], "left")
        .select(
            "kafka_partition",
            hour_start.alias("hour_start"),
            F.zeroifnull("actual").alias("actual"),
            "baseline",
            (
                F.col("level") * F.lit(factors)[(hour % _HOURS_PER_WEEK).cast("int")]
            ).alias("forecast"),
        )
    )


def _totals_by_hour_of_week(train_df: DataFrame) -> tuple[np.ndarray, int]:
    """Return payment counts by hour of week across partitions, and the number of training hours."""
    grouped = train_df.groupBy(F.pmod("hour", F.lit(_HOURS_PER_WEEK)))
    totals, train_hours = np.zeros(_HOURS_PER_WEEK), 1
    for hour_of_week, total, min_hour in grouped.agg(
        F.sum("actual"), F.min("hour")
    ).collect():
        totals[hour_of_week], train_hours = total, max(train_hours, -min_hour)
    return totals, train_hours


def _seasonal_factors(totals: np.ndarray, week_counts: np.ndarray) -> np.ndarray:
    """Return hour-of-week seasonal factors from ``totals`` observed over ``week_counts`` weeks."""
    observed = totals.reshape(7, _HOURS_PER_DAY)
    expected = week_counts.reshape(7, _HOURS_PER_DAY) * totals.sum() / week_counts.sum()
    hour_factors, day_factors = (
        (observed.sum(axis) + _PRIOR_PAYMENTS) / (expected.sum(axis) + _PRIOR_PAYMENTS)
        for axis in (0, 1)
    )
    smoothed = (
        np.roll(hour_factors, 1) + 2 * hour_factors + np.roll(hour_factors, -1)
    ) / 4
    return np.outer(day_factors, smoothed).ravel()
