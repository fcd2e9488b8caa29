"""Daily service-level metrics for the lake job."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.functions.instants import (
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    utc_date,
)
from txnlake.operators.stored import deduplicate_silver
from txnlake.scaling.frames import union_with_label
from txnlake.scaling.ranks import quantile_rank, value_counts, get_values_at_ranks


def compute_processing_delays(silver: DataFrame) -> DataFrame:
    """Return the ``day`` each message reached Silver and its ``delay`` in microseconds."""
    return deduplicate_silver(silver).select(
        utc_date("silver_processed_ts").alias("day"),
        micros_between("event_ts", "silver_processed_ts").alias("delay"),
    )


def compute_freshness(delays: DataFrame) -> DataFrame:
    """Compute exact daily percentiles, in seconds, from :func:`compute_processing_delays`."""
    percentiles = {
        f"p{percent}": quantile_rank(percent, 100) for percent in (50, 95, 99)
    }
    counts = value_counts(delays, ["day"], "delay")
    slow_count = F.when(F.col("delay") > to_micros(MINUTE), F.col("count")).otherwise(0)
    totals = counts.groupBy("day").agg(
        F.sum("count").alias("messages"),
        F.max("delay").alias("max"),
        F.sum(slow_count).alias("over_a_minute"),
    )
    seconds_cols = [
        (F.col(name) / to_micros(SECOND)).alias(f"{name}_seconds")
        for name in (*percentiles, "max")
    ]
    return totals.join(
        get_values_at_ranks(counts, ["day"], "delay", percentiles), "day"
    ).select("day", "messages", *seconds_cols, "over_a_minute")


def compute_reject_rates(
    silver: DataFrame,
    quarantine: DataFrame,
    lookback_days: int = 7,
    spike_ratio: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Compute the daily share of quarantined messages and flag spikes relative to prior days."""
    layers = {"silver": silver, "quarantine": quarantine}
    daily_counts = (
        union_with_label("layer", layers)
        .groupBy("layer", *schemas.POSITION_COLUMNS)
        .agg(utc_date(F.min("bronze_ingest_ts")).alias("counted_on"))
        .groupBy("counted_on")
        .agg(
            F.count("*").alias("all"),
            F.count_if(F.col("layer") == "quarantine").alias("bad"),
        )
    )

    def sum_for_period(name: str, use_prior_days: bool) -> Column:
        return F.sum(F.when((F.col("age") > 0) == use_prior_days, F.col(name)))

    def multiply_exact(left: Column, right: Column, factor: int) -> Column:
        return left.cast("decimal(38,0)") * right * factor

    rejected = sum_for_period("bad", False)
    total = sum_for_period("all", False)
    prior_rejected = sum_for_period("bad", True)
    prior_total = sum_for_period("all", True)
    is_spike = multiply_exact(
        rejected, prior_total, spike_ratio.denominator
    ) > multiply_exact(prior_rejected, total, spike_ratio.numerator)
    return (
        daily_counts.withColumn("age", F.explode(F.lit(list(range(lookback_days + 1)))))
        .groupBy(F.date_add("counted_on", "age").alias("day"))
        .agg(
            (total - rejected).alias("clean_messages"),
            rejected.alias("rejected_messages"),
            (rejected / total).alias("reject_rate"),
            (prior_rejected / prior_total).alias("prior_rate"),
            F.coalesce(is_spike, F.lit(False)).alias("jumped"),
        )
        .filter(F.isnotnull("reject_rate"))
    )
