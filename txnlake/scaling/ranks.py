"""Exact quantiles for groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.functions.instants import floor_div
from txnlake.scaling.keys import join_hot
from txnlake.sources.workspace import materialize

# Maps a group's size to the target rank (1-based, ascending).
RankFunction = Callable[[Column], Column]

# Histogram bins per factor of e, so a bin spans a thousandth of its values' magnitude.
_BINS_PER_LOG = 1000


def quantile_rank(numerator: int, denominator: int) -> RankFunction:
    """Return a rank function that computes ``ceil(size * numerator / denominator)``."""
    return lambda size: floor_div(size * numerator + denominator - 1, denominator)


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` of each distinct value per group, materialized for multiple passes."""
    return materialize(df.groupBy(*keys, value_col).count())


def get_values_at_ranks(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, RankFunction],
) -> DataFrame:
    """Return one row per group with the value of ``value_col`` at each of ``ranks``.

    To avoid sorting whole groups, :func:`value_counts` are summed into logarithmic bins, and only
    the bins containing a target rank are sorted. Task load therefore depends on the range and
    resolution of the values rather than the row count. Values must be finite and keys non-null.
    """
    log_magnitude = F.log1p(F.abs(F.col(value_col).cast("double")))
    bin_number = F.floor(F.signum(value_col) * log_magnitude * _BINS_PER_LOG)
    binned_df = counts_df.withColumn("_bin", bin_number)

    bin_counts_df = binned_df.groupBy(*keys, "_bin").agg(F.sum("count").alias("count"))
    histogram_df = _with_rows_before(bin_counts_df, keys, "_bin")
    target_ranks = [
        F.struct(F.lit(name).alias("_name"), rank_fn(F.col("_size")).alias("_place"))
        for name, rank_fn in ranks.items()
    ]
    contains_rank = F.col("_place").between(
        F.col("_before") + 1, F.col("_before") + F.col("count")
    )
    target_bins_df = (
        histogram_df.withColumn("_size", F.sum("count").over(Window.partitionBy(*keys)))
        .select("*", F.inline(F.array(*target_ranks)))
        .filter(contains_rank)
        .select(
            *keys, "_bin", "_name", (F.col("_place") - F.col("_before")).alias("_place")
        )
    )

    candidates_df = join_hot(binned_df, target_bins_df, [*keys, "_bin"])
    return (
        _with_rows_before(candidates_df, [*keys, "_name"], value_col)
        .filter(contains_rank)
        .groupBy(*keys)
        .agg(
            *[
                F.max(F.when(F.col("_name") == name, F.col(value_col))).alias(name)
                for name in ranks
            ]
        )
    )


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``median``: the middle value, or the mean of the middle two."""
    ranks = {"_low": quantile_rank(1, 2), "_high": lambda size: floor_div(size, 2) + 1}
    return get_values_at_ranks(
        value_counts(df, keys, value_col), keys, value_col, ranks
    ).select(*keys, (F.col("_low") / 2 + F.col("_high") / 2).alias("median"))


def _with_rows_before(
    counts_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return counts_df.withColumn("_before", F.sum("count").over(window) - F.col("count"))
