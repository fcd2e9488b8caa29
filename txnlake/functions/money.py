"""Aggregations and comparisons for monetary amounts stored as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Revenues within this tolerance are treated as equal when reconciling layers.
REVENUE_TOLERANCE = 0.0001

# An amount must exceed a threshold by this margin, so floating-point error is not flagged.
THRESHOLD_MARGIN = 0.000001


def is_finite(amount_col: str) -> Column:
    """Return whether the amount is neither NaN nor infinite."""
    return F.abs(amount_col) < float("inf")


def rounded_sum(amount_col: str) -> Column:
    """Sum amounts using decimal arithmetic and round half up to cents."""
    return _round_to_cents(_decimal_sum(amount_col), F.sum(amount_col))


def rounded_mean(amount_col: str) -> Column:
    """Average amounts using decimal arithmetic and round half up to cents."""
    return _round_to_cents(
        F.try_divide(_decimal_sum(amount_col), F.count(amount_col)), F.avg(amount_col)
    )


def revenue_sort_order(revenue_col: str) -> Column:
    """Return a descending sort key for revenue, rounded so summation order does not affect it."""
    return F.round(revenue_col, 6).desc()


def revenues_differ(left: Column, right: Column) -> Column:
    """Return whether two revenues differ by more than the tolerance. NaN equals NaN."""
    return (left != right) & (F.abs(left - right) > REVENUE_TOLERANCE)


def exceeds(amount: Column, threshold: Column) -> Column:
    """Return whether ``amount`` exceeds ``threshold`` by more than ``THRESHOLD_MARGIN``."""
    return amount - threshold > THRESHOLD_MARGIN


def _decimal_sum(amount_col: str) -> Column:
    """Return the exact sum, or null if an amount or the total does not fit a decimal."""
    decimal_amount = F.col(amount_col).try_cast("decimal(38,18)")
    return F.when(F.max(F.abs(amount_col)) < 1e20, F.try_sum(decimal_amount))


def _round_to_cents(decimal_value: Column, double_value: Column) -> Column:
    """Round to cents, falling back to the double for NaN, infinity and decimal overflow."""
    return F.coalesce(
        F.round(decimal_value, 2).cast("double"), F.round(double_value, 2)
    )
