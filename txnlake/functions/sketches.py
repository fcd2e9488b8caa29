"""Approximate distinct counts using mergeable sketches.

A theta sketch retains the smallest hash values. Unlike Spark's HyperLogLog sketch, it therefore
gives an estimate that is independent of row order and partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 hashes: exact up to that many values, then a standard error of 0.8% in 128 KiB.
_LG_CONFIG_K = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate the distinct values into a theta sketch."""
    return F.theta_sketch_agg(value, _LG_CONFIG_K)


def merge_sketches(sketch: Column | str) -> Column:
    """Aggregate theta sketches into their union."""
    return F.theta_union_agg(sketch, _LG_CONFIG_K)


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Estimate the number of distinct values in a sketch."""
    return F.theta_sketch_estimate(sketch)
