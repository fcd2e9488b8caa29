"""Running totals and previous-row lookups within ordered groups of any size.

A window function processes a whole group in one task. This module instead range-partitions each
group into slices, using sampled rows as boundaries. The window runs per slice, and each slice's
aggregate is carried forward to later slices. Slices are roughly equal in size regardless of key
or value skew, and small groups are rarely split.

Sampling is hash-based, so every task and retry sees the same boundaries. The input is read three
times; materialize it first if it is expensive to compute. Key and order columns must not be null,
and their combination should be nearly unique, because ties fall into the same slice.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Average number of rows per slice, until the number of boundaries reaches its limit.
SLICE_ROWS = 100_000

# There are fewer than 2 ** _CUT_BITS boundaries across all groups, which bounds both broadcasts.
_CUT_BITS = 14


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    slice_size: int = SLICE_ROWS,
) -> DataFrame:
    """Add a per-group running total for each of ``sums``, including the current row."""

    def add(prefix: Column, local: Column) -> Column:
        return F.coalesce(prefix + local, prefix, local)

    return _prefix_scan(
        df, keys, order_by, sums, F.sum, add, Window.currentRow, slice_size
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
    among: Column | None = None,
    slice_size: int = SLICE_ROWS,
) -> DataFrame:
    """Add ``previous``: the ``order_by`` and ``carry`` columns of the group's preceding row.

    If ``among`` is given, only preceding rows matching that condition are considered, which gives
    an as-of join without generating row pairs. ``previous`` is null if there is no such row.
    """
    row_struct = F.struct(*order_by, *carry)
    exprs = {"previous": row_struct if among is None else F.when(among, row_struct)}
    return _prefix_scan(df, keys, order_by, exprs, F.max, F.greatest, -1, slice_size)


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    exprs: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    frame_end: int,
    slice_size: int,
) -> DataFrame:
    group_cols = ["_group", *keys]
    hashed_df = df.withColumn("_group", F.xxhash64(F.lit(0), *keys))
    sliced_df = _assign_slices(hashed_df, group_cols, order_by, slice_size)

    prefix_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = (
        sliced_df.filter("_is_cut")
        .groupBy(*group_cols, "_slice")
        .agg(*[aggregate(expr).alias(name) for name, expr in exprs.items()])
        .select(
            *group_cols,
            "_slice",
            *[
                aggregate(name).over(prefix_window).alias(f"_carried_{name}")
                for name in exprs
            ],
        )
    )

    slice_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return (
        sliced_df.withColumns(
            {
                f"_local_{name}": aggregate(expr).over(slice_window)
                for name, expr in exprs.items()
            }
        )
        .join(F.broadcast(prefix_df), [*group_cols, "_slice"], "left")
        .select(
            *df.columns,
            *[
                combine(F.col(f"_carried_{name}"), F.col(f"_local_{name}")).alias(name)
                for name in exprs
            ],
        )
    )


def _assign_slices(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], slice_size: int
) -> DataFrame:
    """Add ``_slice`` and ``_is_cut`` to each row.

    ``_slice`` counts the group's boundaries at or before the row, and ``_is_cut`` indicates
    whether the group has any boundaries.
    """
    sort_key = F.struct(*order_by)
    sample_hash = F.xxhash64(*group_cols, *order_by)
    boundaries_df = (
        df.filter(sample_hash % slice_size == 0)
        .select(*group_cols, *order_by)
        .orderBy(sample_hash, *group_cols, *order_by)
        .limit(2**_CUT_BITS - 1)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("_cuts"))
    )
    sliced_df = df.join(
        F.broadcast(boundaries_df), list(group_cols), "left"
    ).withColumns({"_place": sort_key, "_slice": F.lit(0)})
    # Unroll the binary search so it stays in generated code and avoids copying the boundaries.
    for bit in reversed(range(_CUT_BITS)):
        step = 2**bit
        sliced_df = sliced_df.withColumn(
            "_slice",
            F.expr(
                f"_slice + IF(get(_cuts, _slice + {step - 1}) <= _place, {step}, 0)"
            ),
        )
    return sliced_df.withColumn("_is_cut", F.col("_cuts").isNotNull()).drop(
        "_cuts", "_place"
    )
