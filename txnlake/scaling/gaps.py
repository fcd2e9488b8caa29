"""Gap detection in large integer sequences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values are compared within blocks of 2 ** 16, then 2 ** 32 and 2 ** 48, then across the group.
_BLOCK_BITS = (16, 32, 48, None)


def find_gaps(
    df: DataFrame, keys: Sequence[str], sequence_col: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per range of numbers missing between consecutive rows of a group.

    ``sequence_col`` must be unique within its group. The result has ``first_missing``,
    ``last_missing``, the gap size ``missing``, and the structs ``below`` and ``above`` with the
    ``carry`` columns of the rows on either side of the gap.

    To avoid sorting a whole group, adjacent rows are compared within small blocks of numbers,
    and each block passes only its first and last row to the next block size. No window partition
    exceeds 2 ** 16 rows, however dense or sparse the sequence is.
    """
    row_struct = F.struct(F.col(sequence_col).alias("number"), *carry)
    ranges_df = df.select(*keys, row_struct.alias("low"), row_struct.alias("high"))
    pairs_df = None
    for bits in _BLOCK_BITS:
        block_id = F.shiftright("low.number", bits) if bits else F.isnull("low")
        window = Window.partitionBy(*keys, "block").orderBy("low.number")
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        lagged_df = ranges_df.withColumn("block", block_id).select(
            *keys,
            "low",
            F.lag("high").over(window).alias("below"),
            F.last("high").over(unbounded_window).alias("high"),
        )
        block_pairs_df = lagged_df.filter(F.isnotnull("below")).select(
            *keys, "below", "low"
        )
        pairs_df = (
            block_pairs_df if pairs_df is None else pairs_df.union(block_pairs_df)
        )
        ranges_df = lagged_df.filter(F.isnull("below")).drop("below")

    gap_start = F.col("below.number") + 1
    gap_end = F.col("low.number") - 1
    return pairs_df.filter(gap_start < F.col("low.number")).select(
        *keys,
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
        F.try_subtract("low.number", gap_start).alias("missing"),
        "below",
        F.col("low").alias("above"),
    )
