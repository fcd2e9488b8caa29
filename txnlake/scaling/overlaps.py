"""Compute pairwise set intersection sizes without enumerating the set pairs of each member."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate number of sets along each dimension of a result matrix tile.
TILE_SETS = 1024

# Maximum members per matrix multiplication. Counts this small are exact in float32.
_CHUNK_MEMBERS = 2048


def compute_set_overlaps(
    memberships_df: DataFrame,
    set_col: str,
    member_col: str,
    set_bound: int,
    sets_per_tile: int = TILE_SETS,
) -> DataFrame:
    """Return each overlapping set pair (``first < second``) and its ``shared`` member count.

    ``memberships_df`` must contain distinct rows of a string set name (``set_col``) and a member
    (``member_col``), for at most ``set_bound`` sets. The counts are the product of the incidence
    matrix with its transpose. A self-join would emit one row per set pair per member. Instead,
    sets are hashed into tiles, giving each member one short list of sets per tile. Each task
    multiplies the incidence matrices built from its lists and emits one count per set pair,
    regardless of how many members it processed.
    """
    num_tiles = max(1, math.ceil(set_bound / sets_per_tile))
    set_lists_df = memberships_df.groupBy(
        member_col, F.pmod(F.xxhash64(set_col), F.lit(num_tiles)).alias("tile")
    ).agg(F.collect_list(set_col).alias("names"))
    blocks_df = (
        set_lists_df.toDF(member_col, "row_tile", "row_names")
        .join(set_lists_df.toDF(member_col, "column_tile", "column_names"), member_col)
        .where(F.col("row_tile") <= F.col("column_tile"))
        .drop(member_col)
        .sortWithinPartitions("row_tile", "column_tile")
    )
    return (
        blocks_df.mapInPandas(
            _make_tile_multiplier(_CHUNK_MEMBERS),
            "one string, other string, shared long",
        )
        .groupBy(
            F.least("one", "other").alias("first"),
            F.greatest("one", "other").alias("second"),
        )
        .agg(F.sum("shared").alias("shared"))
    )


def _make_tile_multiplier(chunk_size: int):
    """Build the ``mapInPandas`` function as a closure so executors do not need this package."""

    def build_incidence_matrix(set_lists: pd.Series) -> pd.DataFrame:
        codes, set_names = pd.factorize(np.concatenate(set_lists.to_numpy()), sort=True)
        matrix = np.zeros((len(set_lists), len(set_names)), np.float32)
        matrix[np.repeat(np.arange(len(set_lists)), set_lists.map(len)), codes] = 1
        return pd.DataFrame(matrix, columns=set_names)

    def iter_partial_products(batches):
        for batch in batches:
            for tile, block in batch.groupby(["row_tile", "column_tile"], sort=False):
                for start in range(0, len(block), chunk_size):
                    chunk = block.iloc[start : start + chunk_size]
                    product = build_incidence_matrix(
                        chunk["row_names"]
                    ).T @ build_incidence_matrix(chunk["column_names"])
                    yield tile, product.astype(np.float64)

    def extract_pair_counts(tile, counts: pd.DataFrame) -> pd.DataFrame:
        values = counts.fillna(0).to_numpy()
        # Diagonal tiles are symmetric and include self-pairs, so keep the strict upper triangle.
        row_indices, col_indices = np.nonzero(
            np.triu(values, 1) if tile[0] == tile[1] else values
        )
        shared_counts = values[row_indices, col_indices].astype(np.int64)
        return pd.DataFrame(
            {
                "one": counts.index[row_indices],
                "other": counts.columns[col_indices],
                "shared": shared_counts,
            }
        )

    def multiply_tiles(batches):
        current_tile, counts = None, None
        for tile, product in iter_partial_products(batches):
            if tile == current_tile:
                counts = counts.add(product, fill_value=0)
                continue
            if current_tile is not None:
                yield extract_pair_counts(current_tile, counts)
            current_tile, counts = tile, product
        if current_tile is not None:
            yield extract_pair_counts(current_tile, counts)

    return multiply_tiles
