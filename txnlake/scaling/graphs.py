"""Connected components of a graph represented as an edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.scaling.keys import join_hot
from txnlake.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` in ``edges`` (``left``, ``right``) with its ``component`` label.

    The label is one of the component's nodes. Uses randomised contraction (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020): each node is mapped to the node
    with the lowest hash among itself and its neighbours, and this repeats on the contracted graph
    until no edges remain. The graph shrinks by a constant factor per iteration, so long chains
    take O(log n) iterations, and high-degree nodes are only reduced by aggregation. Each
    iteration is written to shared storage to truncate the lineage and survive executor loss.
    """
    mappings = []
    for iteration in count():
        mappings.append(materialize(_find_min_neighbours(edges, seed=iteration)))
        edges = materialize(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        parent_labels_df = labels_df.toDF("component", "merged_into")
        labels_df = join_hot(
            mapping_df, parent_labels_df, ["component"], "left"
        ).select("node", F.coalesce("merged_into", "component").alias("component"))
    return labels_df


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(side: str):
        return F.struct(
            F.xxhash64(F.lit(seed), side).alias("draw"), F.col(side).alias("node")
        )

    min_endpoint = F.least(hash_node("left"), hash_node("right")).alias("lower")
    return (
        edges.select(F.explode(F.array("left", "right")).alias("node"), min_endpoint)
        .groupBy("node")
        .agg(F.min_by("lower.node", "lower.draw").alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping_df: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        edges = join_hot(edges, mapping_df.toDF(side, f"new_{side}"), [side])
    return (
        edges.filter(F.col("new_left") != F.col("new_right"))
        .select(
            F.least("new_left", "new_right").alias("left"),
            F.greatest("new_left", "new_right").alias("right"),
        )
        .distinct()
    )
