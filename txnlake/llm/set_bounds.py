"""Candidate pruning with a count-based Jaccard bound, without pairwise comparisons.

Texts generated from one template form huge candidate groups with few actual near-duplicates. An
element is ``shared`` if it occurs in multiple components, and ``exclusive`` otherwise. Two sets in
different components intersect only in shared elements, and their union contains all of one set
plus the exclusive elements of the other. A link from A to B therefore requires::

    threshold_percent * exclusive(B) <= 100 * shared(A) - threshold_percent * size(A)

The left side is B's ``need`` column and the right side is A's ``room`` column. The bound has no
false negatives: it never prunes a true link.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.batches import Batches, map_slices, unpack
from txnlake.llm.rows import broadcast_or_salted_join
from txnlake.sources.workspace import materialize


def sifted(members: DataFrame, sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Prune ``members`` that cannot have a link in their group, and reduce the number of probes.

    The inputs are as for :func:`txnlake.llm.set_links.confirmed_links`. In any linked pair, the set
    with fewer exclusive elements also satisfies the bound against itself (``need <= room``). Such
    members suffice as probes, so they replace a group's original probes if there are fewer of them.
    """
    size = F.col("n_shingles")
    shared = F.col("shared")
    meets_bound = F.col("need") <= F.col("room")
    bounds = {
        "need": threshold_percent * (size - shared),
        "room": 100 * shared - threshold_percent * size,
    }
    member_bounds = materialize(
        members.join(_count_shared_elements(members, sets), "node").withColumns(bounds)
    )

    def with_group_stats(df: DataFrame, **aggs: Column) -> DataFrame:
        agg_exprs = [
            expr.alias(name) for name, expr in {"count": F.count("*"), **aggs}.items()
        ]
        groups = materialize(df.groupBy("group").agg(*agg_exprs))
        return broadcast_or_salted_join(
            df, groups, ["group"], ["node"], sizes=groups
        ).drop("count")

    candidates = materialize(
        with_group_stats(member_bounds, least_need=F.min("need")).filter(
            "least_need <= room"
        )
    )
    should_replace_probes = F.count_if(meets_bound) < F.count_if("is_probe")
    return (
        with_group_stats(candidates, swaps=should_replace_probes)
        .withColumn(
            "is_probe", F.when(F.col("swaps"), meets_bound).otherwise(F.col("is_probe"))
        )
        .select(*members.columns)
    )


def _count_shared_elements(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Count each ``node``'s elements that occur in another component, omitting nodes with none."""

    def explode_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            elements, counts = unpack(batch["shingles"], np.int64)
            keys = {
                name: np.repeat(batch[name].to_numpy(), counts)
                for name in ("node", "label")
            }
            yield pa.record_batch({**keys, "element": elements})

    nodes = members.select("node", "label").distinct().join(sets, "node")
    exploded = map_slices(
        nodes, explode_shingles, "node long, label long, element long", by="shingles"
    )
    shared = materialize(
        exploded.groupBy("element")
        .agg(
            F.count("*").alias("count"),
            (F.min("label") < F.max("label")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    matches = broadcast_or_salted_join(
        exploded, shared, ["element"], ["node"], sizes=shared
    )
    return matches.groupBy("node").agg(F.count("*").alias("shared"))
