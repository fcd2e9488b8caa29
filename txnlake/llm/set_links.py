"""Exact Jaccard verification in bounded-size tiles, without materializing candidate pairs."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.batches import Batches, map_slices, run_offsets
from txnlake.llm.rows import broadcast_or_salted_join
from txnlake.llm.set_bounds import sifted
from txnlake.sources.workspace import materialize

# Fixed per-set overhead, in elements, so that blocks of tiny sets are also bounded.
_SET_OVERHEAD = 50

# A group is replicated once per probe block. Above this many blocks, pruning first is cheaper.
_MAX_UNFILTERED_BLOCKS = 4


def confirmed_links(
    members: DataFrame, sets: DataFrame, threshold_percent: int, block_elements: int
) -> DataFrame:
    """Return edges (``left``, ``right``) connecting the labels of all sufficiently similar members.

    ``members`` has the columns ``group``, ``node``, ``label``, ``n_shingles`` and ``is_probe``;
    ``sets`` has each node's packed ``shingles``. Probes are compared with every other member of
    their group, and non-probes only with probes. Groups are split into blocks of about
    ``block_elements``. A task holds one tile (a pair of blocks) at a time and emits fewer edges
    than the tile has sets. Groups with many probes are first pruned with a count-based bound.
    """
    members = materialize(members)
    groups = _block_counts(members, block_elements)
    is_oversized = F.col("probing") > _MAX_UNFILTERED_BLOCKS
    if not groups.filter(is_oversized).isEmpty():
        with_counts = broadcast_or_salted_join(
            members, groups, ["group"], ["node"], sizes=groups
        )
        oversized, regular = (
            with_counts.filter(cond).select(members.columns)
            for cond in (is_oversized, ~is_oversized)
        )
        members = materialize(
            regular.unionByName(sifted(materialize(oversized), sets, threshold_percent))
        )
        groups = _block_counts(members, block_elements)

    is_probe = F.col("is_probe")
    n_probe_blocks = F.col("probing")
    n_other_blocks = F.col("passive")
    node_hash = F.xxhash64("node")
    block = F.when(is_probe, F.pmod(node_hash, n_probe_blocks)).otherwise(
        n_probe_blocks + F.pmod(node_hash, n_other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_probe, n_probe_blocks + n_other_blocks).otherwise(n_probe_blocks) - 1,
    )
    tile_keys = {
        "low": F.least("block", "facing"),
        "high": F.greatest("block", "facing"),
    }
    tiles = (
        broadcast_or_salted_join(members, groups, ["group"], ["node"], sizes=groups)
        .join(sets, "node")
        .select("*", block.alias("block"), F.explode(paired_blocks).alias("facing"))
        .filter("block != facing OR probes > 1")
        .withColumns(tile_keys)
        .select("group", *tile_keys, "block", "label", "shingles")
        .repartition("group", *tile_keys)
        .sortWithinPartitions("group", *tile_keys, "block")
    )

    def find_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, tile_rows in groupby(rows, itemgetter("group", "low", "high")):
            if edges := list(_spanning_edges(list(tile_rows), threshold_percent)):
                yield pa.record_batch(
                    list(np.array(edges, np.int64).T), ["left", "right"]
                )

    return materialize(
        map_slices(tiles, find_edges, "left long, right long", by="shingles").distinct()
    )


def _block_counts(members: DataFrame, block_elements: int) -> DataFrame:
    """Count probe (``probing``) and non-probe (``passive``) blocks for each group with probes."""

    def count_blocks(condition: Column) -> Column:
        weight = F.when(condition, F.col("n_shingles") + _SET_OVERHEAD).otherwise(0)
        return F.ceil(F.sum(weight) / block_elements)

    is_probe = F.col("is_probe")
    groups = members.groupBy("group").agg(
        count_blocks(is_probe).alias("probing"),
        count_blocks(~is_probe).alias("passive"),
        F.count_if(is_probe).alias("probes"),
        F.count("*").alias("count"),
    )
    return materialize(groups.filter("probes > 0"))


def _spanning_edges(
    tile: list[dict], threshold_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges by comparing a tile's two blocks, or one block with itself."""
    sets = [np.frombuffer(row["shingles"], np.uint64) for row in tile]
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = run_offsets(sizes)
    unique_shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    in_probe = np.zeros(len(unique_shingles), np.int32)
    components = _UnionFind([row["label"] for row in tile])

    n_probes = sum(row["block"] == row["low"] for row in tile)
    for probe in range(n_probes):
        start = probe + 1 if tile[0]["low"] == tile[0]["high"] else n_probes
        if components.all_joined(probe, start):
            continue
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_codes] = 1
        intersection = np.add.reduceat(
            in_probe[codes[offsets[start] :]], offsets[start:-1] - offsets[start]
        )
        in_probe[probe_codes] = 0
        union = sizes[probe] + sizes[start:] - intersection
        yield from components.unite(
            probe,
            start + np.flatnonzero(100 * intersection >= threshold_percent * union),
        )


class _UnionFind:
    """Union-find over a tile's members, where every member points directly to its root."""

    def __init__(self, labels: list[int]) -> None:
        self._roots = np.array(labels, np.int64)

    def all_joined(self, member: int, start: int) -> bool:
        """Return whether all members from index ``start`` onward are in ``member``'s component."""
        return bool((self._roots[start:] == self._roots[member]).all())

    def unite(self, member: int, others: np.ndarray) -> list[tuple[int, int]]:
        """Merge the components of ``others`` into ``member``'s, returning one edge per merge."""
        root = int(self._roots[member])
        merged_roots = set(self._roots[others].tolist()) - {root}
        if merged_roots:
            self._roots[np.isin(self._roots, list(merged_roots))] = root
        return [(root, other) for other in merged_roots]
