"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

Based on Ugander and Backstrom (2013). Linked documents start in random shards. Each step joins
them to their neighbours' shards, proposes moves that improve locality, and accepts those that keep
every shard within capacity. Unlinked documents then fill the remaining capacity.
"""

from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from txnlake.llm.rows import join_results
from txnlake.scaling.keys import join_salted
from txnlake.sources.workspace import materialize

MAX_SHARDS = 512

# Moves are accepted in groups (the "lot" column): at most this many, or one per shard pair.
_MOVE_GROUPS = 2**15

# Prefix sums are split across 2 ** _RANGE_BITS hash ranges, so no task sorts a whole shard.
_RANGE_BITS = 14


def assign_shards(
    documents: DataFrame, links: DataFrame, n_shards: int, size: Column, steps: int = 12
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based index within the shard, in hash order.

    ``links`` are pairs of ids (``left``, ``right``), and ``size`` is the row weight, at least 1.
    Shard sizes differ from the mean by about one document's size. A connected component larger than
    a shard is split. Rows with the same id, including null, share a shard and each get a slot.
    Self-links and links to null or unknown ids are ignored, and duplicate links count once.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"n_shards must be between 1 and {MAX_SHARDS}.")
    weight = F.greatest(size.cast("long"), F.lit(1))
    nodes = materialize(
        documents.select(F.col("doc_id").alias("node"), weight.alias("size"))
        .groupBy("node")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    )
    capacity = (nodes.agg(F.sum("size")).first()[0] or 0) / n_shards
    edges = materialize(_build_undirected_edges(links))
    degrees = materialize(edges.groupBy("node").count())
    nodes = materialize(nodes.join(degrees.toDF("node", "degree"), "node", "left"))

    assignments = materialize(
        _assign_shards_by_capacity(nodes.filter("degree IS NOT NULL"), [1] * n_shards)
    )
    stalled_steps = 0
    for step in range(steps):
        proposals = materialize(
            _propose_moves(assignments, edges, degrees, n_shards, step)
        )
        if proposals.isEmpty() or stalled_steps == 2:
            break
        eligible = proposals.filter("is_due")
        move_groups = (
            eligible.groupBy("lot", "shard", "target")
            .agg(F.sum("size"), F.sum("gain"))
            .collect()
        )
        accepted_ids = _admit_move_groups(
            move_groups, _get_shard_sizes(assignments, n_shards), capacity
        )
        stalled_steps = 0 if accepted_ids else stalled_steps + 1
        if accepted_ids:
            moves = eligible.filter(
                F.expr(f"lot IN ({', '.join(map(str, accepted_ids))})")
            )
            with_targets = assignments.join(
                moves.select("node", "target"), "node", "left"
            )
            assignments = materialize(
                with_targets.withColumn("shard", F.coalesce("target", "shard")).drop(
                    "target"
                )
            )

    free_capacities = [
        max(0, capacity - load) for load in _get_shard_sizes(assignments, n_shards)
    ]
    assignments = materialize(
        assignments.unionByName(
            _assign_shards_by_capacity(nodes.filter("degree IS NULL"), free_capacities)
        )
    )
    slots = _with_prefix_sum(
        assignments, "rows", ["shard"], _RANGE_BITS + 1 - n_shards.bit_length()
    )
    slots = slots.select(
        F.struct("node").alias("key"), "shard", F.col("before").alias("slot")
    )
    dup_offset = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.lit(0))) - 1
    sharded = join_results(documents, F.struct(F.col("doc_id").alias("node")), slots)
    has_duplicate_ids = not nodes.filter("rows > 1").isEmpty()
    return (
        sharded.withColumn("slot", F.col("slot") + dup_offset)
        if has_duplicate_ids
        else sharded
    )


def link_by_equal_value(documents: DataFrame, value: Column) -> DataFrame:
    """Link documents that share a short ``value`` to their lowest id, ignoring nulls."""
    values = materialize(
        documents.select(F.col("doc_id").alias("left"), value.alias("value")).dropna()
    )
    min_ids = materialize(
        values.groupBy("value")
        .agg(F.min("left").alias("right"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    return join_salted(values, min_ids, ["value"], ["left"], sizes=min_ids).select(
        "left", "right"
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new ``output_dir``, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _build_undirected_edges(links: DataFrame) -> DataFrame:
    directions = [("left", "right"), ("right", "left")]
    edges = [
        F.struct(F.col(a).alias("node"), F.col(b).alias("neighbour"))
        for a, b in directions
    ]
    valid_links = links.filter(F.col("left") != F.col("right"))
    return valid_links.select(F.inline(F.array(*edges))).distinct()


def _propose_moves(
    assignments: DataFrame,
    edges: DataFrame,
    degrees: DataFrame,
    n_shards: int,
    step: int,
) -> DataFrame:
    """Return nodes with more neighbours in a ``target`` shard than in their own, and the ``gain``.

    Two neighbours moving at once would just swap shards. To prevent this, nodes are ranked by
    degree: moves toward a higher-ranked neighbour are eligible (``is_due``) on even steps, and all
    other moves on odd steps.
    """
    ranked = assignments.withColumn(
        "seniority", F.struct("degree", F.xxhash64("node").alias("draw"))
    )
    neighbours = ranked.select("node", "shard", "seniority").toDF(
        "neighbour", "target", "host"
    )
    is_current_shard = F.col("target") == F.col("shard")
    sizes = degrees.toDF("neighbour", "count")
    votes = (
        join_salted(edges, neighbours, ["neighbour"], ["node"], sizes=sizes)
        .groupBy("node", "target")
        .agg(F.count("*").alias("votes"), F.max("host").alias("host"))
        .join(ranked, "node")
        .groupBy("node", "shard", "size", "seniority")
        .agg(
            F.max(F.struct("votes", "host", "target")).alias("best"),
            F.max(F.when(is_current_shard, F.col("votes")).otherwise(0)).alias(
                "at_home"
            ),
        )
    )
    groups_per_pair = max(1, _MOVE_GROUPS // n_shards**2)
    shard_pair_id = F.col("shard") * n_shards + F.col("best.target")
    return votes.select(
        "node",
        "shard",
        "size",
        "best.target",
        (F.col("best.votes") - F.col("at_home")).alias("gain"),
        ((F.col("best.host") > F.col("seniority")) == (step % 2 == 0)).alias("is_due"),
        (
            shard_pair_id * groups_per_pair
            + F.pmod(F.xxhash64(F.lit(step), "node"), F.lit(groups_per_pair))
        ).alias("lot"),
    ).filter("gain > 0")


def _admit_move_groups(
    move_groups: list[Row], loads: list[int], capacity: float
) -> list[int]:
    """Return the ids of the groups that can move without growing any shard beyond ``capacity``.

    All groups are accepted initially, so that full shards can swap nodes. Each overloaded shard
    then rejects the incoming groups with the lowest gain per byte, until none is overloaded.
    """
    limits = [max(capacity, load) for load in loads]
    loads, incoming = list(loads), defaultdict(list)
    for group_id, source, target, size, gain in move_groups:
        loads[source] -= size
        loads[target] += size
        incoming[target].append((gain / size, group_id, source, size))
    for groups in incoming.values():
        groups.sort(reverse=True)
    while overloaded := [
        shard for shard, load in enumerate(loads) if load > limits[shard]
    ]:
        for shard in overloaded:
            _, _, source, size = incoming[shard].pop()
            loads[shard] -= size
            loads[source] += size
    return [group_id for groups in incoming.values() for _, group_id, _, _ in groups]


def _get_shard_sizes(assignments: DataFrame, n_shards: int) -> list[int]:
    shard_sizes = dict(assignments.groupBy("shard").agg(F.sum("size")).collect())
    return [shard_sizes.get(shard, 0) for shard in range(n_shards)]


def _assign_shards_by_capacity(nodes: DataFrame, capacities: list[float]) -> DataFrame:
    """Add ``shard`` by splitting hash-ordered nodes by size, in proportion to ``capacities``."""
    boundaries = [
        cumulative / (sum(capacities) or 1) for cumulative in accumulate(capacities)
    ][:-1]
    midpoint = (F.col("before") + F.col("size") / 2) / F.col("total")
    shard = F.size(
        F.filter(F.lit([*boundaries, 2.0]), lambda boundary: boundary <= midpoint)
    )
    return _with_prefix_sum(nodes, "size", [], _RANGE_BITS).select(
        *nodes.columns, shard.alias("shard")
    )


def _with_prefix_sum(
    nodes: DataFrame, value_col: str, keys: list[str], range_bits: int
) -> DataFrame:
    """Add the hash-ordered exclusive prefix sum (``before``) and ``total`` for each key."""
    node_hash = F.xxhash64(F.lit(value_col), "node")
    bucketed = nodes.withColumn("range", F.shiftright(node_hash, 64 - range_bits))
    key_window = Window.partitionBy(*keys)
    range_offset = F.sum("sum").over(key_window.orderBy("range")) - F.col("sum")
    ranges = (
        bucketed.groupBy(*keys, "range")
        .agg(F.sum(value_col).alias("sum"))
        .select(
            *keys,
            "range",
            range_offset.alias("before"),
            F.sum("sum").over(key_window).alias("total"),
        )
    )
    running_sum = F.sum(value_col).over(
        Window.partitionBy(*keys, "range").orderBy(node_hash, "node")
    )
    joined = bucketed.join(F.broadcast(ranges), [*keys, "range"])
    return joined.withColumn("before", F.col("before") + running_sum - F.col(value_col))
