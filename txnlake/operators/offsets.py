"""Committed offsets and consumer lag for Kafka consumer groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.scaling.keys import broadcast_if_small, join_hot
from txnlake.sources.workspace import materialize

# Messages are pre-aggregated in blocks of 2 ** _BLOCK_BITS offsets.
_BLOCK_BITS = 16

_GROUP_PARTITION_KEYS = ("group_name", "kafka_partition")
_BLOCK_KEYS = ("kafka_partition", "block")


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per group and partition, even if it was a rewind."""
    latest_offset = F.max_by("next_offset", F.struct("commit_ts", "next_offset"))
    return commits.groupBy(*_GROUP_PARTITION_KEYS).agg(
        latest_offset.alias("committed_offset")
    )


def get_group_offsets(commits: DataFrame, group_name: str) -> DataFrame:
    """Return a consumer group's ``committed_offset`` for each partition that has a commit."""
    return get_committed_offsets(
        commits.filter(F.col("group_name") == group_name)
    ).drop("group_name")


def compute_consumer_lag(
    messages: DataFrame, commits: DataFrame, block_bits: int = _BLOCK_BITS
) -> DataFrame:
    """Compute the unread message count and oldest unread timestamp per group and partition.

    Offset gaps make subtracting offsets inaccurate, so messages are counted. The topic is
    aggregated once into offset blocks, with cumulative totals from the end of each partition.
    Each group looks up the total after the block containing its committed offset, so only that
    block is counted message by message.
    """

    def offset_to_block(offset_col: str) -> Column:
        return F.shiftright(offset_col, block_bits).alias("block")

    message_offsets = messages.select(
        *schemas.ARRIVAL_ORDER, offset_to_block("kafka_offset")
    )
    committed = get_committed_offsets(commits).select(
        "*", offset_to_block("committed_offset")
    )
    block_stats = materialize(
        message_offsets.groupBy(*_BLOCK_KEYS).agg(
            F.count("*").alias("messages"),
            F.min("kafka_ingest_ts").alias("oldest_ts"),
            F.min("kafka_offset").alias("low"),
            F.max("kafka_offset").alias("high"),
        )
    )
    current_block_lag = (
        join_hot(message_offsets, broadcast_if_small(committed), _BLOCK_KEYS)
        .filter(F.col("kafka_offset") >= F.col("committed_offset"))
        .groupBy(*_GROUP_PARTITION_KEYS)
        .agg(F.count("*").alias("near"), F.min("kafka_ingest_ts").alias("near_ts"))
    )

    has_commit = F.isnotnull("committed_offset")
    unread_count = F.when(has_commit, F.zeroifnull("near") + F.zeroifnull("later"))
    oldest_unread_ts = F.when(has_commit, F.least("near_ts", "later_ts"))
    return (
        _summarize_group_partitions(block_stats, commits)
        .join(
            committed.join(
                _count_messages_after_block(block_stats, committed), list(_BLOCK_KEYS)
            ),
            list(_GROUP_PARTITION_KEYS),
            "left",
        )
        .join(current_block_lag, list(_GROUP_PARTITION_KEYS), "left")
        .select(
            *_GROUP_PARTITION_KEYS,
            "committed_offset",
            (F.col("high") + 1).alias("end_offset"),
            unread_count.otherwise(F.col("messages")).alias("unread_messages"),
            oldest_unread_ts.otherwise(F.col("oldest_ts")).alias("oldest_unread_ts"),
            (has_commit & (F.col("committed_offset") < F.col("low"))).alias("expired"),
        )
    )


def _count_messages_after_block(
    block_stats: DataFrame, committed: DataFrame
) -> DataFrame:
    """Count the messages after each block, including empty blocks with a committed offset."""
    descending_window = Window.partitionBy("kafka_partition").orderBy(F.desc("block"))
    later_blocks_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    return block_stats.join(
        committed.select(*_BLOCK_KEYS).distinct(), list(_BLOCK_KEYS), "full"
    ).select(
        *_BLOCK_KEYS,
        F.sum("messages").over(later_blocks_window).alias("later"),
        F.min("oldest_ts").over(later_blocks_window).alias("later_ts"),
    )


def _summarize_group_partitions(
    block_stats: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return one row per consumer group and partition, with that partition's statistics."""
    partition_stats = block_stats.groupBy("kafka_partition").agg(
        F.sum("messages").alias("messages"),
        F.min("oldest_ts").alias("oldest_ts"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    stats_array = (
        partition_stats.agg(F.collect_list(F.struct("*"))).scalar().alias("partitions")
    )
    groups = commits.select("group_name").distinct()
    return groups.select("group_name", stats_array).select(
        "group_name", F.inline("partitions")
    )
