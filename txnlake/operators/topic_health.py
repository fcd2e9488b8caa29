"""Kafka topic health checks: offset gaps, partition skew, hot keys and schema drift."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.functions.payloads import json_type, parse_json_strict, decode_utf8
from txnlake.scaling.gaps import find_gaps


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the timestamps of the adjacent messages."""
    return find_gaps(
        messages, ["kafka_partition"], "kafka_offset", ["kafka_ingest_ts"]
    ).select(
        "kafka_partition",
        "first_missing",
        "last_missing",
        F.col("missing").alias("missing_offsets"),
        F.col("below.kafka_ingest_ts").alias("before_ts"),
        F.col("above.kafka_ingest_ts").alias("after_ts"),
    )


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Compute each partition's volume, its load relative to the mean and its most frequent key."""
    key_stats = messages.groupBy("kafka_partition", "kafka_key").agg(
        F.count("*").alias("messages"),
        F.sum(F.zeroifnull(F.length("kafka_value"))).alias("value_bytes"),
    )
    ranked_key = F.struct((-F.col("messages")).alias("rank"), "kafka_key")
    partition_stats = key_stats.groupBy("kafka_partition").agg(
        F.sum("messages").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        F.count("kafka_key").alias("distinct_keys"),
        F.min(F.when(F.isnotnull("kafka_key"), ranked_key)).alias("top"),
    )
    mean_load = messages.groupBy("kafka_partition").count().agg(F.avg("count")).scalar()
    return partition_stats.select(
        "kafka_partition",
        "messages",
        "value_bytes",
        (F.col("messages") / mean_load).alias("load_ratio"),
        "distinct_keys",
        decode_utf8("top.kafka_key").alias("top_key"),
        F.zeroifnull(-F.col("top.rank")).alias("top_key_messages"),
    )


def find_hot_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every key with at least ``min_share`` of the keyed messages, and none below half that.

    Each task keeps a fixed-size frequent-items sketch, which avoids a shuffle by key. The
    estimation error is at most 3.5 times the message count divided by the sketch size, which is
    chosen to keep the error well below a quarter of ``min_share``.
    """
    num_candidates = math.ceil(2 / min_share)
    sketch = F.call_function(
        "approx_top_k",
        F.hex("kafka_key"),
        F.lit(num_candidates),
        F.lit(40 * num_candidates),
    )
    return (
        messages.filter(F.isnotnull("kafka_key"))
        .agg(sketch.alias("top"), F.count("*").alias("keyed_messages"))
        .select(F.inline("top"), "keyed_messages")
        .filter(F.col("count") >= 0.75 * min_share * F.col("keyed_messages"))
        .select(
            decode_utf8(F.unhex("item")).alias("message_key"),
            F.col("count").alias("estimated_messages"),
            "keyed_messages",
        )
    )


def profile_field_usage(messages: DataFrame) -> DataFrame:
    """Profile top-level payload fields by JSON type, flagging those in the event schema."""
    fields = parse_json_strict("kafka_value", "map<string, variant>")
    return (
        messages.select(F.explode(fields).alias("field", "value"), "kafka_ingest_ts")
        .groupBy("field", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("messages"),
            F.min("kafka_ingest_ts").alias("first_seen"),
            F.max("kafka_ingest_ts").alias("last_seen"),
        )
        .withColumn("in_schema", F.col("field").isin(schemas.EVENT.names))
    )
