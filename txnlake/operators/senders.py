"""Checks for producer behavior that passes validation but violates the lake's assumptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.operators.ingest import message_key
from txnlake.operators.stored import has_merchant
from txnlake.scaling.keys import join_hot

# Fields that should match across messages with the same event id.
_COMPARED_FIELDS = (
    "transaction_id",
    "customer_id",
    "amount",
    "currency",
    "merchant",
    "event_ts",
)


def find_conflicting_resends(valid_events: DataFrame) -> DataFrame:
    """Find event ids with conflicting messages, and list the ``fields`` that differ.

    Deduplication treats these messages as duplicates, so it may discard a real payment.
    """

    def has_conflict(col_name: str) -> Column:
        partly_null = F.count(col_name).between(1, F.count("*") - 1)
        return partly_null | (F.min(col_name) != F.max(col_name))

    conflicting_fields = [
        F.when(has_conflict(col_name), F.lit(col_name)) for col_name in _COMPARED_FIELDS
    ]
    return (
        valid_events.groupBy("event_id")
        .agg(
            F.count("*").alias("messages"),
            F.concat_ws(",", *conflicting_fields).alias("fields"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.min("kafka_ingest_ts").alias("first_seen"),
            F.max("kafka_ingest_ts").alias("last_seen"),
        )
        .filter(F.col("fields") != "")
    )


def find_mispartitioned_customers(valid_events: DataFrame) -> DataFrame:
    """Find customers whose payments span multiple partitions or have the wrong message key.

    Kafka guarantees ordering only within a partition. ``stray_messages`` counts the messages
    outside ``main_partition``, the partition with the most messages for that customer.
    """
    has_wrong_key = ~F.col("kafka_key").eqNullSafe(message_key())
    partition_counts = valid_events.groupBy("customer_id", "kafka_partition").agg(
        F.count("*").alias("count"), F.count_if(has_wrong_key).alias("wrong")
    )
    main_partition = F.min(F.struct(-F.col("count"), "kafka_partition"))[
        "kafka_partition"
    ]
    return (
        partition_counts.groupBy("customer_id")
        .agg(
            F.sum("count").alias("messages"),
            F.count("*").alias("partitions"),
            main_partition.alias("main_partition"),
            (F.sum("count") - F.max("count")).alias("stray_messages"),
            F.sum("wrong").alias("wrongly_keyed_messages"),
        )
        .filter((F.col("stray_messages") > 0) | (F.col("wrongly_keyed_messages") > 0))
    )


def merchant_spellings(payments: DataFrame) -> DataFrame:
    """Map each merchant name variant to its ``usual_spelling``, the one with the most payments.

    Names are variants if they differ only in case, whitespace or Unicode form. Join this lookup
    table before grouping by merchant to keep each merchant's revenue in one row.
    """
    normalized_name = F.trim(F.regexp_replace("merchant", r"\s+", " "))
    variants = (
        payments.filter(has_merchant())
        .groupBy("merchant")
        .agg(F.count("*").alias("transactions"), F.sum("amount").alias("revenue"))
        .withColumn("name", F.collate(normalized_name, "UNICODE_CI"))
    )
    canonical_names = variants.groupBy("name").agg(
        F.min_by("merchant", F.struct(-F.col("transactions"), "merchant")).alias(
            "usual_spelling"
        ),
        F.count("*").alias("spellings"),
    )
    return join_hot(variants, canonical_names, ["name"]).drop("name")
