"""Deduplication and upsert logic for merging incoming Silver rows with existing data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.scaling.frames import union_with_label
from txnlake.scaling.keys import (
    first_per_key,
    prefilter_by_key_hash,
    anti_join_deduplicated,
    without_keys_in,
)

_ID_COLUMNS = ("event_id", "transaction_id")


def exclude_known_events(events: DataFrame, known: DataFrame) -> DataFrame:
    """Drop events whose event id or transaction id already appears in ``known``."""
    for id_col in _ID_COLUMNS:
        events = without_keys_in(events, known, [id_col])
    return events


def find_new_records(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming Silver rows that share neither id with an existing or earlier incoming row.

    ``incoming`` is read several times. If it is small, ``existing`` is scanned but not shuffled.
    """
    order_cols = ["batch_id", *schemas.POSITION_COLUMNS]
    incoming_count = incoming.count()

    def find_first_occurrences(id_col: str) -> DataFrame:
        known = prefilter_by_key_hash(existing, incoming, id_col, incoming_count)
        return anti_join_deduplicated(
            first_per_key(incoming, [id_col], order_cols), known, id_col
        )

    by_event, by_transaction = map(find_first_occurrences, _ID_COLUMNS)
    return by_event.join(by_transaction, order_cols, "left_semi").select(
        *incoming.columns
    )


def get_latest_versions(silver: DataFrame) -> DataFrame:
    """Return the latest version of each transaction by event time, regardless of arrival order."""
    order_cols = [F.desc("event_ts"), *schemas.POSITION_COLUMNS, "silver_processed_ts"]
    return first_per_key(silver, ["transaction_id"], order_cols).select(
        *schemas.PAYMENT.names, "event_date"
    )


def find_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the Silver rows to upsert into ``existing``, which has one row per transaction.

    ``change`` marks each row as ``inserted`` or ``updated``, and ``replaced_date`` is the date
    partition of the row it replaces. If event times are equal, the existing row is kept.
    """
    existing_versions = existing.select(
        "transaction_id", "event_ts", "event_date"
    ).toDF("transaction_id", "replaced_ts", "replaced_date")
    is_new = F.isnull("replaced_ts")
    return (
        get_latest_versions(incoming)
        .join(existing_versions, "transaction_id", "left")
        .filter(is_new | (F.col("event_ts") > F.col("replaced_ts")))
        .withColumn("change", F.when(is_new, "inserted").otherwise("updated"))
        .drop("replaced_ts")
    )


def merge_gold_windows(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge partial Gold rows into one row per customer and window, with a weighted mean.

    ``change`` marks each window as ``unchanged``, ``updated`` or ``inserted`` by ``incoming``.
    The contribution of ``history`` is kept in ``history_count`` and ``history_revenue``, so
    the result can be recomputed without double counting.
    """

    def sum_history(name: str):
        return F.sum(F.when(F.col("origin") == "history", F.col(name)))

    count = F.sum("transaction_count")
    revenue = F.sum("total_revenue")
    change_type = (
        F.when(F.bool_and(F.col("origin") == "history"), "unchanged")
        .when(F.bool_and(F.col("origin") == "fresh"), "inserted")
        .otherwise("updated")
    )
    return (
        union_with_label("origin", {"history": history, "fresh": incoming})
        .groupBy("window_date", "window_start", "customer_id")
        .agg(
            count.alias("transaction_count"),
            revenue.alias("total_revenue"),
            (revenue / count).alias("avg_transaction_value"),
            change_type.alias("change"),
            sum_history("transaction_count").alias("history_count"),
            sum_history("total_revenue").alias("history_revenue"),
        )
    )
