"""Reconciliation checks for consistency and completeness across the stored layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.functions.money import revenues_differ
from txnlake.functions.rules import first_failed_rule
from txnlake.operators.letters import SOURCE_POSITION_COLUMNS, deduplicate_dead_letters
from txnlake.operators.metrics import to_gold
from txnlake.operators.stored import deduplicate_quarantine, deduplicate_silver
from txnlake.scaling.frames import union_with_label
from txnlake.scaling.gaps import find_gaps
from txnlake.scaling.keys import join_hot, anti_join_deduplicated


def compare_aggregates(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Compare both layers' ``rows``, ``count`` and ``revenue`` per batch, window and customer.

    The columns are prefixed ``silver_`` and ``gold_``, and are 0 where a layer lacks the key.
    ``mismatch`` is true if the counts or revenues differ.
    """
    measures = {
        "rows": F.lit(1),
        "count": "transaction_count",
        "revenue": "total_revenue",
    }
    layers = {"silver": to_gold(silver), "gold": gold}
    aggregates = (
        union_with_label("layer", layers)
        .select("layer", "window_date", *schemas.GOLD_KEY_COLUMNS, *measures.values())
        .toDF("layer", "window_date", *schemas.GOLD_KEY_COLUMNS, *measures)
        .groupBy("window_date", *schemas.GOLD_KEY_COLUMNS)
        .agg(
            *[
                F.sum(
                    F.when(F.col("layer") == layer, F.col(measure)).otherwise(0)
                ).alias(f"{layer}_{measure}")
                for layer in layers
                for measure in measures
            ]
        )
    )
    return aggregates.withColumn(
        "mismatch",
        (F.col("silver_count") != F.col("gold_count"))
        | revenues_differ(F.col("silver_revenue"), F.col("gold_revenue")),
    )


def reconcile_daily_totals(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Return both layers' daily totals and count mismatched aggregates, even if they cancel out."""
    return (
        compare_aggregates(silver, gold)
        .groupBy(F.col("window_date").alias("day"))
        .agg(
            F.sum("silver_count").alias("silver_transactions"),
            F.sum("gold_count").alias("gold_transactions"),
            F.sum("silver_revenue").alias("silver_revenue"),
            F.sum("gold_revenue").alias("gold_revenue"),
            F.count_if("mismatch").alias("mismatched_cells"),
        )
    )


def find_gold_repairs(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Find the Gold aggregates to ``insert``, ``delete`` or ``replace`` to match Silver."""
    in_silver = F.col("silver_rows") > 0
    action = (
        F.when(F.col("gold_rows") == 0, "insert")
        .when(~in_silver, "delete")
        .when((F.col("gold_rows") > 1) | F.col("mismatch"), "replace")
    )
    return (
        compare_aggregates(deduplicate_silver(silver), gold)
        .filter(action.isNotNull())
        .select(
            *schemas.GOLD_KEY_COLUMNS,
            action.alias("action"),
            F.col("gold_rows").alias("removed_rows"),
            F.when(in_silver, F.col("silver_count")).alias("transaction_count"),
            F.when(in_silver, F.col("silver_revenue")).alias("total_revenue"),
            "window_date",
        )
    )


def find_inconsistent_batches(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Find batches that are missing from one of the two layers or were written more than once.

    All rows of a write attempt share one timestamp, so each distinct timestamp is one attempt.
    """
    writes = {
        "silver": silver.select("batch_id", "silver_processed_ts", F.lit(1)),
        "gold": gold.select("batch_id", "gold_processed_ts", "transaction_count"),
    }
    aligned_writes = {
        layer: df.toDF("batch_id", "written", "count") for layer, df in writes.items()
    }

    def sum_for_layer(layer: str, value: Column) -> Column:
        return F.sum(F.when(F.col("layer") == layer, value).otherwise(0))

    batch_stats = (
        union_with_label("layer", aligned_writes)
        .groupBy("batch_id", "layer", "written")
        .agg(F.sum("count").alias("count"))
        .groupBy("batch_id")
        .agg(
            *[
                sum_for_layer(layer, F.lit(1)).alias(f"{layer}_attempts")
                for layer in writes
            ],
            *[
                sum_for_layer(layer, F.col("count")).alias(f"{layer}_transactions")
                for layer in writes
            ],
            F.min("written").alias("first_write_ts"),
            F.max("written").alias("last_write_ts"),
        )
    )
    rules = {
        f"missing_from_{layer}": F.col(f"{layer}_attempts") == 0 for layer in writes
    }
    rules["retried"] = F.greatest("silver_attempts", "gold_attempts") > 1
    failed_rule = first_failed_rule(rules).alias("trouble")
    return batch_stats.select("batch_id", failed_rule, *batch_stats.columns[1:]).filter(
        F.isnotnull("trouble")
    )


def find_cross_batch_duplicates(messages: DataFrame) -> DataFrame:
    """Find transactions in multiple batches of Silver ``messages``, with their excess revenue.

    The excess is summed directly, because subtracting the first amount from the total would be
    incorrect for NaN and infinity.
    """
    sort_key = F.struct("batch_id", *schemas.POSITION_COLUMNS)
    duplicates = (
        messages.groupBy("transaction_id")
        .agg(F.min(sort_key).alias("first"), F.max("batch_id").alias("last_batch_id"))
        .filter(F.col("first.batch_id") < F.col("last_batch_id"))
    )
    return (
        join_hot(messages, duplicates, ["transaction_id"])
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("batch_id").alias("batches"),
            F.count_distinct("event_id").alias("event_ids"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
            F.sum(F.when(sort_key != F.col("first"), F.col("amount"))).alias(
                "excess_revenue"
            ),
        )
    )


def find_unmatched_rejects(
    quarantine: DataFrame, parsed_dead_letters: DataFrame
) -> DataFrame:
    """Find messages that are in Quarantine but not in the dead-letter queue, or vice versa."""
    source_position_cols = [
        F.col(column).alias(alias)
        for column, alias in zip(schemas.POSITION_COLUMNS, SOURCE_POSITION_COLUMNS)
    ]
    quarantined = quarantine.groupBy(*source_position_cols).agg(
        F.min_by("failure_reason", "bronze_ingest_ts").alias("failure_reason"),
        F.count("*").alias("rows"),
    )
    in_quarantine = F.isnotnull("rows")
    return (
        quarantined.join(
            deduplicate_dead_letters(parsed_dead_letters, "error"),
            list(SOURCE_POSITION_COLUMNS),
            "full",
        )
        .filter(in_quarantine != F.isnotnull("letters"))
        .select(
            *SOURCE_POSITION_COLUMNS,
            F.when(in_quarantine, "quarantine")
            .otherwise("dead_letters")
            .alias("found_in"),
            F.coalesce("failure_reason", "error").alias("reason"),
            F.coalesce("rows", "letters").alias("copies"),
        )
    )


def find_unresolved_transactions(quarantine: DataFrame, silver: DataFrame) -> DataFrame:
    """Find quarantined transactions missing from Silver, with details of their latest message."""

    def get_latest_value(col_name: str) -> Column:
        return F.max_by(col_name, F.struct(*schemas.ARRIVAL_ORDER)).alias(col_name)

    transactions = (
        deduplicate_quarantine(quarantine)
        .filter(F.isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("messages"),
            F.min("kafka_ingest_ts").alias("first_seen"),
            F.max("kafka_ingest_ts").alias("last_seen"),
            *map(get_latest_value, ("failure_reason", "customer_id", "amount")),
        )
    )
    return anti_join_deduplicated(transactions, silver, "transaction_id")


def find_missing_transaction_ids(silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Find id ranges missing from both layers. Ids are sequential, so a gap means data loss."""
    known_ids = silver.select("transaction_id").union(
        quarantine.select("transaction_id")
    )
    return find_gaps(known_ids.dropna().distinct(), [], "transaction_id").select(
        F.col("first_missing").alias("gap_start"),
        F.col("last_missing").alias("gap_end"),
        F.col("missing").alias("missing_ids"),
    )
