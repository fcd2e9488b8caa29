"""Merge new data into stored layers and repair inconsistencies left by failed runs."""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.functions.instants import HOUR
from txnlake.jobs import maintenance, recovery
from txnlake.jobs.erasure import erase_customers
from txnlake.operators.added_fields import AddedField
from txnlake.operators.ingest import parse_payload
from txnlake.operators.refine import SilverRules, to_silver
from txnlake.operators.stored import deduplicate_gold, deduplicate_silver
from txnlake.plans.replay import (
    REPLAY_TIME,
    run_until_caught_up,
    new_lake,
    stream_to_new_lake,
    stage_topic_events,
    build_topic_silver,
)
from txnlake.scaling.frames import run_concurrently, spread, union_with_label
from txnlake.scaling.keys import join_hot, semi_join
from txnlake.sources.dataset import Dataset
from txnlake.sources.workspace import new_run_path, materialize
from txnlake.streaming.gold_tables import FinalWindows
from txnlake.streaming.lake_writer import LakeWriter
from txnlake.streaming.marks import Marks

# Customers with no payments since this timestamp are considered dormant.
DORMANT_BEFORE = datetime(2025, 3, 4, tzinfo=timezone.utc)

# Fields sent by point-of-sale terminals that the fixed schema drops.
POS_FIELDS = (
    AddedField("device_kind", "device.kind", "string"),
    AddedField("device_build", "device.build", "bigint"),
    AddedField("tags", "tags", "array<string>"),
    AddedField("contactless", "contactless", "boolean"),
)


def silver_merge_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's Silver rows into the stored layer and return the inserted rows."""
    silver = new_lake(spark).silver
    incoming_df, _ = run_concurrently(
        spark,
        lambda: materialize(build_topic_silver(spark, data_dir)),
        lambda: silver.append(Dataset(spark, data_dir).silver()),
    )
    inserted_df = maintenance.insert_new_records(silver, incoming_df)
    current_run_df = silver.read().filter(F.col("silver_processed_ts") == REPLAY_TIME)
    stored_df = semi_join(current_run_df, inserted_df, ["transaction_id"])
    return stored_df.drop("bronze_ingest_ts", "silver_processed_ts")


def silver_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of each transaction's latest version and upsert the topic into it."""
    stored_df = Dataset(spark, data_dir).silver()
    path = new_run_path(spark, "transactions")
    table, incoming_df = run_concurrently(
        spark,
        lambda: maintenance.create_current_state(path, stored_df),
        lambda: build_topic_silver(spark, data_dir),
    )
    maintenance.upsert_latest(table, incoming_df)
    return table.read().drop("event_date")


def gold_upsert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored Gold to one row per customer and minute, then stream the topic into it."""
    dataset = Dataset(spark, data_dir)
    lake = new_lake(spark)
    final_windows = FinalWindows(lake)
    final_windows.load(deduplicate_gold(dataset.gold()))
    run_until_caught_up(
        dataset.topic(), LakeWriter(lake, layers=["gold"]), follow_ups=[final_windows]
    )
    return final_windows.read()


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite Silver without duplicate messages and compare per-date totals before and after."""
    stored_df = Dataset(spark, data_dir).silver()
    compacted_table = maintenance.compact_silver(stored_df, new_lake(spark).silver.path)

    states = {"before": stored_df, "after": compacted_table.read()}
    state_filters = {state: F.col("state") == state for state in states}
    return (
        union_with_label("state", states)
        .groupBy("event_date")
        .agg(
            *[
                F.count_if(cond).alias(f"rows_{state}")
                for state, cond in state_filters.items()
            ],
            *[
                F.sum(F.when(cond, F.col("amount")).otherwise(0.0)).alias(
                    f"revenue_{state}"
                )
                for state, cond in state_filters.items()
            ],
        )
    )


def gold_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of stored Gold from Silver and return the aggregates that needed repair."""
    dataset = Dataset(spark, data_dir)
    gold = new_lake(spark).gold
    gold.append(dataset.gold())
    return maintenance.repair_gold(dataset.silver(), gold, REPLAY_TIME)


def gold_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly and daily rollup tables from Gold and return their union."""
    partials_df = deduplicate_gold(Dataset(spark, data_dir).gold())
    tables = maintenance.write_rollups(partials_df, new_run_path(spark, "rollups"))
    return tables["hour"].read().union(tables["day"].read())


def bronze_replay(
    spark: SparkSession, data_dir: str, lateness: timedelta = HOUR
) -> DataFrame:
    """Ingest the topic into Bronze, replay it with a higher allowed lateness, and return Gold."""
    lake = stream_to_new_lake(spark, data_dir, ["bronze"])
    if lake.bronze.exists():
        maintenance.replay_bronze(lake, SilverRules(lateness))
    return lake.gold.read().drop("window_end", "gold_processed_ts", "window_date")


def late_event_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the topic's payments that were dropped only for arriving late."""
    valid_df = stage_topic_events(spark, data_dir)
    id_cols = ("event_id", "transaction_id")
    on_time_ids = materialize(to_silver(valid_df).select(*id_cols))
    known_ids = Dataset(spark, data_dir).silver().select(*id_cols).union(on_time_ids)
    return recovery.backfill_late_events(
        valid_df, new_lake(spark), known_ids, REPLAY_TIME
    ).select(
        *schemas.PAYMENT.names, *schemas.POSITION_COLUMNS, "batch_id", "seconds_behind"
    )


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined payments whose only error is a number with the wrong JSON type."""
    dataset = Dataset(spark, data_dir)
    path = new_run_path(spark, "quarantine")
    recovered_table = recovery.recover_quarantine(
        dataset.quarantine(), dataset.silver(), path
    )
    return recovered_table.read().drop("event_date")


def customer_erasure(
    spark: SparkSession, data_dir: str, dormant_before: datetime = DORMANT_BEFORE
) -> DataFrame:
    """Load the stored layers into a new lake, erase dormant customers, and report per date."""
    dataset = Dataset(spark, data_dir)
    lake = new_lake(spark)
    run_concurrently(
        spark,
        lambda: lake.bronze.append(parse_payload(spread(dataset.envelopes()))),
        lambda: lake.quarantine.append(dataset.quarantine()),
        lambda: lake.silver.append(dataset.silver()),
        lambda: lake.gold.append(dataset.gold()),
    )
    customers_df = (
        dataset.silver()
        .groupBy("customer_id")
        .agg(F.max("event_ts").alias("last_paid"))
    )
    return erase_customers(
        lake, customers_df.filter(F.col("last_paid") < dormant_before)
    )


def silver_schema_evolution(
    spark: SparkSession, data_dir: str, fields: Sequence[AddedField] = POS_FIELDS
) -> DataFrame:
    """Backfill new payload fields into stored Silver from Bronze, then stream the topic into it."""
    dataset = Dataset(spark, data_dir)
    lake = new_lake(spark)
    lake.silver.append(deduplicate_silver(dataset.silver()))
    maintenance.evolve_silver_schema(lake, fields, spread(dataset.envelopes()))

    def read_with_file_name() -> DataFrame:
        file_name = F.substring_index(F.input_file_name(), "/", -1)
        return lake.silver.read().withColumn("file", file_name)

    # File names are unique to each write and can be listed without scanning any rows.
    file_names = sorted(
        {path.rpartition("/")[2] for path in read_with_file_name().inputFiles()}
    )
    files_df = spark.createDataFrame(
        pa.table({"file": pa.array(file_names, pa.string())})
    )
    stored_files_df = materialize(files_df.withColumn("origin", F.lit("stored")))
    # The exported batch ids come from another checkpoint, so no topic batch counts as processed.
    Marks().save(lake)
    run_until_caught_up(dataset.topic(), LakeWriter(lake, layers=["silver"]))
    df = join_hot(read_with_file_name(), stored_files_df, ["file"], "left").fillna(
        {"origin": "topic"}
    )
    payment_cols = ("transaction_id", "customer_id", "amount", "event_date")
    return df.select(
        "origin",
        *schemas.POSITION_COLUMNS,
        *payment_cols,
        *[field.name for field in fields],
    )
