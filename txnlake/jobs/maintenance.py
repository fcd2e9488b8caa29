"""Jobs that merge into, compact and repair stored layers.

All jobs are idempotent. Parquet folders have no transaction log, so stop the lake job before
modifying a layer that it writes to.
"""

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.functions.instants import MINUTE, now, shift_timestamp
from txnlake.operators.added_fields import AddedField, with_added_fields
from txnlake.operators.merges import find_new_records, find_upserts, get_latest_versions
from txnlake.operators.metrics import (
    ROLLUP_GRAINS,
    compute_batch_totals,
    roll_up,
    to_gold,
)
from txnlake.operators.quality import validate_bronze, get_valid_events
from txnlake.operators.reconcile import find_gold_repairs
from txnlake.operators.recovery import merge_recovered_events
from txnlake.operators.refine import SilverRules, to_silver
from txnlake.operators.stored import deduplicate_bronze, deduplicate_silver
from txnlake.sources.lake import Lake
from txnlake.sources.layer import Layer
from txnlake.sources.workspace import materialize


def insert_new_records(silver: Layer, incoming: DataFrame) -> DataFrame:
    """Append and return the incoming rows whose event and transaction are both new to Silver."""
    inserted = materialize(find_new_records(incoming, silver.read()))
    silver.append(inserted)
    return inserted


def create_current_state(path: str, silver: DataFrame) -> Layer:
    """Write a table with the latest version of each transaction in ``silver``."""
    latest_versions = get_latest_versions(silver).withColumn(
        "change", F.lit("unchanged")
    )
    return Layer.create(path, latest_versions, partition_by="event_date")


def upsert_latest(current_state: Layer, incoming: DataFrame) -> None:
    """Insert new transactions and replace those that were reissued with a newer event time."""
    upserts = materialize(find_upserts(incoming, current_state.read()))
    replaced_keys = upserts.select(
        "transaction_id", F.col("replaced_date").alias("event_date")
    ).dropna()
    current_state.merge(remove=replaced_keys, add=upserts, keys=["transaction_id"])


def compact_silver(silver: DataFrame, path: str) -> Layer:
    """Write a compacted copy of ``silver`` to ``path``, removing duplicates from batch retries."""
    return Layer.create(path, deduplicate_silver(silver), partition_by="event_date")


def compact_partitions(lake: Lake, dates: Collection[str]) -> None:
    """Compact the partitions for ``dates`` in each partitioned layer without changing any rows.

    A stream adds small files with every micro-batch, and a day's worth is slow to list and read.
    """
    for layer in lake.layers().values():
        if layer.partition_by and layer.exists():
            layer.overwrite_partitions(layer.read_partitions(dates))


def repair_gold(
    silver: DataFrame, gold: Layer, clock: datetime | None = None
) -> DataFrame:
    """Reconcile Gold to one correct row per aggregation key in Silver, and return the changes."""
    repairs = materialize(find_gold_repairs(silver, gold.read()))
    upserts = repairs.filter(F.col("action") != "delete").withColumns(
        {
            "window_end": shift_timestamp("window_start", MINUTE),
            "avg_transaction_value": F.col("total_revenue")
            / F.col("transaction_count"),
            "gold_processed_ts": now(clock),
        }
    )
    stale_rows = repairs.filter(F.col("action") != "insert")
    gold.merge(remove=stale_rows, add=upserts, keys=schemas.GOLD_KEY_COLUMNS)
    return repairs.drop("window_date")


def read_valid_bronze_events(lake: Lake) -> DataFrame:
    """Read the valid events from Bronze, including the lake's added fields."""
    return with_added_fields(
        get_valid_events(validate_bronze(lake.require("bronze"))), lake.added_fields
    )


def derive_silver(
    lake: Lake,
    valid_events: DataFrame,
    rules: SilverRules,
    batch_bound: int | None = None,
    latest_event_times: DataFrame | None = None,
) -> DataFrame:
    """Compute the lake's expected Silver rows for complete batches of ``valid_events``."""
    added_columns = [field.name for field in lake.added_fields]
    silver = to_silver(
        valid_events, rules, batch_bound, added_columns, latest_event_times
    )
    if lake.recovered.exists():
        return merge_recovered_events(silver, valid_events, lake.recovered.read())
    return silver


def evolve_silver_schema(
    lake: Lake, fields: Sequence[AddedField], bronze: DataFrame | None = None
) -> None:
    """Add payload ``fields`` to Silver for future writes and backfill the existing rows.

    Values come from the first ingestion attempt of each row's message in ``bronze`` (by default
    the lake's Bronze layer), or are null if there is no match. Payloads are parsed before the join
    so that only the new values are shuffled. If the job is interrupted, rerun it.
    """
    lake.carry(fields)
    field_names = [field.name for field in fields]
    parsed = with_added_fields(lake.bronze.read() if bronze is None else bronze, fields)
    ingest_attempts = parsed.select(
        *schemas.POSITION_COLUMNS, "bronze_ingest_ts", *field_names
    )
    field_values = deduplicate_bronze(ingest_attempts).drop("bronze_ingest_ts")
    for layer in lake.copies("silver"):
        if layer.exists():
            layer.declare_columns()
            existing_rows = layer.read().drop(*field_names)
            layer.overwrite_partitions(
                existing_rows.join(field_values, list(schemas.POSITION_COLUMNS), "left")
            )


def replay_bronze(
    lake: Lake,
    rules: SilverRules = SilverRules(),
    window: timedelta = MINUTE,
    new_tables: Collection[str] = (),
) -> None:
    """Rebuild Silver, Gold and the snapshot from Bronze, applying ``rules`` to each batch.

    Use this to apply changed rules to messages past the topic's retention. Each layer is built
    from the stored upstream layer, so nothing is cached. A table copy is written if it exists or is
    listed in ``new_tables``. Only ``rules`` apply: late payments must be recovered again afterwards.
    """

    def overwrite_layer(name: str, df: DataFrame) -> DataFrame:
        folder = lake.layers()[name]
        table = lake.layers()[f"{name}_table"]
        folder.overwrite(df)
        if f"{name}_table" in new_tables or table.exists():
            table.overwrite(folder.read())
        return folder.read()

    valid_events = read_valid_bronze_events(lake)
    lake.recovered.clear()
    silver = overwrite_layer("silver", derive_silver(lake, valid_events, rules))
    overwrite_layer("gold", to_gold(silver, window))
    is_latest_batch = F.col("batch_id") == silver.agg(F.max("batch_id")).scalar()
    lake.snapshot.overwrite(compute_batch_totals(silver.filter(is_latest_batch)))


def write_rollups(partial_aggregates: DataFrame, output_dir: str) -> dict[str, Layer]:
    """Refresh the hourly and daily rollups of partial Gold aggregates, and return them by grain."""
    rollups = materialize(roll_up(partial_aggregates))
    tables = {
        grain: Layer(rollups.sparkSession, f"{output_dir}/by_{grain}", rollups.schema)
        for grain in ROLLUP_GRAINS
    }
    for grain, table in tables.items():
        table.overwrite(rollups.filter(F.col("grain") == grain))
    return tables
