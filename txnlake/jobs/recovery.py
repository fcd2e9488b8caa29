"""Jobs that recover dropped and quarantined payments."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.functions.instants import now
from txnlake.operators.metrics import merge_partial_aggregates, to_gold
from txnlake.operators.quality import get_invalid_messages, get_valid_events
from txnlake.operators.recovery import find_dropped_late_events, revalidate_quarantined
from txnlake.operators.refine import ALLOWED_LATENESS
from txnlake.operators.stored import deduplicate_quarantine
from txnlake.scaling.keys import join_hot, semi_join
from txnlake.sources.lake import Lake
from txnlake.sources.layer import Layer
from txnlake.sources.workspace import materialize


def backfill_late_events(
    valid_events: DataFrame,
    lake: Lake,
    existing_ids: DataFrame | None = None,
    clock: datetime | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Backfill Silver and Gold with valid events that were dropped only for being late.

    ``existing_ids`` holds the event and transaction IDs to skip. It defaults to the lake's Silver
    layer, which makes the job idempotent. Recovered messages are recorded in the lake first, so
    they are retained if more of their batch arrives. If a run fails between the Silver and Gold
    writes, repair Gold from Silver. Returns the recovered events.
    """
    recovered = materialize(
        find_dropped_late_events(
            valid_events,
            lake.silver.read() if existing_ids is None else existing_ids,
            lateness,
        )
    )
    silver = recovered.withColumn("silver_processed_ts", now(clock))
    lake.recovered.append(recovered)
    for layer in lake.copies("silver"):
        layer.append(silver)
    for layer in lake.copies("gold"):
        _merge_into_gold(layer, to_gold(silver))
    return recovered


def recover_quarantine(
    quarantine: DataFrame, silver: DataFrame, output_dir: str
) -> Layer:
    """Revalidate Quarantine with lenient parsing and split it into recovered and invalid rows.

    Returns the ``output_dir/recovered`` layer, where ``already_in_silver`` flags existing
    transactions. Rows that are still invalid are written unchanged to ``output_dir/remaining``.
    """
    revalidated = materialize(
        revalidate_quarantined(deduplicate_quarantine(quarantine)).drop("raw_value")
    )
    Layer.create(
        f"{output_dir}/remaining", get_invalid_messages(revalidated).select("stored.*")
    )

    existing_ids = (
        silver.select("transaction_id").distinct().withColumn("known", F.lit(True))
    )
    recovered = join_hot(
        get_valid_events(revalidated), existing_ids, ["transaction_id"], "left"
    ).select(
        *schemas.POSITION_COLUMNS,
        *schemas.PAYMENT.names,
        F.isnotnull("known").alias("already_in_silver"),
        "event_date",
    )
    return Layer.create(f"{output_dir}/recovered", recovered, partition_by="event_date")


def _merge_into_gold(gold: Layer, aggregates: DataFrame) -> None:
    """Merge ``aggregates`` into Gold, adding to the existing row for each matching key.

    A second row with the same key would look like a duplicate from a retry.
    """
    if not gold.exists():
        gold.append(aggregates)
        return
    matched_rows = semi_join(
        gold.read_partitions(gold.partitions_of(aggregates)),
        aggregates,
        schemas.GOLD_KEY_COLUMNS,
    )
    gold.merge(
        remove=matched_rows,
        add=merge_partial_aggregates(matched_rows.unionByName(aggregates)),
        keys=schemas.GOLD_KEY_COLUMNS,
    )
