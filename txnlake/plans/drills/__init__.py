"""Recovery drills for the lake job: restart, start from the latest offsets, and crash retry."""

import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.jobs.inventory import MAIN_LAYERS, count_rows_by_layer, count_rows_by_date
from txnlake.plans.replay import INTERRUPTION_TIME, run_until_caught_up, new_lake
from txnlake.scaling.frames import union_with_label
from txnlake.scaling.keys import broadcast_if_small, join_hot
from txnlake.sources.dataset import Dataset
from txnlake.sources.topics import FolderTopic, StartPosition
from txnlake.sources.workspace import new_run_path
from txnlake.streaming.lake_writer import LakeWriter


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job three times on one checkpoint: initial batches, remaining batches, no new data.

    Returns the added and total row counts for each layer and run.
    """
    initial, remaining = _split_batches(Dataset(spark, data_dir).messages())
    topic = FolderTopic(new_run_path(spark, "topic"))
    lake = new_lake(spark)
    run_stats, counts_before = [], dict.fromkeys(MAIN_LAYERS, 0)
    for run, new_messages in enumerate((initial, remaining, None), start=1):
        if new_messages is not None:
            topic.archive(new_messages)
        run_until_caught_up(topic, LakeWriter(lake))
        counts_after = count_rows_by_layer(lake)
        run_stats += [
            {
                "run": run,
                "layer": layer,
                "rows_added": total - counts_before[layer],
                "rows_total": total,
            }
            for layer, total in counts_after.items()
        ]
        counts_before = counts_after
    schema = "run int, layer string, rows_added long, rows_total long"
    return spark.createDataFrame(pa.Table.from_pylist(run_stats), schema)


def medallion_start_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial batches, start the job from the latest offsets, then send the rest.

    Returns the skipped and stored counts and the Bronze offset range for each partition.
    """
    initial, remaining = _split_batches(Dataset(spark, data_dir).messages())
    topic = FolderTopic(new_run_path(spark, "topic"))
    lake = new_lake(spark)
    for new_messages in (initial, remaining):
        topic.archive(new_messages)
        run_until_caught_up(topic, LakeWriter(lake), StartPosition.LATEST)

    layer_names = ("bronze", "quarantine", "silver")
    dfs_by_label = {"skipped": initial} | {
        name: lake.layers()[name].read() for name in layer_names
    }
    positions = {
        name: df.select(*schemas.POSITION_COLUMNS) for name, df in dfs_by_label.items()
    }
    bronze_offset = F.when(F.col("place") == "bronze", F.col("kafka_offset"))
    return (
        union_with_label("place", positions)
        .groupBy("kafka_partition")
        .agg(
            F.count_if(F.col("place") == "skipped").alias("skipped_messages"),
            *[
                F.count_if(F.col("place") == name).alias(f"{name}_rows")
                for name in layer_names
            ],
            F.min(bronze_offset).alias("first_offset"),
            F.max(bronze_offset).alias("last_offset"),
        )
    )


def medallion_crash_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the job once between its Silver and Gold writes, restart it, and return row counts."""
    topic, lake = Dataset(spark, data_dir).topic(), new_lake(spark)
    crashed = False

    def crash_before_gold(layer: str) -> None:
        nonlocal crashed
        if layer == "silver_table":
            crashed = True
            raise RuntimeError("Crash drill: stopping between Silver and Gold.")

    try:
        run_until_caught_up(topic, LakeWriter(lake, on_written=crash_before_gold))
    except StreamingQueryException:
        if not crashed:
            raise
    run_until_caught_up(topic, LakeWriter(lake))
    return count_rows_by_date(lake)


def _split_batches(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into batches that started before ``INTERRUPTION_TIME`` and the rest."""
    initial_batch_ids = (
        messages.filter(F.col("kafka_ingest_ts") < INTERRUPTION_TIME)
        .select("batch_id")
        .distinct()
    )
    initial_batch_ids = broadcast_if_small(initial_batch_ids)
    initial, remaining = (
        join_hot(messages, initial_batch_ids, ["batch_id"], how)
        for how in ("semi", "anti")
    )
    return initial, remaining
