"""Plans that run the lake job end to end or for individual layers."""

from pyspark.sql import DataFrame, SparkSession

from txnlake.jobs.inventory import compare_copies
from txnlake.operators.metrics import (
    build_batch_report,
    compute_batch_totals,
    get_latest_totals,
)
from txnlake.plans.replay import (
    REPLAY_TIME,
    new_lake,
    stream_to_new_lake,
    build_topic_silver,
)
from txnlake.sources.dataset import Dataset
from txnlake.sources.workspace import materialize
from txnlake.streaming.lake_job import rebuild_lake
from txnlake.streaming.lake_writer import LakeWriter


def medallion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into every layer of a new lake, and report what each batch added."""
    lake = stream_to_new_lake(spark, data_dir)
    layers = (lake.bronze, lake.quarantine, lake.silver, lake.gold)
    return build_batch_report(*[layer.read() for layer in layers])


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all messages, valid or not, into Bronze with metadata, raw text and parsed fields."""
    return (
        stream_to_new_lake(spark, data_dir, ["bronze"]).bronze.read().drop("batch_id")
    )


def quarantine_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages, recording the first failed rule for each."""
    return stream_to_new_lake(spark, data_dir, ["quarantine"]).quarantine.read()


def silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from valid events, dropping late events and duplicates within each batch."""
    return stream_to_new_lake(spark, data_dir, ["silver"]).silver.read()


def gold_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold with each batch's count, revenue and average amount per customer and minute."""
    return stream_to_new_lake(spark, data_dir, ["gold"]).gold.read()


def batch_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch totals and write the latest as the snapshot of a new lake."""
    totals = materialize(compute_batch_totals(build_topic_silver(spark, data_dir)))
    new_lake(spark).snapshot.overwrite(get_latest_totals(totals))
    return totals


def table_mirrors(
    spark: SparkSession, data_dir: str, table_format: str = "parquet"
) -> DataFrame:
    """Write Silver and Gold to both paths and catalog tables, and compare the copies by date."""
    layers = ["silver", "silver_table", "gold", "gold_table"]
    return compare_copies(stream_to_new_lake(spark, data_dir, layers, table_format))


def medallion_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the topic as one backlog, keeping late events, and return the rebuilt Gold."""
    lake = new_lake(spark)
    topic = Dataset(spark, data_dir).topic()
    rebuild_lake(
        topic,
        LakeWriter(lake),
        f"{lake.root}/checkpoint",
        reset=True,
        clock=REPLAY_TIME,
    )
    return lake.gold.read().drop("batch_id", "gold_processed_ts")
