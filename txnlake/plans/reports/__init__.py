"""Plans that run the standard reports individually or as the full reporting job."""

from pyspark.sql import DataFrame, SparkSession

from txnlake import schemas
from txnlake.jobs.reporting import build_report_summary
from txnlake.operators import reports
from txnlake.operators.quality import get_valid_events
from txnlake.operators.refine import UNKNOWN_COUNT, drop_late, deduplicate_events
from txnlake.plans.replay import read_validated_messages, new_lake, stream_to_new_lake
from txnlake.scaling.frames import run_concurrently
from txnlake.sources.dataset import Dataset


def lake_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored layers into a new lake and run every report whose source layer exists."""
    dataset = Dataset(spark, data_dir)
    lake = new_lake(spark)
    run_concurrently(
        spark,
        lambda: lake.silver.append(dataset.silver()),
        lambda: lake.gold.append(dataset.gold()),
        lambda: lake.quarantine.append(dataset.quarantine()),
    )
    return build_report_summary(lake)


def report_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return the totals for the latest batch with valid rows."""
    return reports.latest_snapshot(
        stream_to_new_lake(spark, data_dir, ["snapshot"]).snapshot.read()
    )


def report_gold_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold's total revenue and transaction count."""
    return reports.gold_totals(Dataset(spark, data_dir).gold())


def report_gold_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue in Gold."""
    return reports.gold_top_customers(Dataset(spark, data_dir).gold())


def report_gold_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for each of the latest 20 windows in Gold."""
    return reports.gold_per_window(Dataset(spark, data_dir).gold())


def report_silver_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver's transaction count, revenue, average amount and distinct customer count."""
    return reports.silver_totals(Dataset(spark, data_dir).silver())


def report_silver_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by revenue in Silver."""
    return reports.silver_top_customers(Dataset(spark, data_dir).silver())


def report_silver_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for each of the latest 20 minutes in Silver."""
    return reports.silver_per_minute(Dataset(spark, data_dir).silver())


def report_quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows by failure reason."""
    return reports.quarantine_reasons(Dataset(spark, data_dir).quarantine())


def topic_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by revenue directly from raw messages, without a lake.

    This is a single lazy query plan. The late-event filter reads the events twice. Repartitioning
    by all columns lets both branches reuse one shuffle exchange, so each message is parsed once.
    """
    id_columns = ("event_id", "transaction_id", "customer_id", "batch_id")
    columns = (*id_columns, "amount", "event_ts", *schemas.ARRIVAL_ORDER)
    valid_events = get_valid_events(read_validated_messages(spark, data_dir)).select(
        *columns
    )
    # The join would otherwise add this filter to only one branch, preventing exchange reuse.
    repartitioned = valid_events.filter("event_ts IS NOT NULL").repartition(*columns)
    return reports.silver_top_customers(
        deduplicate_events(drop_late(repartitioned, batch_bound=UNKNOWN_COUNT))
    )
