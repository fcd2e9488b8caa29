"""Readers for historical payments in an exported Silver layer."""

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators.stored import get_unique_payments
from txnlake.sources.dataset import Dataset
from txnlake.sources.workspace import materialize


def read_stored_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read payments from Silver, deduplicated to one row per transaction."""
    return get_unique_payments(Dataset(spark, data_dir).silver())


def stage_payments(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the given payment ``columns`` so that multi-pass plans compute them only once."""
    return materialize(read_stored_payments(spark, data_dir).select(*columns))
