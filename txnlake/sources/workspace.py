"""Scratch space on storage shared by all executors."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from txnlake.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Our part of the folder that ``spark.checkpoint.dir`` names.

    A local session without one gets a temporary folder. On a cluster that is an error, as no
    other machine could read it.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="txnlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/txnlake"


def new_run_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for one run."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as temporary Parquet files that last until the application exits.

    Unlike caching, this survives executor loss, truncates the lineage and gives the optimizer
    accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{files.make_temp_folder(spark, get_shared_root(spark))}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
