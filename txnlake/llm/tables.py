"""Read text tables from a directory where each is stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from txnlake.sources import files

# A single file of this size (bytes) benefits from parallelism but may be one unsplittable row group.
_REPARTITION_SIZE_RANGE = range(2**20, 2**27)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the table ``name``, repartitioning it if it is a single medium-sized file."""
    path = f"{base_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if (
        files.is_file(spark, path)
        and files.size(spark, path) in _REPARTITION_SIZE_RANGE
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
