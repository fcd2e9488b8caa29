"""Tests for the size of the Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from txnlake.llm.batches import map_slices

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_worker_batches_to_a_few_megabytes(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"rows": [len(batch)], "held": [batch.get_total_buffer_size()]}
            )

    ids_df = spark.newSession().range(3000, numPartitions=1)
    texts_df = ids_df.select(
        F.rpad(F.col("id").cast("string"), 10_000, "x").alias("text")
    )
    batch_stats = map_slices(
        texts_df, measure_batches, "rows long, held long"
    ).collect()
    assert sum(stats.rows for stats in batch_stats) == 3000
    assert max(stats.held for stats in batch_stats) < 2**22


def test_preserves_explicit_session_batch_size(spark, configure):
    configure({BATCH_BYTES_CONF: "12345"})
    map_slices(spark.range(1).select(F.lit("a").alias("text")), iter, "text string")
    assert spark.conf.get(BATCH_BYTES_CONF) == "12345"
