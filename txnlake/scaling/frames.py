"""Helpers for controlling DataFrame recomputation and parallelism."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive ``columns`` so that each is evaluated only once per row.

    Catalyst inlines a column's expression into every filter that references it, which would
    re-parse the payload for each rule. It cannot inline the output of a generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, storing each input's name in ``label_col`` and null in missing columns.

    Grouping the union compares tables with one pre-aggregated shuffle and no outer joins.
    """
    labelled_dfs = [df.withColumn(label_col, F.lit(name)) for name, df in dfs.items()]
    return reduce(
        lambda acc, rows: acc.unionByName(rows, allowMissingColumns=True), labelled_dfs
    )


def is_underpartitioned(rows: DataFrame) -> bool:
    """Return whether newly read ``rows`` have partitions for at most half of the cores."""
    return (
        rows.rdd.getNumPartitions() * 2
        <= rows.sparkSession.sparkContext.defaultParallelism
    )


def repartition_across_cores(messages: DataFrame) -> DataFrame:
    """Repartition ``messages`` evenly into one partition per core."""
    num_cores = messages.sparkSession.sparkContext.defaultParallelism
    return messages.repartition(num_cores, "kafka_offset")


def spread(messages: DataFrame) -> DataFrame:
    """Repartition newly read ``messages`` before parsing if they are underpartitioned."""
    return (
        repartition_across_cores(messages)
        if is_underpartitioned(messages)
        else messages
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so stragglers in one do not block the others.

    Returns their results in order. Failures are raised only after all actions have finished.
    """
    if len(actions) < 2:
        return [action() for action in actions]

    def run_in_session(action: Callable[[], Any]) -> Any:
        # New threads have no active session, which Spark needs to resolve data sources and config.
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return action()

    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        # Wrapping copies the caller's job group and scheduler pool; each thread needs its own copy.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), action)
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
