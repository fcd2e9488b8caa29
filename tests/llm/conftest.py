"""Spark configuration fixtures for the text operator tests."""

from collections.abc import Iterator

import pytest


@pytest.fixture(scope="package", autouse=True)
def narrow_shuffles(spark) -> Iterator[None]:
    """Reduce shuffle partitions: the operators shuffle often and inputs are a few hundred rows."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def without_broadcasts(monkeypatch, configure) -> None:
    """Disable broadcast joins so that every join runs as it would on a large corpus."""
    monkeypatch.setattr("txnlake.llm.rows.BROADCAST_ROWS", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
