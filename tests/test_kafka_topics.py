"""Tests for jobs on Kafka topics, using a file-backed fake Kafka connector."""

import pickle
import time
from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.builders import BASE_TIME, ts_at, make_df, collect_tuples
from txnlake import schemas
from txnlake.functions.instants import SECOND
from txnlake.jobs.publishing import publish_outbox
from txnlake.operators.letters import parse_dead_letters
from txnlake.sources.lake import Lake
from txnlake.sources.topics import KafkaTopic, StartPosition
from txnlake.streaming.lake_job import start_lake_job
from txnlake.streaming.lake_writer import LakeWriter
from txnlake.streaming.validator_job import Validator


def make_fake_connector() -> type[DataSource]:
    """Build a fake Kafka data source that treats the bootstrap servers option as a directory.

    The classes are defined locally so that Spark serializes their code to the workers.
    """

    def read_records(options) -> list[tuple]:
        topic = options["subscribe"]
        paths = sorted(
            Path(options["kafka.bootstrap.servers"]).glob(f"{topic}-*.records")
        )
        records = [
            record for path in paths for record in pickle.loads(path.read_bytes())
        ]
        return [
            (key, value, topic, 0, offset, ts, 0)
            for offset, (key, value, ts) in enumerate(records)
        ]

    class OptionsMixin:
        def __init__(self, options):
            self.options = options

    class Reader(OptionsMixin, DataSourceReader):
        def read(self, partition):
            return iter(read_records(self.options))

    class StreamReader(OptionsMixin, SimpleDataSourceStreamReader):
        def initialOffset(self):
            start_at_latest = self.options["startingOffsets"] == "latest"
            return {"next": len(read_records(self.options)) if start_at_latest else 0}

        def read(self, start):
            records = read_records(self.options)
            return iter(records[start["next"] :]), {"next": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(read_records(self.options)[start["next"] : end["next"]])

    class Writer(OptionsMixin, DataSourceWriter):
        def write(self, rows):
            records = [
                (bytes(row.key), bytes(row.value), datetime.now(timezone.utc))
                for row in rows
            ]
            folder = Path(self.options["kafka.bootstrap.servers"])
            temp_file = folder / f"{self.options['topic']}-{time.time_ns()}.draft"
            temp_file.write_bytes(pickle.dumps(records))
            temp_file.rename(temp_file.with_suffix(".records"))
            return WriterCommitMessage()

    class Connector(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            position_ddl = "topic string, partition int, offset long"
            return f"key binary, value binary, {position_ddl}, timestamp timestamp, timestampType int"

        def reader(self, schema):
            return Reader(self.options)

        def simpleStreamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    return Connector


@pytest.fixture
def topic(spark, tmp_path) -> KafkaTopic:
    spark.dataSource.register(make_fake_connector())
    return KafkaTopic(str(tmp_path), "payments", connector="stand_in")


def publish(spark, topic: KafkaTopic, *payments: tuple[int, float, datetime]) -> None:
    rows = [
        (None, txn_id, 2, amount, None, None, event_ts, BASE_TIME)
        for txn_id, amount, event_ts in payments
    ]
    publish_outbox(make_df(spark, rows, schemas.OUTBOX).coalesce(1), topic)


def test_each_delivery_gets_its_own_batch_id(spark, topic, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake")
    writer = LakeWriter(lake, layers=["quarantine", "silver"])
    publish(
        spark,
        topic,
        (1, 5.0, BASE_TIME),
        (1, 5.0, BASE_TIME),
        (2, 0.0, BASE_TIME),
        (3, 5.0, ts_at(hours=-1)),
    )
    query = start_lake_job(
        topic, writer, f"{tmp_path}/checkpoint", SECOND, StartPosition.EARLIEST
    )
    try:
        query.processAllAvailable()
        publish(spark, topic, (1, 5.0, BASE_TIME))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(lake.silver.read(), "kafka_offset", "batch_id") == [
        (0, 0),
        (4, 1),
    ]
    assert collect_tuples(lake.quarantine.read(), "kafka_key", "kafka_offset") == [
        ("2", 2)
    ]


def test_validator_routes_invalid_messages_to_dead_letter_topic(spark, topic, tmp_path):
    dlq_topic = replace(topic, name="letters")
    publish(spark, topic, (1, 5.0, BASE_TIME), (2, 0.0, BASE_TIME))
    query = Validator(spark, dlq_topic, f"{tmp_path}/state").start(
        topic, SECOND, StartPosition.EARLIEST
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    dead_letters = collect_tuples(
        parse_dead_letters(dlq_topic.read(spark)), "kafka_key", "error", "source_offset"
    )
    assert dead_letters == [(b"2", "amount_must_be_positive", 1)]
