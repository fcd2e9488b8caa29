"""Tests for layers, append and change logs, topics and the staging workspace."""

from datetime import date
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests.builders import (
    BASE_TIME,
    collect_column,
    make_df,
    collect_dicts,
    collect_tuples,
)
from txnlake import schemas
from txnlake.schemas import DATE, INT
from txnlake.sources import files
from txnlake.sources.changelog import AppendLog, ChangeLog
from txnlake.sources.layer import Layer
from txnlake.sources.topics import (
    FolderTopic,
    KafkaTopic,
    StartPosition,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from txnlake.sources.workspace import get_shared_root, materialize

DATED_SCHEMA = schemas.schema(key=INT, day=DATE, value=INT)
KEYED_SCHEMA = schemas.schema(key=INT, value=INT)
OUTGOING_SCHEMA = "kafka_key binary, kafka_value binary, kafka_ingest_ts timestamp"
FIRST, SECOND, THIRD = (date(2025, 4, day) for day in (1, 2, 3))


@pytest.mark.parametrize(
    "storage, table_name", [("parquet", None), ("orc", "merged_rows")]
)
def test_merge_rewrites_only_affected_partitions(spark, tmp_path, storage, table_name):
    layer = Layer(
        spark, str(tmp_path / "a layer"), DATED_SCHEMA, "day", storage, table_name
    )
    assert collect_tuples(layer.read()) == []
    layer.append(
        make_df(spark, [(1, FIRST, 0), (2, SECOND, 0), (3, THIRD, 0)], DATED_SCHEMA)
    )
    unaffected_files = layer.read_partitions([str(THIRD)]).inputFiles()

    old_df = make_df(spark, [(1, FIRST, 0)], DATED_SCHEMA)
    new_df = make_df(spark, [(1, SECOND, 1)], DATED_SCHEMA)
    layer.merge(old_df, new_df, ["key"])
    assert collect_tuples(layer.read()) == [
        (1, SECOND, 1),
        (2, SECOND, 0),
        (3, THIRD, 0),
    ]
    assert (
        layer.read_partitions([str(THIRD), "2030-01-01"]).inputFiles()
        == unaffected_files
    )


def test_append_consolidates_files_except_for_in_place_partitions(spark, tmp_path):
    df = make_df(
        spark, [(n, (FIRST, SECOND)[n % 2], 0) for n in range(100)], DATED_SCHEMA
    ).repartition(4)
    layer = Layer(spark, str(tmp_path), DATED_SCHEMA, "day")
    layer.append(df, in_place=[str(FIRST)])
    assert collect_tuples(layer.read()) == collect_tuples(df)
    partition_files = [
        layer.read_partitions([str(day)]).inputFiles() for day in (FIRST, SECOND)
    ]
    assert list(map(len, partition_files)) == [4, 1]


def test_layer_create_does_not_overwrite_existing_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Layer.create(str(tmp_path), spark.range(1))
    assert files.children(spark, str(tmp_path)) == ["precious.txt"]


def test_retried_append_adds_only_missing_rows(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), KEYED_SCHEMA, ["key"])
    log.append(0, make_df(spark, [(1, 1)], KEYED_SCHEMA))
    log.append(0, make_df(spark, [(1, 1), (None, 2)], KEYED_SCHEMA))
    log.append(1, make_df(spark, [(1, 3)], KEYED_SCHEMA))
    assert collect_tuples(log.read()) == [(None, 2), (1, 1), (1, 3)]


@pytest.mark.parametrize("compact_every", [None, 2])
def test_change_log_upserts_match_reference_dict(spark, tmp_path, compact_every):
    rng, keys = Random(0), [None, *range(7)]
    log = ChangeLog(spark, str(tmp_path), KEYED_SCHEMA, ["key"], compact_every)
    state, states_before = {}, {}
    for delivery in (0, 1, 3, 4, 10):
        states_before[delivery] = state
        updates, replaced_keys = dict.fromkeys(
            rng.sample(keys, 3), delivery
        ), rng.sample(keys, 2)
        updates_df = make_df(spark, updates.items(), KEYED_SCHEMA)
        log.upsert(
            delivery,
            updates_df,
            make_df(spark, [(key, 0) for key in replaced_keys], KEYED_SCHEMA),
        )
        state = {
            key: value for key, value in state.items() if key not in replaced_keys
        } | updates

    assert dict(collect_tuples(log.read())) == state and log.read().count() == len(
        state
    )
    assert {
        n: dict(collect_tuples(log.read(before=n))) for n in states_before
    } == states_before
    assert dict(collect_tuples(log.read(matching=updates_df.select("key")))) == updates
    folders = {Path(path).parent.name for path in log.read().inputFiles()}
    assert compact_every is None or folders == {"after-4", "delivery=10"}


def test_folder_topic_assigns_unique_offsets_and_partitions_by_key(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for label in ("first", "second", "second"):
        rows = [(b"%d" % (n % 7), label.encode(), BASE_TIME) for n in range(50)]
        topic.publish(make_df(spark, rows, OUTGOING_SCHEMA).repartition(3), label)

    messages = collect_dicts(topic.read(spark).orderBy("kafka_offset"))
    assert [row["kafka_value"] for row in messages] == [b"first"] * 50 + [
        b"second"
    ] * 50
    assert (
        len({(row["kafka_partition"], row["kafka_offset"]) for row in messages}) == 100
    )
    assert len({(row["kafka_key"], row["kafka_partition"]) for row in messages}) == 7


def test_folder_topic_raises_when_task_count_exceeds_offset_stride(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("txnlake.sources.topics._OFFSET_STRIDE", 2)
    messages_df = (
        make_df(spark, [(b"k", b"v", BASE_TIME)] * 30, OUTGOING_SCHEMA)
        .coalesce(1)
        .repartition(3)
    )
    with pytest.raises(PySparkException, match="Offsets would collide"):
        FolderTopic(str(tmp_path)).publish(messages_df)


def test_kafka_starting_offsets_and_headers(spark):
    options = KafkaTopic("a:9092", "payments").reader_options({0: 5, 2: 7})
    assert options["startingOffsets"] == '{"payments": {"0": 5, "1": -2, "2": 7}}'
    messages_df = make_df(spark, [(b"k", b"v", BASE_TIME)], OUTGOING_SCHEMA)
    [record] = collect_dicts(
        to_kafka_records(messages_df.selectExpr("*", "map('a', 'b') AS kafka_headers"))
    )
    assert record["headers"] == [{"key": "a", "value": b"b"}]


def test_kafka_uri_parsing_and_options():
    topic = open_topic("kafka://a:9092,b:9092/payments", {"maxOffsetsPerTrigger": "5"})
    assert topic == KafkaTopic(
        "a:9092,b:9092", "payments", {"maxOffsetsPerTrigger": "5"}
    )
    assert topic.reader_options(StartPosition.LATEST) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "payments",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "500000",
        "maxOffsetsPerTrigger": "5",
    }
    writer_options = topic.writer_options()
    assert (
        writer_options["kafka.acks"],
        writer_options["kafka.enable.idempotence"],
    ) == ("all", "true")
    assert open_topic("/archive") == FolderTopic("/archive")
    with pytest.raises(ValueError):
        open_topic("kafka://a:9092")


def test_kafka_record_conversion_round_trip(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset long, "
    )
    kafka_schema += "timestamp timestamp, timestampType int"
    messages_df = from_kafka_records(
        make_df(spark, [(b"k", b"v", "t", 1, 2, BASE_TIME, 0)], kafka_schema)
    )
    assert (messages_df.schema, collect_tuples(messages_df)) == (
        schemas.MESSAGE,
        [(b"k", "t", 1, 2, BASE_TIME, b"v")],
    )
    assert collect_dicts(to_kafka_records(messages_df)) == [
        {"key": b"k", "value": b"v"}
    ]


def test_reading_missing_topic_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        FolderTopic(str(tmp_path / "missing")).read(spark)


def test_materialize_writes_to_checkpoint_dir(spark):
    staged_df = materialize(spark.range(3).withColumn("draw", F.rand()))
    assert collect_column(staged_df, "id") == [0, 1, 2]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_truncated_metadata_file_is_treated_as_missing(spark, tmp_path):
    files.write_note(spark, str(tmp_path / "whole.json"), {"a": 1})
    (tmp_path / "cut.json").write_text('{"a"')
    contents = [
        files.read_note(spark, f"{tmp_path}/{name}.json")
        for name in ("whole", "cut", "none")
    ]
    assert contents == [{"a": 1}, None, None]
