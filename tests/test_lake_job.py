"""Tests that the lake job writes each row exactly once, regardless of input splits or failures."""

import json
import logging
import time
from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    BASE_TIME,
    ts_at,
    collect_column,
    make_message_df,
    make_messages,
    payload,
    collect_tuples,
)
from tests.comparison import assert_dataframes_equal, assert_tables_equal
from tests.measuring import measure_shuffle_write
from tests.odd_tables import generate_edge_case_messages
from txnlake.jobs.inventory import count_rows_by_layer
from txnlake.jobs.reporting import run_reports
from txnlake.operators.ingest import decode_envelope
from txnlake.operators.merges import merge_gold_windows
from txnlake.operators.metrics import compute_batch_totals, get_latest_totals, to_gold
from txnlake.operators.quality import (
    validate_messages,
    get_invalid_messages,
    get_valid_events,
)
from txnlake.operators.refine import to_silver
from txnlake.operators.reports import REPORTS
from txnlake.plans.replay import REPLAY_TIME, run_until_caught_up
from txnlake.sources.lake import Lake
from txnlake.sources.landing import Landing
from txnlake.sources.layer import Layer
from txnlake.sources.topics import FolderTopic, StartPosition
from txnlake.streaming.gold_tables import CumulativeSnapshot, FinalWindows
from txnlake.streaming.lake_job import rebuild_lake, start_lake_job
from txnlake.streaming.lake_writer import LakeWriter
from txnlake.streaming.runner import UNTIL_CAUGHT_UP

MESSAGES = generate_edge_case_messages(Random(2), 300)


class UnbatchedTopic(FolderTopic):
    """A topic without batch IDs, like a Kafka topic, so each delivery becomes one batch."""

    def stream(self, spark, start=StartPosition.EARLIEST):
        return super().stream(spark, start).drop("batch_id")


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(str(tmp_path / "topic")).create(spark)


@pytest.fixture
def send(spark, topic):
    return lambda messages: topic.archive(make_message_df(spark, messages).coalesce(1))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="module")
def assert_complete(spark):
    """Return a function asserting that a lake matches a single batch run over all messages."""
    validated_df = validate_messages(make_message_df(spark, MESSAGES), REPLAY_TIME)
    silver_df = to_silver(get_valid_events(validated_df))
    layers = {
        "bronze": validated_df,
        "quarantine": get_invalid_messages(validated_df),
        "silver": silver_df,
        "gold": to_gold(silver_df),
        "snapshot": get_latest_totals(compute_batch_totals(silver_df)),
    }
    expected_tables = {name: df.toArrow() for name, df in layers.items()}

    def assert_layers_match(lake: Lake, *layer_names: str) -> None:
        for name in layer_names or lake.layers():
            actual = lake.layers()[name].read().toArrow()
            expected = expected_tables[name.removesuffix("_table")]
            assert_tables_equal(actual, expected.select(actual.column_names))

    return assert_layers_match


def test_handles_split_and_out_of_order_batches(topic, send, lake, assert_complete):
    shuffled = Random(0).sample(MESSAGES, len(MESSAGES))
    for chunk in (shuffled[:170], shuffled[170:]):
        send(chunk)
        run_until_caught_up(topic, LakeWriter(lake))
    assert_complete(lake)


def test_downstream_tables_handle_split_batches_and_failure(
    topic, send, lake, assert_complete
):
    final_windows = FinalWindows(lake)
    cumulative = CumulativeSnapshot(lake)
    writer = LakeWriter(lake, layers=["gold"])
    send(MESSAGES[1:150:2])
    run_until_caught_up(topic, writer, follow_ups=[final_windows, cumulative])
    send(MESSAGES[150:])
    with pytest.raises(StreamingQueryException):
        run_until_caught_up(
            topic,
            writer,
            follow_ups=[final_windows, cumulative, lambda delivery: 1 / 0],
        )
    send(MESSAGES[0:150:2])
    run_until_caught_up(topic, writer, follow_ups=[final_windows, cumulative])

    assert_complete(lake, "gold")
    gold_df = lake.gold.read()
    final_df = final_windows.read()
    assert_dataframes_equal(
        final_df,
        merge_gold_windows(gold_df.limit(0), gold_df).select(*final_df.columns),
    )

    gold_rows = collect_tuples(
        gold_df, "batch_id", "transaction_count", "total_revenue", "customer_id"
    )
    expected = []
    for batch_id in sorted({row[0] for row in gold_rows}):
        _, counts, revenues, customers = zip(
            *[row for row in gold_rows if row[0] <= batch_id]
        )
        revenue_metrics = map(
            pytest.approx, (sum(revenues), sum(revenues) / sum(counts))
        )
        expected.append((batch_id, sum(counts), *revenue_metrics, len(set(customers))))
    assert collect_tuples(cumulative.history.read()) == expected
    assert collect_tuples(cumulative.snapshot.read()) == [expected[-1][1:]]


@pytest.mark.parametrize("last_written", ["bronze", "silver", "snapshot"])
def test_recovers_from_failure_between_layer_writes(
    topic, send, lake, assert_complete, last_written
):
    def inject_failure(layer: str) -> None:
        if layer == last_written:
            raise OSError("Storage is gone.")

    send(MESSAGES[:150])
    run_until_caught_up(topic, LakeWriter(lake))
    send(MESSAGES[150:])
    written_layers = list(lake.layers())[: list(lake.layers()).index(last_written) + 1]
    with pytest.raises(StreamingQueryException, match="Storage is gone"):
        run_until_caught_up(
            topic, LakeWriter(lake, layers=written_layers, on_written=inject_failure)
        )
    run_until_caught_up(topic, LakeWriter(lake))
    assert_complete(lake)


def make_failing_writer(lake: Lake, last_written: str) -> LakeWriter:
    def inject_failure(layer: str) -> None:
        if layer == last_written:
            raise OSError("Storage is gone.")

    return LakeWriter(lake, on_written=inject_failure)


@pytest.mark.parametrize("file_rows", [1, 5_000])
def test_retry_does_not_reshuffle_messages(spark, lake, monkeypatch, file_rows):
    monkeypatch.setattr("txnlake.streaming.delivery._FILE_ROWS", file_rows)
    monkeypatch.setattr("txnlake.streaming.lake_writer.spread", lambda df: df)
    payloads = [*map(payload, range(1, 2001)), payload(2001, ts_at(days=-2)), "junk"]
    envelopes_df = decode_envelope(
        make_message_df(spark, make_messages(payloads)), REPLAY_TIME
    )
    with pytest.raises(OSError, match="Storage is gone"):
        make_failing_writer(lake, "silver_table").write(envelopes_df, "first")
    rows_shuffled, _ = measure_shuffle_write(
        spark, lambda: LakeWriter(lake).write(envelopes_df, "first")
    )
    assert 0 < rows_shuffled < len(payloads) / 10
    assert count_rows_by_layer(lake) == {
        "bronze": 2002,
        "quarantine": 1,
        "silver": 2000,
        "gold": 1,
    }
    assert lake.silver_table.read().count() == 2000
    assert collect_column(lake.gold_table.read(), "transaction_count") == [2000]


@pytest.mark.parametrize("torn", ["bronze", "silver_table", "gold"])
def test_retry_completes_partial_write(spark, lake, assert_complete, monkeypatch, torn):
    envelopes_df = decode_envelope(make_message_df(spark, MESSAGES), REPLAY_TIME)
    original_append = Layer.append

    def fail_mid_append(layer: Layer, df, **options) -> None:
        if layer.path == lake.layers()[torn].path:
            original_append(layer, df.limit(5), **options)
            raise OSError("Storage is gone.")
        original_append(layer, df, **options)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="Storage is gone"
    ):
        patch.setattr(Layer, "append", fail_mid_append)
        LakeWriter(lake).write(envelopes_df, "first")
    LakeWriter(lake).write(envelopes_df, "first")
    assert_complete(lake)


def test_retry_does_not_move_a_partition_into_bronze_twice(spark, lake, monkeypatch):
    monkeypatch.setattr("txnlake.streaming.delivery._FILE_ROWS", 1)
    next_day_messages = make_messages(
        [payload(n, ts_at(days=1)) for n in range(200)],
        200,
        kafka_ingest_ts=ts_at(days=1),
    )
    messages = make_messages([payload(n) for n in range(200)]) + next_day_messages
    envelopes_df = decode_envelope(make_message_df(spark, messages), REPLAY_TIME)
    original_move = Landing.move

    def fail_mid_move(landing: Landing, dates: list[str]) -> None:
        first_date, _ = dates
        original_move(landing, [first_date])
        raise OSError("Storage is gone.")

    writer = LakeWriter(lake, layers=["bronze"])
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="Storage is gone"
    ):
        patch.setattr(Landing, "move", fail_mid_move)
        writer.write(envelopes_df, "first")
    assert lake.bronze.read().count() == 200
    writer.write(envelopes_df, "first")
    assert collect_column(lake.bronze.read(), "kafka_offset") == list(range(400))


def test_catch_up_on_split_batches_overwrites_each_partition_once(
    topic, send, lake, assert_complete, monkeypatch
):
    send(MESSAGES[0::4])
    run_until_caught_up(topic, LakeWriter(lake))
    for chunk_index in (1, 2, 3):
        send(MESSAGES[chunk_index::4])
    overwritten_paths = []
    original_overwrite = Layer.overwrite_partitions

    def spy_overwrite(layer: Layer, *args, **options) -> None:
        overwritten_paths.append(layer.path)
        original_overwrite(layer, *args, **options)

    monkeypatch.setattr(Layer, "overwrite_partitions", spy_overwrite)
    run_until_caught_up(
        FolderTopic(topic.path, options={"maxFilesPerTrigger": "1"}), LakeWriter(lake)
    )
    assert len(overwritten_paths) == len(set(overwritten_paths)) == 4
    assert_complete(lake)


@pytest.mark.parametrize("dates_noted", [True, False])
def test_split_batch_reads_only_its_own_bronze_partitions(
    spark, lake, tmp_path, dates_noted
):
    writer = LakeWriter(lake, layers=["bronze", "silver"])
    marks_path = tmp_path / "lake" / "_marks.json"

    def write_delivery(offset: int, batch_id: int, *payloads: str) -> None:
        messages = make_messages(payloads, offset, batch_id=batch_id)
        writer.write(decode_envelope(make_message_df(spark, messages)))

    write_delivery(0, 0, payload(1, ts_at(days=-9)))
    write_delivery(1, 1, payload(2, ts_at(days=1)))
    if dates_noted:
        # Add a corrupt file so that any read of batch 0's date partition fails.
        oldest_partition = min(tmp_path.glob("lake/bronze/transactions/event_date=*"))
        (oldest_partition / "damaged.parquet").write_text("not Parquet")
    else:
        marks_path.write_text(json.dumps({"last_batch": 1, "last_valid_batch": 1}))
    # This payment is late only relative to the other one in its batch, which is in another partition.
    write_delivery(2, 1, payload(3))
    assert collect_column(lake.silver.read(), "transaction_id") == [1, 2]


def test_deferred_batches_are_processed_on_restart(spark, topic, lake):
    writer = LakeWriter(lake, layers=["bronze", "silver"])
    writer.write(
        decode_envelope(make_message_df(spark, make_messages([payload(1)]))), defer=True
    )
    assert not lake.silver.exists()
    start_lake_job(
        topic, writer, f"{lake.root}/checkpoint", UNTIL_CAUGHT_UP
    ).awaitTermination()
    assert collect_column(lake.silver.read(), "transaction_id") == [1]


def test_raw_payload_is_not_cached_and_large_files_are_moved_into_bronze(
    spark, topic, send, lake, assert_complete, monkeypatch, tmp_path, caplog
):
    df_class = type(spark.range(1))
    cached_columns = set()
    original_persist = df_class.persist

    def spy_persist(df):
        cached_columns.update(df.columns)
        return original_persist(df)

    monkeypatch.setattr(df_class, "persist", spy_persist)
    monkeypatch.setattr("txnlake.streaming.delivery._FILE_ROWS", 1)
    send(MESSAGES)
    with caplog.at_level(logging.INFO, "txnlake"):
        run_until_caught_up(topic, LakeWriter(lake))
    assert cached_columns and "raw_value" not in cached_columns
    assert not list(tmp_path.glob("lake/bronze/*_landing/*"))
    assert f"Silver has {lake.silver.read().count()} of them." in caplog.text
    assert_complete(lake)


def test_retry_with_corrupt_marks_file_writes_no_duplicates(
    spark, lake, assert_complete, tmp_path
):
    envelopes_df = decode_envelope(make_message_df(spark, MESSAGES), REPLAY_TIME)
    writer = LakeWriter(lake, layers=["bronze", "silver"])
    writer.write(envelopes_df, "first")
    (tmp_path / "lake" / "_marks.json").write_text('{"last_ba')
    assert writer.write(envelopes_df, "first").revisited
    assert_complete(lake, "bronze", "silver")


def test_assigned_batch_ids_increase_across_restarts_and_checkpoints(
    topic, send, lake, tmp_path
):
    source = UnbatchedTopic(topic.path)
    writer = LakeWriter(lake, layers=["silver"])

    def run_job(checkpoint: str) -> None:
        query = start_lake_job(
            source, writer, str(tmp_path / checkpoint), UNTIL_CAUGHT_UP
        )
        query.awaitTermination()

    for offset, checkpoint in enumerate(
        ["first", "first", "first", "second", "second"]
    ):
        send(make_messages([payload(1)], offset))
        run_job(checkpoint)
    # A new checkpoint starts from the latest offset, so offsets 0 and 3 are skipped.
    offsets, batch_ids = zip(
        *collect_tuples(lake.silver.read(), "kafka_offset", "batch_id")
    )
    assert offsets == (1, 2, 4)
    assert batch_ids[0] < batch_ids[1] < batch_ids[2]


def test_running_job_picks_up_new_messages(topic, send, lake, tmp_path):
    writer = LakeWriter(lake, layers=["bronze"])
    trigger = timedelta(milliseconds=200)
    query = start_lake_job(topic, writer, str(tmp_path / "checkpoint"), trigger)
    try:
        send(make_messages([payload(1), None]))
        query.processAllAvailable()
    finally:
        query.stop()
    ingest_timestamps = collect_column(lake.bronze.read(), "bronze_ingest_ts")
    assert [time.time() - ts.timestamp() < 600 for ts in ingest_timestamps] == [
        True,
        True,
    ]


def test_empty_layers_are_not_created_or_reported(topic, send, lake):
    with pytest.raises(FileNotFoundError, match="no lake"):
        run_reports(lake)
    send([])
    run_until_caught_up(topic, LakeWriter(lake))
    assert run_reports(lake) == {} and not lake.bronze.exists()

    send(make_messages([payload(1)]))
    run_until_caught_up(topic, LakeWriter(lake))
    assert set(REPORTS) - set(run_reports(lake)) == {"report_quarantine_reasons"}

    send(make_messages(["junk"], 1, batch_id=1))
    run_until_caught_up(topic, LakeWriter(lake))
    assert count_rows_by_layer(lake) == {
        "bronze": 2,
        "quarantine": 1,
        "silver": 1,
        "gold": 1,
    }
    assert collect_tuples(run_reports(lake)["report_latest_snapshot"]) == [
        (1, 9.5, 9.5, 1, REPLAY_TIME)
    ]


def test_out_of_range_dates_do_not_fail_the_job(topic, send, lake):
    timestamps = [
        "0001-01-01T00:00:00+05:00",
        "1582-10-10",
        "9999-12-31T23:59:59-05:00",
    ]
    for start_offset in (0, 3):
        payloads = [
            payload(start_offset + n, timestamp=ts) for n, ts in enumerate(timestamps)
        ]
        send(
            [
                row | {"batch_id": n}
                for n, row in enumerate(make_messages(payloads, start_offset))
            ]
        )
        run_until_caught_up(topic, LakeWriter(lake))
    for layer in (lake.gold, lake.gold_table):
        gold_df = layer.read().withColumn("day", F.col("window_date").cast("string"))
        expected = [("+10000-01-01", 2), ("0000-12-31", 2), ("1582-10-10", 2)]
        assert collect_tuples(gold_df, "day", "transaction_count") == expected


def test_rebuild_overwrites_existing_lake_only_with_reset(
    spark, topic, send, lake, tmp_path
):
    old_topic = FolderTopic(str(tmp_path / "earlier"))
    old_topic.archive(
        make_message_df(
            spark, make_messages([payload(9, ts_at(days=5)), "junk"], batch_id=7)
        )
    )
    writer = LakeWriter(lake)
    checkpoint = f"{lake.root}/checkpoint"
    final_windows = FinalWindows(lake)
    cumulative = CumulativeSnapshot(lake)
    run_until_caught_up(old_topic, writer, follow_ups=[final_windows, cumulative])
    send(
        make_messages([payload(1), payload(2, ts_at(days=-3))])
        + make_messages([payload(1)], 2, batch_id=1)
    )

    with pytest.raises(FileExistsError):
        rebuild_lake(topic, writer, checkpoint)
    assert collect_column(lake.silver.read(), "transaction_id") == [9]

    rebuild_lake(topic, writer, checkpoint, reset=True, clock=BASE_TIME)
    assert count_rows_by_layer(lake) == {
        "bronze": 3,
        "quarantine": 0,
        "silver": 2,
        "gold": 2,
    }
    assert collect_tuples(lake.snapshot.read()) == [(2, 19.0, 9.5, 1, BASE_TIME)]
    assert collect_tuples(cumulative.history.read()) == [(0, 2, 19.0, 9.5, 1)]
    assert collect_column(final_windows.read(), "window_start") == [
        ts_at(days=-3),
        BASE_TIME,
    ]

    send(make_messages([payload(3)], 3, batch_id=2))
    run_until_caught_up(topic, writer)
    silver_rows = collect_tuples(lake.silver_table.read(), "transaction_id", "batch_id")
    assert silver_rows == [(1, 0), (2, 0), (3, 2)]


def test_rebuild_treats_multiple_deliveries_as_one_batch(topic, send, lake, tmp_path):
    for offset, payloads in enumerate(
        [["junk"], [payload(1)], [payload(1), payload(2)]]
    ):
        send(make_messages(payloads, offset))
    rate_limited_topic = FolderTopic(topic.path, options={"maxFilesPerTrigger": "1"})
    rebuild_lake(
        rate_limited_topic, LakeWriter(lake), f"{tmp_path}/checkpoint", clock=BASE_TIME
    )
    assert count_rows_by_layer(lake) == {
        "bronze": 4,
        "quarantine": 1,
        "silver": 2,
        "gold": 1,
    }
    assert collect_column(lake.gold_table.read(), "transaction_count") == [2]
    assert collect_tuples(lake.snapshot.read()) == [(2, 19.0, 9.5, 1, BASE_TIME)]


def test_unknown_layers_are_rejected(lake):
    with pytest.raises(ValueError, match="platinum"):
        LakeWriter(lake, layers=["platinum"])
