"""Tests that the I/O cost of a delivery scales with its size, not with the stream's history."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.builders import (
    BASE_TIME,
    ts_at,
    make_df,
    make_message_df,
    make_messages,
    payload,
    collect_tuples,
)
from tests.comparison import assert_dataframes_equal
from tests.measuring import get_plan_row_counts
from txnlake import schemas
from txnlake.operators.ingest import decode_envelope
from txnlake.operators.merges import merge_gold_windows
from txnlake.operators.quality import validate_messages, get_valid_events
from txnlake.operators.summaries import CustomerTotals
from txnlake.scaling.keys import prune_by_key_values
from txnlake.sources.changelog import AppendLog, ChangeLog
from txnlake.sources.lake import Lake
from txnlake.sources.topics import FolderTopic
from txnlake.sources.workspace import materialize
from txnlake.streaming.correction_job import CorrectionTracker
from txnlake.streaming.gold_tables import CumulativeSnapshot, FinalWindows
from txnlake.streaming.lake_writer import LakeWriter
from txnlake.streaming.live_tables import LiveSummary
from txnlake.streaming.runner import UNTIL_CAUGHT_UP
from txnlake.streaming.unique_events import EventChanges


def count_rows_by_file(folder: Path, pattern: str = "**/*.parquet") -> dict[Path, int]:
    return {path: pq.read_metadata(path).num_rows for path in folder.glob(pattern)}


def test_final_windows_log_changes_and_compact_partitions_at_growing_intervals(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    writer, final_windows, seen_files, rows_written = (
        LakeWriter(lake, layers=["gold"]),
        FinalWindows(lake),
        set(),
        [],
    )
    for batch_id in range(10):
        # Nine new aggregate rows, plus an update to one from the previous batch.
        payloads = [
            payload(n, ts_at(minutes=batch_id), customer_id=n) for n in range(9)
        ]
        payloads += [payload(9, ts_at(minutes=batch_id - 1))]
        messages_df = make_message_df(
            spark, make_messages(payloads, 10 * batch_id, batch_id=batch_id)
        )
        final_windows(writer.write(decode_envelope(messages_df, BASE_TIME)))
        row_counts = count_rows_by_file(tmp_path, "gold/final*/**/*.parquet")
        rows_written.append(
            sum(count for path, count in row_counts.items() if path not in seen_files)
        )
        seen_files |= set(row_counts)

    assert rows_written == [10, 19, 28, 10, 46, 10, 10, 73, 10, 10]
    gold_df = lake.gold.read()
    final_df = final_windows.read()
    assert_dataframes_equal(
        final_df,
        merge_gold_windows(gold_df.limit(0), gold_df).select(*final_df.columns),
    )


def test_io_stays_constant_across_equal_sized_deliveries(
    spark, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    original_read, rows_scanned = ChangeLog.read, []

    def spy_read(log: ChangeLog, before=None, matching=None):
        df = original_read(log, before, matching)
        if matching is not None:
            # Collect the keys first so that the plan scans only the log's files.
            probe_df = original_read(
                log, before, spark.createDataFrame(matching.toArrow())
            )
            probe_df.collect()
            rows_scanned.append(
                sum(n for node, n in get_plan_row_counts(probe_df) if "parquet" in node)
            )
        return df

    monkeypatch.setattr(ChangeLog, "read", spy_read)
    lake = Lake(spark, str(tmp_path))
    writer = LakeWriter(lake, layers=["gold"])
    cumulative = CumulativeSnapshot(lake)
    totals = LiveSummary(spark, f"{tmp_path}/totals", CustomerTotals())
    for batch_id in range(10):
        # Ten new customers, plus one from the previous batch.
        payloads = [payload(n, customer_id=10 * batch_id + n) for n in range(-1, 10)]
        messages_df = make_message_df(
            spark, make_messages(payloads, 20 * batch_id, batch_id=batch_id)
        ).coalesce(1)
        cumulative(writer.write(decode_envelope(messages_df, BASE_TIME)))
        totals(
            EventChanges(
                batch_id,
                materialize(get_valid_events(validate_messages(messages_df))),
                None,
                None,
            )
        )

    rows_written = [
        count_rows_by_file(tmp_path, f"**/delivery={n}/*.parquet") for n in range(1, 10)
    ]
    assert [sum(row_counts.values()) for row_counts in rows_written] == [
        11 + 10 + 1
    ] * 9
    assert (
        len(rows_scanned) == 2 * 9 and 1 <= min(rows_scanned) <= max(rows_scanned) <= 11
    )
    assert collect_tuples(cumulative.snapshot.read(), "unique_customers") == [(101,)]


def test_only_changed_matches_are_logged(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic", options={"maxFilesPerTrigger": "1"})
    for n in range(5):
        payloads = [payload(n, amount=0), payload(n - 1)]
        topic.archive(
            make_message_df(spark, make_messages(payloads, 2 * n)).coalesce(1)
        )
    tracker = CorrectionTracker(spark, str(tmp_path))
    tracker.start(topic, UNTIL_CAUGHT_UP).awaitTermination()

    folders = sorted(tmp_path.glob("matches/changes/delivery=*"))
    assert [sum(count_rows_by_file(folder).values()) for folder in folders] == [
        1,
        2,
        2,
        2,
        2,
    ]
    matches = collect_tuples(tracker.matches.read(), "kafka_offset", "fix_offset")
    assert matches == [(0, 3), (2, 5), (4, 7), (6, 9), (8, None)]


def test_log_compaction_limits_read_and_write_amplification(spark, tmp_path):
    log = AppendLog(
        spark, str(tmp_path), schemas.schema(id=schemas.LONG), ["id"], compact_every=3
    )
    for delivery_id in range(13):
        log.append(
            delivery_id, spark.range(delivery_id, delivery_id + 1, numPartitions=1)
        )
    assert collect_tuples(log.read()) == [(n,) for n in range(13)]
    scanned_folders = {Path(path).parent.name for path in log.read().inputFiles()}
    assert scanned_folders == {"after-8", "after-11", "delivery=12"}
    assert sum(count_rows_by_file(tmp_path / "compacted").values()) == 3 + 3 + 9 + 3


def test_small_key_lookup_is_pushed_down_to_parquet(spark, tmp_path, capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    rows = [(n, f"it's {n}", ts_at(n)) for n in range(50)]
    rows += [(None, None, None), (50, "x" * 999, BASE_TIME)]
    make_df(spark, rows, "id long, name string, seen timestamp").write.parquet(
        f"{tmp_path}/rows"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/rows")
    lookup_df = stored_df.filter("id IN (3, 4) OR id IS NULL")
    for key in stored_df.columns:
        prune_by_key_values(stored_df, lookup_df, key).explain()
        assert f"In({key}, " in capsys.readouterr().out
        assert collect_tuples(
            prune_by_key_values(stored_df, lookup_df, key)
        ) == collect_tuples(lookup_df)
    assert (
        prune_by_key_values(stored_df, stored_df, "name")
        is prune_by_key_values(stored_df, spark.range(9999), "id")
        is stored_df
    )


def test_publish_does_not_read_old_topic_files(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    messages_df = make_message_df(spark, make_messages(["x"])).coalesce(1)
    for label in ("first", "second"):
        topic.publish(messages_df, label)
    topic.archive(messages_df.withColumn("kafka_offset", F.lit(70).cast("long")))
    for path in tmp_path.glob("first/*.parquet"):
        path.write_text("Corrupted on purpose.")
    topic.publish(messages_df, "third")
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/third"), "kafka_offset") == [
        (71,)
    ]
