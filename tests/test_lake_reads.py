"""Tests for read amplification in the lake jobs. All messages are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame

from tests.builders import (
    ABSENT,
    ts_at,
    collect_column,
    make_df,
    make_message_df,
    make_messages,
    payload,
    make_silver_row,
    collect_tuples,
)
from tests.comparison import assert_dataframes_equal
from tests.measuring import measure_rows_read
from tests.odd_tables import write_tables
from txnlake import schemas
from txnlake.jobs.inventory import count_rows_by_layer
from txnlake.operators.added_fields import _may_contain_key, with_added_fields
from txnlake.operators.ingest import decode_envelope
from txnlake.plans.replay import REPLAY_TIME
from txnlake.plans.upkeep import POS_FIELDS, silver_schema_evolution
from txnlake.sources.lake import Lake
from txnlake.sources.workspace import materialize
from txnlake.streaming.lake_writer import LakeWriter
from txnlake.streaming.marks import Marks

PAYLOADS = [
    *map(payload, range(2000)),
    payload(2000, event_id=ABSENT, currency=None),
    payload(7),
    payload(2002, ts_at(days=-2)),
    # This invalid message has the batch's latest event time but must not advance the lateness cutoff.
    payload(2003, ts_at(hours=5), amount=0),
    payload(2004, transaction_id=None),
    "junk",
    "",
    None,
]
EXPECTED_ROW_COUNTS = {
    "bronze": len(PAYLOADS),
    "quarantine": 5,
    "silver": 2001,
    "gold": 1,
}


@pytest.fixture(scope="module")
def envelopes(spark) -> DataFrame:
    return decode_envelope(
        materialize(make_message_df(spark, make_messages(PAYLOADS))), REPLAY_TIME
    )


@pytest.fixture
def lake(spark, tmp_path, monkeypatch) -> Lake:
    monkeypatch.setattr("txnlake.streaming.delivery._FILE_ROWS", 1)
    return Lake(spark, str(tmp_path / "lake"))


def write_with_failure(
    lake: Lake, envelopes: DataFrame, last_written: str, **options
) -> None:
    def inject_failure(layer: str) -> None:
        if layer == last_written:
            raise OSError("Storage is gone.")

    with pytest.raises(OSError, match="Storage is gone"):
        LakeWriter(lake, on_written=inject_failure, **options).write(envelopes, "first")


def test_delivery_is_scanned_once_each_to_parse_aggregate_and_write(
    spark, lake, envelopes
):
    assert measure_rows_read(
        spark, lambda: LakeWriter(lake).write(envelopes)
    ) < 3.2 * len(PAYLOADS)
    assert count_rows_by_layer(lake) == EXPECTED_ROW_COUNTS
    bronze_df = spark.read.option("mergeSchema", True).parquet(lake.bronze.path)
    assert set(bronze_df.columns) == set(schemas.BRONZE.names)
    assert collect_column(bronze_df, "kafka_offset") == list(range(len(PAYLOADS)))


def test_row_counts_use_parquet_footers_and_handle_empty_or_missing_layers(
    spark, lake, envelopes
):
    LakeWriter(lake, layers=["bronze", "quarantine"]).write(envelopes)
    lake.quarantine.clear()
    lake.silver.append(lake.silver.read())
    assert (
        measure_rows_read(spark, lambda: count_rows_by_layer(lake)) < len(PAYLOADS) / 10
    )
    assert count_rows_by_layer(lake) == {
        "bronze": len(PAYLOADS),
        "quarantine": 0,
        "silver": 0,
        "gold": 0,
    }


def test_retry_does_not_reread_source_after_bronze_is_written(
    spark, lake, envelopes, tmp_path
):
    baseline_lake = Lake(spark, str(tmp_path / "unbroken"))
    retry_results = []
    expected = LakeWriter(baseline_lake).write(envelopes)
    write_with_failure(lake, envelopes, "silver_table")
    unreadable_df = envelopes.filter(
        "raise_error('The source was read again.') IS NULL"
    )
    rows_read = measure_rows_read(
        spark,
        lambda: retry_results.append(LakeWriter(lake).write(unreadable_df, "first")),
    )
    # The retry probes the Silver table and compares it with the Silver folder, which is also read
    # to derive Gold and the snapshot.
    assert rows_read < 5.2 * EXPECTED_ROW_COUNTS["silver"]
    assert retry_results == [replace(expected, revisited=True)]
    for name, layer in lake.layers().items():
        assert_dataframes_equal(layer.read(), baseline_lake.layers()[name].read())


@pytest.mark.parametrize("figures_noted", [True, False])
def test_retry_derives_unwritten_layers(lake, envelopes, figures_noted):
    write_with_failure(lake, envelopes, "quarantine", layers=["bronze", "quarantine"])
    if not figures_noted:
        replace(Marks.of(lake), figures=None).save(lake)
    assert (
        LakeWriter(lake, layers=list(EXPECTED_ROW_COUNTS))
        .write(envelopes, "first")
        .silver_rows
        == 2001
    )
    assert count_rows_by_layer(lake) == EXPECTED_ROW_COUNTS


def test_stored_silver_is_scanned_once_each_to_load_and_evolve_schema(spark, tmp_path):
    stored_rows = [make_silver_row(n) for n in (*range(1000), 7)]
    results = []
    folder = write_tables(
        tmp_path, stored_silver=stored_rows, topic_messages=make_messages([payload(1)])
    )
    rows_read = measure_rows_read(
        spark, lambda: results.append(silver_schema_evolution(spark, folder))
    )
    assert rows_read < 2.1 * len(stored_rows)
    assert collect_tuples(results[0].groupBy("origin").count()) == [
        ("stored", 1000),
        ("topic", 1),
    ]


def test_escapes_trigger_parsing_only_if_they_may_encode_the_field_name(spark):
    cases = [
        (r'{"merchant": "Caf\u00e9 \"Uno\""}', False, None),
        (r'{"device": {"kind": "caf\u00e9"}}', True, "café"),
        (r'{"device": {"\u006Bind": "till"}}', True, "till"),
        (r'{"d\u0065vice": {"ki\u006ed": "till"}}', True, "till"),
        ('{"device": {"kind": "till", "kind": "app"}}', True, "app"),
        ("", False, None),
        (None, None, None),
    ]
    df = make_df(
        spark,
        enumerate(raw_value for raw_value, _, _ in cases),
        "id int, raw_value string",
    )
    df = df.withColumn("parsed", _may_contain_key(df.raw_value, "kind"))
    actual = collect_tuples(
        with_added_fields(df, POS_FIELDS), "id", "raw_value", "parsed", "device_kind"
    )
    assert [row[1:] for row in actual] == cases
