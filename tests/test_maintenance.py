"""Tests for the stored output and idempotency of the maintenance jobs."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    BASE_TIME,
    ts_at,
    collect_column,
    make_df,
    make_message_df,
    make_messages,
    payload,
    make_silver_df,
    make_silver_row,
    collect_tuples,
)
from tests.comparison import assert_dataframes_equal
from txnlake import schemas
from txnlake.jobs import maintenance, recovery
from txnlake.jobs.erasure import erase_customers
from txnlake.operators.added_fields import AddedField
from txnlake.operators.ingest import decode_envelope
from txnlake.operators.metrics import to_gold
from txnlake.operators.quality import validate_bronze, get_valid_events
from txnlake.operators.refine import SilverRules
from txnlake.operators.stored import deduplicate_quarantine, deduplicate_silver
from txnlake.sources.dataset import Dataset
from txnlake.sources.lake import Lake
from txnlake.streaming.lake_writer import LakeWriter


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def lake_with_late_events(spark, lake) -> Lake:
    """Lake where transaction 3 is late but shares a minute with on-time 2, and 4 is days late."""
    event_times = [ts_at(630), ts_at(40), ts_at(10), ts_at(days=-2)]
    messages = make_messages(
        payload(txn_id, event_ts)
        for txn_id, event_ts in enumerate(event_times, start=1)
    )
    LakeWriter(lake).write(decode_envelope(make_message_df(spark, messages), BASE_TIME))
    return lake


def assert_has_all_transactions(lake: Lake) -> None:
    expected_counts = [(ts_at(days=-2), 1), (BASE_TIME, 2), (ts_at(600), 1)]
    for silver, gold in (
        (lake.silver, lake.gold),
        (lake.silver_table, lake.gold_table),
    ):
        assert collect_column(silver.read(), "transaction_id") == [1, 2, 3, 4]
        assert (
            collect_tuples(gold.read(), "window_start", "transaction_count")
            == expected_counts
        )


def test_late_events_are_backfilled_once(lake_with_late_events):
    lake = lake_with_late_events
    valid_df = get_valid_events(validate_bronze(lake.bronze.read()))
    for expected in ([3, 4], []):
        assert (
            collect_column(
                recovery.backfill_late_events(valid_df, lake), "transaction_id"
            )
            == expected
        )
    assert_has_all_transactions(lake)


def test_backfilled_payments_are_preserved_when_more_of_their_batch_arrives(
    spark, lake_with_late_events
):
    lake = lake_with_late_events
    recovery.backfill_late_events(maintenance.read_valid_bronze_events(lake), lake)
    # Transaction 4 is resent, this time within the allowed lateness.
    remaining_messages = make_messages(
        [payload(5, ts_at(600)), payload(4, ts_at(610))], 10
    )
    LakeWriter(lake).write(
        decode_envelope(make_message_df(spark, remaining_messages), BASE_TIME)
    )
    for silver, gold in (
        (lake.silver, lake.gold),
        (lake.silver_table, lake.gold_table),
    ):
        assert collect_column(silver.read(), "transaction_id") == [1, 2, 3, 4, 5]
        assert collect_tuples(gold.read(), "window_start", "transaction_count") == [
            (BASE_TIME, 2),
            (ts_at(600), 3),
        ]


def test_erasure_removes_customer_from_all_data_files(spark, lake, tmp_path):
    customer_payloads = [
        payload(1, customer_id=7, merchant="Theirs"),
        payload(2, customer_id=7, amount=0),
    ]
    messages = make_messages(customer_payloads) + make_messages(
        ["Theirs", payload(3)], 2, kafka_key=b"7"
    )
    messages += make_messages([payload(4), "junk"], 4, kafka_key=b"07")
    messages += make_messages([payload(5, ts_at(days=1), customer_id=7)], 6, batch_id=1)
    LakeWriter(lake).write(decode_envelope(make_message_df(spark, messages), BASE_TIME))

    customers_df = make_df(spark, [(7,), (7,), (None,), (99,)], "customer_id long")
    report_df = erase_customers(lake, customers_df).filter(
        "layer IN ('bronze', 'gold_table')"
    )
    assert [row[2:] for row in collect_tuples(report_df)] == [
        (6, 2, 1),
        (1, 0, 1),
        (2, 1, 1),
        (1, 0, 1),
    ]
    data_files = sorted(tmp_path.glob("lake/**/*.parquet"))
    rows = [
        row for path in data_files for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert not any(row.get("customer_id") == 7 or "Theirs" in str(row) for row in rows)
    assert collect_column(lake.quarantine.read(), "kafka_offset") == [5]

    assert set(
        collect_column(erase_customers(lake, customers_df), "customers_erased")
    ) == {0}
    assert sorted(tmp_path.glob("lake/**/*.parquet")) == data_files


def test_schema_evolution_applies_to_existing_and_new_rows_in_both_silver_tables(
    spark, lake
):
    def ingest(target_lake: Lake, payloads: list[str], start_offset: int) -> None:
        messages_df = make_message_df(
            spark, make_messages(payloads, start_offset, batch_id=start_offset)
        )
        LakeWriter(target_lake).write(decode_envelope(messages_df, BASE_TIME))

    duplicate_key_payload = (
        payload(2)[:-1] + ', "device": 1, "device": {"kind": "a", "k\\u0069nd": "b"}}'
    )
    ingest(
        lake,
        [payload(1, device={"kind": "till"}, tags=["x", "x"]), duplicate_key_payload],
        0,
    )
    original_rows = collect_tuples(lake.silver.read())
    fields = list(
        map(AddedField.parse, ["kind=device.kind:string", "tags=tags:array<string>"])
    )
    maintenance.evolve_silver_schema(lake, fields)
    assert collect_tuples(lake.silver.read(), *schemas.SILVER.names) == original_rows

    reopened_lake = Lake(spark, lake.root)
    ingest(
        reopened_lake,
        [payload(3, device={"kind": 5}, tags=[]), payload(4, tags=["x", 1])],
        2,
    )
    expected = [(1, "till", ["x", "x"]), (2, "b", None), (3, None, []), (4, None, None)]
    for table in (reopened_lake.silver, reopened_lake.silver_table):
        assert (
            collect_tuples(table.read(), "transaction_id", "kind", "tags") == expected
        )
    with pytest.raises(ValueError, match="Amount"):
        maintenance.evolve_silver_schema(lake, [AddedField("Amount", "tip", "double")])


def test_bronze_can_be_replayed_with_different_rules(lake_with_late_events):
    lake = lake_with_late_events
    maintenance.replay_bronze(lake, SilverRules(lateness=None))
    assert_has_all_transactions(lake)
    assert collect_tuples(lake.snapshot.read()) == [(4, 38.0, 9.5, 1, BASE_TIME)]


def test_compaction_only_affects_requested_partitions(spark, lake):
    rows = [make_silver_row(n, ts_at(days=n % 2)) for n in range(6)]
    for start in (0, 2, 4):
        lake.silver_table.append(make_silver_df(spark, rows[start : start + 2]))
    maintenance.compact_partitions(lake, ["2025-04-01"])
    assert len(lake.silver_table.read().inputFiles()) == 1 + 3
    assert_dataframes_equal(lake.silver_table.read(), make_silver_df(spark, rows))


def test_merge_inserts_only_new_records(spark, lake):
    lake.silver.append(make_silver_df(spark, [make_silver_row(1), make_silver_row(1)]))
    ids = [("e-1", 2), ("b", 1), ("c", 2), ("d", 4), ("d", 5)]
    rows = [
        make_silver_row(n, event_id=e, transaction_id=t)
        for n, (e, t) in enumerate(ids, start=10)
    ]
    for expected in ([4], []):
        inserted_df = maintenance.insert_new_records(
            lake.silver, make_silver_df(spark, rows)
        )
        assert collect_column(inserted_df, "transaction_id") == expected
    assert collect_column(lake.silver.read(), "transaction_id") == [1, 1, 4]


def test_upsert_moves_updated_transaction_to_new_date(spark, tmp_path):
    target_rows = [
        make_silver_row(1, ts_at(days=-5)),
        make_silver_row(2),
        make_silver_row(3),
    ]
    source_rows = [
        make_silver_row(1, ts_at(1)),
        make_silver_row(2, amount=1.0),
        make_silver_row(3, ts_at(-1)),
        make_silver_row(4),
    ]
    table = maintenance.create_current_state(
        f"{tmp_path}/state", make_silver_df(spark, target_rows)
    )
    for _ in range(2):
        maintenance.upsert_latest(table, make_silver_df(spark, source_rows))
        assert collect_tuples(
            table.read(), "transaction_id", "event_ts", "amount", "change"
        ) == [
            (1, ts_at(1), 9.5, "updated"),
            (2, BASE_TIME, 9.5, "unchanged"),
            (3, BASE_TIME, 9.5, "unchanged"),
            (4, BASE_TIME, 9.5, "inserted"),
        ]


def test_repaired_gold_matches_gold_rebuilt_from_silver(spark, odd_data, lake):
    dataset = Dataset(spark, odd_data)
    lake.gold.append(dataset.gold())
    repairs_df = maintenance.repair_gold(dataset.silver(), lake.gold)
    assert set(collect_column(repairs_df, "action")) == {"insert", "delete", "replace"}

    gold_dfs = lake.gold.read(), to_gold(deduplicate_silver(dataset.silver()))
    assert_dataframes_equal(*[df.drop("gold_processed_ts") for df in gold_dfs])
    assert maintenance.repair_gold(dataset.silver(), lake.gold).isEmpty()


def test_compaction_preserves_messages_and_is_idempotent(spark, odd_data, tmp_path):
    silver_df = Dataset(spark, odd_data).silver()
    compacted_df = maintenance.compact_silver(silver_df, f"{tmp_path}/once").read()
    assert collect_tuples(compacted_df, *schemas.POSITION_COLUMNS) == sorted(
        set(collect_tuples(silver_df, *schemas.POSITION_COLUMNS))
    )
    assert compacted_df.schema == schemas.SILVER
    assert_dataframes_equal(
        maintenance.compact_silver(compacted_df, f"{tmp_path}/twice").read(),
        compacted_df,
    )


def test_quarantined_messages_are_recovered_or_left_unchanged(
    spark, odd_data, tmp_path
):
    dataset = Dataset(spark, odd_data)
    recovered_df = recovery.recover_quarantine(
        dataset.quarantine(), dataset.silver(), str(tmp_path)
    ).read()
    assert recovered_df.agg(F.min("amount")).first()[0] > 0
    unrecovered_df = deduplicate_quarantine(dataset.quarantine()).join(
        recovered_df, [*schemas.POSITION_COLUMNS], "anti"
    )
    remaining_df = spark.read.parquet(f"{tmp_path}/remaining")
    assert_dataframes_equal(
        remaining_df, unrecovered_df.select(*schemas.QUARANTINE.names)
    )
