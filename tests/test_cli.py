"""End-to-end CLI tests that run commands in the order an operator would."""

import signal
from threading import Timer

import pytest

from tests.comparison import assert_matches_reference_sql
from txnlake.cli.commands import COMMANDS
from txnlake.cli.main import build_parser, main, build_session_config
from txnlake.cli.waiting import wait_for
from txnlake.jobs.inventory import count_rows_by_layer
from txnlake.sources.lake import Lake
from txnlake.streaming.gold_tables import FinalWindows


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def topic(run, odd_data, tmp_path):
    run(
        "publish",
        "--outbox",
        f"{odd_data}/outbox_payments.parquet",
        "--sink",
        tmp_path / "topic",
    )
    return tmp_path / "topic"


def test_ingestion_reporting_and_maintenance_end_to_end(spark, run, topic, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake_args = ("--lake", lake.root)
    job_args = (*lake_args, "--source", topic, "--checkpoint", tmp_path / "checkpoint")
    run("ingest", *job_args, "--once", "--start", "earliest", "--keep", "final-windows")
    ingested_counts = count_rows_by_layer(lake)
    assert ingested_counts["bronze"] == 221 and (tmp_path / "lake/gold/final").exists()
    assert "non_positive_amount" in run("report", *lake_args)
    assert "written" in run("batches", *lake_args)

    recover_output = run("recover-late", *lake_args)
    assert (
        recover_output
        == f"Recovered {count_rows_by_layer(lake)['silver'] - ingested_counts['silver']} payments.\n"
    )
    assert run("repair-gold", *lake_args).count("Repaired 0 cells") == 2
    run("replay", *lake_args)
    assert count_rows_by_layer(lake) == ingested_counts

    run("roll-up", *lake_args)
    daily_df = spark.read.parquet(f"{lake.root}/gold/by_day")
    assert (
        daily_df.groupBy().sum("transactions").first()[0] == ingested_counts["silver"]
    )
    run("compact-silver", *lake_args, "--output", tmp_path / "compacted")
    assert (
        spark.read.parquet(f"{tmp_path}/compacted").count() == ingested_counts["silver"]
    )
    assert "Recovered 0" in run(
        "recover-quarantine", *lake_args, "--output", tmp_path / "saved"
    )

    backfill_output = run(
        "backfill-letters", *lake_args, "--sink", tmp_path / "letters"
    )
    assert backfill_output == f"Sent {ingested_counts['quarantine']} letters.\n"
    run("widen-silver", *lake_args, "--field", "sent_as=timestamp:string")
    assert Lake(spark, lake.root).silver.read().filter("sent_as IS NULL").isEmpty()
    spark.range(7, 8).toDF("customer_id").write.parquet(f"{tmp_path}/customers")
    run("erase", *lake_args, "--customers", tmp_path / "customers")
    for df in (lake.bronze.read(), FinalWindows(lake).read()):
        assert not df.isEmpty() and df.filter("customer_id = 7").isEmpty()

    with pytest.raises(SystemExit, match="ask for a reset"):
        run("rebuild", *job_args)


def test_validate_and_redrive(run, topic, tmp_path):
    dead_letter_path = tmp_path / "letters"
    state_args = ("--folder", tmp_path / "state")
    run_once_args = ("--once", "--start", "earliest")
    validate_output = run(
        "validate",
        "--source",
        topic,
        "--sink",
        dead_letter_path,
        *state_args,
        *run_once_args,
    )
    valid_count, invalid_count = map(
        int, validate_output.splitlines()[3].strip("|").split("|")
    )
    assert valid_count + invalid_count == 221
    redrive_output = run(
        "redrive",
        "--source",
        dead_letter_path,
        "--sink",
        tmp_path / "retries",
        *state_args,
    )
    assert redrive_output == f"Sent {invalid_count} messages.\n"


def test_delta_table_format_adds_session_config():
    def parse_config(*args: str) -> dict:
        return build_session_config(
            build_parser().parse_args([*args, "--lake", "lake"])
        )

    assert parse_config("report") == {}
    assert parse_config(
        "--conf", "spark.sql.extensions=own", "report", "--table-format", "delta"
    ) == {
        "spark.sql.extensions": "own",
        "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
    }


def test_summarize_and_monitor_write_expected_tables(run, topic, tmp_path):
    for command in ("summarize", "monitor"):
        run(command, "--source", topic, "--folder", tmp_path / "live", "--once")
    written_tables = {
        path.relative_to(tmp_path).parts[1]
        for path in tmp_path.glob("live/**/*.parquet")
    }
    summary_tables = {"events", "totals", "sessions", "sliding_revenue", "windows"}
    assert written_tables == summary_tables | {"rejects", "audience", "corrections"}


def test_sigterm_stops_streaming_query(spark):
    query = spark.readStream.format("rate").load().writeStream.format("noop").start()
    Timer(1.5, signal.raise_signal, [signal.SIGTERM]).start()
    wait_for(query)
    assert not query.isActive and query.exception() is None


def test_run_command_output_matches_reference_sql(spark, run, small_data, tmp_path):
    run(
        "run",
        "report_gold_totals",
        "--data",
        small_data,
        "--output",
        tmp_path / "totals",
    )
    output_df = spark.read.parquet(f"{tmp_path}/totals")
    assert_matches_reference_sql(output_df, "report_gold_totals", small_data)


@pytest.mark.parametrize("command", ["report", "repair-gold", "replay"])
def test_missing_lake_exits_with_error_message(run, tmp_path, command):
    with pytest.raises(SystemExit, match="There is no"):
        run(command, "--lake", tmp_path / "typo")


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: txnlake {command}" in capsys.readouterr().out
