"""CLI subcommands. Each command's docstring is used as its help text."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnlake import schemas
from txnlake.cli.options import (
    Options,
    get_lake,
    lake_options,
    lateness_option,
    option,
    path_option,
    get_sink_topic,
    get_source_topic,
    start_option,
    topic_options,
    get_trigger,
    trigger_options,
)
from txnlake.cli.waiting import wait_for
from txnlake.jobs import maintenance, recovery
from txnlake.jobs.erasure import erase_customers, erase_from
from txnlake.jobs.publishing import (
    DeadLetterRedriver,
    backfill_dead_letters,
    publish_outbox,
)
from txnlake.jobs.reporting import run_reports
from txnlake.operators.added_fields import AddedField
from txnlake.operators.metrics import build_batch_report
from txnlake.operators.refine import SilverRules
from txnlake.operators.reports import REPORTS
from txnlake.operators.stored import deduplicate_gold
from txnlake.operators.summaries import CustomerTotals, Sessions, SlidingRevenue
from txnlake.plans.catalog import all_plans
from txnlake.sources.layer import Layer
from txnlake.streaming.closed_windows import ClosedWindowAggregator
from txnlake.streaming.correction_job import CorrectionTracker
from txnlake.streaming.gold_tables import (
    GOLD_TABLES,
    FinalWindows,
    resolve_gold_tables,
    refresh_gold_tables,
)
from txnlake.streaming.lake_job import catch_up_lake, rebuild_lake, start_lake_job
from txnlake.streaming.lake_writer import LakeWriter
from txnlake.streaming.live_tables import LiveSummary
from txnlake.streaming.monitors import AudienceMonitor, RejectMonitor
from txnlake.streaming.unique_events import EventDeduplicator
from txnlake.streaming.validator_job import DEFAULT_GROUP, Validator

_MONITORS = {
    "rejects": RejectMonitor,
    "audience": AudienceMonitor,
    "corrections": CorrectionTracker,
}
_SUMMARIES = {
    "totals": CustomerTotals,
    "sessions": Sessions,
    "sliding_revenue": SlidingRevenue,
}

# Maximum number of result rows to print.
_MAX_PRINTED_ROWS = 100

_payments_topic_options = topic_options("source", "the payments topic")
_checkpoint_option = path_option("--checkpoint", "where the job keeps its progress")
_state_folder_option = path_option(
    "--folder", "where the job keeps its progress and its tables"
)
_output_option = option(
    "--output", metavar="PATH", help="a new folder for it; default: print its head"
)


@dataclass(frozen=True)
class Command:
    """A subcommand's handler and the options it accepts."""

    run: Callable[[SparkSession, Namespace], None]
    options: Sequence[Options]


COMMANDS: dict[str, Command] = {}


def _register_command(name: str, *options: Options):
    def register(handler):
        COMMANDS[name] = Command(handler, options)
        return handler

    return register


@_register_command(
    "publish",
    path_option("--outbox", "Parquet table"),
    topic_options("sink", "the topic"),
)
def publish(spark: SparkSession, arguments: Namespace) -> None:
    """Publish pending outbox payments to a topic as keyed JSON messages."""
    publish_outbox(
        spark.read.schema(schemas.OUTBOX).parquet(arguments.outbox),
        get_sink_topic(arguments),
    )


@_register_command(
    "ingest",
    _payments_topic_options,
    lake_options,
    _checkpoint_option,
    trigger_options,
    start_option,
    lateness_option(),
    option(
        "--keep",
        action="append",
        default=[],
        choices=GOLD_TABLES,
        help="a further Gold table",
    ),
)
def ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Stream a topic into Bronze, Quarantine, Silver, Gold and the snapshot."""
    lake = get_lake(spark, arguments)
    writer = LakeWriter(lake, SilverRules(arguments.lateness))
    job_args = get_source_topic(arguments), writer, arguments.checkpoint
    job_kwargs = {
        "start": arguments.start,
        "follow_ups": resolve_gold_tables(lake, arguments.keep),
    }
    if arguments.once:
        catch_up_lake(*job_args, **job_kwargs, wait=wait_for)
    else:
        wait_for(start_lake_job(*job_args, get_trigger(arguments), **job_kwargs))


@_register_command(
    "validate",
    _payments_topic_options,
    topic_options("sink", "the dead-letter topic"),
    _state_folder_option,
    option(
        "--group", default=DEFAULT_GROUP, help="consumer group (default: %(default)s)"
    ),
    trigger_options,
    start_option,
    option(
        "--resume-from",
        metavar="PATH",
        help="Parquet table of offset commits to take over",
    ),
)
def validate(spark: SparkSession, arguments: Namespace) -> None:
    """Validate a topic's messages and route rejects to a dead-letter topic."""
    validator = Validator(
        spark, get_sink_topic(arguments), arguments.folder, arguments.group
    )
    reader = spark.read.schema(schemas.OFFSET_COMMIT)
    commits_df = (
        reader.parquet(arguments.resume_from) if arguments.resume_from else None
    )
    wait_for(
        validator.start(
            get_source_topic(arguments),
            get_trigger(arguments),
            arguments.start,
            commits_df,
        )
    )
    _show_rows(validator.totals())


@_register_command("report", lake_options)
def report(spark: SparkSession, arguments: Namespace) -> None:
    """Print the standard reports, skipping any whose source layer is missing."""
    results = run_reports(get_lake(spark, arguments))
    for name, definition in REPORTS.items():
        if name in results:
            print(name)
            _show_rows(results[name])
        else:
            print(f"{name}: skipped, as the lake has no {definition.layer} yet\n")


@_register_command("batches", lake_options, _output_option)
def batches(spark: SparkSession, arguments: Namespace) -> None:
    """List per-batch write metrics for each layer, latest batch first."""
    lake = get_lake(spark, arguments)
    downstream_dfs = (
        layer.read() for layer in (lake.quarantine, lake.silver, lake.gold)
    )
    report_df = build_batch_report(lake.require("bronze"), *downstream_dfs)
    _write_or_show(report_df.orderBy("batch_id", ascending=False), arguments)


@_register_command(
    "summarize", _payments_topic_options, _state_folder_option, trigger_options
)
def summarize(spark: SparkSession, arguments: Namespace) -> None:
    """Deduplicate events and maintain customer totals, sessions, sliding revenue and closed windows."""
    folder = arguments.folder
    trigger = get_trigger(arguments)
    tables = [
        LiveSummary(spark, f"{folder}/{name}", summary_cls())
        for name, summary_cls in _SUMMARIES.items()
    ]
    window_aggregator = ClosedWindowAggregator(spark, f"{folder}/windows")
    query = EventDeduplicator(spark, folder).start(
        get_source_topic(arguments), *tables, window_aggregator, trigger=trigger
    )
    if arguments.once:
        wait_for(query)
    wait_for(query, window_aggregator.start(trigger))


@_register_command(
    "monitor", _payments_topic_options, _state_folder_option, trigger_options
)
def monitor(spark: SparkSession, arguments: Namespace) -> None:
    """Monitor a topic's reject rate, distinct customer count and corrections to rejected messages."""
    monitors = [
        monitor_cls(spark, f"{arguments.folder}/{name}")
        for name, monitor_cls in _MONITORS.items()
    ]
    wait_for(
        *[
            job.start(get_source_topic(arguments), get_trigger(arguments))
            for job in monitors
        ]
    )


@_register_command(
    "redrive",
    topic_options("source", "the dead-letter topic"),
    topic_options("sink", "the retry topic"),
    _state_folder_option,
)
def redrive(spark: SparkSession, arguments: Namespace) -> None:
    """Redrive dead-lettered events to a retry topic without duplicates."""
    redriver = DeadLetterRedriver(spark, get_sink_topic(arguments), arguments.folder)
    print(
        f"Sent {redriver.run(get_source_topic(arguments).read(spark)).count()} messages."
    )


@_register_command(
    "rebuild",
    _payments_topic_options,
    lake_options,
    _checkpoint_option,
    lateness_option(default=None),
    option(
        "--reset",
        action="store_true",
        help="replace a lake and checkpoint that are in use",
    ),
)
def rebuild(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild the lake from the entire topic in a single batch."""
    source = get_source_topic(arguments)
    writer = LakeWriter(get_lake(spark, arguments))
    rebuild_lake(
        source, writer, arguments.checkpoint, arguments.reset, arguments.lateness
    )


@_register_command("replay", lake_options, lateness_option())
def replay(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild Silver, Gold and the snapshot from Bronze without reading the topic."""
    lake = get_lake(spark, arguments)
    maintenance.replay_bronze(lake, SilverRules(arguments.lateness))
    refresh_gold_tables(lake)


@_register_command(
    "compact-silver",
    lake_options,
    path_option("--output", "a new folder for the layer"),
)
def compact_silver(spark: SparkSession, arguments: Namespace) -> None:
    """Write a compacted copy of Silver, deduplicated by message."""
    maintenance.compact_silver(
        get_lake(spark, arguments).require("silver"), arguments.output
    )


@_register_command(
    "merge-files",
    lake_options,
    option(
        "--date",
        action="append",
        required=True,
        metavar="YYYY-MM-DD",
        help="may be repeated",
    ),
)
def merge_files(spark: SparkSession, arguments: Namespace) -> None:
    """Compact the small files left by streaming writes in the given date partitions."""
    lake = get_lake(spark, arguments)
    lake.require("bronze")
    maintenance.compact_partitions(lake, arguments.date)


@_register_command("repair-gold", lake_options)
def repair_gold(spark: SparkSession, arguments: Namespace) -> None:
    """Reconcile Gold against Silver and repair mismatches."""
    lake = get_lake(spark, arguments)
    for gold_copy in lake.copies("gold"):
        repairs_df = maintenance.repair_gold(lake.require("silver"), gold_copy)
        print(f"Repaired {repairs_df.count()} cells of {gold_copy.path}.")
    refresh_gold_tables(lake)


@_register_command("roll-up", lake_options)
def roll_up(spark: SparkSession, arguments: Namespace) -> None:
    """Refresh the hourly and daily rollup tables, gold/by_hour and gold/by_day."""
    lake = get_lake(spark, arguments)
    maintenance.write_rollups(
        deduplicate_gold(lake.require("gold")), f"{lake.root}/gold"
    )


@_register_command("recover-late", lake_options, lateness_option())
def recover_late(spark: SparkSession, arguments: Namespace) -> None:
    """Backfill Silver and Gold with Bronze payments that were dropped only for arriving late."""
    if arguments.lateness is None:
        raise SystemExit("Without a lateness bound no payment is late.")
    lake = get_lake(spark, arguments)
    valid_df = maintenance.read_valid_bronze_events(lake)
    recovered_df = recovery.backfill_late_events(
        valid_df, lake, lateness=arguments.lateness
    )
    refresh_gold_tables(lake)
    print(f"Recovered {recovered_df.count()} payments.")


@_register_command(
    "recover-quarantine", lake_options, path_option("--output", "a new folder")
)
def recover_quarantine(spark: SparkSession, arguments: Namespace) -> None:
    """Split Quarantine into recoverable payments (numeric type errors only) and remaining rejects."""
    lake = get_lake(spark, arguments)
    quarantine_df = lake.require("quarantine")
    recovered_layer = recovery.recover_quarantine(
        quarantine_df, lake.silver.read(), arguments.output
    )
    print(f"Recovered {recovered_layer.read().count()} payments.")


@_register_command(
    "backfill-letters", lake_options, topic_options("sink", "the dead-letter topic")
)
def send_missing_letters(spark: SparkSession, arguments: Namespace) -> None:
    """Validate Bronze and backfill any rejects missing from the dead-letter topic."""
    bronze_df = get_lake(spark, arguments).require("bronze")
    dead_letter_topic = get_sink_topic(arguments)
    print(
        f"Sent {backfill_dead_letters(bronze_df, dead_letter_topic.create(spark))} letters."
    )


@_register_command(
    "widen-silver",
    lake_options,
    option(
        "--field",
        action="append",
        required=True,
        type=AddedField.parse,
        metavar="NAME=PATH:TYPE",
        help="such as device_kind=device.kind:string; may be repeated",
    ),
)
def widen_silver(spark: SparkSession, arguments: Namespace) -> None:
    """Add payload fields to the Silver schema, populating both existing and future rows."""
    lake = get_lake(spark, arguments)
    maintenance.evolve_silver_schema(lake, arguments.field, lake.require("bronze"))


@_register_command(
    "erase",
    lake_options,
    path_option("--customers", "Parquet table with a customer_id"),
)
def erase(spark: SparkSession, arguments: Namespace) -> None:
    """Erase customers from all lake layers, including raw payloads. This cannot be undone."""
    lake = get_lake(spark, arguments)
    lake.require("bronze")
    customers_df = (
        spark.read.parquet(arguments.customers).select("customer_id").distinct()
    )
    report_df = erase_customers(lake, customers_df)
    refresh_gold_tables(lake)
    erase_from(FinalWindows(lake).table, customers_df)
    _show_rows(report_df.groupBy("layer").sum("rows_before", "rows_after"))


@_register_command(
    "run",
    option("plan", choices=all_plans(), metavar="PLAN", help="one of: %(choices)s"),
    path_option("--data", "a folder of exported tables"),
    _output_option,
)
def run_plan(spark: SparkSession, arguments: Namespace) -> None:
    """Run a predefined plan on a folder of exported tables."""
    _write_or_show(all_plans()[arguments.plan](spark, arguments.data), arguments)


def _write_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        Layer.create(arguments.output, df)
    else:
        _show_rows(df)


def _show_rows(df: DataFrame) -> None:
    df.show(_MAX_PRINTED_ROWS, truncate=False)
