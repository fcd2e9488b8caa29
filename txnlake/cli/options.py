"""Shared CLI option groups and helpers that build objects from the parsed arguments."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import SparkSession

from txnlake.operators.refine import ALLOWED_LATENESS
from txnlake.sources.lake import Lake
from txnlake.sources.topics import StartPosition, Topic, open_topic
from txnlake.streaming.runner import DEFAULT_TRIGGER, UNTIL_CAUGHT_UP, Trigger

# Adds options to a command's parser.
Options = Callable[[ArgumentParser], None]


def option(*flags: str, **kwargs) -> Options:
    """Define a single option. Takes the same arguments as ``add_argument``."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


def path_option(flag: str, help_text: str) -> Options:
    """Define a required option for a path on any file system that Spark can access."""
    return option(flag, required=True, metavar="PATH", help=help_text)


def settings_option(flag: str, help_text: str) -> Options:
    """Define a repeatable option that collects key-value pairs."""
    return option(
        flag,
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help=help_text,
    )


def topic_options(role: str, description: str) -> Options:
    """Define the address and connector options for the ``source`` or ``sink`` topic."""

    def add_options(parser: ArgumentParser) -> None:
        help_text = f"{description}: kafka://host:port/name, or a folder"
        parser.add_argument(f"--{role}", required=True, metavar="TOPIC", help=help_text)
        settings_option(f"--{role}-option", "passed to Spark's connector")(parser)

    return add_options


def lake_options(parser: ArgumentParser) -> None:
    """Add options for the lake path and the format and prefix of its catalog tables."""
    path_option("--lake", "the lake's folder")(parser)
    parser.add_argument(
        "--table-format", default="parquet", help="of the table copies, e.g. delta"
    )
    parser.add_argument(
        "--table-prefix", help="put before table names, e.g. 'payments.'"
    )


def lateness_option(default: timedelta | None = ALLOWED_LATENESS) -> Options:
    """Define the option for allowed lateness."""
    default_label = "off" if default is None else f"{default / timedelta(minutes=1):g}"
    return option(
        "--lateness",
        type=_parse_minutes_or_off,
        default=default,
        metavar="MINUTES",
        help=f"drop events this far behind their batch's newest, or 'off' (default: {default_label})",
    )


def trigger_options(parser: ArgumentParser) -> None:
    """Add the mutually exclusive streaming trigger options."""
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--trigger-seconds",
        type=float,
        default=DEFAULT_TRIGGER.total_seconds(),
        metavar="SECONDS",
        help="time between deliveries (default: %(default)g)",
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="work off what is there, then stop"
    )


def start_option(parser: ArgumentParser) -> None:
    """Add the option for the starting position of a stream with no checkpoint."""
    parser.add_argument(
        "--start",
        choices=[start.value for start in StartPosition],
        default=StartPosition.LATEST.value,
        help="where to begin if there is no checkpoint yet (default: %(default)s)",
    )


def get_source_topic(args: Namespace) -> Topic:
    """Return the topic to read from."""
    return open_topic(args.source, dict(args.source_option))


def get_sink_topic(args: Namespace) -> Topic:
    """Return the topic to publish to."""
    return open_topic(args.sink, dict(args.sink_option))


def get_lake(spark: SparkSession, args: Namespace) -> Lake:
    """Return the configured lake, which may not exist yet."""
    return Lake(spark, args.lake, args.table_format, args.table_prefix)


def get_trigger(args: Namespace) -> Trigger:
    """Return the trigger selected by ``--once`` or ``--trigger-seconds``."""
    return UNTIL_CAUGHT_UP if args.once else timedelta(seconds=args.trigger_seconds)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _parse_minutes_or_off(text: str) -> timedelta | None:
    if text == "off":
        return None
    if not text.isdigit():
        raise ArgumentTypeError(f"expected a number of minutes or 'off', got {text!r}")
    return timedelta(minutes=int(text))
