"""Command-line argument parsing and subcommand dispatch."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from txnlake.cli.commands import COMMANDS
from txnlake.cli.options import settings_option
from txnlake.session import TABLE_FORMAT_SETTINGS, build_session


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = ArgumentParser(
        prog="txnlake", description="Run the jobs of a payments lakehouse."
    )
    parser.add_argument("--master", help="Spark master; default: the launcher's")
    settings_option("--conf", "a Spark setting")(parser)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for add_options in command.options:
            add_options(subparser)
    return parser


def build_session_config(arguments: Namespace) -> dict[str, str]:
    """Return the Spark config required by the table format, with ``--conf`` overrides applied."""
    format_config = TABLE_FORMAT_SETTINGS.get(
        getattr(arguments, "table_format", None), {}
    )
    return format_config | dict(arguments.conf)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Missing or conflicting paths exit with a message instead of a traceback."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("txnlake").setLevel(logging.INFO)
    config = build_session_config(arguments)
    spark = build_session(f"txnlake {arguments.command}", arguments.master, config)
    try:
        COMMANDS[arguments.command].run(spark, arguments)
    except (FileNotFoundError, FileExistsError) as error:
        raise SystemExit(str(error)) from error
