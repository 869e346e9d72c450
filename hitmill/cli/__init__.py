"""The `hitmill` CLI. Each subcommand runs one job and exits with code 0 only on success."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hitmill import workspace
from hitmill.cli import analysis, files, streams, tables
from hitmill.session import build_session

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("hitmill").setLevel(logging.INFO)
    with build_session(args.master, dict(args.conf)) as spark:
        try:
            return run(spark, args)
        finally:
            workspace.cleanup_workspace(spark)


def run(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed subcommand, log whether it succeeded, and return the exit status."""
    try:
        args.handler(spark, args)
    except Exception as error:
        log.error("%s failed: %s", args.command, error, exc_info=args.traceback)
        return 1
    log.info("%s succeeded", args.command)
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser for the global options and all subcommands."""
    parser = ArgumentParser(
        prog="hitmill", description="Access-log analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf", action="append", default=[], type=setting, metavar="KEY=VALUE"
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="result rows to print"
    )
    parser.add_argument(
        "--traceback", action="store_true", help="print where a failure arose"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for group in (files, tables, streams, analysis):
        for name, handler, options in group.commands:
            help_text = handler.__doc__
            subparser = subparsers.add_parser(
                name, help=help_text, description=help_text
            )
            subparser.set_defaults(handler=handler)
            for flag, kwargs in options:
                subparser.add_argument(flag, **kwargs)
    return parser


def setting(text: str) -> tuple[str, str]:
    """Parse a Spark config entry of the form `key=value`."""
    key, value = text.split("=", 1)
    return key, value
