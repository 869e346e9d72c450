"""Shared CLI helpers for subcommand registration, common options and result output."""

from argparse import Namespace
from collections.abc import Callable, Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hitmill.sources.csv import export_report_csv
from hitmill.workspace import checkpoint_result

Handler = Callable[[SparkSession, Namespace], None]
Option = tuple[str, dict[str, Any]]
Command = tuple[str, Handler, Sequence[Option]]


class Commands:
    """A registry of subcommands. Each handler's docstring is used as its help text."""

    def __init__(self) -> None:
        self._commands: list[Command] = []

    def __iter__(self) -> Iterator[Command]:
        return iter(self._commands)

    def add(self, name: str, *options: Option) -> Callable[[Handler], Handler]:
        """Return a decorator that registers a handler for the subcommand `name`."""

        def register(handler: Handler) -> Handler:
            self._commands.append((name, handler, options))
            return handler

        return register


def option(flag: str, **kwargs: Any) -> Option:
    """Define a subcommand argument using the parameters of `ArgumentParser.add_argument`."""
    return flag, kwargs


SOURCE = option("source", help="a log file, a folder of them, or a glob pattern")
NEW_FOLDER = option("output", help="a folder that does not exist yet")
CSV = option(
    "--csv", metavar="FOLDER", help="also write a non-empty result to this new folder"
)
TABLE = option("table", help="the table's qualified name")
LOCATION = option(
    "--location", help="the table's folder, if the catalog does not know it yet"
)


def show(df: DataFrame, args: Namespace) -> None:
    """Print the first `args.show` rows of a DataFrame."""
    df.show(args.show, truncate=False)


def show_and_export(df: DataFrame, args: Namespace) -> None:
    """Print the first rows of a DataFrame, and export all rows as CSV if `--csv` is set."""
    if args.csv:
        df = checkpoint_result(df)
        export_report_csv(df, args.csv)
    show(df, args)
