"""Subcommands for the built-in queries and the robot classifier."""

from argparse import Namespace

from pyspark.sql import SparkSession

from hitmill.cli.common import CSV, SOURCE, Commands, option, show_and_export
from hitmill.models import robots
from hitmill.operators import parse
from hitmill.queries import dataset_queries
from hitmill.sources import dataset, text

commands = Commands()

QUERIES = dataset_queries()


@commands.add("archive", SOURCE, option("data_dir", help="the dataset folder to start"))
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive log files as a dataset of numbered lines for the query command."""
    dataset.archive_landed_files(spark, args.source, args.data_dir)


@commands.add(
    "query",
    option(
        "name",
        choices=QUERIES,
        metavar="name",
        help=f"one of {', '.join(sorted(QUERIES))}",
    ),
    option("data_dir", help="a dataset folder"),
    CSV,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a dataset directory."""
    show_and_export(QUERIES[args.name](spark, args.data_dir), args)


@commands.add(
    "robots",
    SOURCE,
    option("model", help="the saved model's folder"),
    option(
        "--train", metavar="LABELS", help="first fit the model to this Parquet table"
    ),
    CSV,
)
def _robots(spark: SparkSession, args: Namespace) -> None:
    """Score how likely each host is to be a robot."""
    records = parse.enrich_logs(text.scan_log_lines_lenient(spark, args.source))
    if args.train:
        labels = spark.read.parquet(args.train)
        scores = robots.train_robot_classifier(records, labels, args.model).scores
    else:
        scores = robots.score_hosts(records, args.model)
    show_and_export(scores, args)
