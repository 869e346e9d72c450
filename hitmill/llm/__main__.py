"""`python -m hitmill.llm QUERY DATA_DIR OUTPUT`: run a corpus query and write it as Parquet."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from hitmill import workspace
from hitmill.llm import queries
from hitmill.session import build_session

QUERIES = (
    queries.page_texts,
    queries.document_languages,
    queries.copy_groups,
    queries.near_copy_groups,
    queries.benchmark_leaks,
    queries.toxicity_scores,
    queries.document_licenses,
    queries.token_counts,
    queries.packing_manifest,
    queries.shard_manifest,
)


def build_parser() -> ArgumentParser:
    """Build an argument parser with one subcommand per query."""
    parser = ArgumentParser(
        prog="hitmill.llm", description="Training data on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="a corpus folder")
        subparser.add_argument("output", help="a folder that does not exist yet")
    return parser


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the selected query and write its result as Parquet."""
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    arguments = build_parser().parse_args()
    with build_session() as session:
        try:
            run(session, arguments)
        finally:
            workspace.cleanup_workspace(session)
