"""Runs the heart-rhythm monitoring jobs and queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pulseweave.catalog import discover_queries, get_query_description
from pulseweave.cli import batches, streams
from pulseweave.cli.options import name_and_value
from pulseweave.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog="pulseweave", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=name_and_value,
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, (action, options) in (streams.COMMANDS | batches.COMMANDS).items():
        description = inspect.getdoc(action)
        subcommand = subcommands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subcommand.set_defaults(action=action)
        for flag, settings in options:
            subcommand.add_argument(flag, **settings)
    subcommands.add_parser("list", help="List the queries with their purposes.")
    return parser


def run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a parsed command in the given Spark session and return its exit status."""
    return arguments.action(spark, arguments) or 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session and return its exit status."""
    arguments = build_parser().parse_args(argv)
    if arguments.command == "list":
        print(
            *(
                f"{name}: {get_query_description(query)}"
                for name, query in sorted(discover_queries().items())
            ),
            sep="\n",
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pulseweave").setLevel(logging.INFO)
    with build_session(
        f"pulseweave-{arguments.command}", arguments.master, dict(arguments.conf)
    ) as spark:
        return run(spark, arguments)
