"""Command-line entry point for the library's jobs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wireloom.cli import batch, live, training
from wireloom.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="wireloom", description="Network log analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for command in (*live.COMMANDS, *batch.COMMANDS, *training.COMMANDS):
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        for option in command.options:
            subparser.add_argument(option.flag, **option.settings)
        subparser.set_defaults(run=command.run)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected job, creating a Spark session if none is given."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args.run(spark or build_session(f"wireloom {args.job}"), args)
