"""Run the reporting jobs from a shell or a scheduler."""

import argparse
import logging
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import SparkSession

from wearmart.cli import analysis, erasure, intake, mart, reports, streams
from wearmart.cli.commands import Run
from wearmart.plans.attempts import exclusive_run
from wearmart.scratch import scratch_scope
from wearmart.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(prog="wearmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (mart, intake, erasure, reports, streams, analysis):
        for command in module.commands:
            subparser = subparsers.add_parser(
                command.name,
                help=command.purpose,
                description=command.purpose,
                formatter_class=argparse.RawTextHelpFormatter,
            )
            subparser.set_defaults(command=command)
            for option in command.options:
                subparser.add_argument(option.flag, **option.settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and clean up its scratch files."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wearmart").setLevel(logging.INFO)
    run = Run(SparkSession.getActiveSession() or build_session(), options)
    write_lock = (
        exclusive_run(run.warehouse) if options.command.is_exclusive else nullcontext()
    )
    with scratch_scope(run.spark), write_lock:
        options.command.action(run)
