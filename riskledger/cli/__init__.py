"""Command-line interface with one subcommand per job."""

import argparse
import logging
import time
from collections.abc import Sequence

from riskledger.cli import batch, reports, streams
from riskledger.session import build_session

logger = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskledger",
        description="Insurance claims analytics and word statistics on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (batch, streams, reports):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskledger").setLevel(logging.INFO)
    start_time = time.monotonic()
    args.run(build_session(f"riskledger {args.command}"), args)
    logger.info("%s took %.1f seconds", args.command, time.monotonic() - start_time)
