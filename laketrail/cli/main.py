"""Parses the command line, starts a session and runs the chosen command."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from laketrail.cli import ingesting, models, reporting, reviews, streams, upkeep
from laketrail.cli.options import get_object_store_config, get_store_options_error
from laketrail.session import build_session
from laketrail.sources.mapping_csv import MappingError


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(
        prog="laketrail", description="Access-audit analytics for data lakes."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (ingesting, reporting, reviews, upkeep, models, streams):
        module.register(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 0, or 1 for a mapping that cannot be used."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if problem := get_store_options_error(args):
        parser.error(problem)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("laketrail").setLevel(logging.INFO)
    try:
        args.run(
            build_session(f"laketrail-{args.command}", get_object_store_config(args)),
            args,
        )
    except MappingError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
