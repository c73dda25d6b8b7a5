"""Command-line interface with one subcommand per job. Locations are paths or URIs on any Hadoop file system."""

import argparse
import logging
from collections.abc import Sequence

from tillvoice.cli import batch, streams
from tillvoice.cli.arguments import ARGUMENTS
from tillvoice.plans.catalog import discover_queries
from tillvoice.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each subcommand's name and help text from its function."""
    parser = argparse.ArgumentParser(prog="tillvoice", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in (batch.COMMANDS | streams.COMMANDS).items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, query in discover_queries().items():
            print(f"{name:32}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tillvoice").setLevel(logging.INFO)
    return args.command(build_session(), args) or 0
