"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import logging
import sys
from collections.abc import Sequence

from tidemart.cli.commands import COMMANDS
from tidemart.cli.options import Arguments, add_options
from tidemart.session import build_object_store_settings, get_spark_session
from tidemart.sources.workspace import temporary_folders

logger = logging.getLogger("tidemart")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(prog="tidemart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in COMMANDS.items():
        add_options(
            subparsers.add_parser(name, help=job.__doc__, description=job.__doc__),
            options,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then clean up its intermediate tables."""
    args = build_parser().parse_args(argv, namespace=Arguments())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    job, _ = COMMANDS[args.command]
    try:
        settings = build_object_store_settings(
            args.s3_endpoint, args.access_key, args.secret_key
        )
        args.spark = get_spark_session(f"tidemart {args.command}", settings)
        with temporary_folders():
            job(args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        sys.exit(f"tidemart {args.command}: {error}")
    logger.info("finished %s", args.command)
