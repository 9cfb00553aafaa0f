"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from contextlib import nullcontext

from gaugehouse.cli.commands import COMMANDS
from gaugehouse.cli.options import OPTIONS
from gaugehouse.session import build_session
from gaugehouse.sources.files import Folder
from gaugehouse.sources.lease import LeaseHeldError, exclusive


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command function and one option per parameter after ``spark``."""
    parser = argparse.ArgumentParser(prog="gaugehouse", description=__doc__)
    parser.add_argument("--lease", **OPTIONS["lease"])
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    lease_path = options.pop("lease")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gaugehouse").setLevel(logging.INFO)
    if "spark" not in inspect.signature(command).parameters:
        command()
        return
    spark = build_session()
    try:
        with exclusive(Folder(spark, lease_path)) if lease_path else nullcontext():
            command(spark, **options)
    except LeaseHeldError as error:
        raise SystemExit(str(error)) from None
