"""Command-line interface. Cluster settings come from the Spark configuration or ``--conf``."""

import argparse
import logging
import shlex
from collections.abc import Sequence
from functools import partial

from starmart.cli.arguments import ARGUMENTS, KEY_VALUE_ARG
from starmart.cli.commands import COMMANDS
from starmart.layers.audit import utc_now
from starmart.queries.catalog import named_queries
from starmart.runtime import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart",
        description="A sales warehouse on Spark.",
        epilog="@FILE stands for the arguments in that file, such as an environment's options.",
        fromfile_prefix_chars="@",
    )
    parser.convert_arg_line_to_args = partial(shlex.split, comments=True)
    parser.add_argument("--conf", **KEY_VALUE_ARG, help="a Spark setting")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (action, arg_names) in COMMANDS.items():
        summary = action.__doc__
        # Disable abbreviations, or a command without --sales would parse it as --sales-rule.
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, allow_abbrev=False
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
        subparser.set_defaults(action=action, run_time=utc_now())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {query.__doc__}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    result = args.action(build_session(dict(args.conf)), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(50, truncate=False)
