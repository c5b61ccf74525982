"""Data quality, drift monitoring, model operations and event analytics on Apache Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from types import ModuleType, UnionType
from typing import Any, get_args, get_origin

from slicewise import commands
from slicewise.reports import get_available_reports, get_public_functions
from slicewise.session import build_session


def _argument_options(annotation: Any) -> dict[str, Any]:
    if isinstance(annotation, UnionType):
        return _argument_options(get_args(annotation)[0])
    if get_origin(annotation) is list:
        return {"nargs": "+"}
    return {"action": "store_true"} if annotation is bool else {"type": annotation}


def command_parser(
    module: ModuleType,
    program: str,
    description: str,
    epilogs: Mapping[str, str] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public function in ``module``; keyword-only parameters become options."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in get_public_functions(module).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=(epilogs or {}).get(name),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command, eval_str=True).parameters.values()
        for parameter in parameters:
            options = _argument_options(parameter.annotation)
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **options,
                )
            else:
                subparser.add_argument(parameter.name, **options)
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the ``slicewise`` CLI."""
    report_lines = (
        f"  {name}: {report.__doc__}"
        for name, report in get_available_reports().items()
    )
    return command_parser(
        commands,
        "slicewise",
        __doc__,
        {"report": "\n".join(["reports:", *report_lines])},
    )


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run a command and show the first rows of its result, if any."""
    args = vars((parser or build_parser()).parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("slicewise").setLevel(logging.INFO)
    if (result := args.pop("command")(build_session(), **args)) is not None:
        result.show(50, truncate=200)


if __name__ == "__main__":
    main()
