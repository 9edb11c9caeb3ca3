"""Run any entry point from the command line or a scheduler. Its parameters become options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, time
from typing import get_args

from pyspark.sql import DataFrame

from dawncast.plans import (
    datasets,
    flows,
    forecasts,
    issued,
    members,
    prices,
    releases,
    scoring,
    signals,
    streams,
    training,
)
from dawncast.session import build_session

_DIRECTORY_HELP = {
    "data_dir": "the folder that holds the raw tables",
    "model_dir": "the folder that holds the versions of the models",
    "source_dir": "the folder with the models to publish",
}


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of :mod:`dawncast.plans`, keyed by name."""
    modules = (
        prices,
        flows,
        datasets,
        signals,
        training,
        scoring,
        members,
        forecasts,
        issued,
        streams,
        releases,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    flag = "--" + parameter.name.replace("_", "-")
    converter = arg_type.fromisoformat if arg_type in (date, time) else arg_type
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, help=_DIRECTORY_HELP[parameter.name])
    elif parameter.name == "output_dir":
        # Required because a scheduled job could not resume from a scratch directory, and its log would be hard to find.
        subparser.add_argument(
            flag, required=True, help="the folder for the tables that this job stores"
        )
    else:
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if arg_type is bool
            else {"type": converter}
        )
        subparser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **kwargs
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one entry point and show or write its result."""
    parser = argparse.ArgumentParser(prog="dawncast", description=__doc__)
    parser.add_argument(
        "--master",
        help="the Spark master, such as local[*]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="ENTRY_POINT")
    for name, function in get_entry_points().items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(function=function)
        subparser.add_argument(
            "--result",
            help="a new folder to write the result to as Parquet, instead of showing it",
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter)

    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    function = options.pop("function")
    result_path = options.pop("result")
    spark = build_session(options.pop("master"))
    result = function(spark, **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=False)
