"""Unpivot wide gene expression matrices into a long-format table, then maintain and analyse it.

The endpoint and credentials for s3a:// paths are read from AWS_ENDPOINT_URL, AWS_ACCESS_KEY_ID,
AWS_SECRET_ACCESS_KEY and AWS_SESSION_TOKEN, falling back to the cluster configuration.
"""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import SparkSession

from genemelt import commands
from genemelt.operators.cohorts import Bounds
from genemelt.plans import (
    associations,
    cohorts,
    feeds,
    ingest,
    inspection,
    learning,
    lookups,
    normalization,
    summaries,
    upkeep,
)
from genemelt.session import ObjectStore, build_session, session_settings


def _collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


COMMANDS = _collect_public_functions(commands)
JOBS = _collect_public_functions(
    ingest,
    inspection,
    lookups,
    upkeep,
    feeds,
    cohorts,
    summaries,
    normalization,
    associations,
    learning,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Start a Spark session, run the command given in ``argv``, and stop the session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("genemelt").setLevel(logging.INFO)

    needs_delta = args.delta or getattr(args, "table_format", None) == "delta"
    settings = session_settings(ObjectStore.from_environment(os.environ), needs_delta)
    settings |= {"spark.log.level": "ERROR"} | dict(args.conf)
    app_name = f"genemelt {args.function.__name__}"
    with build_session(app_name, settings, args.master, args.remote) as spark:
        run(spark, args)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the selected command or job, and show or save any DataFrame it returns."""
    kwargs = {
        param.name: getattr(args, param.name)
        for param in _get_cli_parameters(args.function)
    }
    result = args.function(spark, **kwargs)
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def build_parser() -> ArgumentParser:
    """Build the parser, with ``COMMANDS`` as subcommands and ``JOBS`` nested under ``job``."""
    parser = ArgumentParser("genemelt", description=__doc__)
    cluster_group = parser.add_mutually_exclusive_group()
    cluster_group.add_argument(
        "--master", help="a Spark master, such as local[8] or spark://host:7077"
    )
    cluster_group.add_argument(
        "--remote", help="a Spark Connect server, such as sc://host:15002"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    parser.add_argument(
        "--delta", action="store_true", help="let the session read Delta tables"
    )
    parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )

    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in COMMANDS.values():
        _add_subcommand(subparsers.add_parser, function)
    job_parser = subparsers.add_parser(
        "job", help="Run one of the ready-made jobs on a dataset folder."
    )
    job_subparsers = job_parser.add_subparsers(required=True, metavar="JOB")
    for function in JOBS.values():
        _add_subcommand(job_subparsers.add_parser, function)
    return parser


def _add_subcommand(
    add_parser: Callable[..., ArgumentParser], function: Callable
) -> None:
    """Register a subcommand. Parameters with defaults become options; the rest are positional."""
    description = inspect.getdoc(function)
    parser = add_parser(
        function.__name__, help=description.split("\n")[0], description=description
    )
    parser.set_defaults(function=function)
    for param in _get_cli_parameters(function):
        converter, metavar = _ARGUMENT_PARSERS.get(param.annotation, (str, None))
        if param.default is param.empty:
            parser.add_argument(param.name, type=converter)
        else:
            flag = "--" + param.name.replace("_", "-")
            default = param.default
            help_text = None if default is None else "default: %(default)s"
            parser.add_argument(
                flag, type=converter, metavar=metavar, default=default, help=help_text
            )


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the function's parameters, excluding the leading Spark session."""
    return list(inspect.signature(function).parameters.values())[1:]


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _conditions(text: str) -> dict[str, Bounds]:
    conditions = {}
    for gene, bounds in map(_setting, text.split(",")):
        lower, upper = bounds.split(":")
        conditions[gene] = Bounds(float(lower or "-inf"), float(upper or "inf"))
    return conditions


# Maps type annotations to an argparse converter and metavar. Other types are parsed as strings.
_ARGUMENT_PARSERS = {
    int: (int, "N"),
    int | None: (int, "N"),
    float: (float, "X"),
    Sequence[str]: (lambda text: text.split(","), "NAME,..."),
    Mapping[str, Bounds]: (_conditions, "GENE=AT_LEAST:BELOW,..."),
}
