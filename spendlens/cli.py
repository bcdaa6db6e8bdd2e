"""CLI that exposes each job in ``spendlens.queries``, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from spendlens.functions.dates import Period, Periods
from spendlens.functions.rules import Condition
from spendlens.queries import (
    audit,
    customers,
    dropoff,
    filters,
    learned,
    panel,
    reconcile,
    streams,
    wording,
)
from spendlens.session import build_session
from spendlens.sources.workspace import Workspace

_JOB_MODULES = (
    audit,
    filters,
    reconcile,
    dropoff,
    customers,
    panel,
    wording,
    streams,
    learned,
)


def jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser("spendlens", description="Run one Spark job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs(modules).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=docstring)
        command.add_argument(
            "--data", required=True, help="input folder, or catalog:<namespace>"
        )
        command.add_argument(
            "--output", help="new folder for the result; else some rows are shown"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        if "workspace" in inspect.signature(job).parameters:
            command.add_argument(
                "--workspace", help="folder for saved tables, reports and models"
            )
            command.add_argument(
                "--namespace", default=Workspace.namespace, help="their namespace"
            )
            command.add_argument(
                "--table-format", default=Workspace.table_format, help="e.g. orc"
            )
        for parameter in _get_job_parameters(job):
            flag = "--" + parameter.name.replace("_", "-")
            help_text = f"default: {parameter.default}".replace("%", "%%")
            argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
            command.add_argument(
                flag, default=parameter.default, help=help_text, **argparse_kwargs
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the job selected by ``argv`` and write or show its result."""
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("spendlens").setLevel(logging.INFO)
    spark = build_session(args.master)
    job = jobs(modules)[args.job]
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    if getattr(args, "workspace", None):
        location = args.workspace, args.namespace
        options["workspace"] = Workspace(spark, *location, args.table_format)
    elif "workspace" in args:
        options["workspace"] = Workspace.scratch(spark, args.table_format)
    result = job(spark, args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def period(text: str) -> Period:
    """Parse a period from ``start..end``."""
    start, end = text.split("..")
    return Period(start, end)


def periods(text: str) -> Periods:
    """Parse the good and bad periods from ``start..end,start..end``."""
    good, bad = text.split(",")
    return Periods(period(good), period(bad))


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    common_params = ("spark", "data_dir", "workspace")
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.name not in common_params
    ]


# Keyword arguments for ``add_argument``, keyed by the job parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "*"},
    Sequence[str] | None: {"nargs": "*"},
    Sequence[int]: {"nargs": "*", "type": int},
    Sequence[int] | None: {"nargs": "*", "type": int},
    Condition: {"metavar": "SQL"},
    Period: {"type": period, "metavar": "START..END"},
    Periods: {"type": periods, "metavar": "GOOD_START..GOOD_END,BAD_START..BAD_END"},
}
