"""CLI command for running a named report or model on a data directory."""

import importlib
import inspect
import pkgutil
from argparse import Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskledger import models, plans
from riskledger.cli.options import (
    Subparsers,
    add_command,
    add_rule_options,
    rules_from_args,
)
from riskledger.rules import REPORTING_RULES


def find_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the public plan and model functions taking ``(spark, data_dir)``, keyed by name."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, models)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report over the stored tables, and write it or show its first rows."""
    function = find_reports()[args.name]
    parameters = inspect.signature(function).parameters
    settings = {
        "rules": rules_from_args(args),
        "seed": args.seed,
        "model_dir": args.model_dir,
    }
    kwargs = {name: value for name, value in settings.items() if name in parameters}
    result = function(spark, args.data_dir, **kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def add_commands(subparsers: Subparsers) -> None:
    reports = find_reports()
    command = add_command(subparsers, "report", report)
    command.formatter_class = RawDescriptionHelpFormatter
    command.epilog = "reports:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(function)}"
        for name, function in sorted(reports.items())
    )
    command.add_argument(
        "name", choices=sorted(reports), metavar="name", help="see below"
    )
    command.add_argument("data_dir", help="folder of the stored tables")
    command.add_argument("--output", help="new Parquet folder for all rows")
    command.add_argument(
        "--seed", type=int, default=0, help="for whatever is drawn at random"
    )
    command.add_argument(
        "--model-dir", help="new folder in which to keep a fitted model"
    )
    add_rule_options(command, defaults=REPORTING_RULES)
