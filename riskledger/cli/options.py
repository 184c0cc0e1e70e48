"""Argument helpers shared by the CLI commands."""

from argparse import ArgumentParser, Namespace, _SubParsersAction
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import SparkSession

from riskledger.rules import RiskRules

Subparsers = _SubParsersAction
Handler = Callable[[SparkSession, Namespace], None]


def add_command(
    subparsers: Subparsers, name: str, run: Handler, **paths: str
) -> ArgumentParser:
    """Register a subcommand, using the handler's docstring as its help text.

    ``paths`` maps positional argument names to their help text.
    """
    command = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
    command.set_defaults(run=run)
    for arg_name, help_text in paths.items():
        command.add_argument(arg_name, help=help_text)
    return command


def add_rule_options(
    command: ArgumentParser, *names: str, defaults: RiskRules | None = None
) -> None:
    """Add an option for each named ``RiskRules`` field, or for all fields if none are given."""
    values = asdict(defaults or RiskRules())
    for name in names or values:
        option = "--" + name.replace("_", "-")
        command.add_argument(
            option,
            type=type(values[name]),
            default=values[name],
            help="default: %(default)s",
        )


def rules_from_args(args: Namespace) -> RiskRules:
    values = vars(args)
    return RiskRules(
        **{name: values[name] for name in asdict(RiskRules()) if name in values}
    )
