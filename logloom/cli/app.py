"""Argument parsing and command dispatch."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from logloom.cli import live, reports, tables
from logloom.cli.command import Command
from logloom.session import build_session

_log = logging.getLogger(__name__)

COMMANDS = {
    value.name: value
    for module in (reports, tables, live)
    for value in vars(module).values()
    if isinstance(value, Command)
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = vars(_build_parser().parse_args(argv))
    name = arguments.pop("command")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("logloom").setLevel(logging.INFO)
    existing_session = SparkSession.getActiveSession()
    spark = existing_session or build_session()
    try:
        COMMANDS[name].run(spark, **arguments)
    except ValueError as error:
        _log.error("%s: %s", name, error)
        return 1
    except Exception:
        _log.exception("%s failed", name)
        return 1
    finally:
        if not existing_session:
            spark.stop()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logloom", description="Log analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        help_text = command.run.__doc__
        command.configure(
            subparsers.add_parser(name, help=help_text, description=help_text)
        )
    return parser
