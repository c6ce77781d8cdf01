"""Helpers for declaring CLI commands and their options."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

Option = tuple[str, dict[str, Any]]


@dataclass(frozen=True)
class Command:
    """A CLI command whose handler takes a SparkSession and keyword arguments.

    The handler's name and docstring provide the command name and help text.
    """

    run: Callable[..., None]
    arguments: tuple[str | Option, ...]

    @property
    def name(self) -> str:
        """The subcommand name used on the command line."""
        return self.run.__name__.strip("_").replace("_", "-")

    def configure(self, parser: argparse.ArgumentParser) -> None:
        """Add the arguments to ``parser``. Omitted options use the handler's defaults."""
        for argument in self.arguments:
            flag, kwargs = (argument, {}) if isinstance(argument, str) else argument
            parser.add_argument(flag, default=argparse.SUPPRESS, **kwargs)


def command(*arguments: str | Option) -> Callable[[Callable[..., None]], Command]:
    """Declare a function as a command with the given path arguments and ``option`` definitions."""
    return lambda handler: Command(handler, arguments)


def option(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define an argument with help text. ``kwargs`` are forwarded to ``add_argument``."""
    return flag, {"help": help_text, **kwargs}


def words(text: str) -> tuple[str, ...]:
    """Split a comma-separated option value."""
    return tuple(text.split(","))


LEVELS_OPTION = option("--levels", "the words to count, between commas", type=words)
ERROR_LEVEL_OPTION = option("--error-level", "the word to rank intervals by")
INTERVAL_OPTION = option("--interval", "width in seconds", type=int)
