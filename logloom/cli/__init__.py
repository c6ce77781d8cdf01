"""Command-line interface. Exits with status 1 on the first failure."""

from logloom.cli.app import main

__all__ = ["main"]
