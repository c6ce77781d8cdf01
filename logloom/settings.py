"""Defaults shared by all jobs, and text report settings."""

from dataclasses import dataclass

# The standard logging profile: log levels, expected percentage of records per level, report
# interval, marker pattern, logger name width and retention period in days.
LEVELS = ("ERROR", "WARN", "INFO", "DEBUG")
LEVEL_MIX_PCT = {"ERROR": 1, "WARN": 19, "INFO": 70, "DEBUG": 10}
INTERVAL_S = 3
MARKER_PATTERN = "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"
LOGGER_WIDTH = 36
RETENTION_DAYS = 100

ERROR, WARN, INFO, DEBUG = LEVELS


def check_interval(interval: int) -> None:
    """Raise ValueError unless ``interval`` is a valid bucket width in seconds."""
    if interval < 1:
        raise ValueError(f"interval must be at least 1 second, got {interval}")


@dataclass(frozen=True)
class ReportSettings:
    """Parsing and aggregation settings for the text reports.

    Attributes:
        interval: Width of a time-of-day bucket in seconds.
        levels: Log levels to count.
        error_level: Log level used to rank intervals.
        pattern: Java regular expression whose longest match is reported.
        strict: Fail on a line with a counted level but no timestamp, instead of quarantining it.
    """

    interval: int = INTERVAL_S
    levels: tuple[str, ...] = LEVELS
    error_level: str = ERROR
    pattern: str = MARKER_PATTERN
    strict: bool = False

    def __post_init__(self) -> None:
        check_interval(self.interval)
        if not self.levels:
            raise ValueError("at least one level word is needed")
        for level in (*self.levels, self.error_level):
            if level.split() != [level]:
                raise ValueError(f"a level must be a single word, got {level!r}")


DEFAULT_SETTINGS = ReportSettings()
