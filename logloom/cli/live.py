"""CLI commands for streaming jobs."""

import datetime as dt
from dataclasses import fields
from typing import Any

from pyspark.sql import SparkSession

from logloom.cli.command import (
    ERROR_LEVEL_OPTION,
    INTERVAL_OPTION,
    LEVELS_OPTION,
    command,
    option,
)
from logloom.settings import ReportSettings
from logloom.sources.tables import SCHEMAS
from logloom.streaming.escalations import LiveEscalations
from logloom.streaming.following import FileTailReports
from logloom.streaming.ingest import LiveIngest
from logloom.streaming.monitors import LiveErrorAlerts, LiveMinuteCounts
from logloom.streaming.reports import (
    LiveErrorBoard,
    LiveIntervalReport,
    LiveLevelTotals,
)
from logloom.streaming.silences import LiveHostGaps

LIVE_JOBS = {
    "intervals": LiveIntervalReport,
    "totals": LiveLevelTotals,
    "error-board": LiveErrorBoard,
    "ingest": LiveIngest,
    "minutes": LiveMinuteCounts,
    "alerts": LiveErrorAlerts,
    "silences": LiveHostGaps,
    "escalations": LiveEscalations,
}


def _parse_seconds(text: str) -> dt.timedelta:
    return dt.timedelta(seconds=float(text))


_FOLDER_OPTION = option("folder", "where checkpoints and results are kept")
_TRIGGER_INTERVAL_OPTION = option(
    "--every",
    "keep running, with this many seconds between batches",
    type=_parse_seconds,
)


@command(
    option("name", "the job", choices=LIVE_JOBS),
    option("inbox", "the folder in which files arrive"),
    _FOLDER_OPTION,
    INTERVAL_OPTION,
    LEVELS_OPTION,
    ERROR_LEVEL_OPTION,
    option("--hosts", "the log_hosts table, which 'minutes' needs"),
    option(
        "--max-delay",
        "seconds after which a shipped record is late",
        type=_parse_seconds,
    ),
    option(
        "--disorder",
        "seconds for which windows wait for overtaken files",
        type=_parse_seconds,
    ),
    option("--files-per-batch", "how much of a backlog one batch takes", type=int),
    option("--partitions", "the number of state partitions", type=int),
    _TRIGGER_INTERVAL_OPTION,
    option("--finish", "end the stream and close all windows", action="store_true"),
)
def live(
    spark: SparkSession,
    name: str,
    every: dt.timedelta | None = None,
    finish: bool = False,
    **given: Any,
) -> None:
    """Run a streaming job over incoming files."""
    if every and finish:
        raise ValueError("a job cannot both keep running and finish")
    if name == "minutes":
        if "hosts" not in given:
            raise ValueError("the job 'minutes' needs --hosts")
        given["hosts"] = spark.read.parquet(given["hosts"])
    if setting_names := given.keys() & _field_names(ReportSettings):
        given["settings"] = ReportSettings(
            **{setting: given.pop(setting) for setting in setting_names}
        )
    if unsupported_options := given.keys() - _field_names(LIVE_JOBS[name]):
        raise ValueError(
            f"the job {name!r} takes no {', '.join(sorted(unsupported_options))}"
        )
    job = LIVE_JOBS[name](spark, **given)
    if finish:
        job.finish()
    else:
        job.run(every)


@command(
    "logs",
    _FOLDER_OPTION,
    INTERVAL_OPTION,
    LEVELS_OPTION,
    ERROR_LEVEL_OPTION,
    _TRIGGER_INTERVAL_OPTION,
)
def follow(
    spark: SparkSession,
    logs: str,
    folder: str,
    every: dt.timedelta | None = None,
    **given: Any,
) -> None:
    """Tail log files and keep the interval report and error ranking up to date."""
    settings = ReportSettings(**given)
    row = (0, "command line", settings.interval, list(settings.levels), None)
    settings_df = spark.createDataFrame([row], SCHEMAS["report_settings"])
    FileTailReports(spark, logs, folder, settings_df, settings.error_level).run(every)


def _field_names(dataclass_type: type) -> set[str]:
    return {field.name for field in fields(dataclass_type)}
