"""Ingestion jobs that parse, validate, repair and merge raw log lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from logloom.functions.clock import VALID_TIME_PATTERN, file_date
from logloom.functions.layout import FIELDS
from logloom.functions.patterns import check_pattern
from logloom.operators.audits import find_invalid_time_lines, time_validity_by_file
from logloom.operators.file_order import merge_in_time_order
from logloom.operators.ordering import SortedRows, sort_for_write
from logloom.operators.parsing import parse_lines
from logloom.operators.repair import SET_ASIDE, repair_timestamps
from logloom.sources.tables import LINE_KEY
from logloom.storage.paths import check_paths_disjoint
from logloom.storage.tables import store_table
from logloom.storage.text import write_lines
from logloom.storage.workspace import checkpoint


def parse_to_table(lines: DataFrame, path: str, even_files: bool = True) -> DataFrame:
    """Parse every line and overwrite the table at ``path``, partitioned by log_date.

    A line that matches neither layout keeps its text in ``raw_line``, so no data is lost.
    ``even_files`` adds a shuffle to produce fewer, evenly sized files. It can be disabled for input
    already clustered by day: each task then writes one file per day in its partition.
    """
    parsed = parse_lines(lines).select(
        *LINE_KEY,
        file_date(col("file_name")).alias("log_date"),
        *FIELDS,
        when(col("time").isNull(), col("line")).alias("raw_line"),
    )
    if even_files:
        parsed = parsed.hint("rebalance", "log_date")
    return store_table(parsed, path, split_by="log_date")


def validate_times(
    lines: DataFrame, quarantine_path: str, time_pattern: str = VALID_TIME_PATTERN
) -> DataFrame:
    """Write lines without a valid time to ``quarantine_path`` and return per-file counts."""
    check_pattern(lines.sparkSession, time_pattern)
    invalid_lines = find_invalid_time_lines(lines, time_pattern=time_pattern)
    return time_validity_by_file(lines, store_table(invalid_lines, quarantine_path))


def repair_to_text(
    lines: DataFrame,
    path: str,
    quarantine_path: str,
    time_pattern: str = VALID_TIME_PATTERN,
) -> DataFrame:
    """Write repaired text logs that pass a strict report run, and return all lines with their status.

    Read in file name order, the output preserves the line order of each input file. Lines that
    cannot be repaired are written to the table at ``quarantine_path`` instead.
    """
    check_paths_disjoint(lines.sparkSession, [], [path, quarantine_path])
    check_pattern(lines.sparkSession, time_pattern)
    rows = checkpoint(sort_for_write(repair_timestamps(lines, time_pattern), *LINE_KEY))
    is_unrepairable = col("status") == SET_ASIDE
    write_lines(rows.filter(~is_unrepairable), path)
    store_table(rows.filter(is_unrepairable).drop("status"), quarantine_path)
    return rows


def merge_to_text(lines: DataFrame, path: str) -> DataFrame:
    """Write all dated lines to text files named in time order, and return them with positions."""
    merged = SortedRows(merge_in_time_order(lines))
    write_lines(merged.rows(), path)
    return merged.with_position()
