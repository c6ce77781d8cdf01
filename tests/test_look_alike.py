"""Tests for synthetic load-test logs generated from each service's profile."""

import re
from collections import Counter, defaultdict

from logloom.cli import main
from logloom.jobs.look_alike import generate_synthetic_logs
from logloom.plans.catalog import QUERIES
from logloom.session import settings_applied
from logloom.settings import MARKER_PATTERN
from logloom.sources.synthetic import LoadProfile
from logloom.sources.text import read_lines
from tests.support import query_duckdb_tuples, text_of, collect_sorted_tuples

LINE_PATTERN = re.compile(
    r"(\d\d:\d\d:\d\d\.\d{3}) \[(.*?)\] (ERROR|WARN|INFO|DEBUG) +(?:([^\s-]\S*) )?- (.*)",
    re.ASCII | re.DOTALL,
)
SERVICE_LINES_SQL = """
    SELECT coalesce(service, '(unknown)'), line
    FROM (SELECT DISTINCT * FROM log_lines) LEFT JOIN log_hosts USING (host_id)
"""


def profile_lines(lines: list[tuple[str, str]]) -> tuple[Counter, set]:
    counts, loggers = Counter(), set()
    for service, line in lines:
        if fields := LINE_PATTERN.fullmatch(line):
            marker = re.search(MARKER_PATTERN, fields[5]) and "marker"
            features = ("line", fields[3], fields[4] and "logger", marker)
            counts.update((service, feature) for feature in features if feature)
            loggers.add(fields[4] and (service, fields[4]))
    return counts, loggers - {None}


def test_synthetic_logs_match_service_volume_levels_markers_and_loggers(
    spark, data_dir
):
    rows = collect_sorted_tuples(QUERIES["fit_load_test_logs"](spark, data_dir))
    ids_by_service = defaultdict(list)
    for service, line_id, line in rows:
        timestamp, *_, message = LINE_PATTERN.fullmatch(line).groups()
        assert timestamp == f"00:{line_id // 6000:02}:{line_id % 6000 / 100:06.3f}"
        assert re.fullmatch("[!-~]{12,105}", message)
        ids_by_service[service].append(line_id)
    source_counts, source_loggers = profile_lines(
        query_duckdb_tuples(data_dir, SERVICE_LINES_SQL)
    )
    synthetic_counts, synthetic_loggers = profile_lines(
        [(service, line) for service, _, line in rows]
    )
    assert ids_by_service == {
        service: list(range(n))
        for (service, feature), n in source_counts.items()
        if feature == "line"
    }
    assert all(
        abs(synthetic_counts[key] - source_counts[key])
        <= 5 * source_counts[key] ** 0.5 + 2
        for key in source_counts | synthetic_counts
    )
    assert synthetic_loggers and synthetic_loggers <= source_loggers


def test_imitate_command_applies_seed_and_layout_options(spark, awkward_dir, tmp_path):
    table_paths = (
        f"{awkward_dir}/{name}.parquet" for name in ("log_lines", "log_hosts")
    )
    profile_dir = str(tmp_path / "measured")
    logs_dir = str(tmp_path / "logs")
    assert main(["measure", *table_paths, profile_dir]) == 0
    for layout, has_logger in (("without-logger", False), ("with-logger", True)):
        assert (
            main(["imitate", profile_dir, logs_dir, "--seed=5", f"--layout={layout}"])
            == 0
        )
        written_lines = collect_sorted_tuples(read_lines(spark, logs_dir))
        assert {bool(LINE_PATTERN.fullmatch(line)[4]) for (line,) in written_lines} == {
            has_logger
        }

    def generate_lines(seed: int) -> list[tuple]:
        logs_df = generate_synthetic_logs(
            spark, profile_dir, LoadProfile(seed=seed), "with-logger"
        )
        return collect_sorted_tuples(logs_df.select("line"))

    with settings_applied(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert generate_lines(5) == written_lines != generate_lines(6)


def test_generate_command_applies_logger_option(spark, tmp_path):
    assert main(["generate", str(tmp_path), "--rows=3", "--logger=a.B"]) == 0
    lines = text_of(tmp_path / "log_date=2025-01-01").splitlines()
    assert [LINE_PATTERN.fullmatch(line)[4] for line in lines] == ["a.B"] * 3
