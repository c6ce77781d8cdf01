"""Byte-exact output tests for the report jobs and their CLI. All log lines are synthetic."""

import gzip
from unittest import mock

import pytest

from logloom import ReportSettings
from logloom.cli import main
from logloom.jobs import reports
from logloom.jobs.reports import MissingTimestampError, ReportPaths
from logloom.sources.saved_counts import read_bucket_counts
from tests.support import text_of, collect_sorted_tuples

LOG = """\
01:00:00.000 [main] INFO  - boot
09:05:03.120 [main] INFO  - service started...
09:05:04.500 [worker-1] ERROR - xxae1bf2cg3A5fZ9wyy
09:05:05.999 [worker-1] ERROR - short
09:05:06.000 [worker-1] WARN  - a,b"c
09:05:30.010 [worker-1] DEBUG - 0123456789ab
10:00:00.000 [worker-2] ERROR - e1
10:00:01.000 [worker-2] ERROR - e2
10:00:02.999 [worker-2] ERROR app.Params$ - nopatternbutthelongestone
23:59:59.999 [worker-2] INFO  - retry after ERROR done
"""
EXPECTED = ReportPaths(
    interval_counts=(
        "10901 ERROR,2\n10901 INFO,1\n10902 WARN,1\n10910 DEBUG,1\n"
        "1200 INFO,1\n12000 ERROR,3\n28799 ERROR,1\n28799 INFO,1\n"
    ),
    interval_report=(
        "10:0:0  ERROR,3\n1:0:0  INFO,1\n23:59:57  ERROR,1\n23:59:57  INFO,1\n"
        "9:5:3  ERROR,2\n9:5:3  INFO,1\n9:5:30  DEBUG,1\n9:5:6  WARN,1\n"
    ),
    error_counts="10901 ERROR,2\n12000 ERROR,3\n28799 ERROR,1\n",
    error_ranking="3,10:0:0  ERROR\n2,9:5:3  ERROR\n1,23:59:57  ERROR\n",
    level_totals="DEBUG,1\nERROR,6\nINFO,3\nWARN,1\n",
    longest_tokens="DEBUG,12\nERROR,25\nINFO,10\nWARN,5\n",
)


@pytest.fixture
def logs(spark, tmp_path):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    (log_dir / "app.2025-03-01.log").write_text(LOG)
    return log_dir


@pytest.fixture
def outputs(tmp_path):
    return ReportPaths(*(str(tmp_path / name) for name in ReportPaths._fields))


def test_command_overwrites_each_report_with_single_part_file(logs, outputs, tmp_path):
    stale_temp_dir = tmp_path / "error_ranking" / "_temporary"
    stale_temp_dir.mkdir(parents=True)
    (tmp_path / "error_ranking" / "part-00000-old.txt").write_text("9,0:0:0  ERROR\n")

    assert main(["reports", str(logs), *outputs]) == 0
    assert tuple(map(text_of, outputs)) == EXPECTED
    assert len(list(tmp_path.glob("*/part-*"))) == 6


@pytest.mark.parametrize(
    ("command", "options", "expected"),
    [
        ("intervals", [], EXPECTED[0:2]),
        ("errors", [], EXPECTED[2:4]),
        (
            "errors",
            ["--error-level=WARN", "--interval=7"],
            ("4672 WARN,1\n", "1,9:5:4  WARN\n"),
        ),
        ("totals", [], (EXPECTED.level_totals,)),
        ("totals", ["--levels=boot,WARN"], ("WARN,1\nboot,1\n",)),
        ("tokens", [], (EXPECTED.longest_tokens,)),
        ("matches", [], ("ERROR,15\n",)),
        ("matches", ["--pattern=[0-9]*"], ("DEBUG,10\nERROR,1\n",)),
    ],
)
def test_individual_report_commands(logs, outputs, command, options, expected):
    paths = outputs[: len(expected)]
    assert main([command, str(logs), *paths, *options]) == 0
    assert tuple(map(text_of, paths)) == expected


def test_error_level_is_independent_of_level_filter(spark, logs, outputs):
    reports.run_all_reports(
        spark, str(logs), outputs, ReportSettings(3600, levels=("WARN",))
    )
    assert text_of(outputs.interval_report) == "9:0:0  WARN,1\n"
    assert text_of(outputs.error_counts) == "10 ERROR,3\n23 ERROR,1\n9 ERROR,2\n"
    assert text_of(outputs.level_totals) == "WARN,1\n"


def test_reads_subdirectories_compressed_files_and_any_line_ending(
    spark, logs, outputs
):
    (logs / "older").mkdir()
    (logs / "older" / "app.log.gz").write_bytes(
        gzip.compress(b"a WARN\r\nWARN\rb \xff WARN")
    )
    reports.run_level_totals(spark, str(logs), outputs.level_totals)
    assert text_of(outputs.level_totals) == "DEBUG,1\nERROR,6\nINFO,3\nWARN,4\n"


def test_lines_without_timestamps_are_quarantined_but_included_in_totals(
    spark, logs, outputs, tmp_path
):
    (logs / "more.log").write_text(
        "no clock WARN on-this-line\n" * 2 + "only\tDEBUG\nplain\n"
    )
    reports.run_all_reports(
        spark, str(logs), outputs, set_aside=str(tmp_path / "aside")
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "aside"))
    assert collect_sorted_tuples(quarantine_df) == [
        ("no clock WARN on-this-line", "WARN", 2)
    ]
    assert text_of(outputs.interval_report) == EXPECTED.interval_report
    assert text_of(outputs.level_totals) == "DEBUG,2\nERROR,6\nINFO,3\nWARN,3\n"
    assert text_of(outputs.longest_tokens) == "DEBUG,12\nERROR,25\nINFO,10\nWARN,12\n"


@pytest.mark.parametrize("keeps_lines", [False, True])
def test_checkpoint_stays_small_when_all_timestamps_are_missing(
    spark, logs, outputs, tmp_path, keeps_lines
):
    (logs / "app.2025-03-01.log").write_text(
        "".join(f"no {n} WARN\n" for n in range(3000))
    )
    quarantine_dir = str(tmp_path / "aside") if keeps_lines else None
    with mock.patch.object(
        reports, "checkpoint", wraps=reports.checkpoint
    ) as checkpoint_spy:
        reports.run_all_reports(spark, str(logs), outputs, set_aside=quarantine_dir)
    assert [call.args[0].count() for call in checkpoint_spy.call_args_list] == [1]
    assert tuple(map(text_of, outputs)) == ("", "", "", "", "WARN,3000\n", "WARN,4\n")
    assert not quarantine_dir or spark.read.parquet(quarantine_dir).count() == 3000


def test_strict_mode_requires_timestamps_only_on_counted_lines(spark, logs, outputs):
    (logs / "more.log").write_text("no clock WARN\n\n\tat a.B.c\ntabbed\tERROR\n")
    strict_settings = ReportSettings(strict=True)
    with pytest.raises(MissingTimestampError, match="no clock WARN"):
        reports.run_all_reports(spark, str(logs), outputs, strict_settings)
    assert not any(map(text_of, outputs))
    reports.run_error_ranking(
        spark, str(logs), outputs.error_counts, outputs.error_ranking, strict_settings
    )
    assert text_of(outputs.error_ranking) == EXPECTED.error_ranking


def test_command_stops_at_first_failed_report(logs, outputs, tmp_path):
    (tmp_path / "a-file").write_text("")
    invalid_outputs = outputs._replace(error_counts=str(tmp_path / "a-file" / "counts"))
    assert main(["reports", str(logs), *invalid_outputs]) == 1
    assert tuple(map(text_of, outputs)) == (*EXPECTED[:2], "", "", "", "")


@pytest.mark.parametrize(
    "clash",
    ["logs", "logs/sub", ".", "x/../logs/", "link", "level_totals", "level_totals/sub"],
)
def test_overlapping_paths_are_rejected(spark, logs, outputs, tmp_path, clash):
    (tmp_path / "link").symlink_to(logs)
    overlapping_outputs = outputs._replace(error_counts=f"file://{tmp_path}/{clash}")
    with pytest.raises(ValueError, match="overlaps"):
        reports.run_all_reports(spark, str(logs), overlapping_outputs)
    assert (logs / "app.2025-03-01.log").read_text() == LOG


def test_output_matching_input_glob_is_rejected(logs, tmp_path):
    assert main(["totals", f"{tmp_path}/lo*", str(logs)]) == 1
    assert (logs / "app.2025-03-01.log").exists()


@pytest.mark.parametrize(
    "bad", [{"interval": 0}, {"levels": ()}, {"levels": ("A B",)}, {"error_level": ""}]
)
def test_invalid_settings_are_rejected(bad):
    with pytest.raises(ValueError):
        ReportSettings(**bad)


@pytest.mark.parametrize(
    ("command", "counts", "report"),
    [("saved-intervals", *EXPECTED[0:2]), ("saved-errors", *EXPECTED[2:4])],
)
def test_reports_can_be_rebuilt_from_saved_counts(
    spark, tmp_path, command, counts, report
):
    (tmp_path / "counts").write_text(counts + "bucket,count\n")
    assert (
        main([command, *(str(tmp_path / name) for name in ("counts", "out", "bad"))])
        == 0
    )
    assert text_of(tmp_path / "out") == report
    assert text_of(tmp_path / "bad") == "bucket,count\n"


def test_archived_runs_are_reported_in_run_id_order(spark, tmp_path):
    (tmp_path / "counts").write_text(
        "10\t1 ERROR,9\n2\t1 ERROR,9\n10\t2 ERROR,10\n2\tcut\n"
    )
    assert (
        main(
            [
                "saved-errors",
                *(str(tmp_path / name) for name in ("counts", "out", "bad")),
            ]
        )
        == 0
    )
    assert text_of(tmp_path / "out") == (
        "2\t9,0:0:3  ERROR\n10\t10,0:0:6  ERROR\n10\t9,0:0:3  ERROR\n"
    )
    assert text_of(tmp_path / "bad") == "2\tcut\n"


def test_read_bucket_counts_supports_counts_over_ten_digits(spark, tmp_path):
    (tmp_path / "counts").write_text("5 INFO,333000000000\n")
    assert collect_sorted_tuples(read_bucket_counts(spark, str(tmp_path))) == [
        (5, "INFO", 333_000_000_000)
    ]
