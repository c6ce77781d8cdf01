"""Tests for template learning and anomaly detection on synthetic logs with known ground truth."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from logloom.learning.anomalies import SILENCE, flag_unusual_intervals, score_intervals
from logloom.learning.templates import learn_message_templates
from logloom.operators.parsing import parse_lines
from logloom.plans import learned
from logloom.sources.tables import read_table
from tests.support import at, make_log_lines, frame, collect_sorted_tuples

NAMES = "ash birch cedar elm fir hazel larch maple oak pine".split()
# Template placeholders: # is a number, @ is a name and ~ is random text.
TEMPLATE_COUNTS = {
    "request # served in # ms": 900,
    "request # failed with status #": 60,
    "moved @ from @ to standby": 200,
    "queue @ drained": 150,
    "queue @ drained slowly": 60,
    "job # started": 200,
    "job # finished": 180,
    "visited @ #": 150,
    "heartbeat ok": 300,
    "http2 on port 443": 50,
    "tick #": 40,
    "~": 400,
    "long " * 40 + "#": 10,
}


def render_template(rng: random.Random, template: str) -> str:
    generators = {
        "#": lambda: str(rng.randrange(5000)),
        "@": lambda: rng.choices(NAMES, [10] + [1] * 9)[0],
        "~": lambda: "".join(rng.choices("abcdefghijklmnop", k=12)),
    }
    return re.sub("[#@~]", lambda match: generators[match[0]](), template)


def test_recovers_templates_when_variables_look_like_words(spark):
    rng = random.Random(2)
    templates = [
        template for template, count in TEMPLATE_COUNTS.items() for _ in range(count)
    ]
    messages = [render_template(rng, template) for template in templates] + [
        "request 1 served in 2 m"
    ]
    rows = make_log_lines(
        1, [f"09:00:00.000 [t] INFO  - {message}" for message in messages]
    )
    result = collect_sorted_tuples(
        learn_message_templates(frame(spark, "log_lines", rows + rows[:99]))
    )
    assert len(result) == len(messages)
    counts = Counter((template, row[3]) for template, row in zip(templates, result))
    assert counts == {
        (text, re.sub("[#@~]", "<*>", text)): n for text, n in TEMPLATE_COUNTS.items()
    }


@pytest.mark.parametrize(("n_before", "n_after"), [(0, 32), (0, 167), (40, 0)])
def test_long_templates_with_same_first_token_are_not_merged(spark, n_before, n_after):
    rng = random.Random(3)
    constants = (
        " ".join(name + "x" * position for position in range(32)) for name in NAMES[:3]
    )
    templates = [
        f"stats{' ~' * n_before} {constant}{' ~' * n_after}" for constant in constants
    ]
    lines = [
        f"09:00:00.000 [t] INFO  - {render_template(rng, text)}"
        for text in templates * 20
    ]
    result_df = learn_message_templates(
        frame(spark, "log_lines", make_log_lines(1, lines))
    )
    assert collect_sorted_tuples(result_df.groupBy("template").count()) == [
        (text.replace("~", "<*>"), 20) for text in templates
    ]
    assert len({path.rpartition("/")[0] for path in result_df.inputFiles()}) == 2


def test_templates_and_variables_reconstruct_every_message(spark, data_dir):
    expected = {
        (row.file_id, row.byte_offset): tokens
        for row in parse_lines(read_table(spark, data_dir, "log_lines")).collect()
        if (tokens := [token for token in (row.message or "").split(" ") if token])
    }
    rows = learned.learn_message_templates(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        values = row.variables.split(" ")
        tokens = [
            values.pop(0) if token == "<*>" else token
            for token in row.template.split(" ")
        ]
        assert tokens == expected[row.file_id, row.byte_offset]
        assert not any(values)
    assert (
        len({row.template_id for row in rows})
        == len({row.template for row in rows})
        < 100
    )


def test_flags_only_deviations_from_hour_of_day_baseline(spark):
    """Nightly backups at 02:00 are part of the baseline; a one-off backup at noon is an anomaly."""
    day_weights = {
        "INFO  - request": 70,
        "INFO  - heartbeat": 25,
        "WARN  - slow": 4,
        "ERROR - lost": 1,
    }
    night_weights = day_weights | {"INFO  - backup": 100}
    anomalies = {
        (3, 12): night_weights,
        (5, 12): day_weights | {"ERROR - lost": 25},
        (8, 12): day_weights | {"INFO  - heartbeat": 0},
    }
    rng, rows = random.Random(4), []
    for day in range(1, 15):
        lines = []
        for hour, baseline in (
            (2, night_weights),
            (12, day_weights),
            (13, day_weights),
        ):
            weights = anomalies.get((day, hour), baseline)
            kinds = rng.choices(
                list(weights), weights.values(), k=rng.choice([200, 600])
            )
            lines += [
                f"{hour:02}:30:00.000 [t] {kind} {rng.random()}" for kind in kinds
            ]
        rows += make_log_lines(day, lines, file_name=f"web.2025-03-{day:02}.log")
    hosts_df = frame(spark, "log_hosts", [(1, "h", "web", None)])
    scored_df = flag_unusual_intervals(
        frame(spark, "log_lines", rows + rows[:1] * 500), hosts_df
    )
    assert collect_sorted_tuples(
        scored_df.where("is_unusual").select("interval_start", "kind")
    ) == [
        (at(days=-2), "INFO backup"),
        (at(), "ERROR lost"),
        (at(days=3), "INFO heartbeat"),
    ]
    totals_df = scored_df.agg(
        F.count("*"), count_if(col("n_lines") > 0), F.sum("n_lines")
    )
    assert collect_sorted_tuples(totals_df) == [(13 * 24 + 12, 14 * 3, len(rows))]


def test_flags_anomalies_but_not_noise_at_a_million_lines_per_hour(spark):
    baseline = {
        "INFO get": 974_900,
        "INFO heartbeat": 15_000,
        "ERROR lost": 10_000,
        "INFO tick": 100,
    }
    overrides = {
        at(days=1): {"ERROR lost": 25_000},
        at(days=2): {"INFO heartbeat": 0},
        at(days=3): {"INFO tick": 0},
        at(days=4): dict.fromkeys(baseline, 0),
        at(days=5): {"ERROR lost": 11_500},
    }
    rng = np.random.default_rng(1)
    rows = [
        ("web", start, kind, n)
        for start in (at(minutes=60 * hour) for hour in range(14 * 24))
        for kind, mean in (baseline | overrides.get(start, {})).items()
        if (n := int(rng.poisson(mean)))
    ]
    schema = "service STRING, interval_start TIMESTAMP_NTZ, kind STRING, n BIGINT"
    scored_df = score_intervals(spark.createDataFrame(rows, schema))
    assert scored_df.count() == 14 * 24
    assert collect_sorted_tuples(
        scored_df.where("is_unusual").select("interval_start", "kind")
    ) == [
        (at(days=1), "ERROR lost"),
        (at(days=2), "INFO heartbeat"),
        (at(days=3), "INFO tick"),
        (at(days=4), SILENCE),
    ]


def test_anomaly_rate_is_low_on_normal_logs(spark, data_dir):
    scored_pdf = learned.flag_unusual_intervals(spark, data_dir).toPandas()
    assert not scored_pdf.duplicated(["service", "interval_start"]).any()
    assert scored_pdf.notna().all(axis=None)
    assert scored_pdf.is_unusual.mean() < 0.05
