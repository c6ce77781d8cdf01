"""Tests that compare sequence mining and outage similarity search with brute-force results."""

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from unittest import mock

import pytest

from logloom.learning import precedents
from logloom.learning.workflows import find_frequent_sequences
from logloom.plans.catalog import QUERIES
from tests.support import (
    at,
    before_each_write,
    query_duckdb_tuples,
    frame,
    get_physical_plan,
    make_log_record,
    get_sample_data_dir,
    collect_sorted_tuples,
)

RECORDS_SQL = (
    "SELECT DISTINCT host_id, thread, ts, record_id, level, message FROM log_records"
)


def extract_template(message: str | None) -> str:
    tokens = re.split("[\r\n]", message or "")[0].split(" ")
    return " ".join(
        "<*>" if re.search("[0-9]", token) else token for token in tokens if token
    )


def test_recurring_sequences_match_brute_force(spark, data_dir):
    events = [
        (host_id, thread, ts, template)
        for host_id, thread, ts, _, _, message in query_duckdb_tuples(
            data_dir, RECORDS_SQL
        )
        if thread is not None and (template := extract_template(message))
    ]
    indices_with_successor = {
        index
        for index, (prev, curr) in enumerate(zip(events, events[1:]))
        if prev[:2] == curr[:2] and curr[2] - prev[2] <= dt.timedelta(minutes=5)
    }
    frontier = [(event[3], index) for index, event in enumerate(events)]
    expected = []
    while frontier:
        extensions = defaultdict(list)
        for sequence, index in frontier:
            if index in indices_with_successor:
                extensions[f"{sequence}\n{events[index + 1][3]}"].append(index + 1)
        frontier = []
        for sequence, end_indices in extensions.items():
            if len(end_indices) >= max(3, len(events) / 10_000):
                hosts = {events[index][0] for index in end_indices}
                expected.append(
                    (sequence, sequence.count("\n") + 1, len(end_indices), len(hosts))
                )
                frontier += [(sequence, index) for index in end_indices]
    assert collect_sorted_tuples(
        QUERIES["recurring_message_sequences"](spark, data_dir)
    ) == sorted(expected)


def test_finds_sequences_of_any_length(spark):
    records_df = frame(
        spark, "log_records", [make_log_record(n, at(n)) for n in range(300)]
    )
    sequences_df = find_frequent_sequences(records_df)
    assert collect_sorted_tuples(sequences_df) == [
        ("\n".join(["ok"] * n), n, 301 - n, 1) for n in range(2, 299)
    ]


@pytest.fixture
def large_dir():
    return get_sample_data_dir("sf0.1")


@pytest.mark.parametrize("tables", ["awkward_dir", "fleet_dir", "large_dir"])
def test_similar_outages_match_brute_force_top_three(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    events_by_host = defaultdict(list)
    for host_id, _, ts, _, level, message in query_duckdb_tuples(
        tables_dir, RECORDS_SQL
    ):
        if level in ("ERROR", "WARN") and (template := extract_template(message)):
            events_by_host[host_id].append((ts, template))
    outages = query_duckdb_tuples(tables_dir, "FROM outages")
    template_sets = {
        outage_id: {
            text
            for ts, text in events_by_host[host]
            if start <= ts < (end or dt.datetime.max)
        }
        for outage_id, host, start, end, _ in outages
    }
    candidates = defaultdict(dict)
    for outage_id, _, start, _, _ in outages:
        for past_id, _, _, end, cause in outages:
            if (
                end
                and end <= start
                and (n_shared := len(template_sets[outage_id] & template_sets[past_id]))
            ):
                candidates[outage_id][past_id] = (
                    n_shared,
                    n_shared / len(template_sets[outage_id] | template_sets[past_id]),
                    cause,
                )

    matches = collect_sorted_tuples(QUERIES["similar_past_outages"](spark, tables_dir))
    assert all(candidates[row[0]][row[1]] == row[2:] for row in matches)
    assert max(Counter(row[0] for row in matches).values()) == 3
    assert matches == sorted(
        (outage_id, past_id, *rows[past_id])
        for outage_id, rows in candidates.items()
        for past_id in sorted(rows, key=lambda past_id: (-rows[past_id][1], past_id))[
            :3
        ]
    )


def make_sequential_outage_tables(
    template_sets: dict[int, set[int]],
) -> dict[str, list[tuple]]:
    """Build tables of consecutive synthetic outages from a map of outage ID to template IDs."""
    records, outages = [], []
    for index, (outage_id, template_ids) in enumerate(template_sets.items()):
        start, end = at(minutes=2 * index), at(minutes=2 * index + 1)
        outages.append((outage_id, 1, start, end, f"cause {outage_id}"))
        records += [
            make_log_record(1000 * index + n, start, "ERROR", "x" * (n + 1))
            for n in template_ids
        ]
    return {"log_records": records, "outages": outages}


def test_finds_best_match_among_many_older_near_duplicates(answer):
    all_templates = set(range(100))
    template_sets = {n: all_templates - {n} for n in range(60)} | {
        60: all_templates,
        61: all_templates,
    }
    matches = answer(
        "similar_past_outages", **make_sequential_outage_tables(template_sets)
    )
    assert [row[1:] for row in matches if row[0] == 61] == [
        (0, 99, 0.99, "cause 0"),
        (1, 99, 0.99, "cause 1"),
        (60, 100, 1.0, "cause 60"),
    ]


def test_ties_are_broken_by_smallest_id_among_already_ended_outages(answer):
    ids = random.Random(1).sample(range(40), 40)
    matches = answer(
        "similar_past_outages",
        **make_sequential_outage_tables(dict.fromkeys(ids, {1, 2})),
    )
    assert [row[:2] for row in matches] == sorted(
        (outage_id, past_id)
        for index, outage_id in enumerate(ids)
        for past_id in sorted(ids[:index])[:3]
    )


def test_most_candidate_pairs_are_pruned_when_template_sets_overlap(answer):
    rng = random.Random(2)
    template_sets = {
        n: set(rng.sample(range(30), rng.randint(8, 12))) for n in range(300)
    }
    template_sets |= {
        300: set(range(400)),
        301: set(range(10, 500)),
        302: set(range(5, 450)),
    }
    pair_counts, original_best = [], precedents._best

    def best_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_best(pairs_df, *args)

    def jaccard(outage_id, past_id):
        return len(template_sets[outage_id] & template_sets[past_id]) / len(
            template_sets[outage_id] | template_sets[past_id]
        )

    with mock.patch.object(precedents, "_best", best_spy):
        matches = answer(
            "similar_past_outages", **make_sequential_outage_tables(template_sets)
        )
    assert [
        (outage_id, past_id, similarity)
        for outage_id, past_id, _, similarity, _ in matches
    ] == sorted(
        (outage_id, past_id, jaccard(outage_id, past_id))
        for outage_id in template_sets
        for past_id in sorted(
            range(outage_id), key=lambda past_id: -jaccard(outage_id, past_id)
        )[:3]
        if jaccard(outage_id, past_id)
    )
    assert pair_counts[-1] < 15 * len(template_sets)


def test_finds_similar_outages_across_multiple_chunks(answer):
    template_sets = {n: {0, 1, 2 + n // 2} for n in range(12)}
    tables = make_sequential_outage_tables(dict(reversed(template_sets.items())))
    with mock.patch.object(precedents, "_SHELF_LENGTH", 2):
        matches = answer("similar_past_outages", **tables)
    assert [row[1:4] for row in matches if row[0] == 0] == [
        (1, 3, 1.0),
        (2, 2, 0.5),
        (3, 2, 0.5),
    ]


def test_exploded_outage_rows_are_not_broadcast(answer):
    def get_broadcast_columns(df):
        return " ".join(
            re.findall(r"\) BroadcastExchange\nInput.*", get_physical_plan(df))
        )

    with before_each_write(get_broadcast_columns) as broadcast_columns:
        answer(
            "similar_past_outages",
            **make_sequential_outage_tables({n: {n, n + 1} for n in range(50)}),
        )
    assert not re.search(r"\b(bucket|left|hour)#", " ".join(broadcast_columns))
