"""Thread and task activity over time. Redelivered records are deduplicated."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    create_map,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    regexp_extract,
    struct,
    when,
)

from logloom.functions.walltime import floor_time, micros_between
from logloom.operators.groups import with_group_totals
from logloom.operators.ordering import (
    deduplicate_with_blocks,
    running_sum,
    with_running,
    with_sampled_blocks,
)
from logloom.operators.records import (
    THREAD_KEY,
    TIME_ORDER,
    deduplicate_records,
    has_level,
    merge_spans,
)
from logloom.settings import ERROR
from logloom.storage.workspace import materialize

SESSION_GAP = dt.timedelta(minutes=5)

_CONTENT_COLUMNS = ("level", "logger", "message")
_TASK_MESSAGE_PATTERN = r"\Atask ([0-9]+) (started|finished)\z"


def thread_sessions(records: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Group each thread's records into sessions, split by inactivity longer than ``gap``.

    Returns (host_id, thread, session_start, session_end, n, n_errors, last_level). A thread's
    records in a time bucket of width ``gap`` always belong to the same session, so they are
    pre-aggregated by bucket before any window function runs.
    """
    thread_records = records.filter(col("thread").isNotNull())
    time_buckets = (
        deduplicate_records(thread_records, *THREAD_KEY, "ts", "level")
        .groupBy(*THREAD_KEY, floor_time(col("ts"), gap).alias("slot"))
        .agg(
            F.min("ts").alias("start"),
            F.max("ts").alias("end"),
            count("*").alias("n"),
            count_if(has_level(ERROR)).alias("n_errors"),
            max_by("level", struct(*TIME_ORDER)).alias("last_level"),
        )
    )
    sessions = merge_spans(
        time_buckets,
        THREAD_KEY,
        gap,
        n=F.sum("n"),
        n_errors=F.sum("n_errors"),
        last_level=max_by("last_level", "end"),
    )
    return sessions.withColumnsRenamed({"start": "session_start", "end": "session_end"})


def collapse_repeated_messages(records: DataFrame) -> DataFrame:
    """Collapse a thread's consecutive records with the same level, logger and message into one row.

    Returns (record_id, host_id, level, message, first_ts, last_ts, n). Runs are first merged within
    blocks. Only the first and last run of each block are then considered for merging across blocks.
    """
    projected = records.select(*THREAD_KEY, *TIME_ORDER, *_CONTENT_COLUMNS)
    initial_runs = deduplicate_with_blocks(
        projected, THREAD_KEY, TIME_ORDER
    ).withColumns({"first_ts": col("ts"), "last_ts": col("ts"), "n": lit(1)})
    runs = _merge_adjacent_runs(initial_runs, across_blocks=False)
    boundary_runs = _merge_adjacent_runs(runs.filter("at_edge"), across_blocks=True)
    return (
        runs.filter("NOT at_edge")
        .unionByName(boundary_runs, allowMissingColumns=True)
        .select("record_id", "host_id", "level", "message", "first_ts", "last_ts", "n")
    )


def _merge_adjacent_runs(runs: DataFrame, across_blocks: bool) -> DataFrame:
    """Merge adjacent runs with equal content, either within blocks or across block boundaries."""
    keys = THREAD_KEY if across_blocks else (*THREAD_KEY, "block")
    window = Window.partitionBy(*keys).orderBy("first_ts", "record_id")
    content = struct(*_CONTENT_COLUMNS)
    block = col("block")
    continues_run = content.eqNullSafe(lag(content).over(window))
    if across_blocks:
        continues_run &= block != lag(block).over(window)
    is_boundary = lag(block).over(window).isNull() | lead(block).over(window).isNull()
    flagged = runs.withColumns({"opens": ~continues_run, "at_edge": is_boundary})
    return (
        flagged.withColumn("run_no", count_if("opens").over(window))
        .groupBy(*keys, "run_no", *_CONTENT_COLUMNS)
        .agg(
            F.max(when(col("opens"), col("record_id"))).alias("record_id"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n").alias("n"),
            bool_or("at_edge").alias("at_edge"),
        )
    )


def task_durations(records: DataFrame) -> DataFrame:
    """Compute each task's duration from its first ``task <n> started`` to the next ``finished``.

    Returns (host_id, task, n_starts, started_at, finished_at, duration_us, status), where status
    is ``done``, ``open`` or ``no_start``.
    """
    message = col("message")
    ts = col("ts")
    is_start = col("is_start")
    started_at = col("started_at")
    finished_at = col("finished_at")
    events = deduplicate_records(
        records.filter(
            message.startswith("task ") & message.rlike(_TASK_MESSAGE_PATTERN)
        ),
        "host_id",
        regexp_extract(message, _TASK_MESSAGE_PATTERN, 1).alias("task"),
        message.endswith("started").alias("is_start"),
        ts,
    )
    events = with_group_totals(
        events,
        ["host_id", "task"],
        ["record_id"],
        n_starts=(F.sum, is_start.cast("int")),
        started_at=(F.min, when(is_start, ts)),
    )
    is_valid_finish = ~is_start & (started_at.isNull() | (ts >= started_at))
    tasks = events.groupBy("host_id", "task", "n_starts", started_at).agg(
        F.min(when(is_valid_finish, ts)).alias("finished_at")
    )
    status = when(started_at.isNull(), "no_start").when(finished_at.isNull(), "open")
    return tasks.withColumns(
        {
            "duration_us": micros_between(started_at, finished_at),
            "status": status.otherwise("done"),
        }
    )


def task_concurrency(records: DataFrame) -> DataFrame:
    """Compute peak task concurrency per host as (host_id, n_tasks, peak, peak_at).

    Only tasks with a positive duration count, and a task that ends exactly when another starts does
    not overlap it. peak_at is when the peak was first reached. A running sum over time-ordered start
    and end events (a sweep line) avoids a self-join on tasks.
    """
    tasks = task_durations(records).filter(col("duration_us") > 0)
    endpoints = explode(create_map(lit(1), "started_at", lit(-1), "finished_at"))
    events = materialize(tasks.select("host_id", "task", endpoints.alias("step", "ts")))
    order_by = ["ts", "step", "task"]
    delta = col("step")
    concurrency = col("running")
    blocks = with_sampled_blocks(events, ["host_id"], order_by)
    return (
        with_running(blocks, ["host_id"], order_by, running=running_sum(delta))
        .filter(delta > 0)
        .groupBy("host_id")
        .agg(
            count("*").alias("n_tasks"),
            F.max(concurrency).alias("peak"),
            min_by("ts", struct(-concurrency, "ts")).alias("peak_at"),
        )
    )
