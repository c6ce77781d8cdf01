"""Mine frequent sequences of message templates, of any length, within threads.

Records are sorted by thread and time and assigned a global position. Each iteration builds a window
at every candidate start position and counts its prefixes. A position remains a candidate only if
its full window is frequent. Windows grow geometrically, so even long sequences take few iterations.
"""

import datetime as dt
import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from logloom.functions.patterns import has_template, message_template
from logloom.functions.tokens import concat_ordered
from logloom.operators.activity import SESSION_GAP
from logloom.operators.groups import join_group_table
from logloom.operators.ordering import SortedRows
from logloom.operators.records import THREAD_KEY, TIME_ORDER, deduplicate_records
from logloom.storage.workspace import materialize, scratch_folder

_GROWTH_FACTOR = 6
_MIN_CHUNK_SIZE = 128


def find_frequent_sequences(
    records: DataFrame,
    min_count: int = 3,
    min_share: Fraction = Fraction(1, 10_000),
    gap: dt.timedelta = SESSION_GAP,
) -> DataFrame:
    """Return (templates, n_steps, n, n_hosts) for each frequent sequence of two or more templates.

    A sequence occurs wherever consecutive deduplicated records of a thread match its templates,
    each at most ``gap`` after the previous one. It is frequent if it occurs at least ``min_count``
    times and at least once per ``1 / min_share`` records. Records without a thread or a template
    are skipped. ``templates`` is newline-delimited.
    """
    with scratch_folder(records.sparkSession, "workflows") as scratch:
        steps = materialize(_build_steps(records, gap), scratch)
        min_support = max(min_count, math.ceil(steps.count() * min_share))
        starts, frequent, prev_width, width = (
            steps.select("position"),
            [],
            1,
            _GROWTH_FACTOR,
        )
        while not frequent or not starts.isEmpty():
            windows = materialize(_windows(steps, starts, width), scratch)
            prefixes = _count_prefixes(
                windows.filter(size("window") > prev_width), prev_width
            )
            frequent.append(
                materialize(prefixes.filter(col("n") >= min_support), scratch)
            )
            hashed = windows.select("position", xxhash64("window").alias("sequence"))
            full_width = frequent[-1].filter(col("n_steps") == width)
            extendable = join_group_table(
                hashed, full_width, "sequence", "n", ["position"]
            )
            starts = materialize(extendable.select("position"), scratch)
            prev_width, width = width, width * _GROWTH_FACTOR
        return materialize(
            _resolve_sequence_templates(reduce(DataFrame.union, frequent), steps)
        )


def _build_steps(records: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Return (position, host_id, template, follows); ``follows`` flags a sequence continuation."""
    message = col("message")
    valid = records.filter(col("thread").isNotNull() & has_template(message))
    deduped = deduplicate_records(
        valid, *THREAD_KEY, "ts", message_template(message).alias("template")
    )
    indexed = SortedRows(deduped.orderBy(*THREAD_KEY, *TIME_ORDER)).with_position()
    thread = struct(*THREAD_KEY)
    previous = indexed.select(
        (col("position") + 1).alias("position"),
        thread.alias("last_thread"),
        (col("ts") + lit(gap)).alias("deadline"),
    )
    follows = (col("last_thread") == thread) & (col("ts") <= col("deadline"))
    joined = indexed.join(previous, "position", "left").withColumn(
        "follows", follows.eqNullSafe(True)
    )
    return joined.select("position", "host_id", "template", "follows")


def _windows(steps: DataFrame, starts: DataFrame, width: int) -> DataFrame:
    """Build a window of up to ``width`` template hashes per start, stopping at a sequence break.

    Output columns are (position, host_id, window). Steps are collected into chunks that overlap by
    one window, so a long thread never has to fit in memory.
    """
    chunk_size = max(width, _MIN_CHUNK_SIZE)
    position = col("position")
    chunk_ids = sequence(
        floor((position - width + 1) / chunk_size), floor(position / chunk_size)
    )
    step = struct(
        position, "host_id", xxhash64("template").alias("template"), "follows"
    )
    starts_by_chunk = starts.groupBy(floor(position / chunk_size).alias("stretch")).agg(
        collect_list(position).alias("starts")
    )
    chunks = (
        steps.select(explode(chunk_ids).alias("stretch"), step.alias("step"))
        .join(starts_by_chunk, "stretch", "semi")
        .groupBy("stretch")
        .agg(sort_array(collect_list("step")).alias("steps"))
        .select(
            "stretch",
            "steps.position",
            "steps.host_id",
            "steps.template",
            "steps.follows",
        )
    )

    def build_window(start: Column) -> Column:
        offset = (start - position[0]).cast("int")
        first_break = array_position(F.slice("follows", offset + 2, width - 1), False)
        length = when(first_break > 0, first_break).otherwise(width).cast("int")
        return struct(
            start.alias("position"),
            col("host_id")[offset].alias("host_id"),
            F.slice("template", offset + 1, length).alias("window"),
        )

    return chunks.join(starts_by_chunk, "stretch").select(
        inline(transform("starts", build_window))
    )


def _count_prefixes(windows: DataFrame, prev_width: int) -> DataFrame:
    """Return (sequence, n_steps, n, n_hosts, first) for each prefix longer than ``prev_width``."""

    def build_prefix(length: Column) -> Column:
        prefix_hash = xxhash64(F.slice("window", 1, length))
        return struct(prefix_hash.alias("sequence"), length.alias("n_steps"))

    prefixes = transform(sequence(lit(prev_width + 1), size("window")), build_prefix)
    return (
        windows.groupBy("window", "host_id")
        .agg(count("*").alias("n"), F.min("position").alias("first"))
        .select("host_id", "n", "first", inline(prefixes))
        .groupBy("sequence", "n_steps")
        .agg(
            F.sum("n").alias("n"),
            count_distinct("host_id").alias("n_hosts"),
            F.min("first").alias("first"),
        )
    )


def _resolve_sequence_templates(sequences: DataFrame, steps: DataFrame) -> DataFrame:
    """Look up each sequence's template text from its first occurrence."""
    positions = sequence("first", col("first") + col("n_steps") - 1)
    return (
        sequences.withColumn("position", explode(positions))
        .join(steps, "position")
        .groupBy("sequence", "n_steps", "n", "n_hosts")
        .agg(concat_ordered("template", "position", "\n").alias("templates"))
        .select("templates", "n_steps", "n", "n_hosts")
    )
