"""Anomaly scoring of each thread's log level sequence with a first-order Markov model."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    log,
)

from logloom.operators.ordering import deduplicate_with_blocks
from logloom.operators.records import THREAD_KEY, TIME_ORDER
from logloom.settings import LEVELS
from logloom.storage.workspace import materialize

_SEQUENCE_KEY = (*THREAD_KEY, "log_date")


def count_level_transitions(records: DataFrame) -> DataFrame:
    """Count level transitions per thread and day, ignoring duplicate records.

    Output columns are (host_id, thread, log_date, previous, level, n); a long sequence can have
    several rows for the same transition. Transitions are counted within blocks, and each block's
    first record gets its predecessor after aggregation, when at most 17 rows per block remain.
    """
    valid = records.filter(col("thread").isNotNull() & col("level").isin(*LEVELS))
    projected = valid.select(*THREAD_KEY, *TIME_ORDER, "level")
    blocks = deduplicate_with_blocks(projected, THREAD_KEY, TIME_ORDER)
    level = col("level")
    previous = col("previous")
    block_window = Window.partitionBy(*_SEQUENCE_KEY, "block").orderBy(*TIME_ORDER)
    counts = (
        blocks.withColumn("log_date", col("ts").cast("date"))
        .withColumns(
            {
                "previous": lag(level).over(block_window),
                "next": lead(level).over(block_window),
            }
        )
        .groupBy(*_SEQUENCE_KEY, "block", previous, level)
        .agg(count("*").alias("n"), bool_or(col("next").isNull()).alias("ends_block"))
    )
    # A block's first row has no predecessor and sorts right after the previous block's last row.
    sequence_window = Window.partitionBy(*_SEQUENCE_KEY).orderBy(
        "block", previous.isNotNull(), "ends_block"
    )
    transitions = counts.withColumn(
        "previous", coalesce(previous, lag(level).over(sequence_window))
    )
    return transitions.filter(previous.isNotNull()).select(
        *_SEQUENCE_KEY, previous, level, "n"
    )


def fit_transition_costs(transitions: DataFrame) -> DataFrame:
    """Compute the negative log probability of all 16 transitions, with add-one smoothing.

    Output columns are (previous, level, cost).
    """
    all_levels = explode(lit(list(LEVELS)))
    pseudocounts = (
        transitions.sparkSession.range(1, numPartitions=1)
        .select(all_levels.alias("previous"))
        .select("previous", all_levels.alias("level"), lit(1).alias("n"))
    )
    counts = (
        transitions.select(pseudocounts.columns)
        .union(pseudocounts)
        .groupBy("previous", "level")
        .sum("n")
    )
    n = col("sum(n)")
    cost = -log(n / F.sum(n).over(Window.partitionBy("previous")))
    return counts.select("previous", "level", cost.alias("cost"))


def score_level_sequences(records: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on days before ``cutoff`` and score each remaining thread-day that has a transition.

    Output columns are (host_id, thread, log_date, n_steps, surprise, worst_step). The last two are
    the mean and maximum transition cost.
    """
    transitions = materialize(count_level_transitions(records))
    n = col("n")
    cost = col("cost")
    is_training = col("log_date") < lit(cutoff)
    costs = broadcast(fit_transition_costs(transitions.filter(is_training)))
    return (
        transitions.filter(~is_training)
        .join(costs, ["previous", "level"])
        .groupBy(*_SEQUENCE_KEY)
        .agg(
            F.sum(n).alias("n_steps"),
            (F.sum(n * cost) / F.sum(n)).alias("surprise"),
            F.max(cost).alias("worst_step"),
        )
    )
