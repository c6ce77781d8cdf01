"""Generate any number of synthetic log records for load tests.

Every random value is a hash of the seed, the row ID and a per-field salt. Rows can therefore be
generated in parallel, and are deterministic regardless of partitioning and task retries.
"""

import datetime as dt
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain, permutations, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    left,
    lit,
    right,
    sequence,
    shiftright,
    split,
    substring,
    timestamp_add,
    transform,
    when,
    xxhash64,
)

from logloom.functions.draws import hash_to_fraction, hash_to_index
from logloom.functions.walltime import timestamp_ntz_literal
from logloom.settings import INFO, MARKER_PATTERN

# The standard load profile: uniform sampling range per level, random seed, fraction of messages
# with a marker, minimum nominal message length and rows per run.
LEVEL_RANGES = {
    "ERROR": (0.0, 0.01),
    "WARN": (0.01, 0.2),
    "DEBUG": (0.2, 0.3),
    "INFO": (0.3, 1.0),
}
SEED = 192837465
FREQUENCY = 0.07
MIN_LENGTH = 10
DEFAULT_ROWS = 10_000

_ROWS_PER_TASK = 2_000_000
_PRINTABLE = [chr(code) for code in range(33, 127)]
_CHARACTER_CLASS = r"\[(?:\w(?:-\w)?)+\]|\w"
_SEQUENCE = rf"(?:{_CHARACTER_CLASS})+"
_REPEATED_CHOICE = re.compile(rf"\(({_SEQUENCE}(?:\|{_SEQUENCE})*)\)\{{(\d+),(\d+)\}}")


@dataclass(frozen=True)
class LoadProfile:
    """Configuration for synthetic log generation.

    Attributes:
        start: Timestamp of the first record.
        period_ms: Interval between consecutive records in milliseconds.
        seed: Random seed. The same seed produces the same rows.
        min_length: Minimum nominal message length; values below 10 are clamped to 10.
        length_span: Number of possible nominal lengths, starting at ``min_length``. A message of
            nominal length L has two halves of L // 2 + 1 printable characters.
        frequency: Fraction of messages with a match of ``pattern`` injected between their halves.
        pattern: Marker regex of the form ``(alt|alt){min,max}``, where each alternative is a
            sequence of letters, digits and character classes such as ``[a-c]``.
        level_ranges: Inclusive range of a uniform sample from 0 to 1 that maps to each level. The
            lower range takes precedence on overlap, and samples outside all ranges map to INFO.
        thread: Thread name for all records.
        logger: Logger name for all records.
    """

    start: dt.datetime = dt.datetime(2025, 1, 1)
    period_ms: int = 10
    seed: int = SEED
    min_length: int = MIN_LENGTH
    length_span: int = 50
    frequency: float = FREQUENCY
    pattern: str = MARKER_PATTERN
    level_ranges: Mapping[str, tuple[float, float]] = field(
        default_factory=LEVEL_RANGES.copy
    )
    thread: str = "main"
    logger: str = "load.Generator"

    def __post_init__(self) -> None:
        if self.period_ms < 0:
            raise ValueError(f"period_ms must not be negative, got {self.period_ms}")
        if self.length_span < 1:
            raise ValueError(f"length_span must be at least 1, got {self.length_span}")
        if not 0 <= self.frequency <= 1:
            raise ValueError(f"frequency must be from 0 to 1, got {self.frequency}")
        for (low, high, inner), (outer_low, outer_high, outer) in permutations(
            self.ranges(), 2
        ):
            if outer_low <= low and high <= outer_high:
                raise ValueError(f"the range of {inner} lies within that of {outer}")
        _parse_marker_pattern(self.pattern)

    def ranges(self) -> list[tuple[float, float, str]]:
        """Return the level ranges as (low, high, level) tuples in ascending order."""
        return sorted(
            (*sorted(bounds), level) for level, bounds in self.level_ranges.items()
        )

    def rows_in(self, duration: dt.timedelta) -> int:
        """Return the number of records generated over ``duration``."""
        if self.period_ms == 0:
            raise ValueError("a duration needs a positive period")
        return duration // dt.timedelta(milliseconds=self.period_ms)


def generate_logs(
    spark: SparkSession,
    rows: int,
    profile: LoadProfile | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Generate synthetic log records in time order.

    Output columns: id, ts, log_date, thread, level, logger, message, injected_len.
    """
    if rows < 0:
        raise ValueError(f"rows must not be negative, got {rows}")
    profile = profile or LoadProfile()
    partitions = partitions or max(
        spark.sparkContext.defaultParallelism, rows // _ROWS_PER_TASK
    )
    keyed_df = spark.range(rows, numPartitions=partitions).withColumn(
        "key", xxhash64(lit(profile.seed).cast("bigint"), "id")
    )
    ts = timestamp_add(
        "MILLISECOND",
        col("id") * profile.period_ms,
        timestamp_ntz_literal(profile.start),
    )
    has_marker = hash_to_fraction(col("key"), lit("marker")) < profile.frequency
    return with_messages(keyed_df, profile, has_marker).select(
        "id",
        ts.alias("ts"),
        ts.cast("date").alias("log_date"),
        lit(profile.thread).alias("thread"),
        _random_level(profile).alias("level"),
        lit(profile.logger).alias("logger"),
        "message",
        F.length("marker").alias("injected_len"),
    )


def with_messages(df: DataFrame, profile: LoadProfile, has_marker: Column) -> DataFrame:
    """Add a random ``message`` and its embedded ``marker``, both seeded by the ``key`` column."""
    length = max(profile.min_length, MIN_LENGTH) + _random_index(
        profile.length_span, "length"
    )
    message = concat(left("noise", "half"), "marker", right("noise", "half"))
    return (
        df.withColumn("half", shiftright(length, 1) + 1)
        .withColumn(
            "marker", when(has_marker, _random_marker(profile.pattern)).otherwise("")
        )
        .withColumn("noise", _random_text(col("half")))
        .withColumn("message", message)
        .drop("half", "noise")
    )


def _random_index(size: int | Column, salt: str, *extra_keys: Column) -> Column:
    return hash_to_index(size, col("key"), lit(salt), *extra_keys)


def _random_level(profile: LoadProfile) -> Column:
    sample = hash_to_fraction(col("key"), lit("level"))
    level_cases = [
        when(sample.between(low, high), level) for low, high, level in profile.ranges()
    ]
    return coalesce(*level_cases, lit(INFO))


def _random_text(n_pairs: Column) -> Column:
    """Generate printable text, two characters at a time, by hashing consecutive integers."""
    pairs = [first + second for first, second in product(_PRINTABLE, repeat=2)]
    pair_lookup = split(lit(" ".join(pairs)), " ")
    first_seed = shiftright("key", 1)
    seeds = sequence(first_seed, first_seed + n_pairs - 1)
    return array_join(
        transform(seeds, lambda seed: pair_lookup[hash_to_index(len(pairs), seed)]), ""
    )


def _random_marker(pattern: str) -> Column:
    alternatives, min_repeats, max_repeats = _parse_marker_pattern(pattern)
    alphabets = array(*(lit(alternative) for alternative in alternatives))

    def sample_segment(_: Column, repeat_index: Column) -> Column:
        def sample_char(alphabet: Column, position: Column) -> Column:
            return substring(
                alphabet,
                _random_index(F.length(alphabet), "letter", repeat_index, position) + 1,
                1,
            )

        alternative = get(
            alphabets, _random_index(len(alternatives), "choice", repeat_index)
        )
        return array_join(transform(alternative, sample_char), "")

    repeats = array_repeat(
        lit(0), min_repeats + _random_index(max_repeats - min_repeats + 1, "repeats")
    )
    return array_join(transform(repeats, sample_segment), "")


def _parse_marker_pattern(pattern: str) -> tuple[list[list[str]], int, int]:
    """Return each alternative's allowed characters by position, and the min and max repeats."""
    match = _REPEATED_CHOICE.fullmatch(pattern)
    if not match or int(match[2]) > int(match[3]):
        raise ValueError(
            f"pattern must look like ([a-c][0-9]|x[A-Z]){{2,5}}, got {pattern!r}"
        )

    def expand_class(character_class: str) -> str:
        char_ranges = re.findall(r"(\w)(?:-(\w))?", character_class)
        code_ranges = [
            range(ord(low), ord(high or low) + 1) for low, high in char_ranges
        ]
        if not all(code_ranges):
            raise ValueError(f"a range runs backwards in {character_class}")
        return "".join(map(chr, chain(*code_ranges)))

    alternatives = [
        re.findall(_CHARACTER_CLASS, alternative) for alternative in match[1].split("|")
    ]
    return (
        [list(map(expand_class, alternative)) for alternative in alternatives],
        int(match[2]),
        int(match[3]),
    )
