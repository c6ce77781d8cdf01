"""Find hosts that log errors in the same minutes, which suggests a common cause."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from logloom.functions.draws import hash_to_index
from logloom.functions.walltime import epoch_minute
from logloom.operators.components import connected_components, node_rank
from logloom.operators.groups import (
    find_hot_keys,
    join_group_table,
    salted_join,
    with_group_totals,
)
from logloom.settings import ERROR
from logloom.storage.workspace import materialize

MIN_SHARED_MINUTES = 3
MIN_OVERLAP = Fraction(1, 10)

_HOSTS_PER_SALT = 256
# Hubs are sampled at random, so one may not be representative of its minute's hosts.
# Using fewer hubs only adds candidate pairs; it does not change the result.
_HUBS_PER_MINUTE = 3


def hosts_failing_together(
    records: DataFrame, min_shared: int = MIN_SHARED_MINUTES
) -> DataFrame:
    """Return all host pairs with at least ``min_shared`` error minutes in common.

    Rows are (host_a, host_b, n_shared, n_a, n_b, overlap), where overlap is the Jaccard index.
    """
    prefix_minutes = _prefix_filter_minutes(_get_error_minutes(records), min_shared)
    pairs = _find_overlapping_pairs(materialize(prefix_minutes)).filter(
        col("n_shared") >= min_shared
    )
    return pairs.withColumn("overlap", col("n_shared") / _union_size())


def host_failure_groups(
    records: DataFrame,
    min_shared: int = MIN_SHARED_MINUTES,
    min_overlap: Fraction = MIN_OVERLAP,
) -> DataFrame:
    """Assign each host with errors to a failure domain: (host_id, group_id, group_size).

    Hosts are linked if they meet both thresholds. Each group is a connected component, identified
    by its smallest host ID. Hosts with identical error minutes, as after a fleet-wide fault, are
    deduplicated by a 128-bit hash and compared through one representative. Hosts with similar
    minutes are first linked through hubs, so they also avoid pairwise comparison.
    """
    minutes = materialize(_get_error_minutes(records))
    hashes = [bit_xor(xxhash64(lit(seed), "minute")) for seed in (1, 2)]
    signatures = minutes.groupBy("host_id").agg(
        array(*hashes).alias("signature"), count("*").alias("n")
    )
    host_id = col("host_id")
    host_representatives = with_group_totals(
        signatures.filter(col("n") >= min_shared),
        ["signature"],
        ["host_id"],
        b=(F.min, host_id),
    )
    representative_minutes = minutes.join(
        host_representatives.filter("host_id = b"), "host_id", "semi"
    )
    edges = _build_spanning_edges(
        representative_minutes, min_shared, min_overlap
    ).union(host_representatives.select("host_id", "b"))

    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "host_id"
    )
    members = signatures.join(components, "host_id", "left").select(
        "host_id", coalesce("component", "host_id").alias("component")
    )
    groups = with_group_totals(
        members,
        ["component"],
        ["host_id"],
        group_id=(F.min, host_id),
        group_size=(F.sum, lit(1)),
    )
    return groups.select("host_id", "group_id", "group_size")


def _get_error_minutes(records: DataFrame) -> DataFrame:
    errors = records.filter(col("level") == ERROR)
    return errors.select("host_id", epoch_minute(col("ts")).alias("minute")).distinct()


def _union_size() -> Column:
    return col("n_a") + col("n_b") - col("n_shared")


def _build_spanning_edges(
    minutes: DataFrame, min_shared: int, min_overlap: Fraction
) -> DataFrame:
    """Build edges (host_a, host_b) with the same connectivity as the full similarity graph.

    Hosts connected through hubs form a component (``clan``). More edges within a component are
    redundant, so hosts in a minute's largest component are paired only with hosts outside it.
    """
    ranked = materialize(rank_minutes(minutes, min_shared, min_overlap))

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        is_edge = _meets_overlap_thresholds(
            col("count"), col("n_a") + col("n_b"), min_shared, min_overlap
        )
        shared_counts = (
            find_shared_minutes(materialize(pairs), minutes)
            .groupBy(*pairs.columns)
            .count()
        )
        return shared_counts.filter(is_edge).select("host_a", "host_b")

    hot_minutes = ranked.filter(col("n_leading") > _HOSTS_PER_SALT)
    if hot_minutes.isEmpty():
        return verify_pairs(generate_candidate_pairs(ranked, min_shared, min_overlap))
    components = connected_components(
        verify_pairs(_generate_hub_pairs(hot_minutes)).toDF("a", "b")
    ).toDF("host_id", "clan")
    candidates = generate_candidate_pairs(
        _flag_largest_component(ranked, components), min_shared, min_overlap
    )
    return verify_pairs(candidates).union(components)


def find_shared_minutes(pairs: DataFrame, minutes: DataFrame) -> DataFrame:
    """Return one row per host pair and shared minute. ``pairs`` should be materialized.

    The joins are salted so that hosts in many pairs, such as hubs, are spread across tasks.
    """
    endpoints = pairs.select(explode(array("host_a", "host_b")).alias("host_id"))
    hot_keys = find_hot_keys(endpoints.groupBy("host_id").count(), "host_id")
    minutes_a, minutes_b = (
        minutes.withColumnRenamed("host_id", host_col)
        for host_col in ("host_a", "host_b")
    )
    pair_minutes = salted_join(pairs, minutes_a, ["host_a"], hot_keys, ["host_b"])
    return salted_join(
        pair_minutes, minutes_b, ["host_b", "minute"], hot_keys, ["host_a"]
    )


def rank_minutes(
    minutes: DataFrame, min_shared: int, min_overlap: Fraction
) -> DataFrame:
    """Rank each host's minutes and keep those that could be a matching pair's rarest shared minute.

    ``rank`` orders a host's minutes by descending host count, so the rank of the rarest shared
    minute is an upper bound on the number shared. ``leads`` is true if that bound meets the
    thresholds against a host with equally many minutes, as required for the smaller host of a pair.
    A minute with no ``leads`` rows generates no candidates, however many hosts it affects.
    """
    rank, n = col("rank"), col("n")
    eligible = (
        _rank_by_host_count(minutes, min_shared)
        .filter(_meets_overlap_thresholds(rank, n + rank, min_shared, min_overlap))
        .withColumn(
            "leads", _meets_overlap_thresholds(rank, 2 * n, min_shared, min_overlap)
        )
    )
    aggregates = {"n_leading": (F.sum, col("leads").cast("int"))}
    counted = with_group_totals(
        materialize(eligible), ["minute"], ["host_id"], **aggregates
    )
    return counted.filter("n_leading > 0").withColumn(
        "in_main_clan", lit(None).cast("boolean")
    )


def generate_candidate_pairs(
    ranked: DataFrame, min_shared: int, min_overlap: Fraction
) -> DataFrame:
    """Return the pairs (host_a, host_b, n_a, n_b) that pass the size and positional filters.

    Each minute is salted in proportion to ``n_leading``. Its largest component uses a second salt
    range, which only hosts outside that component probe.
    """
    num_salts = ceil(col("n_leading") / _HOSTS_PER_SALT).cast("int")
    salt_offset = when(col("in_main_clan"), num_salts).otherwise(0)
    host_salt = salt_offset + hash_to_index(num_salts, col("host_id"))
    num_probe_salts = when(~col("in_main_clan"), 2 * num_salts).otherwise(num_salts)
    smaller = ranked.filter("leads").withColumn("salt", host_salt).alias("a")
    larger = ranked.withColumn(
        "salt", explode(sequence(lit(0), num_probe_salts - 1))
    ).alias("b")
    pair_columns = {
        "host_a": "a.host_id",
        "host_b": "b.host_id",
        "n_a": "a.n",
        "n_b": "b.n",
    }
    # Upper bound: the minutes matched by the join, plus all minutes more frequent than those.
    max_shared = count("*") + F.min(least("a.rank", "b.rank")) - 1
    return (
        smaller.join(larger, ["minute", "salt"])
        .filter("(a.n, a.host_id) < (b.n, b.host_id)")
        .groupBy(*(col(column).alias(name) for name, column in pair_columns.items()))
        .agg(max_shared.alias("at_most"))
        .filter(
            _meets_overlap_thresholds(
                col("at_most"), col("n_a") + col("n_b"), min_shared, min_overlap
            )
        )
        .drop("at_most")
    )


def _meets_overlap_thresholds(
    n_shared: Column, size_sum: Column, min_shared: int, min_overlap: Fraction
) -> Column:
    meets_jaccard = (
        n_shared * min_overlap.denominator
        >= (size_sum - n_shared) * min_overlap.numerator
    )
    return (n_shared >= min_shared) & meets_jaccard


def _rank_by_host_count(minutes: DataFrame, min_shared: int) -> DataFrame:
    """Add ``crowd`` (hosts per minute), ``rank`` and ``n`` (minutes per host).

    Each window partition holds one host's minutes, so it has at most 1,440 rows per day.
    """
    if min_shared < 1:
        raise ValueError(f"min_shared must be at least 1, got {min_shared}")
    host_window = Window.partitionBy("host_id")
    rank = (
        row_number().over(host_window.orderBy(desc("crowd"), "minute")).cast("bigint")
    )
    with_host_counts = with_group_totals(
        minutes, ["minute"], ["host_id"], crowd=(F.sum, lit(1))
    )
    return with_host_counts.withColumns(
        {"rank": rank, "n": count("*").over(host_window)}
    )


def _generate_hub_pairs(crowded: DataFrame) -> DataFrame:
    """Pair each host with a few hubs, sampled from the hosts with the same most frequent minute.

    Rows are (host_a, host_b, n_a, n_b), where host_b is the hub.
    """
    peak_minutes = crowded.groupBy(col("host_id").alias("host_a")).agg(
        max_by("minute", struct("crowd", "minute")).alias("home"),
        F.max("n").alias("n_a"),
    )
    hub_columns = col("host_a").alias("host_b"), col("n_a").alias("n_b")
    hub_aggregates = {
        f"hub_{seed}": (
            F.min,
            struct(node_rank("host_a", seed).alias("rank"), *hub_columns),
        )
        for seed in range(_HUBS_PER_MINUTE)
    }
    return (
        with_group_totals(peak_minutes, ["home"], ["host_a"], **hub_aggregates)
        .select("host_a", "n_a", inline(array(*hub_aggregates)))
        .select("host_a", "host_b", "n_a", "n_b")
        .distinct()
    )


def _flag_largest_component(ranked: DataFrame, components: DataFrame) -> DataFrame:
    """Set ``in_main_clan`` to whether the host is in the minute's largest component, if any."""
    members = materialize(ranked.join(components, "host_id", "left"))
    sizes = (
        members.filter("clan IS NOT NULL").groupBy("minute", "crowd", "clan").count()
    )
    largest = sizes.groupBy("minute").agg(
        max_by("clan", struct("count", "clan")).alias("main_clan"),
        F.max("crowd").alias("size"),
    )
    joined = join_group_table(
        members, materialize(largest), "minute", "size", ["host_id"], "left"
    )
    largest_component = col("main_clan")
    is_member = when(
        largest_component.isNotNull(), largest_component.eqNullSafe(col("clan"))
    )
    return materialize(
        joined.withColumn("in_main_clan", is_member).select(*ranked.columns)
    )


def _find_overlapping_pairs(prefix_minutes: DataFrame) -> DataFrame:
    """Run an exact overlap join, using prefix filtering to avoid pairing hosts in every minute.

    For a threshold of t shared minutes, each host's t - 1 most frequent minutes form its suffix
    (``held``). A qualifying pair must still share a minute in both prefixes, so a short fleet-wide
    fault generates no candidates. Suffix minutes are looked up for candidates only.
    """
    candidates = _count_run_overlaps(prefix_minutes)

    def build_lookup_keys(suffix_side: str, prefix_side: str) -> Column:
        host_id = col(f"{prefix_side}.id").alias("host_id")
        return transform(
            f"{suffix_side}.held",
            lambda minute: struct(host_id, minute.alias("minute")),
        )

    suffix_matches = candidates.select(
        col("a.id").alias("host_a"),
        col("b.id").alias("host_b"),
        col("a.n").alias("n_a"),
        col("b.n").alias("n_b"),
        (col("n_offered") + size(array_intersect("a.held", "b.held"))).alias("n_known"),
        inline_outer(concat(build_lookup_keys("a", "b"), build_lookup_keys("b", "a"))),
    ).join(
        prefix_minutes.select("host_id", "minute", "crowd"),
        ["host_id", "minute"],
        "left",
    )
    return suffix_matches.groupBy("host_a", "host_b").agg(
        (F.max("n_known") + count("crowd")).alias("n_shared"),
        F.max("n_a").alias("n_a"),
        F.max("n_b").alias("n_b"),
    )


def _prefix_filter_minutes(minutes: DataFrame, min_shared: int) -> DataFrame:
    """Return each host's prefix minutes, with the bounds of their consecutive runs."""
    minute = col("minute")
    is_suffix = col("rank") < min_shared
    host_window = Window.partitionBy("host_id")
    run_window = Window.partitionBy("host_id", "run")
    suffix_minutes = sort_array(collect_list(when(is_suffix, minute)).over(host_window))
    return (
        _rank_by_host_count(minutes, min_shared)
        .withColumn(
            "host",
            struct(col("host_id").alias("id"), "n", suffix_minutes.alias("held")),
        )
        .filter(~is_suffix)
        .withColumn("run", minute - row_number().over(host_window.orderBy(minute)))
        .withColumns(
            {
                "run_start": F.min(minute).over(run_window),
                "run_end": F.max(minute).over(run_window),
            }
        )
        .drop("rank", "n", "run")
    )


def _count_run_overlaps(prefix_minutes: DataFrame) -> DataFrame:
    """Count the prefix minutes shared by each host pair (a, b), as ``n_offered``.

    Two runs overlap if and only if one starts inside the other, so they are joined once, on that
    minute, regardless of length. Each minute is salted in proportion to its host count.
    """
    num_salts = ceil(col("crowd") / _HOSTS_PER_SALT).cast("int")
    active_runs = prefix_minutes.withColumn(
        "salt", hash_to_index(num_salts, col("host_id"))
    )
    run_starts = prefix_minutes.filter("minute = run_start").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    overlaps = (
        run_starts.alias("new")
        .join(active_runs.alias("old"), ["minute", "salt"])
        .filter("old.run_start < new.run_start OR old.host_id < new.host_id")
    )
    overlap_length = least("old.run_end", "new.run_end") - col("minute") + 1
    a = least("old.host", "new.host")
    b = greatest("old.host", "new.host")
    return overlaps.groupBy(a.alias("a"), b.alias("b")).agg(
        F.sum(overlap_length).alias("n_offered")
    )
