"""Find the past outages whose warning and error templates are most similar to each outage's.

The search avoids an all-pairs comparison. MinHash buckets give each outage a few initial
candidates, which set a similarity threshold that its top matches must reach. Prefix, size and
position filters (Xiao et al., 2008) then find every earlier outage that could reach it, so the
initial candidates affect only the cost, never the result.

Pairs that pass these filters can still far outnumber the outages, so a bitmap filter (Sandes et
al., 2020) is applied before they are materialized. Sorts and aggregations are partitioned in
proportion to their row counts, so more outages mean more tasks, not larger ones. Exploded rows use
sort-merge joins: Spark estimates them at their pre-explode size and would otherwise broadcast them.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    reverse,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from logloom.functions.patterns import has_template, message_template
from logloom.functions.walltime import epoch_minute
from logloom.operators.groups import find_hot_keys, join_group_table, salted_join
from logloom.session import shuffles_sized_for, estimate_num_tasks
from logloom.settings import ERROR, WARN
from logloom.storage.workspace import materialize, scratch_folder

# MinHash prefix lengths: sets share a bucket if this many of their smallest template hashes match.
_DEPTHS = (1, 2, 3, 4, 6, 9, 14)
# Each template in a set maps to one bit in one of these 64-bit bitmap fields.
_BIT_FIELDS = ("bits_0", "bits_1", "bits_2", "bits_3")
# Maximum candidates per inverted index row. Longer posting lists are split across rows.
_SHELF_LENGTH = 1024


def similar_past_outages(
    records: DataFrame, outages: DataFrame, most: int = 3, draws: int = 24
) -> DataFrame:
    """Return the top ``most`` precedents of each outage, ranked by similarity.

    Output columns are (outage_id, past_id, n_shared, similarity, past_cause).

    A precedent is an outage on any host that had ended by the time the query outage started.
    Similarity is the exact Jaccard index of the warning and error templates that each host logged
    during its outage. The search is exact, and ties go to the smaller past_id. ``draws`` is the
    number of MinHash functions and affects only performance: more of them give better initial
    candidates and leave fewer pairs to compare.
    """
    with scratch_folder(records.sparkSession, "precedents") as scratch:
        signatures = _build_signatures(
            _collect_outage_templates(records, outages, scratch), outages, scratch
        )
        initial_matches = _best(
            _find_initial_candidates(signatures, most, draws, scratch),
            signatures,
            most,
            scratch,
        )
        thresholds = initial_matches.filter(col("rank") == most).select(
            "outage_id", col("similarity").alias("bar"), col("past_id").alias("bar_id")
        )
        queries = signatures.join(thresholds, "outage_id", "left").fillna({"bar": 0.0})
        candidate_pairs = _find_candidate_pairs(
            queries, _prune_precedents(signatures, most), scratch
        )
        return materialize(
            _best(candidate_pairs, signatures, most, scratch).drop("rank")
        )


def _collect_outage_templates(
    records: DataFrame, outages: DataFrame, scratch: str
) -> DataFrame:
    """Materialize the distinct (outage_id, template) pairs, with templates hashed.

    Only an outage's first and last hours are joined to individual records. The hours in between
    use hourly deduplicated templates and keep only each template's first occurrence, so
    long-running and open outages stay cheap.
    """
    message = col("message")
    ts = col("ts")
    hour = col("hour")
    template = xxhash64(message_template(message)).alias("template")
    events = records.filter(
        col("level").isin(ERROR, WARN) & has_template(message)
    ).select("host_id", _epoch_hour(ts).alias("hour"), ts, template)
    events = materialize(events.distinct(), scratch)
    active_hours = events.groupBy("host_id").agg(collect_set(hour).alias("hours"))
    first_hour = _epoch_hour(col("started_at"))
    last_hour = _epoch_hour(col("ended_at"))
    overlap = F.filter("hours", lambda h: h.between(first_hour, coalesce(last_hour, h)))
    outage_hours = outages.join(active_hours, "host_id").withColumn(
        "hour", explode(overlap)
    )
    outage_hours = outage_hours.drop("hours").hint("merge")

    is_boundary = (hour == first_hour) | hour.eqNullSafe(last_hour)
    in_outage = (ts >= col("started_at")) & coalesce(ts < col("ended_at"), lit(True))
    prev_hour = lag(hour).over(Window.partitionBy("host_id", "template").orderBy(hour))
    hourly = events.drop("ts").repartition("host_id", "hour", "template").distinct()
    is_first_seen = coalesce(col("seen_before") <= first_hour, lit(True))
    spark = records.sparkSession
    join_keys = ["host_id", "hour"]
    columns = ["outage_id", "template"]
    with shuffles_sized_for(spark, events.count()):
        hot_hosts = find_hot_keys(events.groupBy("host_id").count(), "host_id")
        boundary = salted_join(
            events,
            outage_hours.filter(is_boundary),
            join_keys,
            hot_hosts,
            ["ts", "template"],
        )
        interior = outage_hours.filter(~is_boundary).join(
            hourly.withColumn("seen_before", prev_hour), join_keys
        )
        matched = (
            boundary.filter(in_outage)
            .select(columns)
            .union(interior.filter(is_first_seen).select(columns))
        )
        matched = materialize(matched, scratch)
    matched = matched.repartition(estimate_num_tasks(spark, matched.count()), *columns)
    return materialize(matched.distinct(), scratch)


def _build_signatures(
    outage_templates: DataFrame, outages: DataFrame, scratch: str
) -> DataFrame:
    """Materialize the outages with their signature columns: size, shared and bitmap.

    Shared templates are sorted rarest first. A template unique to one outage only adds to its size.
    """
    sort_key = when(col("count").isNotNull(), struct("count", "template"))
    shared = sort_array(collect_list(sort_key))["template"]
    with shuffles_sized_for(outage_templates.sparkSession, outage_templates.count()):
        shared_counts = materialize(
            outage_templates.groupBy("template").count().filter("count > 1"), scratch
        )
        with_counts = join_group_table(
            outage_templates, shared_counts, "template", "count", ["outage_id"], "left"
        )
        signatures = (
            with_counts.repartition("outage_id")
            .groupBy("outage_id")
            .agg(count("*").alias("size"), shared.alias("shared"))
            .filter(F.size("shared") > 0)
            .withColumn("bitmap", _build_bitmap(col("shared")))
        )
        return materialize(signatures.join(outages, "outage_id"), scratch)


def _build_bitmap(templates: Column) -> Column:
    """Build a struct of the ``_BIT_FIELDS`` plus ``hidden``, the number of bit collisions."""

    def set_bit(field_index: int, bits: Column, template: Column) -> Column:
        bit_index = pmod(template, lit(64)).cast("int")
        mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        in_field = pmod(shiftright(template, 6), lit(len(_BIT_FIELDS))) == field_index
        return when(in_field, bits.bitwiseOR(mask)).otherwise(bits)

    fields = [
        aggregate(
            templates, lit(0).cast("bigint"), partial(set_bit, field_index)
        ).alias(name)
        for field_index, name in enumerate(_BIT_FIELDS)
    ]
    return struct(
        *fields, (F.size(templates) - sum(map(bit_count, fields))).alias("hidden")
    )


def _overlap_upper_bound(bitmap: Column, other: Column) -> Column:
    """Return an upper bound on the intersection size of two template sets, given their bitmaps."""
    common_bits = sum(
        bit_count(bitmap[name].bitwiseAND(other[name])) for name in _BIT_FIELDS
    )
    return common_bits + least(bitmap["hidden"], other["hidden"])


def _find_initial_candidates(
    signed: DataFrame, most: int, draws: int, scratch: str
) -> DataFrame:
    """Materialize a bounded number of likely similar (outage_id, past_id) pairs using MinHash."""
    hashes = sort_array(
        transform("shared", lambda template: xxhash64("draw", template))
    )
    buckets = array_distinct(
        array(*(xxhash64(F.slice("ranks", 1, n)) for n in _DEPTHS))
    )
    members = (
        signed.repartition("outage_id")
        .withColumn("draw", explode(sequence(lit(1), lit(draws))))
        .withColumn("ranks", hashes)
        .withColumn("bucket", explode(buckets))
        .withColumn("size_class", floor(4 * log2("size")))
        .select("outage_id", "started_at", "ended_at", "bucket", "size_class")
    )
    bucket_window = Window.partitionBy("bucket", "size_class").orderBy(
        "ended_at", "outage_id"
    )
    candidate = struct(
        "size_class",
        col("ended_at").alias("past_end"),
        col("outage_id").alias("past_id"),
    )
    candidates = (
        _top_n_per_group(members.dropna(subset="ended_at"), most, bucket_window)
        .groupBy("bucket")
        .agg(sort_array(collect_list(candidate)).alias("leaders"))
        .join(members.groupBy("bucket").count().hint("merge"), "bucket")
    )
    ended = F.filter("leaders", lambda past: past["past_end"] <= col("started_at"))
    # For a given overlap, the smallest sets are the most similar. But an outage that is larger than
    # all of its candidates, such as one that is still open, is likely closest to the largest.
    eligible = col("in_time")
    exceeds_all = try_element_at(eligible, lit(-1))["size_class"] < col("size_class")
    closest = F.slice(
        when(exceeds_all, reverse(eligible)).otherwise(eligible), 1, 2 * most
    )
    with shuffles_sized_for(signed.sparkSession, signed.count() * draws * len(_DEPTHS)):
        candidates = materialize(candidates, scratch)
        pairs = join_group_table(
            members.hint("merge"), candidates, "bucket", "count", ["outage_id"]
        )
        pairs = pairs.withColumn("in_time", ended).withColumn(
            "past_id", explode(closest["past_id"])
        )
        return materialize(pairs.select("outage_id", "past_id"), scratch)


def _prune_precedents(signed: DataFrame, most: int) -> DataFrame:
    """Drop outages that can never rank among the top precedents.

    Outages with the same size and shared templates are equally similar to any other outage, so one
    is permanently superseded (at ``outdone_at``) once ``most`` of them with smaller ids have ended.

    Output columns are (past_id, past_size, shared, past_bitmap, past_end, outdone_at).
    """
    end = col("ended_at")
    superseded_at = col("outdone_at")
    signature_window = Window.partitionBy("size", "shared").orderBy("outage_id")
    preceding_window = signature_window.rowsBetween(Window.unboundedPreceding, -1)
    ended = signed.dropna(subset="ended_at").withColumn("outdone_at", end)
    # Each iteration advances to the next earliest end time among the smaller ids.
    for _ in range(most):
        later_end = when(superseded_at.isNotNull(), greatest(end, superseded_at))
        ended = ended.withColumn("outdone_at", F.min(later_end).over(preceding_window))
    return ended.filter(superseded_at.isNull() | (end < superseded_at)).selectExpr(
        "outage_id AS past_id",
        "size AS past_size",
        "shared",
        "bitmap AS past_bitmap",
        "ended_at AS past_end",
        "outdone_at",
    )


def _find_candidate_pairs(
    queries: DataFrame, candidates: DataFrame, scratch: str
) -> DataFrame:
    """Materialize all (outage_id, past_id) pairs that may reach the outage's similarity threshold.

    The overlap of two sets is at most the length of the shorter suffix starting at their rarest
    common template. This position filter prunes whole posting lists, and the bitmap filter then
    prunes individual candidates from the remaining lists.
    """
    size, suffix_len, threshold, start = map(col, ("size", "left", "bar", "started_at"))
    query_sets = queries.select(
        "outage_id", size, start, threshold, "bar_id", "bitmap", "shared"
    )
    min_suffix_len = least(suffix_len, "past_left")
    past_size = col("past_size")
    max_overlap = least(
        min_suffix_len, _overlap_upper_bound(col("bitmap"), col("past_bitmap"))
    )
    upper_bound = _jaccard(max_overlap, size, past_size)
    may_qualify = when(
        col("past_id") <= col("bar_id"), upper_bound >= threshold
    ).otherwise(upper_bound > threshold)
    n_templates = queries.agg(F.sum(F.size("shared"))).first()[0] or 0
    with shuffles_sized_for(queries.sparkSession, n_templates):
        probes = materialize(
            _explode_shared_templates(query_sets, "left").filter(
                suffix_len / size >= threshold
            ),
            scratch,
        )
        hot_templates = find_hot_keys(probes.groupBy("template").count(), "template")
        index = materialize(_build_inverted_index(candidates), scratch)
        pairs = (
            salted_join(
                probes.hint("merge"), index, ["template"], hot_templates, ["outage_id"]
            )
            .filter(
                (_jaccard(min_suffix_len, size, past_size) >= threshold)
                & (col("first_end") <= start)
            )
            .select("*", inline("contenders"))
            .filter(col("past_end") <= start)
            .filter(coalesce(start < col("outdone_at"), lit(True)))
            .filter(may_qualify)
        )
        return materialize(pairs.select("outage_id", "past_id"), scratch)


def _build_inverted_index(candidates: DataFrame) -> DataFrame:
    """Group candidates into bounded-length posting lists by template, set size and suffix length.

    Output columns are (template, past_size, past_left, first_end, contenders).
    """
    keys = ["template", "past_size", "past_left"]
    row_index = (
        row_number().over(Window.partitionBy(*keys).orderBy("past_end", "past_id")) - 1
    )
    posting = struct("past_id", "past_end", "outdone_at", "past_bitmap")
    return (
        _explode_shared_templates(candidates, "past_left")
        .withColumn("shelf_no", floor(row_index / _SHELF_LENGTH))
        .groupBy(*keys, "shelf_no")
        .agg(
            F.min("past_end").alias("first_end"),
            collect_list(posting).alias("contenders"),
        )
        .drop("shelf_no")
    )


def _explode_shared_templates(df: DataFrame, suffix_col: str) -> DataFrame:
    """Return one row per shared template, with its suffix length in ``suffix_col``.

    The suffix consists of the template itself and the more frequent templates after it.
    """
    exploded = df.withColumn(suffix_col, F.size("shared"))
    exploded = exploded.select("*", posexplode("shared").alias("place", "template"))
    return exploded.withColumn(suffix_col, col(suffix_col) - col("place")).drop(
        "shared", "place"
    )


def _best(pairs: DataFrame, signed: DataFrame, most: int, scratch: str) -> DataFrame:
    """Compute exact similarities and return each outage's top ``most`` matches, ranked.

    ``pairs`` should be materialized and may contain duplicates.
    """
    queries = signed.select("outage_id", "size", "shared")
    past = signed.select(
        col("outage_id").alias("past_id"),
        struct("size", "shared", "cause").alias("past"),
    )
    n_shared = F.size(array_intersect("shared", "past.shared")).cast("bigint")
    rank_window = Window.partitionBy("outage_id").orderBy(desc("similarity"), "past_id")
    with shuffles_sized_for(pairs.sparkSession, pairs.count()):
        candidates = materialize(
            past.join(pairs.groupBy("past_id").count(), "past_id"), scratch
        )
        distinct_pairs = pairs.repartition("outage_id").distinct()
        scored = (
            join_group_table(
                distinct_pairs, candidates, "past_id", "count", ["outage_id"]
            )
            .join(queries, "outage_id")
            .select(
                "outage_id",
                "past_id",
                n_shared.alias("n_shared"),
                _jaccard(n_shared, col("size"), col("past.size")).alias("similarity"),
                col("past.cause").alias("past_cause"),
            )
        )
        return materialize(_top_n_per_group(scored, most, rank_window), scratch)


def _jaccard(n_shared: Column, size: Column, other_size: Column) -> Column:
    return n_shared / (size + other_size - n_shared)


def _top_n_per_group(rows: DataFrame, most: int, window: WindowSpec) -> DataFrame:
    """Rank and keep each group's top ``most`` rows. Spark prunes in each task before shuffling."""
    return rows.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= most
    )


def _epoch_hour(ts: Column) -> Column:
    return floor(epoch_minute(ts) / 60)
