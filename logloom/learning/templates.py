"""Mine log templates from messages, without predefined patterns for variables.

Messages from the same log statement have the same token count and share its constant tokens:

1. A *slot* is a (message length, position, token) combination. A slot scores highly if many
   distinct messages contain it and they also match at many other positions.
2. Each message is assigned to the cluster of its highest-scoring slot.
3. A cluster's template keeps the tokens that nearly all its messages share.
4. Templates that differ at only one position, with several variants there, are merged.

Every step is an aggregation or a join over tokens, and all token positions are considered.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bit_and,
    bit_or,
    bit_xor,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from logloom.functions.patterns import WILDCARD
from logloom.functions.tokens import (
    concat_ordered,
    normalize_spaces,
    space_tokens,
    xor_all,
)
from logloom.operators.families import with_token_contexts
from logloom.operators.groups import join_group_table
from logloom.operators.parsing import parse_lines
from logloom.sources.tables import LINE_KEY
from logloom.storage.workspace import materialize, scratch_folder

# These limits cap the broadcast of hot messages and their templates at 6.25 MiB of text.
_MAX_HOT_MESSAGES = 100
_MAX_HOT_MESSAGE_BYTES = 1 << 16

# A fingerprint holds one hash byte per token position in a section of a message.
_FINGERPRINT_WORDS = 4
_BYTES_PER_WORD = 8
_TOKENS_PER_SECTION = _FINGERPRINT_WORDS * _BYTES_PER_WORD


def learn_message_templates(
    lines: DataFrame,
    min_lines: int = 3,
    min_agreement: float = 0.9,
    min_variants: int = 4,
) -> DataFrame:
    """Assign a template to each distinct line that matches a log layout and has a message.

    Output columns are (file_id, byte_offset, template_id, template, variables). Substituting the
    variables for the ``<*>`` wildcards, in order, reconstructs the space-normalized message.

    A token is constant if it appears in at least a ``min_agreement`` fraction of its cluster's
    distinct messages and in at least ``min_lines`` lines. Merging on a position requires
    ``min_variants`` templates.
    """
    if min_agreement <= 0.5:
        raise ValueError(f"min_agreement must be more than a half, got {min_agreement}")
    message = col("message")
    parsed = parse_lines(lines).select(
        *LINE_KEY, normalize_spaces(message).alias("message")
    )
    occurrences = materialize(parsed.distinct()).filter(message != "")
    counts = occurrences.groupBy(message).agg(count("*").alias("n_lines"))
    with scratch_folder(lines.sparkSession, "templates") as scratch:
        messages = counts.withColumn("message_id", monotonically_increasing_id())
        clustered = materialize(
            _with_cluster(materialize(messages, scratch), scratch), scratch
        )
        candidates = materialize(
            _build_candidate_templates(clustered, min_lines, min_agreement), scratch
        )
        templates = materialize(
            _merge_variants(candidates, min_variants, scratch), scratch
        )
        lookup = materialize(
            join_group_table(clustered, templates, "cluster", "size", ["message"])
        )
    return _extract_variables(_with_templates(occurrences, lookup))


def _with_templates(occurrences: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join templates onto lines, broadcasting hot messages to avoid shuffling their lines."""
    eligible = lookup.filter(
        octet_length(concat("message", "template")) <= _MAX_HOT_MESSAGE_BYTES
    )
    hot_messages = broadcast(
        eligible.orderBy(desc("n_lines"), "message").limit(_MAX_HOT_MESSAGES)
    )
    cold_lines = occurrences.join(hot_messages, "message", "anti")
    cold_joined = join_group_table(
        cold_lines, lookup, "message", "n_lines", LINE_KEY, "left"
    )
    return occurrences.join(hot_messages, "message").unionByName(cold_joined)


def _extract_variables(lines: DataFrame) -> DataFrame:
    """Extract the tokens that differ from the cluster's template, or all tokens if it has none."""

    def mask_token(token: Column, constant: Column) -> Column:
        return when(token == constant, token).otherwise(WILDCARD)

    tokens = space_tokens(col("message"))
    masked = col("marked")
    constants = coalesce(space_tokens(col("template")), array())
    template = array_join(masked, " ")
    return lines.withColumn("marked", zip_with(tokens, constants, mask_token)).select(
        *LINE_KEY,
        xxhash64(template).alias("template_id"),
        template.alias("template"),
        F.filter(tokens, lambda _, pos: masked[pos] == WILDCARD).alias("variables"),
    )


def _explode_token_slots(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per token with ``columns``, message length, position, token and slot hash."""
    tokenized = messages.withColumn("tokens", space_tokens(col("message")))
    with_length = tokenized.select(*columns, "tokens", F.size("tokens").alias("length"))
    tokens = with_length.select("*", posexplode_outer("tokens").alias("place", "token"))
    return tokens.drop("tokens").withColumn(
        "slot", xxhash64("length", "place", "token")
    )


def _fingerprint(section: Column) -> list[Column]:
    def pack_word(index: int) -> Column:
        def hash_byte(token: Column, pos: Column) -> Column:
            return call_function(
                "shiftleft", xxhash64(pos, token).bitwiseAND(255), pos * 8
            )

        tokens = F.slice(section, index * _BYTES_PER_WORD + 1, _BYTES_PER_WORD)
        return xor_all(transform(tokens, hash_byte)).alias(f"word_{index}")

    return [pack_word(index) for index in range(_FINGERPRINT_WORDS)]


def _count_varying_positions() -> Column:
    """Build an aggregate counting positions where the fingerprints' bitwise AND and OR differ."""
    diff_masks = [
        bit_and(f"word_{n}").bitwiseXOR(bit_or(f"word_{n}"))
        for n in range(_FINGERPRINT_WORDS)
    ]
    return sum(
        (shiftrightunsigned(bits, 8 * index).bitwiseAND(255) != 0).cast("int")
        for bits in diff_masks
        for index in range(_BYTES_PER_WORD)
    )


def _compute_slot_gains(messages: DataFrame, scratch: str) -> DataFrame:
    """Return (slot, gain, size) for each slot shared by multiple distinct messages.

    The gain is the number of other tokens saved by using one template for all the slot's messages,
    plus a small bonus for group size, so that a large group outranks a few messages that share a
    value by chance.
    """
    head_fingerprint = _fingerprint(col("tokens"))
    slots = _explode_token_slots(messages, "message_id", *head_fingerprint).groupBy(
        "slot", "length"
    )
    slot_stats = slots.agg(
        count("*").alias("size"),
        bit_xor(xxhash64("message_id")).alias("members"),
        _count_varying_positions().alias("varying_first"),
    )
    shared_slots = materialize(slot_stats.filter("size > 1"), scratch)
    n_constant = col("length") - col("varying_first") - zeroifnull("varying_later")
    gain = greatest(n_constant - 1, lit(0)) * (col("size") - 1) + log2("size")
    joined = shared_slots.join(
        _count_tail_variation(messages, shared_slots, scratch), "members", "left"
    )
    return joined.select("slot", gain.alias("gain"), "size")


def _count_tail_variation(
    messages: DataFrame, shared_slots: DataFrame, scratch: str
) -> DataFrame:
    """Count the varying positions after the first section, returning (members, varying_later).

    Slots with the same ``members`` are evaluated once, so long constant text stays cheap.
    """
    member_groups = shared_slots.filter(col("length") > _TOKENS_PER_SECTION).groupBy(
        "members", "size"
    )
    representatives = materialize(
        member_groups.agg(F.min("slot").alias("slot")), scratch
    )
    tokenized = messages.withColumn("tokens", space_tokens(col("message")))
    long_messages = tokenized.filter(F.size("tokens") > _TOKENS_PER_SECTION)
    starts = sequence(
        lit(_TOKENS_PER_SECTION + 1), F.size("tokens"), lit(_TOKENS_PER_SECTION)
    )
    sections = transform(
        starts, lambda start: F.slice("tokens", start, _TOKENS_PER_SECTION)
    )
    section_rows = long_messages.select(
        "message_id", posexplode(sections).alias("number", "section")
    )
    return (
        join_group_table(
            _explode_token_slots(long_messages, "message_id"),
            representatives,
            "slot",
            "size",
            ["message_id"],
        )
        .join(
            section_rows.select("message_id", "number", *_fingerprint(col("section"))),
            "message_id",
        )
        .groupBy("members", "number")
        .agg(_count_varying_positions().alias("varying"))
        .groupBy("members")
        .agg(F.sum("varying").alias("varying_later"))
    )


def _with_cluster(messages: DataFrame, scratch: str) -> DataFrame:
    """Add ``cluster``: the message's highest-gain slot, or its first slot if none is shared."""
    # Keep the message text on the first token's row only, so it is not shuffled once per token.
    slots = _explode_token_slots(
        messages, "message_id", "n_lines", "message"
    ).withColumn("message", when(col("place") == 0, col("message")))
    best_slot = max_by("slot", struct("gain", -col("place")))
    gains = materialize(_compute_slot_gains(messages, scratch), scratch)
    return (
        join_group_table(slots, gains, "slot", "size", ["message_id"], "left")
        .groupBy("message_id", "n_lines")
        .agg(F.max("message").alias("message"), best_slot.alias("cluster"))
        .drop("message_id")
    )


def _build_candidate_templates(
    clustered: DataFrame, min_lines: int, min_agreement: float
) -> DataFrame:
    """Return (cluster, template, size) for each cluster with at least one constant token."""
    counts = (
        _explode_token_slots(clustered, "cluster", "n_lines")
        .groupBy("cluster", "place", "token")
        .agg(count("*").alias("n_messages"), F.sum("n_lines").alias("n_lines"))
    )
    top = F.max(struct("n_messages", "n_lines", "token"))
    size = F.sum("n_messages")
    is_shared = top["n_messages"] >= min_agreement * size
    token = when(is_shared & (top["n_lines"] >= min_lines), top["token"]).otherwise(
        WILDCARD
    )
    return (
        counts.groupBy("cluster", "place")
        .agg(
            token.alias("token"), F.sum("n_lines").alias("n_lines"), size.alias("size")
        )
        .filter(col("n_lines") >= min_lines)
        .groupBy("cluster")
        .agg(
            concat_ordered("token", "place", " ").alias("template"),
            F.max("size").alias("size"),
        )
        .filter(_count_constant_tokens() > 0)
    )


def _merge_variants(
    candidates: DataFrame, min_variants: int, scratch: str
) -> DataFrame:
    """Mask a token if otherwise identical templates have enough variants, or a wildcard, there.

    At most one constant token per template is masked, and never its only one.
    """
    token = col("token")
    template = col("template")
    tokens = with_token_contexts(
        candidates.withColumn("n_constants", _count_constant_tokens()), template
    )
    variants = tokens.groupBy("context").agg(
        count_distinct(token).alias("n_variants"),
        bool_or(token == WILDCARD).alias("is_open"),
        count("*").alias("n_siblings"),
    )
    is_varying = (col("n_variants") >= min_variants) | col("is_open")
    varying_contexts = materialize(variants.filter(is_varying), scratch)
    maskable_tokens = tokens.filter((token != WILDCARD) & (col("n_constants") > 1))
    mask_positions = (
        join_group_table(
            maskable_tokens, varying_contexts, "context", "n_siblings", ["cluster"]
        )
        .groupBy("cluster")
        .agg(F.max(struct("n_variants", "place"))["place"].alias("freed"))
    )
    merged = transform(
        space_tokens(template),
        lambda original, pos: when(pos == col("freed"), WILDCARD).otherwise(original),
    )
    return candidates.join(mask_positions, "cluster", "left").select(
        "cluster", array_join(merged, " ").alias("template"), "size"
    )


def _count_constant_tokens() -> Column:
    return F.size(array_remove(space_tokens(col("template")), WILDCARD))
