"""Cluster message templates that differ only in variable tokens into families."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from logloom.functions.patterns import WILDCARD
from logloom.functions.tokens import concat_ordered, space_tokens, xor_all
from logloom.operators.components import connected_components, node_rank
from logloom.operators.groups import join_group_table
from logloom.operators.messages import templated_records
from logloom.storage.workspace import materialize

_HASH_SEEDS = (1, 2)


def template_families(records: DataFrame, min_tokens: int = 3) -> DataFrame:
    """Assign each template to a family: (template, n, family, family_size, common_form).

    Templates of equal length, at least ``min_tokens``, are linked if they differ in one token. Each
    family is a connected component, identified by its lexicographically smallest template. Its
    common form has ``<*>`` wherever members differ. Resent records are deduplicated.
    """
    counts = templated_records(records).groupBy("template").agg(count("*").alias("n"))
    templates = materialize(counts.withColumn("node", monotonically_increasing_id()))
    components = connected_components(_build_template_edges(templates, min_tokens))
    members = materialize(templates.join(components, "node"))
    families = materialize(_summarize_families(members))
    clustered = join_group_table(
        members, families, "component", "family_size", ["node"]
    )
    template = col("template")
    singletons = templates.join(members, "node", "anti").withColumns(
        {"family": template, "family_size": lit(1), "common_form": template}
    )
    columns = ["template", "n", "family", "family_size", "common_form"]
    return clustered.select(*columns).unionByName(singletons.select(*columns))


def with_token_contexts(df: DataFrame, text: Column) -> DataFrame:
    """Explode ``text`` into one row per token, adding ``place`` (index), ``token`` and ``context``.

    Two tokens have the same context if their texts match at all other positions. The context is a
    128-bit hash, computed by masking one token in the XOR of all token hashes, so the cost is
    linear in the text length.
    """

    def hash_token(seed: int, position: Column, token: Column) -> Column:
        return xxhash64(lit(seed), position, token)

    def hash_all_tokens(seed: int) -> Column:
        return xor_all(
            transform(
                "tokens", lambda token, position: hash_token(seed, position, token)
            )
        )

    def hash_context(seed: int) -> Column:
        position = col("place")
        mask = hash_token(seed, position, col("token")).bitwiseXOR(
            hash_token(seed, position, lit(" "))
        )
        return col(f"whole_{seed}").bitwiseXOR(mask).alias(f"hash_{seed}")

    tokenized = df.withColumn("tokens", space_tokens(text)).withColumns(
        {f"whole_{seed}": hash_all_tokens(seed) for seed in _HASH_SEEDS}
    )
    tokens = tokenized.select("*", posexplode_outer("tokens").alias("place", "token"))
    context = struct(*map(hash_context, _HASH_SEEDS))
    return tokens.select(*df.columns, "place", "token", context.alias("context"))


def _build_template_edges(templates: DataFrame, min_tokens: int) -> DataFrame:
    """Build edges (a, b) from templates sharing a context to one hub, avoiding all-pairs edges."""
    template = col("template")
    eligible = templates.filter(size(space_tokens(template)) >= min_tokens)
    contexts = with_token_contexts(eligible, template).withColumnRenamed("node", "a")
    hub = min_by("a", node_rank("a"))
    hubs = contexts.groupBy("context").agg(hub.alias("b"), count("*").alias("size"))
    shared_contexts = materialize(hubs.filter("size > 1"))
    return join_group_table(contexts, shared_contexts, "context", "size", ["a"]).select(
        "a", "b"
    )


def _summarize_families(members: DataFrame) -> DataFrame:
    """Return one row (component, family, family_size, common_form) per family."""
    template = col("template")
    # Keep the template text on the first token only, to reduce shuffle size.
    tokens = members.select(
        "*", posexplode(space_tokens(template)).alias("place", "token")
    ).withColumn("template", when(col("place") == 0, template))
    common_token = when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        WILDCARD
    )
    per_position = tokens.groupBy("component", "place").agg(
        common_token.alias("token"),
        F.min(template).alias("family"),
        count("*").alias("family_size"),
    )
    return per_position.groupBy("component").agg(
        F.min("family").alias("family"),
        F.max("family_size").alias("family_size"),
        concat_ordered("token", "place", " ").alias("common_form"),
    )
