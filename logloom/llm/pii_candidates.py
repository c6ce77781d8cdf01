"""Generate candidate PII spans with their features and rule-based labels.

The regexes use possessive quantifiers and only match from the start of a run of their first
character class. They find the same matches as the naive patterns, but in linear time and without
recursion, regardless of run length.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    when,
)

KINDS = ("email", "ip", "card", "phone")


class Generator(NamedTuple):
    """A candidate regex with a prefilter (``clue``): a character class the text must contain."""

    kind: str
    is_base: bool
    clue: str
    pattern: str


_LOCAL_PART_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_DOMAIN_LABEL_PATTERN = r"[A-Za-z0-9-]++"
_SPELLED_AT = r" ?[\[(](?i:at)[\])] ?"
_SPELLED_DOT = r" ?[\[(](?i:dot)[\])] ?"

GENERATORS = (
    Generator(
        "email",
        True,
        "[@]",
        rf"{_LOCAL_PART_PATTERN}@{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})++",
    ),
    Generator("ip", True, "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    Generator("card", True, "[0-9]", r"[0-9](?:[\x20-]?[0-9])++"),
    Generator("phone", True, "[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
    Generator(
        "email",
        False,
        r"[\[(]",
        rf"{_LOCAL_PART_PATTERN}{_SPELLED_AT}{_DOMAIN_LABEL_PATTERN}(?:(?:{_SPELLED_DOT}|\.){_DOMAIN_LABEL_PATTERN})++",
    ),
    Generator(
        "ip",
        False,
        "[0-9]",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}(?!\w)",
    ),
    Generator(
        "card", False, "[0-9]", r"(?<![0-9])[0-9]{4}(?:[\x20.-]?[0-9]{4}){3}(?![0-9])"
    ),
    Generator(
        "phone",
        False,
        "[0-9]",
        r"(?<![0-9])(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-])[0-9]{2,8}"
        r"(?:[\x20.-][0-9]{2,4}){0,3}(?![0-9])",
    ),
)

# Context keywords that indicate each PII kind, and keywords that indicate non-PII numbers.
_CONTEXT_KEYWORDS = {
    "email": r"e-?mail|mail|contact|write|courriel|correo",
    "ip": r"ip|ipv[46]|address|host|client",
    "card": r"card|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta",
    "phone": r"call|phone|tel|telephone|telefon|mobile|cell|fax",
}
_NEGATIVE_KEYWORDS = (
    r"version|build|release|order|invoice|isbn|serial|tracking|section|pages?|total"
)

_CONTEXT_CHARS = 24
_MIN_DIGITS = 7
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Dates, year ranges, times of day and decimal numbers.
_NON_PII_NUMBER_PATTERN = (
    r"^(?:[0-9]{4}([./-])[0-9]{2}\1[0-9]{2}|[0-9]{2}([./-])[0-9]{2}\2[0-9]{4})(?: |$)"
    r"|^(?:[12][0-9]{3}[ /-][12][0-9]{3}|[0-9]{1,2}(?::[0-9]{2}){2}|[0-9]+\.[0-9]+)$"
)


def generate_candidate_spans(texts: DataFrame) -> DataFrame:
    """Return (doc_id, kind, start, end, is_verified, is_covered, rule_label, features) rows.

    Spans from different generators may overlap. ``is_verified`` flags base matches that pass
    validation for their kind, and ``is_covered`` flags any span contained in such a match.
    ``rule_label`` is 1 or 0 when the heuristics agree, and null when they conflict or abstain. The
    checksum is excluded from the features so that mistyped card numbers can still be detected.
    """
    kind, n_digits = col("kind"), length("digits")
    matches = _extract_matches(texts).withColumn(
        "digits", regexp_replace("match", "[^0-9]+", "")
    )
    matches = matches.filter(kind.isin("email", "ip") | (n_digits >= _MIN_DIGITS))
    validated = matches.withColumn("is_verified", col("is_base") & _passes_validation())
    with_features = validated.withColumns(
        {"features": _features(), "cover": _covering_verified_span()}
    )
    is_covered = (col("cover.end") >= col("end")).eqNullSafe(True).alias("is_covered")
    return with_features.select(
        "doc_id",
        "kind",
        "start",
        "end",
        "is_verified",
        is_covered,
        _rule_label(),
        "features",
    )


def _extract_matches(texts: DataFrame) -> DataFrame:
    """Extract each generator's leftmost matches with code point offsets and surrounding context."""
    text = col("text")
    prefilter_cols = {
        pattern: f"clue_{i}"
        for i, pattern in enumerate(sorted({g.clue for g in GENERATORS}))
    }
    flagged = texts.withColumns(
        {name: text.rlike(pattern) for pattern, name in prefilter_cols.items()}
    )

    def apply_generator(index: int, generator: Generator) -> Column:
        result = struct(
            lit(index).alias("generator"),
            lit(generator.kind).alias("kind"),
            lit(generator.is_base).alias("is_base"),
            regexp_extract_all(text, lit(generator.pattern), 0).alias("match"),
            split(text, generator.pattern).alias("gap"),
        )
        return when(col(prefilter_cols[generator.clue]), result)

    results = array(*(apply_generator(*entry) for entry in enumerate(GENERATORS)))
    matches = flagged.select("doc_id", inline(results)).filter(size("match") > 0)
    next_gap = F.slice("gap", 2, size("match")).alias("next_gap")
    exploded = matches.select(
        "*", posexplode(arrays_zip("match", "gap", next_gap)).alias("number", "one")
    )
    with_context = exploded.filter(col("one.match").isNotNull()).select(
        "doc_id",
        "generator",
        "kind",
        "is_base",
        "number",
        "one.match",
        (length("one.gap") + length("one.match")).alias("advance"),
        right("one.gap", lit(_CONTEXT_CHARS)).alias("before"),
        left("one.next_gap", lit(_CONTEXT_CHARS)).alias("after"),
    )
    match_window = Window.partitionBy("doc_id", "generator").orderBy("number")
    with_offsets = with_context.repartition("doc_id").withColumn(
        "end", F.sum("advance").over(match_window)
    )
    return with_offsets.withColumn("start", col("end") - length("match"))


def _passes_validation() -> Column:
    n_digits = length("digits")
    return _case_by_kind(
        email=lit(True),
        ip=col("match").rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
        card=when(n_digits.between(12, 19), expr("luhn_check(digits)")).otherwise(
            False
        ),
        phone=n_digits.between(9, 15),
    )


def _features() -> Column:
    match = col("match")
    before = col("before")
    after = col("after")

    def count_matches(column: Column, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?i)\b(?:{keywords})\b")

    features = {
        "generator": col("generator"),
        **{f"is_{kind}": col("kind") == kind for kind in KINDS},
        "length": length(match),
        "digits": length("digits"),
        "digit_groups": count_matches(match, "[0-9]+"),
        "letters": count_matches(match, "[A-Za-z]"),
        "dots": count_matches(match, "[.]"),
        "dashes": count_matches(match, "-"),
        "spaces": count_matches(match, " "),
        "colons": count_matches(match, ":"),
        "brackets": count_matches(match, r"[\[(]"),
        "is_everyday": match.rlike(_NON_PII_NUMBER_PATTERN),
        "is_glued": before.rlike(r"[A-Za-z]\z") | after.rlike("^[A-Za-z]"),
        "digits_around": count_matches(concat(before, after), "[0-9]"),
        "has_cue": _case_by_kind(
            **{
                kind: is_preceded_by(keywords)
                for kind, keywords in _CONTEXT_KEYWORDS.items()
            }
        ),
        "has_other_cue": is_preceded_by(_NEGATIVE_KEYWORDS),
    }
    return struct(*(value.cast("int").alias(name) for name, value in features.items()))


def _covering_verified_span() -> Column:
    """Return (end, kind) of this span if verified, otherwise of the verified span it starts in."""
    verified = when(col("is_verified"), struct("end", "kind"))
    running_max = F.max(verified).over(Window.partitionBy("doc_id").orderBy("start"))
    return coalesce(verified, when(running_max["end"] > col("start"), running_max))


def _rule_label() -> Column:
    def has_feature(name: str) -> Column:
        return col("features")[name] > 0

    n_digits = length("digits")
    covering_kind = col("cover.kind")
    is_full_ipv6 = col("match").contains("::") | (col("features.colons") == 7)
    is_well_formed = _case_by_kind(
        email=lit(True),
        ip=col("is_verified") | is_full_ipv6,
        card=n_digits.between(12, 19),
        phone=n_digits.between(_MIN_DIGITS, 15),
    )
    positive_vote = is_well_formed & (
        covering_kind.eqNullSafe(col("kind")) | has_feature("has_cue")
    )
    overlaps_other_kind = coalesce(covering_kind != col("kind"), lit(False))
    is_likely_non_pii = (
        has_feature("is_everyday")
        | has_feature("is_glued")
        | has_feature("has_other_cue")
    )
    negative_vote = ~is_well_formed | overlaps_other_kind | is_likely_non_pii
    return when(positive_vote != negative_vote, positive_vote.cast("int")).alias(
        "rule_label"
    )


def _case_by_kind(**values: Column) -> Column:
    def add_case(acc: Column, kind: str) -> Column:
        return when(col("kind") == kind, values[kind]).otherwise(acc)

    return reduce(add_case, KINDS[:-1], values[KINDS[-1]])
