"""Column expressions for tokenizing lines and measuring token lengths."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    collect_list,
    concat,
    encode,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    shiftright,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    trim,
    when,
)

ASCII_WORD_PATTERN = "[A-Za-z]+"

# Additional whitespace delimiters, used only for level totals. Vertical tab is excluded.
_OTHER_WHITESPACE = "\t\n\r\f"


def space_tokens(text: Column) -> Column:
    """Split ``text`` on spaces, keeping leading and interior empty tokens."""
    return split(rtrim(text), " ")


def whitespace_tokens(text: Column) -> Column:
    """Split ``text`` on spaces, tabs, LF, CR and form feeds, dropping empty tokens."""
    # Splitting on a character class would recompile the regex for every row.
    normalized = translate(text, _OTHER_WHITESPACE, " " * len(_OTHER_WHITESPACE))
    tokens = space_tokens(when(has_other_whitespace(text), normalized).otherwise(text))
    return array_remove(tokens, "")


def has_other_whitespace(text: Column) -> Column:
    """Check for delimiters that ``whitespace_tokens`` splits on but ``space_tokens`` does not."""
    return reduce(or_, map(text.contains, _OTHER_WHITESPACE))


def normalize_spaces(text: Column) -> Column:
    """Collapse repeated spaces and trim leading and trailing spaces."""
    return trim(regexp_replace(text, "  +", " "))


def has_token(text: Column, token: str) -> Column:
    """Check whether ``text`` contains ``token`` as a whole space-separated token."""
    return concat(lit(" "), text, lit(" ")).contains(f" {token} ")


def first_token(text: Column) -> Column:
    """Return the text before the first space; empty if ``text`` starts with a space."""
    return substring_index(text, " ", 1)


def last_token(text: Column) -> Column:
    """Return the last non-empty space-separated token."""
    return substring_index(rtrim(text), " ", -1)


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units, as on the JVM: an emoji counts as 2."""
    return shiftright(octet_length(encode(text, "UTF-16BE")), 1)


def last_token_length(text: Column) -> Column:
    """Return the UTF-16 length of the last non-empty space-separated token."""
    return utf16_length(last_token(text))


def ascii_words(text: Column) -> Column:
    """Extract maximal sequences of ASCII letters, preserving case."""
    return regexp_extract_all(text, lit(ASCII_WORD_PATTERN), 0)


def concat_ordered(value_col: str, order_col: str, separator: str) -> Column:
    """Aggregate ``value_col`` into a delimited string, ordered by ``order_col``."""
    return array_join(
        sort_array(collect_list(struct(order_col, value_col)))[value_col], separator
    )


def xor_all(hashes: Column) -> Column:
    """XOR an array of token hashes. Any hash can be removed from the result by XORing it again."""
    return aggregate(hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x))
