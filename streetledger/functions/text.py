"""String cleaning, splitting and formatting.

In this module, *blank* characters are those up to U+0020: the space and the control characters.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    overlay,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    upper,
    when,
)

_TRIM_PATTERN = r"^[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing blank characters from `text`."""
    is_trimmed = (text >= "!") & (text.substr(-1, 1) >= "!")
    return when(is_trimmed, text).otherwise(regexp_replace(text, _TRIM_PATTERN, ""))


def has_content(text: Column) -> Column:
    """Check that `text` contains a non-blank character. False for null."""
    # Fast path: the comparison resolves most values on their first byte and skips the regex.
    return text.isNotNull() & ((text >= "!") | text.rlike(r"[^\x00-\x20]"))


def blank_to_null(text: Column) -> Column:
    """Replace blank strings with null."""
    return when(has_content(text), text)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def postcode_key(postcode: Column) -> Column:
    """Normalise a postcode to its join key: upper case, with all blank characters removed."""
    return upper(regexp_replace(postcode, r"[\x00-\x20]+", ""))


def postcode_echo(postcode: Column) -> Column:
    """Format a user-entered postcode for display: trimmed and in upper case."""
    return upper(trimmed(postcode))


def slugify(name: Column) -> Column:
    """Slugify a name: 'Criminal damage & arson' -> 'criminal-damage-arson', null -> 'other-crime'."""
    hyphenated = regexp_replace(lower(name), "[^a-z0-9]+", "-")
    return coalesce(btrim(hyphenated, lit("-")), lit("other-crime"))


def humanise(slug: Column) -> Column:
    """'misuse-of-CCTV' becomes 'Misuse Of CCTV': only first letters change case."""
    words = array_remove(split(slug, "-"), "")
    capitalised = transform(
        words, lambda word: overlay(word, upper(word.substr(1, 1)), 1, 1)
    )
    return array_join(capitalised, " ")


def split_unquoted(text: Column, separator: str) -> Column:
    """Split on each `separator` (a comma or a line feed) that follows an even number of quotes.

    Tokens keep their quotes, and an unclosed quote extends to the end of the text.
    """
    token_pattern = f'{separator}((?:[^{separator}"]++|"[^"]*+"?)*+)'
    tokens = regexp_extract_all(concat(lit(separator), text), lit(token_pattern), 1)
    return when(text.contains('"'), tokens).otherwise(split(text, separator, -1))


def sql_string_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL literal, for clauses that cannot be parameterised."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
